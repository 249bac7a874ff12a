"""Keep monthly trip activity and money current while trip files arrive.

Each micro-batch reduces its files to the last arrived version of every trip in
them and adds those rows to a log, under the batch's number. The work is
proportional to the batch, not to the history; a retried batch replaces its own
part of the log, and a batch runs only when new files arrived. The monthly
result takes each trip's newest version from the log in one aggregation, once after
a run that found new files; it is stored, and reading it computes nothing.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chalut.functions.dates import month_of
from chalut.sources.schemas import RAW_SCHEMAS, TRIPS

ARRIVAL = "arrival_seq"
MEASURES = [("revenue", "campagne_recette"), ("cost", "campagne_depense"),
            ("profit", "campagne_benefice")]


def trip_file_schema(with_arrival: bool = True) -> T.StructType:
    """Schema of arriving trip files: the trip record, plus an optional arrival sequence."""
    fields = list(RAW_SCHEMAS[TRIPS].fields)
    if with_arrival:
        fields.append(T.StructField(ARRIVAL, T.LongType(), True))
    return T.StructType(fields)


def monthly_trip_money(latest: DataFrame) -> DataFrame:
    """Per start month: trips and summed revenue, cost and profit (NULL when all NULL).

    ``latest`` holds one row per trip (its last version); this is the batch
    computation the stream keeps current.
    """
    dated = latest.where(F.col("campagne_date_debut").isNotNull())
    return (dated.groupBy(month_of("campagne_date_debut").alias("month"))
                 .agg(F.count_distinct("campagne_id").cast("long").alias("trips"),
                      *[F.sum(col).alias(name) for name, col in MEASURES]))


class MonthlyRefresh:
    """A restartable stream from ``incoming`` trip files to a log of trip versions and a monthly result."""

    def __init__(self, spark: SparkSession, incoming: str, work: str, fmt: str = "parquet",
                 files_per_batch: int | None = None):
        self.spark = spark
        self.incoming = incoming
        self.work = work
        self.fmt = fmt
        self.files_per_batch = files_per_batch

    def _path(self, *parts: str) -> str:
        return os.path.join(self.work, *parts)

    def _log(self, arrivals: DataFrame, batch_id: int) -> None:
        """Store the last version of each trip that arrived in this batch."""
        version = F.struct("month", *[name for name, _ in MEASURES])
        last = arrivals.groupBy("campagne_id").agg(F.max_by(version, F.struct("_file", "_seq")).alias("_last"))
        last.select("campagne_id", "_last.*").write.mode("overwrite").parquet(self._path("versions", f"batch={batch_id}"))

    def run(self, timeout_s: float | None = None) -> None:
        """Process every file present now (available-now trigger), then stop."""
        reader = self.spark.readStream.schema(trip_file_schema(self.fmt == "parquet"))
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        stream = reader.format(self.fmt).load(self.incoming)
        seq = F.col(ARRIVAL) if ARRIVAL in stream.columns else F.monotonically_increasing_id()
        arrivals = stream.where(F.col("campagne_id").isNotNull()).select(
            "campagne_id", month_of("campagne_date_debut").alias("month"),
            *[F.col(col).alias(name) for name, col in MEASURES],
            F.input_file_name().alias("_file"), seq.alias("_seq"))
        query = (arrivals.writeStream.foreachBatch(self._log)
                 .option("checkpointLocation", self._path("checkpoint"))
                 .trigger(availableNow=True).start())
        query.awaitTermination(timeout_s)
        if query.isActive:
            query.stop()
        if query.exception():
            raise query.exception()
        self._refresh_months()

    def _last_batch(self, table: str) -> int | None:
        """Number of the newest batch that ``table`` has seen; None if there is no such table yet."""
        try:
            return self.spark.read.parquet(self._path(table)).agg(F.max("batch")).first()[0]
        except AnalysisException as missing:
            if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # no folder, or one without rows
                raise
            return None

    def _refresh_months(self) -> None:
        """Store the monthly result anew if batches arrived since the last time."""
        newest = self._last_batch("versions")
        if newest is not None and newest != self._last_batch("months"):
            self._months().withColumn("batch", F.lit(newest)).write.mode("append").partitionBy("batch").parquet(self._path("months"))

    def result(self) -> DataFrame:
        """Trips and money per start month, each trip in its newest version, as stored by the last run."""
        newest = self._last_batch("months")
        if newest is None:
            return self._months()
        return self.spark.read.parquet(self._path("months")).where(F.col("batch") == newest).drop("batch").orderBy("month")

    def _months(self) -> DataFrame:
        values = [name for name, _ in MEASURES]
        newest = (self.spark.read.parquet(self._path("versions")).groupBy("campagne_id")
                  .agg(F.max_by(F.struct("month", *values), "batch").alias("_last")).select("_last.*"))
        return (newest.where(F.col("month").isNotNull()).groupBy("month")
                .agg(F.count(F.lit(1)).cast("long").alias("trips"), *[F.sum(v).alias(v) for v in values])
                .orderBy("month"))
