"""Stage trips and their expenses incrementally as trip files arrive.

Each micro-batch is checked as a whole against the blocking trip rules: a NULL
or repeated trip id (within the batch, or already staged by an earlier batch),
an over-long text, or several expense objects in one trip. A failing batch is
quarantined with its reasons and stages nothing; later batches still load.
Every output is written to a folder named by the batch id, so a replayed batch
overwrites its own output and never duplicates rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalut.operators.nested import unpivot_single_object
from chalut.sources.schemas import EXPENSE_FIELDS, RAW_SCHEMAS, STAGED, TRIPS, scalar_columns


class TripStagingStream:
    """A restartable stream from ``incoming`` trip files to staged trip and expense tables."""

    def __init__(self, spark: SparkSession, incoming: str, work: str, fmt: str = "parquet",
                 files_per_batch: int = 1):
        self.spark = spark
        self.incoming = incoming
        self.work = work
        self.fmt = fmt
        self.files_per_batch = files_per_batch

    def _path(self, *parts: str) -> str:
        return os.path.join(self.work, *parts)

    def _staged_ids(self, batch_id: int) -> DataFrame | None:
        """Trip ids staged by earlier batches (a replay of this batch does not see itself)."""
        try:
            staged = self.spark.read.parquet(self._path("trips"))
        except Exception:
            return None
        return staged.where(F.col("batch_id") < batch_id).select("campagne_id")

    def _reasons(self, batch: DataFrame, batch_id: int) -> list[str]:
        limits = STAGED[TRIPS].text_limits
        agg = batch.agg(
            F.count_if(F.col("campagne_id").isNull()).alias("null_key"),
            (F.count(F.col("campagne_id")) - F.count_distinct("campagne_id")).alias("duplicate_key"),
            F.count_if(F.array_size("campagne_frais_details") > 1).alias("several_expense_objects"),
            F.count_if(F.greatest(*[F.coalesce(F.length(c), F.lit(0)) - F.lit(n)
                                    for c, n in limits.items()]) > 0).alias("too_long"))
        parts = [agg]
        staged = self._staged_ids(batch_id)
        if staged is not None:
            again = batch.select("campagne_id").join(staged.distinct(), "campagne_id", "left_semi")
            parts.append(again.agg(F.count(F.lit(1)).alias("already_staged")))
        reasons = []
        for part in parts:
            row = part.collect()[0].asDict()
            reasons += [k for k, v in row.items() if v]
        return sorted(reasons)

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        # The file name is only known while the file is read, so before the rows are kept.
        batch = batch.select(*[f.name for f in RAW_SCHEMAS[TRIPS].fields], F.input_file_name().alias("source_file")).persist()
        try:
            reasons = self._reasons(batch, batch_id)
            folder = f"batch_id={batch_id}"
            if reasons:
                (batch.withColumn("reasons", F.lit(",".join(reasons)))
                      .drop("campagne_frais_details")
                      .write.mode("overwrite").parquet(self._path("quarantine", folder)))
                return
            expenses = unpivot_single_object(batch, "campagne_id", "campagne_frais_details",
                                             EXPENSE_FIELDS, "frais_id", "montant")
            expenses.write.mode("overwrite").parquet(self._path("expenses", folder))
            (batch.select(*scalar_columns(TRIPS))
                  .write.mode("overwrite").parquet(self._path("trips", folder)))
        finally:
            batch.unpersist()

    def run(self, timeout_s: float | None = None) -> None:
        """Process every file present now (available-now trigger), then stop."""
        stream = (self.spark.readStream.schema(RAW_SCHEMAS[TRIPS])
                  .option("maxFilesPerTrigger", self.files_per_batch)
                  .format(self.fmt).load(self.incoming))
        query = (stream.writeStream.foreachBatch(self._process)
                 .option("checkpointLocation", self._path("checkpoint"))
                 .trigger(availableNow=True).start())
        query.awaitTermination(timeout_s)
        if query.isActive:
            query.stop()
        if query.exception():
            raise query.exception()

    def _read(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self._path(name))
        except Exception:
            return None

    def staged_expenses(self) -> DataFrame:
        """All staged expense rows so far."""
        df = self._read("expenses")
        if df is None:
            return self.spark.createDataFrame([], "campagne_id string, frais_id string, montant double")
        return df.select("campagne_id", "frais_id", "montant")

    def staged_trips(self) -> DataFrame | None:
        df = self._read("trips")
        return None if df is None else df.drop("batch_id")

    def quarantined(self) -> DataFrame | None:
        """Rejected rows with their reasons and batch id."""
        return self._read("quarantine")
