"""Exact duplicates, found with a stream that keeps every text digest it has ever seen.

The stream's state has one entry for each distinct text: its digest, the
smallest document id and the file that holds it, and how many documents carry
it. Entries never expire and live on disk (RocksDB, with its snapshots in the
shared checkpoint folder), so a run over new files continues from the earlier
ones and a lost executor restores its part. Within one call equal digests only
nominate copies: their full texts are compared before a row counts as one.
Texts of earlier calls are not read again; a match with them rests on the SHA-256.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalut.session import scratch_dir

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",  # else every partition reserves megabytes
}


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def land(docs: DataFrame, home: str) -> DataFrame:
    """Write (doc_id, text_sha256, locator) of each row as new arrivals under ``home``; return those rows."""
    to = os.path.join(home, "arrivals", f"run={uuid.uuid4().hex}")
    (docs.select("doc_id", F.sha2(normalised(F.col("text")), 256).alias("text_sha256"), F.input_file_name().alias("locator"))
     .write.parquet(to))
    return docs.sparkSession.read.parquet(to)


def follow(spark: SparkSession, home: str) -> DataFrame:
    """Feed the arrivals that ``home`` has not seen yet to the state; return the state.

    One row for each distinct text: text_sha256, keep_id (smallest document id),
    locator (the file that row came from) and group_size.
    """
    before = {k: spark.conf.get(k, None) for k in STATE_SETTINGS}
    arrivals, seen = os.path.join(home, "arrivals"), os.path.join(home, "seen")
    for k, v in STATE_SETTINGS.items():
        spark.conf.set(k, v)
    try:
        rows = spark.readStream.schema(spark.read.parquet(arrivals).schema).parquet(arrivals)
        groups = rows.groupBy("text_sha256").agg(F.min(F.struct("doc_id", "locator")).alias("first"), F.count(F.lit(1)).alias("group_size"))

        def store(changed: DataFrame, batch: int) -> None:
            (changed.select("text_sha256", F.col("first.doc_id").alias("keep_id"), "first.locator", "group_size")
             .write.mode("overwrite").parquet(os.path.join(seen, f"batch={batch}")))

        (groups.writeStream.outputMode("update").foreachBatch(store)
         .option("checkpointLocation", os.path.join(home, "state")).trigger(availableNow=True).start().awaitTermination())
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    return (spark.read.parquet(seen).groupBy("text_sha256")
            .agg(F.max_by(F.struct("keep_id", "locator", "group_size"), "batch").alias("last"))
            .select("text_sha256", "last.*"))


def clashes(docs: DataFrame, suspects: DataFrame) -> DataFrame:
    """Digests that stand for more than one text among the rows whose doc_id is in ``suspects``."""
    full = normalised(F.col("text"))
    return (docs.select("doc_id", "text").join(suspects.select("doc_id"), "doc_id", "left_semi")
            .groupBy(F.sha2(full, 256).alias("text_sha256"), full.alias("full")).count()
            .groupBy("text_sha256").count().where("count > 1"))


def mark_copies(docs: DataFrame, home: str | None = None) -> DataFrame:
    """One row per document: the copy that stays, the size of its group, and whether it is kept.

    Texts are equal when they are identical after each run of white space
    becomes one space; NULL counts as empty text. The row with the smallest
    doc_id stays (a NULL id counts as the smallest); rows that repeat that id are
    marked alike. Other columns are ignored, an empty table gives no rows, and
    two different texts with one digest stop the run.

    ``home`` is the folder of the stream's state. A later call with the same
    folder compares its rows with all earlier ones; by default each call starts
    a state of its own under the shared checkpoint folder.
    """
    spark = docs.sparkSession
    home = home or scratch_dir(spark, "texts-seen")
    landed = land(docs, home)
    marked = landed.select("doc_id", "text_sha256").join(follow(spark, home), "text_sha256")
    clash = clashes(docs, marked.where("group_size > 1")).head()
    if clash:
        raise ValueError(f"different texts share the digest {clash.text_sha256}")
    return marked.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256", "locator")
