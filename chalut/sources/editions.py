"""Sets of tables that are published together."""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Editions:
    """Tables under ``root``, replaced as a whole set.

    Each edition has a folder of its own. A line appended to a small log makes
    it current once all its tables are written, so a failed run changes nothing
    for readers. Earlier editions stay.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _last(self) -> tuple[int, str | None]:
        try:
            log = self.spark.read.parquet(os.path.join(self.root, "log"))
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0, None
        return tuple(log.agg(F.max("number"), F.max_by("folder", "number")).first())

    def publish(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Write a new edition, make it current and return its tables."""
        number, folder = self._last()[0] + 1, uuid.uuid4().hex

        def write(item: tuple[str, DataFrame]) -> None:
            item[1].write.parquet(os.path.join(self.root, folder, item[0]))

        with ThreadPoolExecutor(max_workers=4) as pool:
            list(pool.map(write, tables.items()))
        entry = self.spark.range(1).select(F.lit(number).alias("number"), F.lit(folder).alias("folder"))
        entry.write.mode("append").parquet(os.path.join(self.root, "log"))
        return {name: self.read(name) for name in tables}

    def read(self, name: str) -> DataFrame | None:
        """A table of the current edition; None before the first."""
        folder = self._last()[1]
        return folder and self.spark.read.parquet(os.path.join(self.root, folder, name))
