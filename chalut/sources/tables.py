"""A layered table store: staging, warehouse and marts as Parquet folders.

A layer is a set of tables, and readers see one whole set at a time. New tables are
written into a folder of their own. A short manifest then says where each table of
the layer lies, and its last edition counts: appending one switches the layer. What
fails before that changes nothing for readers.
"""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LAYERS = ("staging", "warehouse", "marts")


class MissingTables(RuntimeError):
    """Inputs required by a layer are absent from the store."""


class Replacement:
    """New tables of a layer, which readers see from ``switch`` on."""

    def __init__(self, store: TableStore, layer: str):
        self.store, self.layer = store, layer
        self.folder = uuid.uuid4().hex
        self.names: list[str] = []

    def _path(self, name: str) -> str:
        return os.path.join(self.store.root, self.layer, self.folder, name)

    def write(self, tables: dict[str, DataFrame], parallel: int = 4, partition_by: dict[str, list[str]] | None = None) -> dict[str, DataFrame]:
        """Write independent tables as concurrent Spark jobs, and return them as stored.

        Small tables leave most executors idle when written one after another.
        ``partition_by`` lays a table's files out by those columns for pruning: its
        rows are first brought together by them, or every task would open a file in
        every folder, and adaptive execution splits what is large for one task.
        """
        def one(item: tuple[str, DataFrame]) -> None:
            name, df = item
            columns = (partition_by or {}).get(name)
            if columns:
                df = df.hint("rebalance", *map(F.col, columns))
            # Ids and hashes are long texts of few characters, which zstd stores in half the space that snappy takes.
            df.write.option("compression", "zstd").parquet(self._path(name), partitionBy=columns)

        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            list(pool.map(one, tables.items()))
        self.names += tables
        return {name: self.read(name) for name in tables}

    def read(self, name: str) -> DataFrame:
        return self.store.spark.read.parquet(self._path(name))

    def switch(self, names: list[str] | None = None) -> None:
        """Make the new tables, or those named, current; the layer's other tables stay as they are."""
        number, folders = self.store.manifest(self.layer)
        folders |= dict.fromkeys(names or self.names, self.folder)
        rows = F.explode(F.array(*[F.struct(F.lit(n).alias("name"), F.lit(f).alias("folder")) for n, f in folders.items()]))
        entry = self.store.spark.range(1, numPartitions=1).select(F.lit(number + 1).alias("number"), rows.alias("t")).select("number", "t.*")
        entry.write.mode("append").parquet(self.store.manifest_path(self.layer))


class TableStore:
    """Tables of the three layers under ``root``. Earlier editions of a layer stay on disk."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def manifest_path(self, layer: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
        return os.path.join(self.root, layer, "manifest")

    def manifest(self, layer: str) -> tuple[int, dict[str, str]]:
        """Number of the layer's current edition, and the folder of each of its tables."""
        try:
            entries = self.spark.read.parquet(self.manifest_path(layer))
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0, {}
        last = entries.groupBy("number").agg(F.collect_list(F.struct("name", "folder")).alias("tables")).orderBy(F.desc("number")).first()
        return last.number, {t.name: t.folder for t in last.tables}

    def write(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Replace one table; return it as stored."""
        return self.write_all({name: df}, layer)[name]

    def write_all(self, tables: dict[str, DataFrame], layer: str) -> dict[str, DataFrame]:
        """Replace several tables of a layer at once; return them as stored."""
        new = Replacement(self, layer)
        stored = new.write(tables)
        new.switch()
        return stored

    def read(self, layer: str, name: str) -> DataFrame:
        return self.require(layer, [name])[name]

    def require(self, layer: str, names: list[str]) -> dict[str, DataFrame]:
        """The named tables, all of one edition of the layer; raise ``MissingTables`` if any is absent."""
        _, folders = self.manifest(layer)
        missing = [n for n in names if n not in folders]
        if missing:
            raise MissingTables(f"{layer} tables missing under {self.root}: {missing}")
        return {n: self.spark.read.parquet(os.path.join(self.root, layer, folders[n], n)) for n in names}
