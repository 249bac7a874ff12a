"""Readers of the five source datasets, conformed to their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chalut.sources.schemas import DATASETS, RAW_SCHEMAS


class SourceError(ValueError):
    """A source dataset is missing or has the wrong shape."""


def _conform_col(df_type: T.DataType | None, name: str, target: T.DataType) -> Column:
    if df_type is None:
        return F.lit(None).cast(target).alias(name)
    if df_type == target:
        return F.col(name)
    return F.col(name).cast(target).alias(name)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Keep the declared columns in declared order; absent ones become typed NULLs."""
    present = {f.name: f.dataType for f in df.schema.fields}
    return df.select([_conform_col(present.get(f.name), f.name, f.dataType) for f in schema.fields])


def dataset_path(base: str, dataset: str, fmt: str = "parquet") -> str:
    """Location of a dataset under a snapshot folder."""
    suffix = {"parquet": ".parquet", "json": ".json"}[fmt]
    return os.path.join(base, dataset + suffix)


def read_dataset(spark: SparkSession, base: str, dataset: str, fmt: str = "parquet") -> DataFrame:
    """Read one source dataset with its declared schema.

    ``fmt`` is 'parquet' (landed tables) or 'json' (JSON Lines snapshot files,
    one record per line, so a large snapshot splits into many tasks). Unknown
    properties are dropped and absent ones read as NULL.
    """
    if dataset not in RAW_SCHEMAS:
        raise SourceError(f"unknown dataset {dataset!r}")
    schema = RAW_SCHEMAS[dataset]
    path = dataset_path(base, dataset, fmt)
    if fmt == "json":
        df = spark.read.schema(schema).option("mode", "FAILFAST").json(path)
    else:
        df = spark.read.parquet(path)
    return conform(df, schema)


def read_all(spark: SparkSession, base: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Resolve all five datasets; any missing one fails before anything is written."""
    out = {}
    for name in DATASETS:
        try:
            out[name] = read_dataset(spark, base, name, fmt)
        except Exception as exc:
            if isinstance(exc, SourceError):
                raise
            raise SourceError(f"dataset {name!r} cannot be read from {base!r}: {exc}") from exc
    return out
