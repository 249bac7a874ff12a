"""Build small raw source datasets from plain dicts, for tests.

Every dataset gets its declared schema; properties not given are NULL.
Nested arrays are lists of dicts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from chalut.plans.model import Model
from chalut.plans.staging import Staging
from chalut.sources.schemas import DATASETS, RAW_SCHEMAS


def _value(v, dtype: T.DataType):
    if v is None:
        return None
    if isinstance(dtype, T.ArrayType):
        return [_value(x, dtype.elementType) for x in v]
    if isinstance(dtype, T.StructType):
        return tuple(_value(v.get(f.name), f.dataType) for f in dtype.fields)
    return v


def frame(spark: SparkSession, dataset: str, rows: list[dict]) -> DataFrame:
    schema = RAW_SCHEMAS[dataset]
    unknown = {k for r in rows for k in r} - set(schema.names)
    assert not unknown, f"unknown properties {unknown}"
    data = [tuple(_value(r.get(f.name), f.dataType) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def raw(spark: SparkSession, **datasets: list[dict]) -> dict[str, DataFrame]:
    """All five datasets; those not given are empty."""
    names = {"vessels": "navire_peche_anonymise", "licences": "pecheur_anonymise",
             "trips": "campagne_peche", "catches": "capture_peche", "grid": "carroyage_peche"}
    out = {d: frame(spark, d, []) for d in DATASETS}
    for key, rows in datasets.items():
        out[names[key]] = frame(spark, names[key], rows)
    return out


def model(spark: SparkSession, **datasets: list[dict]) -> Model:
    return Model(Staging.from_raw(spark, raw(spark, **datasets)))
