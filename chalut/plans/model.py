"""The whole model of one data set: staging, warehouse and marts, built lazily."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chalut.plans.marts import Marts
from chalut.plans.staging import Staging
from chalut.plans.warehouse import Warehouse


class Model:
    """Staging, warehouse and marts over one set of source datasets.

    Nothing runs until a result is written or collected; each table is built
    once per model object and shared by every indicator that uses it.
    """

    def __init__(self, staging: Staging | None, warehouse: Warehouse | None = None,
                 marts: Marts | None = None):
        self.staging = staging
        self.wh = warehouse or Warehouse(staging)
        self.spark = self.wh.spark
        self.marts = marts or Marts(self.wh)

    @classmethod
    def from_source(cls, spark: SparkSession, base: str, fmt: str = "parquet") -> "Model":
        """Model the datasets stored under ``base`` (one file or folder per dataset)."""
        return cls(Staging.from_source(spark, base, fmt))

    def table(self, name: str) -> DataFrame:
        if name.startswith("mart_"):
            return self.marts.table(name)
        return self.wh.table(name)
