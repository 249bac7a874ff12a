"""Staging: the five nested source datasets flattened into ten flat tables.

Parents keep their scalar columns exactly as read; each nested array becomes a
child table carrying the parent key; the single expense object of a trip is
unpivoted into one row per non-null amount. All of it is row-local (no shuffle).
The blocking checks decide whether a load may replace the stored staging layer.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalut.operators import quality as Q
from chalut.operators.nested import split_children, unpivot_single_object
from chalut.sources import schemas as S
from chalut.sources.expense_types import expense_types
from chalut.sources.raw import read_all


class StagingRefused(RuntimeError):
    """A blocking check failed; no staging table was replaced."""

    def __init__(self, violations: list[tuple]):
        self.violations = violations
        lines = ", ".join(f"{t}.{c}: {r} x{n}" for t, r, c, n in violations)
        super().__init__(f"staging load refused: {lines}")


CHILD_FIELDS = {
    "navire_moteur": ("navire_id", "moteurs",
                      {"moteur_id": "id", "usage": "usage", "marque": "marque",
                       "carburant": "carburant"}),
    "carte_pecherie_specifique": ("carte_id", "carte_pecherie_specifique_details",
                                  {"code": "code", "nom": "nom", "zone": "zone", "taille": "taille",
                                   "periode": "periode", "quantite": "quantite",
                                   "description": "description"}),
    "capture_zone": ("capture_id", "capture_zone_details",
                     {"zone_peche_id": "zone_peche_id", "label": "label"}),
}


def child_rows(parent: DataFrame, child: str) -> DataFrame:
    """The staged child table of a raw parent dataset."""
    rows = split_children(parent, *CHILD_FIELDS[child])
    # An engine's own id is the key and comes first; the vessel id is its parent's.
    return rows.select("moteur_id", "navire_id", "usage", "marque", "carburant") if child == "navire_moteur" else rows


class Staging:
    """The eleven staging tables as lazy DataFrames.

    Built either from raw datasets (``from_raw``) or from a stored staging
    layer (``from_tables``); the warehouse only ever reads these flat tables.
    """

    def __init__(self, spark: SparkSession, tables: dict[str, DataFrame],
                 raw: dict[str, DataFrame] | None = None):
        self.spark = spark
        self._tables = tables
        self.raw = raw

    @property
    def unique_ids(self) -> bool:
        """Whether no table repeats a key: a stored layer was refused otherwise, raw datasets may."""
        return self.raw is None

    @classmethod
    def from_raw(cls, spark: SparkSession, raw: dict[str, DataFrame]) -> "Staging":
        tables: dict[str, DataFrame] = {}
        for name in S.DATASETS:
            tables[name] = raw[name].select(*S.scalar_columns(name))
        for child in CHILD_FIELDS:
            tables[child] = child_rows(raw[S.PARENT_OF_CHILD[child]], child)
        tables["campagne_frais"] = unpivot_single_object(
            raw[S.TRIPS], "campagne_id", "campagne_frais_details", S.EXPENSE_FIELDS,
            "frais_id", "montant")
        tables["frais"] = expense_types(spark)
        return cls(spark, tables, raw)

    @classmethod
    def from_source(cls, spark: SparkSession, base: str, fmt: str = "parquet") -> "Staging":
        return cls.from_raw(spark, read_all(spark, base, fmt))

    @classmethod
    def from_tables(cls, spark: SparkSession, tables: dict[str, DataFrame]) -> "Staging":
        missing = [t for t in S.STAGING_TABLES if t not in tables]
        if missing:
            raise KeyError(f"staging tables missing: {missing}")
        return cls(spark, dict(tables))

    def table(self, name: str) -> DataFrame:
        return self._tables[name]

    @property
    def tables(self) -> dict[str, DataFrame]:
        return {n: self._tables[n] for n in S.STAGING_TABLES}

    vessels = property(lambda self: self._tables[S.VESSELS])
    licences = property(lambda self: self._tables[S.LICENCES])
    trips = property(lambda self: self._tables[S.TRIPS])
    catches = property(lambda self: self._tables[S.CATCHES])
    grid = property(lambda self: self._tables[S.GRID])
    engines = property(lambda self: self._tables["navire_moteur"])
    fisheries = property(lambda self: self._tables["carte_pecherie_specifique"])
    expenses = property(lambda self: self._tables["campagne_frais"])
    catch_zones = property(lambda self: self._tables["capture_zone"])
    expense_types = property(lambda self: self._tables["frais"])

    # ---- blocking checks -------------------------------------------------

    def table_checks(self, name: str, lengths: list[str] | None = None) -> list[DataFrame | None]:
        """NULL, length and column checks of one staging table; ``lengths`` names the columns whose length counts, by default all."""
        spec = S.STAGED[name]
        limits = {c: n for c, n in spec.text_limits.items() if lengths is None or c in lengths}
        df = self._tables[name]
        return [Q.column_rules(df, name, list(spec.key), limits), Q.nested_columns(self.spark, name, df.schema)]

    def key_checks(self, names: list[str]) -> list[DataFrame]:
        """Repeated keys of the named tables, and their references that name no row."""
        parts, references = [], {}
        for name in names:
            key = S.STAGED[name].key
            if len(key) == 1:
                references.setdefault((name, key[0]), [])
            else:
                parts.append(Q.duplicate_keys(self._tables[name], name, list(key)))
            for ref in S.STAGED[name].references:
                references.setdefault((ref.parent, ref.parent_column), []).append((self._tables[name], name, ref.column))
        return parts + [Q.key_use(self._tables[parent], parent, key, children, parent in names) for (parent, key), children in references.items()]

    def require_single_expenses(self) -> None:
        """Raise ``StagingRefused`` when a trip holds several expense objects."""
        n = self.raw[S.TRIPS].agg(F.count_if(F.array_size("campagne_frais_details") > 1)).first()[0]
        if n:
            raise StagingRefused([(S.TRIPS, "several_expense_objects", "campagne_frais_details", n)])

    def violations(self, names: list[str] | None = None, lengths: list[str] | None = None) -> DataFrame:
        """All blocking violations, one row per (table, rule, column) with a positive count."""
        names = names or S.STAGING_TABLES
        parts: list[DataFrame | None] = [*self.key_checks(names)]
        for n in names:
            parts += self.table_checks(n, lengths=lengths)
        return Q.union_checks(self.spark, parts)

    def require_clean(self, names: list[str] | None = None, lengths: list[str] | None = None) -> None:
        """Raise ``StagingRefused`` when any blocking check fails (a small collect of counts)."""
        if names is None and self.raw is not None:
            self.require_single_expenses()
        found = [tuple(r) for r in self.violations(names, lengths).collect()]
        if found:
            raise StagingRefused(sorted(found))

    # ---- counts implied by the source ------------------------------------

    @cached_property
    def expected_counts(self) -> DataFrame:
        """Rows each staging table must hold, computed from the raw records in one pass each."""
        if self.raw is None:
            raise ValueError("expected counts need the raw datasets")
        r = self.raw

        def one(df: DataFrame, table: str, expr: F.Column) -> DataFrame:
            return df.agg(F.coalesce(expr, F.lit(0)).cast("long").alias("expected")).select(
                F.lit(table).alias("table_name"), "expected")

        elem = F.get(F.col("campagne_frais_details"), 0)
        non_null_amounts = sum(F.when(elem[f].isNotNull(), 1).otherwise(0) for f in S.EXPENSE_FIELDS)
        parts = [
            one(r[S.VESSELS], S.VESSELS, F.count(F.lit(1))),
            one(r[S.LICENCES], S.LICENCES, F.count(F.lit(1))),
            one(r[S.TRIPS], S.TRIPS, F.count(F.lit(1))),
            one(r[S.GRID], S.GRID, F.count(F.lit(1))),
            one(r[S.CATCHES], S.CATCHES, F.count(F.lit(1))),
            one(r[S.VESSELS], "navire_moteur", F.sum(F.coalesce(F.array_size("moteurs"), F.lit(0)))),
            one(r[S.LICENCES], "carte_pecherie_specifique",
                F.sum(F.coalesce(F.array_size("carte_pecherie_specifique_details"), F.lit(0)))),
            one(r[S.TRIPS], "campagne_frais",
                F.sum(F.when(F.array_size("campagne_frais_details") > 0, non_null_amounts).otherwise(0))),
            one(r[S.CATCHES], "capture_zone",
                F.sum(F.coalesce(F.array_size("capture_zone_details"), F.lit(0)))),
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
