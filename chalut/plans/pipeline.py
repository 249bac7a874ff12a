"""The layered run: stage the sources, build the warehouse, build the marts.

Each step resolves all of its inputs first, writes all of its tables, verifies their
counts and only then switches the layer to them. A failed step leaves its layer as
it was and stops the later ones. Row counts are returned as small DataFrames.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalut.functions.dates import as_date
from chalut.operators.keys import left_lookup
from chalut.plans import checks
from chalut.plans.indicators import DEFAULT_REF, economy
from chalut.plans.indicators.report import REPORT
from chalut.plans.marts import MARTS, Marts
from chalut.plans.model import Model
from chalut.plans.staging import Staging
from chalut.plans.warehouse import DIMENSIONS, TABLES, Warehouse
from chalut.sources import schemas as S
from chalut.sources.editions import Editions
from chalut.sources.schemas import STAGING_TABLES
from chalut.sources.tables import Replacement, TableStore

log = logging.getLogger(__name__)

# Warehouse tables the marts read; all must exist before a mart is replaced.
MART_INPUTS = ["dim_calendar", "dim_municipality", "dim_person", "dim_licence", "dim_vessel",
               "dim_engine", "dim_species", "fact_licence", "fact_trip", "fact_catch", "fact_expense"]
KEY_COLUMNS = {"dim_municipality": None, "dim_calendar": None, "dim_grid_cell": None,
               "dim_person": "personne_key", "dim_licence": "carte_key", "dim_vessel": "navire_key",
               "dim_engine": "moteur_key", "dim_species": "espece_key",
               "dim_technique": "technique_key", "dim_fishing_zone": "zone_peche_key",
               "dim_fishery": "pecherie_key"}


class LoadCountMismatch(RuntimeError):
    """Stored staging counts differ from the counts implied by the source."""


def _counts(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).cast("long").alias("row_count"))
             .select(F.lit(n).alias("table_name"), "row_count") for n, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


class StoredWarehouse(Warehouse):
    """A warehouse whose tables are read from a store instead of built from staging."""

    unique_ids = True  # it was built from a staging layer that is refused when an id repeats

    def __init__(self, spark: SparkSession, tables: dict[str, DataFrame],
                 staging: Staging | None = None):
        self.spark = spark
        self.staging = staging
        self._stored = {}
        for name, df in tables.items():
            key = KEY_COLUMNS.get(name)
            self._stored[name] = df.drop(key) if key else df

    @property
    def _trip_base(self) -> DataFrame:
        t = self._stored["fact_trip"]
        lic = self._stored["fact_licence"].select(F.col("carte_id").alias("_carte"), "capitaine_id")
        return left_lookup(t, lic, "carte_id", "_carte", "campagne_id", self.unique_ids).drop("_carte")

    @property
    def _catch_grain(self) -> DataFrame:
        return self._stored["fact_catch"].select(
            "capture_id", "campagne_id", "species_code", "species_product", "technique",
            "transformation", "unknown_technique", "capture_nombre", "capture_poids_entier_total",
            "capture_poids_transf_total", "capture_valeurxpf")

    @property
    def zone_links(self) -> DataFrame:
        return self._stored["bridge_catch_zone"].select("capture_id", "zone_peche_id")

    @property
    def zoned_catches(self) -> DataFrame:
        return self._stored["bridge_catch_zone"].groupBy("capture_id").agg(
            F.collect_list("zone_peche_id").alias("_zones"))

    @property
    def _expense_rows(self) -> DataFrame:
        return self._stored["fact_expense"].select("campagne_id", "frais_id", "libelle", "montant")


def _stored_property(name: str):
    return property(lambda self: self._stored[name])


for _name in TABLES:
    setattr(StoredWarehouse, _name, _stored_property(_name))


def require_counts(staging: Staging, stored: dict[str, DataFrame]) -> None:
    """Raise ``LoadCountMismatch`` when a stored table lacks or repeats rows of the source."""
    bad = checks.load_count_check(staging, stored).where(~F.col("ok")).collect()
    if bad:
        raise LoadCountMismatch(f"stored counts differ from the source: {bad}")


def stage_table(staging: Staging, name: str, store: TableStore) -> DataFrame:
    """Store one accepted staging table and return what was stored, its row count checked."""
    new = Replacement(store, "staging")
    stored = new.write({name: staging.table(name)})
    require_counts(staging, stored)
    new.switch()
    return stored[name]


def stage_snapshot(spark: SparkSession, source: str, store: TableStore,
                   fmt: str = "parquet") -> DataFrame:
    """Load the five datasets into the staging layer, refusing the load on any blocking violation."""
    return load_staging(Staging.from_source(spark, source, fmt), store)


def load_staging(staging: Staging, store: TableStore) -> DataFrame:
    """Store all staging tables built from raw datasets, refusing the load on any blocking violation."""
    staging.require_clean()
    new = Replacement(store, "staging")
    stored = new.write(staging.tables)
    require_counts(staging, stored)
    new.switch()
    return _counts(stored)


def require_parents(stored: dict[str, DataFrame], of: dict[str, DataFrame], pairs: dict[str, str]) -> None:
    """Raise ``LoadCountMismatch`` when a stored table has another number of rows than the one it is made of, row by row."""
    counts = {name: n for name, n in _counts({name: stored[name] for name in pairs} | {f"{name} source": of[parent] for name, parent in pairs.items()}).collect()}
    bad = {name: (counts[name], counts[f"{name} source"]) for name in pairs if counts[name] != counts[f"{name} source"]}
    if bad:
        raise LoadCountMismatch(f"rows stored and rows of the source: {bad}")


def _log_rows(title: str, df: DataFrame) -> None:
    for row in df.collect():
        log.info("%s: %s", title, row.asDict())


def build_warehouse(spark: SparkSession, store: TableStore, log_checks: bool = True) -> DataFrame:
    """Rebuild all 17 warehouse tables from the stored staging layer."""
    staging = Staging.from_tables(spark, store.require("staging", STAGING_TABLES))
    wh = Warehouse(staging)
    keyed = wh.keyed_dimensions()
    first = {name: keyed[name] for name in DIMENSIONS} | {"fact_trip": wh.fact_trip}
    new = Replacement(store, "warehouse")
    stored = new.write(first)
    wh.fact_trip = stored["fact_trip"]  # catches and expenses inherit their keys from it
    stored |= new.write({name: wh.table(name) for name in TABLES if name not in first})
    require_parents(stored, staging.tables, {"fact_licence": S.LICENCES, "fact_trip": S.TRIPS, "fact_catch": S.CATCHES, "fact_expense": "campagne_frais"})
    new.switch()
    if log_checks:
        m = Model(staging, StoredWarehouse(spark, stored, staging))
        _log_rows("unknown rates", checks.unknown_rates(m))
        _log_rows("missed technique lookups", checks.missed_technique_lookups(m))
        _log_rows("grain and weights", checks.grain_and_weight_checks(m))
        _log_rows("licence revenue gaps",
                  economy.licence_revenue_reconciliation(m).agg(F.count(F.lit(1)).alias("licences")))
    return _counts({name: stored[name] for name in TABLES})


def build_marts(spark: SparkSession, store: TableStore, log_checks: bool = True) -> DataFrame:
    """Rebuild the three trip marts from the stored warehouse."""
    wh = StoredWarehouse(spark, store.require("warehouse", MART_INPUTS))
    marts = Marts(wh)
    # Marts are laid out by start year, so year-filtered report reads prune files.
    new = Replacement(store, "marts")
    stored = new.write({name: marts.table(name) for name in MARTS}, partition_by={name: ["annee"] for name in MARTS})
    require_parents(stored, {n: wh.table(n) for n in MART_INPUTS}, {"mart_trip_performance": "fact_trip", "mart_trip_expense": "fact_expense"})
    new.switch()
    if log_checks:
        m = Model(None, wh, _StoredMarts({n: _in_mart_order(df, n, marts) for n, df in stored.items()}))
        _log_rows("profit identity gaps",
                  economy.profit_identity_gaps(m).agg(F.count(F.lit(1)).alias("trips")))
        _log_rows("layer reconciliation", checks.layer_reconciliation(m))
    return _counts(stored)


def _in_mart_order(df: DataFrame, name: str, marts: Marts) -> DataFrame:
    """A stored mart with its columns back in declared order (the partition column moves last)."""
    return df.select(*marts.table(name).columns)


class _StoredMarts:
    def __init__(self, tables: dict[str, DataFrame]):
        self._t = tables

    def table(self, name: str) -> DataFrame:
        return self._t[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in MARTS:
            return self._t[name]
        raise AttributeError(name)


RESUME_STEPS = {"staging": ["warehouse", "marts"], "warehouse": ["marts"], "marts": []}


def stored_model(spark: SparkSession, store: TableStore) -> Model:
    """The model over stored staging, warehouse and mart tables; raises when one is missing."""
    staging = Staging.from_tables(spark, store.require("staging", STAGING_TABLES))
    wh = StoredWarehouse(spark, store.require("warehouse", TABLES), staging)
    marts = Marts(wh)
    return Model(staging, wh, _StoredMarts({n: _in_mart_order(df, n, marts) for n, df in store.require("marts", MARTS).items()}))


def publish_report(spark: SparkSession, store: TableStore, ref: dt.date | str = DEFAULT_REF) -> DataFrame:
    """Compute every report table at ``ref`` from the stored layers and publish them as one edition.

    Readers of ``Editions(spark, <store>/report)`` see the last whole edition
    until the new one is complete. Its table ``state`` holds the reference date and
    the fingerprint of the layers. Returns (table_name, row_count).
    """
    m, ref = stored_model(spark, store), as_date(ref)
    state = data_fingerprint(m).select(F.lit(ref).alias("ref"), "fingerprint")
    editions = Editions(spark, os.path.join(store.root, "report"))
    tables = editions.publish({name: table(m, ref) for name, table in REPORT.items()} | {"state": state})
    return _counts({name: tables[name] for name in REPORT})


def refresh_report(spark: SparkSession, store: TableStore, ref: dt.date | str = DEFAULT_REF) -> DataFrame:
    """Publish the report anew if the layers or the reference date differ from those of the last edition.

    Meant to be called again and again: without a change it only computes the
    fingerprint. When a publication fails, its error is raised, the last report
    stays and the next call tries again. Returns one row (ref, fingerprint, published).
    """
    now = data_fingerprint(stored_model(spark, store)).select(F.lit(as_date(ref)).alias("ref"), "fingerprint").first()
    last = Editions(spark, os.path.join(store.root, "report")).read("state")
    changed = last is None or last.first() != now
    if changed:
        publish_report(spark, store, ref)
    return spark.createDataFrame([(*now, changed)], "ref date, fingerprint string, published boolean")


def refresh_all_layers(spark: SparkSession, source: str, store: TableStore, ref: dt.date | str = DEFAULT_REF, fmt: str = "parquet") -> DataFrame:
    """Rebuild staging, warehouse, marts and report from the five datasets, each layer replaced whole or not at all.

    A failure leaves the failed layer and all later ones as they were; the layers
    before it have their new tables, and ``run_from_layer`` can go on from there.
    Returns (layer, table_name, row_count).
    """
    built = {"staging": stage_snapshot(spark, source, store, fmt), "warehouse": build_warehouse(spark, store),
             "marts": build_marts(spark, store), "report": publish_report(spark, store, ref)}
    return reduce(lambda a, b: a.unionByName(b), [df.select(F.lit(layer).alias("layer"), "table_name", "row_count") for layer, df in built.items()])


def run_from_layer(spark: SparkSession, store: TableStore, start: str = "staging") -> DataFrame:
    """Resume from a stored layer, rebuild every later layer in order and publish the report anew.

    Returns (layer, table_name, row_count) for each layer table rewritten;
    starting from the marts rewrites none of them.
    """
    if start not in RESUME_STEPS:
        raise ValueError(f"start must be one of {list(RESUME_STEPS)}")
    results = []
    for layer in RESUME_STEPS[start]:
        built = build_warehouse(spark, store) if layer == "warehouse" else build_marts(spark, store)
        results.append(built.select(F.lit(layer).alias("layer"), "table_name", "row_count"))
    publish_report(spark, store)
    if not results:
        return spark.createDataFrame([], "layer string, table_name string, row_count bigint")
    return reduce(lambda a, b: a.unionByName(b), results)


# The nine reporting views whose row counts make the fingerprint, in order.
FINGERPRINT_VIEWS = ["cartes", "personnes", "navires", "moteurs", "captures", "zones", "campagnes",
                     "captures_campagne", "frais"]


def data_fingerprint(m: Model) -> DataFrame:
    """First 12 hex digits of the SHA-1 of 'view=count;...' over the nine reporting views.

    Stored marts and links are counted as they are. Those not built yet are counted by their keys, without building them.
    """
    grain = m.wh._catch_grain
    if isinstance(m.marts, _StoredMarts):
        links, trip_catches = m.wh.zone_links, m.marts.mart_trip_catch
    else:
        links = m.wh.zone_links.distinct()
        trip_catches = grain.where(F.col("campagne_id").isNotNull()).select("campagne_id", "species_code", "species_product").distinct()
    views = {
        "cartes": m.wh.fact_licence, "personnes": m.wh.dim_person, "navires": m.wh.dim_vessel,
        "moteurs": m.wh.dim_engine, "captures": grain, "zones": links,
        "campagnes": m.wh.fact_trip, "captures_campagne": trip_catches,
        "frais": m.wh._expense_rows}
    parts = [views[v].agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(i).alias("ord"), F.concat(F.lit(v + "="), F.col("n").cast("string")).alias("txt"))
        for i, v in enumerate(FINGERPRINT_VIEWS)]
    allc = reduce(lambda a, b: a.unionByName(b), parts)
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("ord", "txt"))),
                                    lambda x: x["txt"]), ";")
    return allc.agg(F.substring(F.sha1(F.encode(text, "UTF-8")), 1, 12).alias("fingerprint"))
