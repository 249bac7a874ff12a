"""Bringing the stored warehouse up to date from a new delivery of the five datasets.

A delivery is first freed of rows that cannot be told apart or that name an absent
parent (``accept_delivery``). Once it is staged, ``update_warehouse`` compares each
warehouse table with its stored rows, stores what differs and replaces only the
tables in which something does.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalut.operators.keys import UNKNOWN, left_lookup
from chalut.plans.staging import Staging
from chalut.plans.warehouse import DIMENSIONS, TABLES, Warehouse
from chalut.sources.raw import dataset_path, read_all
from chalut.sources.schemas import DATASETS, STAGED, STAGING_TABLES
from chalut.sources.tables import Replacement, TableStore

log = logging.getLogger(__name__)

# What identifies a row of each warehouse table, and the surrogate key of those that have one.
BUSINESS_KEYS = {
    "dim_calendar": ["temps_key"], "dim_municipality": ["commune"], "dim_person": ["personne_id"], "dim_licence": ["carte_id"],
    "dim_vessel": ["navire_id"], "dim_engine": ["moteur_id"], "dim_species": ["categorie_code", "produit"],
    "dim_technique": ["technique", "transformation"], "dim_fishing_zone": ["zone_peche_id"], "dim_grid_cell": ["carroyage_id"],
    "dim_fishery": ["code"], "fact_licence": ["carte_id"], "fact_trip": ["campagne_id"], "fact_catch": ["capture_id"],
    "fact_expense": ["campagne_id", "frais_id"], "bridge_catch_zone": ["capture_id", "zone_peche_id"], "bridge_licence_fishery": ["carte_id", "code"]}
SURROGATE_KEYS = {"dim_municipality": "commune_key", "dim_person": "personne_key", "dim_licence": "carte_key", "dim_vessel": "navire_key",
                  "dim_engine": "moteur_key", "dim_species": "espece_key", "dim_technique": "technique_key",
                  "dim_fishing_zone": "zone_peche_key", "dim_fishery": "pecherie_key"}


def accept_delivery(spark: SparkSession, source: str, to: str) -> DataFrame:
    """Copy the five datasets to ``to`` without unusable rows; return those, as stored in ``to``/quarantine.

    A row is unusable when its dataset repeats its id (all rows of that id go), or
    when it names a vessel, licence or trip of which no row is left. A NULL reference
    is none. Quarantined rows have the columns dataset, id, reason and record (JSON).
    The ids found unusable stay in ``to``/unusable.
    """
    raw, refused = read_all(spark, source), []

    def stored(rows: DataFrame, *path: str) -> DataFrame:
        rows.write.option("compression", "zstd").parquet(os.path.join(to, *path))
        return spark.read.parquet(os.path.join(to, *path))

    for name in DATASETS:
        rows, key = raw[name], STAGED[name].key[0]
        # Unusable ids are looked for on their own and stored: as long as they are few, whole rows need no shuffle to be told apart.
        again = stored(rows.groupBy(F.col(key).alias("_again")).count().where("count > 1").select("_again", F.lit("repeated id").alias("_reason")),
                       "unusable", name, "repeated")
        rows = rows.join(again, F.col(key).eqNullSafe(F.col("_again")), "left").drop("_again")
        for ref in STAGED[name].references:
            parents = spark.read.parquet(dataset_path(to, ref.parent)).select(F.col(ref.parent_column).alias("_parent"))
            named = raw[name].select(F.col(ref.column).alias("_parent")).where("_parent is not null").distinct()
            absent = stored(named.join(parents, "_parent", "left_anti").withColumn("_absent", F.lit(True)), "unusable", name, ref.column)
            dangling = F.when(F.col("_absent"), F.concat(F.lit(ref.column), F.lit(" names no row")))
            rows = left_lookup(rows, absent, ref.column, "_parent", key).withColumn("_reason", F.coalesce("_reason", dangling)).drop("_parent", "_absent")
        rows.where("_reason is null").drop("_reason").write.option("compression", "zstd").parquet(dataset_path(to, name))
        refused.append(rows.where("_reason is not null").select(
            F.lit(name).alias("dataset"), F.col(key).cast("string").alias("id"), F.col("_reason").alias("reason"), F.to_json(F.struct(*raw[name].columns)).alias("record")))
    reduce(DataFrame.unionByName, refused).write.parquet(os.path.join(to, "quarantine"))
    quarantine = spark.read.parquet(os.path.join(to, "quarantine"))
    log.info("quarantined: %s", quarantine.groupBy("dataset", "reason").count().collect())
    return quarantine


def _by_key(name: str, rows: DataFrame) -> DataFrame:
    """Add ``_key``, the row's business key as one value; the unknown member has a key of its own."""
    surrogate = SURROGATE_KEYS.get(name)
    unknown = F.col(surrogate) == UNKNOWN if surrogate else F.lit(False)
    return rows.withColumn("_key", F.struct(*BUSINESS_KEYS[name], unknown.alias("unknown")))


def differences(name: str, old: DataFrame, new: DataFrame, day: dt.date) -> DataFrame:
    """Rows of ``new`` that ``old`` lacks or has otherwise, and rows that only ``old`` has.

    Columns: those of ``old``, change ('added', 'changed' or 'removed') and
    loaded_on. NULL equals NULL, and surrogate keys are not compared: a row that
    stays keeps its own, and added rows get larger ones than any before.
    """
    surrogate = SURROGATE_KEYS.get(name)
    values = [c for c in old.columns if c != surrogate]
    before = _by_key(name, old).select("_key", F.struct(*values).alias("_old"), *([F.col(surrogate).alias("_kept")] if surrogate else []))
    now = _by_key(name, new).select("_key", F.struct(*values).alias("_new"))
    change = (F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed")
              .when(~F.col("_old").eqNullSafe(F.col("_new")), "changed"))
    both = before.join(now, "_key", "full").withColumn("change", change).where("change is not null")
    row = F.coalesce("_new", "_old")
    columns = {c: row[c] for c in values}
    if surrogate:
        last = old.agg(F.greatest(F.max(surrogate), F.lit(0))).first()[0]
        columns[surrogate] = F.coalesce("_kept", F.monotonically_increasing_id() + F.lit(last + 1))
    return both.select(*[columns[c].alias(c) for c in old.columns], "change", F.lit(day).alias("loaded_on"))


def differing_keys(name: str, old: DataFrame, new: DataFrame) -> DataFrame:
    """Business keys (``_key``) under which two stored tables without surrogate keys differ, and the change of each.

    Rows are compared by a 64-bit hash of their values, so that only keys and
    hashes are shuffled. NULL equals NULL and nothing else.
    """
    row = F.xxhash64(*old.columns, *[F.col(c).isNull() for c in old.columns])
    nothing = F.lit(None).cast("long")
    both = _by_key(name, old).select("_key", row.alias("_old"), nothing.alias("_new")).unionByName(
        _by_key(name, new).select("_key", nothing.alias("_old"), row.alias("_new")))
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").when(F.col("_old") != F.col("_new"), "changed")
    return both.groupBy("_key").agg(F.max("_old").alias("_old"), F.max("_new").alias("_new")).select("_key", change.alias("change")).where("change is not null")


def differing_rows(name: str, old: DataFrame, new: DataFrame, keys: DataFrame, day: dt.date) -> DataFrame:
    """The rows under ``differing_keys``, with the columns of ``differences``."""
    rows = _by_key(name, new).join(keys.where("change <> 'removed'"), "_key").unionByName(_by_key(name, old).join(keys.where("change = 'removed'"), "_key"))
    return rows.select(*old.columns, "change", F.lit(day).alias("loaded_on"))


def applied(name: str, old: DataFrame, changes: DataFrame) -> DataFrame:
    """``old`` with the differences carried out."""
    gone = _by_key(name, changes.where("change <> 'added'")).select("_key")
    return _by_key(name, old).join(gone, "_key", "left_anti").select(old.columns).unionByName(changes.where("change <> 'removed'").select(old.columns))


def update_warehouse(spark: SparkSession, store: TableStore, day: dt.date) -> DataFrame:
    """Bring the stored warehouse to the state of the stored staging layer.

    Afterwards the tables equal those of a rebuild, surrogate keys aside. All of
    them are switched at once; a failure before that leaves the warehouse as it
    was, and an update without differences switches no table. What an update added, changed
    and removed stays in the warehouse with its load date (``changes_of``).
    Returns (table_name, added, changed, removed, unchanged).
    """
    old = store.require("warehouse", TABLES)
    wh = Warehouse(Staging.from_tables(spark, store.require("staging", STAGING_TABLES)))
    new, edition = Replacement(store, "warehouse"), store.manifest("warehouse")[0] + 1
    counts, current = {}, []

    def update(tables: dict[str, DataFrame]) -> None:
        logs = {name: f"{name}_changes_{edition}" for name in tables}
        # Without surrogate keys to keep, the table as built is the updated one: it is built once, and compared as stored.
        built = new.write({name: df for name, df in tables.items() if name not in SURROGATE_KEYS})
        keys = new.write({f"{name}_keys": differing_keys(name, old[name], df) for name, df in built.items()})
        changes = new.write({logs[name]: differing_rows(name, old[name], built[name], keys[f"{name}_keys"], day) if name in built
                             else differences(name, old[name], df, day) for name, df in tables.items()})
        found = [changes[logs[name]].groupBy("change").count().select(F.lit(name).alias("name"), "change", "count") for name in tables]
        counts.update({(r.name, r.change): r["count"] for r in reduce(DataFrame.unionByName, found).collect()})
        differing = [name for name in tables if any(table == name for table, _ in counts)]
        new.write({name: applied(name, old[name], changes[logs[name]]) for name in differing if name not in built})
        current.extend(differing + [logs[name] for name in differing])

    keyed = wh.keyed_dimensions()
    update({name: keyed[name] for name in DIMENSIONS} | {"fact_trip": wh.fact_trip})
    wh.fact_trip = new.read("fact_trip")  # catches and expenses inherit their keys from it
    update({name: wh.table(name) for name in TABLES if name not in DIMENSIONS and name != "fact_trip"})
    if current:
        new.switch(current)
    rows = []
    for name in TABLES:
        added, changed, removed = (counts.get((name, change), 0) for change in ("added", "changed", "removed"))
        rows.append((name, added, changed, removed, old[name].count() - changed - removed))
    return spark.createDataFrame(rows, "table_name string, added long, changed long, removed long, unchanged long")


def changes_of(store: TableStore, name: str) -> DataFrame | None:
    """Every row that updates added to, changed in or removed from a warehouse table, with its load date; None before the first."""
    logs = [table for table in store.manifest("warehouse")[1] if table.startswith(f"{name}_changes_")]
    return reduce(DataFrame.unionByName, store.require("warehouse", logs).values()) if logs else None
