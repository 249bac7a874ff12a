"""Bringing the stored trips up to date from a later delivery of the whole trip dataset."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chalut.sources.editions import Editions
from chalut.sources.schemas import RAW_SCHEMAS, TRIPS

log = logging.getLogger(__name__)


def load_trips(editions: Editions, delivery: DataFrame, day: dt.date) -> DataFrame:
    """Apply a delivery dated ``day`` to the stored trips and return them.

    A stored trip has its source columns, first_loaded, last_changed and
    status: what this delivery did to it ('new', 'changed' or 'unchanged'; any
    differing value counts, NULL equals NULL). A trip missing from the delivery
    stays as it is. Rows whose campagne_id the delivery repeats go to the table
    'quarantine' and change nothing.
    """
    values = [c for c in RAW_SCHEMAS[TRIPS].names if c != "campagne_id"]
    rows = delivery.withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy("campagne_id")))
    arrived = rows.where("_rows = 1").select("campagne_id", F.struct(*values).alias("_new"))
    stored = editions.read("trips")
    if stored is None:
        stored = rows.limit(0).withColumns({c: F.lit(None).cast("date") for c in ("first_loaded", "last_changed")})
    old = stored.select("campagne_id", F.struct(*values).alias("_old"), "first_loaded", "last_changed")
    status = (F.when(F.col("_old").isNull(), "new")
              .when(F.col("_new").isNull() | F.col("_new").eqNullSafe(F.col("_old")), "unchanged").otherwise("changed"))
    both = (arrived.join(old, "campagne_id", "full")
            .withColumns({"status": status, "_now": F.coalesce("_new", "_old")}))
    trips = both.select(
        "campagne_id", *[F.col("_now")[c].alias(c) for c in values],
        F.coalesce("first_loaded", F.lit(day)).alias("first_loaded"),
        F.when(F.col("status") == "unchanged", F.col("last_changed")).otherwise(F.lit(day)).alias("last_changed"), "status")
    done = editions.publish({"trips": trips, "quarantine": rows.where("_rows > 1").drop("_rows")})
    log.info("trips of %s: %s; %s rows quarantined", day,
             dict(done["trips"].groupBy("status").count().collect()), done["quarantine"].count())
    return done["trips"]
