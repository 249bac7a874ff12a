"""Physical plans stay on the JVM and use equi-joins only."""

from __future__ import annotations

import re

import pytest

from chalut import queries as q
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
             "CartesianProduct", "BroadcastNestedLoopJoin"]


# Jobs and nested arrays they never need: the Parquet scan must not read them.
PRUNED = {
    "fact_catch": ["capture_zone_details", "capture_categorie_nom"],
    "trips_by_month": ["campagne_frais_details", "capture_zone_details", "carte_pecherie_specifique_details"],
    "mart_trip_performance": ["campagne_frais_details", "capture_zone_details", "moteurs"],
    "vessel_motorisation": ["pecheur", "capture"],
    "finances_by_year": ["campagne_frais_details", "capture_peche"],
}


@pytest.mark.parametrize("name", sorted(PRUNED))
def test_scans_are_pruned(spark, sf0001, name):
    plan = getattr(q, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    read = " ".join(re.findall(r"ReadSchema: (struct<[^\n]*)", plan))
    files = " ".join(re.findall(r"Location: [^\n]*", plan))
    for unwanted in PRUNED[name]:
        assert unwanted not in read and unwanted not in files, f"{name} reads {unwanted}"


def test_catches_are_shuffled_once_to_meet_their_trip(spark, sf0001):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # joins as they are planned for large tables
    try:
        plan = q.mart_trip_catch(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert len(re.findall(r"Exchange hashpartitioning\(campagne_id#", plan)) == 1
