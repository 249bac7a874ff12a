"""Counts, stored staging tables and landed pages when source rows repeat or are unusable."""

from __future__ import annotations

import json

import duckdb
import pytest

from chalut import queries
from chalut.oracle import oracle_queries
from chalut.plans import pipeline
from chalut.plans.staging import Staging
from chalut.sources.tables import MissingTables, TableStore
from tests.compare import assert_same_rows, duckdb_rows
from tests.rawdata import raw


def test_distinct_ids_are_counted(spark, odd_dir):
    trips, catches = (duckdb.sql(f"select count(distinct {key}) from '{odd_dir}/{name}.parquet'").fetchall()[0][0]
                      for name, key in (("campagne_peche", "campagne_id"), ("capture_peche", "capture_id")))
    total = {r.month: r.trips for r in queries.trips_by_month(spark, odd_dir).collect()}[None]
    assert total == trips
    assert queries.catch_summary(spark, odd_dir).first().catches == catches


@pytest.mark.parametrize("name", ["catches_by_product", "catch_per_effort", "rolling_year_activity", "catches_by_species", "zoned_catch_share"])
def test_repeated_rows_match_reference_sql(spark, odd_dir, name):
    got = [tuple(r) for r in getattr(queries, name)(spark, odd_dir).collect()]
    assert_same_rows(got, duckdb_rows(oracle_queries()[name], odd_dir)[1], name)


def test_expenses_are_refused_for_several_objects_only(spark, tmp_path):
    trips = [{"campagne_id": "T", "campagne_commentaire": "x" * 300, "campagne_frais_details": [{"mat": 1.0, "glace": 0.0}]}]
    staging = Staging.from_raw(spark, raw(spark, trips=trips))
    staging.require_single_expenses()
    assert pipeline.stage_table(staging, "campagne_frais", TableStore(spark, str(tmp_path))).count() == 2


def test_resuming_without_marts_fails(spark, tmp_path):
    with pytest.raises(MissingTables):
        pipeline.run_from_layer(spark, TableStore(spark, str(tmp_path)), "marts")
