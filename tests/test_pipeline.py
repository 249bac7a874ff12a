"""The layered run: load, warehouse, marts, resume, refusal and missing inputs."""

from __future__ import annotations

import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from chalut.functions.dates import as_date
from chalut.plans import pipeline
from chalut.plans.indicators import DEFAULT_REF
from chalut.plans.indicators.report import REPORT
from chalut.plans.marts import MARTS
from chalut.plans.model import Model
from chalut.plans.staging import Staging, StagingRefused
from chalut.plans.warehouse import TABLES, Warehouse
from chalut.sources.schemas import STAGING_TABLES
from chalut.sources.tables import MissingTables, TableStore
from tests.compare import assert_same_rows


def _counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


@pytest.fixture(scope="module")
def built(spark, sf0001):
    store = TableStore(spark, tempfile.mkdtemp(prefix="layers-"))
    staged = _counts(pipeline.stage_snapshot(spark, sf0001, store))
    wh = _counts(pipeline.build_warehouse(spark, store))
    marts = _counts(pipeline.build_marts(spark, store))
    return store, staged, wh, marts


def test_layer_counts_match_lazy_model(spark, sf0001, built):
    _, staged, wh, marts = built
    m = Model.from_source(spark, sf0001)
    assert staged["frais"] == 13 and staged["capture_peche"] == m.staging.catches.count()
    for name in TABLES:
        assert wh[name] == m.table(name).count(), name
    for name in MARTS:
        assert marts[name] == m.table(name).count(), name


def test_stored_tables_equal_lazy_model(spark, sf0001, built):
    store = built[0]
    m = Model.from_source(spark, sf0001)
    for name in ["fact_catch", "fact_trip", "bridge_catch_zone", "dim_vessel", "dim_person"]:
        stored = store.read("warehouse", name)
        key = pipeline.KEY_COLUMNS.get(name)
        if key:
            assert stored.where(F.col(key) == -1).count() == 1
            keys = stored.select(key).where(F.col(key) != -1)
            assert keys.distinct().count() == keys.count() and keys.where(F.col(key) <= 0).count() == 0
            stored = stored.drop(key)
        assert stored.exceptAll(m.table(name)).count() == 0, name
    for name in MARTS:
        stored = store.read("marts", name).select(*m.table(name).columns)
        assert stored.exceptAll(m.table(name)).count() == 0, name
        assert m.table(name).exceptAll(stored).count() == 0, name


def test_stored_report_equals_lazy_model(spark, sf0001, built):
    """Stored layers hold each id once; figures that rely on it are those of the sources."""
    stored, m = pipeline.stored_model(spark, built[0]), Model.from_source(spark, sf0001)
    for name in ["kpi_themes", "weight_by_zone", "catches_by_month", "catches_by_species", "trips_by_month", "catch_per_trip_by_year"]:
        table = REPORT[name]
        assert_same_rows([tuple(r) for r in table(stored, as_date(DEFAULT_REF)).collect()], [tuple(r) for r in table(m, as_date(DEFAULT_REF)).collect()], name)


def test_stored_catches_are_counted_without_a_shuffle(spark, built):
    stored = pipeline.stored_model(spark, built[0])
    for name in ["catches_by_month", "catches_by_product", "trips_by_month"]:
        plan = REPORT[name](stored, as_date(DEFAULT_REF))._jdf.queryExecution().executedPlan().toString()
        assert not re.search(r"hashpartitioning\([^)]*(capture_id|campagne_id)#", plan), name


def test_resume_from_staging_gives_same_tables(spark, built):
    store, _, wh, marts = built
    before = {n: store.read("marts", n).collect() for n in MARTS}
    resumed = pipeline.run_from_layer(spark, store, "staging").collect()
    got = {(r.layer, r.table_name): r.row_count for r in resumed}
    assert len(got) == len(TABLES) + len(MARTS)
    assert all(got[("warehouse", n)] == wh[n] for n in TABLES)
    assert all(got[("marts", n)] == marts[n] for n in MARTS)
    for n in MARTS:
        after = store.read("marts", n)
        assert after.exceptAll(spark.createDataFrame(before[n], after.schema)).count() == 0
    assert pipeline.run_from_layer(spark, store, "marts").count() == 0


def test_missing_input_fails_before_writing(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="empty-"))
    with pytest.raises(MissingTables):
        pipeline.build_warehouse(spark, store)
    with pytest.raises(MissingTables):
        pipeline.build_marts(spark, store)
    assert not os.path.exists(os.path.join(store.root, "warehouse"))


def test_refused_load_replaces_nothing(spark, odd_dir, built):
    store = built[0]
    before = store.read("staging", "campagne_peche").count()
    with pytest.raises(StagingRefused):
        pipeline.stage_snapshot(spark, odd_dir, store)
    assert store.read("staging", "campagne_peche").count() == before


@pytest.mark.parametrize("failing", ["dim_vessel", "bridge_catch_zone"])
def test_failed_build_leaves_the_old_layer(spark, built, monkeypatch, failing):
    """Whichever table fails, in the first or the second group written, readers keep all old tables."""
    store = built[0]
    before = store.manifest("warehouse")
    table = getattr(Warehouse(Staging.from_tables(spark, store.require("staging", STAGING_TABLES))), failing)
    broken = table.withColumn(table.columns[0], F.raise_error(F.lit("made up for the test")).cast(table.schema[0].dataType))
    monkeypatch.setattr(Warehouse, failing, broken)
    with pytest.raises(Exception, match="made up for the test"):
        pipeline.build_warehouse(spark, store)
    assert store.manifest("warehouse") == before
    assert {n: df.count() for n, df in store.require("warehouse", TABLES).items()} == built[2]


def test_lost_rows_stop_the_switch(spark, built, monkeypatch):
    store = built[0]
    before = store.manifest("warehouse")
    monkeypatch.setattr(Warehouse, "fact_catch", store.read("warehouse", "fact_catch").limit(5))
    with pytest.raises(pipeline.LoadCountMismatch):
        pipeline.build_warehouse(spark, store)
    assert store.manifest("warehouse") == before


def test_all_layers_in_one_go(spark, sf0001, built, tmp_path):
    found = pipeline.refresh_all_layers(spark, sf0001, TableStore(spark, str(tmp_path)))
    rows = {(r.layer, r.table_name): r.row_count for r in found.collect()}
    assert len(rows) == 55 and [layer for layer in dict.fromkeys(k[0] for k in rows)] == ["staging", "warehouse", "marts", "report"]
    for layer, counts in zip(("staging", "warehouse", "marts"), built[1:]):
        assert {t: n for (where, t), n in rows.items() if where == layer} == counts


def test_fingerprint_depends_on_counts_only(spark, sf0001):
    m = Model.from_source(spark, sf0001)
    fp = pipeline.data_fingerprint(m).collect()[0][0]
    assert len(fp) == 12 and all(c in "0123456789abcdef" for c in fp)
    import hashlib
    views = [m.wh.fact_licence, m.wh.dim_person, m.wh.dim_vessel, m.wh.dim_engine, m.wh.fact_catch,
             m.wh.bridge_catch_zone, m.marts.mart_trip_performance, m.marts.mart_trip_catch,
             m.marts.mart_trip_expense]
    text = ";".join(f"{n}={v.count()}" for n, v in zip(pipeline.FINGERPRINT_VIEWS, views))
    assert fp == hashlib.sha1(text.encode("utf-8")).hexdigest()[:12]
