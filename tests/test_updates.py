"""Updating the stored warehouse from a later delivery, and publishing the report only after a change."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from chalut.plans import pipeline
from chalut.plans.updates import BUSINESS_KEYS, SURROGATE_KEYS, accept_delivery, changes_of, differing_keys, differing_rows, update_warehouse
from chalut.plans.warehouse import TABLES, Warehouse
from chalut.sources.editions import Editions
from chalut.sources.raw import dataset_path, read_all
from chalut.sources.schemas import CATCHES, DATASETS, LICENCES, STAGED, VESSELS
from chalut.sources.tables import TableStore

DAY = dt.date(2026, 12, 31)


def write(tables, to):
    for name, rows in tables.items():
        rows.write.parquet(dataset_path(to, name))
    return to


@pytest.fixture(scope="module")
def deliveries(spark, odd_dir, tmp_path_factory):
    """An early and a later delivery, made from the odd tables for the test; each has rows that the other lacks."""
    base = str(tmp_path_factory.mktemp("deliveries"))
    accept_delivery(spark, odd_dir, f"{base}/accepted")
    tables = read_all(spark, f"{base}/accepted")
    part = F.pmod(F.crc32("capture_id"), F.lit(10))
    early = tables | {CATCHES: tables[CATCHES].where(part > 0), VESSELS: tables[VESSELS].withColumn("materiau", F.lit("made up"))}
    later = tables | {CATCHES: tables[CATCHES].where(part < 9)}
    return base, write(early, f"{base}/early"), write(later, f"{base}/later")


@pytest.fixture(scope="module")
def updated(spark, deliveries):
    base, early, later = deliveries
    store = TableStore(spark, f"{base}/updated")
    pipeline.stage_snapshot(spark, early, store)
    pipeline.build_warehouse(spark, store, log_checks=False)
    before = store.require("warehouse", TABLES)
    pipeline.stage_snapshot(spark, later, store)
    return store, before, {r.table_name: r for r in update_warehouse(spark, store, DAY).collect()}


def test_unusable_rows_are_quarantined(spark, odd_dir, tmp_path):
    quarantine = accept_delivery(spark, odd_dir, str(tmp_path)).collect()
    left, raw = {}, read_all(spark, odd_dir)
    for name in DATASETS:
        rows, key = [r.asDict(recursive=True) for r in raw[name].collect()], STAGED[name].key[0]
        ids = [r[key] for r in rows]
        once = {i for i in set(ids) if ids.count(i) == 1} if len(ids) < 5000 else {i for i, n in raw[name].groupBy(key).count().collect() if n == 1}
        refs = [(ref.column, left[ref.parent]) for ref in STAGED[name].references]
        left[name] = {r[key] for r in rows if r[key] in once and all(r[c] is None or r[c] in parents for c, parents in refs)}
        stored = [r[0] for r in spark.read.parquet(dataset_path(str(tmp_path), name)).select(key).collect()]
        refused = [r for r in quarantine if r.dataset == name]
        assert sorted(stored, key=str) == sorted(left[name], key=str) and len(stored) + len(refused) == len(rows)
        assert all(str(json.loads(r.record).get(key)) == str(r.id) for r in refused)
    assert {r.reason for r in quarantine if r.dataset == LICENCES} == {"repeated id", "carte_autorisation_navire_id names no row"}


def test_update_equals_rebuild(spark, deliveries, updated):
    store, before, counts = updated
    rebuilt = TableStore(spark, f"{deliveries[0]}/rebuilt")
    pipeline.stage_snapshot(spark, deliveries[2], rebuilt)
    pipeline.build_warehouse(spark, rebuilt, log_checks=False)
    for name in TABLES:
        surrogate = SURROGATE_KEYS.get(name, "")
        got, want = store.read("warehouse", name), rebuilt.read("warehouse", name)
        assert got.columns == want.columns, name
        assert got.drop(surrogate).exceptAll(want.drop(surrogate)).count() == 0, name
        assert got.count() == want.count() == counts[name].added + counts[name].changed + counts[name].unchanged, name
        assert before[name].count() == counts[name].removed + counts[name].changed + counts[name].unchanged, name
    assert counts["fact_catch"].added and counts["fact_catch"].removed and counts["dim_vessel"].changed
    assert counts["dim_calendar"].added == counts["fact_trip"].changed == 0


def test_surrogate_keys_stay(updated):
    store, before, _ = updated
    for name, surrogate in SURROGATE_KEYS.items():
        old = {tuple(r)[1:]: r[0] for r in before[name].select(surrogate, *BUSINESS_KEYS[name]).collect()}
        new = {tuple(r)[1:]: r[0] for r in store.read("warehouse", name).select(surrogate, *BUSINESS_KEYS[name]).collect()}
        assert all(new[key] == old[key] for key in old.keys() & new.keys()), name
        assert len(set(new.values())) == len(new) and all(new[key] > max(old.values()) for key in new.keys() - old.keys()), name


def test_changes_keep_their_load_date(updated):
    store, _, counts = updated
    found = {(r.change, r.loaded_on): r["count"] for r in changes_of(store, "fact_catch").groupBy("change", "loaded_on").count().collect()}
    assert found == {("added", DAY): counts["fact_catch"].added, ("removed", DAY): counts["fact_catch"].removed}
    assert changes_of(store, "dim_calendar") is None


def test_repeated_and_failed_updates_change_nothing(spark, updated, monkeypatch):
    store = updated[0]
    before = store.manifest("warehouse")
    again = update_warehouse(spark, store, DAY)
    assert again.where("added + changed + removed > 0").count() == 0 and store.manifest("warehouse") == before
    broken = store.read("warehouse", "bridge_catch_zone").withColumn("capture_id", F.raise_error(F.lit("made up for the test")).cast("string"))
    monkeypatch.setattr(Warehouse, "bridge_catch_zone", broken)
    with pytest.raises(Exception, match="made up for the test"):
        update_warehouse(spark, store, DAY)
    assert store.manifest("warehouse") == before


def test_report_is_published_after_changes_only(spark, updated, monkeypatch):
    store = updated[0]
    pipeline.build_marts(spark, store, log_checks=False)
    few = {name: pipeline.REPORT[name] for name in ("kpi_themes", "trips_by_month")}
    monkeypatch.setattr(pipeline, "REPORT", few)

    def published(ref):
        return pipeline.refresh_report(spark, store, ref).first().published

    report = Editions(spark, f"{store.root}/report")
    assert published("2026-06-30") and not published("2026-06-30")
    first = report.read("trips_by_month").inputFiles()
    monkeypatch.setattr(pipeline, "REPORT", few | {"broken": lambda m, ref: m.wh.fact_trip.select(F.raise_error(F.lit("made up for the test")).alias("x"))})
    with pytest.raises(Exception, match="made up for the test"):
        published("2026-07-01")
    assert report.read("trips_by_month").inputFiles() == first
    monkeypatch.setattr(pipeline, "REPORT", few)
    assert published("2026-07-01") and not published("2026-07-01")
    assert report.read("trips_by_month").inputFiles() != first
    assert report.read("state").first().ref == dt.date(2026, 7, 1)


def test_tables_are_compared_by_keys_and_hashes(spark):
    columns = "capture_id string, zone_peche_id string, nb_zones int, facteur double"
    old = spark.createDataFrame([("a", "z", 1, None), ("b", "z", None, 1.0), ("c", "z", 1, 1.0), (None, "z", 2, 0.5)], columns)
    new = spark.createDataFrame([("a", "z", None, 1.0), ("b", "z", None, 1.0), ("d", "z", 1, 1.0), (None, "z", 2, 0.25)], columns)
    keys = differing_keys("bridge_catch_zone", old, new)
    found = differing_rows("bridge_catch_zone", old, new, keys, DAY).drop("loaded_on").collect()
    assert {tuple(r) for r in found} == {("a", "z", None, 1.0, "changed"), ("c", "z", 1, 1.0, "removed"), ("d", "z", 1, 1.0, "added"), (None, "z", 2, 0.25, "changed")}
    plan = keys._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and plan.count("Aggregate") == 1
