"""Jobs whose result SQL cannot state: checked against brute force or against other jobs."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest

from chalut import queries as q
from chalut.plans.indicators import activity, catches, economy, kpis, people
from chalut.plans.model import Model
from chalut.sources.schemas import DATASETS

REF = dt.date(2026, 6, 30)


@pytest.fixture(scope="module")
def m(spark, sf001):
    return Model.from_source(spark, sf001)


def test_approx_quartiles_rank_error(m):
    groups: dict[int, list[float]] = {}
    for r in economy.profit_by_captain_year(m).collect():
        if r.profit is not None:
            groups.setdefault(r.annee, []).append(r.profit)
    approx = {r.annee: r for r in economy.profit_quartiles_approx(m).collect()}
    assert set(approx) == set(groups)
    for year, values in groups.items():
        values.sort()
        n = len(values)
        row = approx[year]
        assert row["min"] == values[0] and row["max"] == values[-1]
        for p, got in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            below = sum(v < got for v in values)
            at_or_below = sum(v <= got for v in values)
            target = p * n
            # Some rank of the returned value lies within 1% of n (plus one position) of p·n.
            assert below - 0.01 * n - 1 <= target <= at_or_below + 0.01 * n + 1, (year, p)
            assert values[0] <= got <= values[-1]


def test_exact_quartiles_interpolate(m):
    groups: dict[int, list[float]] = {}
    for r in economy.profit_by_captain_year(m).collect():
        if r.profit is not None:
            groups.setdefault(r.annee, []).append(r.profit)

    def quantile(vals, p):
        vals = sorted(vals)
        pos = p * (len(vals) - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        return vals[lo] + (vals[hi] - vals[lo]) * (pos - lo)

    for r in economy.profit_quartiles(m).collect():
        vals = groups[r.annee]
        assert r.q1 == pytest.approx(quantile(vals, 0.25))
        assert r.median == pytest.approx(quantile(vals, 0.5))
        assert r.q3 == pytest.approx(quantile(vals, 0.75))


def test_year_on_year_matches_its_parts(m):
    rows = {r.measure: r for r in economy.year_on_year_change(m, REF).collect()}
    assert list(rows) == economy.YOY_MEASURES
    cur = economy.year_to_date_stats(m, REF).collect()[0]
    prev = economy.year_to_date_stats(m, REF, 1).collect()[0]
    assert rows["trips"].current == cur.trips and rows["trips"].previous == prev.trips
    assert rows["active_captains"].current == people.active_captains(m, REF).collect()[0][0]
    prev_day = dt.date(2025, 6, 30)
    assert rows["active_captains"].previous == people.active_captains(m, prev_day).collect()[0][0]
    r = rows["revenue"]
    assert r.change_pct == pytest.approx((r.current - r.previous) / abs(r.previous) * 100)


def test_kpi_table_agrees_with_indicators(spark, sf001):
    km = Model.from_source(spark, sf001)
    table = kpis.kpi_themes(km, REF).collect()
    assert len(table) == 40
    assert [t for t in kpis.THEMES] == list(dict.fromkeys(r.theme for r in table))
    figure = {(r.code, r.label): r for r in table}
    fresh = Model.from_source(spark, sf001)
    assert figure["active_captains", "active_captains"].value == people.active_captains(fresh, REF).collect()[0][0]
    assert figure["active_trips", "rows"].value == activity.active_trips(fresh, REF).count()
    assert figure["year_to_date_stats", "trips"].value == economy.year_to_date_stats(fresh, REF).collect()[0].trips
    top = economy.expenses_by_type(fresh).collect()[0]
    assert figure["expenses_by_type", "nature_frais"].text == top.nature_frais
    summary = catches.catch_summary(fresh).collect()[0]
    assert figure["catch_summary", "top_species"].text == summary.top_species
    for label in ("catches", "weight", "value", "price", "species"):
        assert figure["catch_summary", label].value == pytest.approx(summary[label])
    assert figure["captain_mean_age", "mean_age"].value == pytest.approx(people.captain_mean_age(fresh, REF).collect()[0].mean_age)
    assert figure["new_captains", "new_captains"].value == people.new_captains(fresh, REF).collect()[0][0]
    assert figure["zoned_catch_share", "pct"].value == pytest.approx(catches.zoned_catch_share(fresh).collect()[0].pct)
    assert figure["trip_profitability", "loss_pct"].value == pytest.approx(economy.trip_profitability(fresh).collect()[0].loss_pct)
    assert all(r.text for r in table)


def test_export_job_returns_active_trips(spark, sf001, m):
    assert q.export_active_trips_csv(spark, sf001).collect() == activity.active_trips(m).collect()


def test_sea_day_bands_are_ordered(m):
    labels = [r.group_label for r in economy.mean_expense_per_trip(m, "jours_mer").collect()]
    order = ["1 jour", "2 jours", "3 à 4 jours", "5 jours et plus", "Non renseigné"]
    assert labels == [x for x in order if x in labels]
