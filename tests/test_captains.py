"""Captain and declaration jobs on tables with NULLs, repeated rows and repeated ids."""

from __future__ import annotations

import pytest

from chalut import queries as q
from chalut.oracle import oracle_queries
from tests.compare import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("name", ["captain_municipality_history", "municipality_activity", "captain_year_statement", "overlapping_trips", "licences_without_trips"])
def test_odd_tables(spark, odd_dir, name):
    rows = [tuple(r) for r in getattr(q, name)(spark, odd_dir).collect()]
    assert rows
    assert_same_rows(rows, duckdb_rows(oracle_queries()[name], odd_dir)[1], name)
