"""Compare a Spark result with DuckDB SQL over the same source tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

SOURCE_TABLES = ["navire_peche_anonymise", "pecheur_anonymise", "campagne_peche", "capture_peche",
                 "carroyage_peche", "landing_pages"]


def duckdb_rows(sql: str, source: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in SOURCE_TABLES:
        path = os.path.join(source, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v
    if hasattr(v, "__float__") and not isinstance(v, (int, bool, dt.date)):
        return float(v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 4):.4f}"))
        else:
            out.append((1, str(v)))
    return out


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(spark_rows: list[tuple], duck_rows: list[tuple], label: str = "") -> None:
    """Multiset equality with float tolerance."""
    a = sorted(([_norm(v) for v in r] for r in spark_rows), key=_sort_key)
    b = sorted(([_norm(v) for v in r] for r in duck_rows), key=_sort_key)
    assert len(a) == len(b), f"{label}: {len(a)} Spark rows vs {len(b)} DuckDB rows"
    for i, (x, y) in enumerate(zip(a, b)):
        assert len(x) == len(y), f"{label}: row widths differ"
        if not all(_close(p, q) for p, q in zip(x, y)):
            raise AssertionError(f"{label}: row {i} differs\n spark={x}\n duck ={y}")
