"""Compare Spark results with reference SQL that DuckDB runs over the same tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

TABLES = ["effort_daily", "mpa_polygons", "mpa_points", "eez", "ecoregions", "countries",
          "country_regions", "catch_shares"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v, digits):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    return v


def _close(a, b, rel):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    return a == b


def _sort_key(t):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in t)


def rows_of(df, cols, digits=6):
    return sorted((tuple(_norm(r[c], digits) for c in cols) for r in df.collect()), key=_sort_key)


def assert_same(spark_df, folder: str, sql: str, digits: int = 6, cols=None):
    """Spark result equals the DuckDB reference query, order-insensitively."""
    cols = cols or spark_df.columns
    res = duck(folder).execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in cols]
    want = sorted((tuple(_norm(row[i], 12) for i in idx) for row in res.fetchall()), key=_sort_key)
    got = rows_of(spark_df, cols, 12)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    rel = 10.0 ** -digits
    mism = [(g, w) for g, w in zip(got, want)
            if len(g) != len(w) or not all(_close(a, b, rel) for a, b in zip(g, w))]
    assert not mism, f"{len(mism)} rows differ, e.g. {mism[:3]}"
