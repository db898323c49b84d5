"""Approximate queries stay within their stated error bounds of the exact values."""

import pytest

from tidewater import jobs
from tidewater.plans import sketches

from compare import duck


@pytest.mark.parametrize("folder", ["sf001", "sf01"])
def test_footprint_error_bounds(spark, request, folder):
    path = request.getfixturevalue(folder)
    exact = {(m, y): (n, c) for m, y, n, c in duck(path).execute(sketches.EXACT_VESSEL_FOOTPRINT_SQL).fetchall()}
    got = {(r["mmsi"], r["year"]): (r["n_rows"], r["n_cells_est"])
           for r in jobs.approx_vessel_footprint(spark, path).collect()}
    assert set(got) == set(exact)
    within5 = 0
    for k, (n, est) in got.items():
        n_exact, c = exact[k]
        assert n == n_exact
        if c < 100:
            assert est == c
        err = abs(est - c) / c
        assert err <= 0.15
        within5 += err <= 0.05
    assert within5 >= 0.95 * len(got)


@pytest.mark.parametrize("folder", ["sf001", "sf01"])
def test_quantiles_rank_error(spark, request, folder):
    path = request.getfixturevalue(folder)
    con = duck(path)
    totals = con.execute("""
        WITH u AS (SELECT *, CAST(substr(date, 1, 4) AS INTEGER) AS year FROM effort_daily
                   WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
                     AND lat_bin BETWEEN -900 AND 899 AND lon_bin BETWEEN -1800 AND 1799)
        SELECT year, SUM(fishing_hours) AS t FROM u GROUP BY year, lat_bin, lon_bin
        HAVING SUM(fishing_hours) > 0""").fetchall()
    by_year = {}
    for y, t in totals:
        by_year.setdefault(y, []).append(t)
    for r in jobs.approx_cell_hours_quantiles(spark, path).collect():
        vals = sorted(by_year[r["year"]])
        n = len(vals)
        assert r["n_cells"] == n
        for p, v in ((0.5, r["q50"]), (0.9, r["q90"]), (0.99, r["q99"])):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_country_vessels_error_bounds(spark, sf01):
    from tidewater.plans.zones import _USABLE_CELLS
    from tidewater.operators.contains import contains_sql
    sql = f"""
    WITH u AS (SELECT *, CAST(substr(date, 1, 4) AS INTEGER) AS year FROM effort_daily
               WHERE regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                 AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
                 AND lat_bin BETWEEN -900 AND 899 AND lon_bin BETWEEN -1800 AND 1799 AND mmsi IS NOT NULL),
    c AS (SELECT DISTINCT m.lat_bin, m.lon_bin, e.iso_ter1 AS iso3
          FROM {contains_sql(_USABLE_CELLS, "SELECT fid, geom FROM eez")} m JOIN eez e USING (fid)
          WHERE e.iso_ter1 IS NOT NULL)
    SELECT iso3, year, COUNT(DISTINCT mmsi) FROM u JOIN c USING (lat_bin, lon_bin) GROUP BY ALL"""
    exact = {(a, b): n for a, b, n in duck(sf01).execute(sql).fetchall()}
    got = {(r["iso3"], r["year"]): r["n_vessels_est"] for r in jobs.approx_vessels_by_country_year(spark, sf01).collect()}
    assert set(got) == set(exact)
    errs = [abs(got[k] - exact[k]) / exact[k] for k in exact]
    assert max(errs) <= 0.15
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)
