"""Reserve, cohort, zone-membership and layer jobs against their DuckDB reference queries."""

import pytest

from tidewater import jobs

from compare import assert_same


def test_ingest_reconciles(spark, odd):
    from tidewater.sources import effort as src
    from tidewater.session import run_dir
    raw = spark.read.parquet(f"{odd}/effort_daily.parquet")
    out = run_dir(spark, "ingest_test")
    counts = src.ingest_effort(raw.select(*[raw[c].cast("string") for c in src.RAW_SCHEMA.fieldNames()]), out)
    assert counts["read"] == raw.count()
    again = src.ingest_effort(raw.select(*[raw[c].cast("string") for c in src.RAW_SCHEMA.fieldNames()]), out)
    assert again == counts
    q = spark.read.parquet(f"{out}/quarantine")
    assert q.filter(q.reason.isNull()).count() == 0


def _zone_keys(spark, folder):
    return [(r["iso3"], r["eco_fid"], r["area_km2"]) for r in jobs._zones(spark, folder).collect()]


def _membership_sql():
    from tidewater.operators.contains import contains_sql
    from tidewater.plans.zones import _USABLE_CELLS
    return f"""
    WITH ez AS {contains_sql(_USABLE_CELLS, "SELECT fid, geom FROM eez")},
    ec AS {contains_sql(_USABLE_CELLS, "SELECT fid, geom FROM ecoregions")}
    SELECT DISTINCT ez.lat_bin, ez.lon_bin, e.iso_ter1 AS iso3, ec.fid AS eco_fid
    FROM ez JOIN ec USING (lat_bin, lon_bin) JOIN eez e ON e.fid = ez.fid
    JOIN zk ON zk.iso3 = e.iso_ter1 AND zk.eco_fid = ec.fid"""


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_zone_monthly_effort_membership(spark, request, folder):
    from compare import duck
    path = request.getfixturevalue(folder)
    con = duck(path)
    con.execute("CREATE TABLE zk (iso3 VARCHAR, eco_fid BIGINT, area_km2 DOUBLE)")
    con.executemany("INSERT INTO zk VALUES (?, ?, ?)", _zone_keys(spark, path))
    want = con.execute(f"""
        WITH m AS ({_membership_sql()}),
        u AS (SELECT *, CAST(substr(date, 1, 4) AS INTEGER) AS year, CAST(substr(date, 6, 2) AS INTEGER) AS month
              FROM effort_daily WHERE regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                AND try_strptime(date, '%Y-%m-%d') IS NOT NULL AND mmsi IS NOT NULL
                AND lat_bin BETWEEN -900 AND 899 AND lon_bin BETWEEN -1800 AND 1799)
        SELECT m.iso3, o.ecoregion, year, month, COALESCE(SUM(fishing_hours), 0) AS hours,
               COUNT(DISTINCT mmsi) AS n_vessels
        FROM u JOIN m USING (lat_bin, lon_bin) JOIN ecoregions o ON o.fid = m.eco_fid
        GROUP BY m.iso3, o.ecoregion, year, month""").fetchall()
    got = jobs.zone_monthly_effort(spark, path).collect()
    norm = lambda rows: sorted((r[0], r[1], r[2], r[3], round(r[4], 6), r[5]) for r in rows)
    assert norm(got) == norm(want)


def test_zonal_effort_membership(spark, sf001):
    from compare import duck
    con = duck(sf001)
    con.execute("CREATE TABLE zk (iso3 VARCHAR, eco_fid BIGINT, area_km2 DOUBLE)")
    con.executemany("INSERT INTO zk VALUES (?, ?, ?)", _zone_keys(spark, sf001))
    want = con.execute(f"""
        WITH m AS ({_membership_sql()}),
        y AS (SELECT lat_bin, lon_bin, substr(date, 1, 4) AS year, SUM(fishing_hours) AS t FROM effort_daily
              WHERE regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
                AND lat_bin BETWEEN -900 AND 899 AND lon_bin BETWEEN -1800 AND 1799 GROUP BY ALL),
        c AS (SELECT lat_bin, lon_bin, AVG(t) AS mean FROM y GROUP BY ALL HAVING AVG(t) > 0)
        SELECT m.iso3, o.ecoregion, SUM(mean) AS hours, zk.area_km2, SUM(mean) / zk.area_km2 AS norm_hours
        FROM c JOIN m USING (lat_bin, lon_bin) JOIN ecoregions o ON o.fid = m.eco_fid
        JOIN zk ON zk.iso3 = m.iso3 AND zk.eco_fid = m.eco_fid
        GROUP BY m.iso3, o.ecoregion, zk.area_km2""").fetchall()
    got = jobs.zonal_effort(spark, sf001).select("iso3", "ecoregion", "hours", "area_km2", "norm_hours").collect()
    norm = lambda rows: sorted((r[0], r[1], round(r[2], 6), round(r[3], 3), round(r[4], 9)) for r in rows)
    assert norm(got) == norm(want)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_disc_audit_matches_reference(spark, request, folder):
    from tidewater.plans.protection import DISC_AREA_AUDIT_SQL
    path = request.getfixturevalue(folder)
    assert_same(jobs.disc_area_audit(spark, path), path, DISC_AREA_AUDIT_SQL, digits=8)


def test_centroid_coverage_shares(spark, sf01):
    from compare import duck
    from tidewater.operators.contains import contains_sql
    con = duck(sf01)
    cat = jobs.mpa_catalog(spark, sf01).select("source", "fid", "piece", "wdpaid", "rep_area", "lon", "lat").collect()
    con.execute("CREATE TABLE cat (source VARCHAR, fid BIGINT, piece INTEGER, wdpaid BIGINT, rep_area DOUBLE, "
                "lon DOUBLE, lat DOUBLE)")
    con.executemany("INSERT INTO cat VALUES (?, ?, ?, ?, ?, ?, ?)", [tuple(r) for r in cat])
    con.execute("CREATE TABLE zk (iso3 VARCHAR, eco_fid BIGINT, area_km2 DOUBLE)")
    con.executemany("INSERT INTO zk VALUES (?, ?, ?)", _zone_keys(spark, sf01))
    pts = "SELECT source, fid AS cfid, piece, lon AS px, lat AS py FROM cat"
    sql = f"""
    WITH ez AS {contains_sql(pts, "SELECT fid, geom FROM eez")},
    ec AS {contains_sql(pts, "SELECT fid, geom FROM ecoregions")},
    a AS (SELECT DISTINCT ez.source, ez.cfid AS fid, ez.piece, e.iso_ter1 AS iso3, ec.fid AS eco_fid
          FROM ez JOIN ec ON ez.source = ec.source AND ez.cfid = ec.cfid AND ez.piece = ec.piece
          JOIN eez e ON e.fid = ez.fid WHERE e.iso_ter1 IS NOT NULL),
    j AS (SELECT a.*, c.wdpaid, c.rep_area, zk.area_km2 FROM a JOIN cat c USING (source, fid, piece)
          JOIN zk USING (iso3, eco_fid)),
    t AS (SELECT iso3, eco_fid, SUM(rep_area) AS tot FROM j GROUP BY ALL)
    SELECT j.source, j.fid, j.piece, j.wdpaid, j.iso3, o.ecoregion, j.rep_area, j.area_km2,
           j.rep_area / j.area_km2 AS mpa_share, t.tot / j.area_km2 AS zone_share
    FROM j JOIN t USING (iso3, eco_fid) JOIN ecoregions o ON o.fid = j.eco_fid"""
    want = sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in con.execute(sql).fetchall())
    got = sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r)
                 for r in jobs.coverage_by_centroid(spark, sf01).collect())
    assert got == want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_catalog_point_sites(spark, request, folder):
    path = request.getfixturevalue(folder)
    sql = """
    WITH p AS (SELECT *, unnest(generate_series(1, len(geom.parts))) AS pi FROM mpa_points)
    SELECT 'points' AS source, fid, CAST(pi - 1 AS INTEGER) AS piece, wdpaid, name, iso3, iucn_cat, rep_area,
           rep_m_area, geom.parts[pi][1][1].x AS lon, geom.parts[pi][1][1].y AS lat,
           COALESCE(rep_m_area > 0, FALSE) AS on_map
    FROM p WHERE iucn_cat IS NULL OR iucn_cat NOT IN ('Not Applicable', 'Not Reported', 'Not Assigned')"""
    got = jobs.mpa_catalog(spark, path).filter("source = 'points'")
    assert_same(got, path, sql, digits=9)
