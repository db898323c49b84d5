"""Zones of simplified outlines, ecoregions of one name, and rasters that read one year; made-up shapes."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater import jobs
from tidewater.operators.edges import GEOM_TYPE, feature_areas
from tidewater.plans import raster, zones
from tidewater.sources.effort import ingest_effort, read_clean


def square(x, y, size, bump=0.0):
    ring = [(x, y), (x + size / 2, y - bump), (x + size, y), (x + size, y + size), (x, y + size), (x, y)]
    return {"kind": "POLYGON", "parts": [[[{"x": float(a), "y": float(b)} for a, b in ring]]]}


def layers(spark):
    eez = spark.createDataFrame([(1, "AAA", square(0, 0, 4, 0.05)), (2, "AAA", square(1, 0, 4, 0.5)), (3, "BBB", square(20, 0, 0.08)),
                                 (4, None, square(0, 0, 9))], f"fid bigint, iso_ter1 string, geom {GEOM_TYPE}")
    eco = spark.createDataFrame([(7, "Reef", "P", "R", square(0, -1, 2)), (8, "Reef", "P", "R", square(2, -1, 2)),
                                 (9, "Reef", "P", "S", square(4, -1, 6)), (10, "Bank", "P", "S", square(19, -1, 4))],
                                f"fid bigint, ecoregion string, province string, realm string, geom {GEOM_TYPE}")
    return eez, eco


def test_simplified_zones(spark):
    eez, eco = layers(spark)
    rows = {(r["iso3"], r["eco_fid"]): r for r in zones.simplified_zones(eez, eco, zones.build_zones(eez, eco, with_geom=False)).collect()}
    assert set(rows) == {("AAA", 7), ("AAA", 8), ("AAA", 9), ("BBB", 10)}
    gone = rows["BBB", 10]  # an outline smaller than the tolerance leaves nothing
    assert gone["area_km2"] == 0 and gone["geom"] is None and gone["full_area_km2"] > 0
    small, large = rows["AAA", 7], rows["AAA", 9]
    assert 0.9 * small["full_area_km2"] < small["area_km2"] < small["full_area_km2"]  # the bump of 0.05 degrees is gone
    assert large["area_km2"] == pytest.approx(large["full_area_km2"], rel=1e-9)  # the one of 0.5 stays
    drawn = spark.createDataFrame([(9, large["geom"])], f"fid bigint, geom {GEOM_TYPE}")
    assert feature_areas(drawn, ["fid"]).first()["area_km2"] == pytest.approx(large["area_km2"], rel=1e-9)


def test_full_and_simplified_layers_have_the_same_zones(spark, sf001):
    got = jobs.simplified_zones(spark, sf001).agg(F.sum("area_km2"), F.sum("full_area_km2")).first()
    assert got[0] == pytest.approx(got[1], rel=0.02)
    full = {(r["iso3"], r["ecoregion"]): r["area_km2"] for r in jobs.eez_ecoregion_zones(spark, sf001).collect()}
    both = {(r["iso3"], r["ecoregion"]): r["full_area_km2"] for r in jobs.simplified_zones(spark, sf001).filter("full_area_km2 > 0").collect()}
    assert both == {k: pytest.approx(v, rel=1e-9) for k, v in full.items()}


def test_a_raster_reads_one_year(spark, sf001, tmp_path):
    raw = spark.read.parquet(f"{sf001}/effort_daily.parquet")
    ingest_effort(raw.filter("mmsi is not null"), str(tmp_path))
    stored = raster.annual_cells(spark.read.parquet(str(tmp_path / "clean")), 2015)
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "year" in plan.split("PartitionFilters")[1].split("]")[0]
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)  # plans in full
    fresh = raster.annual_cells(raw.filter("mmsi is not null"), 2015)
    assert "GreaterThanOrEqual(date" in fresh._jdf.queryExecution().executedPlan().toString().split("PushedFilters")[1].split("]")[0]
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    a, b = ({(r[0], r[1]): r[2] for r in df.collect()} for df in (stored, fresh))
    assert a and a.keys() == b.keys() and np.allclose([a[k] or 0 for k in a], [b[k] or 0 for k in a])
    assert read_clean(spark, str(tmp_path)).filter("year = 2015").count() > 0
