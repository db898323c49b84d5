"""Table and feature helpers: round trips and small made-up tables."""

import math

import pytest
from pyspark.sql import functions as F

from tidewater.functions.geodesy import cea_xy
from tidewater.operators import frames
from tidewater.operators.edges import feature_areas


def test_strict_sum_and_group_totals(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", None), ("b", 2.0), ("b", 3.0)], "k string, v double")
    got = {r["k"]: r["s"] for r in df.groupBy("k").agg(frames.sum_strict("v").alias("s")).collect()}
    assert got == {"a": None, "b": 5.0}
    tot = {(r["k"], r["v"]): r["group_total"] for r in frames.with_group_total(df, ["k"], "v").collect()}
    assert tot[("b", 2.0)] == 5.0


def test_row_ids_follow_order(spark):
    df = spark.range(0, 1000, numPartitions=7).withColumn("key", (F.col("id") * 7919) % 1000)
    out = frames.with_row_id(df, ["key"]).orderBy("row_id").collect()
    assert [r["row_id"] for r in out] == list(range(1, 1001))
    assert [r["key"] for r in out] == sorted(r["key"] for r in out)


def test_points_round_trip(spark):
    df = spark.createDataFrame([(1, 10.5, -3.25)], "id int, lon double, lat double")
    back = frames.with_coordinates(frames.as_points(df, "lon", "lat")).first()
    assert (back["x"], back["y"]) == (10.5, -3.25)


def test_polygons_from_vertices_have_area(spark):
    v = spark.createDataFrame([(1, 2, 1.0, 0.0), (1, 0, 0.0, 0.0), (1, 3, 1.0, 1.0), (1, 1, 0.5, -0.0),
                               (1, 4, 0.0, 1.0)], "fid bigint, seq int, x double, y double")
    poly = frames.build_polygons(v, ["fid"])
    assert feature_areas(poly, ["fid"]).first()["area_km2"] == pytest.approx(12308.464, abs=1e-3)


def test_cea_inverse_round_trip(spark):
    df = spark.createDataFrame([(lo, la) for lo in (-179.5, 0.0, 33.3) for la in (-80.0, -10.0, 0.0, 45.0, 89.0)],
                               "lon double, lat double")
    x, y = cea_xy(F.col("lon"), F.col("lat"))
    lon, lat = frames.cea_to_lonlat(x, y)
    for r in df.select("lon", "lat", lon.alias("lon2"), lat.alias("lat2")).collect():
        assert r["lon2"] == pytest.approx(r["lon"], abs=1e-9)
        assert r["lat2"] == pytest.approx(r["lat"], abs=1e-6)


def test_eckert4_inverse_matches_forward(spark):
    def forward(lon, lat, R=6378137.0):
        phi, lam = math.radians(lat), math.radians(lon)
        t = phi / 2
        for _ in range(60):  # Newton on theta + sin theta cos theta + 2 sin theta = (2 + pi/2) sin phi
            f = t + math.sin(t) * math.cos(t) + 2 * math.sin(t) - (2 + math.pi / 2) * math.sin(phi)
            t -= f / (1 + math.cos(2 * t) + 2 * math.cos(t))
        cx = 2 / math.sqrt(math.pi * (4 + math.pi))
        cy = 2 * math.sqrt(math.pi / (4 + math.pi))
        return R * cx * lam * (1 + math.cos(t)), R * cy * math.sin(t)

    pts = [(lo, la) for lo in (-170.0, 20.0) for la in (-60.0, 0.0, 35.0)]
    df = spark.createDataFrame([forward(lo, la) for lo, la in pts], "x double, y double")
    lon, lat = frames.eckert4_to_lonlat(F.col("x"), F.col("y"))
    got = [(r[0], r[1]) for r in df.select(lon, lat).collect()]
    for (lo, la), (glo, gla) in zip(pts, got):
        assert glo == pytest.approx(lo, abs=1e-8) and gla == pytest.approx(la, abs=1e-8)
