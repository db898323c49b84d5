"""Long chains, segment distances, missing shares, column names and old file times."""

from __future__ import annotations

import os
import time

import numpy as np
from pyspark.sql import functions as F

from tidewater.operators.components import connected_components
from tidewater.plans.landmass import land_mass_components
from tidewater.plans.protection import coverage_anomalies
from tidewater.streaming.effort_stream import effort_stream

GEOM = "struct<kind:string,parts:array<array<array<struct<x:double,y:double>>>>>"


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(10, 700)]
    star = [(2000, 2000 + i) for i in range(1, 50)]
    links = spark.createDataFrame([*chain, *star, (5, 5), (11, 10)], "src long, dst long")
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert got == {i: 10 for i in range(10, 701)} | {i: 2000 for i in range(2000, 2050)}


def test_three_hundred_touching_squares_are_one_land_mass(spark):
    def square(k):  # neighbours share the very same border coordinates
        a, b = k / 10, (k + 1) / 10
        return [[(a, 0.0), (b, 0.0), (b, 0.1), (a, 0.1), (a, 0.0)]]
    rows = [(1, "AAA", ("MULTIPOLYGON", [square(i) for i in range(300)])), (2, "BBB", ("POLYGON", [square(500)]))]
    df = spark.createDataFrame(rows, f"fid long, iso_a3 string, geom {GEOM}")
    assert sorted((r["first_fid"], r["first_polygon"], r["n_polygons"]) for r in land_mass_components(df).collect()) == [
        (1, 0, 300), (2, 0, 1)]


def test_anomaly_reason_with_a_missing_share(spark):
    df = spark.createDataFrame([(1, None, 2.0), (2, 2.0, None), (3, 2.0, 2.0), (4, None, 0.5)],
                               "fid long, mpa_share double, zone_share double")
    for c in ("source", "piece", "wdpaid", "name", "iso3", "ecoregion"):
        df = df.withColumn(c, F.lit("x"))
    assert {r["fid"]: r["reason"] for r in coverage_anomalies(df, df).collect()} == {1: "zone", 2: "mpa", 3: "both"}


def test_stream_reads_files_with_old_times(spark, tmp_path):
    source = tmp_path / "in"
    source.mkdir()
    for name, days in (("new", 0), ("old", 400)):
        f = source / f"{name}.csv"
        f.write_text(f"date,lat_bin,lon_bin,mmsi,fishing_hours,source_file\n2014-01-01,1,1,529000001,1.0,{name}\n")
        os.utime(f, (time.time() - days * 86400,) * 2)
    query = (effort_stream(spark, str(source), 1).writeStream.format("memory").queryName("old_files")
             .option("checkpointLocation", str(tmp_path / "state")).trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table("old_files").count() == 2
