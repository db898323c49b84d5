"""Shapefile sets round-trip through the writer and the distributed reader."""

import pytest

from tidewater.sources.shapefile import read_shapefiles, write_shapefiles

GEOM = "struct<kind:string,parts:array<array<array<struct<x:double,y:double>>>>>"


def ring(pts):
    return [{"x": float(x), "y": float(y)} for x, y in pts]


def test_round_trip_with_holes_parts_and_odd_rows(spark, tmp_path):
    # made-up features: a square with a hole, a two-part shape, a missing shape, odd attribute text
    sq = ring([(0, 0), (0, 4), (4, 4), (4, 0), (0, 0)])
    hole = ring([(1, 1), (2, 1), (2, 2), (1, 2), (1, 1)])
    a = ring([(10, 10), (11, 10), (11, 11), (10, 10)])
    b = ring([(20, 0), (21, 0), (21, 1), (20, 0)])
    rows = [(0, "  lead and trail  ", 1.0 / 3.0, True, {"kind": "POLYGON", "parts": [[sq, hole]]}),
            (1, "Ĺatin-1 ok", -2.5e-7, None, {"kind": "MULTIPOLYGON", "parts": [[a], [b]]}),
            (2, None, None, False, None)]
    df = spark.createDataFrame(rows, f"fid bigint, Name string, rep_area double, flag boolean, geom {GEOM}")
    out = str(tmp_path / "layer")
    write_shapefiles(df.repartition(2), out, crs="GEOGCS[\"WGS 84\"]")
    back = {r["fid"]: r for r in read_shapefiles(spark, out, records_per_partition=1).collect()}
    assert sorted(back) == [0, 1, 2]
    by_name = {r["name"]: r for r in back.values()}
    r0 = by_name["  lead and trail"]  # text fields keep leading spaces, trailing ones are padding
    assert r0["rep_area"] == 1.0 / 3.0 and r0["flag"] is True
    g = r0["geom"]
    assert g["kind"] == "POLYGON" and len(g["parts"]) == 1 and len(g["parts"][0]) == 2
    assert sorted((v["x"], v["y"]) for v in g["parts"][0][1]) == sorted((v["x"], v["y"]) for v in hole)
    r1 = by_name["Ĺatin-1 ok"] if "Ĺatin-1 ok" in by_name else by_name["?atin-1 ok"]
    assert r1["geom"]["kind"] == "MULTIPOLYGON" and len(r1["geom"]["parts"]) == 2
    assert r1["rep_area"] == pytest.approx(-2.5e-7, rel=0, abs=0)
    missing = [r for r in back.values() if r["geom"] is None]
    assert len(missing) == 1 and missing[0]["rep_area"] is None
    assert all(r["crs"] == "GEOGCS[\"WGS 84\"]" for r in back.values())


def test_reader_splits_records_over_partitions(spark, tmp_path):
    pts = [(i, f"p{i}", float(i), {"kind": "POINT", "parts": [[[{"x": i * 0.5, "y": -i * 0.25}]]]})
           for i in range(50)]
    df = spark.createDataFrame(pts, f"fid bigint, code string, v double, geom {GEOM}")
    out = str(tmp_path / "pts")
    write_shapefiles(df.coalesce(1), out)
    read = read_shapefiles(spark, out, records_per_partition=7)
    assert read.rdd.getNumPartitions() == 8
    got = sorted((r["code"], r["geom"]["parts"][0][0][0]["x"]) for r in read.collect())
    assert got == sorted((f"p{i}", i * 0.5) for i in range(50))


def test_long_accented_text_and_large_ids_survive(spark, tmp_path):
    # made-up names
    point = {"kind": "POINT", "parts": [[[{"x": 1.0, "y": 2.0}]]]}
    rows = [(0, "Área marítima protegida – Šibenik " * 20 + "end", 9007199254740993, point), (1, "x", -5, point), (2, None, None, point)]
    out = str(tmp_path / "names")
    write_shapefiles(spark.createDataFrame(rows, f"fid bigint, name string, site bigint, geom {GEOM}").coalesce(1), out)
    assert {(r["name"], r["site"]) for r in read_shapefiles(spark, out).collect()} == {(r[1] or "", r[2]) for r in rows}


def test_a_name_that_does_not_fit_is_an_error(spark, tmp_path):
    point = {"kind": "POINT", "parts": [[[{"x": 1.0, "y": 2.0}]]]}
    layer = spark.createDataFrame([(0, "x", point)], f"fid bigint, very_long_name string, geom {GEOM}")
    with pytest.raises(Exception, match="ten letters"):
        write_shapefiles(layer, str(tmp_path / "long"))
