"""Geometry operators on hand-made shapes and laws on the test layers."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater import jobs
from tidewater.operators import planar as P
from tidewater.operators.contains import points_in_polygons
from tidewater.operators.edges import edges, feature_areas
from tidewater.operators.regions import repair_pieces
from tidewater.plans import raster, zones as zon
from tidewater.plans.protection import disc_area_audit

GEOM = "struct<kind:string,parts:array<array<array<struct<x:double,y:double>>>>>"


def rect(x, y, w, h):
    return [(x, y), (x + w, y), (x + w, y + h), (x, y + h), (x, y)]


def layer(spark, rows):
    """rows: (fid, [polygon rings as vertex lists]); made-up shapes for the tests."""
    data = [(fid, {"kind": "MULTIPOLYGON" if len(polys) > 1 else "POLYGON",
                   "parts": [[[{"x": float(x), "y": float(y)} for x, y in ring] for ring in poly]
                             for poly in polys]}) for fid, polys in rows]
    return spark.createDataFrame(data, f"fid bigint, geom {GEOM}")


def kernel(*rings, predicate=None, n_classes=1):
    es, ops, cls = [], [], []
    for pts, op, c in rings:
        a = np.array(pts, float)
        e = P.ring_edges_np(a[:, 0], a[:, 1])
        es.append(e)
        ops += [op] * len(e)
        cls += [c] * len(e)
    return P.overlay(np.vstack(es), np.array(ops), np.array(cls), predicate or P.union_of(0), n_classes)


def test_ellipsoid_area_examples(spark):
    df = layer(spark, [(1, [[rect(0, 0, 1, 1)]]), (2, [[rect(0, 60, 1, 1)]])])
    got = {r["fid"]: r["area_km2"] for r in feature_areas(df, ["fid"]).collect()}
    assert got[1] == pytest.approx(12308.464, abs=1e-3)
    assert got[2] == pytest.approx(6123.141, abs=1e-3)


def test_kernel_area_matches_edge_area():
    t = kernel((rect(0, 0, 1, 1), 0, 0))
    assert t.areas_km2().sum() == pytest.approx(12308.464, abs=1e-3)


def test_hole_and_borders_point_in_polygon(spark):
    poly = layer(spark, [(1, [[rect(0, 0, 4, 4), rect(1, 1, 1, 1)]]),
                         (2, [[rect(10, 0, 1, 1)]]), (3, [[rect(11, 0, 1, 1)]])])
    pts = spark.createDataFrame([(1, 1.5, 1.5), (2, 1.0, 1.5), (3, 0.0, 0.0), (4, 3.0, 1.0), (5, 11.0, 0.5),
                                 (6, 5.0, 5.0)], "pid int, px double, py double")
    got = sorted((r["pid"], r["fid"]) for r in points_in_polygons(pts, ["pid"], edges(poly, ["fid"]),
                                                                  ["fid"]).collect())
    assert got == [(2, 1), (3, 1), (4, 1), (5, 2), (5, 3)]


def test_shared_border_squares_do_not_overlap():
    t = kernel((rect(0, 0, 1, 1), 0, 0), (rect(1, 0, 1, 1), 1, 1), predicate=P.intersection_of(0, 1),
               n_classes=2)
    assert len(t) == 0


def test_slanted_clip():
    t = kernel(([(0, 0), (2, 0), (0, 2), (0, 0)], 0, 0), (rect(0.5, 0.5, 1, 1), 1, 1),
               predicate=P.intersection_of(0, 1), n_classes=2)
    assert t.planar()[0].sum() == pytest.approx(0.5)


def test_bow_tie_repairs_into_two_triangles(spark):
    df = layer(spark, [(7, [[[(0, 0), (2, 2), (2, 0), (0, 2), (0, 0)]]])])
    rows = repair_pieces(df, ["fid"], with_geom=True).orderBy("piece").collect()
    assert [r["piece"] for r in rows] == [0, 1]
    assert [r["planar_area"] for r in rows] == pytest.approx([1.0, 1.0])
    assert rows[0]["cx"] < rows[1]["cx"]
    assert all(len(r["geom"]["parts"][0][0]) == 4 for r in rows)


def test_pieces_touching_at_a_point_are_separate():
    t = kernel((rect(0, 0, 1, 1), 0, 0), (rect(1, 1, 1, 1), 1, 0))
    pcs, _ = P.pieces(t)
    assert len(pcs) == 2
    assert len(P.trace(t)) == 2


def test_repair_is_idempotent(spark):
    df = layer(spark, [(1, [[[(0, 0), (3, 3), (3, 0), (0, 3), (0, 0)]], [rect(5, 5, 1, 1)]])])
    once = repair_pieces(df, ["fid"], with_geom=True).select(F.col("piece").alias("fid"), "geom")
    twice = repair_pieces(once, ["fid"], with_geom=False)
    a = sorted(r["area_km2"] for r in repair_pieces(df, ["fid"]).collect())
    b = sorted(r["area_km2"] for r in twice.collect())
    assert a == pytest.approx(b, rel=1e-9)


def test_disc_bias(spark):
    # made-up point sites of 100 km^2 at latitudes 0, 30 and 60
    rows = [(i, i, f"P{i}", f"P{i}", f"P{i}", "C0", "II", 100.0, 100.0,
             {"kind": "POINT", "parts": [[[{"x": 10.0, "y": lat}]]]}) for i, lat in enumerate([0.0, 30.0, 60.0])]
    pts = spark.createDataFrame(rows, "fid bigint, wdpaid bigint, wdpa_pid string, name string, orig_name string, "
                                      f"iso3 string, iucn_cat string, rep_m_area double, rep_area double, geom {GEOM}")
    got = [r["disc_area"] for r in disc_area_audit(pts).orderBy("fid").collect()]
    assert got == pytest.approx([99.28, 115.03, 200.58], abs=0.01)


def test_raster_gap_grid(spark, tmp_path):
    cells = spark.createDataFrame([(0, 0, 1.0), (1, 2, 2.0)], "lat_bin int, lon_bin int, value double")
    grid, header = raster.rasterize(cells, str(tmp_path / "r"))
    h = header.first()
    assert (h["nrows"], h["ncols"]) == (2, 3)
    assert h["xmin"] == pytest.approx(-0.05) and h["xmax"] == pytest.approx(0.25)
    assert grid.filter(grid.value.isNull()).count() == 4
    top = grid.filter("row = 0 AND col = 2").first()
    assert top["value"] == 2.0 and top["x"] == pytest.approx(0.2) and top["y"] == pytest.approx(0.1)


def test_zone_areas_add_up_to_country_union(spark, sf001):
    eez = spark.read.parquet(f"{sf001}/eez.parquet")
    z = jobs._zones(spark, sf001)
    per = {r["iso3"]: r["a"] for r in z.groupBy("iso3").agg(F.sum("area_km2").alias("a")).collect()}
    cr = zon.country_rings(eez)
    rows = cr.select("iso3", "operand", F.lit(0).alias("klass"), "verts", F.lit(-1e9).alias("bx0"),
                     F.lit(-1e9).alias("by0"), F.lit(1e9).alias("bx1"), F.lit(1e9).alias("by1"))
    from tidewater.operators.overlay import clip_rings_to_boxes, pair_overlay
    union = {r["iso3"]: r["area_km2"] for r in
             pair_overlay(clip_rings_to_boxes(rows, ["iso3"]), ["iso3"], 1, "any").collect()}
    for iso, a in union.items():
        assert per[iso] == pytest.approx(a, rel=1e-9)


def test_union_coverage_never_exceeds_overlay(spark, sf001):
    over = {(r["iso3"], r["ecoregion"]): r["total_protected"] for r in jobs.coverage_by_overlay(spark, sf001).collect()}
    uni = jobs.protected_union_coverage(spark, sf001).collect()
    assert uni
    for r in uni:
        assert r["share"] <= 1 + 1e-9
        assert r["protected_km2"] <= over[(r["iso3"], r["ecoregion"])] * (1 + 1e-9)


def test_land_masses_join_touching_polygons(spark):
    from tidewater.plans.landmass import land_mass_components
    # made-up land: two squares of different rows touching at a corner, one island apart,
    # and a small island inside a lake-free larger square (contained, no shared edge)
    df = layer(spark, [(1, [[rect(0, 0, 1, 1)], [rect(5, 5, 1, 1)]]), (2, [[rect(1, 1, 1, 1)]]),
                       (3, [[rect(10, 10, 4, 4)]]), (4, [[rect(11, 11, 1, 1)]])])
    rows = sorted((r["first_fid"], r["first_polygon"], r["n_polygons"], r["n_countries"])
                  for r in land_mass_components(df).collect())
    assert rows == [(1, 0, 2, 2), (1, 1, 1, 1), (3, 0, 2, 2)]


def test_piece_centroids_match_shoelace(spark, sf001):
    from tidewater.plans.protection import mpa_part_centroids, repaired_mpa_areas
    mpa = spark.read.parquet(f"{sf001}/mpa_polygons.parquet")
    simple = {r["fid"] for r in repaired_mpa_areas(mpa).collect() if not r["changed"] and r["n_pieces"] == 1}
    rows = {r["fid"]: r for r in mpa.collect() if r["fid"] in simple and len(r["geom"]["parts"]) == 1}
    got = {r["fid"]: r for r in mpa_part_centroids(mpa).collect()}
    assert rows
    for fid, r in rows.items():
        a_tot = cx = cy = 0.0
        for k, ring in enumerate(r["geom"]["parts"][0]):
            x = np.array([v["x"] for v in ring])
            y = np.array([v["y"] for v in ring])
            cross = x[:-1] * y[1:] - x[1:] * y[:-1]
            a = cross.sum() / 2
            sign = 1.0 if k == 0 else -1.0
            s = sign * np.sign(a)
            a_tot += s * a
            cx += s * ((x[:-1] + x[1:]) * cross).sum() / 6
            cy += s * ((y[:-1] + y[1:]) * cross).sum() / 6
        assert got[fid]["cx"] == pytest.approx(cx / a_tot, abs=1e-7)
        assert got[fid]["cy"] == pytest.approx(cy / a_tot, abs=1e-7)


def test_realm_laws(spark, sf001):
    eco = spark.read.parquet(f"{sf001}/ecoregions.parquet")
    outlines = {r["realm"]: r for r in jobs.realm_outlines(spark, sf001).collect()}
    eco_area = feature_areas(eco, ["fid"]).join(eco.select("fid", "realm"), "fid")
    per_realm = {r["realm"]: r["a"] for r in eco_area.groupBy("realm").agg(F.sum("area_km2").alias("a")).collect()}
    for realm, a in per_realm.items():  # ecoregions tile without overlap
        assert outlines[realm]["area_km2"] == pytest.approx(a, rel=1e-9)
        assert outlines[realm]["n_pieces"] >= 1
    realm_zones = jobs.eez_realm_zones(spark, sf001).groupBy("iso3").agg(F.sum("area_km2").alias("a"))
    eco_zones = jobs.eez_ecoregion_zones(spark, sf001).groupBy("iso3").agg(F.sum("area_km2").alias("b"))
    for r in realm_zones.join(eco_zones, "iso3", "full").collect():
        assert r["a"] == pytest.approx(r["b"], rel=1e-9)


def test_catalog_is_assigned_or_unassigned(spark, sf001):
    cat = {(r["source"], r["fid"], r["piece"]) for r in jobs.mpa_catalog(spark, sf001).collect()}
    assigned = {(r["source"], r["fid"], r["piece"]) for r in jobs.coverage_by_centroid(spark, sf001).collect()}
    lost = {(r["source"], r["fid"], r["piece"]) for r in jobs.unassigned_mpas(spark, sf001).collect()}
    assert not (assigned & lost)
    assert assigned | lost == cat


def _kde(values, points=512):
    v = np.asarray(values, float)
    n = len(v)
    sd = v.std(ddof=1)
    q1, q3 = np.percentile(v, [25, 75])
    m = min(sd, (q3 - q1) / 1.34)
    bw = 0.9 * (m if m > 0 else sd) * n ** -0.2
    x = np.linspace(v.min() - 3 * bw, v.max() + 3 * bw, points)
    z = (x[:, None] - v[None, :]) / bw
    return x, (np.exp(-0.5 * z * z) / math.sqrt(2 * math.pi)).mean(axis=1) / bw, bw


def test_disc_area_density_matches_numpy(spark, sf01):
    audit = disc_area_audit(spark.read.parquet(f"{sf01}/mpa_points.parquet")).collect()
    got = {(r["variable"], r["i"]): r for r in jobs.disc_area_density(spark, sf01).collect()}
    for var, col in (("reported", "rep_area"), ("computed", "disc_area")):
        x, d, bw = _kde([r[col] for r in audit])
        for i in range(512):
            g = got[(var, i)]
            assert g["x"] == pytest.approx(x[i], rel=1e-9, abs=1e-9)
            assert g["density"] == pytest.approx(d[i], rel=1e-6, abs=1e-15)
            assert g["bandwidth"] == pytest.approx(bw, rel=1e-9)


def test_marginal_density_matches_numpy(spark, sf01):
    cat = [r for r in jobs.mpa_catalog(spark, sf01).collect() if r["rep_m_area"] is not None and r["rep_m_area"] > 0]
    got = {(r["axis"], r["iucn_cat"], r["i"]): r for r in jobs.mpa_marginal_density(spark, sf01).collect()}
    groups = {}
    for r in cat:
        groups.setdefault(r["iucn_cat"], []).append(r)
    expected_keys = set()
    for cat_name, rows in groups.items():
        for axis in ("lon", "lat"):
            v = np.array([r[axis] for r in rows])
            if len(v) < 2 or v.std(ddof=1) == 0:
                continue
            x, d, _ = _kde(v)
            for i in (0, 100, 255, 511):
                g = got[(axis, cat_name, i)]
                assert g["x"] == pytest.approx(x[i], rel=1e-9, abs=1e-9)
                assert g["density"] == pytest.approx(d[i], rel=1e-6, abs=1e-15)
            expected_keys |= {(axis, cat_name, i) for i in range(512)}
    assert set(got) == expected_keys
