"""Unions in tiles against the plain kernel and hand-made shapes."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.operators import planar as P
from tidewater.operators import regions as R
from tidewater.operators.edges import GEOM_TYPE, feature_areas
from tidewater.plans.protection import dissolved_protection, site_part_centroids

COLUMNS = f"fid bigint, wdpaid bigint, iso3 string, iucn_cat string, rep_area double, gis_area double, geom {GEOM_TYPE}"


def rect(x, y, w, h):
    return [(x, y), (x + w, y), (x + w, y + h), (x, y + h), (x, y)]


def sites(spark, rows):
    """rows: (site, code, polygons as ring lists); made-up shapes."""
    def geom(polygons):
        return {"kind": "MULTIPOLYGON", "parts": [[[{"x": float(x), "y": float(y)} for x, y in ring] for ring in p] for p in polygons]}
    return spark.createDataFrame([(i, site, code, "II", 1.0, 2.0, polygons and geom(polygons)) for i, (site, code, polygons) in enumerate(rows)], COLUMNS)


def plain(polygons):
    """Pieces of the union by one call of the kernel over everything."""
    edges, operand = [], []
    for i, rings in enumerate(polygons):
        for ring in rings:
            a = np.array(ring, float)
            e = P.ring_edges_np(a[:, 0], a[:, 1])
            edges.append(e)
            operand += [i] * len(e)
    t = P.overlay(np.vstack(edges), np.array(operand), np.zeros(len(operand), int), P.union_of(0), 1)
    return sorted(p[0] for p in P.pieces(t)[0])


def star(rng, x, y, size, points):
    """A jagged ring that may cross itself."""
    angles = sorted(rng.uniform(0, 2 * math.pi) for _ in range(points))
    ring = [(x + size * rng.uniform(0.2, 1) * math.cos(a), y + size * rng.uniform(0.2, 1) * math.sin(a)) for a in angles]
    k = rng.randrange(points - 1)
    ring[k], ring[k + 1] = ring[k + 1], ring[k]
    return [*ring, ring[0]]


@pytest.mark.parametrize("most_edges", [50, 4096])
def test_random_unions_equal_the_plain_kernel(spark, monkeypatch, most_edges):
    monkeypatch.setattr(R, "MOST_EDGES", most_edges)
    rng = random.Random(4)
    groups = {code: [[star(rng, rng.uniform(-9, 9), rng.uniform(-9, 9), size, 14)] for _ in range(n)]
              for code, size, n in (("A", 1.5, 40), ("B", 9, 12), ("C", 0.3, 60))}
    layer = sites(spark, [(1, code, [p]) for code, ps in groups.items() for p in ps])
    if most_edges < 100:
        assert R.tiled(R.polygon_rows(layer, F.col("iso3"))).groupBy(*R.TILE_KEYS).agg(F.sum("edges").alias("n")).agg(F.max("n")).first()[0] <= most_edges
    pieces = R.union_pieces(R.polygon_rows(layer, F.col("iso3"))).collect()
    for code, polygons in groups.items():
        want = [a for a in plain(polygons) if a > 1e-8]
        assert sorted(r["area_km2"] for r in pieces if r["grp"] == code) == pytest.approx(want, rel=1e-8)
    shapes = R.dissolve(layer, ["iso3"], [F.count("*").alias("n")]).drop("n").collect()
    drawn = {r["iso3"]: r["area_km2"] for r in feature_areas(spark.createDataFrame(shapes, f"iso3 string, n_pieces int, area_km2 double, geom {GEOM_TYPE}"), ["iso3"]).collect()}
    assert drawn == {r["iso3"]: pytest.approx(r["area_km2"], rel=1e-8) for r in shapes}


def test_dissolved_squares_have_no_inner_borders(spark):
    # squares side by side across tile borders at multiples of five degrees, some of them delivered twice
    squares = [(k, "A", [[rect(2.5 * i, 2.5 * j, 2.5, 2.5)]]) for k, (i, j) in enumerate((i, j) for i in range(-3, 4) for j in range(-3, 4) if (i, j) != (0, 0))]
    once = dissolved_protection(sites(spark, [*squares, (99, None, [[rect(0, 0, 1, 1)]]), (98, "none", None)])).collect()
    rows = {r["iso3"]: r for r in once}
    [[shell, hole]] = rows["A"]["geom"]["parts"]
    assert sorted({(v["x"], v["y"]) for v in shell}) == [(-7.5, -7.5), (-7.5, 10.0), (10.0, -7.5), (10.0, 10.0)]
    assert sorted({(v["x"], v["y"]) for v in hole}) == [(0.0, 0.0), (0.0, 2.5), (2.5, 0.0), (2.5, 2.5)]
    assert rows["A"]["area_km2"] == pytest.approx(rows["A"]["summed_km2"])
    assert rows[None]["area_km2"] == pytest.approx(12308.464, abs=1e-3)
    assert (rows["none"]["area_km2"], rows["none"]["summed_km2"], rows["none"]["geom"]) == (0.0, 0.0, None)
    again = {r["iso3"]: r for r in dissolved_protection(sites(spark, squares + squares[:9])).collect()}["A"]
    assert again["area_km2"] == pytest.approx(rows["A"]["area_km2"], rel=1e-12)
    assert (again["n_rows"], again["n_sites"]) == (57, 48) and again["summed_km2"] > again["area_km2"]


def test_site_pieces(spark):
    # site 1: two squares that meet in a tile's corner; site 2: two parcels that share a border, one delivered twice
    rows = [(1, "A", [[rect(4, 4, 1, 1)], [rect(5, 5, 1, 1)]]), (2, "A", [[rect(4, 0, 1, 1)]]), (2, "A", [[rect(5, 0.5, 1, 1)]]),
            (2, "A", [[rect(4, 0, 1, 1)]]), (3, "A", [[rect(0, 0, 1, 0)]]), (None, "A", [[rect(0, 0, 1, 1)]])]
    layer = sites(spark, rows)
    every = {tuple(r) for r in site_part_centroids(layer).collect()}
    assert sorted((r[0] or 0, r[1], r[2], round(r[4], 9), round(r[5], 9)) for r in every) == [
        (0, 0, 1, 0.5, 0.5), (1, 0, 1, 4.5, 4.5), (1, 1, 1, 5.5, 5.5), (2, 0, 3, 5.0, 0.75)]
    assert {tuple(r) for r in site_part_centroids(layer, [2, 2, 77]).collect()} == {r for r in every if r[0] == 2}


def test_comb_keeps_one_edge_for_each_of_its_own():
    # made-up comb: every tooth leans over the next ones, so that slabs cut its sides many times
    teeth = [(0.02 * k + lean, y) for k in range(100) for lean, y in ((0.0, 1.0), (1.0, 4.0))]
    ring = np.array([*teeth, (4.0, 1.0), (4.0, 0.0), (0.0, 0.0), (0.0, 1.0)])
    e = P.ring_edges_np(ring[:, 0], ring[:, 1])
    t = P.overlay(e, np.zeros(len(e), int), np.zeros(len(e), int), P.union_of(0), 1)
    stretches = P.boundary(t)
    edges = P.whole_edges(stretches)
    assert len(edges) <= len(e) < len(stretches) / 10
    twice = [np.sum(s[:, 0] * s[:, 3] - s[:, 2] * s[:, 1]) for s in (edges, stretches)]
    assert twice[0] == pytest.approx(twice[1], rel=1e-12)


def test_overlaps_equal_the_plain_kernel(spark, monkeypatch):
    monkeypatch.setattr(R, "MOST_SHARED", 60)
    rng = random.Random(8)
    shapes = [[[star(rng, rng.uniform(-6, 6), rng.uniform(-6, 6), rng.choice([0.5, 3, 9]), 12)] for _ in range(rng.choice([1, 2]))] for _ in range(30)]
    layer = sites(spark, [(k, "A", s) for k, s in enumerate([*shapes, shapes[3], [[rect(20, 0, 1, 1)]], [[rect(21, 0, 1, 1)]]])])
    found = {(r["a"], r["b"]): r["area_km2"] for r in R.overlaps(R.polygon_rows(layer, F.col("fid"))).collect()}
    want = {}
    for a in range(31):
        for b in range(a + 1, 31):
            rings = [(np.array(ring), 2 * k + side, side) for side, s in enumerate((a, b)) for k, p in enumerate([*shapes, shapes[3]][s]) for ring in p]
            e = [P.ring_edges_np(r[:, 0], r[:, 1]) for r, _, _ in rings]
            operand, side = (np.repeat([r[k] for r in rings], list(map(len, e))) for k in (1, 2))
            t = P.overlay(np.vstack(e), operand, side, P.intersection_of(0, 1), 2)
            if len(t) and t.planar()[0].sum() > 1e-12:
                want[a, b] = t.areas_km2().sum()
    assert found == {k: pytest.approx(v, rel=1e-7, abs=1e-6) for k, v in want.items()}


def test_rings_do_not_depend_on_the_order_of_edges():
    shell, hole = np.array(rect(0, 0, 4, 3), float), np.array(rect(1, 1, 1, 1), float)[::-1]
    edges = np.vstack([P.ring_edges_np(r[:, 0], r[:, 1]) for r in (shell, hole)])
    for turn in range(8):
        [[outer, inner]] = P.link_rings(np.roll(edges, turn, axis=0))
        assert outer.tolist() == shell.tolist()
        assert inner.tolist() == [[1, 2], [2, 2], [2, 1], [1, 1], [1, 2]]
