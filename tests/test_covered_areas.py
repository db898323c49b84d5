"""Area that many polygons cover together within pairs of groups of two other layers."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.operators import regions as R


def rows(spark, polygons):
    return spark.createDataFrame([(g, [[float(v) for v in ring] for ring in rings]) for g, rings in polygons], "grp string, rings array<array<double>>")


def box(x0, y0, x1, y1, first=0):
    """A rectangle as flat x, y list that begins at any of its corners."""
    return np.roll(np.array([(x0, y0), (x1, y0), (x1, y1), (x0, y1)]), first, axis=0).ravel()


def test_polygons_that_fill_a_tile_count_once(spark):
    # made-up rectangles over the whole tile from 0 to 5 degrees; each reaches beyond it in its own way
    over = [("", [box(-0.1 - k / 100, -0.1, 5.1, 5.1 + k / 100, k % 4)]) for k in range(40)]
    hole = [("", [box(-1, -1, 6, 6), box(-0.5, -0.5, 5.5, 5.5)])]
    tiles = R.tiled(rows(spark, over + hole), together=True, most=256)
    inside = tiles.filter((F.col("level") == 0) & (F.col("tx") == 0) & (F.col("ty") == 0)).collect()
    assert [r["rings"] for r in inside] == [[[0.0, 0.0, 5.0, 0.0, 5.0, 5.0, 0.0, 5.0]]]


def test_covered_areas_equal_a_raster(spark):
    rng = np.random.default_rng(3)
    # made-up sites on a grid of 0.25 degrees, crowded enough for tiles to be cut several times
    corner, size = rng.integers(0, 36, (600, 2)), rng.integers(1, 4, (600, 2))
    cover = [("", [box(*(c / 4), *((c + s) / 4), k % 4)]) for k, (c, s) in enumerate(zip(corner, size))] + [("", [box(1, 1, 7, 6), box(2, 2, 3, 4)])]
    a = [("A", [box(0, 0, 6, 10)]), ("A", [box(5, 0, 7, 4)]), ("B", [box(4, 3, 10, 10)]), ("C", [box(20, 20, 21, 21)])]
    b = [("1", [box(-5, -5, 5, 15)]), ("2", [box(5, -5, 15, 15)])]

    def raster(polygons):
        out = np.zeros((40, 40), bool)
        for _, rings in polygons:
            fill = np.zeros_like(out)
            for ring in rings:
                x, y = np.clip(np.asarray(ring).reshape(-1, 2).T * 4, 0, 40).astype(int)
                fill[x.min():x.max(), y.min():y.max()] ^= True
            out |= fill
        return out

    got = {(r["a"], r["b"]): r["area_km2"] for r in R.covered_areas(*(rows(spark, x) for x in (cover, a, b))).collect()}
    cells = [(f"{x},{y}", [box(x / 4, y / 4, (x + 1) / 4, (y + 1) / 4)]) for x in (0,) for y in range(40)]
    area = {int(r["grp"].split(",")[1]): r["area_km2"] for r in R.union_areas(rows(spark, cells)).collect()}
    height = np.array([area[y] for y in range(40)])
    want = {}
    for i in "ABC":
        for j in "12":
            both = raster(cover) & raster([p for p in a if p[0] == i]) & raster([p for p in b if p[0] == j])
            if both.any():
                want[i, j] = float((both.sum(axis=0) * height).sum())
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-9)
