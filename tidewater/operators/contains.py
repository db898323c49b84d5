"""Point-in-polygon join as equi-joins and built-in expressions.

A point is in a polygon when it lies on one of the polygon's edges, or when a
ray from it towards +x crosses the polygon's rings an odd number of times
(the even-odd rule, which handles holes and repairs self-crossing rings). Holes
are rings like any other, so a point on a hole's edge counts as in.

Plan, with no nested-loop or Cartesian join:

1. Candidates: each polygon's bounding box is exploded into grid tiles;
   points join it on their tile (equi-join), then a box test.
2. Each edge is exploded into the latitude bands its y-range touches; the
   candidates join the edges on (polygon, band) and evaluate the half-open
   crossing test ``(y1 > py) != (y2 > py)`` and the on-edge test.
3. Crossings are counted per (point, polygon); parity decides.

The polygon side (bounding-box tiles, banded edges) is small for the fixed
layers and is broadcast by adaptive execution when its measured size is below
the broadcast threshold; otherwise both sides are shuffled on the join keys.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.edges import bounds

TILE_DEG = 1.0
BANDS_PER_DEG = 10.0
EPS = 1e-9


def _tile(v, size):
    return F.floor(v / F.lit(size)).cast("int")


def points_in_polygons(points: DataFrame, point_keys: list[str], edge_rows: DataFrame,
                       poly_keys: list[str], px: str = "px", py: str = "py",
                       tile_deg: float = TILE_DEG, bands_per_deg: float = BANDS_PER_DEG) -> DataFrame:
    """Pairs (point_keys, poly_keys) where the point is in or on the feature.

    ``points`` must be distinct on ``point_keys`` and carry coordinates ``px``,
    ``py``. ``edge_rows`` is an edge table (poly_keys, polygon, ring, x1, y1,
    x2, y2). A feature holds a point when any of its polygons does.
    """
    pts = points.select(*point_keys, F.col(px).alias("_px"), F.col(py).alias("_py"))
    box = bounds(edge_rows, poly_keys)
    box_tiles = box.select(
        *poly_keys, "polygon", "minx", "maxx", "miny", "maxy",
        F.explode(F.sequence(_tile(F.col("minx"), tile_deg), _tile(F.col("maxx"), tile_deg))).alias("_tx"),
    ).select("*", F.explode(F.sequence(_tile(F.col("miny"), tile_deg),
                                       _tile(F.col("maxy"), tile_deg))).alias("_ty"))
    cand = (pts.withColumns({"_tx": _tile(F.col("_px"), tile_deg), "_ty": _tile(F.col("_py"), tile_deg)})
            .join(box_tiles, ["_tx", "_ty"])
            .filter(F.col("_px").between(F.col("minx"), F.col("maxx"))
                    & F.col("_py").between(F.col("miny"), F.col("maxy")))
            .select(*point_keys, "_px", "_py", *poly_keys, "polygon",
                    _tile(F.col("_py"), 1.0 / bands_per_deg).alias("_band")))

    ylo = F.least("y1", "y2")
    yhi = F.greatest("y1", "y2")
    banded = edge_rows.select(
        *poly_keys, "polygon", "x1", "y1", "x2", "y2",
        F.explode(F.sequence(_tile(ylo, 1.0 / bands_per_deg), _tile(yhi, 1.0 / bands_per_deg))).alias("_band"))

    j = cand.join(banded, [*poly_keys, "polygon", "_band"])
    x1, y1, x2, y2 = F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")
    X, Y = F.col("_px"), F.col("_py")
    straddles = (y1 > Y) != (y2 > Y)
    x_cross = x1 + (Y - y1) * (x2 - x1) / (y2 - y1)
    crossing = F.when(straddles & (X < x_cross), 1).otherwise(0)
    cross = (x2 - x1) * (Y - y1) - (y2 - y1) * (X - x1)
    length = F.sqrt((x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1))
    on_edge = ((F.abs(cross) <= F.lit(EPS) * length)
               & X.between(F.least(x1, x2) - EPS, F.greatest(x1, x2) + EPS)
               & Y.between(F.least(y1, y2) - EPS, F.greatest(y1, y2) + EPS))
    per_poly = j.groupBy(*point_keys, *poly_keys, "polygon").agg(
        F.sum(crossing).alias("_n"), F.max(on_edge.cast("int")).alias("_on"))
    inside = per_poly.filter((F.col("_on") == 1) | (F.col("_n") % 2 == 1))
    return inside.select(*point_keys, *poly_keys).distinct()


def grid_cells(effort_rows: DataFrame) -> DataFrame:
    """Distinct cells (lat_bin, lon_bin) with their point (lon_bin/10, lat_bin/10).

    At most 3600 x 1800 cells exist, whatever the size of the effort table,
    so the spatial test runs on this bounded set and joins back on the bins.
    """
    cells = effort_rows.select("lat_bin", "lon_bin").distinct()
    return cells.withColumns({"px": F.col("lon_bin") / F.lit(10.0), "py": F.col("lat_bin") / F.lit(10.0)})


def box_filter_bins(df: DataFrame, minx: float, maxx: float, miny: float, maxy: float) -> DataFrame:
    """Keep effort rows whose cell point may fall in the box (bins compared as integers)."""
    return df.filter(F.col("lon_bin").between(math.floor(minx * 10) - 1, math.ceil(maxx * 10) + 1)
                     & F.col("lat_bin").between(math.floor(miny * 10) - 1, math.ceil(maxy * 10) + 1))


# Reference SQL (DuckDB) for tests: edges of a layer and a brute-force point-in-polygon.

def edges_sql(layer_sql: str) -> str:
    """Edges (fid, pi, x1, y1, x2, y2) of the features selected by ``layer_sql`` (fid, geom)."""
    return f"""
    (WITH l AS ({layer_sql}),
    p AS (SELECT fid, unnest(generate_series(1, len(geom.parts))) AS pi, geom FROM l),
    r AS (SELECT fid, pi, unnest(generate_series(1, len(geom.parts[pi]))) AS ri, geom FROM p),
    v AS (SELECT fid, pi, ri, geom.parts[pi][ri] AS verts FROM r),
    k AS (SELECT fid, pi, verts, unnest(generate_series(1, len(verts) - 1)) AS k FROM v)
    SELECT fid, pi, verts[k].x AS x1, verts[k].y AS y1, verts[k + 1].x AS x2, verts[k + 1].y AS y2
    FROM k WHERE verts[k].x <> verts[k + 1].x OR verts[k].y <> verts[k + 1].y)"""


def contains_sql(points_sql: str, layer_sql: str) -> str:
    """Pairs (point columns, fid) with the point in or on a feature; points have px, py."""
    return f"""
    (WITH pts AS ({points_sql}), e AS {edges_sql(layer_sql)},
    b AS (SELECT fid, pi, MIN(least(x1, x2)) AS x0, MAX(greatest(x1, x2)) AS xx,
                 MIN(least(y1, y2)) AS y0, MAX(greatest(y1, y2)) AS yy FROM e GROUP BY fid, pi),
    c AS (SELECT pts.*, b.fid, b.pi FROM pts JOIN b ON pts.px BETWEEN b.x0 AND b.xx AND pts.py BETWEEN b.y0 AND b.yy),
    h AS (SELECT c.*, e.x1, e.y1, e.x2, e.y2 FROM c JOIN e USING (fid, pi)),
    t AS (SELECT * EXCLUDE (x1, y1, x2, y2),
            CASE WHEN (y1 > py) <> (y2 > py) AND px < x1 + (py - y1) * (x2 - x1) / (y2 - y1) THEN 1 ELSE 0 END AS cr,
            CASE WHEN abs((x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)) <= 1e-9 * sqrt((x2 - x1) ^ 2 + (y2 - y1) ^ 2)
                  AND px BETWEEN least(x1, x2) - 1e-9 AND greatest(x1, x2) + 1e-9
                  AND py BETWEEN least(y1, y2) - 1e-9 AND greatest(y1, y2) + 1e-9 THEN 1 ELSE 0 END AS on_e
          FROM h),
    g AS (SELECT * EXCLUDE (cr, on_e), SUM(cr) AS n, MAX(on_e) AS on_e FROM t GROUP BY ALL)
    SELECT DISTINCT * EXCLUDE (pi, n, on_e) FROM g WHERE on_e = 1 OR n % 2 = 1)"""
