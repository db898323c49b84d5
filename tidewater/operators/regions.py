"""Union of polygons, cut into tiles so that no shape or group of shapes sits whole in one task.

1. Every polygon is cut at the borders of base tiles. A cut closes each half along the border, which
   carries the polygon's inside over to the next tile. Tiles in which a group has many edges are cut
   into quarters until none is crowded; equal pieces of one tile count once.
2. The slab kernel unites the polygons of a group within one tile and labels the connected parts.
3. Along tile borders, parts that share a stretch of border belong together, and the shared stretch
   vanishes. What only one side covers is a real edge.
4. The links between parts make up pieces. Areas and moments add up; for shapes, the remaining edges of a
   piece are linked into rings.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators import planar as P
from tidewater.operators.components import connected_components
from tidewater.operators.edges import GEOM_TYPE
from tidewater.operators.groups import map_groups, map_runs, portions, spread
from tidewater.session import saved

TILE = 5.0
MOST_EDGES = 256
DEEPEST = 16
EDGES_AT_ONCE = 4096
MOST_SHARED = 8192
PIECES_AT_ONCE = 4096
NEAR = 1e-11
LEAST_AREA = 1e-13
TILE_KEYS = ["grp", "level", "tx", "ty"]
RINGS = "array<array<double>>"


def split_ring(ring: np.ndarray, axis: int, at: float) -> tuple[np.ndarray | None, np.ndarray | None]:
    """Halves of a ring (n x 2 vertices, not closed) below and above a line, each closed along the line.

    Both halves get the same crossing points, whichever way the ring runs along an edge.
    """
    v = ring[:, axis]
    if v.max() <= at:
        return ring, None
    if v.min() >= at:
        return None, ring
    after = np.roll(ring, -1, axis=0)
    across = np.flatnonzero((v - at) * (after[:, axis] - at) < 0)
    if len(across):
        a, b = ring[across], after[across]
        swap = (a[:, axis] > b[:, axis])[:, None]
        low, high = np.where(swap, b, a), np.where(swap, a, b)
        t = (at - low[:, axis]) / (high[:, axis] - low[:, axis])
        point = low + t[:, None] * (high - low)
        point[:, axis] = at
        ring = np.insert(ring, across + 1, point, axis=0)
    v = ring[:, axis]
    return ring[v <= at], ring[v >= at]


def cut_rings(rings: list[np.ndarray], size: float, x: tuple[int, int], y: tuple[int, int]):
    """(tx, ty, rings) of every tile of a range, by halving the range."""
    if not rings:
        return
    if x[1] - x[0] == 1 and y[1] - y[0] == 1:
        yield x[0], y[0], rings
        return
    axis = int(x[1] - x[0] < y[1] - y[0])
    first, last = (x, y)[axis]
    middle = (first + last) // 2
    halves = [split_ring(r, axis, middle * size) for r in rings]
    for k, part in enumerate(((first, middle), (middle, last))):
        yield from cut_rings([h[k] for h in halves if h[k] is not None], size, *((part, y) if axis == 0 else (x, part)))


def _tile_range(values: np.ndarray, size: float) -> tuple[int, int]:
    first = int(np.floor(values.min() / size))
    return first, max(first + 1, int(np.ceil(values.max() / size)))


def _ring_arrays(column: pa.Array) -> list[list[np.ndarray]]:
    """Rings of every row as vertex arrays, without their closing vertex; rings of under three vertices are left out."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    inner = column.values
    rows, at = column.offsets.to_numpy(), inner.offsets.to_numpy()
    flat = inner.values.to_numpy(zero_copy_only=False).astype(float)
    valid = column.is_valid().to_numpy(zero_copy_only=False)
    out = []
    for i in range(len(column)):
        rings = [flat[at[k]:at[k + 1]].reshape(-1, 2) for k in range(rows[i], rows[i + 1])] if valid[i] else []
        rings = [r[:-1] if len(r) > 1 and (r[0] == r[-1]).all() else r for r in rings]
        out.append([r for r in rings if len(r) > 2])
    return out


def _ring_column(rows: list[list[np.ndarray]]) -> pa.Array:
    rings = [r for row in rows for r in row]
    inner = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *(r.size for r in rings)]).astype(np.int32)), pa.array(np.concatenate(rings).ravel()))
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rows)]).astype(np.int32)), inner)


def _inner_edges(rings: list[np.ndarray], size: float, tx: int, ty: int) -> int:
    """Edges that do not run along the tile's border: none if the rings fill the tile."""
    count = 0
    for ring in rings:
        after = np.roll(ring, -1, axis=0)
        along = np.zeros(len(ring), bool)
        for axis, line in ((0, tx), (0, tx + 1), (1, ty), (1, ty + 1)):
            along |= (ring[:, axis] == line * size) & (after[:, axis] == line * size)
        count += len(ring) - int(along.sum())
    return count


def _fills(rings: list[np.ndarray], size: float) -> bool:
    """Whether rings that run along a tile's border only enclose the tile an odd number of times."""
    turns = 0
    for ring in rings:
        (x, y), (x2, y2) = (ring - ring[0]).T, (np.roll(ring, -1, axis=0) - ring[0]).T
        turns += round(abs(float((x * y2 - x2 * y).sum())) / (2 * size * size))
    return turns % 2 == 1


def _pieces(tiles: list[tuple], pieces: list[list[np.ndarray]]) -> pa.RecordBatch:
    names, level, tx, ty, edges, inner = zip(*tiles)
    return pa.RecordBatch.from_arrays(
        [pa.array(names, pa.string()), *(pa.array(c, pa.int32()) for c in (level, tx, ty)), _ring_column(pieces), pa.array(edges, pa.int64()),
         pa.array(inner, pa.int64())], [*TILE_KEYS, "rings", "edges", "inner_edges"])


def _cut(polygons: DataFrame, further: bool, squares: bool = False) -> DataFrame:
    """Pieces of polygons in base tiles, or in the tiles ``deeper`` levels below the one they are in.

    With ``squares``, every piece that fills its tile has the tile's four corners as its only vertices.
    """
    def run(batches):
        for batch in batches:
            grp = batch.column("grp").to_pylist()
            place = batch.select([*TILE_KEYS[1:], "deeper"]).to_pylist() if further else None
            tiles, pieces = [], []
            for i, rings in enumerate(_ring_arrays(batch.column("rings"))):
                if not rings:
                    continue
                if further:
                    level, parts = place[i]["level"] + place[i]["deeper"], 2**place[i]["deeper"]
                    x, y = ((parts * place[i][k], parts * place[i][k] + parts) for k in ("tx", "ty"))
                    if squares:  # only the tiles that the piece reaches
                        every = np.concatenate(rings)
                        x, y = ((max(r[0], t[0]), min(r[1], t[1])) for r, t in zip((x, y), (_tile_range(every[:, k], TILE / 2**level) for k in (0, 1))))
                else:
                    level, every = 0, np.concatenate(rings)
                    x, y = (_tile_range(every[:, k], TILE) for k in (0, 1))
                size = TILE / 2**level
                for tx, ty, part in cut_rings(rings, size, x, y):
                    inner = _inner_edges(part, size, tx, ty)
                    if squares and not inner:
                        if not _fills(part, size):
                            continue
                        part = [np.array([(tx, ty), (tx + 1, ty), (tx + 1, ty + 1), (tx, ty + 1)]) * size]
                    tiles.append((grp[i], level, tx, ty, sum(map(len, part)), inner))
                    pieces.append(part)
                if len(pieces) >= PIECES_AT_ONCE:
                    yield _pieces(tiles, pieces)
                    tiles, pieces = [], []
            if pieces:
                yield _pieces(tiles, pieces)

    return spread(polygons).mapInArrow(run, f"grp string, level int, tx int, ty int, rings {RINGS}, edges long, inner_edges long").dropDuplicates(
        [*TILE_KEYS, "rings"])


def _without_hidden(pieces: DataFrame) -> DataFrame:
    """Leave out the pieces that lie in a tile which another piece of their group fills."""
    full = pieces.filter("inner_edges = 0")
    return pieces.filter("inner_edges > 0").join(full.select(*TILE_KEYS), TILE_KEYS, "left_anti").select(*pieces.columns).unionByName(full)


def tiled(polygons: DataFrame, together: bool = False, most: int | None = None) -> DataFrame:
    """Polygons (grp, rings: flat x, y lists) as pieces in tiles that hold at most 256 edges of a group.

    With ``together``, all groups have the same tiles, with at most 8,192 edges inside; a tile that many
    groups fill is not cut for that. ``most`` sets another number of edges. Tiles stop at a 65,536th of the
    base tile: more edges than that meet in one point.
    """
    keys, edges, most = (TILE_KEYS[1:], "inner_edges", most or MOST_SHARED) if together else (TILE_KEYS, "edges", most or MOST_EDGES)
    deeper = F.when((F.col("n") > 16 * most) & (F.col("level") < DEEPEST - 1), 2).otherwise(1) if together else F.lit(1)
    found, todo = None, saved(_cut(polygons, further=False, squares=together), "tile_pieces")
    while True:
        busy = saved(todo.groupBy(*keys).agg(F.sum(edges).alias("n")).filter(
            (F.col("n") > most) & (F.col("level") < DEEPEST)).select(*keys, deeper.alias("deeper")), "crowded_tiles")
        if busy.isEmpty():
            return (todo if found is None else found.unionByName(todo))
        calm = todo.join(busy, keys, "left_anti")
        found = calm if found is None else found.unionByName(calm)
        crowded = todo.join(busy, keys)
        todo = saved(_cut(_without_hidden(crowded) if together else crowded, further=True, squares=together), "tile_pieces")


PART = ("grp string, area_km2 double, planar double, mx double, my double, west double, south double, inner array<double>, "
        "border array<struct<axis:int,line:double,side:int,lo:double,hi:double>>")


def _flat(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vertices of all rings of a column, where rings begin among them, and where rows begin among the rings."""
    column = column.combine_chunks()
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    rings = column.values
    rows, at = column.offsets.to_numpy(), rings.offsets.to_numpy()
    flat = rings.values.to_numpy()[at[rows[0]]:at[rows[-1]]].reshape(-1, 2)
    return flat, (at[rows[0]:rows[-1] + 1] - at[rows[0]]) // 2, rows - rows[0]


def _ring_edges(vertices: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Edge from every vertex to the next one of its ring."""
    after = np.arange(1, len(vertices) + 1)
    full = at[1:] > at[:-1]
    after[at[1:][full] - 1] = at[:-1][full]
    return np.column_stack([vertices, vertices[after]])


def _lists(values: pa.Array, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), values)


def _unite(table: pa.Table, bounds: np.ndarray):
    """Connected parts of each group's union within its tile, with their edges inside and along the border."""
    vertices, rings, rows = _flat(table.column("rings"))
    edges, begin = _ring_edges(vertices, rings), rings[rows]
    level, tx, ty = (table.column(c).to_numpy()[bounds[:-1]] for c in TILE_KEYS[1:])
    names = table.column("grp").combine_chunks()
    for first, last in portions(np.diff(begin[bounds]), EDGES_AT_ONCE):
        r0, r1 = bounds[first], bounds[last]
        operand = np.repeat(np.arange(r0, r1), np.diff(begin[r0:r1 + 1]))
        group = np.repeat(np.arange(first, last), np.diff(begin[bounds[first:last + 1]]))
        t = P.overlay(edges[begin[r0]:begin[r1]], operand, np.zeros(len(operand), int), P.union_of(0), 1, group)
        if len(t):
            yield _parts(t, names.take(pa.array(bounds[:-1])), TILE / 2.0**level, tx, ty)


def _parts(t: P.Trapezoids, names: pa.Array, size: np.ndarray, tx: np.ndarray, ty: np.ndarray) -> pa.RecordBatch:
    part = t.components(*t.pairs)
    n = part.max() + 1
    place = np.zeros(n, int)
    place[part] = t.group
    planar, mx, my = t.planar()
    west, south = np.full(n, np.inf), np.full(n, np.inf)
    np.minimum.at(west, part, t.xl)
    at_west = t.xl == west[part]
    np.minimum.at(south, part[at_west], t.ylb[at_west])
    seg = P.boundary(t)
    owner = part[seg[:, 4].astype(int)]
    within = place[owner]
    inside, border = np.ones(len(seg), bool), []
    for axis, tile in ((0, tx), (1, ty)):
        for side in (1, 0):
            line = ((tile + 1 - side) * size)[within]
            on = inside & (np.abs(seg[:, axis] - line) < NEAR) & (np.abs(seg[:, axis + 2] - line) < NEAR)
            inside &= ~on
            lo, hi = np.sort(seg[on][:, [1 - axis, 3 - axis]], axis=1).T
            border.append((owner[on], np.full(on.sum(), axis), line[on], np.full(on.sum(), side), lo, hi))
    of, axis, line, side, lo, hi = (np.concatenate(c) for c in zip(*border))
    order = np.argsort(of, kind="stable")
    stretches = pa.StructArray.from_arrays(
        [pa.array(c[order], kind) for c, kind in ((axis, pa.int32()), (line, pa.float64()), (side, pa.int32()), (lo, pa.float64()), (hi, pa.float64()))],
        ["axis", "line", "side", "lo", "hi"])
    inner = P.whole_edges(seg[inside], within[inside])
    owner = part[inner[:, 4].astype(int)]
    inner = inner[np.argsort(owner, kind="stable"), :4]
    sums = [pa.array(np.bincount(part, v, n)) for v in (t.areas_km2(), planar, mx, my)]
    return pa.RecordBatch.from_arrays(
        [names.take(pa.array(place)), *sums, pa.array(west), pa.array(south), _lists(pa.array(inner.ravel()), 4 * np.bincount(owner, minlength=n)),
         _lists(stretches, np.bincount(of, minlength=n))],
        ["grp", "area_km2", "planar", "mx", "my", "west", "south", "inner", "border"])


BORDER = "grp string, a long, b long, seg array<double>"


def _match_border(key: dict, rows) -> list[dict]:
    """Links between parts that share a stretch of one border, and the stretches that one side has alone."""
    ends = np.unique(np.concatenate([rows["lo"], rows["hi"]]))
    ends = ends[np.append(True, np.diff(ends) > NEAR)]
    middle = (ends[1:] + ends[:-1]) / 2
    holder = []
    for side in (0, 1):
        mine = np.flatnonzero(rows["side"] == side)
        mine = mine[np.argsort(rows["lo"][mine])]
        if not len(mine):
            holder.append(np.full(len(middle), -1))
            continue
        k = np.searchsorted(rows["lo"][mine], middle, "right") - 1
        holder.append(np.where((k >= 0) & (rows["hi"][mine[k]] > middle), rows["node"][mine[k]], -1))
    below, above = holder
    both = (below >= 0) & (above >= 0)
    out = [{"grp": key["grp"], "a": int(a), "b": int(b), "seg": None} for a, b in set(zip(below[both], above[both]))]
    for k in np.flatnonzero((below >= 0) != (above >= 0)):
        lo, hi, line = ends[k], ends[k + 1], key["line"]
        # edges run with the inside to their left
        forward = (below[k] >= 0) == (key["axis"] == 0)
        first, last = (lo, hi) if forward else (hi, lo)
        seg = [line, first, line, last] if key["axis"] == 0 else [first, line, last, line]
        node = int(max(below[k], above[k]))
        out.append({"grp": key["grp"], "a": node, "b": node, "seg": [float(v) for v in seg]})
    return out


def _polygons(key: dict, rows) -> list[dict]:
    """Link the edges of one piece into a shell and its holes."""
    shapes = P.link_rings(np.concatenate([np.asarray(s, float).reshape(-1, 4) for s in rows["seg"]]))
    parts = [[[{"x": float(x), "y": float(y)} for x, y in ring] for ring in rings] for rings in shapes]
    return [{"grp": key["grp"], "piece_node": int(key["piece_node"]), "polygons": parts}]


def union_pieces(polygons: DataFrame, with_shape: bool = False) -> DataFrame:
    """Connected pieces of the union of each group's polygons.

    ``polygons`` has grp (text) and rings, see ``flat_rings``. A polygon covers the points that its rings
    enclose an odd number of times; pieces that meet only in points are apart. Returns grp, piece (from 0 by
    smallest x, then smallest y there, then area), area_km2 (WGS84), planar_area, cx and cy (planar centroid)
    and, with ``with_shape``, polygons: the piece's rings as nested lists of x and y. Groups without area
    have no rows.
    """
    united = map_runs(tiled(polygons).select(*TILE_KEYS, "rings"), TILE_KEYS, _unite, PART)
    parts = saved(united.withColumn("node", F.monotonically_increasing_id()), "union_parts")
    sides = parts.select("grp", "node", F.explode("border").alias("b")).select("grp", "node", "b.*")
    along = F.floor((F.col("lo") + F.col("hi")) / (2 * TILE)).alias("stretch")
    borders = saved(map_groups(sides.select("*", along), ["grp", "axis", "line", "stretch"], _match_border, T.StructType.fromDDL(BORDER),
                               arrays=["side", "lo", "hi", "node"]), "union_borders")
    linked = connected_components(borders.filter("seg is null").select(F.col("a").alias("src"), F.col("b").alias("dst")))
    parts = parts.join(linked, "node", "left").withColumn("piece_node", F.coalesce("component", "node")).drop("component")
    sums = parts.groupBy("grp", "piece_node").agg(
        *[F.sum(c).alias(c) for c in ("area_km2", "planar", "mx", "my")], F.min(F.struct("west", "south")).alias("corner"))
    sums = sums.filter(F.col("planar") > LEAST_AREA)
    order = W.partitionBy("grp").orderBy("corner", "area_km2")
    out = sums.select("grp", "piece_node", (F.row_number().over(order) - 1).alias("piece"), "area_km2", F.col("planar").alias("planar_area"),
                      (F.col("mx") / F.col("planar")).alias("cx"), (F.col("my") / F.col("planar")).alias("cy"))
    if with_shape:
        alone = borders.filter("seg is not null").select(F.col("a").alias("node"), "seg")
        segs = parts.select("grp", "piece_node", F.col("inner").alias("seg")).filter(F.size("seg") > 0).unionByName(
            parts.select("grp", "piece_node", "node").join(alone, "node").drop("node"))
        schema = T.StructType.fromDDL(f"grp string, piece_node long, polygons {POLYGONS}")
        out = out.join(map_groups(segs, ["grp", "piece_node"], _polygons, schema), ["grp", "piece_node"])
    return out.drop("piece_node")


POLYGONS = GEOM_TYPE.split("parts:")[1][:-1]


def flat_rings(rings: str | Column) -> Column:
    """Rings of one polygon (arrays of x, y structs) as flat lists of numbers."""
    return F.transform(rings, lambda r: F.flatten(F.transform(r, lambda v: F.array(v["x"], v["y"]))))


def polygon_rows(layer: DataFrame, grp: Column) -> DataFrame:
    """One row for each polygon of a layer, as ``union_pieces`` takes them."""
    return layer.select(grp.cast("string").alias("grp"), F.explode("geom.parts").alias("p")).select("grp", flat_rings("p").alias("rings"))


def shape(polygons: str) -> Column:
    """Geometry made of a list of polygons."""
    kind = F.when(F.size(polygons) == 1, "POLYGON").otherwise("MULTIPOLYGON")
    return F.struct(kind.alias("kind"), F.col(polygons).alias("parts")).cast(GEOM_TYPE)


def union_areas(polygons: DataFrame) -> DataFrame:
    """(grp, area_km2): area of the union of each group's polygons; groups without area have no row."""
    united = map_runs(tiled(polygons).select(*TILE_KEYS, "rings"), TILE_KEYS, _unite, PART)
    return united.groupBy("grp").agg(F.sum("area_km2").alias("area_km2"))


def _overlaps(table: pa.Table, bounds: np.ndarray):
    """Common area of every two groups within each tile."""
    names = table.column("grp").cast(pa.int64()).to_numpy()
    for r0, r1 in zip(bounds[:-1], bounds[1:]):
        rows = table.slice(r0, r1 - r0)
        vertices, rings, first = _flat(rows.column("rings"))
        ids, member = np.unique(names[r0:r1], return_inverse=True)
        if len(ids) < 2:
            continue
        of_edge = np.repeat(np.arange(r1 - r0), np.diff(rings[first]))
        order = np.argsort(member[of_edge], kind="stable")
        edges, operand = _ring_edges(vertices, rings)[order], of_edge[order]
        at = np.searchsorted(member[operand], np.arange(len(ids) + 1))
        low, high = (f.reduceat(edges[:, :2], at[:-1]) for f in (np.minimum, np.maximum))
        for a in range(len(ids) - 1):
            b = a + 1 + np.flatnonzero(((low[a] < high[a + 1:]) & (low[a + 1:] < high[a])).all(axis=1))
            sizes = at[a + 1] - at[a] + at[b + 1] - at[b]
            for i, j in portions(sizes, EDGES_AT_ONCE):
                yield from _common(ids, edges, operand, at, low, high, a, b[i:j])


def _common(ids, edges, operand, at, low, high, a: int, b: np.ndarray):
    """Common area of member ``a`` of a tile and each of the members ``b``."""
    own, sizes = np.arange(at[a], at[a + 1]), at[b + 1] - at[b]
    other = np.repeat(at[b] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    pick = np.concatenate([np.tile(own, len(b)), other])
    pair = np.concatenate([np.repeat(np.arange(len(b)), len(own)), np.repeat(np.arange(len(b)), sizes)])
    side = np.repeat([0, 1], [len(own) * len(b), len(other)])
    e, (left, _), (right, top) = edges[pick], np.maximum(low[a], low[b]).T, np.minimum(high[a], high[b]).T
    # edges beside or above the common box change nothing inside it
    near = (np.maximum(e[:, 0], e[:, 2]) > left[pair]) & (np.minimum(e[:, 0], e[:, 2]) < right[pair]) & (np.minimum(e[:, 1], e[:, 3]) <= top[pair])
    e, pair, side, pick = P.between(e[near], left[pair[near]], right[pair[near]]), pair[near], side[near], pick[near]
    t = P.overlay(e, 2 * operand[pick] + side, side, P.intersection_of(0, 1), 2, pair)
    if len(t):
        area, planar = (np.bincount(t.group, v, len(b)) for v in (t.areas_km2(), t.planar()[0]))
        k = np.flatnonzero(planar > 0)
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(k), ids[a])), pa.array(ids[b[k]]), pa.array(area[k]), pa.array(planar[k])],
                                         ["a", "b", "area_km2", "planar_area"])


def overlaps(polygons: DataFrame) -> DataFrame:
    """(a, b, area_km2): every two groups, a < b, whose unions of polygons have area in common.

    ``polygons`` as for ``union_pieces``, with whole numbers as grp. Only pieces in tiles and sums of areas
    are shuffled, never the outlines of a pair.
    """
    tiles = tiled(polygons, together=True).select(*TILE_KEYS, "rings")
    found = map_runs(tiles, TILE_KEYS[1:], _overlaps, "a long, b long, area_km2 double, planar_area double")
    sums = found.groupBy("a", "b").agg(F.sum("area_km2").alias("area_km2"), F.sum("planar_area").alias("planar"))
    return sums.filter(F.col("planar") > 1e-12).drop("planar")


def _covered(table: pa.Table, bounds: np.ndarray):
    """Area that the cover has in common with every two groups of the other layers, within each tile."""
    names, inner = table.column("grp").to_pylist(), table.column("inner_edges").to_numpy()
    vertices, rings, first = _flat(table.column("rings"))
    edges, begin = _ring_edges(vertices, rings), rings[first]
    todo, size = [], 0
    for r0, r1 in zip(bounds[:-1], bounds[1:]):
        cover, a, b = layers = {}, {}, {}
        for r in range(r0, r1):
            layers[int(names[r][0])].setdefault(names[r][1:], []).append(r)
        for layer in layers:  # a piece that fills the tile hides the others of its group
            layer.update({k: next(([r] for r in rows if not inner[r]), rows) for k, rows in layer.items()})
        for rows in cover.values():
            for i, j in product(a, b):
                todo.append((i, j, (rows, a[i], b[j])))
                size += sum(int(begin[r + 1] - begin[r]) for part in todo[-1][2] for r in part)
                if size >= EDGES_AT_ONCE // 4:
                    yield from _covered_areas(edges, begin, todo)
                    todo, size = [], 0
    if todo:
        yield from _covered_areas(edges, begin, todo)


def _covered_areas(edges: np.ndarray, begin: np.ndarray, todo: list[tuple]):
    """Areas that lie in all three layers, for several (a, b, rows of each layer) at once."""
    rows = np.concatenate([part for _, _, parts in todo for part in parts])
    counts = np.array([[len(part) for part in parts] for _, _, parts in todo])
    sizes = begin[rows + 1] - begin[rows]
    pick = np.repeat(begin[rows] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    layer = np.repeat(np.repeat(np.tile([0, 1, 2], len(todo)), counts.ravel()), sizes)
    group = np.repeat(np.repeat(np.arange(len(todo)), counts.sum(axis=1)), sizes)
    t = P.overlay(edges[pick], np.repeat(np.arange(len(rows)), sizes), layer, P.intersection_of(0, 1, 2), 3, group)
    if len(t):
        area, planar = (np.bincount(t.group, v, len(todo)) for v in (t.areas_km2(), t.planar()[0]))
        yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in todo]), pa.array([x[1] for x in todo]), pa.array(area), pa.array(planar)],
                                         ["a", "b", "area_km2", "planar_area"])


def covered_areas(cover: DataFrame, a: DataFrame, b: DataFrame) -> DataFrame:
    """(a, b, area_km2): what the union of the polygons of ``cover`` has in common with group a of one layer and group b of another.

    All three have grp (text) and rings, as for ``union_pieces``; ``cover`` is one group. The layers are cut into
    the same tiles, so a task holds only what lies in a few small tiles, however many polygons crowd there.
    """
    layers = [df.select(F.concat(F.lit(str(k)), "grp").alias("grp"), "rings") for k, df in enumerate((cover, a, b))]
    tiles = tiled(layers[0].unionByName(layers[1]).unionByName(layers[2]), together=True, most=MOST_EDGES).select(*TILE_KEYS, "rings", "inner_edges")
    found = map_runs(tiles, TILE_KEYS[1:], _covered, "a string, b string, area_km2 double, planar_area double")
    sums = found.groupBy("a", "b").agg(F.sum("area_km2").alias("area_km2"), F.sum("planar_area").alias("planar"))
    return sums.filter(F.col("planar") > 1e-12).drop("planar")


def shape_id() -> Column:
    """Name of a feature's shape: equal shapes have one name, so that they are worked on once."""
    return F.concat_ws(":", F.xxhash64("geom.parts"), F.hash("geom.parts"))


def repair_pieces(layer: DataFrame, keep_cols: list[str], with_geom: bool = False) -> DataFrame:
    """One row per piece of each feature's repaired shape, the union of its polygons by the even-odd rule.

    Columns: ``keep_cols``, piece (from 0, by westernmost then southernmost vertex), area_km2 (WGS84),
    planar_area, cx, cy (planar centroid) and, with ``with_geom``, the piece as ``geom``.
    """
    pieces = union_pieces(polygon_rows(layer, shape_id()), with_geom)
    out = layer.select(*keep_cols, shape_id().alias("grp")).join(pieces, "grp").drop("grp")
    return out.withColumn("geom", shape("polygons")).drop("polygons") if with_geom else out


def group_pieces(layer: DataFrame, keys: list[str], totals: list[Column], with_shape: bool = False) -> DataFrame:
    """Pieces of the union of all features that agree in ``keys`` (null is a value), beside the groups' ``totals``.

    A group whose shapes have no area has one row without a piece.
    """
    name = F.to_json(F.struct(*keys))
    groups = layer.groupBy(*keys).agg(*totals).withColumn("grp", name)
    return groups.join(union_pieces(polygon_rows(layer, name), with_shape), "grp", "left")


def dissolve(layer: DataFrame, keys: list[str], totals: list[Column]) -> DataFrame:
    """One shape for all features that agree in ``keys``, without inner borders.

    Returns the keys, the ``totals`` (aggregates over the features), n_pieces, area_km2 and geom; a group
    whose shapes have no area has area 0 and no geom.
    """
    pieces = group_pieces(layer, keys, totals, with_shape=True)
    own = [c for c in pieces.columns if c not in ("grp", "piece", "area_km2", "planar_area", "cx", "cy", "polygons")]
    ordered = F.array_sort(F.collect_list(F.when(F.col("piece").isNotNull(), F.struct("piece", "polygons"))))
    merged = pieces.groupBy("grp").agg(
        *[F.first(c).alias(c) for c in own], F.count("piece").cast("int").alias("n_pieces"),
        F.coalesce(F.sum("area_km2"), F.lit(0.0)).alias("area_km2"), F.flatten(F.transform(ordered, lambda p: p["polygons"])).alias("parts"))
    return merged.select(*own, "n_pieces", "area_km2", F.when(F.size("parts") > 0, shape("parts")).alias("geom"))
