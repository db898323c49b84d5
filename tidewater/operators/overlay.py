"""Spark side of the polygon overlay: pair overlays and tile clipping.

* :func:`pair_overlay` groups edge rows by a pair key and keeps what a set
  predicate over edge classes selects (``applyInPandas``). Groups are bounded
  because the large operands are first clipped to the small operand's box by
  :func:`clip_rings_to_boxes`, which runs right after a broadcast join, in the
  same stage, so only clipped edges are shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators import planar as P
from tidewater.operators.edges import GEOM_TYPE
from tidewater.operators.groups import map_groups, spread



def _vertex_lists(arr: pa.Array):
    """list<struct<x, y>> column -> (offsets, xs, ys) numpy arrays, without per-vertex objects."""
    arr = arr.combine_chunks() if isinstance(arr, pa.ChunkedArray) else arr
    offsets = arr.offsets.to_numpy(zero_copy_only=False)
    flat = arr.values
    xs = flat.field("x").to_numpy(zero_copy_only=False).astype(float)
    ys = flat.field("y").to_numpy(zero_copy_only=False).astype(float)
    return offsets, xs, ys


def _geom_value(polys):
    if not polys:
        return None
    parts = [[[{"x": float(x), "y": float(y)} for x, y in zip(xs, ys)] for xs, ys in poly] for poly in polys]
    return {"kind": "POLYGON" if len(parts) == 1 else "MULTIPOLYGON", "parts": parts}


# ------------------------------------------------------------------ clipping

def clip_rings_to_boxes(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Clip ring rows (keys, operand, klass, verts, bx0, by0, bx1, by1) to their box; emit edges."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructField, StructType, LongType, IntegerType, DoubleType
    rows = rows.select(*keys, F.col("operand").cast("bigint"), F.col("klass").cast("int"), "verts",
                       *[F.col(c).cast("double") for c in ("bx0", "by0", "bx1", "by1")])
    st = StructType([rows.schema[k] for k in keys] + [
        StructField("operand", LongType()), StructField("klass", IntegerType())] + [
        StructField(c, DoubleType()) for c in ("x1", "y1", "x2", "y2")])
    arrow_schema = to_arrow_schema(st)

    def run(batches):
        for batch in batches:
            off, vx, vy = _vertex_lists(batch.column("verts"))
            d = batch.drop_columns(["verts"]).to_pydict()
            recs = {k: [] for k in keys}
            cols = {c: [] for c in ("operand", "klass", "x1", "y1", "x2", "y2")}
            for i in range(batch.num_rows):
                xs, ys = vx[off[i]:off[i + 1]], vy[off[i]:off[i + 1]]
                cx, cy = P.clip_ring_to_box(xs, ys, d["bx0"][i], d["by0"][i], d["bx1"][i], d["by1"][i])
                if len(cx) < 4:
                    continue
                e = P.ring_edges_np(cx, cy)
                n = len(e)
                for k in keys:
                    recs[k].extend([d[k][i]] * n)
                cols["operand"].extend([d["operand"][i]] * n)
                cols["klass"].extend([d["klass"][i]] * n)
                for j, c in enumerate(("x1", "y1", "x2", "y2")):
                    cols[c].extend(e[:, j].tolist())
            if cols["x1"]:
                yield pa.RecordBatch.from_pydict({**recs, **cols}, schema=arrow_schema)

    return spread(rows).mapInArrow(run, st)


def chop_rings(ring_rows: DataFrame, keys: list[str], tile: float = 1.0) -> DataFrame:
    """Cut rings into tile pieces once: keys, operand, tx, ty, verts (closed, clipped to the tile).

    A piece keeps the even-odd fill of its ring inside its tile, and pieces of
    other tiles add an even number of crossings, so any later overlay may use
    just the pieces of the tiles it touches, with the ring's operand id. Each
    ring is cut into column strips first and each strip into tiles, so a long
    ring is scanned once per column, not once per tile.
    """
    from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, LongType, StructField, StructType)
    from pyspark.sql.pandas.types import to_arrow_schema
    t = ring_rows.select(*keys, F.col("operand").cast("bigint").alias("operand"), "verts")
    vtype = ArrayType(StructType([StructField("x", DoubleType()), StructField("y", DoubleType())]))
    st = StructType([t.schema[k] for k in keys] + [
        StructField("operand", LongType()), StructField("tx", IntegerType()), StructField("ty", IntegerType()),
        StructField("verts", vtype)])
    arrow_schema = to_arrow_schema(st)

    def pieces_of(xs, ys):
        if len(xs) < 4:
            return
        for tx in range(int(np.floor(xs.min() / tile)), int(np.floor(xs.max() / tile)) + 1):
            sx, sy = P.clip_ring_to_box(xs, ys, tx * tile, -1e9, (tx + 1) * tile, 1e9)
            if len(sx) < 4:
                continue
            for ty in range(int(np.floor(sy.min() / tile)), int(np.floor(sy.max() / tile)) + 1):
                cx, cy = P.clip_ring_to_box(sx, sy, tx * tile, ty * tile, (tx + 1) * tile, (ty + 1) * tile)
                if len(cx) >= 4:
                    yield tx, ty, cx, cy

    def run(batches):
        for batch in batches:
            off, vx, vy = _vertex_lists(batch.column("verts"))
            d = batch.drop_columns(["verts"]).to_pydict()
            cols = {k: [] for k in keys}
            ops, txs, tys, xs_all, ys_all, lens = [], [], [], [], [], []
            for i in range(batch.num_rows):
                for tx, ty, cx, cy in pieces_of(vx[off[i]:off[i + 1]], vy[off[i]:off[i + 1]]):
                    for k in keys:
                        cols[k].append(d[k][i])
                    ops.append(d["operand"][i])
                    txs.append(tx)
                    tys.append(ty)
                    xs_all.append(cx)
                    ys_all.append(cy)
                    lens.append(len(cx))
            if not lens:
                continue
            offsets = pa.array(np.concatenate([[0], np.cumsum(lens)]).astype(np.int32))
            verts = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(
                [pa.array(np.concatenate(xs_all)), pa.array(np.concatenate(ys_all))], names=["x", "y"]))
            arrays = [pa.array(cols[k], type=arrow_schema.field(k).type) for k in keys]
            arrays += [pa.array(ops, pa.int64()), pa.array(txs, pa.int32()), pa.array(tys, pa.int32()), verts]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return spread(t).mapInArrow(run, st)


def box_tiles(df: DataFrame, tile: float = 1.0) -> DataFrame:
    """Explode rows with a box (bx0, bx1, by0, by1) into the tiles (tx, ty) it touches."""
    return (df.withColumn("tx", F.explode(F.sequence(F.floor(F.col("bx0") / tile).cast("int"),
                                                     F.floor(F.col("bx1") / tile).cast("int"))))
            .withColumn("ty", F.explode(F.sequence(F.floor(F.col("by0") / tile).cast("int"),
                                                   F.floor(F.col("by1") / tile).cast("int")))))


# ------------------------------------------------------------------ pair overlays

def pair_overlay(edge_rows: DataFrame, keys: list[str], n_classes: int, mode: str = "all",
                 with_geom: bool = False, with_pieces: bool = False) -> DataFrame:
    """Per group of ``keys``: the region inside every class (``mode='all'``) or any class (``'any'``).

    ``edge_rows`` has keys, operand (parity unit), klass, x1, y1, x2, y2.
    Returns keys, area_km2, planar_area, cx, cy, n_pieces (counted only with
    ``with_pieces`` or ``with_geom``, else NULL) and, with ``with_geom``, geom.

    Rows are hash-partitioned on the keys and sorted within partitions, and one
    ``mapInArrow`` call walks all groups of a partition, so many small groups
    do not each pay for a separate Python round trip.
    """
    from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType, _parse_datatype_string
    fields = [edge_rows.schema[k] for k in keys] + [
        StructField("area_km2", DoubleType()), StructField("planar_area", DoubleType()),
        StructField("cx", DoubleType()), StructField("cy", DoubleType()), StructField("n_pieces", IntegerType())]
    if with_geom:
        fields.append(StructField("geom", _parse_datatype_string(GEOM_TYPE)))
    st = StructType(fields)
    pred = (P.intersection_of(*range(n_classes)) if mode == "all"
            else (lambda ins: ins.any(axis=1)))

    def one(e, op, kl):
        t = P.overlay(e, op * n_classes + kl, kl, pred, n_classes)
        if len(t) == 0:
            return {"area_km2": 0.0, "planar_area": 0.0, "cx": None, "cy": None, "n_pieces": 0,
                    **({"geom": None} if with_geom else {})}
        pa_, mx, my = t.planar()
        parea = float(pa_.sum())
        rec = {"area_km2": float(t.areas_km2().sum()), "planar_area": parea,
               "cx": float(mx.sum() / parea) if parea else None,
               "cy": float(my.sum() / parea) if parea else None, "n_pieces": None}
        if with_pieces or with_geom:
            pcs, piece_of = P.pieces(t)
            rec["n_pieces"] = len(pcs)
            if with_geom:
                rec["geom"] = _geom_value(P.trace(t, piece_of))
        return rec

    def per_group(key, cols):
        e = np.column_stack([cols["x1"], cols["y1"], cols["x2"], cols["y2"]]).astype(float)
        rec = one(e, cols["operand"], cols["klass"].astype(int))
        return [{**key, **rec}]

    return map_groups(edge_rows, keys, per_group, st,
                      arrays=["x1", "y1", "x2", "y2", "operand", "klass"])


def box_pairs(a: DataFrame, b: DataFrame, tile: float = 5.0) -> DataFrame:
    """Pairs of rows whose boxes overlap with area, found by an equi-join on grid tiles.

    ``a`` and ``b`` carry their keys plus ``x0, x1, y0, y1``. Both sides are
    exploded into the tiles their boxes touch and joined on the tile; each pair
    is kept once, in the tile holding the south-west corner of the overlap.
    Returns the keys of both sides and the overlap box ``bx0, bx1, by0, by1``.
    """
    def tiles(df, p):
        cols = [c for c in df.columns if c not in ("x0", "x1", "y0", "y1")]
        t = df.select(*cols, *[F.col(c).alias(p + c) for c in ("x0", "x1", "y0", "y1")],
                      F.explode(F.sequence(F.floor(F.col("x0") / tile).cast("int"),
                                           F.floor(F.col("x1") / tile).cast("int"))).alias("_tx"),
                      F.floor(F.col("y0") / tile).cast("int").alias("_ty0"),
                      F.floor(F.col("y1") / tile).cast("int").alias("_ty1"))
        return t.select("*", F.explode(F.sequence("_ty0", "_ty1")).alias("_ty")).drop("_ty0", "_ty1"), cols

    ta, ka = tiles(a, "_a")
    tb, kb = tiles(b, "_b")
    j = ta.join(tb, ["_tx", "_ty"])
    ox, oy = F.greatest("_ax0", "_bx0"), F.greatest("_ay0", "_by0")
    j = j.filter((F.col("_ax0") < F.col("_bx1")) & (F.col("_bx0") < F.col("_ax1"))
                 & (F.col("_ay0") < F.col("_by1")) & (F.col("_by0") < F.col("_ay1"))
                 & (F.col("_tx") == F.floor(ox / tile)) & (F.col("_ty") == F.floor(oy / tile)))
    return j.select(*ka, *kb, ox.alias("bx0"), F.least("_ax1", "_bx1").alias("bx1"),
                    oy.alias("by0"), F.least("_ay1", "_by1").alias("by1"))
