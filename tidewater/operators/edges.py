"""Feature tables as rings, vertices and edges.

A feature's ``geom`` is ``struct<kind, parts: array<array<array<struct<x, y>>>>>``:
polygons > rings > vertices; ring 0 of a polygon is its shell, the others are
holes, and rings are stored closed. Exploding into ring, vertex and edge rows
spreads one huge polygon over many tasks and keeps every later step
(area, containment, projection) in built-in, generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.geodesy import edge_q_integral, ring_area_km2

GEOM_TYPE = ("struct<kind:string,parts:array<array<array<struct<x:double,y:double>>>>>")


def rings(layer: DataFrame, keys: list[str], geom: str = "geom") -> DataFrame:
    """One row per ring: keys, ``polygon`` and ``ring`` indexes (from 0) and ``verts``."""
    polys = layer.select(*keys, F.posexplode(F.col(f"{geom}.parts")).alias("polygon", "rs"))
    out = polys.select(*keys, "polygon", F.posexplode("rs").alias("ring", "verts"))
    return out.withColumns({"polygon": F.col("polygon").cast("int"), "ring": F.col("ring").cast("int")})


POLYGON_BITS = 26


def polygon_id(fid: str, polygon: str) -> Column:
    """One number for a polygon of a feature. No row is large enough to hold 2**26 polygons, so none share it."""
    return F.shiftleft(F.col(fid).cast("bigint"), POLYGON_BITS) + F.col(polygon)


def vertices(layer: DataFrame, keys: list[str], geom: str = "geom") -> DataFrame:
    """One row per stored vertex: keys, polygon, ring, ``seq`` (from 0), x, y."""
    r = rings(layer, keys, geom)
    v = r.select(*keys, "polygon", "ring", F.posexplode("verts").alias("seq", "v"))
    return v.select(*keys, "polygon", "ring", F.col("seq").cast("int").alias("seq"),
                    F.col("v.x").alias("x"), F.col("v.y").alias("y"))


_EDGES_EXPR = """
concat(
  transform(sequence(0, greatest(size(verts) - 2, -1)),
            i -> named_struct('x1', verts[i].x, 'y1', verts[i].y,
                              'x2', verts[i + 1].x, 'y2', verts[i + 1].y)),
  CASE WHEN size(verts) > 1 AND (verts[0].x != verts[size(verts) - 1].x
                                 OR verts[0].y != verts[size(verts) - 1].y)
       THEN array(named_struct('x1', verts[size(verts) - 1].x, 'y1', verts[size(verts) - 1].y,
                               'x2', verts[0].x, 'y2', verts[0].y))
       ELSE array() END)
"""


def ring_edges(ring_rows: DataFrame, keys: list[str]) -> DataFrame:
    """Edges of ring rows (keys, polygon, ring, verts); an open ring gets its closing edge."""
    e = ring_rows.filter(F.size("verts") > 1).select(
        *keys, "polygon", "ring", F.explode(F.expr(_EDGES_EXPR)).alias("e"))
    return e.select(*keys, "polygon", "ring", "e.x1", "e.y1", "e.x2", "e.y2").filter(
        (F.col("x1") != F.col("x2")) | (F.col("y1") != F.col("y2")))


def edges(layer: DataFrame, keys: list[str], geom: str = "geom") -> DataFrame:
    """One row per ring edge: keys, polygon, ring, x1, y1, x2, y2 (degrees)."""
    return ring_edges(rings(layer, keys, geom), keys)


def ring_areas(edge_rows: DataFrame, keys: list[str]) -> DataFrame:
    """Ellipsoidal area (km^2) of every ring of an edge table: keys, polygon, ring, area_km2."""
    q = edge_q_integral(F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2"))
    return (edge_rows.groupBy(*keys, "polygon", "ring").agg(F.sum(q).alias("qsum"))
            .select(*keys, "polygon", "ring", ring_area_km2(F.col("qsum")).alias("area_km2")))


def feature_areas(layer: DataFrame, keys: list[str], geom: str = "geom") -> DataFrame:
    """Per feature: sum over polygons of shell area minus hole areas, in km^2.

    Features without edges (points) get 0.
    """
    ra = ring_areas(edges(layer, keys, geom), keys)
    signed = F.when(F.col("ring") == 0, F.col("area_km2")).otherwise(-F.col("area_km2"))
    per = ra.groupBy(*keys).agg(F.sum(signed).alias("area_km2"))
    return (layer.select(*keys).join(per, keys, "left")
            .withColumn("area_km2", F.coalesce("area_km2", F.lit(0.0))))


def bounds(edge_rows: DataFrame, keys: list[str]) -> DataFrame:
    """Bounding box per (keys, polygon) of an edge table."""
    return edge_rows.groupBy(*keys, "polygon").agg(
        F.least(F.min("x1"), F.min("x2")).alias("minx"), F.greatest(F.max("x1"), F.max("x2")).alias("maxx"),
        F.least(F.min("y1"), F.min("y2")).alias("miny"), F.greatest(F.max("y1"), F.max("y2")).alias("maxy"))


def counts(layer: DataFrame, keys: list[str], geom: str = "geom") -> DataFrame:
    """Numbers of polygons, rings and stored vertices per feature, as expressions on the struct."""
    parts = F.col(f"{geom}.parts")
    return layer.select(
        *keys,
        F.size(parts).cast("int").alias("n_polygons"),
        F.aggregate(parts, F.lit(0), lambda acc, p: acc + F.size(p)).cast("int").alias("n_rings"),
        F.aggregate(parts, F.lit(0).cast("bigint"),
                    lambda acc, p: acc + F.aggregate(p, F.lit(0).cast("bigint"),
                                                     lambda a2, r: a2 + F.size(r))).alias("n_vertices"))
