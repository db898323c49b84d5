"""Land masses: connected groups of land polygons that touch or overlap.

Links between polygons come from two equi-join tests, never from all pairs:

* edges of different polygons that fall in the same small tile are tested for
  a shared point (crossing, touching or overlapping segments);
* the first vertex of each polygon is tested against the other polygons
  (point-in-polygon join), which links a polygon lying wholly inside another.

The links' connected components are the land masses, however long their chains. Each mass's area is the area of
the union of its members, summed over tiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.contains import points_in_polygons
from tidewater.operators.components import connected_components
from tidewater.operators.edges import POLYGON_BITS, edges, polygon_id, rings
from tidewater.operators.regions import flat_rings, union_areas

EDGE_TILE = 0.5


def touch_links(layer: DataFrame, tile: float = EDGE_TILE) -> DataFrame:
    e = edges(layer, ["fid"]).withColumn("node", polygon_id("fid", "polygon"))
    x0, x1 = F.least("x1", "x2"), F.greatest("x1", "x2")
    y0, y1 = F.least("y1", "y2"), F.greatest("y1", "y2")
    et = e.select("node", "x1", "y1", "x2", "y2",
                  F.explode(F.sequence(F.floor(x0 / tile).cast("int"), F.floor(x1 / tile).cast("int"))).alias("tx"),
                  F.floor(y0 / tile).cast("int").alias("ty0"), F.floor(y1 / tile).cast("int").alias("ty1"))
    et = et.select("*", F.explode(F.sequence("ty0", "ty1")).alias("ty")).drop("ty0", "ty1")
    a = et.select(*[F.col(c).alias("a_" + c) for c in ("node", "x1", "y1", "x2", "y2")], "tx", "ty")
    b = et.select(*[F.col(c).alias("b_" + c) for c in ("node", "x1", "y1", "x2", "y2")], "tx", "ty")
    j = a.join(b, ["tx", "ty"]).filter(F.col("a_node") < F.col("b_node"))

    def orient(px, py, qx, qy, rx, ry):
        v = (qx - px) * (ry - py) - (qy - py) * (rx - px)
        return F.when(F.abs(v) < 1e-15, 0).otherwise(F.signum(v))

    def on(px, py, qx, qy, rx, ry):
        return (rx.between(F.least(px, qx), F.greatest(px, qx)) & ry.between(F.least(py, qy), F.greatest(py, qy)))

    A = [F.col("a_" + c) for c in ("x1", "y1", "x2", "y2")]
    B = [F.col("b_" + c) for c in ("x1", "y1", "x2", "y2")]
    o1 = orient(*A, B[0], B[1])
    o2 = orient(*A, B[2], B[3])
    o3 = orient(*B, A[0], A[1])
    o4 = orient(*B, A[2], A[3])
    proper = (o1 * o2 < 0) & (o3 * o4 < 0)
    touch = (((o1 == 0) & on(*A, B[0], B[1])) | ((o2 == 0) & on(*A, B[2], B[3]))
             | ((o3 == 0) & on(*B, A[0], A[1])) | ((o4 == 0) & on(*B, A[2], A[3])))
    return j.filter(proper | touch).select(F.col("a_node").alias("src"), F.col("b_node").alias("dst")).distinct()


def containment_links(layer: DataFrame) -> DataFrame:
    r = rings(layer, ["fid"]).filter(F.col("ring") == 0)
    pts = r.select(polygon_id("fid", "polygon").alias("pnode"), F.col("verts")[0]["x"].alias("px"), F.col("verts")[0]["y"].alias("py"))
    e = edges(layer, ["fid"]).withColumn("node", polygon_id("fid", "polygon")).drop("fid").withColumn("polygon", F.lit(0))
    hit = points_in_polygons(pts, ["pnode"], e, ["node"]).filter(F.col("pnode") != F.col("node"))
    return hit.select(F.least("pnode", "node").alias("src"), F.greatest("pnode", "node").alias("dst")).distinct()


def land_mass_components(countries: DataFrame) -> DataFrame:
    r = rings(countries, ["fid"])
    nodes = r.select(polygon_id("fid", "polygon").alias("node")).distinct()
    links = touch_links(countries).unionByName(containment_links(countries)).distinct()
    members = nodes.join(connected_components(links), "node", "left").select(
        "node", F.coalesce("component", "node").alias("label"), F.shiftright("node", POLYGON_BITS).alias("fid"))
    stats = members.groupBy("label").agg(F.count(F.lit(1)).alias("n_polygons"),
                                         F.count_distinct("fid").alias("n_countries"))
    land = countries.select("fid", F.posexplode("geom.parts").alias("polygon", "rings"))
    by_mass = land.select(polygon_id("fid", "polygon").alias("node"), flat_rings("rings").alias("rings")).join(
        members.select("node", F.col("label").cast("string").alias("grp")), "node")
    area = union_areas(by_mass.select("grp", "rings")).select(F.col("grp").cast("bigint").alias("label"), "area_km2")
    out = stats.join(area, "label", "left")
    return out.select(F.shiftright("label", POLYGON_BITS).alias("first_fid"),
                      F.col("label").bitwiseAND((1 << POLYGON_BITS) - 1).cast("int").alias("first_polygon"),
                      "n_polygons", "n_countries", F.coalesce("area_km2", F.lit(0.0)).alias("area_km2"))
