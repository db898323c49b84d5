"""Protected areas: repair, discs, catalog and protection per zone.

Polygon sites are repaired by the even-odd rule and united in tiles, so that a
detailed site is spread over many tasks. Point sites become discs whose radius follows the reported
area, round in degrees. Protection per zone clips every protected shape to
every zone it may touch: candidate pairs come from a join of boxes, the zone's
country and ecoregion rings are clipped to the shape's box right after a
broadcast join (so only clipped edges are shuffled), and the kernel keeps the
part inside all three.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.columns import disc_radius, keep_in
from tidewater.operators.contains import points_in_polygons
from tidewater.operators.edges import GEOM_TYPE, edges, ring_areas, ring_edges, rings
from tidewater.operators.overlay import box_pairs, box_tiles, chop_rings, clip_rings_to_boxes, pair_overlay
from tidewater.operators.regions import dissolve, group_pieces, polygon_rows, repair_pieces, shape_id, union_areas
from tidewater.plans.zones import country_rings, eco_rings, ring_boxes, zone_boxes

EXCLUDED_IUCN = ["Not Applicable", "Not Reported", "Not Assigned"]
DISC_SEGMENTS = 120
CHOP_TILE = 5.0


# ------------------------------------------------------------------ polygons

def protected_pieces(mpa_polygons: DataFrame, countries: list[str] | None = None,
                     with_geom: bool = True) -> DataFrame:
    layer = mpa_polygons if countries is None else mpa_polygons.filter(F.col("iso3").isin(list(countries)))
    return repair_pieces(layer, ["fid", "wdpaid", "wdpa_pid", "name", "iso3", "iucn_cat", "rep_area",
                                 "rep_m_area"], with_geom=with_geom)


def protected_polygons(mpa_polygons: DataFrame, countries: list[str] | None = None) -> DataFrame:
    p = protected_pieces(mpa_polygons, countries, True)
    return p.select("fid", "piece", "wdpaid", "name", "iucn_cat", F.col("area_km2").alias("mpa_area"),
                    F.lit("polygons").alias("source"), "geom")


def raw_areas(layer: DataFrame) -> DataFrame:
    """Area without repair: per polygon |shell| minus |holes|, summed (km^2)."""
    ra = ring_areas(edges(layer, ["fid"]), ["fid"])
    signed = F.when(F.col("ring") == 0, F.col("area_km2")).otherwise(-F.col("area_km2"))
    return ra.groupBy("fid").agg(F.sum(signed).alias("raw_area_km2"))


def repaired_mpa_areas(mpa_polygons: DataFrame) -> DataFrame:
    p = protected_pieces(mpa_polygons, None, False).groupBy("fid").agg(
        F.count(F.lit(1)).cast("int").alias("n_pieces"), F.sum("area_km2").alias("area_km2"))
    base = mpa_polygons.select("fid", "wdpaid", "gis_area")
    out = base.join(p, "fid", "left").join(raw_areas(mpa_polygons), "fid", "left")
    out = out.withColumns({"n_pieces": F.coalesce("n_pieces", F.lit(0)),
                           "area_km2": F.coalesce("area_km2", F.lit(0.0)),
                           "raw_area_km2": F.coalesce("raw_area_km2", F.lit(0.0))})
    changed = F.abs(F.col("area_km2") - F.col("raw_area_km2")) > F.lit(1e-9) * F.greatest(
        F.abs("raw_area_km2"), F.lit(1.0))
    return out.select("fid", "wdpaid", "n_pieces", "area_km2", "raw_area_km2", changed.alias("changed"),
                      "gis_area")


def mpa_part_centroids(mpa_polygons: DataFrame, ids: list[int] | None = None) -> DataFrame:
    layer = mpa_polygons if ids is None else mpa_polygons.filter(F.col("wdpaid").isin(list(ids)))
    p = protected_pieces(layer, None, False)
    return p.select("fid", "piece", "wdpaid", "wdpa_pid", "name", "iso3", "iucn_cat", "rep_area",
                    "rep_m_area", "area_km2", "cx", "cy")


def site_part_centroids(mpa_polygons: DataFrame, ids: list[int] | None = None) -> DataFrame:
    """Pieces of every site: all its rows, parcels and repeated deliveries alike, are merged first.

    ``ids`` limits the result to some sites. Sites without area have no rows.
    """
    layer = mpa_polygons if ids is None else mpa_polygons.filter(F.col("wdpaid").isin(list(ids)))
    pieces = group_pieces(layer, ["wdpaid"], [F.count("*").alias("n_rows")])
    return pieces.filter("piece is not null").select("wdpaid", "piece", "n_rows", "area_km2", "cx", "cy")


def dissolved_protection(mpa_polygons: DataFrame, keys: tuple[str, ...] = ("iso3", "iucn_cat")) -> DataFrame:
    """Protected areas merged into one shape for each value of ``keys``, with totals of their rows.

    summed_km2 adds up the rows' own areas; area_km2 counts every place once. Missing values form a group.
    """
    own = union_areas(polygon_rows(mpa_polygons, shape_id())).withColumnRenamed("area_km2", "own_km2")
    layer = mpa_polygons.withColumn("grp", shape_id()).join(own, "grp", "left").drop("grp")
    totals = [F.count("*").alias("n_rows"), F.count_distinct("wdpaid").alias("n_sites"), F.sum("rep_area").alias("rep_area"),
              F.sum("gis_area").alias("gis_area"), F.coalesce(F.sum("own_km2"), F.lit(0.0)).alias("summed_km2")]
    return dissolve(layer, list(keys), totals).drop("n_pieces")


# ------------------------------------------------------------------ points and discs

def point_sites(mpa_points: DataFrame) -> DataFrame:
    """One row per point of each point site (point numbered from 0)."""
    r = rings(mpa_points, ["fid"])
    pts = r.select("fid", "polygon", "ring", F.col("verts")[0].alias("v"))
    pts = pts.select("fid", (F.col("polygon")).cast("int").alias("point"), F.col("v.x").alias("lon"),
                     F.col("v.y").alias("lat"))
    return mpa_points.drop("geom").join(pts, "fid")


def disc_ring(lon: str = "lon", lat: str = "lat", radius: str = "radius_deg", n: int = DISC_SEGMENTS):
    """Closed 120-gon around (lon, lat), as an array of (x, y) structs."""
    step = 2 * math.pi / n
    body = F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: F.struct(
        (F.col(lon) + F.col(radius) * F.cos(i * F.lit(step))).alias("x"),
        (F.col(lat) + F.col(radius) * F.sin(i * F.lit(step))).alias("y")))
    return F.concat(body, F.slice(body, 1, 1))


def protected_discs(mpa_points: DataFrame, countries: list[str] | None = None) -> DataFrame:
    layer = mpa_points if countries is None else mpa_points.filter(F.col("iso3").isin(list(countries)))
    p = point_sites(layer.filter(F.col("rep_area") > 0))
    p = p.withColumn("radius_deg", disc_radius("rep_area", "lat"))
    geom = F.struct(F.lit("POLYGON").alias("kind"), F.array(F.array(disc_ring())).alias("parts"))
    return p.select("fid", "point", "wdpaid", "name", "iucn_cat", "lon", "lat", "radius_deg",
                    F.col("rep_area").alias("mpa_area"), F.lit("points").alias("source"),
                    geom.cast(GEOM_TYPE).alias("geom"))


def disc_areas(discs: DataFrame) -> DataFrame:
    """WGS84 area of each disc (fid, point, disc_area)."""
    r = discs.select("fid", "point", F.lit(0).alias("polygon"), F.lit(0).alias("ring"),
                     F.col("geom.parts")[0][0].alias("verts"))
    ra = ring_areas(ring_edges(r, ["fid", "point"]), ["fid", "point"])
    return ra.select("fid", "point", F.col("area_km2").alias("disc_area"))


def disc_area_audit(mpa_points: DataFrame) -> DataFrame:
    d = protected_discs(mpa_points)
    a = disc_areas(d)
    out = d.select("fid", "point", "wdpaid", "lat", F.col("mpa_area").alias("rep_area")).join(a, ["fid", "point"])
    return out.withColumns({"diff": F.col("disc_area") - F.col("rep_area"),
                            "ratio": F.col("disc_area") / F.col("rep_area")})


# ------------------------------------------------------------------ catalog

def mpa_catalog(mpa_polygons: DataFrame, mpa_points: DataFrame) -> DataFrame:
    pcs = protected_pieces(mpa_polygons, None, False).select(
        F.lit("polygons").alias("source"), "fid", "piece", "wdpaid", "name", "iso3", "iucn_cat", "rep_area",
        "rep_m_area", F.col("cx").alias("lon"), F.col("cy").alias("lat"))
    pts = point_sites(mpa_points).select(
        F.lit("points").alias("source"), "fid", F.col("point").alias("piece"), "wdpaid", "name", "iso3",
        "iucn_cat", "rep_area", "rep_m_area", "lon", "lat")
    cat = pcs.unionByName(pts).filter(keep_in("iucn_cat", EXCLUDED_IUCN, negate=True))
    return cat.withColumn("on_map", F.coalesce(F.col("rep_m_area") > 0, F.lit(False)))


def catalog_zones(catalog: DataFrame, eez: DataFrame, ecoregions: DataFrame, zones: DataFrame,
                  level: str = "ecoregion") -> DataFrame:
    """Catalog points assigned to every zone holding them (borders included)."""
    pts = catalog.withColumns({"px": F.col("lon"), "py": F.col("lat")})
    keys = ["source", "fid", "piece"]
    ez_layer = eez.select(F.col("fid").alias("eez_fid"), F.col("iso_ter1").alias("iso3"), "geom")
    ez = points_in_polygons(pts, keys, edges(ez_layer, ["eez_fid"]), ["eez_fid"])
    ez = ez.join(ez_layer.select("eez_fid", "iso3"), "eez_fid")
    ec_layer = ecoregions.select(F.col("fid").alias("eco_fid"), "ecoregion", "realm", "geom")
    ec = points_in_polygons(pts, keys, edges(ec_layer, ["eco_fid"]), ["eco_fid"])
    ec = ec.join(ec_layer.select("eco_fid", "ecoregion", "realm"), "eco_fid")
    grp = "eco_fid" if level == "ecoregion" else "realm"
    pairs = (ez.filter(F.col("iso3").isNotNull()).select(*keys, "iso3")
             .join(ec.select(*keys, grp), keys).distinct())
    return pairs.join(zones, ["iso3", grp])


def coverage_by_centroid(catalog: DataFrame, eez: DataFrame, ecoregions: DataFrame, zones: DataFrame,
                         level: str = "ecoregion") -> DataFrame:
    grp = "eco_fid" if level == "ecoregion" else "realm"
    name = "ecoregion" if level == "ecoregion" else "realm"
    zsel = zones.select("iso3", grp, *([] if grp == name else [name]), "area_km2")
    a = catalog_zones(catalog, eez, ecoregions, zsel, level)
    a = a.join(catalog.select("source", "fid", "piece", "wdpaid", "rep_area", "name"), ["source", "fid", "piece"])
    ztot = a.groupBy("iso3", grp).agg(F.sum("rep_area").alias("_tot"))
    a = a.join(ztot, ["iso3", grp])
    return a.select("source", "fid", "piece", "wdpaid", "iso3", name, "rep_area", "area_km2",
                    F.try_divide("rep_area", "area_km2").alias("mpa_share"),
                    F.try_divide("_tot", "area_km2").alias("zone_share"), "name")


def coverage_anomalies(coverage: DataFrame, catalog: DataFrame) -> DataFrame:
    m, z = (F.coalesce(F.col(c) > 1, F.lit(False)) for c in ("mpa_share", "zone_share"))
    out = coverage.filter(m | z).withColumn(
        "reason", F.when(m & ~z, F.lit("mpa")).when(z & ~m, F.lit("zone")).otherwise(F.lit("both")))
    return out.select("source", "fid", "piece", "wdpaid", "name", "iso3", "ecoregion", "mpa_share",
                      "zone_share", "reason")


def unassigned_mpas(catalog: DataFrame, coverage: DataFrame) -> DataFrame:
    keys = ["source", "fid", "piece"]
    return catalog.join(coverage.select(*keys).distinct(), keys, "left_anti").select(
        *keys, "wdpaid", "name", "iso3", "lon", "lat")


# ------------------------------------------------------------------ overlay coverage

def protected_shape_rings(mpa_polygons: DataFrame, mpa_points: DataFrame) -> DataFrame:
    """Rings of every protected shape: repaired polygon rows (even-odd per polygon) and discs."""
    pr = rings(mpa_polygons, ["fid"]).select(
        F.concat(F.lit("p"), F.col("fid").cast("string")).alias("shape"),
        (F.col("polygon")).cast("bigint").alias("operand"), "verts")
    d = protected_discs(mpa_points)
    dr = d.select(F.concat(F.lit("d"), F.col("fid").cast("string"), F.lit("_"), F.col("point").cast("string"))
                  .alias("shape"), F.lit(0).cast("bigint").alias("operand"), F.col("geom.parts")[0][0].alias("verts"))
    return ring_boxes(pr.unionByName(dr))


def coverage_by_overlay(mpa_polygons: DataFrame, mpa_points: DataFrame, eez: DataFrame,
                        ecoregions: DataFrame, zones: DataFrame) -> DataFrame:
    """Per zone: sum over protected shapes of the area of shape ∩ zone (overlaps counted each time)."""
    sr = protected_shape_rings(mpa_polygons, mpa_points)
    sbox = sr.groupBy("shape").agg(F.min("minx").alias("x0"), F.max("maxx").alias("x1"),
                                   F.min("miny").alias("y0"), F.max("maxy").alias("y1"))
    cr = country_rings(eez)
    er = eco_rings(ecoregions)
    zb = zone_boxes(zones, cr, er)
    pairs = box_pairs(sbox, zb)
    a = pairs.join(sr.select("shape", "operand", "verts"), "shape").withColumn("klass", F.lit(0))
    # the fixed layers are cut into tile pieces once; a pair takes the pieces of the tiles it touches
    cp = chop_rings(cr.select("iso3", "operand", "verts"), ["iso3"], CHOP_TILE)
    ep = chop_rings(er.select(F.col("group").alias("eco_fid"), "operand", "verts"), ["eco_fid"], CHOP_TILE)
    pt = box_tiles(pairs, CHOP_TILE)
    b = pt.join(cp, ["iso3", "tx", "ty"]).drop("tx", "ty").withColumn("klass", F.lit(1))
    c = pt.join(ep, ["eco_fid", "tx", "ty"]).drop("tx", "ty").withColumn("klass", F.lit(2))
    rows = a.unionByName(b).unionByName(c)
    clipped = clip_rings_to_boxes(rows, ["shape", "iso3", "eco_fid"])
    per = pair_overlay(clipped, ["shape", "iso3", "eco_fid"], 3, "all").filter(F.col("planar_area") > 1e-12)
    tot = per.groupBy("iso3", "eco_fid").agg(F.sum("area_km2").alias("total_protected"))
    z = zones.select("iso3", "eco_fid", "ecoregion", "eez_ecoregion", "area_km2")
    return tot.join(z, ["iso3", "eco_fid"]).select(
        "iso3", "ecoregion", "eez_ecoregion", "total_protected", "area_km2",
        F.try_divide("total_protected", "area_km2").alias("percent_protected"), "eco_fid")


def _disc_area_audit_sql() -> str:
    from tidewater.functions.geodesy import KM2_PER_Q
    from tidewater.plans.layers import _edge_integral_sql
    step = 2 * math.pi / DISC_SEGMENTS
    return f"""
WITH p AS (SELECT fid, wdpaid, rep_area, unnest(generate_series(1, len(geom.parts))) AS pi, geom
           FROM mpa_points WHERE rep_area > 0),
q AS (SELECT fid, CAST(pi - 1 AS INTEGER) AS point, wdpaid, rep_area,
             geom.parts[pi][1][1].x AS lon, geom.parts[pi][1][1].y AS lat FROM p),
r AS (SELECT *, sqrt(rep_area / pi()) / (cos(radians(lat)) * 111.32) AS rad FROM q),
v AS (SELECT fid, point, k, lon + rad * cos(k * {step!r}) AS x, lat + rad * sin(k * {step!r}) AS y
      FROM r, range(0, {DISC_SEGMENTS}) t(k)),
e AS (SELECT a.fid, a.point, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2
      FROM v a JOIN v b ON a.fid = b.fid AND a.point = b.point AND b.k = (a.k + 1) % {DISC_SEGMENTS}),
s AS (SELECT fid, point, abs(SUM({_edge_integral_sql()})) * {KM2_PER_Q!r} AS disc_area FROM e GROUP BY ALL)
SELECT r.fid, r.point, r.wdpaid, r.lat, r.rep_area, s.disc_area, s.disc_area - r.rep_area AS diff,
       s.disc_area / r.rep_area AS ratio
FROM r JOIN s USING (fid, point)
"""


# Reference SQL (DuckDB) of the disc audit: discs drawn and measured in SQL, used by the tests.
DISC_AREA_AUDIT_SQL = _disc_area_audit_sql()
