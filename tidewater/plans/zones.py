"""Zones (country economic zone within an ecoregion or realm) and what lies in them.

A zone is the union of one country's EEZ rows intersected with one ecoregion
(or the union of a realm's ecoregions). Candidate (country, ecoregion) pairs
come from a join of bounding boxes; each pair's rings are clipped to the
common box and the slab kernel keeps what is inside both. Zones with no area
(touching only) are dropped. Zones are persisted once and reused by the effort,
protection and master jobs.

Effort joins zones through the distinct grid cells: a cell belongs to a zone
when its point lies in one of the country's EEZ rows and in the ecoregion
(borders included) and the zone has area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.columns import label
from tidewater.operators.contains import contains_sql, grid_cells, points_in_polygons
from tidewater.operators.edges import edges, polygon_id, rings
from tidewater.operators.overlay import box_pairs, clip_rings_to_boxes, pair_overlay
from tidewater.operators.regions import dissolve
from tidewater.operators.simplify import simplified_rings
from tidewater.plans.effort import positive_cell_means
from tidewater.sources.effort import usable_effort


def ring_boxes(ring_rows: DataFrame) -> DataFrame:
    xs = F.transform("verts", lambda v: v["x"])
    ys = F.transform("verts", lambda v: v["y"])
    return ring_rows.withColumns({"minx": F.array_min(xs), "maxx": F.array_max(xs),
                                  "miny": F.array_min(ys), "maxy": F.array_max(ys)})


def country_rings(eez: DataFrame, tolerance: float | None = None) -> DataFrame:
    """Rings of every country's rows; with a tolerance in degrees, those of the simplified outlines."""
    layer = eez.filter(F.col("iso_ter1").isNotNull())
    r = rings(layer, ["fid", "iso_ter1"])
    if tolerance is not None:
        r = simplified_rings(layer, tolerance).join(layer.select("fid", "iso_ter1"), "fid")
    return ring_boxes(r.select(F.col("iso_ter1").alias("iso3"), "fid", "polygon", "ring", "verts",
                               polygon_id("fid", "polygon").alias("operand")))


def merged_ecoregions(ecoregions: DataFrame) -> DataFrame:
    """One row per ecoregion: rows alike in realm, province and name become one, under their smallest fid."""
    return ecoregions.groupBy("realm", "province", "ecoregion").agg(
        F.min("fid").alias("fid"), F.flatten(F.collect_list("geom.parts")).alias("parts")).select(
        "fid", "ecoregion", "province", "realm", F.struct(F.lit("MULTIPOLYGON").alias("kind"), "parts").alias("geom"))


def eco_rings(ecoregions: DataFrame, group: str = "fid") -> DataFrame:
    r = rings(ecoregions, ["fid", "realm"])
    return ring_boxes(r.select(F.col(group).alias("group"), "fid", "polygon", "ring", "verts",
                               polygon_id("fid", "polygon").alias("operand")))


def _boxes(ring_rows: DataFrame, key: str) -> DataFrame:
    return ring_rows.groupBy(key).agg(F.min("minx").alias("minx"), F.max("maxx").alias("maxx"),
                                      F.min("miny").alias("miny"), F.max("maxy").alias("maxy"))


def zone_boxes(zones: DataFrame, cr: DataFrame, er: DataFrame) -> DataFrame:
    """(iso3, eco_fid, x0, x1, y0, y1): what the boxes of a zone's country and ecoregion have in common."""
    c = _boxes(cr, "iso3").withColumnsRenamed({k: "c_" + k for k in ("minx", "maxx", "miny", "maxy")})
    e = _boxes(er, "group").withColumnRenamed("group", "eco_fid")
    return zones.select("iso3", "eco_fid").join(c, "iso3").join(e, "eco_fid").select(
        "iso3", "eco_fid", F.greatest("c_minx", "minx").alias("x0"), F.least("c_maxx", "maxx").alias("x1"),
        F.greatest("c_miny", "miny").alias("y0"), F.least("c_maxy", "maxy").alias("y1"))


def intersect_layers(a: DataFrame, a_key: str, b: DataFrame, b_key: str, with_geom: bool = False) -> DataFrame:
    """Area (and shape) of union(a rows of a key) ∩ union(b rows of a key), per key pair with area."""
    ba = _boxes(a, a_key).select(F.col(a_key).alias("ka"), F.col("minx").alias("x0"), F.col("maxx").alias("x1"),
                                 F.col("miny").alias("y0"), F.col("maxy").alias("y1"))
    bb = _boxes(b, b_key).select(F.col(b_key).alias("kb"), F.col("minx").alias("x0"), F.col("maxx").alias("x1"),
                                 F.col("miny").alias("y0"), F.col("maxy").alias("y1"))
    pairs = box_pairs(ba, bb)
    ra = a.select(F.col(a_key).alias("ka"), "operand", F.lit(0).alias("klass"), "verts")
    rb = b.select(F.col(b_key).alias("kb"), "operand", F.lit(1).alias("klass"), "verts")
    rows = (pairs.join(ra, "ka").unionByName(pairs.join(rb, "kb")))
    clipped = clip_rings_to_boxes(rows, ["ka", "kb"])
    res = pair_overlay(clipped, ["ka", "kb"], 2, "all", with_geom)
    return res.filter(F.col("planar_area") > 1e-12)


def build_zones(eez: DataFrame, ecoregions: DataFrame, countries: list[str] | None = None,
                with_geom: bool = True) -> DataFrame:
    """iso3, eco_fid, eez_ecoregion, realm, province, ecoregion, area_km2 (and geom)."""
    cr = country_rings(eez)
    if countries is not None:
        cr = cr.filter(F.col("iso3").isin(list(countries)))
    er = eco_rings(ecoregions)
    z = intersect_layers(cr, "iso3", er, "group", with_geom)
    attrs = ecoregions.select(F.col("fid").alias("kb"), "ecoregion", "province", "realm")
    out = z.join(attrs, "kb").select(
        F.col("ka").alias("iso3"), F.col("kb").alias("eco_fid"),
        label("ka", "ecoregion").alias("eez_ecoregion"), "realm", "province", "ecoregion", "area_km2",
        *(["geom"] if with_geom else []))
    return out


def simplified_zones(eez: DataFrame, ecoregions: DataFrame, zones: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Zones cut from simplified economic zone outlines, beside the area that the full outlines give.

    ``zones`` are those of the full outlines. A zone that only one of the two layers has keeps its row,
    with an area of 0 in the other; its shape is NULL where the simplified layer leaves nothing of it.
    """
    light = intersect_layers(country_rings(eez, tolerance), "iso3", eco_rings(ecoregions), "group", True).select(
        F.col("ka").alias("iso3"), F.col("kb").alias("eco_fid"), "area_km2", "geom")
    full = zones.select("iso3", "eco_fid", F.col("area_km2").alias("full_area_km2"))
    names = ecoregions.select(F.col("fid").alias("eco_fid"), "ecoregion")
    return light.join(full, ["iso3", "eco_fid"], "full").join(names, "eco_fid").select(
        "iso3", "eco_fid", "ecoregion", F.coalesce("area_km2", F.lit(0.0)).alias("area_km2"),
        F.coalesce("full_area_km2", F.lit(0.0)).alias("full_area_km2"), "geom")


def build_realm_zones(eez: DataFrame, ecoregions: DataFrame, with_geom: bool = True) -> DataFrame:
    z = intersect_layers(country_rings(eez), "iso3", eco_rings(ecoregions, "realm"), "group", with_geom)
    return z.select(F.col("ka").alias("iso3"), F.col("kb").alias("realm"),
                    label("ka", "kb").alias("eez_realm"), "area_km2", *(["geom"] if with_geom else []))


def realm_outlines(ecoregions: DataFrame) -> DataFrame:
    """Union of each realm's ecoregions: counts, pieces, area and shape."""
    return dissolve(ecoregions, ["realm"], [F.count("*").alias("n_ecoregions"), F.count_distinct("province").alias("n_provinces")])


# ------------------------------------------------------------------ cells in zones

def cell_memberships(cells: DataFrame, eez: DataFrame, ecoregions: DataFrame):
    """(cell, eez fid, iso3) and (cell, eco fid, ecoregion) pairs: point in or on the polygon."""
    ez = points_in_polygons(cells, ["lat_bin", "lon_bin"], edges(eez, ["fid"]), ["fid"])
    ez = ez.join(eez.select("fid", F.col("iso_ter1").alias("iso3")), "fid").withColumnRenamed("fid", "eez_fid")
    ec = points_in_polygons(cells, ["lat_bin", "lon_bin"], edges(ecoregions, ["fid"]), ["fid"])
    ec = ec.join(ecoregions.select("fid", "ecoregion"), "fid").withColumnRenamed("fid", "eco_fid")
    return ez, ec


def cell_zone_assignment(effort: DataFrame, eez: DataFrame, ecoregions: DataFrame) -> DataFrame:
    cells = grid_cells(usable_effort(effort))
    ez, ec = cell_memberships(cells, eez, ecoregions)
    out = ez.join(ec, ["lat_bin", "lon_bin"])
    return out.select((F.col("lat_bin") / 10.0).alias("lat_bin"), (F.col("lon_bin") / 10.0).alias("lon_bin"),
                      "eez_fid", "iso3", "eco_fid", "ecoregion")


def cell_zones(cells: DataFrame, eez: DataFrame, ecoregions: DataFrame, zones: DataFrame) -> DataFrame:
    """Distinct (cell, iso3, eco_fid) for zones that have area."""
    ez, ec = cell_memberships(cells, eez, ecoregions)
    pairs = (ez.filter(F.col("iso3").isNotNull()).select("lat_bin", "lon_bin", "iso3")
             .join(ec.select("lat_bin", "lon_bin", "eco_fid"), ["lat_bin", "lon_bin"]).distinct())
    return pairs.join(zones.select("iso3", "eco_fid"), ["iso3", "eco_fid"], "left_semi")


def zonal_effort(effort: DataFrame, eez: DataFrame, ecoregions: DataFrame, zones: DataFrame) -> DataFrame:
    """Sum of positive mean yearly cell hours per zone, and hours per km^2."""
    means = positive_cell_means(effort)
    cells = means.withColumns({"px": F.col("lon_bin") / 10.0, "py": F.col("lat_bin") / 10.0})
    cz = cell_zones(cells.select("lat_bin", "lon_bin", "px", "py"), eez, ecoregions, zones)
    sums = cz.join(means, ["lat_bin", "lon_bin"]).groupBy("iso3", "eco_fid").agg(
        F.sum("mean_fishing_hours").alias("hours"))
    z = zones.select("iso3", "eco_fid", "ecoregion", "eez_ecoregion", "area_km2")
    return (sums.join(z, ["iso3", "eco_fid"])
            .select("iso3", "eco_fid", "ecoregion", "eez_ecoregion", "hours", "area_km2",
                    F.try_divide("hours", "area_km2").alias("norm_hours")))


def zone_monthly_effort(effort: DataFrame, eez: DataFrame, ecoregions: DataFrame, zones: DataFrame) -> DataFrame:
    """Monthly hours and distinct vessels per zone (rows pre-aggregated per cell, month and vessel)."""
    rows = usable_effort(effort, require_mmsi=True)
    cvm = rows.groupBy("lat_bin", "lon_bin", "year", "month", "mmsi").agg(F.sum("fishing_hours").alias("h"))
    cz = cell_zones(grid_cells(rows), eez, ecoregions, zones)
    j = cvm.join(cz, ["lat_bin", "lon_bin"])
    out = j.groupBy("iso3", "eco_fid", "year", "month").agg(
        F.coalesce(F.sum("h"), F.lit(0.0)).alias("hours"), F.count_distinct("mmsi").alias("n_vessels"))
    return out.join(zones.select("iso3", "eco_fid", "ecoregion"), ["iso3", "eco_fid"]).select(
        "iso3", "ecoregion", "year", "month", "hours", "n_vessels")


def eez_effort_share(effort: DataFrame, eez: DataFrame) -> DataFrame:
    rows = usable_effort(effort)
    yc = rows.groupBy("year", "lat_bin", "lon_bin").agg(F.sum("fishing_hours").alias("h"))
    inside = points_in_polygons(grid_cells(rows), ["lat_bin", "lon_bin"], edges(eez, ["fid"]), ["fid"])
    flag = inside.select("lat_bin", "lon_bin").distinct().withColumn("in_eez", F.lit(True))
    j = yc.join(flag, ["lat_bin", "lon_bin"], "left")
    out = j.groupBy("year").agg(F.coalesce(F.sum("h"), F.lit(0.0)).alias("total_hours"),
                                F.sum(F.when(F.col("in_eez"), F.col("h")).otherwise(0.0)).alias("inside"))
    eezp = F.when(F.col("total_hours") != 0, F.lit(100.0) * F.col("inside") / F.col("total_hours"))
    return out.select("year", "total_hours", eezp.alias("eez"), (F.lit(100.0) - eezp).alias("high_seas"))


def approx_vessels_by_country_year(effort: DataFrame, eez: DataFrame) -> DataFrame:
    from tidewater.plans.sketches import approx_distinct
    rows = usable_effort(effort, require_mmsi=True)
    cym = rows.select("lat_bin", "lon_bin", "year", "mmsi").distinct()
    inside = points_in_polygons(grid_cells(rows), ["lat_bin", "lon_bin"], edges(eez, ["fid"]), ["fid"])
    cc = (inside.join(eez.select("fid", F.col("iso_ter1").alias("iso3")), "fid")
          .filter(F.col("iso3").isNotNull()).select("lat_bin", "lon_bin", "iso3").distinct())
    return (cym.join(cc, ["lat_bin", "lon_bin"]).groupBy("iso3", "year")
            .agg(approx_distinct("mmsi").alias("n_vessels_est")))


def mpa_effort_by_year(effort: DataFrame, mpa_polygons: DataFrame) -> DataFrame:
    rows = usable_effort(effort, require_mmsi=True)
    cym = rows.groupBy("lat_bin", "lon_bin", "year", "mmsi").agg(
        F.sum("fishing_hours").alias("h"), F.count(F.lit(1)).alias("n"))
    inside = points_in_polygons(grid_cells(rows), ["lat_bin", "lon_bin"],
                                edges(mpa_polygons, ["fid", "wdpaid"]), ["fid", "wdpaid"])
    cs = inside.select("lat_bin", "lon_bin", "wdpaid").distinct()
    return (cym.join(cs, ["lat_bin", "lon_bin"]).groupBy("wdpaid", "year").agg(
        F.coalesce(F.sum("h"), F.lit(0.0)).alias("hours"), F.count_distinct("mmsi").alias("n_vessels"),
        F.sum("n").alias("n_rows")))


# Reference SQL (DuckDB) of the cell and zone memberships, used by the tests.

_USABLE_CELLS = """SELECT DISTINCT lat_bin, lon_bin, lon_bin::DOUBLE / 10 AS px, lat_bin::DOUBLE / 10 AS py
FROM effort_daily WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
  AND lat_bin BETWEEN -900 AND 899 AND lon_bin BETWEEN -1800 AND 1799"""

CELL_ZONE_ASSIGNMENT_SQL = f"""
WITH ez AS {contains_sql(_USABLE_CELLS, "SELECT fid, geom FROM eez")},
ec AS {contains_sql(_USABLE_CELLS, "SELECT fid, geom FROM ecoregions")}
SELECT ez.lat_bin / 10.0 AS lat_bin, ez.lon_bin / 10.0 AS lon_bin, ez.fid AS eez_fid, e.iso_ter1 AS iso3,
       ec.fid AS eco_fid, o.ecoregion
FROM ez JOIN ec USING (lat_bin, lon_bin) JOIN eez e ON e.fid = ez.fid JOIN ecoregions o ON o.fid = ec.fid
"""

EEZ_EFFORT_SHARE_SQL = f"""
WITH u AS (SELECT *, CAST(substr(date, 1, 4) AS INTEGER) AS year FROM effort_daily
           WHERE regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
             AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
             AND lat_bin BETWEEN -900 AND 899 AND lon_bin BETWEEN -1800 AND 1799 AND fishing_hours IS NOT NULL),
ins AS (SELECT DISTINCT lat_bin, lon_bin FROM {contains_sql(_USABLE_CELLS, "SELECT fid, geom FROM eez")}),
t AS (SELECT year, SUM(fishing_hours) AS total_hours,
             SUM(CASE WHEN ins.lat_bin IS NOT NULL THEN fishing_hours ELSE 0 END) AS inside
      FROM u LEFT JOIN ins USING (lat_bin, lon_bin) GROUP BY year)
SELECT year, total_hours, CASE WHEN total_hours <> 0 THEN 100 * inside / total_hours END AS eez,
       100 - CASE WHEN total_hours <> 0 THEN 100 * inside / total_hours END AS high_seas FROM t
"""

MPA_EFFORT_BY_YEAR_SQL = f"""
WITH u AS (SELECT *, CAST(substr(date, 1, 4) AS INTEGER) AS year FROM effort_daily
           WHERE regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
             AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
             AND lat_bin BETWEEN -900 AND 899 AND lon_bin BETWEEN -1800 AND 1799 AND mmsi IS NOT NULL),
m AS (SELECT DISTINCT c.lat_bin, c.lon_bin, p.wdpaid
      FROM {contains_sql(_USABLE_CELLS, "SELECT fid, geom FROM mpa_polygons")} c JOIN mpa_polygons p USING (fid))
SELECT wdpaid, year, COALESCE(SUM(fishing_hours), 0) AS hours, COUNT(DISTINCT mmsi) AS n_vessels,
       COUNT(*) AS n_rows FROM u JOIN m USING (lat_bin, lon_bin) GROUP BY wdpaid, year
"""
