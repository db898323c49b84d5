"""Ready-to-run jobs: each reads the named tables in a folder and returns a result.

Every job has the signature ``job(spark, tables_dir) -> DataFrame`` and uses
the preset parameters of the analyses (regions, reserve, cutoff year). Jobs
that must leave files behind (CSV results, raster tiles, saved tables) write
them under the session's shared work folder and return what was written.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.columns import ANTIMERIDIAN, GALAPAGOS, MEXICAN_PACIFIC
from tidewater.plans import effort as eff
from tidewater.plans import quality, raster, sketches, trips
from tidewater.plans import vessels as ves
from tidewater.plans import protection as prot
from tidewater.plans import zones as zon
from tidewater.operators.density import kernel_density
from tidewater.plans import layers as lay
from tidewater.plans import master as mst
from tidewater.plans import landmass
from tidewater.session import files_state, path_exists, run_dir, saved, work_dir
from tidewater.sources import effort as src
from tidewater.sources.layers import audited_layers
from tidewater.sources.sinks import read_csv, write_single_csv
from tidewater.sources.tables import table

MONTHLY_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
    T.StructField("lat_bin", T.DoubleType()), T.StructField("lon_bin", T.DoubleType()),
    T.StructField("total_fishing_hours", T.DoubleType())])

MEAN_SCHEMA = T.StructType([
    T.StructField("lat_bin", T.DoubleType()), T.StructField("lon_bin", T.DoubleType()),
    T.StructField("mean_fishing_hours", T.DoubleType())])


def _effort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.read_effort(spark, os.path.join(tables_dir, "effort_daily.parquet"))


# ---------------------------------------------------------------- effort rollups

def mean_yearly_effort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean yearly hours per cell, written as one CSV file and read back."""
    out = run_dir(spark, "mean_yearly_effort")
    write_single_csv(eff.mean_yearly_effort(_effort(spark, tables_dir)), out,
                     order_by=["lat_bin", "lon_bin"])
    return read_csv(spark, out, MEAN_SCHEMA)


def _regional(spark: SparkSession, tables_dir: str, box, name: str) -> DataFrame:
    out = run_dir(spark, name)
    write_single_csv(eff.regional_monthly_effort(_effort(spark, tables_dir), box), out,
                     order_by=["year", "month", "lat_bin", "lon_bin"])
    return read_csv(spark, out, MONTHLY_SCHEMA)


def galapagos_monthly_effort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _regional(spark, tables_dir, GALAPAGOS, "galapagos_monthly_effort")


def mexican_pacific_monthly_effort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _regional(spark, tables_dir, MEXICAN_PACIFIC, "mexican_pacific_monthly_effort")


def antimeridian_monthly_effort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _regional(spark, tables_dir, ANTIMERIDIAN, "antimeridian_monthly_effort")


def monthly_effort_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    monthly = eff.regional_monthly_effort(_effort(spark, tables_dir), GALAPAGOS)
    return eff.with_calendar(monthly)


def effort_rollups(spark: SparkSession, tables_dir: str) -> DataFrame:
    monthly = eff.regional_monthly_effort(_effort(spark, tables_dir), GALAPAGOS)
    return eff.effort_rollups(monthly)


def yearly_effort_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    monthly = eff.regional_monthly_effort(_effort(spark, tables_dir), ANTIMERIDIAN)
    return eff.yearly_frames(monthly, west_only=True)


def vessel_monthly_effort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eff.vessel_monthly_effort(_effort(spark, tables_dir))


def flag_state_yearly_effort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eff.flag_state_yearly_effort(_effort(spark, tables_dir))


def vessel_distance_travelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.vessel_distance_travelled(_effort(spark, tables_dir))


def vessel_trips(spark: SparkSession, tables_dir: str, gap: int = trips.TRIP_GAP) -> DataFrame:
    return trips.vessel_trips(_effort(spark, tables_dir), gap)


# ---------------------------------------------------------------- rasters

def annual_effort_raster(spark: SparkSession, tables_dir: str, year: int = 2016) -> DataFrame:
    grid, _ = raster.rasterize(raster.annual_cells(_effort(spark, tables_dir), year),
                               run_dir(spark, "annual_effort_raster"))
    return grid.withColumnRenamed("value", "total_fishing_hours")


def monthly_mean_raster(spark: SparkSession, tables_dir: str, year: int = 2016) -> DataFrame:
    grid, _ = raster.rasterize(raster.monthly_mean_cells(_effort(spark, tables_dir), year),
                               run_dir(spark, "monthly_mean_raster"))
    return grid.withColumnRenamed("value", "mean_monthly_hours")


# ---------------------------------------------------------------- sketches

def approx_cell_hours_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_cell_hours_quantiles(_effort(spark, tables_dir))


def approx_vessel_footprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_vessel_footprint(_effort(spark, tables_dir))


# ---------------------------------------------------------------- ingest and quality

def effort_daily_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every delivered row, quarantine the bad ones, land the clean table by year."""
    out = run_dir(spark, "effort_daily_ingest")
    raw = _effort(spark, tables_dir).select(*[F.col(c).cast("string").alias(c)
                                              for c in src.RAW_SCHEMA.fieldNames()])
    src.ingest_effort(raw, out)
    return src.read_clean(spark, out)


def effort_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.effort_file_audit(_effort(spark, tables_dir))


def effort_upsert_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed effort table of these deliveries; a merge that was stopped is taken up again."""
    path = os.path.join(tables_dir, "effort_daily.parquet")
    name = hashlib.sha256(repr((path, files_state(spark, path))).encode()).hexdigest()[:16]
    return quality.effort_upsert_merge(_effort(spark, tables_dir), os.path.join(work_dir(spark), "effort_upsert_merge", name))


# ---------------------------------------------------------------- reserve and cohort




def _inside(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ves.inside_rows(_effort(spark, tables_dir), table(spark, tables_dir, "mpa_polygons"))


VESSELS_INSIDE_SCHEMA = T.StructType([
    T.StructField("mmsi", T.LongType()), T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()), T.StructField("total_fishing_hours", T.DoubleType()),
    T.StructField("n_points", T.LongType())])


def vessels_inside_reserve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vessel-months inside the reserve, written as one CSV sorted by mmsi, year, month."""
    out = run_dir(spark, "vessels_inside_reserve")
    write_single_csv(ves.vessels_inside(_inside(spark, tables_dir)), out, order_by=["mmsi", "year", "month"])
    return read_csv(spark, out, VESSELS_INSIDE_SCHEMA)


def reserve_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ves.reserve_cohort(_inside(spark, tables_dir))


def cohort_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ves.cohort_summary(_inside(spark, tables_dir))


def inside_monthly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ves.inside_series(_inside(spark, tables_dir))


def _panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    cohort = ves.reserve_cohort(_inside(spark, tables_dir))
    return ves.vessel_panel(_effort(spark, tables_dir), cohort)


def cohort_vessel_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _panel(spark, tables_dir)


def cohort_monthly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ves.cohort_series(_panel(spark, tables_dir))


def flag_cohort_monthly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ves.cohort_series(_panel(spark, tables_dir), flag_only=True)


def policy_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ves.policy_effect(_panel(spark, tables_dir))


def flag_policy_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ves.policy_effect(_panel(spark, tables_dir).filter(F.col("kir")))


# ---------------------------------------------------------------- zones and protection



_SAVED: dict = {}
_SAVED_FROM = ["effort_daily", "eez", "ecoregions", "mpa_polygons", "mpa_points"]


def _saved(spark: SparkSession, tables_dir: str, name: str, build) -> DataFrame:
    """An intermediate table built once for the files the tables consist of, then read back from Parquet.

    Zones, zonal effort and protection coverage feed several jobs; saving them
    in the shared work folder means later jobs read them instead of
    recomputing, and a lost executor re-reads files instead of re-running the
    overlay.
    """
    key = (tables_dir, name, tuple(files_state(spark, os.path.join(tables_dir, f"{t}.parquet")) for t in _SAVED_FROM))
    path = _SAVED.get(key)
    if not (path and path_exists(spark, os.path.join(path, "_SUCCESS"))):
        path = run_dir(spark, name)
        build().write.mode("overwrite").parquet(path)
        _SAVED[key] = path
    return spark.read.parquet(path)


def _ecoregions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zon.merged_ecoregions(table(spark, tables_dir, "ecoregions"))


def _zones(spark: SparkSession, tables_dir: str, with_geom: bool = False) -> DataFrame:
    """Zones with their shapes; reading without ``geom`` prunes that column at the scan."""
    z = _saved(spark, tables_dir, "zones", lambda: zon.build_zones(
        table(spark, tables_dir, "eez"), _ecoregions(spark, tables_dir), with_geom=True))
    return z if with_geom else z.drop("geom")


def _in_regions(spark: SparkSession, tables_dir: str, zones: DataFrame, regions: list[str] | None) -> DataFrame:
    """Zones of the countries that carry one of the region labels; all zones without labels."""
    if regions is None:
        return zones
    countries = table(spark, tables_dir, "country_regions").filter(F.col("epi_regions").isin(list(regions)))
    return zones.join(countries.select(F.col("iso3v10").alias("iso3")), "iso3", "left_semi")


def eez_ecoregion_zones(spark: SparkSession, tables_dir: str, regions: list[str] | None = None) -> DataFrame:
    return _in_regions(spark, tables_dir, _zones(spark, tables_dir, True), regions).drop("eco_fid")


def eez_realm_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _saved(spark, tables_dir, "realm_zones", lambda: zon.build_realm_zones(
        table(spark, tables_dir, "eez"), table(spark, tables_dir, "ecoregions"), with_geom=True))


def realm_outlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zon.realm_outlines(table(spark, tables_dir, "ecoregions"))


def cell_zone_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zon.cell_zone_assignment(_effort(spark, tables_dir), table(spark, tables_dir, "eez"),
                                    table(spark, tables_dir, "ecoregions"))


def zonal_effort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _zonal_effort(spark, tables_dir).drop("eco_fid")


def _zonal_effort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _saved(spark, tables_dir, "zonal_effort", lambda: zon.zonal_effort(
        _effort(spark, tables_dir), table(spark, tables_dir, "eez"), _ecoregions(spark, tables_dir),
        _zones(spark, tables_dir)))


def zone_monthly_effort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zon.zone_monthly_effort(_effort(spark, tables_dir), table(spark, tables_dir, "eez"),
                                   _ecoregions(spark, tables_dir), _zones(spark, tables_dir))


def eez_effort_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zon.eez_effort_share(_effort(spark, tables_dir), table(spark, tables_dir, "eez"))


def approx_vessels_by_country_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zon.approx_vessels_by_country_year(_effort(spark, tables_dir), table(spark, tables_dir, "eez"))


def mpa_effort_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zon.mpa_effort_by_year(_effort(spark, tables_dir), table(spark, tables_dir, "mpa_polygons"))


def protected_polygons(spark: SparkSession, tables_dir: str, countries: list[str] | None = None) -> DataFrame:
    return prot.protected_polygons(table(spark, tables_dir, "mpa_polygons"), countries)


def repaired_mpa_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prot.repaired_mpa_areas(table(spark, tables_dir, "mpa_polygons"))


def mpa_part_centroids(spark: SparkSession, tables_dir: str, ids: list[int] | None = None) -> DataFrame:
    """Piece areas and centroids, saved as a table for later jobs and read back."""
    path = run_dir(spark, "mpa_part_centroids")
    prot.mpa_part_centroids(table(spark, tables_dir, "mpa_polygons"), ids).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def site_part_centroids(spark: SparkSession, tables_dir: str, ids: list[int] | None = None) -> DataFrame:
    """Area and centroid of each piece of every protected site, saved as a table for later jobs and read back."""
    return saved(prot.site_part_centroids(table(spark, tables_dir, "mpa_polygons"), ids), "site_part_centroids")


def dissolved_protection(spark: SparkSession, tables_dir: str, keys: tuple[str, ...] = ("iso3", "iucn_cat")) -> DataFrame:
    """Protected areas merged into one shape per country code and category."""
    return prot.dissolved_protection(table(spark, tables_dir, "mpa_polygons"), keys)


def protected_discs(spark: SparkSession, tables_dir: str, countries: list[str] | None = None) -> DataFrame:
    return prot.protected_discs(table(spark, tables_dir, "mpa_points"), countries)


def disc_area_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prot.disc_area_audit(table(spark, tables_dir, "mpa_points"))


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _saved(spark, tables_dir, "mpa_catalog", lambda: prot.mpa_catalog(
        table(spark, tables_dir, "mpa_polygons"), table(spark, tables_dir, "mpa_points")))


def mpa_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _catalog(spark, tables_dir)


def _centroid_coverage(spark: SparkSession, tables_dir: str, level: str) -> DataFrame:
    zones = _zones(spark, tables_dir)
    if level == "realm":
        zones = _saved(spark, tables_dir, "realm_zones", lambda: zon.build_realm_zones(
            table(spark, tables_dir, "eez"), _ecoregions(spark, tables_dir), with_geom=True)).drop("geom")
    return prot.coverage_by_centroid(_catalog(spark, tables_dir), table(spark, tables_dir, "eez"),
                                     _ecoregions(spark, tables_dir), zones, level)


def coverage_by_centroid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _centroid_coverage(spark, tables_dir, "ecoregion").drop("name")


def coverage_by_centroid_realm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _centroid_coverage(spark, tables_dir, "realm").drop("name")


def coverage_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    cov = _centroid_coverage(spark, tables_dir, "ecoregion")
    return prot.coverage_anomalies(cov, _catalog(spark, tables_dir))


def unassigned_mpas(spark: SparkSession, tables_dir: str) -> DataFrame:
    cov = _centroid_coverage(spark, tables_dir, "ecoregion")
    return prot.unassigned_mpas(_catalog(spark, tables_dir), cov)


def coverage_by_overlay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _coverage(spark, tables_dir).drop("eco_fid")


def _coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _saved(spark, tables_dir, "coverage_by_overlay", lambda: prot.coverage_by_overlay(
        table(spark, tables_dir, "mpa_polygons"), table(spark, tables_dir, "mpa_points"),
        table(spark, tables_dir, "eez"), _ecoregions(spark, tables_dir),
        _zones(spark, tables_dir)))


# ---------------------------------------------------------------- master table and follow-ups


REALM_PRESET = None  # first realm of the layer in text order when not given
REGIONAL_CODES = ("QAA",)


def _master(spark: SparkSession, tables_dir: str, regions: list[str] | None = None) -> DataFrame:
    zones = _in_regions(spark, tables_dir, _zones(spark, tables_dir, with_geom=True), regions)
    return mst.zone_master(zones, _zonal_effort(spark, tables_dir), _coverage(spark, tables_dir))


MASTER_COLUMNS = ["iso3", "eez_ecoregion", "realm", "province", "ecoregion", "area_km2", "hours",
                  "total_protected", "norm_hours", "percent_protected"]


def zone_master(spark: SparkSession, tables_dir: str, regions: list[str] | None = None) -> DataFrame:
    """The master table, for all countries or those of some region labels, saved with its zone geometry and read back."""
    path = run_dir(spark, "zone_master")
    _master(spark, tables_dir, regions).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*MASTER_COLUMNS)


def regional_zone_master(spark: SparkSession, tables_dir: str, region: str = "Latin America and the Car") -> DataFrame:
    """The master table for the countries of one region label, with only their own protected areas.

    The label must match exactly: a truncated one selects the rows that carry it truncated.
    """
    countries = table(spark, tables_dir, "country_regions").filter(F.col("epi_regions") == region).select(
        F.col("iso3v10").alias("iso3"))
    zones = _zones(spark, tables_dir, with_geom=True).join(countries, "iso3", "left_semi")
    own = [table(spark, tables_dir, t).join(countries, "iso3", "left_semi") for t in ("mpa_polygons", "mpa_points")]
    coverage = prot.coverage_by_overlay(*own, table(spark, tables_dir, "eez"), _ecoregions(spark, tables_dir),
                                        zones.drop("geom"))
    path = run_dir(spark, "regional_zone_master")
    mst.zone_master(zones, _zonal_effort(spark, tables_dir), coverage).write.parquet(path)
    return spark.read.parquet(path).select(*MASTER_COLUMNS)


def protection_quadrants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mst.protection_quadrants(zone_master(spark, tables_dir))


def protected_union_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mst.protected_union_coverage(
        table(spark, tables_dir, "mpa_polygons"), table(spark, tables_dir, "mpa_points"),
        table(spark, tables_dir, "eez"), _ecoregions(spark, tables_dir), _zones(spark, tables_dir))


def mpa_overlap_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mst.mpa_overlap_pairs(table(spark, tables_dir, "mpa_polygons"))


def realm_profile(spark: SparkSession, tables_dir: str, realm: str | None = None, ids: list[int] | None = None) -> DataFrame:
    eco = table(spark, tables_dir, "ecoregions")
    if realm is None:
        realm = eco.select(F.min("realm")).first()[0]
    return mst.realm_profile(_effort(spark, tables_dir), eco, table(spark, tables_dir, "mpa_polygons"), realm, ids)


def realm_profiles(spark: SparkSession, tables_dir: str, ids: list[int] | None = None) -> DataFrame:
    """Fishing density and protected share of every ecoregion, with its realm's mean density."""
    return mst.realm_profiles(_effort(spark, tables_dir), table(spark, tables_dir, "ecoregions"),
                              table(spark, tables_dir, "mpa_polygons"), ids)


def _layers(spark: SparkSession, tables_dir: str, names) -> dict:
    return {n: table(spark, tables_dir, n) for n in names}


def polygon_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lay.polygon_areas(_layers(spark, tables_dir, lay.POLYGON_LAYERS))


def equal_area_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lay.equal_area_projection(table(spark, tables_dir, "eez"))


def eez_islands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lay.eez_islands(table(spark, tables_dir, "eez"))


def world_coastline(spark: SparkSession, tables_dir: str, keep: list[str] | None = None) -> DataFrame:
    """Normalised land outlines written as a layer (with CRS) replacing the previous one."""
    from tidewater.sources.sinks import write_layer
    path = os.path.join(work_dir(spark), "layers", "world_coastline")
    write_layer(lay.world_coastline(table(spark, tables_dir, "countries"), keep), path)
    return spark.read.parquet(path)


def regional_eez_layer(spark: SparkSession, tables_dir: str, countries: tuple[str, ...] = REGIONAL_CODES) -> DataFrame:
    return lay.regional_eez_layer(table(spark, tables_dir, "eez"), table(spark, tables_dir, "countries"), list(countries))


def regional_land_outlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The land of each region's countries as one outline, for regional maps."""
    return lay.regional_land_outlines(table(spark, tables_dir, "countries"), table(spark, tables_dir, "country_regions"))


def catch_share_stack(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lay.catch_share_stack(table(spark, tables_dir, "catch_shares"))


def layer_geometry_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every layer with its CRS, check each landed feature, and list the invalid ones for repair.

    The layers, the table ``audit`` and the table ``invalid`` lie in one folder of the work folder.
    """
    return audited_layers(_layers(spark, tables_dir, LAYERS), run_dir(spark, "audited_layers"))


def simplified_eez(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lay.simplify_layer(table(spark, tables_dir, "eez"), 0.1)


def simplified_zones(spark: SparkSession, tables_dir: str, tolerance: float = 0.1) -> DataFrame:
    """Zones cut from lighter outlines, with the area of the full ones, to judge the simplification."""
    eco = table(spark, tables_dir, "ecoregions")
    return saved(zon.simplified_zones(table(spark, tables_dir, "eez"), eco, zon.build_zones(
        table(spark, tables_dir, "eez"), eco, with_geom=False), tolerance), "simplified_zones")


def disc_area_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    audit = prot.disc_area_audit(table(spark, tables_dir, "mpa_points"))
    long = audit.select("rep_area", "disc_area").unpivot([], ["rep_area", "disc_area"], "var", "value")
    long = long.withColumn("variable", F.when(F.col("var") == "rep_area", "reported").otherwise("computed"))
    return kernel_density(long, "value", ["variable"])


def mpa_marginal_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    cat = _catalog(spark, tables_dir).filter(F.col("rep_m_area") > 0)
    long = cat.select("iucn_cat", "lon", "lat").unpivot(["iucn_cat"], ["lon", "lat"], "axis", "value")
    d = kernel_density(long, "value", ["axis", "iucn_cat"], min_n=2, skip_zero_sd=True)
    return d.select("axis", "iucn_cat", "i", "x", "density")


# ---------------------------------------------------------------- land masses and layer landing


LAYERS = ["eez", "ecoregions", "mpa_polygons", "mpa_points", "countries"]


def land_mass_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landmass.land_mass_components(table(spark, tables_dir, "countries"))


def land_feature_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land each vector layer as a feature table: snake-case names, geometry with CRS, spread over tasks.

    Returns one row per landed feature: layer, fid, kind, n_vertices, crs.
    """
    from tidewater.sources.layers import land_layer
    out = run_dir(spark, "layers")
    parts = []
    for name in LAYERS:
        parts.append(land_layer(table(spark, tables_dir, name), name, out))
    res = parts[0]
    for p in parts[1:]:
        res = res.unionByName(p)
    return res
