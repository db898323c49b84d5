"""Jobs with parameters: trips and moves against reference SQL, and choices of countries, regions and sites."""

import pytest

from tidewater import jobs


def test_choices_give_rows_of_the_whole_result(spark, sf001):
    def rows(df, *cols):
        return {tuple(r) for r in df.select(*cols).collect()}

    land = rows(jobs.world_coastline(spark, sf001), "iso_a3", "fid")
    code = sorted(r[0] for r in land if r[0] != "-99")[0]
    assert rows(jobs.world_coastline(spark, sf001, [code]), "iso_a3", "fid") == {r for r in land if r[0] == code}
    discs = rows(jobs.protected_discs(spark, sf001), "fid", "point")
    layer = spark.read.parquet(f"{sf001}/mpa_points.parquet")
    site = layer.filter("rep_area > 0").first()
    mine = {r["fid"] for r in layer.filter(layer.iso3 == site["iso3"]).collect()}
    assert rows(jobs.protected_discs(spark, sf001, [site["iso3"]]), "fid", "point") == {r for r in discs if r[0] in mine}
    regions = {r["iso3v10"]: r["epi_regions"] for r in spark.read.parquet(f"{sf001}/country_regions.parquet").collect()}
    zones = rows(jobs.eez_ecoregion_zones(spark, sf001), "iso3", "ecoregion")
    region = next(regions[z[0]] for z in sorted(zones) if z[0] in regions)
    want = {z for z in zones if regions.get(z[0]) == region}
    assert want and rows(jobs.eez_ecoregion_zones(spark, sf001, [region]), "iso3", "ecoregion") == want


def test_regional_land(spark, sf001):
    land = {r["region"]: r for r in jobs.regional_land_outlines(spark, sf001).collect()}
    each = {r["iso_a3"]: r["area_km2"] for r in jobs.world_coastline(spark, sf001).collect()}
    regions = spark.read.parquet(f"{sf001}/country_regions.parquet").collect()
    for name, r in land.items():
        codes = [x["iso3v10"] for x in regions if x["epi_regions"] == name and x["iso3v10"] in each]
        assert r["n"] == len(codes) and r["n_pieces"] == len(r["geom"]["parts"])
        assert r["area_km2"] <= sum(each[c] for c in codes) * (1 + 1e-9)
