"""Effort rollups against their DuckDB reference queries."""

import pytest

from tidewater import jobs
from tidewater.plans import raster

from compare import assert_same


RASTERS = [(jobs.annual_effort_raster, raster.ANNUAL_EFFORT_RASTER_SQL, "total_fishing_hours"),
           (jobs.monthly_mean_raster, raster.MONTHLY_MEAN_RASTER_SQL, "mean_monthly_hours")]


@pytest.mark.parametrize("job,sql,value", RASTERS, ids=["annual", "monthly_mean"])
def test_raster_cells_and_grid(spark, sf001, job, sql, value):
    from compare import duck
    grid = job(spark, sf001)
    n_want = duck(sf001).execute(f"SELECT COUNT(*) FROM ({sql})").fetchone()[0]
    assert grid.count() == n_want
    assert_same(grid.filter(grid[value].isNotNull()), sf001,
                f"SELECT * FROM ({sql}) WHERE {value} IS NOT NULL", digits=5)


def test_merge_is_idempotent_and_run_independent(spark, odd):
    from pyspark.sql import functions as F
    from tidewater.plans.quality import EffortMerge, effort_upsert_merge, file_day
    from tidewater.session import run_dir
    eff = spark.read.parquet(f"{odd}/effort_daily.parquet")
    cols = ["date", "lat_bin", "lon_bin", "mmsi", "fishing_hours", "source_file"]
    one = effort_upsert_merge(eff, run_dir(spark, "merge_one"), runs=1).select(*cols)
    five = effort_upsert_merge(eff, run_dir(spark, "merge_five"), runs=5).select(*cols)
    rows = lambda df: sorted(tuple(r) for r in df.collect())
    assert rows(one) == rows(five)
    # re-applying an early run, then everything again, changes nothing; nothing is pending after
    target = run_dir(spark, "merge_again")
    m = EffortMerge(spark, target)
    m.apply(eff)
    before = rows(m.current().select(*cols))
    m.apply(eff.filter(file_day() < F.lit("2013-01-01").cast("date")))
    m.apply(eff)
    assert rows(m.current().select(*cols)) == before
    assert m.pending(eff).count() == 0


def test_ingest_matches_reference(spark, odd):
    from tidewater.sources.effort import EFFORT_DAILY_INGEST_SQL
    assert_same(jobs.effort_daily_ingest(spark, odd), odd, EFFORT_DAILY_INGEST_SQL, digits=6)


def test_stopped_merge_goes_on(spark, odd):
    from tidewater.plans.quality import EffortMerge, effort_upsert_merge, file_day
    from tidewater.session import run_dir
    eff = spark.read.parquet(f"{odd}/effort_daily.parquet")
    whole, target = effort_upsert_merge(eff, run_dir(spark, "merge_whole"), runs=1), run_dir(spark, "merge_stopped")
    EffortMerge(spark, target).apply(eff.filter(file_day() < "2014-01-01"))
    rest = effort_upsert_merge(eff, target, runs=2)
    assert rest.exceptAll(whole).count() == 0 and whole.exceptAll(rest).count() == 0
    assert EffortMerge(spark, target).pending(eff).count() == 0
    again = effort_upsert_merge(eff, target)
    assert again.count() == whole.count()


def test_quarantine_keeps_the_delivered_text(spark):
    from tidewater.session import run_dir
    from tidewater.sources.effort import RAW_SCHEMA, ingest_effort
    # made-up rows
    rows = [("2014-01-02", "abc", "5", "7", "1.5", "f"), ("2014-1-2", "1", "5", "7", "1", "f"), ("2014-01-02", "950", "5", "7", "1", "f"),
            ("2014-01-02", "1", "5", None, "x", "f"), ("2014-01-02", "1", "5", "7", "1", "f")]
    out = run_dir(spark, "quarantine_test")
    assert ingest_effort(spark.createDataFrame(rows, RAW_SCHEMA), out) == {"accepted": 1, "rejected": 4, "read": 5}
    kept = {tuple(r)[:6]: r["reason"] for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert kept == dict(zip(rows, ["unreadable_lat_bin", "bad_date", "lat_out_of_range", "missing_mmsi"]))
