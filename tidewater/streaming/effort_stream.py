"""Incremental effort jobs on Structured Streaming.

Daily files are read as a file stream with the declared text schema. Each
micro-batch is handled by ``foreachBatch`` and written into a table
partitioned by the batch id with dynamic partition overwrite: if a batch is
replayed after a failure (the checkpoint records which files made up each
batch), it rewrites exactly its own partition, so every file lands exactly
once. Progress lives in the checkpoint folder, so a restarted query resumes
with the first file it has not committed.

Running totals are kept as per-batch partial aggregates (map-side combined
inside the batch); the result is their final reduce, which is exact for
sums and counts, whatever the order or grouping of the files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.quality import file_day
from tidewater.session import path_exists
from tidewater.sources.effort import RAW_SCHEMA, accepted_rows, quarantined_rows, type_raw, validate

LATE_DAYS = 30


def effort_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 500) -> DataFrame:
    return (spark.readStream.schema(RAW_SCHEMA).option("header", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            # files stamped long before the newest one still count: restated deliveries keep their old times
            .option("maxFileAge", "36500d").option("maxFilesPerTrigger", files_per_batch).option("recursiveFileLookup", True)
            .csv(source_dir))


def _write_batch(df: DataFrame, path: str, batch_id: int, partition_cols: list[str] | None = None):
    cols = (partition_cols or []) + ["batch"]
    (df.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*cols).parquet(path))


def _run(stream: DataFrame, handler, checkpoint: str):
    q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return q


def ingest_stream(spark: SparkSession, source_dir: str, out_dir: str, files_per_batch: int = 500):
    """Validate arriving rows; accepted rows stored by year, rejected rows with a reason."""
    clean, quarantine = os.path.join(out_dir, "clean"), os.path.join(out_dir, "quarantine")

    def handle(batch: DataFrame, batch_id: int):
        v = validate(batch).persist()
        _write_batch(accepted_rows(v), clean, batch_id, ["year"])
        _write_batch(quarantined_rows(v), quarantine, batch_id)
        v.unpersist()

    _run(effort_stream(spark, source_dir, files_per_batch), handle, os.path.join(out_dir, "_checkpoint"))


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    df = spark.read.parquet(os.path.join(out_dir, "clean"))
    return df.select("date", F.col("year").cast("int"), "month", "lat_bin", "lon_bin", "mmsi", "fishing_hours",
                     "source_file")


def cell_month_stream(spark: SparkSession, source_dir: str, out_dir: str, late_days: int = LATE_DAYS,
                      files_per_batch: int = 500):
    """Per-batch partial totals of on-time rows, and counts of too-late rows per month."""
    partial, late = os.path.join(out_dir, "partials"), os.path.join(out_dir, "late")

    def handle(batch: DataFrame, batch_id: int):
        rows = accepted_rows(type_raw(batch).withColumn("reason", _usable_no_mmsi()))
        close = F.date_add(F.last_day(F.make_date("year", "month", F.lit(1))), late_days)
        rows = rows.withColumn("on_time", file_day() <= close).persist()
        _write_batch(rows.filter("on_time").groupBy("year", "month", "lat_bin", "lon_bin").agg(
            F.sum("fishing_hours").alias("hours"), F.count(F.lit(1)).alias("n_rows")), partial, batch_id)
        _write_batch(rows.filter(~F.col("on_time")).groupBy("year", "month").agg(
            F.count(F.lit(1)).alias("n_late")), late, batch_id)
        rows.unpersist()

    _run(effort_stream(spark, source_dir, files_per_batch), handle, os.path.join(out_dir, "_checkpoint"))


def _usable_no_mmsi():
    from tidewater.sources.effort import reject_reason
    return reject_reason(require_mmsi=False)


def read_cell_month_totals(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    p = spark.read.parquet(os.path.join(out_dir, "partials"))
    totals = p.groupBy("year", "month", "lat_bin", "lon_bin").agg(
        F.sum("hours").alias("hours"), F.sum("n_rows").cast("bigint").alias("n_rows"))
    late_path = os.path.join(out_dir, "late")
    late = (spark.read.parquet(late_path).groupBy("year", "month").agg(F.sum("n_late").alias("n_late"))
            if path_exists(spark, late_path) else None)
    return totals.select(F.col("year").cast("int"), F.col("month").cast("int"), "lat_bin", "lon_bin",
                         "hours", "n_rows"), late


def presence_stream(spark: SparkSession, source_dir: str, out_dir: str, inside_cells: DataFrame,
                    files_per_batch: int = 500):
    """Per-batch vessel-day partials of rows inside a fixed cell mask (stream-static join)."""
    partial = os.path.join(out_dir, "partials")
    mask = inside_cells.select("lat_bin", "lon_bin").distinct()

    def handle(batch: DataFrame, batch_id: int):
        rows = accepted_rows(validate(batch)).join(mask, ["lat_bin", "lon_bin"], "left_semi")
        _write_batch(rows.groupBy("mmsi", "date").agg(
            F.sum("fishing_hours").alias("hours"), F.count(F.lit(1)).alias("n_points"),
            F.min("source_file").alias("first_file")), partial, batch_id)

    _run(effort_stream(spark, source_dir, files_per_batch), handle, os.path.join(out_dir, "_checkpoint"))


def read_presence(spark: SparkSession, out_dir: str) -> DataFrame:
    p = spark.read.parquet(os.path.join(out_dir, "partials"))
    return p.groupBy("mmsi", "date").agg(
        F.coalesce(F.sum("hours"), F.lit(0.0)).alias("hours"), F.sum("n_points").cast("bigint").alias("n_points"),
        F.min("first_file").alias("first_file"))


def reserve_cell_mask(spark: SparkSession, reserve_edges: DataFrame) -> DataFrame:
    """All grid cells whose point lies in or on the reserve (bounded by its box)."""
    import math
    from tidewater.operators.contains import points_in_polygons
    b = reserve_edges.agg(F.min(F.least("x1", "x2")).alias("w"), F.max(F.greatest("x1", "x2")).alias("e"),
                          F.min(F.least("y1", "y2")).alias("s"), F.max(F.greatest("y1", "y2")).alias("n")).first()
    lo_x, hi_x = math.floor(b["w"] * 10), math.ceil(b["e"] * 10)
    lo_y, hi_y = math.floor(b["s"] * 10), math.ceil(b["n"] * 10)
    nx = hi_x - lo_x + 1
    cells = spark.range((hi_y - lo_y + 1) * nx).select(
        (F.lit(lo_y) + (F.col("id") / nx).cast("int")).cast("int").alias("lat_bin"),
        (F.lit(lo_x) + F.col("id") % nx).cast("int").alias("lon_bin"))
    cells = cells.withColumns({"px": F.col("lon_bin") / 10.0, "py": F.col("lat_bin") / 10.0})
    return points_in_polygons(cells, ["lat_bin", "lon_bin"], reserve_edges, ["fid"]).select(
        "lat_bin", "lon_bin").distinct()
