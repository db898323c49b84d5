"""Daily effort rows: reading, validation, typing and the ingest job.

Raw effort arrives as daily files in which every field is text. A row is
usable when its date is a real calendar day written exactly ``yyyy-MM-dd``
and both bins lie on the 0.1 degree grid (lat -900..899, lon -1800..1799).
Everything here is a column expression, so it runs inside generated code and
filters reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared schema of a delivered daily file; nothing is inferred.
RAW_SCHEMA = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("lat_bin", T.StringType()),
    T.StructField("lon_bin", T.StringType()),
    T.StructField("mmsi", T.StringType()),
    T.StructField("fishing_hours", T.StringType()),
    T.StructField("source_file", T.StringType()),
])

TYPED_SCHEMA = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("lat_bin", T.IntegerType()),
    T.StructField("lon_bin", T.IntegerType()),
    T.StructField("mmsi", T.LongType()),
    T.StructField("fishing_hours", T.DoubleType()),
    T.StructField("source_file", T.StringType()),
])

CLEAN_COLUMNS = ["date", "year", "month", "lat_bin", "lon_bin", "mmsi",
                 "fishing_hours", "source_file"]

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
LAT_RANGE = (-900, 899)
LON_RANGE = (-1800, 1799)


def read_effort(spark: SparkSession, path: str) -> DataFrame:
    """Effort table as stored (Parquet): date text, typed bins, id and hours."""
    return spark.read.parquet(path)


def read_effort_csv(spark: SparkSession, path: str) -> DataFrame:
    """A folder of daily CSV files with a header, read with the declared text schema."""
    return spark.read.schema(RAW_SCHEMA).option("header", True).csv(path)


def parsed_date(col: str = "date") -> Column:
    """The date as DateType when it is a real day written exactly yyyy-MM-dd, else NULL."""
    text = F.col(col).cast("string")
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def bins_in_range() -> Column:
    lat, lon = F.col("lat_bin"), F.col("lon_bin")
    return (lat.between(*LAT_RANGE) & lon.between(*LON_RANGE))


def usable_effort(df: DataFrame, require_mmsi: bool = False) -> DataFrame:
    """Keep usable rows and add ``day`` (date), ``year`` and ``month``.

    The bin test is a plain range predicate on the stored integer columns, so
    Parquet row groups outside the grid are skipped at the scan.
    """
    cond = bins_in_range()
    if require_mmsi:
        cond = cond & F.col("mmsi").isNotNull()
    out = df.filter(cond).withColumn("day", parsed_date("date")).filter(F.col("day").isNotNull())
    return out.withColumns({"year": F.year("day"), "month": F.month("day")})


def effort_of_year(df: DataFrame, year: int) -> DataFrame:
    """Usable rows of one year.

    The scan skips what lies outside the year: by the range of the dates in each row group, and by
    folder where the table is stored by year, like the clean table of the ingest.
    """
    rows = df.filter(F.col("date").between(f"{year}-01-01", f"{year}-12-31"))
    if "year" in df.columns:
        rows = rows.filter(F.col("year") == year)
    return usable_effort(rows)


def reject_reason(require_mmsi: bool = True) -> Column:
    """Why a typed row is rejected, or NULL when it is accepted."""
    lat, lon = F.col("lat_bin"), F.col("lon_bin")
    reason = (
        F.when(parsed_date("date").isNull(), F.lit("bad_date"))
        .when(lat.isNull() | ~lat.between(*LAT_RANGE), F.lit("lat_out_of_range"))
        .when(lon.isNull() | ~lon.between(*LON_RANGE), F.lit("lon_out_of_range"))
    )
    if require_mmsi:
        reason = reason.when(F.col("mmsi").isNull(), F.lit("missing_mmsi"))
    return reason


def type_raw(df: DataFrame, *more: Column) -> DataFrame:
    """Text columns to their types with ``try_cast``, and the columns ``more``; bad numbers become NULL."""
    return df.select(
        *more,
        F.col("date").cast("string").alias("date"),
        F.col("lat_bin").cast("string").try_cast("int").alias("lat_bin"),
        F.col("lon_bin").cast("string").try_cast("int").alias("lon_bin"),
        F.col("mmsi").cast("string").try_cast("bigint").alias("mmsi"),
        F.col("fishing_hours").cast("string").try_cast("double").alias("fishing_hours"),
        F.col("source_file").cast("string").alias("source_file"),
    )


def validate(df: DataFrame) -> DataFrame:
    """Typed rows with ``reason`` (NULL = accepted) and ``raw``, the row's text as delivered."""
    typed = type_raw(df, F.struct(*[F.col(c).cast("string").alias(c) for c in RAW_SCHEMA.fieldNames()]).alias("raw"))
    reason = F.when(parsed_date("date").isNull(), F.lit("bad_date"))
    for c in ("lat_bin", "lon_bin", "mmsi"):
        reason = reason.when(F.col("raw")[c].isNotNull() & F.col(c).isNull(), F.lit(f"unreadable_{c}"))
    return typed.withColumn("reason", F.coalesce(reason, reject_reason()))


def accepted_rows(validated: DataFrame) -> DataFrame:
    day = parsed_date("date")
    return (validated.filter(F.col("reason").isNull())
            .select(day.alias("date"), F.year(day).alias("year"), F.month(day).alias("month"),
                    "lat_bin", "lon_bin", "mmsi", "fishing_hours", "source_file"))


def quarantined_rows(validated: DataFrame) -> DataFrame:
    """Rejected rows with their text as delivered, and why."""
    return validated.filter(F.col("reason").isNotNull()).select("raw.*", "reason")


def ingest_effort(raw: DataFrame, out_dir: str) -> dict:
    """Validate raw effort and land it as a clean table stored by year.

    Writes ``clean`` (Parquet, partitioned by year) and ``quarantine``
    (rejected rows with raw values and a reason) under ``out_dir``. Each run
    overwrites its own target folders, so running again gives the same tables.
    Returns the row counts. The input is counted apart; a row that is in neither table is an error.
    """
    validated = validate(raw)
    accepted_rows(validated).write.mode("overwrite").partitionBy("year").parquet(
        os.path.join(out_dir, "clean"))
    quarantined_rows(validated).write.mode("overwrite").parquet(
        os.path.join(out_dir, "quarantine"))
    spark = raw.sparkSession
    n_ok = spark.read.parquet(os.path.join(out_dir, "clean")).count()
    n_bad = spark.read.parquet(os.path.join(out_dir, "quarantine")).count()
    n_read = raw.count()
    if n_ok + n_bad != n_read:
        raise RuntimeError(f"{n_read} rows delivered, but {n_ok} accepted and {n_bad} rejected")
    return {"accepted": n_ok, "rejected": n_bad, "read": n_read}


def read_clean(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean effort table written by :func:`ingest_effort`, in its published column order."""
    df = spark.read.parquet(os.path.join(out_dir, "clean"))
    return df.select(*[F.col(c) for c in CLEAN_COLUMNS]).withColumn("year", F.col("year").cast("int"))


# Reference SQL (DuckDB) of the clean table the ingest lands, used by the tests.
EFFORT_DAILY_INGEST_SQL = """
SELECT CAST(strptime(date, '%Y-%m-%d') AS DATE) AS date,
       CAST(year(CAST(strptime(date, '%Y-%m-%d') AS DATE)) AS INTEGER) AS year,
       CAST(month(CAST(strptime(date, '%Y-%m-%d') AS DATE)) AS INTEGER) AS month,
       lat_bin, lon_bin, mmsi, fishing_hours, source_file
FROM effort_daily
WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
  AND lat_bin BETWEEN -900 AND 899 AND lon_bin BETWEEN -1800 AND 1799 AND mmsi IS NOT NULL
"""
