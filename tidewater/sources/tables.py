"""Named input tables stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table; Parquet keeps its declared types, nothing is inferred."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def lookup(spark: SparkSession, rows, schema: str) -> DataFrame:
    """A small literal table (month names, region lists)."""
    return spark.createDataFrame(rows, schema)
