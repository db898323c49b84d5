"""Table and feature helpers used by the analyses, where no single built-in does the job.

Plain selections, filters, joins, sorts and unions are written with the
DataFrame API directly; these helpers cover the few steps that need a small
composition of built-ins.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.geodesy import A, E, E2
from tidewater.operators.edges import GEOM_TYPE
from tidewater.session import saved

# ------------------------------------------------------------------ sources


def string_schema(spark: SparkSession, sample_path: str) -> T.StructType:
    """Column names of one delivered CSV file, every column typed as text."""
    names = spark.read.option("header", True).csv(sample_path).columns
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A derived CSV table: with a declared schema when given, else with inferred types."""
    reader = spark.read.option("header", True)
    return reader.schema(schema).csv(path) if schema is not None else reader.option("inferSchema", True).csv(path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Keep a result for reuse and name it for SQL."""
    out = df.persist()
    out.createOrReplaceTempView(name)
    return out


# ------------------------------------------------------------------ aggregates and windows

def sum_strict(col: str) -> Column:
    """Sum in which one missing value makes the whole group missing."""
    return F.when(F.count(col) == F.count(F.lit(1)), F.sum(col))


def with_group_total(df: DataFrame, keys: list[str], col: str, name: str = "group_total") -> DataFrame:
    """Each row with the total of ``col`` over its group (aggregate, then join back on the keys)."""
    totals = df.groupBy(*keys).agg(F.sum(col).alias(name))
    return df.join(totals, keys, "left")


def with_global_mean(df: DataFrame, col: str, name: str = "global_mean") -> DataFrame:
    """Each row with the mean of ``col`` over the whole table (a scalar computed once)."""
    mean = df.agg(F.avg(col)).first()[0]
    return df.withColumn(name, F.lit(mean).cast("double"))


def with_row_id(df: DataFrame, order: list[str | Column], name: str = "row_id") -> DataFrame:
    """Rows numbered from 1 in ``order``, for tables of any size.

    Rows are dealt to tasks by ranges of ``order`` and sorted there once; the numbered table is written
    to the shared work folder, and the row counts of the tasks before it shift each task's numbers.
    Rows that are equal in ``order`` get different numbers in no fixed order.
    """
    within = F.col(name).bitwiseAND((1 << 33) - 1)
    task = F.shiftright(name, 33)
    numbered = saved(df.repartitionByRange(*order).sortWithinPartitions(*order)
                     .withColumn(name, F.monotonically_increasing_id()), "row_ids")
    counts = numbered.groupBy(task.alias("_task")).agg(F.count("*").alias("_n"))
    before = counts.select("_task", (F.sum("_n").over(W.orderBy("_task")) - F.col("_n")).alias("_before"))
    # one row for each task that wrote the table, so it is small enough to send to all
    return numbered.join(F.broadcast(before), task == F.col("_task")).withColumn(
        name, within + F.col("_before") + 1).drop("_task", "_before")


def slice_rows(df: DataFrame, first: int, last: int, order: str = "fid") -> DataFrame:
    """Rows ``first``..``last`` (from 1) in ``order``."""
    return df.orderBy(order).offset(first - 1).limit(last - first + 1)


def relevel_key(col: str, first: str) -> Column:
    """Sort key that puts one category first and keeps the others in their order."""
    return F.struct(F.when(F.col(col) == F.lit(first), 0).otherwise(1), F.col(col))


# ------------------------------------------------------------------ features

def as_points(df: DataFrame, lon: str, lat: str) -> DataFrame:
    """A POINT geometry from two coordinate columns."""
    pt = F.struct(F.col(lon).cast("double").alias("x"), F.col(lat).cast("double").alias("y"))
    geom = F.struct(F.lit("POINT").alias("kind"), F.array(F.array(F.array(pt))).alias("parts"))
    return df.withColumn("geom", geom.cast(GEOM_TYPE))


def with_coordinates(layer: DataFrame, names=("x", "y")) -> DataFrame:
    """Coordinates of point features as columns (one row per point of a multipoint)."""
    pts = layer.select("*", F.posexplode("geom.parts").alias("_point", "_p"))
    pts = pts.withColumns({names[0]: F.col("_p")[0][0]["x"], names[1]: F.col("_p")[0][0]["y"]})
    return pts.drop("_p", "_point")


def build_polygons(vertices: DataFrame, keys: list[str], order: str = "seq") -> DataFrame:
    """A polygon layer from vertex rows (keys, order, x, y); rings are closed if needed."""
    ring = F.transform(F.array_sort(F.collect_list(F.struct(order, "x", "y"))),
                       lambda v: F.struct(v["x"].alias("x"), v["y"].alias("y")))
    g = vertices.groupBy(*keys).agg(ring.alias("r"))
    closed = F.when((F.col("r")[0]["x"] == F.element_at("r", -1)["x"])
                    & (F.col("r")[0]["y"] == F.element_at("r", -1)["y"]), F.col("r")) \
        .otherwise(F.concat("r", F.slice("r", 1, 1)))
    geom = F.struct(F.lit("POLYGON").alias("kind"), F.array(F.array(closed)).alias("parts"))
    return g.select(*keys, geom.cast(GEOM_TYPE).alias("geom"))


def with_dimension(layer: DataFrame) -> DataFrame:
    """0 for points, 1 for lines, 2 for areas."""
    kind = F.col("geom.kind")
    return layer.withColumn("dim", F.when(kind.isin("POINT", "MULTIPOINT"), 0)
                            .when(kind.isin("LINESTRING", "MULTILINESTRING"), 1).otherwise(2))


def as_multipoint(layer: DataFrame) -> DataFrame:
    """Point features retagged as MULTIPOINT so mixed point rows share one kind."""
    return layer.withColumn("geom", F.col("geom").withField(
        "kind", F.when(F.col("geom.kind") == "POINT", F.lit("MULTIPOINT")).otherwise(F.col("geom.kind"))))


# ------------------------------------------------------------------ reprojection to longitude/latitude

def _authalic_latitude_inverse(y_over_q: Column) -> Column:
    """Latitude from q(phi) by the series for the authalic latitude (Snyder 1987, eq. 3-18)."""
    qp = (1 - E2) * (1 / (1 - E2) - 1 / (2 * E) * math.log((1 - E) / (1 + E)))
    beta = F.asin(F.greatest(F.least(y_over_q / F.lit(qp), F.lit(1.0)), F.lit(-1.0)))
    e4, e6 = E2 * E2, E2 * E2 * E2
    c2 = E2 / 3 + 31 * e4 / 180 + 517 * e6 / 5040
    c4 = 23 * e4 / 360 + 251 * e6 / 3780
    c6 = 761 * e6 / 45360
    return beta + F.lit(c2) * F.sin(2 * beta) + F.lit(c4) * F.sin(4 * beta) + F.lit(c6) * F.sin(6 * beta)


def cea_to_lonlat(x: Column, y: Column, std_parallel_deg: float = 45.0) -> tuple[Column, Column]:
    """Inverse of the cylindrical equal-area projection (metres) to degrees on WGS84."""
    p0 = math.radians(std_parallel_deg)
    k0 = math.cos(p0) / math.sqrt(1 - E2 * math.sin(p0) ** 2)
    lon = F.degrees(x / F.lit(A * k0))
    lat = F.degrees(_authalic_latitude_inverse(F.lit(2 * k0) * y / F.lit(A)))
    return lon, lat


def eckert4_to_lonlat(x: Column, y: Column, radius: float = A) -> tuple[Column, Column]:
    """Inverse Eckert IV (sphere of the given radius, metres) to degrees."""
    cx = 2 / math.sqrt(math.pi * (4 + math.pi))
    cy = 2 * math.sqrt(math.pi / (4 + math.pi))
    theta = F.asin(y / F.lit(cy * radius))
    lon = F.degrees(x / (F.lit(cx * radius) * (F.lit(1.0) + F.cos(theta))))
    lat = F.degrees(F.asin((theta + F.sin(theta) * F.cos(theta) + F.lit(2.0) * F.sin(theta)) / F.lit(2 + math.pi / 2)))
    return lon, lat


def reproject(layer: DataFrame, source: str, **params) -> DataFrame:
    """Geometry from a projected system back to WGS84 longitude/latitude.

    ``source`` is ``"longlat"`` (unchanged), ``"cea"`` (cylindrical equal-area,
    ``std_parallel`` in degrees) or ``"eck4"`` (Eckert IV). Others raise.
    """
    if source == "longlat":
        return layer
    if source == "cea":
        def fn(v):
            return cea_to_lonlat(v["x"], v["y"], params.get("std_parallel", 45.0))
    elif source == "eck4":
        def fn(v):
            return eckert4_to_lonlat(v["x"], v["y"], params.get("radius", A))
    else:
        raise ValueError(f"unsupported projection: {source}")

    def vert(v):
        lon, lat = fn(v)
        return F.struct(lon.alias("x"), lat.alias("y"))

    parts = F.transform("geom.parts", lambda p: F.transform(p, lambda r: F.transform(r, vert)))
    return layer.withColumn("geom", F.struct(F.col("geom.kind").alias("kind"), parts.alias("parts")))
