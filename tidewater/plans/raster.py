"""Dense single-band rasters of cell values, written as tiles plus a header.

Sparse cells (one row per occupied 0.1 degree cell) become a dense grid: the
grid spans the occupied centres, row 0 is the northernmost row and col 0 the
westernmost column, and gaps are no-data (NULL). Only the four bounds reach
the driver. The dense grid is generated with ``spark.range`` and joined to
the values, then packed into fixed-size tiles (bounded arrays, one group per
tile) and written partitioned by tile row; the result is read back from the
tiles, so it is what was stored.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.sources.effort import effort_of_year
from tidewater.sources.sinks import WGS84

NODATA = -3.4e38
TILE = 256


def annual_cells(effort: DataFrame, year: int) -> DataFrame:
    """(lat_bin, lon_bin, value): total hours per cell in ``year``."""
    rows = effort_of_year(effort, year)
    return rows.groupBy("lat_bin", "lon_bin").agg(F.sum("fishing_hours").alias("value"))


def monthly_mean_cells(effort: DataFrame, year: int) -> DataFrame:
    """(lat_bin, lon_bin, value): mean of a cell's monthly totals over months it has rows."""
    rows = effort_of_year(effort, year)
    monthly = rows.groupBy("lat_bin", "lon_bin", "month").agg(F.sum("fishing_hours").alias("total"))
    return monthly.groupBy("lat_bin", "lon_bin").agg(F.avg("total").alias("value"))


def rasterize(cells: DataFrame, out_dir: str, tile: int = TILE) -> tuple[DataFrame, DataFrame]:
    """Lay sparse cells out as a dense float32 grid, write tiles and header.

    Returns (grid, header) read back from ``out_dir``. ``grid`` has columns
    row, col, x, y, value (float, NULL = no data).
    """
    spark = cells.sparkSession
    cells = cells.withColumn("value", F.col("value").cast("float")).persist()
    b = cells.agg(F.min("lat_bin").alias("s"), F.max("lat_bin").alias("n"),
                  F.min("lon_bin").alias("w"), F.max("lon_bin").alias("e"),
                  F.min("value").alias("vmin"), F.max("value").alias("vmax")).first()
    tiles_path = os.path.join(out_dir, "tiles")
    header_path = os.path.join(out_dir, "header")
    if b["s"] is None:
        nrows = ncols = 0
    else:
        nrows, ncols = b["n"] - b["s"] + 1, b["e"] - b["w"] + 1
    header = spark.createDataFrame(
        [(nrows, ncols,
          (b["w"] / 10.0 - 0.05) if nrows else None, (b["e"] / 10.0 + 0.05) if nrows else None,
          (b["s"] / 10.0 - 0.05) if nrows else None, (b["n"] / 10.0 + 0.05) if nrows else None,
          float(b["vmin"]) if b["vmin"] is not None else None,
          float(b["vmax"]) if b["vmax"] is not None else None, NODATA, WGS84, tile)],
        "nrows int, ncols int, xmin double, xmax double, ymin double, ymax double, "
        "minvalue double, maxvalue double, nodatavalue double, projection string, tile int")
    header.coalesce(1).write.mode("overwrite").parquet(header_path)
    if nrows:
        located = cells.select((F.lit(b["n"]) - F.col("lat_bin")).alias("row"),
                               (F.col("lon_bin") - F.lit(b["w"])).alias("col"), "value")
        n_cells = nrows * ncols
        parts = max(1, min(4096, n_cells // (tile * tile)))
        grid = spark.range(0, n_cells, numPartitions=parts).select(
            (F.col("id") / ncols).cast("int").alias("row"), (F.col("id") % ncols).cast("int").alias("col"))
        dense = grid.join(located, ["row", "col"], "left")
        packed = (dense.withColumns({"tile_row": (F.col("row") / tile).cast("int"),
                                     "tile_col": (F.col("col") / tile).cast("int")})
                  .groupBy("tile_row", "tile_col")
                  .agg(F.sort_array(F.collect_list(F.struct("row", "col", "value"))).alias("cells")))
        tiles = packed.select(
            "tile_row", "tile_col",
            F.least(F.lit(tile), F.lit(nrows) - F.col("tile_row") * tile).alias("height"),
            F.least(F.lit(tile), F.lit(ncols) - F.col("tile_col") * tile).alias("width"),
            F.transform("cells", lambda c: c["value"]).alias("values"))
        tiles.write.mode("overwrite").partitionBy("tile_row").parquet(tiles_path)
    cells.unpersist()
    return read_raster(spark, out_dir)


def read_raster(spark, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Decode tiles written by :func:`rasterize` into (row, col, x, y, value) rows."""
    header = spark.read.parquet(os.path.join(out_dir, "header"))
    h = header.first()
    if not h["nrows"]:
        empty = spark.createDataFrame([], "row int, col int, x double, y double, value float")
        return empty, header
    tiles = spark.read.parquet(os.path.join(out_dir, "tiles"))
    t = h["tile"]
    cells = tiles.select("tile_row", "tile_col", "width", F.posexplode("values").alias("i", "value"))
    row = F.col("tile_row") * t + (F.col("i") / F.col("width")).cast("int")
    col = F.col("tile_col") * t + F.col("i") % F.col("width")
    x0 = h["xmin"] + 0.05
    y0 = h["ymax"] - 0.05
    grid = cells.select(row.cast("int").alias("row"), col.cast("int").alias("col"), "value")
    grid = grid.withColumns({
        "x": (F.round(F.lit(x0) * 10) + F.col("col")) / F.lit(10.0),
        "y": (F.round(F.lit(y0) * 10) - F.col("row")) / F.lit(10.0)})
    return grid.select("row", "col", "x", "y", "value"), header


# Reference SQL (DuckDB) of the dense annual grid, used by the tests.
ANNUAL_EFFORT_RASTER_SQL = """
WITH u AS (SELECT * FROM effort_daily
           WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
             AND lat_bin BETWEEN -900 AND 899 AND lon_bin BETWEEN -1800 AND 1799
             AND substr(date, 1, 4) = '2016'),
c AS (SELECT lat_bin, lon_bin, CAST(SUM(fishing_hours) AS FLOAT) AS v FROM u GROUP BY ALL),
b AS (SELECT MIN(lat_bin) s, MAX(lat_bin) n, MIN(lon_bin) w, MAX(lon_bin) e FROM c),
g AS (SELECT CAST(r AS INTEGER) AS row, CAST(k AS INTEGER) AS col, n - r AS lat_bin, w + k AS lon_bin
      FROM b, range(0, n - s + 1) t1(r), range(0, e - w + 1) t2(k))
SELECT g.row, g.col, g.lon_bin / 10.0 AS x, g.lat_bin / 10.0 AS y, c.v AS total_fishing_hours
FROM g LEFT JOIN c USING (lat_bin, lon_bin)
"""

MONTHLY_MEAN_RASTER_SQL = """
WITH u AS (SELECT *, CAST(substr(date, 6, 2) AS INTEGER) AS month FROM effort_daily
           WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
             AND lat_bin BETWEEN -900 AND 899 AND lon_bin BETWEEN -1800 AND 1799
             AND substr(date, 1, 4) = '2016'),
m AS (SELECT lat_bin, lon_bin, month, SUM(fishing_hours) AS t FROM u GROUP BY ALL),
c AS (SELECT lat_bin, lon_bin, CAST(AVG(t) AS FLOAT) AS v FROM m GROUP BY ALL),
b AS (SELECT MIN(lat_bin) s, MAX(lat_bin) n, MIN(lon_bin) w, MAX(lon_bin) e FROM c),
g AS (SELECT CAST(r AS INTEGER) AS row, CAST(k AS INTEGER) AS col, n - r AS lat_bin, w + k AS lon_bin
      FROM b, range(0, n - s + 1) t1(r), range(0, e - w + 1) t2(k))
SELECT g.row, g.col, g.lon_bin / 10.0 AS x, g.lat_bin / 10.0 AS y, c.v AS mean_monthly_hours
FROM g LEFT JOIN c USING (lat_bin, lon_bin)
"""
