"""Approximate aggregates with stated error bounds.

Distinct counts use mergeable HLL sketches (``hll_sketch_agg``), which are
exact while a group is small (list mode) and carry a relative standard error
of about 1.04 / sqrt(2^lgK) beyond; quantiles use ``percentile_approx`` whose
rank error is 1 / accuracy. Both aggregate map-side, so a hot group never
gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.sources.effort import usable_effort

HLL_LG_K = 14          # relative standard error ~0.8%
QUANTILE_ACCURACY = 10000  # rank error <= 0.01% of the group size


def approx_distinct(col: str, lg_k: int = HLL_LG_K):
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k)).cast("double")


def approx_cell_hours_quantiles(effort: DataFrame, probs=(0.5, 0.9, 0.99)) -> DataFrame:
    """Per year: exact count of cells with positive yearly total and approximate quantiles."""
    rows = usable_effort(effort)
    totals = (rows.groupBy("year", "lat_bin", "lon_bin").agg(F.sum("fishing_hours").alias("total"))
              .filter(F.col("total") > 0))
    q = F.percentile_approx("total", list(probs), QUANTILE_ACCURACY)
    out = totals.groupBy("year").agg(F.count(F.lit(1)).alias("n_cells"), q.alias("q"))
    return out.select("year", "n_cells", *[F.col("q")[i].alias(f"q{int(round(p * 100))}")
                                           for i, p in enumerate(probs)])


def approx_vessel_footprint(effort: DataFrame) -> DataFrame:
    """Per (vessel, year): rows with positive hours and the estimated number of distinct cells."""
    rows = usable_effort(effort, require_mmsi=True).filter(F.col("fishing_hours") > 0)
    cell = (F.col("lat_bin").cast("bigint") * 4000 + F.col("lon_bin")).alias("cell")
    return (rows.select("mmsi", "year", cell).groupBy("mmsi", "year")
            .agg(F.count(F.lit(1)).alias("n_rows"), approx_distinct("cell").alias("n_cells_est")))


# Reference SQL (DuckDB) of the exact values the sketches estimate, used by the tests.
EXACT_CELL_HOURS_QUANTILES_SQL = """
WITH u AS (SELECT *, CAST(substr(date, 1, 4) AS INTEGER) AS year FROM effort_daily
           WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
             AND lat_bin BETWEEN -900 AND 899 AND lon_bin BETWEEN -1800 AND 1799),
t AS (SELECT year, lat_bin, lon_bin, SUM(fishing_hours) AS total FROM u GROUP BY ALL HAVING SUM(fishing_hours) > 0)
SELECT year, COUNT(*) AS n_cells, quantile_disc(total, 0.5) AS q50, quantile_disc(total, 0.9) AS q90,
       quantile_disc(total, 0.99) AS q99 FROM t GROUP BY year
"""

EXACT_VESSEL_FOOTPRINT_SQL = """
WITH u AS (SELECT *, CAST(substr(date, 1, 4) AS INTEGER) AS year FROM effort_daily
           WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
             AND lat_bin BETWEEN -900 AND 899 AND lon_bin BETWEEN -1800 AND 1799
             AND mmsi IS NOT NULL AND fishing_hours > 0)
SELECT mmsi, year, COUNT(*) AS n_rows, COUNT(DISTINCT (lat_bin, lon_bin))::DOUBLE AS n_cells_est
FROM u GROUP BY ALL
"""
