"""Gaussian kernel density on a 512-point grid, per group, with Silverman's bandwidth.

bw = 0.9 * min(sd, IQR / 1.34) * n^(-1/5) (quartiles by linear interpolation
between order statistics); when that minimum is 0 the sd is used. The grid spans
min - 3 bw .. max + 3 bw. Each sample value is expanded against the fixed
grid of its group inside generated code and the 512 sums are aggregated
map-side, so the work is linear in the sample and no group is collected.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.quantiles import exact_quantiles, finite_values, joined
from tidewater.session import saved

GRID = 512


def kernel_density(df: DataFrame, value: str, groups: list[str], points: int = GRID,
                   min_n: int = 1, skip_zero_sd: bool = False) -> DataFrame:
    """groups..., i, x, density, bandwidth for each group with at least ``min_n`` values; others than finite ones are left out."""
    v = saved(finite_values(df, value, groups), "density_values")
    stats = v.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("sd"),
        F.min("v").alias("lo"), F.max("v").alias("hi"))
    stats = joined(stats, exact_quantiles(v, "v", groups, [0.25, 0.75]).withColumnRenamed("quantiles", "q"), groups)
    iqr = (F.col("q")[1] - F.col("q")[0]) / F.lit(1.34)
    m = F.least(F.col("sd"), iqr)
    base = F.when(m > 0, m).otherwise(F.col("sd"))
    stats = stats.filter(F.col("n") >= min_n).withColumn(
        "bw", F.lit(0.9) * base * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    if skip_zero_sd:
        stats = stats.filter(F.col("sd") > 0)
    stats = stats.filter(F.col("bw").isNotNull() & (F.col("bw") > 0)).withColumns({
        "x0": F.col("lo") - F.lit(3.0) * F.col("bw"),
        "step": (F.col("hi") - F.col("lo") + F.lit(6.0) * F.col("bw")) / F.lit(points - 1)})
    spread = joined(v, stats.select(*groups, "n", "bw", "x0", "step"), groups).withColumn(
        "i", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    x = F.col("x0") + F.col("i") * F.col("step")
    z = (x - F.col("v")) / F.col("bw")
    k = F.exp(F.lit(-0.5) * z * z) / F.lit(math.sqrt(2 * math.pi))
    dens = spread.groupBy(*groups, "i").agg(
        (F.sum(k) / F.first("n") / F.first("bw")).alias("density"),
        F.first(x).alias("x"), F.first("bw").alias("bandwidth"))
    return dens.select(*groups, F.col("i").cast("int").alias("i"), "x", "density", "bandwidth")
