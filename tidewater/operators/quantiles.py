"""Exact quantiles of groups of any size, by histograms that narrow over passes.

A quantile lies between two order statistics. For each of them a range is kept that holds it, at first the
group's whole range. A pass counts the values of the range in equal bins and goes on with the bin that holds
the wanted rank, cut to the values found in it, until that is a single value. Only counts are shuffled, so a
group of any size is spread over all tasks; each pass makes the range at least a thousand times narrower.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidewater.session import saved

BINS = 1024


def finite_values(df: DataFrame, value: str, groups: list[str]) -> DataFrame:
    """groups..., v: the finite values of a column as doubles."""
    return df.select(*groups, F.col(value).cast("double").alias("v")).filter(F.abs("v") < float("inf"))


def joined(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys`` in which nulls equal each other."""
    other = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return left.join(other, same).drop(*[f"_{k}" for k in keys])


def exact_quantiles(df: DataFrame, value: str, groups: list[str], probs: list[float]) -> DataFrame:
    """groups..., quantiles (array, one for each of ``probs``), interpolated at position (n - 1) x p.

    Null and other values that are not finite are left out; a group without others has no row. Null group
    keys form a group. Repeated values count as often as they occur. Every pass reads ``df``, so it should be a
    stored table; ``groups`` names at least one column.
    """
    values = finite_values(df, value, groups)
    at = (F.col("n") - 1) * F.element_at(F.array(*map(F.lit, probs)), F.col("q") + 1)
    wanted = values.groupBy(*groups).agg(F.count("*").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).withColumn(
        "q", F.explode(F.sequence(F.lit(0), F.lit(len(probs) - 1)))).withColumn("share", at - F.floor(at))
    ranges = saved(wanted.withColumn("rank", F.explode(F.array_distinct(F.array(F.floor(at), F.ceil(at))))).select(
        *groups, "q", "share", "rank", F.col("rank").alias("skip"), "lo", "hi"), "quantile_ranges")
    rank = [*groups, "q", "share", "rank"]
    found = ranges.filter("lo = hi")
    while not (ranges := ranges.filter("lo < hi")).isEmpty():
        place = F.floor((F.col("v") - F.col("lo")) / (F.col("hi") - F.col("lo")) * BINS)
        bins = joined(values, ranges, groups).filter("v between lo and hi").groupBy(
            *rank, "skip", F.least(place, F.lit(BINS - 1)).alias("bin")).agg(
            F.count("*").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
        before = F.sum("n").over(W.partitionBy(*rank).orderBy("bin")) - F.col("n")
        ranges = saved(bins.withColumn("skip", F.col("skip") - before).filter("skip >= 0 and skip < n").select(
            *rank, "skip", "lo", "hi"), "quantile_ranges")
        found = found.unionByName(ranges.filter("lo = hi"))
    ends = found.groupBy(*groups, "q").agg(F.first("share").alias("share"), F.min("lo").alias("a"), F.max("lo").alias("b"))
    each = F.struct("q", (F.col("a") * (1 - F.col("share")) + F.col("b") * F.col("share")).alias("x"))
    return ends.groupBy(*groups).agg(F.transform(F.sort_array(F.collect_list(each)), lambda e: e["x"]).alias("quantiles"))
