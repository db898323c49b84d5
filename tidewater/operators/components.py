"""Connected components of a link table, by alternating star contraction.

Every round first hangs the larger neighbours of each node on its smallest
neighbour, then does the same with the smaller ones. Both steps keep the
components and shorten every path, so the number of rounds grows with the
logarithm of the longest chain. A round is written to the shared work folder,
which cuts lineage and survives lost executors; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import saved


def connected_components(links: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every node that has a link; component is the smallest node reachable.

    ``links`` may repeat, run in either direction or join a node to itself;
    nodes without a link to another node do not appear in the result.
    """
    a, b = F.col(src), F.col(dst)
    pairs = saved(links.filter(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(),
                   "components")
    seen = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.filter(F.col("v") > F.col("u")).join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(low, "u").filter(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(low.select("u", F.col("m").alias("v"))).distinct())
        pairs = saved(small, "components")
        state = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen:
            break
        seen = state
    return (pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))
