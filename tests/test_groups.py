"""Grouped numpy steps: whole groups whatever the batches, and no job before an action."""

import pyarrow as pa
from pyspark.sql import functions as F

from tidewater.operators.groups import map_groups, whole_groups


def test_groups_stay_whole_over_batches():
    keys = [1, 1, 2, 2, 2, 2, 2, None, None, 3, 4]
    table = pa.table({"k": keys, "v": list(range(len(keys)))})
    for size in range(1, len(keys) + 1):
        parts = [t["k"].to_pylist() for t in whole_groups(table.to_batches(max_chunksize=size), ["k"])]
        assert sum(parts, []) == keys
        assert all(a[-1] != b[0] for a, b in zip(parts, parts[1:]))


def test_planning_starts_no_job(spark):
    def total(key, rows):
        return [{"k": key["k"], "n": int(rows["v"].sum())}]

    schema = spark.createDataFrame([], "k bigint, n bigint").schema
    data = spark.range(3000).select((F.col("id") % 7).alias("k"), F.col("id").alias("v")).groupBy("k", "v").count()
    sc = spark.sparkContext
    sc.setJobGroup("planning", "")
    try:
        found = map_groups(data, ["k"], total, schema)
        assert len(sc.statusTracker().getJobIdsForGroup("planning")) == 0
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert {r["k"]: r["n"] for r in found.collect()} == {k: sum(range(k, 3000, 7)) for k in range(7)}
