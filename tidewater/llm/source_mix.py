"""Mix sources to target weights by thresholds on a hash of each document.

Every source gets a share of the words, in proportion to its weight. Documents have a fixed place
between 0 and 1, their hash; a source's documents below its threshold are taken once more than the
others. Thresholds come from histograms: words are summed by source and hash range, the range in which
a source's budget ends is found, and only that range is summed again in finer steps. Rows are never
sorted, and a smaller mix with the same weights holds only documents of a larger one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidewater.operators.frames import with_row_id
from tidewater.session import saved

WORD = r"[^\x20\x09-\x0D]+"
STEP_BITS = 10
HASH_BITS = 60
MOST_TIMES = 3


def source_targets(sizes: DataFrame, weights: list[float], share: float = 1.0) -> DataFrame:
    """Words to take from every source of ``sizes`` (source, size).

    Sources in order of code points, null last, have the ``weights`` in turn, repeating. They share
    ``share`` of all words. No target is above three times its source's words; what a source can't take
    goes to the others by weight. Returns (source, source_size, target).
    """
    totals = with_row_id(sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
                         [F.col("source").asc_nulls_last()], "place")
    turn = F.array(*[F.lit(float(w)) for w in weights])
    totals = saved(totals.withColumn("weight", turn[((F.col("place") - 1) % len(weights)).cast("int")]), "mix_sources")
    most = MOST_TIMES * F.col("source_size")
    # words for each unit of weight: sources that reach their limit leave the rest to the others
    rate, full = 0.0, -1
    budget = share * (totals.agg(F.sum("source_size")).first()[0] or 0)
    while True:
        reached = most <= F.lit(rate) * F.col("weight")
        n, taken, weight = totals.agg(F.count_if(reached), F.sum(F.when(reached, most)),
                                      F.sum(F.when(~reached, F.col("weight")))).first()
        if n == full or not weight:
            break
        rate, full = (budget - (taken or 0)) / weight, n
    return totals.select("source", "source_size",
                         F.least(most.cast("double"), F.lit(rate) * F.col("weight")).alias("target"))


def _cuts(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Threshold of every source: documents with a smaller hash fill what is left after whole rounds.

    Ranges of the hash are cut into 1,024 parts until a part holds one hash only. That part counts
    when the budget is nearer with it than without it.
    """
    whole = F.least(F.floor(F.col("target") / F.col("source_size")), F.lit(MOST_TIMES))
    state = targets.filter("source_size > 0").select(
        "source", whole.alias("times"), (F.col("target") - whole * F.col("source_size")).alias("left"),
        F.lit(0).cast("bigint").alias("first"))
    bits, done = HASH_BITS, None
    while True:
        bits -= STEP_BITS
        width = 1 << bits
        part = F.floor((F.col("hash") - F.col("first")) / F.lit(width)).cast("bigint")
        inside = F.col("hash").between(F.col("first"), F.col("first") + (width << STEP_BITS) - 1)
        known = state.withColumnRenamed("source", "of")
        sums = (sizes.join(known, F.col("source").eqNullSafe(F.col("of")) & inside)
                .groupBy("source", "times", "left", "first", part.alias("part"))
                .agg(F.sum("size").alias("words"), F.min("hash").alias("low"), F.max("hash").alias("high")))
        upto = F.sum("words").over(W.partitionBy("source").orderBy("part"))
        sums = sums.withColumn("before", upto - F.col("words"))
        # the part in which the budget ends: the last one that starts within it
        ends = sums.filter("before <= left").groupBy("source", "times", "first").agg(
            F.max_by(F.struct("part", "low", "high", "words", (F.col("left") - F.col("before")).alias("left")), "part").alias("at"))
        ends = saved(ends.select("source", "times", (F.col("first") + F.col("at.part") * width).alias("first"),
                                 "at.left", "at.low", "at.high", "at.words"), "mix_ranges")
        single = (F.col("low") == F.col("high")) | (F.col("left") >= F.col("words")) | (F.col("left") <= 0)
        upper = F.when(2 * F.col("left") >= F.col("words"), F.col("high") + 1).otherwise(F.col("low"))
        found = ends.filter(single).select("source", "times", upper.alias("cut"))
        done = found if done is None else done.unionByName(found)
        state = ends.filter(~single).select("source", "times", "left", "first")
        if state.isEmpty():
            return saved(done, "mix_cuts")


def mix_sources(docs: DataFrame, weights: list[float], share: float = 1.0) -> DataFrame:
    """How many words of every document a mix takes, so that sources meet their targets.

    ``docs`` has doc_id, source and text; other columns are ignored. A document's size is its number of
    words, runs without ASCII white space; a null or empty text has none and gives none. Whole documents
    are taken, up to three times. The choice depends only on doc_id and text, so reruns agree, and rows that
    repeat both are taken equally often. A source's total is off its target by at most half of one document
    with its repeats. Returns (doc_id, size, source_size, target, taken), one row per input row; see
    ``source_targets`` for the targets. An empty table gives an empty result.
    """
    place = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS)
    sizes = saved(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
                              place.alias("hash")), "mix_sizes")
    targets = saved(source_targets(sizes, weights, share), "mix_targets")
    cuts = _cuts(sizes, targets).withColumnRenamed("source", "of")
    plan = saved(targets.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
                 .withColumnRenamed("source", "of"), "mix_plan")
    times = F.col("times") + (F.col("hash") < F.col("cut")).cast("int")
    return sizes.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target",
        F.coalesce(F.col("size") * F.least(times, F.lit(MOST_TIMES)), F.lit(0)).cast("bigint").alias("taken"))
