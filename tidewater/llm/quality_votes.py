"""Quality filter by weak supervision: rules vote or abstain, and learn how far to trust each other.

Every rule looks at one statistic of the text and votes good or bad, or says
nothing. No labels are needed: expectation maximisation estimates how often
each rule is right from how the rules agree over the whole corpus, and each
document gets the posterior probability of being good. The statistics come from
Spark functions within a row, so no text is shuffled. The estimation runs on
the counts of vote patterns, of which there are at most three to the number of
rules, whatever the size of the corpus.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import saved

BLANK = r"[\x20\x09-\x0D]+"
WINDOW = 5


def text_statistics(docs: DataFrame, extra: list[str]) -> DataFrame:
    """Counts over each whole text, with the columns ``extra`` of ``docs``; a null text counts as empty.

    n_words, word_chars (code points in words), n_symbols (characters of ``#*$%&|<>``), n_capitals (A-Z),
    n_lines with a word, n_dup_lines (such lines equal to an earlier one), n_distinct words and
    n_repeat_words: words within five-word windows that occur twice or more, all occurrences counted.
    """
    text = F.coalesce("text", F.lit(""))
    d = docs.select(*extra, text.alias("_text"), F.array_remove(F.split(text, BLANK), "").alias("_words"),
                    F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"))

    def window(i: Column) -> Column:
        return F.xxhash64(*[F.get("_words", i + k) for k in range(WINDOW)])

    n = F.size("_words")
    d = d.select(
        *extra, n.cast("bigint").alias("n_words"), F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        F.length(F.regexp_replace("_text", "[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
        F.length(F.regexp_replace("_text", "[^A-Z]+", "")).cast("bigint").alias("n_capitals"),
        F.size("_lines").cast("bigint").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        F.size(F.array_distinct("_words")).cast("bigint").alias("n_distinct"),
        F.when(n > WINDOW, F.transform(F.sequence(F.lit(0), n - WINDOW), window)).alias("_windows"))
    # most texts repeat no window; only the others pay for finding where the repeats lie
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    d = d.withColumn("_sorted", F.when(repeats, F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    d = d.drop("_windows").withColumn("_at", F.array_sort(F.filter(F.transform("_sorted", lambda e, k: F.when(
        (e["h"] == F.get("_sorted", k - 1)["h"]) | (e["h"] == F.get("_sorted", k + 1)["h"]), e["i"])), lambda i: i.isNotNull())))
    start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n"))
    covered = F.aggregate("_at", start, lambda a, i: F.struct(
        i.alias("last"), (a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n")), lambda a: a["n"])
    return d.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("bigint")).drop("_sorted", "_at")


def _rule(value: Column, good: Column, bad: Column) -> Column:
    return F.when(value.isNull(), 0).when(good, 1).when(bad, -1).otherwise(0)


def votes() -> list[Column]:
    """One column for each rule: 1 good, -1 bad, 0 no vote."""
    words = F.nullif(F.col("n_words"), F.lit(0))
    length, symbols = F.col("word_chars") / words, F.col("n_symbols") / words
    capitals = F.col("n_capitals") / F.nullif(F.col("word_chars"), F.lit(0))
    same_lines = F.col("n_dup_lines") / F.nullif(F.col("n_lines"), F.lit(0))
    repeated = F.col("n_repeat_words") / words
    variety = F.col("n_distinct") / F.sqrt(words)
    return [_rule(F.col("n_words"), F.col("n_words") >= 40, F.col("n_words") < 10),
            _rule(length, length.between(3, 12), (length < 2) | (length > 20)),
            _rule(symbols, symbols < 0.05, symbols > 0.25),
            _rule(capitals, capitals < 0.15, capitals > 0.4),
            _rule(same_lines, same_lines < 0.1, same_lines > 0.3),
            _rule(repeated, repeated < 0.05, repeated > 0.2),
            _rule(variety, variety > 3, variety < 1.5)]


def trust(patterns: dict[tuple[int, ...], int], rounds: int = 100) -> tuple[float, list[dict[int, float]]]:
    """Log-odds of a good document, and what each vote of each rule adds to them.

    Rules err differently on good and on bad documents, so both error rates are estimated for every
    rule. The first guess takes documents without a bad vote as good.
    """
    total, rules = sum(patterns.values()), len(next(iter(patterns), ()))
    belief = {p: 0.05 if -1 in p else 0.95 for p in patterns}
    prior, weights = 0.0, [{-1: 0.0, 0: 0.0, 1: 0.0} for _ in range(rules)]
    for _ in range(rounds if total else 0):
        good = sum(n * belief[p] for p, n in patterns.items())
        prior = math.log((good + 1) / (total - good + 1))
        for r in range(rules):
            for v in (-1, 0, 1):
                cast = sum(n for p, n in patterns.items() if p[r] == v)
                from_good = sum(n * belief[p] for p, n in patterns.items() if p[r] == v)
                weights[r][v] = math.log((from_good + 1) / (good + 3)) - math.log((cast - from_good + 1) / (total - good + 3))
        belief = {p: 1 / (1 + math.exp(-max(-30.0, min(30.0, prior + sum(w[v] for w, v in zip(weights, p)))))) for p in patterns}
    return prior, weights


def vote_quality(docs: DataFrame) -> DataFrame:
    """doc_id, the text statistics, and quality: the posterior probability that the document is good.

    A null or empty text has zero counts; only the rule on length votes on it. One row for each input row.
    """
    counted = saved(text_statistics(docs, ["doc_id"]), "text_statistics")
    names = [f"v{k}" for k in range(len(votes()))]
    voted = counted.select(*[v.alias(n) for n, v in zip(names, votes())])
    patterns = {tuple(r[n] for n in names): r["n"] for r in voted.groupBy(*names).agg(F.count("*").alias("n")).collect()}
    prior, weights = trust(patterns)
    z = F.lit(prior)
    for vote, w in zip(votes(), weights):
        z = z + F.when(vote > 0, w[1]).when(vote < 0, w[-1]).otherwise(w[0])
    return counted.withColumn("quality", 1 / (1 + F.exp(-z)))
