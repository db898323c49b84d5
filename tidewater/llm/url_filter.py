"""URL filter: rules first, then a character language model for the URLs no rule covers.

The URLs that rules allow and those that they block each train a variable-order
Markov model over characters: the probability of a character given the three
before it, smoothed by the shorter contexts. A URL without a rule is judged by
the mean log-likelihood difference of the two models per character, against a
threshold calibrated on rule-covered URLs that the models did not see. Runs of
digits count as one sign, so a site's millions of page numbers make one
template, and each template is counted and judged once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import saved

ORDER = 3
WEIGHT = 2.0
FOLDS = 5


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for a null URL or one without ``://``."""
    rest = F.coalesce(F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)), F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, null without one. A rule is a host, then a path's beginning."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule, word in sorted(rules, key=lambda r: len(r[0])):
        site, slash, rest = rule.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(slash + rest)
        name, verdict = F.when(fits, rule).otherwise(name), F.when(fits, word).otherwise(verdict)
    return name, verdict


def _grams(templates: DataFrame, *keep: str) -> DataFrame:
    """A row for each character of a template, with the ``ORDER`` before it; one sign marks each end."""
    text = F.concat(F.lit("\x02" * ORDER), "template", F.lit("\x03"))
    at = F.explode(F.sequence(F.lit(1), F.length("template") + 1)).alias("at")
    return templates.select(*keep, text.alias("text"), at).select(
        *keep, F.substr("text", F.col("at"), F.lit(ORDER + 1)).alias("gram"))


def _keys() -> Column:
    """Rows (kind, key) of a gram: for every order, its last signs with (w) and without (c) the final one."""
    keys = [F.struct(F.lit(f"{kind}{k}").alias("kind"), F.substr("gram", F.lit(ORDER + 1 - k), F.lit(k + more)).alias("key"))
            for k in range(ORDER + 1) for kind, more in (("w", 1), ("c", 0))]
    return F.inline(F.array(*keys))


def _ratios(labelled: DataFrame, grams: DataFrame) -> DataFrame:
    """(gram, ratio): log-probability difference of the accepted and the rejected model for the last character."""
    seen = _grams(labelled, "accepted").groupBy("gram").agg(
        F.sum(F.col("accepted").cast("double")).alias("a"), F.sum((~F.col("accepted")).cast("double")).alias("r"))
    counts = seen.select("a", "r", _keys()).groupBy("kind", "key").agg(F.sum("a").alias("a"), F.sum("r").alias("r"))
    found = grams.select("gram", _keys()).join(counts, ["kind", "key"], "left").groupBy("gram").agg(*[
        F.coalesce(F.max(F.when(F.col("kind") == f"{kind}{k}", F.col(side))), F.lit(0.0)).alias(f"{kind}{k}{side}")
        for side in "ar" for k in range(ORDER + 1) for kind in "wc"])
    ratio = F.lit(0.0)
    for side, sign in (("a", 1), ("r", -1)):
        p = F.lit(1 / 64)
        for k in range(ORDER + 1):
            p = (F.col(f"w{k}{side}") + WEIGHT * p) / (F.col(f"c{k}{side}") + WEIGHT)
        ratio = ratio + sign * F.log(p)
    return found.select("gram", ratio.alias("ratio"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """(page_id, host, path, rule, verdict, score) for every page.

    ``rules`` are pairs like ("example.org/en/", "allow"); the verdict is allow or block. score is the
    difference of the two models per character, minus the threshold: the method blocks below 0. It is
    0, which allows, when the rules allow or block no URL at all, so that one of the models has no examples. A null URL and one
    without ``://`` have an empty host and path and are judged as an empty text. Few rules are expected
    (they become one expression); columns other than page_id and url are ignored.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    parts = parts.withColumns({"rule": rule, "by_rule": verdict,
                               "template": F.regexp_replace(F.concat("host", "path"), "[0-9]+", "0")})
    templates = saved(parts.groupBy("template").agg(
        F.min(F.col("by_rule") == "allow").alias("accepted")), "url_templates")
    # a fifth is held out, and at least one template of each kind; a kind's only template does both jobs
    place = F.xxhash64("template")
    firsts = {r["accepted"]: r for r in templates.filter("accepted is not null").groupBy("accepted").agg(
        F.min(place).alias("first"), F.count("*").alias("n")).collect()}
    held = (F.pmod(place, F.lit(FOLDS)) == 0) | place.isin([r["first"] for r in firsts.values()])
    alone = F.col("accepted").isin([k for k, r in firsts.items() if r["n"] == 1])
    grams = _grams(templates).distinct()
    ratios = saved(_ratios(templates.filter(F.col("accepted").isNotNull() & (~held | alone)), grams), "url_ratios")
    scores = saved(_grams(templates, "template", "accepted").join(ratios, "gram").groupBy("template", "accepted").agg(
        F.avg("ratio").alias("score")), "url_scores")
    # where the two kinds overlap equally, measured in their own deviations; few examples count as a quarter of the gap apart
    kinds = {r["accepted"]: r for r in scores.filter(held & F.col("accepted").isNotNull()).groupBy("accepted").agg(
        F.avg("score").alias("mean"), F.stddev_pop("score").alias("dev"), F.count("*").alias("n")).collect()}
    if len(kinds) == 2:
        gap = abs(kinds[True]["mean"] - kinds[False]["mean"]) + 1e-9
        yes, no = ((kinds[k]["n"] * kinds[k]["dev"] + gap / 2) / (kinds[k]["n"] + 2) for k in (True, False))
        cut = (kinds[True]["mean"] * no + kinds[False]["mean"] * yes) / (yes + no)
        score = F.col("score") - cut
    else:
        score = F.lit(0.0)
    return parts.join(scores.select("template", score.alias("score")), "template").select(
        "page_id", "host", "path", "rule",
        F.coalesce("by_rule", F.when(F.col("score") < 0, "block").otherwise("allow")).alias("verdict"), "score")
