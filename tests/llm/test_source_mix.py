"""Source mixes: targets against a plain calculation, totals against targets, and nested smaller mixes."""

import collections
import random
import re

import pytest

from tidewater.llm import source_mix

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_targets(total, weights, share):
    names = sorted(total, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, target, free = share * sum(total.values()), {}, set(names)
    while free:
        rate = left / sum(weight[s] for s in free)
        over = {s for s in free if weight[s] * rate > 3 * total[s]}
        if not over:
            return target | {s: weight[s] * rate for s in free}
        target |= {s: 3 * total[s] for s in over}
        left -= sum(3 * total[s] for s in over)
        free -= over
    return target


def make(spark, rows):
    return spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, source string, text string, size int, target string").repartition(3)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = ["hot"] * 10 + ["Z", "a", "é", "", None, "b", "tiny"]
    rows = [(i, rng.choice(sources), "w " * rng.randint(0, 80)) for i in range(3000)]
    rows = [r for r in rows if r[1] != "tiny"] + [(9000, "tiny", "one two"), (9001, "none", None), (9002, "hot", "x " * 20000), (None, "b", "a b c")]
    return rows + [(9003, "copies", "a b c")] * 5


def test_totals_meet_targets(spark, rows):
    got = source_mix.mix_sources(make(spark, rows), [1, 2, 3]).collect()
    assert len(got) == len(rows)
    source = {i: s for i, s, _ in rows}
    size = {i: len(WORD.findall(t or "")) for i, _, t in rows}
    total, taken, most = (collections.Counter() for _ in range(3))
    for i, s, _ in rows:
        total[s] += size[i]
        most[s] = max(most[s], size[i] * (5 if s == "copies" else 1))
    want = plain_targets(total, [1, 2, 3], 1.0)
    for r in got:
        s = source[r["doc_id"]]
        assert (r["size"], r["source_size"]) == (size[r["doc_id"]], total[s])
        assert r["target"] == pytest.approx(want[s])
        assert r["taken"] in [k * r["size"] for k in range(4)]
        taken[s] += r["taken"]
    assert all(abs(taken[s] - want[s]) <= most[s] / 2 + 1e-6 for s in total)


def test_reruns_agree_and_smaller_mixes_are_nested(spark, rows):
    def mix(share):
        return collections.Counter({(r["doc_id"], r["size"]): r["taken"] for r in source_mix.mix_sources(make(spark, rows), [2, 1], share).collect()})

    whole = mix(1.0)
    assert whole == mix(1.0)
    assert all(n <= whole[k] for k, n in mix(0.4).items())
    most = mix(5.0)
    assert all(n == 3 * k[1] for k, n in most.items())


def test_empty_table(spark):
    assert source_mix.mix_sources(make(spark, []), [1]).count() == 0
