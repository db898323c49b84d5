"""Ranked search against a brute-force ranking of all documents."""

import collections
import math
import random
import re

from tidewater.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def brute_force(docs, items, k):
    found = [(i, collections.Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in found), sum(sum(c.values()) for _, c in found)
    df = collections.Counter(t for _, c in found for t in c)
    asked = collections.defaultdict(set)
    for item, text in items:
        asked[item].update(terms(text))
    rows = set()
    for item, wanted in asked.items():
        scored = []
        for i, c in found:
            m = 10 + 90 * sum(c.values()) * n_docs // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in wanted if t in c)
            if score > 0:
                scored.append((-score, i is None, i))
        rows |= {(item, r, i, -s) for r, (s, _, i) in enumerate(sorted(scored)[:k], 1)}
    return rows


def test_ranks_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lexical, "SHEET_DOCS", 90)
    monkeypatch.setattr(lexical, "ITEMS_AT_ONCE", 7)
    monkeypatch.setattr(lexical, "SET_TERMS", 150)
    rng = random.Random(3)
    vocabulary = [f"w{int(1 / (rng.random() + 0.002))}" for _ in range(3000)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 60))) for _ in range(700)]
    texts += [texts[0]] * 40 + ["W1, w2-w3_w4!", "Ünï É é", "x " * 30000, "", " \n", None, "..."]
    docs = list(enumerate(texts)) + [(None, texts[0]), (5, texts[5]), (5, texts[5])]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(1, 40)))) for i in range(30)]
    items += [(100, texts[0]), (101, "ünï é X"), (102, None), (103, "?"), (104, "nowhere"), (7, texts[9]), (7, texts[9]), (None, "w1")]
    # extra columns with the names of results
    d = spark.createDataFrame([(*r, 1, "x") for r in docs], "doc_id long, text string, rank int, score string").repartition(5)
    q = spark.createDataFrame([(*r, 1) for r in items], "item_id long, text string, doc_id int")
    got = [tuple(r) for r in lexical.rank_documents(d, q, 10).collect()]
    assert len(got) == len(set((r[0], r[1]) for r in got))
    assert set(got) == brute_force(docs, items, 10)


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical.rank_documents(docs.limit(0), items).count() == 0
    assert lexical.rank_documents(docs, items.limit(0)).count() == 0
