"""Merkle proofs against a tree that the test builds itself."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tidewater.llm import merkle


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes):
    """Root of a list of (digest, members), and the siblings that each member meets on its way."""
    siblings = {}
    while len(nodes) > 1:
        above = []
        for i in range(0, len(nodes), 3):
            run = nodes[i:i + 3]
            for k, (_, members) in enumerate(run):
                for m in members:
                    siblings.setdefault(m, []).extend(d for j, (d, _) in enumerate(run) if j != k)
            above.append((sha("".join(d for d, _ in run)), [m for _, members in run for m in members]))
        nodes = above
    return nodes[0][0], siblings


def field(v):
    return "-" if v is None else f"{len(str(v).encode())}:{v}"


def expected(rows):
    leaf = {i: sha("".join(field(v) for v in row)) for i, row in enumerate(rows)}
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    tops, siblings, sub = [], {i: [] for i in leaf}, {}
    for s in sources:
        mine = sorted((i for i, r in enumerate(rows) if r[1] == s), key=lambda i: (rows[i][0] is not None, rows[i][0] or 0, leaf[i]))
        root, found = tree([(leaf[i], [i]) for i in mine])
        for i in mine:
            siblings[i] += found.get(i, [])
            sub[i] = root
        tops.append((root, mine))
    root, found = tree(tops)
    return [(rows[i][0], leaf[i], sub[i], root, "".join(siblings[i] + found.get(i, []))) for i in leaf]


def proved(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(4)
    leaves = docs.select("*", merkle.leaf_digest([F.col(c) for c in docs.columns]).alias("leaf"),
                         F.lit("x").alias("place"), F.lit(1).alias("tree"), F.lit(2).alias("proof"))
    return merkle.prove_rows(leaves)


@pytest.mark.parametrize("rows", [
    [(1, "a", "one row")],
    [(i, None, "t") for i in range(4)],
    [(i, "hot" if i % 3 else f"s{i % 7}", f"té{i}\n") for i in range(400)]
    + [(9000, "é", None), (9001, "z", ""), (9002, None, "long " * 50000), (None, None, None), (5, "hot", "other"), (5, "hot", "other")],
])
def test_proofs_equal_a_plain_tree(spark, rows):
    found = proved(spark, rows)
    siblings = F.array_join(F.transform("proof", lambda s: merkle.hexed(F.concat(s["left"], s["right"]))), "")
    got = found.select("doc_id", *[merkle.hexed(F.col(c)) for c in ("leaf", "subroot", "root")], siblings, "place",
                       (merkle.fold_proof(F.col("leaf"), F.col("proof")) == F.col("root")).alias("true"),
                       (merkle.fold_proof(merkle.sha256(F.lit("changed")), F.col("proof")) == F.col("root")).alias("changed")).collect()
    assert sorted((r[:5] for r in map(tuple, got)), key=str) == sorted(expected(rows), key=str)
    assert all(r["true"] and not r["changed"] and r["place"] == "x" for r in got)


def test_empty_table(spark):
    assert proved(spark, [(1, "a", "b")]).limit(0).columns == proved(spark, []).columns
    assert proved(spark, []).count() == 0
