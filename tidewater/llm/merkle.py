"""Merkle manifest of a table: one root digest, and for every row the proof that it belongs to it.

Rows are leaves. In every group (a source) each run of three neighbours becomes one node, level by
level, until one is left; these subroots form the top tree in the same way. A node's digest is the
SHA-256 of its children's digests as lower-case hexadecimal text, one after the other.

Proofs are built by pointer jumping. Every node starts with its own siblings and a pointer to its
parent. A self-join then appends the siblings that the node pointed to holds, and takes over its pointer,
which doubles the distance covered; after a few joins every leaf's segment reaches the root.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.frames import with_row_id
from tidewater.session import saved

FANOUT = 3
LEVELS = 128


def hexed(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def sha256(text: Column) -> Column:
    """SHA-256 of a text's UTF-8 bytes, as binary."""
    return F.unhex(F.sha2(text.cast("binary"), 256))


def leaf_digest(fields: list[Column]) -> Column:
    """Digest of a row: every field as its length in bytes, a colon and its value, or a dash if it is null."""
    texts = [f.cast("string") for f in fields]
    return sha256(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def fold_proof(leaf: Column, proof: Column) -> Column:
    """Root that follows from a leaf's digest and its proof; it differs from the true root if the row has changed."""
    return F.aggregate(proof, leaf, lambda node, step: sha256(F.concat(hexed(step["left"]), hexed(node), hexed(step["right"]))))


def _grow(level: DataFrame, widest: int) -> tuple[list[DataFrame], DataFrame]:
    """Links of all nodes to their parents, and the root of every tree.

    ``level`` holds the leaves: (tree, at, width, id, digest), numbered from 0 by ``at`` in a tree of
    ``width`` leaves. A parent's id is that of its first child plus one.
    """
    links, roots = [], [level.filter("width = 1")]
    while widest > 1:
        child = F.struct("at", "id", "digest")
        runs = saved(level.filter("width > 1").groupBy("tree", "width", F.floor(F.col("at") / FANOUT).alias("up_at"))
                     .agg(F.array_sort(F.collect_list(child)).alias("run")), "merkle_runs")
        up = F.col("run")[0]["id"] + 1
        empty = F.lit(b"")
        one = runs.select(up.alias("up"), "run", F.posexplode("run").alias("nth", "child"))

        def siblings(places, beyond):
            return F.concat(*[F.when(beyond(F.lit(k)) & (F.size("run") > k), F.get("run", F.lit(k))["digest"]).otherwise(empty)
                              for k in places])

        links.append(one.select(F.col("child.id").alias("id"), "up", F.array(F.struct(
            siblings(range(FANOUT - 1), lambda k: k < F.col("nth")).alias("left"),
            siblings(range(1, FANOUT), lambda k: k > F.col("nth")).alias("right"))).alias("proof")))
        level = runs.select("tree", F.col("up_at").alias("at"), F.ceil(F.col("width") / FANOUT).alias("width"), up.alias("id"),
                            sha256(F.array_join(F.transform("run", lambda c: hexed(c["digest"])), "")).alias("digest"))
        roots.append(level.filter("width = 1"))
        widest = -(-widest // FANOUT)
    return links, saved(reduce(DataFrame.unionByName, roots), "merkle_roots")


def _jump(nodes: DataFrame) -> DataFrame:
    """(id, proof) of every leaf, from all nodes (id, up, top, proof); ``up`` is null below the root.

    Below the top tree a leaf's pointers only meet levels that are multiples of the distance covered, so
    other nodes are left behind. A node has at most 3 ** distance leaves below it: while many rows share a
    pointer, few nodes are pointed to, and the join sends these to all tasks.
    """
    distance, leaf = 1, F.col("id") % LEVELS == 0
    while True:
        nodes = saved(nodes, "merkle_proofs")
        if nodes.filter(leaf & F.col("up").isNotNull()).isEmpty():
            return nodes.filter(leaf).select("id", "proof")
        ahead = nodes.filter(F.col("top") | ~leaf).select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("proof").alias("rest"))
        longer = nodes.filter("up is not null").join(ahead, "up").select(
            "id", F.col("next").alias("up"), "top", F.concat("proof", "rest").alias("proof"))
        distance *= 2
        nodes = nodes.filter("up is null").unionByName(longer).filter(F.col("top") | (F.col("id") % LEVELS % distance == 0))


def prove_rows(leaves: DataFrame) -> DataFrame:
    """Membership proof of every row of ``leaves`` (source, doc_id, leaf and any others).

    ``leaf`` is a binary digest, as ``leaf_digest`` makes it. Sources are ordered by their bytes, null
    first, and a source's rows by doc_id, null first; rows with equal ids by digest. Adds subroot and root,
    the digests over the row's source and over all rows, and proof, the siblings on the way up: an array of
    (left, right), each the joined digests on that side; they replace columns of these names. Repeated rows have proofs of their own. A table of
    one row has an empty proof; an empty table gives an empty result.
    """
    added = ("subroot", "root", "proof")
    whole = leaves.select("source", "doc_id", "leaf", F.struct(*[c for c in leaves.columns if c not in added]).alias("row"))
    numbered = with_row_id(whole, [F.col("source").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), "leaf"], "place")
    trees = saved(numbered.groupBy("source").agg(F.min("place").alias("tree"), F.count("*").alias("width")), "merkle_trees")
    widest, n_trees = trees.agg(F.max("width"), F.count("*")).first()
    rows = saved(numbered.join(trees.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of"), "merkle_leaves")
    links, subroots = _grow(rows.select("tree", (F.col("place") - F.col("tree")).alias("at"), "width",
                                        (F.col("place") * LEVELS).alias("id"), F.col("leaf").alias("digest")), widest or 0)
    ordered = with_row_id(subroots.select("tree", "id", "digest"), ["tree"], "at")
    top_links, roots = _grow(ordered.select(F.lit(0).alias("tree"), (F.col("at") - 1).alias("at"), F.lit(n_trees).alias("width"), "id", "digest"), n_trees)
    root = roots.first()
    nodes = [k.withColumn("top", F.lit(False)) for k in links] + [k.withColumn("top", F.lit(True)) for k in top_links]
    steps = "array<struct<left:binary,right:binary>>"
    if nodes:
        below_root = F.when(F.col("up") != root["id"], F.col("up"))
        proofs = _jump(reduce(DataFrame.unionByName, nodes).withColumn("up", below_root))
        rows = rows.join(proofs, F.col("place") * LEVELS == F.col("id")).drop("id")
    else:
        rows = rows.withColumn("proof", F.array().cast(steps))
    tops = subroots.select("tree", F.col("digest").alias("subroot"))
    return rows.join(tops, "tree").withColumn("root", F.lit(bytes(root["digest"]) if root else None).cast("binary")).select(
        "row.*", *added)
