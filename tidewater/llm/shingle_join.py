"""Exact Jaccard self-join of documents on word shingles, through a token-group matrix.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. Comparing all pairs is avoided in four exact steps:

1. Documents with equal sets are folded into one representative.
2. In hash order, linked sets must share several of their smallest shingles
   (prefix filter). Only those enter the index, and documents with too few
   shared ones are done: they link with nothing.
3. The rest is partitioned into groups, each document with others that hold
   the same frequent shingle. The matrix says which shingles occur in a group's
   union; a query's overlap with the union bounds its overlap with any member.
4. Only groups that reach the bound are opened. Members and queries meet in
   blocks of bounded size, where the full sets are compared by counting, so a
   group of thousands of near copies is spread over many tasks and no pairs
   are ever written; each block gives link counts and a spanning forest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidewater.llm.tables import small
from tidewater.llm.words import U64, longs, mix, shingles, words
from tidewater.operators.components import connected_components
from tidewater.session import saved

MEMBERS = 1024
QUERIES = 4096
EXTRA = 10


def _sets(texts: pa.Array, size: int):
    """Sorted distinct shingle hashes of every text, in order."""
    for w in words(texts):
        row, h = shingles(w, size)
        at = np.searchsorted(row, np.arange(w.texts + 1))
        for t in range(w.texts):
            yield np.unique(h[at[t]:at[t + 1]])


def _lists(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    flat = np.concatenate(parts) if parts else np.zeros(0, U64)
    return pa.ListArray.from_arrays(pa.array(offsets), longs(flat.astype(U64)))


def _signatures(size: int, percent: int):
    def run(batches):
        for b in small(batches):
            n, first, second, heads = [], [], [], []
            for s in _sets(b.column(1), size):
                need = -(-percent * len(s) // 100)
                n.append(len(s))
                first.append(s.sum(dtype=U64))
                second.append(mix(s ^ U64(0x5851F42D4C957F2D)).sum(dtype=U64))
                heads.append(s[:len(s) - need + max(1, -(-len(s) // EXTRA))])
            yield pa.RecordBatch.from_arrays(
                [b.column(0).cast(pa.int64()), longs(np.array(n, np.int64)), longs(np.array(first, U64)),
                 longs(np.array(second, U64)), _lists(heads)], ["doc_id", "n", "fp1", "fp2", "head"])
    return run


def _full_sets(size: int):
    def run(batches):
        for b in small(batches):
            yield pa.RecordBatch.from_arrays([b.column(0).cast(pa.int64()), _lists(list(_sets(b.column(1), size)))],
                                             ["rep", "tokens"])
    return run


def _compare_block(percent: int):
    """Count shared shingles of every query with every member of one block."""
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        rep, member, query, copies = (table.column(c).to_numpy() for c in ("rep", "member", "query", "copies"))
        lists = table.column("tokens").chunk(0)
        flat = lists.flatten().to_numpy()
        at = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
        size = np.diff(at)
        mem, qry = np.flatnonzero(member), np.flatnonzero(query)
        tokens = np.concatenate([flat[at[m]:at[m + 1]] for m in mem]) if len(mem) else flat[:0]
        owner = np.repeat(np.arange(len(mem)), size[mem])
        order = np.argsort(tokens, kind="stable")
        tokens, owner = tokens[order], owner[order]
        ids, links = np.unique(rep), np.zeros(len(qry), np.int64)
        label = np.arange(len(ids))
        where, mem_size, mem_copies = np.searchsorted(ids, rep), size[mem], copies[mem]
        for k, q in enumerate(qry):
            t = flat[at[q]:at[q + 1]]
            lo, hi = np.searchsorted(tokens, t, "left"), np.searchsorted(tokens, t, "right")
            length = hi - lo
            hits = owner[np.repeat(lo - np.cumsum(length) + length, length) + np.arange(length.sum())]
            both = np.bincount(hits, minlength=len(mem))
            near = (100 * both >= percent * (size[q] + mem_size - both)) & (rep[mem] != rep[q])
            if near.any():
                links[k] = mem_copies[near].sum()
                touched = np.unique(label[np.append(where[mem[near]], where[q])])
                if len(touched) > 1:
                    label[np.isin(label, touched)] = touched[0]
        joined = np.flatnonzero(label != np.arange(len(ids)))
        return pa.table({"src": np.concatenate([rep[qry], ids[joined]]),
                         "dst": np.concatenate([rep[qry], ids[label[joined]]]),
                         "links": np.concatenate([links, np.zeros(len(joined), np.int64)])})
    return run


def shingle_join(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Near-duplicate classes of ``docs`` (doc_id, text) and the number of links of each document.

    Returns (doc_id, n_shingles, n_links, component_id), one row per input row. Words are runs
    without ASCII white space, A-Z lower-cased; a text with fewer than ``size`` words has its
    whole word sequence as its only shingle. Documents link when 100 x intersection >= ``percent`` x
    union. component_id is the smallest doc_id reachable by links, itself included. Null, empty and
    blank texts have no shingles and link with nothing. Other columns are ignored.
    """
    spark = docs.sparkSession
    sig = saved(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        _signatures(size, percent), "doc_id long, n long, fp1 long, fp2 long, head array<long>"), "shingle_heads")
    key = ["n", "fp1", "fp2"]
    classes = saved(sig.filter("n > 0").groupBy(*key).agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies")),
                    "shingle_classes")
    # id and head in one struct: both uses of the heads below then need the same columns and share one shuffle
    first = sig.filter("n > 0").groupBy(*key).agg(F.min_by(F.struct("doc_id", "head"), "doc_id").alias("first"))
    heads = first.select(F.col("first.doc_id").alias("rep"), F.col("n").cast("int").alias("n"), F.explode("first.head").alias("token"))
    shared = heads.groupBy("token").agg(F.count("*").cast("int").alias("df")).filter("df > 1")
    postings = heads.join(shared, "token")
    own = W.partitionBy("rep")
    # a linked partner has at least `least` shingles, so it shares at least a tenth of that many head shingles
    least = F.ceil(F.col("n") * percent / F.lit(100.0) - 1e-9)
    bound = F.greatest(F.lit(1), F.ceil(least / F.lit(float(EXTRA)) - 1e-9))
    postings = saved(postings.withColumns({
        "held": F.count("*").over(own), "bound": bound.cast("int"),
        "grp": F.max(F.struct("df", "token")).over(own)["token"]}).filter("held >= bound").drop("held", "df"),
        "shingle_postings")

    members = postings.select("grp", "rep").distinct()
    matrix = postings.select("token", F.col("grp").alias("opened")).distinct()
    opened = saved(postings.join(matrix, "token").groupBy("rep", "opened").agg(
        F.count("*").alias("overlap"), F.first("bound").alias("bound")).filter("overlap >= bound")
        .select("rep", F.col("opened").alias("grp")), "shingle_opened")

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").join(
        members.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi")
    sets = saved(texts.dropDuplicates(["doc_id"]).mapInArrow(_full_sets(size), "rep long, tokens array<long>"),
                 "shingle_sets")

    # only groups of several blocks are listed; every member opens its own group, so each group has queries
    room = (members.groupBy("grp").agg(F.ceil(F.count("*") / MEMBERS).cast("int").alias("mb"))
            .join(opened.groupBy("grp").agg(F.ceil(F.count("*") / QUERIES).cast("int").alias("qb")), "grp")
            .filter("mb > 1 or qb > 1"))
    mb, qb = F.coalesce("mb", F.lit(1)), F.coalesce("qb", F.lit(1))
    m = members.join(room, "grp", "left").select(
        "grp", "rep", F.lit(True).alias("member"), F.lit(False).alias("query"), F.pmod(F.xxhash64("rep"), mb).cast("int").alias("mb"),
        F.explode(F.sequence(F.lit(0), qb - 1)).alias("qb"))
    q = opened.join(room, "grp", "left").select(
        "grp", "rep", F.lit(False).alias("member"), F.lit(True).alias("query"), F.explode(F.sequence(F.lit(0), mb - 1)).alias("mb"),
        F.pmod(F.xxhash64("rep", F.lit(1)), qb).cast("int").alias("qb"))
    # a document that is member and query of a block is sent there once
    block = ["grp", "mb", "qb"]
    roles = m.unionByName(q).groupBy(*block, "rep").agg(F.bool_or("member").alias("member"), F.bool_or("query").alias("query"))
    found = saved(roles.join(classes.select("rep", "copies"), "rep").join(sets, "rep")
                  .groupBy(*block).applyInArrow(_compare_block(percent), "src long, dst long, links long"), "shingle_links")
    counts = found.filter("links > 0").groupBy(F.col("src").alias("rep")).agg(F.sum("links").alias("links"))
    parts = connected_components(found).select(F.col("node").alias("rep"), "component")
    labelled = classes.join(counts, "rep", "left").join(parts, "rep", "left").select(
        *key, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "rep").alias("component_id"))
    return sig.select("doc_id", *key).join(labelled, key, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "doc_id").alias("component_id"))
