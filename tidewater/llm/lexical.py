"""Ranked search for every item of a query set over all documents, exact, by per-term blocks.

A document is a vector with one coordinate for each search term it holds. Vectors are searched in sheets
of documents. In a sheet, the posting list of a term is clustered into blocks of similar documents, and
every block has a summary: the largest value of each coordinate. A summary's product with an item is an
upper bound for all documents of the block, so a block is skipped only when that bound stays below the
item's tenth best score so far. Lists of an item's weakest terms need no blocks while all of them together
can't reach that score: a better document is also in the list of a stronger term.

Scores are whole numbers below 2 ** 53, which doubles hold exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.tables import small
from tidewater.llm.words import longs, words
from tidewater.session import saved

BLOCK_DOCS = 16
SHEET_CELLS = 1 << 22
SHEET_DOCS = 1024
ITEMS_AT_ONCE = 256
SET_TERMS = 1 << 18
NO_ID = 2**63 - 1

GAP = np.ones(256, bool)
for first, last in ((48, 58), (65, 91), (97, 123), (128, 256)):
    GAP[first:last] = False


def _terms(batches):
    """Distinct terms of every item."""
    for b in batches:
        found = []
        for w in words(b.column(1), gap=GAP):
            at = w.bounds()
            found += [np.unique(w.hash[at[t]:at[t + 1]]).view(np.int64) for t in range(w.texts)]
        yield pa.RecordBatch.from_arrays([b.column(0), pa.array(found, pa.list_(pa.int64()))], ["item_id", "terms"])


def _vectors(vocabulary: np.ndarray):
    """Number of terms of every text, and how often each term of the vocabulary occurs in it."""
    def run(batches):
        for b in small(batches):
            for w in words(b.column(1), gap=GAP):
                known = np.minimum(np.searchsorted(vocabulary, w.hash), len(vocabulary) - 1)
                hit = vocabulary[known] == w.hash
                key, times = np.unique(w.row[hit] * len(vocabulary) + known[hit], return_counts=True)
                bounds = np.searchsorted(key, np.arange(w.texts + 1) * len(vocabulary)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).slice(w.first, w.texts).cast(pa.int64()), longs(np.diff(w.bounds())),
                     pa.ListArray.from_arrays(pa.array(bounds), pa.array((key % len(vocabulary)).astype(np.int32))),
                     pa.ListArray.from_arrays(pa.array(bounds), pa.array(times.astype(np.int32)))],
                    ["doc_id", "n", "term", "times"])
    return run


def _holders(n_terms: int):
    """How many documents hold each term, for one task."""
    def run(batches):
        count = np.zeros(n_terms, np.int64)
        for b in batches:
            count += np.bincount(b.column(0).flatten().to_numpy(), minlength=n_terms)
        held = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), longs(count[held])], ["term", "df"])
    return run


class Best:
    """The best documents of every item so far, and the score that a further one must reach."""

    def __init__(self, items: int, k: int):
        self.k = k
        self.score = [np.zeros(0)] * items
        self.doc = [np.zeros(0, np.int64)] * items
        self.least = np.ones(items)

    def add(self, item: int, doc: np.ndarray, score: np.ndarray) -> None:
        near = score >= self.least[item]
        if near.any():
            doc, score = np.append(self.doc[item], doc[near]), np.append(self.score[item], score[near])
            order = np.lexsort((doc, -score))[:self.k]
            self.doc[item], self.score[item] = doc[order], score[order]
            if len(order) == self.k:
                self.least[item] = score[order[-1]]


def _blocks(likeness: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cluster a posting list by the direction of its documents: their order, and where each block starts.

    Documents spread over the list serve as centres; each document joins the centre it is most like.
    """
    n = len(likeness)
    if n <= BLOCK_DOCS:
        return np.arange(n), np.zeros(1, int)
    centres = likeness[::BLOCK_DOCS]
    nearest = (likeness @ centres.T).argmax(1)
    order = np.argsort(nearest, kind="stable")
    return order, np.flatnonzero(np.diff(nearest[order], prepend=-1))


def _search_sheet(x: np.ndarray, doc: np.ndarray, asked: np.ndarray, best: Best, first: int) -> None:
    """Search one sheet for a group of items.

    ``x``: value of every document and term; ``asked``: which item (row) holds which term; ``first``:
    number of the group's first item in ``best``.
    """
    items, least = len(asked), best.least[first:first + len(asked)]
    most = x.max(0)
    order = np.argsort(most, kind="stable")
    # an item's weak terms, from the weakest on, as long as they can't reach the score together
    reach = np.cumsum(asked[:, order] * most[order], axis=1)
    needed = np.zeros_like(asked)
    needed[:, order] = asked[:, order] & (reach >= least[:, None]) & (most[order] > 0)
    length = np.linalg.norm(x, axis=1)
    signs = np.random.default_rng(7).choice(np.array([-1.0, 1.0]), (x.shape[1], 32))
    likeness = x @ signs / np.where(length > 0, length, 1)[:, None]
    opened = np.zeros((items, len(x)), bool)
    for term in np.flatnonzero(needed.any(0)):
        who = np.flatnonzero(needed[:, term])
        listed = np.flatnonzero(x[:, term])
        order, start = _blocks(likeness[listed])
        listed = listed[order]
        coordinates = np.flatnonzero(asked[who].any(0))
        summary = np.maximum.reduceat(x[np.ix_(listed, coordinates)], start, axis=0)
        bound = asked[np.ix_(who, coordinates)].astype(float) @ summary.T
        passed = bound >= least[who, None]
        opened[np.ix_(who, listed)] |= np.repeat(passed, np.diff(start, append=len(listed)), axis=1)
    for item in np.flatnonzero(opened.any(1)):
        rows = np.flatnonzero(opened[item])
        best.add(first + item, doc[rows], x[np.ix_(rows, np.flatnonzero(asked[item]))].sum(1))


def _search(items: list[np.ndarray], weight: np.ndarray, docs: int, terms: int, k: int):
    """Best documents of every item within one task."""
    groups = []
    for first in range(0, len(items), ITEMS_AT_ONCE):
        part = items[first:first + ITEMS_AT_ONCE]
        used = np.unique(np.concatenate(part))
        asked = np.zeros((len(part), len(used)), bool)
        for i, t in enumerate(part):
            asked[i, np.searchsorted(used, t)] = True
        groups.append((first, used, asked))

    def run(batches):
        best = Best(len(items), k)
        for b in batches:
            doc, n = b.column(0).to_numpy(zero_copy_only=False), b.column(1).to_numpy()
            term, times = (b.column(c).flatten().to_numpy().astype(np.int64) for c in (2, 3))
            row = np.repeat(np.arange(len(n)), b.column(2).value_lengths().to_numpy())
            norm = 10 + 90 * n * docs // terms
            value = weight[term] * (10**9 * times // (1000 * times + 8 * norm[row]))
            at = np.searchsorted(row, np.arange(len(n) + 1))
            for first, used, asked in groups:
                step = max(1, min(SHEET_DOCS, SHEET_CELLS // len(used)))
                for lo in range(0, len(n), step):
                    hi = min(lo + step, len(n))
                    cut = slice(at[lo], at[hi])
                    column = np.minimum(np.searchsorted(used, term[cut]), len(used) - 1)
                    ours = used[column] == term[cut]
                    x = np.zeros((hi - lo, len(used)))
                    x[row[cut][ours] - lo, column[ours]] = value[cut][ours]
                    _search_sheet(x, doc[lo:hi], asked, best, first)
        found = np.repeat(np.arange(len(items)), [len(d) for d in best.doc])
        yield pa.RecordBatch.from_arrays(
            [pa.array(found.astype(np.int32)), longs(np.concatenate(best.doc)), longs(np.concatenate(best.score))], ["item", "doc_id", "score"])
    return run


def _sets(items: DataFrame) -> Iterator[list[Row]]:
    """Items in sets of a bounded number of terms, so that the driver and the tasks never hold all of them."""
    held, size = [], 0
    for row in items.toLocalIterator():
        if held and size + len(row["terms"]) > SET_TERMS:
            yield held
            held, size = [], 0
        held.append(row)
        size += len(row["terms"])
    if held:
        yield held


def _search_set(docs: DataFrame, items: list[Row], k: int) -> DataFrame:
    """Best documents (item, doc_id, score) of a bounded set of items, at most ``k`` for each task."""
    lists = [np.array(r["terms"], np.int64).view(np.uint64) for r in items]
    vocabulary = np.unique(np.concatenate(lists))
    vectors = saved(docs.mapInArrow(_vectors(vocabulary), "doc_id long, n long, term array<int>, times array<int>"), "search_vectors")
    held = vectors.select("term").mapInArrow(_holders(len(vocabulary)), "term int, df long").groupBy("term").agg(F.sum("df")).collect()
    n_docs, n_terms = vectors.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    df = np.zeros(len(vocabulary), np.int64)
    for term, count in held:
        df[term] = count
    weight = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * df + 1))).astype(np.int64)
    return vectors.mapInArrow(
        _search([np.searchsorted(vocabulary, t) for t in lists], weight, n_docs, max(n_terms or 0, 1), k), "item int, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring documents of every item: (item_id, rank, doc_id, score).

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are ignored. Terms are runs of
    letters, digits and characters beyond ASCII, with A-Z lower-cased. With N documents that have terms, L
    terms in all and df documents that hold a term, it weighs w = floor(1000 ln((2N + 2) / (2df + 1))). A
    document of n terms that holds it tf times scores w * (10^9 tf div (1000 tf + 8m)), where
    m = 10 + 90nN div L, summed over the item's distinct terms. Ranks count from 1 at the highest score;
    equal scores are ranked by doc_id, null last. Documents that score 0 are left out, so an item without
    terms, or an empty table, gives no rows. Each input row counts as a document of its own, also when it
    repeats; rows of ``items`` with one id are one item with the terms of all. Long texts are read whole.
    """
    terms = saved(items.select("item_id", "text").mapInArrow(_terms, f"item_id {items.schema['item_id'].dataType.simpleString()}, terms array<long>")
                  .groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))
                  .filter(F.size("terms") > 0), "search_items")
    texts = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc_id"), "text")
    found = []
    for part in _sets(terms):
        ids = docs.sparkSession.createDataFrame([(i, r["item_id"]) for i, r in enumerate(part)],
                                                T.StructType([T.StructField("item", T.IntegerType()), items.schema["item_id"]]))
        found.append(saved(_search_set(texts, part, k), "search_found").join(ids, "item"))
    if not found:
        return terms.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("bigint").alias("doc_id"), F.lit(0).cast("bigint").alias("score"))
    best = reduce(DataFrame.unionByName, found).withColumn(
        "rank", F.row_number().over(W.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")))
    return best.filter(F.col("rank") <= k).select("item_id", "rank", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "score")
