"""Near-duplicate vectors by a forest of random-projection trees.

Every tree splits the vectors again and again at the median along a random
direction. Vectors close to a split go to both sides (spill), so near
neighbours seldom part. The upper splits are fitted on a bounded sample, those below by one pass
over all vectors for each level, so leaves keep their size as the table grows. Every vector is then
sent down every tree. Vectors that share a leaf are compared exactly, in blocks
of bounded size. A pair that shares several leaves counts only in the first,
so link counts are exact for all pairs found, and no pair is ever written:
each block gives counts and a spanning forest.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.components import connected_components
from tidewater.session import saved

TREES = 5
LEAF = 512
SPILL = 0.02
FIT_ROWS = 20_000
BLOCK = 1024


@dataclass
class Forest:
    """Directions (trees, levels, size) and thresholds (trees, nodes) in heap order; ``size`` is the vector length."""

    size: int
    directions: np.ndarray
    cuts: np.ndarray

    def leaves(self, x: np.ndarray, spill: float) -> tuple[np.ndarray, np.ndarray]:
        """(vector, leaf) for every leaf that a unit vector reaches; leaves are numbered over all trees."""
        rows, leaves = [], []
        for t, (levels, cuts) in enumerate(zip(self.directions, self.cuts)):
            row, node = np.arange(len(x)), np.zeros(len(x), np.int64)
            for direction in levels:
                away = (x @ direction)[row] - cuts[node]
                left, right = away <= spill, away > -spill
                row = np.concatenate([row[left], row[right]])
                node = np.concatenate([2 * node[left] + 1, 2 * node[right] + 2])
            rows.append(row)
            leaves.append(node + t * (2 * len(cuts) + 2))
        return np.concatenate(rows), np.concatenate(leaves)

    def nodes(self, x: np.ndarray, tree: int) -> np.ndarray:
        """The deepest node of a tree that each unit vector belongs to, without spill."""
        node = np.zeros(len(x), np.int64)
        for direction in self.directions[tree]:
            node = 2 * node + np.where(x @ direction > self.cuts[tree][node], 2, 1)
        return node


def _directions(rng: np.random.Generator, trees: int, levels: int, size: int) -> np.ndarray:
    d = rng.normal(size=(trees, levels, size))
    return d / np.maximum(np.linalg.norm(d, axis=2, keepdims=True), 1e-12)


def fit_forest(sample: np.ndarray, total: int, trees: int = TREES, leaf: int = LEAF, seed: int = 7) -> Forest:
    """Trees deep enough for leaves of about ``leaf`` of ``total`` vectors, as far as the sample can tell medians."""
    depth = max(0, min(math.ceil(math.log2(max(total, 1) / leaf)), int(math.log2(max(len(sample), 32) / 32))))
    size, rng = sample.shape[1], np.random.default_rng(seed)
    directions = _directions(rng, trees, depth, size)
    cuts = np.zeros((trees, 2 ** depth - 1))
    for t in range(trees):
        node = np.zeros(len(sample), np.int64)
        for level in range(depth):
            along = sample @ directions[t, level]
            for k in range(2 ** level - 1, 2 ** (level + 1) - 1):
                cuts[t, k] = np.median(along[node == k]) if (node == k).any() else 0.0
            node = 2 * node + np.where(along > cuts[t][node], 2, 1)
    return Forest(size, directions, cuts)


def _unit(lists: pa.Array) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Positions, lengths and unit vectors (double precision) of all vectors that have a direction."""
    at, unit = [], []
    for i, v in enumerate(lists):
        if v.is_valid:
            x = v.values.to_numpy(zero_copy_only=False).astype(np.float64)
            norm = np.sqrt(x @ x) if len(x) else 0.0
            if np.isfinite(norm) and norm > 0:
                at.append(i)
                unit.append(x / norm)
    return np.array(at, np.int64), np.array([len(u) for u in unit], np.int64), unit


def _along(shared, directions: np.ndarray):
    """Node of every vector in every tree, and how far it lies along the tree's next direction."""
    def run(batches):
        forest = shared.value
        for b in batches:
            _, size, unit = _unit(b.column(0))
            fitted = [u for u, n in zip(unit, size) if n == forest.size]
            if fitted:
                x = np.stack(fitted)
                for t, direction in enumerate(directions[:, 0]):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(x), t)), pa.array(forest.nodes(x, t)), pa.array(x @ direction)],
                                                     ["tree", "node", "away"])
    return run


def deepen(forest: Forest, vectors: DataFrame, total: int, leaf: int, spill: float) -> Forest:
    """Split on until leaves hold about ``leaf`` of ``total`` vectors, at the medians of all vectors.

    Only the medians reach the driver, 8 bytes for each leaf and tree. A node whose middle half is
    narrower than the spill stays whole, since nearly all of it would go to both sides.
    """
    while forest.size and leaf << forest.directions.shape[1] < total:
        trees, level, _ = forest.directions.shape
        directions = _directions(np.random.default_rng([7, level]), trees, 1, forest.size)
        middle = vectors.select("embedding").mapInArrow(
            _along(vectors.sparkSession.sparkContext.broadcast(forest), directions), "tree long, node long, away double").groupBy(
            "tree", "node").agg(F.percentile_approx("away", [0.25, 0.5, 0.75], 1000).alias("q")).select(
            "tree", "node", F.when(F.col("q")[2] - F.col("q")[0] > spill, F.col("q")[1]).otherwise(float("inf")).alias("cut")).toPandas()
        cuts = np.concatenate([forest.cuts, np.zeros((trees, 2 ** level))], axis=1)
        cuts[middle["tree"], middle["node"]] = middle["cut"]
        forest = Forest(forest.size, np.concatenate([forest.directions, directions], axis=1), cuts)
    return forest


def _place(shared, spill: float):
    """A row for every vector and leaf, with the vector's other leaves to tell which one counts a pair."""
    def run(batches):
        forest = shared.value
        for b in batches:
            at, size, unit = _unit(b.column(1))
            fitted = np.flatnonzero(size == forest.size)
            x = np.stack([unit[i] for i in fitted]) if len(fitted) else np.zeros((0, forest.size))
            row, leaf = forest.leaves(x, spill)
            order = np.lexsort((leaf, row))
            row, leaf = fitted[row[order]], leaf[order]
            other = np.flatnonzero(size != forest.size)  # vectors of another length meet in a leaf of their own
            row, leaf = np.concatenate([row, other]), np.concatenate([leaf, -size[other] - 1])
            start = np.searchsorted(row[:len(row) - len(other)], np.arange(len(at) + 1))
            own = [leaf[start[r]:start[r + 1]].tolist() for r in row]
            yield pa.RecordBatch.from_arrays(
                [b.column(0).take(pa.array(at[row])), pa.array(leaf), pa.array(own, pa.list_(pa.int64())),
                 pa.array([unit[r] for r in row], pa.list_(pa.float64()))], ["vec_id", "leaf", "leaves", "unit"])
    return run


def _compare(threshold: float):
    """Count links between the two blocks of a unit (or within one), leaving out pairs an earlier leaf has."""
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, leaf = table.column("vec_id").to_numpy(), table.column("leaf")[0].as_py()
        first = table.column("block").to_numpy() == table.column("one").to_numpy()
        alone = table.column("one")[0].as_py() == table.column("two")[0].as_py()
        lists = table.column("unit").chunk(0)
        x = lists.flatten().to_numpy().reshape(len(ids), -1)
        a, b = (np.arange(len(ids)),) * 2 if alone else (np.flatnonzero(first), np.flatnonzero(~first))
        near = x[a] @ x[b].T >= threshold
        if alone:
            np.fill_diagonal(near, False)
        earlier = [[v for v in row if v < leaf] for row in table.column("leaves").to_pylist()]
        known = {v: k for k, v in enumerate(sorted({v for row in earlier for v in row}))}
        if known and near.any():
            held = np.zeros((len(ids), len(known)), np.float32)
            for i, row in enumerate(earlier):
                held[i, [known[v] for v in row]] = 1
            near &= held[a] @ held[b].T == 0
        links = np.zeros(len(ids), np.int64)
        links[a] += near.sum(1)
        if not alone:
            links[b] += near.sum(0)
        label = np.arange(len(ids))
        for i in np.flatnonzero(near.any(1)):
            touched = np.unique(label[np.append(b[near[i]], a[i])])
            if len(touched) > 1:
                label[np.isin(label, touched)] = touched[0]
        return pa.table({"src": ids, "dst": ids[label], "links": links}).filter(pa.array((links > 0) | (label != np.arange(len(ids)))))
    return run


def similar_vectors(vectors: DataFrame, threshold: float, spill: float = SPILL, fit_rows: int = FIT_ROWS,
                    leaf: int = LEAF) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding).

    Vectors link when their cosine, in double precision, is ``threshold`` or more. n_links counts the other
    vectors linked directly, component_id is the smallest vec_id reachable by links, itself included, and
    kept marks the one vector that stands for its component. Null, empty and zero vectors, and those with null
    or non-finite components, link with nothing, nor do vectors of different lengths. The upper splits are
    fitted on about ``fit_rows`` vectors, and leaves hold about ``leaf``; ids must be unique. Other columns are ignored.
    """
    spark = vectors.sparkSession
    v = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    whole = v.filter(F.col("embedding").isNotNull() & ~F.exists("embedding", lambda e: e.isNull() | F.isnan(e)))
    total = whole.count()
    chance = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) / float(1 << 20)
    sample = [np.array(r[0]) for r in whole.select("embedding").filter(chance <= min(1.0, fit_rows / max(total, 1))).limit(2 * fit_rows).collect()]
    sizes = np.bincount([len(s) for s in sample]) if sample else np.zeros(1)
    usual = int(sizes.argmax())
    fit = [s / n for s in sample if len(s) == usual and np.isfinite(n := np.linalg.norm(s)) and n > 0]
    forest = fit_forest(np.stack(fit) if fit else np.zeros((0, usual)), total, leaf=leaf)
    forest = deepen(forest, whole, total, leaf, spill)
    placed = saved(whole.mapInArrow(_place(spark.sparkContext.broadcast(forest), spill),
                                    "vec_id long, leaf long, leaves array<long>, unit array<double>"), "vector_leaves")
    blocks = placed.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("n"))
    k = F.col("k")
    units = placed.join(blocks, "leaf").withColumn("block", F.pmod(F.xxhash64("vec_id"), "n").cast("int")).withColumn(
        "k", F.explode(F.sequence(F.lit(0), F.col("n") - 1))).select(
        "vec_id", "leaf", "leaves", "unit", "block", F.least("block", k).alias("one"), F.greatest("block", k).alias("two"))
    found = saved(units.groupBy("leaf", "one", "two").applyInArrow(_compare(threshold), "src long, dst long, links long"),
                  "vector_links")
    counts = found.groupBy(F.col("src").alias("vec_id")).agg(F.sum("links").alias("n_links"))
    parts = connected_components(found).select(F.col("node").alias("vec_id"), "component")
    component = F.coalesce("component", "vec_id")
    return v.select("vec_id").join(counts, "vec_id", "left").join(parts, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"))
