"""Scores of whole texts under a hashed maximum-entropy language model.

The probability of a word is that of its class in the context, times that of
the word within its class. Class probabilities are a softmax over hashed
features: the word before, the two before together, and the words two and
three back alone (skips). Word classes group word endings that follow similar
words. Within a class, words have smoothed relative frequencies counted over the
whole training corpus.

The softmax is trained by distributed gradient updates: in every round, tasks
start from the shared weights and pass over their part of the training texts,
all of which take part. Each row of weights then moves by the mean change of the
tasks that met its context, so that a context found in few places still counts.
The most frequent words go to all tasks in a table of bounded size; all rarer
ones are looked up by a join.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import small
from tidewater.llm.words import U64, Words, doubles, longs, mix, words
from tidewater.session import saved

CLASSES = 32
ENDINGS = 1024
SLOTS = 1 << 13
FREQUENT = 1 << 18
ROUNDS = 3
PART_DOCS = 4000
ADD = 0.1
_END = U64(0x1F83D9ABFB41BD6B)
_BATCH = 4096
_FEW = 8
_CHANGES = [f"c{k}" for k in range(CLASSES)]


def tokens(w: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and ending of every token of a slice: the words of each text, then one end."""
    at = np.arange(len(w.hash)) + w.row
    row = np.empty(len(w.hash) + w.texts, np.int64)
    hashed, ending = np.full(len(row), _END), np.full(len(row), ENDINGS - 1, np.int64)
    ends = w.bounds()[1:] + np.arange(w.texts)
    row[at], row[ends], hashed[at] = w.row, np.arange(w.texts), w.hash
    size, tail = w.end - w.start, np.zeros(len(w.hash), np.uint32)
    for k in range(3):
        byte = w.data[np.maximum(w.end - 1 - k, 0)].astype(np.uint32)
        tail = tail * np.uint32(257) + np.where(size > k, byte + np.uint32(1), np.uint32(0))
    ending[at] = (tail * np.uint32(0x9E3779B1) >> np.uint32(16)) % np.uint32(ENDINGS - 1)
    return row, hashed, ending


def _features(row: np.ndarray, hashed: np.ndarray) -> np.ndarray:
    """Four weight rows for every token: the word before, two back, three back, the two before together.

    The three rows of a single word are neighbours, so that its gradients can be added up at once.
    """
    back = []
    for k in (1, 2, 3):
        h = np.zeros(len(hashed), U64)
        same = row[k:] == row[:-k]
        h[k:][same] = hashed[:-k][same]
        back.append(h)
    rows = [(h % U64(SLOTS)).astype(np.int64) * 3 + k for k, h in enumerate(back)]
    return np.stack([*rows, (mix(back[0] * U64(3) + back[1]) % U64(SLOTS)).astype(np.int64) + 3 * SLOTS])


@dataclass
class ClassModel:
    """Class of every word ending, and the softmax weights and biases of the classes."""

    classes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Scores of all classes for each token, moved so that the highest is 0."""
        z = self.weights.take(features[0], 0)
        for f in features[1:]:
            z += self.weights.take(f, 0)
        z += self.bias
        z -= z.T.copy().max(0)[:, None]
        return z

    def log_probability(self, features: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Natural logarithm of the probability of each token's class in its context."""
        out = np.empty(len(wanted))
        for a in range(0, len(wanted), _BATCH):
            z = self.scores(features[:, a:a + _BATCH])
            k = wanted[a:a + _BATCH]
            out[a:a + len(k)] = z[np.arange(len(k)), k] - np.log(np.exp(z).sum(1))
        return out


def _followers(batches):
    """Rows (pair, n): how often one ending follows another, both in one number."""
    count = np.zeros(ENDINGS * ENDINGS, np.int64)
    for b in small(batches):
        for w in words(b.column(0)):
            row, _, ending = tokens(w)
            same = row[1:] == row[:-1]
            count += np.bincount(ending[1:][same] * ENDINGS + ending[:-1][same], minlength=len(count))
    pair = np.flatnonzero(count)
    yield pa.RecordBatch.from_arrays([longs(pair), longs(count[pair])], ["pair", "n"])


def _group_endings(follow: np.ndarray) -> np.ndarray:
    """Classes of endings with similar words before them (k-means on square roots of shares)."""
    mass = follow.sum(1)
    x = np.sqrt(follow / np.maximum(mass[:, None], 1))
    centre = x[np.argsort(-mass, kind="stable")[:CLASSES]].copy()
    for _ in range(20):
        near = (x @ centre.T).argmax(1)
        for k in range(CLASSES):
            total = (x[near == k] * mass[near == k, None]).sum(0)
            if total.any():
                centre[k] = total / np.sqrt(total @ total)
    return near


def _sums(slots: np.ndarray, rows: np.ndarray, reach: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Different slots in ascending order, and the sum of the rows of each.

    With ``reach``, slot i has the rows from i to i + reach - 1 side by side.
    Many rows of one slot are added up together. Slots with few rows, which are most, take one more row each in every turn.
    """
    order = np.argsort(slots, kind="stable")
    ordered = slots[order]
    if reach > 1:
        rows, order = rows.take(order[:, None] + np.arange(reach), 0).reshape(len(slots), -1), np.arange(len(slots))
    start = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    count = np.diff(np.append(start, len(slots)))
    sums, one = rows.take(order[start], 0), np.ones(count.max(), rows.dtype)
    for k in np.flatnonzero(count > _FEW).tolist():
        np.dot(one[:count[k]], rows.take(order[start[k]:start[k] + count[k]], 0), out=sums[k])
    left = np.flatnonzero((count > 1) & (count <= _FEW))
    for turn in range(1, _FEW):
        sums[left] += rows.take(order[start[left] + turn], 0)
        left = left[count[left] > turn + 1]
    return ordered[start], sums


def _step(weights: np.ndarray, squares: np.ndarray, slots: np.ndarray, rows: np.ndarray, rate: float, reach: int = 1) -> None:
    """Adaptive gradient step for the weights of some slots; each slot has ``reach`` rows of ``CLASSES`` weights."""
    slot, g = _sums(slots, rows, reach)
    g = g.reshape(len(slot), -1, CLASSES)
    size = squares[slot] + np.einsum("ijk,ijk->ij", g, g) / CLASSES
    squares[slot] = size
    g *= (rate / 2 / np.sqrt(size))[:, :, None]
    weights[slot] = weights.take(slot, 0) - g.reshape(len(slot), -1)


def _updates(shared, rate: float):
    """Changed weight rows after one pass over this task's texts, by adaptive gradient steps; the biases are the last row."""
    def run(batches):
        model = shared.value
        m = replace(model, weights=model.weights.copy(), bias=model.bias.copy())
        single, pair = m.weights[:3 * SLOTS].reshape(SLOTS, 3 * CLASSES), m.weights[3 * SLOTS:]
        squares, seen = np.full((2, SLOTS, 3), 1e-2, np.float32), 0
        for b in small(batches):
            for w in words(b.column(0)):
                row, hashed, ending = tokens(w)
                features, wanted = _features(row, hashed), m.classes[ending]
                pairs = (features[3] - 3 * SLOTS).astype(np.uint16)
                # each text begins with three places for the words that are missing before it
                place = np.arange(len(row)) + 3 * (row + 1)
                slots = np.zeros(len(row) + 3 * w.texts, np.uint16)
                slots[place] = hashed % U64(SLOTS)
                for a in range(0, len(wanted), _BATCH):
                    f, k, at = features[:, a:a + _BATCH], wanted[a:a + _BATCH], place[a:a + _BATCH]
                    p = np.exp(m.scores(f))
                    p /= p.sum(1, keepdims=True)
                    p[np.arange(len(k)), k] -= 1
                    seen += 1
                    m.bias -= rate / np.sqrt(seen) * p.mean(0)
                    first, last = at[0] - 3, at[-1]
                    spread = np.zeros((last - first + 3, CLASSES), np.float32)
                    spread[at - first - 1] = p
                    # from row i on: gradients of the three tokens after place i
                    _step(single, squares[0], slots[first:last], spread, rate, 3)
                    _step(pair, squares[1, :, :1], pairs[a:a + _BATCH], p, rate)
        change = np.vstack([m.weights - model.weights, m.bias - model.bias]).astype(np.float32)
        slot = np.flatnonzero(change.any(1))
        yield pa.RecordBatch.from_arrays([longs(slot), *map(pa.array, change[slot].T.copy())], ["slot", *_CHANGES])
    return run


def learn_classes(docs: DataFrame, rounds: int = ROUNDS) -> ClassModel:
    """Fit word classes and class weights on all texts; small partitions are joined, as short passes learn little."""
    texts = docs.filter("text is not null").select("text")
    texts = texts.coalesce(texts.count() // PART_DOCS + 1)
    pairs = texts.mapInArrow(_followers, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    follow = np.zeros(ENDINGS * ENDINGS, np.float32)
    follow[pairs["pair"].to_numpy()] = pairs["n"].to_numpy()
    model = ClassModel(_group_endings(follow.reshape(ENDINGS, ENDINGS)),
                       np.zeros((4 * SLOTS, CLASSES), np.float32), np.zeros(CLASSES, np.float32))
    for r in range(rounds):
        shared = docs.sparkSession.sparkContext.broadcast(model)
        changes = texts.mapInArrow(_updates(shared, 0.5 / (1 + r)), "slot long, " + ", ".join(f"{c} float" for c in _CHANGES))
        mean = changes.groupBy("slot").agg(*[F.avg(c).alias(c) for c in _CHANGES]).toArrow()
        rows = np.vstack([model.weights, model.bias])
        rows[mean["slot"].to_numpy()] += np.stack([mean[c].to_numpy() for c in _CHANGES], 1).astype(np.float32)
        model = replace(model, weights=rows[:-1], bias=rows[-1])
        shared.destroy()
    return model


def _counted(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    hashed, ending = (np.concatenate(p) for p in zip(*found))
    keys, first, n = np.unique(hashed, return_index=True, return_counts=True)
    return pa.RecordBatch.from_arrays([longs(keys), pa.array(ending[first].astype(np.int32)), longs(n)], ["token", "ending", "n"])


def _count_tokens(batches):
    """Counts of different tokens, given out whenever a few million tokens have been gathered."""
    found, held = [], 0
    for b in small(batches):
        for w in words(b.column(0)):
            found.append(tokens(w)[1:])
            held += len(found[-1][0])
            if held >= 1 << 22:
                yield _counted(found)
                found, held = [], 0
    if found:
        yield _counted(found)


def _score(shared):
    def run(batches):
        model, keys, known, base, inside = shared.value
        at = TaskContext.get().partitionId() << 40
        for b in small(batches):
            for w in words(b.column(0)):
                row, hashed, ending = tokens(w)
                classes = model.classes[ending]
                context = model.log_probability(_features(row, hashed), classes) / np.log(10)
                place = np.minimum(np.searchsorted(keys, hashed), len(keys) - 1)
                hit = keys[place] == hashed
                count = known[place]
                own = np.where(hit, np.log10(count + ADD), 0)
                total = [np.bincount(row, v, w.texts) for v in
                         (np.ones(len(row)), hit & (count > 0), own - np.where(hit, base, 0),
                          context + own - np.where(hit, inside[classes], 0))]
                rare = np.flatnonzero(~hit)
                start = np.searchsorted(row[rare], np.arange(w.texts + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(start), v) for v in
                         (longs(hashed[rare]), pa.array(classes[rare].astype(np.int32)))]
                texts = [c.slice(w.first, w.texts) for c in b.columns[1:]]
                yield pa.RecordBatch.from_arrays(
                    [*texts, longs(at + np.arange(w.texts)), longs(total[0]), longs(total[1]), *map(doubles, total[2:]), *lists],
                    [*b.schema.names[1:], "at", "n_tokens", "n_known", "base", "score", "rare", "rare_class"])
                at += w.texts
    return run


def score_texts(docs: DataFrame, train: str) -> DataFrame:
    """Log10 probability of every whole text, learning from the rows where the boolean column ``train`` holds.

    Returns doc_id, ``train``, n_tokens (words and one end), n_known (tokens met in training),
    train_tokens, base_score (smoothed word frequencies alone) and score (the model). A null or empty text
    is just its end. Unknown words share one place in their class. Without training rows all tokens are unknown.
    """
    learn = docs.filter(F.col(train)).select("text")
    counts = saved(learn.mapInArrow(_count_tokens, "token long, ending int, n long").groupBy("token").agg(
        F.min("ending").alias("ending"), F.sum("n").alias("n")), "token_counts")
    model = learn_classes(learn)
    mass, kinds = np.zeros(CLASSES), np.zeros(CLASSES)
    for r in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        mass[model.classes[r["ending"]]] += r["n"]
        kinds[model.classes[r["ending"]]] += r["v"]
    base = float(np.log10(mass.sum() + ADD * (kinds.sum() + 1)))
    inside = np.log10(mass + ADD * (kinds + 1))
    # the lowest count, in eighths of a doubling, at which the table of frequent words keeps its bound
    level = F.floor(F.log2("n") * 8).cast("int")
    room, lowest = FREQUENT, 1 << 20
    for r in counts.groupBy(level.alias("level")).agg(F.count("*").alias("v")).orderBy(F.desc("level")).collect():
        room -= r["v"]
        if room < 0:
            break
        lowest = r["level"]
    frequent = counts.filter(level >= lowest).select("token", "n").toArrow()
    keys = frequent.column("token").to_numpy().view(U64)
    order = np.argsort(keys)
    keys, known = keys[order], frequent.column("n").to_numpy()[order]
    if not len(keys):
        keys, known = np.array([_END]), np.zeros(1)
    shared = docs.sparkSession.sparkContext.broadcast((model, keys, known, base, inside))
    scored = saved(docs.select("text", F.col("doc_id").cast("bigint").alias("doc_id"), train).mapInArrow(
        _score(shared), f"doc_id long, {train} boolean, at long, n_tokens long, n_known long, base double, score double, "
                        "rare array<long>, rare_class array<int>"), "text_scores")
    rare = scored.select("at", F.explode(F.arrays_zip("rare", "rare_class")).alias("t")).select(
        "at", F.col("t.rare").alias("token"), F.col("t.rare_class").alias("class"))
    own = F.log10(F.coalesce("n", F.lit(0)) + ADD)
    within = F.element_at(F.array(*[F.lit(float(v)) for v in inside]), F.col("class") + 1)
    found = rare.join(counts.filter(level < lowest).select("token", "n"), "token", "left").groupBy("at").agg(
        F.count("n").alias("more"), F.sum(own - base).alias("rare_base"), F.sum(own - within).alias("rare_score"))
    none = F.lit(0)
    return scored.drop("rare", "rare_class").join(found, "at", "left").select(
        "doc_id", train, "n_tokens", (F.col("n_known") + F.coalesce("more", none)).alias("n_known"),
        F.lit(int(mass.sum())).cast("bigint").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"))
