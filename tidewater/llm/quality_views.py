"""Quality classifier by co-training of two views of a document.

One view sees the content: hashed words and how much they repeat. The other
sees the page around it: source, language, size and layout. Each is a logistic
regression. Over several rounds, both views score all unlabelled documents, and
each labels some of those it is surest of for the other view to learn from. Both
are then calibrated on labelled documents that neither was trained on, and their
log-odds are combined.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import small
from tidewater.llm.words import U64, doubles, sum_by, words
from tidewater.session import saved

CONTENT, PAGE = 1024, 64
LABELLED = 4000
ROUNDS = 3
SUREST = 1 / 30


def _kinds() -> list[np.ndarray]:
    upper, digit, mark, line = (np.zeros(256, np.int64) for _ in range(4))
    upper[65:91], digit[48:58], line[10] = 1, 1, 1
    mark[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,'-"]] = 1
    return [upper, digit, mark, line]


_KINDS = _kinds()


def _code(value) -> int:
    return zlib.crc32(str(value).encode()) % (PAGE // 2 - 5)


def views(texts: pa.Array, sources: list, languages: list):
    """Content and page features of every text, as two float32 matrices for each slice of texts."""
    for w in words(texts, lower=False):
        n = np.bincount(w.row, minlength=w.texts).astype(np.int64)
        some = np.maximum(n, 1)
        bag = np.bincount(w.row * CONTENT + (w.hash % U64(CONTENT - 3)).astype(np.int64), minlength=w.texts * CONTENT)
        content = np.log1p(bag.reshape(w.texts, CONTENT).astype(np.float32))
        content /= np.maximum(np.sqrt((content * content).sum(1, keepdims=True)), 1e-6)
        keys = np.sort((w.row.astype(U64) << U64(40)) | (w.hash >> U64(24)))
        fresh = np.flatnonzero(np.diff(keys, prepend=U64(2**64 - 1)) != 0)
        distinct = np.bincount((keys[fresh] >> U64(40)).astype(np.int64), minlength=w.texts)
        again = np.bincount(w.row[1:], (w.hash[1:] == w.hash[:-1]) & (w.row[1:] == w.row[:-1]), w.texts)
        content[:, -3] = np.minimum(distinct / np.sqrt(some) / 10, 2)
        content[:, -2] = distinct / some
        content[:, -1] = again / some
        page = np.zeros((w.texts, PAGE), np.float32)
        size = np.diff(w.offset)
        for t in range(w.texts):
            page[t, _code(sources[w.first + t])] = 1
            page[t, PAGE // 2 - 5 + _code(languages[w.first + t])] = 1
        lines = sum_by(_KINDS[3][w.data], w.offset) + 1
        for k in range(3):
            page[:, PAGE - 10 + k] = 5 * sum_by(_KINDS[k][w.data], w.offset) / np.maximum(size, 1)
        page[:, PAGE - 7] = np.log1p(size) / 10
        page[:, PAGE - 6] = np.log1p(n / lines) / 5
        page[:, PAGE - 5] = np.log1p(lines) / 5
        page[:, PAGE - 4] = size / some / 20
        yield content, page


def _fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray, l2: float = 1e-4, steps: int = 120) -> np.ndarray:
    """Logistic regression with a bias, by accelerated gradient steps."""
    w, ahead, momentum = np.zeros(x.shape[1] + 1, np.float32), np.zeros(x.shape[1] + 1, np.float32), 1.0
    weight = (weight / weight.sum()).astype(np.float32)
    rate = 4.0 / (float((x * x).sum(1).max()) + 1)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ ahead[:-1] + ahead[-1], -30, 30)))
        g = (p - y) * weight
        step = ahead - rate * (np.append(x.T @ g, g.sum()) + l2 * ahead)
        after = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        ahead = step + (momentum - 1) / after * (step - w)
        w, momentum = step.astype(np.float32), after
    return w


def _balanced(y: np.ndarray) -> np.ndarray:
    good = max(float(y.mean()), 1e-6)
    return np.where(y > 0.5, 0.5 / good, 0.5 / max(1 - good, 1e-6))


@dataclass
class QualityModel:
    """Weights of both views and, for each, the scale and shift that calibrate its log-odds."""

    content: np.ndarray
    page: np.ndarray
    scale: np.ndarray

    def log_odds(self, content: np.ndarray, page: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        a = content @ self.content[:-1] + self.content[-1]
        b = page @ self.page[:-1] + self.page[-1]
        return a * self.scale[0] + self.scale[1], b * self.scale[2] + self.scale[3]


def _calibrate(z: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Scale and shift of log-odds, by Newton steps on a slightly smoothed likelihood."""
    good, bad = (y > 0.5).sum(), (y <= 0.5).sum()
    target = np.where(y > 0.5, (good + 1) / (good + 2), 1 / (bad + 2))
    x, w = np.stack([z, np.ones_like(z)], 1).astype(np.float64), np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        h = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        w -= np.linalg.solve(h, x.T @ (p - target) + 1e-3 * (w - [1, 0]))
    return float(w[0]), float(w[1])


def _collected(batches):
    for b in small(batches):
        text, source, lang, good = b.columns
        parts = [np.concatenate(v, 1).astype(np.float16) for v in views(text, source.to_pylist(), lang.to_pylist())]
        yield pa.RecordBatch.from_arrays([good, pa.array([r.tobytes() for p in parts for r in p], pa.binary())], ["good", "x"])


def _features(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of the documents that a small table (doc_id, good) names."""
    rows = docs.join(F.broadcast(labels), "doc_id").dropDuplicates(["doc_id"])
    found = rows.select("text", "source", "lang", "good").mapInArrow(_collected, "good int, x binary").collect()
    x = np.frombuffer(b"".join(r["x"] for r in found), np.float16).reshape(len(found), CONTENT + PAGE).astype(np.float32)
    return x, np.array([r["good"] for r in found], np.float32)


def _surest(scored: DataFrame, mine: str, most: int) -> DataFrame:
    """(doc_id, good): documents that one view is surest of, at most ``most`` bad ones and four times as many good ones.

    Sure are those beyond log-odds of 2 and among the surest thirtieth of all documents on the bad side, or
    four thirtieths on the good side. Of these, a hash chooses.
    """
    z = F.col(mine)
    low, high = scored.agg(F.percentile_approx(z, [SUREST, 1 - 4 * SUREST], F.lit(10000))).first()[0] or (0.0, 0.0)
    sides = [scored.filter(sure).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n).select("doc_id", F.lit(good).alias("good"))
             for good, n, sure in ((0, most, (z <= low) & (z < -2)), (1, 4 * most, (z >= high) & (z > 2)))]
    return sides[0].unionByName(sides[1])


def learn_quality(docs: DataFrame, labels: DataFrame, size: int = LABELLED, rounds: int = ROUNDS) -> QualityModel:
    """Co-train on ``docs`` (doc_id, text, source, lang), some of which ``labels`` (doc_id, good 0/1) covers.

    The views are fitted on about ``size`` labelled documents, chosen by a hash of the id, of which a quarter
    is kept for calibration, and on up to half as many of the others, all of which are scored in every round.
    Texts are never shuffled: joins see ids only, or a few thousand documents. With labels of one kind only,
    or none, every document counts as good.
    """
    docs = docs.select("doc_id", "text", "source", "lang")
    known = saved(labels.filter("good is not null").select("doc_id", F.col("good").cast("int").alias("good"))
                  .dropDuplicates(["doc_id"]).join(docs.select("doc_id"), "doc_id", "left_semi"), "quality_labels")
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    x, y = _features(docs, known.filter(chance <= min(1.0, size / max(known.count(), 1))).limit(2 * size))
    if len(y) < 8 or y.min() == y.max():
        return QualityModel(np.zeros(CONTENT + 1, np.float32), np.zeros(PAGE + 1, np.float32), np.array([1, 3.0, 1, 3.0]))
    kept = np.arange(len(y)) % 4 == 0
    parts = [slice(0, CONTENT), slice(CONTENT, None)]
    learnt = [[x[~kept], y[~kept]] for _ in parts]
    used = known.select("doc_id")
    for r in range(rounds + 1):
        w = [_fit(lx[:, part], ly, _balanced(ly)) for part, (lx, ly) in zip(parts, learnt)]
        if r == rounds:
            break
        raw = QualityModel(w[0], w[1], np.array([1, 0.0, 1, 0.0]))
        scored = saved(docs.select("doc_id", _log_odds(docs, raw).alias("z")).select("doc_id", "z.*"), "quality_round")
        free = scored.join(used, "doc_id", "left_anti")
        few = max(1, size // (20 * rounds * 5))
        chosen = [saved(_surest(free, mine, few), "quality_chosen") for mine in ("content", "page")]
        for picked, other in zip(chosen, (1, 0)):
            learnt[other] = [np.concatenate(both) for both in zip(learnt[other], _features(docs, picked))]
            used = used.unionByName(picked.select("doc_id"))
    scale = [v for part, v_w in zip(parts, w) for v in _calibrate(x[kept][:, part] @ v_w[:-1] + v_w[-1], y[kept])]
    return QualityModel(w[0], w[1], np.array(scale))


def _log_odds(docs: DataFrame, model: QualityModel) -> Column:
    """Log-odds of both views for the text, source and lang of ``docs``; no other column leaves the JVM."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<content:double,page:double>")
    def both(text: pa.Array, source: pa.Array, lang: pa.Array) -> pa.Array:
        found = []
        for b in small([pa.RecordBatch.from_arrays([text, source, lang], ["text", "source", "lang"])]):
            found += [shared.value.log_odds(*v) for v in views(b.column(0), b.column(1).to_pylist(), b.column(2).to_pylist())]
        sides = [np.concatenate([f[k] for f in found]) if found else np.zeros(0) for k in (0, 1)]
        return pa.StructArray.from_arrays([doubles(v) for v in sides], ["content", "page"])

    return both("text", "source", "lang")


def score_quality(docs: DataFrame, model: QualityModel, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of ``docs`` with the probability that a document is good, by view and combined.

    Null and empty texts are scored like a text without words; a null source or lang is a value of its own.
    Repeated rows have equal scores; an empty table gives an empty one.
    """
    def probability(z: Column) -> Column:
        return 1 / (1 + F.exp(-F.greatest(F.least(z, F.lit(30.0)), F.lit(-30.0))))

    a, b = F.col("_z.content"), F.col("_z.page")
    return docs.select(*keep, _log_odds(docs, model).alias("_z")).select(
        *keep, probability(a).alias("content_score"), probability(b).alias("page_score"), probability((a + b) / 2).alias("score"))
