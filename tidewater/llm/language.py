"""Language identification of whole texts.

A multinomial logistic regression over TF-IDF weighted character n-grams (one
to three characters, hashed). Its weights are trained by the
follow-the-regularised-leader rule with an elastic-net penalty, which leaves
most of them zero. A temperature, fitted on documents the weights were not
trained on, turns its scores into probabilities.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import small

SLOTS = 1 << 15
TRAIN_DOCS = 4000
UNKNOWN = "und"
_WORDLIKE = re.compile(r"[^\W\d_]")
_FACTORS = [np.uint32(x) for x in (0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35)]


def has_letter(text: str) -> bool:
    """Whether any sign is a letter; numbers like a raised two are none."""
    return any(m[0].isalpha() for m in _WORDLIKE.finditer(text))


def ngram_counts(text: str) -> np.ndarray:
    """How often each hashed n-gram occurs in the whole text, lower-cased."""
    c = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    slots, h = [], np.zeros(len(c), np.uint32)
    for n, factor in enumerate(_FACTORS):
        if len(c) <= n:
            break
        h = (h[:len(c) - n] ^ c[n:]) * factor if n == 0 else ((h[:-1] >> np.uint32(7)) + h[:-1] ^ c[n:]) * factor
        slots.append(h >> np.uint32(32 - 15))
    return np.bincount(np.concatenate(slots), minlength=SLOTS) if slots else np.zeros(SLOTS, np.int64)


def _document_frequencies(batches):
    total = np.zeros(SLOTS, np.int64)
    docs = 0
    for b in small(batches):
        for text in b.column(0).to_pylist():
            total += ngram_counts(text) > 0
            docs += 1
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, SLOTS)), pa.array(np.concatenate([[docs], total]))], ["slot", "n"])


def _sparse_counts(batches):
    for b in small(batches):
        slots, counts = [], []
        for text in b.column(1).to_pylist():
            count = ngram_counts(text)
            held = np.flatnonzero(count)
            slots.append(held.astype(np.int16).tobytes())
            counts.append(count[held].astype(np.float32).tobytes())
        yield pa.RecordBatch.from_arrays([b.column(0), pa.array(slots, pa.binary()), pa.array(counts, pa.binary())], ["lang", "slots", "counts"])


@dataclass
class LanguageModel:
    """Learned languages, inverse document frequencies, weights (languages x slots), biases and temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """Most probable language and its probability; ``und`` and 0 for a text without a letter."""
        if not text or not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        x = ngram_counts(text).astype(np.float32) * self.idf
        z = (self.weights @ x / np.sqrt(x @ x) + self.bias) / self.temperature
        p = np.exp(z - z.max())
        k = int(p.argmax())
        return self.languages[k], float(p[k] / p.sum())


def _follow_the_leader(rows, labels: np.ndarray, classes: int, alpha: float = 2.0, beta: float = 1.0,
                       l1: float = 0.002, l2: float = 0.02, passes: int = 2) -> np.ndarray:
    """Proximal weights (slots + 1 for the bias, classes) after visiting sparse rows in turn."""
    z, n = np.zeros((SLOTS + 1, classes)), np.zeros((SLOTS + 1, classes))

    def weights(at):
        w = -(z[at] - np.sign(z[at]) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2)
        return np.where(np.abs(z[at]) > l1, w, 0.0)

    order = np.random.default_rng(3)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            at, x = rows[i]
            w = weights(at)
            s = x @ w
            p = np.exp(s - s.max())
            p /= p.sum()
            p[labels[i]] -= 1
            g = x[:, None] * p
            step = (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha
            z[at] += g - step * w
            n[at] += g * g
    return weights(slice(None))


def _temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """Temperature of the highest likelihood; the scores are those of documents not trained on."""
    best = (np.inf, 1.0)
    for t in np.geomspace(0.05, 5, 60):
        s = scores / t
        top = s.max(1)
        loss = (np.log(np.exp(s - top[:, None]).sum(1)) + top - s[np.arange(len(s)), labels]).mean()
        best = min(best, (float(loss), float(t)))
    return best[1]


def learn_languages(docs: DataFrame, train_docs: int = TRAIN_DOCS) -> LanguageModel:
    """Learn from the texts and lang values of ``docs`` (doc_id, text, lang); rows without either are left out.

    Document frequencies count all rows. The weights are fitted on about ``train_docs`` of them,
    spread evenly over the languages and chosen by a hash of id and text, so that copies of one text
    take part like others. Without any row, the model knows no language.
    """
    rows = docs.filter("text is not null and lang is not null").select("doc_id", "lang", "text")
    frequency = np.zeros(SLOTS + 1)
    for r in rows.select("text").mapInArrow(_document_frequencies, "slot long, n long").groupBy("slot").agg(
            F.sum("n").alias("n")).collect():
        frequency[r["slot"] + 1] = r["n"]
    idf = (np.log((1 + frequency[0]) / (1 + frequency[1:])) + 1).astype(np.float32)
    by_lang = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(by_lang)
    if not languages:
        return LanguageModel([], idf, np.zeros((0, SLOTS), np.float32), np.zeros(0), 1.0)
    quota = max(1, train_docs // len(languages))
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in by_lang.items() for x in (k, min(1.0, 1.2 * quota / n))]), F.col("lang"))
    chance = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) / float(1 << 20)
    texts = rows.select("lang", "text")
    # rows that are all alike share one hash and may all miss the sample
    sample, every = (part.limit(2 * train_docs).mapInArrow(_sparse_counts, "lang string, slots binary, counts binary")
                     for part in (rows.filter(chance <= share).select("lang", "text"), texts))
    sample = sample.collect() or every.collect()
    features = []
    for r in sample:
        at = np.frombuffer(r["slots"], np.int16).astype(np.int64)
        x = np.frombuffer(r["counts"], np.float32) * idf[at]
        features.append((np.append(at, SLOTS), np.append(x / max(np.sqrt(x @ x), 1e-12), 1.0)))
    labels = np.array([languages.index(r["lang"]) for r in sample])
    train = np.arange(len(sample)) % 5 != 0 if len(sample) >= 10 else np.ones(len(sample), bool)
    w = _follow_the_leader([features[i] for i in np.flatnonzero(train)], labels[train], len(languages))
    check = np.flatnonzero(~train) if not train.all() else np.arange(len(sample))
    scores = np.array([features[i][1] @ w[features[i][0]] for i in check])
    return LanguageModel(languages, idf, np.ascontiguousarray(w[:-1].T, np.float32), w[-1], _temperature(scores, labels[check]))


def identify_language(docs: DataFrame, model: LanguageModel, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of ``docs``, with lang_pred and score (0 to 1) for the whole text.

    Only the text is looked at, and only it leaves the JVM. A null text, or one without a letter, gives
    ``und`` with score 0. Repeated rows have equal results; an empty table gives an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                                          ["lang_pred", "score"])

    return docs.select(*keep, predict("text").alias("_found")).select(*keep, "_found.lang_pred", "_found.score")
