"""Sums of gradient rows that fall on the same weights."""

from __future__ import annotations

import time

import numpy as np
import pyarrow as pa

from tidewater.llm import language_model
from tidewater.llm.language_model import CLASSES, ENDINGS, SLOTS, ClassModel, _sums
from tidewater.llm.words import words


def test_rows_of_one_slot_add_up_faster_than_by_reduction_alone():
    rng = np.random.default_rng(4)
    slots = np.concatenate([rng.integers(0, 4 * SLOTS, 3000), rng.integers(0, 40, 1096)])
    rows = rng.random((len(slots), CLASSES), np.float32)

    def reduced():
        order = np.argsort(slots)
        slot, start = np.unique(slots[order], return_index=True)
        return slot, np.add.reduceat(rows.take(order, 0), start, axis=0)

    def fastest(fn):
        times = []
        for _ in range(50):
            began = time.perf_counter()
            fn()
            times.append(time.perf_counter() - began)
        return min(times)

    for got, wanted in zip(_sums(slots, rows), reduced()):
        np.testing.assert_allclose(got, wanted, rtol=1e-5)
    assert fastest(lambda: _sums(slots, rows)) < fastest(reduced)


def test_a_slot_may_be_alone_or_have_all_rows():
    rows = np.eye(3, CLASSES, dtype=np.float32)
    for slots, wanted in (([7, 7, 7], [rows.sum(0)]), ([9, 4, 6], rows[[1, 2, 0]])):
        slot, sums = _sums(np.array(slots), rows)
        assert slot.tolist() == sorted(set(slots))
        assert np.array_equal(sums, wanted)


def test_rows_of_frequent_slots_add_up_in_half_the_time():
    rng = np.random.default_rng(6)
    slots = (np.minimum(rng.zipf(1.25, 4096), 10**6) % SLOTS).astype(np.uint16)
    rows = rng.random((len(slots), 3 * CLASSES), np.float32)

    def reduced():
        order = np.argsort(slots)
        slot, start = np.unique(slots[order], return_index=True)
        return slot, np.add.reduceat(rows.take(order, 0), start, axis=0)

    times = {}
    for _ in range(50):
        for fn in (reduced, lambda: _sums(slots, rows)):
            began = time.perf_counter()
            got = fn()
            times.setdefault(fn is reduced, []).append(time.perf_counter() - began)
    for a, b in zip(got, reduced()):
        np.testing.assert_allclose(a, b, rtol=1e-4)
    assert min(times[False]) < 0.5 * min(times[True])


def test_a_pass_equals_plain_gradient_steps():
    rng = np.random.default_rng(8)
    texts = ["", "a", "b a", None, *(" ".join(f"w{i}" for i in rng.integers(0, 300, n)) for n in (3, 4090, 2, 5000, 1))]
    model = ClassModel(rng.integers(0, CLASSES, ENDINGS), rng.normal(size=(4 * SLOTS, CLASSES)).astype(np.float32), np.zeros(CLASSES, np.float32))
    weights, bias, squares = model.weights.astype(float), np.zeros(CLASSES), np.full(4 * SLOTS, 1e-2)
    (w,) = words(pa.array(texts))
    row, hashed, ending = language_model.tokens(w)
    features, wanted = language_model._features(row, hashed), model.classes[ending]
    for turn, a in enumerate(range(0, len(row), 4096), 1):
        f, k = features[:, a:a + 4096], wanted[a:a + 4096]
        p = np.exp(weights[f].sum(0) + bias)
        p = p / p.sum(1, keepdims=True) - np.eye(CLASSES)[k]
        bias -= 0.5 / np.sqrt(turn) * p.mean(0)
        g = np.zeros_like(weights)
        for one in f:
            np.add.at(g, one, p)
        squares += (g * g).mean(1)
        weights -= 0.25 / np.sqrt(squares)[:, None] * g
    (got,) = language_model._updates(type("Shared", (), {"value": model}), 0.5)([pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])])
    change = np.zeros((4 * SLOTS + 1, CLASSES))
    change[got["slot"].to_numpy()] = np.stack([got[f"c{k}"].to_numpy() for k in range(CLASSES)], 1)
    np.testing.assert_allclose(change, np.vstack([weights - model.weights, bias]), atol=1e-4)
