"""Exact quantiles against numpy, on made-up values with ties, long tails and nulls."""

import random

import numpy as np
import pytest

from tidewater.operators.quantiles import exact_quantiles

PROBS = [0.0, 0.25, 0.5, 0.9, 1.0]


def test_quantiles_equal_numpy(spark):
    rng = random.Random(3)
    groups = {"one": [4.5], "tied": [7.0] * 400 + [8.0] * 200, "tail": [10 ** rng.uniform(-9, 9) for _ in range(500)],
              None: [rng.gauss(0, 3) for _ in range(3001)], "two": [1.0, 2.0]}
    rows = [(g, x) for g, xs in groups.items() for x in xs]
    odd = [("one", None), ("two", float("nan")), ("two", float("inf")), ("nothing", None)]
    got = exact_quantiles(spark.createDataFrame(rows + odd, "g string, x double").repartition(7), "x", ["g"], PROBS).collect()
    assert {r["g"]: r["quantiles"] for r in got} == {g: pytest.approx(list(np.quantile(xs, PROBS)), rel=1e-12) for g, xs in groups.items()}


def test_no_rows(spark):
    assert exact_quantiles(spark.createDataFrame([], "g string, x double"), "x", ["g"], PROBS).count() == 0
