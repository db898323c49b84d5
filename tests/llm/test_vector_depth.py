"""Trees that go deeper than their sample: leaves stay small, and links are found; made-up vectors."""

import numpy as np
from pyspark.sql import functions as F

from tidewater.llm.vector_forest import deepen, fit_forest, similar_vectors


def test_leaves_keep_their_size(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(3000, 24))
    x[1000:1400] = x[0]  # copies
    x[2000:2300] = x[1000 - 300:1000] + 0.02 * rng.normal(size=(300, 24))  # near copies
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>").repartition(5)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)

    few = fit_forest(unit[:64], len(x), leaf=100)  # a sample for one split only
    deep = deepen(few, df, len(x), 100, 0.02)
    assert few.directions.shape[1] == 1 and deep.directions.shape[1] == 5
    sizes = np.bincount(deep.nodes(unit, 0))
    assert np.sort(sizes)[-2] < 250 and sizes.max() < 650  # the copies stay together

    got = {r["vec_id"]: r for r in similar_vectors(df, 0.95, fit_rows=64, leaf=100).collect()}
    links = np.array([got[i]["n_links"] for i in range(len(x))])
    assert (links <= near.sum(1)).all() and links.sum() >= 0.98 * near.sum()
    assert {got[i]["component_id"] for i in range(1000, 1400)} == {0} and df.select(F.count("*")).first()[0] == len(got)
