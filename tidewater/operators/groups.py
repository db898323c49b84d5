"""Run a numpy function over the groups of a DataFrame, many groups per Python call.

Rows are hash-partitioned on the group keys and sorted within partitions;
one ``mapInArrow`` call then walks every group of its partition. Compared to
``applyInPandas`` (one round trip per group) this keeps small groups cheap,
while each group still sits whole in exactly one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def compute_partitions(df: DataFrame) -> int:
    """Partitions for a compute-heavy Python step: the session's shuffle partitions, at least two per core.

    An explicit count is kept by adaptive execution, which would otherwise merge shuffle partitions
    that are small in bytes but costly to compute. It comes from settings, so that planning runs no job.
    """
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * spark.sparkContext.defaultParallelism)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition for a compute-heavy step (by keys when given)."""
    n = compute_partitions(df)
    return df.repartition(n, *keys) if keys else df.repartition(n)


def _starts(keys: pd.DataFrame) -> np.ndarray:
    """Where the key differs from the row before; nulls equal each other."""
    before = keys.shift()
    out = ((keys != before) & ~(keys.isna() & before.isna())).any(axis=1).to_numpy().copy()
    out[:1] = True
    return out


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Sorted batches as tables that end where a group ends: only the last, open group is held back."""
    held, last = [], None
    for b in batches:
        if not b.num_rows:
            continue
        rows = pa.Table.from_batches([b])
        found = rows.select(keys).to_pandas()
        begins = np.flatnonzero(_starts(found if last is None else pd.concat([last, found]))[0 if last is None else 1:])
        last = found.iloc[-1:]
        if held and len(begins):
            yield pa.concat_tables([*held, rows.slice(0, begins[-1])])
            held = []
        elif len(begins) and begins[-1]:
            yield rows.slice(0, begins[-1])
        held.append(rows.slice(begins[-1]) if len(begins) else rows)
    if held:
        yield pa.concat_tables(held)


def map_groups(df: DataFrame, keys: list[str], fn, schema: StructType, batch_rows: int = 512,
               arrays: list[str] | None = None) -> DataFrame:
    """``fn(key_values: dict, rows) -> list[dict]`` for every group; rows follow ``schema``.

    ``rows`` is the group's pandas DataFrame, or, when ``arrays`` names
    columns, a dict of numpy slices of those columns (much cheaper per group).
    A task holds one Arrow batch and the group it is in, never its whole partition.
    """
    arrow_schema = to_arrow_schema(schema)

    def run(batches):
        out = []
        for table in whole_groups(batches, keys):
            kdf = table.select(keys).to_pandas()
            bounds = np.append(np.flatnonzero(_starts(kdf)), len(kdf))
            key_rows = kdf.iloc[bounds[:-1]].to_dict("records")
            if arrays is not None:
                cols = {c: table.column(c).to_numpy() for c in arrays}
            else:
                pdf = table.to_pandas()
            for key, g0, g1 in zip(key_rows, bounds[:-1], bounds[1:]):
                rows = {c: v[g0:g1] for c, v in cols.items()} if arrays is not None else pdf.iloc[g0:g1]
                out.extend(fn(key, rows))
                if len(out) >= batch_rows:
                    yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)
                    out = []
        if out:
            yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)

    return spread(df, *keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def map_runs(df: DataFrame, keys: list[str], fn, schema: str | StructType) -> DataFrame:
    """``fn(table, bounds)`` for runs of whole groups: group i has the rows bounds[i] to bounds[i + 1] of the table.

    ``fn`` yields record batches. It suits functions that work on many small groups in one numpy call.
    """
    def run(batches):
        for table in whole_groups(batches, keys):
            yield from fn(table, np.append(np.flatnonzero(_starts(table.select(keys).to_pandas())), len(table)))

    return spread(df, *keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def portions(weights: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Ranges of neighbours whose weights sum to at most ``most``, or a single one that is heavier."""
    total, first, out = np.cumsum(weights), 0, []
    while first < len(weights):
        last = max(first + 1, int(np.searchsorted(total, most + (total[first - 1] if first else 0), "right")))
        out.append((first, last))
        first = last
    return out
