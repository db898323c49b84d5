"""Small helpers shared by the text jobs: batches of bounded size and stable folds."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_ROWS = 1000
ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def send_few_rows(spark: SparkSession) -> None:
    """Let Spark send at most a thousand rows to Python at once, in this session from now on.

    Both the JVM and the Python worker hold every batch whole, on its way there and back. A smaller
    limit that the session has already stays.
    """
    if not 0 < int(spark.conf.get(ARROW_ROWS)) <= BATCH_ROWS:
        spark.conf.set(ARROW_ROWS, BATCH_ROWS)


def small(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of Arrow batches, at most a thousand at once, so that temporary arrays stay small.

    Spark bounds the bytes of a batch; a batch of short texts may still have ten thousand rows.
    """
    for b in batches:
        for first in range(0, b.num_rows, BATCH_ROWS):
            yield b.slice(first, BATCH_ROWS)


def fold(doc_id: Column, parts: int) -> Column:
    """Stable fold of a document: CRC-32 of its id as text, modulo ``parts`` (a null id is in fold 0)."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(parts)), F.lit(0)).cast("int")
