"""Packing of tokenized documents into fixed-length training sequences.

The best-two-fit rule fills a sequence greedily with the longest pieces that
fit. Then it takes the smallest piece out again if two unpacked pieces fill
the widened gap more tightly. Only the lengths matter for this, and there are
at most ``capacity`` different ones. So the rule runs on the histogram of
lengths: a pattern found once is used as often as the histogram allows, and
its pieces are looked up by their rank among pieces of equal length. The plan
stays small for any corpus, and no task or driver sees more than the
histogram.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidewater.llm.piece_ids import PieceIds
from tidewater.llm.tables import send_few_rows, small
from tidewater.llm.words import longs, words
from tidewater.session import saved


JOINED = 256
_MARK = "\x01"


def _encoder(path: str) -> PieceIds:
    """Ids of spans without white space. Spans go to the tokenizer as long texts, far faster than one by one."""
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    mark = tokenizer.encode(_MARK, add_special_tokens=False).ids

    def encoded(texts):
        ids = [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        size = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.uint32, size.sum()), size

    def encode(texts):
        if len(mark) == 1:
            flat, _ = encoded([f" {_MARK} ".join([*texts[a:a + JOINED], ""]) for a in range(0, len(texts), JOINED)])
            ends = np.flatnonzero(flat == mark[0])
            if len(ends) == len(texts):
                return np.delete(flat, ends), np.diff(ends, prepend=-1) - 1
        return encoded(texts)  # some span has the mark itself

    return PieceIds(encode)


_WORKER: dict[str, PieceIds] = {}


def _cut(path: str, end_id: int, capacity: int):
    def run(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if path not in _WORKER:
            _WORKER[path] = _encoder(path)
        known, part = _WORKER[path], TaskContext.get().partitionId()
        ranks = np.zeros(capacity + 1, np.int64)
        for b in small(batches):
            for w in words(b.column(1)):
                start, count = known.look_up(w.data, w.start, w.end, w.hash)
                total = int(count.sum())
                flat = np.full(total + w.texts, end_id, np.uint32)
                flat[np.arange(total) + np.repeat(w.row, count)] = known.gather(start, count)
                size = np.bincount(w.row, count, w.texts).astype(np.int64) + 1
                pieces = -(-size // capacity)
                doc = np.repeat(np.arange(w.texts), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                length = np.minimum(size[doc] - piece * capacity, capacity)
                order = np.argsort(length, kind="stable")
                run_start = np.searchsorted(length[order], length[order])
                rank = np.empty(len(doc), np.int64)
                rank[order] = np.arange(len(doc)) - run_start
                rank += ranks[length]
                ranks += np.bincount(length, minlength=capacity + 1)
                offsets = np.concatenate([[0], np.cumsum(length)]) * 4
                ids = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(offsets.astype(np.int32)),
                                                                     pa.py_buffer(flat.astype("<u4"))])
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).take(pa.array(doc + w.first)).cast(pa.int64()), pa.array(piece.astype(np.int32)),
                     longs(piece * capacity), longs(length), ids, pa.array(np.full(len(doc), part, np.int32)), longs(rank)],
                    ["doc_id", "piece", "start", "length", "ids", "part", "rank"])
    return run


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Token ids of every text, closed by ``end_id`` and cut into pieces of at most ``capacity``.

    ``tokenizer`` is the path of a tokenizers file that every worker can read, for a tokenizer that
    splits at white space. Returns (doc_id, piece, start, length, ids, part, rank): ids are little-endian
    unsigned 32-bit numbers; part and rank number the pieces of equal length, for ``pack``. A null or
    empty text gives one piece that holds ``end_id`` only.
    """
    send_few_rows(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(
        _cut(tokenizer, end_id, capacity),
        "doc_id long, piece int, start long, length long, ids binary, part int, rank long")


def two_fit_plan(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Patterns that pack a histogram of lengths.

    Returns (length, first rank, end rank, first sequence, copies in each sequence, offset of the first).
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, count in histogram.items():
        left[length] = count
    used, sequence, plan = np.zeros_like(left), 0, []
    lengths = np.arange(capacity + 1)
    while left.any():
        taken: dict[int, int] = {int(np.flatnonzero(left)[-1]): 1}
        gap = capacity - next(iter(taken))
        longest = np.maximum.accumulate(np.where(left > 0, lengths, 0))
        while gap > 0:
            fit = int(longest[gap])
            while fit and left[fit] <= taken.get(fit, 0):
                fit = int(longest[fit - 1])
            if not fit:
                break
            n = min(gap // fit, int(left[fit]) - taken.get(fit, 0))
            taken[fit] = taken.get(fit, 0) + n
            gap -= n * fit
        small = min(taken)
        if gap > 0 and sum(taken.values()) > 1:
            room = gap + small
            free = left.copy()
            for length, n in taken.items():
                free[length] -= n
            best = np.maximum.accumulate(np.where(free > 0, lengths, 0))
            one = np.flatnonzero(free[:room] > 0)
            two = best[np.minimum(one, room - one)]
            two = np.where((two == one) & (free[one] < 2), best[np.maximum(two - 1, 0)], two)
            both = np.where(two > 0, one + two, 0)
            if len(both) and both.max() > small:
                k = int(both.argmax())
                taken[small] -= 1
                for length in (int(one[k]), int(two[k])):
                    taken[length] = taken.get(length, 0) + 1
        taken = {length: n for length, n in taken.items() if n}
        times = min(int(left[length]) // n for length, n in taken.items())
        offset = 0
        for length, n in taken.items():
            plan.append((length, int(used[length]), int(used[length]) + n * times, sequence, n, offset))
            used[length] += n * times
            left[length] -= n * times
            offset += n * length
        sequence += times
    return plan


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Place pieces, as ``token_pieces`` numbers them, into sequences of at most ``capacity`` tokens.

    Adds sequence_id and offset and drops part and rank; all other columns stay. Offsets of a
    sequence have no gaps and start at 0. No rows in, no rows out.
    """
    spark = pieces.sparkSession
    pieces = saved(pieces, "token_pieces")
    counts = saved(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "piece_counts")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(
        two_fit_plan(histogram, capacity),
        "length long, first_rank long, end_rank long, first_sequence long, copies long, base long")
    before = W.partitionBy("length").orderBy("part")
    ranges = counts.withColumn("before", F.sum("n").over(before) - F.col("n")).join(plan, "length").filter(
        (F.col("first_rank") < F.col("before") + F.col("n")) & (F.col("end_rank") > F.col("before"))).drop("n")
    rank = F.col("rank") + F.col("before")
    nth = rank - F.col("first_rank")
    placed = pieces.join(ranges, ["length", "part"]).filter((rank >= F.col("first_rank")) & (rank < F.col("end_rank")))
    return placed.select(*[c for c in pieces.columns if c not in ("part", "rank")],
                         (F.col("first_sequence") + F.floor(nth / F.col("copies"))).cast("bigint").alias("sequence_id"),
                         (F.col("base") + (nth % F.col("copies")) * F.col("length")).alias("offset"))
