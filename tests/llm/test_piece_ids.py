"""Token ids of repeated spans: little memory for each, and the same ids however a text is searched."""

from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np

from tidewater.llm.packing import _encoder
from tidewater.llm.piece_ids import PieceIds
from tidewater.llm.sentence_pieces import PieceModel
from tidewater.llm.words import span_hashes


def test_a_known_span_takes_few_bytes():
    body = np.frombuffer("".join(f"{i:06d}" for i in range(400_000)).encode(), np.uint8)
    start = np.arange(0, len(body), 6)
    hashed = span_hashes(body, start, start + 6)
    tracemalloc.start()
    known = PieceIds(lambda texts: (np.array(texts, np.uint32), np.ones(len(texts), np.int64)))
    for first in range(0, 400_000, 50_000):
        part = slice(first, first + 50_000)
        known.look_up(body, start[part], start[part] + 6, hashed[part])
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 50 * 400_000
    assert known.gather(*known.look_up(body, start, start + 6, hashed)).tolist() == list(range(400_000))


def test_texts_searched_side_by_side_have_the_ids_of_single_ones():
    # made-up texts, some with characters that no piece has
    rng = random.Random(3)
    texts = ["", *("".join(rng.choices("▁theinSTR.,*é日\U0001F600\x00", k=rng.randint(1, 40))) for _ in range(2000))]
    model = PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids, count = model.encode_all(texts)
    assert [x.tolist() for x in np.split(ids, np.cumsum(count)[:-1])] == [model.encode(t) for t in texts]


def test_spans_encoded_together_have_the_ids_of_single_ones():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, encode = Tokenizer.from_file(path), _encoder(path).encode
    # made-up spans, one alone without ids of its own; the last list has control characters like the one between joined spans
    plain = [f"{a}{i}{b}" for i in range(150) for a, b in (("don't", ",'s"), ("\u0301é", "日本"), ("<|endoftext|>", "..."))] + ["\u200b", "\x00"]
    for spans in ([], plain, [*plain, "a\x01b", "\x01", "\x01\x01"]):
        ids, count = encode(spans)
        assert [x.tolist() for x in np.split(ids, np.cumsum(count)[:-1])][:len(spans)] == [tokenizer.encode(s, add_special_tokens=False).ids for s in spans]
