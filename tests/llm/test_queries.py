"""The jobs over whole tables: what they derive from the operators, by brute force on small made-up tables."""

import hashlib
import os
import re
import struct
import zlib

import pytest
from tidewater.llm import queries

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
KINDS = [("assign", ASSIGN), ("access", re.compile(r"AKIA[A-Z0-9]+")), ("hex", re.compile(r"[0-9a-f]+"))]
WORDS = {"en": "the sea is wide and the ship sails with the wind over old water".split(),
         "fr": "la mer est grande et le navire va avec le vent sur une eau claire".split()}


def texts():
    # made-up prose and credentials
    out = [" ".join(WORDS[lang][(i * k + k) % 13] for k in range(20 + i)) for i in range(40) for lang in ("en", "fr")]
    return out + [None, "", "ünï password=hunter22 AKIA" + "Q" * 16 + " " + "0a" * 13 + " token: short", "a b " * 30, "BUY NOW!!! " * 40]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    docs = [(i, t, ("en", "fr")[i % 2], f"s{i % 3}", None if t is None else len(t)) for i, t in enumerate(texts())]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < 80), 0) for i in range(0, len(docs), 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def rows(df):
    return {r["doc_id"]: r for r in df.collect()}


def fold(i, parts):
    return zlib.crc32(str(i).encode()) % parts


def test_held_out_documents(spark, tables):
    languages, scores = rows(queries.document_languages(spark, tables)), rows(queries.document_scores(spark, tables))
    assert {i: r["held_out"] for i, r in languages.items()} == {i: fold(i, 4) == 2 for i in range(len(texts()))}
    assert {i: r["held_out"] for i, r in scores.items()} == {i: fold(i, 10) == 0 for i in range(len(texts()))}


def test_pieces_decode_to_the_text(spark, tables):
    assert [r["decoded"] for _, r in sorted(rows(queries.document_pieces(spark, tables)).items())] == texts()


def test_checksums_of_packed_ids(spark, tables):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    packed = rows(queries.packed_sequences(spark, tables))
    for i, t in enumerate(texts()):
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [1]
        assert (packed[i]["length"], packed[i]["ids_crc32"]) == (len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))


def test_sure_secrets(spark, tables):
    found = rows(queries.document_secrets(spark, tables))
    for i, t in enumerate(texts()):
        spans = [(m.start(), k, m.end()) for k, (_, pattern) in enumerate(KINDS) for m in pattern.finditer(t or "")
                 if (len(m[2]) >= 6 if k == 0 else m.end() - m.start() >= (0, 20, 24)[k])]
        listed = ",".join(f"{KINDS[k][0]}:{a}:{b}" for a, k, b in sorted(spans))
        assert found[i]["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert [found[i][f"n_{name}"] for name, _ in KINDS] == [sum(s[1] == k for s in spans) for k in range(3)]


def test_kept_documents_never_fail_the_basic_rules(spark, tables):
    votes, quality = rows(queries.document_votes(spark, tables)), rows(queries.document_quality(spark, tables))
    assert all(r["base_failed"] == (r["n_words"] < 10 or 100 * r["n_repeat_words"] > 20 * r["n_words"]) for r in votes.values())
    assert not any(r["kept"] and r["base_failed"] for r in votes.values())
    assert all(r["kept"] == (r["score"] >= 0.5) and r["held_out"] == (fold(i, 5) == 0) for i, r in quality.items())
