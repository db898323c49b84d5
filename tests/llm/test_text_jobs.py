"""Text operators against brute force, public tokenizers and made-up odd rows."""

from __future__ import annotations

import collections
import math
import os
import random
import re
import time

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tidewater.llm import language, language_model, packing, quality_views, quality_votes, secrets, sentence_pieces, url_filter
from tidewater.llm.shingle_join import shingle_join
from tidewater.llm.vector_forest import similar_vectors
from tidewater.llm.words import words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
rng = random.Random(5)
SYLLABLES = {"en": "th er on an re he in ed nd ha".split(), "fr": "é ou ai en eau è qu la ç tre".split()}


def text(lang="en", words=60):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


ODD = [None, "", "  \n\t ", "one", "One", "two words", "a b c", "x " * 5000, "Ünï cödé 日本語 \U0001F600", "the the the the the the"]
BASE = text(words=120)
NEAR = [BASE.rsplit(" ", k)[0] + " end" * (k > 0) for k in range(12)] + [BASE, BASE.upper()]
TEXTS = [*ODD, *NEAR, *(text() for _ in range(30)), text(words=9000)]


def test_shingle_join_equals_all_pairs(make_docs):
    sets = []
    for t in TEXTS:
        w = WORD.findall((t or "").lower())
        sets.append({tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    links = [[j for j, b in enumerate(sets) if j != i and a and b and 100 * len(a & b) >= 85 * len(a | b)] for i, a in enumerate(sets)]
    root = list(range(len(sets)))
    for _ in sets:
        root = [min([root[i], *(root[j] for j in near)]) for i, near in enumerate(links)]
    got = {r["doc_id"]: (r["n_shingles"], r["n_links"], r["component_id"]) for r in shingle_join(make_docs(TEXTS), 4, 85).collect()}
    assert got == {i: (len(sets[i]), len(links[i]), root[i]) for i in range(len(sets))}
    assert shingle_join(make_docs([]), 4, 85).count() == 0


def test_sequences_hold_the_tokenizers_ids(make_docs):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.pack(packing.token_pieces(make_docs(TEXTS), path, 1, 512), 512).orderBy("sequence_id", "offset").collect()
    ids, filled = collections.defaultdict(dict), collections.Counter()
    for r in rows:
        assert r["offset"] == filled[r["sequence_id"]] and r["start"] == 512 * r["piece"]
        filled[r["sequence_id"]] += r["length"]
        ids[r["doc_id"]][r["piece"]] = np.frombuffer(r["ids"], "<u4").tolist()
    tokenizer = Tokenizer.from_file(path)
    for i, t in enumerate(TEXTS):
        assert [x for k in sorted(ids[i]) for x in ids[i][k]] == tokenizer.encode(t or "", add_special_tokens=False).ids + [1]
    assert max(filled.values()) <= 512 and len(filled) <= -(-sum(filled.values()) // 512) + 1


def test_pieces_equal_sentencepiece_and_decode_back(make_docs):
    from sentencepiece import SentencePieceProcessor
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = sentence_pieces.encode_texts(make_docs(TEXTS + ["y" * 900]), path, ["doc_id", "text"])
    sp = SentencePieceProcessor(model_file=path)
    for r in encoded.collect():
        assert r["ids"] == (None if r["text"] is None else sp.encode(r["text"]))
    assert all(r["text"] == r["decoded"] for r in sentence_pieces.decode_ids(encoded, path, ["text"]).collect())


def test_model_scores_beat_word_frequencies_on_unseen_texts(make_docs):
    texts = TEXTS + [text(lang, 150) for lang in ("en", "fr") * 60]
    docs = make_docs(texts).withColumn("learn", F.col("doc_id") % 5 != 0)
    rows = {r["doc_id"]: r for r in language_model.score_texts(docs, "learn").collect()}
    tokens = [[w.lower() if w.isascii() else w for w in WORD.findall(t or "")] + [None] for t in texts]
    seen = collections.Counter(w for i, t in enumerate(tokens) if i % 5 for w in t)
    total = math.log10(sum(seen.values()) + 0.1 * (len(seen) + 1))
    for i, t in enumerate(tokens):
        if "Ünï" in (texts[i] or ""):
            continue  # only A-Z are lowered there
        assert (rows[i]["n_tokens"], rows[i]["n_known"]) == (len(t), sum(w in seen for w in t))
        assert math.isclose(rows[i]["base_score"], sum(math.log10(seen[w] + 0.1) - total for w in t), rel_tol=1e-9)
    unseen = [rows[i] for i in range(len(ODD) + len(NEAR), len(texts)) if i % 5 == 0]
    assert sum(r["score"] for r in unseen) > sum(r["base_score"] for r in unseen)


def test_class_weights_learn_from_every_text(make_docs):
    texts = [f"left{i} right{i}" for i in range(8000)]
    model = language_model.learn_classes(make_docs(texts))
    w = next(words(pa.array(texts)))
    row, hashed, _ = language_model.tokens(w)
    assert len(row) == 3 * len(texts)
    for context in language_model._features(row, hashed):
        assert model.weights[context].any(1).all()


def test_languages_of_unseen_texts(make_docs):
    langs = ["en", "fr"] * 60
    model = language.learn_languages(make_docs([text(x) for x in langs], langs))
    docs = make_docs([*ODD[:3], "123 !", *(text(x) for x in langs[:40])], [None] * 4 + langs[:40])
    rows = sorted(language.identify_language(docs, model, ["doc_id", "lang", "score"]).toPandas().to_numpy().tolist())
    assert [r[3:] for r in rows[:4]] == [["und", 0.0]] * 4
    assert all(r[1] == r[3] for r in rows[4:])
    nothing = language.learn_languages(make_docs([]))
    assert {r["lang_pred"] for r in language.identify_language(docs, nothing, ["doc_id"]).collect()} == {"und"}


def test_co_trained_views_tell_junk_from_prose(make_docs):
    texts = [text() if i % 3 else "BUY!! " * 50 + text(words=5).upper() for i in range(150)]
    docs = make_docs(texts).withColumn("good", (F.col("doc_id") % 3 != 0).cast("int"))
    model = quality_views.learn_quality(docs, docs.filter("doc_id < 90").select("doc_id", "good"))
    rows = quality_views.score_quality(docs.filter("doc_id >= 90"), model, ["doc_id"]).collect()
    assert all((r["score"] > 0.5) == (r["doc_id"] % 3 != 0) for r in rows)
    assert quality_views.score_quality(make_docs(ODD), model, ["doc_id"]).count() == len(ODD)


def test_repeated_windows_by_brute_force(make_docs):
    texts = [*TEXTS, "a b c d e f a b c d e g\nsame line\nsame line\n\n"]
    rows = {r["doc_id"]: r for r in quality_votes.vote_quality(make_docs(texts)).collect()}
    for i, t in enumerate(texts):
        w = WORD.findall(t or "")
        count = collections.Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))
        held = {j for k in range(len(w) - 4) if count[tuple(w[k:k + 5])] > 1 for j in range(k, k + 5)}
        lines = [x for x in (t or "").split("\n") if WORD.search(x)]
        assert (rows[i]["n_words"], rows[i]["n_repeat_words"], rows[i]["n_dup_lines"]) == (len(w), len(held), len(lines) - len(set(lines)))


def test_weak_parts_are_reported_only_together(make_docs):
    # made-up credentials
    parts = ["username: bob", "pwd: x9k2", "host: db.example.org"]
    texts = [None, "", " ".join(parts), " ".join(parts[:2]), parts[0] + " word" * 200 + " ".join(parts[1:]),
             "Password = abc123 token:short AKIA" + "Z" * 16 + " " + "0a" * 12]
    found = {r["doc_id"]: [(s["kind"], s["start"]) for s in r["spans"]] for r in secrets.find_secrets(make_docs(texts)).collect()}
    assert [k for k, _ in found[2]] == ["identifier", "credential", "endpoint"]
    assert found[0] == found[1] == found[3] == found[4] == []
    assert [k for k, _ in found[5]] == ["assign", "access", "hex"]
    clean = {r["doc_id"]: r["text"] for r in secrets.redact_secrets(make_docs(texts)).collect()}
    assert clean[0] is None and clean[3] == texts[3] and clean[2] == "[identifier] [credential] [endpoint]"


def test_all_weak_parts_in_scope_are_reported(make_docs):
    # made-up credentials
    weak = "user: bob pwd: x9k2 key: q7z1 host: db.example.org server: db2.example.org"
    docs = make_docs([weak, 'token = "' + "0a" * 12 + '" ' + weak])
    hidden = "[identifier] [credential] [credential] [endpoint] [endpoint]"
    assert [r["text"] for r in secrets.redact_secrets(docs).orderBy("doc_id").collect()] == [hidden, '[assign]" ' + hidden]


def test_short_and_symbol_values_of_common_secret_words(make_docs):
    # made-up credentials
    parts = ["password: ab12", "password: p@ssw0rd!", "passwd=ab12", "secret: ab12", "token: a!b2", "api_key: ab12",
             "credentials: password: ab12", "password: hunter22!x"]
    docs = make_docs([f"user: bob {part} host: db.example.org" for part in parts])
    clean = [r["text"] for r in secrets.redact_secrets(docs).orderBy("doc_id").collect()]
    assert clean == ["[identifier] [credential] [endpoint]"] * 7 + ["[identifier] [assign] [endpoint]"]


def test_urls_by_rule_and_by_model(spark):
    rules = [("net/", "block"), ("example.net/en/", "allow"), ("org/fr/", "allow")]
    urls = [None, "no scheme", "http://A.Example.NET/en/1?x", "http://b.net/en/1", "http://xexample.net/en/", "http://c.org/fr#t", "http://c.org/fr/"]
    df = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    got = [tuple(r)[1:5] for r in url_filter.judge_urls(df, rules).orderBy("page_id").collect()]
    assert got[:2] == [("", "", None, got[0][3])] * 2
    assert got[2:5] == [("a.example.net", "/en/1", "example.net/en/", "allow"), ("b.net", "/en/1", "net/", "block"),
                        ("xexample.net", "/en/", "net/", "block")]
    assert [g[:3] for g in got[5:]] == [("c.org", "/fr", None), ("c.org", "/fr/", "org/fr/")]
    assert url_filter.judge_urls(df.limit(0), rules).count() == 0


def test_vector_links_equal_all_pairs(spark):
    g = np.random.default_rng(2)
    x = g.normal(size=(1500, 16))
    x[200:900] = x[0] + 0.08 * g.normal(size=(700, 16))
    x[900:1000] = x[100:200]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [
        (2000, None), (2001, []), (2002, [0.0] * 16), (2003, [float("nan")] * 16), (2004, [None] * 16), (2005, [1.0, 2.0]), (2006, [2.0, 4.0])]
    got = {r["vec_id"]: r for r in similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 0.95).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    found = np.array([got[i]["n_links"] for i in range(1500)])
    assert (found <= links).all() and found.sum() >= 0.99 * links.sum()
    assert [got[i]["n_links"] for i in range(2000, 2007)] == [0] * 5 + [1, 1] and got[2006]["component_id"] == 2005


def test_numbers_are_no_letters(make_docs):
    model = language.learn_languages(make_docs([text("en"), text("fr")] * 8, ["en", "fr"] * 8))
    docs = make_docs(["²", "½ 3", "_", "x²"])
    assert [r["lang_pred"] == "und" for r in language.identify_language(docs, model, ["doc_id"]).orderBy("doc_id").collect()] == [True] * 3 + [False]


def test_models_learn_from_copies_of_one_text(spark, make_docs):
    copies = make_docs(["only one text"] * 20000)
    same_row = spark.createDataFrame([(1, "only one text", "en")], "doc_id long, text string, lang string").join(spark.range(20000).select(), how="cross")
    for docs in (copies, same_row):
        model = language.learn_languages(docs)
        assert language.identify_language(docs.limit(1), model, ["doc_id"]).first()["lang_pred"] == "en"
    both = make_docs([text("en"), "BUY NOW"] * 5000 + ["only one text"] * 20000)
    labels = both.filter("doc_id < 10000").select("doc_id", ((F.col("doc_id") + 1) % 2).cast("int").alias("good"))
    scores = quality_views.score_quality(both.limit(2), quality_views.learn_quality(both, labels), ["doc_id"]).orderBy("doc_id").collect()
    assert scores[0]["score"] > 0.5 > scores[1]["score"]


def test_long_texts_with_a_scheme_take_linear_time(make_docs):
    # made-up text: a million signs that might begin a URL's scheme
    long = "a+" * 500_000 + " see://x user: bob pwd: x9k2 host: db.example.org"
    start = time.time()
    spans = secrets.linked_spans(long, [])
    assert time.time() - start < 20 and [s[2] for s in spans] == [5, 3, 4, 5]
    assert secrets._urls("_http://a b+ftp://c 1x://d ://e h://") == [(10, 19, 5)]


def test_the_sign_for_a_space_is_encoded_like_the_library_does(make_docs):
    from sentencepiece import SentencePieceProcessor
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ["▁ ", "▁", " ▁a", "a▁ b", "▁▁ x▁", "a ▁\n▁ b"]
    sp = SentencePieceProcessor(model_file=path)
    assert [r["ids"] for r in sentence_pieces.encode_texts(make_docs(texts), path, ["doc_id"]).orderBy("doc_id").collect()] == sp.encode(texts)


def test_few_urls_are_enough_for_the_models(spark):
    rules = [("net/", "block"), ("org/", "allow")]
    urls = [f"http://casino{i}.net/win/{w}" for i, w in enumerate("abc")] + [f"http://library{i}.org/books/{w}" for i, w in enumerate("abc")]
    df = spark.createDataFrame(list(enumerate([*urls, "http://casino.com/win/", "http://library.com/books/"])), "page_id long, url string")
    assert [r["verdict"] for r in url_filter.judge_urls(df, rules).orderBy("page_id").collect()[-2:]] == ["block", "allow"]
