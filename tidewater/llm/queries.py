"""Corpus jobs over whole tables, ready to run: ``job(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import language, language_model, merkle, packing, quality_views, quality_votes, secrets, sentence_pieces, url_filter
from tidewater.llm.lexical import rank_documents
from tidewater.llm.shingle_join import shingle_join
from tidewater.llm.source_mix import mix_sources
from tidewater.llm.tables import fold
from tidewater.llm.vector_forest import similar_vectors

SEQUENCE_TOKENS = 4096
END_ID = 1


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every embedding: cosine of 0.95 or more."""
    return similar_vectors(_table(spark, tables_dir, "embeddings"), 0.95)


URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page: by the longest rule that fits its URL, else by the character model."""
    return url_filter.judge_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; held_out marks the rest."""
    docs = _table(spark, tables_dir, "documents").withColumn("held_out", fold(F.col("doc_id"), 4) == 2)
    model = language.learn_languages(docs.filter(~F.col("held_out")))
    return language.identify_language(docs, model, ["doc_id", "held_out"])


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and the text that they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = sentence_pieces.encode_texts(_table(spark, tables_dir, "documents"), model, ["doc_id"])
    return sentence_pieces.decode_ids(encoded, model, ["doc_id", "ids"])


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under a language model learned from nine tenths of them."""
    docs = _table(spark, tables_dir, "documents").withColumn("learn", fold(F.col("doc_id"), 10) != 0)
    scored = language_model.score_texts(docs, "learn")
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is good, learned from the labels; a fifth of the documents is held out."""
    docs = _table(spark, tables_dir, "documents").withColumn("held_out", fold(F.col("doc_id"), 5) == 0)
    model = quality_model(docs.filter(~F.col("held_out")), _table(spark, tables_dir, "labels"))
    scored = quality_views.score_quality(docs, model, ["doc_id", "held_out"])
    return scored.withColumn("kept", F.col("score") >= 0.5)


def quality_model(docs: DataFrame, labels: DataFrame) -> quality_views.QualityModel:
    """Quality views learned from the documents that ``labels`` (doc_id, quality 0/1) covers, and the others."""
    return quality_views.learn_quality(docs, labels.groupBy("doc_id").agg(F.min("quality").alias("good")))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as token pieces, packed into as few training sequences as possible.

    The token ids themselves are left out here; their checksum stands for them.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(_table(spark, tables_dir, "documents"), tokenizer, END_ID, SEQUENCE_TOKENS)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS)


def document_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is kept.

    Documents of under ten words, or with over a fifth of their words in repeated passages, are
    dropped outright; the vote of the quality rules decides on the others.
    """
    voted = quality_votes.vote_quality(_table(spark, tables_dir, "documents"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return voted.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        failed.alias("base_failed"), (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of the sure kinds, a checksum of their spans, and all spans."""
    found = secrets.find_secrets(_table(spark, tables_dir, "documents"))
    sure = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    kinds = F.transform("spans", lambda s: s["kind"])
    count = [(F.size("spans") - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{k}")
             for k in ("assign", "access", "hex")]
    return found.select("doc_id", *count, F.sha2(secrets.joined_spans(sure).cast("binary"), 256).alias("base_sha256"),
                        secrets.joined_spans(F.col("spans")).alias("spans"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every document: four-word shingles, Jaccard similarity of 0.85 or more."""
    return shingle_join(_table(spark, tables_dir, "documents"), size=4, percent=85)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a training mix takes from every document: sources weigh 1, 2, 3 in turn and share as many words as there are."""
    return mix_sources(_table(spark, tables_dir, "documents"), [1, 2, 3])


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle proof of every document, and a drill that checks proofs against changed rows.

    In half of the documents, those whose id has an even checksum, the line breaks are taken out before the proof is checked; verified
    tells whether the row still leads to the root.
    """
    docs = _table(spark, tables_dir, "documents")
    other = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changed = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "source", merkle.leaf_digest([*other, F.col("text")]).alias("leaf"),
                         merkle.leaf_digest([*other, changed]).alias("claimed"))
    proved = merkle.prove_rows(leaves)
    siblings = F.array_join(F.transform("proof", lambda s: merkle.hexed(F.concat(s["left"], s["right"]))), "")
    folded = proved.withColumn("folded", merkle.fold_proof(F.col("claimed"), F.col("proof")))
    return folded.select("doc_id", *[merkle.hexed(F.col(c)).alias(c) for c in ("leaf", "subroot", "root")],
                         F.sha2(siblings.cast("binary"), 256).alias("proof_sha256"),
                         merkle.hexed(F.col("folded")).alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified"))
