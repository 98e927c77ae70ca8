"""Ready-made corpus jobs over a dataset folder with ``documents``, ``pages``, ``benchmark`` and ``labels``.

Each takes the session and the folder, works on whole tables and returns one
row for each document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.common import hex_sha256, read
from encore.llm.context_mixing import fit_mixture, score_texts
from encore.llm.decontaminate import find_benchmark_passages, is_contaminated
from encore.llm.labelled import held_out
from encore.llm.quality_classifier import fit_quality, grade_texts
from encore.llm.quality_rules import judge_quality
from encore.llm.secret_scan import FORMS, find_secrets, list_spans
from encore.llm.sentence_pieces import decode_pieces, encode_pieces
from encore.llm.simhash import near_duplicates
from encore.llm.substring_dedup import remove_repeated_passages
from encore.llm.suffix_dedup import remove_repeated_bytes
from encore.llm.toxicity import fit_toxicity, score_toxicity
from encore.llm.url_rules import judge_urls

URL_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
             ("block", "net", "/es/"), ("block", "net", "/fr/")]


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the 50-byte strings that earlier documents hold."""
    out = remove_repeated_bytes(read(spark, tables_dir, "documents"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", hex_sha256(F.col("kept")).alias("kept_sha256"))


def quality_by_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures and whether a document is good enough, by rules whose reliability is estimated from their votes."""
    judged = judge_quality(read(spark, tables_dir, "documents"), keep=["doc_id"])
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & F.col("good")).alias("kept"), "good_probability")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which host and path rule holds for each page, and whether the page is allowed."""
    return judge_urls(read(spark, tables_dir, "pages").select("page_id", "url"), URL_RULES).drop("url")


def graded_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of each document, and whether it probably is more than junk.

    Labels give three grades: 0 junk, 1 sound but toxic, 2 sound.
    """
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    graded = grade_texts(docs, fit_quality(docs, read(spark, tables_dir, "labels"), grade, 3))
    return graded.select("doc_id", held_out("doc_id").alias("held_out"), "expected_grade",
                         F.col("wanted_probability").alias("sound_probability"), (F.col("wanted_probability") >= 0.5).alias("kept"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the 20-word passages that start earlier in the corpus."""
    out = remove_repeated_passages(read(spark, tables_dir, "documents"))
    return out.select("doc_id", "n_words", "n_removed", hex_sha256(F.col("kept")).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the smallest id of its near-duplicate component."""
    found = near_duplicates(read(spark, tables_dir, "documents"), shingle=3, distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many secrets of each known form a document holds, and where all of its secrets stand."""
    found = find_secrets(read(spark, tables_dir, "documents"), keep=["doc_id"])
    known = F.filter("secrets", lambda s: s["kind"].isin(*FORMS))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, F.lit(kind).eqNullSafe)).cast("bigint").alias(f"n_{kind}") for kind in FORMS]
    return found.select("doc_id", *counts, hex_sha256(list_spans(known)).alias("base_sha256"), list_spans(F.col("secrets")).alias("spans"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, which items, and whether that is too much."""
    found = find_benchmark_passages(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        hex_sha256(F.array_join("items", ",")).alias("items_sha256"), is_contaminated().alias("contaminated"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that a document is toxic, learned from the labels of four fifths of the documents."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, fit_toxicity(docs, read(spark, tables_dir, "labels")))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), F.col("toxicity.score").alias("score"),
                         (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
                         F.size("toxicity.passages").alias("n_passages"))


def sentence_piece_ids(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text decoded from them.

    ``model`` defaults to ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_pieces(read(spark, tables_dir, "documents").select("doc_id", "text"), model).drop("text")
    decoded = decode_pieces(encoded, model)
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          hex_sha256(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
                          hex_sha256(F.col("decoded").cast("binary")).alias("decoded_sha256"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of each document by word counts and by context mixing, learned from nine tenths of the documents."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_mixture(docs.where(~held_out("doc_id", 10)))
    return score_texts(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out("doc_id", 10).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score", "score", "bits_per_byte")
