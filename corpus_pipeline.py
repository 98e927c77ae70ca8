"""Clean a document table step by step and encode what is left for training.

Each stage takes all documents that the stage before it kept. Its result is
written as Parquet under the shared checkpoint folder and read again, so a lost
executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.common import read
from encore.llm.decontaminate import find_benchmark_passages, is_contaminated
from encore.llm.secret_scan import find_secrets, without_secrets
from encore.llm.sentence_pieces import encode_pieces
from encore.llm.simhash import keep_one_of_each_group
from encore.llm.toxicity import fit_toxicity, score_toxicity
from encore.session import scratch_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are probably not toxic."""
    scored = score_toxicity(docs, fit_toxicity(docs, read(spark, tables_dir, "labels")))
    return scored.where(F.col("toxicity.score") < 0.5).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document of the smallest id of every near-duplicate group."""
    return keep_one_of_each_group(docs, shingle=3, distance=2).select(*COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in benchmark items."""
    found = find_benchmark_passages(docs, read(spark, tables_dir, "benchmark")).where(is_contaminated())
    found = found.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    return docs.join(found, docs["doc_id"].eqNullSafe(found["_id"]) & (F.xxhash64(docs["text"]) == found["_hash"]),
                     "left_anti").select(*COLUMNS)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mark and their lengths brought up to date."""
    masked = find_secrets(docs).withColumn("text", without_secrets(F.col("text"), F.col("secrets")))
    return masked.withColumn("n_chars", F.when(F.size("secrets") > 0, F.length("text").cast("bigint"))
                             .otherwise(F.col("n_chars"))).select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training rows: id, language, source and SentencePiece ids (model folder: ``TOKENIZER_DIR``)."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_pieces(docs.select("doc_id", "lang", "source", "text"), model)
    return encoded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("sentence pieces", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a dataset folder; returns the encoded documents."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
