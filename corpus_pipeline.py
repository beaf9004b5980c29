"""Corpus preparation from raw documents to token ids, as a list of stages.

Each stage takes ``(spark, docs, base_dir)`` and returns a DataFrame; every stage works on what the
stage before it kept. All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evoforest.llm import decontamination, quality, sentencepieces, simhash, substrings
from evoforest.session import new_output_dir, read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.keep_good(docs, read_table(spark, base_dir, "labels")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs, shingle_words=3, max_bits=2).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut the passages that an earlier document has; ``n_chars`` follows the remaining text."""
    rest = substrings.remove_repeated_passages(docs)
    return rest.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long"))
                           .otherwise(F.col("n_chars"))).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that contain an item of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, base_dir, "benchmark")).select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Add the SentencePiece ids of each text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentencepieces.encode_pieces(docs, sentencepieces.read_model(path))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, writing each stage's result before the next."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        path = new_output_dir(spark, f"corpus-{name}")
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
