"""Ready jobs of the corpus tools, each a function ``(spark, base_dir) -> DataFrame``.

Tokenizer files are looked for in the folder that the environment variable TOKENIZER_DIR names,
unless a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


from evoforest.llm import (decontamination, neighbours, page_text, phrases, quality, quality_rules, sentencepieces,
                           simhash, substrings, suffixes, tokens)
from evoforest.session import new_output_dir, read_table


def _tokenizer_file(path: str | None, name: str) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def sentencepiece_round_trip(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Encode every document and decode the ids again: ``doc_id``, ``n_pieces``, ``piece_ids``, ``text``."""
    model = sentencepieces.read_model(_tokenizer_file(model_path, "piece_bpe_32k.model"))
    return sentencepieces.decode_pieces(
        sentencepieces.encode_pieces(read_table(spark, base_dir, "documents").select("doc_id", "text"), model), model)


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and how much of it they hold."""
    return decontamination.find_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document has."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return substrings.remove_repeated_passages(docs)


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels that are not held out."""
    return quality.score_quality(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def token_files(spark: SparkSession, base_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents as token files and summarise what is read back from them."""
    path = new_output_dir(spark, "token-files")
    tokens.write_token_files(read_table(spark, base_dir, "documents"),
                             tokens.read_tokenizer(_tokenizer_file(tokenizer_path, "byte_bpe_50k.json")), path)
    return tokens.summarise_token_files(spark, path)


def context_limits(spark: SparkSession, base_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """How many documents and tokens every context limit keeps."""
    tokenizer = tokens.read_tokenizer(_tokenizer_file(tokenizer_path, "byte_bpe_50k.json"))
    return tokens.context_limits(tokens.token_lengths(read_table(spark, base_dir, "documents"), tokenizer))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(read_table(spark, base_dir, "documents"), shingle_words=3, max_bits=2)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract_text(read_table(spark, base_dir, "pages"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest neighbours found for every hundredth embedding."""
    return neighbours.nearest(read_table(spark, base_dir, "embeddings"), "vec_id % 100 = 0")


def phrase_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(read_table(spark, base_dir, "documents"))


def rule_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the quality rules count in every document, and whether they keep it."""
    docs = read_table(spark, base_dir, "documents")
    return quality_rules.apply_rules(docs, quality_rules.language_references(docs))


def repeated_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document how much an earlier document has too, in strings of 50 bytes, and a digest of the rest."""
    return suffixes.remove_repeated_strings(read_table(spark, base_dir, "documents"), length=50).select(
        "doc_id", "n_bytes", F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["begin"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
