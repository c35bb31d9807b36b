"""The text operators applied to the tables of one data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetrix.llm import (
    contamination, divergence, language, mixing, neardup, outliers, packing, quality, repeats, scoring, substrings, tokenfiles)
from telemetrix.llm.tables import learns_from
from telemetrix.session import new_output_path
from telemetrix.sources.tables import read_table


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document scored by trees that learned from two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    learn = learns_from(F.col("doc_id"), 3, 1)
    trees = quality.train_quality_model(docs, read_table(spark, data_dir, "labels").where(learn))
    return quality.score_quality(docs, trees).select(
        "doc_id", (~learn).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text statistics and whether fixed rules and group outliers keep it."""
    return outliers.quality_rules(read_table(spark, data_dir, "documents"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    learn = learns_from(F.col("doc_id"), 4, 2)
    parser = language.train_parser(docs.where(learn))
    return language.identify_language(docs, parser).select(
        "doc_id", (~learn).alias("held_out"), "lang_pred", "score")


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one already holds."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a weighted mix of all sources takes."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near copies, by word pairs."""
    return neardup.near_duplicates(read_table(spark, data_dir, "documents"), shingle_size=2)


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words that lie inside passages of the benchmark, and the items concerned."""
    found = contamination.contamination(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def token_files(spark: SparkSession, data_dir: str, tokenizer: str = "word_bpe_49k.json", end_id: int = 2) -> DataFrame:
    """Every document's place and checksum in freshly written token-id files.

    `tokenizer` is a file in the folder that TOKENIZER_DIR names.
    """
    files = tokenfiles.write_token_files(
        read_table(spark, data_dir, "documents"), new_output_path(spark, "token-files"),
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer), end_id)
    return tokenfiles.read_token_files(files, with_ids=False)


def language_model_scores(spark: SparkSession, data_dir: str, tokenizer: str = "word_bpe_49k.json",
                          end_id: int = 49407) -> DataFrame:
    """Every document's probability under a model that learned from nine tenths of them.

    `tokenizer` is a file in the folder that TOKENIZER_DIR names.
    """
    docs = read_table(spark, data_dir, "documents").withColumn("learn", learns_from(F.col("doc_id"), 10, 0))
    scores = scoring.score_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], tokenizer), end_id)
    return scores.select("doc_id", (~learns_from(F.col("doc_id"), 10, 0)).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest of every document after all 400-byte strings found twice are cut out."""
    left = substrings.remove_repeated_strings(read_table(spark, data_dir, "documents"))
    return left.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str = "word_bpe_49k.json", end_id: int = 1) -> DataFrame:
    """Place and checksum of every document's token ids in training sequences of 4096 tokens.

    `tokenizer` is a file in the folder that TOKENIZER_DIR names.
    """
    pieces = packing.token_pieces(
        read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], tokenizer), end_id)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).drop("row")


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the vocabularies of each language's sources lie apart, and what each overuses."""
    return divergence.source_divergence(read_table(spark, data_dir, "documents"))
