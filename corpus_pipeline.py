"""From raw documents to token files: filter, deduplicate, decontaminate, mix, encode.

Each stage takes what the one before kept. `run` writes every stage's result to
the cluster's shared folder and hands it on from there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetrix.llm.contamination import contamination
from telemetrix.llm.mixing import mix_sources
from telemetrix.llm.neardup import near_duplicates
from telemetrix.llm.quality import keep_good, train_quality_model
from telemetrix.llm.tables import stored
from telemetrix.llm.tokenfiles import read_token_files, write_token_files
from telemetrix.session import new_output_path
from telemetrix.sources.tables import read_table

TOKENIZER, END_ID = "word_bpe_49k.json", 49407


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """`docs` with a number that no two rows share, and the name of its column.

    The result is stored, so that the numbers stay the same.
    """
    name = "row_number"
    while name in [c.lower() for c in docs.columns]:
        name = f"_{name}"
    return stored(docs.withColumn(name, F.monotonically_increasing_id()), "numbered-documents"), name


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier, trained on the labelled ones, takes for good."""
    return keep_good(docs, train_quality_model(docs, read_table(spark, sf_dir, "labels")))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every group of near copies.

    Rows are told apart by number, so that those without an id are compared
    too and rows that repeat a document are copies of it.
    """
    rows, number = numbered(docs)
    groups = near_duplicates(rows.select(F.col(number).alias("doc_id"), "text")).select(
        F.col("doc_id").alias("row"), "component_id")
    ids = rows.select(F.col(number).alias("row"), "doc_id")
    first = ids.join(groups, "row").groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first")).select("first.row")
    return rows.join(first, rows[number] == first.row, "left_semi").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark.

    Texts are named by their digest, so that missing and repeated ids don't matter.
    """
    leaks = contamination(docs.select(F.sha2("text", 256).alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark")).where(
        "contaminated").select(F.col("doc_id").alias("leak")).distinct()
    return docs.join(leaks, F.sha2(docs.text, 256) == leaks.leak, "left_anti")


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    rows, number = numbered(docs)
    copies = mix_sources(rows, row_key=number).where("copies > 0")
    taken = copies.select(number, F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).select(number)
    return rows.join(taken, number).select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place, length and checksum of every document in the token files written from `docs`."""
    files = write_token_files(docs, new_output_path(spark, "corpus-tokens"),
                              os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), END_ID)
    return read_token_files(files, with_ids=False)


STAGES = [
    ("quality", good_quality),
    ("near duplicates", one_of_each),
    ("decontamination", without_benchmark),
    ("mixing", mixed),
    ("token files", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the `documents` table of `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
