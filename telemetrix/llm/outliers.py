"""Quality rules by robust multivariate outliers.

Each document becomes a short vector of transformed text statistics. Documents
of one language and source form a group, and the minimum covariance determinant
of the group (the centre and spread of its most concentrated part) says how far
each document lies from what is usual there.

Every step is an aggregate over all documents: concentration steps alternate
between the distance within which a fixed share of the group lies and the mean
and covariance of the documents inside it. No group is gathered in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from telemetrix.llm.tables import stored, total
from telemetrix.llm.textbytes import (
    IS_WORD_BYTE, mix, prefix_hashes, shingles, slices, stretch_hashes)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
IS_SYMBOL = np.zeros(256, dtype=bool)
IS_SYMBOL[list(SYMBOLS)] = True

#: Chi-square quantiles for the four statistics: the median, and 1 - 1e-4.
CHI2_MEDIAN, CHI2_CUTOFF = 3.357, 23.51
#: Least standard deviation of each transformed statistic, so that a statistic
#: which is nearly always 0 doesn't make every other value an outlier.
LEAST_SPREAD = (0.08, 0.04, 0.12, 0.7)
SIZE = len(LEAST_SPREAD)

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Which entries occur more than once."""
    _, back, count = np.unique(keys, return_inverse=True, return_counts=True)
    return count[back] > 1


def _count_batch(column: pa.Array) -> list[np.ndarray]:
    parts = []
    for texts in slices(column):
        n, data = len(texts), texts.data
        in_word = IS_WORD_BYTE[data]
        sums = prefix_hashes(data)
        starts, ends, owner = texts.pieces(in_word)
        hashes = stretch_hashes(sums, starts, ends)

        windows, first = shingles(hashes, owner, REPEAT_WINDOW)
        again = first[_repeats(windows + mix(owner[first]))] if len(first) else first
        edges = np.zeros(len(hashes) + 1, np.int64)
        np.add.at(edges, again, 1)
        np.add.at(edges, again + REPEAT_WINDOW, -1)
        repeated = np.cumsum(edges[:-1]) > 0

        line_start, line_end, line_owner = texts.pieces(data != 10)
        seen = np.concatenate(([0], np.cumsum(in_word)))
        full = seen[line_end] > seen[line_start]
        line_owner = line_owner[full]
        keys = stretch_hashes(sums, line_start[full], line_end[full]) + mix(line_owner)
        distinct = line_owner[np.unique(keys, return_index=True)[1]]

        parts.append([
            np.bincount(owner, minlength=n),
            texts.per_text(in_word & ((data & 0xC0) != 0x80)),
            texts.per_text(IS_SYMBOL[data]),
            np.bincount(line_owner, minlength=n) - np.bincount(distinct, minlength=n),
            np.bincount(owner[repeated], minlength=n),
        ])
    return [np.concatenate(x) for x in zip(*parts)] if parts else [np.zeros(0, np.int64)] * len(STATISTICS)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts over every whole text, beside its `doc_id`, `lang` and `source`.

    `n_words` white-space separated words, `word_chars` characters in them,
    `n_symbols` markup characters, `n_dup_lines` lines equal to an earlier line
    of the text, `n_repeat_words` words inside an 8-word run that the text
    holds more than once. A null or empty text counts 0 throughout.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = _count_batch(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("doc_id", "lang", "source")] + [pa.array(x, pa.int64()) for x in counts],
                names=["doc_id", "lang", "source", *STATISTICS])

    source = docs.select("doc_id", "lang", "source", "text")
    kinds = dict(source.dtypes)
    return source.mapInArrow(run, ", ".join(
        [f"{c} {kinds[c]}" for c in ("doc_id", "lang", "source")] + [f"{c} bigint" for c in STATISTICS]))


def _vector() -> list[Column]:
    """Transformed statistics, each about evenly spread at any length of text."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return [
        F.log((F.col("word_chars") + 50) / (F.col("n_words") + 10)),
        F.asin(F.sqrt(F.least(F.lit(1.0), F.col("n_symbols") / (F.col("word_chars") + 50)))),
        F.asin(F.sqrt(F.col("n_repeat_words") / words)),
        F.log1p(F.col("n_dup_lines")),
    ]


@F.pandas_udf(ArrayType(DoubleType()))
def _precision(covariance: pd.Series) -> pd.Series:
    """Inverse of each covariance matrix, with at least the stated spread on its diagonal."""
    floor = np.diag(np.square(LEAST_SPREAD))
    out = [np.linalg.inv(np.reshape(c, (SIZE, SIZE)) + floor).ravel() for c in covariance]
    return pd.Series(out, dtype=object)


def _distance() -> Column:
    """Squared Mahalanobis distance of columns x0.. from `centre` under `precision`."""
    off = [F.col(f"x{i}") - F.col("centre")[i] for i in range(SIZE)]
    return total([off[i] * off[j] * F.col("precision")[i * SIZE + j] for i in range(SIZE) for j in range(SIZE)])


def _centre_and_spread(inside: DataFrame) -> DataFrame:
    mean = [F.avg(f"x{i}") for i in range(SIZE)]
    spread = [F.covar_pop(f"x{i}", f"x{j}") for i in range(SIZE) for j in range(SIZE)]
    return inside.groupBy("part").agg(F.array(*mean).alias("centre"), F.array(*spread).alias("covariance")).select(
        "part", "centre", _precision("covariance").alias("precision"))


def robust_distances(vectors: DataFrame, core_share: float = 0.75, steps: int = 3) -> DataFrame:
    """`vectors` (columns `part`, x0, x1, ..) with `distance` from the robust centre of their part.

    Distances are squared and scaled so that their median in each part is that
    of a normal distribution.
    """
    middle = vectors.groupBy("part").agg(
        F.array(*[F.percentile_approx(f"x{i}", 0.5) for i in range(SIZE)]).alias("centre"))
    start = F.array(*[F.lit(0.0 if i != j else LEAST_SPREAD[i] ** -2) for i in range(SIZE) for j in range(SIZE)])
    model = stored(middle.withColumn("precision", start), "outlier-model")
    for _ in range(steps):
        measured = vectors.join(model, "part").withColumn("distance", _distance())
        core = measured.groupBy("part").agg(F.percentile_approx("distance", core_share).alias("reach"))
        inside = measured.join(stored(core, "outlier-core"), "part").where("distance <= reach")
        model = stored(_centre_and_spread(inside), "outlier-model")
    measured = vectors.join(model, "part").withColumn("distance", _distance())
    usual = stored(measured.groupBy("part").agg(F.percentile_approx("distance", 0.5).alias("usual")), "outlier-scale")
    return measured.join(usual, "part").withColumn(
        "distance", F.col("distance") / F.greatest(F.col("usual") / CHI2_MEDIAN, F.lit(1.0))).drop(
        "usual", "centre", "precision")


def quality_rules(docs: DataFrame, min_words: int = 20, max_repeat_percent: int = 30,
                  min_group: int = 100, cutoff: float = CHI2_CUTOFF) -> DataFrame:
    """Per document its statistics, whether the fixed rules fail it, and whether it is kept.

    The fixed rules fail a text of fewer than `min_words` words, or with more
    than `max_repeat_percent` percent of its words in repeated 8-word runs.
    Texts that pass are measured against their language and source; a source
    with fewer than `min_group` passing texts is measured together with all
    other small sources of its language. Null languages and sources are groups
    of their own. Columns other than `doc_id`, `lang`, `source` and `text` are
    ignored; repeated rows are judged alike; an empty table gives an empty one.
    """
    counts = text_statistics(docs).withColumn(
        "base_failed", (F.col("n_words") < min_words)
        | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    table = stored(counts.select("*", *[x.alias(f"x{i}") for i, x in enumerate(_vector())]), "text-statistics")
    whole = F.to_json(F.struct("lang", "source"))
    passing = table.where("not base_failed").withColumn("part", whole)
    large = stored(passing.groupBy("part").count().where(F.col("count") >= min_group)
                   .select("part", F.lit(True).alias("large")), "outlier-groups")
    vectors = passing.join(large, "part", "left").withColumn(
        "part", F.when(F.col("large"), F.col("part")).otherwise(F.to_json(F.struct("lang"))))
    judged = robust_distances(vectors.drop("large")).withColumn("kept", F.col("distance") <= cutoff)
    columns = ["doc_id", "lang", "source", *STATISTICS, "base_failed"]
    return judged.select(*columns, "distance", "kept").unionByName(
        table.where("base_failed").select(*columns, F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept")))
