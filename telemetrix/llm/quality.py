"""Quality classifier: histogram gradient-boosted trees over document statistics.

Statistics are computed for every whole text in array passes. The trees are
grown on the driver from a bounded sample of labelled documents and flattened
into arrays, so that scoring a batch is a few NumPy look-ups per tree level.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetrix.llm.textbytes import (
    IS_WORD_BYTE, Texts, mix, prefix_hashes, shingles, slices, stretch_hashes)


def _byte_class(members: bytes) -> np.ndarray:
    out = np.zeros(256, dtype=bool)
    out[list(members)] = True
    return out


#: Kinds of characters whose share of a text is a feature.
BYTE_CLASSES = {
    "upper": _byte_class(bytes(range(65, 91))),
    "digit": _byte_class(b"0123456789"),
    "stop": _byte_class(b".!?"),
    "comma": _byte_class(b",;:"),
    "markup": _byte_class(b"#*$%&<>"),
    "bar": _byte_class(b"|"),
    "other_symbol": _byte_class(b"\"'()+-/=@[\\]^_`{}~"),
    "line_end": _byte_class(b"\n"),
    "beyond_ascii": _byte_class(bytes(range(192, 256))),
}
FEATURES = (*BYTE_CLASSES, "log_words", "word_length", "word_length_spread", "distinct_words", "same_as_previous",
            "repeated_triples", "repeated_lines", "longest_word", "most_common_word")


def _features(texts: Texts) -> np.ndarray:
    n, data = len(texts), texts.data
    size = np.maximum(np.diff(texts.offsets), 1)
    in_word = IS_WORD_BYTE[data]
    sums = prefix_hashes(data)
    starts, ends, owner = texts.pieces(in_word)
    hashes = stretch_hashes(sums, starts, ends)
    length = (ends - starts).astype(float)
    n_words = np.bincount(owner, minlength=n)
    per_word = np.maximum(n_words, 1)
    mean = np.bincount(owner, length, n) / per_word
    spread = np.sqrt(np.maximum(np.bincount(owner, length ** 2, n) / per_word - mean ** 2, 0))
    _, first, count = np.unique(hashes + mix(owner), return_index=True, return_counts=True)
    common, longest = np.zeros(n), np.zeros(n)
    np.maximum.at(common, owner[first], count)
    np.maximum.at(longest, owner, length)
    same = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    triples, at = shingles(hashes, owner, 3)
    distinct_triples = owner[at[np.unique(triples + mix(owner[at]), return_index=True)[1]]]
    n_triples = np.bincount(owner[at], minlength=n)
    line_start, line_end, line_owner = texts.pieces(data != 10)
    lines = stretch_hashes(sums, line_start, line_end) + mix(line_owner)
    distinct_lines = line_owner[np.unique(lines, return_index=True)[1]]
    n_lines = np.bincount(line_owner, minlength=n)
    return np.stack([
        *[texts.per_text(kind[data]) / size for kind in BYTE_CLASSES.values()],
        np.log1p(n_words), mean, spread,
        np.bincount(owner[first], minlength=n) / per_word,
        np.bincount(owner[1:][same], minlength=n) / per_word,
        1 - np.bincount(distinct_triples, minlength=n) / np.maximum(n_triples, 1),
        1 - np.bincount(distinct_lines, minlength=n) / np.maximum(n_lines, 1),
        np.log1p(longest), common / per_word,
    ], axis=1)


def text_features(column: pa.Array) -> np.ndarray:
    """One row of `FEATURES` per text; a null or empty text has no words and shares of 0."""
    parts = [_features(texts) for texts in slices(column)]
    return np.concatenate(parts) if parts else np.zeros((0, len(FEATURES)))


@dataclass
class Trees:
    """Complete binary trees, level by level: node k has children 2k+1 and 2k+2."""

    feature: np.ndarray  # (tree, inner node)
    threshold: np.ndarray  # go right above it
    value: np.ndarray  # (tree, leaf)
    start: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        raw = np.full(len(x), self.start)
        rows, inner = np.arange(len(x)), self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            while inner and len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            raw += value[node - inner]
        return 1 / (1 + np.exp(-raw))


def grow_trees(x: np.ndarray, y: np.ndarray, n_trees: int = 80, depth: int = 4, bins: int = 64,
               rate: float = 0.15, least_weight: float = 5.0, ridge: float = 1.0) -> Trees:
    """Boosted trees for 0/1 labels, splits chosen from histograms of binned features.

    With no rows, or one label only, the trees are empty and the score is the
    smoothed share of label 1.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    start, inner = float(np.log(share / (1 - share))), 2 ** depth - 1
    if len(np.unique(y)) < 2:
        n_trees = 0
    shape = (n_trees, inner)
    trees = Trees(np.zeros(shape, np.int64), np.full(shape, np.inf), np.zeros((n_trees, inner + 1)), start)
    if not n_trees:
        return trees
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, x.T)], axis=1)
    raw = np.full(len(y), start)
    for t in range(n_trees):
        p = 1 / (1 + np.exp(-raw))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            best = np.full(width, 1e-6)
            split_bin = np.full(width, bins, np.int64)
            for f, edge in enumerate(edges):
                if not len(edge):
                    continue
                cell = (node - first) * bins + binned[:, f]
                g = np.bincount(cell, gradient, width * bins).reshape(width, bins).cumsum(1)
                h = np.bincount(cell, weight, width * bins).reshape(width, bins).cumsum(1)
                gr, hr = g[:, -1:] - g, h[:, -1:] - h
                gain = g ** 2 / (h + ridge) + gr ** 2 / (hr + ridge) - g[:, -1:] ** 2 / (h[:, -1:] + ridge)
                gain[(h < least_weight) | (hr < least_weight)] = 0
                gain[:, len(edge):] = 0
                at = gain.argmax(1)
                better = np.flatnonzero(gain[np.arange(width), at] > best)
                best[better], split_bin[better] = gain[better, at[better]], at[better]
                trees.feature[t, first + better], trees.threshold[t, first + better] = f, edge[at[better]]
            went_right = binned[np.arange(len(y)), trees.feature[t, node]] > split_bin[node - first]
            node = 2 * node + 1 + went_right
        leaf = node - inner
        trees.value[t] = rate * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, weight, inner + 1) + ridge)
        raw += trees.value[t][leaf]
    return trees


def train_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> Trees:
    """Trees from at most `max_rows` documents with a 0/1 `quality` label in `labels`.

    The sample is the labelled ids with the least hash, whatever their order in
    the tables. Null labels and labels of unknown documents are not used.
    """
    picked = (labels.where("quality in (0, 1) and doc_id is not null")
              .select(F.col("doc_id").alias("labelled_id"), F.col("quality").cast("double").alias("label"))
              .orderBy(F.xxhash64("labelled_id"), "label").limit(max_rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = text_features(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(list(x), pa.list_(pa.float64()))],
                                             names=["label", "features"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(picked), F.col("doc_id") == F.col("labelled_id"))
            .select("label", "text").mapInArrow(run, "label double, features array<double>").collect())
    rows.sort()  # the same trees whatever order the tasks end in
    x = np.array([r.features for r in rows], dtype=float).reshape(len(rows), len(FEATURES))
    return grow_trees(x, np.array([r.label for r in rows]))


def score_quality(docs: DataFrame, trees: Trees) -> DataFrame:
    """`doc_id` and `score`, the probability that a text is good, for every row of `docs`.

    Scores depend on the text alone: null and empty texts get one too, equal
    texts get equal scores. Other columns are ignored; an empty table gives an
    empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.scores(text_features(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    source = docs.select("doc_id", "text")
    return source.mapInArrow(run, f"doc_id {dict(source.dtypes)['doc_id']}, score double")


def keep_good(docs: DataFrame, trees: Trees, least_score: float = 0.5) -> DataFrame:
    """The rows of `docs`, all columns as they are, whose text scores at least `least_score`."""
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(shared.value.scores(text_features(batch.column("text"))) >= least_score))

    return docs.mapInArrow(run, docs.schema)
