"""Near-duplicate documents by MinHash with one permutation.

One hash per shingle serves all places of a signature: the hash range is cut
into equal bins and each bin keeps its least hash. Empty bins borrow from bins
that a hash of (bin, attempt) picks, until one is full (optimal densification).
Bands of the signature are bucket keys. Each bucket gives a star: links from one
document to the others, so the number of candidates stays within twice the number
of bucket entries. The centre is the document with the most neighbours, as the text
that others were copied from has. One bucket in eight gives a second star, with a
centre drawn at random, so that a document of a large group meets several others.
Candidate links are confirmed on the full shingle sets.

Documents of a bucket can then still be in different groups. Those are searched for
links that the stars left out, by their rarest shingles: sets that overlap enough
share one of them. Variants of one text that are too far apart differ in just these,
so a large group of them forms few pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetrix.llm.tables import stored
from telemetrix.llm.textbytes import Texts, mix, shingles, slices, words
from telemetrix.operators.graph import smallest_reachable


def shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text and their text index, ordered by both.

    A text with words, but fewer than `size`, has its whole word sequence as
    its only shingle.
    """
    hashes, owner = words(texts, lower=True)
    joined, first = shingles(hashes, owner, size)
    owners = [owner[first]]
    found = [joined]
    n_words = np.bincount(owner, minlength=len(texts))
    for n in range(1, size):
        short = np.flatnonzero(n_words == n)
        if len(short):
            whole, at = shingles(hashes, owner, n)
            own = np.isin(owner[at], short)
            found.append(mix(whole[own] + np.uint64(n)))
            owners.append(owner[at][own])
    all_hashes, all_owners = np.concatenate(found), np.concatenate(owners)
    order = np.lexsort((all_hashes, all_owners))
    all_hashes, all_owners = all_hashes[order], all_owners[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (all_hashes[1:] != all_hashes[:-1]) | (all_owners[1:] != all_owners[:-1])
    return all_hashes[new], all_owners[new]


def signatures(hashes: np.ndarray, owner: np.ndarray, n_texts: int, bins: int) -> np.ndarray:
    """One-permutation signatures, densified; texts without shingles stay all 0. `bins`: a power of 2."""
    out = np.zeros((n_texts, bins), np.uint64)
    full = np.zeros((n_texts, bins), dtype=bool)
    bin_of = (hashes >> np.uint64(64 - bins.bit_length() + 1)).astype(np.int64)
    first = np.ones(len(hashes), dtype=bool)  # hashes are in order, so the first of a bin is its least
    first[1:] = (bin_of[1:] != bin_of[:-1]) | (owner[1:] != owner[:-1])
    out[owner[first], bin_of[first]] = hashes[first]
    full[owner[first], bin_of[first]] = True
    rows, places = np.nonzero(~full & full.any(axis=1)[:, None])
    attempt = 1
    while len(rows):
        lender = (mix(places.astype(np.uint64) * np.uint64(1 << 32) + np.uint64(attempt)) % np.uint64(bins)).astype(np.int64)
        got = full[rows, lender]
        out[rows[got], places[got]] = out[rows[got], lender[got]]
        rows, places = rows[~got], places[~got]
        attempt += 1
    return out


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """A 64-bit bucket key for each band of each signature."""
    parts = signature.reshape(len(signature), bands, -1)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2])
    for i in range(parts.shape[2]):
        keys = mix(keys + parts[:, :, i])
    return keys


def sketch_texts(docs: DataFrame, shingle_size: int, bins: int, bands: int) -> DataFrame:
    """Per row `doc_id`, `n_shingles`, `same` (digest of the shingle set) and `buckets` (band keys)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                hashes, owner = shingle_sets(texts, shingle_size)
                n = np.bincount(owner, minlength=len(texts))
                at = np.concatenate(([0], np.cumsum(n)))
                sums = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(h, dtype=np.uint64)))
                        for h in (hashes, mix(hashes ^ np.uint64(0x5851F42D4C957F2D)))]
                digest = np.stack([s[at[1:]] - s[at[:-1]] for s in sums] + [n.astype(np.uint64)], axis=1)
                keys = band_keys(signatures(hashes, owner, len(texts), bins), bands).view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(texts.first, len(texts)), pa.array(n, pa.int64()),
                    pa.array([d.tobytes() for d in digest], pa.binary()),
                    pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel()), bands).cast(pa.list_(pa.int64())),
                ], names=["doc_id", "n_shingles", "same", "buckets"])

    source = docs.select("doc_id", "text")
    return source.mapInArrow(run, f"doc_id {dict(source.dtypes)['doc_id']}, n_shingles bigint, same binary, "
                                  "buckets array<bigint>")


def _keyed_sets(column: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of all texts of a column, told apart by row, and the row of each."""
    keys, rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for texts in slices(column):
        hashes, owner = shingle_sets(texts, shingle_size)
        rows.append(owner + texts.first)
        keys.append(mix(hashes + mix(rows[-1])))
    return np.concatenate(keys), np.concatenate(rows)


def confirmed(pairs: DataFrame, docs: DataFrame, shingle_size: int, percent: int, rows_at_once: int = 64) -> DataFrame:
    """The `pairs` (a, b) of documents whose whole shingle sets overlap by at least `percent`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows_at_once):
                part = batch.slice(start, rows_at_once)
                keys_a, rows_a = _keyed_sets(part.column("text_a"), shingle_size)
                keys_b, rows_b = _keyed_sets(part.column("text_b"), shingle_size)
                _, at, _ = np.intersect1d(keys_a, keys_b, assume_unique=True, return_indices=True)
                shared, n_a, n_b = (np.bincount(r, minlength=part.num_rows) for r in (rows_a[at], rows_a, rows_b))
                close = 100 * shared >= percent * (n_a + n_b - shared)
                yield part.select(["a", "b"]).filter(pa.array(close))

    kind, texts = dict(docs.dtypes)["doc_id"], docs.select("doc_id", "text")
    return (pairs.select("a", "b").join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
            .select("a", "b", "text_a", "text_b").mapInArrow(run, f"a {kind}, b {kind}"))


def in_split_buckets(entries: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents (`doc_id`, `n_shingles`, `label`) of buckets whose documents are in more than one group.

    `entries`: `bucket`, `doc_id`, `n_shingles`. A document without a label is a group of its own.
    """
    named = entries.join(labels.toDF("doc_id", "label"), "doc_id", "left").withColumn(
        "label", F.coalesce("label", "doc_id"))
    split = named.groupBy("bucket").agg(F.min("label").alias("least"), F.max("label").alias("most")).where("least != most")
    return named.join(split, "bucket").select("doc_id", "n_shingles", "label").distinct()


def shingle_rows(docs: DataFrame, shingle_size: int) -> DataFrame:
    """A row for each distinct shingle of each document: `doc_id`, `shingle`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                hashes, owner = shingle_sets(texts, shingle_size)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(owner + texts.first)), pa.array(hashes.view(np.int64))],
                    names=["doc_id", "shingle"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, shingle bigint")


def rare_shingle_keys(members: DataFrame, docs: DataFrame, shingle_size: int, percent: int, step: float = 1.03) -> DataFrame:
    """`members` (`doc_id`, `n_shingles`, `label`) by keys (`bucket`), one of which any two linked ones share.

    Sets of sizes m and n are linked if they share s = percent * (m + n) / (100 + percent)
    shingles or more. Then, with shingles in one order for all, they share one of
    the first m - s + 1 and n - s + 1. The order starts with the rarest. As s depends on
    both sizes, a document has keys for each class of sizes that its links can
    have (`other`, beside its `own`); sizes in a class differ by a factor of `step`
    at most. `rest` is how many shingles the document has from the key's on. Shingles that only one member has take their places in the order, but
    need no key.
    """
    found = stored(shingle_rows(docs.join(members.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"]),
                                shingle_size), "open-shingles")
    uses = found.groupBy("shingle").agg(F.count("*").alias("uses")).where("uses > 1")
    shared = found.join(uses, "shingle").groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("uses", "shingle"))).alias("shared"))
    size_class = lambda n: F.floor(F.log(n) / F.log(F.lit(step))).cast("int")
    n, other = F.col("n_shingles"), F.floor(F.pow(F.lit(step), F.col("other")))
    first = n - F.ceil(percent * (n + other) / (100 + percent)) + 1 - (n - F.size("shared"))
    return (members.join(shared, "doc_id").withColumn("own", size_class(n))
            .withColumn("other", F.explode(F.sequence(
                size_class(F.greatest(F.lit(1), F.floor(n * percent / 100))), size_class(F.ceil(n * 100 / percent)))))
            .withColumn("first", F.least(first, F.size("shared")).cast("int")).where("first > 0")
            .select("doc_id", "n_shingles", "label", "own", "other", (n - F.size("shared")).alias("alone"),
                    F.posexplode(F.slice("shared", 1, F.col("first"))).alias("place", "rare"))
            .select("doc_id", "n_shingles", "label", "own", "other", (n - F.col("alone") - F.col("place")).alias("rest"), F.xxhash64(
                "rare.shingle", F.least("own", "other"), F.greatest("own", "other")).alias("bucket")))


def across_groups(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of documents that share a bucket, but no group, if what follows in their orders allows a link.

    `entries`: see `rare_shingle_keys`. The documents outside a
    bucket's largest group meet all others of the bucket, so a large group whose
    members are connected is never paired with itself.
    """
    largest = (entries.groupBy("bucket", "label").agg(F.count("*").alias("n")).groupBy("bucket")
               .agg(F.max(F.struct("n", "label"))["label"].alias("largest"), F.count("*").alias("groups"))
               .where("groups > 1").drop("groups"))
    split = stored(entries.join(largest, "bucket").select(
        "bucket", "own", "other", "doc_id", "n_shingles", "rest", "label", (F.col("label") != F.col("largest")).alias("outside")), "split-buckets")
    outside = split.where("outside").select(
        "bucket", F.col("other").alias("own"), F.col("own").alias("other"), F.col("doc_id").alias("from"),
        F.col("n_shingles").alias("size"), F.col("rest").alias("left"), F.col("label").alias("group"))
    close = (100 + percent) * F.least("rest", "left") >= percent * (F.col("n_shingles") + F.col("size"))
    return split.join(outside, ["bucket", "own", "other"]).where((F.col("label") != F.col("group")) & close).select(
        F.least("from", "doc_id").alias("a"), F.greatest("from", "doc_id").alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle_size: int = 5, percent: int = 80, bins: int = 512,
                    bands: int = 64) -> DataFrame:
    """Groups of documents connected by links of at least `percent` shingle overlap.

    Returns `doc_id`, `n_shingles` (distinct word shingles), `component_id`
    (the least `doc_id` of the group) and `kept` (whether this is that one).
    Words are separated by white space and compared with A-Z in lower case.

    Any two linked documents that share a bucket end up in one group.
    With 64 bands of 8 values, about one in 100,000 pairs that overlap by just
    80 percent shares none, and far fewer of closer ones.

    A text with fewer words than a shingle has its whole sequence as one. Null,
    empty and wordless texts have no shingles and link with nothing. Rows
    sharing a `doc_id` must share their text. Other columns are ignored; an
    empty table gives an empty one.
    """
    sketches = stored(sketch_texts(docs.where("doc_id is not null"), shingle_size, bins, bands), "text-sketches")
    filled = sketches.where("n_shingles > 0")
    # Documents with equal sets are one class, searched once under its least id.
    classes = filled.groupBy("same").agg(F.min("doc_id").alias("first"))
    members = stored(filled.select("doc_id", "same").distinct().join(classes, "same").select("doc_id", "first"),
                     "text-classes")
    firsts = members.where("doc_id = first").select("doc_id")
    entries = filled.join(firsts, "doc_id").select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")).distinct()
    sizes = entries.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(entries.join(sizes, "bucket"), "shared-buckets")
    shared = shared.drop("n").join(shared.groupBy("doc_id").agg(F.sum("n").alias("neighbours")), "doc_id")
    drawn = F.when(F.pmod("bucket", F.lit(8)) == 0, F.min_by("doc_id", F.xxhash64("bucket", "doc_id")))
    centres = shared.groupBy("bucket").agg(F.array(
        F.max(F.struct("neighbours", "doc_id"))["doc_id"], drawn).alias("centres"))
    others = stored(shared.join(centres, "bucket"), "bucket-entries")
    pairs = stored(others.select("doc_id", F.explode("centres").alias("centre")).where("doc_id != centre").select(
        F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b")).distinct(), "candidate-links")
    links = stored(confirmed(pairs, docs, shingle_size, percent), "links")
    labels = stored(smallest_reachable(links), "labels")

    # Documents that stars left in different groups may still be linked.
    apart = stored(in_split_buckets(others.select("bucket", "doc_id", "n_shingles"), labels), "open-documents")
    keys = stored(rare_shingle_keys(apart, docs, shingle_size, percent), "rare-shingles")
    pairs = stored(across_groups(keys, percent).join(pairs, ["a", "b"], "left_anti"), "candidate-links")
    found = stored(confirmed(pairs, docs, shingle_size, percent), "links")
    if not found.isEmpty():
        labels = stored(smallest_reachable(links.unionByName(found)), "labels")

    groups = members.join(labels.toDF("first", "label"), "first", "left").select("doc_id", F.coalesce("label", "first").alias("group"))
    component = F.coalesce("group", "doc_id")
    return sketches.join(groups, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
