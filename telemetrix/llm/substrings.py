"""Removal of long byte strings that occur more than once, exact to the byte.

Comparing every string of `length` bytes with every other is too much to
shuffle, so strings are compared in bundles. Of the shorter strings inside each
window of `length` bytes, the one with the least hash is its anchor: equal
windows have equal anchors at the same place. Neighbouring windows mostly share
their anchor and form a bundle, about one for each hundred bytes.

Bundles equal as a whole, such as those of copied documents, are settled by one
digest. Where an anchor occurs again but its bundle differs, at the edges of a
repeated passage, the bundle is cut into smaller ones, down to single windows.
The bytes that all windows of a bundle share take the anchor's part there.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetrix.llm.tables import small_enough_to_broadcast, stored
from telemetrix.llm.textbytes import Texts, byte_sums, mix, slices, stretch_hashes

Sums = Callable[[Texts], tuple[np.ndarray, np.ndarray]]
_HIGH = np.uint64(0xFFFFFFFF00000000)


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` consecutive values."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:n] = values
    rows = padded.reshape(-1, width)
    forward = np.minimum.accumulate(rows, axis=1).ravel()
    backward = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:n - width + 1], forward[width - 1:n])


def bundles(sums: np.ndarray, offsets: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: text, first window, number of windows, anchor's place and hash, digest.

    `sums` are the prefix hashes of the texts between `offsets`. Positions
    count from the start of all texts.
    """
    n = len(sums) - 1
    if n < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.int64, np.uint64, np.uint64))
    at = np.arange(n - anchor + 1)
    hashes = stretch_hashes(sums, at, at + anchor)
    # The place in the low half breaks ties towards the left, alike in all texts.
    chosen = (sliding_least((hashes & _HIGH) | at.astype(np.uint64), length - anchor + 1) & ~_HIGH).astype(np.int64)
    window = np.arange(len(chosen))
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(chosen)]
    valid = window + length <= offsets[1:][text]
    new = valid.copy()
    new[1:] &= (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1])
    first = window[new]
    size = np.diff(np.append(np.cumsum(valid)[new], valid.sum() + 1))
    last = first + size - 1
    digest = stretch_hashes(sums, first, last + length) + mix((chosen[first] - first).astype(np.uint64))
    return text[first], first, size, chosen[first], hashes[chosen[first]], digest


BUNDLE = ["doc_id", "first", "size", "anchor", "core", "digest"]
SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _schema(docs: DataFrame) -> str:
    return f"doc_id {dict(docs.dtypes)['doc_id']}, first bigint, size bigint, anchor bigint, core bigint, digest bigint"


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def bundle_texts(docs: DataFrame, length: int, anchor: int, sums_of: Sums = byte_sums) -> DataFrame:
    """The bundles of every whole text: `doc_id`, `first`, `size`, `anchor`, `core` (the anchor's hash) and `digest`.

    `sums_of` says what a window is made of: bytes, or words (`word_sums`).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                sums, offsets = sums_of(texts)
                text, first, size, at, core, digest = bundles(sums, offsets, length, anchor)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(text + texts.first)), pa.array(first - offsets[text]),
                     pa.array(size), pa.array(at - offsets[text]), _signed(core), _signed(digest)], names=BUNDLE)

    return docs.select("doc_id", "text").mapInArrow(run, _schema(docs))


def cut_bundles(open_texts: DataFrame, length: int, most: int, sums_of: Sums = byte_sums) -> DataFrame:
    """The `places` (first, size, anchor) of each text as bundles of at most `most` windows.

    Cuts lie at multiples of `most` from the anchor, so that equal windows fall
    into bundles with the same core: the bytes that a full bundle there shares.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                data = np.frombuffer(batch.column("text")[i].as_buffer(), np.uint8)
                sums, _ = sums_of(Texts(data, np.array([0, len(data)]), 0))
                places = batch.column("places")[i].values
                first, size, anchor = (places.field(c).to_numpy() for c in ("first", "size", "anchor"))
                inside = first + size - 1 + length < len(sums)  # unless another text has the same doc_id
                first, size, anchor = first[inside], size[inside], anchor[inside]
                cell = (first - anchor) // most
                n = (first + size - 1 - anchor) // most - cell + 1
                nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                first, end, anchor = np.repeat(first, n), np.repeat(first + size, n), np.repeat(anchor, n)
                start = anchor + (np.repeat(cell, n) + nth) * most
                own, last = np.maximum(first, start), np.minimum(end, start + most) - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(np.full(len(own), i))), pa.array(own), pa.array(last - own + 1),
                     pa.array(anchor), _signed(stretch_hashes(sums, start + most - 1, start + length)),
                     _signed(stretch_hashes(sums, own, last + length))], names=BUNDLE)

    return open_texts.select("doc_id", "text", "places").mapInArrow(run, _schema(open_texts))


def repeated_spans(docs: DataFrame, length: int, anchor: int, smaller: tuple[int, ...], most_broadcast: int) -> DataFrame:
    """Per document with any, `removed`: maximal runs of bytes covered by strings that start elsewhere too."""
    found = stored(bundle_texts(docs, length, anchor), "text-bundles")
    spans = []
    for most in (*smaller, None):
        classes = stored(found.groupBy("core", "digest").agg(
            F.count("*").alias("n"), F.min(F.struct("doc_id", "first", "size", "anchor")).alias("one")), "bundle-classes")
        spans.append(found.join(classes.where("n > 1").select("core", "digest"), ["core", "digest"]).select(
            "doc_id", F.col("first").alias("start"), (F.col("first") + F.col("size") - 1 + length).alias("end")))
        if most:
            # One bundle of each kind stands for all equal ones in the closer comparison.
            unlike = classes.groupBy("core").count().where("count > 1").select("core")
            places = stored(classes.join(unlike, "core").select("one.*").groupBy("doc_id").agg(
                F.collect_list(F.struct("first", "size", "anchor")).alias("places")), "open-places")
            few = F.broadcast(places) if small_enough_to_broadcast(places, most_broadcast, "places") else places
            found = stored(cut_bundles(docs.select("doc_id", "text").join(few, "doc_id"), length, most), "text-bundles")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([
                _merged(own.values) for own in batch.column("spans")], SPANS)], names=["doc_id", "removed"])

    return functools.reduce(DataFrame.unionByName, spans).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")).mapInArrow(
            merge, f"doc_id {dict(docs.dtypes)['doc_id']}, removed array<struct<start: bigint, end: bigint>>")


def _merged(spans: pa.StructArray) -> list[dict[str, int]]:
    """Overlapping and touching spans joined, in order."""
    start, end = (spans.field(c).to_numpy() for c in ("start", "end"))
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(end[order])
    new = np.append(True, start[1:] > reach[:-1])
    return [{"start": a, "end": b} for a, b in zip(start[new].tolist(), reach[np.append(new[1:], True)].tolist())]


def remove_repeated_strings(docs: DataFrame, length: int = 400, anchor: int = 200,
                            smaller: tuple[int, ...] = (16, 1), most_broadcast: int = 1_000_000) -> DataFrame:
    """Every document without the bytes that any string of `length` bytes found elsewhere too covers.

    A string counts as found elsewhere if it also starts at any other place, in
    the same document or another; the two may overlap. Returns `doc_id`,
    `kept` (the bytes left, end to end), `n_bytes` and `removed`: start and end
    of each maximal run of removed bytes in the original UTF-8 text. `smaller` are
    the greatest numbers of windows in bundles that are cut again, ending with 1.

    All copies of a string go, the first too. Null texts count as empty; texts
    shorter than `length` keep everything. No two rows may share a `doc_id`.
    Other columns are ignored, and an empty table gives an empty one.
    """
    spans = stored(repeated_spans(docs.where("length(text) > 0"), length, anchor, smaller, most_broadcast), "repeated-spans")
    few = F.broadcast(spans) if small_enough_to_broadcast(spans, most_broadcast, "removed") else spans

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                kept, sizes, removed = [], [], []
                for text, own in zip(batch.column("text"), batch.column("removed")):
                    data = text.as_buffer().to_pybytes() if text.is_valid else b""
                    runs = own.as_py() or []
                    edges = [0, *[x for run in runs for x in (run["start"], run["end"])], len(data)]
                    kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                    sizes.append(len(data))
                    removed.append(runs)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()),
                     pa.array(removed, SPANS)],
                    names=["doc_id", "kept", "n_bytes", "removed"])

    return docs.select("doc_id", "text").join(few, "doc_id", "left").mapInArrow(
        cut, f"doc_id {dict(docs.dtypes)['doc_id']}, kept binary, n_bytes bigint, "
             "removed array<struct<start: bigint, end: bigint>>")
