"""Removal of repeated passages across documents.

A passage of whole lines is told by runs of consecutive lines that together have
enough words: from each line the shortest such run forwards, and the shortest
backwards. So it is found however its lines are broken, and a short line that
many documents share, such as a heading or a greeting, stays.

A longer passage of another document is found wherever it begins and ends, also
inside a line: all windows of so many words are compared, in bundles as
`substrings` describes.
"""

from __future__ import annotations

import bisect
import hashlib
import itertools
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetrix.llm.substrings import bundle_texts, cut_bundles
from telemetrix.llm.tables import small_enough_to_broadcast, stored
from telemetrix.llm.textbytes import word_sums

_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def runs_of(text: str, separator: str, min_words: int) -> list[tuple[int, int, bytes]]:
    """Start, end (characters) and digest of the shortest runs of units with at least `min_words` words.

    There is one from each unit forwards and one backwards, if the text has
    that many words there. Digests are of the words in lower case, unit by
    unit, so case and spacing don't tell two runs apart. Units without words
    don't count.
    """
    units, at = [], 0
    for unit in text.split(separator):
        words = unit.lower().split()
        if words:
            units.append((at, at + len(unit), len(words), " ".join(words).encode("utf-8", "replace")))
        at += len(unit) + len(separator)
    total = list(itertools.accumulate((u[2] for u in units), initial=0))
    runs = set()
    for i in range(len(units)):
        last = bisect.bisect_left(total, total[i] + min_words)  # the run is units i to last - 1
        if last <= len(units):
            runs.add((i, last))
        first = bisect.bisect_right(total, total[i + 1] - min_words) - 1
        if first >= 0:
            runs.add((first, i + 1))
    return [(units[i][0], units[j - 1][1], hashlib.blake2b(b"\n".join(u[3] for u in units[i:j]), digest_size=16).digest())
            for i, j in sorted(runs)]


def text_units(docs: DataFrame, separator: str, min_words: int) -> DataFrame:
    """A row per run of units: `doc_id`, `start`, `end`, `digest`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for i, text in enumerate(batch.column("text")):
                own = runs_of(text.as_py() or "", separator, min_words)
                ids += [i] * len(own)
                found += own
            start, end, digest = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(ids, pa.int64())), pa.array(start, pa.int64()),
                 pa.array(end, pa.int64()), pa.array(digest, pa.binary())], names=["doc_id", "start", "end", "digest"])

    source = docs.select("doc_id", "text")
    return source.mapInArrow(
        run, f"doc_id {dict(source.dtypes)['doc_id']}, start bigint, end bigint, digest binary")


def repeated_words(docs: DataFrame, length: int, anchor: int = 12, most_broadcast: int = 1_000_000) -> DataFrame:
    """Windows of `length` words that an earlier document already holds: `doc_id`, `start`, `end` and `kept_in`.

    Neighbouring windows are one row where they can be settled together. Equal
    bundles go as a whole, but for those in the first document that has them.
    Where bundles with the same anchor differ, these are compared window by window.
    """
    texts = docs.where("text is not null").select("doc_id", "text")
    found = stored(bundle_texts(texts, length, anchor, word_sums), "word-bundles")
    again = found.groupBy("core").count().where("count > 1").select("core")
    runs = stored(found.join(again, "core").withColumnRenamed("first", "start"), "repeated-bundles")
    kinds = stored(runs.groupBy("core", "digest").agg(F.min(F.struct("doc_id", "start")).alias("kept")), "bundle-kinds")
    differ = kinds.groupBy("core").agg((F.count("*") > 1).alias("differ"))
    runs = stored(runs.join(kinds.join(differ, "core"), ["core", "digest"]).drop("core", "digest"), "settled-bundles")
    places = stored(runs.where("differ and doc_id = kept.doc_id").groupBy("doc_id").agg(F.collect_set(
        F.struct(F.col("start").alias("first"), "size", "anchor")).alias("places")), "open-places")
    few = F.broadcast(places) if small_enough_to_broadcast(places, most_broadcast, "places") else places
    windows = stored(cut_bundles(texts.join(few, "doc_id"), length, 1, word_sums).select(
        "doc_id", F.col("first").alias("start"), "digest"), "word-windows")
    first = windows.groupBy("digest").agg(F.min("doc_id").alias("kept_in"), F.max("doc_id").alias("last")).where(
        "kept_in != last").drop("last")
    single = stored(windows.join(first, "digest").where("doc_id != kept_in").select("doc_id", "start", "kept_in"), "repeated-windows")
    # The first document with a bundle may have lost it to an earlier one.
    earlier = single.select(F.struct("doc_id", "start").alias("kept"), "kept_in").distinct()
    whole = runs.where("doc_id != kept.doc_id").join(earlier, "kept", "left").select(
        "doc_id", "start", (F.col("start") + F.col("size") - 1 + length).alias("end"),
        F.coalesce("kept_in", "kept.doc_id").alias("kept_in"))
    return whole.unionByName(single.withColumn("end", F.col("start") + length))


def _joined(spans: list[dict], text: str | None) -> list[dict]:
    """Spans in order, as characters of `text`, with those that overlap or touch made one."""
    words = [m.span() for m in _WORD.finditer(text or "")] if any(s["of_words"] for s in spans) else []
    places = []
    for span in spans:
        start, end = span["start"], span["end"]
        if span["of_words"]:
            if end > len(words):  # another text with the same doc_id
                continue
            start, end = words[start][0], words[end - 1][1]
        places.append((start, end, span["kept_in"]))
    out: list[dict] = []
    for start, end, kept_in in sorted(places):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], end)
        else:
            out.append({"start": start, "end": end, "kept_in": kept_in})
    return out


def _cut(text: str | None, spans: list[dict]) -> str | None:
    if text is None or not spans:
        return text
    kept, at = [], 0
    for span in spans:
        kept.append(text[at:span["start"]])
        at = span["end"]
    return "".join([*kept, text[at:]])


def remove_repeats(docs: DataFrame, separator: str = "\n", min_words: int = 25, window: int = 50) -> DataFrame:
    """Every document without the passages that an earlier place in the corpus already holds.

    Passages are runs of lines with at least `min_words` words (see `runs_of`),
    or of paragraphs with `separator` set to a blank line. Of equal ones that in
    the document with the least `doc_id`, at the least offset, stays whole. Any
    `window` words in a row that an earlier document holds go too, wherever in a
    line they begin and end.
    Returns `doc_id`, `text` (what is left), `n_removed`, and `removed`: start,
    end (character offsets in the original text) and the `doc_id` that keeps
    the passage, or the first of several that follow each other.

    A null text stays null, an empty one empty. Rows with the same `doc_id`
    count as one document; those with a null `doc_id` pass through unchanged.
    Other columns are ignored, and an empty table gives an empty one.
    """
    known = docs.where("doc_id is not null")
    runs = stored(text_units(known, separator, min_words), "text-runs")
    first = (runs.groupBy("digest").agg(F.min(F.struct("doc_id", "start", "end")).alias("first"), F.count("*").alias("n"))
             .where("n > 1").select("digest", "first"))
    # A run that overlaps the one that stays, in text that repeats itself, loses only what lies beyond.
    beyond = F.when(F.col("doc_id") == F.col("first.doc_id"), F.greatest("start", "first.end")).otherwise(F.col("start"))
    lines = runs.join(first, "digest").where("struct(doc_id, start) != struct(first.doc_id, first.start)").select(
        "doc_id", beyond.alias("start"), "end", F.col("first.doc_id").alias("kept_in"))
    words = repeated_words(known, window)
    spans = lines.withColumn("of_words", F.lit(False)).unionByName(words.withColumn("of_words", F.lit(True))).groupBy(
        "doc_id").agg(F.collect_set(F.struct("start", "end", "kept_in", "of_words")).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, source = batch.column("doc_id"), batch.column("text").to_pylist()
            spans = [_joined(own or [], text) for own, text in zip(batch.column("spans").to_pylist(), source)]
            removed = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kept_in", ids.type)]))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(map(_cut, source, spans), pa.string()), pa.array(spans, removed)],
                names=["doc_id", "text", "removed"])

    kind = dict(docs.dtypes)["doc_id"]
    removed = f"array<struct<start: bigint, end: bigint, kept_in: {kind}>>"
    joined = docs.select("doc_id", "text").join(spans, "doc_id", "left")
    return joined.mapInArrow(run, f"doc_id {kind}, text string, removed {removed}").select(
        "doc_id", "text", F.size("removed").alias("n_removed"), "removed")
