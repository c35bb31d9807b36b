"""How far each source's vocabulary lies from that of its language.

Word counts are taken per Arrow batch with Arrow's own text functions, so no
Python loop runs over words. What leaves a task is one row per source and word.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetrix.llm.tables import stored

#: Terms are runs of letters and of characters beyond ASCII.
BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
BATCH_BYTES, HELD_ROWS = 16 << 20, 400_000
SCALE = 1_000_000_000

# Python workers receive this module's functions by value, so executors need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def term_counts(texts: pa.Table) -> pa.Table:
    """Occurrences (`n`) and documents (`docs`) of every term by `lang` and `source`."""
    terms = pc.split_pattern_regex(pc.ascii_lower(texts["text"]), BETWEEN_TERMS).combine_chunks()
    coded = terms.flatten().dictionary_encode()
    by_text = pa.table({"text": pc.list_parent_indices(terms), "term": coded.indices}).group_by(
        ["text", "term"], use_threads=False).aggregate([([], "count_all")])
    group = texts.select(["lang", "source"]).take(by_text["text"])
    counts = pa.table({"lang": group["lang"], "source": group["source"], "term": by_text["term"],
                       "n": by_text["count_all"], "docs": pa.repeat(pa.scalar(1, pa.int64()), by_text.num_rows)})
    counts = added_up(counts)
    counts = counts.set_column(2, "term", coded.dictionary.take(counts["term"].combine_chunks()))
    return counts.filter(pc.not_equal(counts["term"], ""))


def added_up(counts: pa.Table) -> pa.Table:
    sums = counts.group_by(["lang", "source", "term"], use_threads=False).aggregate([("n", "sum"), ("docs", "sum")])
    return sums.select(["lang", "source", "term", "n_sum", "docs_sum"]).rename_columns(["lang", "source", "term", "n", "docs"])


def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of all batches, added up as far as a bounded number of rows allows."""
    held: list[pa.Table] = []
    for batch in batches:
        whole = pa.table({c: batch.column(c).cast(pa.large_string()) for c in ("lang", "source", "text")})
        rows = max(1, whole.num_rows * BATCH_BYTES // max(whole.nbytes, 1))
        for start in range(0, whole.num_rows, rows):
            held.append(term_counts(whole.slice(start, rows)))
            if sum(t.num_rows for t in held) > HELD_ROWS:
                held = [added_up(pa.concat_tables(held))]
                if held[0].num_rows > HELD_ROWS // 2:
                    yield from held.pop().to_batches(max_chunksize=50_000)
    if held:
        yield from added_up(pa.concat_tables(held)).to_batches(max_chunksize=50_000)


def shares(counts: np.ndarray, totals: np.ndarray | int, n_terms: int, smoothing: int) -> np.ndarray:
    """1 + floor(SCALE * (count + smoothing) / (total + smoothing * n_terms)), three digits at a time.

    So no product leaves 64 bits while counts stay below 9e15.
    """
    rest, whole = counts + smoothing, totals + smoothing * n_terms
    share = np.zeros_like(rest)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, whole)
        share = share * 1000 + digits
    return share + 1


def compare_shard(counts: pa.Table, groups: pa.Table, smoothing: int, top: int, cells: int = 1 << 21) -> pa.Table:
    """One shard of a language's terms: distances between its sources, and each source's foremost terms."""
    groups = groups.sort_by("source")
    names, totals = groups["source"].combine_chunks(), groups["size"].to_numpy()
    lang, n_terms, lang_total = (groups[c][0].as_py() for c in ("lang", "n_terms", "lang_size"))
    distance = np.zeros((len(names), len(names)), np.int64)
    excess = []
    step = max(1, cells // len(names))
    for start in range(0, counts.num_rows, step):
        part = counts.slice(start, step).combine_chunks()
        own = part["sources"].combine_chunks()
        found = own.flatten()
        row = pc.list_parent_indices(own).to_numpy()
        column = pc.index_in(found.field("source"), names).to_numpy()
        table = np.zeros((part.num_rows, len(names)), np.int64)
        table[row, column] = found.field("n").to_numpy()
        p = shares(table, totals, n_terms, smoothing)
        for i in range(len(names) - 1):
            distance[i, i + 1:] += np.abs(p[:, i + 1:] - p[:, i:i + 1]).sum(axis=0)
        over = p - shares(part["total"].to_numpy(), lang_total, n_terms, smoothing)[:, None]
        row, column = np.nonzero((table > 0) & (over > 0))
        excess.append(pa.table({"source": names.take(pa.array(column)), "item": part["term"].take(pa.array(row)),
                                "value": over[row, column]}))
    distance += distance.T
    a, b = np.nonzero(~np.eye(len(names), dtype=bool))
    found = [pa.table({"source": names.take(pa.array(a)), "part": pa.repeat("pair", len(a)),
                       "item": names.take(pa.array(b)), "value": distance[a, b]})]
    if excess:
        terms = pa.concat_tables(excess).sort_by([("source", "ascending"), ("value", "descending"), ("item", "ascending")])
        ids = pc.index_in(terms["source"], names).to_numpy()
        terms = terms.filter(pa.array(np.arange(len(ids)) - np.searchsorted(ids, ids) < top))
        found.append(terms.add_column(1, "part", pa.repeat("term", terms.num_rows)))
    found = pa.concat_tables(found)
    return found.add_column(0, "lang", pa.repeat(lang, found.num_rows).cast(names.type))


def source_divergence(docs: DataFrame, min_docs: int = 30, smoothing: int = 5, top: int = 50,
                      shard_counts: int = 100_000) -> DataFrame:
    """Distances between the sources of each language, and the terms each source overuses.

    Only terms in at least `min_docs` documents of the language count. A term's
    share is in billionths, with `smoothing` added to every count. Returns
    `lang`, `source`, `part`, `item`, `value` and `rank`:

    * part `pair`: `item` is another source of the language and `value` the sum
      of the differences between both sources' shares over all terms;
    * part `term`: `item` is one of the `top` terms whose share in the source
      exceeds that in the language the most, and `value` is the excess.

    Null `text`, `lang` and `source` are taken as empty; an empty `lang` or
    `source` is a group like any other. Repeated rows count as often as they
    occur. Ties rank by `item`. Without documents there are no rows. Other
    columns are ignored. All results are exact.
    """
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = texts.mapInArrow(count_batches, "lang string, source string, term string, n bigint, docs bigint")
    terms = stored(
        counted.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .groupBy("lang", "term").agg(F.sum("n").alias("total"), F.sum("docs").alias("docs"),
                                     F.collect_list(F.struct("source", "n")).alias("sources"))
        .where(F.col("docs") >= min_docs).drop("docs"), "terms-by-source")
    n_shards = 1 + (terms.agg(F.sum(F.size("sources"))).first()[0] or 0) // shard_counts

    sizes = terms.select("lang", F.explode("sources").alias("s")).groupBy("lang", "s.source").agg(F.sum("s.n").alias("size"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("total").alias("lang_size"))
    groups = (texts.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
              .fillna(0, ["size", "n_terms", "lang_size"])
              .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))))

    def compare(counts: pa.Table, groups: pa.Table) -> pa.Table:
        return compare_shard(counts, groups, smoothing, top)

    shards = terms.withColumn("shard", F.pmod(F.xxhash64("term"), F.lit(n_shards)).cast("int"))
    found = shards.groupBy("lang", "shard").cogroup(groups.groupBy("lang", "shard")).applyInArrow(
        compare, "lang string, source string, part string, item string, value bigint")
    best = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
            .withColumn("rank", F.row_number().over(best)).where((F.col("part") == "pair") | (F.col("rank") <= top)))
