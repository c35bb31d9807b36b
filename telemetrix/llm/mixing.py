"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, and each document
finishes at a virtual time: the words its source has sent by then, over the
source's target. Taking documents of all sources in order of that time until
the budget is spent gives each source its share at any moment.

Running totals over a hot source, or over everything, are never one window:
rows fall into many small ranges of their order, the totals of ranges are
summed first, and each range then adds up its own rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetrix.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"


def running_total(rows: DataFrame, within: list[str], piece: str, order: list[str | Column], value: str) -> DataFrame:
    """`rows` with `total`: the sum of `value` up to and including each row.

    Sums run within equal `within` columns, by `piece` and then `order`; no
    two rows may tie on these.
    """
    before = Window.partitionBy(*within).orderBy(piece).rowsBetween(Window.unboundedPreceding, -1)
    pieces = rows.groupBy(*within, piece).agg(F.sum(value).alias("own")).select(
        *within, piece, F.coalesce(F.sum("own").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy(*within, piece).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("inside", F.sum(value).over(inside)).join(pieces, [*within, piece])
            .withColumn("total", F.col("before") + F.col("inside")).drop("before", "inside"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...], budget_share: float, max_repeats: int) -> DataFrame:
    """Per source its number, size and target; `sizes` has `source` and `size`.

    Sources in code point order, null last, take the weights in turn. They
    share `budget_share` of all words by weight; a source stops at
    `max_repeats` times its size and the others share what it leaves.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    table = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "number", F.row_number().over(by_name) - 1)
    most = F.col("source_size") * max_repeats
    table = table.withColumn("weight", F.array(*map(F.lit, weights))[F.col("number") % len(weights)])
    fullest = Window.orderBy(most / F.col("weight"), "number")
    budget = F.sum("source_size").over(Window.partitionBy()) * budget_share
    full = F.coalesce(F.sum(most).over(fullest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    others = F.sum("weight").over(fullest.rowsBetween(0, Window.unboundedFollowing))
    # Words per unit of weight if exactly the sources before this one are full;
    # the largest such rate that this source can follow is the one that holds.
    table = table.withColumn("rate", (budget - full) / others)
    held = F.max(F.when(F.col("rate") * F.col("weight") <= most, F.col("rate"))).over(Window.partitionBy())
    return table.withColumn("target", F.least(most.cast("double"), F.coalesce(held * F.col("weight"), most.cast("double")))
                            ).select("source", "number", "source_size", "target")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), budget_share: float = 1.5,
                max_repeats: int = 2, seed: int = 17, least_pieces: int = 1024, piece_rows: int = 10_000,
                row_key: str | None = None) -> DataFrame:
    """Per document how often the mix takes it, and the sizes behind that.

    Returns `doc_id`, `source`, `size` (words), `source_size`, `target` (words
    its source should give), `copies` (0 to `max_repeats`) and `taken` (words
    taken, repeats counted). A source's documents all come once, in shuffled
    order, before any comes again. Which documents come depends on `doc_id`
    and `seed` only, so reruns agree. `row_key` names a column of `docs` that no
    two rows share; it is returned too, to tell rows apart where ids are null or
    repeated.

    Null and empty texts have size 0 and are taken 0 times; a null source is a
    source. Repeated rows count as separate documents, though they share a
    place in the order. Other columns are ignored; an empty table gives an
    empty one.
    """
    sizes = stored(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        (F.col(row_key) if row_key else F.monotonically_increasing_id()).alias("row")), "mix-sizes")
    targets = stored(source_targets(sizes, weights, budget_share, max_repeats), "mix-targets")
    n_pieces = max(least_pieces, sizes.count() // piece_rows)

    same = sizes["source"].eqNullSafe(targets["source"])
    queued = (sizes.join(targets, same).where("size > 0").select("row", "doc_id", "number", "size", "target")
              .withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
              .withColumn("place", F.xxhash64("doc_id", "turn", F.lit(seed)))
              .withColumn("piece", F.col("turn") * n_pieces + F.pmod("place", F.lit(n_pieces))))
    sent = running_total(queued, ["number"], "piece", ["place", "doc_id", "row"], "size")
    finish = F.col("total") / F.col("target")
    timed = stored(sent.select("row", "number", "place", "size", "turn", finish.alias("finish"))
                   .withColumn("step", F.floor(F.col("finish") * n_pieces)), "mix-times")
    spent = running_total(timed, [], "step", ["finish", "number", "turn", "place", "row"], "size")
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    copies = spent.where(F.col("total") <= budget).groupBy("row").agg(
        F.count("*").cast("int").alias("copies"))
    return (sizes.join(targets.drop("number"), same).drop(targets["source"]).join(copies, "row", "left")
            .withColumn("copies", F.coalesce("copies", F.lit(0)))
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("size") * F.col("copies")).alias("taken"), *([F.col("row").alias(row_key)] if row_key else [])))
