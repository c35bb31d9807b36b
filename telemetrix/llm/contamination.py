"""Benchmark passages in documents, by a prefix-filtered set join.

A benchmark item is a set of windows of consecutive words. A text can hold a
window whole only if it holds the window's rarest word, so that word alone (the
necessary prefix for full containment) is joined with the words of documents.
Places where the next word fits too, and that leave room for the window, are
then compared with it word for word.

Everything is DataFrame operations. A table is broadcast only after its rows
are counted; beyond `broadcast_rows` the same join shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetrix.llm.tables import small_enough_to_broadcast, stored

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_words(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, A-Z in lower case; null for a null text."""
    plain = F.length(text) == F.octet_length(text)  # for ASCII text, lower() changes A-Z only, and faster
    lowered = F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Distinct windows: `words`, their number `size`, and the `items` they come from."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), text_words(F.col("text")).alias("w")).where(
        "item_id is not null and size(w) > 0")
    last = F.greatest(F.size("w") - window_words, F.lit(0)) + 1
    return (items.select("item_id", "w", F.explode(F.sequence(F.lit(1), last)).alias("start"))
            .groupBy(F.slice("w", F.col("start"), window_words).alias("words"))
            .agg(F.collect_set("item_id").alias("items")).withColumn("size", F.size("words")))


def contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = 10,
                  broadcast_rows: int = 200_000) -> DataFrame:
    """Per document, the words that benchmark windows cover and the items they come from.

    Returns `doc_id`, `n_words`, `n_hit` (words inside any window found whole),
    `items` (ids of their benchmark items, as sorted text) and `contaminated`.
    An item shorter than `window_words` words is one window of its own length.

    Null, empty and wordless texts have no words and no hits, and such items
    have no windows; items with a null id are ignored. Items with equal text
    are all named. Rows sharing a `doc_id` must share their text. Other columns
    are ignored; an empty table gives an empty one.
    """
    def sized(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if small_enough_to_broadcast(df, broadcast_rows) else df.hint("merge")

    windows = stored(benchmark_windows(benchmark, window_words).withColumn("window", F.monotonically_increasing_id()),
                     "benchmark-windows")
    texts = docs.select("doc_id", text_words(F.col("text")).alias("w"))
    vocabulary = stored(windows.select(F.explode("words").alias("word")).distinct(), "benchmark-words")
    counts = stored(texts.select(F.explode("w").alias("word")).join(sized(vocabulary), "word").groupBy("word").count(),
                    "word-counts")

    # The rarest word of each window, and the one after it (so the last word counts
    # only if it is alone). A word that no document has rules the window out.
    places = windows.select("window", "size", "words", F.posexplode("words").alias("offset", "word")).where(
        "offset < size - 1 or size = 1").withColumn("after", F.get("words", F.col("offset") + 1)).drop("words")
    rarest = Window.partitionBy("window").orderBy(F.coalesce("count", F.lit(0)), "word", "offset")
    keys = stored(places.join(counts, "word", "left").withColumn("place", F.row_number().over(rarest))
                  .where("place = 1 and count > 0").select("word", "after", "window", "offset", "size"), "window-keys")

    pairs = F.arrays_zip(F.col("w").alias("word"), F.slice("w", 2, F.greatest(F.size("w"), F.lit(1))).alias("next"))
    found = (texts.select("doc_id", F.size("w").alias("n_words"), F.posexplode(pairs).alias("position", "pair"))
             .select("doc_id", "n_words", "position", "pair.word", "pair.next")
             .join(sized(keys), "word").where("after is null or after = next")
             .withColumn("start", F.col("position") - F.col("offset"))
             .where("start >= 0 and start + size <= n_words").select("doc_id", "window", "start"))
    candidates = stored(found.distinct(), "window-candidates").join(windows, "window")
    by_text = stored(candidates.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "size", "words", "items")).alias("candidates")), "text-candidates")

    counted = texts.withColumn("n_words", F.coalesce(F.greatest(F.size("w"), F.lit(0)), F.lit(0)).cast("long"))
    if small_enough_to_broadcast(by_text, broadcast_rows, "candidates"):  # then no text is shuffled
        met = counted.join(F.broadcast(by_text), "doc_id", "left")
    else:  # only texts with candidates take their words along
        named = by_text.select("doc_id", F.lit(True).alias("named"))
        met = counted.join(sized(named), "doc_id", "left").select(
            "doc_id", "n_words", F.when(F.col("named"), F.col("w")).alias("w")).join(by_text, "doc_id", "left")
    whole = F.filter("candidates", lambda c: F.slice("w", c["start"] + 1, c["size"]) == c["words"])
    hits = met.select("doc_id", "n_words", F.when(F.col("candidates").isNotNull(), whole).alias("hits"))
    covered = F.array_distinct(F.flatten(F.transform(
        "hits", lambda h: F.sequence(h["start"], h["start"] + h["size"] - 1))))
    items = F.array_sort(F.array_distinct(F.flatten(F.transform("hits", lambda h: h["items"]))))
    return hits.select(
        "doc_id", "n_words", F.coalesce(F.size(covered), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(items, F.array().cast("array<string>")).alias("items")
    ).withColumn("n_hit", F.greatest("n_hit", F.lit(0))).withColumn("contaminated", F.col("n_hit") > 0)
