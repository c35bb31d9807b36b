"""Documents packed into training sequences of one length.

Sum-of-squares packing: a piece goes where the squared numbers of open
sequences by free space add up to the least. That keeps all sizes of gaps at
hand, so that later pieces fit exactly. Pieces come in random order, the
shortest fifth last to close what is left open.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from telemetrix.llm.tables import stored
from telemetrix.llm.tokenfiles import word_ids


class OpenSequences:
    """Sequences with free space, by how much they have."""

    def __init__(self, length: int):
        self.length, self.count = length, 0
        self.open = np.zeros(length + 1, np.int64)
        self.numbers: dict[int, list[int]] = defaultdict(list)

    def place(self, size: int) -> tuple[int, int]:
        """Sequence and offset for a piece of `size` tokens.

        Moving a sequence from gap g to g - size changes the sum of squares by
        2 * (open[g - size] - open[g]) + 2; one that becomes full leaves the sum.
        """
        if size == self.length:
            return self._begin(), 0
        after, before = self.open[:self.length + 1 - size], self.open[size:]
        change = 2 * (after - before) + 2
        change[0] = 1 - 2 * before[0]
        change[before == 0] = np.iinfo(np.int64).max
        change[-1] = 2 * after[-1] + 1  # a new sequence
        gap = int(change.argmin()) + size
        if gap == self.length:
            number = self._begin()
        else:
            number = self.numbers[gap].pop()
            self.open[gap] -= 1
        if gap > size:
            self.numbers[gap - size].append(number)
            self.open[gap - size] += 1
        return number, self.length - gap

    def _begin(self) -> int:
        self.count += 1
        return self.count - 1


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, length: int = 4096) -> DataFrame:
    """Every document's token ids and then `end_id`, cut only where they exceed `length`.

    Returns `row` (tells rows apart that share a `doc_id`), `doc_id`, `piece`
    (from 0), `start` (ids of the document before the piece), `length` and
    `ids` (little-endian unsigned 32-bit integers). Null and empty texts are the
    end id alone. Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(tokenizer_path)
        end = np.array([end_id], known.dtype).tobytes()
        for whole in batches:
            for first in range(0, whole.num_rows, 500):
                batch = whole.slice(first, 500)
                owner, piece, sizes, pieces = [], [], [], []
                for k, text in enumerate(batch.column("text")):
                    ids = np.frombuffer(known.encode(text.as_py()) + end, known.dtype).astype("<u4")
                    for start in range(0, len(ids), length):
                        owner.append(k)
                        piece.append(start // length)
                        sizes.append(min(length, len(ids) - start))
                        pieces.append(ids[start:start + length].tobytes())
                owner, piece = pa.array(owner, pa.int64()), np.array(piece, np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").take(owner), batch.column("doc_id").take(owner), pa.array(piece),
                     pa.array(piece.astype(np.int64) * length), pa.array(sizes, pa.int64()), pa.array(pieces, pa.binary())],
                    names=["row", "doc_id", "piece", "start", "length", "ids"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        run, f"row bigint, doc_id {id_type}, piece int, start bigint, length bigint, ids binary")


def pack(pieces: DataFrame, length: int = 4096, shard_sequences: int = 2048) -> DataFrame:
    """`pieces` with `sequence_id` and `offset`, their place in sequences of at most `length` tokens.

    `pieces` has `row`, `piece` and `length` (1 to the sequence's) and any
    other columns, which come back as they are. Every shard of about
    `shard_sequences` sequences is packed by itself; only its last few
    sequences stay partly empty. The same pieces are packed alike each time.
    An empty table gives an empty one.
    """
    pieces = stored(pieces, "token-pieces")
    tokens, short = pieces.agg(F.sum("length"), F.percentile_approx("length", 0.2)).first()
    names, n_shards = pieces.columns, 1 + (tokens or 0) // (length * shard_sequences)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, sequences = None, OpenSequences(length)
        for batch in batches:
            places = []
            for own, size in zip(batch.column("_shard").to_pylist(), batch.column("length").to_pylist()):
                if own != shard:
                    shard, sequences = own, OpenSequences(length)
                number, offset = sequences.place(size)
                places.append((shard << 32 | number, offset))
            places = np.array(places, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array(places[:, 0]), pa.array(places[:, 1])],
                names=[*names, "sequence_id", "offset"])

    shuffled = F.xxhash64("row", "piece")
    late = F.when(F.col("length") <= F.lit(short), -F.col("length"))  # null, and so first, for the others
    return (pieces.withColumn("_shard", F.pmod(shuffled, F.lit(n_shards)).cast("int"))
            .repartitionById(n_shards, F.col("_shard"))
            .sortWithinPartitions("_shard", late.asc_nulls_first(), shuffled, "row", "piece")
            .mapInArrow(run, StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])))


def sequences(packed: DataFrame) -> DataFrame:
    """One row per sequence: its `ids`, joined in order, and the `doc_ids` and `offsets` of its pieces."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("p")).select(
        "sequence_id", F.unhex(F.array_join(F.transform("p.ids", F.hex), "")).alias("ids"),
        F.col("p.doc_id").alias("doc_ids"), F.col("p.offset").alias("offsets"))
