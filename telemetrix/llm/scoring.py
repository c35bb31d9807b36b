"""Language-model scores of documents, beside a word-frequency baseline.

Texts are encoded once, in blocks of some thousand documents. Corpus counts are
Spark aggregates over all training documents, of a size that the vocabulary
bounds. The attention model trains in rounds: every task improves a copy of the
weights on a share of its blocks' windows, and the copies are averaged. After
the last round each window was learned from once. No task holds much more than
a block.

Attention over subwords knows the context but not whole words. A word's
probability is therefore the mean of two: the product of its tokens' under the
attention model, and its share of all words in the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetrix.llm import attention
from telemetrix.llm.tables import stored
from telemetrix.llm.textbytes import slices, words
from telemetrix.llm.tokenfiles import word_ids

BLOCK = ("block bigint, doc_ids array<bigint>, learn array<boolean>, n_words array<int>, hashes array<bigint>, "
         "uses array<int>, word_places binary, word_sizes binary, sizes array<int>, tokens binary")


def _packed(values: np.ndarray) -> bytes:
    """Small integers compressed by byte place, as their high bytes are mostly 0."""
    return zstandard.ZstdCompressor(level=1).compress(
        np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes())


def _unpacked(data: pa.Buffer, dtype: np.dtype) -> np.ndarray:
    places = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(dtype.itemsize, -1)
    return np.ascontiguousarray(places.T).view(dtype).ravel()


def _encode_block(batch: pa.RecordBatch, block: int, tokenizer_path: str, end_id: int) -> pa.RecordBatch:
    """One row for all texts of a batch.

    `hashes` are its distinct words, the most frequent first, `uses` how often
    training texts hold each, and `word_places` the place in `hashes` of every
    word of every text, `word_sizes` its number of tokens. `tokens` are all
    token ids, each text ending with the end id.
    """
    known = word_ids(tokenizer_path)
    end = np.array([end_id], known.dtype).tobytes()
    by_word = [known.by_word(t.as_py()) for t in batch.column("text")]
    ids = [b"".join(x) + end for x in by_word]
    parts = [(h, owner + t.first) for t in slices(batch.column("text")) for h, owner in [words(t, lower=True)]]
    hashes, owner = (np.concatenate(x) for x in zip(*parts))
    learn = batch.column("learn").to_numpy(zero_copy_only=False).astype(bool)
    distinct, place, count = np.unique(hashes, return_inverse=True, return_counts=True)
    order = np.argsort(-count, kind="stable")
    rank = np.empty(len(order), np.uint32)
    rank[order] = np.arange(len(order), dtype=np.uint32)
    uses = np.bincount(place[learn[owner]], minlength=len(distinct))[order]
    row = {
        "block": pa.array([block]), "doc_ids": [batch.column("doc_id").cast(pa.int64())], "learn": [learn],
        "n_words": [np.bincount(owner, minlength=batch.num_rows).astype(np.int32)],
        "hashes": [distinct[order].view(np.int64)], "uses": [uses.astype(np.int32)],
        "word_places": pa.array([_packed(rank[place])]),
        "word_sizes": pa.array([_packed(np.fromiter(
            map(len, chain.from_iterable(by_word)), np.uint32, len(place)) // np.uint32(known.dtype.itemsize))]),
        "sizes": [np.array([len(x) // known.dtype.itemsize for x in ids], np.int32)], "tokens": pa.array([_packed(np.frombuffer(b"".join(ids), known.dtype))])}
    lists = {k: pa.ListArray.from_arrays([0, len(v[0])], pa.array(v[0])) if isinstance(v, list) else v for k, v in row.items()}
    return pa.RecordBatch.from_pydict(lists)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Blocks one by one: lists as Arrow arrays, bytes as buffers, none of them copied."""
    for batch in batches:
        for i in range(batch.num_rows):
            cells = {name: batch.column(name)[i] for name in batch.schema.names}
            yield {k: c.values if isinstance(c, pa.ListScalar) else c.as_buffer() if isinstance(c, pa.BinaryScalar) else c
                   for k, c in cells.items()}


def encode_blocks(docs: DataFrame, tokenizer_path: str, end_id: int, block_bytes: int = 4 << 20) -> DataFrame:
    """`docs` (`doc_id`, `learn`, `text`) as rows of about `block_bytes` of text; see `_encode_block`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy()
            groups = np.cumsum(sizes, dtype=np.int64) // block_bytes
            cuts = np.concatenate(([0], np.flatnonzero(np.diff(groups)) + 1, [batch.num_rows]))
            for start, end in zip(cuts[:-1], cuts[1:]):
                if end > start:
                    yield _encode_block(batch.slice(start, end - start), block, tokenizer_path, end_id)
                    block += 1
        word_ids(tokenizer_path).clear()  # later steps need the memory, and no words

    return docs.select("doc_id", "learn", "text").mapInArrow(run, BLOCK)


def word_uses(blocks: DataFrame) -> tuple[DataFrame, int, int, int]:
    """`blocks` with `counts`, the uses of their words in all training texts.

    Also returns how many words those texts have, how many distinct ones, and
    how many ends. The end of a text counts as a word.
    """
    own = blocks.select("block", F.posexplode(F.arrays_zip("hashes", "uses")).alias("place", "word")).select(
        "block", "place", F.col("word.hashes").alias("hash"), F.col("word.uses").alias("uses"))
    same = Window.partitionBy("hash")
    counted = stored(own.select("block", "place", F.sum("uses").over(same).alias("c"),
                                (F.row_number().over(same.orderBy("block")) == 1).alias("first")), "word-uses")
    n, v = counted.where("first and c > 0").agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    ends = blocks.select(F.explode("learn").alias("learn")).where("learn").count()
    counts = counted.groupBy("block").agg(F.collect_list(F.struct("place", "c")).alias("counts"))
    found = blocks.drop("hashes", "uses", "learn").join(counts, "block", "left").withColumn(
        "counts", F.coalesce("counts", F.array().cast("array<struct<place: int, c: bigint>>")))
    return found, n + ends, v + (ends > 0), ends


def _texts_of(row: dict, dtype: np.dtype, end_id: int, learning: bool) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of a block's texts, each after a begin marker, and where each starts."""
    sizes = row["sizes"].to_numpy().astype(np.int64)
    tokens = _unpacked(row["tokens"], dtype).astype(np.int64)
    if learning:
        learn = row["learn"].to_numpy(zero_copy_only=False).astype(bool)
        tokens, sizes = tokens[np.repeat(learn, sizes)], sizes[learn]
    starts = np.cumsum(sizes) - sizes
    return np.insert(tokens, starts, end_id), starts + np.arange(len(starts))


def _summed(blocks: DataFrame, count: Callable[[np.ndarray, np.ndarray], np.ndarray], size: int, dtype: np.dtype,
            end_id: int) -> np.ndarray:
    """Sum of `count(tokens, starts)`, an array of `size`, over all blocks' training texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            counts = count(*_texts_of(row, dtype, end_id, learning=True))
            some = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some].astype(float))], names=["place", "n"])

    table = (blocks.select("learn", "sizes", "tokens").mapInArrow(run, "place bigint, n double")
             .groupBy("place").agg(F.sum("n").alias("n")).toArrow())
    out = np.zeros(size)
    out[table["place"].to_numpy()] = table["n"].to_numpy()
    return out


def training_windows(tokens: np.ndarray, turn: int, turns: int) -> np.ndarray:
    """One of `turns` shares of the windows of `tokens`, in random order.

    The windows of all shares together predict every token but the first. Fewer
    tokens than a window holds are repeated to fill one.
    """
    size = attention.CONTEXT
    if len(tokens) <= size:
        tokens = np.resize(tokens, size + 1)
    starts = np.minimum(np.arange(0, len(tokens) - 1, size), len(tokens) - 1 - size)
    at = np.random.default_rng(turn).permutation(starts[turn::turns])
    return tokens[at[:, None] + np.arange(size + 1)]


def train_model(blocks: DataFrame, tokenizer_path: str, end_id: int, rounds: int = 3,
                merged_tokens: int = 1 << 20, task_tokens: int = 1 << 26) -> attention.Model:
    """An attention model from all training texts of all `blocks`.

    Small blocks are merged until they hold `merged_tokens`. A copy of the
    weights learns from as many blocks as it can, as one that saw little has
    learned little: there is one for each core, or for every `task_tokens`
    where that makes more. A token's vector is averaged by how often each copy
    met the token.
    """
    known = word_ids(tokenizer_path)
    dtype, size = known.dtype, known.tokenizer.get_vocab_size()
    shape = (attention.PREVIOUS, attention.COMMON)
    tokens = _summed(blocks, lambda t, s: np.bincount(np.delete(t, s), minlength=size), size, dtype, end_id)
    rank = attention.frequency_ranks(tokens)

    def pairs(t: np.ndarray, starts: np.ndarray) -> np.ndarray:
        places = rank[t]
        cells = np.minimum(places[:-1], shape[0] - 1) * shape[1] + places[1:]
        follows = np.ones(len(t), dtype=bool)
        follows[starts] = False  # a begin marker follows nothing
        return np.bincount(cells[follows[1:]], minlength=shape[0] * shape[1])

    model = attention.new_model(attention.Counts(
        tokens, rank, _summed(blocks, pairs, shape[0] * shape[1], dtype, end_id).reshape(shape)))
    total = int(tokens.sum())
    cores = blocks.sparkSession.sparkContext.defaultParallelism
    merged = blocks.select("learn", "sizes", "tokens").coalesce(
        max(1, total // task_tokens, min(cores, total // merged_tokens)))
    fields = [f"v{i}" for i in range(model.rows().shape[1])]

    def learned_from(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        held = []
        for row in _rows(batches):
            held.append(_texts_of(row, dtype, end_id, learning=True)[0])
            if sum(map(len, held)) >= merged_tokens:
                yield np.concatenate(held)
                held = []
        if any(map(len, held)):
            yield np.concatenate(held)

    for turn in range(rounds):
        shared = blocks.sparkSession.sparkContext.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            better, met = shared.value, np.zeros(len(shared.value.rows()))
            for tokens in learned_from(batches):
                windows = training_windows(tokens, turn, rounds)
                if len(windows):
                    better = attention.train(better, windows)
                    met[:size] += np.bincount(windows[:, :-1].ravel(), minlength=size)
                    met[size:] += len(windows)
            some = np.flatnonzero(met)
            values = better.rows()[some] * met[some, None]
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(met[some]), *map(pa.array, values.T.copy())],
                                             names=["place", "n", *fields])

        table = (merged.mapInArrow(run, "place bigint, n double, " + ", ".join(f"{f} double" for f in fields))
                 .groupBy("place").agg(*[(F.sum(f) / F.sum("n")).alias(f) for f in fields]).toArrow())
        rows = model.rows()
        rows[table["place"].to_numpy()] = np.column_stack([table[f].to_numpy() for f in fields])
        model = model.with_rows(rows)
    return model


def score_texts(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Every whole text's log10 probability under an attention model, and under word frequencies.

    `docs` has `doc_id`, `text` and `learn` (whether its text may be learned
    from; null: no). Returns `doc_id`, `n_tokens` (words and the end), `n_known`
    (those that training texts hold), `train_tokens` (all words and ends in
    training texts), `base_score` and `score`.

    A null or empty text is scored for its end alone. With nothing to learn
    from, all tokens are about equally likely. `doc_id` must be an integer that
    no two rows share. Other columns are ignored; an empty table gives an empty
    one.
    """
    dtype = word_ids(tokenizer_path).dtype
    blocks = stored(encode_blocks(docs.select(
        "doc_id", "text", F.coalesce("learn", F.lit(False)).alias("learn")), tokenizer_path, end_id), "text-blocks")
    shared = docs.sparkSession.sparkContext.broadcast(train_model(blocks, tokenizer_path, end_id))
    counted, n, v, ends = word_uses(blocks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            counts, n_words = row["counts"], row["n_words"].to_numpy().astype(np.int64)
            uses = np.zeros(len(counts) + 1)  # the last place is the end of a text
            uses[-1] = ends
            if len(counts):
                uses[counts.field("place").to_numpy()] = counts.field("c").to_numpy()
            chance = (uses + 0.1) / (n + 0.1 * (v + 1))
            text_ends = np.cumsum(n_words)
            places = np.insert(_unpacked(row["word_places"], np.dtype(np.uint32)).astype(np.int64), text_ends, len(counts))
            firsts = text_ends - n_words + np.arange(len(n_words))
            tokens, starts = _texts_of(row, dtype, end_id, learning=False)
            by_token = np.delete(attention.log_probabilities(shared.value, tokens, starts), starts)
            last = np.cumsum(np.insert(_unpacked(row["word_sizes"], np.dtype(np.uint32)).astype(np.int64), text_ends, 1))
            by_word = np.diff(np.concatenate(([0.0], np.cumsum(by_token, dtype=float)))[last], prepend=0.0)
            score = np.log10((10 ** by_word + chance[places]) / 2)
            per_text = lambda values, kind: pa.array(np.add.reduceat(values, firsts, dtype=kind))
            yield pa.RecordBatch.from_arrays(
                [row["doc_ids"], pa.array(n_words + 1), per_text((uses > 0)[places], np.int64),
                 pa.array(np.full(len(n_words), n)), per_text(np.log10(chance)[places], float), per_text(score, float)],
                names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return counted.mapInArrow(run, "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, "
                                   "base_score double, score double")
