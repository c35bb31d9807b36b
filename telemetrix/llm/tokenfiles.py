"""Token-id files: compressed documents that can be read one at a time.

A file holds documents in ascending id order. Each document's ids are one
zstandard frame, and all frames share one dictionary trained on serialized id
arrays, so that short documents compress well without their neighbours.

Layout: the magic, the dictionary's SHA-256, then the frames; then the index
(little-endian 64-bit integers: document id, offset of its frame, number of
tokens); at the end the number of documents, the bytes of an id, and the magic.
The dictionary lies beside the files under its hash.
"""

from __future__ import annotations

import hashlib
import re
import string
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAGIC = b"TOKZD001"
FOOTER = struct.Struct("<QQ8s")
CACHED_WORDS = 500_000
NO_ID = -1 << 63  # stands for a null document id in a file
WORD = re.compile(r"[^\x20\x09-\x0D]+")


class WordIds(dict):
    """Token ids of each word, as little-endian bytes, found once and kept for the next text.

    Exact for tokenizers that never join characters across a space, such as
    those that drop white space and mark the end of a word instead. If the
    tokenizer also folds case and splits words from punctuation, more texts
    share their words.
    """

    def __init__(self, tokenizer_path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.model = self.tokenizer.model
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        full = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.folds = full("The END") == full("the end")
        self.splits = full("the,") == full("the") + full(",") == [t.id for t in self.model.tokenize("the")] + full(",")

    def __missing__(self, word: str) -> bytes:
        core = word.rstrip(string.punctuation) if self.splits else word
        if core and core != word and core[-1].isalnum():
            return self._keep(word, self[core] + self[word[len(core):]])
        if self.splits and self.folds and word.isascii() and word.isalpha() and word.islower():
            ids = [t.id for t in self.model.tokenize(word)]  # a plain word needs no normalising
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return self._keep(word, np.array(ids, self.dtype).tobytes())

    def _keep(self, word: str, ids: bytes) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        text = text or ""
        if "<|" in text:  # may hold a special token, whose characters belong together
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()
        if self.folds and text.isascii():
            text = text.lower()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))

    def by_word(self, text: str | None) -> list[bytes]:
        """Token ids of each word between ASCII white space."""
        text = text or ""
        return list(map(self.__getitem__, WORD.findall(text.lower() if self.folds and text.isascii() else text)))


_word_ids: dict[str, WordIds] = {}


def word_ids(tokenizer_path: str) -> WordIds:
    """The tokenizer with its known words, shared by all tasks of a Python worker."""
    if tokenizer_path not in _word_ids:
        _word_ids[tokenizer_path] = WordIds(tokenizer_path)
    return _word_ids[tokenizer_path]


def write_file(path: str, documents: Iterable[tuple[int, int, bytes]], dictionary_hash: bytes, width: int) -> tuple[int, int]:
    """Write (id, tokens, frame) rows as one file; returns the numbers of documents and tokens.

    The file appears under its name only when it is whole, so a task that is
    run again or twice at a time leaves the same file.
    """
    store, name = fs.FileSystem.from_uri(path)
    partial, index, at = f"{name}.{uuid.uuid4().hex}.partial", [], len(MAGIC) + len(dictionary_hash)
    with store.open_output_stream(partial) as out:
        out.write(MAGIC + dictionary_hash)
        for doc_id, n_tokens, frame in documents:
            index.append((doc_id, at, n_tokens))
            out.write(frame)
            at += len(frame)
        table = np.array(index, "<i8").reshape(-1, 3)
        out.write(table.tobytes())
        out.write(FOOTER.pack(len(index), width, MAGIC))
    store.move(partial, name)
    return len(index), int(table[:, 2].sum())


class TokenFile:
    """Random access to one token-id file."""

    def __init__(self, path: str):
        store, name = fs.FileSystem.from_uri(path)
        self.file = store.open_input_file(name)
        size = self.file.size()
        n, width, magic = FOOTER.unpack(self.file.read_at(FOOTER.size, size - FOOTER.size))
        head = self.file.read_at(len(MAGIC) + 32, 0)
        if magic != MAGIC or head[:len(MAGIC)] != MAGIC:
            raise ValueError(f"not a token-id file: {path}")
        self.frames_end = size - FOOTER.size - n * 24
        self.index = np.frombuffer(self.file.read_at(n * 24, self.frames_end), "<i8").reshape(-1, 3)
        self.dtype = np.dtype(f"<u{width}")
        dictionary_path = f"{name.rpartition('/')[0]}/{head[len(MAGIC):].hex()}.dict"
        with store.open_input_file(dictionary_path) as f:
            dictionary = f.read()
        if hashlib.sha256(dictionary).digest() != head[len(MAGIC):]:
            raise ValueError(f"dictionary doesn't match its hash: {dictionary_path}")
        self.reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))

    def __len__(self) -> int:
        return len(self.index)

    def ids(self, k: int) -> np.ndarray:
        """Token ids of the k-th document."""
        start = int(self.index[k, 1])
        end = int(self.index[k + 1, 1]) if k + 1 < len(self.index) else self.frames_end
        return np.frombuffer(self.reader.decompress(self.file.read_at(end - start, start)), self.dtype)

    def find(self, doc_id: int) -> np.ndarray | None:
        """Token ids of a document by its id, or None."""
        k = int(np.searchsorted(self.index[:, 0], doc_id))
        return self.ids(k) if k < len(self) and self.index[k, 0] == doc_id else None


def train_dictionary(docs: DataFrame, tokenizer_path: str, end_id: int, sample_texts: int = 1000,
                     size: int = 64 << 10) -> bytes:
    """A dictionary from the ids of a bounded sample; empty if the texts are too few to train one."""
    sample = docs.where("length(text) > 0").where(F.pmod(F.xxhash64("doc_id"), F.lit(16)) == 0).limit(sample_texts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(tokenizer_path)
        end = np.array([end_id], known.dtype).tobytes()
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([(known.encode(t.as_py()) + end)[:size] for t in batch.column("text")], pa.binary())], names=["ids"])

    rows = [r.ids for r in sample.select("text").mapInArrow(run, "ids binary").collect()]
    try:
        return zstandard.train_dictionary(size, rows).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int,
                      docs_per_file: int = 65_536) -> DataFrame:
    """Write the ids of every whole text to files under `folder`, in ascending `doc_id` order.

    Each document is its text's token ids, without special tokens, and then
    `end_id`; null and empty texts are the end id alone. `doc_id` must be an
    integer; documents with a null one come first. Rows that share an id are all
    written, one after another. An empty table writes no file. Other columns
    are ignored.

    Returns a row per file: `path`, `first_token` (tokens in earlier files),
    `n_docs` and `n_tokens`. `folder` must be storage that executors share.
    """
    spark = docs.sparkSession
    n = docs.count()
    n_files = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n // docs_per_file))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / n_files for i in range(1, n_files)] or [0.5], 100 * n_files)).first()[0]
    cuts = np.unique(np.array(cuts or [], np.int64))
    dictionary = train_dictionary(docs, tokenizer_path, end_id)
    digest = hashlib.sha256(dictionary).digest()
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    with store.open_output_stream(f"{root}/{digest.hex()}.dict") as out:
        out.write(dictionary)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(tokenizer_path)
        end = np.array([end_id], known.dtype).tobytes()
        writer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary))
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                ids = [known.encode(t.as_py()) + end for t in batch.column("text")]
                doc_ids = batch.column("doc_id").cast(pa.int64()).fill_null(NO_ID)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.searchsorted(cuts, doc_ids.to_numpy(zero_copy_only=False), side="left"), pa.int32()),
                     doc_ids, pa.array([len(x) // known.dtype.itemsize for x in ids], pa.int64()),
                     pa.array([writer.compress(x) for x in ids], pa.binary())],
                    names=["part", "doc_id", "n_tokens", "frame"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(*[b.column(c).to_pylist() for c in ("part", "doc_id", "n_tokens", "frame")]))
        first = next(rows, None)
        if first is None:
            return
        path = f"{folder}/part-{first[0]:08d}.tokens"
        width = word_ids(tokenizer_path).dtype.itemsize
        n_docs, n_tokens = write_file(path, (r[1:] for r in _chain(first, rows)), digest, width)
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (first[0], path, n_docs, n_tokens)],
                                         names=["part", "path", "n_docs", "n_tokens"])

    frames = docs.select("doc_id", "text").mapInArrow(compress, "part int, doc_id bigint, n_tokens bigint, frame binary")
    files = (frames.repartitionById(len(cuts) + 1, F.col("part")).sortWithinPartitions("doc_id", "n_tokens", "frame")
             .mapInArrow(write, "part bigint, path string, n_docs bigint, n_tokens bigint"))
    manifest = f"{folder}/manifest"
    files.write.parquet(manifest)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.schema(files.schema).parquet(manifest).select(
        "path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first_token"), "n_docs", "n_tokens")


def _chain(first: tuple, rest: Iterator[tuple]) -> Iterator[tuple]:
    yield first
    yield from rest


def read_token_files(files: DataFrame, with_ids: bool = True) -> DataFrame:
    """Every document in `files` (as `write_token_files` returns them), read back from its frame.

    Returns `doc_id`, `start` (tokens of all documents before it), `n_tokens`,
    `ids_crc32` (CRC-32 of the ids as little-endian 32-bit integers, to verify
    a copy) and, unless left out, `ids`.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, first in (r for b in batches for r in zip(b.column("path").to_pylist(), b.column("first_token").to_pylist())):
            file = TokenFile(path)
            starts = first + np.cumsum(file.index[:, 2]) - file.index[:, 2]
            for k in range(0, len(file), 500):
                own = slice(k, min(k + 500, len(file)))
                ids = [file.ids(i).astype("<u4") for i in range(own.start, own.stop)]
                doc_ids = file.index[own, 0]
                columns = {"doc_id": pa.array(doc_ids, mask=doc_ids == NO_ID), "start": pa.array(starts[own]),
                           "n_tokens": pa.array([len(x) for x in ids], pa.int64()),
                           "ids_crc32": pa.array([zlib.crc32(x) for x in ids], pa.int64())}
                if with_ids:
                    columns["ids"] = pa.array([x.astype(np.int64) for x in ids], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<bigint>" * with_ids
    return files.repartition(max(1, files.count()), "path").mapInArrow(run, schema)
