"""Packed documents: exact round trips and few sequences."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from telemetrix.llm.packing import OpenSequences, pack, sequences, token_pieces

SCHEMA = "doc_id bigint, text string, piece string, row string, sequence_id string"


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_every_token_stands_in_its_place(spark, tokenizer):
    rng = np.random.default_rng(2)
    texts = [None, "", " \n", "One", "One", "it's <|endoftext|> é"] + [" ".join(rng.choice(["tree", "Sun", "o2."], n)) for n in rng.integers(1, 60, 80)]
    texts += ["very long " * 300]
    rows = [(None if i == 3 else min(i, 50), t, "x", "y", "z") for i, t in enumerate(texts)]
    packed = pack(token_pieces(spark.createDataFrame(rows, SCHEMA).repartition(3), tokenizer, 1, 64), 64, 10)
    got = packed.collect()
    encode = Tokenizer.from_file(tokenizer)
    expected = sorted(((r[0] is None, r[0] or 0), encode.encode(r[1] or "", add_special_tokens=False).ids + [1]) for r in rows)

    by_row = {}
    for r in sorted(got, key=lambda r: (r.row, r.piece)):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        whole = by_row.setdefault(r.row, ((r.doc_id is None, r.doc_id or 0), []))[1]
        assert r.start == len(whole) == r.piece * 64 and r.length == len(ids) <= 64
        whole += ids
    assert sorted(by_row.values()) == expected

    filled = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 64
    joined = {r.sequence_id: r for r in sequences(packed).collect()}
    assert {k: len(r.ids) // 4 for k, r in joined.items()} == filled
    for r in got:
        at = joined[r.sequence_id].ids[4 * r.offset:4 * (r.offset + r.length)]
        assert at == r.ids and r.offset in joined[r.sequence_id].offsets


def test_few_sequences_stay_open(spark):
    pieces = spark.range(20_000).select(
        F.col("id").alias("row"), F.lit(0).alias("piece"),
        F.ceil(1000 * F.rand(1) * F.rand(2)).alias("length")).where("length > 0")
    got = pack(pieces, 1024)
    used, tokens = got.agg(F.count_distinct("sequence_id"), F.sum("length")).first()
    assert used <= -(-tokens // 1024) + 2
    assert sorted(got.collect()) == sorted(pack(pieces, 1024).collect())


def test_places_keep_the_sum_of_squares_least():
    rng = np.random.default_rng(3)
    found, gaps = OpenSequences(20), {}
    for size in rng.integers(1, 21, 400):
        squares = lambda gs: sum(n * n for n in np.bincount(gs, minlength=21)[1:]) if gs else 0
        choices = [squares([*gaps.values(), 20 - size])] + [
            squares([g - size * (k == j) for j, g in gaps.items()]) for k, own in gaps.items() if own >= size]
        number, offset = found.place(int(size))
        assert offset == 20 - gaps.get(number, 20)
        gaps[number] = gaps.get(number, 20) - size
        assert squares(list(gaps.values())) == min(choices)


def test_empty_table(spark, tokenizer):
    assert pack(token_pieces(spark.createDataFrame([], SCHEMA), tokenizer, 1)).count() == 0
