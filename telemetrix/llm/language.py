"""Language identification by cross-parsing entropy.

For each language a suffix automaton holds every substring of some labelled
text. A text is cut, left to right, into the longest phrases the automaton
knows; the language that needs the fewest phrases for its size wins.

All texts of a batch are parsed side by side: a step moves one character on in
every block of every text, so the parse is a series of array look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 256  # characters parsed as one run; longer texts are several blocks
UNKNOWN = "und"


@dataclass
class Parser:
    """Automata of all languages over one alphabet, as flat transition tables."""

    languages: list[str]
    alphabet: np.ndarray  # sorted code points; anything else is symbol 0
    tables: list[np.ndarray]  # next state by state * (symbols) + symbol; 0: no phrase goes on
    phrases_per_char: np.ndarray  # usual rate on held-back text of the same language


def suffix_automaton(symbols: list[int], size: int) -> np.ndarray:
    """Transitions of the smallest automaton that reads every substring of `symbols`.

    State 1 is the start; a row per state, a column per symbol, 0 for no
    transition.
    """
    ways: list[dict[int, int]] = [{}, {}]
    link, length, last = [0, 0], [0, 0], 1
    for s in symbols:
        ways.append({})
        link.append(1)
        length.append(length[last] + 1)
        new, state = len(ways) - 1, last
        while state and s not in ways[state]:
            ways[state][s] = new
            state = link[state]
        if state:
            target = ways[state][s]
            if length[target] == length[state] + 1:
                link[new] = target
            else:
                ways.append(dict(ways[target]))
                link.append(link[target])
                length.append(length[state] + 1)
                copy = len(ways) - 1
                link[target] = link[new] = copy
                while state and ways[state].get(s) == target:
                    ways[state][s] = copy
                    state = link[state]
        last = new
    table = np.zeros((len(ways), size), np.int32)
    for state, targets in enumerate(ways):
        for s, target in targets.items():
            table[state, s] = target
    return table


def _symbols(text: str, alphabet: np.ndarray) -> np.ndarray:
    """Index of each lower-cased character in the alphabet, from 1; others 0."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    at = np.searchsorted(alphabet, codes).clip(max=len(alphabet) - 1)
    return np.where(alphabet[at] == codes, at + 1, 0)


def count_phrases(blocks: np.ndarray, lengths: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Phrases needed for each row of `blocks` (symbols, longest row first)."""
    width = table.shape[1]
    flat = table.ravel()
    state = np.ones(len(blocks), np.int32)
    phrases = np.ones(len(blocks), np.int32)
    steps = np.ascontiguousarray(blocks.T)
    for t in range(int(lengths.max(initial=0))):
        live = int(np.searchsorted(-lengths, -t, side="left"))  # rows longer than t
        s = steps[t, :live]
        now = flat[state[:live] * width + s]
        stuck = now == 0
        phrases[:live] += stuck
        state[:live] = np.where(stuck, np.maximum(table[1][s], 1), now)
    return phrases


def parse_texts(texts: list[str], parser: Parser) -> np.ndarray:
    """Phrases per character over the usual rate, by text and language."""
    runs = [_symbols(t, parser.alphabet) for t in texts]
    sizes = np.array([len(r) for r in runs], np.int64)
    n_blocks = -(-sizes // BLOCK)
    owner = np.repeat(np.arange(len(runs)), n_blocks)
    padded = np.zeros(int(n_blocks.sum()) * BLOCK, np.int32)
    first = np.concatenate(([0], np.cumsum(n_blocks)))
    for i, run in enumerate(runs):
        padded[first[i] * BLOCK:first[i] * BLOCK + len(run)] = run
    lengths = np.minimum(BLOCK, sizes[owner] - (np.arange(len(owner)) - first[owner]) * BLOCK)
    order = np.argsort(-lengths, kind="stable")
    blocks, lengths, owner = padded.reshape(-1, BLOCK)[order], lengths[order], owner[order]
    rates = [np.bincount(owner, count_phrases(blocks, lengths, t), len(runs)) for t in parser.tables]
    return np.stack(rates, axis=1) / np.maximum(sizes, 1)[:, None] / parser.phrases_per_char


def train_parser(labelled: DataFrame, chars_per_language: int = 30_000, texts_per_language: int = 300) -> Parser:
    """Automata from a bounded sample of `labelled` (`text`, `lang`).

    The sample is an excerpt of each of `texts_per_language` different texts of
    a language, those with the least hash, from a place that the hash picks. Half
    of the excerpts feed the automaton, the others set the language's usual
    phrase rate; each half has about `chars_per_language` characters.
    """
    texts = labelled.where("length(text) > 0 and lang is not null").select(
        F.col("lang").cast("string").alias("lang"), "text", F.xxhash64("text").alias("h"))
    picked = (texts.select("lang", "h").distinct()
              .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("h")))
              .where(F.col("place") <= texts_per_language))
    sizes = picked.groupBy("lang").agg(F.ceil(F.lit(2 * chars_per_language) / F.count("*")).cast("int").alias("size"))
    spare = F.greatest(F.length("text") - F.col("size"), F.lit(0)) + 1
    start = F.pmod(F.xxhash64("h"), spare).cast("int") + 1
    rows = (texts.join(F.broadcast(picked.join(sizes, "lang")), ["lang", "h"])
            .select("lang", "place", F.substring("text", start, F.col("size")).alias("text"))
            .groupBy("lang", "place").agg(F.min("text").alias("text")).collect())
    sample: dict[str, list[str]] = {}
    for row in sorted(rows):
        sample.setdefault(row.lang, []).append(row.text)
    languages = sorted(sample)
    learn, check = {}, {}
    for lang, own in sample.items():
        if len(own) == 1:
            half = (len(own[0]) + 1) // 2
            own = [own[0][:half], own[0][half:] or own[0]]
        learn[lang], check[lang] = " ".join(own[::2]), " ".join(own[1::2])
    alphabet = np.unique(np.frombuffer(" ".join(learn.values()).lower().encode("utf-32-le"), np.uint32))
    tables = [suffix_automaton(_symbols(learn[x], alphabet).tolist(), len(alphabet) + 1) for x in languages]
    parser = Parser(languages, alphabet, tables, np.ones(len(languages)))
    usual = [parse_texts([check[x]], parser)[0, i] for i, x in enumerate(languages)]
    parser.phrases_per_char = np.array(usual)
    return parser


def _guess(texts: list[str | None], parser: Parser) -> tuple[list[str], np.ndarray]:
    known = np.array([t is not None and any(map(str.isalpha, t)) for t in texts], dtype=bool)
    if not parser.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    excess = parse_texts([t or "" for t in texts], parser)
    weights = np.exp(-8 * (excess - excess.min(axis=1, keepdims=True)))
    best = excess.argmin(axis=1)
    names = [parser.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
    return names, np.where(known, 1 / weights.sum(axis=1), 0.0)


def identify_language(docs: DataFrame, parser: Parser, chars_at_once: int = 1 << 20) -> DataFrame:
    """`doc_id`, `lang_pred` and `score` (0 to 1, how clearly it wins) for every whole text.

    A text that is null or has no letter gives `und` with score 0; so does any
    text if no language was learned. Ties go to the first language by name.
    Other columns are ignored, repeated rows are each answered, and an empty
    table gives an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(parser)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, chars, texts = 0, 0, []
            for i in range(batch.num_rows):
                texts.append(batch.column("text")[i].as_py())
                chars += len(texts[-1] or "")
                if chars >= chars_at_once or i + 1 == batch.num_rows:
                    names, scores = _guess(texts, shared.value)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").slice(first, len(texts)), pa.array(names, pa.string()), pa.array(scores)],
                        names=["doc_id", "lang_pred", "score"])
                    first, chars, texts = i + 1, 0, []

    source = docs.select("doc_id", "text")
    return source.mapInArrow(run, f"doc_id {dict(source.dtypes)['doc_id']}, lang_pred string, score double")
