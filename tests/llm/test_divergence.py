"""Source divergence against a direct computation."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from telemetrix.llm.divergence import source_divergence

SCHEMA = "doc_id bigint, text string, lang string, source string, total string, shard string"


def direct(rows, min_docs, smoothing, top):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    expected = []
    for lang in docs:
        kept = {t for t, n in docs[lang].items() if n >= min_docs}
        own = {s: c for (g, s), c in counts.items() if g == lang}

        def shares(c):
            whole = sum(c[t] for t in kept) + smoothing * len(kept)
            return {t: 1 + 10**9 * (c[t] + smoothing) // whole for t in kept}

        q = shares(sum(own.values(), Counter()))
        p = {s: shares(c) for s, c in own.items()}
        for s in own:
            pairs = [(sum(abs(p[s][t] - p[o][t]) for t in kept), o) for o in own if o != s]
            terms = [(p[s][t] - q[t], t) for t in kept if own[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                expected += [(lang, s, part, item, value, i) for i, (value, item) in enumerate(found, 1)
                             if part == "pair" or i <= top]
    return sorted(expected)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    vocabulary = ["the", "The", "é", "É", "ana", "x-ray", "it's", "o2", "zu", "naïve", "日本", "b", "c", "d"]
    rows = [(i, " ".join(rng.choice(vocabulary, rng.integers(0, 30))), ["en", "fr", None][i % 3], ["a", "b", None, "ü"][i % 4], "x", "y")
            for i in range(120)]
    rows += [(1, None, "en", "silent", "x", "y"), (1, "", "quiet", "a", "x", "y"), (1, "12 34", "quiet", "b", "x", "y"), rows[5], rows[5]]
    return rows + [(None, "long " * 50_000, "en", "a", "x", "y")]


@pytest.mark.parametrize("shard_counts", [5, 100_000])
def test_equals_direct_computation(spark, rows, shard_counts):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = source_divergence(docs, min_docs=8, top=4, shard_counts=shard_counts)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == direct(rows, 8, 5, 4)


def test_no_documents_no_rows(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
