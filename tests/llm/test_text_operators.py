"""The text operators against direct computations on small rows, odd ones included."""

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from telemetrix.llm import (
    attention, contamination, language, mixing, neardup, outliers, quality, repeats, scoring, substrings, tokenfiles)

SCHEMA = "doc_id bigint, text string, lang string, source string, copies string, n string"
PASSAGE = " ".join(f"word{i}" for i in range(60))


def words(n, seed):
    """Made-up words for test texts."""
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(["ta", "ri", "mo", "sel", "une"], 3)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    near = words(200, 1)
    return [
        None, "", " \n\t ", "One", "é ü ß x", near, near, near + " end", f"{words(40, 2)}\n{PASSAGE}",
        f"{PASSAGE.upper()}\n{words(50, 3)}", "so so " * 400, words(3000, 4), "<|endoftext|> it's, 'tis!", "12 34", words(9, 5)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, [None, "a", "b"][i % 3], [None, "x"][i % 2], "clash", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_repeated_lines_go_but_the_first(docs, empty, texts):
    got = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    assert got[8].text == texts[8] and got[9].text == "\n" + texts[9].split("\n")[1]
    assert (got[9].removed[0].start, got[9].removed[0].end, got[9].removed[0].kept_in) == (0, len(PASSAGE), 8)
    assert got[0].text is None and got[1].text == "" and got[6].n_removed == 1
    assert repeats.remove_repeats(empty).count() == 0


def test_repeated_passages_match_direct_search(spark):
    rng = np.random.default_rng(8)
    passage = [words(int(n), i) for i, n in enumerate(rng.integers(1, 12, 12))]
    own = lambda i: [words(int(n), 100 * i + k) for k, n in enumerate(rng.integers(1, 40, 5))]
    texts = ["\n".join(own(i) + (["", *passage] if i % 2 else ["Short heading"]) + own(i + 50)) for i in range(1, 9)]
    texts += ["\n".join(["so it goes on"] * 30), "\n".join(passage[:3]), "\n".join(passage).upper()]
    gone, seen = [set() for _ in texts], {}
    for i, text in enumerate(texts):
        lines = [(k, line.lower().split()) for k, line in enumerate(text.split("\n")) if line.strip()]
        runs = []
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                n = [len(w) for _, w in lines[a:b]]
                if sum(n) >= 25 and (sum(n[1:]) < 25 or sum(n[:-1]) < 25):
                    runs.append(lines[a:b])
        for run in runs:
            first = seen.setdefault(str([w for _, w in run]), (i, [k for k, _ in run]))
            if first != (i, [k for k, _ in run]):
                gone[i] |= {k for k, _ in run if first[0] != i or k > first[1][-1]}
    expected = {i: [x for k, x in enumerate(t.split("\n")) if x and k not in gone[i]] for i, t in enumerate(texts)}
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(4)
    got = {r.doc_id: [x for x in r.text.split("\n") if x] for r in repeats.remove_repeats(rows).collect()}
    assert got == expected and sum(map(len, gone)) > 40 and "Short heading" in got[1]


def test_passages_inside_lines_match_direct_search(spark):
    # Made-up texts of one line each: a passage starts and ends among other words, or a text repeats itself.
    passage = words(75, 900).split()
    texts = [" ".join([*words(20 + 3 * i, 901 + i).split(), *passage[i:i + 70 - 5 * (i % 5)], *words(40, 950 + i).split()])
             for i in range(10)]
    texts += ["so so " * 60, "it goes on " * 40, "so " * 70 + "it goes on " * 30, texts[3], texts[4].upper() + " " + texts[4], None]
    gone, seen = {}, {}
    for i, text in enumerate(texts):
        own = (text or "").lower().split()
        gone[i] = set()
        for a in range(len(own) - 49):
            if seen.setdefault(tuple(own[a:a + 50]), i) != i:
                gone[i] |= set(range(a, a + 50))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(4)
    got = repeats.remove_repeats(rows, min_words=10_000).collect()
    assert {r.doc_id: (r.text or "").split() for r in got} == {
        i: [w for k, w in enumerate((t or "").split()) if k not in gone[i]] for i, t in enumerate(texts)}
    assert sum(map(bool, gone.values())) > 10 and not gone[10]  # a text may repeat itself
    for s, r in ((s, r) for r in got for s in r.removed):
        first = tuple(texts[r.doc_id][s.start:s.end].lower().split()[:50])
        assert s.kept_in == seen[first] < r.doc_id


def test_repeated_strings_match_direct_search(docs, empty, texts):
    data = {i: (t or "").encode() for i, t in enumerate(texts)}
    length, seen = 60, {}
    for i, b in data.items():
        for p in range(len(b) - length + 1):
            seen.setdefault(b[p:p + length], []).append((i, p))
    gone = {i: np.zeros(len(b), bool) for i, b in data.items()}
    for places in seen.values():
        for i, p in places if len(places) > 1 else []:
            gone[i][p:p + length] = True
    got = substrings.remove_repeated_strings(docs, length=length, anchor=30, smaller=(8, 1)).collect()
    assert {r.doc_id: bytes(r.kept) for r in got} == {
        i: np.frombuffer(b, np.uint8)[~gone[i]].tobytes() for i, b in data.items()}
    assert substrings.remove_repeated_strings(empty).count() == 0


def test_token_files_round_trip(spark, docs, empty, texts, tokenizer, tmp_path):
    known = tokenfiles.word_ids(tokenizer)
    files = tokenfiles.write_token_files(docs, f"file://{tmp_path}/a", tokenizer, 2)
    start = 0
    for row in tokenfiles.read_token_files(files).orderBy("doc_id").collect():
        ids = known.tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [2]
        assert (row.ids, row.start, row.n_tokens) == (ids, start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4"))
        start += len(ids)
    file = tokenfiles.TokenFile(files.first().path)
    assert file.find(int(file.index[0, 0])).tolist()[-1] == 2 and file.find(-5) is None
    assert tokenfiles.read_token_files(tokenfiles.write_token_files(empty, f"file://{tmp_path}/b", tokenizer, 2)).count() == 0


def test_trees_learn_and_score_every_text(spark, docs, empty, texts):
    rng = np.random.default_rng(0)
    x = rng.random((2000, 3))
    y = (x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)
    trees = quality.grow_trees(x[:1500], y[:1500].astype(float))
    assert ((trees.scores(x[1500:]) > 0.5) == y[1500:]).mean() > 0.95
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    scores = quality.score_quality(docs, quality.train_quality_model(docs, labels)).collect()
    assert len(scores) == len(texts) and all(0 <= r.score <= 1 for r in scores)
    nothing = quality.train_quality_model(empty, empty.select("doc_id", F.lit(1).alias("quality")))
    assert quality.score_quality(empty, nothing).count() == 0


def test_text_statistics_match_direct_counts(docs, empty, texts):
    for r in outliers.quality_rules(docs, min_group=2).collect():
        w = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")
        lines = [x for x in (texts[r.doc_id] or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        runs = [tuple(w[i:i + 8]) for i in range(len(w) - 7)]
        hit = {i + k for i, x in enumerate(runs) if runs.count(x) > 1 for k in range(8)} if len(w) < 1000 else set()
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(hit))
        assert not (r.base_failed and r.kept)
    assert outliers.quality_rules(empty).count() == 0


def test_mix_meets_targets(spark, empty):
    rows = [(i, words(1 + i % 7, i), None, "hot" if i % 3 else ["p", None, "q"][i % 9 // 3], "c", "n") for i in range(900)]
    got = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA)).toPandas()
    for _, own in got.groupby("source", dropna=False):
        assert abs(own.taken.sum() - own.target.iloc[0]) <= 14
        assert own.target.iloc[0] <= 2 * own["size"].sum() and (own.taken <= 2 * own["size"]).all()
    assert mixing.mix_sources(empty).count() == 0


def test_corpus_keeps_rows_with_null_and_repeated_ids(spark):
    rows = [(None if i < 20 else 7 if i < 40 else i, words(30, i), "s") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    copies = Counter(r.text for r in corpus_pipeline.mixed(spark, docs, "").collect())
    assert set(copies) == {t for _, t, _ in rows} and max(copies.values()) == 2
    once = corpus_pipeline.one_of_each(spark, docs.union(docs), "").collect()
    assert sorted(r.text for r in once) == sorted(t for _, t, _ in rows)


def test_contamination_matches_direct_search(spark, docs, empty, texts):
    items = [(1, " ".join(PASSAGE.split()[20:35])), (2, "One"), (3, None), (4, "34"), (5, ""), (6, "so so so"), (1, "tis")]
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    for r in contamination.contamination(docs, bench).collect():
        w, hit, found = split(texts[r.doc_id]), set(), set()
        for item, text in items:
            own = split(text)
            for k in range(max(len(own) - 10, 0) + 1) if own else []:
                part = own[k:k + 10]
                for i in range(len(w) - len(part) + 1):
                    if w[i:i + len(part)] == part:
                        hit |= set(range(i, i + len(part)))
                        found.add(str(item))
        assert (r.n_words, r.n_hit, r["items"], r.contaminated) == (len(w), len(hit), sorted(found), bool(hit))
    assert contamination.contamination(empty, bench).count() == 0
    assert contamination.contamination(docs, bench.limit(0)).where("contaminated").count() == 0


def test_only_texts_with_candidates_take_their_words_along(docs):
    bench = docs.where("doc_id = 8").selectExpr("doc_id item_id", "text")
    few, many = (contamination.contamination(docs, bench, broadcast_rows=n) for n in (200_000, 90))
    assert "THEN w" in many._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(many.collect()) == sorted(few.collect()) and many.where("contaminated").count() == 2


def test_near_duplicates(docs, empty):
    got = {r.doc_id: (r.component_id, r.kept) for r in neardup.near_duplicates(docs).collect()}
    assert got[5] == (5, True) and got[6] == got[7] == (5, False)
    assert all(got[i] == (i, True) for i in (0, 1, 2, 3, 11, 13))
    assert neardup.near_duplicates(empty).count() == 0


def test_near_copies_meet_past_looser_variants(spark):
    rng = np.random.default_rng(8)
    sets = []
    for i in range(90):  # the last ten differ less from the common text than the others
        new = rng.choice(200, 24 if i < 80 else 10, replace=False)
        sets.append({f"w{k}" if k not in new else f"x{i}y{k}" for k in range(200)})
    group = list(range(len(sets)))
    for b in range(len(sets)):
        for a in range(b):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    assert len(set(group[80:])) < 10
    docs = spark.createDataFrame([(i, " ".join(sorted(s))) for i, s in enumerate(sets)], "doc_id bigint, text string")
    got = {r.doc_id: r.component_id for r in neardup.near_duplicates(docs, shingle_size=1).collect()}
    assert [got[i] for i in range(len(sets))] == group


def test_no_link_is_left_out_among_variants_that_are_mostly_apart(spark):
    rng = np.random.default_rng(5)
    sets = []
    for i in range(150):  # two variants are linked only if they happen to change several of the same words
        new = rng.choice(200, 13, replace=False)
        sets.append({f"w{k}" if k not in new else f"x{i}y{k}" for k in range(200)})
    group = list(range(len(sets)))
    for b in range(len(sets)):
        for a in range(b):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    assert 20 < len(set(group)) < 140
    docs = spark.createDataFrame([(i, " ".join(sorted(s))) for i, s in enumerate(sets)], "doc_id bigint, text string")
    got = {r.doc_id: r.component_id for r in neardup.near_duplicates(docs, shingle_size=1).collect()}
    assert [got[i] for i in range(len(sets))] == group


def test_variants_too_far_apart_form_few_pairs(spark, monkeypatch):
    rng = np.random.default_rng(6)
    texts = []
    for i in range(400):  # made-up variants of one text; the last two are near copies of each other
        new = set(rng.choice(200, 30, replace=False)) if i < 399 else new - {min(new)}
        texts.append(" ".join(f"w{k}" if k not in new else f"x{min(i, 398)}y{k}" for k in range(200)))
    compared, confirmed = [], neardup.confirmed
    monkeypatch.setattr(neardup, "confirmed", lambda pairs, *more: compared.append(pairs.count()) or confirmed(pairs, *more))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.component_id for r in neardup.near_duplicates(docs, shingle_size=1).collect()}
    assert got == {i: min(i, 398) for i in range(400)}
    assert len(compared) == 2 and compared[1] < 400


def test_attention_gradients_and_scores(docs, empty, texts, tokenizer):
    rng = np.random.default_rng(3)
    counts = attention.Counts(np.arange(40.0), attention.frequency_ranks(np.arange(40.0)), np.zeros((attention.PREVIOUS, attention.COMMON)))
    w = {k: v.astype(float) for k, v in attention.new_model(counts, classes=8, width=4).weights.items()}
    x, y = rng.integers(0, 8, (2, 2, attention.CONTEXT))
    _, grad, tokens = attention.gradients(w, x, y, np.zeros((*x.shape, 8)))
    assert list(tokens) == sorted(set(x.ravel()))
    grad["embed"] = np.zeros_like(w["embed"])
    grad["embed"][tokens] = attention.gradients(w, x, y, np.zeros((*x.shape, 8)))[1]["embed"]
    for name, g in grad.items():
        up, down = ({**w, name: w[name].copy()} for _ in range(2))
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        up[name][at] += 1e-5
        down[name][at] -= 1e-5
        nothing = np.zeros((*x.shape, 8))
        slope = (attention.gradients(up, x, y, nothing)[0] - attention.gradients(down, x, y, nothing)[0]) / 2e-5
        assert slope == pytest.approx(g[at], rel=1e-3, abs=1e-7)
    learn = docs.withColumn("learn", F.col("doc_id") != 3)
    got = {r.doc_id: r for r in scoring.score_texts(learn, tokenizer, 49407).collect()}
    assert len(got) == len(texts) and all(r.score < 0 and r.base_score < 0 for r in got.values())
    assert (got[3].n_tokens, got[3].n_known) == (2, 1)
    known = tokenfiles.word_ids(tokenizer)
    assert b"".join(known.by_word("One two,\tTHREE\n\n four ")) == known.encode("One two, THREE four")
    assert scoring.score_texts(empty.withColumn("learn", F.lit(True)), tokenizer, 49407).count() == 0


def test_attention_learns_from_every_training_text(spark, tokenizer):
    for n in (5, 33, 34, 1000):
        seen = np.concatenate([scoring.training_windows(np.arange(n), turn, 3)[:, 1:].ravel() for turn in range(3)])
        assert set(range(1, n)) <= set(seen)
    few = spark.createDataFrame([(i, True, words(8, i)) for i in range(12)], "doc_id bigint, learn boolean, text string")
    blocks = scoring.encode_blocks(few.repartition(6), tokenizer, 49407).cache()
    assert scoring.train_model(blocks, tokenizer, 49407).weights["distance"].any()


def test_automaton_and_language(spark, docs, empty):
    text = [1, 2, 1, 1, 2, 3]
    table = language.suffix_automaton(text, 4)
    for a in range(6):
        for b in range(a + 1, 7):
            state = 1
            for s in text[a:b]:
                state = table[state, s]
            assert state
    rows = [(i, " ".join(np.random.default_rng(i).choice(["der", "und", "ist"] if i % 2 else ["the", "and", "was"], 50)),
             "de" if i % 2 else "en", None, None, None) for i in range(60)]
    known = spark.createDataFrame(rows, SCHEMA)
    parser = language.train_parser(known.where("doc_id < 40"))
    got = language.identify_language(known, parser).join(known, "doc_id")
    assert got.where("lang_pred != lang").count() == 0
    odd = {r.doc_id: r.lang_pred for r in language.identify_language(docs, parser).collect()}
    assert odd[0] == odd[1] == odd[13] == "und" != odd[3]
    assert language.identify_language(empty, language.train_parser(empty)).count() == 0


def test_copies_do_not_fill_the_language_sample(spark):
    heading = "x" * 500  # all texts begin alike
    rows = [(f"{heading} {words(300, i)}", "a") for i in range(20)]
    copied = min((t for t, _ in rows), key=lambda t: spark.range(1).select(F.xxhash64(F.lit(t))).first()[0])
    known = spark.createDataFrame(rows + [(copied, "a")] * 50, "text string, lang string")
    once = language.train_parser(spark.createDataFrame(rows, "text string, lang string"), 3000, 10)
    parser = language.train_parser(known, 3000, 10)
    assert (parser.tables[0].shape, parser.phrases_per_char[0]) == (once.tables[0].shape, once.phrases_per_char[0])
    assert {chr(c) for c in parser.alphabet} >= set("tarimoselun")


def test_pipeline_stages_take_odd_rows(spark, tmp_path):
    item = words(15, 70)
    texts = [words(120, 61), words(120, 62), f"{words(60, 63)} {item}", words(120, 64), None, ""]
    rows = [(i if i != 1 else None, t, "en", "s", 0, "x", "y", "z") for i, t in enumerate(texts)]
    rows += [(None, texts[2], "en", "s", 0, "x", "y", "z"), (2, texts[3] + " more", "en", "s", 0, "x", "y", "z"), rows[0], rows[0]]
    docs = spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, copy string, row_number string, leak string")
    spark.createDataFrame([("a", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    one = corpus_pipeline.one_of_each(spark, docs, str(tmp_path))
    assert one.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id or 0, r.text or "") for r in one.collect()) == sorted(
        [(False, 0, texts[0]), (True, 0, texts[1]), (False, 2, texts[2]), (False, 2, texts[3] + " more"), (False, 4, ""), (False, 5, "")])
    clean = corpus_pipeline.without_benchmark(spark, docs, str(tmp_path))
    assert clean.columns == docs.columns and clean.count() == len(rows) - 2
    mix = corpus_pipeline.mixed(spark, docs, str(tmp_path))
    assert mix.columns == docs.columns and 0 < mix.count() <= 2 * len(rows)
    files = corpus_pipeline.encoded(spark, docs, str(tmp_path)).collect()
    assert sorted((r.doc_id is not None, r.doc_id or 0) for r in files) == sorted((r[0] is not None, r[0] or 0) for r in rows)
