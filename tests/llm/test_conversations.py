"""Conversation repair against a search through all edits. All turns here are made up for the tests."""

import itertools
import re

import numpy as np
import pytest

from telemetrix.llm.conversations import MUST_GO, Records, cheapest_edits, repair_conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, place string, letter string, id string"


def all_edits(turns):
    """The cheapest and then first record, by trying every edit."""
    found = []

    def go(i, roles, cost, audit, inserted):
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, audit))
        for role in "ua" * (inserted < 2):
            go(i, roles + role, cost + 3, audit + "I", inserted + 1)
        if i < len(turns):
            go(i + 1, roles, cost + 4, audit + "D", 0)
            if turns[i] != MUST_GO:
                extra = 3 if turns[i].isupper() else 0
                go(i + 1, roles + turns[i].lower(), cost + extra, audit + "K", 0)
                for role in "ua":
                    go(i + 1, roles + role, cost + extra + 3, audit + "R", 0)

    go(0, "", 0, "", 0)
    return min(found)


def test_cheapest_edits():
    letters = "uasxUAS" + MUST_GO
    cases = ["".join(c) for n in range(4) for c in itertools.product(letters, repeat=n)]
    rng = np.random.default_rng(1)
    for case in [*cases[:73], *rng.choice(cases[73:], 60), "uuau", "aauu", "suuu"]:
        assert cheapest_edits(case) == all_edits(case), case


@pytest.mark.parametrize("base", [911_382_323, 0])  # with base 0, strings that end alike share their hash
def test_records_compare_as_strings(base, monkeypatch):
    monkeypatch.setattr(Records, "BASE", base)
    rng, records, texts = np.random.default_rng(4), Records(), [""]
    for _ in range(300):
        node = int(rng.integers(max(0, len(texts) - 20), len(texts)))
        letter = str(rng.choice(["D", "K"], p=[0.1, 0.9]))
        assert records.grow(node, letter) == len(texts)
        texts.append(texts[node] + letter)
    for a, b in rng.integers(0, len(texts), (3000, 2)):
        assert records.less(a, b) == (texts[a] < texts[b])
    assert [records.text(i) for i in range(len(texts))] == texts


def test_repair(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello.\n"),
        (2, 3, "assistant", "So it is."), (2, 0, "user", "Is it?"), (2, 0, "user", "Is it?"), (2, 5, "user", " \t"),
        (3, 1, "user", "and then"), (3, None, None, None), (None, 1, "user", "Lost?"), (None, 7, "tool", "Found."),
        (4, 2, "user", "x" * 100_000 + "."), (5, None, "user", "")]
    report, turns = repair_conversations(spark.createDataFrame([(*r, "a", "b", "c") for r in rows], SCHEMA).repartition(4))
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    assert report.columns == ["conv_id", *names]
    assert {r.conv_id: tuple(r)[1:] for r in report.collect()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (3, 1, 1, 0, 1, 8, "KDKD"), 3: (0, 1, 0, 1, 1, 8, "DD"),
        None: (5, 0, 0, 0, 1, 3, "KR"), 4: (0, 0, 0, 0, 0, 3, "KI"), 5: (0, 1, 0, 0, 0, 4, "D")}
    left = {}
    for r in sorted(turns.collect(), key=lambda r: r.place):
        left.setdefault(r.conv_id, []).append((r.edit, r.role, r.text[:9]))
    assert left == {
        1: [("K", "system", "Be kind."), ("K", "user", "Hi!"), ("K", "assistant", "Hello.\n")],
        2: [("K", "user", "Is it?"), ("K", "assistant", "So it is.")],
        None: [("K", "user", "Lost?"), ("R", "assistant", "Found.")],
        4: [("K", "user", "x" * 9), ("I", "assistant", "")]}


def test_empty_table(spark):
    report, turns = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert report.count() == turns.count() == 0
