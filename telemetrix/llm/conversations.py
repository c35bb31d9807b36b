"""Repair of chat conversations by the cheapest edits, with a record of each.

A sound conversation is empty, or an optional system turn followed by pairs of
user and assistant turns. The search for edits sees one letter for each turn
and keeps, for every role a repaired conversation can have reached, the
cheapest record so far. Records share their beginnings.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from telemetrix.llm.tables import stored

WHITESPACE = " \t\n\x0b\f\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3

#: The role last written, and what may follow it. Turns can be kept under these
#: letters, but be changed or inserted only as user or assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
ENDS = (START, ASSISTANT)
MUST_GO = "-"

# Python workers receive this module's functions by value, so executors need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Records:
    """Strings that grow by a letter at the end and share their beginnings.

    A node is a string: its last letter and the node before. Each node knows
    its ancestors 1, 2, 4, ... letters back and a hash of the whole string, so
    that two strings are compared in logarithmic time. Strings with equal
    hashes are compared letter by letter, once, and then known as twins.
    """

    MODULUS, BASE = (1 << 61) - 1, 911_382_323

    def __init__(self):
        self.letter, self.size, self.hash, self.back, self.twin = [""], [0], [0], [[]], [0]

    def grow(self, node: int, letter: str) -> int:
        back, k = [node], 0
        while k < len(self.back[back[k]]):
            back.append(self.back[back[k]][k])
            k += 1
        self.letter.append(letter)
        self.size.append(self.size[node] + 1)
        self.hash.append((self.hash[node] * self.BASE + ord(letter)) % self.MODULUS)
        self.back.append(back)
        self.twin.append(len(self.twin))
        return len(self.twin) - 1

    def cut(self, node: int, size: int) -> int:
        """The first `size` letters of a string."""
        while self.size[node] > size:
            node = self.back[node][(self.size[node] - size).bit_length() - 1]
        return node

    def _first_twin(self, node: int) -> int:
        while self.twin[node] != node:
            node = self.twin[node]
        return node

    def same(self, a: int, b: int) -> bool:
        """Whether two strings of one length are equal."""
        if self.hash[a] != self.hash[b]:
            return False
        checked = []
        a, b = self._first_twin(a), self._first_twin(b)
        while a != b:
            if self.letter[a] != self.letter[b]:
                return False
            checked.append((a, b))
            a, b = self._first_twin(self.back[a][0]), self._first_twin(self.back[b][0])
        for a, b in checked:
            self.twin[b] = a
        return True

    def less(self, a: int, b: int) -> bool:
        """Whether string `a` comes before string `b`."""
        size = min(self.size[a], self.size[b])
        x, y = self.cut(a, size), self.cut(b, size)
        if self.same(x, y):
            return self.size[a] < self.size[b]
        for k in reversed(range(len(self.back[x]))):  # back to the first letters that differ
            if k < len(self.back[x]) and not self.same(self.back[x][k], self.back[y][k]):
                x, y = self.back[x][k], self.back[y][k]
        return self.letter[x] < self.letter[y]

    def text(self, node: int) -> str:
        letters = []
        while node:
            letters.append(self.letter[node])
            node = self.back[node][0]
        return "".join(reversed(letters))


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and record of the cheapest edits that make a conversation sound.

    `turns` has a letter for each turn: the initial of its role, upper case if
    its text is cut short, or MUST_GO. Of equally cheap records the first in
    ASCII order is taken.
    """
    records = Records()

    def offer(best: dict[int, tuple[int, int]], state: int, cost: int, node: int, letter: str) -> bool:
        held = best.get(state)
        if held and held[0] < cost:
            return False
        grown = records.grow(node, letter)
        if held and held[0] == cost and not records.less(grown, held[1]):
            return False
        best[state] = cost, grown
        return True

    def with_inserts(best: dict[int, tuple[int, int]]) -> dict[int, tuple[int, int]]:
        waiting = list(best)
        while waiting:
            state = waiting.pop()
            cost, node = best[state]
            for role, after in FOLLOWS[state].items():
                if role != "s" and offer(best, after, cost + COST[INSERT], node, INSERT):
                    waiting.append(after)
        return best

    best = with_inserts({START: (0, 0)})
    for turn in turns:
        role, extra = turn.lower(), TRUNCATED_COST if turn.isupper() else 0
        reached: dict[int, tuple[int, int]] = {}
        for state, (cost, node) in best.items():
            offer(reached, state, cost + COST[DELETE], node, DELETE)
            if turn == MUST_GO:
                continue
            for new_role, after in FOLLOWS[state].items():
                if new_role == role:
                    offer(reached, after, cost + extra, node, KEEP)
                elif new_role != "s":
                    offer(reached, after, cost + extra + COST[REROLE], node, REROLE)
        best = with_inserts(reached)
    ends = [best[state] for state in ENDS if state in best]
    cost, node = ends[0]
    for other in ends[1:]:
        if other[0] < cost or other[0] == cost and records.less(other[1], node):
            cost, node = other
    return cost, records.text(node)


def written_turns(turns: str, audit: str) -> list[dict]:
    """The turns that a record leaves: their edit, their place among the old turns, and any new role."""
    left, place, state = [], 0, START
    for edit in audit:
        place += edit != INSERT
        if edit == DELETE:
            continue
        role = turns[place - 1].lower() if edit == KEEP else "a" if state == USER else "u"
        state = FOLLOWS[state][role]
        left.append({"edit": edit, "place": None if edit == INSERT else place,
                     "new_role": None if edit == KEEP else "user" if role == "u" else "assistant"})
    return left


class Repair(NamedTuple):
    report: DataFrame
    turns: DataFrame


def find_faults(turns: DataFrame) -> DataFrame:
    """Every turn with its `place` in the conversation, its `fault` and whether its role may follow the last one's."""
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    seen, initial = F.rtrim("text", F.lit(WHITESPACE)), F.substring("role", 1, 1)
    fault = (F.when(seen == "", "blank").when(F.row_number().over(alike) > 1, "duplicate")
             .when(~F.right(seen, F.lit(1)).isin(".", "!", "?"), "truncated"))
    return (rows.withColumn("place", F.row_number().over(in_order))
            .withColumn("pair", F.concat(F.lag(initial).over(in_order), initial))
            .withColumn("fault", fault)
            .withColumn("illegal", F.coalesce(~F.col("pair").isin("su", "ua", "au"), F.lit(False))).drop("pair"))


def repair_conversations(turns: DataFrame) -> Repair:
    """Faults of every conversation and the cheapest edits that make it sound.

    `turns` has `conv_id`, `turn`, `role` and `text`; other columns are
    ignored. Turns follow their number, null first, and then role and text. A
    turn is blank, repeats an earlier one, or is cut short if its text doesn't
    end in `.`, `!` or `?`. Keeping a turn is free, another role costs 3,
    deleting 4 (blank and repeated turns must go), an empty new turn 3, and a
    turn cut short that stays 3. Null roles and texts count as empty; turns
    with a null `conv_id` form one conversation.

    `report` has a row per conversation: `gaps` (turn numbers left out between
    the first and the last), the numbers of `blank`, `duplicate`, `truncated`
    and `illegal` turns (the latter may not follow the one before), `cost` and
    `audit` (K, R, D, I in order for keep, new role, delete, insert).
    `turns` has the repaired turns: `conv_id`, `place`, `edit`, `role`, `text`.
    An empty table gives two empty ones.

    The search gets one letter for each turn; texts are never gathered by
    conversation.
    """
    rows = stored(find_faults(turns), "conversation-faults")
    initial = F.lower(F.substring("role", 1, 1))
    known = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), initial).otherwise("x")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    count = lambda condition: F.count_if(condition).alias
    by_conversation = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[count(F.col("fault") == f)(f) for f in ("blank", "duplicate", "truncated")], count(F.col("illegal"))("illegal"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", letter.alias("letter")))), lambda t: t.letter), "")
        .alias("letters"))

    names = by_conversation.columns

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_edits = functools.lru_cache(100_000)(cheapest_edits)  # most conversations look like many others
        for batch in batches:
            letters = batch.column("letters").to_pylist()
            found = [(known_edits if len(x) <= 64 else cheapest_edits)(x) for x in letters]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array([c for c, _ in found], pa.int64()),
                 pa.array([a for _, a in found], pa.string())], names=[*names, "cost", "audit"])

    schema = StructType([*by_conversation.schema, StructField("cost", LongType()), StructField("audit", StringType())])
    report = stored(by_conversation.mapInArrow(search, schema), "conversation-repairs")

    @F.udf("array<struct<edit string, place int, new_role string>>", useArrow=True)
    def left(letters: str, audit: str) -> list[dict]:
        return written_turns(letters, audit)

    edits = report.select("conv_id", F.posexplode(left("letters", "audit")).alias("at", "e")).select(
        F.col("conv_id").alias("id"), (F.col("at") + 1).alias("at"), "e.*")
    old = rows.select("conv_id", F.col("place").alias("old_place"), "role", "text")
    repaired = edits.join(old, F.col("id").eqNullSafe(old.conv_id) & (F.col("place") == old.old_place), "left").select(
        F.col("id").alias("conv_id"), F.col("at").alias("place"), "edit", F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    return Repair(report.drop("letters"), repaired)
