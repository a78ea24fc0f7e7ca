"""Repairing the structure of conversations with the cheapest edits.

A conversation should be a system turn, if any, and then turns of user and
assistant in alternation, with no blank, repeated or cut-off turns. A Viterbi
search over who may speak next finds the edits that cost least. The edits of all
surviving paths form a tree of back-pointers, in which each edit knows how many
go on from it. An edit that has become every survivor's ancestor is final and is
given out at once, so only the turns on which survivors still differ are held.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: What counts as white space in a turn.
SPACE = " \t\n\v\f\r"
#: Costs of giving a turn another role, deleting it, adding an empty one, and keeping one that is cut off.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: From any state, whatever another state's path goes on to do can be matched for so much more: by adding up to two
#: turns and deleting a system turn. A path that costs more than this above the cheapest can't win.
MATCH = 2 * INSERT + DELETE

#: Who may speak after whom: the state after each role's turn, by the initial of the role.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {
    START: {"s": SYSTEM, "u": USER},
    SYSTEM: {"u": USER},
    USER: {"a": ASSISTANT},
    ASSISTANT: {"u": USER},
}
#: After each state, the one role out of user and assistant that may follow.
SPEAKER = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}


class Turn(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str | None


class Edit:
    """An edit of a path: its letter, role and turn, the edit before it, and those that follow on surviving paths."""

    __slots__ = ("before", "letter", "role", "turn", "followers")

    def __init__(self, before: Edit | None, letter: str = "", role: str = "", turn: Turn | None = None):
        self.before, self.letter, self.role, self.turn = before, letter, role, turn
        self.followers: list[Edit] = []
        if before:
            before.followers.append(self)


def _forget(edit: Edit) -> None:
    """Take a path that does not survive out of the tree, up to where others branch off."""
    while edit.before and not edit.followers:
        edit.before.followers.remove(edit)
        edit = edit.before


def _after(state: int, turn: Turn) -> Iterator[tuple[str, int, int]]:
    """What may be done with a turn in a state: letter, cost, next state."""
    yield "D", DELETE, state
    if turn.fault not in ("blank", "duplicate"):
        cost = TRUNCATED if turn.fault == "truncated" else 0
        if turn.role[:1] in NEXT[state]:
            yield "K", cost, NEXT[state][turn.role[:1]]
        yield "R", cost + REROLE, NEXT[state][SPEAKER[state][0]]


def _with_inserts(state: int) -> Iterator[tuple[str, int, int]]:
    """A state and those that up to two added turns lead to; more would only lead back at a higher cost."""
    for added in range(3):
        yield "I" * added, added * INSERT, state
        state = NEXT[state][SPEAKER[state][0]]


def cheapest_edits(turns: Iterable[Turn]) -> Iterator[tuple[str, str, Turn | None]]:
    """The cheapest edits that put a conversation in order: letter, role from then on, and the turn edited.

    K keeps a turn, R gives it the other role, D deletes it and I adds an empty
    one (which has no turn). Of equally cheap edits those whose letters come first
    in ASCII order are taken. Survivors are ranked by the order of all their
    letters so far. No survivor's letters begin another's, since each path has
    dealt with the same turns; so the ranks and the new letters compare complete paths.
    """
    root = Edit(None)
    survivors = {START: (0, 0, root)}  # cost, rank among the survivors, last edit
    for turn in turns:
        best: dict[int, tuple] = {}
        for origin, (cost, rank, _) in survivors.items():
            for added, price, state in _with_inserts(origin):
                for letter, more, to in _after(state, turn):
                    path = (cost + price + more, rank, added + letter, origin)
                    if to not in best or path < best[to]:
                        best[to] = path
        limit = min(best.values())[0] + MATCH
        best = {to: path for to, path in best.items() if path[0] <= limit}
        order = {path[1:]: i for i, path in enumerate(sorted(best.values(), key=lambda path: path[1:]))}
        ends = [last for _, _, last in survivors.values()]
        survivors = {
            to: (path[0], order[path[1:]], _extend(survivors[path[3]][2], path[3], path[2], turn))
            for to, path in best.items()
        }
        for last in ends:
            _forget(last)
        while len(root.followers) == 1:
            root = root.followers[0]
            root.before = None
            yield root.letter, root.role, root.turn
    final = [
        (cost + price, rank, added, origin)
        for origin, (cost, rank, _) in survivors.items()
        for added, price, state in _with_inserts(origin)
        if state in (START, ASSISTANT)
    ]
    _, _, added, origin = min(final)
    edit, rest = _extend(survivors[origin][2], origin, added, None), []
    while edit is not root:
        rest.append((edit.letter, edit.role, edit.turn))
        edit = edit.before
    yield from reversed(rest)


def _extend(last: Edit, state: int, letters: str, turn: Turn | None) -> Edit:
    """Add edits to a path that has led to a state, and give back the last one."""
    for letter in letters:
        role = "" if letter == "D" else turn.role if letter == "K" else SPEAKER[state]
        last = Edit(last, letter, role, None if letter == "I" else turn)
        state = NEXT[state][role[0]] if role else state
    return last


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of each conversation, which stand together, as (conv_id, rows); none is held longer than it is read."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    return groupby(rows, key=lambda row: row[0])


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Rows as batches of about so many characters; the last column is the one that may be long."""
    held, length = [], 0
    for row in rows:
        held.append(row)
        length += 100 + len(row[-1])
        if length >= size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, length = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def repair_conversations(rows: DataFrame) -> DataFrame:
    """Repair each conversation of a table of turns (conv_id, turn, role, text), one row per edit.

    Turns are taken by `turn`, missing ones first, and by role and text where it is
    repeated. Missing roles and texts count as one space. A turn's fault is the first
    that holds: `blank` (nothing but white space), `duplicate` (its role and text stood
    earlier in the conversation) or `truncated` (it does not end in `.`, `!` or `?`).
    Blank and duplicate turns are deleted; the others are edited as `cheapest_edits` says.

    `conv_id`, `edit` (K, R, D or I), `turn`, `was` (the role before), `fault`, `role`
    (the role from then on, empty if deleted) and `text`. A row with a null `turn` and
    `was` is an added turn. A conversation's edits stand together and in order, within
    one partition, and stay so in steps that don't shuffle. Turns with a missing
    conv_id make up one conversation. Apply the role and text of all rows that are not
    deleted to get the repaired conversation.

    Turns are shuffled once, by conversation, and then read as a stream: a conversation
    of any length needs memory only for the turns on which the search is undecided. That
    can be all of them where the last turn decides what happens to the first, as in a
    conversation of nothing but user turns.
    """
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(" "))
    turns = rows.select("conv_id", F.col("turn").cast("long"), role.alias("role"), text.alias("text"))
    end = F.rtrim("text", F.lit(SPACE))
    ends_well = F.right(end, F.lit(1)).isin(".", "!", "?")
    turns = turns.withColumn("fault", F.when(end == "", "blank").when(~ends_well, "truncated")).repartition("conv_id")
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    ordered = turns.withColumn("copy", copy).sortWithinPartitions("conv_id", "turn", "role", "text", "copy")
    found = F.when((F.col("fault") == "blank") | (F.col("copy") == 1), F.col("fault")).otherwise("duplicate")
    ordered = ordered.select("conv_id", "turn", "role", found.alias("fault"), "text")
    schema = T.StructType(
        [
            ordered.schema["conv_id"],
            T.StructField("edit", T.StringType()),
            T.StructField("turn", T.LongType()),
            *[T.StructField(name, T.StringType()) for name in ("was", "fault", "role", "text")],
        ]
    )

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        kinds = [first.schema.types[0], pa.string(), pa.int64(), *[pa.string()] * 4]

        def edits() -> Iterator[tuple]:
            for conv_id, turns in _by_conversation(_chain(first, batches)):
                given = (Turn(turn, role, text, fault) for _, turn, role, fault, text in turns)
                for letter, role, turn in cheapest_edits(given):
                    if turn is None:
                        yield conv_id, letter, None, None, None, role, ""
                    else:
                        yield conv_id, letter, turn.turn, turn.role, turn.fault, role, turn.text

        yield from _in_batches(edits(), pa.schema(list(zip(schema.names, kinds))))

    return ordered.mapInArrow(repair, schema)


def _chain(first: pa.RecordBatch, others: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from others


def summarise_repairs(edits: DataFrame) -> DataFrame:
    """What was wrong with each conversation and what its repair comes to, from the rows of `repair_conversations`.

    Takes the table as it came, with its rows still in order. One row per conversation:
    `gaps` (numbers missing between the least and the greatest turn), `blank`, `duplicate`
    and `truncated` turns, `illegal` (neighbouring turns whose roles may not follow each
    other), `cost` of the edits, `audit` (their letters) and `repaired_sha256` (of the
    repaired turns as `role:text` lines).
    """
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = T.StructType(
        [
            edits.schema["conv_id"],
            *[T.StructField(name, T.LongType()) for name in names],
            T.StructField("repaired_sha256", T.StringType()),
            T.StructField("audit", T.StringType()),
        ]
    )

    def summary(conv_id, rows: Iterator[tuple]) -> tuple:
        faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        letters, digest, between = [], sha256(), b""
        illegal = cost = distinct = 0
        least = last = before = None
        for _, letter, turn, was, fault, role, text in rows:
            letters.append(letter)
            cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[letter]
            cost += TRUNCATED * (fault == "truncated" and letter != "D")
            if letter != "D":
                digest.update(between + f"{role}:{text}".encode())
                between = b"\n"
            if letter == "I":
                continue
            if fault:
                faults[fault] += 1
            illegal += before is not None and before + was[:1] not in ("su", "ua", "au")
            before = was[:1]
            if turn is not None and turn != last:
                least = turn if least is None else least
                last, distinct = turn, distinct + 1
        gaps = 0 if last is None else last - least + 1 - distinct
        return conv_id, gaps, *faults.values(), illegal, cost, digest.hexdigest(), "".join(letters)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        kinds = [first.schema.types[0], *[pa.int64()] * 6, pa.string(), pa.string()]
        rows = (summary(conv_id, rows) for conv_id, rows in _by_conversation(_chain(first, batches)))
        yield from _in_batches(rows, pa.schema(list(zip(schema.names, kinds))))

    return edits.mapInArrow(summarise, schema)
