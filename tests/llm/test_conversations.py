"""Conversation repair against trying out all edits; all turns are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re
import tracemalloc
from hashlib import sha256

from trendspark.llm.conversations import Turn, cheapest_edits, repair_conversations, summarise_repairs

#: Roles of the search's turns; the last stands for a role that no order allows.
ROLES = ["system", "user", "assistant", "tool"]


def faults(turns: list[tuple]) -> list[str | None]:
    seen, found = set(), []
    for _, role, text in turns:
        end = text.strip(" \t\n\v\f\r")
        copy = (role, text) in seen
        found.append("blank" if not end else "duplicate" if copy else "truncated" if end[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def all_repairs(turns: list[tuple], most_added: int = 2):
    """Every way to edit a few turns that gives an orderly conversation: cost, letters, repaired turns."""
    options = []
    for (_, role, text), fault in zip(turns, faults(turns)):
        extra = 5 if fault == "truncated" else 0
        options.append([(2, "D", None)])
        if fault not in ("blank", "duplicate"):
            options[-1] += [(extra, "K", (role, text)), *[(1 + extra, "R", (r, text)) for r in ROLES[1:3]]]
    added = [
        [(5 * n, "I" * n, [(r, "") for r in roles]) for roles in itertools.product(ROLES[1:3], repeat=n)]
        for n in range(most_added + 1)
    ]
    added = list(itertools.chain(*added))
    for edits in itertools.product(*options):
        for between in itertools.product(added, repeat=len(turns) + 1):
            kept, cost, letters = [*between[0][2]], between[0][0], between[0][1]
            for (price, letter, turn), (more, new, turns_added) in zip(edits, between[1:]):
                cost, letters = cost + price + more, letters + letter + new
                kept += [turn] * (turn is not None) + turns_added
            if re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in kept)):
                yield cost, letters, kept


def test_edits_are_the_cheapest_and_least_of_all():
    rng = random.Random(4)
    texts = ["Yes.", "No!", "cut", " ", "Why?"]
    for size in [0, 1, 1, 2, 2, 2, 2, 3, 3, 3, 3, 3, 3, 3]:
        turns = [(i, rng.choice(ROLES), rng.choice(texts)) for i in range(size)]
        cost, letters, kept = min(all_repairs(turns, 2 if size < 3 else 1))
        found = list(cheapest_edits(Turn(*t, fault) for t, fault in zip(turns, faults(turns))))
        assert "".join(letter for letter, _, _ in found) == letters
        assert [(role, turn.text if turn else "") for letter, role, turn in found if letter != "D"] == kept


def least_by_table(turns: list[tuple]) -> tuple[int, str]:
    """The same choice for longer conversations, from a table of whole letter strings by allowed next role."""
    after = {"": "su", "s": "u", "u": "a", "a": "u"}

    def add(table, state, path):
        if state not in table or path < table[state]:
            table[state] = path
            for role in set(after[state]) - {"s"}:
                add(table, role, (path[0] + 5, path[1] + "I"))

    best = {}
    add(best, "", (0, ""))
    for (_, role, _), fault in zip(turns, faults(turns)):
        new = {}
        for state, (cost, letters) in best.items():
            add(new, state, (cost + 2, letters + "D"))
            if fault not in ("blank", "duplicate"):
                extra = 5 if fault == "truncated" else 0
                if role[0] in after[state]:
                    add(new, role[0], (cost + extra, letters + "K"))
                for other in set(after[state]) - {"s"}:
                    add(new, other, (cost + extra + 1, letters + "R"))
        best = new
    return min(best[state] for state in ("", "a") if state in best)


def test_long_conversations_with_many_ties():
    rng = random.Random(5)
    for roles in (ROLES, ["user"], ["assistant"], ["user", "assistant"]):
        for _ in range(40):
            turns = [(i, rng.choice(roles), rng.choice(["cut", "", f"{i}.", f"{i}.", f"{i}!"])) for i in range(40)]
            found = list(cheapest_edits(Turn(*t, fault) for t, fault in zip(turns, faults(turns))))
            assert "".join(letter for letter, _, _ in found) == least_by_table(turns)[1]


def test_memory_does_not_grow_with_the_conversation():
    turns = (Turn(i, ROLES[1 + i % 2], f"{i} " * 500 + ".", None) for i in range(5_000))
    tracemalloc.start()
    assert sum(1 for _ in cheapest_edits(turns)) == 5_000
    assert tracemalloc.get_traced_memory()[1] < 1_000_000  # all texts have over 20 MB
    tracemalloc.stop()


def test_tables_of_turns(spark):
    rng = random.Random(6)
    rows = []
    for conv in [*range(60), None]:
        for _ in range(rng.randrange(1, 9)):
            row = (conv, rng.choice([None, 0, 1, 2, 3, 7]), rng.choice([*ROLES, None]), rng.choice(["Yes.", "no", "", None]))
            rows += [(*row, "a column of the same name")] * rng.choice([1, 1, 2])
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string")
    found = {r.conv_id: r for r in summarise_repairs(repair_conversations(table.repartition(3))).collect()}
    assert len(found) == 61
    for conv, r in found.items():
        turns = sorted(
            ((turn, role or " ", " " if text is None else text) for c, turn, role, text, _ in rows if c == conv),
            key=lambda t: (t[0] is not None, t[0] or 0, *t[1:]),
        )
        kinds, numbers = faults(turns), {t for t, _, _ in turns if t is not None}
        assert (r.cost, r.audit) == least_by_table(turns)
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(kinds.count, ("blank", "duplicate", "truncated")))
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        initials = [role[0] for _, role, _ in turns]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        edited, given = [], iter(turns)
        for letter in r.audit:
            turn = next(given) if letter != "I" else (None, "", "")
            if letter != "D":
                speaker = "assistant" if edited and edited[-1].startswith("user:") else "user"
                edited.append(f"{turn[1] if letter == 'K' else speaker}:{turn[2]}")
        assert r.repaired_sha256 == sha256("\n".join(edited).encode()).hexdigest()
    assert summarise_repairs(repair_conversations(table.where("false"))).collect() == []
