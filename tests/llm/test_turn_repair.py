"""Conversation repair against a search through all edits, on conversations made up for the test."""

import hashlib
import random
import re
from functools import cache

import pytest

from ridecount.llm import turn_repair

TEXTS = ["Hello.", "Hello", " \t", "", "Why? ", "a!", "b\n", None]
GRAMMAR = re.compile(r"(s?(ua)+)?")


def brute_force(turns):
    """Everything a report says, for turns in order."""
    turns = [(n, " " if r is None else r, " " if t is None else t) for n, r, t in turns]
    seen, faults = set(), []
    for _, role, text in turns:
        bare = text.rstrip("\t\n\x0b\f\r ")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))

    @cache
    def best(at, last, inserted):
        """Cheapest edits from turn ``at`` on, after a turn with initial ``last``: cost, edits, turns left."""
        ways = [(0, "", ())] if at == len(turns) and last in ("", "a") else []
        def add(cost, edit, initial, turn, step):
            if initial is None or last + initial in ("s", "u", "su", "ua", "au"):
                more = best(at + step, last if initial is None else initial, 0 if step else inserted + 1)
                if more:
                    ways.append((cost + more[0], edit + more[1], (*turn, *more[2])))
        if inserted < 3:
            for role in ("user", "assistant"):
                add(2, "I", role[0], [f"{role}:"], 0)
        if at < len(turns):
            _, role, text = turns[at]
            add(3, "D", None, [], 1)
            if faults[at] not in ("blank", "duplicate"):
                cut = faults[at] == "truncated"
                add(cut, "K", role[:1], [f"{role}:{text}"], 1)
                for other in ("user", "assistant"):
                    add(2 + cut, "R", other[0], [f"{other}:{text}"], 1)
        return min(ways) if ways else None

    cost, audit, left = best(0, "", 0)
    assert GRAMMAR.fullmatch("".join(t[0] for t in left))
    numbers = [n for n, _, _ in turns if n is not None]
    initials = [r[:1] for _, r, _ in turns]
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            hashlib.sha256("\n".join(left).encode()).hexdigest())


@pytest.fixture(scope="module")
def conversations():
    draw = random.Random(4)
    found = {None: [(None, "user", "Hi."), (3, "system", "x.")]}
    for number in range(150):
        turns = [(draw.choice([None, i, i, i, i + 1]), draw.choice(["user", "assistant", "assistant", "user", "system", None, "tool"]),
                  draw.choice(TEXTS) if draw.random() < 0.5 else f"Text {i}.") for i in range(draw.randrange(1, 12))]
        found[number] = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or " ", t[2] if t[2] is not None else " "))
    return found


@pytest.mark.parametrize("slice_bits", [12, 1])
def test_repairs_match_a_search_through_all_edits(spark, monkeypatch, conversations, slice_bits):
    monkeypatch.setattr(turn_repair, "SLICE_BITS", slice_bits)
    rows = [(c, *turn) for c, turns in conversations.items() for turn in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS place", "2 AS cost")
    ids = spark.createDataFrame([(c,) for c in [*conversations, 999]], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in turn_repair.repair_report(turns.repartition(5), ids).collect()}
    nothing = (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    expected = {c: brute_force(turns) for c, turns in conversations.items()} | {999: nothing}
    wrong = [(conversations[c], found[c], expected[c]) for c in expected if found.get(c) != expected[c]]
    assert found.keys() == expected.keys() and not wrong, wrong[:3]
    assert turn_repair.repair_report(turns.limit(0)).count() == 0


def test_one_long_conversation(spark):
    length = 30_000
    turns = spark.range(length).selectExpr("1 AS conv_id", "id AS turn", "IF(id % 2 = 0, 'user', 'assistant') AS role", "concat(id, '.') AS text")
    repaired, report = turn_repair.repair_turns(turns.where("turn <> 20001"))
    row = report.first()
    assert (row.gaps, row.cost, row.illegal) == (1, 2, 1)
    assert repaired.count() == length and repaired.where("edit = 'I'").first().role == "assistant"
