"""Conversation repair against a plain search over all edits, on made-up turns."""

import random

import pytest

from phredflow.llm.conversations import repair_conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, symbol int, copies string"
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def plain_repair(rows):
    """Faults, least cost, first audit and repaired turns of ``role, text`` rows in order."""
    seen, faults = set(), []
    for row in rows:
        said = row[1].strip(" \t\n\v\f\r")
        faults.append("blank" if not said else "duplicate" if row in seen else "truncated" if said[-1] not in ".!?" else "")
        seen.add(row)
    best = {"": (0, "", ())}

    def put(found, state, cost, audit, turns):
        if state not in found or (cost, audit) < found[state][:2]:
            found[state] = cost, audit, turns
            return True

    def insert(found):
        while any([put(found, NEXT[s], c + 2, a + "I", t + ((NAMES[NEXT[s]], ""),)) for s, (c, a, t) in list(found.items())]):
            pass

    for (role, text), fault in zip(rows, faults):
        insert(best)
        found = {}
        for state, (cost, audit, turns) in best.items():
            put(found, state, cost + 3, audit + "D", turns)
            if fault in ("blank", "duplicate"):
                continue
            cost += fault == "truncated"
            if role[:1] == NEXT[state] or (role[:1], state) == ("s", ""):
                put(found, role[:1], cost, audit + "K", turns + ((role, text),))
            put(found, NEXT[state], cost + 2, audit + "R", turns + ((NAMES[NEXT[state]], text),))
        best = found
    insert(best)
    cost, audit, turns = min(best[state] for state in ("", "a") if state in best)
    initials = [role[:1] for role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return [*(faults.count(fault) for fault in ("blank", "duplicate", "truncated")), illegal, cost, audit], list(turns)


def made_up(seed, n, turns):
    rng = random.Random(seed)
    roles = ["user", "assistant", "system", "tool", "", None, "User"]
    texts = ["Yes.", "No!", "Why", " \n", "", None, "a. ", "Well?\t", " ", "ok"] + [f"Turn {i}." for i in range(20)]
    return [(rng.randrange(n) or None, rng.choice([None, *range(turns)]), rng.choice(roles[:2] * 4 + roles), rng.choice(texts), 1, "x") for _ in range(n * 6)]


# One long conversation, mostly copies of a few turns, that no partition holds as a whole.
LONG = [(7, i % 40, ("user", "assistant")[i % 3 == 1], f"Part {i % 50}{'.' if i % 7 else ''}", 0, "") for i in range(900)]


@pytest.mark.parametrize("rows", [made_up(1, 60, 9), LONG + made_up(2, 5, 4)], ids=["short", "long"])
def test_repair_is_the_cheapest_and_first_of_its_cost(spark, rows):
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "5"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        summary, repaired = (result.collect() for result in repair_conversations(spark.createDataFrame(rows, SCHEMA)))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    found = {row.conv_id: row for row in summary}
    conversations = {}
    for conversation, turn, role, text, *_ in rows:
        conversations.setdefault(conversation, []).append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    assert set(found) == set(conversations)
    assert len(summary) == len(found)
    for conversation, turns in conversations.items():
        known = {turn for has, turn, *_ in turns if has}
        expected, left = plain_repair([turn[2:] for turn in sorted(turns)])
        row = found[conversation]
        assert row.gaps == (max(known) - min(known) + 1 - len(known) if known else 0)
        assert [row.blank, row.duplicate, row.truncated, row.illegal, row.cost, row.audit] == expected
        result = sorted((r for r in repaired if r.conv_id == conversation), key=lambda r: (r.piece, r.place))
        assert [(r.role, r.text) for r in result] == left


def test_no_turns_give_no_conversations(spark):
    summary, repaired = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert summary.count() == repaired.count() == 0
