"""Conversation repair against a search over all edits; all turns are made up for the tests."""

import heapq
import random
import re
from collections import defaultdict
from hashlib import md5, sha256

import pytest

from roadflow.llm import conversations

SCHEMA = "conv_id long, turn int, role string, text string, codes string"
GRAMMAR = re.compile("(s?(ua)+)?")
BEGUN = re.compile("s|s?(ua)*u|s?(ua)+")


def search(rows):
    """The cheapest and then smallest edits: cost, edits and repaired turns."""
    heap, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, initials, out = heapq.heappop(heap)
        if at == len(rows) and GRAMMAR.fullmatch(initials):
            return cost, edits, out
        if (at, len(initials) and 1 + (len(initials) > 1), initials[-1:]) in seen:
            continue
        seen.add((at, len(initials) and 1 + (len(initials) > 1), initials[-1:]))

        def edit(price, letter, to, turn=()):
            if not turn or BEGUN.fullmatch(initials + (turn[0][0][:1] or "?")):
                heapq.heappush(heap, (cost + price, edits + letter, to, initials + (turn[0][0][0] if turn else ""), out + turn))

        for role in ("user", "assistant"):
            edit(2, "I", at, ((role, ""),))
        if at < len(rows):
            fault, role, text = rows[at]
            edit(3, "D", at + 1)
            if fault in ("none", "truncated"):
                edit(fault == "truncated", "K", at + 1, ((role, text),))
                for new in ("user", "assistant"):
                    edit(2 + (fault == "truncated"), "R", at + 1, ((new, text),))


def brute_force(turns):
    found = {}
    talks = defaultdict(list)
    for key, turn, role, text, *_ in turns:
        talks[key].append((turn is not None, turn or 0, md5((text or "").encode()).hexdigest(), role or "", text or ""))
    for key, talk in talks.items():
        rows, seen = [], set()
        for *_, role, text in sorted(talk):
            end = text.rstrip(" \t\n\x0b\f\r")
            fault = "blank" if not end else "duplicate" if (role, text) in seen else "none" if end[-1] in ".!?" else "truncated"
            seen.add((role, text))
            rows.append((fault, role, text))
        numbers = {turn for known, turn, *_ in talk if known}
        faults = [fault for fault, *_ in rows]
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
        cost, edits, out = search(rows)
        found[key] = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
                      illegal, cost, edits, [(i, *turn) for i, turn in enumerate(out, 1)])
    return found


@pytest.fixture(scope="module")
def turns():
    rnd = random.Random(3)
    rows = []
    for key in range(400):
        for turn in range(rnd.randint(1, 11)):
            role = rnd.choice(["user", "assistant"] * 4 + ["system", "tool", "", None])
            text = rnd.choice([None, "", " \n", "Yes.", "Right?\n", "Well", "Then", "ok"]) if rnd.random() < 0.5 else f"Text {turn}." + " more" * rnd.randint(0, 1)
            rows += [(key, rnd.choice([turn, turn, turn, 2 * turn, None]), role, text, "x")] * rnd.choice([1, 1, 1, 2])
    rows += [(900, i, "user" if i % 2 else "assistant", f"Line {i}." if i % 5 else "Hm.", "x") for i in range(900)]
    return rows


def test_repairs_match_a_search_over_all_edits(spark, turns, monkeypatch):
    monkeypatch.setattr(conversations, "RUN", 64)
    want = brute_force(turns)
    table = spark.createDataFrame(turns, SCHEMA).repartition(5)
    repairs = conversations.repairs(table)
    assert {r[0]: tuple(r)[1:] for r in repairs.collect()} == {key: found[:-1] for key, found in want.items()}
    repaired = conversations.repaired_turns(table, repairs)
    got = defaultdict(list)
    for key, *turn in repaired.collect():
        got[key].append(tuple(turn))
    assert got == {key: found[-1] for key, found in want.items() if found[-1]}
    lines = {key: "\n".join(f"{role}:{text}" for _, role, text in talk) for key, talk in got.items()}
    assert dict(map(tuple, conversations.text_digests(repaired).collect())) == {key: sha256(text.encode()).hexdigest() for key, text in lines.items()}


def test_no_turns(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert conversations.repairs(nothing).count() == 0
    assert conversations.text_digests(conversations.repaired_turns(nothing, conversations.repairs(nothing))).count() == 0
