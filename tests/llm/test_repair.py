"""Conversation repair against a plain dynamic program. All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from functools import lru_cache

import pytest

from rxstar.llm import repair

MESSAGE = "conv_id bigint, turn bigint, role string, text string, extra int"
FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}


def plain_repair(kinds: list[tuple[str, str]]) -> tuple[int, str]:
    """Cheapest (cost, letters) over rows of (initial, fault), trying every edit after every last role."""

    @lru_cache(None)
    def go(at: int, last: str, inserted: int) -> tuple[int, str]:
        ways = [(0, "")] if at == len(kinds) and last in ("", "a") else []
        follow = lambda cost, letter, state, step, more=0: ways.append(
            (cost + go(at + step, state, more)[0], letter + go(at + step, state, more)[1]))
        if inserted < 3:
            follow(3, "I", FOLLOWS[last], 0, inserted + 1)
        if at < len(kinds):
            initial, fault = kinds[at]
            extra = 3 if fault == "truncated" else 0
            follow(4, "D", last, 1)
            if fault in ("", "truncated"):
                follow(3 + extra, "R", FOLLOWS[last], 1)
                if initial == FOLLOWS[last] or (last, initial) == ("", "s"):
                    follow(extra, "K", initial, 1)
        return min(ways, default=(10**9, ""))

    return go(0, "", 0)


def faults(rows: list[tuple[str, str]]) -> list[str]:
    out = []
    for k, (role, text) in enumerate(rows):
        said = text.strip(" \t\n\v\f\r")
        out.append("blank" if not said else "duplicate" if (role, text) in rows[:k] else "truncated" if said[-1] not in ".!?" else "")
    return out


def plain_report(rows: list[tuple]) -> dict:
    turns = [r[0] for r in rows if r[0] is not None]
    said = [(role or "", text or "") for _, role, text in rows]
    found = faults(said)
    # A repeated row must go whatever else is wrong with it.
    cost, letters = plain_repair([(role[:1], fault) for (role, _), fault in zip(said, found)])
    lines, last, rest = [], "", iter(said)
    for letter in letters:
        role, text = ("", "") if letter == "I" else next(rest)
        if letter == "D":
            continue
        last = role[0] if letter == "K" else FOLLOWS[last]
        lines.append(f"{role if letter == 'K' else {'u': 'user', 'a': 'assistant'}[last]}:{text}")
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(said, said[1:])]
    return {
        "gaps": max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
        **{name: found.count(name) for name in ("blank", "duplicate", "truncated")},
        "illegal": sum(pair not in ("su", "ua", "au") for pair in pairs), "cost": cost, "audit": letters,
        "repaired_sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    }


def test_letters_are_the_first_of_the_cheapest():
    rng = random.Random(3)
    for size in range(12):
        for _ in range(150):
            kinds = [(rng.choice("suax"), rng.choice(["", "", "duplicate", "truncated"])) for _ in range(size)]
            assert repair.cheapest_repair(tuple(i + f[:1] for i, f in kinds)) == plain_repair(kinds)


@pytest.fixture(scope="module")
def conversations() -> dict[int, list[tuple]]:
    rng = random.Random(8)
    texts = ["Yes.", "Why?", "Go on", "Stop! \n", "", " \t", None, "naïve ✓.", "word " * 3000 + "."]
    roles = ["user", "assistant", "user", "assistant", "system", None, "", "User", "agent"]
    out = {}
    for conv_id in range(150):
        rows = [(None if rng.random() < 0.1 else 2 * k, rng.choice(roles), rng.choice(texts)) for k in range(rng.randint(1, 12))]
        rows += [r for r in rows if rng.random() < 0.1]  # sent twice
        # Rows that share a turn are equal here, or their order would be open.
        first = {}
        out[conv_id] = sorted((first.setdefault(r[0], r) for r in rows), key=lambda r: (r[0] is not None, r[0] or 0))
    out[900] = [(k, "user" if k % 2 else "assistant", f"Line {k}.") for k in range(3000)]
    return out


def test_repair_report_matches_a_plain_version(spark, conversations):
    rows = [(c, *r, 1) for c, turns in conversations.items() for r in turns]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in [*conversations, 5000]], "conv_id bigint")
    report = {r["conv_id"]: r.asDict() for r in repair.repair_report(spark.createDataFrame(rows, MESSAGE).repartition(5), ids).collect()}
    assert report.pop(5000) == {"conv_id": 5000, **plain_report([])}, "a conversation without messages"
    long = report.pop(900)
    assert (long["cost"], long["audit"]) == (6, "I" + "K" * 3000 + "I")
    assert len(report) == len(conversations) - 1
    for conv_id, got in report.items():
        assert got == {"conv_id": conv_id, **plain_report(conversations[conv_id])}, conversations[conv_id]


def test_repaired_conversations_are_sound(spark, conversations):
    rows = spark.createDataFrame([(c, *r, 1) for c, turns in conversations.items() for r in turns], MESSAGE)
    said = defaultdict(list)
    for r in repair.apply_edits(rows, repair.audit_conversations(rows)).collect():
        said[r["conv_id"]].append((r["position"], r["role"][0]))
    for turns in said.values():
        initials = "".join(initial for _, initial in sorted(turns)).removeprefix("s")
        assert initials and initials == "ua" * (len(initials) // 2)


def test_no_conversations(spark):
    empty = spark.createDataFrame([], MESSAGE)
    assert repair.repair_report(empty, empty).collect() == []
