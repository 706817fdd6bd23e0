"""Conversation repair against a search over all edits, and on odd rows."""

from __future__ import annotations

import hashlib
import heapq
import random

from meterlake.llm import dialogue_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, position string"


def cheapest(rows):
    """(cost, edits, repaired turns) by Dijkstra's search over states and turns read."""
    seen, faults = set(), []
    for role, text in rows:
        body = text.strip(" \t\n\r\x0b\x0c")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, edits, at, last, out = heapq.heappop(queue)
        if at == len(rows) and last in ("", "a"):
            return cost, edits, out, faults
        if (at, last) in done:
            continue
        done.add((at, last))
        after = "a" if last == "u" else "u"
        full = {"u": "user", "a": "assistant"}[after]
        heapq.heappush(queue, (cost + 2, edits + "I", at, after, (*out, f"{full}:")))
        if at < len(rows):
            role, text = rows[at]
            heapq.heappush(queue, (cost + 3, edits + "D", at + 1, last, out))
            if faults[at] in (None, "truncated"):
                extra = faults[at] == "truncated"
                heapq.heappush(queue, (cost + 2 + extra, edits + "R", at + 1, after, (*out, f"{full}:{text}")))
                if role[:1] == after or (role[:1] == "s" and last == ""):
                    heapq.heappush(queue, (cost + extra, edits + "K", at + 1, role[:1], (*out, f"{role}:{text}")))
    raise AssertionError("no repair")


def check(spark, chats, **options):
    """``chats``: turns as (role, text) by conversation, made up for the test."""
    rows = [(c, t, role, text, "x") for c, turns in chats.items() for t, (role, text) in enumerate(turns)]
    faults = repair.find_faults(spark.createDataFrame(rows, SCHEMA).repartition(3))
    plans = {r.conv_id: r for r in repair.plan_repairs(faults, **options).collect()}
    for c, turns in chats.items():
        assert (plans[c].cost, plans[c].audit) == cheapest(turns)[:2], turns


def test_repairs_equal_a_search_over_all_edits(spark):
    rng = random.Random(3)
    roles = ("user", "user", "assistant", "assistant", "system", "tool")
    texts = ("One.", "Two!", "Three?", "cut", "", " \n", "Four. ")
    chats = {c: [(rng.choice(roles), rng.choice(texts) if rng.random() < 0.4 else f"{rng.random()}.") for _ in range(rng.randrange(1, 14))] for c in range(150)}
    check(spark, chats)


def test_long_conversations_are_parsed_in_blocks(spark, monkeypatch):
    rng = random.Random(4)
    monkeypatch.setattr(repair, "BLOCKS_PER_MERGE", 3)
    chats = {c: [(rng.choice(("user", "assistant")), f"{rng.random()}{rng.choice('. ')}") for _ in range(n)] for c, n in enumerate((200, 7, 65, 1))}
    check(spark, chats, turns_per_block=4)


def test_report_of_odd_conversations(spark):
    rows = [
        (1, None, "user", "Hi.", None), (1, 5, "assistant", "Yes.", None), (1, 8, None, "Who?", None),
        (2, 3, None, None, None), (2, 3, None, None, None),
        (3, 0, "system", "Be kind.", None), (3, 0, "system", "Be kind.", None), (3, 1, "user", "So", None),
        (None, 0, "user", "Nobody.", None),
    ]
    turns = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(1,), (4,), (3,), (2,), (4,), (None,)], "conv_id long")
    got = {r[0]: tuple(r)[1:-1] for r in repair.repair_report(turns, ids).collect()}
    assert got == {
        1: (2, 0, 0, 0, 1, 3, "KKD"),
        2: (0, 2, 0, 0, 1, 6, "DD"),
        3: (0, 0, 1, 1, 1, 6, "KDKI"),
        4: (0, 0, 0, 0, 0, 0, ""),
    }
    assert repair.repair_report(turns.limit(0)).count() == 0


def test_digests_cover_the_repaired_turns(spark):
    rng = random.Random(9)
    chats = {c: [(rng.choice(("user", "assistant", "system")), rng.choice(("Ja.", "é\n!", "cut", f"{k}."))) for k in range(c % 9 + 1)] for c in range(60)}
    rows = [(c, t, role, text, None) for c, turns in chats.items() for t, (role, text) in enumerate(turns)]
    report = repair.repair_report(spark.createDataFrame(rows, SCHEMA))
    for r in report.collect():
        said = "\n".join(cheapest(chats[r.conv_id])[2])
        assert r.repaired_sha256 == hashlib.sha256(said.encode()).hexdigest(), r
