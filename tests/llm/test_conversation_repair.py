"""Conversation repair against a search over all edits. All turns here are made up for the tests."""

from __future__ import annotations

import heapq
import random

import numpy as np

from meterflow.llm import conversation_repair as repair

NEXT = {0: 2, 1: 2, 2: 3, 3: 2}
SOUND = {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("u", 3): 2, ("a", 2): 3}


def search(turns):
    """Cheapest edits by a search ordered by cost, then audit; turns are (role initial, fault code)."""
    queue, seen = [(0, "", 0, 0)], set()
    while True:
        cost, audit, i, state = heapq.heappop(queue)
        if i == len(turns) and state in (0, 3):
            return cost, audit.encode()
        if (i, state) in seen:
            continue
        seen.add((i, state))
        heapq.heappush(queue, (cost + 2, audit + "I", i, NEXT[state]))
        if i < len(turns):
            role, fault = turns[i]
            heapq.heappush(queue, (cost + 3, audit + "D", i + 1, state))
            if fault < 2:
                heapq.heappush(queue, (cost + 2 + fault, audit + "R", i + 1, NEXT[state]))
                if (role, state) in SOUND:
                    heapq.heappush(queue, (cost + fault, audit + "K", i + 1, SOUND[role, state]))


def drawn(draw, size):
    return [(draw.choice("suaaauu?"), draw.choice([0, 0, 0, 1, 2])) for _ in range(size)]


def test_edits_equal_search():
    draw = random.Random(4)
    rows = [drawn(draw, draw.choice([1, 2, 3, 5, 8, 9, 30])) for _ in range(1500)] + [drawn(draw, n) for n in (1023, 1024, 1025, 2048, 5000)]
    codes = [np.array([3 * "sua?".index(r) + f for r, f in turns], np.int8) for turns in rows]
    assert repair.least_edits(codes) == [search(turns) for turns in rows]


def outcome(rows):
    """Plan and repaired text of one conversation's rows (turn, role, text), one at a time."""
    seen, turns, counts = set(), [], [0, 0, 0]
    for _, role, text in rows:
        end = (text or "").rstrip(" \t\n\x0b\f\r")[-1:]
        fault = 0 if not end else 1 if (role, text) in seen else 2 if end not in ".!?" else None
        seen.add((role, text))
        turns.append((role[:1], {None: 0, 2: 1}.get(fault, 2)))
        if fault is not None:
            counts[fault] += 1
    cost, audit = search(turns)
    state, lines, at = 0, [], 0
    for edit in audit.decode():
        if edit != "D":
            state = SOUND[turns[at][0], state] if edit == "K" else NEXT[state]
            role = rows[at][1] if edit == "K" else {2: "user", 3: "assistant"}[state]
            lines.append((role, "" if edit == "I" else rows[at][2]))
        at += edit != "I"
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (gaps, *counts, illegal, cost, audit.decode()), lines


def test_conversations(spark):
    draw = random.Random(9)
    texts = ["Fine.", "Is it?", "cut off", "", " \n", "Yes! \t", "Well.", "No."]
    chats = {
        c: [(t, draw.choice(["system", "user", "assistant", "user", "assistant", "tool", ""]), draw.choice(texts) + str(draw.randrange(3)) * (t % 2) + ".")
            for t in sorted(draw.sample(range(60), draw.randrange(1, 40)))]
        for c in range(80)
    }
    chats[500] = [(t, "user", "Same again.") for t in range(30_000)]
    chats[501] = [(None, "user", "No number.")]
    chats[None] = [(3, "assistant", "Nobody's."), (7, "user", "Who?")]
    rows = [(t, x, r, "extra", c) for c, turns in chats.items() for t, r, x in turns]
    draw.shuffle(rows)
    frame = spark.createDataFrame(rows, "turn int, text string, role string, id string, conv_id long").repartition(6)
    plans = repair.plan_repairs(frame)
    expected = {c: outcome(turns) for c, turns in chats.items()}
    assert {r.conv_id: tuple(r)[1:] for r in plans.collect()} == {c: e[0] for c, e in expected.items()}
    turns = repair.repaired_turns(frame, plans)
    got: dict = {}
    for r in sorted(turns.collect(), key=lambda r: r.place):
        got.setdefault(r.conv_id, []).append((r.role, r.text))
    assert got == {c: e[1] for c, e in expected.items() if e[1]}
    lines = {c: "\n".join(f"{r}:{x}" for r, x in turns) for c, turns in got.items()}
    digests = {r.conv_id: r.sha256 for r in repair.conversation_digests(turns).collect()}
    assert digests == {c: repair.hashlib.sha256(x.encode()).hexdigest() for c, x in lines.items()}


def test_null_fields_and_repeated_rows(spark):
    rows = [(1, 0, "user", "Hello."), (1, 0, "user", "Hello."), (1, 1, None, "Hi."), (1, 2, "user", None)]
    plan = repair.plan_repairs(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [tuple(r) for r in plan] == [(1, 0, 1, 1, 0, 3, 8, "KDRD")]
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair.plan_repairs(empty).collect() == []
    assert repair.repaired_turns(empty, repair.plan_repairs(empty)).collect() == []
