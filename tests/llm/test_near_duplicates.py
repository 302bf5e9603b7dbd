"""Near-duplicate groups against all pairs compared directly."""

from __future__ import annotations

import random

import pytest

from meterflow.llm.near_duplicates import near_duplicate_groups


def brute_force(rows, size, percent):
    sets = {}
    for i, text in rows:
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
        n = min(size, len(words))
        sets[i] = {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if words else set()
    root = {i: i for i in sets}
    ids = sorted(sets)
    changed = True
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


def varied(seed=1, families=6, copies=25):
    draw = random.Random(seed)
    rows, i = [], 0
    for _ in range(families):
        base = [f"w{draw.randrange(5000)}" for _ in range(draw.randrange(40, 160))]
        for _ in range(copies):
            words = list(base)
            for _ in range(draw.randrange(0, len(base) // 7)):
                words[draw.randrange(len(words))] = f"x{draw.randrange(10**6)}"
            rows.append((i, " ".join(words)))
            i += 1
    rows += [(i, None), (i + 1, ""), (i + 2, " \n"), (i + 3, "One"), (i + 4, "oNE"), (i + 5, "one two"), (i + 6, "É é"), (i + 7, "é é")]
    draw.shuffle(rows)
    return rows


@pytest.mark.parametrize("cell_shingles", [2_000_000, 700])
def test_equals_all_pairs(spark, cell_shingles):
    rows = varied()
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_duplicate_groups(frame, shingle=2, cell_shingles=cell_shingles).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == brute_force(rows, 2, 80)
    assert len(got) == len(rows)


def test_odd_rows(spark):
    rows = [(1, "a b c", "x"), (1, "a b c", "x"), (2, "A b  c", None), (None, "a b c", "y"), (3, "z", "q")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicate_groups(frame).collect())
    assert got == [(0, None, True), (1, 1, True), (1, 1, True), (2, 1, False), (3, 3, True)]
    assert near_duplicate_groups(frame.limit(0)).count() == 0
