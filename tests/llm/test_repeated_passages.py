"""Removal of repeated passages against a direct comparison of all windows."""

from __future__ import annotations

import random

from meterflow.llm.repeated_passages import remove_repeated_passages


def brute_force(rows, window):
    first = {}
    split = [(i, (t or "").encode().split()) for i, t in rows]
    for i, words in split:
        for k in range(len(words) - window + 1):
            key = tuple(words[k : k + window])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, words in split:
        gone = set()
        for k in range(len(words) - window + 1):
            if first[tuple(words[k : k + window])] < i:
                gone.update(range(k, k + window))
        out.append((i, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    return sorted(out)


def passages(seed=3):
    draw = random.Random(seed)
    word = lambda: f"w{draw.randrange(300)}"
    shared = [[word() for _ in range(draw.randrange(8, 60))] for _ in range(12)]
    rows = []
    for i in range(150):
        text = []
        for _ in range(draw.randrange(0, 6)):
            text += draw.choice(shared) if draw.random() < 0.5 else [word() for _ in range(draw.randrange(1, 40))]
        gap = draw.choice([" ", "\n", " \t "])
        rows.append((i, gap.join(text) + draw.choice(["", "\n"])))
    rows += [(200 + k, rows[7][1]) for k in range(40)]
    rows += [(300, None), (301, ""), (302, "  "), (303, "ü"), (304, "a b " * 200), (305, "a b " * 30)]
    draw.shuffle(rows)
    return rows


def test_equals_all_windows(spark):
    rows = passages()
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    for window, chunk in ((10, 1 << 20), (11, 500), (20, 500)):
        got = remove_repeated_passages(frame, window=window, chunk_bytes=chunk).collect()
        assert sorted((r.doc_id, r.n_words, r.n_removed, " ".join((r.text or "").split())) for r in got) == brute_force(rows, window)


def test_odd_rows(spark):
    text = " ".join(map(str, range(60)))
    rows = [(2, text, "a", 1), (2, text, "b", 2), (None, text, "c", 3), (1, text + "\n\nnew words", None, 4), (3, "own  words\n" + text, "d", 5), (4, None, "e", 6)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, n_words long")
    got = sorted(((r.source or "", r.doc_id, r.text, r.n_words, r.n_removed) for r in remove_repeated_passages(frame).collect()))
    assert got == [
        ("", 1, text + "\n\nnew words", 62, 0), ("a", 2, "", 60, 60), ("b", 2, "", 60, 60), ("c", None, text, 60, 0),
        ("d", 3, "own  words", 62, 60), ("e", 4, None, 0, 0),
    ]
    assert remove_repeated_passages(frame.limit(0)).count() == 0
