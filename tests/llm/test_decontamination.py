"""Benchmark passages against a plain edit-distance search."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from meterflow.llm.decontamination import ItemIndex, find_benchmark_items, without_benchmark_items
from meterflow.llm.words import hash_words


def edited(words, edits, draw):
    words = list(words)
    for _ in range(edits):
        at = draw.randrange(len(words))
        kind = draw.randrange(3)
        if kind == 0:
            words[at] = f"new{draw.randrange(99)}"
        elif kind == 1:
            words.insert(at, draw.choice(words))
        else:
            del words[at]
    return words


def distance(item, text):
    """Least edit distance of the item to any passage of the text."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item):
        new = [i + 1]
        for j, b in enumerate(text):
            new.append(min(row[j] + (a != b), row[j + 1] + 1, new[j] + 1))
        row = new
    return min(row)


def test_finds_edited_items(spark):
    draw = random.Random(5)
    word = lambda: f"w{int(draw.paretovariate(0.6)) % 3000}"
    items = [(i, [word() for _ in range(draw.randrange(8, 60))]) for i in range(40)]
    rows = []
    for d in range(400):
        text = [word() for _ in range(draw.randrange(0, 80))]
        if d % 2:
            _, item = draw.choice(items)
            at = draw.randrange(len(text) + 1)
            text[at:at] = edited(item, draw.randrange(0, len(item) * 15 // 100 + 2), draw)
        rows.append((d, text))
    expected = {(d, i) for d, text in rows for i, item in items if distance(item, text) <= len(item) * 15 // 100}
    exact = {(d, i) for d, text in rows for i, item in items if distance(item, text) == 0}
    documents = spark.createDataFrame([(d, ", ".join(t).upper()) for d, t in rows], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in items], "item_id long, text string")
    for block in (20_000, 15):
        got = {(r.doc_id, r.item_id) for r in find_benchmark_items(documents, benchmark, block_items=block).collect()}
        assert got <= expected
        assert exact <= got
        assert len(got) >= 0.95 * len(expected)


@pytest.mark.parametrize("n_words", [14, 20, 40, 59, 100, 200, 300])
def test_finds_items_of_any_length_at_the_edit_limit(n_words):
    draw = random.Random(n_words)
    items = [[f"w{draw.randrange(3000)}" for _ in range(n_words)] for _ in range(100)]
    index = ItemIndex(list(range(100)), [" ".join(item) for item in items])
    texts = [" ".join(edited(item, n_words * 15 // 100, draw)) for item in items]
    found = {(text, item) for text, item, *_ in index.find(*hash_words(pa.array(texts), lower=True, plain=True))}
    assert sum((i, i) in found for i in range(100)) >= 95


def test_odd_rows(spark):
    item = "one two three four five six seven eight nine ten"
    documents = spark.createDataFrame(
        [(1, item, 5), (1, item, 6), (2, None, 7), (3, "", 8), (None, "x " + item, 9), (4, "ten nine eight", 1)], "doc_id long, text string, item_id long"
    )
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, None), (3, "ten"), (None, "")], "item_id long, text string")
    got = find_benchmark_items(documents, benchmark)
    assert sorted((r.doc_id or 0, r.item_id, r.distance, r.first_word, r.n_words) for r in got.collect()) == sorted(
        [(0, 1, 0, 1, 10)] * 2 + [(1, 1, 0, 0, 10)] * 4 + [(0, 3, 0, 10, 1), (1, 3, 0, 9, 1), (1, 3, 0, 9, 1), (4, 3, 0, 0, 1)]
    )
    assert sorted(r.doc_id or 0 for r in without_benchmark_items(documents, benchmark).collect()) == [2, 3, 4]
    assert find_benchmark_items(documents.limit(0), benchmark).count() == 0
    assert find_benchmark_items(documents, benchmark.limit(0)).count() == 0


def test_short_items_match_exact_copies_only(spark):
    items = spark.createDataFrame([(1, "Who wrote this book?"), (2, "Yes."), (3, "Name five rivers in Africa"), (4, "")], "item_id long, text string")
    rows = [(1, "so: WHO wrote -- this book", "a"), (2, "who wrote the book", "b"), (3, "yes yes", "c"), (4, "name five rivers in africa? yes", "d"), (5, None, "e")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, __text string")
    found = {(r.doc_id, r.item_id, r.distance, r.first_word, r.n_words) for r in find_benchmark_items(documents, items).collect()}
    assert found == {(1, 1, 0, 1, 4), (3, 2, 0, 0, 1), (4, 3, 0, 0, 5), (4, 2, 0, 5, 1)}
    assert sorted(r.doc_id for r in without_benchmark_items(documents, items).collect()) == [2, 3, 5]
