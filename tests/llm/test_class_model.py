"""The class-based language model against direct counts, and on texts with a known structure."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from meterflow.llm import class_model as cm


def sentences(draw, size):
    """Texts in which a name, a verb and a thing follow each other; every word is drawn anew."""
    kinds = [[f"{kind}{k}" for k in range(30)] for kind in ("name", "Verb", "thing")]
    return [" ".join(draw.choice(kinds[i % 3]) for i in range(draw.choice([3, 9, 30]))) + draw.choice(["", "\n", " rare" + str(draw.random())]) for _ in range(size)]


def words(text):
    return [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + [None]


@pytest.fixture(params=[1_000_000, 200])
def known_share(request, monkeypatch):
    """With 200, most words count as rare and take the way through the join."""
    monkeypatch.setattr(cm, "KNOWN", request.param)


def test_base_score_and_structure(spark, known_share):
    draw = random.Random(2)
    train, rest = sentences(draw, 800), sentences(draw, 200) + ["", None, " ", "unknown wörter here"]
    model = cm.fit_class_model(spark.createDataFrame([(t,) for t in train], "text string").repartition(3), classes=8)
    rows = [(i, t, "x") for i, t in enumerate(rest)] + [(0, rest[0], "y"), (None, rest[1], "z"), (None, rest[2], "z")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, word string").repartition(3)
    got = sorted(cm.score_texts(frame, model).collect(), key=lambda r: (r.doc_id is None, r.doc_id or 0, r.n_tokens, r.score))
    count = Counter(w for t in train for w in words(t))
    total = sum(count.values())
    expected = []
    for i, text, _ in rows:
        known = [count[w] for w in words(text)]
        base = sum(math.log10((c + 0.1) / (total + 0.1 * (len(count) + 1))) for c in known)
        expected.append((i, len(known), sum(c > 0 for c in known), total, base))
    assert sorted(map(repr, [tuple(r)[:4] for r in got])) == sorted(map(repr, [e[:4] for e in expected]))
    assert np.allclose(sorted(r.base_score for r in got), sorted(e[4] for e in expected))
    # the next word's kind is certain, so the model needs a third of the guesses
    regular = [r for r in got if r.n_known == r.n_tokens and r.n_tokens > 5]
    gain = sum(r.score - r.base_score for r in regular) / sum(r.n_tokens for r in regular)
    assert gain > 0.35
    assert len({tuple(r) for r in got if r.doc_id == 0}) == 1


def test_probabilities_add_up(spark):
    train = sentences(random.Random(3), 300)
    model = cm.fit_class_model(spark.createDataFrame([(t,) for t in train], "text string"), classes=6)
    assert np.allclose((10**model.transitions).sum(1), 1)
    lexicon = model.lexicon
    groups = {h: g for t in train for h, g in zip(*cm.tokens(cm.pa.array([t]))[:2])}
    item, count = lexicon.look_up(lexicon.words, np.array([groups[w] for w in lexicon.words]))
    inside = np.full(6, 0.1)  # an unknown word
    np.add.at(inside, model.classes[item], count + 0.1)
    assert np.allclose(inside, 10**model.totals)


def test_every_word_has_its_own_class(spark, known_share, monkeypatch):
    """Rare words that end alike part by their neighbours, and scores follow the classes of all words."""
    monkeypatch.setattr(cm, "ALONE", 300)
    draw = random.Random(5)
    train = sentences(draw, 600)
    # made-up rare words, which stand where names stand or where things stand
    train += [f"odd{k}zz verb{draw.randrange(30)} thing{draw.randrange(30)}" for k in range(12) for _ in range(8)]
    train += [f"name{draw.randrange(30)} verb{draw.randrange(30)} even{k}zz" for k in range(12) for _ in range(8)]
    model = cm.fit_class_model(spark.createDataFrame([(t,) for t in train], "text string").repartition(3), classes=8)

    known = {r.word: (r["class"], r.n) for r in model.vocabulary.collect()}
    known |= {w: (model.classes[i], n) for w, i, n in zip(model.lexicon.words, model.lexicon.items, model.lexicon.counts)}
    numbers = {w: h for t in [*train, "new1 new2"] for w, h in zip(words(t), cm.tokens(cm.pa.array([t]))[0])}
    kinds = [{known[numbers[f"{kind}{k}zz"]][0] for k in range(12)} for kind in ("odd", "even")]
    assert not kinds[0] & kinds[1]

    def classes_of(text):
        hashes, groups, _ = cm.tokens(cm.pa.array([text]))
        return [known.get(h, (model.classes[g + 1], 0)) for h, g in zip(hashes, groups)]

    table = np.zeros((8, 8))
    for text in train:
        row = [0, *(c for c, _ in classes_of(text))]
        np.add.at(table, (row[:-1], row[1:]), 1)
    assert np.allclose(model.transitions, np.log10((table + 0.1) / (table.sum(1, keepdims=True) + 0.8)))
    texts = ["odd1zz odd2zz even3zz name1", "name1 new1 new2 even1zz even1zz", "", *train[:20]]
    frame = spark.createDataFrame(list(enumerate(texts)) + [(0, texts[0])], "doc_id long, text string")
    got = sorted((r.doc_id, r.score) for r in cm.score_texts(frame, model).collect())
    expected = []
    for text in [texts[0], *texts]:
        found = classes_of(text)
        row = [0, *(c for c, _ in found)]
        expected.append(sum(model.transitions[p, c] - model.totals[c] + math.log10(n + 0.1) for p, (c, n) in zip(row, found)))
    assert np.allclose([score for _, score in got], expected)


def test_exchange_raises_likelihood():
    draw = np.random.default_rng(1)
    counts = draw.integers(0, 9, (40, 40)) + 50 * (np.add.outer(np.arange(40), np.arange(40)) % 5 == 0)
    classes = np.concatenate([[0], draw.integers(1, 6, 39)])
    values = []
    for _ in range(4):
        member = np.eye(6)[classes]
        values.append(cm.likelihood(member.T @ counts @ member))
        classes = cm.exchange(counts @ member, counts.T @ member, np.diag(counts), classes)
    assert values[1] > values[0] and max(values) == pytest.approx(values[-1], rel=1e-2)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    model = cm.fit_class_model(empty)
    assert cm.score_texts(empty, model).collect() == []
    row = cm.score_texts(spark.createDataFrame([(1, "never seen")], "doc_id long, text string"), model).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0.0)
