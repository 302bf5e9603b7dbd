"""Quality rules, the line classifier, url verdicts and the pipeline on texts made up for the tests."""

from __future__ import annotations

import itertools
import random

import numpy as np

from meterflow.llm.line_crf import LineModel, marginals
from meterflow.llm.quality_classifier import fit_quality_model, score_documents
from meterflow.llm.quality_rules import COMMON_WORDS, judge_documents
from meterflow.llm.url_rules import judge_urls, mine_rules


def prose(draw, lang="en", words=120):
    return " ".join(draw.choice(COMMON_WORDS[lang]) if draw.random() < 0.4 else "".join(draw.choices("aeionrstl", k=6)) for _ in range(words)) + "."


def test_quality_rules(spark):
    draw = random.Random(1)
    rows = [(i, prose(draw, lang), lang) for i, lang in enumerate(["en", "de", "fr", "es"] * 30)]
    bad = [(900, prose(draw).upper().replace(" ", "!! "), "en"), (901, " ".join(f"w{i}###" for i in range(99)), "en")]
    failed = [(910, None, "en"), (911, "", None), (912, "too short", "en"), (913, "one two three " * 40, "en")]
    other = [(920, "слово и дело " + " ".join(f"буква{i}" for i in range(90)), "ru"), (None, prose(draw), None)]
    frame = spark.createDataFrame(rows + bad + failed + other, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in judge_documents(frame).collect()}
    assert [i for i, r in got.items() if not r.kept] == [900, 901, 910, 911, 912, 913]
    assert [i for i, r in got.items() if r.base_failed] == [910, 911, 912, 913]
    assert (got[913].n_words, got[913].n_repeat_words, got[913].word_chars) == (120, 120, 440)
    assert judge_documents(frame.limit(0)).count() == 0
    lines = spark.createDataFrame([(1, "a b\n \na b\n<a>|b\na b", None)], "doc_id long, text string, lang string")
    row = judge_documents(lines).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (7, 11, 3, 2, 0)


def test_quality_rules_judge_every_language(spark):
    draw = random.Random(4)
    common = {"it": "di il che è per non sono della con una anche gli".split(), "ru": "и в не на что он с как это по но из".split()}
    letters = {"it": "aeionrstl", "ru": "аеионрстл"}
    text = lambda lang: " ".join(draw.choice(common[lang]) if draw.random() < 0.4 else "".join(draw.choices(letters[lang], k=6)) for _ in range(150)) + "."
    # made up for the test: rows of random signs in place of prose
    junk = lambda: " ".join("".join(draw.choices("#$%0123456789ABCXYZ", k=6)) for _ in range(150))
    good = [(i, text(lang), tag) for i, (lang, tag) in enumerate([("it", "it"), ("it", "it-IT"), ("ru", "ru"), ("ru", "RU")] * 20)]
    good += [(100 + i, prose(draw, "en", 150), tag) for i, tag in enumerate(["en", "EN", "en-US", "en_GB"] * 10)]
    bad = [(200 + i, junk(), tag) for i, tag in enumerate(["it", "ru", "EN", "en-US", "unknown", None])]
    frame = spark.createDataFrame(good + bad, "doc_id long, text string, lang string")
    assert {r.doc_id for r in judge_documents(frame).where("kept").collect()} == {i for i, *_ in good}


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(4)
    begins, features = np.array([0, 4, 5, 5, 8]), rng.normal(size=(8, 3))
    model = LineModel(rng.normal(size=3), rng.normal(size=(2, 2)))
    good, pairs = marginals(model, features, begins)
    expected, counted = np.zeros(8), np.zeros((2, 2))
    for a, b in itertools.pairwise(begins):
        total, own, both = 0.0, np.zeros(b - a), np.zeros((2, 2))
        for labels in itertools.product((0, 1), repeat=b - a):
            steps = list(itertools.pairwise(labels))
            weight = np.exp(sum(features[a + i] @ model.weights * y for i, y in enumerate(labels)) + sum(model.pairs[s] for s in steps))
            total += weight
            own += weight * np.array(labels)
            for s in steps:
                both[s] += weight
        expected[a:b] = own / total
        counted += both / total
    assert np.allclose(good, expected) and np.allclose(pairs, counted)


def test_classifier_on_held_out_documents(spark):
    draw = random.Random(5)
    rows = []
    for i in range(400):
        lines = [prose(draw, words=draw.randrange(3, 15)) for _ in range(draw.randrange(1, 9))]
        if i % 4 == 0:
            lines = [line.upper().replace(" ", " $$$ ") if k or draw.random() < 0.5 else line for k, line in enumerate(lines)]
        rows.append((i, "\n".join(lines), int(i % 4 != 0)))
    frame = spark.createDataFrame(rows, "id long, text string, label int")
    model = fit_quality_model(frame.where("id < 300"))
    odd = spark.createDataFrame([(1000, None, 0), (1001, "", 0), (None, "\n\n", 0)], frame.schema)
    scores = {r.id: r.score for r in score_documents(frame.where("id >= 300").union(odd), model, id_column="id").collect()}
    right = [(scores[i] >= 0.5) == bool(label) for i, _, label in rows if i >= 300]
    assert sum(right) >= 0.95 * len(right)
    assert scores[1000] == scores[1001] and all(0 <= s <= 1 for s in scores.values()) and len(scores) == 103
    assert score_documents(frame.limit(0), fit_quality_model(frame.limit(0)), id_column="id").count() == 0


def test_url_verdicts(spark):
    urls = [
        ("http://WWW.Example.com/en/1?x#y", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("https://blog.example.com/en/", "blog.example.com", "/en/", "example.com/en/", "block"),
        ("https://notexample.com/en/1", "notexample.com", "/en/1", "com/", "allow"),
        ("x://a.net/es/2", "a.net", "/es/2", "net/es/", "block"), ("x://a.net/en", "a.net", "/en", None, "allow"),
        ("http://com", "com", "", None, "allow"), ("no scheme/casino", "", "", None, "allow"), (None, "", "", None, "allow"), ("", "", "", None, "allow"),
        ("http://x.org/casino/bonus/55555", "x.org", "/casino/bonus/55555", None, "block"), ("http://x.org/casino/", "x.org", "/casino/", None, "allow"),
    ]
    pages = spark.createDataFrame([(i, u[0], "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    # half of the casino pages are bad, and all that also offer a bonus
    known = [(f"http://h{i}.org/casino/{'bonus' if i % 2 else 'news'}/{1000 + i}", bool(i % 2)) for i in range(100)]
    labelled = spark.createDataFrame([*known, (None, True), ("http://q.org/", None)], "url string, bad boolean")
    got = sorted(judge_urls(pages, labelled, min_confidence=0.8).collect(), key=lambda r: r.page_id)
    assert [tuple(r)[1:5] for r in got] == [u[1:] for u in urls]
    assert {tuple(r.tokens) for r in mine_rules(labelled, min_confidence=0.8).collect()} >= {("bonus",)}
    assert judge_urls(pages, labelled.limit(0)).where("confidence is not null").count() == 0
    assert judge_urls(pages.limit(0), labelled).count() == 0


def test_pipeline_stages(spark, odd_dir):
    import corpus_pipeline

    documents = spark.read.parquet(f"{odd_dir}/documents.parquet")
    docs = documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd_dir).checkpoint()
        assert kept.columns == documents.columns
        assert 0 < kept.count() <= docs.count()
        docs = kept
    assert corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir).select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_pipeline_keeps_one_of_the_rows_that_repeat_a_document(spark, odd_dir):
    import corpus_pipeline

    draw = random.Random(6)
    a, b, c = (prose(draw) for _ in range(3))
    docs = spark.createDataFrame([(1, a), (1, a), (1, b), (None, c), (None, c), (None, None), (2, "x")], "doc_id long, text string")
    got = corpus_pipeline.distinct_documents(spark, docs, odd_dir).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, [(1, a), (1, b), (None, c), (None, None), (2, "x")]))


def test_junk_is_rejected_under_a_rare_language_tag(spark):
    draw = random.Random(6)
    # made up for the test: rows of random signs in place of prose
    junk = " ".join("".join(draw.choices("#$%0123456789ABCXYZ", k=6)) for _ in range(150))
    rows = [(i, prose(draw), "en", "x") for i in range(50)] + [(100, junk, "en", "x"), (101, junk, "zu", "x"), (102, prose(draw, "fr"), "zu", "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, text__0 string")
    assert {r.doc_id for r in judge_documents(frame).where("not kept").collect()} == {100, 101}


def test_spam_host_has_a_rule_at_every_size(spark):
    for others in (1_000, 60_000):
        good = spark.range(others).selectExpr("concat('http://site', id % 50, '.org/page', id % 9) url", "false bad")
        bad = spark.range(100).selectExpr("concat('http://casino.biz/offer', id % 20) url", "true bad")
        assert {tuple(r.tokens) for r in mine_rules(good.union(bad)).collect()} >= {("casino",)}
