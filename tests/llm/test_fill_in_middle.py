"""Fill-in-the-middle texts against a direct version with regular expressions."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa

from meterflow.llm import fill_in_middle as fim
from meterflow.llm.words import text_bytes


def direct(key, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text, re.S)
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return (key, len(units), "plain", None, None, text)
    if h[3] % 100 < 20:
        return (key, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
    return (key, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")


def texts(seed=5):
    draw = random.Random(seed)
    signs = ["a", "Zq", "word", "longerword", " ", "\n", "é", "字", "😀", ".", "<", ">", "P>", "<S"]
    rows = [(i, "".join(draw.choice(signs) for _ in range(draw.choice([0, 1, 5, 80, 900])))) for i in range(300)]
    rows += [(1000, None), (1001, ""), (1002, "has <M> in it"), (None, "no id here"), (None, "no id here"), (1003, "x" * 300_000 + " y" * 90_000)]
    return rows


def test_equals_direct_version_and_restores(spark):
    rows = texts()
    frame = spark.createDataFrame([(i, t, "extra") for i, t in rows], "doc_id long, text string, output string").repartition(4)
    result = fim.fill_in_middle(frame).withColumn("restored", fim.original_text(fim.F.col("output"), fim.F.col("form"))).collect()
    assert sorted(map(repr, (tuple(r)[:6] for r in result))) == sorted(repr(direct(i, t)) for i, t in rows)
    assert {r.form for r in result} == {"plain", "psm", "spm"}
    assert sorted((r.doc_id or -1, r.restored) for r in result) == sorted((i or -1, t or "") for i, t in rows)


def test_index_gives_every_boundary_with_few_segments():
    draw = random.Random(1)
    words = " ".join("w" * draw.randrange(1, 12) for _ in range(300_000))
    column = pa.array([words, "", None, "--" * 5000 + "k" * 5000, "end"])
    data, starts = text_bytes(column)
    index = fim.BoundaryIndex(data, starts)
    expected = np.concatenate([*fim.unit_starts(data, starts), [len(data)]])
    assert (index[np.arange(len(expected))] == expected).all()
    assert len(index.first) < len(expected) / 200


def test_empty_table(spark):
    assert fim.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).collect() == []
