"""Token ids, packing, token-id files and web archives, checked by exact round trips."""

from __future__ import annotations

import bisect
import hashlib
import math
import os
import random
import zlib
from base64 import b32encode
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterflow.llm.packing import best_fit_plan, complete_bin, pack_documents, packing_plan
from meterflow.llm.token_archive import TokenFile, id_checksums, read_token_files, write_token_files
from meterflow.llm.tokens import Encoder, encoder
from meterflow.llm.web_archive import page_of, read_archives, write_archives

BYTES, WORDS = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "word_bpe_49k.json"))
ODD = ["", " ", "a  b", "it's  'll  don't", "ΑΣ ΑΣ. İ", "a\r\n\r\nb \x0b\x0c c", "<|endoftext|> a", "a <|endoftext|> b<|startoftext|><|ENDOFTEXT|>", "x" * 90 + " 12 345, --  !!'s", "½ ² Ⅷ"]


def library_ids(path, texts):
    tokenizer = Tokenizer.from_file(path)
    return [np.array(e.ids, "<u4") for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_ids_equal_the_tokenizers(path):
    draw = random.Random(1)
    texts = ODD + ["".join(draw.choice(" \n\t\r'sldm1,.ABé́\xa0\x1c\u2028世ΣxK") for _ in range(draw.randrange(1, 25))) for _ in range(4000)]
    expected = library_ids(path, texts)
    assert [t for t, ids in zip(texts, expected, strict=True) if ids.tobytes() != encoder(path).text(t)] == []
    few = Encoder(path, limit=3000)  # words are forgotten and learnt again
    for encode in (encoder(path), few, few):
        for a in range(0, len(texts), 500):
            ids, bounds = encode.column(pa.array([*texts[a : a + 500], None]))
            assert [t for t, x, b, e in zip(texts[a : a + 500], expected[a : a + 500], bounds, bounds[1:]) if x.tobytes() != ids[b:e].tobytes()] == []


@pytest.mark.parametrize("lengths", [[1], [7] * 50, [2048] * 3, [1025] * 9, [random.Random(k).randrange(1, 2049) for k in range(3000)]])
def test_plan_uses_every_piece(lengths):
    plan = packing_plan(Counter(lengths), 2048)
    used = Counter()
    for times, filling in plan:
        assert sum(filling) <= 2048
        used.update({x: n * times for x, n in Counter(filling).items()})
    assert used == Counter(lengths)
    best = max(math.ceil(sum(lengths) / 2048), sum(x > 1024 for x in lengths))
    assert sum(times for times, _ in plan) <= 1.01 * best + 1


def fewest(pieces, capacity):
    """The least number of sequences, by trying every place for every piece."""
    best = len(pieces)

    def place(at, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if at == len(pieces):
            best = len(rooms)
            return
        for k in {room: k for k, room in enumerate(rooms) if room >= pieces[at]}.values():
            place(at + 1, [r - pieces[at] * (i == k) for i, r in enumerate(rooms)])
        place(at + 1, [*rooms, capacity - pieces[at]])

    pieces = sorted(pieces, reverse=True)
    place(0, [])
    return best


def test_plan_is_optimal_for_few_pieces():
    draw = random.Random(8)
    cases = [[10, 13, 13, 16, 17, 18, 18, 19, 22, 22, 23, 40]] + [[draw.randrange(8, 40) for _ in range(draw.randrange(1, 13))] for _ in range(400)]
    for pieces in cases:
        plan = packing_plan(Counter(pieces), 50)
        assert sorted(x for times, filling in plan for x in filling * times) == sorted(pieces)
        assert all(sum(filling) <= 50 for _, filling in plan)
        assert sum(times for times, _ in plan) == fewest(pieces, 50), pieces


def test_plan_is_never_worse_than_best_fit():
    draw = random.Random(3)
    for _ in range(60):
        low, high = draw.choice([(1, 2049), (600, 900), (90, 130), (1030, 1500)])
        counts = Counter(draw.choice([draw.randrange(low, high), draw.randrange(600, 900)]) for _ in range(draw.randrange(50, 3000)))
        rooms = []
        for length in sorted(counts.elements(), reverse=True):
            at = bisect.bisect_left(rooms, length)
            bisect.insort(rooms, (rooms.pop(at) if at < len(rooms) else 2048) - length)
        assert sum(times for times, _ in best_fit_plan(counts, 2048)) == len(rooms)
        assert sum(times for times, _ in packing_plan(counts, 2048)) <= len(rooms)


@pytest.mark.parametrize(("counts", "sequences"), [({1: 5000}, 3), ({1: 2500, 2047: 1}, 3), ({1: 9000, 2: 9000}, 14)])
def test_plan_fills_sequences_with_thousands_of_short_pieces(counts, sequences):
    assert sum(times for times, _ in packing_plan(counts, 2048)) == sequences


@pytest.mark.parametrize(
    ("counts", "room"), [({20: 14, 135: 18, 209: 4, 229: 38}, 1909), ({22: 6, 65: 23, 76: 9, 195: 26, 290: 21, 336: 32}, 1501), ({29: 3, 43: 18, 218: 15, 221: 36, 362: 23}, 1902)]
)
def test_filling_without_waste_is_found(counts, room):
    filling = complete_bin(sorted(counts), counts, room)
    assert sum(filling) == room and Counter(filling) <= Counter(counts)


def test_packed_pieces_hold_the_documents(spark):
    draw = random.Random(2)
    rows = [(i, " ".join(draw.choice(["tea", "coffee,", "water"]) for _ in range(draw.randrange(0, 60)))) for i in range(200)]
    rows += [(500, None), (501, ""), (None, "no id"), (502, rows[0][1]), (502, rows[0][1])]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, length long")
    got = pack_documents(frame, BYTES, capacity=32).collect()
    sequences, sums = defaultdict(list), Counter((r.doc_id, r.start, r.length, r.ids_crc32) for r in got)
    expected = Counter()
    for (i, _), ids in zip(rows, library_ids(BYTES, [t or "" for _, t in rows]), strict=True):
        ids = np.append(ids, 0).astype("<u4")
        cuts = [0, *range(len(ids) % 32 or 32, len(ids) + 1, 32)]
        expected.update((i, a, b - a, zlib.crc32(ids[a:b].tobytes())) for a, b in zip(cuts, cuts[1:]))
    assert sums == expected
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        assert [a for a, _ in sorted(pieces)] == [sum(n for _, n in sorted(pieces)[:k]) for k in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 32
    assert pack_documents(frame.limit(0), BYTES).count() == 0


def test_token_files_round_trip(spark, tmp_path):
    draw = random.Random(3)
    rows = [(i * 3, " ".join(f"word{draw.randrange(50)}" for _ in range(draw.randrange(0, 90)))) for i in range(300)]
    rows += [(5000, None), (5001, ""), (-4, "first of all"), (None, "no id")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    files = write_token_files(frame, WORDS, f"file://{tmp_path}/ids")
    known = sorted((r for r in rows if r[0] is not None), key=lambda r: r[0])
    ids = [np.append(x, 2).astype("<u4") for x in library_ids(WORDS, [t or "" for _, t in known])]
    starts = np.cumsum([0, *map(len, ids)])
    got = sorted(tuple(r) for r in id_checksums(read_token_files(files)).collect())
    assert got == [(i, int(s), len(x), zlib.crc32(x.tobytes())) for (i, _), s, x in zip(known, starts, ids, strict=False)]
    first = TokenFile(files.orderBy("first_id").first().file)
    assert first.index["id"][0] == -4 and first.ids(0) == ids[0].tobytes()
    assert read_token_files(write_token_files(frame.limit(0), WORDS, f"file://{tmp_path}/none")).count() == 0


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a/", "same"), (2, "http://a/ü\r\nX: y", "same"), (3, None, None), (-5, "http://b/", ""), (7, "http://c/", "é" * 5000), (7, "http://c/", "other"), (9, "http://d/", "\r\n\r\nWARC/1.1\r\n")]
    frame = spark.createDataFrame([*pages, (None, "x", "y")], "page_id long, url string, html string").repartition(2)
    records = read_archives(write_archives(frame, f"file://{tmp_path}/warc"), chunk_bytes=999).collect()
    rows = [r for r in records if r.last]
    payloads = defaultdict(bytes)
    for r in sorted(records, key=lambda r: r.chunk):
        assert len(r.data) <= 999
        payloads[r.record_id, r.payload_length] += bytes(r.data)
    for r in rows:
        if r.record_type == "response":
            assert r.digest == r.declared_digest == b32encode(hashlib.sha1(payloads[r.record_id, r.payload_length]).digest()).decode()
    flat = spark.createDataFrame([(r.record_id, r.record_type, r.refers_to, r.payload_length) for r in rows], "a string, b string, c string, d long")
    got = sorted((tuple(r) for r in flat.select(page_of("a"), "b", page_of("c"), "d").collect()), key=str)
    expected = [(1, "revisit", 2, 4), (2, "response", None, 4), (3, "response", None, 0), (-5, "revisit", 3, 0), (7, "response", None, 10000), (7, "response", None, 5), (9, "response", None, 14)]
    assert got == sorted(expected, key=str)
    assert read_archives(write_archives(frame.limit(0), f"file://{tmp_path}/none")).count() == 0
    all_stored = read_archives(write_archives(frame.where(F.col("page_id") < 3), f"file://{tmp_path}/small", least_bytes=5))
    assert all_stored.where("record_type = 'revisit'").count() == 0
