"""Licence texts in documents, found by the digest of their canonical form.

Two copies of a licence differ in case, punctuation, line breaks, copyright lines and British
or American spelling. The canonical form drops all of these, so equal licences have equal
digests and a hash join finds them. Every run of whole lines is looked up that begins with the
first word of a known text and has as many words, since licences often stand above other text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.words import slices
from meterflow.session import share_package

# one-line notices and the licence each of them grants
NOTICES = [
    ("All rights reserved.", "all-rights-reserved"),
    ("Licensed under the Apache License, Version 2.0.", "Apache-2.0"),
    ("Licensed under CC BY 4.0.", "CC-BY-4.0"),
    ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
    ("Licensed under CC BY-SA 4.0.", "CC-BY-SA-4.0"),
    ("Released under the MIT License.", "MIT"),
    ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0-only"),
    ("This work is licensed under the GNU General Public License, version 3.", "GPL-3.0-only"),
]

# spellings that licences use for one another
EQUIVALENT = {
    "acknowledgement": "acknowledgment", "analogue": "analog", "analyse": "analyze", "artefact": "artifact", "authorisation": "authorization",
    "authorised": "authorized", "calibre": "caliber", "cancelled": "canceled", "capitalisations": "capitalizations", "catalogue": "catalog",
    "categorise": "categorize", "centre": "center", "emphasised": "emphasized", "favour": "favor", "favourite": "favorite", "fulfil": "fulfill",
    "fulfilment": "fulfillment", "https": "http", "initialise": "initialize", "judgement": "judgment", "labelling": "labeling", "labour": "labor",
    "licence": "license", "licenced": "licensed", "licences": "licenses", "maximise": "maximize", "modelled": "modeled", "offence": "offense",
    "optimise": "optimize", "organisation": "organization", "organise": "organize", "practise": "practice", "programme": "program",
    "realise": "realize", "recognise": "recognize", "signalling": "signaling", "utilisation": "utilization", "whilst": "while", "wilful": "willful",
}

_SAME = {a.encode(): b.encode() for a, b in EQUIVALENT.items()}
_COPYRIGHT_LINE = re.compile(rb"^[^\w\n]*(?:copyright\b(?! holder| notice)|\(c\)|\xc2\xa9).*$", re.I | re.M)
_MARKS = re.compile("|".join("‘’“”‐‑–—•…").encode())
_BLANK = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
_TERMS = re.compile(r"^\s*END OF TERMS AND CONDITIONS\s*$", re.M)
_PREAMBLE = re.compile(r"^\s*Preamble\s*$", re.M)


def bare_words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text in lower case, without punctuation and copyright lines."""
    if b"opyright" in text or b"OPYRIGHT" in text or b"(c)" in text or b"(C)" in text or b"\xc2\xa9" in text:
        text = _COPYRIGHT_LINE.sub(b"", text)
    if b"\xe2\x80" in text:
        text = _MARKS.sub(b" ", text)
    return text.translate(_BLANK).split()


def digest(words: list[bytes]) -> str:
    """The digest of the canonical form, in which equivalent spellings are one."""
    return hashlib.sha256(b" ".join([_SAME.get(word, word) for word in words])).hexdigest()


def usual_parts(text: str) -> set[str]:
    """A licence as stored, without the advice after its terms, and without the title and address before its preamble."""
    end = _TERMS.search(text)
    if not end:
        return {text}
    start = _PREAMBLE.search(text)
    begins = {0, start.start() if start else 0}
    return {text, *(text[a:b] for a in begins for b in (end.start(), end.end()))}


def known_licenses(spark: SparkSession, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """Rows (digest, first, words, license), with the first word and their number, of the built-in texts and notices, or of (text, license) pairs given."""
    if texts is None:
        folder = files("meterflow.llm") / "known_licenses"
        stored = {f.name.removesuffix(".txt"): f.read_text(encoding="utf-8") for f in folder.iterdir() if f.name.endswith(".txt")}
        # what follows "_" tells apart several wordings of one licence
        texts = NOTICES + [(part, name.removesuffix("-notice").partition("_")[0]) for name, text in stored.items() for part in usual_parts(text)]
    rows = {(digest(words), _SAME.get(words[0], words[0]).decode(), len(words), name) for text, name in texts if (words := bare_words(text.encode()))}
    return spark.createDataFrame(sorted(rows), "digest string, first string, words int, license string")


def _runs(text: bytes, sizes: dict[bytes, list[int]]) -> Iterator[tuple[list[bytes], bool]]:
    """The words of each run of lines that may be a known text; the second value marks the whole text."""
    words: list[bytes] = []
    begins = []
    for line in text.split(b"\n"):
        if found := bare_words(line):
            begins.append(len(words))
            words += found
    ends = {*begins, len(words)}
    for a in begins:
        for size in sizes.get(_SAME.get(words[a], words[a]), ()):
            if a + size in ends:
                yield words[a : a + size], size == len(words)


def _digests(sizes: dict[bytes, list[int]]):
    """Digests of the runs of lines that begin like some known licence and have as many words; others equal none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = []
            for text in part.column("text").to_pylist():
                own: dict[str, bool] = {}
                for words, whole in _runs((text or "").encode(), sizes):
                    own.setdefault(digest(words), whole)
                found.append([{"digest": d, "whole": w} for d, w in own.items()])
            kind = pa.list_(pa.struct([("digest", pa.string()), ("whole", pa.bool_())]))
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(found, kind)], ["id", "found"])

    return run


def scan_licenses(documents: DataFrame, known: DataFrame | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The known licences that each document holds on lines of their own.

    Returns one row for each id: ``licenses`` (sorted names, empty where none is found) and
    ``is_license`` (whether the whole document is one). ``known`` has the columns of
    :func:`known_licenses`; where two licences share a digest, both are named.

    Null and empty texts hold none. Rows that repeat an id, or have none, are reported together.
    An empty table gives an empty result.
    """
    share_package(documents.sparkSession)
    known = known if known is not None else known_licenses(documents.sparkSession)
    sizes: dict[bytes, list[int]] = {}
    for r in known.select("first", "words").distinct().collect():  # a few for each known text
        sizes.setdefault(r.first.encode(), []).append(r.words)
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    each = texts.mapInArrow(_digests(sizes), "id long, found array<struct<digest:string,whole:boolean>>")
    rows = each.select("id", F.explode_outer("found").alias("text")).select("id", "text.*")
    named = rows.join(known.select("digest", "license"), "digest", "left")
    return named.groupBy(F.col("id").alias(id_column)).agg(
        F.sort_array(F.collect_set("license")).alias("licenses"),
        F.coalesce(F.max(F.col("whole") & F.col("license").isNotNull()), F.lit(False)).alias("is_license"),
    )
