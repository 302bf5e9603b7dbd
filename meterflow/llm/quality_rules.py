"""Rules that reject documents whose letters and common words look like no known language.

Each language's reference is the mean histogram of its own documents, taken over the whole
corpus: once over character classes, once over common words. A document is compared with every
reference by the Jensen-Shannon distance (base 2, from 0 to 1) and judged by the nearest one.
Languages without a list of common words here take theirs from the corpus; only their own
documents are compared with them, so that a few odd documents cannot excuse those of others. Until
a language has enough documents, they are compared with the other references' character classes.
Short documents have noisy histograms and are not compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.tables import free_names
from meterflow.llm.words import SPACE, hash_words, owners, slices, text_bytes, window_hashes
from meterflow.session import share_package

# frequent function words; other languages' are counted in the corpus
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split(),
    "en": "the of and to in a is that for it as was with be by on not he this are".split(),
    "es": "de la que el en y a los del se las por un para con no una su al lo".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par sur pas au plus".split(),
}
SYMBOLS = b"#*$%&|<>"

_ANY = "*"  # the reference over all languages' documents, for character classes only
# about what text in a script beyond ASCII looks like, in the order of byte_classes
_OTHER_SCRIPTS = np.array([0.0, 0.01, 0.06, 0.14, 0.04, 0.0, 0.75])


@cache
def byte_classes() -> np.ndarray:
    """For each byte value its class: upper case, lower case, digit, blank, punctuation, symbol, beyond ASCII."""
    table = np.zeros((256, 7), np.int64)
    for value in range(256):
        char = chr(value)
        if value >= 192:
            table[value, 6] = 1  # the first byte of a character; those that follow count nothing
        elif value < 128:
            kinds = (char.isupper(), char.islower(), char.isdigit(), value in b" \t\n\v\f\r", char in ".,;:!?'\"()-")
            table[value, kinds.index(True) if True in kinds else 5] = 1
    return table


_CLASSES = byte_classes()
_FIRST_BYTE = (np.arange(256) < 128) | (np.arange(256) >= 192)


@dataclass(frozen=True)
class Limits:
    """What a document may be. Distances need at least ``min_chars`` characters or ``min_common`` words."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_chars: int = 200
    min_common: int = 100
    own_texts: int = 1000
    """Documents of a language without a built-in word list before they are compared with their own mean."""
    char_distance: float = 0.25
    foreign_distance: float = 0.5
    """In place of ``char_distance`` for languages without a reference of their own."""
    word_distance: float = 0.32


def language_of(tag: Column) -> Column:
    """The language of a tag such as ``en``, ``EN`` or ``en-US``; null where the tag names none."""
    code = F.lower(F.regexp_extract(tag, r"^\s*([A-Za-z]{2,3})(?:[-_].*)?\s*$", 1))
    return F.when(code != "", code)


def corpus_words(texts: DataFrame) -> list[str]:
    """The listed common words, and for each other language the 20 words that most of its documents hold."""
    words = {w for listed in COMMON_WORDS.values() for w in listed}
    others = texts.where(F.col("lang").isNotNull() & ~F.col("lang").isin(*COMMON_WORDS))
    if not others.select("lang").isEmpty():
        held = others.select("lang", F.explode(F.array_distinct(F.split(F.lower("text"), r"[ \t\n\x0b\f\r]+"))).alias("word")).where("word != ''")
        rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
        words |= {r.word for r in held.groupBy("lang", "word").count().withColumn("rank", rank).where("rank <= 20").collect()}
    return sorted(words)


def _common_words(hashes: np.ndarray, bounds: np.ndarray, vocabulary: list[str]) -> np.ndarray:
    """Counts of each text's common words, with or without a capital, and of all its others."""
    forms = [(form, i) for i, w in enumerate(vocabulary) for form in {w, w.capitalize(), w.upper()}]
    known, _ = hash_words(pa.array([f for f, _ in forms]))
    order = np.argsort(known)
    known, index = known[order], np.array([i for _, i in forms])[order]
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    word = np.where(known[at] == hashes, index[at], len(vocabulary)) if len(hashes) else np.zeros(0, np.int64)
    width, n = len(vocabulary) + 1, len(bounds) - 1
    return np.bincount(np.repeat(np.arange(n), np.diff(bounds)) * width + word, minlength=n * width).reshape(n, width)


def _byte_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.array([np.bincount(data[a:b], minlength=256) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]).reshape(-1, 256)


def repeated_words(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Whether each word lies in a three-word window found twice or more in its text."""
    windows, start = window_hashes(hashes, bounds, 3)
    owner = owners(bounds, start)
    order = np.lexsort((windows, owner))
    same = (windows[order][1:] == windows[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    repeated = np.zeros(len(windows), bool)
    repeated[order[1:]] |= same
    repeated[order[:-1]] |= same
    covered = np.zeros(len(hashes), bool)
    for k in range(3):
        covered[start[repeated] + k] = True
    return covered


def _repeated_lines(raw: bytes) -> int:
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _sums(vocabulary: list[str]):
    """Per language, the summed histograms of a task's documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[str, str], np.ndarray] = {}
        for part in slices(batches):
            data, offsets = text_bytes(part.column("text"))
            hashes, bounds = hash_words(part.column("text"))
            full = np.diff(bounds) >= Limits.min_words
            langs = np.array([x or "" for x in part.column("lang").to_pylist()])
            for kind, counts in (("chars", _byte_counts(data, offsets) @ _CLASSES), ("words", _common_words(hashes, bounds, vocabulary))):
                shares = counts / np.maximum(counts.sum(1, keepdims=True), 1)
                for lang in [*sorted({*langs.tolist()} - {""}), _ANY]:
                    chosen = shares[full & ((langs == lang) | (lang == _ANY))]
                    totals[lang, kind] = totals.get((lang, kind), 0) + chosen.sum(0)
        rows = [(lang, kind, i, float(v)) for (lang, kind), values in totals.items() for i, v in enumerate(values)]
        columns = zip(*rows, strict=True) if rows else ([],) * 4
        types = (pa.string(), pa.string(), pa.int32(), pa.float64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["lang", "kind", "bin", "value"])

    return run


def language_references(texts: DataFrame, vocabulary: list[str], own_texts: int) -> dict[str, dict[str, np.ndarray]]:
    """Mean histograms by kind (chars, words) and language; a few hundred numbers for each language, whatever the corpus."""
    found: dict[str, dict[str, np.ndarray]] = {"chars": {}, "words": {}}
    parts = texts.mapInArrow(_sums(vocabulary), "lang string, kind string, bin int, value double")
    sums = parts.groupBy("lang", "kind", "bin").agg(F.sum("value").alias("value"))
    for row in sums.orderBy("lang", "kind", "bin").collect():
        found[row.kind].setdefault(row.lang, []).append(row.value)
    least = {lang: 0 for lang in [*COMMON_WORDS, _ANY]}  # each document's shares add up to one
    means = {
        kind: {lang: np.array(v) / sum(v) for lang, v in by.items() if sum(v) > 0 and sum(v) >= least.get(lang, own_texts) - 0.5}
        for kind, by in found.items()
    }
    means["words"].pop(_ANY, None)
    means["chars"][""] = _OTHER_SCRIPTS
    return means


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Distance of each row of p from q: the root of the base-2 Jensen-Shannon divergence."""
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.where(p > 0, p * np.log2(p / middle), 0).sum(-1)
        right = np.where(q > 0, q * np.log2(q / middle), 0).sum(-1)
    return np.sqrt(np.clip((left + right) / 2, 0, 1))


def _nearest(counts: np.ndarray, langs: np.ndarray, references: dict[str, np.ndarray], least: int) -> np.ndarray:
    """Distance from the nearest reference; NaN where there are too few counts or no reference."""
    total = counts.sum(1, keepdims=True)
    shares = counts / np.maximum(total, 1)
    nearest = np.full(len(counts), np.inf)
    for lang, reference in references.items():
        compared = np.full(len(counts), True) if lang in (*COMMON_WORDS, _ANY, "") else langs == lang
        if compared.any():
            nearest[compared] = np.minimum(nearest[compared], jensen_shannon(shares[compared], reference))
    return np.where((total[:, 0] >= least) & np.isfinite(nearest), nearest, np.nan)


def _judge(references: dict[str, dict[str, np.ndarray]], vocabulary: list[str], limits: Limits, names: list[str], text: str, tag: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            column = part.column(text)
            data, offsets = text_bytes(column)
            hashes, bounds = hash_words(column)
            by_byte = _byte_counts(data, offsets)
            again = np.append(0, np.cumsum(repeated_words(hashes, bounds)))
            n_words, repeats = np.diff(bounds), again[bounds[1:]] - again[bounds[:-1]]
            raw = data.tobytes()
            failed = (n_words < limits.min_words) | (100 * repeats > limits.max_repeat_percent * n_words)
            langs = np.array([x or "" for x in part.column(tag).to_pylist()])
            chars = _nearest(by_byte @ _CLASSES, langs, references["chars"], limits.min_chars)
            words = _nearest(_common_words(hashes, bounds, vocabulary), langs, references["words"], limits.min_common)
            words[~np.isin(langs, ["", *references["words"]])] = np.nan  # its common words are not known well enough
            own = np.isin(langs, ["", *references["chars"]])
            strange = (chars > np.where(own, limits.char_distance, limits.foreign_distance)) | (words > limits.word_distance)
            result = dict(zip(part.schema.names, part.columns, strict=True)) | {
                "n_words": pa.array(n_words, pa.int64()),
                "word_chars": pa.array(by_byte[:, _FIRST_BYTE & ~SPACE].sum(1), pa.int64()),
                "n_symbols": pa.array(by_byte[:, list(SYMBOLS)].sum(1), pa.int64()),
                "n_dup_lines": pa.array([_repeated_lines(raw[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)], pa.int64()),
                "n_repeat_words": pa.array(repeats, pa.int64()),
                "base_failed": pa.array(failed),
                "kept": pa.array(~failed & ~strange),
                "char_distance": pa.array(chars, mask=np.isnan(chars)),
                "word_distance": pa.array(words, mask=np.isnan(words)),
            }
            yield pa.RecordBatch.from_arrays([result[x] for x in names], names)

    return run


MEASURES = {
    "n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long",
    "base_failed": "boolean", "kept": "boolean", "char_distance": "double", "word_distance": "double",
}


def judge_documents(
    documents: DataFrame, text_column: str = "text", lang_column: str = "lang", limits: Limits = Limits()
) -> DataFrame:
    """Every input row with the columns of MEASURES; input columns of those names are replaced.

    ``base_failed`` rejects texts that are short or mostly repeat themselves; ``kept`` also needs
    both distances within their limits. A distance is null where the text is too short for it.
    ``lang_column`` names each document's language for the references; ``EN`` and ``en-US`` count as
    ``en``. Documents whose language is null or no language tag are compared with the references of
    the languages in COMMON_WORDS. Languages of few documents are judged by character classes alone.

    Null and empty texts have no words and fail. Repeated rows and null ids are judged like any
    other row. An empty table gives an empty result.
    """
    share_package(documents.sparkSession)
    text, tag = free_names(documents, "text", "lang")
    rest = [c for c in documents.columns if c != text_column and c not in MEASURES]
    lang = language_of(F.col(lang_column).cast("string"))
    texts = documents.select(F.col(text_column).alias("text"), lang.alias("lang"))
    vocabulary = corpus_words(texts)
    references = language_references(texts, vocabulary, limits.own_texts)
    named = documents.select(F.col(text_column).alias(text), lang.alias(tag), *[F.col(f"`{c}`") for c in rest])
    schema = named.drop(tag).schema
    for name, kind in MEASURES.items():
        schema = schema.add(name, kind)
    judged = named.mapInArrow(_judge(references, vocabulary, limits, schema.fieldNames(), text, tag), schema)
    order = [c for c in documents.columns if c not in MEASURES]
    return judged.select(*[F.col(f"`{text if c == text_column else c}`").alias(c) for c in order], *MEASURES)
