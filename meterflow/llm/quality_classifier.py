"""Document quality from a conditional random field that labels every line good or bad.

Each line is described by its own make-up and that of its neighbours. The field is fitted on
documents whose quality is known, each line taking its document's label. A document's score is
the mean probability of its lines being good, weighted by their length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.line_crf import LineModel, fit, marginals
from meterflow.llm.quality_rules import byte_classes, repeated_words
from meterflow.llm.words import SPACE, hash_words, slices, text_bytes
from meterflow.session import share_package

_OWN = 9


def line_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and lengths of all lines, and each text's first line; an empty text is one empty line."""
    data, offsets = text_bytes(column)
    breaks = np.flatnonzero(data == 10)
    before = np.searchsorted(breaks, offsets)  # line breaks before each text
    begins = before + np.arange(len(offsets))
    count = begins[-1]
    starts, ends = np.zeros(count, np.int64), np.zeros(count, np.int64)
    text_of_break = np.searchsorted(offsets, breaks, "right") - 1
    starts[begins[:-1]] = offsets[:-1]
    starts[np.arange(len(breaks)) + text_of_break + 1] = breaks + 1
    ends[begins[1:] - 1] = offsets[1:]
    ends[np.arange(len(breaks)) + text_of_break] = breaks

    classes = byte_classes()
    shares = np.zeros((count, classes.shape[1]))
    for k in range(classes.shape[1]):
        total = np.append(0, np.cumsum(classes[data, k]))
        shares[:, k] = total[ends] - total[starts]
    size = shares.sum(1)

    hashes, bounds = hash_words(column)
    word_start = np.append(word_positions(data, offsets), len(data))
    low, high = np.searchsorted(word_start[:-1], starts), np.searchsorted(word_start[:-1], ends)
    words = high - low
    again = np.append(0, np.cumsum(repeated_words(hashes, bounds)))
    same = np.append(0, np.cumsum(np.append(False, hashes[1:] == hashes[:-1])[: len(hashes)]))
    own = np.zeros((count, _OWN))
    upper, lower, digits, _, marks, symbols, other = shares.T
    least = np.maximum(size, 1)
    for k, values in enumerate((upper, digits, marks, symbols, other)):
        own[:, k] = values / least
    own[:, 5] = np.minimum((upper + lower + other) / np.maximum(words, 1) / 10, 3)
    own[:, 6] = np.log1p(words) / 5
    own[:, 7] = (again[high] - again[low]) / np.maximum(words, 1)
    own[:, 8] = (same[high] - same[low]) / np.maximum(words, 1)

    above, below = np.zeros_like(own), np.zeros_like(own)
    above[1:], below[:-1] = own[:-1], own[1:]
    above[begins[:-1]] = 0
    below[begins[1:] - 1] = 0
    return np.concatenate([np.ones((count, 1)), own, above, below], axis=1), size, begins


def word_positions(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions of the first bytes of all words."""
    word = ~SPACE[data]
    first = word & np.append(True, ~word[:-1])[: len(data)]
    inside = offsets[offsets < len(data)]
    first[inside] = word[inside]
    return np.flatnonzero(first)


def _examples(most_lines: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            features, _, begins = line_features(part.column("text"))
            fits = np.flatnonzero(np.diff(begins) <= most_lines)
            raw = [features[begins[i] : begins[i + 1]].astype(np.float32).tobytes() for i in fits]
            yield pa.RecordBatch.from_arrays([part.column("label").take(pa.array(fits)), pa.array(raw, pa.binary())], ["label", "lines"])

    return run


def fit_quality_model(labelled: DataFrame, sample_documents: int = 4000, most_lines: int = 64) -> LineModel:
    """Fit on rows (id, text, label), label 1 for good.

    At most ``sample_documents`` rows are used, drawn by a hash of their ids, and of those the
    ones of up to ``most_lines`` lines. Without any row every line is as likely good as bad.
    """
    drawn = labelled.where("label is not null").orderBy(F.xxhash64("id"), "id").limit(sample_documents)
    rows = drawn.select("text", F.col("label").cast("int").alias("label")).mapInArrow(_examples(most_lines), "label int, lines binary").collect()
    width = 1 + 3 * _OWN
    if not rows:
        return LineModel(np.zeros(width), np.zeros((2, 2)))
    lines = [np.frombuffer(r.lines, np.float32).reshape(-1, width) for r in rows]
    begins = np.concatenate([[0], np.cumsum([len(x) for x in lines])])
    return fit(np.concatenate(lines).astype(float), begins, np.repeat([r.label for r in rows], np.diff(begins)))


def _score(model: LineModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            features, size, begins = line_features(part.column("text"))
            good, _ = marginals(model, features, begins)
            weight = size + 1
            score = np.add.reduceat(good * weight, begins[:-1]) / np.add.reduceat(weight, begins[:-1])
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(np.clip(score, 0, 1))], ["id", "score"])

    return run


def score_documents(documents: DataFrame, model: LineModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The quality ``score`` of every whole text, from 0 to 1.

    Null and empty texts count as one empty line. Repeated rows and null ids are scored like any
    other row; other columns are ignored. An empty table gives an empty result.
    """
    share_package(documents.sparkSession)
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(_score(model), "id long, score double").withColumnRenamed("id", id_column)
