"""Fill-in-the-middle training texts, cut with a learned index of unit boundaries.

A text is a row of units: runs of ASCII letters, and single other characters. Where a unit
begins follows nearly a straight line, so the boundaries of a batch of texts are kept as a few
line segments with a bounded error, and one byte for each unit that corrects the line exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.words import slices, text_bytes
from meterflow.session import share_package

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
_BLOCK = 1 << 20


def unit_starts(data: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
    """Byte offsets at which units begin, block by block; a text begins at each offset of ``starts``."""
    for at in range(0, len(data), _BLOCK):
        block = data[at : at + _BLOCK]
        begins = (block & 0xC0) != 0x80
        letter = _LETTER[data[max(at - 1, 0) : at + _BLOCK]]
        begins[0 if at else 1 :] &= ~(letter[1:] & letter[:-1])
        new = starts[(starts >= at) & (starts < at + len(block))] - at
        begins[new] = True
        yield np.flatnonzero(begins) + at


class BoundaryIndex:
    """The offset of the unit with a given rank: a line segment's prediction and a stored residual.

    Each segment joins two known offsets. One that misses an offset between them by more than
    ``error`` is halved, so every residual fits in a byte. The total length follows the last unit.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray, error: int = 127):
        self.before = np.zeros(len(starts), np.int64)
        """How many units lie before each of the ``starts``."""
        segments, residuals, count = [], [], 0
        for offsets in unit_starts(data, starts):
            self.before += np.searchsorted(offsets, starts)
            spans = [(0, len(offsets) - 1)]
            missed = np.zeros(len(offsets), np.int8)
            while spans:
                a, b = spans.pop()
                run, rise = max(b - a, 1), int(offsets[b] - offsets[a])
                miss = offsets[a : b + 1] - offsets[a] - np.arange(b - a + 1) * rise // run
                if max(miss.max(), -miss.min()) <= error:
                    segments.append((count + a, int(offsets[a]), run, rise))
                    missed[a : b + 1] = miss
                else:
                    middle = (a + b) // 2
                    spans += [(middle + 1, b), (a, middle)]
            residuals.append(missed)
            count += len(offsets)
        segments.append((count, len(data), 1, 0))
        residuals.append(np.zeros(1, np.int8))
        self.first, self.offset, self.run, self.rise = np.array(segments, np.int64).T
        self.residual = np.concatenate(residuals)

    def __getitem__(self, ranks: np.ndarray) -> np.ndarray:
        segment = np.searchsorted(self.first, ranks, "right") - 1
        line = self.offset[segment] + (ranks - self.first[segment]) * self.rise[segment] // self.run[segment]
        return line + self.residual[ranks]


def _draws(seed: int, key: int | None) -> tuple[int, ...]:
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
    return tuple(int.from_bytes(digest[i : i + 4], "big") for i in (0, 4, 8, 12))


def _characters(data: np.ndarray) -> int:
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def _transform(seed: int, percent: int, suffix_first: int):
    p, s, m = (x.encode() for x in (PREFIX, SUFFIX, MIDDLE))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            data, offsets = text_bytes(part.column("text"))
            index = BoundaryIndex(data, offsets)
            units = np.diff(index.before)
            ids = part.column("id").to_pylist()
            draws = np.array([_draws(seed, i) for i in ids], np.int64).reshape(-1, 4)
            ends = np.sort(draws[:, :2] % (units + 1)[:, None], axis=1)
            cuts = index[index.before[:-1, None] + ends]
            forms, sizes, outputs = [], [], []
            for k, (a, b) in enumerate(cuts.tolist()):
                text = data[offsets[k] : offsets[k + 1]].tobytes()
                if not text or p in text or s in text or m in text or draws[k, 2] % 100 >= percent:
                    forms.append("plain")
                    sizes.append((None, None))
                    outputs.append(text)
                    continue
                sizes.append((_characters(data[offsets[k] : a]), _characters(data[a:b])))
                a, b = a - int(offsets[k]), b - int(offsets[k])
                forms.append("spm" if draws[k, 3] % 100 < suffix_first else "psm")
                outputs.append(b"".join((s, text[b:], p, text[:a], m, text[a:b]) if forms[-1] == "spm" else (p, text[:a], s, text[b:], m, text[a:b])))
            prefix, middle = zip(*sizes, strict=True)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(units), pa.array(forms), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()), pa.array(outputs, pa.binary()).cast(pa.string())],
                ["id", "n_units", "form", "prefix_chars", "middle_chars", "output"],
            )

    return run


def fill_in_middle(
    documents: DataFrame, seed: int = 1, percent: int = 90, suffix_first: int = 20, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Rearrange texts so that a model learns to fill in a middle part from what surrounds it.

    Two cuts at unit boundaries, drawn from ``seed`` and the document's id, part a text into prefix,
    middle and suffix. ``percent`` of the texts are rearranged; of these, ``suffix_first`` percent
    have the form ``spm`` (the suffix comes first), the others ``psm``. Returns the id, ``n_units``,
    ``form``, ``prefix_chars``, ``middle_chars`` and the ``output`` text.

    Null and empty texts, and those that hold a marker already, stay ``plain``, with null sizes.
    Rows without an id all draw the same numbers, and repeated rows give equal results. An empty
    table gives an empty result; other columns of the table are left out.
    """
    share_package(documents.sparkSession)
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    schema = "id long, n_units long, form string, prefix_chars long, middle_chars long, output string"
    return rows.mapInArrow(_transform(seed, percent, suffix_first), schema).withColumnRenamed("id", id_column)


def original_text(output: Column, form: Column) -> Column:
    """The text that an output of ``fill_in_middle`` was made from."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (
        F.when(form == "psm", F.concat(part[1], part[3], part[2]))
        .when(form == "spm", F.concat(part[2], part[3], part[1]))
        .otherwise(output)
    )
