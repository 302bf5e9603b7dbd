"""Word hashes of text columns, computed on whole Arrow buffers at once.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form feed and
carriage return. Each word gets a 64-bit polynomial hash of its bytes; sequences of words
get a polynomial hash of their word hashes, so every rolling window costs two lookups.
Nothing here depends on batch size: a text is hashed whole, however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_SLICE_BYTES = 1 << 20
_BASE = {"byte": 0x5851F42D4C957F2D, "word": 0xD1342543DE82EF95}
_powers: dict[str, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64 bits that spreads every input bit over the result."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


# letters, digits and bytes beyond ASCII stand for themselves, all others for a blank
_PLAIN = np.array([b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)

_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER_VALUE = _VALUE.copy()
_LOWER_VALUE[65:91] = _VALUE[97:123]


def powers(kind: str, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base of bytes or words, and their inverses modulo 2**64."""
    if kind not in _powers or len(_powers[kind][0]) < n:
        base = _BASE[kind]
        tables = []
        for b in (base, pow(base, -1, 1 << 64)):
            steps = np.full(max(n, _SLICE_BYTES + 1), b, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        _powers[kind] = (tables[0], tables[1])
    up, down = _powers[kind]
    return up[:n], down[:n]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the byte offset at which each text begins and ends.

    Null texts are empty.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about a megabyte of text, or one longer text."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(batch):
            done = size[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(size, done + _SLICE_BYTES, "right")))
            yield batch.slice(at, to - at)
            at = to


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """A hash of the bytes from each start to before each end."""
    up, down = powers("byte", len(data))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((_LOWER_VALUE if lower else _VALUE)[data] * up, dtype=np.uint64)])
    return mix((total[end] - total[start]) * down[start])


def _hash_piece(data: np.ndarray, begins: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first bytes of the words in data; no word crosses a position in begins."""
    word = ~SPACE[data]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    begins = begins[(begins > 0) & (begins < len(data))]
    first[begins] = word[begins]
    last[begins - 1] = word[begins - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last)
    up, down = powers("byte", len(data))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(value[data] * up, dtype=np.uint64)])
    return mix((total[end + 1] - total[start]) * down[start]), start


def hash_words(column: pa.Array, lower: bool = False, plain: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, and the position of each text's first word (one more at the end).

    With ``lower``, A-Z count as a-z; with ``plain``, ASCII punctuation and control characters count as blanks.
    """
    data, offsets = text_bytes(column)
    if plain:
        data = _PLAIN[data]
    value = _LOWER_VALUE if lower else _VALUE
    hashes, starts, at = [], [], 0
    while at < len(data):
        to = min(at + _SLICE_BYTES, len(data))
        while to < len(data):  # cut before a blank, so that no word is split
            gap = np.flatnonzero(SPACE[data[max(at + 1, to - 4096) : to]])
            if len(gap):
                to = max(at + 1, to - 4096) + int(gap[-1])
                break
            to = min(to + 4096, len(data))
        inside = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, to)] - at
        h, s = _hash_piece(data[at:to], inside, value)
        hashes.append(h)
        starts.append(s + at)
        at = to
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def window_hashes(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words within one text, and the position of its first word."""
    n = len(hashes)
    if n < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    up, down = powers("word", n)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up, dtype=np.uint64)])
    inside = np.ones(n - size + 1, bool)
    for back in range(1, size):  # a run that begins less than `size` words before a text's end leaves it
        cut = bounds[1:] - back
        inside[cut[(cut >= 0) & (cut <= n - size)]] = False
    start = np.flatnonzero(inside)
    return mix((total[start + size] - total[start]) * down[start]), start


def owners(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Index of the text that holds each word position."""
    return np.searchsorted(bounds, positions, "right") - 1
