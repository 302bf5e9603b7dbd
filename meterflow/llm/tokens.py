"""Token ids of whole texts, encoded by a tokenizer file word by word.

Byte-level tokenizers split a text at blanks and then into runs of letters, digits and marks;
only the merges within a run cost much. Common words fill most of a corpus, so each worker process
keeps the ids of words that it has met, and asks the tokenizer's model for new ones only.
"""

from __future__ import annotations

import json
import re
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from meterflow.llm.words import SPACE, hash_spans, text_bytes

# blanks beyond ASCII
_WIDE_BLANK = "\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# the runs into which byte-level tokenizers split a text unless their file names others
_RUNS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_letters() -> dict[int, str]:
    """The character that stands for each byte: itself where it prints, else one from 256 upward in turn."""
    prints = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {b: chr(b) if b in prints else chr(next(others)) for b in range(256)}


def _units(data: np.ndarray, offsets: np.ndarray, with_blanks: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the words of all texts begin and end, and how many lie before each text's end.

    With blanks, a word begins after the one before it, and blanks at the end of a text are a word.
    """
    word = ~SPACE[data]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    cut = offsets[(offsets > 0) & (offsets < len(data))]
    first[cut], last[cut - 1] = word[cut], word[cut - 1]
    if with_blanks:
        ends = offsets[1:][np.diff(offsets) > 0]
        last[ends - 1] = True
        end = np.flatnonzero(last) + 1
        start = np.concatenate([[0], end[:-1]])[: len(end)]
    else:
        start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return start, end, np.searchsorted(end, offsets[1:], "right")


def _hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool) -> np.ndarray:
    """A hash of each word's bytes, worked out for about a megabyte at a time."""
    out, at = np.empty(len(start), np.uint64), 0
    while at < len(start):
        to = max(at + 1, int(np.searchsorted(end, start[at] + (1 << 20), "right")))
        begin = int(start[at])
        out[at:to] = hash_spans(data[begin : end[to - 1]], start[at:to] - begin, end[at:to] - begin, lower)
        at = to
    return out


class Known:
    """Ids by the hash of a word: sorted arrays, which take far less room than objects would.

    Above ``limit`` words, those that were not met since the last time go.
    """

    def __init__(self, limit: int):
        self.limit = limit
        self.keys, self.used = np.zeros(0, np.uint64), np.zeros(0, bool)
        self.start, self.count, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Places of the keys, -1 where a word is new."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, at, -1)

    def add(self, keys: np.ndarray, ids: list[bytes]) -> None:
        """Take in new words; the keys must be sorted."""
        if len(self.keys) + len(keys) > self.limit:
            kept = np.flatnonzero(self.used)
            kept = kept if len(kept) + len(keys) <= self.limit else kept[:0]
            self.ids = gather(self.ids, self.start[kept], self.count[kept])
            self.keys, self.count, self.used = self.keys[kept], self.count[kept], np.zeros(len(kept), bool)
            self.start = np.cumsum(self.count) - self.count
        count = np.array([len(x) // 4 for x in ids], np.int64)
        at = np.searchsorted(self.keys, keys)
        self.start = np.insert(self.start, at, len(self.ids) + np.cumsum(count) - count)
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(ids), np.uint32)])
        self.keys, self.count, self.used = np.insert(self.keys, at, keys), np.insert(self.count, at, count), np.insert(self.used, at, True)


def gather(values: np.ndarray, start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The runs of values that begin at ``start``, one after the other."""
    return values[np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())]


def _settings(tokenizer: Tokenizer) -> tuple[str, bool]:
    """The pattern of the runs, and whether blanks are dropped."""
    own = json.loads(tokenizer.to_str())["pre_tokenizer"]
    steps = own.get("pretokenizers", [own])
    if steps[-1]["type"] != "ByteLevel":
        raise ValueError("only byte-level tokenizer files can be used")
    splits = [s for s in steps if s["type"] == "Split"]
    return (splits[0]["pattern"]["Regex"], splits[0]["behavior"] == "Removed") if splits else (_RUNS, False)


class Encoder:
    """Whole texts to ids, for byte-level BPE files.

    The name of a special token in a text is that token, as for the library.
    """

    def __init__(self, path: str, limit: int = 1_500_000):
        tokenizer = Tokenizer.from_file(path)
        pattern, self.drops_blanks = _settings(tokenizer)
        self.cut, self.model, self.normal = regex.compile(pattern).findall, tokenizer.model, tokenizer.normalizer
        self.letters, self.known = byte_letters(), Known(limit)
        self.packed = [i.to_bytes(4, "little") for i in range(tokenizer.get_vocab_size())]
        ascii_letters = "".join(map(chr, range(33, 127)))
        self.lowers = self.normal is not None and self.normal.normalize_str(ascii_letters) == ascii_letters.lower()
        # where letters are one run, with the blank before them, and marks another, most words need no search for runs
        self.simple = self.cut("abCd?!") == ["abCd", "?!"] and (self.drops_blanks or self.cut(" abCd") == [" abCd"])
        self.names = {token.content: self.packed[i] for i, token in tokenizer.get_added_tokens_decoder().items()}
        names = "|".join(map(re.escape, sorted(self.names, key=len, reverse=True)))
        self.at_names = re.compile(f"({names})").split if names else lambda text: [text]
        self.special = "|".join(filter(None, [f"[{_WIDE_BLANK}]", names]))

    def _run(self, run: str) -> bytes:
        bare = run[1:] if run[0] == " " else run
        if bare.isascii() and bare.isalnum():
            mapped = run if bare is run else self.letters[32] + bare
        else:
            mapped = run.encode().decode("latin-1").translate(self.letters)
        return b"".join([self.packed[token.id] for token in self.model.tokenize(mapped)])

    def _ordinary(self, text: str) -> bytes:
        """Ids of a text without special tokens, run by run."""
        if self.normal is not None:
            text = text.lower() if self.lowers and text.isascii() else self.normal.normalize_str(text)
        word = text.rstrip(".,;:!?")
        bare = word[1:] if word[:1] == " " and not self.drops_blanks else word
        if self.simple and bare.isalpha() and max(bare) < "\u0250":
            return self._run(word) + (self._run(text[len(word) :]) if len(word) < len(text) else b"")
        return b"".join(map(self._run, self.cut(text)))

    def text(self, text: str) -> bytes:
        """The ids of one text, each a little-endian unsigned 32-bit integer."""
        return b"".join(self.names[part] if k % 2 else self._ordinary(part) for k, part in enumerate(self.at_names(text)))

    def column(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin (one more at the end). Null texts are empty.

        Each distinct word is encoded once. Texts with special tokens or rare kinds of blanks go run by run.
        """
        odd = pc.fill_null(pc.match_substring_regex(column, self.special), False).to_numpy(zero_copy_only=False)
        data, offsets = text_bytes(pc.if_else(pa.array(odd), "", column) if odd.any() else column)
        start, end, bounds = _units(data, offsets, not self.drops_blanks)
        keys, first, unit = np.unique(_hashes(data, start, end, self.lowers), return_index=True, return_inverse=True)
        place = self.known.find(keys)
        new = np.flatnonzero(place < 0)
        self.known.used[place[place >= 0]] = True
        if len(new):
            raw = memoryview(data)
            spans = zip(start[first[new]].tolist(), end[first[new]].tolist(), strict=True)
            self.known.add(keys[new], [self._ordinary(str(raw[a:b], "utf-8")) for a, b in spans])
            place = self.known.find(keys)
        place = place[unit]
        count = self.known.count[place]
        ids = gather(self.known.ids, self.known.start[place], count)
        ends = np.concatenate([[0], np.cumsum(count)])[np.concatenate([[0], bounds])]
        if odd.any():
            parts = [ids[a:b] for a, b in zip(ends, ends[1:], strict=False)]
            for k in np.flatnonzero(odd):
                parts[k] = np.frombuffer(self.text(column[k].as_py()), np.uint32)
            ids, ends = np.concatenate(parts), np.concatenate([[0], np.cumsum([len(x) for x in parts])])
        return ids, ends


@cache
def encoder(path: str) -> Encoder:
    """The worker process's own encoder of a tokenizer file."""
    return Encoder(path)
