"""Benchmark passages in documents, found by embedding edit distance into Hamming distance.

The CGK random walk copies a word sequence while it repeats some words at random, in a way that
lets two sequences with few edits fall back into step. Sequences close in edit distance thus
agree at most places of their embeddings, and a few sampled places serve as a hash key. Each
repetition has its own walk and its own places; an item is a candidate wherever one repetition
agrees. Long items with many edits agree less often, so each length gets as many repetitions as
its edited copies need to be found. Candidates are then compared exactly, word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.tables import free_names
from meterflow.llm.words import hash_words, mix, owners, slices, window_hashes
from meterflow.session import share_package

_PAD = np.uint64(0)


def coins(words: np.ndarray, seed: int, steps: int) -> list[np.ndarray]:
    """For each 64 steps of a walk, each word's coins as the bits of a number; some blank words follow the last one."""
    padded = np.append(words, np.zeros(steps + 1, np.uint64))
    factors = mix(np.arange(steps // 64 + 1, dtype=np.uint64) + np.uint64((seed + 1) << 32)) | np.uint64(1)
    products = [padded * factor for factor in factors]  # words are hashes already: one product spreads them anew
    return [x ^ (x >> np.uint64(32)) for x in products]


def embed(words: np.ndarray, tossed: list[np.ndarray], ends: np.ndarray, starts: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """One key for each start: the embedding's symbols at the given steps of its walk.

    The walk stays at a word or moves on by the coin of that word and step, so equal words at
    equal steps move alike. ``ends`` holds for each start the position at which its text ends.
    """
    at = starts.copy()
    keys = np.zeros(len(starts), np.uint64)
    done = 0
    for step in steps.tolist():
        for k in range(done, step):
            at += (tossed[k // 64].take(at) & np.uint64(1 << k % 64)) != 0
        done = step
        keys = mix(keys ^ np.where(at < ends, words[np.minimum(at, len(words) - 1)], _PAD))
    return keys


def edited_copies(n_words: int, edits: int, n_copies: int) -> tuple[np.ndarray, np.ndarray]:
    """Random texts and a copy of each after replaced, added and dropped words, all in turn; and where each begins."""
    draw = np.random.default_rng(n_words)
    texts = []
    for _ in range(n_copies):
        text = draw.integers(1, 1 << 63, n_words).tolist()
        copy = list(text)
        for kind, place, word in zip(draw.integers(3, size=edits), draw.random(edits), draw.integers(1, 1 << 63, edits).tolist(), strict=True):
            at = int(place * len(copy))
            copy[at : at + (kind != 1)] = [word] if kind < 2 else []
        texts += [text, copy]
    return np.array([word for text in texts for word in text], np.uint64), np.cumsum([0, *map(len, texts)])


def prefix_distance(item: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least edit distance between the item and a prefix of each row of texts, and that prefix's length."""
    columns = np.arange(texts.shape[1] + 1)
    row = np.tile(columns, (len(texts), 1))
    for i, word in enumerate(item):
        best = np.minimum(row[:, 1:] + 1, row[:, :-1] + (texts != word))
        row = np.concatenate([np.full((len(texts), 1), i + 1), best], axis=1)
        row = np.minimum.accumulate(row - columns, axis=1) + columns
    return row.min(1), row.argmin(1)


@dataclass
class _Length:
    """The items of about one length, by the keys of each repetition."""

    shortest: int
    edits: int
    steps: list[np.ndarray]
    keys: list[np.ndarray]
    holders: list[np.ndarray]


class ItemIndex:
    """Finds items in word sequences up to ``edit_percent`` word edits."""

    def __init__(
        self, ids: list[int], texts: list[str], edit_percent: int = 15, least_words: int = 8, repetitions: int = 16, places: int = 3, recall: float = 0.98
    ):
        """Each length gets ``repetitions``, and more until ``recall`` of its copies with the most edits allowed are found."""
        words, bounds = hash_words(pa.array(texts, pa.string()), lower=True, plain=True)
        self.percent = edit_percent
        self.items = [words[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        self.ids = ids
        self.vocabulary = np.unique(words)
        short = [i for i, item in enumerate(self.items) if 0 < len(item) < least_words]
        self.short = {}
        """Items too short for edits, by length: hashes of their word sequences, sorted, and the items."""
        for size in {len(self.items[i]) for i in short}:
            members = np.array([i for i in short if len(self.items[i]) == size])
            own = np.concatenate([self.items[i] for i in members])
            keys, _ = window_hashes(own, np.arange(0, len(own) + 1, size), size)
            self.short[size] = (np.sort(keys), members[np.argsort(keys)])
        groups = defaultdict(list)
        for i, item in enumerate(self.items):
            if len(item) >= least_words:
                groups[int(np.log(len(item)) / np.log(1.2))].append(i)
        draw = np.random.default_rng(7)
        self.lengths = []
        for members in groups.values():
            sizes = [len(self.items[i]) for i in members]
            group = _Length(min(sizes), max(sizes) * edit_percent // 100, [], [], [])
            own, ends = np.concatenate([self.items[i] for i in members]), np.cumsum(sizes)
            # the shortest text that may have so many edits is the hardest to find
            hardest = max(group.shortest, -(-100 * group.edits // max(edit_percent, 1)))
            trial, begins = edited_copies(hardest, group.edits, 400)
            missed = np.ones(400, bool)
            while len(group.steps) < repetitions or missed.mean() > 1 - recall:
                if len(group.steps) == 2000:
                    raise ValueError(f"items of {hardest} words cannot be found after {group.edits} edits; lower edit_percent")
                seed, steps = len(group.steps), np.sort(draw.choice(int(1.5 * group.shortest), places, replace=False))
                tried = embed(trial, coins(trial, seed, steps[-1]), begins[1:], begins[:-1], steps)
                missed &= tried[::2] != tried[1::2]
                keys = embed(own, coins(own, seed, steps[-1]), ends, ends - sizes, steps)
                order = np.argsort(keys, kind="stable")
                group.steps.append(steps)
                group.keys.append(keys[order])
                group.holders.append(np.array(members)[order])
            self.lengths.append(group)

    def find(self, words: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        """Matches (text, item, distance, first word, words), the best one of each text and item."""
        return self._short(words, bounds) + self._long(words, bounds)

    def _short(self, words: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        """The first exact copy of each short item in each text."""
        found = {}
        for size, (keys, members) in self.short.items():
            windows, start = window_hashes(words, bounds, size)
            low, high = np.searchsorted(keys, windows), np.searchsorted(keys, windows, "right")
            for at in np.flatnonzero(high > low):
                text = int(owners(bounds, start[at : at + 1])[0])
                for i in members[low[at] : high[at]].tolist():
                    found.setdefault((text, i), (text, self.ids[i], 0, int(start[at] - bounds[text]), size))
        return list(found.values())

    def _long(self, words: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        if not len(words) or not self.lengths:
            return []
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        strange = np.append(0, np.cumsum(self.vocabulary[at] != words))
        ends = bounds[1:][owners(bounds, np.arange(len(words)))]
        searched = []
        for group in self.lengths:
            # a word that no item has costs an edit, so a match can hold few of them
            inside = np.minimum(np.arange(len(words)) + group.shortest - group.shortest * self.percent // 100, ends)
            starts = np.flatnonzero(strange[inside] - strange[:-1] <= group.edits)
            starts = starts[ends[starts] - starts >= group.shortest - group.edits]
            if len(starts):
                searched.append((group, starts))
        pairs = []
        for repetition in range(max([len(group.steps) for group, _ in searched], default=0)):
            active = [(group, starts) for group, starts in searched if repetition < len(group.steps)]
            for (group, starts), found in zip(active, self._keys(words, ends, active, repetition), strict=True):
                keys, holders = group.keys[repetition], group.holders[repetition]
                low, high = np.searchsorted(keys, found), np.searchsorted(keys, found, "right")
                many = high - low
                hit = np.repeat(np.arange(len(starts)), many)
                which = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + low[hit]
                pairs.append(np.stack([holders[which], starts[hit]], axis=1))
        return self._verified(words, bounds, ends, np.unique(np.concatenate(pairs), axis=0)) if pairs else []

    @staticmethod
    def _keys(words: np.ndarray, ends: np.ndarray, active: list[tuple[_Length, np.ndarray]], repetition: int) -> list[np.ndarray]:
        """What :func:`embed` gives for the starts of each length; a start is walked once for all lengths."""
        used = np.zeros(len(words), bool)
        for _, starts in active:
            used[starts] = True
        at, place = np.flatnonzero(used), np.cumsum(used) - 1
        last, rows = ends[at], [place[starts] for _, starts in active]
        keys = [np.zeros(len(starts), np.uint64) for _, starts in active]
        stops = sorted((int(step), i) for i, (group, _) in enumerate(active) for step in group.steps[repetition])
        tossed = coins(words, repetition, stops[-1][0])
        done = 0
        for step, i in stops:
            for k in range(done, step):
                at += (tossed[k // 64].take(at) & np.uint64(1 << k % 64)) != 0
            done = step
            here = at[rows[i]]
            keys[i] = mix(keys[i] ^ np.where(here < last[rows[i]], words[np.minimum(here, len(words) - 1)], _PAD))
        return keys

    def _verified(self, words: np.ndarray, bounds: np.ndarray, ends: np.ndarray, pairs: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for i in np.unique(pairs[:, 0]):
            item, all_starts = self.items[i], pairs[pairs[:, 0] == i, 1]
            allowed = len(item) * self.percent // 100
            for a in range(0, len(all_starts), 4096):
                starts = all_starts[a : a + 4096]
                place = starts[:, None] + np.arange(len(item) + allowed)
                texts = np.where(place < ends[starts][:, None], words[np.minimum(place, len(words) - 1)], _PAD)
                distance, length = prefix_distance(item, texts)
                for text, start, d, n in zip(owners(bounds, starts), starts, distance, length, strict=True):
                    if d <= allowed:
                        key, value = (int(text), int(i)), (int(d), int(start - bounds[text]), int(n))
                        best[key] = min(best.get(key, value), value)
        return [(text, self.ids[i], *value) for (text, i), value in best.items()]


_MATCH = {"item_id": "long", "distance": "long", "first_word": "long", "n_words": "long"}


def _search(items: list[tuple[int, str]], edit_percent: int):
    index = ItemIndex([i for i, _ in items], [t for _, t in items], edit_percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = index.find(*hash_words(part.column("text"), lower=True, plain=True))
            columns = list(zip(*found, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(pa.array(columns[0], pa.int64())), *(pa.array(c, pa.int64()) for c in columns[1:])], ["id", *_MATCH]
            )

    return run


def item_blocks(benchmark: DataFrame, id_column: str, text_column: str, block_items: int) -> Iterator[list[tuple[int, str]]]:
    """The benchmark in blocks of bounded size, read one partition at a time."""
    block: list[tuple[int, str]] = []
    for row in benchmark.select(F.col(id_column).cast("long"), F.coalesce(F.col(text_column), F.lit(""))).toLocalIterator():
        block.append((row[0], row[1]))
        if len(block) == block_items:
            yield block
            block = []
    yield block


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    edit_percent: int = 15,
    block_items: int = 20_000,
) -> DataFrame:
    """Where documents hold benchmark items, up to ``edit_percent`` edited words of the item.

    Returns one row for each document and item: the document's id, ``item_id``, ``distance`` (in
    words), ``first_word`` and ``n_words`` of the best matching passage. Case and ASCII punctuation do
    not count. Items of under eight words match exact copies only; callers can tell them by ``n_words``. The search proposes a passage at
    the edit limit with a probability of over 0.95, whatever the item's length, exact copies always.

    The benchmark is the query set: all documents are searched once for every ``block_items`` items.
    Null and empty texts hold and match nothing. Repeated documents give repeated rows, repeated
    items one row each; a row without an id is reported with a null one. An empty table on either
    side gives an empty result.
    """
    share_package(documents.sparkSession)
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    schema = "id long, " + ", ".join(f"{k} {v}" for k, v in _MATCH.items())
    found = None
    for items in item_blocks(benchmark, item_id, item_text, block_items):
        part = texts.mapInArrow(_search(items, edit_percent), schema)
        found = part if found is None else found.union(part)
    return found.withColumnRenamed("id", id_column)


def _clean(items: list[tuple[int, str]], edit_percent: int, text: str, least_words: int):
    index = ItemIndex([i for i, _ in items], [t for _, t in items], edit_percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            kept = np.ones(len(part), bool)
            kept[[m[0] for m in index.find(*hash_words(part.column(text), lower=True, plain=True)) if m[4] >= least_words]] = False
            yield part.filter(pa.array(kept))

    return run


def without_benchmark_items(
    documents: DataFrame, benchmark: DataFrame, text_column: str = "text", item_id: str = "item_id", item_text: str = "text",
    edit_percent: int = 15, block_items: int = 20_000, least_words: int = 4,
) -> DataFrame:
    """The documents in which :func:`find_benchmark_items` would find nothing, with all their columns.

    Matches of fewer than ``least_words`` words leave a document in: common speech holds them, too.
    """
    share_package(documents.sparkSession)
    text = free_names(documents, "text")[0]
    rest = documents.withColumnRenamed(text_column, text)
    for items in item_blocks(benchmark, item_id, item_text, block_items):
        rest = rest.mapInArrow(_clean(items, edit_percent, text, least_words), rest.schema)
    return rest.withColumnRenamed(text, text_column)
