"""Near-duplicate documents by circulant MinHash, LSH bands and exact Jaccard similarity.

Every document becomes the set of its word shingles. Circulant MinHash needs two random
permutations only: the first scatters the shingles over a 32-bit circle, the second gives
their ranks, and each further signature coordinate uses the second one shifted by one more
place on the circle. Bands of coordinates propose groups of documents; within a group all
pairs that can still matter are compared on their full sets.

The work stays bounded when copies abound. Documents with equal sets are one candidate.
Documents of a band meet at its smallest id, the pivot, and never as pairs: a group is dealt
out in blocks of bounded size, and only documents that differ from their pivot are compared
further, against every block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.tables import components, partitions, saved, sorted_groups
from meterflow.llm.words import hash_words, mix, slices
from meterflow.session import share_package

_LONG = pa.int64()


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, and the position at which each text's begin.

    A text with fewer than ``size`` words has its whole word sequence as one shingle.
    """
    words, bounds = hash_words(column, lower=True)
    counts = np.diff(bounds)
    taken = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    begins = np.concatenate([[0], np.cumsum(taken)])
    owner = np.repeat(np.arange(len(counts)), taken)
    first = np.arange(begins[-1]) - begins[owner] + bounds[owner]
    shingles = np.zeros(len(first), np.uint64)
    for k in range(size):
        here = first + k < bounds[owner + 1]
        word = words[np.minimum(first + k, len(words) - 1)] if len(words) else words
        shingles = np.where(here, mix(shingles ^ word), shingles)
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    fresh = np.ones(len(shingles), bool)
    fresh[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    shingles, owner = shingles[fresh], owner[fresh]
    return shingles, np.searchsorted(owner, np.arange(len(counts) + 1))


def _rank(x: np.ndarray) -> np.ndarray:
    """The permutation of the 32-bit circle that ranks shingles."""
    x ^= x >> np.uint32(16)
    x *= np.uint32(0x7FEB352D)
    x ^= x >> np.uint32(15)
    x *= np.uint32(0x846CA68B)
    x ^= x >> np.uint32(16)
    return x


def band_keys(shingles: np.ndarray, begins: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key for each band of each non-empty set."""
    place = (mix(shingles) >> np.uint64(32)).astype(np.uint32)
    keys = np.zeros((len(begins), bands), np.uint64)
    for band in range(bands):
        key = np.full(len(begins), band + 1, np.uint64)
        for row in range(rows):
            shifted = place - np.uint32(band * rows + row)
            key = mix(key ^ np.minimum.reduceat(_rank(shifted), begins))
        keys[:, band] = key
    return keys


def _signatures(shingle: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            shingles, begins = shingle_sets(part.column("text"), shingle)
            count = np.diff(begins)
            full = np.flatnonzero(count)
            digests = np.zeros((len(count), 2), np.uint64)
            offsets = np.concatenate([[0], np.cumsum(np.where(count > 0, bands, 0))]).astype(np.int32)
            keys = np.zeros(0, np.uint64)
            if len(full):
                digests[full, 0] = np.add.reduceat(shingles, begins[full])
                digests[full, 1] = np.add.reduceat(mix(shingles), begins[full])
                keys = band_keys(shingles, begins[full], bands, rows).ravel()
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(count, _LONG), pa.array(digests[:, 0].view(np.int64)), pa.array(digests[:, 1].view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.view(np.int64)))],
                ["id", "n", "d1", "d2", "bands"],
            )

    return run


def _with_sets(shingle: int):
    """Texts with the cells they belong to -> one row (pivot, cell, role, id, set) for each cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            shingles, begins = shingle_sets(part.column("text"), shingle)
            raw = [shingles[a:b].tobytes() for a, b in zip(begins[:-1], begins[1:], strict=True)]
            cells = part.column("cells")
            at = pa.array(np.repeat(np.arange(len(part)), np.diff(cells.offsets.to_numpy())))
            flat = cells.flatten()
            for i in range(0, len(at), 1000):
                rows = at.slice(i, 1000)
                yield pa.RecordBatch.from_arrays(
                    [*(flat.field(k).slice(i, 1000) for k in range(3)), part.column("id").take(rows), pa.array([raw[r] for r in rows.to_pylist()], pa.binary())],
                    ["pivot", "cell", "role", "id", "set"],
                )

    return run


def link_sets(ids: np.ndarray, roles: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The smallest linked id for each of the sets of one cell.

    Role 0 is the pivot, compared with all. Role 1 sets are compared with all unless they are
    already linked with the pivot; role 2 sets are only compared with.
    """
    sizes = np.array([len(s) for s in sets])
    begins = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    vocabulary, code = np.unique(np.concatenate(sets), return_inverse=True)
    label = np.arange(len(ids))
    order = np.argsort(roles, kind="stable")
    marked = np.zeros(len(vocabulary), np.int32)
    for i in order:
        if roles[i] == 2 or (i != order[0] and roles[order[0]] == 0 and label[i] == label[order[0]]):
            continue
        own = code[begins[i] : begins[i] + sizes[i]]
        marked[own] = 1
        shared = np.add.reduceat(marked[code], begins)
        marked[own] = 0
        near = np.unique(label[100 * shared >= percent * (sizes + sizes[i] - shared)])
        label[np.isin(label, near)] = label[i]
    smallest = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(smallest, label, ids)
    return smallest[label]


def _linked(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for group in sorted_groups(batches, ["pivot", "cell"]):
            ids = group.column("id").to_numpy()
            roles = group.column("role").to_numpy()
            root = link_sets(ids, roles, [np.frombuffer(x, np.uint64) for x in group.column("set").to_pylist()], percent)
            pivot = group.column("pivot")[0].as_py()
            open_ = root != (root[np.argmin(roles)] if roles.min() == 0 else -1)
            out += [(pivot, i, r, o) for i, r, o in zip(ids.tolist(), root.tolist(), open_.tolist(), strict=True)]
            if len(out) > 20_000:
                yield _rows(out)
                out = []
        yield _rows(out)

    return run


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[], [], [], []]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, (_LONG, _LONG, _LONG, pa.bool_()), strict=True)], ["pivot", "id", "root", "open"]
    )


def _compare(texts: DataFrame, members: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Link the sets within each (pivot, cell); members has a row (id, pivot, cell, role) for each place."""
    n = partitions(texts.sparkSession)
    placed = members.groupBy("id").agg(F.collect_list(F.struct("pivot", "cell", "role")).alias("cells"))
    rows = texts.join(placed, "id").select("id", "text", "cells").mapInArrow(
        _with_sets(shingle), "pivot long, cell long, role long, id long, set binary"
    )
    return (
        rows.repartition(n, "pivot", "cell")
        .sortWithinPartitions("pivot", "cell")
        .mapInArrow(_linked(percent), "pivot long, id long, root long, open boolean")
    )


def near_duplicate_groups(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle: int = 5,
    percent: int = 80,
    bands: int = 25,
    rows: int = 5,
    cell_shingles: int = 2_000_000,
) -> DataFrame:
    """Groups of documents connected by links of at least ``percent`` per cent Jaccard similarity.

    Returns one row for each document: its id, ``n_shingles`` (size of its set),
    ``component_id`` (the smallest id reachable over links, its own included) and ``kept``
    (whether it is that smallest one). Words are compared with A-Z lower-cased.

    The default 25 bands of 5 rows propose a pair at the threshold with probability 0.9999.
    ``cell_shingles`` bounds the work of one task: larger groups are dealt out over several.

    Null and empty texts have no shingles and are linked with nothing. Repeated rows of an id
    are one document with several texts, each of which may link it; every row is returned.
    A row without an id is never linked: its component is null and it is kept. An empty table gives
    an empty result. Other columns of the input are ignored.
    """
    share_package(documents.sparkSession)
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signatures = saved(texts.mapInArrow(
        _signatures(shingle, bands, rows), "id long, n long, d1 long, d2 long, bands array<long>"
    ))
    distinct = saved(
        signatures.where("n > 0 and id is not null")
        .groupBy("d1", "d2", "n")
        .agg(F.min(F.struct("id", "bands")).alias("first"))
        .select("d1", "d2", "n", F.col("first.id").alias("id"), F.col("first.bands").alias("bands"))
    )
    banded = distinct.select("id", "n", F.explode("bands").alias("key"))
    pivots = banded.groupBy("key").agg(F.min("id").alias("pivot"), F.max("id").alias("last")).where("pivot < last").drop("last")
    members = saved(banded.join(pivots, "key").where("id > pivot").select("pivot", "id", "n").distinct())
    groups = members.groupBy("pivot").agg(F.ceil(F.sum("n") / F.lit(cell_shingles)).alias("cells"))
    dealt = saved(members.join(groups, "pivot").select(
        "id", "pivot", "cells", F.pmod(F.xxhash64("id"), "cells").alias("cell"), F.lit(1).cast("long").alias("role")
    ))
    places = dealt.drop("cells").union(
        groups.select(F.col("pivot").alias("id"), "pivot", F.explode(F.sequence(F.lit(0).cast("long"), F.col("cells") - 1)).alias("cell"), F.lit(0).cast("long"))
    )
    found = saved(_compare(texts, places, shingle, percent))
    links = found.where("id <> root").select(F.col("id").alias("a"), F.col("root").alias("b"))
    split = dealt.where("cells > 1")
    if not split.isEmpty():
        links = links.union(_across_cells(texts, split, found, shingle, percent))
    labels = components(links)
    known = distinct.select("d1", "d2", "n", "id").join(labels, F.col("id") == F.col("node"), "left").select(
        "d1", "d2", F.col("n").alias("m"), F.coalesce("component", "id").alias("component")
    )
    same = (signatures.d1 == known.d1) & (signatures.d2 == known.d2) & (signatures.n == known.m) & signatures.id.isNotNull()
    component = F.coalesce("component", "id")
    return signatures.join(known, same, "left").select(
        F.col("id").alias(id_column),
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def _across_cells(texts: DataFrame, split: DataFrame, found: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links of documents that differ from their pivot with members in the group's other cells."""
    loose = found.where("open").select("pivot", "id").distinct()
    queries = split.join(loose, ["pivot", "id"]).select("id", "pivot", F.col("cell").alias("batch"), "cells")
    batches = queries.select("pivot", "batch").distinct()
    # cell number: which cell of members meets which batch of loose documents
    asked = queries.select("id", "pivot", F.explode(F.sequence(F.lit(0).cast("long"), F.col("cells") - 1)).alias("cell"), "batch", "cells").where("cell <> batch")
    met = split.join(batches, "pivot").where("cell <> batch").select("id", "pivot", "cell", "batch", "cells")
    number = (F.col("cell") * F.col("cells") + F.col("batch")).alias("cell")
    places = asked.select("id", "pivot", number, F.lit(1).cast("long").alias("role")).union(
        met.select("id", "pivot", number, F.lit(2).cast("long"))
    )
    return _compare(texts, places, shingle, percent).where("id <> root").select(F.col("id").alias("a"), F.col("root").alias("b"))
