"""Removal of passages that repeat across documents, found from fixed-block anchors.

Half a window is the block size, so every repeated window holds one whole block of the other
document. Blocks at fixed distances are the index; every rolling window of block size probes
it. Around each hit, the full windows are compared, which extends the hit to the maximal
exact repeat: the union of all its windows.

Texts travel in chunks of many documents. A chunk names each of its distinct hashes once, so
a passage found in a third of all documents costs one entry for each chunk, not for each
document. The hashes are dealt to bins, decided there, and the answers return to the chunks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.tables import frugal, partitions, saved, sorted_groups
from meterflow.llm.words import SPACE, hash_words, owners, slices, text_bytes, window_hashes
from meterflow.session import share_package

_BINNED = "bin long, chunk long, hashes binary, facts binary"


def _pack(chunk_bytes: int):
    """Documents -> rows (chunk, data), each with many documents as a compressed Arrow stream."""

    def row(number: int, held: list[pa.RecordBatch]) -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, held[0].schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=5))) as writer:
            for batch in held:
                writer.write_batch(batch)
        chunk = (TaskContext.get().partitionId() << 32) + number
        return pa.RecordBatch.from_arrays([pa.array([chunk], pa.int64()), pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["chunk", "data"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        number = size = 0
        for part in slices(batches, "__text"):
            held.append(part)
            size += pc.sum(pc.binary_length(part.column("__text"))).as_py() or 0
            if size >= chunk_bytes:
                yield row(number, held)
                held, size, number = [], 0, number + 1
        if held:
            yield row(number, held)

    return run


def _unpack(data: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(data.as_buffer()).read_all().combine_chunks().to_batches()[0]


def _words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, each text's first word, and the ids; texts without an id have no words here."""
    ids = batch.column("__id")
    texts = pc.if_else(ids.is_valid(), batch.column("__text"), pa.scalar("", batch.column("__text").type))
    hashes, bounds = hash_words(texts)
    return hashes, bounds, pc.fill_null(ids, 0).to_numpy()


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that sorts the values, and where each distinct value begins in it."""
    order = np.argsort(values)
    ranked = values[order]
    fresh = np.ones(len(values), bool)
    fresh[1:] = ranked[1:] != ranked[:-1]
    return order, np.flatnonzero(fresh)


def _to_bins(chunk: int, bins: np.ndarray, hashes: np.ndarray, facts: np.ndarray) -> pa.RecordBatch:
    """One row for each bin; the entries must be sorted by bin."""
    cuts = np.flatnonzero(np.diff(bins, prepend=-1))
    ends = np.append(cuts[1:], len(bins))
    return pa.RecordBatch.from_arrays(
        [pa.array(bins[cuts].astype(np.int64)), pa.array(np.full(len(cuts), chunk, np.int64)),
         pa.array([hashes[a:b].tobytes() for a, b in zip(cuts, ends, strict=True)], pa.binary()),
         pa.array([facts[a:b].tobytes() for a, b in zip(cuts, ends, strict=True)], pa.binary())],
        ["bin", "chunk", "hashes", "facts"],
    )


def _anchor_keys(hashes: np.ndarray, bins: int) -> np.ndarray:
    """Bin in the upper half, 32 further hash bits in the lower half."""
    return ((hashes % np.uint64(bins)) << np.uint64(32)) | (hashes >> np.uint64(32))


def _probes(block: int, bins: int):
    """Chunks -> their distinct block-sized windows; facts: 1 if an index block, 2 if in several documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, data in zip(batch.column("chunk").to_pylist(), batch.column("data"), strict=True):
                hashes, bounds, _ = _words(_unpack(data))
                rolling, start = window_hashes(hashes, bounds, block)
                if not len(rolling):
                    continue
                owner = owners(bounds, start)
                indexed = (start - bounds[owner]) % block == 0
                keys = _anchor_keys(rolling, bins)
                order, first = _distinct(keys)
                owner = owner[order]
                several = np.maximum.reduceat(owner, first) != np.minimum.reduceat(owner, first)
                facts = np.maximum.reduceat(indexed[order], first).astype(np.uint8) + 2 * several.astype(np.uint8)
                found = keys[order][first]
                yield _to_bins(chunk, found >> np.uint64(32), found.astype(np.uint32), facts)

    return run


def _decide(kind: str):
    """Bins -> for each chunk the hashes that matter to it: anchors, or windows that begin in an earlier document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wide = np.uint32 if kind == "anchors" else np.uint64
        for group in sorted_groups(batches, ["bin"]):
            parts = [np.frombuffer(x, wide) for x in group.column("hashes").to_pylist()]
            facts = np.concatenate([np.frombuffer(x, np.uint8 if kind == "anchors" else np.int64) for x in group.column("facts").to_pylist()])
            hashes = np.concatenate(parts)
            order, first = _distinct(hashes)
            lengths = np.diff(np.append(first, len(hashes)))
            wanted = np.zeros(len(hashes), bool)
            if kind == "anchors":
                seen = np.bitwise_or.reduceat(facts[order], first)
                wanted[order] = np.repeat((seen & 1 == 1) & ((lengths > 1) | (seen & 2 == 2)), lengths)
            else:
                wanted[order] = np.repeat(np.minimum.reduceat(facts[order], first), lengths) < facts[order]
            ends = np.cumsum([len(p) for p in parts])
            number = group.column("bin")[0].as_py()
            chunks, answers = [], []
            for chunk, part, end in zip(group.column("chunk").to_pylist(), parts, ends, strict=True):
                answer = part[wanted[end - len(part) : end]]
                if len(answer):
                    chunks.append(chunk)
                    answers.append((answer.astype(np.uint64) | np.uint64(number << 32 if kind == "anchors" else 0)).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(chunks, pa.int64()), pa.array(answers, pa.binary())], ["chunk", "found"])

    return run


def _members(values: np.ndarray, found: pa.Scalar) -> np.ndarray:
    """Which values are among the hashes found for the chunk."""
    known = np.frombuffer(b"".join(found.as_py() or []), np.uint64)
    if not len(known):
        return np.zeros(len(values), bool)
    known = np.sort(known)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _windows(window: int, block: int, bins: int):
    """Chunks with their anchors -> distinct full windows around the anchors, with the smallest id of each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, data, found in zip(batch.column("chunk").to_pylist(), batch.column("data"), batch.column("found"), strict=True):
                hashes, bounds, ids = _words(_unpack(data))
                rolling, start = window_hashes(hashes, bounds, block)
                anchors = start[_members(_anchor_keys(rolling, bins), found)]
                edge = np.zeros(len(hashes) + 2, np.int32)
                np.add.at(edge, np.maximum(anchors - (window - block), 0), 1)
                np.add.at(edge, anchors + 1, -1)
                full, start = window_hashes(hashes, bounds, window)
                near = np.cumsum(edge)[start] > 0
                full, holder = full[near], ids[owners(bounds, start[near])]
                if not len(full):
                    continue
                into = (full >> np.uint64(20)) % np.uint64(bins)
                order = np.lexsort((full, into))
                full, into, holder = full[order], into[order], holder[order]
                first = np.flatnonzero(np.append(True, full[1:] != full[:-1]))
                yield _to_bins(chunk, into[first], full[first], np.minimum.reduceat(holder, first))

    return run


def _remove(window: int, names: list[str]):
    """Chunks with the windows that begin in earlier documents elsewhere -> documents without those words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, found in zip(batch.column("data"), batch.column("found"), strict=True):
                documents = _unpack(data)
                hashes, bounds, ids = _words(documents)
                full, start = window_hashes(hashes, bounds, window)
                later = np.zeros(len(full), bool)
                if len(full):
                    later = _members(full, found)
                    holder = ids[owners(bounds, start)]
                    order, first = _distinct(full)
                    smallest = np.repeat(np.minimum.reduceat(holder[order], first), np.diff(np.append(first, len(full))))
                    later[order] |= holder[order] > smallest
                edge = np.zeros(len(hashes) + 1, np.int32)
                edge[start[later]] += 1
                edge[start[later] + window] -= 1
                covered = np.cumsum(edge)[:-1] > 0
                total = np.append(0, np.cumsum(covered))
                removed = total[bounds[1:]] - total[bounds[:-1]]
                texts = documents.column("__text").to_pylist()
                for i in np.flatnonzero(removed):
                    texts[i] = _without(texts[i], covered[bounds[i] : bounds[i + 1]])
                counts = np.diff(hash_words(documents.column("__text"))[1]) if documents.column("__id").null_count else np.diff(bounds)
                result = dict(zip(documents.schema.names, documents.columns, strict=True)) | {
                    "__text": pa.array(texts, pa.string()), "n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(removed, pa.int64())
                }
                table = pa.Table.from_arrays([result[x] for x in names], names)
                yield from table.to_batches(max_chunksize=2000)

    return run


def _without(text: str, covered: np.ndarray) -> str:
    """The text without its covered words; the blanks after each kept word stay."""
    data, _ = text_bytes(pa.array([text]))
    word = ~SPACE[data]
    starts = np.flatnonzero(word & np.append(True, ~word[:-1]))
    edges = np.flatnonzero(np.diff(np.concatenate([[1], covered, [1]]).astype(np.int8)))
    spans = np.append(starts, len(data))[edges].reshape(-1, 2)  # runs of kept words, up to the next removed one
    raw = data.tobytes()
    return b"".join(raw[a:b] for a, b in spans).decode().rstrip(" \t\n\v\f\r")


def remove_repeated_passages(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 50, chunk_bytes: int = 8 << 20
) -> DataFrame:
    """Documents without the passages that an earlier document holds too.

    A word goes if some run of ``window`` words that covers it also begins in a document with a
    smaller id. All runs are judged on the input. Returns every input row with its columns, the
    shortened text, and the counts ``n_words`` (of the input) and ``n_removed``; input columns
    of those two names are replaced.

    Words are separated by ASCII white space and compared exactly. Null texts stay null and have
    no words. Rows that repeat an id never shorten each other. A row without an id is neither
    shortened nor compared with. An empty table gives an empty result.
    """
    share_package(documents.sparkSession)
    block = (window + 1) // 2
    bins = 2 * partitions(documents.sparkSession)
    rest = [c for c in documents.columns if c not in (id_column, text_column, "n_words", "n_removed")]
    named = documents.select(
        F.col(id_column).cast("long").alias("__id"), F.col(text_column).cast("string").alias("__text"),
        *[F.col(f"`{c}`").alias(f"column{k}") for k, c in enumerate(rest)],
    )
    chunks = saved(named.mapInArrow(frugal(_pack(chunk_bytes)), "chunk long, data binary"))

    def answered(rows: DataFrame, kind: str) -> DataFrame:
        dealt = rows.repartition(bins // 2, "bin").sortWithinPartitions("bin")
        return dealt.mapInArrow(frugal(_decide(kind)), "chunk long, found binary").groupBy("chunk").agg(F.collect_list("found").alias("found"))

    anchors = answered(chunks.mapInArrow(frugal(_probes(block, bins)), _BINNED), "anchors")
    windows = chunks.join(anchors, "chunk").mapInArrow(frugal(_windows(window, block, bins)), _BINNED)
    earlier = answered(windows, "windows")
    names = [*named.columns, "n_words", "n_removed"]
    schema = named.schema.add("n_words", "long").add("n_removed", "long")
    result = chunks.join(earlier, "chunk", "left").select("data", "found").mapInArrow(frugal(_remove(window, names)), schema)
    back = {id_column: F.col("__id").cast(documents.schema[id_column].dataType), text_column: F.col("__text")}
    back |= {c: F.col(f"column{k}") for k, c in enumerate(rest)}
    order = [c for c in documents.columns if c not in ("n_words", "n_removed")] + ["n_words", "n_removed"]
    return result.select(*[back.get(c, F.col(f"`{c}`")).alias(c) for c in order])
