"""Token-id files with one compressed frame for each document.

Short documents compress badly alone, so all frames share a zstandard dictionary trained on
serialized id arrays. Any document can be read alone: its frame is found in the file's index.

File layout, all integers little-endian:

    8 bytes   b"TOKIDS01"
    32 bytes  SHA-256 of the dictionary
    4 bytes   dictionary length, then the dictionary
    frames    one zstandard frame of unsigned 32-bit ids for each document
    index     for each document: id (signed 64 bits), frame offset, number of ids (unsigned 64 bits)
    16 bytes  index offset, number of documents (unsigned 64 bits)
"""

from __future__ import annotations

import hashlib
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.files import create, open_file
from meterflow.llm.tables import partitions, saved
from meterflow.llm.tokens import encoder
from meterflow.llm.words import slices
from meterflow.session import share_package

MAGIC = b"TOKIDS01"
_INDEX = np.dtype([("id", "<i8"), ("offset", "<u8"), ("count", "<u8")])


def train_dictionary(samples: list[bytes], size: int = 32 << 10) -> bytes:
    """A dictionary for id arrays; empty where the samples are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _write(tokenizer: str, end_id: int, dictionary: bytes, folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).column, end_id.to_bytes(4, "little")
        press = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        index: list[tuple[int, int, int]] = []
        out = None
        for part in slices(batches):
            if out is None:
                uri, out = create(folder, ".tokids")
                at = out.write(MAGIC + hashlib.sha256(dictionary).digest() + struct.pack("<I", len(dictionary)) + dictionary)
            ids, bounds = encode(part.column("text"))
            for doc, a, b in zip(part.column("id").to_pylist(), bounds.tolist(), bounds[1:].tolist(), strict=False):
                index.append((doc, at, b - a + 1))
                at += out.write(press.compress(ids[a:b].tobytes() + end))
        if out is not None:
            table = np.array(index, _INDEX)
            out.write(table.tobytes() + struct.pack("<QQ", at, len(table)))
            out.close()
            yield pa.RecordBatch.from_arrays(
                [pa.array([uri]), pa.array([index[0][0]]), pa.array([len(index)]), pa.array([int(table["count"].sum())])],
                ["file", "first_id", "documents", "tokens"],
            )

    return run


class TokenFile:
    """Random access to one file: its index, and the ids of any document by its place."""

    def __init__(self, uri: str):
        self.file = open_file(uri)
        size = self.file.size()
        head = self.file.read_at(44, 0)
        if head[:8] != MAGIC:
            raise ValueError(f"{uri} is not a token-id file")
        self.dictionary_hash = head[8:40]
        dictionary = self.file.read_at(struct.unpack("<I", head[40:])[0], 44)
        if hashlib.sha256(dictionary).digest() != self.dictionary_hash:
            raise ValueError(f"{uri}: its dictionary is damaged")
        at, count = struct.unpack("<QQ", self.file.read_at(16, size - 16))
        self.index = np.frombuffer(self.file.read_at(count * _INDEX.itemsize, at), _INDEX)
        self.ends = np.append(self.index["offset"][1:], at).astype(np.int64)
        self.press = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)

    def ids(self, place: int) -> bytes:
        start = int(self.index["offset"][place])
        return self.press.decompress(self.file.read_at(int(self.ends[place]) - start, start))


def write_token_files(
    documents: DataFrame,
    tokenizer: str,
    folder: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    end_id: int = 2,
    sample_documents: int = 1000,
) -> DataFrame:
    """Tokenize whole documents and write their ids in ascending id order.

    Returns one row for each file: ``file``, ``first_id``, ``documents``, ``tokens``. The
    dictionary is trained on ``sample_documents`` documents of up to 20,000 characters, drawn by
    a hash of their ids. Null and empty texts hold the end id alone. Rows without an id are left
    out; repeated ids are all written. An empty table writes no file.
    """
    share_package(documents.sparkSession)
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    drawn = texts.where(F.length("text").between(1, 20_000)).orderBy(F.xxhash64("id")).limit(sample_documents)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, bounds = encoder(tokenizer).column(batch.column("text"))
            yield pa.RecordBatch.from_arrays([pa.array([ids[a:b].tobytes() for a, b in zip(bounds, bounds[1:], strict=False)], pa.binary())], ["ids"])

    dictionary = train_dictionary([bytes(r.ids) for r in drawn.mapInArrow(encoded, "ids binary").collect()])
    ordered = texts.repartitionByRange(partitions(documents.sparkSession), "id").sortWithinPartitions("id")
    schema = "file string, first_id long, documents long, tokens long"
    return saved(ordered.mapInArrow(_write(tokenizer, end_id, dictionary, folder), schema))


def read_token_files(files: DataFrame) -> DataFrame:
    """The documents of the files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids`` (binary)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist(), strict=True):
                stored = TokenFile(uri)
                counts = stored.index["count"].astype(np.int64)
                starts = start + np.cumsum(counts) - counts
                for a in range(0, len(counts), 500):
                    b = min(a + 500, len(counts))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(stored.index["id"][a:b]), pa.array(starts[a:b]), pa.array(counts[a:b]), pa.array([stored.ids(i) for i in range(a, b)], pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"],
                    )

    # one row for each file: as many rows as tasks that wrote
    placed = files.withColumn("start", F.sum("tokens").over(Window.orderBy("first_id", "file")) - F.col("tokens"))
    spread = placed.select("file", "start").repartition(partitions(files.sparkSession), "file")
    return spread.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def id_checksums(documents: DataFrame) -> DataFrame:
    """Replace the ids of read documents by their CRC-32, ``ids_crc32``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [zlib.crc32(x.as_buffer()) for x in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return documents.select("doc_id", "start", "n_tokens", "ids").mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
