"""Token ids of a corpus in flat binary files, with Elias-Fano encoded document boundaries.

A file holds the ids of many documents end to end, so that a trainer can map it
into memory. Where each document ends is kept as an Elias-Fano sequence: the low
bits of every end packed, the high bits in unary, and a sparse table of 32-bit
positions through which the i-th end is found without reading the rest. That takes
about 2 + log2(mean length) bits a document.

Files are written by Spark tasks under names of their own; the manifest lists those
of the tasks that succeeded, so repeated or lost tasks do no harm.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcarbon.llm.text import slices, texts_of
from gridcarbon.llm.tokens import encoder, with_end

MAGIC = b"EFTOK001"
HEADER = struct.Struct("<8s6Q")
SAMPLED = 256
TOKENS_PER_FILE = 1 << 25


class Boundaries:
    """An ascending sequence of integers in Elias-Fano form; ``select(i)`` returns the i-th."""

    def __init__(self, n: int, low_bits: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.n, self.low_bits, self.low, self.high, self.samples = n, low_bits, low, high, samples

    @classmethod
    def encode(cls, values: np.ndarray) -> Boundaries:
        n, top = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (top // max(1, n)).bit_length() - 1)
        values = values.astype(np.uint64)
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        high[ones] = 1
        low = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        return cls(n, low_bits, np.packbits(low.astype(np.uint8).ravel(), bitorder="little"),
                   np.packbits(high, bitorder="little"), ones[::SAMPLED].astype(np.uint32))

    def select(self, i: int) -> int:
        """The i-th value: from the sample before it, over the few bytes up to its one bit."""
        position, left = int(self.samples[i // SAMPLED]), i % SAMPLED
        at = position >> 3
        byte = int(self.high[at]) >> (position & 7) << (position & 7)
        while left >= byte.bit_count():
            left -= byte.bit_count()
            at += 1
            byte = int(self.high[at])
        for _ in range(left):
            byte &= byte - 1
        one = 8 * at + (byte & -byte).bit_length() - 1
        first = i * self.low_bits
        word = int.from_bytes(self.low[first >> 3:(first + self.low_bits + 7) >> 3].tobytes(), "little")
        return (one - i) << self.low_bits | word >> (first & 7) & ((1 << self.low_bits) - 1)

    def all(self) -> np.ndarray:
        """Every value at once."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:self.n]
        bits = np.unpackbits(self.low, bitorder="little")[:self.n * self.low_bits].reshape(self.n, self.low_bits)
        low = bits.astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))
        return ((ones - np.arange(self.n)) << self.low_bits) + low


class TokenFile:
    """One file of the store, opened for reading."""

    def __init__(self, path: str):
        system, name = fs.FileSystem.from_uri(path)
        self.file = system.open_input_file(name)
        magic, self.width, n, low_bits, low, high, samples = HEADER.unpack(self.file.read(HEADER.size))
        if magic != MAGIC:
            raise ValueError(f"{path} is no token file")
        read = lambda size, kind: np.frombuffer(self.file.read(size), kind)
        self.doc_ids = read(8 * n, "<i8")
        self.ends = Boundaries(n, low_bits, read(low, np.uint8), read(high, np.uint8), read(4 * samples, "<u4"))
        self.first_id = self.file.tell()

    def ids(self, i: int, to: int | None = None) -> np.ndarray:
        """Ids of the i-th document, or of those from i up to ``to``."""
        start = self.ends.select(i - 1) if i else 0
        self.file.seek(self.first_id + self.width * start)
        size = self.width * (self.ends.select((i + 1 if to is None else to) - 1) - start)
        return np.frombuffer(self.file.read(size), f"<u{self.width}")


def _write_file(folder: str, width: int, doc_ids: list, lengths: list, ids: list) -> dict:
    doc_ids, ends = np.concatenate(doc_ids), np.cumsum(np.concatenate(lengths))
    bounds = Boundaries.encode(ends)
    path = f"{folder}/{uuid.uuid4().hex}.tokens"
    system, name = fs.FileSystem.from_uri(path)
    system.create_dir(name.rpartition("/")[0], recursive=True)
    with system.open_output_stream(name) as out:
        out.write(HEADER.pack(MAGIC, width, bounds.n, bounds.low_bits, len(bounds.low), len(bounds.high),
                              len(bounds.samples)))
        for part in (doc_ids.astype("<i8"), bounds.low, bounds.high, bounds.samples.astype("<u4"), *ids):
            out.write(part.tobytes())
    return {"path": path, "first_doc": int(doc_ids[0]), "documents": len(doc_ids), "tokens": int(ends[-1])}


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0,
                 tokens_per_file: int = TOKENS_PER_FILE) -> DataFrame:
    """Encode all documents into files below ``folder``, a URI that all executors reach; returns the manifest.

    Documents lie in ascending doc_id order over the files, each followed by
    ``end_id``; an empty or null text is that id alone, and repeated rows are kept.
    The manifest (path, first_doc, documents, tokens, start: ids in all files
    before) is written beside the files. No rows give an empty manifest.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(tokenizer)
        width = 2 if max(end_id, len(enc.n_bytes) - 1) < 1 << 16 else 4
        held, size = ([], [], []), 0
        for batch in slices(batches):
            ids, starts = with_end(*enc.encode(batch.column("text")), end_id)
            for part, x in zip(held, (batch.column("doc_id").to_numpy(), np.diff(starts), ids.astype(f"<u{width}"))):
                part.append(x)
            size += len(ids)
            if size >= tokens_per_file:
                yield pa.RecordBatch.from_pylist([_write_file(f"{folder}/ids", width, *held)])
                held, size = ([], [], []), 0
        if size:
            yield pa.RecordBatch.from_pylist([_write_file(f"{folder}/ids", width, *held)])

    ordered = (texts_of(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    files = ordered.mapInArrow(encode, "path string, first_doc long, documents long, tokens long")
    files.write.parquet(f"{folder}/files")
    before = Window.orderBy("first_doc", "path").rowsBetween(Window.unboundedPreceding, -1)
    spark = docs.sparkSession
    (spark.read.parquet(f"{folder}/files")
     .withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
     .write.parquet(f"{folder}/manifest"))
    return spark.read.parquet(f"{folder}/manifest")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a store: doc_id, start (ids of all documents before it), n_tokens, ids."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                file = TokenFile(path)
                ends = np.concatenate([[0], file.ends.all()])
                at = 0
                while at < file.ends.n:
                    to = max(at + 1, int(np.searchsorted(ends, ends[at] + (1 << 21), "right")) - 1)
                    bounds = 4 * (ends[at:to + 1] - ends[at])
                    yield pa.RecordBatch.from_arrays([
                        pa.array(file.doc_ids[at:to]), pa.array(start + ends[at:to]), pa.array(np.diff(ends[at:to + 1])),
                        pa.BinaryArray.from_buffers(pa.binary(), to - at, [
                            None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(file.ids(at, to).astype("<u4"))]),
                    ], ["doc_id", "start", "n_tokens", "ids"])
                    at = to

    manifest = spark.read.parquet(f"{folder}/manifest").select("path", "start")
    return (manifest.repartition(spark.sparkContext.defaultParallelism * 4)
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary"))
