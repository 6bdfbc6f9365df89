"""Best-fit packing of documents into training sequences of a fixed length.

Documents become token ids; only those longer than a sequence are cut. Pieces are
placed longest first, each into the open sequence that it fills best. A segment
tree over the free room of open sequences finds that one in logarithmic time.

Pieces are dealt to groups of bounded size by a hash, and Spark sorts each group by
length, so a task places its rows as they stream by and holds only the open
sequences. The groups cost at most a partly filled sequence or so each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcarbon.llm.text import slices, texts_of
from gridcarbon.llm.tokens import encoder, with_end

DOCUMENTS_PER_GROUP = 20_000


def cut_documents(docs: DataFrame, tokenizer: str, max_tokens: int = 2048, end_id: int = 0) -> DataFrame:
    """Pieces of at most ``max_tokens`` ids: doc_id, piece, start, length, ids.

    Every document ends with ``end_id``, so an empty or null text is one id. Of a
    longer document all pieces but the first are full. ``ids`` holds little-endian
    unsigned 32-bit integers. Repeated rows are cut each by itself.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, starts = with_end(*encoder(tokenizer).encode(batch.column("text")), end_id)
            lengths = np.diff(starts)
            pieces = -(-lengths // max_tokens)
            row = np.repeat(np.arange(len(lengths)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            end = lengths[row] - (pieces[row] - 1 - piece) * max_tokens
            start = np.maximum(end - max_tokens, 0)
            bounds = np.append(starts[:-1][row] + start, starts[-1]) * 4
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start),
                pa.array(end - start),
                pa.BinaryArray.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(bounds.astype(np.int32)),
                                                                    pa.py_buffer(ids.astype("<u4"))]),
            ], ["doc_id", "piece", "start", "length", "ids"])

    return texts_of(docs).mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


class OpenSequences:
    """Open sequences by free room, in a segment tree whose nodes tell if any lies below them."""

    def __init__(self, room: int):
        self.room = room
        self.leaves = 1 << room.bit_length()
        self.any = bytearray(2 * self.leaves)
        self.waiting: list[list[int]] = [[] for _ in range(room + 1)]
        self.count = 0

    def place(self, length: int) -> tuple[int, int]:
        """The fullest open sequence with room for ``length``, or a new one; and the offset in it."""
        free = self._tightest(length)
        if free:
            sequence = self.waiting[free].pop()
            if not self.waiting[free]:
                self._mark(free, 0)
        else:
            free, sequence = self.room, self.count
            self.count += 1
        left = free - length
        if left:
            if not self.waiting[left]:
                self._mark(left, 1)
            self.waiting[left].append(sequence)
        return sequence, self.room - free

    def _tightest(self, length: int) -> int:
        """The least free room of ``length`` or more that an open sequence has; 0 if none."""
        node = self.leaves + length
        if self.any[node]:
            return length
        while node > 1 and (node & 1 or not self.any[node + 1]):
            node >>= 1
        if node <= 1:
            return 0
        node += 1
        while node < self.leaves:
            node = 2 * node if self.any[2 * node] else 2 * node + 1
        return node - self.leaves

    def _mark(self, free: int, value: int) -> None:
        node = self.leaves + free
        self.any[node] = value
        while node > 1:
            node >>= 1
            self.any[node] = self.any[2 * node] | self.any[2 * node + 1]


def pack_pieces(pieces: DataFrame, groups: int, max_tokens: int = 2048) -> DataFrame:
    """``pieces`` with sequence_id and offset added; every column comes along.

    Needs doc_id, piece and length, of which none is longer than ``max_tokens``. In
    a sequence the pieces lie end to end from offset 0. Equal lengths go by doc_id
    and piece, so that a repeated task places every piece as before.
    """
    grouped = (pieces.drop("sequence_id", "offset")
               .withColumn("sequence_id", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
               .repartition(4 * groups, "sequence_id")  # few groups then share a partition
               .sortWithinPartitions("sequence_id", F.desc("length"), "doc_id", "piece"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, open_ = None, None
        for batch in batches:
            placed = []
            for g, length in zip(batch.column("sequence_id").to_pylist(), batch.column("length").to_pylist()):
                if g != group:
                    group, open_ = g, OpenSequences(max_tokens)
                sequence, offset = open_.place(length)
                placed.append((group << 40 | sequence, offset))
            columns = dict(zip(batch.schema.names, batch.columns))
            columns["sequence_id"] = pa.array([x[0] for x in placed], pa.int64())
            columns["offset"] = pa.array([x[1] for x in placed], pa.int64())
            yield pa.RecordBatch.from_pydict(columns)

    return grouped.mapInArrow(pack, grouped.withColumn("offset", F.lit(0).cast("long")).schema)


def pack_documents(docs: DataFrame, tokenizer: str, max_tokens: int = 2048, end_id: int = 0) -> DataFrame:
    """Cut and pack all documents: doc_id, piece, start, length, ids, sequence_id, offset."""
    groups = 1 + docs.count() // DOCUMENTS_PER_GROUP
    return pack_pieces(cut_documents(docs, tokenizer, max_tokens, end_id), groups, max_tokens)
