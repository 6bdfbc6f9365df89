"""Lines that many documents share, such as menus and notices: counted, dropped, and restored when documents go.

Exact tables hold in how many documents each line occurs; they are split into shards by the
line's hash. Beside each table, a cuckoo filter holds the lines common enough to drop. Documents
can be added to the tables and taken out again: the filter gains and loses just those lines
whose count passes the bound, and since texts are stored whole, a line that is no longer common
is back the next time that texts are cleaned.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcarbon.llm.ngram_scores import pack, unpack
from gridcarbon.llm.text import slices
from gridcarbon.session import new_run_dir

MIN_DOCUMENTS = 10
BLOCK_BYTES = 4 << 20
# Lines that a shard has on average, at most.
SHARD_LINES = 500_000
SPACE = " \t\n\v\f\r"

KEY = np.dtype([("high", np.uint64), ("low", np.uint64)])


class CuckooFilter:
    """A set of keys as 16-bit marks, each in one of two buckets of four; it may claim a key that it never got.

    Keys must be distinct, and only keys in the set may be removed.
    """

    SLOTS = 4

    def __init__(self, capacity: int):
        self.table = np.zeros((1 << max(1, int(np.ceil(np.log2(max(capacity, 1) / self.SLOTS / 0.8)))), self.SLOTS), np.uint16)

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        marks = (keys["low"] >> np.uint64(48)).astype(np.uint16)
        return np.where(marks == 0, np.uint16(1), marks), (keys["low"] & np.uint64(len(self.table) - 1)).astype(np.int64)

    def _other(self, marks: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return buckets ^ (marks.astype(np.int64) * 0x5BD1E995 & len(self.table) - 1)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        marks, buckets = self._places(keys)
        return ((self.table[buckets] == marks[:, None]) | (self.table[self._other(marks, buckets)] == marks[:, None])).any(1)

    def add(self, keys: np.ndarray) -> bool:
        """Put all keys in; False if they find no room, which leaves the filter unusable."""
        marks, buckets = self._places(keys)
        for turn in range(500):
            if not len(marks):
                return True
            _, first = np.unique(buckets, return_index=True)  # one key a bucket at a time
            rest = np.ones(len(marks), bool)
            free = self.table[buckets[first]] == 0
            room = free.any(1)
            placed = first[room]
            self.table[buckets[placed], free[room].argmax(1)] = marks[placed]
            rest[placed] = False
            full = first[~room]
            slot = (marks[full] + turn) % self.SLOTS  # the key takes this slot, and the one in it moves on
            marks[full], self.table[buckets[full], slot] = self.table[buckets[full], slot], marks[full].copy()
            buckets[full] = self._other(marks[full], buckets[full])
            marks, buckets = marks[rest], buckets[rest]
        return False

    def remove(self, keys: np.ndarray) -> None:
        for mark, bucket, other in zip(*(x.tolist() for x in self._pairs(keys))):
            at = bucket if mark in self.table[bucket] else other
            self.table[at, (self.table[at] == mark).argmax()] = 0

    def _pairs(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        marks, buckets = self._places(keys)
        return marks, buckets, self._other(marks, buckets)


def line_keys(lines: pa.Array) -> pa.Array:
    """What makes lines equal: their text without outer white space, A-Z in lower case."""
    return pc.ascii_lower(pc.ascii_trim(lines, characters=SPACE))


def _hashed(keys: pa.Array) -> np.ndarray:
    """128-bit hashes, the same on every machine."""
    values, found = keys.to_numpy(zero_copy_only=False), np.empty(len(keys), KEY)
    found["high"] = pd.util.hash_array(values, categorize=False)
    found["low"] = pd.util.hash_array(values, hash_key="lines of corpora", categorize=False)
    return found


BLOCKS = "block long, doc_ids binary, texts array<string>, lines binary, keys binary, counts binary, n_keys long"
_BLOCKS = pa.schema([("block", pa.int64()), ("doc_ids", pa.binary()), ("texts", pa.list_(pa.string())),
                     *((x, pa.binary()) for x in ("lines", "keys", "counts")), ("n_keys", pa.int64())])


def _block(batch: pa.RecordBatch) -> dict:
    """Texts with the distinct keys of their lines, in order, and in how many of these texts each key occurs."""
    lines = pc.split_pattern(batch.column("text"), "\n")
    coded = line_keys(lines.flatten()).dictionary_encode()
    codes, n = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), len(coded.dictionary)
    hashes = _hashed(coded.dictionary)
    order = np.argsort(hashes, order=("high", "low"))
    rank = np.empty(n, np.int64)
    rank[order] = np.arange(n)
    empty = pc.equal(coded.dictionary, "").to_numpy(zero_copy_only=False)[order]
    shift = np.cumsum(~empty) - 1  # the empty line has no key
    rank = np.where(empty[rank], -1, shift[rank])
    ranks = rank[codes]
    document = np.repeat(np.arange(batch.num_rows), pc.list_value_length(lines).to_numpy(zero_copy_only=False))
    pairs = np.unique((document * (n + 1) + ranks)[ranks >= 0])
    keys = hashes[order][~empty]
    return {"doc_ids": pack(batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)), "texts": batch.column("text"),
            "lines": pack(ranks.astype(np.int32)), "keys": pack(keys), "counts": pack(np.bincount(pairs % (n + 1), minlength=len(keys)).astype(np.int64)),
            "n_keys": len(keys)}


def _write_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, max_bytes=BLOCK_BYTES):
        row = _block(batch)
        texts = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), row.pop("texts"))
        # The texts' first id and the row's place in the data name the block: repeated runs give it the same name.
        yield pa.RecordBatch.from_arrays(
            [batch.column("row").slice(0, 1), pa.array([row["doc_ids"]], pa.binary()), texts,
             *(pa.array([row[x]], pa.binary()) for x in ("lines", "keys", "counts")), pa.array([row["n_keys"]])], schema=_BLOCKS)


def store_lines(docs: DataFrame) -> DataFrame:
    """Store whole texts with the keys of their lines, ready to be counted and cleaned.

    ``docs`` has doc_id and text. A null text is an empty one, which is one empty line. Rows without a
    doc_id name no document and go; repeated rows are documents each. Other columns are ignored.
    """
    folder = new_run_dir(docs.sparkSession, "lines")
    (docs.where("doc_id is not null")
     .select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
     .mapInArrow(_write_blocks, BLOCKS).write.parquet(folder))
    return docs.sparkSession.read.parquet(folder)


# A message to a shard: keys with counts to add (or to take off), or keys that a block asks about. The shard's table comes first.
TABLE, CHANGE, QUESTION = range(3)
MESSAGES = "shard long, kind int, block long, start long, keys binary, counts binary, filter binary"
_MESSAGES = pa.schema([("shard", pa.int64()), ("kind", pa.int32()), ("block", pa.int64()), ("start", pa.int64()),
                       *((x, pa.binary()) for x in ("keys", "counts", "filter"))])


def _cut(batches: Iterator[pa.RecordBatch], bits: int, kind: int, sign: int = 1) -> Iterator[pa.RecordBatch]:
    """One message for each shard that has keys of a row; shards are ranges of hashes."""
    for batch in batches:
        for row in batch.to_pylist():
            keys = unpack(row["keys"], KEY)
            counts = unpack(row["counts"], np.int64) * sign
            ends = np.searchsorted(keys["high"] >> np.uint64(64 - bits) if bits else np.zeros(len(keys), np.uint64),
                                   np.arange(1 << bits, dtype=np.uint64), "right")
            starts = np.concatenate([[0], ends[:-1]])
            yield pa.RecordBatch.from_pylist([
                {"shard": shard, "kind": kind, "block": row["block"], "start": int(a), "keys": pack(keys[a:b]),
                 "counts": pack(counts[a:b]) if kind != QUESTION else None, "filter": None}
                for shard, (a, b) in enumerate(zip(starts.tolist(), ends.tolist())) if b > a], _MESSAGES)


def _summed(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (np.concatenate(x) for x in zip(*held))
    order = np.argsort(keys, order=("high", "low"), kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _updated(table: dict | None, changes: list[tuple], least: int) -> dict:
    """A shard's table and filter after changes of its counts."""
    old = (unpack(table["keys"], KEY), unpack(table["counts"], np.int64)) if table else (np.empty(0, KEY), np.empty(0, np.int64))
    keys, counts = _summed([old, *changes])
    before = np.zeros(len(keys), np.int64)
    before[np.searchsorted(keys, old[0])] = old[1]
    if (counts < 0).any():
        raise ValueError("more documents were removed than had been added")
    common = CuckooFilter(0)
    if table and table["filter"]:
        common.table = unpack(table["filter"], np.uint16).reshape(-1, CuckooFilter.SLOTS).copy()
        common.remove(keys[(before >= least) & (counts < least)])
    else:
        before[:] = 0
    wanted = keys[counts >= least]
    if len(wanted) > 0.9 * common.table.size or not common.add(keys[(before < least) & (counts >= least)]):
        size = max(1, 2 * len(wanted))
        while not (common := CuckooFilter(size)).add(wanted):
            size *= 2
    kept = counts > 0
    return {"keys": pack(keys[kept]), "counts": pack(counts[kept]), "filter": pack(common.table)}


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[dict]]]:
    """Messages in order of shard and kind, one shard after the other."""
    import itertools
    rows = (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(batch.num_rows))
    return itertools.groupby(rows, lambda x: x["shard"])


def _count(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for shard, rows in _shards(batches):
        table, changes, size = None, [], 0
        for row in rows:
            if row["kind"] == TABLE and row["filter"]:
                table = row
                continue
            changes.append((unpack(row["keys"], KEY), unpack(row["counts"], np.int64)))
            size += len(changes[-1][0])
            if size > 4 * SHARD_LINES:  # many blocks share most of their lines
                changes = [_summed(changes)]
                size = len(changes[0][0])
        yield pa.RecordBatch.from_pylist([{"shard": shard, "kind": TABLE, "block": None, "start": None, **_updated(table, changes, least)}], _MESSAGES)


def count_lines(stored: DataFrame, index: DataFrame | None = None, remove: bool = False, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Exact line counts with ``stored`` documents added to those of ``index``, or removed from them.

    Use one ``min_documents`` for an index throughout. Removing documents that were never added is an error.
    """
    spark, folder = stored.sparkSession, new_run_dir(stored.sparkSession, "line-counts")
    lines = stored.agg(F.sum("n_keys")).first()[0] or 0
    bits = max(0, int(np.ceil(np.log2(max(1, lines) / SHARD_LINES))))
    if index is not None:
        bits = index.agg(F.max("bits")).first()[0] or 0
    messages = stored.select("block", "keys", "counts").mapInArrow(
        functools.partial(_cut, bits=bits, kind=CHANGE, sign=-1 if remove else 1), MESSAGES)
    if index is not None:
        messages = messages.unionByName(index.drop("bits"))
    (messages.repartition("shard").sortWithinPartitions("shard", "kind").mapInArrow(functools.partial(_count, least=min_documents), MESSAGES)
     .withColumn("bits", F.lit(bits)).write.parquet(folder))
    return spark.read.parquet(folder)


def _answer(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """The common ones among the keys that blocks ask about; the filter spares most keys the look into the exact table."""
    for _, rows in _shards(batches):
        table = next(rows)
        keys, counts = unpack(table["keys"], KEY), unpack(table["counts"], np.int64)
        common = CuckooFilter(0)
        common.table = unpack(table["filter"], np.uint16).reshape(-1, CuckooFilter.SLOTS)
        keys = keys[counts >= least]
        found = []
        for row in rows:
            asked = unpack(row["keys"], KEY)
            likely = np.flatnonzero(common.holds(asked))
            likely = likely[np.isin(asked[likely], keys)]
            if len(likely):
                found.append({"block": row["block"], "common": (likely + row["start"]).tolist()})
        if found:
            yield pa.RecordBatch.from_pylist(found, pa.schema([("block", pa.int64()), ("common", pa.list_(pa.int64()))]))


def _cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            texts, ranks = row.column("texts").flatten(), unpack(row.column("lines")[0].as_py(), np.int32)
            lines = pc.split_pattern(texts, "\n")
            sizes = pc.list_value_length(lines).to_numpy(zero_copy_only=False).astype(np.int64)
            common = np.zeros(row.column("n_keys")[0].as_py() + 1, bool)  # the last one is for lines without a key
            common[np.array(row.column("common")[0].as_py() or [], np.int64)] = True
            drop = common[ranks]
            document = np.repeat(np.arange(len(texts)), sizes)
            dropped = np.bincount(document[drop], minlength=len(texts))
            left = np.concatenate([[0], np.cumsum(sizes - dropped)]).astype(np.int32)
            kept = pa.ListArray.from_arrays(pa.array(left), lines.flatten().filter(pa.array(~drop)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(unpack(row.column("doc_ids")[0].as_py(), np.int64)), pc.binary_join(kept, "\n"), pa.array(sizes), pa.array(dropped)],
                ["doc_id", "text", "n_lines", "n_dropped"])


def without_common_lines(stored: DataFrame, index: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``stored`` documents without the lines that ``index`` has in at least ``min_documents`` documents.

    Returns doc_id, text, n_lines (before) and n_dropped for every document; the other lines stay as they were.
    """
    bits = index.agg(F.max("bits")).first()[0] or 0
    asked = stored.select("block", "keys", "counts").mapInArrow(functools.partial(_cut, bits=bits, kind=QUESTION), MESSAGES)
    answers = (asked.unionByName(index.drop("bits")).repartition("shard").sortWithinPartitions("shard", "kind")
               .mapInArrow(functools.partial(_answer, least=min_documents), "block long, common array<long>")
               .groupBy("block").agg(F.flatten(F.collect_list("common")).alias("common")))
    return stored.select("block", "doc_ids", "texts", "lines", "n_keys").join(answers, "block", "left").mapInArrow(
        _cleaned, "doc_id long, text string, n_lines long, n_dropped long")
