"""Texts as Arrow arrays: bounded slices, words, and hashes of words.

Spark hands the tasks Arrow batches of whole documents. The functions here work
on the UTF-8 buffers of such a batch at once, so that no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Text bytes that a task looks at in one go; a single longer text is taken alone.
SLICE_BYTES = 1 << 20

DITTO = "\u3003"

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def texts_of(docs: DataFrame) -> DataFrame:
    """doc_id as long and text, null texts as empty ones; rows without a doc_id name no document and go."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text")).where("doc_id is not null")


def id_fold(doc_id: str, folds: int) -> F.Column:
    """A fixed fold of each document: crc32 of its id as text, modulo ``folds``."""
    return (F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds).cast("int")


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and where each begins in them (one offset more than texts)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if pa.types.is_large_string(texts.type):
        texts = texts.cast(pa.string())
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def string_array(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """The strings that lie end to end in ``data``."""
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in order, cut into batches of at most ``max_bytes`` of text or one row."""
    for batch in batches:
        _, offsets = text_buffers(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def split_words(texts: pa.Array, lower: bool = True) -> tuple[pa.StringArray, np.ndarray]:
    """Words of all texts (split at ASCII white space, A-Z lower-cased) and the first word's index per text."""
    data, offsets = text_buffers(texts)
    solid = ~_SPACE[data]
    starts = solid.copy()
    starts[1:] &= ~solid[:-1]
    first = offsets[:-1][np.diff(offsets) > 0]
    starts[first] = solid[first]
    before = np.concatenate([[0], np.cumsum(solid)])
    at = np.flatnonzero(starts)
    kept = data[solid]
    words = string_array(_LOWER[kept] if lower else kept, np.append(before[at], before[-1]))
    return words, np.searchsorted(at, offsets)


def coded_words(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray, pa.StringArray]:
    """As ``split_words``, with each word as its index in the array of distinct words, which comes last."""
    words, firsts = split_words(texts, lower)
    coded = words.dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False), firsts, coded.dictionary


def mark_repeats(codes: np.ndarray, firsts: np.ndarray, words: pa.StringArray) -> tuple[np.ndarray, pa.StringArray]:
    """The same words, but one that only repeats the word before it becomes a ditto mark."""
    same = np.zeros(len(codes), bool)
    same[1:] = codes[1:] == codes[:-1]
    same[firsts[:-1][np.diff(firsts) > 0]] = False
    return np.where(same, len(words), codes), pa.concat_arrays([words, pa.array([DITTO])])


def hash_words(words: pa.StringArray) -> np.ndarray:
    """A fixed 64-bit hash of each string, the same on every machine."""
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One well-spread 64-bit value from two, in which their order counts."""
    with np.errstate(over="ignore"):
        x = a * np.uint64(0x9E3779B97F4A7C15) + (b ^ (b >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        x ^= x >> np.uint64(32)
        x *= np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(29))


def sums_by_text(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Sum of the words' values for each text; 0 for texts without words."""
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return total[firsts[1:]] - total[firsts[:-1]]


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All indices from each start up to its end, one range after the other."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
