"""Words as hashed features: the whole word and its character n-grams, with marks at both ends.

N-grams run over UTF-8 bytes, so that all words of a batch are hashed at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from gridcarbon.llm.text import mix, text_buffers

NGRAM_BYTES = (3, 4, 5, 6)
# Words hashed in one go, which bounds the memory for it.
WORDS_AT_ONCE = 50_000


def word_features(words: pa.StringArray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every feature of every word, ordered by word, and how many features each word has."""
    parts = [_features(words.slice(i, WORDS_AT_ONCE), buckets) for i in range(0, max(1, len(words)), WORDS_AT_ONCE)]
    return np.concatenate([x[0] for x in parts]), np.concatenate([x[1] for x in parts])


def _features(words: pa.StringArray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_buffers(words)
    n = len(words)
    lengths = np.diff(offsets) + 2
    ends = np.cumsum(lengths)
    marked = np.empty(int(ends[-1]) if n else 0, np.uint64)
    inside = np.ones(len(marked), bool)
    inside[ends - lengths] = inside[ends - 1] = False
    marked[inside] = data
    marked[ends - lengths], marked[ends - 1] = 1, 2
    word = np.repeat(np.arange(n), lengths)
    left = ends[word] - np.arange(len(marked))
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(len(marked), 0x100000001B3, np.uint64))
        whole = np.add.reduceat((marked + np.uint64(7)) * powers[np.arange(len(marked)) - (ends - lengths)[word]],
                                ends - lengths) if n else np.empty(0, np.uint64)
        found, owners = [mix(whole, np.full(n, 1, np.uint64))], [np.arange(n)]
        rolling = marked.copy()
        for size in range(2, max(NGRAM_BYTES) + 1):
            rolling = rolling[:-1] * np.uint64(0x100000001B3) + marked[size - 1:]
            if size in NGRAM_BYTES:
                at = np.flatnonzero(left[:len(rolling)] >= size)
                found.append(mix(rolling[at], np.full(len(at), size, np.uint64)))
                owners.append(word[at])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    features = (np.concatenate(found)[order] % np.uint64(buckets)).astype(np.int32)
    return features, np.bincount(owner, minlength=n)


def word_weights(words: pa.StringArray, values: np.ndarray) -> np.ndarray:
    """For each word the sum of ``values`` (one number a bucket) over its features, by the root of their count."""
    sums = []
    for i in range(0, len(words), WORDS_AT_ONCE):
        features, counts = _features(words.slice(i, WORDS_AT_ONCE), len(values))
        sums.append(np.bincount(np.repeat(np.arange(len(counts)), counts), values[features], len(counts)) / np.sqrt(counts))
    return np.concatenate([np.empty(0), *sums])
