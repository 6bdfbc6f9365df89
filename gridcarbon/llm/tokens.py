"""Token ids of whole texts, from a tokenizer file, many times faster than text by text.

Byte-level tokenizers never join letters across the single space before a word.
So a batch is cut there, each distinct piece is encoded once, and the ids are put
together by lookup. The ids equal those of encoding every text by itself.
"""

from __future__ import annotations

import os
from functools import lru_cache

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from gridcarbon.llm.text import string_array, text_buffers

CACHED_PIECES = 600_000
JOINED_PIECES = 200


class Encoder:
    """Encodes Arrow arrays of texts; keeps the ids of pieces seen before, up to a bound."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        parts = json.loads(self.tokenizer.to_str())
        split = parts.get("pre_tokenizer") or {}
        self.by_piece = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                         and not split.get("add_prefix_space") and not parts.get("normalizer"))
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self.n_bytes[i] = len(token)
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[str, int] = {}
        self.ids = np.empty(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text's ids begin (one offset more than texts)."""
        if not self.by_piece:
            return _joined(self._plain(texts.to_pylist()))
        coded, firsts = pieces_of(texts)
        slots = self._slots(coded.dictionary)[coded.indices.to_numpy(zero_copy_only=False)]
        lengths = self.ends[slots + 1] - self.ends[slots]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        at = np.arange(ends[-1]) + np.repeat(self.ends[slots] - ends[:-1], lengths)
        return self.ids[at], ends[firsts]

    def count_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Characters and ids of every piece of the texts, and the first piece's index per text."""
        if not self.by_piece:
            return (pc.utf8_length(texts).to_numpy(), np.diff(_joined(self._plain(texts.to_pylist()))[1]),
                    np.arange(len(texts) + 1))
        coded, firsts = pieces_of(texts)
        slots, codes = self._slots(coded.dictionary), coded.indices.to_numpy(zero_copy_only=False)
        chars = pc.utf8_length(coded.dictionary).to_numpy(zero_copy_only=False)
        return chars[codes], (self.ends[slots + 1] - self.ends[slots])[codes], firsts

    def _plain(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _slots(self, pieces: pa.StringArray) -> np.ndarray:
        if len(self.slots) > CACHED_PIECES:
            self._forget()
        strings = pieces.to_pylist()
        new = [x for x in strings if x not in self.slots]
        # Pieces that may stand end to end without touching each other, and the rest.
        chain = [x for x in new if len(x) > 1 and x[0] == " " and not (x[1].isspace() or x[-1].isspace())]
        alone = sorted(set(new).difference(chain))
        groups = [chain[i:i + JOINED_PIECES] for i in range(0, len(chain), JOINED_PIECES)]
        ids, ends = [self.ids], [self.ends]
        for group, found in zip(groups, self._plain(["".join(x) for x in groups]), strict=True):
            found = np.array(found, np.uint32)
            upto = np.cumsum(pc.binary_length(pa.array(group)).to_numpy())
            ends.append(ends[-1][-1] + 1 + np.searchsorted(np.cumsum(self.n_bytes[found]), upto))
            ids.append(found)
        found, starts = _joined(self._plain(alone))
        ids.append(found)
        ends.append(ends[-1][-1] + starts[1:])
        self.slots.update(zip(chain + alone, range(len(self.slots), len(self.slots) + len(new))))
        self.ids, self.ends = np.concatenate(ids), np.concatenate(ends)
        return np.fromiter(map(self.slots.__getitem__, strings), np.int64, len(strings))


def _joined(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    ends = np.cumsum([0, *map(len, lists)])
    return np.fromiter((i for ids in lists for i in ids), np.uint32, ends[-1]), ends


def pieces_of(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Parts of the texts that tokenizers treat each by itself, and the first one's index per text."""
    data, offsets = text_buffers(texts)
    cuts = np.concatenate([offsets, _word_spaces(data)])
    cuts.sort(kind="stable")
    cuts = cuts[np.append(True, cuts[1:] != cuts[:-1])]
    return string_array(data, cuts).dictionary_encode(), np.searchsorted(cuts, offsets)


def _word_spaces(data: np.ndarray) -> np.ndarray:
    """Where a single space stands between two characters that surely are no white space."""
    at = np.flatnonzero(data == 32)
    at = at[(at > 1) & (at < len(data) - 1)]
    after, before, lead = data[at + 1], data[at - 1], data[at - 2]
    # White space beyond ASCII starts with the bytes C2, E1, E2 or E3; two-byte letters start with C3 to DF.
    starts = (after > 32) & ((after < 128) | (after > 0xC2) & ((after < 0xE1) | (after > 0xE3)))
    ends = (before > 32) & ((before < 128) | (lead > 0xC2) & (lead < 0xE0))
    return at[starts & ends]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of this Python process for a tokenizer file."""
    return Encoder(path)


def with_end(ids: np.ndarray, starts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same texts with one more id after each."""
    texts = len(starts) - 1
    out = np.full(len(ids) + texts, end_id, np.uint32)
    inside = np.ones(len(out), bool)
    inside[starts[1:] + np.arange(texts)] = False
    out[inside] = ids
    return out, starts + np.arange(texts + 1)
