"""Token counts that follow edits without encoding whole texts again.

Each document keeps a segment tree over its pre-token pieces, with the characters and
tokens below every node. An edit finds the pieces that it touches by descending the
tree and joins them, with one piece on either side, into a region. Once a document's
edits are in, only its regions are encoded, and the sums above them are updated.

The trees' leaves are columns of a table, so they can be written and used again: the
next round of edits starts from them, and again encodes only what it touches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcarbon.llm.text import slices, texts_of
from gridcarbon.llm.tokens import encoder

TREES = "doc_id long, text string, piece_chars array<int>, piece_tokens array<int>, n_tokens long"


class CountTree:
    """Characters and tokens of a text's pieces, summed over a binary tree."""

    def __init__(self, text: str, chars: np.ndarray, tokens: np.ndarray):
        self.text, self.edited = text, set()
        self.leaves = 1 << max(0, len(chars) - 1).bit_length()
        level = np.zeros((self.leaves, 2), np.int64)
        level[:len(chars), 0], level[:len(chars), 1] = chars, tokens
        levels = [level]
        while len(level) > 1:
            level = level[::2] + level[1::2]
            levels.append(level)
        # Node i has the children 2i and 2i + 1; the root is node 1.
        nodes = np.concatenate([np.zeros((1, 2), np.int64), *levels[::-1]])
        self.chars, self.tokens = nodes[:, 0].tolist(), nodes[:, 1].tolist()

    @property
    def total(self) -> int:
        """Tokens of the whole text; those of regions count once they are settled."""
        return self.tokens[1]

    def _leaf_at(self, char: int) -> tuple[int, int]:
        """The leaf that holds a character, and the characters before that leaf."""
        node, before = 1, 0
        while node < self.leaves:
            node *= 2
            if char >= before + self.chars[node]:
                before += self.chars[node]
                node += 1
        return node, before

    def _set(self, leaf: int, chars: int, tokens: int) -> None:
        chars, tokens = chars - self.chars[leaf], tokens - self.tokens[leaf]
        while leaf and (chars or tokens):
            self.chars[leaf] += chars
            self.tokens[leaf] += tokens
            leaf >>= 1

    def replace(self, start: int, end: int, new: str) -> None:
        """Put ``new`` in place of the characters from start to end; places beyond the text mean its end."""
        size = len(self.text)
        start = min(max(start, 0), size)
        end = min(max(end, start), size)
        if size:
            first, a = self._leaf_at(min(start, size - 1))
            if a:
                first, a = self._leaf_at(a - 1)
            last, b = self._leaf_at(max(end - 1, start) if start < size else size - 1)
            b += self.chars[last]
            if b < size:
                last, b = self._leaf_at(b)
                b += self.chars[last]
        else:
            first = last = self.leaves
            a = b = 0
        self.text = self.text[:start] + new + self.text[end:]
        for leaf in range(first + 1, last + 1):
            self._set(leaf, 0, 0)
        self.edited.difference_update(range(first + 1, last + 1))
        self.edited.add(first)
        self._set(first, b - a + len(new) - (end - start), 0)

    def regions(self) -> list[str]:
        """The texts to encode after the edits, in order."""
        found = []
        for leaf in sorted(self.edited):
            node, start = leaf, 0
            while node > 1:
                start += self.chars[node - 1] if node % 2 else 0
                node //= 2
            found.append(self.text[start:start + self.chars[leaf]])
        return found

    def settle(self, pieces: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """Take in the characters and tokens of each region's pieces; returns those of all pieces of the text."""
        at, chars, tokens = self.leaves, [], []
        for leaf, (n_chars, n_tokens) in zip(sorted(self.edited), pieces, strict=True):
            self._set(leaf, int(n_chars.sum()), int(n_tokens.sum()))
            chars += [self.chars[at:leaf], n_chars]
            tokens += [self.tokens[at:leaf], n_tokens]
            at = leaf + 1
        chars, tokens = (np.concatenate([*parts, rest[at:]]).astype(np.int32)
                         for parts, rest in ((chars, self.chars), (tokens, self.tokens)))
        self.edited = set()
        return chars[chars > 0], tokens[chars > 0]


def _lists(values: np.ndarray, firsts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(firsts, pa.int32()), pa.array(values, pa.int32()))


def count_trees(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode whole texts once: doc_id, text, piece_chars, piece_tokens (the tree's leaves) and n_tokens.

    Null texts count as empty, repeated rows are kept, rows without a doc_id go.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(tokenizer)
        for batch in slices(batches):
            chars, tokens, firsts = enc.count_pieces(batch.column("text"))
            upto = np.concatenate([[0], np.cumsum(tokens)])[firsts]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, _lists(chars, firsts), _lists(tokens, firsts), pa.array(np.diff(upto), pa.int64())],
                ["doc_id", "text", "piece_chars", "piece_tokens", "n_tokens"])

    return texts_of(docs).mapInArrow(build, TREES)


def follow_edits(trees: DataFrame, tokenizer: str) -> DataFrame:
    """The trees after edits, with the columns of ``count_trees``, tokens_before and encoded_chars.

    ``trees`` comes from ``count_trees`` or from here, with a further column edits: an array of
    structs (start, end, text) that are applied in turn; places are characters of the text as it
    then is. Null edits change nothing; a null replacement is empty. encoded_chars tells how much
    text the edits made the tokenizer read.
    """
    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(tokenizer)
        for batch in slices(batches):
            held, regions = [], []
            columns = (batch.column(x) for x in ("text", "edits", "piece_chars", "piece_tokens"))
            for text, edits, chars, tokens in zip(*columns):
                tree = CountTree(text.as_py(), *(x.values.to_numpy(zero_copy_only=False) for x in (chars, tokens)))
                for edit in edits.as_py() or ():
                    if edit:
                        tree.replace(edit["start"] or 0, edit["end"] or 0, edit["text"] or "")
                held.append((tree, len(regions)))
                regions += tree.regions()
            chars, tokens, firsts = enc.count_pieces(pa.array(regions, pa.string()))
            pieces = [(chars[a:b], tokens[a:b]) for a, b in zip(firsts[:-1], firsts[1:])]
            settled = [tree.settle(pieces[at:at + len(tree.edited)]) for tree, at in held]
            ends = np.cumsum([0, *(len(x) for x, _ in settled)])
            read = np.concatenate([[0], np.cumsum([len(x) for x in regions])]).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([tree.text for tree, _ in held], pa.string()),
                 *(_lists(np.concatenate(x), ends) for x in zip(*settled)),
                 pa.array([tree.total for tree, _ in held], pa.int64()), batch.column("n_tokens"),
                 pa.array(np.diff(read[[*(at for _, at in held), len(regions)]]), pa.int64())],
                ["doc_id", "text", "piece_chars", "piece_tokens", "n_tokens", "tokens_before", "encoded_chars"])

    rows = trees.select("doc_id", "text", "piece_chars", "piece_tokens", "n_tokens", F.col("edits"))
    return rows.mapInArrow(follow, f"{TREES}, tokens_before long, encoded_chars long")
