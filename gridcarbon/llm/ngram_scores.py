"""Katz backoff scores of whole documents under an n-gram model of the corpus.

Counts are discounted by Good-Turing; what that frees goes to words not seen after a
context, in proportion to their probability after the context without its first word,
so that all probabilities after each context sum to exactly one. Words never learned
share one entry of the vocabulary.

Documents are gathered in blocks. A block asks for each distinct n-gram in it just
once, from single words up; requests of all blocks for the same key meet in one
bucket, where the counts are summed and answered. What follows very common contexts is
spread over all buckets, and what follows a context that no other block has is counted
in the block itself. The answers are tables partitioned by block, so a task reads only
what its own texts need, however large the model is. Requests for longer n-grams take more
room than the texts, so they go out in several passes, each for a part of the keys.
Once counted, words have numbers, small for frequent ones, which pack better than hashes.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcarbon.llm.text import coded_words, hash_words, mix, slices
from gridcarbon.session import freed_shuffles, new_run_dir

BLOCK_TOKENS = 1_000_000
# Counts above this are taken as they are.
DISCOUNTED = 5
# What follows a context with more than this share of all tokens is spread over all buckets: 1/share contexts at most.
COMMON_SHARE = 5e-5
END = np.uint64(0x5851F42D4C957F2D)
# Words of the longest n-grams.
ORDER = 3
# Passes in which n-grams of two or more words are counted: each takes its share of the disk, and builds the n-grams anew.
PASSES = 2

_ZSTD = pa.Codec("zstd", 1)
REQUEST = "slot long, block long, contexts binary, runs binary, words binary, counts binary, lower binary, sums array<double>"
REPLY = "block long, slot long, counts binary, contexts binary, less binary, sums array<double>, common array<struct<context:long,facts:array<double>>>"


def pack(values: np.ndarray) -> bytes:
    """An array as compressed bytes. Of integers, first the lowest byte of each, then the next, as the upper ones are mostly alike."""
    if values.dtype.kind in "iu":
        values = np.ascontiguousarray(np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T)
    return values.nbytes.to_bytes(8, "little") + _ZSTD.compress(values.tobytes(), asbytes=True)


def unpack(data: bytes, kind: type) -> np.ndarray:
    """The array that ``pack`` took."""
    data = _ZSTD.decompress(data[8:], int.from_bytes(data[:8], "little"), asbytes=True)
    if np.dtype(kind).kind in "iu":
        return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind)[:, 0]
    return np.frombuffer(data, kind)


def discounts(n: np.ndarray) -> np.ndarray:
    """Katz's share of each count r from 0 to 5 that stays, from how many keys have r (n[1] to n[6]).

    Where the counts of counts are too thin or uneven for Good-Turing, half a count is taken off.
    """
    r = np.arange(1, DISCOUNTED + 1)
    with np.errstate(all="ignore"):
        top = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1]
        kept = ((r + 1) * n[r + 1] / (n[r] * r) - top) / (1 - top)
    good = np.isfinite(kept) & (kept > 0) & (kept < 1)
    return np.concatenate([[0.0], np.where(good, kept, (r - 0.5) / r)])


def left_over(total: np.ndarray, ones: np.ndarray, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Divisor of the counts and the probability left for the unseen; ``ones`` has keys by count 1 to 5."""
    freed = ones @ ((1 - kept[1:]) * np.arange(1, DISCOUNTED + 1))
    divisor = np.where(freed > 0, total, total + 1.0)
    return divisor, np.where(freed > 0, freed, 1.0) / np.maximum(divisor, 1)


def discounted(counts: np.ndarray, kept: np.ndarray) -> np.ndarray:
    """Counts after the discount."""
    return counts * np.where(counts > DISCOUNTED, 1.0, kept[np.minimum(counts, DISCOUNTED)])


class Block:
    """The tokens of many documents, as ranks in the block's own word list, which is in order of hash."""

    def __init__(self, row: dict):
        self.name = row["block"]
        words = unpack(row["words"], np.uint64)  # the most frequent first
        order = np.argsort(words)
        ranks = np.empty(len(words), np.int32)
        ranks[order] = np.arange(len(words), dtype=np.int32)
        self.words, self.tokens = words[order], ranks[unpack(row["tokens"], np.int32)]
        self.doc_ids, self.lengths = unpack(row["doc_ids"], np.int64), unpack(row["lengths"], np.int64)
        self.learn = np.repeat(unpack(row["learn"], np.bool_), self.lengths)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for batch in slices(batches):
        codes, firsts, words = coded_words(batch.column("text"))
        hashes = np.append(hash_words(words), END)
        tokens = np.insert(codes.astype(np.int64), firsts[1:], len(words))
        held.append((hashes[tokens], batch.column("doc_id").to_numpy(), np.diff(firsts) + 1,
                     batch.column("learn").to_numpy(zero_copy_only=False)))
        size += len(tokens)
        if size >= BLOCK_TOKENS:
            yield _block(held)
            held, size = [], 0
    if held:
        yield _block(held)


def _block(held: list[tuple]) -> pa.RecordBatch:
    hashes, doc_ids, lengths, learn = (np.concatenate(x) for x in zip(*held))
    words, tokens, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    # Small numbers for frequent words pack better.
    order = np.argsort(-counts, kind="stable")
    ranks = np.empty(len(words), np.int32)
    ranks[order] = np.arange(len(words), dtype=np.int32)
    return pa.RecordBatch.from_pylist([{
        "block": uuid.uuid4().int >> 66, "words": pack(words[order]), "tokens": pack(ranks[tokens]),
        "doc_ids": pack(doc_ids.astype(np.int64)), "lengths": pack(lengths.astype(np.int64)), "learn": pack(learn.astype(np.bool_))}])


def join_codes(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The code of each n-gram, from that of its context and the number of its last word.

    Two numbers below 2^32 are put side by side, which packs better than a hash.
    """
    return np.where((context | word) >> np.uint64(32) == 0, context << np.uint64(32) | word, mix(context, word))


def _runs(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins."""
    return np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)


def _requests(block: int, slot: np.ndarray, context: np.ndarray, word: np.ndarray, counts: np.ndarray,
              lower: np.ndarray, parts: int) -> Iterator[dict]:
    """One message for each slot; keys are in order of slot, and those of one context lie together.

    Of each word go the lower ``parts`` times 16 bits: a hash needs all four, a number three.
    """
    word = word.view(np.uint16).reshape(-1, 4)[:, :parts]
    starts = np.append(_runs(slot), len(slot))
    for a, b in zip(starts[:-1], starts[1:]):
        first = _runs(context[a:b])
        yield {"slot": int(slot[a]), "block": block, "contexts": pack(context[a:b][first]),
               "runs": pack(np.diff(np.append(first, b - a)).astype(np.int32)), "words": pack(word[a:b].T.ravel()),
               "counts": pack(counts[a:b].astype(np.int32)), "lower": pack(lower[a:b]), "sums": None}


def _whole(parts: np.ndarray, n: int) -> np.ndarray:
    whole = np.zeros((n, 4), np.uint16)
    parts = parts.reshape(-1, n).T
    whole[:, :parts.shape[1]] = parts
    return whole.view(np.uint64)[:, 0]


def _sums(counts: np.ndarray) -> np.ndarray:
    """Sum of the counts, how many keys are known, and how many have each count from 1 to 6."""
    return np.array([counts.sum(), (counts > 0).sum(), *((counts == r).sum() for r in range(1, DISCOUNTED + 2))], np.float64)


def _facts(counts: np.ndarray, lower: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each context, whose keys begin at ``first``: their sum, how many have each count from 1 to 5, and the
    probability or discounted count that the known ones have together without the context's first word."""
    columns = [counts, *((counts == r) for r in range(1, DISCOUNTED + 1)), lower * (counts > 0)]
    return np.stack([np.add.reduceat(x.astype(np.float64), first) if len(first) else np.empty(0) for x in columns], 1)


def _answer(slot: int, rows: list[dict], buckets: int = 0, singles: np.ndarray | None = None) -> Iterator[dict]:
    """Sum the counts of one slot's keys over all blocks, and tell each block those it asked for.

    Each count goes out doubled, plus one if more than one block asked. With ``buckets``, the
    keys are single words and get numbers. With ``singles``, the sums over every single n-gram that is
    one word shorter, the keys came with their counts without the first word, which are discounted.
    """
    local = sum((np.array(x["sums"]) for x in rows if x["sums"]), np.zeros(DISCOUNTED + 3))
    rows = [x for x in rows if not x["sums"]]
    if not rows:
        yield {"block": -1, "slot": slot, "counts": None, "contexts": None, "less": None, "sums": local.tolist(), "common": None}
        return
    runs = [unpack(x["runs"], np.int32) for x in rows]
    words = [_whole(unpack(x["words"], np.uint16), r.sum()) for x, r in zip(rows, runs)]
    context = np.concatenate([np.repeat(unpack(x["contexts"], np.uint64), r) for x, r in zip(rows, runs)])
    word = np.concatenate(words)
    order = np.lexsort((word, context))
    new = np.append(True, (context[order][1:] != context[order][:-1]) | (word[order][1:] != word[order][:-1]))
    starts = np.flatnonzero(new)
    sums = np.add.reduceat(np.concatenate([unpack(x["counts"], np.int32) for x in rows])[order].astype(np.int64), starts)
    lower = np.maximum.reduceat(np.concatenate([unpack(x["lower"], np.int64) for x in rows])[order], starts)
    if singles is not None:
        lower = discounted(lower, discounts(singles[1:]))
    if buckets:
        numbers, ranks = np.empty(len(order), np.int64), np.empty(len(sums), np.int64)
        ranks[np.argsort(-sums, kind="stable")] = np.arange(len(sums))
        numbers[order] = (ranks * buckets + slot // 2)[np.cumsum(new) - 1]
    totals = np.empty(len(order), np.int64)
    totals[order] = (2 * sums + (np.diff(np.append(starts, len(order))) > 1))[np.cumsum(new) - 1]
    contexts = context[order][starts]
    first = _runs(contexts)
    facts = _facts(sums, lower, first)
    at = 0
    for row, run in zip(rows, runs):
        counts = totals[at:at + run.sum()]
        if buckets:
            yield {"block": row["block"], "slot": slot, "counts": pack(counts), "contexts": pack(numbers[at:at + len(counts)]),
                   "less": None, "sums": None, "common": None}
            at += len(counts)
            continue
        told = facts[np.searchsorted(contexts[first], unpack(row["contexts"], np.uint64))]
        # Only words never seen after a context need what the known ones have without its first word.
        told[np.minimum.reduceat(counts, np.cumsum(run) - run) > 1, -1] = 0
        yield {"block": row["block"], "slot": slot, "counts": pack(counts),
               "contexts": pack(told[:, :-1].T.astype(np.int64).ravel()) if slot % 2 == 0 else None,
               "less": pack(told[:, -1]) if slot % 2 == 0 else None, "sums": None, "common": None}
        at += len(counts)
    yield {"block": -1, "slot": slot, "counts": None, "contexts": None, "less": None,
           "sums": (local + _sums(sums)).tolist(),
           "common": [{"context": c, "facts": f} for c, f in zip(contexts[first].view(np.int64).tolist(), facts.tolist())]
           if slot % 2 else None}


def _answers(buckets: int, singles: np.ndarray | None, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("block", pa.int64()), ("slot", pa.int64()), ("counts", pa.binary()), ("contexts", pa.binary()),
                        ("less", pa.binary()), ("sums", pa.list_(pa.float64())),
                        ("common", pa.list_(pa.struct([("context", pa.int64()), ("facts", pa.list_(pa.float64()))])))])
    rows: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if rows and rows[0]["slot"] != row["slot"]:
                yield pa.RecordBatch.from_pylist(list(_answer(rows[0]["slot"], rows, buckets, singles)), schema)
                rows = []
            rows.append(row)
    if rows:
        yield pa.RecordBatch.from_pylist(list(_answer(rows[0]["slot"], rows, buckets, singles)), schema)


def _read_answers(folder: str, block: int) -> list[dict]:
    """One block's answers, in order of slot."""
    system, path = fs.FileSystem.from_uri(f"{folder}/block={block}")
    files = system.get_file_info(fs.FileSelector(path, allow_not_found=True))  # a block may have had nothing to ask
    rows = [row for x in files if x.base_name.endswith(".parquet")
            for row in pq.ParquetFile(system.open_input_file(x.path)).read(["slot", "counts", "contexts", "less"]).to_pylist()]
    return sorted(rows, key=lambda x: x["slot"])


class Level:
    """One order of the model for the n-grams of one block, each as the shorter n-gram before its last word and that word.

    ``each`` has the n-gram that ends at each token, or -1 where the text has too few
    words before it. An end comes before each text.
    """

    def __init__(self, block: Block, lower: Level | None, buckets: int, common: float):
        self.block, self.lower, n = block, lower, np.uint64(buckets)
        if lower is None:
            self.each, self.word = block.tokens, np.arange(len(block.words), dtype=np.int32)
            self.before, self.context = np.zeros_like(self.word), np.zeros_like(block.words)
            self.less, asked, spread = np.zeros(len(self.word)), np.ones(len(self.word), bool), np.zeros(len(self.word), bool)
            self.shorter_counts, self.shorter_divisor = np.zeros(len(self.word), np.int64), np.ones(len(self.word))
            slot = 2 * (block.words % n)
        else:
            before = np.concatenate([np.array([-1], np.int32), lower.each[:-1]])
            before[np.cumsum(block.lengths) - block.lengths] = np.searchsorted(block.words, END) if lower.lower is None else -1
            at = np.flatnonzero(before >= 0)
            keys, each = np.unique(before[at] * np.int64(len(block.words)) + block.tokens[at], return_inverse=True)
            self.each = np.full(len(before), -1, np.int32)
            self.each[at] = each
            self.before, self.word = ((x.astype(np.int32)) for x in np.divmod(keys, len(block.words)))
            del keys, before
            self.context = lower.codes[self.before]
            self.codes = join_codes(self.context, block.numbers[self.word].view(np.uint64))
            shorter = np.empty(len(self.word), np.int32)
            shorter[each] = lower.each[at]
            del each, at
            self.less, self.shorter_counts, self.shorter_divisor = lower.chance[shorter], lower.counts[shorter], lower.divisor[shorter]
            asked, spread = lower.shared[self.before], lower.counts[self.before] > common
            slot = 2 * (mix(np.where(spread, self.codes, self.context), END) % n) + spread.astype(np.uint64)
        self.slot, self.spread, self.local = slot.astype(np.int64), spread, np.flatnonzero(~asked)
        asked = np.flatnonzero(asked)
        self.order = asked[np.argsort(self.slot[asked].astype(np.min_scalar_type(2 * buckets)), kind="stable")]
        self.counts = np.bincount(self.each[block.learn & (self.each >= 0)], minlength=len(self.word))

    def slim(self) -> None:
        """Keep only what scores need, once the next order is built."""
        for name in ("before", "word", "context", "codes", "less", "shorter_counts", "shorter_divisor", "divisor", "slot", "spread",
                     "local", "order", "shared"):
            delattr(self, name)

    def ask(self, buckets: int, part: int = 0, parts: int = 1) -> Iterator[dict]:
        """One of several parts of the requests for n-grams that other blocks may have too; the first has the sums of the others.

        The blocks that learn an n-gram tell its count without its first word. Its probability follows from that, since all
        n-grams after one context have the same divisor, and counts are small numbers, which pack far better.
        """
        to = self.order[self.slot[self.order] // 2 % parts == part]
        words = self.block.numbers if self.lower else self.block.words
        yield from _requests(self.block.name, self.slot[to], self.context[to], words[self.word[to]], self.counts[to],
                             self.shorter_counts[to] * (self.counts[to] > 0), 3 if self.lower else 4)
        if len(self.local) and part == 0:
            yield {"slot": 2 * (self.block.name % buckets), "block": self.block.name, "contexts": None, "runs": None, "words": None,
                   "counts": None, "lower": None, "sums": _sums(self.counts[self.local]).tolist()}

    def read(self, folder: str, sums: np.ndarray, contexts: np.ndarray, common: np.ndarray) -> None:
        """Take the answers; ``common`` has the facts of the very common ``contexts``, which are in order."""
        answers, kept, to = _read_answers(folder, self.block.name), discounts(sums[1:]), self.order
        self.shared = np.zeros(len(self.word), bool)
        if answers:
            counts = np.concatenate([unpack(x["counts"], np.int64) for x in answers])
            self.counts[to], self.shared[to] = counts >> 1, counts & 1
        if self.lower is None:
            whole, rest = left_over(sums[0], sums[2:2 + DISCOUNTED], kept)
            self.divisor = np.full(len(self.word), max(whole, 1.0))
            self.chance = np.where(self.counts > 0, discounted(self.counts, kept) / self.divisor, rest)
            self.block.numbers = np.empty(len(self.word), np.int64)
            self.block.numbers[to] = np.concatenate([unpack(x["contexts"], np.int64) for x in answers])
            self.codes = self.block.numbers.view(np.uint64)
            return
        divisor, backoff = np.ones(len(self.lower.word)), np.ones(len(self.lower.word))

        def take(before: np.ndarray, sums: np.ndarray, less: np.ndarray) -> None:
            total = sums[:, 0]
            whole, rest = left_over(total, sums[:, 1:], kept)
            divisor[before] = np.maximum(whole, 1)
            backoff[before] = np.where(total > 0, rest / np.maximum(1 - less, 1e-300), 1.0)

        if len(self.local):
            first = _runs(self.before[self.local])
            facts = _facts(self.counts[self.local], self.less[self.local], first)
            take(self.before[self.local][first], facts[:, :-1], facts[:, -1])
        whole = to[~self.spread[to]]
        whole = whole[_runs(self.before[whole])]
        if len(whole):
            told = [x for x in answers if x["contexts"] is not None]
            take(self.before[whole], np.concatenate([unpack(x["contexts"], np.int64).reshape(DISCOUNTED + 1, -1) for x in told], 1).T,
                 np.concatenate([unpack(x["less"], np.float64) for x in told]) / self.shorter_divisor[whole])
        spread = to[self.spread[to]]
        if len(spread):
            spread = spread[np.unique(self.before[spread], return_index=True)[1]]
            facts = common[np.searchsorted(contexts, self.context[spread])]
            take(self.before[spread], facts[:, :-1], facts[:, -1] / self.shorter_divisor[spread])
        self.divisor = divisor[self.before]
        self.chance = np.where(self.counts > 0, discounted(self.counts, kept) / self.divisor,
                               backoff[self.before] * self.less)


def katz_scores(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Scores of all documents: doc_id, n_tokens, n_known, train_tokens, base_score, score.

    ``docs`` has doc_id (long), text and learn (boolean: count this document in the
    model). Every text ends with one end token, so a null or empty text has one
    token. score is the log10 probability of the text, each word after the ``order`` - 1
    before it or as many as the text has; base_score that of single words with one added
    to each count. Repeated rows are scored and counted each.
    """
    if order < 1:
        raise ValueError("order must be 1 or more")
    spark, share, passes = docs.sparkSession, COMMON_SHARE, PASSES
    folder = new_run_dir(spark, "ngram-scores")
    docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("learn", F.lit(False)).alias("learn")).mapInArrow(
        _blocks, "block long, words binary, tokens binary, doc_ids binary, lengths binary, learn binary").write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    buckets = -(-blocks.count() // 2) or 1  # the fewer, the larger and better packed are the messages
    asked = pa.schema([("slot", pa.int64()), ("block", pa.int64()), *((x, pa.binary()) for x in ("contexts", "runs", "words", "counts", "lower")),
                       ("sums", pa.list_(pa.float64()))])

    def levels(block: Block, model: list) -> Level | None:
        """The highest order in ``model``, with all below it."""
        level = None
        for n, (sums, shared) in enumerate(model, 1):
            level = Level(block, level, buckets, share * model[0][0][0])
            level.read(f"{folder}/{n}", sums, *shared.value)
            if level.lower:
                level.lower.slim()
        return level

    def learn(model: list) -> tuple:
        """The next order: its sums, and the facts of its very common contexts."""
        name, parts = f"{folder}/{len(model) + 1}", min(passes, buckets) if model else 1

        def requests(part: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    block = Block(batch.slice(i, 1).to_pylist()[0])
                    level = Level(block, levels(block, model), buckets, share * model[0][0][0] if model else 0)
                    yield pa.RecordBatch.from_pylist(list(level.ask(buckets, part, parts)), asked)

        answer = partial(_answers, 0 if model else buckets, model[-1][0] if model else None)
        for part in range(parts):
            with freed_shuffles(spark):
                (blocks.mapInArrow(partial(requests, part), REQUEST)
                 .repartition(-(-2 * buckets // parts), "slot").sortWithinPartitions("slot", "block").mapInArrow(answer, REPLY)
                 .repartition("block").write.partitionBy("block").mode("append").parquet(name))
        answers = spark.read.schema(REPLY).parquet(name).where("block = -1")
        sums = answers.agg(*[F.coalesce(F.sum(F.col("sums")[i]), F.lit(0.0)) for i in range(DISCOUNTED + 3)]).first()
        # One row for each very common context, so 1/COMMON_SHARE at most.
        common = answers.select(F.inline("common")).groupBy("context").agg(
            F.array(*[F.sum(F.col("facts")[i]) for i in range(DISCOUNTED + 2)]).alias("facts")).collect()
        contexts = np.array([x["context"] for x in common], np.int64).view(np.uint64)
        facts = np.array([x["facts"] for x in common], np.float64).reshape(-1, DISCOUNTED + 2)
        at = np.argsort(contexts)
        return np.array(sums), spark.sparkContext.broadcast((contexts[at], facts[at]))

    model: list[tuple] = []
    for _ in range(order):
        model.append(learn(list(model)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, known_words = model[0][0][:2]
        for batch in batches:
            for i in range(batch.num_rows):
                block = Block(batch.slice(i, 1).to_pylist()[0])
                level = levels(block, model)
                chance = np.zeros(len(block.tokens))
                while level:  # the first words of a text have only shorter n-grams
                    chance = np.where((chance == 0) & (level.each >= 0), level.chance[level.each], chance)
                    known, level = level.counts[level.each], level.lower
                starts = np.cumsum(block.lengths) - block.lengths
                add = lambda values: np.add.reduceat(values, starts)
                yield pa.RecordBatch.from_arrays([
                    pa.array(block.doc_ids), pa.array(block.lengths), pa.array(add((known > 0).astype(np.int64))),
                    pa.array(np.full(len(starts), int(total))),
                    pa.array(add(np.log10((known + 1) / (total + known_words + 1)))),
                    pa.array(add(np.log10(chance)))],
                    ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return blocks.mapInArrow(score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
