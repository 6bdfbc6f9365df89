"""Benchmark decontamination: find training passages that hold test items.

The test items are indexed: for each word the items that have it, with their BM25
scores as a share of the score that the whole item would get. Every passage of every
document is a query. Block-max WAND skips the items, and blocks of items, that cannot
reach the threshold, and returns all that do. For those, word shingles of the question
and words of the answer must both be found in the passage.
"""

from __future__ import annotations

import bisect
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcarbon.llm.text import coded_words, ranges, slices, split_words, texts_of
from gridcarbon.session import new_run_dir

K1, B = 1.2, 0.75
ITEMS_PER_BLOCK = 4
LEAST_SCORE = 0.7
LEAST_OVERLAP = 0.5
SHINGLE_WORDS = 5
PASSAGE_WORDS = 64
# Items whose finished index would be larger than this are indexed and searched in several turns.
INDEX_BYTES = 256 << 20
# What a word of an item takes there at most: its posting, its block's maximum, a shingle and the word itself.
WORD_BYTES = 512
# Block maxima that a task adds up in one go.
MAXIMA = 1 << 22


def question_and_answer(text: str) -> tuple[str, str]:
    """The part up to the last question mark and the rest; without one, the last sentence or else third is the answer.

    Parts are cut between words, so a text of one word has no answer.
    """
    text = text.strip()
    cut = text.rstrip("?").rfind("?") + 1 or text[:-1].rfind("\n") + 1 or text[:-1].rfind(". ") + 1
    if cut:
        return text[:cut], text[cut:]
    words = text.split()
    cut = -(-2 * len(words) // 3)
    return " ".join(words[:cut]), " ".join(words[cut:])


def shingles(words: list[str], size: int = SHINGLE_WORDS) -> set[tuple[str, ...]]:
    """Distinct runs of ``size`` words; a shorter list gives none."""
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def window_words(length: int) -> int:
    """Words from one window to the next for an item of this length; windows are twice as long, so each item lies whole in one.

    Each step is a power of two times the shortest one, so the windows of short items fit into those of long ones.
    """
    return PASSAGE_WORDS << max(0, -(-length // PASSAGE_WORDS) - 1).bit_length()


class Index:
    """Inverted index of test items with the greatest score of each word in each block of items that has it.

    ``spread`` has the number of items with each word, ``lengths`` the number, the mean
    and the greatest length of the items that have words; without them, ``items`` are all.
    """

    def __init__(self, items: list[tuple[int, str]], spread: dict[str, int] | None = None,
                 lengths: tuple[int, float, int] | None = None):
        split = lambda text: split_words(pc.utf8_lower(pa.array([text])))[0].to_pylist()
        texts = [(item, split(text), *map(split, question_and_answer(text))) for item, text in items]
        texts = [x for x in texts if x[1]]
        self.ids = [x[0] for x in texts]
        # A question shorter than a shingle must be there as a whole.
        sizes = [max(1, min(SHINGLE_WORDS, len(x[2]))) for x in texts]
        self.parts = [(size, shingles(x[2], size), set(x[3])) for x, size in zip(texts, sizes)]
        self.windows = [window_words(len(x[1])) for x in texts]
        if spread is None or lengths is None:
            spread, sizes = Counter(w for x in texts for w in set(x[1])), [len(x[1]) for x in texts] or [1]
            lengths = len(texts), float(np.mean(sizes)), max(sizes)
        count, mean, longest = lengths
        self.passage = window_words(longest)
        lists = defaultdict(list)
        for i, (_, words, *_) in enumerate(texts):
            norm = K1 * (1 - B + B * len(words) / mean)
            scores = {w: np.log(1 + (count - spread[w] + 0.5) / (spread[w] + 0.5)) * n * (K1 + 1) / (n + norm)
                      for w, n in Counter(words).items()}
            whole = sum(scores.values())
            for w, score in scores.items():
                lists[w].append((i, float(score / whole)))
        self.words = pa.array(lists, pa.string())
        self.postings = list(lists.values())
        self.blocks = 1 + len(texts) // ITEMS_PER_BLOCK
        # Word and block as one number, in order, and the word's greatest score there.
        keys = np.array([w * self.blocks + i // ITEMS_PER_BLOCK for w, x in enumerate(self.postings) for i, _ in x], np.int64)
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        scores = np.array([score for x in self.postings for _, score in x])
        self.keys, self.best = keys[first], np.maximum.reduceat(scores, first) if len(first) else scores
        self.starts = np.searchsorted(self.keys, np.arange(len(lists) + 1) * self.blocks)
        self.greatest = np.maximum.reduceat(self.best, self.starts[:-1]) if len(first) else scores

    def bound(self, block: int, words: np.ndarray) -> float:
        """The most that an item of the block can score with these words."""
        keys = words * self.blocks + block
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return float(self.best[at[self.keys[at] == keys]].sum())

    def search(self, words: list[int], least: float) -> list[tuple[int, float]]:
        """Every item whose score for the passage's distinct words is ``least`` or more."""
        lists = {w: self.postings[w] for w in words}
        at, found, terms = dict.fromkeys(words, 0), [], np.array(words, np.int64)

        def skip(w: int, to: int) -> None:
            while at[w] < len(lists[w]) and lists[w][at[w]][0] < to:
                at[w] += 1

        while True:
            order = sorted((lists[w][at[w]][0], w) for w in words if at[w] < len(lists[w]))
            bound, pivot = 0.0, None
            for item, w in order:
                bound += float(self.greatest[w])
                if bound >= least - 1e-9:
                    pivot = item
                    break
            if pivot is None:
                return found
            block = pivot // ITEMS_PER_BLOCK
            if self.bound(block, terms) < least - 1e-9:  # nothing in this block can reach it
                after = (block + 1) * ITEMS_PER_BLOCK
            else:
                for item, w in order:
                    skip(w, pivot)
                score = sum(lists[w][at[w]][1] for w in words if at[w] < len(lists[w]) and lists[w][at[w]][0] == pivot)
                if score >= least:
                    found.append((pivot, score))
                after = pivot + 1
            for w in words:
                skip(w, after)

    def hopeful(self, part: np.ndarray, term: np.ndarray, least: float) -> np.ndarray:
        """Passages that some block of items could give the score, by the words' greatest scores there."""
        left = np.flatnonzero(np.bincount(part, self.greatest[term]) >= least) if len(part) else part
        keep = np.isin(part, left)
        left, part = np.unique(part[keep], return_inverse=True)
        starts, ends = self.starts[term[keep]], self.starts[term[keep] + 1]
        work = np.cumsum(np.bincount(part, ends - starts, len(left)) + self.blocks)
        hopeful, a = np.zeros(len(left), bool), 0
        while a < len(left):
            b = max(a + 1, int(np.searchsorted(work, (work[a - 1] if a else 0) + MAXIMA, "right")))
            here = slice(*np.searchsorted(part, (a, b)))
            at = ranges(starts[here], ends[here])
            place = np.repeat(part[here] - a, ends[here] - starts[here]) * self.blocks + self.keys[at] % self.blocks
            hopeful[a:b] = np.bincount(place, self.best[at], (b - a) * self.blocks).reshape(b - a, -1).max(1) >= least
            a = b
        return left[hopeful]

    def share(self, word: int, item: int) -> float:
        """What a word adds to an item's score."""
        postings = self.postings[word]  # in order of item
        at = bisect.bisect_left(postings, (item,))
        return postings[at][1] if at < len(postings) and postings[at][0] == item else 0.0

    def confirmed(self, passage: list[str], item: int, least: float, overlap: float) -> Iterator[tuple[float, float, float]]:
        """Score and overlaps of an item in each window of its own length where it reaches both bounds.

        So words scattered over a passage that is as long as other items need are no match.
        """
        step, (size, question, answer) = self.windows[item], self.parts[item]
        for start in range(0, min(len(passage), self.passage), step):
            window = passage[start:start + 2 * step]
            words = set(window)
            terms = [x for x in pc.index_in(pa.array(words, pa.string()), self.words).to_pylist() if x is not None]
            score = sum(self.share(x, item) for x in terms)
            shares = [len(part & there) / len(part) if part else 1.0
                      for part, there in ((question, shingles(window, size)), (answer, words))]
            if score >= least and min(shares) >= overlap:
                yield score, *shares

    def matches(self, texts: pa.Array, least: float, overlap: float) -> list[tuple[int, int, float, float, float]]:
        """(row, item_id, score, question overlap, answer overlap) of each text and each item in it."""
        codes, firsts, words = coded_words(pc.utf8_lower(texts))
        term = np.asarray(pc.index_in(words, self.words).fill_null(-1))[codes]
        at = np.flatnonzero(term >= 0)
        row = np.searchsorted(firsts, at, "right") - 1
        # Passages start every ``passage`` words and are twice as long, so each item lies whole in one of them.
        begin = np.cumsum(np.append(0, np.diff(firsts) // self.passage + 1))
        part = begin[row] + (at - firsts[row]) // self.passage
        inner = part > begin[row]
        pairs = np.unique(np.concatenate([part, part[inner] - 1]) * len(self.words) + np.concatenate([term[at], term[at][inner]]))
        part, term = pairs // max(1, len(self.words)), pairs % max(1, len(self.words))
        best: dict[tuple[int, int], tuple[float, float, float]] = {}
        for p in self.hopeful(part, term, least - 1e-6):
            a, b = np.searchsorted(part, (p, p + 1))
            hits = self.search(term[a:b].tolist(), least)
            if hits:
                i = int(np.searchsorted(begin, p, "right")) - 1
                start = firsts[i] + (p - begin[i]) * self.passage
                passage = words.take(pa.array(codes[start:min(firsts[i + 1], start + 2 * self.passage)])).to_pylist()
                for item, _ in hits:
                    for found in self.confirmed(passage, item, least, overlap):
                        best[i, item] = max(best.get((i, item), found), found)
        return [(i, self.ids[item], *x) for (i, item), x in sorted(best.items())]


def _lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        n = np.diff(split_words(pc.utf8_lower(batch.column("text")))[1])
        yield pa.RecordBatch.from_pylist([{"items": int((n > 0).sum()), "words": int(n.sum()), "longest": int(n.max())}])


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many items of each turn each word is."""
    for batch in slices(batches):
        codes, firsts, words = coded_words(pc.utf8_lower(batch.column("text")))
        many = max(1, len(words))
        once = np.unique(np.repeat(np.arange(batch.num_rows), np.diff(firsts)) * many + codes)
        keys, n = np.unique(batch.column("turn").to_numpy()[once // many] * many + once % many, return_counts=True)
        yield pa.RecordBatch.from_arrays([words.take(pa.array(keys % many)), pa.array(keys // many), pa.array(n)], ["word", "turn", "n"])


def contaminated(docs: DataFrame, items: DataFrame, least: float = LEAST_SCORE, overlap: float = LEAST_OVERLAP) -> DataFrame:
    """Documents that hold test items: doc_id, item_id, score, question_overlap, answer_overlap.

    ``items`` has item_id and text; items without text are never found. Repeated
    rows give repeated results. Nothing is returned for clean documents.
    """
    spark = docs.sparkSession
    items = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    count, total, longest = items.select("text").mapInArrow(_lengths, "items long, words long, longest long").agg(
        *[F.coalesce(x, F.lit(0)) for x in (F.sum("items"), F.sum("words"), F.max("longest"))]).first()
    turns = 1 + total * WORD_BYTES // INDEX_BYTES
    items = items.withColumn("turn", F.pmod(F.xxhash64("item_id", "text"), F.lit(turns)))
    folder = new_run_dir(spark, "item-words")
    items.select("text", "turn").mapInArrow(_spread, "word string, turn long, n long").groupBy("word").agg(
        F.sum("n").alias("n"), F.collect_set("turn").alias("turns")).write.parquet(folder + "/words")
    spread = spark.read.schema("word string, n long, turns array<long>").parquet(folder + "/words")
    texts = texts_of(docs)

    def turn(k: int) -> DataFrame:
        rows = items.where(F.col("turn") == k).orderBy("item_id", "text").collect()
        words = spread.where(F.array_contains("turns", F.lit(k).cast("long"))).select("word", "n").collect()
        index = spark.sparkContext.broadcast(Index([(x["item_id"], x["text"]) for x in rows], {x["word"]: x["n"] for x in words},
                                                   (count, total / max(1, count), longest)))

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                found = index.value.matches(batch.column("text"), least, overlap)
                columns = [pa.array([x[i] for x in found], kind) for i, kind in
                           enumerate([pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()])]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(columns[0]), *columns[1:]],
                                                 ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        return texts.mapInArrow(find, "doc_id long, item_id long, score double, question_overlap double, answer_overlap double")

    return reduce(DataFrame.unionByName, map(turn, range(turns)))


def without_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold test items."""
    return docs.join(contaminated(docs, items).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
