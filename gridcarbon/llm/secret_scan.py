"""Secrets in texts: known key formats, and values in credential context that would be hard to guess.

What follows a word such as "password" is often plain prose. So each such value is
rated by the guesses it would take: the cheapest way to split it into common words,
dates, repeats, keyboard walks and characters to try one by one, found by dynamic
programming. Only values above a bound count as secrets.
"""

from __future__ import annotations

import bisect
import itertools
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcarbon.llm.text import coded_words, slices, texts_of

ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
# The keyword may be part of a longer name, such as DB_PASSWORD or secretKey, but not of words like "secretary" or "opinion".
# A name is read once, from its beginning to the separator, however long it is and however many keywords it holds.
CONTEXT = re.compile(r"""(?<![\w-])(?>[\w-]*?(?P<name>(?i:pass(?:word|wd|phrase|code)|pwd|secret(?!ar[iy])|token(?!i[sz])|api[ _-]?key|credential"""
                     r"""|login|(?<![a-z])pin(?![a-z]))))[\w-]*+["']?(?:\x20+(?:is|was):?\x20+|\x20*(?:=>|:=|[:=])\x20*)["'`]?(?P<value>[^\s"'`<>]{6,})""", re.A)
# Texts without any of these hold nothing that the patterns above could match.
HINT = r"(?i)pass(word|wd|phrase|code)|pwd|secret|token|api[ _-]?key|credential|login|(^|[^a-z])pin([^a-z]|$)|AKIA|[0-9a-f]{32}"

KINDS = ("assign", "access", "hex", "guess")
HARD_TO_GUESS = 8.0
WORD_SHARE = 1e-5
REDACTED = "[REDACTED]"

LEET = str.maketrans("@4831!05$7", "aabeiiosst")
KEY_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
KEY_PLACES = {key: (x + 0.5 * y, y) for y, row in enumerate(KEY_ROWS) for x, key in enumerate(row)}
DATE = re.compile(r"(?:19|20)\d\d[-/.]?\d\d?[-/.]?\d\d?|\d\d?[-/.]?\d\d?[-/.]?(?:19|20)\d\d|(?:19|20)\d\d")
REPEAT = re.compile(r"(.{1,4}?)\1+", re.S)


def _tries(char: str) -> float:
    return math.log10(10 if char.isdigit() else 26 if char.isalpha() else 33)


def _neighbours(a: str, b: str) -> bool:
    (x, y), (u, v) = KEY_PLACES.get(a, (99, 99)), KEY_PLACES.get(b, (-99, -99))
    return abs(x - u) <= 1 and abs(y - v) <= 1 and a != b


def cheap_segments(value: str, ranks: dict[str, int]) -> dict[int, list[tuple[int, float]]]:
    """Ends and costs of the words, dates, repeats and keyboard walks that begin at each place of ``value``."""
    lower = value.lower()
    plain, n = lower.translate(LEET), len(value)
    found: dict[int, list[tuple[int, float]]] = {}
    for match in DATE.finditer(value):
        found.setdefault(match.start(), []).append((match.end(), 2.1 if len(match[0]) == 4 else 4.6))
    for match in REPEAT.finditer(value):
        cost = sum(map(_tries, match[1])) + math.log10(len(match[0]) / len(match[1]))
        found.setdefault(match.start(), []).append((match.end(), cost))
    start = 0
    for i in range(1, n + 1):
        if i == n or not _neighbours(lower[i - 1], lower[i]):
            if i - start >= 3:
                found.setdefault(start, []).append((i, math.log10(47 * 6 * (i - start))))
            start = i
    for i in range(n):
        for j in range(i + 3, min(n, i + 24) + 1):
            if rank := ranks.get(lower[i:j]) or ranks.get(plain[i:j]):
                changed = (lower[i:j] not in ranks) + (value[i:j] != lower[i:j])
                found.setdefault(i, []).append((j, math.log10(rank + 1) + changed * math.log10(2)))
    return found


def guess_cost(value: str, ranks: dict[str, int]) -> float:
    """Log10 of the guesses for ``value`` by its cheapest segmentation; ``ranks`` has common words from 1 up.

    Each further segment doubles the guesses; so does a word with capitals or with
    digits for letters. Characters tried one by one in a row are one segment, so the cheapest
    way to each place is kept twice: with such characters last, and with another segment.
    """
    segments, n = cheap_segments(value, ranks), len(value)
    tried, other = [math.inf] * (n + 1), [0.0] + [math.inf] * n
    for i in range(n):
        more = min(tried[i], other[i]) + (math.log10(2) if i else 0)
        for j, cost in segments.get(i, ()):
            other[j] = min(other[j], more + cost)
        tried[i + 1] = min(tried[i], more) + _tries(value[i])
    return min(tried[n], other[n])


def find_secrets(text: str, ranks: dict[str, int], hard: float = HARD_TO_GUESS) -> list[tuple[str, int, int]]:
    """(kind, start, end) in characters, by start and then kind; a guess may reach beyond a known format that it holds."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    known = sorted(x[1:] for x in found)
    starts, reach = [x[0] for x in known], list(itertools.accumulate((x[1] for x in known), max))
    for match in CONTEXT.finditer(text):
        value = match["value"].rstrip(".,;:!?)")
        before = bisect.bisect_right(starts, match.start("value"))
        if not (before and reach[before - 1] >= match.start("value") + len(value)):
            if guess_cost(value, ranks) >= hard:
                found.append(("guess", match.start("name"), match.end()))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def common_words(docs: DataFrame, share: float = WORD_SHARE) -> dict[str, int]:
    """Rank of every word of 3 to 24 letters that makes up at least ``share`` of all words, so of 1/share words at most.

    All counts of a word are summed before the bound applies, so the ranks don't
    depend on how the documents are partitioned.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            codes, _, distinct = coded_words(batch.column("text"))
            table = pa.RecordBatch.from_arrays([distinct, pa.array(np.bincount(codes, minlength=len(distinct)))], ["word", "n"])
            yield table.filter(pc.match_substring_regex(distinct, r"^\p{L}{3,24}$"))
            yield pa.RecordBatch.from_arrays([pa.array([None], pa.string()), pa.array([len(codes)])], ["word", "n"])

    counted = texts_of(docs).select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    rows = counted.orderBy(F.desc("n"), "word")
    rows = rows.limit(2 + int(1 / share)).toArrow().to_pydict()  # the first row has the number of all words
    least = share * max((n for word, n in zip(rows["word"], rows["n"]) if word is None), default=0)
    return {word: rank for rank, word in enumerate(
        (word for word, n in zip(rows["word"], rows["n"]) if word and n >= least), 1)}


def scan_documents(docs: DataFrame, ranks: dict[str, int]) -> DataFrame:
    """doc_id and spans (array of kind, start, end) of every document; null texts and clean ones have no spans."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in slices(batches):
            texts = batch.column("text")
            spans = [[dict(zip(("kind", "start", "end"), x)) for x in find_secrets(text.as_py(), shared.value)] if hint else []
                     for text, hint in zip(texts, pc.match_substring_regex(texts, HINT).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    return texts_of(docs).mapInArrow(scan, "doc_id long, spans array<struct<kind:string,start:long,end:long>>")


def redact_documents(docs: DataFrame, ranks: dict[str, int]) -> DataFrame:
    """``docs`` with every secret replaced by a mark; other columns, null texts and clean texts stay."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def clean(text: str) -> str:
        at, parts = 0, []
        for _, start, end in find_secrets(text, shared.value):
            if start >= at:
                parts += [text[at:start], REDACTED]
            at = max(at, end)
        return "".join([*parts, text[at:]])

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, i = batch.column("text"), batch.schema.get_field_index("text")
            hints = pc.match_substring_regex(texts, HINT).to_pylist()
            if any(hints):
                texts = pa.array([clean(text.as_py()) if hint else text.as_py() for text, hint in zip(texts, hints)], pa.string())
            yield batch.set_column(i, "text", texts)

    return docs.mapInArrow(redact, docs.schema)
