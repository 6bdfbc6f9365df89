"""Katz scores against a plain implementation on small texts."""

import math
from collections import Counter

import numpy as np
import pytest

from gridcarbon.llm import ngram_scores
from gridcarbon.session import freed_shuffles

TEXTS = ["the cat sat on the mat", "The cat ran", "a dog sat on a mat", "the the the the the the the cat", "", None,
         "  the\tdog\nran on  ", "the cat sat on the mat", "new words only here"]


def plain_scores(texts, learn, order):
    """Score by the definition, one token at a time, and the sum over the vocabulary after each context."""
    split = [["</s>", *(t or "").lower().split(), "</s>"] for t in texts]
    grams = [Counter() for _ in range(order + 1)]
    for tokens, on in zip(split, learn):
        for n in range(1, order + 1):
            grams[n].update(tuple(tokens[i + 1 - n:i + 1]) for i in range(max(1, n - 1), len(tokens)) if on)
    many = lambda c: np.array([0.0, *(sum(v == r for v in c.values()) for r in range(1, 7))])
    kept = [ngram_scores.discounts(many(c)) for c in grams]
    words, total = grams[1], sum(grams[1].values())

    def after(context, w):
        n = len(context) + 1
        seen = {g[-1]: c for g, c in grams[n].items() if g[:-1] == context}
        if not seen:
            return after(context[1:], w)
        cut = {x: c * (kept[n][c] if c <= 5 else 1) for x, c in seen.items()}
        whole = sum(seen.values())
        whole += sum(cut.values()) >= whole
        if w in seen:
            return cut[w] / whole
        rest = 1 - sum(cut.values()) / whole
        return rest * after(context[1:], w) / (1 - sum(after(context[1:], x) for x in seen)) if context else rest

    scores = [sum(math.log10(after(tuple(t[max(0, i + 1 - order):i]), t[i])) for i in range(1, len(t))) for t in split]
    base = [sum(math.log10((words[w,] + 1) / (total + len(words) + 1)) for w in t[1:]) for t in split]
    sums = [sum(after(c, w) for w in [*(x for x, in list(words)), "never seen"]) for c in {g[:-1] for g in grams[order]}]
    return scores, base, sums


@pytest.mark.parametrize("order, common, parts", [(2, 1.0, 3), (2, 0.05, 3), (3, 1.0, 3), (3, 0.02, 3), (4, 0.02, 1)])
def test_scores_equal_the_definition(spark, monkeypatch, order, common, parts):
    monkeypatch.setattr(ngram_scores, "COMMON_SHARE", common)
    learn = [i != 8 for i in range(len(TEXTS))]
    docs = spark.createDataFrame([(i, t, on) for i, (t, on) in enumerate(zip(TEXTS, learn))],
                                 "doc_id long, text string, learn boolean").repartition(parts)
    rows = ngram_scores.katz_scores(docs, order).orderBy("doc_id").collect()
    scores, base, sums = plain_scores(TEXTS, learn, order)
    assert [r.score for r in rows] == pytest.approx(scores)
    assert [r.base_score for r in rows] == pytest.approx(base)
    assert sums == pytest.approx([1.0] * len(sums))
    assert rows[4].n_tokens == rows[5].n_tokens == 1 and rows[8].n_known == 1


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, learn boolean")
    assert ngram_scores.katz_scores(docs).count() == 0


def test_counts_of_all_blocks_together_exceed_32_bits():
    one = np.ones(1, np.uint64)
    ask = lambda block: next(ngram_scores._requests(block, np.zeros(1, np.int64), one, one, np.array([2 ** 31 - 1]), np.zeros(1), 4))
    first, second, _ = ngram_scores._answer(0, [ask(1), ask(2)])
    assert [ngram_scores.unpack(x["counts"], np.int64).tolist() for x in (first, second)] == [[2 * (2 ** 32 - 2) + 1]] * 2


def test_requests_stay_small_and_leave_no_shuffle_files(spark):
    """Frequent words go as small numbers, and what only unseen words need isn't sent without them."""
    words, counts = np.arange(1, 5001, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15), np.ones(5000, np.int64)
    slot, context = np.zeros(5000, np.int64), np.arange(5000, dtype=np.uint64)
    ask = next(ngram_scores._requests(1, slot, context, np.arange(5000), counts, counts, 3))
    assert len(ask["words"]) < 3 * 5000 and len(ask["lower"]) < 5000
    told = next(ngram_scores._answer(0, [ask], singles=np.array([5000.0, 5000, 5000, 0, 0, 0, 0, 0])))
    assert not ngram_scores.unpack(told["less"], np.float64).any()
    ask = next(ngram_scores._requests(1, slot, np.zeros(5000, np.uint64), words, counts, counts * 0.0, 4))
    told = next(ngram_scores._answer(0, [ask], buckets=7))
    assert sorted(ngram_scores.unpack(told["contexts"], np.int64)) == list(range(0, 35000, 7))

    before = spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
    with freed_shuffles(spark):
        assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == "true"
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == before


def test_contexts_of_frequent_words_pack_well():
    first, second = (x.ravel().astype(np.uint64) for x in np.meshgrid(np.arange(100), np.arange(100)))
    codes = ngram_scores.join_codes(first, second)
    assert len(np.unique(codes)) == 10_000 and len(ngram_scores.pack(codes)) < 2 * 10_000
    large = np.array([2 ** 32, 1], np.uint64)
    assert len(np.unique(np.append(codes, ngram_scores.join_codes(large, large[::-1])))) == 10_002
