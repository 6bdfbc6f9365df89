"""Toxicity by multiple-instance learning: only documents are labelled, but sentences are scored.

A sentence's log odds are the sum of its words' learned weights and a bias. A
document is toxic if any sentence is: the sentences' probabilities are combined by
noisy-or, and its gradient carries the document's label back to the sentences. So
the model also tells which sentences are to blame.

Words of the training documents get surer weights than the same words deserve in new
ones. So a fifth of the sample is left out of training, and sets the scale of the odds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridcarbon.llm.quality import fit_on_sample
from gridcarbon.llm.subwords import word_features, word_weights
from gridcarbon.llm.text import coded_words, mark_repeats, ranges, slices, string_array, text_buffers, texts_of

SAMPLE_ROWS = 8_000
# A small sample is gone through more often, up to this many steps.
LEAST_STEPS = 900
BUCKETS = 1 << 18
# Slopes and midpoints of the sentence odds that are tried on the documents left out of training.
# With a slope below 1, the many harmless sentences of a long text would add up to a toxic one.
SLOPES, MIDPOINTS = 2.0 ** np.arange(0, 2.5, 0.5), np.arange(-8, 4.1, 0.25)
_STOPS = np.isin(np.arange(256), list(b".!?\n"))


def sentences(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Sentences, each up to the last mark or line end that closes it, and the first one's index per text."""
    data, offsets = text_buffers(texts)
    stops = _STOPS[data]
    closes = np.flatnonzero(stops[:-1] & ~stops[1:]) + 1
    cuts = np.union1d(offsets, closes)
    return string_array(data, cuts), np.searchsorted(cuts, offsets)


def _log_none(odds: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Log of the chance that no sentence of a text is toxic."""
    each = np.concatenate([[0.0], np.cumsum(-np.logaddexp(0, odds))])
    return each[firsts[1:]] - each[firsts[:-1]]


@dataclass
class Model:
    """Weights by bucket and the bias of a sentence."""

    weights: np.ndarray
    bias: float

    def odds(self, spans: pa.StringArray) -> np.ndarray:
        """Log odds of each sentence; one without words, such as closing white space, can't be toxic."""
        codes, firsts, words = coded_words(spans)
        codes, words = mark_repeats(codes, firsts, words)
        total = np.concatenate([[0.0], np.cumsum(word_weights(words, self.weights)[codes])])
        return np.where(np.diff(firsts) > 0, np.diff(total[firsts]) + self.bias, -np.inf)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability that a text is toxic; 0 without a sentence."""
        spans, firsts = sentences(texts)
        return -np.expm1(np.minimum(_log_none(self.odds(spans), firsts), 0))


def train(texts: pa.Array, labels: np.ndarray, seed: int = 1) -> Model:
    """Fit the sentence model to document labels, with its scale set on a fifth of the documents.

    Where that fifth or the rest lacks a class, all documents train the model and its scale stays.
    """
    left_out = np.random.default_rng(seed).permutation(len(labels)) % 5 == 0
    if any(len(set(labels[part].tolist())) < 2 for part in (left_out, ~left_out)):
        return descend(texts, labels, seed=seed)
    model = descend(texts.filter(pa.array(~left_out)), labels[~left_out], seed=seed)
    return calibrate(model, texts.filter(pa.array(left_out)), labels[left_out])


def calibrate(model: Model, texts: pa.Array, labels: np.ndarray) -> Model:
    """The model with the slope and midpoint of its sentence odds that suit these documents best.

    The targets stay a little off 0 and 1, by the number of documents of each class,
    so that a few documents can't ask for boundless odds.
    """
    spans, firsts = sentences(texts)
    odds, toxic = model.odds(spans), labels.sum()
    target = np.where(labels == 1, (toxic + 1) / (toxic + 2), 1 / (len(labels) - toxic + 2))

    def loss(slope: float, midpoint: float) -> float:
        none = np.minimum(_log_none(slope * (odds - midpoint), firsts), -1e-12)
        return -float(np.sum(target * np.log(-np.expm1(none)) + (1 - target) * none))

    slope, midpoint = min(((a, b) for a in SLOPES for b in MIDPOINTS), key=lambda x: loss(*x))
    return Model(model.weights * slope, float(slope * (model.bias - midpoint)))


def descend(texts: pa.Array, labels: np.ndarray, epochs: int = 15, rate: float = 0.3, batch: int = 100,
            decay: float = 2e-4, seed: int = 1) -> Model:
    """Fit weights and bias by adaptive gradient descent."""
    weights, bias = np.zeros(BUCKETS), -6.0
    if len(set(labels.tolist())) < 2:
        return Model(weights, 6.0 if labels.sum() else -6.0)
    balance = (labels == 0).sum() / labels.sum()  # the rarer class counts as much as the other
    random = np.random.default_rng(seed)
    spans, of_text = sentences(texts)
    codes, firsts, words = coded_words(spans)
    codes, words = mark_repeats(codes, firsts, words)
    features, counts = word_features(words, BUCKETS)
    starts = np.cumsum(counts) - counts
    speed, bias_speed = np.full(BUCKETS, 1e-3), 1.0
    for _ in range(max(epochs, LEAST_STEPS // -(-len(labels) // batch))):
        order = random.permutation(len(labels))
        for rows in np.split(order, range(batch, len(order), batch)):
            span = ranges(of_text[rows], of_text[rows + 1])
            text_of_span = np.repeat(np.arange(len(rows)), of_text[rows + 1] - of_text[rows])
            n_words = firsts[span + 1] - firsts[span]
            used, local = np.unique(codes[ranges(firsts[span], firsts[span + 1])], return_inverse=True)
            span_of_word = np.repeat(np.arange(len(span)), n_words)
            owner = np.repeat(np.arange(len(used)), counts[used])
            bucket = features[ranges(starts[used], starts[used] + counts[used])]
            scale = np.sqrt(counts[used])
            weight = np.bincount(owner, weights[bucket], len(used)) / scale
            odds = np.where(n_words > 0, np.bincount(span_of_word, weight[local], len(span)) + bias, -np.inf)
            likely = np.exp(-np.logaddexp(0, -odds))
            none = np.minimum(np.bincount(text_of_span, -np.logaddexp(0, odds), len(rows)), -1e-9)
            blame = np.where(labels[rows] == 1, balance * np.exp(none) / np.expm1(none), 1.0)
            to_span = blame[text_of_span] * likely / len(rows)
            to_word = np.bincount(local, to_span[span_of_word], len(used)) / scale
            step = np.bincount(bucket, to_word[owner], BUCKETS) * len(rows)
            speed += step ** 2
            weights -= rate * step / np.sqrt(speed) + decay * weights
            bias_speed += (to_span.sum() * len(rows)) ** 2
            bias -= rate * to_span.sum() * len(rows) / np.sqrt(bias_speed)
    return Model(weights, float(bias))


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model:
    """A model from at most ``sample_rows`` of the rows of ``labels`` (doc_id, toxic)."""
    return Model(*fit_on_sample(docs, labels, "toxic", sample_rows, train))


def judge_documents(docs: DataFrame, model: Model, least: float = 0.5) -> DataFrame:
    """doc_id, score and sentences: those to blame, as structs of number in the text (from 0), text and score.

    A sentence is to blame if it scores ``least`` or more by itself, and the likeliest one of a
    document also if only the document as a whole does. Clean documents have an empty array. Null
    texts count as empty, repeated rows are kept, rows without a doc_id go.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            spans, firsts = sentences(batch.column("text"))
            odds = shared.value.odds(spans)
            likely = np.exp(-np.logaddexp(0, -odds))
            scores = -np.expm1(np.minimum(_log_none(odds, firsts), 0))
            blamed = likely >= least
            for row in np.flatnonzero(scores >= least):
                blamed[firsts[row] + np.argmax(likely[firsts[row]:firsts[row + 1]])] = True
            at = np.flatnonzero(blamed)
            ends = np.searchsorted(at, firsts)
            number = at - np.repeat(firsts[:-1], np.diff(ends))
            found = pa.StructArray.from_arrays([pa.array(number, pa.int64()), spans.take(pa.array(at)), pa.array(likely[at])],
                                               ["sentence", "text", "score"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found)],
                ["doc_id", "score", "sentences"])

    return texts_of(docs).mapInArrow(
        judge, "doc_id long, score double, sentences array<struct<sentence: long, text: string, score: double>>")


__all__ = ["Model", "fit", "judge_documents", "sentences", "train"]
