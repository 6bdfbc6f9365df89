"""Quality classifier on supervised subword embeddings.

Hashed words and character n-grams have learned vectors. A word's vector is their
scaled sum, a document's vector the mean over its words, and a softmax over both classes
gives the score. Minibatch gradient descent in numpy trains the vectors on a bounded
sample of labelled documents.

The output is linear in the document vector. So a trained model is one number for
each bucket, small enough to go to every task, however many documents are scored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcarbon.llm.subwords import word_features, word_weights
from gridcarbon.llm.text import coded_words, mark_repeats, ranges, slices, sums_by_text, texts_of

SAMPLE_ROWS = 4_000
# A small sample is gone through more often, up to this many steps.
LEAST_STEPS = 300
BUCKETS = 1 << 17
SAMPLE = pa.schema([("text", pa.string()), ("label", pa.int32())])


@dataclass
class Model:
    """Log odds of the good class: mean of the words' weights plus the bias."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for each text; a text without words gets the bias alone."""
        codes, firsts, words = coded_words(texts, lower=False)
        codes, words = mark_repeats(codes, firsts, words)
        total = sums_by_text(word_weights(words, self.weights)[codes], firsts)
        return 1 / (1 + np.exp(-(total / np.maximum(np.diff(firsts), 1) + self.bias)))


def train(texts: pa.Array, labels: np.ndarray, size: int = 4, epochs: int = 4, rate: float = 0.5,
          batch: int = 50, seed: int = 1) -> Model:
    """Fit the embeddings and the softmax; with one class only, or no rows, the model tells its share."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    prior = float(np.log(share / (1 - share)))
    if len(set(labels.tolist())) < 2:
        return Model(np.zeros(BUCKETS), prior)
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (size, BUCKETS))
    output, bias = random.normal(0, 0.5, (size, 2)), np.array([0.0, prior])
    speed = np.full((size, BUCKETS), 1e-8)
    codes, firsts, words = coded_words(texts, lower=False)
    codes, words = mark_repeats(codes, firsts, words)
    features, counts = word_features(words, BUCKETS)
    starts = np.cumsum(counts) - counts
    for _ in range(max(epochs, LEAST_STEPS // -(-len(labels) // batch))):
        order = random.permutation(len(labels))
        for rows in np.split(order, range(batch, len(order), batch)):
            n_words = firsts[rows + 1] - firsts[rows]
            used, local = np.unique(codes[ranges(firsts[rows], firsts[rows + 1])], return_inverse=True)
            shares = np.bincount(np.repeat(np.arange(len(rows)), n_words) * len(used) + local,
                                 minlength=len(rows) * len(used)).reshape(len(rows), -1) / np.maximum(n_words, 1)[:, None]
            owner = np.repeat(np.arange(len(used)), counts[used])
            bucket = features[ranges(starts[used], starts[used] + counts[used])]
            scale = np.sqrt(counts[used])[:, None]
            hidden = shares @ (np.stack([np.bincount(owner, v[bucket], len(used)) for v in vectors], 1) / scale)
            raw = hidden @ output + bias
            likely = np.exp(raw - raw.max(1, keepdims=True))
            likely /= likely.sum(1, keepdims=True)
            wrong = (likely - np.eye(2)[labels[rows]]) / len(rows)
            to_words = shares.T @ (wrong @ output.T) / scale
            output -= rate * hidden.T @ wrong
            bias -= rate * wrong.sum(0)
            for k in range(size):
                step = np.bincount(bucket, to_words[owner, k], BUCKETS)
                speed[k] += step ** 2
                vectors[k] -= 0.1 * step / np.sqrt(speed[k])
    return Model((output[:, 1] - output[:, 0]) @ vectors, float(bias[1] - bias[0]))


def fit_on_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int,
                  train: Callable[[pa.Array, np.ndarray], object]) -> tuple[np.ndarray, float]:
    """Weights and bias that ``train`` finds on at most ``rows`` labelled documents.

    They are picked by a hash of doc_id; null labels don't count. One task trains on
    them, whose size is bounded, so the texts never reach the driver.
    """
    picked = (labels.where(F.col(label).isNotNull()).groupBy(F.col("doc_id").cast("long").alias("doc_id"))
              .agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    sample = texts_of(docs).join(F.broadcast(picked), "doc_id").repartition(1).sortWithinPartitions("doc_id", "text")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [pa.RecordBatch.from_pylist([], SAMPLE), *batches]
        texts, found = (pa.concat_arrays([x.column(c) for x in held]) for c in ("text", "label"))
        model = train(texts, found.to_numpy().astype(np.int64))
        yield pa.RecordBatch.from_pydict({"weights": [model.weights.tobytes()], "bias": [model.bias]})

    found = sample.select("text", "label").mapInArrow(learn, "weights binary, bias double").first()
    if not found:
        model = train(pa.array([], pa.string()), np.empty(0, np.int64))
        return model.weights, model.bias
    return np.frombuffer(found["weights"]), found["bias"]


def score_documents(docs: DataFrame, model) -> DataFrame:
    """doc_id and the model's score of every document; null texts count as empty, repeated rows are kept."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(shared.value.scores(batch.column("text")))], ["doc_id", "score"])

    return texts_of(docs).mapInArrow(score, "doc_id long, score double")


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model:
    """A model from at most ``sample_rows`` of the rows of ``labels`` (doc_id, quality)."""
    return Model(*fit_on_sample(docs, labels, "quality", sample_rows, train))


def good_documents(docs: DataFrame, model: Model, least: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores ``least`` or more, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = shared.value.scores(batch.column("text").fill_null(""))
            yield batch.filter(pa.array(scores >= least))

    return docs.mapInArrow(keep, docs.schema)
