"""Quality scores from hashed subword vectors, in the manner of fastText.

A document is the average of the learned vectors of its words, its word pairs and its
character n-grams (of four bytes), followed by a softmax over the two labels. The vectors are
trained by stochastic gradient descent, one document at a time. Since the output is linear in
the average, a fitted model needs only one number per bucket to score a text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.llm.labelled import labelled_texts
from hirescope.llm.words import Texts, mix, split_words, text_slices

BUCKET_BITS = 16
GRAM_BYTES = 4
THRESHOLD = 0.7
_REPEATED = np.uint64(1)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def features(texts: Texts) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Words, word pairs and n-grams, each as (buckets, first, end): text i has buckets[first[i]:end[i]]."""
    words = split_words(texts)
    first, end = words.bounds[:-1], words.bounds[1:]
    left, right = words.hashes[:-1], words.hashes[1:]
    # All pairs of a word with itself share one bucket, so that repetition as such can be learned.
    pairs = mix(np.where(left == right, _REPEATED, left * np.uint64(3) + right))
    data = np.append(texts.data, np.zeros(GRAM_BYTES, np.uint8))
    grams = np.ndarray((len(texts.data),), dtype=f"<u{GRAM_BYTES}", buffer=data, strides=(1,)).astype(np.uint64)
    starts, ends = texts.offsets[:-1], texts.offsets[1:]
    return [
        (_bucket(words.hashes), first, end),
        (_bucket(pairs), np.minimum(first, len(pairs)), np.minimum(np.maximum(first, end - 1), len(pairs))),
        (_bucket(grams * np.uint64(0x9E3779B97F4A7C15)), starts, np.maximum(starts, ends - GRAM_BYTES + 1)),
    ]


@dataclass
class QualityModel:
    """The log odds of label 1 are bias + the mean of `weights` over a text's features."""

    weights: np.ndarray
    bias: float

    def score(self, texts: Texts) -> np.ndarray:
        total, count = np.zeros(len(texts)), np.zeros(len(texts))
        for buckets, first, end in features(texts):
            sums = np.concatenate([[0.0], np.cumsum(self.weights[buckets])])
            total += sums[end] - sums[first]
            count += end - first
        return 1 / (1 + np.exp(-np.clip(self.bias + total / np.maximum(count, 1), -500, 500)))


def train(rows: list[tuple[int, np.ndarray, np.ndarray]], dimensions: int = 8, epochs: int = 12, rate: float = 4.0) -> QualityModel:
    """Fit on (label, distinct buckets, share of each bucket); without rows every score is 0.5."""
    random = np.random.default_rng(0)
    vectors = random.normal(0, 0.5 / dimensions, (1 << BUCKET_BITS, dimensions)).astype(np.float32)
    output, bias = np.zeros((dimensions, 2), np.float32), np.zeros(2, np.float32)
    output[:, 1] = random.normal(0, 1, dimensions)
    output[:, 0] = -output[:, 1]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in random.permutation(len(rows)):
            label, buckets, shares = rows[i]
            average = shares @ vectors[buckets]
            scores = average @ output + bias
            error = np.exp(scores - scores.max())
            error /= error.sum()
            error[label] -= 1
            to_vectors = output @ error
            output -= 0.1 * step * np.outer(average, error)
            bias -= 0.01 * step * error
            vectors[buckets] -= (step * shares)[:, None] * to_vectors
    if not rows:
        return QualityModel(np.zeros(1 << BUCKET_BITS), 0.0)
    return QualityModel((vectors @ (output[:, 1] - output[:, 0])).astype(np.float64), float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, rows_per_class: int = 1500) -> QualityModel:
    """Learn labels.quality from a bounded sample; texts are reduced to buckets before they reach the driver."""

    def reduce_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for texts in text_slices(batch.column(1)):
                parts = features(texts)
                for i in range(len(texts)):
                    buckets, counts = np.unique(np.concatenate([b[f[i] : e[i]] for b, f, e in parts]), return_counts=True)
                    found.append((buckets.astype(np.int32), (counts / max(counts.sum(), 1)).astype(np.float32)))
            columns = [batch.column(0), pa.array([b for b, _ in found], pa.list_(pa.int32())), pa.array([s for _, s in found], pa.list_(pa.float32()))]
            yield pa.RecordBatch.from_arrays(columns, ["label", "buckets", "shares"])

    sample = labelled_texts(docs, labels, "quality", rows_per_class)
    table = sample.mapInArrow(reduce_texts, "label int, buckets array<int>, shares array<float>").toArrow()
    columns = [[x.values.to_numpy() for x in table.column(i)] for i in (1, 2)]
    return train(sorted(zip(table.column(0).to_pylist(), *columns, strict=True), key=lambda row: (row[0], row[1].tobytes())))


def scorer(model: QualityModel) -> Callable[[str], Column]:
    """A function of a text column: the probability of label 1. Null texts count as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(model.score(part) for part in text_slices(texts))]))

    return score
