"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

Texts are cut into overlapping windows of WINDOW words, STRIDE apart; the last window ends with
the text. Every word enters as the sum of a learned word vector and the mean of the learned
vectors of its character trigrams (of bytes, after lower-casing), both hashed. Attention weighs
the states of both directions, and a document's score is that of its most toxic window.

Labels hold for documents, not windows. Every pass of the training therefore uses the window of
each toxic document that looks most toxic so far, the CLEAN_WINDOWS such windows of each clean
document, and random other clean windows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.llm.labelled import labelled_texts
from hirescope.llm.words import Texts, split_words, text_slices

WINDOW, STRIDE = 32, 16
INPUT, HIDDEN = 12, 8
BUCKETS = 1 << 14
CLEAN_WINDOWS = 4
THRESHOLD = 0.3
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Vocabulary:
    """Distinct words: a word bucket each, and trigram buckets grams[bounds[i]:bounds[i + 1]]."""

    words: np.ndarray
    grams: np.ndarray
    bounds: np.ndarray

    def pick(self, chosen: np.ndarray) -> Vocabulary:
        sizes = self.bounds[chosen + 1] - self.bounds[chosen]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        return Vocabulary(self.words[chosen], self.grams[_ranges(self.bounds[chosen], sizes)], bounds)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... for each range in turn."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes * _SPREAD >> np.uint64(50)).astype(np.int64)


def cut_windows(texts: Texts) -> tuple[Vocabulary, np.ndarray, np.ndarray]:
    """The distinct words, the windows as rows of word numbers (-1 after a short text), and each window's text."""
    words = split_words(texts)
    _, first, numbers = np.unique(words.hashes, return_index=True, return_inverse=True)
    starts, sizes = words.starts[first], words.ends[first] - words.starts[first]
    per_word = np.maximum(sizes - 2, 1)
    data = np.append(texts.data, np.zeros(4, np.uint8))
    fours = np.ndarray((len(texts.data),), dtype="<u4", buffer=data, strides=(1,))
    trigrams = fours[_ranges(starts, per_word)] & np.repeat(np.where(sizes == 1, 0xFF, np.where(sizes == 2, 0xFFFF, 0xFFFFFF)), per_word)
    vocabulary = Vocabulary(_bucket(words.hashes[first]), _bucket(trigrams.astype(np.uint64)), np.concatenate([[0], np.cumsum(per_word)]))

    lengths = np.diff(words.bounds)
    counts = np.maximum(-(-(lengths - WINDOW) // STRIDE), 0) + (lengths > 0)
    owners = np.repeat(np.arange(len(texts)), counts)
    offsets = np.minimum(_ranges(np.zeros_like(counts), counts) * STRIDE, np.maximum(lengths[owners] - WINDOW, 0))
    places = offsets[:, None] + np.arange(WINDOW)
    numbers = np.append(numbers, -1)
    inside = places < lengths[owners][:, None]
    return vocabulary, numbers[np.where(inside, places + words.bounds[owners][:, None], -1)], owners


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class ToxicityModel:
    """The network. For each direction d, gates hold update, reset and candidate columns side by side."""

    def __init__(self, seed: int = 0):
        random = np.random.default_rng(seed)
        make = lambda *shape, scale: random.normal(0, scale, shape).astype(np.float32)
        self.p = {
            "words": make(BUCKETS, INPUT, scale=0.1),
            "grams": make(BUCKETS, INPUT, scale=0.3),
            "input": make(2, INPUT, 3 * HIDDEN, scale=0.4),
            "gates": make(2, HIDDEN, 2 * HIDDEN, scale=0.3),
            "candidate": make(2, HIDDEN, HIDDEN, scale=0.3),
            "bias": np.zeros((2, 1, 3 * HIDDEN), np.float32),
            "attention": make(2 * HIDDEN, scale=0.3),
            "output": make(2 * HIDDEN, scale=0.5),
            "output_bias": np.zeros(1, np.float32),
        }
        self.squares = {k: np.full_like(v, 1e-3) for k, v in self.p.items()}

    def embed(self, vocabulary: Vocabulary) -> np.ndarray:
        """One row per distinct word, and a zero row for -1."""
        sizes = np.diff(vocabulary.bounds)
        grams = np.add.reduceat(self.p["grams"][vocabulary.grams], vocabulary.bounds[:-1]) / sizes[:, None]
        rows = self.p["words"][vocabulary.words] + grams
        return np.concatenate([rows, np.zeros((1, INPUT))]).astype(np.float32)

    def forward(self, embedded: np.ndarray, windows: np.ndarray, keep: bool = False) -> tuple[np.ndarray, dict]:
        """Log odds per window; with keep, also what the backward pass needs."""
        n, p, h = len(windows), self.p, HIDDEN
        by_step = np.ascontiguousarray(windows.T)
        real = (by_step >= 0).astype(np.float32)[:, :, None]
        states = np.empty((WINDOW, n, 2 * h), np.float32)
        kept = {"real": real, "steps": [[], []]}
        for d in (0, 1):
            entered = embedded @ p["input"][d] + p["bias"][d]
            state = np.zeros((n, h), np.float32)
            for t in range(WINDOW) if d == 0 else range(WINDOW - 1, -1, -1):
                x = entered[by_step[t]]
                gates = _sigmoid(x[:, : 2 * h] + state @ p["gates"][d])
                update, reset = gates[:, :h], gates[:, h:]
                candidate = np.tanh(x[:, 2 * h :] + (reset * state) @ p["candidate"][d])
                if keep:
                    kept["steps"][d].append((t, state, gates, candidate))
                state = (state + update * (candidate - state)) * real[t]
                states[t, :, d * h : (d + 1) * h] = state
        weights = states @ p["attention"]
        weights = np.exp(weights - weights.max(axis=0)) * real[:, :, 0]
        weights /= weights.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", weights, states)
        return pooled @ p["output"] + p["output_bias"], kept | {"states": states, "weights": weights, "pooled": pooled}

    def learn(self, vocabulary: Vocabulary, windows: np.ndarray, labels: np.ndarray, rate: float) -> None:
        """One step of stochastic gradient descent (with Adagrad's step sizes) on a batch of windows."""
        chosen, numbers = np.unique(windows, return_inverse=True)
        numbers = numbers.reshape(windows.shape)
        if chosen[0] < 0:
            chosen, numbers = chosen[1:], numbers - 1
        picked = vocabulary.pick(chosen)
        embedded, p, h = self.embed(picked), self.p, HIDDEN
        odds, kept = self.forward(embedded, numbers, keep=True)
        states, weights, real = kept["states"], kept["weights"], kept["real"]
        error = ((_sigmoid(odds) - labels) / len(labels)).astype(np.float32)
        grads = {k: np.zeros_like(v) for k, v in p.items() if k not in ("words", "grams")}
        grads["output"], grads["output_bias"] = error @ kept["pooled"], error.sum(keepdims=True)
        to_pooled = error[:, None] * p["output"]
        to_weights = np.einsum("nh,tnh->tn", to_pooled, states)
        to_scores = weights * (to_weights - (weights * to_weights).sum(axis=0))
        to_states = weights[:, :, None] * to_pooled + to_scores[:, :, None] * p["attention"]
        grads["attention"] = np.einsum("tn,tnh->h", to_scores, states)
        to_words = np.zeros((len(embedded), INPUT))
        for d in (0, 1):
            to_entered = np.zeros((WINDOW, len(windows), 3 * h), np.float32)
            carried = np.zeros((len(windows), h), np.float32)
            for t, before, gates, candidate in reversed(kept["steps"][d]):
                update, reset = gates[:, :h], gates[:, h:]
                to_state = (carried + to_states[t, :, d * h : (d + 1) * h]) * real[t]
                to_candidate = to_state * update * (1 - candidate**2)
                through = to_candidate @ p["candidate"][d].T
                to_gates = np.concatenate([to_state * (candidate - before), through * before], axis=1) * gates * (1 - gates)
                grads["candidate"][d] += (reset * before).T @ to_candidate
                grads["gates"][d] += before.T @ to_gates
                carried = to_state * (1 - update) + through * reset + to_gates @ p["gates"][d].T
                to_entered[t] = np.concatenate([to_gates, to_candidate], axis=1)
            flat, places = to_entered.reshape(-1, 3 * h), numbers.T.reshape(-1)
            by_word = _summed(flat, np.where(places < 0, len(chosen), places), len(embedded))
            grads["input"][d], grads["bias"][d] = embedded.T @ by_word, by_word.sum(axis=0)
            to_words += by_word @ p["input"][d].T
        to_words = to_words[:-1]
        sizes = np.diff(picked.bounds)
        grads["words"] = _summed(to_words, picked.words, BUCKETS)
        grads["grams"] = _summed(np.repeat(to_words / sizes[:, None], sizes, axis=0), picked.grams, BUCKETS)
        for name, grad in grads.items():
            self.squares[name] += grad**2
            p[name] -= (rate * grad / np.sqrt(self.squares[name])).astype(np.float32)

    def score(self, texts: Texts) -> np.ndarray:
        """The highest window probability of each text; 0 for texts without words."""
        vocabulary, windows, owners = cut_windows(texts)
        scores = np.zeros(len(texts))
        if len(windows):
            embedded = self.embed(vocabulary)
            for at in range(0, len(windows), 2048):
                odds, _ = self.forward(embedded, windows[at : at + 2048])
                np.maximum.at(scores, owners[at : at + 2048], _sigmoid(odds.astype(np.float64)))
        return scores


def _summed(rows: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    """Sum the rows that share a place."""
    return np.stack([np.bincount(places, rows[:, j], minlength=size) for j in range(rows.shape[1])], axis=1)


def log_odds(features: np.ndarray, texts: np.ndarray, is_toxic: np.ndarray, smoothing: float = 3.0) -> np.ndarray:
    """Per bucket, how much likelier toxic texts are to hold it than others; near 0 for rare buckets."""
    pairs = np.unique(texts.astype(np.int64) * BUCKETS + features)
    holds, buckets = pairs // BUCKETS, pairs % BUCKETS
    shares = [
        (np.bincount(buckets[is_toxic[holds] == c], minlength=BUCKETS) + smoothing) / ((is_toxic == c).sum() + 2 * smoothing)
        for c in (False, True)
    ]
    return np.log(shares[1] / shares[0])


def train(texts: pa.Array, labels: np.ndarray, passes: int = 6, batch: int = 128, rate: float = 0.05) -> ToxicityModel:
    """Fit on labelled texts, lower-cased; without words every score is 0."""
    model, random = ToxicityModel(), np.random.default_rng(1)
    if not len(texts):
        return model
    (whole,) = text_slices(texts, slice_bytes=1 << 40)
    vocabulary, windows, owners = cut_windows(whole)
    if not len(windows):
        return model
    is_toxic = labels == 1
    # The first coordinate of every vector starts as the bucket's log odds over whole documents.
    places = windows >= 0
    found, holders = windows[places], np.repeat(owners, places.sum(axis=1))
    found, holders = np.divmod(np.unique(found * len(texts) + holders), len(texts))
    model.p["words"][:, 0] = log_odds(vocabulary.words[found], holders, is_toxic)
    sizes = np.diff(vocabulary.bounds)[found]
    model.p["grams"][:, 0] = log_odds(vocabulary.pick(found).grams, np.repeat(holders, sizes), is_toxic)

    clean = np.flatnonzero(~is_toxic[owners])
    for turn in range(passes):
        embedded = model.embed(vocabulary)
        if turn == 0:
            odds = embedded[windows, 0].max(axis=1)
        else:
            odds = np.concatenate([model.forward(embedded, windows[at : at + 2048])[0] for at in range(0, len(windows), 2048)])
        order = np.lexsort((-odds, owners))
        standing = np.arange(len(order)) - np.searchsorted(owners[order], owners[order])
        worst = order[standing < np.where(is_toxic[owners[order]], 1, CLEAN_WINDOWS)]
        used = random.permutation(np.concatenate([worst, random.choice(clean, min(len(clean), len(texts)), replace=False)]))
        for at in range(0, len(used), batch):
            some = used[at : at + batch]
            model.learn(vocabulary, windows[some], is_toxic[owners[some]].astype(np.float32), rate)
    return model


def fit(docs: DataFrame, labels: DataFrame, rows_per_class: int = 1500) -> ToxicityModel:
    """Learn labels.toxic from a bounded sample of documents."""
    sample = labelled_texts(docs, labels, "toxic", rows_per_class).toArrow().sort_by([("label", "ascending"), ("text", "ascending")])
    return train(pc.utf8_lower(sample.column("text").combine_chunks()), sample.column("label").to_numpy())


def scorer(model: ToxicityModel) -> Callable[[str], Column]:
    """A function of a text column: the probability that it is toxic. Null texts count as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(model.score(part) for part in text_slices(pc.utf8_lower(texts)))]))

    return score
