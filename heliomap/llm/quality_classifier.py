"""Supervised subword embeddings for text quality.

Words, their character n-grams and immediate repeats of a word are hashed into a table of
learned vectors.  A document is the mean of its vectors, and a softmax layer turns the mean
into the probability of good quality.  Both layers are trained by stochastic gradient
descent on a bounded sample of labelled documents.

The output layer is linear, so after training every vector collapses to one number, and
scoring a text looks up one number per feature.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_TRAINING_DOCS = 6_000
BUCKETS = 1 << 17
DIMENSIONS = 12
NGRAMS = (2, 3, 4)
BLOCK_CHARS = 1 << 20
REPEAT = BUCKETS  # the last row: a word that repeats its predecessor
_MIX = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(64, 0x100000001B3, np.uint64))


def _blocks(text: str) -> Iterator[str]:
    """The text in blocks of about a million characters, cut at white space."""
    start = 0
    while start < len(text):
        end = min(start + BLOCK_CHARS, len(text))
        while end < len(text) and not text[end].isspace():
            end += 1
        yield text[start:end]
        start = end


def features(text: str) -> np.ndarray:
    """Buckets of all words, character n-grams and word repeats of a text, repeats included.

    White space counts as one character at either end of an n-gram, never inside.
    """
    chars = np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    space = (chars <= 32) | (chars == 160)
    chars[space] = 32
    parts = []
    for n in NGRAMS:
        size = len(chars) - n + 1
        if size > 0:
            inside = ~space[1:size + 1] if n > 2 else ~(space[:size] & space[1:])
            for i in range(2, n - 1):
                inside &= ~space[i:size + i]
            code = sum(chars[i:size + i] * _POWERS[i] for i in range(n)) + np.uint64(n)
            parts.append(code[inside])
    letters = np.flatnonzero(~space)
    if len(letters):
        first = np.flatnonzero(np.diff(letters, prepend=-1) > 1)
        place = np.arange(len(letters)) - np.repeat(first, np.diff(first, append=len(letters)))
        words = np.add.reduceat(chars[letters] * _POWERS[place % 64] * (place + 1).astype(np.uint64), first)
        parts.append(words)
        repeats = int((words[1:] == words[:-1]).sum())
    else:
        repeats = 0
    codes = np.concatenate([p * _MIX for p in parts]) if parts else np.zeros(0, np.uint64)
    buckets = (codes >> np.uint64(64 - 17)).astype(np.int64)
    return np.concatenate([buckets, np.full(repeats * len(NGRAMS), REPEAT, np.int64)])


@dataclass(frozen=True)
class QualityModel:
    """One number per feature bucket, and the bias: together the log-odds of label 1."""

    values: np.ndarray
    bias: float

    def probability(self, text: str | None) -> float:
        """Probability of label 1; a text without words has the bias alone."""
        total, n = 0.0, 0
        for block in _blocks(text or ""):
            found = self.values[features(block)]
            total += float(found.sum(dtype=np.float64))
            n += len(found)
        return float(1 / (1 + np.exp(-np.clip(self.bias + total / max(n, 1), -50, 50))))


def fit(rows: Iterable[tuple[str | None, int]], epochs: int = 5, rate: float = 0.5, seed: int = 1) -> QualityModel:
    """Train on (text, label 0 or 1) rows.  Without rows every text scores one half."""
    random, examples = np.random.default_rng(seed), []
    for text, label in rows:
        counts = sum((np.bincount(features(b), minlength=BUCKETS + 1) for b in _blocks(text or "")), np.zeros(BUCKETS + 1, np.int64))
        ids = np.flatnonzero(counts)
        examples.append((ids, counts[ids] / max(counts.sum(), 1), int(label)))
    vectors = random.normal(0, 0.1, (BUCKETS + 1, DIMENSIONS))
    output, bias = random.normal(0, 0.1, (2, DIMENSIONS)), np.zeros(2)
    steps, step = epochs * len(examples), 0
    for _ in range(epochs):
        for i in random.permutation(len(examples)):
            ids, share, label = examples[i]
            now = rate * (1 - step / steps)
            mean = share @ vectors[ids]
            scores = output @ mean + bias
            error = np.exp(scores - scores.max())
            error /= error.sum()
            error[label] -= 1
            # Shares are tiny in long texts, so each vector steps by its share relative to the root mean square.
            scale = share / max(float(np.sqrt(share @ share)), 1e-12)
            back = error @ output
            output -= now * np.outer(error, mean)
            bias -= now * 0.1 * error
            vectors[ids] -= now * np.outer(scale, back)
            step += 1
    direction = output[1] - output[0]
    return QualityModel((vectors @ direction).astype(np.float32), float(bias[1] - bias[0]))


def with_quality(documents: DataFrame, model: QualityModel, column: str = "quality") -> DataFrame:
    """Add the probability of good quality of every whole text; null counts as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = shared.value
        for texts in batches:
            yield pd.Series([own.probability(t) for t in texts], dtype="float64")

    return documents.withColumn(column, F.pandas_udf(score, "double")(F.col("text")))
