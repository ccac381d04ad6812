"""Toxic passages by maximum-scoring segments of token log-odds.

Tokens are words and their first four to seven letters, so that the inflected forms of a
slur count together.  Every token has a score: the log-odds of meeting it in toxic rather
than other text, with a Dirichlet prior that pulls rare tokens towards zero, less a fixed
toll that makes ordinary text score below zero.  A linear-time scan finds all disjoint segments
whose score cannot be improved by growing or shrinking them.  The best segment of
harmless text follows an extreme-value (Gumbel) distribution that grows with the
logarithm of the length, so a segment's score converts to the number of segments as
strong that harmless text of that length would hold by chance.  The document's score
combines these numbers over its significant segments and is 0.5 where the training
documents separate best.

The model is fitted on a bounded sample of labelled documents; scoring runs over whole
texts inside Spark tasks and moves no text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labelled documents read for the fit, taken in the order of a hash of their ids.
MAX_TRAINING_DOCS = 8_000
TOKEN = re.compile(r"[^\W\d_]+")
STEM_LENGTHS = (4, 5, 6, 7)
EULER_GAMMA = 0.5772156649015329
ZEROS = (0.0,) * (1 + len(STEM_LENGTHS))


def tokens_of(word: str) -> list[str]:
    """The word and its stems."""
    return [word, *[word[:k] for k in STEM_LENGTHS if k < len(word)]]


@dataclass(frozen=True)
class ToxicityModel:
    """Token scores and the extreme-value law of the best segment in harmless text."""

    scores: dict[str, float]  # log-odds less the toll, of tokens that speak for toxicity
    toll: float               # cost of every other token
    rate: float               # decay of the chance of high segment scores
    log_k: float              # log of expected chance segments per token at score 0
    cut: float                # surprise at which a document counts as toxic

    def segments(self, text: str | None) -> tuple[list[tuple[int, int, float]], int]:
        """Best disjoint segments as (first word, end word, score), and the word count.

        Every occurrence of a word scores by the word's strongest token.
        """
        words = TOKEN.findall((text or "").lower())
        scores = {w: s for w in set(words) if (s := max(map(self.scores.get, tokens_of(w), ZEROS))) > 0}
        hits = [(i, scores[w]) for i, w in enumerate(words) if w in scores] if scores else []
        return _maximal_segments(hits, self.toll), len(words)

    def surprise(self, text: str | None) -> float:
        """Evidence of toxicity: summed log improbability of the document's significant segments."""
        found, n = self.segments(text)
        level = self.log_k + math.log(max(n, 1))
        return sum(x for x in (self.rate * s - level for _, _, s in found) if x > 0)

    def probability(self, text: str | None) -> float:
        """Score between 0 and 1; text without a significant segment stays near 0."""
        return 1.0 / (1.0 + math.exp(min(700.0, 2.0 * (self.cut - self.surprise(text)))))


def _maximal_segments(hits: list[tuple[int, float]], toll: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments; tokens between hits cost ``toll`` each.

    Keeps candidate segments with the running total before (left) and after (right)
    them.  A new hit merges with earlier candidates as long as that raises the score.
    Each candidate is pushed and merged once, so the time is linear in the hits.
    """
    stack: list[tuple[int, int, float, float, int]] = []  # start, end, left, right, nearest lower left
    total, last = 0.0, 0
    for position, score in hits:
        total -= toll * (position - last)
        last = position + 1
        start, left, right = position, total, total + score
        while True:
            j = len(stack) - 1
            while j >= 0 and stack[j][2] >= left:
                j = stack[j][4]
            if j < 0 or stack[j][3] >= right:
                break
            start, left = stack[j][0], stack[j][2]
            del stack[j:]
        stack.append((start, last, left, right, j))
        total = right
    return [(a, b, right - left) for a, b, left, right, _ in stack]


def token_scores(rows: list[tuple[str, int]], toll: float = 0.05, deviations: float = 2.0,
                 min_odds: float = 3.0, prior: float = 0.5) -> dict[str, float]:
    """Scores of the tokens that speak for toxicity.

    A token's log-odds compare the texts that hold it, as one text may repeat a word many
    times.  ``prior`` is the Dirichlet prior's pseudo-count for presence and for absence.
    The score is the lower end of the log-odds' credible interval (``deviations``
    standard deviations down), so that chance finds in few texts weigh little; tokens whose
    log-odds stay below ``min_odds`` are ordinary words and have none.  Neither has a shortest stem
    that finds no more toxic texts than one of its longer forms, as it would only add false alarms.
    """
    seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
    for text, label in rows:
        seen[label].update({t for w in set(TOKEN.findall(text.lower())) for t in tokens_of(w)})
    sizes = Counter(y for _, y in rows)
    own_words = {w for text, label in rows if label for w in TOKEN.findall(text.lower())}
    longer: dict[str, int] = {}
    for token, y in seen[1].items():
        if len(token) > STEM_LENGTHS[0]:
            stem = token[:STEM_LENGTHS[0]]
            longer[stem] = max(y, longer.get(stem, 0))
    scores = {}
    for token, y in seen[1].items():
        if token not in own_words and y == longer.get(token):
            continue
        z = seen[0][token]
        cells = y + prior, sizes[1] - y + prior, z + prior, sizes[0] - z + prior
        odds = math.log(cells[0] / cells[1]) - math.log(cells[2] / cells[3])
        low = odds - deviations * math.sqrt(sum(1 / c for c in cells)) - toll
        if odds >= min_odds and low > 0:
            scores[token] = low
    return scores


def fit(rows: Iterable[tuple[str | None, int]], toll: float = 0.05) -> ToxicityModel:
    """Fit a model on (text, 1 if toxic) rows.  Without both labels it finds nothing toxic.

    Repeated texts count once.  The extreme-value law and the cut are set on texts that
    did not take part in their token scores: each half is judged by the other half's.
    """
    rows = list(dict.fromkeys((t or "", int(y)) for t, y in rows))
    if len({y for _, y in rows}) < 2:
        return ToxicityModel({}, toll, 1.0, 0.0, 1.0)
    halves = rows[::2], rows[1::2]
    judges = [ToxicityModel(token_scores(h, toll), toll, 1.0, 0.0, 1.0) for h in halves[::-1]]
    best = []
    for half, judge in zip(halves, judges):
        for text, label in half:
            if not label:
                found, n = judge.segments(text)
                best.append((max((s for _, _, s in found), default=0.0), math.log(max(n, 1))))
    law = _gumbel(np.array(best))
    judges = [ToxicityModel(j.scores, toll, *law, 1.0) for j in judges]
    evidence = np.array([j.surprise(t) for h, j in zip(halves, judges) for t, _ in h])
    cut = _best_cut(evidence, np.array([y for h in halves for _, y in h]))
    return ToxicityModel(token_scores(rows, toll), toll, *law, cut)


def _gumbel(best: np.ndarray) -> tuple[float, float]:
    """Rate and log K of the best harmless segment, by moments after removing log length.

    The spread has a floor, as most harmless texts hold no segment at all.
    """
    spread = max(float(best[:, 0].std()), 0.5)
    rate = math.pi / (spread * math.sqrt(6.0))
    return rate, rate * float(best[:, 0].mean()) - EULER_GAMMA - float(best[:, 1].mean())


def _best_cut(evidence: np.ndarray, labels: np.ndarray) -> float:
    """The cut with the fewest errors on the training rows, midway between its neighbours."""
    order = np.argsort(evidence, kind="stable")
    x, y = evidence[order], labels[order]
    missed = np.concatenate([[0], np.cumsum(y)])
    alarms = np.concatenate([[0], np.cumsum(1 - y)])
    errors = missed + (alarms[-1] - alarms)
    inner = np.flatnonzero(x[1:] > x[:-1]) + 1
    if not len(inner):
        return float(x[-1]) + 1.0
    i = inner[np.argmin(errors[inner])]
    return max(float(x[i - 1] + x[i]) / 2, 0.05)


def training_rows(documents: DataFrame, labels: DataFrame, label: str,
                  max_docs: int = MAX_TRAINING_DOCS) -> list[tuple[str | None, int]]:
    """At most ``max_docs`` labelled texts, the same ones on every run.

    Rows without an id or a label are left out.  One job reads the documents, whatever their number.
    """
    known = labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).cast("int").alias("_label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "_label").limit(max_docs)
    return [(r[0], r[1]) for r in documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("text", "_label").collect()]


def with_toxicity(documents: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """Add the toxicity score of every whole text.  Null and empty texts score near 0."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = shared.value
        for texts in batches:
            yield pd.Series([own.probability(t) for t in texts], dtype="float64")

    return documents.withColumn(column, F.pandas_udf(score, "double")(F.col("text")))
