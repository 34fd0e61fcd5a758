"""Score the quality of texts with a regularised quadratic discriminant.

A text is reduced to a few statistics of its characters, words and lines, each put on a
scale on which good texts are spread evenly.  Good and poor labelled texts get a mean and
a covariance of these statistics each; the covariance is shrunk towards the variances
within both classes, so that few labels, or texts all alike in something, do not make a
class too narrow.  Its Cholesky factor
is kept, and a text's score compares the two densities at its statistics: half the
difference of squared Mahalanobis distances, plus what the factors' determinants and the
shares of the labels add.

Null texts count as empty; empty texts are scored like any other.  Labels without a text
and null labels are left out, repeated ones count each time.  If labels of one kind or
both are missing, every score is 0.5.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# How far the covariance of a class moves towards the variances within both classes.
SHRINKAGE = 0.3

_BYTE = np.arange(256)
_LOWER = (_BYTE >= 97) & (_BYTE <= 122) | (_BYTE >= 128)
_UPPER = (_BYTE >= 65) & (_BYTE <= 90)
_DIGIT = (_BYTE >= 48) & (_BYTE <= 57)
_SPACE = np.isin(_BYTE, [32, *range(9, 14)])
_STOPS = np.isin(_BYTE, list(b".,;:'\"-()?"))
_KINDS = np.stack([_LOWER, _UPPER, _DIGIT, _SPACE, _STOPS], axis=1).astype(np.float64)

STATISTICS = [
    "length", "word_length", "upper_share", "digit_share", "symbol_share", "stop_share", "odd_ends",
    "entropy", "new_words", "new_pairs", "top_word", "new_lines", "line_length",
]


def statistics(text: str | None) -> list[float]:
    """The statistics named in ``STATISTICS``; shares are on a log scale, where rare things differ most."""
    data = (text or "").encode()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    size = max(1, len(data))
    lower, upper, digit, space, stops = counts @ _KINDS
    letters = max(1.0, lower + upper)
    words = data.split()
    n = max(1, len(words))
    lines = [line for line in data.split(b"\n") if line]
    used = counts[counts > 0] / size
    plain_ends = sum(_PLAIN_END[w[-1]] for w in words)
    shares = [
        upper / letters, digit / size, (len(data) - lower - upper - digit - space - stops) / size, stops / size, 1 - plain_ends / n,
    ]
    log_n = np.log(n + 1.0)
    return [
        np.log(size), np.log((len(data) - space) / n + 1), *np.log(np.array(shares) + 0.002),
        -(used * np.log(used)).sum(), np.log(len(set(words)) + 1) / log_n, np.log(len(set(zip(words, words[1:]))) + 2) / log_n,
        np.log(max(Counter(words).values(), default=0) / n + 0.01), np.log((len(set(lines)) + 1) / (len(lines) + 1)),
        np.log(size / (len(lines) + 1)),
    ]


_PLAIN_END = (_LOWER | _UPPER | _DIGIT | np.isin(_BYTE, list(b".,"))).tolist()


def measure(text: str = "text") -> Column:
    """The statistics of each text."""

    @F.arrow_udf("array<double>")
    def of_texts(texts: pa.Array) -> pa.Array:
        return pa.array([statistics(t.as_py()) for t in texts], pa.list_(pa.float64()))

    return of_texts(F.col(text))


@dataclass(frozen=True)
class Discriminant:
    """Per class, poor before good: mean, inverse Cholesky factor, and log density at the mean plus log share."""

    means: tuple[np.ndarray, ...]
    whiten: tuple[np.ndarray, ...]
    heights: tuple[float, ...]


def _moments(labelled: DataFrame) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    """Per label: number of texts, mean and covariance of their statistics."""
    d = len(STATISTICS)

    def add_up(batches):
        sums = np.zeros((2, 1 + d + d * d))
        for batch in batches:
            x = batch.column("stats").flatten().to_numpy().reshape(-1, d)
            label = batch.column("label").to_numpy()
            for k in (0, 1):
                own = x[label == k]
                sums[k] += np.concatenate([[len(own)], own.sum(axis=0), (own.T @ own).ravel()])
        k, i = np.indices(sums.shape)
        yield pa.record_batch([k.ravel(), i.ravel(), sums.ravel()], names=["label", "i", "total"])

    sums = np.zeros((2, 1 + d + d * d))
    totals = labelled.mapInArrow(add_up, "label long, i long, total double").groupBy("label", "i").agg(F.sum("total").alias("total"))
    for row in totals.collect():  # a fixed number of sums
        sums[row["label"], row["i"]] = row["total"]
    found = {}
    for k, (n, *rest) in enumerate(sums):
        if n:
            mean = np.array(rest[:d]) / n
            found[k] = n, mean, np.array(rest[d:]).reshape(d, d) / n - np.outer(mean, mean)
    return found


def learn(labelled: DataFrame, shrinkage: float = SHRINKAGE) -> Discriminant | None:
    """Fit the discriminant to rows with ``stats`` and a ``label`` of 0 (poor) or 1 (good)."""
    moments = _moments(labelled.where(F.col("label").isin(0, 1)).select("stats", F.col("label").cast("long")))
    if len(moments) < 2:
        return None
    total = sum(n for n, _, _ in moments.values())
    within = sum(n * np.diag(cov) for n, _, cov in moments.values()) / total
    target = np.diag(shrinkage * within + 1e-9)
    means, whiten, heights = [], [], []
    for k in (0, 1):
        n, mean, cov = moments[k]
        factor = np.linalg.cholesky((1 - shrinkage) * cov + target)
        means.append(mean)
        whiten.append(np.linalg.inv(factor).T)
        heights.append(float(np.log(n / total) - np.log(np.diag(factor)).sum()))
    return Discriminant(tuple(means), tuple(whiten), tuple(heights))


def quality(model: Discriminant | None, stats: str = "stats") -> Column:
    """Probability, from 0 to 1, that a text with these statistics is good."""
    if model is None:
        return F.lit(0.5)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        x = column.flatten().to_numpy().reshape(-1, len(STATISTICS))
        poor, good = (
            height - 0.5 * np.square((x - mean) @ whiten).sum(axis=1)
            for mean, whiten, height in zip(model.means, model.whiten, model.heights)
        )
        return pa.array(1 / (1 + np.exp(np.clip(poor - good, -700, 700))))

    return score(F.col(stats))
