"""A text quality classifier learned from positives and unlabelled texts only.

Trusted good texts are the positives; any other text of the corpus counts as
unlabelled, a mixture of good and bad.  The share of good texts in that mixture
is estimated, and a linear model minimises the non-negative unbiased risk.
Its score is the probability that a text is good.

Fitting uses at most ``sample_rows`` different texts of each kind, chosen by a
hash of the text; scores cover every row and whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplane.llm.linear_models import estimate_prior, fit_positive_unlabelled, sigmoid, with_intercept
from shoplane.llm.ngrams import batch_vectors
from shoplane.llm.text_arrays import word_hashes, words

GRAMS = (1, 2, 3)
BITS = 10
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>!=_~^{}[]\\@", np.uint8))


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    prior: float

    def score(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(with_intercept(x) @ self.weights)


def _measures(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Shares per text, each from 0 to 1: symbols, capitals, digits, line breaks, and words that occurred before."""
    size = np.maximum(np.diff(offsets), 1)

    def share(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(mask)])[offsets]) / size

    starts, ends, at = words(data, offsets)
    owner = np.repeat(np.arange(len(at) - 1), np.diff(at))
    hashed = word_hashes(data, starts, ends) ^ (owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    distinct = np.bincount(owner[np.unique(hashed, return_index=True)[1]], minlength=len(size)) if len(owner) else np.zeros(len(size))
    count = np.diff(at)
    repeated = np.where(count > 0, 1 - distinct / np.maximum(count, 1), 0)
    capitals = (data >= 65) & (data <= 90)
    digits = (data >= 48) & (data <= 57)
    return np.stack([share(_SYMBOLS[data]), share(capitals), share(digits), share(data == 10), repeated, np.minimum(count, 50) / 50], 1).astype(np.float32)


def _features(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray]]:
    for first, end, x, data, offsets in batch_vectors(texts, GRAMS, BITS):
        yield first, end, np.hstack([x, _measures(data, offsets)])


def _sample(texts: DataFrame, rows: int) -> np.ndarray:
    """Feature vectors of at most ``rows`` different texts of the one text column."""
    steps, n = 1 << 20, texts.count()

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, x in _features(batch.column(0)):
                yield pa.record_batch([pa.array([v.tobytes() for v in x], pa.binary()), batch.column(1).slice(first, end - first)], ["x", "hash"])

    text = F.coalesce(texts.columns[0], F.lit(""))
    hashed = texts.select(text.alias("text"), F.xxhash64(text).alias("hash"))
    # All copies of a text have its hash: they are chosen together, and one of them is kept.
    chosen = hashed.where(F.pmod("hash", F.lit(steps)) < int(steps * min(1.0, rows / max(n, 1)))).dropDuplicates(["hash"])
    found = chosen.mapInArrow(vectors, "x binary, hash bigint").orderBy("hash").limit(rows).toArrow()
    if not found.num_rows:
        return np.empty((0, 1), np.float32)
    x = np.frombuffer(b"".join(found["x"].to_pylist()), np.float32).reshape(found.num_rows, -1)
    return x[np.random.default_rng(7).permutation(len(x))]


def fit_quality_model(positive: DataFrame, unlabelled: DataFrame, text_col: str = "text", sample_rows: int = 4000) -> QualityModel | None:
    """Fit on the texts of two tables; None when either is empty."""
    p, u = _sample(positive.select(text_col), sample_rows), _sample(unlabelled.select(text_col), sample_rows)
    if not len(p) or not len(u):
        return None
    prior = estimate_prior(p, u)
    return QualityModel(fit_positive_unlabelled(p, u, prior), prior)


def score_quality(df: DataFrame, model: QualityModel | None, keep: list[str], text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) to the columns ``keep`` of every row.

    A null text is scored as an empty one.  Without a model every score is 0.5.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_columns - 1
            for first, end, x in _features(batch.column(n)):
                scores = model.score(x) if model else np.full(len(x), 0.5)
                yield pa.record_batch([*batch.slice(first, end - first).columns[:n], pa.array(scores, pa.float64())], out.names)

    out = df.select(*keep).schema.add("score", "double")
    return df.select(*keep, F.col(text_col).alias("_text")).mapInArrow(score, out)
