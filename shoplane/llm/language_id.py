"""Language identification in two steps: the language family, then the language within it.

Linear support vector machines decide one against one: first between
families, then between the close languages of the winning family only.  They
see hashed byte n-grams of the whole text.

Fitting uses about ``sample_per_language`` different texts of each of the
``languages`` most frequent languages, chosen by a hash of the text, and never
more than their product; predictions cover every row.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplane.llm.linear_models import fit_svm, sigmoid, with_intercept
from shoplane.llm.ngrams import batch_vectors

#: Families of languages that are easily taken for one another; others form one family of their own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "is", "af"),
    "romance": ("fr", "es", "pt", "it", "ca", "ro", "gl"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
}
GRAMS = (1, 2, 3)
BITS = 11

UNDETERMINED = "und"


def family_of(lang: str, families: dict[str, tuple[str, ...]] = FAMILIES) -> str:
    return next((name for name, langs in families.items() if lang in langs), "other")


class Duels:
    """One linear machine for each pair of classes; the class with most wins is chosen, ties by total margin."""

    def __init__(self, x: np.ndarray, labels: np.ndarray):
        self.classes = sorted(set(labels))
        self.pairs = list(combinations(range(len(self.classes)), 2))
        rows = [(labels == self.classes[a]) | (labels == self.classes[b]) for a, b in self.pairs]
        fits = [fit_svm(x[r], np.where(labels[r] == self.classes[a], 1.0, -1.0)) for r, (a, b) in zip(rows, self.pairs, strict=True)]
        self.weights = np.array(fits).T

    def decide(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the winning class and a confidence from 0 to 1 for each row."""
        if not self.pairs:
            return np.zeros(len(x), int), np.ones(len(x))
        margins = with_intercept(x) @ self.weights
        points = np.zeros((len(x), len(self.classes)))
        weakest = np.full(points.shape, np.inf)
        for k, (a, b) in enumerate(self.pairs):
            for c, m in ((a, margins[:, k]), (b, -margins[:, k])):
                points[:, c] += (m > 0) + 1e-3 * np.tanh(m)
                weakest[:, c] = np.minimum(weakest[:, c], m)
        best = points.argmax(1)
        return best, sigmoid(3 * weakest[np.arange(len(x)), best])


class LanguageModel:
    def __init__(self, x: np.ndarray, langs: np.ndarray, families: dict[str, tuple[str, ...]] = FAMILIES):
        kin = np.array([family_of(x, families) for x in langs], object)
        self.families = Duels(x, kin)
        self.within = [Duels(x[kin == name], langs[kin == name]) for name in self.families.classes]

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        family, sure = self.families.decide(x)
        langs, score = np.empty(len(x), object), np.zeros(len(x))
        for i, duels in enumerate(self.within):
            rows = np.flatnonzero(family == i)
            if len(rows):
                best, also = duels.decide(x[rows])
                langs[rows], score[rows] = np.array(duels.classes, object)[best], sure[rows] * also
        return langs, score


def fit_language_model(df: DataFrame, text_col: str = "text", lang_col: str = "lang", sample_per_language: int = 600, languages: int = 50) -> LanguageModel | None:
    """Fit on the rows of ``df`` with a text and a language; None when there are none."""
    known = df.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).where("text is not null and lang is not null")
    counts = known.groupBy("lang").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "lang").limit(languages)
    counts = {r["lang"]: r["n"] for r in counts.collect()}
    if not counts:
        return None
    steps = 1 << 20
    share = F.element_at(F.create_map(*(F.lit(v) for k, n in counts.items() for v in (k, int(steps * min(1.0, sample_per_language / n))))), F.col("lang"))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, x, _, _ in batch_vectors(batch.column(0), GRAMS, BITS):
                yield pa.record_batch([pa.array([v.tobytes() for v in x], pa.binary()), *batch.slice(first, end - first).columns[1:]], ["x", "lang", "hash"])

    # All copies of a text have its hash: they are chosen together, and one of them is kept.
    hashed = known.withColumn("hash", F.xxhash64("text"))
    chosen = hashed.where(F.pmod("hash", F.lit(steps)) < share).dropDuplicates(["lang", "hash"])
    most = sample_per_language * len(counts)
    rows = chosen.mapInArrow(vectors, "x binary, lang string, hash bigint").orderBy("hash", "lang").limit(most).toArrow()
    x = np.frombuffer(b"".join(rows["x"].to_pylist()), np.float32).reshape(-1, 1 << BITS)
    return LanguageModel(x, np.array(rows["lang"].to_pylist(), object)) if len(x) else None


def identify_languages(df: DataFrame, model: LanguageModel | None, keep: list[str], text_col: str = "text") -> DataFrame:
    """Predict ``lang_pred`` and ``score`` for every row, with the columns ``keep`` beside them.

    Texts that are null or have no letter, and all texts when there is no
    model, get ``und`` with score 0.
    """
    has_letter: Column = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_columns - 2
            for first, end, x, _, _ in batch_vectors(batch.column(n), GRAMS, BITS):
                langs, score = model.predict(x) if model else (np.full(len(x), None), np.zeros(len(x)))
                part = batch.slice(first, end - first)
                yield pa.record_batch([*part.columns[:n], part.column(n + 1), pa.array(langs, pa.string()), pa.array(score, pa.float64())], out.names)

    inputs = df.select(*keep, F.col(text_col).alias("_text"), has_letter.alias("_letter"))
    out = df.select(*keep).schema.add("_letter", "boolean").add("lang_pred", "string").add("score", "double")
    sure = F.col("_letter") & F.col("lang_pred").isNotNull()
    found = inputs.mapInArrow(predict, out)
    return found.select(*keep, F.when(sure, F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"), F.when(sure, F.col("score")).otherwise(0.0).alias("score"))
