"""A quality score from a regularised quadratic discriminant over text statistics.

Each class has a normal density over the transformed statistics of its texts.
Its covariance is shrunk towards the covariance within classes, and that
towards its diagonal, so a class with few rows still has a stable inverse.
The Cholesky factors are kept with the model; a score takes one Mahalanobis
distance per class, and the difference of the two log densities.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.llm.samples import bounded_sample
from cohortlake.llm.text_statistics import COUNTS, count_texts, transformed

COUNTS_SCHEMA = ", ".join(f"{name} long" for name in COUNTS)


@dataclass(frozen=True)
class QualityDiscriminant:
    """Mean, inverse Cholesky factor and log weight of class 0 and class 1; ``prior`` if one is missing."""

    means: np.ndarray
    inverse_factors: np.ndarray
    log_weights: np.ndarray
    prior: float | None = None

    @classmethod
    def fit(cls, rows: np.ndarray, good: np.ndarray, shrinkage: float) -> QualityDiscriminant:
        classes = [rows[~good], rows[good]]
        if min(map(len, classes)) < 2:
            return cls(np.empty(0), np.empty(0), np.empty(0), float(good.mean()) if len(good) else 0.5)
        own = [np.cov(part, rowvar=False, bias=True) for part in classes]
        within = sum(cov * len(part) for cov, part in zip(own, classes, strict=True)) / len(rows)
        target = (1 - shrinkage) * within + shrinkage * np.diag(np.diag(within)) + 1e-6 * np.eye(len(within))
        factors = [np.linalg.cholesky((1 - shrinkage) * cov + shrinkage * target) for cov in own]
        weights = [np.log(len(p) / len(rows)) - np.log(np.diag(f)).sum() for p, f in zip(classes, factors, strict=True)]
        return cls(np.array([p.mean(axis=0) for p in classes]), np.linalg.inv(factors), np.array(weights))

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row."""
        if self.prior is not None:
            return np.full(len(rows), self.prior)
        density = [
            w - 0.5 * (((rows - mean) @ inverse.T) ** 2).sum(axis=1)
            for mean, inverse, w in zip(self.means, self.inverse_factors, self.log_weights, strict=True)
        ]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def labelled_counts(documents: DataFrame, labels: DataFrame, label: str, sample_rows: int) -> pd.DataFrame:
    """Text counts and label of about ``sample_rows`` labelled documents at most; null labels are left out."""
    known = labels.select("doc_id", F.col(label).alias("label")).where("doc_id IS NOT NULL AND label IS NOT NULL")
    picked = F.broadcast(bounded_sample(known, sample_rows, "doc_id"))

    @F.pandas_udf(COUNTS_SCHEMA)
    def counts(texts: pd.Series) -> pd.DataFrame:
        return count_texts(texts)

    rows = documents.select("doc_id", "text").join(picked, "doc_id")
    return rows.select("label", counts("text").alias("counts")).select("label", "counts.*").toPandas()


def fit_quality_discriminant(
    documents: DataFrame, labels: DataFrame, sample_rows: int = 20_000, shrinkage: float = 0.3
) -> QualityDiscriminant:
    """Fit on ``documents`` (doc_id, text) with ``labels`` (doc_id, quality: 1 good, 0 bad).

    Reads about ``sample_rows`` labelled rows at most. If a class has fewer
    than two rows, every score is the share of good rows, or 0.5 without rows.
    """
    rows = labelled_counts(documents, labels, "quality", sample_rows)
    return QualityDiscriminant.fit(transformed(rows), rows["label"].to_numpy() == 1, shrinkage)


def quality_of(model: QualityDiscriminant) -> Callable[[Column | str], Column]:
    """A function of a text column that gives a score from 0 to 1; null counts as an empty text."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(transformed(count_texts(texts))))

    return score
