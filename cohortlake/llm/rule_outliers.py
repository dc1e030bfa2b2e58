"""Quality rules with an isolation forest over their statistics.

Two fixed rules reject very short and very repetitive texts. What they keep is
judged as a whole: an isolation forest splits the statistics at random, and a
document that few splits set apart from the sample is an outlier. How short a
mean path makes an outlier is calibrated on labelled documents.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.llm.quality_discriminant import COUNTS_SCHEMA
from cohortlake.llm.samples import bounded_sample
from cohortlake.llm.text_statistics import count_texts

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
PRIOR_WORDS = 50
TREES = 200
TREE_ROWS = 256
SCORE_DIGITS = 4
VERDICT_SCHEMA = f"{COUNTS_SCHEMA}, base_failed boolean, outlier double, kept boolean"


def base_failed(counts: pd.DataFrame) -> np.ndarray:
    words, repeated = counts["n_words"].to_numpy(), counts["n_repeat_words"].to_numpy()
    return (words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * words)


def rule_statistics(counts: pd.DataFrame) -> np.ndarray:
    """Symbols a word, share of capitals and word length, on a log scale.

    Each is taken as if ``PRIOR_WORDS`` ordinary words stood in the text as
    well, so that chance doesn't make outliers of short texts.
    """
    words = counts["n_words"].to_numpy(dtype=np.float64) + PRIOR_WORDS
    chars = counts["word_chars"].to_numpy(dtype=np.float64) + 5 * PRIOR_WORDS
    capitals = counts["n_upper"].to_numpy() + 0.125 * PRIOR_WORDS
    return np.column_stack([
        np.log1p(20 * counts["n_symbols"].to_numpy() / words),
        np.log1p(20 * capitals / chars),
        np.log(chars / words),
    ])


def _expected_path(rows: int) -> float:
    """Mean number of splits at which a random tree of so many rows tells one of them apart."""
    if rows < 2:
        return 0.0
    return 2 * float((1 / np.arange(1, rows)).sum()) - 2 * (rows - 1) / rows


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees in arrays: node ``i`` has children ``2i + 1`` and ``2i + 2``."""

    features: np.ndarray
    cuts: np.ndarray
    depths: np.ndarray
    scale: float

    @classmethod
    def fit(cls, rows: np.ndarray, trees: int = TREES, tree_rows: int = TREE_ROWS, seed: int = 7) -> IsolationForest:
        random = np.random.default_rng(seed)
        size = min(tree_rows, len(rows))
        levels = max(1, int(np.ceil(np.log2(max(size, 2)))))
        shape = (trees, 2 ** (levels + 1) - 1)
        features, cuts, depths = np.full(shape, -1), np.zeros(shape), np.zeros(shape)
        for tree in range(trees):
            grown = [(0, 0, rows[random.choice(len(rows), size, replace=False)])]
            while grown:
                node, depth, part = grown.pop()
                low, high = (part.min(axis=0), part.max(axis=0)) if len(part) else (np.zeros(1), np.zeros(1))
                usable = np.flatnonzero(high > low)
                if depth == levels or not len(usable):
                    depths[tree, node] = depth + _expected_path(len(part))
                    continue
                at = random.choice(usable)
                cut = random.uniform(low[at], high[at])
                features[tree, node], cuts[tree, node] = at, cut
                right = part[:, at] > cut
                grown += [(2 * node + 1, depth + 1, part[~right]), (2 * node + 2, depth + 1, part[right])]
        return cls(features, cuts, depths, max(_expected_path(size), 1.0))

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """From 0 to 1: near 1 for rows that few splits isolate, 0.5 and less for ordinary ones."""
        trees, each = np.arange(len(self.features)), np.arange(len(rows))[:, None]
        at = np.zeros((len(rows), len(trees)), dtype=np.int64)
        while True:
            feature = self.features[trees, at]
            if (feature < 0).all():
                return 2.0 ** (-self.depths[trees, at].mean(axis=1) / self.scale)
            right = rows[each, feature] > self.cuts[trees, at]
            at = np.where(feature < 0, at, 2 * at + 1 + right)


@dataclass(frozen=True)
class RuleModel:
    """``forest`` is None if there was nothing to learn from; then only the fixed rules reject."""

    forest: IsolationForest | None
    threshold: float

    def judge(self, texts: pd.Series) -> pd.DataFrame:
        counts = count_texts(texts)
        failed = base_failed(counts)
        outlier = self.forest.scores(rule_statistics(counts)) if self.forest and len(counts) else np.zeros(len(counts))
        return counts.assign(base_failed=failed, outlier=outlier, kept=~failed & (outlier <= self.threshold))


def calibrated_threshold(
    scores: np.ndarray, good: np.ndarray, max_good_lost: float, rows: np.ndarray | None = None
) -> float:
    """The score above which a row is rejected: most bad rows caught with few good ones lost.

    Of all thresholds that lose at most ``max_good_lost`` of the good rows,
    takes the one with the largest share of bad rows caught less good rows lost.
    Rejects nothing without rows of both classes. ``rows`` says how many rows
    each score stands for, one unless given.
    """
    if good.all() or not good.any():
        return 1.0
    rows = np.ones(len(scores)) if rows is None else rows
    cuts, at = np.unique(scores, return_inverse=True)
    lost, caught = (
        1 - np.cumsum(np.bincount(at[part], rows[part], len(cuts))) / rows[part].sum() for part in (good, ~good)
    )
    best = int(np.where(lost <= max_good_lost, caught - lost, -1.0).argmax())
    return float((cuts[best] + cuts[min(best + 1, len(cuts) - 1)]) / 2)


def fit_rule_model(documents: DataFrame, labels: DataFrame, max_good_lost: float = 0.005) -> RuleModel:
    """Grow the forest on ``documents`` (doc_id, text) and calibrate it on all ``labels`` (doc_id, quality).

    An isolation forest needs ``TREE_ROWS`` random documents for each tree;
    they are drawn from all. The threshold follows from every labelled
    document. Documents that the fixed rules reject are left out of both.
    """

    @F.pandas_udf(COUNTS_SCHEMA)
    def counts(texts: pd.Series) -> pd.DataFrame:
        return count_texts(texts)

    drawn = bounded_sample(documents.select("doc_id", "text"), TREES * TREE_ROWS, "doc_id")
    grown_on = drawn.select(counts("text").alias("counts")).select("counts.*").toPandas()
    grown_on = grown_on[~base_failed(grown_on)]
    if len(grown_on) < 2:
        return RuleModel(None, 1.0)
    forest = IsolationForest.fit(rule_statistics(grown_on))

    @F.pandas_udf("double")
    def outlier(texts: pd.Series) -> pd.Series:
        judged = RuleModel(forest, 1.0).judge(texts)
        return judged["outlier"].round(SCORE_DIGITS).where(~judged["base_failed"])

    known = labels.select("doc_id", F.col("quality").alias("label")).where("doc_id IS NOT NULL AND quality IS NOT NULL")
    scored = documents.select("doc_id", outlier("text").alias("score")).join(known, "doc_id")
    # Rounded scores are few, however many documents have labels.
    found = scored.groupBy("score", (F.col("label") == 1).alias("good")).agg(F.count(F.lit(1)).alias("rows")).toPandas()
    found = found[found["score"].notna()]
    good = found["good"].to_numpy(dtype=bool)
    return RuleModel(forest, calibrated_threshold(found["score"].to_numpy(), good, max_good_lost, found["rows"].to_numpy()))


def judged_by(model: RuleModel) -> Callable[[Column | str], Column]:
    """A function of a text column that gives a struct of all counts and the verdict; null counts as empty."""

    @F.pandas_udf(VERDICT_SCHEMA)
    def judge(texts: pd.Series) -> pd.DataFrame:
        return model.judge(texts)

    return judge
