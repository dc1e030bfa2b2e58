"""Approximate aggregates: distinct counts, quantiles, heavy hitters, sampling.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
the Greenwald-Khanna summary behind ``percentile_approx``; both merge partial
sketches map-side, so their shuffle is a few kilobytes per partition whatever
the data size. Sampling hashes a key instead of drawing per partition, so the
same rows are chosen however the input is split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ estimate.
DISTINCT_RSD = 0.01

# percentile_approx accuracy; the rank error is at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000

# Resolution of hash-based sampling: a fraction is kept to within 1e-6.
_SAMPLE_BUCKETS = 1_000_000


def approx_distinct(c: str | Column, rsd: float = DISTINCT_RSD) -> Column:
    return F.approx_count_distinct(c, rsd)


def approx_quantiles(df: DataFrame, col: str, probs: Sequence[float], accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One row, one array: the approximate ``probs`` quantiles of ``col``."""
    return df.agg(F.percentile_approx(col, list(probs), accuracy).alias("q"))


def heavy_hitters(df: DataFrame, col: str, min_share: float, out: str = "cases") -> DataFrame:
    """Values of ``col`` carrying at least ``min_share`` of all rows, with their counts.

    Counting is a grouped count that combines map-side, so each partition ships
    one row per distinct value. The total is the sum of the same counts.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(out))
    total = counts.select(F.sum(out).cast("double")).scalar()
    return counts.where(F.col(col).isNotNull() & (F.col(out) >= min_share * total))


def in_hash_sample(key: Sequence[str], fraction: float, seed: int) -> Column:
    """True for a ``fraction`` of the keys, decided by their seeded hash."""
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in key]), F.lit(_SAMPLE_BUCKETS))
    return h < round(fraction * _SAMPLE_BUCKETS)


def hash_sample(df: DataFrame, key: Sequence[str], fraction: float, seed: int) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by a seeded hash of ``key``."""
    return df.where(in_hash_sample(key, fraction, seed))
