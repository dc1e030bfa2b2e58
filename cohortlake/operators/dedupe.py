"""Deduplication: keep one row per key, chosen by an explicit order.

The operators with an order are written as ``row_number() == 1`` over a window keyed on
``keys``. Catalyst turns that filter into a window group limit that runs in
two steps: each input partition first keeps only its best row per key
(before the shuffle), then the best of those candidates is kept after it. A
key repeated in millions of rows (a hot key) therefore sends at most one row
per input partition across the network instead of landing whole in one task.

Where rows of a key are copies of each other, no order is needed, and only
rows that may have a copy are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlake.operators.joins import fits_broadcast
from cohortlake.sources.store import materialize

_RANK = "__rank"

# Most repeated keys whose hashes are sent to every task.
MAX_REPEATED_KEYS = 4_000_000


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).filter(F.col(_RANK) == 1).drop(_RANK)


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` tuple.

    When rows tie on the whole order tuple they must be equal in every column
    (copies of one line), so the result is fully determined.
    """
    return _pick(df, keys, [F.col(c).desc_nulls_last() for c in order_by])


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the row with the smallest ``order_by`` tuple (earliest in source order)."""
    return _pick(df, keys, [F.col(c).asc_nulls_last() for c in order_by])


def without_copies(df: DataFrame, keys: Sequence[str], max_repeated: int = MAX_REPEATED_KEYS) -> DataFrame:
    """One row per key, of rows that are copies of each other if they share one.

    Hashes of the keys tell which rows may have a copy; all others stay where
    they are. With more than ``max_repeated`` such hashes every row is shuffled.
    """
    key = F.xxhash64(*keys)
    counts = df.select(key.alias("__repeated")).groupBy("__repeated").agg(F.count(F.lit(1)).alias("__rows"))
    repeated = materialize(counts.where("__rows > 1").select("__repeated"))
    if not fits_broadcast(repeated, max_repeated):
        return df.dropDuplicates(list(keys))
    repeated = F.broadcast(repeated)
    single = df.join(repeated, key == F.col("__repeated"), "left_anti")
    several = df.join(repeated, key == F.col("__repeated"), "left_semi")
    return single.unionAll(several.dropDuplicates(list(keys)))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """The distinct values of one column, NULL included as a value."""
    return df.select(col).distinct()
