"""Sums over what each row holds: a value per distinct key, joined to the rows' key frequencies.

Rows come with a map from key to number of occurrences. The frequencies are
stored once, so that row numbers stay as they are if an executor is lost.
Values of the most frequent keys are broadcast, a bounded number of short
keys. Only the other, rarer keys are shuffled to meet their values.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.sources.store import checkpoint_root

#: Keys broadcast with their values: 26 MB of text at most.
FREQUENT_KEYS = 100_000
FREQUENT_KEY_BYTES = 256

_DICTIONARY_BYTES = 32 << 20


def stored(rows: DataFrame) -> DataFrame:
    """Write rows to a new place in the shared folder, and read them back."""
    path = f"{checkpoint_root(rows.sparkSession).rstrip('/')}/frequencies-{uuid.uuid4()}"
    # Keys repeat from row to row, so each file lists them once, however many there are.
    rows.write.option("parquet.dictionary.page.size", _DICTIONARY_BYTES).parquet(path)
    return rows.sparkSession.read.parquet(path)


def stored_frequencies(rows: DataFrame) -> DataFrame:
    """Store rows with a map column ``frequencies``, each with a number ``row``."""
    return stored(rows.withColumn("row", F.monotonically_increasing_id()))


def key_counts(rows: DataFrame) -> DataFrame:
    """Each key of the rows: key, n_rows that hold it, n of its occurrences."""
    entries = rows.select(F.explode("frequencies").alias("key", "times"))
    return entries.groupBy("key").agg(F.count("*").alias("n_rows"), F.sum("times").alias("n"))


def _most_frequent(values: DataFrame) -> DataFrame:
    """The short keys that most rows hold, ``FREQUENT_KEYS`` at most."""
    level = F.floor(4 * F.log2("n_rows"))
    short = values.where(F.octet_length(F.col("key").cast("string")) <= FREQUENT_KEY_BYTES)
    levels = short.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()  # some 200 rows at most
    so_far = accumulate(row["count"] for row in levels)
    lowest = [row["level"] for row, keys in zip(levels, so_far) if keys <= FREQUENT_KEYS][-1:]
    return short.where(level >= lowest[0]) if lowest else short.limit(0)


def summed_values(rows: DataFrame, values: DataFrame, columns: Sequence[str]) -> DataFrame:
    """For each row, the sums of ``columns`` of ``values`` over all occurrences of its keys.

    ``values`` holds each key once, with its n_rows. Rows without keys have sums of zero.
    """
    frequent = F.broadcast(_most_frequent(values).select("key", *columns))
    entries = rows.select("row", F.explode("frequencies").alias("key", "times"))
    products = [F.sum(F.col("times") * F.col(c)).alias(c) for c in columns]
    known = entries.join(frequent, "key").groupBy("row").agg(*products)
    rare = entries.join(frequent, "key", "left_anti").join(values, "key").groupBy("row").agg(*products)
    sums = known.unionByName(rare).groupBy("row").agg(*(F.sum(c).alias(c) for c in columns))
    return rows.drop("frequencies").join(sums, "row", "left").drop("row").na.fill(0, list(columns))
