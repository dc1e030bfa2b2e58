"""Aggregations: counts, conditional counts, rates and shares per group.

All of them are single ``groupBy().agg()`` plans, so Spark computes a partial
aggregate in each input partition before the shuffle and a hot group value
costs no more network than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def event_rate(event: Column) -> Column:
    """Share of rows where ``event`` holds, a NULL condition counting as not, in decimal
    arithmetic: the mean of a ``1.0``/``0.0`` indicator (5 decimal places, half up)."""
    return F.avg(F.when(F.coalesce(event, F.lit(False)), F.expr("1.0")).otherwise(F.expr("0.0")))


def rate_by(
    df: DataFrame,
    dims: Sequence[str | Column],
    event: Column,
    total: str = "total_cases",
    events: str = "readmitted_cases",
    rate: str = "readmission_rate",
) -> DataFrame:
    """Per group: rows, rows with ``event`` and their unrounded double ratio."""
    grouped = df.groupBy(*dims).agg(
        F.count(F.lit(1)).alias(total), F.count_if(event).cast("bigint").alias(events)
    )
    return grouped.withColumn(rate, F.col(events).cast("double") / F.col(total).cast("double"))


def rate_by_label(
    df: DataFrame, labels: DataFrame, key: str, label: str, out: str, event: Column, default: str = "Unknown"
) -> DataFrame:
    """``rate_by`` over the labels that ``labels``, unique on ``key``, gives to the rows' ``key``.

    Rows are counted per key first, so only one row per distinct key is
    joined, however many rows share it. Keys without a label count as
    ``default``.
    """
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("total_cases"), F.count_if(event).alias("readmitted_cases"))
    named = counted.join(labels.select(key, F.col(label).alias("__label")), key, "left")
    grouped = named.groupBy(F.coalesce("__label", F.lit(default)).alias(out)).agg(
        F.sum("total_cases").alias("total_cases"), F.sum("readmitted_cases").alias("readmitted_cases")
    )
    return grouped.withColumn("readmission_rate", F.col("readmitted_cases").cast("double") / F.col("total_cases"))


def rounded_percent(events: Column, total: Column, scale: int = 2) -> Column:
    """``100 * events / total`` in decimal arithmetic, rounded half up to ``scale`` places."""
    return F.round(F.expr("100.0") * events / total, scale)


def percent_by(
    df: DataFrame,
    dims: Sequence[str | Column],
    event: Column,
    total: str = "total_rows",
    events: str = "readmitted_rows",
    pct: str = "readmission_rate_pct",
    scale: int = 2,
) -> DataFrame:
    grouped = df.groupBy(*dims).agg(
        F.count(F.lit(1)).alias(total), F.count_if(event).cast("bigint").alias(events)
    )
    return grouped.withColumn(pct, rounded_percent(F.col(events), F.col(total), scale))


def share_of_total(counts: DataFrame, count_col: str, out: str) -> DataFrame:
    """Each group's count divided by the sum over all groups, as a double.

    The grand total is a scalar subquery over the (small) grouped result,
    evaluated once; no row is funnelled into a single partition.
    """
    grand = counts.select(F.sum(count_col).cast("double")).scalar()
    return counts.withColumn(out, F.col(count_col).cast("double") / grand)
