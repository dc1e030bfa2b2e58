"""Readmission outcome vocabulary and the event predicates built on it.

The outcome is an input label of each encounter; it is never derived from
dates. Two definitions of "readmitted" are in use: within 30 days (the gold
tables and the dashboard) and at any time (the diagnosis-count analysis).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlake.functions.text import as_column

# The three valid outcome labels, in the order the labels sort as text.
WITHIN_30_DAYS = "<30"
AFTER_30_DAYS = ">30"
NOT_READMITTED = "NO"
OUTCOMES = (WITHIN_30_DAYS, AFTER_30_DAYS, NOT_READMITTED)

# Length-of-stay buckets as inclusive day ranges; any other stay, a stay of 0
# days included, falls in the default bucket.
LOS_BUCKETS = (("1-3 days", 1, 3), ("4-7 days", 4, 7))
LOS_DEFAULT_BUCKET = "8+ days"
LOS_ORDER = ("1-3 days", "4-7 days", "8+ days")


def readmitted_30d(c: str | Column = "readmitted") -> Column:
    """Event: readmitted within 30 days. A NULL outcome is not an event."""
    return F.coalesce(as_column(c) == WITHIN_30_DAYS, F.lit(False))


def readmitted_any(c: str | Column = "readmitted") -> Column:
    """Event: readmitted at any time, within or after 30 days."""
    return F.coalesce(as_column(c).isin(WITHIN_30_DAYS, AFTER_30_DAYS), F.lit(False))


def bucketize(c: str | Column, ranges=LOS_BUCKETS, default: str = LOS_DEFAULT_BUCKET) -> Column:
    """Label a number by the first inclusive range holding it, else ``default``."""
    col = as_column(c)
    expr = None
    for label, lo, hi in ranges:
        cond = col.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default) if expr is not None else F.lit(default)


def los_bucket(c: str | Column = "time_in_hospital") -> Column:
    return bucketize(c)
