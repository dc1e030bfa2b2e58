"""Row filters. Written as plain predicates so Catalyst can push them toward the scan."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def require_not_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    cond = None
    for c in cols:
        p = F.col(c).isNotNull()
        cond = p if cond is None else cond & p
    return df if cond is None else df.filter(cond)


def require_lower_bound(df: DataFrame, col: str, bound, inclusive: bool = True) -> DataFrame:
    """Keep rows with ``col >= bound`` (or ``>``); NULL fails."""
    c = F.col(col)
    return df.filter(c >= bound if inclusive else c > bound)


def keep_values(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    return df.filter(F.col(col).isin(list(values)))


def keep_range(df: DataFrame, col: str, lo=None, hi=None) -> DataFrame:
    """Inclusive range filter; a bound of None is open."""
    c = F.col(col)
    if lo is not None:
        df = df.filter(c >= lo)
    if hi is not None:
        df = df.filter(c <= hi)
    return df


def exclude_values(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    """Drop rows whose value is listed; a NULL value is kept."""
    c = F.col(col)
    return df.filter(c.isNull() | ~c.isin(list(values)))
