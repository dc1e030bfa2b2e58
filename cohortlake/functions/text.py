"""Column expressions that clean landed text.

Every function here returns a built-in Spark ``Column`` so that cleaning stays
inside whole-stage code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that a landed text cell uses to say "no value", after trimming spaces.
MISSING_TOKENS = ("", "?")

# Tokens that the stacked lookup uses for a missing cell (pandas stringifies
# NULL as "None" or "<NA>").
LOOKUP_NULL_TOKENS = ("", "None", "<NA>")


def as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 only; tabs and other space stay."""
    return F.trim(as_column(c))


def strip_all_space(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind, tabs included."""
    return F.regexp_replace(as_column(c), r"^\s+|\s+$", "")


def null_if_in(c: str | Column, tokens: Iterable[str]) -> Column:
    """NULL when the value is one of ``tokens``; otherwise the value itself."""
    col = as_column(c)
    return F.when(~col.isin(list(tokens)), col)


def clean_text(c: str | Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """Trim spaces, then turn a missing-value token into NULL."""
    return null_if_in(trim_spaces(c), tokens)


def strip_range_brackets(c: str | Column) -> Column:
    """Drop one leading ``[`` and one trailing ``)``: ``[70-80)`` becomes ``70-80``."""
    col = as_column(c)
    opened = F.when(col.startswith("["), col.substr(F.lit(2), F.length(col))).otherwise(col)
    return F.when(opened.endswith(")"), opened.substr(F.lit(1), F.length(opened) - 1)).otherwise(opened)


def restrict_to(c: str | Column, allowed: Iterable[str]) -> Column:
    """Keep the value when it is listed; NULL otherwise (the row stays)."""
    col = as_column(c)
    return F.when(col.isin(list(allowed)), col)


def parse_int(c: str | Column) -> Column:
    """Parse integer text strictly: an optional sign and ASCII digits within int range.

    White space around the number is ignored. Anything else (``3.0``, ``five``,
    ``2147483648``, empty text) becomes NULL instead of failing the job.
    Spark's string-to-int ``try_cast`` has exactly these rules and runs in
    generated code without a regular expression.
    """
    return as_column(c).try_cast("int")


def is_all_digits(c: str | Column) -> Column:
    """True when the text is one or more ASCII digits and nothing else."""
    return as_column(c).rlike(r"^[0-9]+$")
