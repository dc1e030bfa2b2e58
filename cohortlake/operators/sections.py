"""Splitting a stacked table whose sections are divided by header lines.

Row order carries meaning in a stacked table, so every operator here works on
an explicit ordinal column instead of trusting the order rows are read in.

``tag_sections`` is a forward fill of the latest header over the ordinal. A
single window ordered over the whole table would run in one task, so the fill
is done in two passes:

1. Rows are grouped into blocks of ``block_size`` consecutive ordinals and the
   header marker is forward-filled inside each block (one window partition per
   block, spread over all tasks).
2. The last marker of each block forms a table with one row per block; each
   block takes the marker carried from the nearest earlier block that has one.
   That table grows with the number of blocks, not rows.
3. Each row's section is its in-block marker, else the carried marker, else
   the initial section.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_SIZE = 1 << 20


def tag_sections(
    df: DataFrame,
    ordinal: str,
    marker: Column,
    initial: str,
    out: str = "section",
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Add ``out``: the value of ``marker`` on the latest row at or before each row,
    by ``ordinal``; ``initial`` before the first marked row.
    """
    block = F.floor(F.col(ordinal) / F.lit(block_size)).cast("long")
    marked = df.withColumn("__marker", marker).withColumn("__block", block)

    in_block = (
        Window.partitionBy("__block")
        .orderBy(F.col(ordinal))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled = marked.withColumn("__local", F.last("__marker", ignorenulls=True).over(in_block))

    # One row per block: its last marker, if it has any, and from that the marker carried in from earlier blocks.
    marked_at = F.when(F.col("__marker").isNotNull(), F.col(ordinal))
    blocks = marked.groupBy("__block").agg(F.max_by("__marker", marked_at).alias("__block_last"))
    earlier = Window.orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select(
        "__block", F.last("__block_last", ignorenulls=True).over(earlier).alias("__carried")
    )

    return (
        filled.join(carried, "__block", "left")
        .withColumn(out, F.coalesce("__local", "__carried", F.lit(initial)))
        .drop("__marker", "__block", "__local", "__carried")
    )


def header_marker(id_col: Column, label_col: Column, headers: Mapping[str, str], header_label: str) -> Column:
    """The section a header row opens, or NULL for any other row.

    A header is a row whose id is one of ``headers`` and whose label is exactly
    ``header_label``.
    """
    expr = None
    for name, section in headers.items():
        cond = (id_col == name) & (label_col == header_label)
        expr = F.when(cond, section) if expr is None else expr.when(cond, section)
    return expr


def drop_blank_rows(df: DataFrame, cols, tokens) -> DataFrame:
    """Drop rows where every one of ``cols`` is NULL or one of ``tokens``."""
    blank = None
    for c in cols:
        b = F.coalesce(F.col(c).isin(list(tokens)), F.lit(True))
        blank = b if blank is None else blank & b
    return df if blank is None else df.filter(~blank)


def parse_lookup_rows(df: DataFrame, id_col: str, label_col: str, null_labels) -> DataFrame:
    """Keep rows whose id is all ASCII digits within int range; parse it into ``id``.

    Labels listed in ``null_labels`` become NULL; the label is returned as ``description``.
    """
    return df.filter(F.col(id_col).rlike(r"^[0-9]+$")).withColumns(
        {
            "id": F.col(id_col).try_cast("int"),
            "description": F.when(~F.col(label_col).isin(list(null_labels)), F.col(label_col)),
        }
    ).filter(F.col("id").isNotNull())


def split_sections(df: DataFrame, section_col: str, sections: Mapping[str, tuple[str, str]]) -> dict[str, DataFrame]:
    """One DataFrame per section: ``{section: (id_name, label_name)}`` renames ``id`` and ``description``."""
    out = {}
    for section, (id_name, label_name) in sections.items():
        out[section] = df.filter(F.col(section_col) == section).select(
            F.col("id").alias(id_name), F.col("description").alias(label_name)
        )
    return out
