"""Table checks that return DataFrames, so results can be stored and asserted on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def row_count_scalar(df: DataFrame) -> Column:
    """The row count of ``df`` as a scalar subquery column, computed once."""
    return df.select(F.count(F.lit(1))).scalar()


def profile_schema(df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, name, Spark simple type name, and the row count."""
    spark = df.sparkSession
    meta = spark.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)],
        "position int, column_name string, data_type string",
    )
    return meta.withColumn("row_count", row_count_scalar(df))


def column_profile(df: DataFrame, missing_tokens: Sequence[str] = ("", "?")) -> DataFrame:
    """Per column: NULL rows, missing-token rows (text columns only) and exact distinct values.

    The table is unpivoted to (column, value) pairs and counted per pair, so
    every column is profiled in one pass and a value repeated in many rows is
    combined map-side before the shuffle. A table without rows has all its
    columns listed with zeros.
    """
    fields = df.schema.fields
    columns = df.sparkSession.createDataFrame(
        [(f.name, isinstance(f.dataType, StringType)) for f in fields], "column_name string, is_text boolean"
    )

    def as_text(f):
        c = F.col(f.name)
        if f.dataType.typeName() in ("timestamp", "timestamp_ntz"):
            # Instants as microseconds, so distinct instants stay distinct in any time zone.
            return F.unix_micros(c).cast("string")
        return c.cast("string")

    pairs = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f.name).alias("column_name"),
                        as_text(f).alias("value"),
                    )
                    for f in fields
                ]
            )
        ).alias("p")
    ).select("p.*")
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    missing = F.trim(F.col("value")).isin(list(missing_tokens))
    profile = per_value.groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_rows"),
        F.sum(F.when(missing, F.col("n")).otherwise(0)).alias("missing_rows"),
        F.count("value").alias("distinct_values"),
    )
    found = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("null_rows", "missing_rows", "distinct_values")}
    return columns.join(profile, "column_name", "left").select(
        "column_name",
        found["null_rows"].alias("null_rows"),
        F.when(F.col("is_text"), found["missing_rows"]).alias("missing_rows"),
        found["distinct_values"].alias("distinct_values"),
    )


def distinct_with_null(c: Column) -> Column:
    """Exact distinct count of ``c`` with NULL counted as one more value when present."""
    return F.count_distinct(c) + F.coalesce(F.max(c.isNull().cast("int")), F.lit(0))


def check_unique_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Row count beside distinct key count; a NULL key counts as one value."""
    key = F.struct(*keys) if len(keys) > 1 else F.col(keys[0])
    return df.agg(F.count(F.lit(1)).alias("rows"), distinct_with_null(key).alias("distinct_keys"))


def preview_table(df: DataFrame, max_rows: int = 5) -> DataFrame:
    """Up to ``max_rows`` rows with every column as text and a ``truncated`` flag.

    Only ``max_rows + 1`` rows are read; the flag says whether that extra row existed.
    """
    limited = df.limit(max_rows + 1).select(*[F.col(c).cast("string").alias(c) for c in df.columns])
    every = Window.partitionBy(F.lit(0))
    ordered = every.orderBy(F.monotonically_increasing_id())
    return (
        limited.withColumn("__rn", F.row_number().over(ordered))
        .withColumn("truncated", F.count(F.lit(1)).over(every) > max_rows)
        .filter(F.col("__rn") <= max_rows)
        .drop("__rn")
    )
