"""Shifts in the values of the raw columns from one landing month to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlake.operators.dedupe import without_copies
from cohortlake.sources.schemas import LINE_KEY, RAW_ENCOUNTERS
from cohortlake.sources.store import materialize

# Columns that name a row or its landing; their values differ from month to month by nature.
IDENTIFYING_COLUMNS = ("encounter_id", "patient_nbr", *LINE_KEY, "landed_at")
WATCHED_COLUMNS = tuple(c for c in RAW_ENCOUNTERS.names if c not in IDENTIFYING_COLUMNS)

_DAY_MICROS = 86_400_000_000


def monthly_value_drift(raw: DataFrame) -> DataFrame:
    """Per raw column and landing month: values never seen before, and the distance to the month before.

    The distance is half the summed difference of the values' shares, from 0
    (equal shares) to 1 (no value in common). A value that only the earlier
    month has adds its whole share there, which is 1 less the shares of the
    values found again; so one ordered look back per value is enough.
    """
    utc_day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("landed_at") / _DAY_MICROS).cast("int"))
    lines = without_copies(raw, LINE_KEY).withColumn("month", F.trunc(utc_day, "month"))
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in WATCHED_COLUMNS]
    counted = materialize(
        lines.select("month", F.inline(F.array(*cells)))
        .groupBy("column_name", "value", "month")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    # One row per calendar month, small enough for every task. Each line has one value in any column.
    in_time = Window.partitionBy().orderBy("month")
    months = (
        counted.where(F.col("column_name") == WATCHED_COLUMNS[0])
        .groupBy("month")
        .agg(F.sum("rows").alias("lines"))
        .withColumn("month_before", F.lag("month").over(in_time))
        .withColumn("lines_before", F.lag("lines").over(in_time))
    )
    of_value = Window.partitionBy("column_name", "value").orderBy("month")
    seen = counted.withColumn("last_seen", F.lag("month").over(of_value)).withColumn(
        "last_rows", F.lag("rows").over(of_value)
    )
    share = F.col("rows") / F.col("lines")
    before = F.when(F.col("last_seen") == F.col("month_before"), F.col("last_rows") / F.col("lines_before")).otherwise(0.0)
    return (
        seen.join(F.broadcast(months.where("month_before IS NOT NULL")), "month")
        .groupBy("month", "column_name", "lines")
        .agg(
            F.count_if(F.col("last_seen").isNull()).alias("new_values"),
            ((F.sum(F.abs(share - before)) + 1 - F.sum(before)) / 2).alias("drift"),
        )
        .select("month", "column_name", "lines", "new_values", "drift")
    )


# Check SQL (DuckDB dialect) over the landed tables.

MONTHLY_VALUE_DRIFT_SQL = f"""
WITH l AS (
  SELECT CAST(date_trunc('month', landed_at AT TIME ZONE 'UTC') AS DATE) AS month, {", ".join(WATCHED_COLUMNS)}
  FROM (SELECT DISTINCT * FROM raw_encounters)),
m AS (SELECT month, count(*) AS lines, lag(month) OVER (ORDER BY month) AS prior FROM l GROUP BY month),
v AS (
  SELECT month, cell.name AS column_name, cell.value AS value, count(*) AS n
  FROM (SELECT month, unnest([{", ".join(f"{{'name': '{c}', 'value': CAST({c} AS VARCHAR)}}" for c in WATCHED_COLUMNS)}]) AS cell FROM l)
  GROUP BY ALL),
first_seen AS (SELECT column_name, value, min(month) AS month FROM v GROUP BY ALL),
both_months AS (
  SELECT m.month, v.column_name, v.value, v.n / m.lines AS share FROM m JOIN v ON v.month = m.month WHERE m.prior IS NOT NULL
  UNION ALL
  SELECT m.month, v.column_name, v.value, -v.n / p.lines FROM m JOIN m p ON p.month = m.prior JOIN v ON v.month = m.prior),
d AS (
  SELECT month, column_name, sum(abs(difference)) / 2 AS drift
  FROM (SELECT month, column_name, value, sum(share) AS difference FROM both_months GROUP BY ALL) GROUP BY ALL)
SELECT d.month, d.column_name, m.lines,
       (SELECT count(*) FROM first_seen f WHERE f.month = d.month AND f.column_name = d.column_name) AS new_values, d.drift
FROM d JOIN m ON m.month = d.month
"""
