"""Daily releases: each day's deliveries go to users, but for those with too many faulty lines.

A delivery is what landed of one file on one UTC day. What a release changed
is worked out from the encounters that it touched: an encounter counts from
its first published day, and its outcome moves when a later version replaces
it. So one pass gives the state after every day, however many there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlake.functions import outcomes
from cohortlake.operators.joins import maybe_broadcast
from cohortlake.plans import silver

# The largest share of a delivery's lines that the silver filters may reject.
MAX_REJECTED = 0.015
_DAY_MICROS = 86_400_000_000


def landing_day() -> Column:
    """The UTC day on which a line landed."""
    days = F.floor(F.unix_micros("landed_at") / F.lit(_DAY_MICROS)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def judged_deliveries(raw: DataFrame, max_rejected: float = MAX_REJECTED) -> DataFrame:
    """Every delivery: source_file, day, lines (copies count once) and whether it is held back."""
    lines = silver.clean_encounter_lines(raw).groupBy("source_file", landing_day().alias("day"), "line_no").agg(
        F.max(silver.reject_reason().isNotNull().cast("int")).alias("rejected")
    )
    counted = lines.groupBy("source_file", "day").agg(F.count(F.lit(1)).alias("lines"), F.sum("rejected").alias("rejected"))
    return counted.select("source_file", "day", "lines", (F.col("rejected") > F.lit(max_rejected) * F.col("lines")).alias("held"))


def lines_of(raw: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The raw lines that belong to ``deliveries``."""
    keys = maybe_broadcast(deliveries.select(F.col("source_file").alias("file"), "day"))
    ours = (F.col("source_file") == F.col("file")) & (landing_day() == F.col("day"))
    return raw.join(keys, ours, "left_semi")


def daily_states(published: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per day with lines: its deliveries, and the published encounters after it."""
    version = F.struct(*silver.LINEAGE, outcomes.readmitted_30d().cast("int").alias("readmitted"))
    last_of_day = (
        silver.passing_lines(published)
        .groupBy("encounter_id", landing_day().alias("day"))
        .agg(F.max(version)["readmitted"].alias("readmitted"))
    )
    before = F.lag("readmitted").over(Window.partitionBy("encounter_id").orderBy("day"))
    changes = (
        last_of_day.select("day", before.isNull().cast("int").alias("new"), (F.col("readmitted") - F.coalesce(before, F.lit(0))).alias("moved"))
        .groupBy("day")
        .agg(F.sum("new").alias("new"), F.sum("moved").alias("moved"))
    )
    days = deliveries.groupBy("day").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if("held").alias("held"),
        F.sum(F.when(F.col("held"), F.col("lines")).otherwise(0)).alias("held_lines"),
    )
    so_far = Window.partitionBy(F.lit(0)).orderBy("day")  # one row per day
    encounters = F.coalesce(F.sum("new").over(so_far), F.lit(0)).alias("encounters")
    readmitted = F.coalesce(F.sum("moved").over(so_far), F.lit(0)).alias("readmitted_cases")
    states = days.join(changes, "day", "left").select("day", "deliveries", "held", "held_lines", encounters, readmitted)
    return states.withColumn("readmission_rate", F.try_divide(F.col("readmitted_cases").cast("double"), F.col("encounters").cast("double")))


# Check SQL (DuckDB dialect) over the landed tables: the state after each day, from all versions up to it.
DAILY_RELEASES_SQL = f"""
WITH lines AS (
  SELECT *, DATE '1970-01-01' + CAST(floor(epoch_us(landed_at) / {_DAY_MICROS}) AS INTEGER) AS day
  FROM ({silver.CLEANED_LINES_SQL}) QUALIFY row_number() OVER (PARTITION BY source_file, line_no) = 1),
deliveries AS (
  SELECT source_file, day, count(*) AS lines, count(reason) > CAST({MAX_REJECTED} AS DOUBLE) * count(*) AS held
  FROM lines GROUP BY ALL),
days AS (
  SELECT CAST(day AS DATE) AS day, count(*) AS deliveries, count(*) FILTER (WHERE held) AS held,
         CAST(coalesce(sum(lines) FILTER (WHERE held), 0) AS BIGINT) AS held_lines
  FROM deliveries GROUP BY ALL),
states AS (
  SELECT d.day AS as_of, l.readmitted
  FROM days d JOIN lines l ON l.day <= d.day JOIN deliveries v ON v.source_file = l.source_file AND v.day = l.day AND NOT v.held
  WHERE l.reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY d.day, l.encounter_id ORDER BY l.landed_at DESC, l.source_file DESC, l.line_no DESC) = 1)
SELECT d.*, count(as_of) AS encounters, count(*) FILTER (WHERE readmitted = '<30') AS readmitted_cases,
       CAST(count(*) FILTER (WHERE readmitted = '<30') AS DOUBLE) / nullif(count(as_of), 0) AS readmission_rate
FROM days d LEFT JOIN states ON as_of = d.day GROUP BY ALL
"""
