"""Landing monitor: lines, files and encounters landed per UTC day, from the landing stream.

Distinct counts cannot be kept by a plain streaming aggregation, so each
micro-batch appends only what is new: its line counts per day, and the
(day, file) and (day, encounter) pairs not seen in earlier batches. The pair
logs are partitioned by day, so the check against earlier batches reads only
the days the batch touches. A batch writes under ``batch=N`` and compares
only with batches before N, so a replayed batch rewrites the same rows and
nothing is counted twice. No line is dropped for arriving late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.sources.schemas import RAW_ENCOUNTERS
from cohortlake.sources.tables import read_if_present

MICROS_PER_DAY = 86_400_000_000


def utc_day(c: str = "landed_at") -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


class MonitorPaths:
    def __init__(self, root: str):
        root = root.rstrip("/")
        self.lines = f"{root}/lines"
        self.files = f"{root}/files"
        self.encounters = f"{root}/encounters"


def _earlier(spark: SparkSession, path: str, batch_id: int, days: list) -> DataFrame | None:
    schema = "source_file string, encounter_id string, batch bigint, day date"
    seen = read_if_present(spark, path, schema)
    return None if seen is None else seen.filter((F.col("batch") < batch_id) & F.col("day").isin(days))


def _write_new_pairs(spark, pairs: DataFrame, path: str, batch_id: int, days: list, key: str) -> None:
    earlier = _earlier(spark, path, batch_id, days)
    if earlier is not None:
        pairs = pairs.join(earlier.select("day", key), ["day", key], "left_anti")
    pairs.write.mode("overwrite").partitionBy("day").parquet(f"{path}/batch={batch_id}")


def monitor_batch(spark: SparkSession, batch: DataFrame, batch_id: int, paths: MonitorPaths) -> None:
    lines = batch.select(utc_day().alias("day"), "source_file", "encounter_id")
    lines.persist()
    try:
        per_day = lines.groupBy("day").agg(F.count(F.lit(1)).alias("lines"))
        per_day.write.mode("overwrite").parquet(f"{paths.lines}/batch={batch_id}")
        days = [r["day"] for r in per_day.select("day").collect()]
        if not days:
            return
        _write_new_pairs(spark, lines.select("day", "source_file").distinct(), paths.files, batch_id, days, "source_file")
        ids = lines.select("day", "encounter_id").filter(F.col("encounter_id").isNotNull())
        _write_new_pairs(spark, ids.distinct(), paths.encounters, batch_id, days, "encounter_id")
    finally:
        lines.unpersist()


def run_landing_monitor(
    spark: SparkSession, landing_path: str, root: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> MonitorPaths:
    paths = MonitorPaths(root)
    reader = spark.readStream.schema(RAW_ENCOUNTERS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(landing_path)
        .writeStream.foreachBatch(lambda df, bid: monitor_batch(spark, df, bid, paths))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return paths


def volume_by_day(spark: SparkSession, paths: MonitorPaths) -> DataFrame:
    """Per UTC day: landed lines (copies count), distinct files and distinct encounter ids."""
    counts = read_if_present(spark, paths.lines, "day date, lines bigint, batch bigint")
    if counts is None:
        return spark.createDataFrame([], "day date, lines bigint, files bigint, encounters bigint")
    lines = counts.groupBy("day").agg(F.sum("lines").cast("bigint").alias("lines"))

    def counted(path: str, out: str) -> DataFrame:
        pairs = read_if_present(spark, path, "batch bigint, day date")
        pairs = spark.createDataFrame([], "day date") if pairs is None else pairs
        return pairs.groupBy("day").agg(F.count(F.lit(1)).alias(out))

    return (
        lines.join(counted(paths.files, "files"), "day", "left")
        .join(counted(paths.encounters, "encounters"), "day", "left")
        .select(
            F.col("day").cast("date"),
            "lines",
            F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
            F.coalesce("encounters", F.lit(0)).cast("bigint").alias("encounters"),
        )
    )


# Check SQL (DuckDB dialect) for the final monitor table over all landed lines.
VOLUME_BY_DAY_SQL = """
SELECT DATE '1970-01-01' + CAST(floor(epoch_us(landed_at) / 86400000000) AS INTEGER) AS day,
       CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT source_file) AS BIGINT) AS files,
       CAST(count(DISTINCT encounter_id) AS BIGINT) AS encounters
FROM raw_encounters GROUP BY 1
"""
