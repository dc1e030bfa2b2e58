"""Streaming jobs over a folder of landed tables.

Each job runs its stream until every landed line so far is processed
(``availableNow``), then returns the table the stream maintains. State and
checkpoints are keyed by the input folder, so calling a job again resumes
the stream: lines already processed are neither lost nor counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlake.jobs.refresh import store_for
from cohortlake.plans import gold, visits
from cohortlake.sources import tables
from cohortlake.streaming import encounters, landing_monitor


def _encounters(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    root = store_for(spark, data_dir).path("streams", name)
    landing = tables.stream_path(data_dir, "raw_encounters")
    encounters.run_encounter_stream(spark, landing, f"{root}/versions", f"{root}/checkpoint")
    return encounters.current_encounters(spark, f"{root}/versions")


def stream_encounters_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert landed lines into silver by encounter id; the latest version wins."""
    return _encounters(spark, data_dir, "silver_encounters")


def stream_gold_readmission_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age-band readmission rates kept current from the stream, without the versions that were replaced."""
    return gold.readmission_by_age(_encounters(spark, data_dir, "gold_by_age"))


def stream_readmission_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients admitted within 30 days of a discharge, published as ``gold.readmission_alerts``.

    Each run takes in the lines landed since the last one and publishes the
    alerts that hold now, without those that a correction has made wrong.
    """
    alerts = visits.readmission_alerts(
        _encounters(spark, data_dir, "readmission_alerts"), tables.encounter_dates(spark, data_dir)
    )
    store = store_for(spark, data_dir)
    store.overwrite(alerts, "gold", "readmission_alerts")
    return store.read("gold", "readmission_alerts")


def landing_volume_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, files and encounters landed per UTC day, from the landing stream."""
    root = store_for(spark, data_dir).path("streams", "landing_monitor")
    paths = landing_monitor.run_landing_monitor(
        spark, tables.stream_path(data_dir, "raw_encounters"), root, f"{root}/checkpoint"
    )
    return landing_monitor.volume_by_day(spark, paths)
