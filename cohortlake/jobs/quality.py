"""Quality, reconciliation and history jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cohortlake.jobs import gold as gold_jobs
from cohortlake.plans import history, lookups, quality, refresh, silver
from cohortlake.sources import tables
from cohortlake.sources.store import LayerStore

# Lines landed from this instant on are the new ones that an upsert merges.
DEFAULT_CUTOFF = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def _enc(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.patient_encounters(tables.raw_encounters(spark, data_dir))


def profile_silver_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.profile_silver_encounters(_enc(spark, data_dir))


def profile_raw_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.profile_raw_encounters(tables.raw_encounters(spark, data_dir))


def distinct_readmitted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.distinct_readmitted_values(_enc(spark, data_dir))


def first_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.first_age_bands(_enc(spark, data_dir))


def preview_silver_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.preview_silver_encounters(_enc(spark, data_dir))


def encounter_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = tables.raw_encounters(spark, data_dir)
    return quality.encounter_key_uniqueness(raw, silver.patient_encounters(raw))


def silver_domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.silver_domain_check(_enc(spark, data_dir))


def unmapped_lookup_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    dims = lookups.dimensions(tables.ids_mapping(spark, data_dir))
    return quality.unmapped_lookup_ids(
        _enc(spark, data_dir), dims[lookups.ADMISSION_TYPE], dims[lookups.DISCHARGE_DISPOSITION]
    )


def gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.gold_reconciliation(_enc(spark, data_dir), gold_jobs.gold_tables(spark, data_dir))


def landing_file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile landed lines with the manifest in ``bronze.landing_reconciliation``, and return it."""
    store = LayerStore.for_data(spark, data_dir)
    refresh.reconcile_landing(store, tables.raw_encounters(spark, data_dir), tables.landing_files(spark, data_dir))
    return store.read("bronze", "landing_reconciliation")


def late_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_landed_lines(tables.raw_encounters(spark, data_dir), tables.landing_files(spark, data_dir))


def feed_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.feed_quality_summary(
        tables.raw_encounters(spark, data_dir), tables.landing_files(spark, data_dir)
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repeated_lines(tables.raw_encounters(spark, data_dir))


def encounter_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed lines into the stored version history, and return it."""
    store = LayerStore.for_data(spark, data_dir)
    refresh.merge_version_history(store, tables.raw_encounters(spark, data_dir))
    return store.read("silver", "encounter_history")


def outcome_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.outcome_corrections(tables.raw_encounters(spark, data_dir))


def upsert_patient_encounters(spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Load the lines landed before ``cutoff`` into silver and gold, merge the later ones into them, and report the changes."""
    store = LayerStore.for_data(spark, data_dir)
    raw = tables.raw_encounters(spark, data_dir)
    is_early = history.landed_before(cutoff)
    refresh.bronze_to_silver(store, raw.where(is_early), tables.ids_mapping(spark, data_dir))
    refresh.silver_to_gold(store)
    report = refresh.upsert_encounters(store, raw.where(~is_early), raw)
    store.write(silver.diagnoses_count(raw), "silver", "diagnoses_count")
    refresh.check_silver(store)
    refresh.check_gold(store)
    store.publish()
    return report
