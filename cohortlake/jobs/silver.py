"""Silver jobs over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlake.plans import lookups, refresh, silver
from cohortlake.sources import tables
from cohortlake.sources.store import LayerStore


def silver_patient_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned encounters, one row per encounter_id (latest landed version)."""
    return silver.patient_encounters(tables.raw_encounters(spark, data_dir))


def silver_diagnoses_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line with a patient: three cleaned codes, outcome and codes present."""
    return silver.diagnoses_count(tables.raw_encounters(spark, data_dir))


def silver_admission_type_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.admission_type_mapping(tables.ids_mapping(spark, data_dir))


def silver_discharge_disposition_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.discharge_disposition_mapping(tables.ids_mapping(spark, data_dir))


def silver_admission_source_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.admission_source_mapping(tables.ids_mapping(spark, data_dir))


def stacked_lookup_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable stacked-lookup line tagged with its section."""
    return lookups.section_lines(tables.ids_mapping(spark, data_dir))


def mapping_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.mapping_key_check(tables.ids_mapping(spark, data_dir))


def silver_encounter_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw lines the silver filters drop in ``silver.encounter_rejects``, and return them."""
    store = LayerStore.for_data(spark, data_dir)
    refresh.quarantine_rejects(store, tables.raw_encounters(spark, data_dir))
    return store.read("silver", "encounter_rejects")


def silver_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.reject_summary(tables.raw_encounters(spark, data_dir))


def silver_duplicate_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.duplicate_encounters(tables.raw_encounters(spark, data_dir))
