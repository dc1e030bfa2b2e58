"""Gold jobs over a folder of landed tables: silver is derived on the fly from raw."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlake.plans import gold, lookups, segment_counts, silver
from cohortlake.sources import tables
from cohortlake.sources.store import materialize


def _encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.patient_encounters(tables.raw_encounters(spark, data_dir))


def _diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.diagnoses_count(tables.raw_encounters(spark, data_dir))


def gold_readmissions_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.readmissions_summary(_encounters(spark, data_dir))


def gold_readmission_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.readmission_distribution(_encounters(spark, data_dir))


def gold_readmission_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.readmission_by_age(_encounters(spark, data_dir))


def gold_readmission_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.readmission_by_diagnosis(_encounters(spark, data_dir))


def gold_readmission_by_los(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.readmission_by_los(_encounters(spark, data_dir))


def gold_readmission_by_discharge(spark: SparkSession, data_dir: str) -> DataFrame:
    dim = lookups.discharge_disposition_mapping(tables.ids_mapping(spark, data_dir))
    return gold.readmission_by_discharge(_encounters(spark, data_dir), dim)


def gold_readmission_by_admission_type(spark: SparkSession, data_dir: str) -> DataFrame:
    dim = lookups.admission_type_mapping(tables.ids_mapping(spark, data_dir))
    return gold.readmission_by_admission_type(_encounters(spark, data_dir), dim)


def diagnosis_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.diagnosis_count_histogram(_diagnoses(spark, data_dir))


def readmission_by_diagnosis_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.readmission_by_diagnosis_count(_diagnoses(spark, data_dir))


def gold_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """All seven gold tables, from one pass over silver whose counts are kept in the shared checkpoint folder."""
    dims = lookups.dimensions(tables.ids_mapping(spark, data_dir))
    counts = materialize(segment_counts.segment_counts(_encounters(spark, data_dir)))
    return segment_counts.gold_tables(counts, dims[lookups.ADMISSION_TYPE], dims[lookups.DISCHARGE_DISPOSITION])
