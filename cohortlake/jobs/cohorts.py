"""Cohort breakdown and estimate jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlake.plans import approx, cohorts, lookups, silver
from cohortlake.sources import tables


def _enc(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.patient_encounters(tables.raw_encounters(spark, data_dir))


def readmission_by_admission_source(spark: SparkSession, data_dir: str) -> DataFrame:
    dim = lookups.admission_source_mapping(tables.ids_mapping(spark, data_dir))
    return cohorts.readmission_by_admission_source(tables.raw_encounters(spark, data_dir), dim)


def readmission_any_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.readmission_any_by_age(_enc(spark, data_dir))


def readmission_segment_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    dims = lookups.dimensions(tables.ids_mapping(spark, data_dir))
    return cohorts.segment_sets(
        _enc(spark, data_dir), dims[lookups.ADMISSION_TYPE], dims[lookups.DISCHARGE_DISPOSITION]
    )


def readmission_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    dims = lookups.dimensions(tables.ids_mapping(spark, data_dir))
    return cohorts.readmission_cube(_enc(spark, data_dir), dims[lookups.ADMISSION_TYPE], dims[lookups.DISCHARGE_DISPOSITION])


def readmission_by_age_and_los(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.readmission_by_age_and_los(_enc(spark, data_dir))


def readmission_by_medical_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.readmission_by_medical_specialty(tables.raw_encounters(spark, data_dir))


def readmission_by_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.readmission_by_payer(tables.raw_encounters(spark, data_dir))


def readmission_by_prior_inpatient(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.readmission_by_prior_inpatient(tables.raw_encounters(spark, data_dir))


def readmission_by_a1c_result(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.readmission_by_a1c_result(tables.raw_encounters(spark, data_dir))


def encounters_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.encounters_per_patient(_enc(spark, data_dir))


def top_readmitted_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.top_readmitted_patients(_enc(spark, data_dir))


def top_risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.top_risk_segments(readmission_segment_sets(spark, data_dir))


def stay_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.stay_by_outcome(_enc(spark, data_dir))


def patient_cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.patient_cohort_summary(_enc(spark, data_dir))


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_patients(_enc(spark, data_dir))


def approx_patients_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_patients_by_age(_enc(spark, data_dir))


def approx_stay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_stay_quantiles(_enc(spark, data_dir))


def approx_top_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_diagnoses(_enc(spark, data_dir))


def sampled_readmission_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.sampled_readmission_rate(_enc(spark, data_dir))


def readmission_by_diagnosis_chapter(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.readmission_by_diagnosis_chapter(_enc(spark, data_dir))


def readmission_by_medication_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.readmission_by_medication_change(tables.raw_encounters(spark, data_dir))
