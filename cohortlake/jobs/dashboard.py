"""Dashboard jobs: counters, chart panels and the dataset count measure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlake.jobs import gold as gold_jobs
from cohortlake.plans import dashboard


def kpi_total_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.kpi_total_patients(gold_jobs.gold_readmissions_summary(spark, data_dir))


def kpi_total_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.kpi_total_encounters(gold_jobs.gold_readmissions_summary(spark, data_dir))


def kpi_avg_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.kpi_avg_stay(gold_jobs.gold_readmissions_summary(spark, data_dir))


def kpi_readmission_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.kpi_readmission_rate(gold_jobs.gold_readmissions_summary(spark, data_dir))


def panel_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.panel_distribution(gold_jobs.gold_readmission_distribution(spark, data_dir))


def panel_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.panel_age(gold_jobs.gold_readmission_by_age(spark, data_dir))


def panel_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.panel_diagnosis(gold_jobs.gold_readmission_by_diagnosis(spark, data_dir))


def panel_los(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.panel_los(gold_jobs.gold_readmission_by_los(spark, data_dir))


def panel_discharge(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.panel_discharge(gold_jobs.gold_readmission_by_discharge(spark, data_dir))


def panel_admission_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.panel_admission_type(gold_jobs.gold_readmission_by_admission_type(spark, data_dir))


def metric_dataset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.metric_dataset_counts(gold_jobs.gold_tables(spark, data_dir))
