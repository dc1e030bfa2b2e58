"""Risk jobs: model quality on held-out encounters, scores, factor ranking and patient clusters."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cohortlake.jobs.refresh import checkpoint_for
from cohortlake.plans import lookups, risk, silver
from cohortlake.sources import tables
from cohortlake.sources.store import materialize


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    stacked = tables.ids_mapping(spark, data_dir)
    dims = lookups.dimensions(stacked)
    features = risk.encounter_features(
        tables.raw_encounters(spark, data_dir),
        dims[lookups.ADMISSION_TYPE],
        dims[lookups.DISCHARGE_DISPOSITION],
        dims[lookups.ADMISSION_SOURCE],
        lookups.dimensions_fit_broadcast(stacked),
    )
    # Fitting reads the features many times; read them from written files.
    return materialize(features)


def _model_path(spark: SparkSession, data_dir: str) -> str:
    """A new folder for one fitted model, so no earlier model is replaced."""
    return f"{checkpoint_for(spark, data_dir, 'risk_models')}/{uuid.uuid4().hex}"


def readmission_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a 30-day readmission classifier and report its quality on held-out encounters."""
    return risk.risk_model_report(_features(spark, data_dir), _model_path(spark, data_dir))


def readmission_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each silver encounter's predicted probability of 30-day readmission."""
    return risk.risk_scores(_features(spark, data_dir), _model_path(spark, data_dir))


def readmission_risk_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted versus observed 30-day readmission per risk-score decile on held-out encounters."""
    return risk.calibration(_features(spark, data_dir), _model_path(spark, data_dir))


def risk_factor_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounter attributes ranked by how much they tell about 30-day readmission."""
    return risk.factor_importance(_features(spark, data_dir))


def patient_risk_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients clustered by visit history and outcomes, highest-risk cluster first."""
    return risk.patient_clusters(silver.patient_encounters(tables.raw_encounters(spark, data_dir)))
