"""Fast estimates over the silver encounter table, each within a stated error."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.functions import outcomes
from cohortlake.operators.sketches import approx_distinct, approx_quantiles, hash_sample, heavy_hitters

HEAVY_HITTER_SHARE = 0.01
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42


def approx_distinct_patients(enc: DataFrame) -> DataFrame:
    return enc.agg(
        approx_distinct("patient_id").cast("double").alias("approx_patients"),
        F.count(F.lit(1)).alias("exact_encounters"),
    )


def approx_patients_by_age(enc: DataFrame) -> DataFrame:
    return (
        enc.filter(F.col("age").isNotNull())
        .groupBy(F.col("age").alias("age_bucket"))
        .agg(
            F.count(F.lit(1)).alias("encounters"),
            approx_distinct("patient_id").cast("double").alias("approx_patients"),
        )
    )


def approx_stay_quantiles(enc: DataFrame) -> DataFrame:
    q = approx_quantiles(enc, "time_in_hospital", [0.5, 0.9, 0.99])
    return q.select(
        F.col("q")[0].cast("int").alias("stay_p50"),
        F.col("q")[1].cast("int").alias("stay_p90"),
        F.col("q")[2].cast("int").alias("stay_p99"),
    )


def approx_top_diagnoses(enc: DataFrame, min_share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    hitters = heavy_hitters(enc, "diag_1", min_share, out="approx_cases")
    return hitters.select("diag_1", F.col("approx_cases").cast("double"))


def sampled_readmission_rate(
    enc: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    kept = hash_sample(enc, ["encounter_id"], fraction, seed)
    return kept.agg(
        F.count(F.lit(1)).alias("sample_rows"),
        F.try_divide(F.count_if(outcomes.readmitted_30d()).cast("double"), F.count(F.lit(1)).cast("double")).alias(
            "rate"
        ),
    )
