"""Estimates stay within their stated error against exact counts; the model beats chance on held-out rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cohortlake.jobs import cohorts as cohort_jobs
from cohortlake.jobs import quality as quality_jobs
from cohortlake.jobs import risk as risk_jobs
from cohortlake.plans import risk, silver
from cohortlake.sources import tables


@pytest.fixture(scope="module")
def enc(spark, sf001):
    return silver.patient_encounters(tables.raw_encounters(spark, sf001))


def test_approx_distinct_patients(spark, sf001, enc):
    got = cohort_jobs.approx_distinct_patients(spark, sf001).first()
    exact = enc.select(F.count_distinct("patient_id")).first()[0]
    assert abs(got.approx_patients - exact) <= 0.05 * exact
    assert got.exact_encounters == enc.count()


def test_approx_patients_by_age(spark, sf001, enc):
    exact = {
        r.age: (r.n, r.p)
        for r in enc.filter("age IS NOT NULL").groupBy("age")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("patient_id").alias("p")).collect()
    }
    got = cohort_jobs.approx_patients_by_age(spark, sf001).collect()
    assert {r.age_bucket for r in got} == set(exact)
    for r in got:
        n, p = exact[r.age_bucket]
        assert r.encounters == n
        assert abs(r.approx_patients - p) <= 0.05 * p


def test_approx_stay_quantiles(spark, sf001, enc):
    got = cohort_jobs.approx_stay_quantiles(spark, sf001).first()
    stays = [r[0] for r in enc.select("time_in_hospital").collect()]
    n = len(stays)
    for q, v in ((0.5, got.stay_p50), (0.9, got.stay_p90), (0.99, got.stay_p99)):
        assert v in set(stays)
        assert sum(s < v for s in stays) <= (q + 0.01) * n
        assert sum(s <= v for s in stays) >= (q - 0.01) * n


def test_approx_top_diagnoses(spark, sf001, enc):
    n = enc.count()
    exact = {r.diag_1: r.c for r in enc.filter("diag_1 IS NOT NULL").groupBy("diag_1").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.diag_1: r.approx_cases for r in cohort_jobs.approx_top_diagnoses(spark, sf001).collect()}
    for code, c in exact.items():
        if c >= 0.01 * n:
            assert code in got
        if c < 0.005 * n:
            assert code not in got
    for code, est in got.items():
        assert abs(est - exact[code]) <= 0.05 * exact[code]


def test_sampled_rate(spark, sf001, enc):
    got = cohort_jobs.sampled_readmission_rate(spark, sf001).first()
    n = enc.count()
    p = enc.select(F.avg(F.coalesce((F.col("readmitted") == "<30").cast("double"), F.lit(0.0)))).first()[0]
    assert abs(got.sample_rows - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    assert abs(got.rate - p) <= 4 * math.sqrt(p * (1 - p) / got.sample_rows) + 0.001
    again = cohort_jobs.sampled_readmission_rate(spark, sf001).first()
    assert tuple(again) == tuple(got)


def test_preview(spark, sf001, enc):
    got = quality_jobs.preview_silver_encounters(spark, sf001).collect()
    assert len(got) == 5 and all(r.truncated for r in got)
    as_text = {tuple(None if v is None else str(v) for v in r) for r in enc.collect()}
    assert {tuple(r)[:-1] for r in got} <= as_text
    assert len({r.encounter_id for r in got}) == 5


def test_risk_model_beats_chance_on_held_out_rows(spark, sf001):
    report = risk_jobs.readmission_risk_model(spark, sf001).first()
    assert report.holdout_rows > 0 and report.train_rows > report.holdout_rows
    assert report.auc_roc > 0.55


def test_risk_scores_cover_every_encounter(spark, sf001, enc):
    scores = risk_jobs.readmission_risk_scores(spark, sf001)
    assert scores.count() == enc.count()
    lo, hi = scores.agg(F.min("risk_score"), F.max("risk_score")).first()
    assert 0.0 <= lo <= hi <= 1.0


def test_factor_ranking_and_clusters(spark, sf001, enc):
    ranked = risk_jobs.risk_factor_importance(spark, sf001).collect()
    assert [r.rank for r in ranked] == list(range(1, len(ranked) + 1))
    assert all(r.mutual_information >= 0 for r in ranked)
    assert [r.mutual_information for r in ranked] == sorted((r.mutual_information for r in ranked), reverse=True)
    clusters = risk_jobs.patient_risk_clusters(spark, sf001).collect()
    assert len(clusters) == len({r.patient_id for r in clusters}) == enc.select(F.count_distinct("patient_id")).first()[0]
    rates = dict(sorted((r.cluster, r.cluster_rate_30d) for r in clusters))
    assert list(rates.values()) == sorted(rates.values(), reverse=True)


def test_calibration_bins_cover_the_held_out_rows(spark, sf001):
    bins = risk_jobs.readmission_risk_calibration(spark, sf001).collect()
    report = risk_jobs.readmission_risk_model(spark, sf001).first()
    assert sum(b.encounters for b in bins) == report.holdout_rows
    assert all(0 <= b.score_bin <= 9 for b in bins)
    assert all(b.min_score <= b.predicted_rate <= b.max_score for b in bins)
    assert bins[-1].predicted_rate > bins[0].predicted_rate


def test_values_at_random_do_not_outrank_a_real_factor(spark, sf001, enc):
    features = risk_jobs._features(spark, sf001)
    # Made-up codes: hundreds of values that have nothing to do with the outcome.
    shuffled = features.withColumn("diag_1", F.pmod(F.xxhash64("encounter_id"), F.lit(500)).cast("string"))
    ranked = {r.attribute: r for r in risk.factor_importance(shuffled).collect()}
    assert ranked["diag_1"].mutual_information < 0.3 * ranked["prior_inpatient"].mutual_information
    assert ranked["diag_1"].riskiest_rate < 1
