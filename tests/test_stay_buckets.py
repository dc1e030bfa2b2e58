"""Rates by length of stay against rows worked out by hand, and segment tables against the gold tables they repeat."""

from pyspark.sql import functions as F

from cohortlake.jobs import cohorts as cohort_jobs
from cohortlake.jobs import dashboard as dashboard_jobs
from cohortlake.jobs import gold as gold_jobs
from cohortlake.plans import cohorts, dashboard, gold

from compare import same_rows

# Made-up encounters: (age, days, outcome).
STAYS = [
    ("0-10", 0, "NO"), ("0-10", 1, "<30"), ("0-10", 3, "NO"), ("0-10", 4, "NO"),
    ("70-80", 7, "<30"), ("70-80", 7, ">30"), ("70-80", 8, "<30"), ("70-80", 14, None), (None, 2, "<30"), ("0-10", None, "<30"),
]


def test_rates_by_stay(spark):
    enc = spark.createDataFrame(STAYS, "age string, time_in_hospital int, readmitted string")
    by_stay = gold.readmission_by_los(enc)
    assert [tuple(r) for r in by_stay.collect()] == [("1-3 days", 3, 2, 2 / 3), ("4-7 days", 3, 1, 1 / 3), ("8+ days", 3, 1, 1 / 3)]
    assert sorted(r[1] for r in dashboard.panel_los(by_stay).collect()) == [1 / 3, 1 / 3, 2 / 3]
    with_stay = cohorts.readmission_by_age_and_los(enc.where("time_in_hospital IS NOT NULL"))
    assert sorted(tuple(r) for r in with_stay.collect()) == [
        ("0-10", "1-3 days", 2, 1, 0.5), ("0-10", "4-7 days", 1, 0, 0.0), ("0-10", "8+ days", 1, 0, 0.0),
        ("70-80", "4-7 days", 2, 1, 0.5), ("70-80", "8+ days", 2, 1, 0.5),
    ]


def test_segment_tables_repeat_the_gold_tables(spark, sf001):
    singles = {
        "age": gold_jobs.gold_readmission_by_age, "diagnosis": gold_jobs.gold_readmission_by_diagnosis,
        "length_of_stay": gold_jobs.gold_readmission_by_los, "discharge": gold_jobs.gold_readmission_by_discharge,
        "admission_type": gold_jobs.gold_readmission_by_admission_type,
    }
    expected = [(kind, *row) for kind, job in singles.items() for row in job(spark, sf001).collect()]
    assert same_rows(cohort_jobs.readmission_segment_sets(spark, sf001).collect(), expected)
    large = sorted((r for r in expected if r[2] >= cohorts.TOP_SEGMENT_MIN_CASES), key=lambda r: (-r[4], -r[2], r[0], r[1]))
    top = cohort_jobs.top_risk_segments(spark, sf001).collect()
    assert [tuple(r) for r in top] == [(rank, *r) for rank, r in enumerate(large[: cohorts.TOP_SEGMENTS], 1)]


def test_dataset_counts_are_those_of_the_gold_tables(spark, sf001):
    expected = {name: df.select(F.count("*")).first()[0] for name, df in gold_jobs.gold_tables(spark, sf001).items()}
    assert {r[0]: r[1] for r in dashboard_jobs.metric_dataset_counts(spark, sf001).collect()} == expected
    assert expected["readmission_by_los"] == gold_jobs.gold_readmission_by_los(spark, sf001).count()
