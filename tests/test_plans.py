"""Physical plans have the shape the library promises: no Python, pruned scans, map-side reduction."""

from __future__ import annotations

import pytest

from cohortlake.jobs import cohorts as cohort_jobs
from cohortlake.jobs import gold as gold_jobs
from cohortlake.jobs import quality as quality_jobs
from cohortlake.jobs import silver as silver_jobs

JOBS = [
    silver_jobs.silver_patient_encounters,
    silver_jobs.silver_diagnoses_count,
    silver_jobs.stacked_lookup_sections,
    silver_jobs.silver_reject_summary,
    gold_jobs.gold_readmissions_summary,
    gold_jobs.gold_readmission_distribution,
    gold_jobs.gold_readmission_by_age,
    gold_jobs.gold_readmission_by_discharge,
    cohort_jobs.readmission_segment_sets,
    cohort_jobs.patient_cohort_summary,
    cohort_jobs.readmission_by_medical_specialty,
    quality_jobs.profile_raw_encounters,
    quality_jobs.feed_quality_summary,
    quality_jobs.encounter_version_history,
]


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plan(spark, sf0001, capsys, job):
    text = plan_text(job(spark, sf0001), capsys)
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_gold_scan_reads_only_needed_columns(spark, sf0001, capsys):
    text = plan_text(gold_jobs.gold_readmission_by_age(spark, sf0001), capsys)
    schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    for unused in ("race", "medical_specialty", "diag_2", "payer_code", "num_medications"):
        assert unused not in schema


def test_dedupe_reduces_before_the_shuffle(spark, sf0001, capsys):
    text = plan_text(silver_jobs.silver_patient_encounters(spark, sf0001), capsys)
    limits = [i for i, line in enumerate(text.splitlines()) if "WindowGroupLimit" in line]
    assert len(limits) >= 2, "expected a partial and a final window group limit"


def test_encounters_are_counted_before_they_get_labels(spark, sf0001, capsys):
    lines = plan_text(gold_jobs.gold_readmission_by_discharge(spark, sf0001), capsys).splitlines()
    join = next(i for i, line in enumerate(lines) if "Join" in line)
    dedupe = next(i for i, line in enumerate(lines) if i > join and "Window" in line)
    assert any("HashAggregate" in line for line in lines[join:dedupe])
