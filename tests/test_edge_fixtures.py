"""Hand-built dirty rows with results worked out by reading the cleaning rules.

All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cohortlake.plans import dashboard, gold, lookups, silver
from cohortlake.sources.schemas import IDS_MAPPING, RAW_ENCOUNTERS

STACKED = [
    (0, "1", "Emergency"),
    (1, " 2 ", " Urgent "),
    (2, "3", "Elective"),
    (3, "4", "Trauma Center"),
    (4, "5", "Not Available"),
    (5, "6", "NULL"),
    (6, "007", "Not Mapped"),
    (7, "8", "Elective"),
    (8, "1", "Late duplicate"),
    (9, None, None),
    (10, "discharge_disposition_id", "description"),
    (11, "1", "Home"),
    (12, "2", "NULL"),
    (13, "3", "None"),
    (14, "admission_type_id", "description"),
    (15, "admission_source_id", "Description"),
    (16, "4", "Transferred"),
    (17, "-1", "Negative"),
    (18, "5.0", "Decimal"),
    (19, "None", "<NA>"),
    (20, "admission_source_id", "description"),
    (21, "0", "Walk-in"),
    (22, "1", ""),
]

# encounter_id, patient_nbr, age, time_in_hospital, readmitted, diag_1, diag_2, diag_3,
# admission_type_id, discharge_disposition_id
ENCOUNTERS = [
    ("e1", "p1", "[70-80)", "3", "<30", "428", "250.01", "V45", "1", "1"),
    ("e1", "p1", "[70-80)", "3", "<30", "428", "250.01", "V45", "1", "1"),
    (" e2 ", " p1 ", " [70-80) ", "4", " no ", " 428 ", "?", "", "2", "2"),
    ("e3", "p2", "[0-10)", "0", ">30", "250.01", "E888", None, "1", "99"),
    ("e4", "p3", "?", "8", "maybe", "?", "?", "?", "9", "1"),
    ("e5", "p4", "[90-100)", "7", "<30", "V57", None, None, "6", "3"),
    ("e6", "?", "[50-60)", "2", "NO", "428", "401", None, "1", "1"),
    ("", "p5", "[50-60)", "2", ">30", "428", "401", None, "1", "1"),
    ("e7", "p6", "[50-60)", "-1", "NO", "428", None, None, "1", "1"),
    ("e7", "p6", "[50-60)", "1", "NO", "414", None, None, "4", "4"),
    ("e8", "p7", "[50-60)", "2", "NO", "428", "401", "272", "0", "1"),
    ("e9", "p8", "[50-60)", "2", "<30", "428", "401", "272", "1", None),
    ("e10", "p9", "[50-60)", "?", "NO", "?", "401", None, "1", "1"),
]

_LANDED = dt.datetime(2025, 3, 1, 12, 0, 0)


def _raw(spark, rows):
    full = []
    for i, r in enumerate(rows):
        values = dict(zip(
            ["encounter_id", "patient_nbr", "age", "time_in_hospital", "readmitted", "diag_1", "diag_2", "diag_3",
             "admission_type_id", "discharge_disposition_id"], r))
        # The exact copy of e1 is the same landed line loaded twice.
        line = 0 if i == 1 else i
        values.update(source_file="landing/fixture.csv", line_no=line, landed_at=_LANDED)
        full.append(tuple(values.get(f.name) for f in RAW_ENCOUNTERS.fields))
    return spark.createDataFrame(full, RAW_ENCOUNTERS)


@pytest.fixture(scope="module")
def raw(spark):
    return _raw(spark, ENCOUNTERS)


@pytest.fixture(scope="module")
def stacked(spark):
    return spark.createDataFrame(STACKED, IDS_MAPPING)


@pytest.fixture(scope="module")
def dims(stacked):
    return lookups.dimensions(stacked)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_dimensions(dims):
    assert sorted(rows(dims["admission_type"])) == [
        (1, "Emergency"), (2, "Urgent"), (3, "Elective"), (4, "Trauma Center"),
        (5, "Not Available"), (6, "NULL"), (7, "Not Mapped"), (8, "Elective"),
    ]
    assert sorted(rows(dims["discharge_disposition"])) == [(1, "Home"), (2, "NULL"), (3, None), (4, "Transferred")]
    assert sorted(rows(dims["admission_source"])) == [(0, "Walk-in"), (1, "")]


@pytest.mark.parametrize("block_size", [1, 3, 7, 1 << 20])
def test_sections_do_not_depend_on_blocks_or_partitions(stacked, block_size):
    base = sorted(rows(lookups.section_lines(stacked)))
    shuffled = stacked.repartition(5, F.rand(3))
    assert sorted(rows(lookups.section_lines(shuffled, block_size=block_size))) == base


def test_missing_section_gives_empty_typed_table(spark):
    only_types = spark.createDataFrame([(0, "1", "Emergency")], IDS_MAPPING)
    d = lookups.dimensions(only_types)
    assert rows(d["admission_source"]) == []
    assert d["admission_source"].schema.simpleString() == "struct<admission_source_id:int,description:string>"


def test_silver_encounters(raw):
    enc = silver.patient_encounters(raw)
    assert sorted(r.encounter_id for r in enc.collect()) == ["e1", "e2", "e3", "e4", "e5", "e7"]
    e2 = enc.filter("encounter_id = 'e2'").first()
    assert (e2.patient_id, e2.age, e2.readmitted, e2.diag_1) == ("p1", "70-80", "NO", "428")
    e7 = enc.filter("encounter_id = 'e7'").first()
    assert (e7.time_in_hospital, e7.diag_1, e7.admission_type_id) == (1, "414", 4)
    assert enc.filter("encounter_id = 'e4'").first().readmitted is None


def test_diagnoses_count(raw):
    diag = silver.diagnoses_count(raw)
    assert diag.count() == 12
    assert rows(gold.diagnosis_count_histogram(diag)) == [(0, 1), (1, 5), (2, 2), (3, 4)]
    assert rows(gold.readmission_by_diagnosis_count(diag)) == [
        (0, 1, 0, Decimal("0.00")), (1, 5, 1, Decimal("20.00")),
        (2, 2, 2, Decimal("100.00")), (3, 4, 3, Decimal("75.00")),
    ]


def test_gold_tables(raw, dims):
    enc = silver.patient_encounters(raw)
    summary = gold.readmissions_summary(enc).first()
    assert (summary.total_patients, summary.total_encounters) == (5, 6)
    assert summary.avg_length_of_stay == pytest.approx(23 / 6)
    assert summary.readmission_rate_30d == Decimal("0.33333")
    assert rows(gold.readmission_distribution(enc)) == [("<30", 2, 0.4), (">30", 1, 0.2), ("NO", 2, 0.4)]

    def counts(df):
        return [tuple(r)[:3] for r in df.collect()]

    assert counts(gold.readmission_by_age(enc)) == [("0-10", 1, 0), ("50-60", 1, 0), ("70-80", 2, 1), ("90-100", 1, 1)]
    assert counts(gold.readmission_by_diagnosis(enc)) == [("428", 2, 1), ("250.01", 1, 0), ("414", 1, 0), ("V57", 1, 1)]
    assert counts(gold.readmission_by_los(enc)) == [("1-3 days", 2, 1), ("4-7 days", 2, 1), ("8+ days", 2, 0)]
    assert counts(gold.readmission_by_discharge(enc, dims["discharge_disposition"])) == [
        ("Home", 2, 1), ("Unknown", 2, 1), ("NULL", 1, 0), ("Transferred", 1, 0)]
    assert counts(gold.readmission_by_admission_type(enc, dims["admission_type"])) == [
        ("Emergency", 2, 1), ("NULL", 1, 1), ("Trauma Center", 1, 0), ("Unknown", 1, 0), ("Urgent", 1, 0)]


def test_panels(raw, dims):
    enc = silver.patient_encounters(raw)
    assert rows(dashboard.panel_diagnosis(gold.readmission_by_diagnosis(enc), min_cases=2)) == [("428", 0.5)]
    discharge = gold.readmission_by_discharge(enc, dims["discharge_disposition"])
    assert sorted(rows(dashboard.panel_discharge(discharge, min_cases=1))) == [
        ("Home", 0.5), ("Transferred", 0.0), ("Unknown", 0.5)]
    admission = gold.readmission_by_admission_type(enc, dims["admission_type"])
    assert sorted(rows(dashboard.panel_admission_type(admission))) == [
        ("Emergency", 0.5), ("Unknown", 0.0), ("Urgent", 0.0)]


def test_empty_input(spark):
    from cohortlake.plans import approx

    enc = silver.patient_encounters(spark.createDataFrame([], RAW_ENCOUNTERS))
    assert rows(gold.readmissions_summary(enc)) == [(0, 0, None, None)]
    assert rows(approx.sampled_readmission_rate(enc)) == [(0, None)]
    assert rows(approx.approx_stay_quantiles(enc)) == [(None, None, None)]
    assert rows(gold.readmission_by_age(enc)) == []
    assert rows(gold.readmission_distribution(enc)) == []


def test_tab_and_unknown_age_bands(spark):
    raw = _raw(spark, [
        ("a1", "p1", "\t[70-80)", "3", "NO", "428", None, None, "1", "1"),
        ("a2", "p1", "[?)", "3", "NO", "428", None, None, "1", "1"),
    ])
    ages = sorted(r.age for r in silver.patient_encounters(raw).collect())
    assert ages == ["\t[70-80", "?"]


def test_rounding_tie_is_half_up(spark):
    from cohortlake.operators.rates import rounded_percent

    got = spark.range(1).select(rounded_percent(F.lit(201), F.lit(20000))).first()[0]
    assert got == Decimal("1.01")


def test_latest_version_wins_whatever_the_arrival(spark):
    early = dt.datetime(2025, 1, 1)
    late = dt.datetime(2025, 2, 1)
    base = {f.name: None for f in RAW_ENCOUNTERS.fields}
    base.update(encounter_id="x", patient_nbr="p", time_in_hospital="2", admission_type_id="1",
                discharge_disposition_id="1", source_file="f")
    first = dict(base, readmitted="NO", line_no=1, landed_at=early)
    fix = dict(base, readmitted="<30", line_no=9, landed_at=late)
    same_time = dict(base, readmitted=">30", source_file="g", line_no=1, landed_at=late)
    for order in ([first, fix, same_time], [same_time, fix, first]):
        df = spark.createDataFrame([tuple(r[f.name] for f in RAW_ENCOUNTERS.fields) for r in order], RAW_ENCOUNTERS)
        assert silver.patient_encounters(df.repartition(3)).first().readmitted == ">30"
