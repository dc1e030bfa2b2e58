"""Visit histories worked out by hand, on a few made-up patients."""

from __future__ import annotations

import datetime as dt

import pytest

from cohortlake.plans import drift
from cohortlake.sources import tables
from cohortlake.sources.schemas import ENCOUNTER_DATES, RAW_ENCOUNTERS


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


# encounter: (patient, admitted, discharged)
STAYS = {
    1: ("a", "2020-01-01", "2020-01-05"),
    2: ("a", "2020-01-03", "2020-01-10"),  # overlaps the first
    3: ("a", "2020-02-09", "2020-02-09"),  # 30 days after the second
    4: ("a", "2020-03-11", "2020-03-12"),  # 31 days after the third
    5: ("b", "2020-01-01", "2020-01-01"),  # one day, nothing before it
    6: ("c", "2020-05-02", "2020-05-01"),  # ends before it begins
    7: ("c", "2020-06-01", None),
}


@pytest.fixture(scope="module")
def raw(spark):
    base = dict.fromkeys(RAW_ENCOUNTERS.names) | {
        "time_in_hospital": "1", "admission_type_id": "1", "discharge_disposition_id": "1", "readmitted": "NO",
        "age": "[50-60)", "source_file": "f", "landed_at": dt.datetime(2025, 1, 1),
    }
    rows = [base | {"encounter_id": str(e), "patient_nbr": p, "line_no": e} for e, (p, *_) in STAYS.items()]
    return spark.createDataFrame([tuple(r[c] for c in RAW_ENCOUNTERS.names) for r in rows], RAW_ENCOUNTERS)


@pytest.fixture(scope="module")
def dates(spark):
    rows = [(e, day(start), end and day(end)) for e, (_, start, end) in STAYS.items()]
    return spark.createDataFrame(rows, ENCOUNTER_DATES)


def test_drift_is_the_distance_to_the_month_before(spark):
    def line(no, month, race):
        row = dict.fromkeys(RAW_ENCOUNTERS.names) | {"source_file": "f", "line_no": no, "race": race}
        row["landed_at"] = dt.datetime(2025, month, 3)
        return tuple(row[c] for c in RAW_ENCOUNTERS.names)

    # Made-up values; the last line landed twice, and no line landed in February.
    lines = [line(1, 1, "x"), line(2, 1, "y"), line(3, 3, "x"), line(4, 3, None), line(4, 3, None), line(5, 4, "y")]
    got = drift.monthly_value_drift(spark.createDataFrame(lines, RAW_ENCOUNTERS)).orderBy("month").collect()
    race = [(r.month, r.lines, r.new_values, r.drift) for r in got if r.column_name == "race"]
    assert race == [(day("2025-03-01"), 2, 1, 0.5), (day("2025-04-01"), 1, 0, 1.0)]
    assert all(r.drift == 0 for r in got if r.column_name != "race")


def test_drift_reads_counted_values_only(spark, sf0001, capsys):
    drift.monthly_value_drift(tables.raw_encounters(spark, sf0001)).explain()
    assert "raw_encounters" not in capsys.readouterr().out
