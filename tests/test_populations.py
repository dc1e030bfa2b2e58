"""Exports for outside research: patients stay apart but cannot be named, and small groups are left out."""

from __future__ import annotations

import pytest
from cohortlake.plans import populations, silver
from cohortlake.sources import tables

from compare import diff

# A made-up key for the patient hash.
SECRET = "0f" * 32


def test_each_patient_has_one_key_that_depends_on_the_secret(spark, sf0001, capsys):
    raw = tables.raw_encounters(spark, sf0001)
    everyone = [
        populations.deidentified_encounters(raw, spark.createDataFrame([(s,)], "secret string"), min_patients=1)
        for s in (SECRET, SECRET[::-1])
    ]
    patients = silver.patient_encounters(raw).select("patient_id").distinct()
    keys = [df.select("patient_key").distinct() for df in everyone]
    assert keys[0].count() == patients.count()
    assert keys[0].intersect(keys[1]).isEmpty()
    everyone[0].explain("extended")
    plan = capsys.readouterr().out
    assert "sha2" in plan and SECRET not in plan
