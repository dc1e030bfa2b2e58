"""Daily releases go on where they stopped; month sketches and the cube against plain counts."""

import datetime as dt
import os
from collections import Counter
from itertools import product

from cohortlake.functions import outcomes
from cohortlake.jobs import cohorts as cohort_jobs
from cohortlake.plans import lookups, releases, silver
from cohortlake.sources import tables

from compare import same_rows


def test_cube_counts_every_combination(spark, sf0001):
    dims = lookups.dimensions(tables.ids_mapping(spark, sf0001))
    labels = {
        key: {r[0]: r[1] for r in dims[name].collect()}
        for key, name in (("discharge_disposition_id", lookups.DISCHARGE_DISPOSITION), ("admission_type_id", lookups.ADMISSION_TYPE))
    }
    enc = silver.patient_encounters(tables.raw_encounters(spark, sf0001)).withColumn("stay", outcomes.los_bucket())
    total, readmitted = Counter(), Counter()
    for row in enc.collect():
        named = ["Unknown" if (label := labels[key].get(row[key])) is None else label for key in labels]
        traits = (row.age, row.stay, *named)
        for chosen in product((0, 1), repeat=4):
            key = (int("".join(map(str, chosen)), 2), *(t if c else None for t, c in zip(traits, chosen)))
            total[key] += 1
            readmitted[key] += row.readmitted == "<30"
    expected = [(*key, n, readmitted[key], readmitted[key] / n) for key, n in total.items()]
    assert same_rows(cohort_jobs.readmission_cube(spark, sf0001).collect(), expected)
