"""Declared schemas of the landed tables.

Reading with a declared schema means a changed or malformed export fails at
the scan instead of silently changing types downstream, and Spark skips schema
inference on large folders.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_S = StringType()
_I = IntegerType()


def _fields(names, dtype):
    return [StructField(n, dtype, True) for n in names]


# One landed line of an encounter export. Text columns are raw strings as delivered.
RAW_ENCOUNTERS = StructType(
    _fields(
        [
            "encounter_id", "patient_nbr", "race", "gender", "age", "weight",
            "admission_type_id", "discharge_disposition_id", "admission_source_id",
            "time_in_hospital", "payer_code", "medical_specialty",
        ],
        _S,
    )
    + _fields(
        [
            "num_lab_procedures", "num_procedures", "num_medications",
            "number_outpatient", "number_emergency", "number_inpatient",
        ],
        _I,
    )
    + _fields(["diag_1", "diag_2", "diag_3"], _S)
    + _fields(["number_diagnoses"], _I)
    + _fields(
        [
            "max_glu_serum", "a1c_result", "metformin", "glipizide", "glyburide",
            "pioglitazone", "insulin", "change", "diabetes_med", "readmitted",
            "source_file",
        ],
        _S,
    )
    + [StructField("line_no", LongType(), True), StructField("landed_at", TimestampType(), True)]
)

# Admission and discharge day of each encounter number.
ENCOUNTER_DATES = StructType(
    [
        StructField("encounter_no", LongType(), True),
        StructField("admitted_on", DateType(), True),
        StructField("discharged_on", DateType(), True),
    ]
)

# Manifest of announced landed files.
LANDING_FILES = StructType(
    [
        StructField("file_name", _S, True),
        StructField("feed_id", _S, True),
        StructField("kind", _S, True),
        StructField("landed_at", TimestampType(), True),
        StructField("declared_rows", LongType(), True),
    ]
)

# Stacked lookup of three id lists; ``ordinal`` keeps the source line order.
IDS_MAPPING = StructType(
    [
        StructField("ordinal", LongType(), True),
        StructField("admission_type_id", _S, True),
        StructField("description", _S, True),
    ]
)

SCHEMAS = {
    "raw_encounters": RAW_ENCOUNTERS,
    "encounter_dates": ENCOUNTER_DATES,
    "landing_files": LANDING_FILES,
    "ids_mapping": IDS_MAPPING,
}

# Columns that identify one landed line; rows equal on them are copies.
LINE_KEY = ("source_file", "line_no")
