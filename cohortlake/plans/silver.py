"""Silver encounter tables built from raw landed lines.

``patient_encounters`` is the cleaned fact: typed, sentinel-free, filtered,
one row per encounter (the latest landed version). ``diagnoses_count`` keeps
every raw line that names a patient, with the number of diagnosis codes
present. Quarantine, accounting and duplicate reports reuse the same cleaning
so that every raw line is explained by exactly one rule.

Cleaning is a chain of built-in column expressions over a pruned projection;
the only shuffle is the dedupe, keyed on ``encounter_id`` and pre-aggregated
in every input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.functions import outcomes, text
from cohortlake.operators.dedupe import latest_per_key

# Columns of the silver encounter table, in order.
ENCOUNTER_COLUMNS = (
    "patient_id",
    "encounter_id",
    "age",
    "time_in_hospital",
    "readmitted",
    "diag_1",
    "admission_type_id",
    "discharge_disposition_id",
)

# Landing lineage carried through cleaning; the newest line of an encounter wins.
LINEAGE = ("landed_at", "source_file", "line_no")

# Filters of the silver fact in the order they are checked, with the name a
# rejected line is quarantined under.
REJECT_REASONS = (
    "missing_patient",
    "missing_encounter",
    "bad_stay",
    "bad_admission_type",
    "bad_discharge",
)

DIAGNOSES_COLUMNS = ("patient_nbr", "diag_1", "diag_2", "diag_3", "readmission", "num_diag")


def cleaned_encounter_columns() -> dict[str, Column]:
    """Cleaning expressions of the eight silver columns, over raw column names."""
    age = text.clean_text("age")
    return {
        "patient_id": text.clean_text("patient_nbr"),
        "encounter_id": text.clean_text("encounter_id"),
        "age": F.when(age.isNotNull(), text.strip_range_brackets(age)),
        "time_in_hospital": text.parse_int("time_in_hospital"),
        "readmitted": text.restrict_to(F.upper(text.trim_spaces("readmitted")), outcomes.OUTCOMES),
        "diag_1": text.clean_text("diag_1"),
        "admission_type_id": text.parse_int("admission_type_id"),
        "discharge_disposition_id": text.parse_int("discharge_disposition_id"),
    }


def clean_encounter_lines(raw: DataFrame, extra: Sequence[str | Column] = ()) -> DataFrame:
    """Every raw line with the eight cleaned columns, its lineage and ``extra`` raw columns.

    No row is dropped here; the filters are applied by ``passing_lines``.
    """
    cleaned = cleaned_encounter_columns()
    cols = [expr.alias(name) for name, expr in cleaned.items()]
    cols += [F.col(c) for c in LINEAGE]
    cols += [F.col(c) if isinstance(c, str) else c for c in extra]
    return raw.select(*cols)


def reject_reason() -> Column:
    """The first silver filter a cleaned line fails, or NULL when it passes them all."""
    stay = F.col("time_in_hospital")
    adm = F.col("admission_type_id")
    dis = F.col("discharge_disposition_id")
    return (
        F.when(F.col("patient_id").isNull(), "missing_patient")
        .when(F.col("encounter_id").isNull(), "missing_encounter")
        .when(stay.isNull() | (stay < 0), "bad_stay")
        .when(adm.isNull() | (adm <= 0), "bad_admission_type")
        .when(dis.isNull() | (dis <= 0), "bad_discharge")
    )


def passes_filters() -> Column:
    return (
        F.col("patient_id").isNotNull()
        & F.col("encounter_id").isNotNull()
        & (F.col("time_in_hospital") >= 0)
        & (F.col("admission_type_id") > 0)
        & (F.col("discharge_disposition_id") > 0)
    )


def passing_lines(raw: DataFrame, extra: Sequence[str | Column] = ()) -> DataFrame:
    """Cleaned lines that pass every silver filter, before the dedupe."""
    return clean_encounter_lines(raw, extra).filter(passes_filters())


def latest_encounters(raw: DataFrame, extra: Sequence[str | Column] = ()) -> DataFrame:
    """One cleaned line per encounter: the latest landed, then greatest file, then line.

    Keeps the lineage and ``extra`` columns so that callers can reach back to
    the raw line each silver row came from.
    """
    return latest_per_key(passing_lines(raw, extra), ["encounter_id"], list(LINEAGE))


def patient_encounters(raw: DataFrame) -> DataFrame:
    """The silver encounter table: the eight cleaned columns, one row per encounter."""
    return latest_encounters(raw).select(*ENCOUNTER_COLUMNS)


def encounter_rejects(raw: DataFrame) -> DataFrame:
    """Raw lines that the silver filters drop, each with the first rule it fails."""
    lines = clean_encounter_lines(
        raw, [F.col("encounter_id").alias("raw_encounter_id"), F.col("patient_nbr").alias("raw_patient_nbr")]
    )
    return (
        lines.withColumn("reason", reject_reason())
        .filter(F.col("reason").isNotNull())
        .select(
            "source_file",
            "line_no",
            F.col("raw_encounter_id").alias("encounter_id"),
            F.col("raw_patient_nbr").alias("patient_nbr"),
            "reason",
        )
    )


def reject_summary(raw: DataFrame) -> DataFrame:
    """Accounts for every raw line: kept, superseded, or rejected by its first failed rule.

    One aggregation pass: rejected lines are counted per reason, and among the
    passing lines ``kept`` is the number of distinct encounters (one kept line
    each) and ``superseded`` the rest.
    """
    lines = clean_encounter_lines(raw).withColumn("reason", reject_reason())
    passing = F.col("reason").isNull()
    counts = lines.agg(
        *[F.count_if(F.col("reason") == r).alias(r) for r in REJECT_REASONS],
        F.count_if(passing).alias("__passing"),
        F.count_distinct(F.when(passing, F.col("encounter_id"))).alias("kept"),
    ).withColumn("superseded", F.col("__passing") - F.col("kept"))
    outcomes_ = ("kept", "superseded") + REJECT_REASONS
    stacked = counts.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(o).alias("outcome"), F.col(o).cast("bigint").alias("rows")) for o in outcomes_]
            )
        ).alias("o")
    ).select("o.*")
    return stacked.filter(F.col("rows") > 0)


def duplicate_encounters(raw: DataFrame) -> DataFrame:
    """Encounters with two or more passing lines: versions, distinct outcomes, landing span."""
    return (
        passing_lines(raw)
        .groupBy("encounter_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.count_distinct("readmitted").alias("distinct_outcomes"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
        )
        .filter(F.col("versions") >= 2)
    )


def diagnoses_count(raw: DataFrame) -> DataFrame:
    """The silver diagnosis table: every raw line with a patient, no dedupe."""
    diag = {c: text.clean_text(c) for c in ("diag_1", "diag_2", "diag_3")}
    num = F.lit(0)
    for c in diag.values():
        num = num + c.isNotNull().cast("int")
    return raw.select(
        text.clean_text("patient_nbr").alias("patient_nbr"),
        *[e.alias(n) for n, e in diag.items()],
        text.restrict_to(F.upper(text.trim_spaces("readmitted")), outcomes.OUTCOMES).alias("readmission"),
        num.cast("int").alias("num_diag"),
    ).filter(F.col("patient_nbr").isNotNull())


# Check SQL (DuckDB dialect, over views named after the landed tables) that
# states the same results independently of the Spark plans; tests compare them.

CLEANED_LINES_SQL = r"""
SELECT *,
  CASE WHEN patient_id IS NULL THEN 'missing_patient'
       WHEN encounter_id IS NULL THEN 'missing_encounter'
       WHEN time_in_hospital IS NULL OR time_in_hospital < 0 THEN 'bad_stay'
       WHEN admission_type_id IS NULL OR admission_type_id <= 0 THEN 'bad_admission_type'
       WHEN discharge_disposition_id IS NULL OR discharge_disposition_id <= 0 THEN 'bad_discharge'
  END AS reason
FROM (
  SELECT
    NULLIF(NULLIF(trim(patient_nbr, ' '), ''), '?') AS patient_id,
    NULLIF(NULLIF(trim(encounter_id, ' '), ''), '?') AS encounter_id,
    regexp_replace(regexp_replace(NULLIF(NULLIF(trim(age, ' '), ''), '?'), '^\[', ''), '\)$', '') AS age,
    TRY_CAST(NULLIF(regexp_extract(time_in_hospital, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS time_in_hospital,
    CASE WHEN upper(trim(readmitted, ' ')) IN ('NO', '<30', '>30') THEN upper(trim(readmitted, ' ')) END AS readmitted,
    NULLIF(NULLIF(trim(diag_1, ' '), ''), '?') AS diag_1,
    TRY_CAST(NULLIF(regexp_extract(admission_type_id, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS admission_type_id,
    TRY_CAST(NULLIF(regexp_extract(discharge_disposition_id, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS discharge_disposition_id,
    landed_at, source_file, line_no,
    encounter_id AS raw_encounter_id, patient_nbr AS raw_patient_nbr,
    admission_source_id AS raw_admission_source_id, medical_specialty AS raw_medical_specialty,
    number_inpatient AS raw_number_inpatient, a1c_result AS raw_a1c_result,
    diabetes_med AS raw_diabetes_med, change AS raw_change, payer_code AS raw_payer_code
  FROM raw_encounters
)
"""

LATEST_LINES_SQL = f"""
SELECT * FROM ({CLEANED_LINES_SQL}) WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY landed_at DESC, source_file DESC, line_no DESC) = 1
"""

PATIENT_ENCOUNTERS_SQL = f"""
SELECT patient_id, encounter_id, age, time_in_hospital, readmitted, diag_1,
       admission_type_id, discharge_disposition_id
FROM ({LATEST_LINES_SQL})
"""

DIAGNOSES_COUNT_SQL = r"""
SELECT patient_nbr, diag_1, diag_2, diag_3, readmission,
       CAST((diag_1 IS NOT NULL)::INT + (diag_2 IS NOT NULL)::INT + (diag_3 IS NOT NULL)::INT AS INTEGER) AS num_diag
FROM (
  SELECT
    NULLIF(NULLIF(trim(patient_nbr, ' '), ''), '?') AS patient_nbr,
    NULLIF(NULLIF(trim(diag_1, ' '), ''), '?') AS diag_1,
    NULLIF(NULLIF(trim(diag_2, ' '), ''), '?') AS diag_2,
    NULLIF(NULLIF(trim(diag_3, ' '), ''), '?') AS diag_3,
    CASE WHEN upper(trim(readmitted, ' ')) IN ('NO', '<30', '>30') THEN upper(trim(readmitted, ' ')) END AS readmission
  FROM raw_encounters
) WHERE patient_nbr IS NOT NULL
"""

ENCOUNTER_REJECTS_SQL = f"""
SELECT source_file, line_no, raw_encounter_id AS encounter_id, raw_patient_nbr AS patient_nbr, reason
FROM ({CLEANED_LINES_SQL}) WHERE reason IS NOT NULL
"""

REJECT_SUMMARY_SQL = f"""
WITH l AS ({CLEANED_LINES_SQL}),
kept AS (SELECT count(DISTINCT encounter_id) AS n FROM l WHERE reason IS NULL),
passing AS (SELECT count(*) AS n FROM l WHERE reason IS NULL)
SELECT outcome, CAST(rows AS BIGINT) AS rows FROM (
  SELECT reason AS outcome, count(*) AS rows FROM l WHERE reason IS NOT NULL GROUP BY reason
  UNION ALL SELECT 'kept', n FROM kept
  UNION ALL SELECT 'superseded', passing.n - kept.n FROM passing, kept
) WHERE rows > 0
"""

DUPLICATE_ENCOUNTERS_SQL = f"""
SELECT encounter_id, CAST(count(*) AS BIGINT) AS versions,
       CAST(count(DISTINCT readmitted) AS BIGINT) AS distinct_outcomes,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM ({CLEANED_LINES_SQL}) WHERE reason IS NULL
GROUP BY encounter_id HAVING count(*) >= 2
"""
