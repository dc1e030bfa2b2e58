"""Cohort breakdowns beyond the gold tables: more segments, patients and rankings.

All breakdowns reuse the silver cleaning and dedupe. Attributes that silver
does not keep (admission source, specialty, prior visits, HbA1c) are carried
from the raw line each silver row was kept from, through the same dedupe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlake.functions import outcomes, text
from cohortlake.operators.joins import lookup_label
from cohortlake.operators.rates import rate_by, rate_by_label
from cohortlake.plans import silver
from cohortlake.plans.gold import label_rate_sql, rate_sql

# Segment kinds of the long segment table, in the order the gold tables list them.
SEGMENT_KINDS = ("age", "diagnosis", "length_of_stay", "discharge", "admission_type")

# Prior-year inpatient visits at or above this value share one group.
PRIOR_INPATIENT_CAP = 5

TOP_PATIENTS = 20
TOP_SEGMENTS = 5
TOP_SEGMENT_MIN_CASES = 1000


def encounters_with(raw: DataFrame, *extra) -> DataFrame:
    """Silver encounters plus raw attributes of the line each one was kept from."""
    return silver.latest_encounters(raw, list(extra))


def readmission_by_admission_source(raw: DataFrame, source_dim: DataFrame) -> DataFrame:
    enc = encounters_with(raw, text.parse_int("admission_source_id").alias("admission_source_id"))
    return rate_by_label(
        enc, source_dim, "admission_source_id", "description", "admission_source", outcomes.readmitted_30d()
    )


def readmission_any_by_age(enc: DataFrame) -> DataFrame:
    rated = rate_by(
        enc.filter(F.col("age").isNotNull()), [F.col("age").alias("age_bucket")], outcomes.readmitted_any()
    )
    return rated.orderBy("age_bucket")


def segment_sets(enc: DataFrame, admission_type_dim: DataFrame, discharge_dim: DataFrame) -> DataFrame:
    """All five gold breakdowns as one long table, computed in a single pass.

    Each encounter is expanded to one (kind, segment) pair per breakdown and a
    single aggregation counts them, instead of scanning silver five times.
    Lookup ids are counted as ids; the few counted rows then get their labels.
    """
    plain = {
        "age": F.col("age"),
        "diagnosis": F.col("diag_1"),
        "length_of_stay": F.when(F.col("time_in_hospital").isNotNull(), outcomes.los_bucket()),
    }
    looked_up = {
        "discharge": ("discharge_disposition_id", discharge_dim),
        "admission_type": ("admission_type_id", admission_type_dim),
    }
    none = F.lit(None)
    pairs = [F.struct(F.lit(k).alias("segment_kind"), v.alias("segment"), none.cast("int").alias("id")) for k, v in plain.items()]
    pairs += [
        F.struct(F.lit(k).alias("segment_kind"), none.cast("string").alias("segment"), F.col(key).alias("id"))
        for k, (key, _) in looked_up.items()
    ]
    by_id = F.col("segment_kind").isin(*looked_up)
    counted = (
        enc.select("readmitted", F.inline(F.array(*pairs)))
        .where(by_id | F.col("segment").isNotNull())
        .groupBy("segment_kind", "segment", "id")
        .agg(F.count(F.lit(1)).alias("total"), F.count_if(outcomes.readmitted_30d()).alias("readmitted"))
    )
    discharges, types = (
        dim.select(F.lit(k).alias("segment_kind"), F.col(key).alias("id"), F.col("description").alias("label"))
        for k, (key, dim) in looked_up.items()
    )
    labelled = counted.join(discharges.unionByName(types), ["segment_kind", "id"], "left")
    segment = F.when(by_id, F.coalesce("label", F.lit("Unknown"))).otherwise(F.col("segment"))
    grouped = labelled.groupBy("segment_kind", segment.alias("segment")).agg(
        F.sum("total").alias("total_cases"), F.sum("readmitted").alias("readmitted_cases")
    )
    return grouped.withColumn("readmission_rate", F.col("readmitted_cases").cast("double") / F.col("total_cases"))


def readmission_by_age_and_los(enc: DataFrame) -> DataFrame:
    return rate_by(
        enc.filter(F.col("age").isNotNull()),
        [F.col("age").alias("age_bucket"), outcomes.los_bucket().alias("los_bucket")],
        outcomes.readmitted_30d(),
    )


def readmission_cube(enc: DataFrame, admission_type_dim: DataFrame, discharge_dim: DataFrame) -> DataFrame:
    """30-day rate for every combination of age band, stay, discharge and admission type, and every coarser one.

    ``level`` tells which traits a row is split by: 8 for age, 4 for stay, 2
    for discharge and 1 for admission type, added up; the others are NULL.
    Encounters are counted per combination of ids before labels are attached.
    """
    ids = ["age_bucket", "los_bucket", "discharge_disposition_id", "admission_type_id"]
    counted = (
        enc.withColumns({"age_bucket": F.col("age"), "los_bucket": outcomes.los_bucket()})
        .groupBy(*ids)
        .agg(F.count(F.lit(1)).alias("total_cases"), F.count_if(outcomes.readmitted_30d()).alias("readmitted_cases"))
    )
    for dim, key, name in (
        (discharge_dim, "discharge_disposition_id", "discharge_disposition"),
        (admission_type_dim, "admission_type_id", "admission_type"),
    ):
        counted = lookup_label(counted, dim, key, key, "description", name)
    traits = ["age_bucket", "los_bucket", "discharge_disposition", "admission_type"]
    sums = (F.sum(c).alias(c) for c in ("total_cases", "readmitted_cases"))
    cube = counted.cube(*traits).agg((F.lit(15) - F.grouping_id()).cast("int").alias("level"), *sums)
    rate = F.col("readmitted_cases").cast("double") / F.col("total_cases")
    return cube.select("level", *traits, "total_cases", "readmitted_cases", rate.alias("readmission_rate"))


def readmission_by_medical_specialty(raw: DataFrame) -> DataFrame:
    specialty = F.coalesce(text.clean_text("medical_specialty"), F.lit("Unknown"))
    enc = encounters_with(raw, specialty.alias("medical_specialty"))
    return rate_by(enc, ["medical_specialty"], outcomes.readmitted_30d())


def readmission_by_payer(raw: DataFrame) -> DataFrame:
    """30-day rate per payer code of the kept raw line; NULL, empty or ``?`` is ``Unknown``."""
    payer = F.coalesce(text.clean_text("payer_code"), F.lit("Unknown"))
    enc = encounters_with(raw, payer.alias("payer_code"))
    return rate_by(enc, ["payer_code"], outcomes.readmitted_30d())


def readmission_by_prior_inpatient(raw: DataFrame) -> DataFrame:
    enc = encounters_with(raw, "number_inpatient").filter(F.col("number_inpatient").isNotNull())
    prior = F.least(F.col("number_inpatient"), F.lit(PRIOR_INPATIENT_CAP)).cast("int").alias("prior_inpatient")
    return rate_by(enc, [prior], outcomes.readmitted_30d()).orderBy("prior_inpatient")


def readmission_by_a1c_result(raw: DataFrame) -> DataFrame:
    enc = encounters_with(raw, text.trim_spaces("a1c_result").alias("a1c_result"))
    return rate_by(enc, ["a1c_result"], outcomes.readmitted_30d())


def encounters_per_patient(enc: DataFrame) -> DataFrame:
    per_patient = enc.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("encounters"), F.count_if(outcomes.readmitted_30d()).alias("readmitted_30d")
    )
    return (
        per_patient.groupBy("encounters")
        .agg(F.count(F.lit(1)).alias("patients"), F.sum("readmitted_30d").cast("bigint").alias("readmitted_30d"))
        .orderBy("encounters")
    )


def top_readmitted_patients(enc: DataFrame, k: int = TOP_PATIENTS) -> DataFrame:
    per_patient = enc.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.count_if(outcomes.readmitted_30d()).cast("bigint").alias("readmitted_30d"),
    )
    return per_patient.orderBy(
        F.col("readmitted_30d").desc(), F.col("encounters").desc(), F.col("patient_id")
    ).limit(k)


def top_risk_segments(segments: DataFrame, min_cases: int = TOP_SEGMENT_MIN_CASES, k: int = TOP_SEGMENTS) -> DataFrame:
    order = [
        F.col("readmission_rate").desc(),
        F.col("total_cases").desc(),
        F.col("segment_kind"),
        F.col("segment"),
    ]
    top = segments.filter(F.col("total_cases") >= min_cases).orderBy(*order).limit(k)
    # The window sees at most k rows.
    ranked = top.withColumn("rank", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)))
    return ranked.select(
        F.col("rank").cast("int"), "segment_kind", "segment", "total_cases", "readmitted_cases", "readmission_rate"
    )


def stay_by_outcome(enc: DataFrame) -> DataFrame:
    return enc.groupBy("readmitted").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.avg(F.col("time_in_hospital").cast("double")).alias("avg_stay"),
        F.min("time_in_hospital").alias("min_stay"),
        F.max("time_in_hospital").alias("max_stay"),
    )


def patient_cohort_summary(enc: DataFrame) -> DataFrame:
    return enc.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.sum(F.col("time_in_hospital").cast("bigint")).alias("total_stay_days"),
        F.count_if(outcomes.readmitted_30d()).cast("bigint").alias("readmitted_30d"),
        F.count_if(outcomes.readmitted_any()).cast("bigint").alias("readmitted_any"),
        F.count_distinct("age").alias("age_bands"),
    )


# ICD-9-CM chapters of numeric diagnosis codes: (first code, last code, chapter).
ICD9_CHAPTERS = (
    (1, 139, "Infectious and parasitic"),
    (140, 239, "Neoplasms"),
    (240, 279, "Endocrine, nutritional, metabolic and immunity"),
    (280, 289, "Blood"),
    (290, 319, "Mental"),
    (320, 389, "Nervous system and sense organs"),
    (390, 459, "Circulatory"),
    (460, 519, "Respiratory"),
    (520, 579, "Digestive"),
    (580, 629, "Genitourinary"),
    (630, 679, "Pregnancy and childbirth"),
    (680, 709, "Skin"),
    (710, 739, "Musculoskeletal"),
    (740, 759, "Congenital anomalies"),
    (760, 779, "Perinatal"),
    (780, 799, "Symptoms and ill-defined conditions"),
    (800, 999, "Injury and poisoning"),
)
# Chapters of the lettered code families.
ICD9_SUPPLEMENTARY = "Supplementary (V codes)"
ICD9_EXTERNAL = "External causes (E codes)"
ICD9_OTHER = "Other"


def diagnosis_chapter(c: str = "diag_1"):
    """The ICD-9-CM chapter of a diagnosis code; lettered codes match in either case."""
    code = F.upper(F.col(c))
    number = F.split(code, r"\.").getItem(0).try_cast("int")
    chapter = F.when(code.startswith("V"), ICD9_SUPPLEMENTARY).when(code.startswith("E"), ICD9_EXTERNAL)
    for lo, hi, name in ICD9_CHAPTERS:
        chapter = chapter.when(number.between(lo, hi), name)
    return F.when(F.col(c).isNotNull(), chapter.otherwise(ICD9_OTHER))


def readmission_by_diagnosis_chapter(enc: DataFrame) -> DataFrame:
    """30-day rate per ICD-9 chapter of the primary diagnosis, largest groups first."""
    rated = rate_by(
        enc.filter(F.col("diag_1").isNotNull()),
        [diagnosis_chapter().alias("diagnosis_chapter")],
        outcomes.readmitted_30d(),
    )
    return rated.orderBy(F.col("total_cases").desc(), "diagnosis_chapter")


def readmission_by_medication_change(raw: DataFrame) -> DataFrame:
    """30-day rate per (diabetes medication prescribed, medication changed) pair."""
    enc = encounters_with(
        raw,
        text.trim_spaces("diabetes_med").alias("diabetes_med"),
        text.trim_spaces("change").alias("medication_change"),
    )
    return rate_by(enc, ["diabetes_med", "medication_change"], outcomes.readmitted_30d())


# Check SQL (DuckDB dialect). Queries over ``enc`` and the dimensions are
# wrapped with ``gold.over_silver``; the kept-line attributes come from the
# latest-line relation of the silver check SQL.


_LATEST = f"({silver.LATEST_LINES_SQL})"

READMISSION_BY_ADMISSION_SOURCE_SQL = label_rate_sql(
    "admission_source_dim",
    "admission_source_id",
    "admission_source",
    source="(SELECT *, TRY_CAST(NULLIF(regexp_extract(raw_admission_source_id, '^\\s*([+-]?[0-9]+)\\s*$', 1), '') AS INTEGER) "
    f"AS admission_source_id FROM {_LATEST})",
)
READMISSION_ANY_BY_AGE_SQL = rate_sql(
    "age", "age_bucket", where="age IS NOT NULL", event="readmitted IN ('<30', '>30')"
)
READMISSION_BY_MEDICAL_SPECIALTY_SQL = rate_sql(
    "coalesce(NULLIF(NULLIF(trim(raw_medical_specialty, ' '), ''), '?'), 'Unknown')", "medical_specialty", _LATEST
)
READMISSION_BY_PAYER_SQL = rate_sql(
    "coalesce(NULLIF(NULLIF(trim(raw_payer_code, ' '), ''), '?'), 'Unknown')", "payer_code", _LATEST
)
READMISSION_BY_PRIOR_INPATIENT_SQL = (
    rate_sql(
        f"CAST(least(raw_number_inpatient, {PRIOR_INPATIENT_CAP}) AS INTEGER)",
        "prior_inpatient",
        _LATEST,
        where="raw_number_inpatient IS NOT NULL",
    )
    + " ORDER BY prior_inpatient"
)
READMISSION_BY_A1C_RESULT_SQL = rate_sql("trim(raw_a1c_result, ' ')", "a1c_result", _LATEST)
ENCOUNTERS_PER_PATIENT_SQL = """
SELECT CAST(encounters AS BIGINT) AS encounters, CAST(count(*) AS BIGINT) AS patients,
       CAST(sum(r) AS BIGINT) AS readmitted_30d
FROM (SELECT patient_id, count(*) AS encounters, count(*) FILTER (WHERE readmitted = '<30') AS r
      FROM enc GROUP BY patient_id)
GROUP BY encounters ORDER BY encounters
"""
TOP_READMITTED_PATIENTS_SQL = f"""
SELECT patient_id, CAST(count(*) AS BIGINT) AS encounters,
       CAST(count(*) FILTER (WHERE readmitted = '<30') AS BIGINT) AS readmitted_30d
FROM enc GROUP BY patient_id
ORDER BY readmitted_30d DESC, encounters DESC, patient_id LIMIT {TOP_PATIENTS}
"""
STAY_BY_OUTCOME_SQL = """
SELECT readmitted, CAST(count(*) AS BIGINT) AS encounters, avg(CAST(time_in_hospital AS DOUBLE)) AS avg_stay,
       min(time_in_hospital) AS min_stay, max(time_in_hospital) AS max_stay
FROM enc GROUP BY readmitted
"""
PATIENT_COHORT_SUMMARY_SQL = """
SELECT patient_id, CAST(count(*) AS BIGINT) AS encounters, CAST(sum(time_in_hospital) AS BIGINT) AS total_stay_days,
       CAST(count(*) FILTER (WHERE readmitted = '<30') AS BIGINT) AS readmitted_30d,
       CAST(count(*) FILTER (WHERE readmitted IN ('<30', '>30')) AS BIGINT) AS readmitted_any,
       CAST(count(DISTINCT age) AS BIGINT) AS age_bands
FROM enc GROUP BY patient_id
"""

_CHAPTER_SQL = (
    "CASE WHEN upper(diag_1) LIKE 'V%' THEN 'Supplementary (V codes)' "
    "WHEN upper(diag_1) LIKE 'E%' THEN 'External causes (E codes)' "
    + " ".join(
        f"WHEN TRY_CAST(split_part(diag_1, '.', 1) AS INTEGER) BETWEEN {lo} AND {hi} THEN '{name}'"
        for lo, hi, name in ICD9_CHAPTERS
    )
    + " ELSE 'Other' END"
)
READMISSION_BY_DIAGNOSIS_CHAPTER_SQL = (
    rate_sql(_CHAPTER_SQL, "diagnosis_chapter", "enc", where="diag_1 IS NOT NULL")
    + " ORDER BY total_cases DESC, diagnosis_chapter"
)
READMISSION_BY_MEDICATION_CHANGE_SQL = f"""
SELECT trim(raw_diabetes_med, ' ') AS diabetes_med, trim(raw_change, ' ') AS medication_change,
       CAST(count(*) AS BIGINT) AS total_cases,
       CAST(count(*) FILTER (WHERE readmitted = '<30') AS BIGINT) AS readmitted_cases,
       CAST(count(*) FILTER (WHERE readmitted = '<30') AS DOUBLE) / count(*) AS readmission_rate
FROM {_LATEST} GROUP BY 1, 2
"""
