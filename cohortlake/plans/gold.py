"""Gold readmission metrics over the silver tables.

``enc`` is the silver encounter table and ``diag`` the silver diagnosis table.
In the gold tables "readmitted" means within 30 days; the diagnosis-count
analysis uses the broader "at any time". A NULL outcome stays in every
denominator except the outcome distribution's.

Each breakdown is one grouped aggregation (partial aggregate, hash exchange on
the segment, final aggregate); lookup labels are joined to the counted ids,
so no encounter row takes part in a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.functions import outcomes
from cohortlake.operators.ordering import label_rank
from cohortlake.operators.rates import event_rate, percent_by, rate_by, rate_by_label, share_of_total
from cohortlake.plans import lookups, silver

RATE_COLUMNS = ("total_cases", "readmitted_cases", "readmission_rate")


def readmissions_summary(enc: DataFrame) -> DataFrame:
    """One row: distinct patients, encounters, mean stay and the 30-day rate (5 decimals)."""
    return enc.agg(
        F.count_distinct("patient_id").alias("total_patients"),
        F.count(F.lit(1)).alias("total_encounters"),
        F.avg(F.col("time_in_hospital").cast("double")).alias("avg_length_of_stay"),
        event_rate(outcomes.readmitted_30d()).alias("readmission_rate_30d"),
    )


def readmission_distribution(enc: DataFrame) -> DataFrame:
    """Count and 0-1 share of each valid outcome, ordered by outcome text."""
    counts = (
        enc.filter(F.col("readmitted").isin(list(outcomes.OUTCOMES)))
        .groupBy("readmitted")
        .agg(F.count(F.lit(1)).alias("total_cases"))
    )
    return share_of_total(counts, "total_cases", "percentage").orderBy("readmitted")


def readmission_by_age(enc: DataFrame, event=None) -> DataFrame:
    """30-day rate per non-NULL age band, ordered by band text."""
    event = outcomes.readmitted_30d() if event is None else event
    rated = rate_by(enc.filter(F.col("age").isNotNull()), [F.col("age").alias("age_bucket")], event)
    return rated.orderBy("age_bucket")


def readmission_by_diagnosis(enc: DataFrame) -> DataFrame:
    """30-day rate per non-NULL primary diagnosis code, largest groups first."""
    rated = rate_by(enc.filter(F.col("diag_1").isNotNull()), ["diag_1"], outcomes.readmitted_30d())
    return rated.orderBy(F.col("total_cases").desc(), F.col("diag_1"))


def readmission_by_los(enc: DataFrame) -> DataFrame:
    """30-day rate per length-of-stay bucket, in bucket order."""
    rated = rate_by(
        enc.filter(F.col("time_in_hospital").isNotNull()),
        [outcomes.los_bucket().alias("los_bucket")],
        outcomes.readmitted_30d(),
    )
    return rated.orderBy(label_rank("los_bucket", outcomes.LOS_ORDER))


def _by_label(enc: DataFrame, dim: DataFrame, key: str, out: str) -> DataFrame:
    rated = rate_by_label(enc, dim, key, "description", out, outcomes.readmitted_30d())
    return rated.orderBy(F.col("total_cases").desc(), F.col(out))


def readmission_by_discharge(enc: DataFrame, dim: DataFrame) -> DataFrame:
    """30-day rate per discharge disposition label; unmatched or NULL labels are ``Unknown``."""
    return _by_label(enc, dim, "discharge_disposition_id", "discharge_disposition")


def readmission_by_admission_type(enc: DataFrame, dim: DataFrame) -> DataFrame:
    """30-day rate per admission type label; unmatched or NULL labels are ``Unknown``."""
    return _by_label(enc, dim, "admission_type_id", "admission_type")


def diagnosis_count_histogram(diag: DataFrame) -> DataFrame:
    return diag.groupBy("num_diag").agg(F.count(F.lit(1)).alias("rows")).orderBy("num_diag")


def readmission_by_diagnosis_count(diag: DataFrame) -> DataFrame:
    """Any-time readmission percentage (2 decimals, half up) per number of diagnosis codes."""
    return percent_by(diag, ["num_diag"], outcomes.readmitted_any("readmission")).orderBy("num_diag")


GOLD_TABLES = (
    "readmissions_summary",
    "readmission_distribution",
    "readmission_by_age",
    "readmission_by_diagnosis",
    "readmission_by_los",
    "readmission_by_discharge",
    "readmission_by_admission_type",
)


def gold_tables(enc: DataFrame, admission_type_dim: DataFrame, discharge_dim: DataFrame) -> dict[str, DataFrame]:
    """The seven gold tables, keyed by table name."""
    return {
        "readmissions_summary": readmissions_summary(enc),
        "readmission_distribution": readmission_distribution(enc),
        "readmission_by_age": readmission_by_age(enc),
        "readmission_by_diagnosis": readmission_by_diagnosis(enc),
        "readmission_by_los": readmission_by_los(enc),
        "readmission_by_discharge": readmission_by_discharge(enc, discharge_dim),
        "readmission_by_admission_type": readmission_by_admission_type(enc, admission_type_dim),
    }


# Check SQL (DuckDB dialect) for the gold tables, over a silver encounter
# relation ``enc`` and a silver diagnosis relation ``diag`` supplied as CTEs.
# Half-up rounding is done in integers, since DuckDB rounds ties differently.

READMISSIONS_SUMMARY_SQL = """
SELECT CAST(count(DISTINCT patient_id) AS BIGINT) AS total_patients,
       CAST(count(*) AS BIGINT) AS total_encounters,
       avg(CAST(time_in_hospital AS DOUBLE)) AS avg_length_of_stay,
       CAST(CASE WHEN count(*) > 0 THEN
         floor((200000 * count(*) FILTER (WHERE readmitted = '<30') + count(*)) / (2 * count(*))) / 100000
       END AS DECIMAL(6,5)) AS readmission_rate_30d
FROM enc
"""

READMISSION_DISTRIBUTION_SQL = """
WITH c AS (SELECT readmitted, count(*) AS total_cases FROM enc
           WHERE readmitted IN ('NO', '<30', '>30') GROUP BY readmitted)
SELECT readmitted, CAST(total_cases AS BIGINT) AS total_cases,
       CAST(total_cases AS DOUBLE) / (SELECT CAST(sum(total_cases) AS DOUBLE) FROM c) AS percentage
FROM c ORDER BY readmitted
"""


def rate_sql(segment: str, alias: str, source: str = "enc", where: str = "TRUE", event: str = "readmitted = '<30'") -> str:
    return f"""
SELECT {segment} AS {alias}, CAST(count(*) AS BIGINT) AS total_cases,
       CAST(count(*) FILTER (WHERE {event}) AS BIGINT) AS readmitted_cases,
       CAST(count(*) FILTER (WHERE {event}) AS DOUBLE) / count(*) AS readmission_rate
FROM {source} WHERE {where} GROUP BY {segment}
"""


READMISSION_BY_AGE_SQL = rate_sql("age", "age_bucket", where="age IS NOT NULL") + " ORDER BY age_bucket"
READMISSION_BY_DIAGNOSIS_SQL = (
    rate_sql("diag_1", "diag_1", where="diag_1 IS NOT NULL") + " ORDER BY total_cases DESC, diag_1"
)


def label_rate_sql(dim: str, key: str, alias: str, source: str = "enc") -> str:
    return rate_sql("coalesce(description, 'Unknown')", alias, source=f"{source} LEFT JOIN {dim} USING ({key})")


READMISSION_BY_DISCHARGE_SQL = (
    label_rate_sql("discharge_dim", "discharge_disposition_id", "discharge_disposition")
    + " ORDER BY total_cases DESC, discharge_disposition"
)
READMISSION_BY_ADMISSION_TYPE_SQL = (
    label_rate_sql("admission_type_dim", "admission_type_id", "admission_type") + " ORDER BY total_cases DESC, admission_type"
)
DIAGNOSIS_COUNT_HISTOGRAM_SQL = """
SELECT num_diag, CAST(count(*) AS BIGINT) AS rows FROM diag GROUP BY num_diag ORDER BY num_diag
"""
READMISSION_BY_DIAGNOSIS_COUNT_SQL = """
SELECT num_diag, CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE readmission IN ('<30', '>30')) AS BIGINT) AS readmitted_rows,
       CAST(floor((20000 * count(*) FILTER (WHERE readmission IN ('<30', '>30')) + count(*)) / (2 * count(*))) / 100
            AS DECIMAL(27,2)) AS readmission_rate_pct
FROM diag GROUP BY num_diag ORDER BY num_diag
"""


def over_silver(sql: str) -> str:
    """Make a gold check query standalone over the landed tables' views."""
    return (
        f"WITH enc AS ({silver.PATIENT_ENCOUNTERS_SQL}), diag AS ({silver.DIAGNOSES_COUNT_SQL}), "
        f"admission_type_dim AS ({lookups.ADMISSION_TYPE_MAPPING_SQL}), "
        f"discharge_dim AS ({lookups.DISCHARGE_DISPOSITION_MAPPING_SQL}), "
        f"admission_source_dim AS ({lookups.ADMISSION_SOURCE_MAPPING_SQL}) "
        f"SELECT * FROM ({sql})"
    )


def over_gold(sql: str) -> str:
    """Make a check query over the gold relations standalone over the landed tables."""
    gold = {
        "readmissions_summary": READMISSIONS_SUMMARY_SQL,
        "readmission_distribution": READMISSION_DISTRIBUTION_SQL,
        "readmission_by_age": READMISSION_BY_AGE_SQL,
        "readmission_by_diagnosis": READMISSION_BY_DIAGNOSIS_SQL,
        "readmission_by_discharge": READMISSION_BY_DISCHARGE_SQL,
        "readmission_by_admission_type": READMISSION_BY_ADMISSION_TYPE_SQL,
    }
    ctes = ", ".join(f"{name} AS (SELECT * FROM ({q}))" for name, q in gold.items())
    return over_silver(f"WITH {ctes} SELECT * FROM ({sql})")
