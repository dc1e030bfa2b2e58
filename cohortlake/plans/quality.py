"""Data-quality checks and landing reconciliation.

Checks over the silver encounter table (profile, domains, key uniqueness,
unmapped lookup ids), cross-checks between gold tables, and reconciliation of
landed lines with the file manifest. The manifest and the lookup dimensions
are small; they are broadcast only after a row-bound check, and the raw side
is never shuffled for a join.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.functions import outcomes, text
from cohortlake.operators.checks import column_profile, distinct_with_null, preview_table, profile_schema
from cohortlake.operators.joins import join_spread
from cohortlake.plans import silver

SECONDS_PER_DAY = 24 * 60 * 60


def profile_silver_encounters(enc: DataFrame) -> DataFrame:
    return profile_schema(enc)


def distinct_readmitted_values(enc: DataFrame) -> DataFrame:
    return enc.select("readmitted").distinct().orderBy(F.col("readmitted").asc_nulls_first())


def first_age_bands(enc: DataFrame, k: int = 20) -> DataFrame:
    """The first ``k`` distinct age texts by code point, NULL first."""
    return enc.select("age").distinct().orderBy(F.col("age").asc_nulls_first()).limit(k)


def preview_silver_encounters(enc: DataFrame, max_rows: int = 5) -> DataFrame:
    return preview_table(enc, max_rows)


def encounter_key_uniqueness(raw: DataFrame, enc: DataFrame) -> DataFrame:
    """Rows beside distinct cleaned encounter keys, before (raw) and after (silver) the dedupe."""
    raw_key = text.clean_text("encounter_id")
    before = raw.agg(
        F.lit("raw").alias("stage"),
        F.count(F.lit(1)).alias("rows"),
        distinct_with_null(raw_key).cast("bigint").alias("distinct_keys"),
    )
    after = enc.agg(
        F.lit("silver").alias("stage"),
        F.count(F.lit(1)).alias("rows"),
        distinct_with_null(F.col("encounter_id")).cast("bigint").alias("distinct_keys"),
    )
    return before.unionByName(after)


def silver_domain_check(enc: DataFrame) -> DataFrame:
    """One row of domain violations in the silver table; ``passed`` when there are none."""
    stay, adm, dis = F.col("time_in_hospital"), F.col("admission_type_id"), F.col("discharge_disposition_id")
    bad_outcome = F.col("readmitted").isNotNull() & ~F.col("readmitted").isin(list(outcomes.OUTCOMES))
    bracketed = F.col("age").startswith("[") | F.col("age").endswith(")")
    bad_range = (
        stay.isNull() | adm.isNull() | dis.isNull()
        | F.col("patient_id").isNull() | F.col("encounter_id").isNull()
        | (stay < 0) | (adm <= 0) | (dis <= 0)
    )
    counts = enc.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(bad_outcome).cast("bigint").alias("bad_outcome_rows"),
        F.count_if(F.coalesce(bracketed, F.lit(False))).cast("bigint").alias("bracketed_age_rows"),
        F.count_if(bad_range).cast("bigint").alias("bad_range_rows"),
    )
    return counts.withColumn(
        "passed",
        (F.col("bad_outcome_rows") == 0) & (F.col("bracketed_age_rows") == 0) & (F.col("bad_range_rows") == 0),
    )


def unmapped_lookup_ids(enc: DataFrame, admission_type_dim: DataFrame, discharge_dim: DataFrame) -> DataFrame:
    """Lookup ids used by silver encounters that their dimension lacks; both are counted in one pass."""
    dims = {"admission_type": ("admission_type_id", admission_type_dim), "discharge_disposition": ("discharge_disposition_id", discharge_dim)}
    ids = [F.struct(F.lit(name).alias("dimension"), F.col(key).alias("id")) for name, (key, _) in dims.items()]
    used = enc.select(F.inline(F.array(*ids))).groupBy("dimension", "id").agg(F.count(F.lit(1)).alias("encounters"))
    types, discharges = (dim.select(F.lit(name).alias("dimension"), F.col(key).alias("id")) for name, (key, dim) in dims.items())
    return used.join(types.unionByName(discharges), ["dimension", "id"], "left_anti")


def gold_reconciliation(enc: DataFrame, gold_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Named cross-checks of gold totals against each other and against silver."""
    total = gold_tables["readmissions_summary"].select(F.col("total_encounters").cast("bigint")).scalar()
    silver_counts = enc.agg(
        F.count_if(F.col("age").isNotNull()).alias("age"),
        F.count_if(F.col("diag_1").isNotNull()).alias("diag"),
        F.count_if(F.col("readmitted").isNotNull()).alias("outcome"),
    )

    def summed(name: str):
        return gold_tables[name].select(F.sum("total_cases").cast("bigint")).scalar()

    checks = [
        ("los_total", total, summed("readmission_by_los")),
        ("discharge_total", total, summed("readmission_by_discharge")),
        ("admission_type_total", total, summed("readmission_by_admission_type")),
        ("age_total", silver_counts.select(F.col("age").cast("bigint")).scalar(), summed("readmission_by_age")),
        (
            "diagnosis_total",
            silver_counts.select(F.col("diag").cast("bigint")).scalar(),
            summed("readmission_by_diagnosis"),
        ),
        (
            "distribution_total",
            silver_counts.select(F.col("outcome").cast("bigint")).scalar(),
            summed("readmission_distribution"),
        ),
    ]
    rows = enc.sparkSession.range(1).select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("check_name"),
                        F.coalesce(exp, F.lit(0)).cast("bigint").alias("expected"),
                        F.coalesce(act, F.lit(0)).cast("bigint").alias("actual"),
                    )
                    for name, exp, act in checks
                ]
            )
        ).alias("c")
    ).select("c.*")
    return rows.withColumn("passed", F.col("expected") == F.col("actual"))


def landing_file_reconciliation(raw: DataFrame, manifest: DataFrame) -> DataFrame:
    """Every announced or landed file with its declared, landed and loaded lines and a status.

    Status, first match wins: unannounced, missing, undeclared, short, over, ok.
    """
    per_file = raw.groupBy(F.col("source_file").alias("file_name")).agg(
        F.count_distinct("line_no").alias("landed_lines"),
        F.count(F.lit(1)).alias("loaded_rows"),
    )
    announced = manifest.select("file_name", "declared_rows", F.lit(True).alias("__announced"))
    joined = announced.join(per_file, "file_name", "full")
    landed = F.coalesce(F.col("landed_lines"), F.lit(0))
    status = (
        F.when(F.col("__announced").isNull(), "unannounced")
        .when(landed == 0, "missing")
        .when(F.col("declared_rows").isNull(), "undeclared")
        .when(landed < F.col("declared_rows"), "short")
        .when(landed > F.col("declared_rows"), "over")
        .otherwise("ok")
    )
    return joined.select(
        "file_name",
        F.col("declared_rows").cast("bigint"),
        landed.cast("bigint").alias("landed_lines"),
        F.coalesce(F.col("loaded_rows"), F.lit(0)).cast("bigint").alias("loaded_rows"),
        status.alias("status"),
    )


def late_landed_lines(raw: DataFrame, manifest: DataFrame) -> DataFrame:
    """Lines that landed more than a day after their file was registered."""
    registered = manifest.select(F.col("file_name").alias("source_file"), F.col("landed_at").alias("file_landed_at"))
    joined = join_spread(raw.select("source_file", "line_no", "landed_at"), registered, "source_file")
    delay_us = F.unix_micros("landed_at") - F.unix_micros("file_landed_at")
    return (
        joined.filter(delay_us > SECONDS_PER_DAY * 1_000_000)
        .select(
            "source_file",
            "line_no",
            "file_landed_at",
            "landed_at",
            F.floor(delay_us / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"),
        )
        .dropDuplicates(["source_file", "line_no"])
    )


def feed_quality_summary(raw: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per sending feed: files with lines, lines, and the share the silver cleaning rejects.

    Lines are counted per file before they meet the manifest.
    """
    lines = silver.clean_encounter_lines(raw).withColumn("reason", silver.reject_reason())
    per_file = lines.groupBy(F.col("source_file").alias("file_name")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("reason").isNotNull()).alias("rejected")
    )
    return per_file.join(manifest.select("file_name", "feed_id"), "file_name").groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("lines").alias("lines"),
        F.sum("rejected").alias("rejected"),
    ).withColumn("reject_rate", F.col("rejected").cast("double") / F.col("lines").cast("double"))


def repeated_lines(raw: DataFrame) -> DataFrame:
    return (
        raw.groupBy("source_file", "line_no")
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def profile_raw_encounters(raw: DataFrame) -> DataFrame:
    """Per raw column: NULL rows, missing-token rows and exact distinct values, every line counted."""
    return column_profile(raw)


# Check SQL (DuckDB dialect). Queries over ``enc`` and the gold relations
# are wrapped with ``gold.over_silver``/``gold.over_gold``; the rest read the
# landed tables directly.

PROFILE_SILVER_ENCOUNTERS_SQL = """
SELECT position, column_name, data_type, (SELECT CAST(count(*) AS BIGINT) FROM enc) AS row_count
FROM (VALUES (1, 'patient_id', 'string'), (2, 'encounter_id', 'string'), (3, 'age', 'string'),
             (4, 'time_in_hospital', 'int'), (5, 'readmitted', 'string'), (6, 'diag_1', 'string'),
             (7, 'admission_type_id', 'int'), (8, 'discharge_disposition_id', 'int'))
     AS t(position, column_name, data_type)
"""

DISTINCT_READMITTED_VALUES_SQL = "SELECT DISTINCT readmitted FROM enc ORDER BY readmitted NULLS FIRST"

FIRST_AGE_BANDS_SQL = "SELECT DISTINCT age FROM enc ORDER BY age NULLS FIRST LIMIT 20"

ENCOUNTER_KEY_UNIQUENESS_SQL = r"""
SELECT 'raw' AS stage, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT k) + max(CASE WHEN k IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_keys
FROM (SELECT NULLIF(NULLIF(trim(encounter_id, ' '), ''), '?') AS k FROM raw_encounters)
UNION ALL
SELECT 'silver', CAST(count(*) AS BIGINT),
       CAST(count(DISTINCT encounter_id) + coalesce(max(CASE WHEN encounter_id IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT)
FROM enc
"""

SILVER_DOMAIN_CHECK_SQL = """
SELECT rows, bad_outcome_rows, bracketed_age_rows, bad_range_rows,
       bad_outcome_rows = 0 AND bracketed_age_rows = 0 AND bad_range_rows = 0 AS passed
FROM (
  SELECT CAST(count(*) AS BIGINT) AS rows,
    CAST(count(*) FILTER (WHERE readmitted IS NOT NULL AND readmitted NOT IN ('NO', '<30', '>30')) AS BIGINT) AS bad_outcome_rows,
    CAST(count(*) FILTER (WHERE starts_with(age, '[') OR ends_with(age, ')')) AS BIGINT) AS bracketed_age_rows,
    CAST(count(*) FILTER (WHERE time_in_hospital IS NULL OR admission_type_id IS NULL OR discharge_disposition_id IS NULL
      OR patient_id IS NULL OR encounter_id IS NULL OR time_in_hospital < 0 OR admission_type_id <= 0
      OR discharge_disposition_id <= 0) AS BIGINT) AS bad_range_rows
  FROM enc)
"""

UNMAPPED_LOOKUP_IDS_SQL = """
SELECT 'admission_type' AS dimension, admission_type_id AS id, CAST(count(*) AS BIGINT) AS encounters
FROM enc WHERE admission_type_id NOT IN (SELECT admission_type_id FROM admission_type_dim)
GROUP BY admission_type_id
UNION ALL
SELECT 'discharge_disposition', discharge_disposition_id, CAST(count(*) AS BIGINT)
FROM enc WHERE discharge_disposition_id NOT IN (SELECT discharge_disposition_id FROM discharge_dim)
GROUP BY discharge_disposition_id
"""

GOLD_RECONCILIATION_SQL = """
WITH t AS (SELECT total_encounters AS n FROM readmissions_summary)
SELECT check_name, CAST(expected AS BIGINT) AS expected, CAST(actual AS BIGINT) AS actual, expected = actual AS passed
FROM (
  SELECT 'los_total' AS check_name, (SELECT n FROM t) AS expected, (SELECT count(time_in_hospital) FROM enc) AS actual
  UNION ALL SELECT 'discharge_total', (SELECT n FROM t), (SELECT sum(total_cases) FROM readmission_by_discharge)
  UNION ALL SELECT 'admission_type_total', (SELECT n FROM t), (SELECT sum(total_cases) FROM readmission_by_admission_type)
  UNION ALL SELECT 'age_total', (SELECT count(*) FROM enc WHERE age IS NOT NULL),
                   (SELECT coalesce(sum(total_cases), 0) FROM readmission_by_age)
  UNION ALL SELECT 'diagnosis_total', (SELECT count(*) FROM enc WHERE diag_1 IS NOT NULL),
                   (SELECT coalesce(sum(total_cases), 0) FROM readmission_by_diagnosis)
  UNION ALL SELECT 'distribution_total', (SELECT count(*) FROM enc WHERE readmitted IS NOT NULL),
                   (SELECT coalesce(sum(total_cases), 0) FROM readmission_distribution)
)
"""

LANDING_FILE_RECONCILIATION_SQL = """
WITH f AS (SELECT source_file AS file_name, count(DISTINCT line_no) AS landed_lines, count(*) AS loaded_rows
           FROM raw_encounters GROUP BY source_file)
SELECT coalesce(m.file_name, f.file_name) AS file_name, CAST(m.declared_rows AS BIGINT) AS declared_rows,
       CAST(coalesce(f.landed_lines, 0) AS BIGINT) AS landed_lines, CAST(coalesce(f.loaded_rows, 0) AS BIGINT) AS loaded_rows,
       CASE WHEN m.file_name IS NULL THEN 'unannounced'
            WHEN coalesce(f.landed_lines, 0) = 0 THEN 'missing'
            WHEN m.declared_rows IS NULL THEN 'undeclared'
            WHEN f.landed_lines < m.declared_rows THEN 'short'
            WHEN f.landed_lines > m.declared_rows THEN 'over'
            ELSE 'ok' END AS status
FROM landing_files m FULL OUTER JOIN f ON m.file_name = f.file_name
"""

LATE_LANDED_LINES_SQL = """
SELECT DISTINCT r.source_file, r.line_no, m.landed_at AS file_landed_at, r.landed_at,
       CAST((epoch_us(r.landed_at) - epoch_us(m.landed_at)) // 1000000 AS BIGINT) AS delay_seconds
FROM raw_encounters r JOIN landing_files m ON r.source_file = m.file_name
WHERE epoch_us(r.landed_at) - epoch_us(m.landed_at) > 86400000000
"""

REPEATED_LINES_SQL = """
SELECT source_file, line_no, CAST(count(*) AS BIGINT) AS copies FROM raw_encounters
GROUP BY source_file, line_no HAVING count(*) >= 2
"""


def feed_quality_summary_sql(cleaned_lines_sql: str) -> str:
    return f"""
SELECT m.feed_id, CAST(count(DISTINCT l.source_file) AS BIGINT) AS files, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE l.reason IS NOT NULL) AS BIGINT) AS rejected,
       CAST(count(*) FILTER (WHERE l.reason IS NOT NULL) AS DOUBLE) / count(*) AS reject_rate
FROM ({cleaned_lines_sql}) l JOIN landing_files m ON l.source_file = m.file_name
GROUP BY m.feed_id
"""


FEED_QUALITY_SUMMARY_SQL = feed_quality_summary_sql(silver.CLEANED_LINES_SQL)


def profile_raw_encounters_sql() -> str:
    from cohortlake.sources.schemas import RAW_ENCOUNTERS

    parts = []
    for f in RAW_ENCOUNTERS.fields:
        c = f.name
        is_text = f.dataType.typeName() == "string"
        missing = (
            f"CAST(count(*) FILTER (WHERE trim({c}, ' ') IN ('', '?')) AS BIGINT)" if is_text else "CAST(NULL AS BIGINT)"
        )
        parts.append(
            f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_rows, "
            f"{missing} AS missing_rows, CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_values FROM raw_encounters"
        )
    return " UNION ALL ".join(parts)


PROFILE_RAW_ENCOUNTERS_SQL = profile_raw_encounters_sql()
