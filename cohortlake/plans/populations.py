"""Comparisons over patient populations: hospitals, diagnoses that meet, and exports for outside research."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlake.functions import outcomes, text
from cohortlake.plans import silver
from cohortlake.plans.cohorts import PRIOR_INPATIENT_CAP

# Smallest number of patients that share an age band, race and gender in an export.
MIN_PATIENTS = 11


def with_feed(per_file: DataFrame, manifest: DataFrame) -> DataFrame:
    """Add the feed that sent each ``source_file``; NULL for an unannounced file.

    Takes rows already counted per file, so that a file with many lines is one key of few rows.
    """
    feeds = manifest.select(F.col("file_name").alias("source_file"), "feed_id")
    return per_file.join(feeds, "source_file", "left")


def hospital_benchmark(raw: DataFrame, manifest: DataFrame) -> DataFrame:
    """Observed 30-day readmissions of each feed against those expected from its mix of patients.

    An encounter's expected value is the rate of its stratum (age band,
    admission type, prior inpatient visits) over all feeds. Encounters are
    counted per file and stratum first; all later steps work on these counts.
    """
    prior = F.when(F.col("number_inpatient") >= PRIOR_INPATIENT_CAP, PRIOR_INPATIENT_CAP).otherwise(
        F.col("number_inpatient")
    )
    stratum = ["age", "admission_type_id", "prior_inpatient"]
    per_file = (
        silver.latest_encounters(raw, [prior.alias("prior_inpatient")])
        .groupBy("source_file", *stratum)
        .agg(F.count(F.lit(1)).alias("encounters"), F.count_if(outcomes.readmitted_30d()).alias("observed"))
    )
    per_feed = with_feed(per_file, manifest).groupBy("feed_id", *stratum).agg(
        F.sum("encounters").alias("encounters"), F.sum("observed").alias("observed")
    )
    alike = Window.partitionBy(*stratum)
    rate = F.sum("observed").over(alike) / F.sum("encounters").over(alike)
    feeds = (
        per_feed.withColumn("expected", F.col("encounters") * rate)
        .groupBy("feed_id")
        .agg(*[F.sum(c).alias(c) for c in ("encounters", "observed", "expected")])
    )
    every_feed = Window.partitionBy()  # one row per feed
    overall = F.sum("observed").over(every_feed) / F.sum("encounters").over(every_feed)
    ratio = F.when(F.col("expected") > 0, F.col("observed") / F.col("expected"))
    return feeds.withColumn("ratio", ratio).withColumn("adjusted_rate", F.col("ratio") * overall)


def comorbid_pairs(raw: DataFrame) -> DataFrame:
    """Pairs of diagnoses of one encounter: how much more often than chance, and their 30-day readmissions.

    Every code is also paired with itself, so one count gives the encounters
    of each pair and of each single code.
    """
    codes = F.array_sort(F.array_distinct(F.array_compact(F.array("diag_1", "diag_2", "diag_3"))))
    pairs = F.flatten(
        F.transform(
            "codes",
            lambda a: F.transform(
                F.filter("codes", lambda b: b >= a), lambda b: F.struct(a.alias("code_a"), b.alias("code_b"))
            ),
        )
    )
    others = [text.clean_text(c).alias(c) for c in ("diag_2", "diag_3")]
    counted = (
        silver.latest_encounters(raw, others)
        .select("readmitted", codes.alias("codes"))
        .select("readmitted", F.inline(pairs))
        .groupBy("code_a", "code_b")
        .agg(F.count(F.lit(1)).alias("encounters"), F.count_if(outcomes.readmitted_30d()).alias("readmitted_cases"))
    )
    alone = F.when(F.col("code_a") == F.col("code_b"), F.col("encounters"))
    total = silver.passing_lines(raw).select(F.count_distinct("encounter_id").cast("double")).scalar()
    by_chance = F.col("with_a").cast("double") * F.col("with_b")
    return (
        counted.withColumn("with_a", F.max(alone).over(Window.partitionBy("code_a")))
        .withColumn("with_b", F.max(alone).over(Window.partitionBy("code_b")))
        .where(F.col("code_a") != F.col("code_b"))
        .select(
            "code_a",
            "code_b",
            "encounters",
            (F.col("encounters") * total / by_chance).alias("lift"),
            "readmitted_cases",
            (F.col("readmitted_cases") / F.col("encounters")).alias("readmission_rate"),
        )
    )


def deidentified_encounters(raw: DataFrame, secret: DataFrame, min_patients: int = MIN_PATIENTS) -> DataFrame:
    """Encounters under a keyed hash of the patient number, without patients of small groups.

    A group is an age band, race and gender. ``secret`` has one row with one
    text column, the key of the hash. It is read while the job runs, so it
    shows neither in the result nor in the query plan.
    """
    group = ["age", "race", "gender"]
    enc = silver.latest_encounters(raw, [text.clean_text(c).alias(c) for c in ("race", "gender")])
    large = (
        enc.groupBy(*group)
        .agg(F.count_distinct("patient_id").alias("patients"))
        .where(F.col("patients") >= min_patients)
        .select(*[F.col(c).alias(f"large_{c}") for c in group])
    )
    same_group = [F.col(c).eqNullSafe(F.col(f"large_{c}")) for c in group]
    key = secret.scalar()
    inner = F.sha2(F.concat(key, F.col("patient_id")), 256)
    return enc.join(large, same_group, "left_semi").select(
        F.sha2(F.concat(key, inner), 256).alias("patient_key"),
        *group,
        "time_in_hospital",
        "readmitted",
        "diag_1",
    )


# Check SQL (DuckDB dialect) over the landed tables.

_KEPT_RAW_SQL = f"""
SELECT s.*, r.number_inpatient, r.race, r.gender,
       NULLIF(NULLIF(trim(r.diag_2, ' '), ''), '?') AS diag_2, NULLIF(NULLIF(trim(r.diag_3, ' '), ''), '?') AS diag_3
FROM ({silver.LATEST_LINES_SQL}) s
JOIN (SELECT DISTINCT * FROM raw_encounters) r ON r.source_file = s.source_file AND r.line_no = s.line_no
"""

HOSPITAL_BENCHMARK_SQL = f"""
WITH e AS (
  SELECT f.feed_id, (coalesce(k.readmitted, '') = '<30')::INT AS event,
         avg((coalesce(k.readmitted, '') = '<30')::INT) OVER (
           PARTITION BY k.age, k.admission_type_id,
                        CASE WHEN k.number_inpatient > 5 THEN 5 ELSE k.number_inpatient END) AS stratum_rate
  FROM ({_KEPT_RAW_SQL}) k LEFT JOIN landing_files f ON f.file_name = k.source_file)
SELECT feed_id, count(*) AS encounters, CAST(sum(event) AS BIGINT) AS observed, sum(stratum_rate) AS expected,
       CASE WHEN sum(stratum_rate) > 0 THEN sum(event) / sum(stratum_rate) END AS ratio,
       CASE WHEN sum(stratum_rate) > 0 THEN sum(event) / sum(stratum_rate) * (SELECT avg(event) FROM e) END AS adjusted_rate
FROM e GROUP BY feed_id
"""

COMORBID_PAIRS_SQL = f"""
WITH k AS ({_KEPT_RAW_SQL}),
c AS (
  SELECT DISTINCT encounter_id, readmitted, code
  FROM (SELECT encounter_id, readmitted, unnest([diag_1, diag_2, diag_3]) AS code FROM k) WHERE code IS NOT NULL),
n AS (SELECT code, count(*) AS encounters FROM c GROUP BY code),
p AS (
  SELECT a.code AS code_a, b.code AS code_b, count(*) AS encounters,
         count(*) FILTER (WHERE a.readmitted = '<30') AS readmitted_cases
  FROM c a JOIN c b ON a.encounter_id = b.encounter_id AND a.code < b.code GROUP BY ALL)
SELECT p.code_a, p.code_b, p.encounters,
       p.encounters::DOUBLE * (SELECT count(*) FROM k) / (na.encounters::DOUBLE * nb.encounters) AS lift,
       p.readmitted_cases, p.readmitted_cases / p.encounters AS readmission_rate
FROM p JOIN n na ON na.code = p.code_a JOIN n nb ON nb.code = p.code_b
"""

# The export without its patient keys, which depend on the secret.
DEIDENTIFIED_ROWS_SQL = f"""
WITH k AS (
  SELECT patient_id, age, NULLIF(NULLIF(trim(race, ' '), ''), '?') AS race,
         NULLIF(NULLIF(trim(gender, ' '), ''), '?') AS gender, time_in_hospital, readmitted, diag_1
  FROM ({_KEPT_RAW_SQL})),
g AS (SELECT age, race, gender FROM k GROUP BY ALL HAVING count(DISTINCT patient_id) >= {MIN_PATIENTS})
SELECT k.age, k.race, k.gender, k.time_in_hospital, k.readmitted, k.diag_1
FROM k JOIN g ON k.age IS NOT DISTINCT FROM g.age AND k.race IS NOT DISTINCT FROM g.race
             AND k.gender IS NOT DISTINCT FROM g.gender
"""
