"""Streams fed in several batches, stopped and resumed, end where the batch jobs end."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cohortlake.plans import silver
from cohortlake.sources import tables
from cohortlake.streaming import encounters, landing_monitor

from compare import diff, duckdb_rows, same_rows


def _land_in_two_drops(spark, raw, landing):
    """Newest lines land first, older versions afterwards, each drop as several files."""
    cut = raw.select(F.percentile_approx("landed_at", 0.5)).first()[0]
    newer = raw.filter(F.col("landed_at") >= F.lit(cut))
    older = raw.filter(F.col("landed_at") < F.lit(cut))
    return [
        lambda: newer.repartition(3, F.rand(7)).write.mode("append").parquet(landing),
        lambda: older.repartition(3, F.rand(11)).write.mode("append").parquet(landing),
    ]


def test_silver_stream_matches_batch_in_any_order(spark, sf0001, scratch_dir):
    raw = tables.raw_encounters(spark, sf0001)
    landing, root, checkpoint = (os.path.join(scratch_dir, x) for x in ("landing", "stream", "checkpoint"))
    assert encounters.current_encounters(spark, root).count() == 0
    for drop in _land_in_two_drops(spark, raw, landing):
        drop()
        # Each call stops when the landed files are processed; the next one resumes.
        encounters.run_encounter_stream(spark, landing, root, checkpoint, max_files_per_trigger=1)
    encounters.run_encounter_stream(spark, landing, root, checkpoint)
    got = encounters.current_encounters(spark, root).collect()
    want = silver.patient_encounters(raw).collect()
    assert same_rows(got, want), diff(got, want)


def test_a_load_stopped_half_way_is_whole_after_its_repeat(spark, sf0001, scratch_dir):
    raw = tables.raw_encounters(spark, sf0001)
    root = os.path.join(scratch_dir, "stream")
    newer = F.col("landed_at") >= F.lit(raw.select(F.percentile_approx("landed_at", 0.5)).first()[0])
    encounters.upsert_lines(raw.filter(newer), 0, root)
    # What a stop in the middle of the next load leaves behind: some of its rows.
    encounters.upsert_lines(raw.filter(~newer).limit(30), 1, root)
    encounters.upsert_lines(raw.filter(~newer), 1, root)
    encounters.upsert_lines(raw.filter(~newer), 1, root)
    assert same_rows(encounters.current_encounters(spark, root).collect(), silver.patient_encounters(raw).collect())


def test_landing_monitor_matches_check_sql(spark, sf0001, scratch_dir):
    raw = tables.raw_encounters(spark, sf0001)
    landing = os.path.join(scratch_dir, "landing")
    root = os.path.join(scratch_dir, "monitor")
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    for drop in _land_in_two_drops(spark, raw, landing):
        drop()
        paths = landing_monitor.run_landing_monitor(spark, landing, root, checkpoint, max_files_per_trigger=2)
    got = landing_monitor.volume_by_day(spark, paths).collect()
    want = duckdb_rows(sf0001, landing_monitor.VOLUME_BY_DAY_SQL)
    assert same_rows(got, want), diff(got, want)
