"""Keep silver encounters, and the readmission rates drawn from them, current from the landing stream.

Landed lines are read as a stream. Each micro-batch is cleaned and filtered
like the batch silver job, reduced to its latest version per encounter, and
written as new files under the batch's id. Nothing else is touched, so the
cost of a batch follows the batch and not the table, and a batch replayed
after a stop at any moment only replaces its own files.

The silver table is the latest version of each encounter over all batches.
Versions may therefore arrive in any order, and a corrected version takes the
place of the earlier one in every rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from cohortlake.operators.dedupe import latest_per_key
from cohortlake.plans import silver
from cohortlake.sources.schemas import RAW_ENCOUNTERS
from cohortlake.sources.tables import read_if_present

STATE_COLUMNS = [*silver.ENCOUNTER_COLUMNS, *silver.LINEAGE]


def _latest(versions: DataFrame) -> DataFrame:
    return latest_per_key(versions, ["encounter_id"], list(silver.LINEAGE))


def upsert_lines(lines: DataFrame, load_id: int, root: str) -> None:
    """Add one load of raw lines to the versions under ``root``; a load repeated under its id counts once."""
    versions = _latest(silver.passing_lines(lines).select(*STATE_COLUMNS))
    versions.write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch={load_id}")


def run_encounter_stream(
    spark: SparkSession, landing_path: str, root: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Process every landed file so far, then stop; resumes from ``checkpoint`` on the next call."""
    reader = spark.readStream.schema(RAW_ENCOUNTERS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(landing_path)
        .writeStream.foreachBatch(lambda batch, batch_id: upsert_lines(batch, batch_id, root))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_encounters(spark: SparkSession, root: str) -> DataFrame:
    """The silver encounter table over all batches so far."""
    empty = silver.passing_lines(spark.createDataFrame([], RAW_ENCOUNTERS)).select(*STATE_COLUMNS)
    stored = StructType([*empty.schema.fields, StructField("batch", LongType())])
    versions = read_if_present(spark, root, stored)
    return _latest(empty if versions is None else versions).select(*silver.ENCOUNTER_COLUMNS)
