"""Readers for the landed tables.

A data folder holds one Parquet dataset per table (``<name>.parquet``, a file
or a folder of part files). Reads use the declared schema, so Parquet column
pruning and filter pushdown apply from the first operator on.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortlake.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet") if "://" not in data_dir else f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one landed table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_if_present(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame | None:
    """The Parquet files at ``path``, or None if nothing is there; any other failure is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def raw_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_encounters")


def encounter_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "encounter_dates")


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_files")


def ids_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ids_mapping")


def stream_path(data_dir: str, name: str) -> str:
    """A path pattern for streaming one landed table.

    The streaming file source needs a folder or a glob; this pattern matches
    exactly ``<name>.parquet``, whether that is one file or a folder of parts.
    """
    return table_path(data_dir, name)[:-1] + "[t]"


def register(spark: SparkSession, data_dir: str, schema: str, names: Sequence[str]) -> list[str]:
    """Make landed tables readable by name in a catalog schema, and return their full names."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema}")
    for name in names:
        spark.sql(f"CREATE OR REPLACE VIEW {schema}.{name} AS SELECT * FROM parquet.`{table_path(data_dir, name)}`")
    return [f"{schema}.{name}" for name in names]
