"""The layer store: bronze, silver and gold tables under one shared root folder.

Each layer is a catalog namespace and each table a folder at
``<root>/<layer>/<table>`` with one Parquet folder per version. A write makes
a new version and reads it back: the number of its rows, and a checksum of
their content, must be those of the rows that went in.

A run writes all its tables, checks them, and then publishes them together:
one small file names the version of every table. Before that, only the store
that wrote a version reads it; a run that fails a check changes nothing for
others. Files of earlier versions stay where they are, so a job that still
reads one is never disturbed, and jobs may overlap.

Published tables can be read by name (``silver.patient_encounters``), through
a view that moves to each new version together with its schema.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cohortlake.sources.tables import read_if_present

# Bumped when the on-disk layout of a job's tables or checkpoints changes, so
# a new layout never resumes from an old one.
LAYOUT_VERSION = "3"

PUBLISHED_SCHEMA = "layer string, name string, version string"


class WriteCheckFailed(RuntimeError):
    """A written table did not read back with the rows that went in."""


class SchemaChanged(RuntimeError):
    """A rows-only overwrite would have changed the table's schema."""


class NoSharedFolder(RuntimeError):
    """The session names no folder that all machines of its cluster share."""


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def _only_local(spark: SparkSession, setting: str) -> None:
    if not spark.sparkContext.master.startswith("local"):
        raise NoSharedFolder(f"set {setting} to a folder that all executors share")


def warehouse_root(spark: SparkSession) -> str:
    if not spark.sparkContext.getConf().contains("spark.sql.warehouse.dir"):
        _only_local(spark, "spark.sql.warehouse.dir")
    return spark.conf.get("spark.sql.warehouse.dir")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names.

    Uses ``spark.checkpoint.dir`` when the session sets it, else the
    SparkContext checkpoint folder; only a local session without either gets
    a folder under the warehouse directory.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    _only_local(spark, "spark.checkpoint.dir")
    chosen = _join(warehouse_root(spark), "_checkpoints")
    spark.sparkContext.setCheckpointDir(chosen)
    return chosen


def data_key(data_dir: str) -> str:
    """A short stable name for one input folder, so runs over different inputs never mix."""
    normal = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    return hashlib.sha1(f"{LAYOUT_VERSION}:{normal}".encode()).hexdigest()[:12]


class LayerStore:
    """Tables of the bronze, silver and gold layers under ``root``.

    ``schemas`` names the catalog schema of a layer where it is not the layer's own name.
    """

    def __init__(
        self, spark: SparkSession, root: str, register: bool = True, schemas: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.register = register
        self.schemas = schemas or {}
        self._written: dict[tuple[str, str], str] = {}

    @classmethod
    def for_data(cls, spark: SparkSession, data_dir: str, run: str = "", register: bool = True) -> LayerStore:
        """A store under the warehouse for the tables that one kind of run derives from one input folder."""
        root = _join(warehouse_root(spark), "cohortlake", data_key(data_dir))
        return cls(spark, _join(root, run) if run else root, register)

    def name(self, layer: str, table: str) -> str:
        """The name under which the catalog lists a table."""
        return f"{self.schemas.get(layer, layer)}.{table}"

    def path(self, layer: str, table: str) -> str:
        return _join(self.root, layer, table)

    def _current(self, layer: str, table: str) -> str | None:
        """The folder of the version to read: this store's own, or else the newest published one."""
        version = self._written.get((layer, table))
        if version is None:
            published = read_if_present(self.spark, _join(self.root, "published", "*"), PUBLISHED_SCHEMA)
            if published is not None:
                of_table = published.where((F.col("layer") == layer) & (F.col("name") == table))
                version = of_table.agg(F.max("version")).first()[0]
        return version and _join(self.path(layer, table), version)

    def exists(self, layer: str, table: str) -> bool:
        return self._current(layer, table) is not None

    def read(self, layer: str, table: str) -> DataFrame:
        current = self._current(layer, table)
        if current is None:
            raise FileNotFoundError(f"{layer}.{table} has not been written under {self.root}")
        return self.spark.read.parquet(current)

    def write(self, df: DataFrame, layer: str, table: str, keep_schema: bool = False) -> int:
        """Make and verify a new version of a table for ``publish``, and return its row count.

        With ``keep_schema`` the existing table's schema must equal the new rows' schema.
        """
        if keep_schema and (current := self._current(layer, table)):
            old = [(f.name, f.dataType) for f in self.spark.read.parquet(current).schema.fields]
            new = [(f.name, f.dataType) for f in df.schema.fields]
            if old != new:
                raise SchemaChanged(f"{layer}.{table}: {old} != {new}")
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        path = _join(self.path(layer, table), version)
        seen = Observation(f"write_{version}")
        df.observe(seen, *content_checks(df)).write.parquet(path)
        found = self.spark.read.parquet(path)
        written, read_back = seen.get, found.agg(*content_checks(found)).first().asDict()
        if read_back != written:
            raise WriteCheckFailed(f"{layer}.{table}: wrote {written}, read back {read_back}")
        self._written[layer, table] = version
        return read_back["rows"]

    def publish(self) -> None:
        """Let everyone read the versions that this store has written since it last published, all at once."""
        written, self._written = self._written, {}
        if not written:
            return
        rows = [(layer, table, version) for (layer, table), version in written.items()]
        marks = self.spark.createDataFrame(rows, PUBLISHED_SCHEMA).coalesce(1)
        marks.write.parquet(_join(self.root, "published", max(written.values())))
        if self.register:
            for layer, table in written:
                self._name(layer, table)

    def _name(self, layer: str, table: str) -> None:
        """Point the table's name to its newest version. A table of that name that isn't a view is kept under another.

        The view is altered in place: replacing it would drop it first, and other jobs that read or publish it would fail.
        """
        name, newest = self.name(layer, table), f"SELECT * FROM parquet.`{self._current(layer, table)}`"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.schemas.get(layer, layer)}")
        self.spark.sql(f"CREATE VIEW IF NOT EXISTS {name} AS {newest}")
        try:
            self.spark.sql(f"ALTER VIEW {name} AS {newest}")
        except AnalysisException as error:
            if not (error.getCondition() or "").startswith("EXPECT_VIEW_NOT_TABLE"):
                raise
            self.spark.sql(f"ALTER TABLE {name} RENAME TO {name}_until_{time.time_ns()}")
            self.spark.sql(f"CREATE VIEW IF NOT EXISTS {name} AS {newest}")

    def overwrite(self, df: DataFrame, layer: str, table: str, keep_schema: bool = False) -> int:
        """Write a table and publish it, with all else that this store has written."""
        rows = self.write(df, layer, table, keep_schema)
        self.publish()
        return rows


def content_checks(df: DataFrame) -> list[Column]:
    """Row count and two checksums of all rows, whatever their order.

    A lost row shows in all three; one lost and another doubled, in the checksums.
    """
    row = F.xxhash64(*(df[f"`{name}`"] for name in df.columns))
    return [
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.shiftright(row, 32)), F.lit(0)).alias("hash_sum"),
        F.coalesce(F.bit_xor(row), F.lit(0)).alias("hash_xor"),
    ]


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's shared checkpoint folder and cut its lineage.

    For inputs read many times (iterative model fitting), so each pass reads
    the written rows instead of recomputing the plan that made them.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)
