"""A text corpus from raw documents to token ids, in stages that each write their result.

Every stage is a function of (spark, docs, data_dir) that returns the
documents it keeps. ``run`` applies them in order to the documents table of a
data folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cohortlake.llm import bpe
from cohortlake.llm.decontamination import without_benchmark_text
from cohortlake.llm.jobs import vocabulary_path
from cohortlake.llm.language_id import UNDETERMINED, fit_language_filters, has_letters, language_of, least_familiar
from cohortlake.llm.line_runs import without_repeated_lines
from cohortlake.llm.simhash_groups import without_near_duplicates
from cohortlake.sources.store import checkpoint_root
from cohortlake.sources.tables import read_table


def identified_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents written in one of the languages that the corpus names; others, null texts and those without letters go.

    In a corpus that names no language, all texts with letters stay.
    """
    filters = fit_language_filters(docs)
    if not filters.languages:
        return docs.where(has_letters("text"))
    identify = language_of(filters)
    least = least_familiar(docs, identify)
    found = identify(docs["text"])
    return docs.where((found["language"] != UNDETERMINED) & (found["familiar"] >= least))


def new_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out runs of lines that an earlier document has; a document made up of them goes."""
    return without_repeated_lines(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def benchmark_free(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark text."""
    return without_benchmark_text(docs, read_table(spark, data_dir, "benchmark"))


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document: doc_id, ids."""
    vocabulary = spark.sparkContext.broadcast(bpe.read_vocabulary(vocabulary_path()))
    return docs.select("doc_id", bpe.encoded_with(vocabulary)("text").alias("ids"))


STAGES = [
    ("language identification", identified_language),
    ("line deduplication", new_lines),
    ("near-duplicate removal", distinct_texts),
    ("benchmark decontamination", benchmark_free),
    ("token encoding", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages; each result is written to a new folder under the checkpoint folder and read back."""
    folder = f"{checkpoint_root(spark).rstrip('/')}/corpus-{uuid.uuid4()}"
    docs = read_table(spark, data_dir, "documents")
    for at, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{at}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
