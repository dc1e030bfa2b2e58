"""Runnable corpus jobs: each reads the tables of a data folder and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.llm import bpe
from cohortlake.llm.decontamination import benchmark_matches
from cohortlake.llm.filter_audit import failed_filters, filter_interactions
from cohortlake.llm.hilbert_shards import with_shards
from cohortlake.llm.language_id import fit_language_filters, language_of
from cohortlake.llm.line_runs import with_repeated_lines
from cohortlake.llm.page_wrappers import main_texts
from cohortlake.llm.quality_discriminant import fit_quality_discriminant, quality_of
from cohortlake.llm.rule_outliers import fit_rule_model, judged_by
from cohortlake.llm.simhash_groups import as_hex, near_duplicate_groups
from cohortlake.llm.token_alignment import with_alignment, with_link_support
from cohortlake.llm.token_counts import with_token_counts
from cohortlake.llm.url_model import Rule, judged_urls
from cohortlake.sources.tables import read_table

HELD_OUT_FOLD = 2
FOLDS = 4
GOOD_SCORE = 0.7
SHARDS = 8
TOKEN_LIMIT = 512
URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def held_out() -> Column:
    """Whether a document is kept from all training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def vocabulary_path(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file, that of whole words unless named, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the languages given for three folds in four."""
    documents = read_table(spark, data_dir, "documents")
    identify = language_of(fit_language_filters(documents.where(~held_out())))
    found = documents.select("doc_id", held_out().alias("held_out"), identify("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics of every document, and whether the rules and the outlier model keep it."""
    documents = read_table(spark, data_dir, "documents")
    judge = judged_by(fit_rule_model(documents, read_table(spark, data_dir, "labels")))
    return documents.select("doc_id", judge("text").alias("verdict")).select(
        "doc_id", "verdict.n_words", "verdict.word_chars", "verdict.n_symbols", "verdict.n_dup_lines",
        "verdict.n_repeat_words", "verdict.base_failed", "verdict.kept", "verdict.outlier",
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the runs of lines that stand in an earlier one, and how many lines went."""
    marked = with_repeated_lines(read_table(spark, data_dir, "documents"))
    dropped = F.coalesce(F.size("repeated"), F.lit(0)).alias("n_dropped_lines")
    return marked.select("row.doc_id", F.col("remaining").alias("text"), dropped)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    texts = main_texts(read_table(spark, data_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels of three folds in four."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    score = quality_of(fit_quality_discriminant(documents, labels))
    scored = documents.select("doc_id", held_out().alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in shards of equal row counts, along a curve through language, source and length."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    rows = read_table(spark, data_dir, "documents").select(
        # First, so that equal texts stand side by side.
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"), "doc_id", size.alias("size"), "lang", "source",
    )
    placed = with_shards(rows, ["lang", "source", "size"], SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve",
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the url of every page is allowed, by the url rules or else by its spelling."""
    return judged_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def document_benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much benchmark text every document holds, and of which items."""
    found = benchmark_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return found.withColumn("n_hit", hit).select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the smallest id in its group of near-duplicates."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", as_hex("fp").alias("fingerprint"), "component_id")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    vocabulary = spark.sparkContext.broadcast(bpe.read_vocabulary(vocabulary_path()))
    encode, decode = bpe.encoded_with(vocabulary), bpe.decoded_with(vocabulary)
    encoded = read_table(spark, data_dir, "documents").select("doc_id", encode("text").alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decode("ids"), 256).alias("decoded_sha256"),
    )


def document_filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each source, alone and together, in every order they may run in."""
    failures = failed_filters(read_table(spark, data_dir, "documents"))
    return filter_interactions(failures, read_table(spark, data_dir, "labels"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The size of every document in tokens, and whether it is over the limit of one context."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text", size.alias("n_bytes"))
    counted = with_token_counts(texts, bpe.read_vocabulary(vocabulary_path("byte_bpe_50k.json")))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document, and how usual these links are."""
    with open(vocabulary_path("piece_bpe_32k.model"), "rb") as file:
        vocabularies = bpe.read_vocabulary(vocabulary_path("byte_bpe_50k.json")), file.read()
    aligned = with_alignment(read_table(spark, data_dir, "documents").select("doc_id", "text"), *vocabularies)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    return with_link_support(aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "links"))
