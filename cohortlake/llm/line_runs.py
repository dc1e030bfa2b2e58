"""Removal of runs of lines that stand earlier in the corpus, by winnowing over line hashes.

A window is the shortest run of whole lines from a given line on that holds
``min_words`` words. Its smallest line hash is its fingerprint. Two copies of
a run contain the same windows, so they are certain to share fingerprints,
whatever stands around them. Only windows whose fingerprint occurs in several
places can be repeats; each is matched by its whole content with its first
occurrence. From a fingerprint, matches extend to the right by the windows
that begin in the run, and to the left by the mirrored windows that end in
it. Together they cover exactly the lines of every repeated run of at least
``min_words`` words.

All steps are built-in expressions. No pair of copies is ever formed: every
occurrence is compared with the first one only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MIN_WORDS = 25


def _lines(documents: DataFrame) -> DataFrame:
    """Hash and word count of every line that has a word; equal rows count once."""
    exploded = documents.select(
        F.col("row.doc_id").alias("doc"), "of", F.posexplode(F.split("row.text", "\n")).alias("pos", "line")
    )
    hashed = exploded.select("doc", "of", "pos", F.xxhash64("line").alias("hash"), F.regexp_count("line", F.lit(r"\S+")).alias("words"))
    return hashed.where("words > 0").repartition("doc", "of").dropDuplicates(["doc", "of", "pos"])


def _windows(lines: DataFrame, min_words: int) -> DataFrame:
    """All windows of at least ``min_words`` words: place, first and last line, content and fingerprint."""
    of_document = Window.partitionBy("doc", "of")
    ends = lines.withColumn("end", F.sum("words").over(of_document.orderBy("pos"))).withColumn(
        "begin", F.col("end") - F.col("words")
    )
    found = []
    for edge, frame in (("begin", (0, min_words - 1)), ("end", (1 - min_words, 0))):
        around = of_document.orderBy(edge).rangeBetween(*frame)
        found.append(
            F.struct(
                F.min("pos").over(around).alias("first"),
                F.max("pos").over(around).alias("last"),
                (F.max("end").over(around) - F.min("begin").over(around)).alias("held"),
                F.min(F.struct("hash", "pos")).over(around).alias("smallest"),
                F.xxhash64(F.collect_list("hash").over(around)).alias("content"),
            )
        )
    both = ends.select("doc", "of", F.array(*found).alias("both"))
    return both.select("doc", "of", F.inline("both")).where(F.col("held") >= min_words).drop("held")


def _repeated_lines(documents: DataFrame, min_words: int) -> DataFrame:
    """Per document the positions of all lines in runs that stand earlier in the corpus."""
    windows = _windows(_lines(documents), min_words)
    place = F.struct("doc", "of", F.col("smallest.pos").alias("pos"))
    fingerprints = windows.groupBy(F.col("smallest.hash").alias("fingerprint")).agg(
        F.min(place).alias("one"), F.max(place).alias("other")
    )
    shared = fingerprints.where("one < other").select("fingerprint")
    candidates = windows.join(shared, F.col("smallest.hash") == F.col("fingerprint"), "left_semi").select(
        "content", F.struct("doc", "of", "first").alias("at"), "last"
    )
    earliest = candidates.groupBy("content").agg(F.min("at").alias("earliest"), F.max("at").alias("latest"))
    later = candidates.join(earliest.where("earliest < latest"), "content").where("at > earliest")
    return (
        later.select("at.doc", "at.of", F.explode(F.sequence("at.first", "last")).alias("pos"))
        .groupBy("doc", "of")
        .agg(F.collect_set("pos").alias("repeated"))
    )


def with_repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Mark in ``documents`` (doc_id, text and any more) the lines that repeat earlier ones.

    Returns ``row``, a struct of all columns of a document; ``repeated``, the
    positions (from 0) of its lines in runs of at least ``min_words`` words
    that stand earlier, null if there are none; and ``remaining``, the text
    without them. Earlier is by doc_id, then by place in the text. A run that
    overlaps its own copy shrinks to what comes first. Rows equal in doc_id
    and text count as one document and are marked alike.
    """
    rows = documents.select(F.struct("*").alias("row")).withColumn("of", F.xxhash64("row.text"))
    found = _repeated_lines(rows, min_words)
    same = rows["row"]["doc_id"].eqNullSafe(found["doc"]) & (rows["of"] == found["of"])
    marked = rows.join(found, same, "left").select(
        "row", "repeated", F.when(F.col("repeated").isNotNull(), F.split("row.text", "\n")).alias("lines")
    )
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "repeated")
    rest = F.array_join(F.transform(kept, lambda at: F.col("lines")[at]), "\n")
    return marked.select(
        "row", "repeated", F.when(F.col("lines").isNull(), F.col("row.text")).otherwise(rest).alias("remaining")
    )


def without_repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``documents`` without the lines that ``with_repeated_lines`` marks.

    Documents of which nothing remains go; those without a word before stay as they are.
    """
    marked = with_repeated_lines(documents, min_words).where(
        F.col("repeated").isNull() | F.col("remaining").rlike(r"\S")
    )
    columns = [F.col("remaining").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in documents.columns]
    return marked.select(*columns)
