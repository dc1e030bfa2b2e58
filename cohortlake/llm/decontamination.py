"""Finding benchmark text in documents by Wu-Manber search over words.

Every benchmark item is cut into windows of ten words; a shorter item is one
window. All windows of one length are searched together. A shift table holds,
for each pair of words that a window contains, how far the pair is from the
window's end: most pairs in a document are in no window, and the search then
skips almost a whole window. Where the shift is 0, the words at the end of the
window pick a bucket of candidates, and a direct comparison decides.

Words are runs of ASCII letters and digits and of all characters beyond ASCII;
ASCII capitals count as small letters.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from cohortlake.sources.store import materialize

WINDOW_WORDS = 10
#: About as much benchmark text as one search table holds; a table takes some hundred bytes a word.
BLOCK_CHARS = 2_000_000
_KEEP = bytes(c + 32 if 65 <= c <= 90 else c if chr(c).isalnum() and c < 128 or c >= 128 else 32 for c in range(256))

MATCHES_SCHEMA = "n_words long, hit_spans array<struct<start: int, end: int>>, item_ids array<string>"


def words_of(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(_KEEP).split(b" ") if text else []


class WindowSearch:
    """Searches for windows that all have the same number of words."""

    def __init__(self, length: int, windows: dict[tuple[bytes, ...], set[str | None]]):
        self.length = length
        self.block = min(2, length)
        self.far = length - self.block + 1
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], list[tuple[bytes, ...]]] = defaultdict(list)
        self.windows = windows
        for window in windows:
            for end in range(self.block, length + 1):
                block = window[end - self.block : end]
                self.shifts[block] = min(self.shifts.get(block, self.far), length - end)
            self.buckets[window[-self.block :]].append(window)

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set[str | None]]]:
        """Start and items of every occurrence, from left to right."""
        shifts, far, block, length = self.shifts, self.far, self.block, self.length
        end = length
        while end <= len(words):
            tail = tuple(words[end - block : end])
            shift = shifts.get(tail, far)
            if shift:
                end += shift
                continue
            here = tuple(words[end - length : end])
            for window in self.buckets[tail]:
                if window == here:
                    yield end - length, self.windows[window]
            end += 1


class BenchmarkSearch:
    """One search per window length, over a block of benchmark items (item_id, text)."""

    def __init__(self, items: Iterable[tuple[object, str | None]]):
        by_length: dict[int, dict] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            words = [w for w in words_of(text) if w]
            length = min(WINDOW_WORDS, len(words))
            for start in range(len(words) - length + 1 if length else 0):
                by_length[length][tuple(words[start : start + length])].add(None if item is None else str(item))
        self.searches = [WindowSearch(n, dict(windows)) for n, windows in sorted(by_length.items())]

    def match(self, text: str | None) -> tuple[int, list[tuple[int, int]], set[str]]:
        """Number of words, spans of hit words (merged, in order) and the items found."""
        words = [w for w in words_of(text) if w]
        found = [(at, at + s.length, items) for s in self.searches for at, items in s.find(words)]
        spans = _merged((start, end) for start, end, _ in found)
        return len(words), spans, {i for *_, items in found for i in items if i is not None}


def _merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same positions in as few spans as possible, in order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[object, str]]]:
    """All items with text, in blocks of about ``BLOCK_CHARS`` characters; one empty block without any."""
    block, size, any_block = [], 0, False
    for row in benchmark.select("item_id", "text").where("text IS NOT NULL").toLocalIterator():
        block.append((row["item_id"], row["text"]))
        size += len(row["text"])
        if size >= BLOCK_CHARS:
            yield block
            block, size, any_block = [], 0, True
    if block or not any_block:
        yield block


def _matching(spark: SparkSession, block: list[tuple[object, str]]) -> Callable[[str], Column]:
    items = spark.sparkContext.broadcast(block)

    @F.pandas_udf(MATCHES_SCHEMA)
    def match(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        search = BenchmarkSearch(items.value)
        for texts in batches:
            found = [search.match(t) for t in texts]
            yield pd.DataFrame({
                "n_words": [n for n, _, _ in found],
                "hit_spans": [[{"start": a, "end": b} for a, b in spans] for _, spans, _ in found],
                "item_ids": [sorted(items) for *_, items in found],
            })

    return match


@F.pandas_udf(ArrayType(StructType().add("start", IntegerType()).add("end", IntegerType())))
def _merged_spans(lists: pd.Series) -> pd.Series:
    return pd.Series([[{"start": a, "end": b} for a, b in _merged((s["start"], s["end"]) for s in x)] for x in lists])


def benchmark_matches(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """What each of ``documents`` (doc_id, text) shares with ``benchmark`` (item_id, text).

    Returns doc_id, n_words, hit_spans (the words inside any occurrence of a
    window, as spans from, up to) and item_ids (the items with an occurring
    window, as sorted text), one row per row of ``documents``. A null text has
    no words. An item without an id marks words, but isn't listed; rows with
    the same id count as one item. A benchmark too large for one search table
    is searched for in blocks, each against all documents.
    """
    rows = documents.select("doc_id", "text")
    spark = benchmark.sparkSession
    found = [
        rows.select("doc_id", F.xxhash64("text").alias("of"), _matching(spark, block)("text").alias("m"))
        for block in _blocks(benchmark)
    ]
    if len(found) == 1:
        return found[0].select("doc_id", "m.*")
    united = reduce(DataFrame.unionAll, found).groupBy("doc_id", "of").agg(
        F.first("m.n_words").alias("n_words"),
        F.flatten(F.collect_list("m.hit_spans")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("m.item_ids")))).alias("item_ids"),
        (F.count("*") / len(found)).cast("int").alias("copies"),
    )
    copies = united.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return copies.select("doc_id", "n_words", _merged_spans("spans").alias("hit_spans"), "item_ids")


def without_benchmark_text(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose ``text`` holds no benchmark window; all columns stay as they are."""
    for at, block in enumerate(_blocks(benchmark)):
        if at:
            documents = materialize(documents)  # one search table at a time in a worker's memory
        match = _matching(benchmark.sparkSession, block)
        documents = documents.where(F.size(match(documents["text"])["hit_spans"]) == 0)
    return documents
