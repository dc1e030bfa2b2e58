"""How text filters interact: what each one removes first, again or alone, in every order they may run in.

Each text is read once, as bytes, by a transducer of two states (inside and
outside a word). A table gives the outputs of every byte in every state: a
word starts or ends, a capital, a code point, a symbol. The span of each word
goes into a hash table that compares the bytes of equal hashes, so the number
of distinct words is exact.

A document's failures are a set of filters. All orders are worked out from the
number of documents with each set, never from the documents.

Null texts count as empty, a null source as the empty string. Documents
without an id are nobody's copy, and have no label. Several labels of one
document count as one, which is positive if any is.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cohortlake.sources.store import materialize

#: A too short, B too few distinct words, C too many capitals, D a symbol, E a copy of an earlier text.
FILTERS = "ABCDE"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITAL_PERCENT = 5
SYMBOLS = b"#$%&*|"

COUNTS = ("n_words", "n_capitals", "n_code_points", "n_symbols", "n_distinct")
_START, _CAPITAL, _CODE_POINT, _SYMBOL, _END = (1 << bit for bit in range(5))
_OUTSIDE, _INSIDE = 0, 1
_BLANKS = b" \t\n\v\f\r"
_BLOCK = 1 << 22


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """The state after each byte, whatever it was before, and the outputs of each byte in each state."""
    after, outputs = np.full(256, _INSIDE, np.uint8), np.zeros((2, 256), np.uint8)
    after[list(_BLANKS)] = _OUTSIDE
    outputs[_OUTSIDE, after == _INSIDE] |= _START
    outputs[_INSIDE, after == _OUTSIDE] |= _END
    outputs[:, ord("A") : ord("Z") + 1] |= _CAPITAL
    outputs[:, [b for b in range(256) if b >> 6 != 0b10]] |= _CODE_POINT
    outputs[:, list(SYMBOLS)] |= _SYMBOL
    return after, outputs


_AFTER, _OUTPUTS = _tables()
#: Which outputs each value stands for: its first four bits, in the order of COUNTS.
_BITS = np.arange(32)[:, None] >> np.arange(4) & 1


def _word_spans(data: bytes, totals: np.ndarray) -> Iterator[tuple[int, int]]:
    """Run the transducer over a text; adds its outputs to ``totals`` and gives each word's start and end."""
    state, open_word = _OUTSIDE, []
    for at in range(0, len(data), _BLOCK):
        block = np.frombuffer(data, np.uint8, min(_BLOCK, len(data) - at), at)
        states = np.empty(len(block) + 1, np.uint8)
        states[0], states[1:] = state, _AFTER[block]
        state = states[-1]
        outputs = _OUTPUTS[states[:-1], block]
        totals += np.bincount(outputs, minlength=32) @ _BITS
        starts = open_word + (np.flatnonzero(outputs & _START) + at).tolist()
        ends = (np.flatnonzero(outputs & _END) + at).tolist()
        open_word = starts[len(ends) :]
        yield from zip(starts, ends)
    yield from ((start, len(data)) for start in open_word)


def count_bytes(data: bytes | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` for the UTF-8 bytes of one text."""
    totals = np.zeros(4, np.int64)
    words = {data[start:end] for start, end in _word_spans(data or b"", totals)}
    return (*totals.tolist(), len(words))


@F.arrow_udf(StructType([StructField(name, LongType()) for name in COUNTS]))
def text_counts(texts: pa.Array) -> pa.Array:
    """``COUNTS`` of a text column."""
    counts = np.array([count_bytes(t.as_py()) for t in texts.cast(pa.binary())], np.int64).reshape(-1, len(COUNTS))
    return pa.StructArray.from_arrays([pa.array(c) for c in counts.T.copy()], list(COUNTS))


def _mask(failures: dict[str, Column]) -> Column:
    return sum((F.when(failed, 1 << FILTERS.index(name)).otherwise(0) for name, failed in failures.items()), F.lit(0))


def failed_filters(docs: DataFrame) -> DataFrame:
    """The failures of every document: doc_id, part (its source), failed (a bit for each of ``FILTERS``, A first).

    A text is a copy if a document with a smaller id has the same.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text"), F.sha2(text, 256).alias("digest"))
    firsts = texts.where("doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    # Joined on the id as well, so that the copies of one text are spread over all tasks.
    firsts = firsts.withColumn("is_first", F.lit(True))
    counted = texts.select("doc_id", "part", "digest", text_counts("text").alias("n")).join(firsts, ["digest", "doc_id"], "left")
    return counted.select(
        "doc_id",
        "part",
        _mask({
            "A": F.col("n.n_words") < MIN_WORDS,
            "B": 100 * F.col("n.n_distinct") < MIN_DISTINCT_PERCENT * F.col("n.n_words"),
            "C": 100 * F.col("n.n_capitals") > MAX_CAPITAL_PERCENT * F.col("n.n_code_points"),
            "D": F.col("n.n_symbols") > 0,
            "E": F.col("doc_id").isNotNull() & F.col("is_first").isNull(),
        }).alias("failed"),
    )


def _outcomes(spark: SparkSession) -> DataFrame:
    """What happens at each step of each order to a document with each set of failures."""
    rows = []
    for failed in range(1 << len(FILTERS)):
        names = {name for at, name in enumerate(FILTERS) if failed >> at & 1}
        for order in permutations(FILTERS):
            gone = next((step for step, name in enumerate(order, 1) if name in names), len(order) + 1)
            for step, name in enumerate(order, 1):
                # Each of its failures comes first in an equal share of all orders.
                first_in = factorial(len(FILTERS)) // len(names) if name in names else 0
                rows.append((
                    failed, "".join(order), step, int(gone > step), int(gone == step),
                    int(name in names and gone < step), int(names == {name}), first_in,
                ))
    return spark.createDataFrame(
        rows, "failed int, filter_order string, step int, kept int, removed int, redundant int, alone int, first_in int"
    )


def filter_interactions(failures: DataFrame, labels: DataFrame) -> DataFrame:
    """For each part, order and step, how many documents are kept and lost; one row for each, zeros included.

    ``failures`` are those of ``failed_filters``; ``labels`` names good
    (quality 1) and toxic documents by doc_id. ``shapley`` sums what the
    step's filter removes over all orders.
    """
    failures = materialize(failures)
    marks = labels.groupBy("doc_id").agg(
        F.max((F.coalesce("quality", F.lit(0)) == 1).cast("int")).alias("good"),
        F.max((F.coalesce("toxic", F.lit(0)) == 1).cast("int")).alias("toxic"),
    )
    documents = failures.groupBy("part", "failed").agg(F.count("*").alias("n"))
    marked = failures.join(marks, "doc_id").groupBy("part", "failed").agg(F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))
    sets = documents.join(marked, ["part", "failed"], "left").na.fill(0, ["good", "toxic"])
    steps = sets.join(F.broadcast(_outcomes(failures.sparkSession)), "failed")  # 19,200 rows
    return steps.groupBy("part", "filter_order", "step").agg(
        F.sum(F.col("n") * F.col("kept")).alias("kept"),
        F.sum(F.col("n") * F.col("removed")).alias("removed"),
        F.sum(F.col("n") * F.col("redundant")).alias("redundant"),
        F.sum(F.col("n") * F.col("alone")).alias("unique_fails"),
        F.sum(F.col("good") * F.col("removed")).alias("good_lost"),
        F.sum(F.col("toxic") * F.col("removed")).alias("toxic_lost"),
        F.sum(F.col("n") * F.col("first_in")).alias("shapley"),
    )
