"""Groups of near-duplicate documents by SimHash, searched with a Gray-ordered hierarchical index.

A fingerprint sums up a text in 64 bits; similar texts differ in few of them.
Two fingerprints that differ in at most ``d`` bits agree entirely in at least
``k`` of ``d + k`` blocks of bits. The masked bits of each choice of ``k``
blocks are the upper nodes of the index: Spark brings the fingerprints of one
node together. Below it they are sorted by Gray rank, which puts patterns
with few differences side by side, and runs of them share a lower node with
the bits that they all have in common. Comparing two nodes gives the
differences that every pair beneath them has at least; where these are too
many already, the whole group of pairs is pruned.

Only distinct fingerprints are searched, so thousands of equal texts cost no
more than one. A node gives one link for each fingerprint beyond the first of
a local group, never all pairs. The links are then followed to whole groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from cohortlake.llm.components import smallest_reachable
from cohortlake.sources.store import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
#: Blocks that must agree; with 4 differing bits there are 6 blocks, and 15 choices of 2.
AGREEING_BLOCKS = 2
#: Fingerprints that one task compares at a time; a larger node is cut into parts, compared by pairs.
NODE_SIZE = 2048
#: Fingerprints that share a lower node.
RUN = 32
_SEED = 42


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if it is set in over half of the text's shingle hashes; 0 without words."""
    words = text.encode("utf-8", "replace").lower().split() if text else []  # of bytes: ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(1, len(words) - shingle_words + 1)
    ends = ends[min(shingle_words, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], _SEED) for a, b in zip(starts[:last].tolist(), ends.tolist(), strict=True)]
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, last, 1 << 16):
        part = np.array(hashes[at : at + (1 << 16)], dtype=">u8")
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > last).tobytes(), "big")


@F.pandas_udf(LongType())
def fingerprint_of(texts: pd.Series) -> pd.Series:
    """The fingerprint of a text column, as a signed long with the same bits."""
    return pd.Series(np.array([fingerprint(t) for t in texts], dtype=np.uint64).view(np.int64))


def gray_rank(bits: np.ndarray) -> np.ndarray:
    """The place of each pattern in the Gray code, where neighbours differ in one bit."""
    rank = bits.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def local_links(fingerprints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (from, to) that connect all fingerprints within ``max_bits`` of each other, one per pair of groups joined.

    ``fingerprints`` are distinct. Each is linked to the first of its group in Gray order.
    """
    ordered = fingerprints[np.argsort(gray_rank(fingerprints))]
    starts = np.arange(0, len(ordered), RUN)
    shared_ones = np.bitwise_and.reduceat(ordered, starts)
    common = shared_ones | ~np.bitwise_or.reduceat(ordered, starts)  # bits alike in the whole run
    group = np.arange(len(ordered))
    for at, start in enumerate(starts):
        both = common[at] & common[at:]
        near = at + np.flatnonzero(np.bitwise_count((shared_ones[at] ^ shared_ones[at:]) & both) <= max_bits)
        rows = ordered[start : start + RUN]
        others = (near[:, None] * RUN + np.arange(RUN)).ravel()
        others = others[others < len(ordered)]
        left, right = np.nonzero(np.bitwise_count(rows[:, None] ^ ordered[others]) <= max_bits)
        for a, b in zip((start + left).tolist(), others[right].tolist(), strict=True):
            if (low := group[a]) != (high := group[b]):
                group[group == max(low, high)] = min(low, high)
    linked = np.flatnonzero(group != np.arange(len(ordered)))
    return ordered[linked], ordered[group[linked]]


def _block_masks(max_bits: int) -> list[int]:
    edges = np.linspace(0, 64, max_bits + AGREEING_BLOCKS + 1).round().astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(blocks, AGREEING_BLOCKS)]


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def near_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all ``fingerprints`` (distinct longs in column fp) within ``max_bits`` of each other."""
    masks = F.array(*[F.lit(_signed(m)) for m in _block_masks(max_bits)])
    nodes = fingerprints.select("fp", F.posexplode(masks).alias("choice", "mask")).select(
        "fp", "choice", F.col("fp").bitwiseAND(F.col("mask")).alias("node")
    )
    sizes = nodes.groupBy("choice", "node").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(2 * F.col("n") / NODE_SIZE).cast("int")
    own = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    # A large node's members are dealt out to parts; each pair of parts is one comparison.
    dealt = (
        nodes.join(sizes.withColumn("parts", F.when(F.col("n") <= NODE_SIZE, 1).otherwise(parts)), ["choice", "node"])
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    )
    together = dealt.groupBy("choice", "node", F.least("own", "other"), F.greatest("own", "other")).agg(
        F.collect_list("fp").alias("fps")
    )

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [local_links(fps.astype(np.int64).view(np.uint64), max_bits) for fps in batch["fps"]]
            if found:
                a, b = (np.concatenate(side).view(np.int64) for side in zip(*found, strict=True))
                yield pd.DataFrame({"a": a, "b": b}).drop_duplicates()

    return together.select("fps").mapInPandas(link, "a long, b long").distinct()


def _grouped(documents: DataFrame, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """The fingerprint of each document (doc_id, fp), and each fingerprint's group: (fp, root, component_id)."""
    marked = materialize(documents.select("doc_id", fingerprint_of("text").alias("fp")))
    distinct = materialize(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    roots = smallest_reachable(near_fingerprints(distinct, max_bits))
    grouped = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "root", F.coalesce("root", "fp")
    )
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked, grouped.join(smallest, "root").select("fp", "root", "component_id")


def near_duplicate_groups(documents: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Group ``documents`` (doc_id, text) whose fingerprints are linked by at most ``max_bits`` differing bits.

    Returns doc_id, fp (the fingerprint as a long) and component_id (the
    smallest doc_id of the group), one row per row of ``documents``. Texts
    without words, null included, have fingerprint 0 and are linked like any other.
    """
    marked, components = _grouped(documents, max_bits)
    return marked.join(components, "fp").select("doc_id", "fp", "component_id")


def without_near_duplicates(documents: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of ``documents`` (doc_id, text and any more) for each group: one with the smallest doc_id.

    Only texts decide what is a group: rows that share a doc_id, or have none,
    are different documents unless their fingerprints are linked. All columns
    stay as they are.
    """
    marked, components = _grouped(documents, max_bits)
    smallest = marked.join(components, "fp").where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    rows = smallest.groupBy("root", "fp").agg(F.first("doc_id").alias("id"), F.count("*").alias("rows"))
    first = materialize(rows.groupBy("root").agg(F.min(F.struct("fp", "id", "rows")).alias("first")).select("first.*"))
    own = documents.withColumn("__fp", fingerprint_of("text"))
    if not first.where("rows > 1").isEmpty():
        own = own.dropDuplicates(["doc_id", "__fp"])
    kept = own.join(first, own["__fp"].eqNullSafe(first["fp"]) & own["doc_id"].eqNullSafe(first["id"]), "left_semi")
    return kept.select(*documents.columns)


def as_hex(fp: Column | str) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fp), 16, "0"))
