"""Sharding along a Hilbert curve through the metadata of documents.

Each metadata dimension is quantised to equally full cells. The cells form a
cube, and a Hilbert curve visits them all, always moving to a neighbour.
Sorted by their place on the curve and cut into equal runs, documents that are
alike in every dimension land in the same file, so filters on any of the
dimensions can skip most files.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlake.sources.store import materialize

CELL_BITS = 8


def hilbert_index(cells: np.ndarray, bits: int = CELL_BITS) -> np.ndarray:
    """The place on the curve of each row of ``cells``, one column per dimension with values below ``2 ** bits``."""
    axes = [column.astype(np.int64) for column in cells.T]
    # From the coarsest bit to the finest, undo the turns that the curve makes inside each half.
    for level in range(bits - 1, 0, -1):
        half, below = 1 << level, (1 << level) - 1
        for at in range(len(axes)):
            upper = (axes[at] & half) != 0
            if at == 0:
                axes[0] = np.where(upper, axes[0] ^ below, axes[0])
                continue
            swap = (axes[0] ^ axes[at]) & below
            axes[at] = np.where(upper, axes[at], axes[at] ^ swap)
            axes[0] = np.where(upper, axes[0] ^ below, axes[0] ^ swap)
    for at in range(1, len(axes)):
        axes[at] ^= axes[at - 1]
    flips = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(axes[-1] & (1 << level), (1 << level) - 1, 0)
    index = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = (index << 1) | (((axis ^ flips) >> level) & 1)
    return index


def _text_edges(rows: DataFrame, column: str) -> list[str]:
    """The values that cut a text column into equally full cells: every value's rows count."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = rows.groupBy(F.coalesce(column, F.lit("")).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    # The part of each value must be the same in both passes below, so it is written down once.
    ranged = materialize(counts.repartitionByRange(parts, "value").withColumn("part", F.spark_partition_id()))
    sizes = ranged.groupBy("part").agg(F.sum("n").alias("n")).orderBy("part").collect()
    total, cells = sum(r["n"] for r in sizes), 2**CELL_BITS
    if not total:
        return []
    before = np.cumsum([0, *[r["n"] for r in sizes]]).tolist()
    offsets = rows.sparkSession.createDataFrame([(r["part"], n) for r, n in zip(sizes, before)], "part int, before long")
    upto = F.sum("n").over(Window.partitionBy("part").orderBy("value")) + F.col("before")
    placed = ranged.join(F.broadcast(offsets), "part").select("value", "n", upto.alias("upto"))
    # Cell ``at`` begins at row ``total * at // cells`` in the order of values.
    first = F.greatest(F.lit(1), F.expr(f"((upto - n) * {cells} + {total - 1}) div {total}"))
    after = F.least(F.lit(cells), F.expr(f"(upto * {cells} + {total - 1}) div {total}"))
    borders = placed.select("value", (after - first).alias("times")).where("times > 0").collect()
    return sorted(r["value"] for r in borders for _ in range(r["times"]))


def _number_edges(rows: DataFrame, column: str) -> list[float]:
    inner = F.array(*(F.lit(at / 2**CELL_BITS) for at in range(1, 2**CELL_BITS)))
    return rows.agg(F.percentile_approx(_number(column), inner, F.lit(20 * 2**CELL_BITS))).first()[0] or []


def _number(column: str) -> Column:
    return F.coalesce(F.col(column).cast("double"), F.lit(float("-inf")))


def with_shards(rows: DataFrame, dimensions: list[str], shards: int) -> DataFrame:
    """Number all ``rows`` along the curve through ``dimensions`` and cut them into ``shards`` runs.

    Adds ``curve`` (place on the curve), ``shard`` (from 0; numbers of rows
    differ by one at most) and ``slot`` (gapless from 0 within a shard), in
    place of columns of the same name. Dimensions are texts or numbers, null
    first. Rows of one cell, however many, are ordered by all their columns,
    from the first on. ``rows`` are written to the checkpoint folder, so pass
    narrow ones.
    """
    kinds = dict(rows.dtypes)
    texts = [kinds[d] == "string" for d in dimensions]
    # A value's cell is its rank among all rows, so few values are as far apart in the cube as many.
    edges = [(_text_edges if text else _number_edges)(rows, d) for d, text in zip(dimensions, texts)]
    values = [(F.coalesce(d, F.lit("")) if text else _number(d)).alias(f"d{at}") for at, (d, text) in enumerate(zip(dimensions, texts))]

    @F.pandas_udf("long")
    def curve(values: pd.DataFrame) -> pd.Series:
        cells = []
        for at, cuts in enumerate(edges):
            places, distinct = pd.factorize(values.iloc[:, at], use_na_sentinel=False)
            cells.append(np.array([bisect_left(cuts, value) for value in distinct], np.int64)[places])
        return pd.Series(hilbert_index(np.column_stack(cells)))

    placed = rows.select(F.struct(*rows.columns).alias("row"), curve(F.struct(*values)).alias("curve"))
    order = [F.col("curve"), *(F.col("row")[c] for c in rows.columns)]
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The part of each row must be the same in both passes below, so it is written down once.
    ranged = materialize(placed.repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id()))
    sizes = ranged.groupBy("part").count().orderBy("part").collect()
    before = dict(zip([r["part"] for r in sizes], np.cumsum([0, *[r["count"] for r in sizes]]).tolist()))
    total = sum(r["count"] for r in sizes)
    offsets = rows.sparkSession.createDataFrame([(p, n) for p, n in before.items()], "part int, before long")
    within = F.row_number().over(Window.partitionBy("part").orderBy(*order)) - 1
    ranked = ranged.withColumn("rank", within).join(F.broadcast(offsets), "part")
    shard = F.expr(f"rank * {shards} div {max(total, 1)}").cast("int")
    slot = F.col("rank") - F.expr(f"(cast(shard as bigint) * {total} + {shards - 1}) div {shards}")
    numbered = ranked.withColumn("rank", F.col("before") + F.col("rank")).withColumn("shard", shard).withColumn("slot", slot)
    kept = [c for c in rows.columns if c not in ("curve", "shard", "slot")]
    return numbered.select(*(F.col("row")[c].alias(c) for c in kept), "curve", "shard", "slot")
