"""Row samples of bounded size, for fitting models, and the cutting of very long texts into pieces."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HASHES = 1 << 30


def bounded_sample(df: DataFrame, rows: int, key: str) -> DataFrame:
    """About ``rows`` rows of ``df`` at most, picked by a hash of ``key``.

    The same rows are picked on every run, from all partitions alike. A table
    of up to ``rows`` rows is returned whole.
    """
    total = df.count()
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(_HASHES)) < int(_HASHES * rows / total))


def pieces(text: str, size: int = 1 << 20) -> Iterator[str]:
    """Cut a text into pieces of about ``size`` characters, at a blank wherever one is near."""
    start = 0
    while len(text) - start > size:
        cut = text.rfind(" ", start + size // 2, start + size) + 1 or start + size
        yield text[start:cut]
        start = cut
    yield text[start:] if start else text
