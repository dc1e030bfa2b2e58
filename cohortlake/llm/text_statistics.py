"""Plain statistics of a document's text, the input of rules and classifiers.

Words are runs of characters other than ASCII white space. Null and empty
texts have zero in every count.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5
COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_distinct_words", "n_upper", "n_digits", "n_stops",
)
RATIOS = (
    "log_words", "word_length", "symbols", "dup_lines", "repeat_words",
    "distinct_words", "upper", "digits", "stops", "line_words",
)


def repeated_words(words: list[bytes], width: int = REPEAT_WINDOW) -> int:
    """Words that stand in a window of ``width`` words found twice or more, the first one included."""
    last = len(words) - width + 1
    if last < 2:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64)
    if len(numbers) == len(words):
        return 0
    # A window's key is exact: keys are renumbered before a product could overflow.
    keys, span = ids[:last], len(numbers)
    for at in range(1, width):
        if span * len(numbers) >= 1 << 63:
            _, keys = np.unique(keys, return_inverse=True)
            span = int(keys.max()) + 1
        keys, span = keys * len(numbers) + ids[at : at + last], span * len(numbers)
    _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    starts = np.flatnonzero(counts[which] > 1)
    edges[starts] += 1
    np.subtract.at(edges, starts + width, 1)
    return int((np.cumsum(edges)[:-1] > 0).sum())


def count_text(text: str | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text."""
    if not text:
        return (0,) * len(COUNTS)
    data = text.encode("utf-8", "replace")
    words = data.split()  # of bytes: at ASCII white space only
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - sum(text.count(c) for c in "\t\n\v\f\r "),
        sum(text.count(c) for c in SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        len(set(words)),
        len(data) - len(data.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
        len(data) - len(data.translate(None, b"0123456789")),
        sum(text.count(c) for c in ".,!?"),
    )


def count_texts(texts: Iterable[str | None]) -> pd.DataFrame:
    """One row of ``COUNTS`` per text."""
    return pd.DataFrame([count_text(t) for t in texts], columns=list(COUNTS), dtype="int64")


def transformed(counts: pd.DataFrame) -> np.ndarray:
    """One row of ``RATIOS`` per text: logarithms of sizes, and logits of shares.

    A share of ``n`` in ``total`` enters as ``log((n + 1/2) / (total - n + 1/2))``,
    which stays finite for none and all, and near 0 for very short texts.
    """
    c = {name: counts[name].to_numpy(dtype=np.float64) for name in counts}

    def share(part: np.ndarray, total: np.ndarray) -> np.ndarray:
        return np.log((part + 0.5) / (np.maximum(total - part, 0) + 0.5))

    return np.column_stack([
        np.log1p(c["n_words"]),
        np.log1p(c["word_chars"] / np.maximum(c["n_words"], 1)),
        share(c["n_symbols"], c["word_chars"]),
        share(c["n_dup_lines"], c["n_lines"]),
        share(c["n_repeat_words"], c["n_words"]),
        share(c["n_distinct_words"], c["n_words"]),
        share(c["n_upper"], c["word_chars"]),
        share(c["n_digits"], c["word_chars"]),
        share(c["n_stops"], c["word_chars"]),
        np.log1p(c["n_words"] / np.maximum(c["n_lines"], 1)),
    ])
