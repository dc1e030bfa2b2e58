"""Language identification with one bit-sliced Bloom filter for all languages.

Every language has a set of frequent character n-grams. The Bloom filters of
these sets lie side by side: position ``p`` holds one bit for each language,
in as many 64-bit words as the languages need. Looking up an n-gram is an AND of a few words, and
gives at once the bitmask of all languages that contain it. Per language, the
set bits over a text are counted and corrected for the false positives that a
filter of that fill would give anyway; the largest corrected count decides.

N-grams are taken from letters in lower case, within words, with a mark at
both word ends. Everything else only separates words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from cohortlake.llm.samples import pieces

UNDETERMINED = "und"
WORD_BITS = 64
GRAM_LENGTHS = (2, 3, 4)
PROBES = 3
COUNTED_GRAMS = 1 << 21
_MIX = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def gram_hashes(text: str) -> np.ndarray:
    """64-bit hashes of all n-grams of a text, repeats included; empty if it has no letter."""
    found = []
    for piece in pieces(text):
        codes = np.frombuffer(f" {piece.lower()} ".encode("utf-32-le", "replace"), dtype=np.uint32)
        codes = np.where(_letters()[codes], codes, 0).astype(np.uint64)
        codes = codes[np.concatenate(([True], (codes[1:] != 0) | (codes[:-1] != 0)))]
        if not codes.any():
            continue
        value = np.full(len(codes), _MIX)
        whole = np.ones(len(codes), dtype=bool)
        for n in range(1, min(len(codes), GRAM_LENGTHS[-1]) + 1):
            last = len(codes) - n + 1
            value = (value[:last] ^ codes[n - 1 :]) * _MIX
            value ^= value >> np.uint64(29)
            whole = whole[:last] & (codes[n - 2 : n - 2 + last] != 0) if n > 2 else whole[:last]
            if n in GRAM_LENGTHS:
                found.append(value[whole])
    return np.concatenate(found) if found else np.empty(0, dtype=np.uint64)


def _positions(hashes: np.ndarray, size: int) -> Iterator[np.ndarray]:
    step = (hashes >> np.uint64(32)) | np.uint64(1)
    for probe in range(PROBES):
        yield ((hashes + np.uint64(probe) * step) & np.uint64(size - 1)).astype(np.int64)


def _bit_counts(masks: np.ndarray, languages: int) -> np.ndarray:
    """How often the bit of each language is set."""
    places = (divmod(at, WORD_BITS) for at in range(languages))
    return np.array([int(((masks[word] >> np.uint64(bit)) & np.uint64(1)).sum()) for word, bit in places])


@dataclass(frozen=True)
class LanguageFilters:
    """``slices[l // 64, p]`` has bit ``l % 64`` set if position ``p`` of language ``l``'s filter is set."""

    languages: tuple[str, ...]
    slices: np.ndarray
    false_positives: np.ndarray

    @classmethod
    def build(cls, grams: dict[str, np.ndarray]) -> LanguageFilters:
        """Filters for the given n-gram hashes per language, a few percent full at most."""
        languages = tuple(sorted(grams))
        most = max((len(g) for g in grams.values()), default=0)
        size = 1 << max(10, int(16 * PROBES * most).bit_length())
        slices = np.zeros((-(-len(languages) // WORD_BITS), size), dtype=np.uint64)
        for at, language in enumerate(languages):
            word, bit = divmod(at, WORD_BITS)
            for places in _positions(grams[language], size):
                slices[word, places] |= np.uint64(1 << bit)
        fill = _bit_counts(slices, len(languages)) / size
        return cls(languages, slices, fill**PROBES)

    def containing(self, hashes: np.ndarray) -> np.ndarray:
        """For each n-gram the bitmask of all languages that contain it, one row for each 64 languages."""
        masks = np.full((len(self.slices), len(hashes)), ~np.uint64(0))
        for at in _positions(hashes, self.slices.shape[1]):
            for mask, word in zip(masks, self.slices, strict=True):
                mask &= word[at]
        return masks

    def decide(self, text: str | None) -> tuple[str, float, float]:
        """The language of a text, its share of all corrected counts, and how familiar the text is; ties go to the first name.

        A text is as familiar as the share of its n-grams that the language's
        filter holds. Short texts get what chance may have taken from them.
        """
        hashes = gram_hashes(text) if text else ()
        if not len(hashes) or not self.languages:
            return UNDETERMINED, 0.0, 0.0
        hits = _bit_counts(self.containing(hashes), len(self.languages))
        corrected = np.maximum(0.0, (hits - len(hashes) * self.false_positives) / (1 - self.false_positives))
        best = int(corrected.argmax())
        total = corrected.sum()
        score = float(corrected[best] / total) if total else 1 / len(self.languages)
        return self.languages[best], score, float(hits[best] / len(hashes) + len(hashes) ** -0.5)


def _blocks(texts: Iterable[str]) -> Iterator[np.ndarray]:
    """The n-gram hashes of all texts, joined into arrays of about ``COUNTED_GRAMS``, so that long texts need little memory."""
    block, size = [], 0
    for text in texts:
        block.append(gram_hashes(text))
        size += len(block[-1])
        if size >= COUNTED_GRAMS:
            yield np.concatenate(block)
            block, size = [], 0
    if size:
        yield np.concatenate(block)


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for language, texts in batch.groupby("lang")["text"]:
            for block in _blocks(texts):
                grams, counts = np.unique(block, return_counts=True)
                yield pd.DataFrame({"lang": language, "gram": grams.view(np.int64), "n": counts})


def fit_language_filters(documents: DataFrame, min_share: float = 1e-4) -> LanguageFilters:
    """Learn filters from all ``documents`` (text, lang).

    An n-gram enters a language's filter if it makes up at least ``min_share``
    of the n-grams in that language, which bounds every filter by
    ``1 / min_share`` entries. Rows without text or lang are left out; with no
    rows left, every text is undetermined.
    """
    rows = documents.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    counted = rows.mapInPandas(_count_grams, "lang string, gram long, n long")
    counts = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = counts.join(F.broadcast(totals), "lang").where(F.col("n") >= min_share * F.col("total"))
    found = frequent.select("lang", "gram").toPandas()
    return LanguageFilters.build({k: g.to_numpy().view(np.uint64) for k, g in found.groupby("lang")["gram"]})


def language_of(filters: LanguageFilters) -> Callable[[Column | str], Column]:
    """A function of a text column that gives a struct (language, score, familiar).

    The language is ``und`` with zeros if the text is null or has no letter.
    """

    @F.pandas_udf("language string, score double, familiar double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([filters.decide(t) for t in texts], columns=["language", "score", "familiar"])

    return identify


def least_familiar(documents: DataFrame, identify: Callable[[Column | str], Column]) -> float:
    """How familiar a text has to be to count as written in a learned language.

    That is half of what 99 in 100 of all texts of known language reach.
    """
    rows = documents.where("text IS NOT NULL AND lang IS NOT NULL")
    familiar = rows.select(identify("text")["familiar"].alias("familiar"))
    return (familiar.agg(F.percentile_approx("familiar", 0.01)).first()[0] or 0.0) / 2


@F.pandas_udf(BooleanType())
def has_letters(texts: pd.Series) -> pd.Series:
    """Whether a text has any letter; a null one has none."""
    return pd.Series([bool(t) and any(map(str.isalpha, t)) for t in texts], dtype=bool)
