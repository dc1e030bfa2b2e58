"""Numbers of tokens for a budget, without making the tokens of any document.

A byte-level vocabulary never joins letters across its pre-tokens, so a text
has as many tokens as its pre-tokens have together. Each distinct pre-token of
the corpus is encoded once. Documents keep only how often they hold each.
The numbers of common pre-tokens are known to every task, which adds them up
at once; the others meet their numbers in a join.

Special tokens count as one wherever their text stands, as the ``tokenizers``
library has it by default. Null and empty texts have no tokens.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cohortlake.llm.frequencies import key_counts, stored, stored_frequencies, summed_values

#: How byte-level vocabularies split text, for their library and here.
_PRE_TOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_COUNTED = pa.struct([("known", pa.int64()), ("others", pa.map_(pa.string(), pa.int32()))])
#: Pre-tokens whose numbers every task knows: 50 MB of text at most, and how many documents they are looked for in.
COMMON_PRE_TOKENS = 50_000
_COMMON_BYTES = 1000
SAMPLED_DOCUMENTS = 5_000
#: Python strings held by a task before they are packed.
_KEYS_AT_ONCE = 50_000


class PreTokens:
    """Splits texts as one vocabulary does before it looks for tokens."""

    def __init__(self, vocabulary: str):
        content = json.loads(vocabulary)
        splitter = content["pre_tokenizer"]
        if content["normalizer"] or splitter["type"] != "ByteLevel" or splitter["add_prefix_space"]:
            raise ValueError("only byte-level vocabularies without normalizer or added blanks have countable pre-tokens")
        self._library = ByteLevel(add_prefix_space=False)
        specials = [regex.escape(t["content"]) for t in content["added_tokens"]]
        self._special = regex.compile(f"({'|'.join(specials)})" if specials else "((?!))")

    def _split(self, text: str) -> Iterable[str]:
        if not text.isascii() and any(unicodedata.category(c) == "Cn" for c in set(text)):
            # Newer Unicode versions know more letters than the library does.
            return (text[start:end] for _, (start, end) in self._library.pre_tokenize_str(text))
        return (found[0] for found in _PRE_TOKENS.finditer(text)) if len(text) > 1 << 20 else _PRE_TOKENS.findall(text)

    def count(self, text: str | None) -> Counter[str]:
        """How often each pre-token and special token stands in a text."""
        found: Counter[str] = Counter()
        for at, part in enumerate(self._special.split(text or "")):
            found.update([part] if at % 2 else self._split(part))
        return found


def _frequencies_of(vocabulary: str, known: Broadcast) -> Callable:
    """Counts the pre-tokens of texts: the tokens of ``known`` ones together, and how often each other one stands there."""

    def counted(texts: pa.Array, pre_tokens: PreTokens, numbers: dict[str, int]) -> Iterator[pa.Array]:
        sums, ends, keys, times = [], [0], [], []
        for at, text in enumerate(texts, 1):
            found = pre_tokens.count(text.as_py())
            others = [key for key in found if key not in numbers]
            sums.append(sum(numbers.get(key, 0) * n for key, n in found.items()))
            keys += others
            times += map(found.__getitem__, others)
            ends.append(len(keys))
            if len(keys) > _KEYS_AT_ONCE or at == len(texts):
                maps = pa.MapArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys, pa.string()), pa.array(times, pa.int32()))
                yield pa.StructArray.from_arrays([pa.array(sums, pa.int64()), maps], fields=list(_COUNTED))
                sums, ends, keys, times = [], [0], [], []

    @F.arrow_udf("known bigint, others map<string, int>")
    def frequencies(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pre_tokens = PreTokens(vocabulary)
        for texts in batches:
            yield pa.concat_arrays([*counted(texts, pre_tokens, known.value), pa.array([], _COUNTED)])

    # Both parts are drawn from one call; said to vary, it isn't made anew for each.
    return frequencies.asNondeterministic()


def _token_numbers(pre_tokens: DataFrame, vocabulary: str) -> DataFrame:
    """Adds ``n_tokens`` to rows with a pre-token ``key``."""

    @F.arrow_udf("bigint")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has its own core only
        tokenizer = Tokenizer.from_str(vocabulary)
        for keys in batches:
            yield pa.array(map(len, tokenizer.encode_batch_fast(keys.to_pylist(), add_special_tokens=False)), pa.int64())

    return pre_tokens.withColumn("n_tokens", n_tokens("key"))


def _common_numbers(docs: DataFrame, vocabulary: str) -> dict[str, int]:
    """Token numbers of the pre-tokens that most documents of a sample hold, ``COMMON_PRE_TOKENS`` at most.

    Which ones these are changes the work to do, never a result.
    """
    share = SAMPLED_DOCUMENTS / max(docs.count(), SAMPLED_DOCUMENTS)
    nothing = docs.sparkSession.sparkContext.broadcast({})
    counted = docs.sample(share, seed=1).select(_frequencies_of(vocabulary, nothing)("text")["others"].alias("frequencies"))
    keys = key_counts(counted).where(F.octet_length("key") <= _COMMON_BYTES).orderBy(F.desc("n_rows"), "key").limit(COMMON_PRE_TOKENS)
    return {row.key: row.n_tokens for row in _token_numbers(keys.select("key"), vocabulary).collect()}


def with_token_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``n_tokens`` of every document's ``text``, beside the document's other columns without the text.

    ``vocabulary`` is the content of a ``tokenizers`` file.
    """
    known = docs.sparkSession.sparkContext.broadcast(_common_numbers(docs.select("text"), vocabulary))
    others = [c for c in docs.columns if c != "text"]
    # They travel as one column, so their names clash with none.
    document = F.struct(*(F.col(f"`{c}`") for c in others))
    counted = docs.select(document.alias("document"), _frequencies_of(vocabulary, known)("text").alias("counted"))
    rows = stored_frequencies(counted.select("document", "counted.known", F.col("counted.others").alias("frequencies")))
    values = stored(_token_numbers(key_counts(rows), vocabulary))
    n_tokens = (F.col("known") + F.col("n_tokens")).alias("n_tokens")
    return summed_values(rows, values, ["n_tokens"]).select("document.*", n_tokens)
