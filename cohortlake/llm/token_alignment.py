"""Which tokens of two vocabularies stand for the same bytes of a text.

Both token sequences of a text end at byte offsets. Where they share an end,
the text can be cut. A shared end near the middle is looked for, by bisection
of one sequence for the ends of the other, from the middle outwards. Both
halves are then cut in the same way. What has no cut left is a group: tokens
that only correspond as a whole. The two tokens over any byte are linked.

Both vocabularies have an end before each blank between words, so a word is
cut in the same way wherever it stands. The words that a task hasn't met yet
are aligned together, as one text, and remembered.

Vocabularies are a byte-level one of the ``tokenizers`` library (A) and a
``sentencepiece`` model that puts a blank before each text (B). A reads that
blank as well. Null and empty texts have no tokens. Nor have texts that either
vocabulary changes, so that its tokens don't join to the text again.
"""

from __future__ import annotations

import json
import os
import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, MapType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cohortlake.llm.bpe import byte_letters
from cohortlake.llm.frequencies import key_counts, stored, stored_frequencies, summed_values

#: Where tokens of A start and stop, the same for B, and the number of groups in which they correspond.
Group = tuple[int, int, int, int, int]
#: What a word adds to its text: tokens of A and of B, groups, the groups as text, and the linked ids as packed integers.
Word = tuple[int, int, int, str, bytes]

_BLANK_LETTER = "▁"
#: A blank between words.
_WORD_BORDER = re.compile(r"(?<=\S) (?!\Z)")
_KNOWN_WORDS = 400_000
_TEXTS_AT_ONCE = 100
_NO_LINKS = np.empty(0, np.int64)
ALIGNED = StructType([
    *(StructField(name, LongType()) for name in ("n_a", "n_b", "n_groups", "n_links")),
    StructField("groups", StringType()), StructField("links", MapType(LongType(), IntegerType())),
])


def _middle_cut(a_ends: list[int], b_ends: list[int], a_from: int, a_to: int, b_from: int, b_to: int) -> tuple[int, int] | None:
    """Where both sequences go on after the shared end nearest to the middle; None if they share the last end only."""
    last, b_last = a_to - 1, b_to - 1
    before = (a_from + last) // 2
    after = before + 1
    while before >= a_from or after < last:
        if before >= a_from:
            b_at = bisect_left(b_ends, a_ends[before], b_from, b_last)
            if b_at < b_last and b_ends[b_at] == a_ends[before]:
                return before + 1, b_at + 1
            before -= 1
        if after < last:
            b_at = bisect_left(b_ends, a_ends[after], b_from, b_last)
            if b_at < b_last and b_ends[b_at] == a_ends[after]:
                return after + 1, b_at + 1
            after += 1
    return None


def shared_groups(a_ends: list[int], b_ends: list[int]) -> Iterator[Group]:
    """Cut two token sequences over the same bytes at all ends they share.

    Gives ranges of A's and B's tokens, in order. A range of several tokens of
    each that end alike stands for as many groups of two; any other range is one group.
    """
    waiting = [(0, len(a_ends), 0, len(b_ends))] if a_ends else []
    while waiting:
        group = a_from, a_to, b_from, b_to = waiting.pop()
        if a_to - a_from == b_to - b_from and a_ends[a_from:a_to] == b_ends[b_from:b_to]:
            yield (*group, a_to - a_from)
        elif a_to - a_from == 1 or b_to - b_from == 1 or not (cut := _middle_cut(a_ends, b_ends, *group)):
            yield (*group, 1)
        else:
            a_cut, b_cut = cut
            waiting.append((a_cut, a_to, b_cut, b_to))
            waiting.append((a_from, a_cut, b_from, b_cut))


class TokenPair:
    """Two vocabularies, and the bytes of their tokens."""

    def __init__(self, byte_vocabulary: str, piece_model: bytes):
        self._a = Tokenizer.from_str(byte_vocabulary)
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_proto=piece_model)
        letters = {ord(letter): byte for byte, letter in byte_letters().items()}
        tokens = {i: t.translate(letters).encode("latin-1") for t, i in json.loads(byte_vocabulary)["model"]["vocab"].items()}
        self._a_bytes = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        pieces = map(self._b.id_to_piece, range(self._b.get_piece_size()))
        self._b_bytes = [
            bytes([int(piece[3:5], 16)]) if self._b.is_byte(i) else piece.replace(_BLANK_LETTER, " ").encode()
            for i, piece in enumerate(pieces)
        ]
        lengths = (np.array(list(map(len, tokens)), np.int64) for tokens in (self._a_bytes, self._b_bytes))
        self._a_lengths, self._b_lengths = lengths
        self._words: dict[str, Word | None] = {}

    def _learn(self, words: list[str]) -> None:
        """Align both token sequences of all words, read as one text, and note what falls to each word.

        None is noted for a word that either vocabulary changes.
        """
        if not words:
            return
        text = " ".join(words)
        data, found = f" {text}".encode(), []
        a_ids = self._a.encode_batch_fast([f" {text}"], add_special_tokens=False)[0].ids
        for ids, tokens, lengths in ((a_ids, self._a_bytes, self._a_lengths), (self._b.encode(text), self._b_bytes, self._b_lengths)):
            if b"".join(map(tokens.__getitem__, ids)) == data:
                ids = np.array(ids, np.int64)
                found += [ids, np.cumsum(lengths[ids])]
        if len(found) == 4:
            self._words.update(zip(words, _by_word(np.cumsum([len(word.encode()) + 1 for word in words]), *found)))
        elif len(words) == 1:
            self._words[text] = None
        else:
            self._learn(words[: len(words) // 2])
            self._learn(words[len(words) // 2 :])

    def align(self, texts: list[str | None]) -> Iterator[tuple]:
        """What ``with_alignment`` adds for each text; links as the pairs in order and how often each stands there."""
        split = [_WORD_BORDER.split(text) if text else [] for text in texts]
        words = set().union(*split)
        if len(self._words) > _KNOWN_WORDS:  # go on with those in use
            self._words = {word: self._words[word] for word in words if word in self._words}
        new = [word for word in words if word not in self._words]
        self._learn([word for word in new if not word[-1:].isspace()])
        for word in new:
            if word[-1:].isspace():  # at a text's end, where white space is split in another way
                self._learn([word])
        for words in split:
            found = [self._words[word] for word in words]
            if not found or None in found:
                yield 0, 0, 0, 0, "", _NO_LINKS, _NO_LINKS
                continue
            n_a, n_b, n_groups, groups, links = zip(*found)
            pairs = np.frombuffer(b"".join(links), np.int64)
            yield sum(n_a), sum(n_b), sum(n_groups), len(pairs), ";".join(groups), *np.unique(pairs, return_counts=True)


def _written(groups: Iterator[Group], a_ids: np.ndarray, b_ids: np.ndarray) -> list[str]:
    """Every group as text."""
    a, b, found = list(map(str, a_ids.tolist())), list(map(str, b_ids.tolist())), []
    for a_from, a_to, b_from, b_to, n in groups:
        if n == 1:
            found.append(f"{','.join(a[a_from:a_to])}|{','.join(b[b_from:b_to])}")
        else:
            found += map("|".join, zip(a[a_from:a_to], b[b_from:b_to]))
    return found


def _by_word(stops: np.ndarray, a_ids: np.ndarray, a_ends: np.ndarray, b_ids: np.ndarray, b_ends: np.ndarray) -> Iterator[Word]:
    """Align a text and divide the result among its words, which end at ``stops``; both sequences end there as well."""
    groups = _written(shared_groups(a_ends.tolist(), b_ends.tolist()), a_ids, b_ids)
    ends = np.union1d(a_ends, b_ends)
    links = (a_ids[np.searchsorted(a_ends, ends)] << 32 | b_ids[np.searchsorted(b_ends, ends)]).tobytes()
    shared = np.intersect1d(a_ends, b_ends, assume_unique=True)
    places = (np.searchsorted(of, stops, "right").tolist() for of in (a_ends, b_ends, shared, ends))
    before = (0, 0, 0, 0)
    for now in zip(*places):
        n_a, n_b, n_groups, _ = (stop - start for start, stop in zip(before, now))
        yield n_a, n_b, n_groups, ";".join(groups[before[2] : now[2]]), links[8 * before[3] : 8 * now[3]]
        before = now


def _packed(rows: list[tuple]) -> list[pa.Array]:
    *plain, links, times = zip(*rows)
    ends = np.cumsum([0, *map(len, links)], dtype=np.int32)
    maps = pa.MapArray.from_arrays(ends, pa.array(np.concatenate(links)), pa.array(np.concatenate(times).astype(np.int32)))
    return [*map(pa.array, plain), maps]


def with_alignment(docs: DataFrame, byte_vocabulary: str, piece_model: bytes) -> DataFrame:
    """Align both token sequences of each document's ``text``, beside the document's other columns without the text.

    Adds n_a, n_b, n_groups, n_links, groups as text (``a1,a2|b1;a3|b2``, ids
    in order) and links: how often each pair of ids is linked, with A's id in
    the upper half of the key. These take the place of columns of the same name.
    """
    others = [field for field in docs.schema.fields if field.name not in ("text", *ALIGNED.names)]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has its own core only
        pair = TokenPair(byte_vocabulary, piece_model)
        for batch in batches:
            for at in range(0, len(batch), _TEXTS_AT_ONCE):  # the groups of a text take several times its size
                *own, texts = batch.slice(at, _TEXTS_AT_ONCE).columns
                columns = [*own, *_packed(list(pair.align(texts.to_pylist())))]
                yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], *ALIGNED.names])

    rows = docs.select(*(F.col(f"`{field.name}`") for field in others), "text")
    return rows.mapInArrow(align, StructType([*others, *ALIGNED.fields]))


def with_link_support(docs: DataFrame, frequencies: str = "links") -> DataFrame:
    """How usual the links of each document are in the whole corpus, beside its other columns.

    A link's count is how often the corpus links its two ids. Adds n_best, the
    links whose count is the highest of their B id, and count_sum over all links.
    """
    others = [c for c in docs.columns if c != frequencies]
    document = F.struct(*(F.col(f"`{c}`") for c in others))
    rows = stored_frequencies(docs.select(document.alias("document"), F.col(frequencies).alias("frequencies")))
    pairs = stored(key_counts(rows))
    b_id = F.col("key").bitwiseAND(F.lit(0xFFFFFFFF))
    highest = pairs.groupBy(b_id.alias("b_id")).agg(F.max("n").alias("highest"))
    values = pairs.join(highest, b_id == F.col("b_id")).select(
        "key", "n_rows", (F.col("n") == F.col("highest")).cast("bigint").alias("n_best"), F.col("n").alias("count_sum")
    )
    return summed_values(rows, stored(values), ["n_best", "count_sum"]).select("document.*", "n_best", "count_sum")
