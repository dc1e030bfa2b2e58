"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

For a vocabulary of merges, every prefix of a word has one encoding, so it has
one last token. The table of last tokens is filled for the prefixes that the
whole word needs: of all tokens that end at a prefix, found by walking left
through an automaton of the tokens' suffixes, the last one is the only one
that fits after the last token of what comes before it. Two tokens fit if their joined text encodes to just these two: no
merge across their border comes before the merges that build them.
Following the table back from the end of the word gives the ids. The time is
linear in the length of a word, however long it is.

The vocabulary file is that of the ``tokenizers`` library, with word ends
(``</w>``), lower case and bytes written as printable characters.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_END = "</w>"
#: A word's last character is moved up by this much, so that it is a symbol of its own.
_END_SHIFT = 0x10000
#: Stands for the last token of the empty prefix.
_START = -1
#: Characters that end a piece for ``str.split`` but not for the vocabulary's own library.
_NO_BLANKS = "\x1c\x1d\x1e\x1f"
_CACHED_PIECES = 200_000
_CACHED_PAIRS = 200_000
_CACHED_LENGTH = 64


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte: itself, or else the next free one from 256."""
    shown = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class _Fits(dict):
    """Whether two tokens can stand side by side; each pair is worked out when it first comes up.

    ``borders(token, side)`` gives the parts that stand at one end of a token
    while it is built, each with the rank of the merge that replaces it.
    """

    def __init__(self, merges: dict[tuple[str, str], int], borders: Callable[[int, int], list[tuple[str, int]]]):
        super().__init__()
        self.merges, self.borders = merges, borders

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= _CACHED_PAIRS:
            self.clear()
        self[pair] = fits = pair[0] == _START or self._meet(self.borders(pair[0], 1), self.borders(pair[1], 0))
        return fits

    def _meet(self, left: list[tuple[str, int]], right: list[tuple[str, int]]) -> bool:
        never = len(self.merges)
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = left[i], right[j]
            across = self.merges.get((a, b), never)
            # Of equal ranks, the merge further left comes first.
            if across < a_until and across <= b_until and across < never:
                return False
            if a_until == b_until == never:
                return True
            if a_until <= b_until:
                i += 1
            else:
                j += 1


def _tokens_by_suffix(tokens: dict[str, int]) -> dict[str, tuple[tuple[int, int], ...]]:
    """For every suffix of a token all tokens (id, length) that it ends with, the longest first."""
    suffixes = sorted({t[start:] for t in tokens for start in range(len(t))}, key=len)
    found: dict[str, tuple[tuple[int, int], ...]] = {"": ()}
    for suffix in suffixes:
        own = ((tokens[suffix], len(suffix)),) if suffix in tokens else ()
        found[suffix] = own + found[suffix[1:]]
    return found


class _Known(dict):
    """Remembers a function's results, and starts anew when there are too many."""

    def __init__(self, function: Callable[[str], bytes]):
        super().__init__()
        self.function = function

    def __missing__(self, text: str) -> bytes:
        result = self.function(text)
        if len(text) <= _CACHED_LENGTH:
            if len(self) >= _CACHED_PIECES:
                self.clear()
            self[text] = result
        return result


class WordEncoder:
    """Encodes text with the vocabulary of one file."""

    def __init__(self, vocabulary: dict):
        model = vocabulary["model"]
        self.specials = {t["content"]: t["id"] for t in vocabulary["added_tokens"]}
        tokens = {i: t for t, i in (model["vocab"] | self.specials).items()}
        self._words = regex.compile(vocabulary["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._special = regex.compile("|".join(map(regex.escape, self.specials)) or r"(?!)")
        self._letters = byte_letters()
        symbols = {i: self._as_symbols(t) for t, i in model["vocab"].items()}
        self._text = symbols
        self._merges = {}
        for rank, (left, right) in enumerate(m if isinstance(m, list) else m.split(" ") for m in model["merges"]):
            self._merges.setdefault((self._as_symbols(left), self._as_symbols(right)), rank)
        self._halves: dict[str, tuple[str, str]] = {}
        usable = {tokens[i]: i for i, text in symbols.items() if self._builds(text)}
        self._final = _tokens_by_suffix({t.removesuffix(WORD_END): i for t, i in usable.items() if t.endswith(WORD_END)})
        self._inner = _tokens_by_suffix({t: i for t, i in usable.items() if not t.endswith(WORD_END)})
        self._fits = _Fits(self._merges, lru_cache(None)(self._border))
        self._word_ids = _Known(self._ids)
        self._piece_ids = _Known(self._encode_piece)

    @staticmethod
    def _as_symbols(token: str) -> str:
        if not token.endswith(WORD_END):
            return token
        body = token.removesuffix(WORD_END)
        return body[:-1] + chr(ord(body[-1]) + _END_SHIFT)

    def _builds(self, symbols: str) -> bool:
        """Whether the merges build this token from its own text; if so, notes the two halves merged last.

        Applies the merges one by one, the lowest rank and leftmost place first.
        """
        parts, never = list(symbols), len(self._merges)
        while len(parts) > 1:
            ranks = [self._merges.get(pair, never) for pair in zip(parts, parts[1:])]
            at = min(range(len(ranks)), key=ranks.__getitem__)
            if ranks[at] == never:
                return False
            if len(parts) == 2:
                self._halves[symbols] = (parts[0], parts[1])
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return True

    def _border(self, token: int, side: int) -> list[tuple[str, int]]:
        """The parts that stand at one end of a token while it is built, each with the rank that replaces it."""
        part, until, found = self._text[token], len(self._merges), []
        while True:
            found.append((part, until))
            if part not in self._halves:
                return found[::-1]
            halves = self._halves[part]
            part, until = halves[side], self._merges[halves]

    def _ids(self, word: str) -> bytes:
        """The ids of one word, by the last tokens of its prefixes."""
        letters = word.encode().decode("latin-1").translate(self._letters)
        last = {0: (_START, 0)}
        if len(letters) > _CACHED_LENGTH:  # from left to right, so that no prefix has to wait for many others
            for end in range(1, len(letters)):
                self._fill(letters, end, last)
        self._fill(letters, len(letters), last)
        ids, end = array("i"), len(letters)
        while end:
            token, length = last[end]
            ids.append(token)
            end -= length
        ids.reverse()
        return ids.tobytes()

    def _fill(self, letters: str, end: int, last: dict[int, tuple[int, int]]) -> int:
        """Put the last token of the prefix up to ``end`` into the table."""
        suffixes = self._final if end == len(letters) else self._inner
        start = max(0, end - 3)
        while letters[start:end] not in suffixes:
            start += 1
        while start and letters[start - 1 : end] in suffixes:
            start -= 1
        for match in suffixes[letters[start:end]]:
            token, length = match
            before = end - length
            left = last[before][0] if before in last else self._fill(letters, before, last)
            if self._fits[left, token]:
                last[end] = match
                return token
        raise ValueError(f"no token ends {letters[:end]!r}")

    def _normal(self, text: str) -> str:
        # Lower case goes letter by letter: a sigma at a word's end is no special case.
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def encode(self, text: str | None) -> np.ndarray:
        """All ids of a text; none for null. The special tokens' own strings give their ids."""
        if not text:
            return np.empty(0, dtype=np.int32)
        # No token spans a blank, so the pieces between blanks can be looked up whole.
        parts = [text] if any(c in text for c in _NO_BLANKS) else text.split()
        return np.frombuffer(b"".join(map(self._piece_ids.__getitem__, parts)), dtype=np.int32)

    def _encode_piece(self, text: str) -> bytes:
        found, at = [], 0
        for special in self._special.finditer(text):
            found += [*self._encode_plain(text[at : special.start()]), array("i", [self.specials[special[0]]]).tobytes()]
            at = special.end()
        return b"".join([*found, *self._encode_plain(text[at:])])

    def _encode_plain(self, text: str) -> Iterator[bytes]:
        for word in self._words.findall(self._normal(text)):
            yield self._word_ids[word]


@lru_cache(maxsize=2)
def _tokens(vocabulary: str) -> pa.Array:
    """The token of every id."""
    content = json.loads(vocabulary)
    ids = content["model"]["vocab"] | {t["content"]: t["id"] for t in content["added_tokens"]}
    tokens = {i: t for t, i in ids.items()}
    return pa.array([tokens.get(i, "") for i in range(max(tokens) + 1)], pa.string())


def read_vocabulary(path: str) -> str:
    """The content of a vocabulary file, which travels to the executors with the functions below."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encoded_with(vocabulary: Broadcast) -> Callable[[Column | str], Column]:
    """A function of a text column that gives its token ids; null and empty texts have none."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = WordEncoder(json.loads(vocabulary.value))  # lives as long as the task
        for texts in batches:
            ids = [encoder.encode(t.as_py()) for t in texts]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.ListArray.from_arrays(ends, np.concatenate([*ids, np.empty(0, np.int32)]))

    # Several columns may be drawn from the ids; said to vary, they aren't computed anew for each.
    return encode.asNondeterministic()


def decoded_with(vocabulary: Broadcast) -> Callable[[Column | str], Column]:
    """A function of an id column that gives the tokens with blanks between them; null counts as no ids."""

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        tokens = pa.ListArray.from_arrays(ids.offsets, _tokens(vocabulary.value).take(ids.values))
        return pc.fill_null(pc.binary_join(tokens, " "), "")

    return decode
