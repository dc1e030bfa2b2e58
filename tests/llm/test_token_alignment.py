"""Token alignment against plain encodings and a search of every pair. All texts are made up for the tests."""

import os
from collections import Counter
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cohortlake.llm.bpe import read_vocabulary
from cohortlake.llm.token_alignment import TokenPair, shared_groups, with_alignment, with_link_support

TEXTS = [
    "Plain words, isn't it?  Two blanks \n\n <s> <|endoftext|> end ", None, "", " ", "a", "a▁b", "你好 \U0001f600 é\x85 x\n  y",
    "internationalisation of tokenisers " * 3, "x" * 5000, "again again again",
]


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        return read_vocabulary(os.path.join(folder, "byte_bpe_50k.json")), file.read()


ends = st.lists(st.integers(1, 4), min_size=1, max_size=30).map(lambda lengths: list(accumulate(lengths)))


@given(ends, ends)
def test_groups_end_at_every_shared_end_and_nowhere_else(a_ends, b_ends):
    end = max(a_ends[-1], b_ends[-1]) + 1
    a_ends, b_ends = [*a_ends, end], [*b_ends, end]
    groups = []
    for a_from, a_to, b_from, b_to, n in shared_groups(a_ends, b_ends):
        groups += [(a_from + i, a_from + i + 1, b_from + i, b_from + i + 1) for i in range(n)] if n > 1 else [(a_from, a_to, b_from, b_to)]
    assert [a_ends[a_to - 1] for _, a_to, _, _ in groups] == sorted({*a_ends} & {*b_ends})
    assert [b_ends[b_to - 1] for *_, b_to in groups] == sorted({*a_ends} & {*b_ends})
    assert [g[0] for g in groups] == [0, *(g[1] for g in groups[:-1])]


def test_a_long_stretch_without_cuts_is_one_group():
    n = 100_000
    assert list(shared_groups([*range(2, 2 * n, 2), 2 * n], [*range(1, 2 * n - 1, 2), 2 * n])) == [(0, n, 0, n, 1)]


@pytest.fixture(scope="module")
def plain(vocabularies):
    """Encodes whole texts and compares all pairs of tokens."""
    a_model = Tokenizer.from_str(vocabularies[0])
    a_model.encode_special_tokens = True
    b_model = SentencePieceProcessor(model_proto=vocabularies[1])
    pair = TokenPair(*vocabularies)

    def encode(text):
        if not text:
            return None
        found = []
        for ids, tokens in ((a_model.encode(f" {text}").ids, pair._a_bytes), (b_model.encode(text), pair._b_bytes)):
            if b"".join(tokens[i] for i in ids) != f" {text}".encode():
                return None
            found += [ids, list(accumulate(len(tokens[i]) for i in ids))]
        return found

    return encode


def assert_aligned(found, encoded):
    n_a, n_b, n_groups, n_links, groups = found
    if encoded is None:
        assert found == (0, 0, 0, 0, "")
        return
    a, a_ends, b, b_ends = encoded
    a_ids, b_ids = zip(*(group.split("|") for group in groups.split(";")))
    assert [int(i) for part in a_ids for i in part.split(",")] == a
    assert [int(i) for part in b_ids for i in part.split(",")] == b
    lengths = [len(part.split(",")) for part in a_ids]
    assert [a_ends[at - 1] for at in accumulate(lengths)] == sorted({*a_ends} & {*b_ends})
    assert (n_a, n_b, n_groups, n_links) == (len(a), len(b), len(a_ids), len({*a_ends} | {*b_ends}))


@settings(max_examples=300, deadline=None)
@given(text=st.text(alphabet="ab' \n\ts1.é▁你<>\x00\x1c\xa0　", max_size=16))
def test_words_encode_as_in_the_whole_text(plain, vocabularies, text):
    pair = getattr(test_words_encode_as_in_the_whole_text, "pair", None) or TokenPair(*vocabularies)
    test_words_encode_as_in_the_whole_text.pair = pair
    (found,) = pair.align([text])
    assert_aligned(found[:5], plain(text))


def test_links_and_their_support(spark, documents, vocabularies, plain):
    def overlaps(a, a_ends, b, b_ends):
        a_spans, b_spans = zip([0, *a_ends], a_ends), list(zip([0, *b_ends], b_ends))
        return [(i, k) for i, (s, e) in zip(a, a_spans) for k, (t, f) in zip(b, b_spans) if max(s, t) < min(e, f)]

    texts = [t for t in TEXTS if not t or len(t) < 1000]
    links = [overlaps(*found) if (found := plain(t)) else [] for t in texts]
    counts = Counter(link for doc in links for link in doc)
    highest = {b: max(n for (_, k), n in counts.items() if k == b) for _, b in counts}
    expected = {
        i: (len(doc), sum(counts[a, b] == highest[b] for a, b in doc), sum(counts[link] for link in doc)) for i, doc in enumerate(links)
    }
    found = with_alignment(documents(texts), *vocabularies)
    supported = with_link_support(found.select("doc_id", "row", "hash", "n_links", "links"))
    assert supported.columns == ["doc_id", "row", "hash", "n_links", "n_best", "count_sum"]
    assert {r.doc_id: (r.n_links, r.n_best, r.count_sum) for r in supported.collect()} == expected
    assert with_link_support(found.limit(0).select("doc_id", "links")).isEmpty()


def test_groups_are_written_with_their_ids(documents, vocabularies, plain):
    rows = with_alignment(documents(TEXTS).withColumnRenamed("hash", "groups"), *vocabularies).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        assert_aligned((row.n_a, row.n_b, row.n_groups, row.n_links, row.groups), plain(TEXTS[row.doc_id]))
