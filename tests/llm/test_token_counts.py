"""Token counts against the tokenizer library's own encoding. All texts are made up for the tests."""

import os

import pytest
from tokenizers import Tokenizer

from cohortlake.llm import frequencies, token_counts
from cohortlake.llm.bpe import read_vocabulary
from cohortlake.llm.token_counts import PreTokens, with_token_counts

TEXTS = [
    "It's a plain text, isn't it?  With   blanks \n\n and 1234 numbers.", None, "", " ", "\t \n", "a<|endoftext|>  <|endoftext|>b",
    "<|endoftext|", "x  <|endoftext|>", "don't DON'T ''s", "مرحبا 你好 \U0001f600\U0001f600 \x85\x1c\xa0end",
    "new letters ՘a౜ \U000323b0\U000323b1x", "=" * 700, "ab" * 5000, "word " * 300_000, "word " * 3, "It's a plain text, isn't it?",
]


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def library_counts(vocabulary, texts):
    return [len(e) for e in Tokenizer.from_str(vocabulary).encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("common", [50_000, 3, 0])
def test_counts_are_those_of_the_library(spark, documents, vocabulary, monkeypatch, common):
    monkeypatch.setattr(frequencies, "FREQUENT_KEYS", common // 2)
    monkeypatch.setattr(token_counts, "COMMON_PRE_TOKENS", common)
    counted = with_token_counts(documents(TEXTS), vocabulary)
    assert counted.columns == ["doc_id", "lang", "hash", "pos", "fp", "row", "n_tokens"]
    found = {r.doc_id: r.n_tokens for r in counted.collect()}
    assert found == dict(enumerate(library_counts(vocabulary, TEXTS)))


def test_repeated_ids_are_rows_of_their_own(spark, vocabulary):
    rows = spark.createDataFrame([(1, "one"), (1, "one two"), (None, "one two three"), (1, "one")], "doc_id long, text string")
    assert sorted(r.n_tokens for r in with_token_counts(rows, vocabulary).collect()) == [1, 1, 2, 3]
    assert with_token_counts(rows.limit(0), vocabulary).isEmpty()


def test_other_kinds_of_vocabulary_are_refused():
    with pytest.raises(ValueError, match="byte-level"):
        PreTokens(read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
