import json
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlake.llm import bpe

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.isfile(PATH), reason="no vocabulary file")


@pytest.fixture(scope="module")
def both():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(PATH), bpe.WordEncoder(json.loads(bpe.read_vocabulary(PATH)))


TEXTS = [
    "", "Hello  world, it's 12 o'clock", "ΑΣ ΣΑΣ İstanbul ẞ á", "a\x1cb\x85c\xa0d", "x<|endoftext|>y <|endoftext| >",
    "aaaaaaa" * 3000, "the" * 4000, "漢字 👩‍👩‍👧 हिन्दी", None,
]


def test_ids_and_text_are_those_of_the_library(spark, documents, both):
    vocabulary = spark.sparkContext.broadcast(bpe.read_vocabulary(PATH))
    rows = documents(TEXTS).select("doc_id", bpe.encoded_with(vocabulary)("text").alias("ids"))
    found = rows.select("doc_id", "ids", bpe.decoded_with(vocabulary)("ids").alias("t")).orderBy("doc_id").collect()
    for text, row in zip(TEXTS, found, strict=True):
        ids = both[0].encode(text or "", add_special_tokens=False).ids
        assert row["ids"] == ids
        assert row["t"] == both[0].decode(ids, skip_special_tokens=False)


@settings(max_examples=300, deadline=None)
@given(st.text(st.characters(max_codepoint=0x2FFF, exclude_categories=["Cs", "Cn"]), max_size=40))
def test_any_text_encodes_as_by_the_library(both, text):
    assert both[1].encode(text).tolist() == both[0].encode(text, add_special_tokens=False).ids
