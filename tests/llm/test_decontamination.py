import re

from cohortlake.llm import decontamination
from cohortlake.llm.decontamination import benchmark_matches, without_benchmark_text

ITEM = "What colour was the small boat that left the harbour at noon on Sunday"
ITEMS = [(1, ITEM), (2, "Short, item!"), (2, "was the small"), (None, "no id here"), (3, None), (4, "..."), (10, ITEM)]
TEXTS = [
    f"x {ITEM.upper()}; y", ITEM.replace("Sunday", "Monday"), "short item short ITEM", "no-id here: was the small", None,
    "", "nothing of it", " ".join(ITEM.split()[:9]), "the " * 50_000 + "short item",
]


def _plain(text):
    def split(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())

    words, hit, items = split(text), set(), set()
    for item, passage in ITEMS:
        own = split(passage)
        length = min(10, len(own))
        windows = {tuple(own[i : i + length]) for i in range(len(own) - length + 1)} if own else set()
        for at in range(len(words)):
            if tuple(words[at : at + length]) in windows and own:
                hit |= set(range(at, at + length))
                items |= {str(item)} - {"None"}
    return len(words), sorted(hit), sorted(items)


def test_matches_equal_a_plain_search(spark, documents, monkeypatch):
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    for block in (decontamination.BLOCK_CHARS, 10):
        monkeypatch.setattr(decontamination, "BLOCK_CHARS", block)
        found = benchmark_matches(documents(TEXTS), benchmark).orderBy("doc_id").collect()
        hits = [[w for s in r["hit_spans"] for w in range(s["start"], s["end"])] for r in found]
        assert [(r["n_words"], h, r["item_ids"]) for r, h in zip(found, hits, strict=True)] == [_plain(t) for t in TEXTS]
        kept = without_benchmark_text(documents(TEXTS), benchmark)
        assert sorted(r["doc_id"] for r in kept.collect()) == [i for i, t in enumerate(TEXTS) if not _plain(t)[1]]


def test_an_empty_benchmark_is_nowhere(spark, documents):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_matches(documents(TEXTS), benchmark).where("size(hit_spans) > 0").isEmpty()
    assert without_benchmark_text(documents(TEXTS), benchmark).count() == len(TEXTS)
