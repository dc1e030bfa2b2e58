"""Filter interactions against a plain simulation of every order. All texts are made up for the tests."""

import re
from collections import Counter
from itertools import permutations

from hypothesis import given
from hypothesis import strategies as st

from cohortlake.llm import filter_audit
from cohortlake.llm.filter_audit import count_bytes, failed_filters, filter_interactions


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return len(words), len(re.findall("[A-Z]", text)), len(text), len(re.findall(r"[#$%&*|]", text)), len(set(words))


@given(st.text(alphabet="aAé# \n\t\x1c\xa0\U0001f600", max_size=60))
def test_one_pass_counts_like_patterns(text):
    assert count_bytes(text.encode()) == plain_counts(text)


def test_words_may_cross_blocks(monkeypatch):
    text = "long words é over  many small blocks A# " * 3
    monkeypatch.setattr(filter_audit, "_BLOCK", 3)
    assert count_bytes(text.encode()) == plain_counts(text)
    assert count_bytes(None) == (0, 0, 0, 0, 0)


def plain_audit(docs, labels):
    """Runs all filters over all documents, order by order."""
    failed = []
    for doc_id, text, _ in docs:
        text = text or ""
        n_words, capitals, points, symbols, distinct = plain_counts(text)
        copy = doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in docs)
        failed.append({
            "A": n_words < 50, "B": 100 * distinct < 65 * n_words, "C": 100 * capitals > 5 * points, "D": symbols > 0, "E": copy,
        })
    removed_by, rows = Counter(), {}
    for order in map("".join, permutations("ABCDE")):
        left = list(range(len(docs)))
        for step, name in enumerate(order, 1):
            for part in {s or "" for _, _, s in docs}:
                here = [i for i in range(len(docs)) if (docs[i][2] or "") == part]
                gone = [i for i in here if i in left and failed[i][name]]
                removed_by[part, name] += len(gone)
                rows[part, order, step] = [
                    len([i for i in here if i in left]) - len(gone),
                    len(gone),
                    len([i for i in here if i not in left and failed[i][name]]),
                    len([i for i in here if [n for n in "ABCDE" if failed[i][n]] == [name]]),
                    len([i for i in gone if (docs[i][0], "good") in labels]),
                    len([i for i in gone if (docs[i][0], "toxic") in labels]),
                ]
            left = [i for i in left if not failed[i][name]]
    return {(p, o, s): (*row, removed_by[p, o[s - 1]]) for (p, o, s), row in rows.items()}


def test_every_order_matches_a_plain_run(spark):
    long = " ".join(f"word{i}" for i in range(60))
    docs = [
        (5, long, "web"), (2, long, "web"), (9, long, None), (None, long, "web"), (1, long + " 50%", "book"),
        (3, long.upper(), "book"), (4, "Short & LOUD", "web"), (6, None, "web"), (7, "", None), (8, "so so " * 40, "web"),
        (8, "so so " * 40, "web"),
    ]
    labels = [(5, 1, 0), (5, 0, 1), (4, 0, 1), (8, 1, None), (77, 1, 1), (None, 1, 1)]
    frame = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, source string, part string, failed int")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in filter_interactions(failed_filters(frame), marks).collect()}
    assert found == plain_audit(docs, {(5, "good"), (5, "toxic"), (4, "toxic"), (8, "good")})
    assert len(found) == 3 * 600
    assert filter_interactions(failed_filters(frame.limit(0)), marks).isEmpty()
