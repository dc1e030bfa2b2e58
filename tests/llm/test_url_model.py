"""URL models against a plain version with dictionaries. All addresses are made up for the tests."""

import math
from collections import Counter, defaultdict

import pytest

from cohortlake.llm.url_model import ORDER, judged_urls, with_difference

SCHEMA = "address string, accepted boolean, held boolean"


def _plain_differences(rows):
    """Each address's difference, from counts of all contexts of all lengths."""
    followers = {side: defaultdict(Counter) for side in (True, False)}
    texts = ["\t" * ORDER + "".join("0" if c in "0123456789" else c for c in address) + "\n" for address, _, _ in rows]
    for text, (_, accepted, held) in zip(texts, rows, strict=True):
        if accepted is not None and not held:
            for at in range(ORDER, len(text)):
                for back in range(ORDER + 1):
                    followers[accepted][text[at - back : at]][text[at]] += 1

    def share(side, context, following):
        shorter = share(side, context[1:], following) if context else 1 / 256
        seen = followers[side].get(context, {})
        return (seen.get(following, 0) + len(seen) * shorter) / (sum(seen.values()) + len(seen)) if seen else shorter

    return [
        sum(math.log(share(True, t[at - ORDER : at], t[at]) / share(False, t[at - ORDER : at], t[at])) for at in range(ORDER, len(t)))
        / (len(t) - ORDER)
        for t in texts
    ]


def test_every_context_counts_as_in_a_plain_model(spark):
    rows = [(f"calm-{i}.org/read/{'ab' * (i % 3)}{i}", True, i % 5 == 0) for i in range(40)]
    rows += [(f"spam-{i}.net/win/{i}", False, i % 5 == 0) for i in range(30)]
    # Seen once among many, unknown, empty, repeated, not Latin and very long.
    rows += [("zq.org/xyzzy", True, False), ("zq.com/xyzzy", None, False), ("", None, True), ("", None, True)]
    rows += [("例え.com/道", None, False), ("long.com/" + "win/" * 3000, None, False)]
    found = with_difference(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert sorted((r["address"], r["difference"]) for r in found) == [
        (address, pytest.approx(difference, abs=1e-8))
        for address, difference in sorted(zip((r[0] for r in rows), _plain_differences(rows), strict=True))
    ]


def test_without_both_kinds_of_examples_nothing_is_told_apart(spark):
    rows = [("a.org/", True, False), ("b.com/", None, False), ("c.net/", False, True)]
    assert {r["difference"] for r in with_difference(spark.createDataFrame(rows, SCHEMA)).collect()} == {None}
    pages = spark.createDataFrame([(1, "http://a.com/x"), (None, None)], "page_id long, url string")
    assert [r["verdict"] for r in judged_urls(pages, []).collect()] == ["allow", "allow"]
