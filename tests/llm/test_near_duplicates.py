import numpy as np

from cohortlake.llm import simhash_groups
from cohortlake.llm.components import smallest_reachable
from cohortlake.llm.simhash_groups import fingerprint, local_links, near_duplicate_groups, without_near_duplicates

TEXT = " ".join(f"word{i}" for i in range(300))


def _groups(fingerprints, max_bits):
    group = list(range(len(fingerprints)))
    for i, a in enumerate(fingerprints):
        for j, b in enumerate(fingerprints[:i]):
            if (int(a) ^ int(b)).bit_count() <= max_bits and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def _clustered(n):
    random = np.random.default_rng(3)
    centres = random.integers(0, 2**63, n // 8, dtype=np.uint64)
    flips = sum(np.uint64(1) << random.integers(0, 64, n, dtype=np.uint64) for _ in range(3))
    return np.unique(np.resize(centres, n) ^ flips)


def test_links_in_a_node_connect_what_a_plain_comparison_does():
    found = _clustered(700)
    a, b = local_links(found, 4)
    at = {int(f): i for i, f in enumerate(found)}
    group = list(range(len(found)))
    for x, y in zip(a, b, strict=True):
        low, high = sorted((group[at[int(x)]], group[at[int(y)]]))
        group = [low if g == high else g for g in group]
    assert group == _groups(found, 4)


def test_groups_of_fingerprints_match_a_plain_comparison(spark, monkeypatch):
    found = _clustered(400)
    rows = spark.createDataFrame([(int(f),) for f in found.view(np.int64)], "fp long")
    for node_size in (simhash_groups.NODE_SIZE, 4):
        monkeypatch.setattr(simhash_groups, "NODE_SIZE", node_size)
        links = simhash_groups.near_fingerprints(rows, 4)
        root = {r["node"]: r["root"] for r in smallest_reachable(links).collect()}
        got = [root.get(int(f), int(f)) for f in found.view(np.int64)]
        want = _groups(found, 4)
        assert len(set(got)) == len(set(want)) == len(set(zip(got, want, strict=True)))


def test_long_chains_reach_their_end(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(500, 400), (400, 500), (7, 7)], "a long, b long")
    found = dict(smallest_reachable(links).collect())
    assert found == {i: 0 for i in range(1, 101)} | {500: 400}


def test_fingerprints():
    assert fingerprint(None) == fingerprint(" \n") == 0
    assert fingerprint("A b") == fingerprint("a\tB ") != fingerprint("É b")
    assert (fingerprint(TEXT) ^ fingerprint(TEXT.replace("word7 ", "other "))).bit_count() < 12


def test_one_document_of_each_group_stays(documents):
    rows = documents(["apple pear", None, TEXT, "", TEXT.upper(), TEXT, "something else again here"])
    groups = {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(rows).collect()}
    assert groups == {0: 0, 1: 1, 2: 2, 3: 1, 4: 2, 5: 2, 6: 6}
    kept = without_near_duplicates(rows.unionAll(rows))
    assert kept.columns == rows.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 2, 6]
    assert without_near_duplicates(documents([])).count() == 0


def test_different_texts_stay_whatever_their_ids(documents):
    texts = ["apple pear", TEXT, "something else again here", TEXT.upper(), "a fourth text of its own"]
    rows = documents(texts)
    for doc_id in ("CAST(NULL AS long)", "7L"):
        kept = without_near_duplicates(rows.selectExpr(f"{doc_id} AS doc_id", "text")).collect()
        assert sorted(r["text"].lower() for r in kept) == sorted({t.lower() for t in texts})
    # Two rows have the id 5; only one of them is a copy of an earlier document.
    shared = rows.where("doc_id IN (1, 2, 3)").selectExpr("IF(doc_id = 1, 0L, 5L) AS doc_id", "text")
    assert sorted(r["text"] for r in without_near_duplicates(shared).collect()) == sorted([TEXT, texts[2]])
