from cohortlake.llm.line_runs import with_repeated_lines, without_repeated_lines

A, B, C, D = "one two three four", "five six seven", "eight nine ten eleven", "twelve"


def _plain(texts, min_words):
    """Lines in any run of whole lines with enough words that stands earlier, by comparing all runs."""
    seen, repeated = set(), []
    for text in texts:
        lines = [(i, line) for i, line in enumerate((text or "").split("\n")) if line.split()]
        found = set()
        for a in range(len(lines)):
            for b in range(a, len(lines)):
                run = tuple(line for _, line in lines[a : b + 1])
                if sum(len(line.split()) for line in run) >= min_words:
                    if run in seen:
                        found |= {at for at, _ in lines[a : b + 1]}
                    seen.add(run)
        repeated.append(found)
    return repeated


def test_repeats_match_a_plain_comparison(documents):
    texts = [
        f"{A}\n{B}\n{C}", f"{D}\n{B}\n\n{C}\n{D}", f"x\n{A}\n{B}", A, f"{B}\n{C}", f"{D}\n{B}\n{C}\ny\n{A}\n{B}\nz",
        "\n".join([B] * 5), "", None, "\n \n", f"{B}\n{C}",
    ]
    for min_words in (3, 7, 8):
        found = with_repeated_lines(documents(texts), min_words).orderBy("row.doc_id").collect()
        blank = [{i for i, line in enumerate((t or "").split("\n")) if not line.split()} for t in texts]
        got = [set(r["repeated"] or ()) - b for r, b in zip(found, blank, strict=True)]
        assert got == _plain(texts, min_words)


def test_later_runs_go_and_other_lines_stay(documents):
    texts = [f"{A}\n{B}", f"new\n{A}\n{B}\nend", f"{A}\n{B}", None, ""]
    rows = documents(texts)
    kept = without_repeated_lines(rows, 7)
    assert kept.columns == rows.columns
    assert {r["doc_id"]: r["text"] for r in kept.collect()} == {0: texts[0], 1: "new\nend", 3: None, 4: ""}


def test_repeated_rows_are_marked_alike_and_none_is_lost(documents):
    rows = documents([f"{A}\n{B}", f"{A}\n{B}\nend"])
    found = with_repeated_lines(rows.unionAll(rows), 7).select("row.doc_id", "remaining").collect()
    assert sorted(found) == [(0, f"{A}\n{B}")] * 2 + [(1, "end")] * 2
    assert with_repeated_lines(documents([])).count() == 0
