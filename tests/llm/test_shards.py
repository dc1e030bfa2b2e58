import numpy as np

from cohortlake.llm.hilbert_shards import _text_edges, hilbert_index, with_shards


def test_the_curve_visits_every_cell_by_single_steps():
    for dimensions, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(2**bits)] * dimensions), axis=-1).reshape(-1, dimensions)
        index = hilbert_index(cells, bits)
        assert sorted(index) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_shards_are_equal_runs_without_gaps(spark):
    rows = [(i % 50, ["a", "b", None][i % 3], float(i % 7) if i % 11 else None) for i in range(203)]
    for n in (203, 5, 1, 0):
        frame = spark.createDataFrame(rows[:n], "id long, kind string, part double")
        found = with_shards(frame, ["kind", "part"], 8).toPandas()
        assert len(found) == n
        assert sorted(map(str, found[["id", "kind", "part"]].itertuples(index=False))) == sorted(
            map(str, frame.toPandas().itertuples(index=False))
        )
        counts = found.groupby("shard")["slot"].agg(["count", "min", "max"])
        assert n < 8 or len(counts) == 8 and counts["count"].max() - counts["count"].min() <= 1
        assert (counts["min"] == 0).all() and (counts["max"] == counts["count"] - 1).all()
    few = with_shards(spark.createDataFrame(rows, "id long, kind string, part double"), ["kind", "part"], 8).toPandas()
    assert few.groupby("shard")["kind"].nunique(dropna=False).mean() < 2


def test_long_common_beginnings_are_told_apart(spark):
    rows = [(i, f"https://example.org/{i % 4}", i, "x") for i in range(80)]  # made up
    found = with_shards(spark.createDataFrame(rows, "id long, source string, rank long, shard string"), ["source"], 4).toPandas()
    assert list(found.columns) == ["id", "source", "rank", "curve", "shard", "slot"]
    assert (found["rank"] == found["id"]).all()
    assert (found.groupby("shard")["source"].nunique() == 1).all() and found["curve"].nunique() == 4


def test_text_cells_are_equally_full_over_all_rows(spark):
    for n in (0, 5, 40_000):
        rows = spark.range(n).selectExpr("CASE WHEN id % 3 > 0 THEN lpad(string(id * 7919 % 40009), 5, '0') WHEN id % 2 > 0 THEN 'x' END AS kind")
        values = sorted(r["kind"] or "" for r in rows.collect())
        assert _text_edges(rows, "kind") == ([values[n * at // 256] for at in range(1, 256)] if n else [])
