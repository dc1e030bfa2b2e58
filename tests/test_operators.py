"""Generic operators on small rows the tests build, odd values included."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortlake.functions import text
from cohortlake.operators import filters, rates
from cohortlake.operators.checks import check_unique_key, column_profile, preview_table, profile_schema
from cohortlake.operators.dedupe import keep_first, latest_per_key, without_copies
from cohortlake.operators.sections import tag_sections


def test_text_functions(spark):
    df = spark.createDataFrame([(" a ", " no "), ("?", None), ("[1-2)", "<30")], "a string, c string")
    out = df.select(text.strip_range_brackets(text.clean_text("a")), text.restrict_to(F.upper(text.trim_spaces("c")), ["NO", "<30"]))
    assert [tuple(r) for r in out.collect()] == [("a", "NO"), (None, None), ("1-2", "<30")]


def test_parse_int(spark):
    df = spark.createDataFrame([("3",), (" 4",), ("3.0",), ("-1",), (None,), ("five",), ("2147483648",)], "x string")
    assert [r[0] for r in df.select(text.parse_int("x")).collect()] == [3, 4, None, -1, None, None, None]


def test_filters_keep_null_where_stated(spark):
    df = spark.createDataFrame([(1, "A"), (5, None), (None, "B"), (9, "C")], "n int, label string")
    assert filters.keep_range(df, "n", lo=2).count() == 2
    assert filters.keep_range(df, "n", lo=2, hi=5).count() == 1
    assert sorted(r.n or 0 for r in filters.exclude_values(df, "label", ["A", "C"]).collect()) == [0, 5]
    assert filters.require_lower_bound(df, "n", 1, inclusive=False).count() == 2
    assert filters.require_not_null(df, ["n", "label"]).count() == 2


def test_dedupe_with_a_hot_key(spark):
    rows = [("hot", i, f"v{i}") for i in range(500)] + [("cold", 1, "only")]
    df = spark.createDataFrame(rows, "k string, t int, v string").repartition(6)
    assert {tuple(r) for r in latest_per_key(df, ["k"], ["t"]).collect()} == {("hot", 499, "v499"), ("cold", 1, "only")}
    assert {tuple(r) for r in keep_first(df, ["k"], ["t"]).collect()} == {("hot", 0, "v0"), ("cold", 1, "only")}


def test_only_rows_with_copies_move(spark):
    rows = [(f"k{i}", i, None) for i in range(90)] + [("hot", 1, "x")] * 200 + [(None, None, "y")] * 3 + [("k1", None, "z")]
    df = spark.createDataFrame(rows, "k string, t int, v string").repartition(5).withColumn("home", F.spark_partition_id())
    columns = ["k", "t", "v"]
    for most in (0, 100):
        got = without_copies(df, ["k", "t"], most)
        assert sorted(map(str, got.select(columns).collect())) == sorted(map(str, df.select(columns).distinct().collect()))
    assert got.where("v IS NULL AND home <> spark_partition_id()").isEmpty()


def test_rates_and_shares(spark):
    df = spark.createDataFrame([("a", "<30"), ("a", None), ("b", "NO")], "g string, r string")
    event = F.coalesce(F.col("r") == "<30", F.lit(False))
    got = {r.g: tuple(r)[1:] for r in rates.rate_by(df, ["g"], event).collect()}
    assert got == {"a": (2, 1, 0.5), "b": (1, 0, 0.0)}
    shares = rates.share_of_total(rates.rate_by(df, ["g"], event), "total_cases", "share").collect()
    assert sorted((r.g, r.share) for r in shares) == [("a", 2 / 3), ("b", 1 / 3)]
    assert df.agg(rates.event_rate(event)).first()[0] == Decimal("0.33333")


def test_checks(spark):
    df = spark.createDataFrame([(1, " ?"), (1, None), (None, "a")], "k int, s string")
    assert [tuple(r) for r in check_unique_key(df, ["k"]).collect()] == [(3, 2)]
    prof = {r.column_name: tuple(r)[1:] for r in column_profile(df).collect()}
    assert prof == {"k": (1, None, 1), "s": (1, 1, 2)}
    assert [tuple(r) for r in profile_schema(df).collect()] == [(1, "k", "int", 3), (2, "s", "string", 3)]
    preview = preview_table(df, 2).collect()
    assert len(preview) == 2 and all(r.truncated for r in preview)
    assert all(r.truncated is False for r in preview_table(df, 3).collect())


def _sequential(rows):
    section, out = "start", {}
    for ordinal, marker in sorted(rows):
        if marker is not None:
            section = marker
        out[ordinal] = section
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.tuples(st.integers(0, 5000), st.sampled_from([None, None, None, "s1", "s2"])), min_size=1, max_size=60,
             unique_by=lambda t: t[0]),
    st.sampled_from([1, 4, 64, 1 << 20]),
    st.integers(1, 5),
)
def test_section_fill_matches_a_sequential_scan(spark, rows, block_size, parts):
    df = spark.createDataFrame(rows, "ordinal long, marker string").repartition(parts)
    got = tag_sections(df, "ordinal", F.col("marker"), "start", block_size=block_size).collect()
    assert {r.ordinal: r.section for r in got} == _sequential(rows)
