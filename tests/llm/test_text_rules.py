import numpy as np
import pandas as pd
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortlake.llm.quality_discriminant import fit_quality_discriminant, quality_of
from cohortlake.llm.rule_outliers import calibrated_threshold, fit_rule_model, judged_by
from cohortlake.llm.text_statistics import count_texts, repeated_words


@given(st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=60))
def test_repeated_words_match_a_plain_count(words):
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    hit = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    assert repeated_words(words) == len(hit)


def test_many_different_words_keep_exact_windows():
    words = [str(i).encode() for i in range(9000)]
    assert repeated_words(words) == 0
    assert repeated_words(words + words[:5]) == 10


def test_counts():
    counts = count_texts(["a# b\n\nc|\na# b\n \n", None, "", "é\xa0x y"]).to_dict("records")
    first = {k: counts[0][k] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")}
    assert first == {"n_words": 5, "word_chars": 8, "n_symbols": 3, "n_dup_lines": 1, "n_repeat_words": 0}
    assert not any(counts[1].values()) and not any(counts[2].values())
    assert (counts[3]["n_words"], counts[3]["word_chars"]) == (2, 4)


def _corpus(documents, spark, n_bad=20):
    random = np.random.default_rng(5)
    words = np.array("river walk stone green quiet letter window morning paper street light garden".split())
    good = [" ".join(random.choice(words, 40 + i % 9)).capitalize() + "." for i in range(80)]
    bad = [" ".join(w + "$%&" for w in random.choice(words, 40)) for _ in range(n_bad)]
    labels = spark.createDataFrame([(i, int(i < 80)) for i in range(100)] + [(500, 1), (3, None)], "doc_id long, quality int")
    return documents(good + bad), labels


def test_bad_texts_score_low_and_good_ones_high(spark, documents):
    rows, labels = _corpus(documents, spark)
    score = quality_of(fit_quality_discriminant(rows, labels))
    scores = rows.select("doc_id", score("text").alias("s")).toPandas().set_index("doc_id")["s"]
    assert scores[:80].min() > 0.7 and scores[80:].max() < 0.3
    odd = documents([None, "", "x " * 100_000]).select(score("text").alias("s")).toPandas()["s"]
    assert odd.between(0, 1).all()


def test_a_missing_class_gives_its_share(spark, documents):
    rows, labels = _corpus(documents, spark)
    score = quality_of(fit_quality_discriminant(rows, labels.where("quality = 1")))
    assert rows.select(score("text").alias("s")).distinct().collect() == [(1.0,)]


def test_outliers_and_fixed_rules_reject(spark, documents):
    rows, labels = _corpus(documents, spark, 3)
    judge = judged_by(fit_rule_model(rows, labels, max_good_lost=0.05))
    found = rows.select("doc_id", judge("text").alias("v")).select("doc_id", "v.kept", "v.base_failed").toPandas()
    assert found["kept"][:80].mean() > 0.9
    assert not found["kept"][80:].any()
    odd = documents([None, "too short", "again and again " * 50]).select(judge("text").alias("v")).select("v.*").toPandas()
    assert odd["base_failed"].all() and not odd["kept"].any()


def test_without_labels_only_the_fixed_rules_reject(spark, documents):
    rows, labels = _corpus(documents, spark)
    judge = judged_by(fit_rule_model(rows, labels.limit(0)))
    assert rows.where(~judge("text")["kept"] & ~judge("text")["base_failed"]).isEmpty()
    assert calibrated_threshold(np.array([0.4, 0.9]), np.array([True, True]), 0.1) == 1.0
    assert len(pd.DataFrame(judge.func(pd.Series([], dtype=object)))) == 0


def test_every_label_counts_for_the_threshold(spark, documents):
    rows, labels = _corpus(documents, spark)
    texts = {r["doc_id"]: r["text"] for r in rows.collect()}
    good, bad = texts[0], texts[90]
    # Made-up texts: the few bad ones among many labels decide.
    many = spark.range(50_000).selectExpr("id AS doc_id", "id % 10000 = 7 AS odd").select(
        "doc_id", F.when(F.col("odd"), bad).otherwise(good).alias("text"), (~F.col("odd")).cast("int").alias("quality")
    )
    model = fit_rule_model(many, many)
    judged = model.judge(pd.Series([good, bad]))
    assert judged["kept"].tolist() == [True, False]


def test_scores_that_stand_for_many_rows_count_as_often():
    scores, good, rows = np.array([0.2, 0.5, 0.6, 0.9]), np.array([True, True, False, False]), np.array([900, 3, 5, 2])
    for lost in (0.0, 0.01):
        repeated = calibrated_threshold(np.repeat(scores, rows), np.repeat(good, rows), lost)
        assert calibrated_threshold(scores, good, lost, rows) == repeated == 0.55
