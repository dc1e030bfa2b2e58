import numpy as np

from cohortlake.llm.language_id import LanguageFilters, fit_language_filters, gram_hashes, language_of, least_familiar
from corpus_pipeline import identified_language

ENGLISH = "the weather was fine and they walked along the river for an hour"
GERMAN = "das Wetter war schön und sie gingen eine Stunde lang am Fluss entlang"


def test_whole_text_counts_and_odd_texts_are_undetermined(spark, documents):
    rows = documents([ENGLISH, GERMAN, ENGLISH, None], ["en", "de", "en", "en"])
    identify = language_of(fit_language_filters(rows))
    texts = ["the river", "und der Fluss", None, "", "12 !? \n", "12 " * 400_000 + GERMAN, "漢"]
    found = documents(texts).select("doc_id", identify("text").alias("f")).orderBy("doc_id").select("f.*").collect()
    assert [r["language"] for r in found[:6]] == ["en", "de", "und", "und", "und", "de"]
    assert found[6]["language"] in ("de", "en")
    assert all(0 <= r["score"] <= 1 for r in found)


def test_no_labelled_rows_leave_every_text_undetermined(spark, documents):
    identify = language_of(fit_language_filters(documents([])))
    assert documents([ENGLISH]).select(identify("text").alias("f")).first()["f"]["language"] == "und"


def test_filters_contain_what_was_put_in_and_little_else():
    random = np.random.default_rng(1)
    grams = {name: random.integers(0, 2**63, 2000, dtype=np.uint64) for name in ("a", "b", "c")}
    filters = LanguageFilters.build(grams)
    for bit, name in enumerate(filters.languages):
        assert (filters.containing(grams[name]) >> np.uint64(bit) & np.uint64(1)).all()
    others = filters.containing(random.integers(0, 2**63, 20_000, dtype=np.uint64))
    assert (others != 0).mean() < 0.001


def test_grams_stay_within_words():
    apart, joined = gram_hashes("ab cd"), gram_hashes("abcd")
    assert set(apart) == set(gram_hashes("cd, AB"))
    assert set(joined) - set(apart)


def test_texts_stay_in_a_corpus_that_names_no_language(spark, documents):
    kept = identified_language(spark, documents([ENGLISH, None, "", "12 !?", "漢"]), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 4]


def test_any_number_of_languages_is_told_apart():
    words = {f"l{i:03}": chr(0x4E00 + 2 * i) + chr(0x4E01 + 2 * i) for i in range(150)}  # made-up languages of one word
    filters = LanguageFilters.build({name: gram_hashes(word) for name, word in words.items()})
    assert all(filters.decide(word)[0] == name for name, word in words.items())


def test_texts_in_unknown_languages_go(spark, documents):
    foreign = ["これは知らない言語の文章です。" * 3, "Ez egy magyar szöveg, amelyet nem ismerünk, és sokáig tart"]
    rows = documents([ENGLISH, GERMAN, ENGLISH.upper() + " 1999", "the river", *foreign], ["en", "de", "en", None, None, None])
    assert sorted(r["doc_id"] for r in identified_language(spark, rows, "").collect()) == [0, 1, 2, 3]


def test_every_text_counts_however_many_there_are(spark, documents):
    rare = {f"l{i:02}": chr(0x4E00 + 2 * i) + chr(0x4E01 + 2 * i) for i in range(20)}  # made-up languages of one text each
    many = spark.range(60_000).selectExpr("concat('the river ', id) AS text", "'en' AS lang")
    rows = many.unionByName(documents([*rare.values()], [*rare]).select("text", "lang"))
    filters = fit_language_filters(rows)
    assert filters.languages == ("en", *rare)
    unlike = spark.range(700).selectExpr("concat('qxz', id) AS text", "'en' AS lang")
    known = many.unionByName(unlike)
    reached = known.select(language_of(filters)("text")["familiar"].alias("f")).toPandas()["f"].sort_values().to_numpy()
    assert least_familiar(known, language_of(filters)) == reached[int(np.ceil(len(reached) / 100)) - 1] / 2
