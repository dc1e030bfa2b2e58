"""Layer writes are verified and rerunnable; the landing ingest loads each line exactly once."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F
from cohortlake.plans import gold, silver
from cohortlake.sources.store import LayerStore, SchemaChanged, content_checks


def test_rows_only_overwrite_refuses_a_new_schema(spark, scratch_dir):
    store = LayerStore(spark, os.path.join(scratch_dir, "lake"), register=False)
    store.overwrite(spark.range(3), "silver", "t", keep_schema=True)
    with pytest.raises(SchemaChanged):
        store.overwrite(spark.range(3).withColumn("x", F.lit(1)), "silver", "t", keep_schema=True)
    assert store.overwrite(spark.range(5), "silver", "t", keep_schema=True) == 5


def test_tables_are_published_together(spark, scratch_dir):
    writer, reader = (LayerStore(spark, os.path.join(scratch_dir, "lake"), register=False) for _ in range(2))
    writer.write(spark.range(3), "silver", "one")
    writer.write(spark.range(4), "gold", "two")
    assert (writer.read("silver", "one").count(), reader.exists("silver", "one"), reader.exists("gold", "two")) == (3, False, False)
    writer.publish()
    assert (reader.read("silver", "one").count(), reader.read("gold", "two").count()) == (3, 4)


def test_checksums_notice_a_row_lost_and_another_doubled(spark):
    rows = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "id int, text string")
    other = spark.createDataFrame([(3, "c"), (1, "a"), (1, "a")], "id int, text string")

    def found(df):
        return df.agg(*content_checks(df)).first().asDict()

    assert found(rows) == found(rows.orderBy(F.desc("id"))) != found(other)
    assert found(rows)["rows"] == found(other)["rows"]
    assert found(rows.limit(0)) == {"rows": 0, "hash_sum": 0, "hash_xor": 0}


def test_a_new_schema_shows_by_name_while_earlier_readers_go_on(spark, scratch_dir):
    store = LayerStore(spark, os.path.join(scratch_dir, "lake"))
    store.overwrite(spark.range(3).toDF("a"), "silver", "changing", keep_schema=True)
    earlier = store.read("silver", "changing")
    store.overwrite(spark.range(4).select(F.col("id").alias("b"), F.lit(1).alias("c")), "silver", "changing")
    assert spark.table("silver.changing").columns == ["b", "c"]
    assert (earlier.count(), store.read("silver", "changing").count()) == (3, 4)


def test_jobs_that_publish_one_name_at_once_never_take_it_away(spark, scratch_dir):
    stores = [LayerStore(spark, os.path.join(scratch_dir, f"lake{i}"), schemas={"silver": "silver_at_once"}) for i in range(8)]
    for store in stores:
        store.write(spark.range(3), "silver", "numbers")

    def publish(store):
        for _ in range(15):
            store._name("silver", "numbers")
            assert spark.table("silver_at_once.numbers").columns == ["id"]

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(publish, stores))
    assert spark.table("silver_at_once.numbers").count() == 3
