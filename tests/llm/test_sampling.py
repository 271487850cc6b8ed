"""Samples for fitting models keep their size whatever the number of rows and labels."""

from __future__ import annotations

from pyspark.sql import functions as F

from starloom.llm.sampling import chance, sample_by_label


def test_every_label_is_sampled(spark):
    rows = spark.range(3000).select(F.concat(F.lit("text "), "id").alias("text"), (F.col("id") % 300).alias("label"))
    assert sample_by_label(rows, "label", 20).select("label").distinct().count() == 300
    assert sample_by_label(rows, "label", 5).groupBy("label").count().agg(F.max("count")).first()[0] <= 10


def test_chances_are_finer_than_a_millionth(spark):
    rows = spark.range(2_000_000).select(chance("id", "test").alias("x"))
    smallest, largest, distinct = rows.agg(F.min("x"), F.max("x"), F.countDistinct("x")).first()
    assert 0 <= smallest < 1e-5 and 1 - 1e-5 < largest < 1 and distinct > 1_990_000


def test_rows_are_not_shuffled_by_label(spark):
    rows = spark.range(100).selectExpr("cast(id % 2 as string) label", "cast(id as string) text")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        plan = sample_by_label(rows, "label", 10)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
