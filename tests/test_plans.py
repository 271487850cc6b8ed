"""Physical plans: no Python UDFs or pairwise joins, filters reach the scan, keys are stable."""

from __future__ import annotations

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from starloom import session
from starloom.operators.keys import assign_keys
from starloom.operators.quality import check_primary_key
from starloom.plans import orders, organisation, quality
from starloom.plans.warehouse import extract
from starloom.sources.tables import Sources

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        orders.order_line_totals,
        orders.conform_schema,
        orders.quarantine_order_lines,
        organisation.employee_hierarchy,
        organisation.department_salary_ranking,
        quality.audit_source_schema,
    ],
)
def test_no_python_udf_or_pairwise_join(spark, job):
    text = plan_text(job(spark, data_dir("sf0.001")))
    assert not [word for word in FORBIDDEN if word in text]


def test_order_extract_pushes_the_date_range_into_the_scan(spark):
    src = Sources(spark, data_dir("sf0.001"))
    text = plan_text(extract.staged_orders(src, "2024-01-01", "2024-03-31"))
    assert "order_date" in text and "PushedFilters" in text
    assert "GreaterThanOrEqual(order_date,2024-01-01)" in text
    assert not [word for word in FORBIDDEN if word in text]


def test_lines_of_all_orders_join_them_once(spark):
    src = Sources(spark, data_dir("sf0.001"))
    assert "LeftSemi" not in plan_text(extract.staged_orders(src, "2021-01-01", "2024-12-31"))


@pytest.fixture
def small_skew(spark):
    """Settings under which a few kilobytes of one key count as skew, and nothing is broadcast."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_lines_of_a_hot_item_are_split(spark, small_skew):
    src = Sources(spark, data_dir("sf0.001"))
    item = src.stock_items.agg(F.min("stock_item_id")).first()[0]
    hot = F.when(F.col("id") % 10 > 0, F.lit(item)).otherwise(F.col("id")).cast("long")
    lines = spark.range(0, 40_000, 1, 8).select(
        F.col("id").alias("order_line_id"), F.col("id").alias("order_id"), hot.alias("stock_item_id"),
        F.lit(1).alias("quantity"), F.lit(1).alias("unit_price"), F.lit(1).alias("tax_rate"),
        F.sha2(F.col("id").cast("string"), 256).alias("description"),
        F.lit("2024-06-30").cast("timestamp_ntz").alias("last_edited_when"),
    )
    for job in (
        orders.conform_order_lines(lines, src.stock_items),
        orders.quarantine_flags(lines, src.sales_orders, src.stock_items),
    ):
        assert len(job.collect()) == 40_000
        assert "skew=true" in plan_text(job)


def test_keys_do_not_depend_on_partition_count(spark):
    src = Sources(spark, data_dir("sf0.001"))
    names = src.customer_accounts.select("customer_name").distinct()
    results = []
    for partitions in ("3", "8"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        keyed = assign_keys(names, ["customer_name"], "k", start_after=10)
        results.append(sorted((r[0], r[1]) for r in keyed.collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]
    keys = [k for _, k in results[0]]
    assert keys == list(range(11, 11 + len(keys)))


def test_tables_with_many_rows_get_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    rows = spark.range(205).withColumn("id", F.col("id") % 200)
    with session.enough_tasks(rows):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "21"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    repeated = check_primary_key(rows, "numbers", ["id"])
    assert ", 21)" in plan_text(repeated)
    assert repeated.count() == 5


def test_the_schema_audit_counts_in_as_many_tasks_as_the_lines_need(spark, monkeypatch):
    used, write = [], quality.materialise

    def noted(rows, tag):
        used.append(int(spark.conf.get("spark.sql.shuffle.partitions")))
        return write(rows, tag)

    before = int(spark.conf.get("spark.sql.shuffle.partitions"))
    monkeypatch.setattr("starloom.session.ROWS_PER_TASK", 200)
    monkeypatch.setattr(quality, "materialise", noted)
    source = data_dir("sf0.001")
    assert quality.audit_source_schema(spark, source).count() == len(set(quality.declared_rules()))
    lines = spark.read.parquet(f"{source}/order_lines.parquet").count()
    assert used == [max(before, -(-lines // 200))] and used[0] > before
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) == before
