"""Order-line maintenance: latest versions, totals, cleaning, merges and estimates.

Order lines are re-delivered (exact copies) and corrected (same id, later
``last_edited_when``); most jobs first reduce them to the latest version per
line id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.scalar import total_after_tax, total_before_tax
from starloom.operators.keys import assign_keys as number_in_order
from starloom.operators.keys import key_mapping
from starloom.operators.relational import delete_by_join as delete_rows
from starloom.operators.relational import detect_changes as changed_members
from starloom.operators.relational import upsert_by_key as upsert_rows
from starloom.plans.warehouse import report
from starloom.session import new_run_dir
from starloom.sources.sinks import SnapshotStore, materialise
from starloom.sources.snapshots import (
    latest_order_lines as latest_lines,
)
from starloom.sources.snapshots import snapshot_as_of, valid_on, version_intervals
from starloom.sources.tables import Sources

STAGE_TEXT_LIMIT = 100  # declared length of stock item names and descriptions in the stage


def latest_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_lines(Sources(spark, source_dir).order_lines)


def line_totals(lines: DataFrame) -> DataFrame:
    return lines.select(
        "order_line_id", "quantity", "unit_price", "tax_rate",
        total_before_tax("quantity", "unit_price").alias("total_before_tax"),
        total_after_tax("quantity", "unit_price", "tax_rate").alias("total_after_tax"),
    )


def order_line_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact totals before and after tax for the latest version of every line."""
    return line_totals(latest_order_lines(spark, source_dir))


def orders_without_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with no order-line row at all (they stage with NULL measures)."""
    src = Sources(spark, source_dir)
    orders = src.sales_orders.dropDuplicates(["order_id"])
    return orders.join(src.order_lines.select("order_id"), "order_id", "left_anti").select(
        "order_id", "order_date", "customer_id"
    )


def quarantine_flags(lines: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Every line with ``quarantined`` and its sorted failure tags.

    The known ids are written first, so that Spark can split a hot item's lines.
    """
    known_orders = materialise(orders.select(F.col("order_id").alias("_known_order")).distinct(), "known_orders")
    known_items = materialise(items.select(F.col("stock_item_id").alias("_known_item")).distinct(), "known_items")
    flagged = lines.join(known_orders, F.col("order_id") == F.col("_known_order"), "left").join(
        known_items, F.col("stock_item_id") == F.col("_known_item"), "left"
    )
    tags = F.array(
        F.when(F.col("quantity") <= 0, F.lit("bad_quantity")),
        F.when(F.col("unit_price").isNull(), F.lit("null_price")),
        F.when(F.col("_known_item").isNull(), F.lit("unknown_item")),
        F.when(F.col("_known_order").isNull(), F.lit("unknown_order")),
    )
    reasons = F.filter(tags, lambda t: t.isNotNull())
    return (
        flagged.withColumn("reasons", reasons)
        .drop("_known_order", "_known_item")
        .withColumn("quarantined", F.size("reasons") > 0)
    )


def quarantine_order_lines(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Split current lines into a clean table and a quarantine table with all reasons."""
    src = Sources(spark, source_dir)
    flagged = quarantine_flags(latest_lines(src.order_lines), src.sales_orders, src.stock_items)
    store = SnapshotStore(spark, target or new_run_dir(spark, "quarantine"))
    written = store.write("order_lines_flagged", flagged)
    store.write("order_lines_clean", written.filter(~F.col("quarantined")).drop("quarantined", "reasons"))
    store.write("order_lines_quarantine", written.filter(F.col("quarantined")))
    return written.select("order_line_id", "quarantined", "reasons")


def delete_by_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines without those of cancelled orders (backordered false and no PO number)."""
    src = Sources(spark, source_dir)
    cancelled = src.sales_orders.filter(
        (F.col("is_undersupply_backordered") == F.lit(False))
        & F.col("customer_purchase_order_number").isNull()
    )
    kept = delete_rows(src.order_lines, cancelled, ["order_id"])
    return kept.select("order_line_id", "order_id", "quantity", "last_edited_when")


BATCH_START = dt.datetime(2024, 1, 1)


def upsert_by_key(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Lines edited from 2024 replace the earlier latest versions; the merge is written anew."""
    src = Sources(spark, source_dir)
    cols = ["order_line_id", "order_id", "quantity", "unit_price", "last_edited_when"]
    edge = F.lit(BATCH_START).cast("timestamp_ntz")
    lines = src.order_lines.select(*cols)
    before = latest_lines(lines.filter(F.col("last_edited_when") < edge))
    batch = latest_lines(lines.filter(F.col("last_edited_when") >= edge))
    merged = upsert_rows(before, batch, ["order_line_id"])
    return SnapshotStore(spark, target or new_run_dir(spark, "upsert")).write("order_lines", merged)


def conform_order_lines(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Lines with the item name valid on their edit date, stage types and problem tags.

    The item versions are written first, so that Spark can split a hot item's lines.
    """
    versions = materialise(
        version_intervals(items, "stock_item_id").select(
            F.col("stock_item_id").alias("_item"), F.col("valid_from").alias("_from"),
            F.col("valid_until").alias("_until"), "stock_item_name",
        ),
        "versions_item",
    )
    day = F.to_date("last_edited_when")
    joined = lines.join(
        versions,
        (F.col("stock_item_id") == F.col("_item")) & valid_on(day, F.col("_from"), F.col("_until")),
        "left",
    )
    quantity = F.col("quantity").try_cast("int")
    tags = F.array(
        F.when(F.length("description") > STAGE_TEXT_LIMIT, F.lit("description_too_long")),
        F.when(F.length("stock_item_name") > STAGE_TEXT_LIMIT, F.lit("name_too_long")),
        F.when(F.col("quantity").isNotNull() & quantity.isNull(), F.lit("quantity_range")),
    )
    return joined.select(
        "order_line_id", "stock_item_name", quantity.alias("quantity"),
        F.col("unit_price").cast("decimal(18,2)").alias("unit_price"),
        F.col("tax_rate").cast("decimal(18,3)").alias("tax_rate"),
        "description",
        F.filter(tags, lambda t: t.isNotNull()).alias("problems"),
    )


def conform_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return conform_order_lines(latest_lines(src.order_lines), src.stock_items)


# Sketch precision: 2**14 registers, about 0.8% standard error; exact in list mode.
HLL_LG_K = 14


def approx_distinct_customers_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customers per order day, estimated with a mergeable HLL sketch.

    The sketch aggregates partially on every map task, so a day with many
    orders costs one small sketch per task instead of shuffling its ids.
    """
    src = Sources(spark, source_dir)
    return src.sales_orders.groupBy("order_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", HLL_LG_K)).cast("long").alias("customers")
    )


# Number of quantile steps per category: the estimate's resolution is 1/STEPS.
PERCENTILE_STEPS = 500
PERCENTILE_ACCURACY = 20_000


def approx_category_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each (category, total after tax) of the report: the share of lower totals.

    A quantile sketch per category (``percentile_approx``, merged from
    partial aggregates) replaces the full sort of a huge category; each
    total is placed among the category's quantiles.
    """
    src = Sources(spark, source_dir)
    rows = report.wide_facts(
        src, report.DEFAULT_FROM, report.DEFAULT_LAST_DAY, report.DEFAULT_LAST_DAY
    ).select("customer_category_name", "total_after_tax")
    levels = [i / PERCENTILE_STEPS for i in range(PERCENTILE_STEPS + 1)]
    sketches = rows.groupBy("customer_category_name").agg(
        F.percentile_approx("total_after_tax", levels, PERCENTILE_ACCURACY).alias("_q")
    )
    pairs = rows.distinct()
    joined = pairs.join(
        F.broadcast(sketches.withColumnRenamed("customer_category_name", "_cat")),
        pairs["customer_category_name"].eqNullSafe(F.col("_cat")),
        "inner",
    )
    below = F.size(F.filter("_q", lambda q: q < F.col("total_after_tax")))
    pct = F.greatest(below - 1, F.lit(0)).cast("double") / F.lit(float(PERCENTILE_STEPS))
    return joined.select("customer_category_name", "total_after_tax", pct.alias("pct"))


def assign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys for customer names: 2023 members keep 1..n, 2024 newcomers continue after n."""
    src = Sources(spark, source_dir)
    accounts = src.customer_accounts
    old = snapshot_as_of(accounts, dt.date(2023, 12, 31), ["customer_id", "valid_from"])
    new = snapshot_as_of(accounts, dt.date(2024, 12, 31), ["customer_id", "valid_from"])
    names = old.select("customer_name").filter(F.col("customer_name").isNotNull()).distinct()
    existing = number_in_order(names, ["customer_name"], "surrogate_key")
    return key_mapping(existing, new, "customer_name", "surrogate_key")


def detect_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers in both the 2023 and 2024 year-end snapshots whose tracked columns differ."""
    src = Sources(spark, source_dir)
    accounts = src.customer_accounts
    cols = ["customer_id", "customer_category_id", "delivery_city_id", "postal_city_id", "customer_name"]
    old = snapshot_as_of(accounts, dt.date(2023, 12, 31), ["customer_id", "valid_from"]).select(*cols)
    new = snapshot_as_of(accounts, dt.date(2024, 12, 31), ["customer_id", "valid_from"]).select(*cols)
    return changed_members(old, new, ["customer_id"], cols[1:])
