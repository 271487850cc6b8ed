"""Extracts: flatten the normalised sources into the five stages.

Four extracts read a snapshot of a versioned master as of a run date; the
order extract reads one date range of orders with their latest line
versions and resolves each natural key from the master version valid on the
order's own date. Reference tables (code lists, cities, provinces) have a
fixed size, so Spark broadcasts them; everything that grows
with the data is joined by key and left to adaptive execution.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import in_parallel
from starloom.sources.sinks import materialise
from starloom.sources.snapshots import (
    as_date,
    join_over_time,
    latest_order_lines,
    snapshot_as_of,
    valid_on,
    version_intervals,
)
from starloom.sources.tables import Sources

CUSTOMER_STAGE = [
    "customer_name", "customer_category_name",
    "delivery_city_name", "delivery_state_province_code", "delivery_state_province_name",
    "delivery_country_name", "delivery_formal_name",
    "postal_city_name", "postal_state_province_code", "postal_state_province_name",
    "postal_country_name", "postal_formal_name",
]
PRODUCT_STAGE = ["stock_item_name", "brand", "size", "color_name"]
SALESPERSON_STAGE = [
    "full_name", "preferred_name", "logon_name", "phone_number", "fax_number", "email_address",
]
SUPPLIER_STAGE = [
    "supplier_name", "phone_number", "fax_number", "website_url", "supplier_category_name",
]
ORDER_STAGE = [
    "order_date", "quantity", "unit_price", "tax_rate", "customer_name", "city_name",
    "state_province_name", "country_name", "stock_item_name", "logon_name", "supplier_name",
]

# Code-list names that hold each lookup.
CUSTOMER_CATEGORY_LIST = "customer_category"
SUPPLIER_CATEGORY_LIST = "supplier_category"
COLOR_LIST = "color"


def code_names(src: Sources, list_name: str, prefix: str) -> DataFrame:
    """``(code_id, code_name)`` of one code list."""
    codes = src.reference("code_lists").filter(F.col("list_name") == list_name)
    return codes.select(
        F.col("code_id").alias(f"{prefix}_code_id"), F.col("code_name").alias(f"{prefix}_code_name")
    )


def places(src: Sources) -> DataFrame:
    """City with its province and country: one row per ``city_id``."""
    provinces = src.reference("state_provinces").select(
        "state_province_id", "state_province_code", "state_province_name", "country_name",
        "formal_name",
    )
    joined = src.reference("cities").select("city_id", "city_name", "state_province_id").join(
        provinces, "state_province_id", "left"
    )
    return joined.drop("state_province_id")


def _prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{prefix}{c}") for c in df.columns])


def flatten_customers(rows: DataFrame, src: Sources) -> DataFrame:
    """Customer rows with category and delivery/postal place columns (all lookups optional)."""
    cats = code_names(src, CUSTOMER_CATEGORY_LIST, "cat")
    place = places(src)
    delivery = _prefixed(place, "delivery_")
    postal = _prefixed(place, "postal_")
    return (
        rows.join(cats, rows["customer_category_id"] == cats["cat_code_id"], "left")
        .join(delivery, rows["delivery_city_id"] == delivery["delivery_city_id"], "left")
        .join(postal, rows["postal_city_id"] == postal["postal_city_id"], "left")
        .withColumn("customer_category_name", F.col("cat_code_name"))
    )


def extract_customers(src: Sources, run_date: dt.date | str) -> DataFrame:
    """The customers stage: one row per snapshot row of ``customer_accounts`` at ``run_date``."""
    snap = snapshot_as_of(src.customer_accounts, run_date, ["customer_id", "valid_from"])
    return flatten_customers(snap, src).select(*CUSTOMER_STAGE)


def extract_products(src: Sources, run_date: dt.date | str) -> DataFrame:
    """The products stage: every stock item of the snapshot with an optional colour name."""
    return with_colors(snapshot_as_of(src.stock_items, run_date, ["stock_item_id", "valid_from"]), src).select(*PRODUCT_STAGE)


def with_colors(items: DataFrame, src: Sources) -> DataFrame:
    """Stock items with the name of their colour, if they have one."""
    colors = code_names(src, COLOR_LIST, "color")
    return items.join(colors, items["color_id"] == colors["color_code_id"], "left").withColumn(
        "color_name", F.col("color_code_name")
    )


def extract_salespeople(src: Sources, run_date: dt.date | str) -> DataFrame:
    """The salespeople stage: snapshot people whose ``is_salesperson`` is true."""
    snap = snapshot_as_of(src.people, run_date, ["person_id", "valid_from"])
    return snap.filter(F.col("is_salesperson") == F.lit(True)).select(*SALESPERSON_STAGE)


def extract_suppliers(src: Sources, run_date: dt.date | str) -> DataFrame:
    """The suppliers stage: every supplier of the snapshot with its category name."""
    snap = snapshot_as_of(src.supplier_accounts, run_date, ["supplier_id", "valid_from"])
    return with_supplier_categories(snap, src).select(
        "supplier_name", "phone_number", "fax_number", "website_url", "supplier_category_name"
    )


def with_supplier_categories(suppliers: DataFrame, src: Sources) -> DataFrame:
    """Suppliers with the name of their category, if they have one."""
    cats = code_names(src, SUPPLIER_CATEGORY_LIST, "cat")
    return suppliers.join(cats, suppliers["supplier_category_id"] == cats["cat_code_id"], "left").withColumn(
        "supplier_category_name", F.col("cat_code_name")
    )


def orders_in_range(
    src: Sources,
    first: dt.date | str,
    last: dt.date | str,
    days: list[dt.date] | None = None,
) -> DataFrame:
    """Orders dated in ``[first, last]`` (and in ``days`` when given), repeated rows once.

    Both conditions are plain comparisons with literals, so they reach the
    Parquet scan as pushed filters.
    """
    cond = F.col("order_date").between(F.lit(as_date(first)), F.lit(as_date(last)))
    if days is not None:
        cond = cond & F.col("order_date").isin([as_date(d) for d in days])
    return src.sales_orders.filter(cond).dropDuplicates(["order_id"])


def lines_for_orders(src: Sources, orders: DataFrame) -> DataFrame:
    """Latest line versions to join to ``orders``: all of theirs, and maybe some of other orders.

    If ``orders`` are fewer than half of all, line ids that have any version under
    one of them are found first, so only their versions are shuffled for the
    latest-version choice; the choice itself still sees every version of those
    ids. For more orders, finding the ids would move more than it saves.
    """
    lines = src.order_lines
    order_ids = orders.select("order_id")
    if 2 * order_ids.count() < src.sales_orders.count():
        candidate_ids = lines.join(order_ids, "order_id", "left_semi").select("order_line_id").distinct()
        lines = lines.join(candidate_ids, "order_line_id", "left_semi")
    return latest_order_lines(lines)


def staged_rows_per_day(
    src: Sources, first: dt.date | str, last: dt.date | str
) -> DataFrame:
    """``(order_date, staged_rows)``: rows the orders stage holds per day (days with orders).

    An order stages one row per latest line, or one row when it has none, so
    the count needs no name lookups.
    """
    orders = orders_in_range(src, first, last).select("order_id", "order_date")
    per_order = lines_for_orders(src, orders).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_lines")
    )
    return (
        orders.join(per_order, "order_id", "left")
        .groupBy("order_date")
        .agg(F.sum(F.greatest(F.coalesce("_lines", F.lit(0)), F.lit(1))).cast("long").alias("staged_rows"))
    )


def _versions_for_orders(src: Sources) -> dict[str, DataFrame]:
    """Version intervals of the masters that orders name, written once before the joins.

    Adaptive execution splits a hot member's rows only if both sides of the
    join come straight from a shuffle, so no window may stand below it.
    """
    def write(versions: DataFrame, id_col: str, cols: list[str], tag: str) -> DataFrame:
        intervals = version_intervals(versions, id_col).select(
            F.col(id_col).alias(f"{tag}_id"),
            F.col("valid_from").alias(f"{tag}_from"),
            F.col("valid_until").alias(f"{tag}_until"),
            *[F.col(c).alias(f"{tag}_{c}") for c in cols],
        )
        return materialise(intervals, f"versions_{tag}")

    return in_parallel({
        "cust": lambda: write(src.customer_accounts, "customer_id", ["customer_name", "delivery_city_id"], "cust"),
        "item": lambda: write(src.stock_items, "stock_item_id", ["stock_item_name", "supplier_id"], "item"),
        "supp": lambda: write(src.supplier_accounts, "supplier_id", ["supplier_name"], "supp"),
        "pers": lambda: write(src.people, "person_id", ["logon_name"], "pers"),
    })


def _as_of(left: DataFrame, versions: dict[str, DataFrame], tag: str, left_id: str) -> DataFrame:
    """Left-join each row to the version in ``versions[tag]`` valid on its ``order_date``."""
    v = versions[tag]
    cond = (left[left_id] == v[f"{tag}_id"]) & valid_on(
        left["order_date"], v[f"{tag}_from"], v[f"{tag}_until"]
    )
    return left.join(v, cond, "left")


def _items_over_time(versions: dict[str, DataFrame]) -> DataFrame:
    """Each stock item's name and supplier name, from ``valid_from`` to ``valid_until``."""
    items = versions["item"].select(
        "item_id", F.col("item_from").alias("valid_from"), F.col("item_until").alias("valid_until"),
        F.col("item_stock_item_name").alias("stock_item_name"), "item_supplier_id",
    )
    suppliers = versions["supp"].select(
        "supp_id", F.col("supp_from").alias("valid_from"), F.col("supp_until").alias("valid_until"),
        F.col("supp_supplier_name").alias("supplier_name"),
    )
    return join_over_time(items, suppliers, {"item_supplier_id": "supp_id"}).drop("item_supplier_id")


def staged_orders(
    src: Sources,
    first: dt.date | str,
    last: dt.date | str,
    days: list[dt.date] | None = None,
    named: Callable[[DataFrame], DataFrame] = lambda orders: orders,
    named_items: Callable[[DataFrame], DataFrame] = lambda items: items,
) -> DataFrame:
    """The orders stage for ``[first, last]`` without the emptiness guard.

    One row per (order, latest line); an order without lines gives one row
    with NULL line columns. Names come from the master versions valid on the
    order date; unknown or NULL ids give NULL names and keep the row.

    Customer, place and salesperson are found for each order before its lines
    join it, since an order has several. ``named`` can add columns to the orders
    at that point, or drop names that it has used; added columns follow the stage's.
    Suppliers are found for each stock item and the time that it had them, so
    lines are joined once for both. ``named_items`` is ``named`` for these items.
    """
    orders = orders_in_range(src, first, last, days).select(
        "order_id", "order_date", "customer_id", "salesperson_person_id"
    )
    lines = lines_for_orders(src, orders).select(
        "order_id", "stock_item_id", "quantity", "unit_price", "tax_rate"
    )
    versions = _versions_for_orders(src)
    rows = _as_of(orders, versions, "cust", "customer_id")
    place = _prefixed(places(src), "p_")
    rows = rows.join(place, rows["cust_delivery_city_id"] == place["p_city_id"], "left")
    rows = _as_of(rows, versions, "pers", "salesperson_person_id")
    rows = named(rows.select(
        "order_id", "order_date",
        F.col("cust_customer_name").alias("customer_name"),
        F.col("p_city_name").alias("city_name"),
        F.col("p_state_province_name").alias("state_province_name"),
        F.col("p_country_name").alias("country_name"),
        F.col("pers_logon_name").alias("logon_name"),
    ))
    kept = [c for c in rows.columns if c != "order_id"]
    items = named_items(_items_over_time(versions))
    added = [c for c in items.columns if c not in ("item_id", "valid_from", "valid_until", *ORDER_STAGE)]
    # Written, as the versions are.
    versions["item"] = materialise(
        items.withColumnsRenamed({"valid_from": "item_from", "valid_until": "item_until"}), "versions_named_item"
    )
    rows = _as_of(rows.join(lines, "order_id", "left"), versions, "item", "stock_item_id")
    of_lines = ["quantity", "unit_price", "tax_rate", "stock_item_name", "supplier_name"]
    stage = [c for c in ORDER_STAGE if c in kept or c in of_lines]
    return rows.select(*stage, *(c for c in kept if c not in stage), *added)
