"""Order facts: swap natural keys for surrogate keys and compute exact totals.

Each staged order row looks up five dimensions. A lookup succeeds only when
it finds exactly one row: the lookup tables are grouped by their lookup key
first (a partial aggregation), so a repeated natural key marks the row as
rejected instead of multiplying facts. Rows that fail are returned beside
the facts with the first reason they fail, so facts plus rejects always
equal the stage.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.scalar import date_key, total_after_tax, total_before_tax
from starloom.plans.warehouse.dimensions import (
    CITIES,
    CUSTOMERS,
    PRODUCTS,
    SALESPEOPLE,
    SUPPLIERS,
)
from starloom.plans.warehouse.extract import ORDER_STAGE, staged_orders
from starloom.session import in_parallel
from starloom.sources.sinks import materialise
from starloom.sources.snapshots import join_over_time
from starloom.sources.tables import Sources

FACT_COLUMNS = [
    "customer_key", "city_key", "product_key", "salesperson_key", "supplier_key", "date_key",
    "quantity", "unit_price", "tax_rate", "total_before_tax", "total_after_tax",
]
REJECT_COLUMNS = [
    "order_date", "customer_name", "stock_item_name", "logon_name", "supplier_name", "reason",
]


@dataclass(frozen=True)
class Lookup:
    """How a stage row finds its member: stage columns matched to dimension columns."""

    reason: str
    dimension: str
    key: str
    stage_cols: tuple[str, ...]
    dim_cols: tuple[str, ...]
    current_only: bool
    null_safe: bool
    carried: tuple[tuple[str, str], ...]  # (dimension column, report column)


LOOKUPS = (
    Lookup("customer", CUSTOMERS.name, CUSTOMERS.key, ("customer_name",), ("customer_name",),
           True, False,
           (("customer_name", "customer_name"),
            ("customer_category_name", "customer_category_name"))),
    Lookup("city", CITIES.name, CITIES.key,
           ("city_name", "state_province_name", "country_name"),
           ("city_name", "state_prov_name", "country_name"), False, True,
           (("city_name", "city_name"), ("state_prov_name", "state_prov_name"),
            ("country_formal_name", "country_formal_name"))),
    Lookup("product", PRODUCTS.name, PRODUCTS.key, ("stock_item_name",), ("product_name",),
           True, False,
           (("product_name", "product_name"), ("product_colour", "product_colour"),
            ("product_brand", "product_brand"), ("product_size", "product_size"))),
    Lookup("salesperson", SALESPEOPLE.name, SALESPEOPLE.key, ("logon_name",), ("logon_name",),
           False, False,
           (("full_name", "salesperson_full_name"), ("preferred_name", "preferred_name"),
            ("logon_name", "logon_name"), ("phone_number", "phone_number"),
            ("email_address", "email_address"))),
    Lookup("supplier", SUPPLIERS.name, SUPPLIERS.key, ("supplier_name",), ("full_name",),
           True, False,
           (("full_name", "supplier_full_name"), ("phone_number", "supplier_phone_number"),
            ("website_url", "website_url"))),
)


@dataclass
class FactBuild:
    facts: DataFrame
    rejects: DataFrame


def _lookup_table(dim: DataFrame, lk: Lookup, carry: bool, on_date: bool) -> DataFrame:
    dated = on_date and lk.current_only
    rows = dim.filter(F.col("end_date").isNull()) if lk.current_only and not dated else dim
    periods = [F.col(c).alias(f"{lk.reason}__{c}") for c in ("start_date", "end_date")] if dated else []
    extra = [F.first(src).alias(f"{lk.reason}__{out}") for src, out in lk.carried] if carry else []
    return rows.groupBy(*[F.col(c).alias(f"{lk.reason}__k{i}") for i, c in enumerate(lk.dim_cols)], *periods).agg(
        F.count(F.lit(1)).alias(f"{lk.reason}__n"),
        F.max(lk.key).alias(lk.key),
        *extra,
    )


def _match(stage: DataFrame, table: DataFrame, lk: Lookup) -> Column:
    cond = F.lit(True)
    for i, c in enumerate(lk.stage_cols):
        right = table[f"{lk.reason}__k{i}"]
        cond = cond & (stage[c].eqNullSafe(right) if lk.null_safe else stage[c] == right)
    if f"{lk.reason}__start_date" in table.columns:
        start, end = table[f"{lk.reason}__start_date"], table[f"{lk.reason}__end_date"]
        cond = cond & (start <= stage["order_date"]) & (end.isNull() | (end >= stage["order_date"]))
    return cond


def resolve_members(
    stage: DataFrame, dims: dict[str, DataFrame], carry: bool = False, on_date: bool = False
) -> DataFrame:
    """Left-join the stage to each lookup and classify every row.

    Adds the five surrogate keys, ``reason`` (NULL for a fact) and, with
    ``carry``, the dimension attributes the star report shows. Versioned
    members are found by their current row or, with ``on_date``, by the one
    that was valid on the order date (a member has at most one). The lookup
    tables are written first, so that Spark can split a hot member's rows.
    """
    return _classify(_look_up(stage, _lookup_tables(dims, carry, on_date)), stage.columns, carry)


def resolve_orders(
    src: Sources, first: dt.date | str, last: dt.date | str, dims: dict[str, DataFrame],
    days: list[dt.date] | None = None, carry: bool = False, on_date: bool = False,
) -> DataFrame:
    """``resolve_members`` of the orders stage, with fewer joins of many rows.

    Members that an order names are looked up once for each order. Products and
    suppliers are looked up for each stock item and time, and lines take both
    from their item. Without ``carry``, names of members whose key was found are
    NULL, so that lines move with keys alone.
    """
    tables = _lookup_tables(dims, carry, on_date)
    of_orders = {lk.reason: tables[lk.reason] for lk in LOOKUPS if lk.reason in ("customer", "city", "salesperson")}
    of_items = {reason: table for reason, table in tables.items() if reason not in of_orders}

    def short(rows: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
        return rows if carry else rows.withColumns({
            c: F.when(F.col(lk.key).isNull(), F.col(c)) for lk in LOOKUPS if lk.reason in lookups for c in lk.stage_cols
        })

    rows = staged_orders(
        src, first, last, days, lambda orders: short(_look_up(orders, of_orders), of_orders),
        lambda items: short(_look_up_over_time(items, of_items), of_items),
    )
    return _classify(rows, ORDER_STAGE, carry)


def _lookup_tables(dims: dict[str, DataFrame], carry: bool, on_date: bool) -> dict[str, DataFrame]:
    return in_parallel({
        lk.reason: lambda lk=lk: materialise(_lookup_table(dims[lk.dimension], lk, carry, on_date), f"lookup_{lk.reason}")
        for lk in LOOKUPS
    })


def _look_up(rows: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    for lk in LOOKUPS:
        if lk.reason in tables:
            table = tables[lk.reason]
            rows = _found_once(rows.join(table, _match(rows, table, lk), "left"), lk)
    return rows


def _found_once(rows: DataFrame, lk: Lookup) -> DataFrame:
    """Keep the surrogate key where one member was found, without the columns used to find it."""
    key = F.when(F.col(f"{lk.reason}__n") == 1, F.col(lk.key))
    used = ["n", "start_date", "end_date", *(f"k{i}" for i in range(len(lk.dim_cols)))]
    return rows.withColumn(lk.key, key).drop(*(f"{lk.reason}__{c}" for c in used))


def _look_up_over_time(items: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """``_look_up`` for stock items with a time: they are cut where a member's next version begins."""
    for lk in LOOKUPS:
        if lk.reason not in tables:
            continue
        table, start, end = tables[lk.reason], f"{lk.reason}__start_date", f"{lk.reason}__end_date"
        if start in table.columns:
            periods = table.withColumns({
                "valid_from": F.col(start).cast("timestamp_ntz"), "valid_until": F.date_add(end, 1).cast("timestamp_ntz"),
            }).drop(start, end)
            names = {c: f"{lk.reason}__k{i}" for i, c in enumerate(lk.stage_cols)}
            items = _found_once(join_over_time(items, periods, names), lk)
        else:
            items = _look_up(items, {lk.reason: table})
    return items


def _classify(rows: DataFrame, keep: list[str], carry: bool) -> DataFrame:
    """The columns ``keep``, the surrogate keys of members found once, and the first reason against a fact."""
    no_line = F.col("quantity").isNull() & F.col("tax_rate").isNull()
    null_measure = (
        F.col("quantity").isNull() | F.col("unit_price").isNull() | F.col("tax_rate").isNull()
    )
    reason = F.when(no_line, F.lit("no_line")).when(null_measure, F.lit("null_measure"))
    for lk in LOOKUPS:
        reason = reason.when(F.col(lk.key).isNull(), F.lit(lk.reason))
    carried = (
        [F.col(f"{lk.reason}__{out}").alias(out) for lk in LOOKUPS for _, out in lk.carried
         if out not in keep]
        if carry
        else []
    )
    return rows.select(*keep, *(lk.key for lk in LOOKUPS), *carried, reason.alias("reason"))


def fact_measures(rows: DataFrame) -> list[Column]:
    return [
        date_key("order_date").alias("date_key"),
        F.col("quantity").cast("int").alias("quantity"),
        F.col("unit_price").cast("decimal(18,2)").alias("unit_price"),
        F.col("tax_rate").cast("decimal(18,3)").alias("tax_rate"),
        total_before_tax("quantity", "unit_price").alias("total_before_tax"),
        total_after_tax("quantity", "unit_price", "tax_rate").alias("total_after_tax"),
    ]


def build_order_facts(stage: DataFrame, dims: dict[str, DataFrame]) -> FactBuild:
    """Facts and rejects of one stage against one set of dimensions."""
    resolved = resolve_members(stage, dims)
    facts = resolved.filter(F.col("reason").isNull()).select(
        *[F.col(lk.key).cast("long").alias(lk.key) for lk in LOOKUPS], *fact_measures(resolved)
    ).select(*FACT_COLUMNS)
    rejects = resolved.filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
    return FactBuild(facts, rejects)
