"""The star report: facts with every dimension attribute, a rank and a running average.

Rows are facts dated on or after a start date. ``customer_category_rank``
ranks rows within their customer category by total after tax, then date
key, both ascending (ties share a rank). ``avg_by_date`` is, per customer,
the sum of totals over rows dated on or before the row's date divided by
their count, truncated toward zero.

At scale both windows have a hot group (a handful of categories, one large
customer). The rank is computed by ``rank_with_gaps`` over range partitions;
the running average is first reduced to one row per customer and day, so its
window holds at most one row per calendar day of one customer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.scalar import calendar_columns
from starloom.operators.windows import rank_with_gaps
from starloom.plans.warehouse.dimensions import first_load_all
from starloom.plans.warehouse.facts import LOOKUPS, fact_measures, resolve_orders
from starloom.session import enough_tasks
from starloom.sources.sinks import materialise
from starloom.sources.snapshots import as_date
from starloom.sources.tables import Sources

REPORT_COLUMNS = [
    ("customer_key", "bigint"), ("customer_name", "string"), ("customer_category_name", "string"),
    ("city_key", "bigint"), ("city_name", "string"), ("state_prov_name", "string"),
    ("country_formal_name", "string"), ("customer_category_rank", "bigint"),
    ("salesperson_key", "bigint"), ("salesperson_full_name", "string"),
    ("preferred_name", "string"), ("logon_name", "string"), ("phone_number", "string"),
    ("email_address", "string"),
    ("product_key", "bigint"), ("product_name", "string"), ("product_colour", "string"),
    ("product_brand", "string"), ("product_size", "string"),
    ("supplier_key", "bigint"), ("supplier_full_name", "string"),
    ("supplier_phone_number", "string"), ("website_url", "string"),
    ("date_key", "int"), ("date_value", "date"), ("year", "smallint"), ("month_name", "string"),
    ("day_of_week_name", "string"),
    ("unit_price", "decimal(18,2)"), ("tax_rate", "decimal(18,3)"),
    ("total_before_tax", "decimal(18,2)"), ("total_after_tax", "decimal(18,2)"),
    ("avg_by_date", "int"),
]

DEFAULT_FROM = dt.date(2024, 1, 1)
DEFAULT_FIRST_DAY = dt.date(2021, 1, 1)
DEFAULT_LAST_DAY = dt.date(2024, 12, 31)


def wide_facts(
    src: Sources,
    first: dt.date | str,
    last: dt.date | str,
    run_date: dt.date | str,
) -> DataFrame:
    """Facts of ``[first, last]`` carrying their dimension attributes and calendar columns."""
    dims = first_load_all(src, run_date)
    resolved = resolve_orders(src, first, last, dims, carry=True)
    facts = resolved.filter(F.col("reason").isNull())
    cal = calendar_columns("order_date")
    return facts.select(
        *[F.col(lk.key) for lk in LOOKUPS],
        *[F.col(out) for lk in LOOKUPS for _, out in lk.carried],
        *fact_measures(facts),
        *[cal[c].alias(c) for c in ("date_value", "year", "month_name", "day_of_week_name")],
    )


def running_average(rows: DataFrame, group: str, order: str, value: str, out: str) -> DataFrame:
    """Per ``group``: sum of ``value`` over rows with ``order`` <= this row's, divided by
    their count, truncated toward zero (exact integer division of decimals)."""
    daily = rows.groupBy(group, order).agg(F.sum(value).alias("_s"), F.count(F.lit(1)).alias("_c"))
    upto = Window.partitionBy(group).orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = daily.select(
        F.col(group).alias("_g"),
        F.col(order).alias("_o"),
        F.sum("_s").over(upto).alias("_rs"),
        F.sum("_c").over(upto).alias("_rc"),
    ).select("_g", "_o", F.expr("_rs div _rc").cast("int").alias(out))
    cond = rows[group].eqNullSafe(running["_g"]) & (rows[order] == running["_o"])
    return rows.join(running, cond, "inner").drop("_g", "_o")


def order_facts_report(
    src: Sources,
    from_date: dt.date | str = DEFAULT_FROM,
    first_day: dt.date | str = DEFAULT_FIRST_DAY,
    last_day: dt.date | str = DEFAULT_LAST_DAY,
    run_date: dt.date | str | None = None,
) -> DataFrame:
    """The star report from ``from_date`` onward over the warehouse of ``[first_day, last_day]``.

    Dimensions are those loaded once at ``run_date`` (default ``last_day``).
    Only facts on or after ``from_date`` are built: the order-date filter
    reaches the Parquet scan, and both windows see only these rows.
    """
    start = max(as_date(from_date), as_date(first_day))
    with enough_tasks(src.order_lines):
        return ranked_rows(wide_facts(src, start, last_day, run_date or last_day))


def ranked_rows(rows: DataFrame) -> DataFrame:
    """The report's columns from facts with their attributes: adds the rank and the running average."""
    # Written once: both windows and the final rows read it instead of re-running the joins.
    rows = materialise(rows.withColumn("_row", F.monotonically_increasing_id()), "report_rows")
    # Both are found without the attributes, so that rows as a whole are shuffled once.
    to_rank = rows.select("_row", "customer_category_name", "total_after_tax", "date_key")
    ranked = rank_with_gaps(
        to_rank, ["customer_category_name"], ["total_after_tax", "date_key"], "customer_category_rank"
    ).select("_row", "customer_category_rank")
    to_average = rows.select("_row", "customer_name", "total_after_tax", "date_key")
    averaged = running_average(to_average, "customer_name", "date_key", "total_after_tax", "avg_by_date").select(
        "_row", "avg_by_date"
    )
    return rows.join(ranked, "_row").join(averaged, "_row").select(*[F.col(c).cast(t).alias(c) for c, t in REPORT_COLUMNS])


def category_revenue_by_month(
    src: Sources,
    first_day: dt.date | str = DEFAULT_FIRST_DAY,
    last_day: dt.date | str = DEFAULT_LAST_DAY,
    run_date: dt.date | str | None = None,
) -> DataFrame:
    """Revenue after tax per customer category and month, with a year-to-date total.

    Facts are those of the daily load of ``[first_day, last_day]``; a NULL
    category is a group of its own. The aggregation combines map-side, and
    the year-to-date window holds at most twelve rows (one category-year).
    """
    rows = wide_facts(src, first_day, last_day, run_date or last_day)
    monthly = rows.groupBy(
        "customer_category_name",
        F.year("date_value").cast("smallint").alias("year"),
        F.month("date_value").cast("smallint").alias("month"),
    ).agg(
        F.sum("total_after_tax").cast("decimal(28,2)").alias("revenue"),
        F.count(F.lit(1)).alias("fact_rows"),
    )
    year_to_date = Window.partitionBy("customer_category_name", "year").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return monthly.withColumn(
        "ytd_revenue", F.sum("revenue").over(year_to_date).cast("decimal(28,2)")
    ).select("customer_category_name", "year", "month", "revenue", "fact_rows", "ytd_revenue")
