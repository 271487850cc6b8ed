"""Warehouse jobs as users run them: a source folder in, a DataFrame out.

Each function takes the Spark session and the folder holding the source
tables (one Parquet file per table) and returns the job's result. Jobs that
write (stages, dimension snapshots, fact partitions) write under ``target``
when given, else under a new folder in the shared folder named by
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.history import history_violations
from starloom.operators.scd import change_summary
from starloom.plans.warehouse import dimensions as dm
from starloom.plans.warehouse import extract as ex
from starloom.plans.warehouse import mart, report
from starloom.plans.warehouse.facts import build_order_facts as build_facts
from starloom.plans.warehouse.facts import resolve_orders
from starloom.plans.warehouse.load import (
    DATE_DIMENSION,
    EMPTY_DAY,
    LOADED,
    Warehouse,
    batches,
    date_rows,
    day_range,
)
from starloom.session import enough_tasks, new_run_dir
from starloom.sources.sinks import SnapshotStore, materialise, require_rows
from starloom.sources.snapshots import as_date, snapshot_as_of
from starloom.sources.tables import Sources

FIRST_DAY = report.DEFAULT_FIRST_DAY
LAST_DAY = report.DEFAULT_LAST_DAY
RUN_DATE = dt.date(2024, 12, 31)
# Days per load batch; None loads the whole range in one batch. Order lines carry
# no date, so every batch scans all of them: fewer batches read less.
DAYS_PER_BATCH: int | None = None


def _stage(spark: SparkSession, name: str, guard: DataFrame, stage: DataFrame, target: str | None):
    """Fail with 50001 before touching the stage when ``guard`` is empty; else replace it.

    The stage is replaced as a whole: the new image is written as a new
    snapshot and becomes current once written; nothing is deleted.
    """
    require_rows(guard, name)
    return SnapshotStore(spark, target or new_run_dir(spark, "stage")).write(name, stage)


# Extracts -------------------------------------------------------------------------


def extract_customers(spark, source_dir, run_date=RUN_DATE, target=None) -> DataFrame:
    src = Sources(spark, source_dir)
    guard = snapshot_as_of(src.customer_accounts, run_date, ["customer_id", "valid_from"])
    return _stage(spark, "customers_stage", guard, ex.extract_customers(src, run_date), target)


def extract_products(spark, source_dir, run_date=RUN_DATE, target=None) -> DataFrame:
    src = Sources(spark, source_dir)
    guard = snapshot_as_of(src.stock_items, run_date, ["stock_item_id", "valid_from"])
    return _stage(spark, "products_stage", guard, ex.extract_products(src, run_date), target)


def extract_salespeople(spark, source_dir, run_date=RUN_DATE, target=None) -> DataFrame:
    src = Sources(spark, source_dir)
    stage = ex.extract_salespeople(src, run_date)
    return _stage(spark, "salespeople_stage", stage, stage, target)


def extract_suppliers(spark, source_dir, run_date=RUN_DATE, target=None) -> DataFrame:
    src = Sources(spark, source_dir)
    guard = snapshot_as_of(src.supplier_accounts, run_date, ["supplier_id", "valid_from"])
    return _stage(spark, "suppliers_stage", guard, ex.extract_suppliers(src, run_date), target)


def extract_orders(spark, source_dir, first=FIRST_DAY, last=LAST_DAY, target=None) -> DataFrame:
    src = Sources(spark, source_dir)
    guard = ex.orders_in_range(src, first, last)
    return _stage(spark, "orders_stage", guard, ex.staged_orders(src, first, last), target)


def extract_row_guard(spark, source_dir, first=FIRST_DAY, last=LAST_DAY) -> DataFrame:
    """Per day of the range: rows a one-day orders extract would stage, and its status."""
    src = Sources(spark, source_dir)
    counts = ex.staged_rows_per_day(src, first, last)
    staged = F.coalesce(F.col("staged_rows"), F.lit(0)).cast("long")
    return day_range(spark, first, last).join(counts, "order_date", "left").select(
        "order_date",
        staged.alias("staged_rows"),
        F.when(staged > 0, F.lit("ok")).otherwise(F.lit(EMPTY_DAY)).alias("status"),
    )


# Dimensions -----------------------------------------------------------------------

_DIM_COLUMNS = {
    dm.CUSTOMERS.name: [dm.CUSTOMERS.key, *dm.CUSTOMERS.columns, "start_date", "end_date"],
    dm.PRODUCTS.name: [dm.PRODUCTS.key, *dm.PRODUCTS.columns, "start_date", "end_date"],
    dm.SUPPLIERS.name: [dm.SUPPLIERS.key, *dm.SUPPLIERS.columns, "start_date", "end_date"],
    dm.CITIES.name: [
        "city_key", "city_name", "state_prov_code", "state_prov_name", "country_name",
        "country_formal_name",
    ],
    dm.SALESPEOPLE.name: [dm.SALESPEOPLE.key, *dm.SALESPEOPLE.columns],
}


def _run_with_rejects(spark, source_dir, spec, run_dates, target) -> dm.DimensionRun:
    store = SnapshotStore(spark, target or new_run_dir(spark, spec.name))
    return dm.run_dimension(Sources(spark, source_dir), spec, run_dates, store)


def _run(spark, source_dir, spec, run_dates, target) -> DataFrame:
    result = _run_with_rejects(spark, source_dir, spec, run_dates, target)
    return result.dimension.select(*_DIM_COLUMNS[spec.name])


def scd2_customers(spark, source_dir, run_dates: Sequence = dm.DEFAULT_RUN_DATES, target=None):
    return _run(spark, source_dir, dm.CUSTOMERS, run_dates, target)


def scd2_products(spark, source_dir, run_dates: Sequence = dm.DEFAULT_RUN_DATES, target=None):
    return _run(spark, source_dir, dm.PRODUCTS, run_dates, target)


def scd2_suppliers(spark, source_dir, run_dates: Sequence = dm.DEFAULT_RUN_DATES, target=None):
    return _run(spark, source_dir, dm.SUPPLIERS, run_dates, target)


def scd1_cities(spark, source_dir, run_dates: Sequence = dm.DEFAULT_RUN_DATES, target=None):
    return _run(spark, source_dir, dm.CITIES, run_dates, target)


def scd1_salespeople(spark, source_dir, run_dates: Sequence = dm.DEFAULT_RUN_DATES, target=None):
    return _run(spark, source_dir, dm.SALESPEOPLE, run_dates, target)


def backfill_customer_history(spark, source_dir) -> DataFrame:
    """Customer history replayed over every date a customer version starts or ends."""
    return dm.customer_history(Sources(spark, source_dir)).select(*_DIM_COLUMNS[dm.CUSTOMERS.name])


def current_dimension_members(spark, source_dir) -> DataFrame:
    """Current rows of the three Type 2 dimensions after the default runs."""
    labels = {"customers": dm.CUSTOMERS, "products": dm.PRODUCTS, "suppliers": dm.SUPPLIERS}
    dims = dm.in_parallel(
        {label: (lambda s=spec: _run(spark, source_dir, s, dm.DEFAULT_RUN_DATES, None))
         for label, spec in labels.items()}
    )
    parts = [
        dims[label].filter(F.col("end_date").isNull()).select(
            F.lit(label).alias("dimension"),
            F.col(spec.natural_key[0]).alias("natural_key"),
            "start_date",
        )
        for label, spec in labels.items()
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def dimension_change_summary(spark, source_dir, run_dates: Sequence = dm.DEFAULT_RUN_DATES) -> DataFrame:
    """What each refresh did to the three Type 2 dimensions, per dimension and run date.

    Counts new, changed, expired, unchanged and current members after the run
    (derived from the versioned history, see ``change_summary``) and the
    staged rows the run rejected, so a refresh that suddenly expires half a
    dimension or rejects many rows stands out.
    """
    labels = {"customers": dm.CUSTOMERS, "products": dm.PRODUCTS, "suppliers": dm.SUPPLIERS}
    runs = dm.in_parallel(
        {label: (lambda s=spec: _run_with_rejects(spark, source_dir, s, run_dates, None))
         for label, spec in labels.items()}
    )
    # The run dates are the job's parameters: a handful of rows.
    dates = spark.createDataFrame([(as_date(d),) for d in run_dates], "run_date date")
    parts = []
    for label, spec in labels.items():
        run = runs[label]
        rejected = run.rejects.groupBy("run_date").agg(F.count(F.lit(1)).alias("rejected_rows"))
        summary = change_summary(run.dimension, spec, dates)
        parts.append(
            summary.join(rejected, "run_date", "left")
            .select(F.lit(label).alias("dimension"), *summary.columns,
                    F.coalesce("rejected_rows", F.lit(0)).alias("rejected_rows"))
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


AS_OF_DATE = dt.date(2024, 6, 30)


def dimension_as_of(spark, source_dir, as_of=AS_OF_DATE) -> DataFrame:
    """Each customer name resolved to the version of the customer dimension valid on ``as_of``."""
    dim = scd2_customers(spark, source_dir)
    day = F.lit(as_date(as_of))
    return dim.filter(
        (F.col("start_date") <= day) & (F.col("end_date").isNull() | (F.col("end_date") >= day))
    ).select("customer_name", "customer_key", "customer_category_name", "start_date", "end_date")


def check_dimension_history(spark, source_dir) -> DataFrame:
    dim = scd2_customers(spark, source_dir)
    return history_violations(dim, dm.CUSTOMERS.key, dm.CUSTOMERS.natural_key)


# Facts and loads ------------------------------------------------------------------


def build_order_facts(spark, source_dir, first=FIRST_DAY, last=LAST_DAY, run_date=RUN_DATE):
    src = Sources(spark, source_dir)
    return build_facts(ex.staged_orders(src, first, last), dm.first_load_all(src, run_date)).facts


def order_fact_rejects(spark, source_dir, first=FIRST_DAY, last=LAST_DAY, run_date=RUN_DATE):
    src = Sources(spark, source_dir)
    return build_facts(ex.staged_orders(src, first, last), dm.first_load_all(src, run_date)).rejects


def load_dimensions(spark, source_dir, run_date=RUN_DATE, target=None) -> DataFrame:
    """Upsert the five prepared dimension images; one status row per dimension."""
    wh = Warehouse(spark, target or new_run_dir(spark, "warehouse"))
    results = wh.load_dimensions(Sources(spark, source_dir), run_date)
    return spark.createDataFrame(
        [(r.dimension, r.rows, r.current_rows, r.status) for r in results],
        "dimension string, rows bigint, current_rows bigint, status string",
    )


def _refresh_dimensions(wh: Warehouse, src: Sources, run_date, without_rows: bool = False) -> None:
    """Bring the dimensions to ``run_date``; members that exist keep their keys.

    With ``without_rows``, a dimension whose extract is empty stays as it is,
    and one without a table gets an empty one. Otherwise an empty extract is an error.
    """
    failed = []
    for result in wh.load_dimensions(src, run_date, [as_date(run_date)]):
        if result.empty and without_rows:
            if wh.dimension(result.dimension) is None:
                wh.store.write(result.dimension, dm.first_load(src, dm.SPECS[result.dimension], run_date).dimension)
        elif result.status != LOADED:
            failed.append(result.dimension)
    if failed:
        raise RuntimeError(f"dimensions failed validation: {', '.join(failed)}")


def _load_range(wh: Warehouse, src: Sources, first, last, skip_completed: bool,
                days_per_batch: int) -> None:
    days = [as_date(first) + dt.timedelta(days=i)
            for i in range((as_date(last) - as_date(first)).days + 1)]
    if skip_completed:
        done = wh.completed_days()
        days = [d for d in days if d not in done]
    if days:
        wh.add_dates(days[0], days[-1])
    for group in batches(days, days_per_batch or max(len(days), 1)):
        contiguous = (group[-1] - group[0]).days == len(group) - 1
        wh.load_days(src, group[0], group[-1], None if contiguous else group)


def _facts_between(wh: Warehouse, first, last) -> DataFrame:
    facts = wh.visible_facts()
    lo = int(as_date(first).strftime("%Y%m%d"))
    hi = int(as_date(last).strftime("%Y%m%d"))
    return facts.filter(F.col("date_key").between(lo, hi))


def load_order_facts(spark, source_dir, first=FIRST_DAY, last=LAST_DAY, run_date=RUN_DATE,
                     target=None, days_per_batch=DAYS_PER_BATCH) -> DataFrame:
    """Replace the facts of every day of ``[first, last]``; return those days' facts."""
    src = Sources(spark, source_dir)
    wh = Warehouse(spark, target or new_run_dir(spark, "warehouse"))
    _refresh_dimensions(wh, src, run_date)
    _load_range(wh, src, first, last, False, days_per_batch)
    return _facts_between(wh, first, last)


def daily_warehouse_load(spark, source_dir, first=FIRST_DAY, last=LAST_DAY, run_date=None,
                         target=None, days_per_batch=DAYS_PER_BATCH) -> DataFrame:
    """Dimensions once at ``run_date`` (default ``last``), then date rows and facts by day.

    Days without orders are logged as error 50001 and the load continues.
    Returns the fact table afterwards.
    """
    src = Sources(spark, source_dir)
    wh = Warehouse(spark, target or new_run_dir(spark, "warehouse"))
    _refresh_dimensions(wh, src, run_date or last)
    _load_range(wh, src, first, last, False, days_per_batch)
    return wh.visible_facts()


def fact_day_status(spark, source_dir, first=FIRST_DAY, last=LAST_DAY, run_date=None,
                    target=None, days_per_batch=DAYS_PER_BATCH) -> DataFrame:
    """The day log after a daily load of ``[first, last]``, one row per day.

    Each day shows the latest load's status (loaded, or error 50001 for a day
    without orders), its staged, fact and reject rows, the load that wrote it
    and how many loads the day has had. Loading into an existing ``target``
    only adds log rows, so reruns and reloads show up in ``loads``. The log
    has one row per day and load, bounded by the calendar.
    """
    src = Sources(spark, source_dir)
    wh = Warehouse(spark, target or new_run_dir(spark, "warehouse"))
    _refresh_dimensions(wh, src, run_date or last)
    _load_range(wh, src, first, last, False, days_per_batch)
    log = wh.day_log()
    fields = ["order_date", "status", "staged_rows", "fact_rows", "reject_rows", "load_id", "logged_at"]
    latest = F.max_by(F.struct(*fields), "logged_at")
    return log.groupBy("date_key").agg(latest.alias("d"), F.count(F.lit(1)).alias("loads")).select(
        "date_key", *[f"d.{c}" for c in fields], "loads"
    )


def resume_warehouse_load(spark, source_dir, target, first=FIRST_DAY, last=LAST_DAY,
                          run_date=None, days_per_batch=DAYS_PER_BATCH) -> DataFrame:
    """Finish a stopped daily load in ``target``: skip logged days, (re)load the rest.

    A day whose facts were partly written has no log row for that load, so
    it is loaded again and replaced whole; its stray rows were never visible.
    """
    src = Sources(spark, source_dir)
    wh = Warehouse(spark, target)
    _refresh_dimensions(wh, src, run_date or last)
    _load_range(wh, src, first, last, True, days_per_batch)
    return wh.visible_facts()


WATERMARK = dt.datetime(2024, 12, 1)


def late_days(src: Sources, watermark: dt.datetime) -> DataFrame:
    """Days on or before the watermark's date touched by edits after the watermark.

    Counts edited source rows per order date: order rows, and line rows
    through their order's date (every line row, repeats counted).
    """
    mark = F.lit(watermark).cast("timestamp_ntz")
    cutoff = F.lit(watermark.date())
    orders = src.sales_orders
    order_days = orders.select("order_id", "order_date").dropDuplicates(["order_id"])
    edited_orders = orders.filter(F.col("last_edited_when") > mark).select("order_date")
    edited_lines = (
        src.order_lines.filter(F.col("last_edited_when") > mark)
        .select("order_id")
        .join(order_days, "order_id", "inner")
        .select("order_date")
    )
    return (
        edited_orders.unionByName(edited_lines)
        .filter(F.col("order_date") <= cutoff)
        .groupBy("order_date")
        .agg(F.count(F.lit(1)).cast("long").alias("edited_rows"))
    )


def reload_late_days(spark, source_dir, watermark: dt.datetime | None = None, run_date=RUN_DATE,
                     target=None) -> DataFrame:
    """Reload the facts of days edited after the watermark, then advance the watermark.

    Without an explicit ``watermark`` the stored one is used (the default
    when none is stored yet). The new watermark is the latest edit time seen
    in the sources; it is stored only after the facts were replaced.
    """
    src = Sources(spark, source_dir)
    wh = Warehouse(spark, target or new_run_dir(spark, "warehouse"))
    if watermark is None:
        stored = wh.stored_watermark()
        watermark = stored or WATERMARK
    _refresh_dimensions(wh, src, run_date)
    days = late_days(src, watermark)
    chosen = sorted(r[0] for r in days.select("order_date").collect())
    if chosen:
        wh.add_dates(chosen[0], chosen[-1])
    for group in batches(chosen, DAYS_PER_BATCH or max(len(chosen), 1)):
        wh.load_days(src, group[0], group[-1], group)
    wh.store_watermark(src)
    return days



#: Ends of the years that the running warehouse is refreshed at by default.
YEAR_ENDS = tuple(dt.date(year, 12, 31) for year in range(2021, 2025))


def _order_days(src: Sources) -> tuple[dt.date | None, dt.date | None]:
    """The first and the last day with orders."""
    return tuple(src.sales_orders.agg(F.min("order_date"), F.max("order_date")).first())


def dim_date(spark, source_dir, target=None) -> DataFrame:
    """The stored date dimension, after adding the days of the order history that it lacks."""
    first, last = _order_days(Sources(spark, source_dir))
    wh = Warehouse(spark, target or new_run_dir(spark, "warehouse"))
    if first is None:
        stored = wh.dimension(DATE_DIMENSION)
        return date_rows(spark, FIRST_DAY, FIRST_DAY).limit(0) if stored is None else stored
    return wh.add_dates(first, last)


def refresh_running_warehouse(spark, source_dir, run_dates: Sequence = YEAR_ENDS, target=None) -> DataFrame:
    """At each run date, refresh the dimensions and then load the order days since the last one.

    Loaded facts stay as they are and keep the member versions that they name: a
    customer's old facts keep its old category. Days that ``target`` has are
    not loaded again, so a repeated run changes nothing. An empty extract (error
    50001) leaves its dimension as it was. Rejected rows are in the
    warehouse's reject table. Returns all facts with the members that they name.
    """
    src = Sources(spark, source_dir)
    wh = Warehouse(spark, target or new_run_dir(spark, "warehouse"))
    start, _ = _order_days(src)
    for run_date in sorted(map(as_date, run_dates)):
        _refresh_dimensions(wh, src, run_date, without_rows=True)
        if start is not None and start <= run_date:
            _load_range(wh, src, start, run_date, True, None)
            start = run_date + dt.timedelta(days=1)
    return mart.named_facts(wh)


def backfill_warehouse(spark, source_dir, target=None) -> DataFrame:
    """Load the whole order history into an empty warehouse, with the members of that time.

    Dimensions get every version that a run on each day of change would have
    made, and each fact names the one valid on its order day. So orders of
    members that have been closed since become facts too. Rejected rows are in
    the warehouse's reject table. Returns all facts with the members that they name.
    """
    src = Sources(spark, source_dir)
    wh = Warehouse(spark, target or new_run_dir(spark, "warehouse"))
    if wh.has_dimensions():
        raise ValueError("backfill_warehouse needs an empty warehouse")
    dm.in_parallel({
        spec.name: (lambda s=spec: wh.store.write(s.name, dm.dimension_history(src, s))) for spec in dm.ALL_DIMENSIONS
    })
    first, last = _order_days(src)
    if first is not None:
        wh.add_dates(first, last)
        wh.load_days(src, first, last, on_date=True)
    return mart.named_facts(wh)


# Reports --------------------------------------------------------------------------


def order_facts_report(spark, source_dir, from_date=report.DEFAULT_FROM, target=None) -> DataFrame:
    """Star report from ``from_date`` (default 2024-01-01).

    With ``target``, it reads the warehouse stored there and nothing else. Without
    one, it builds the facts of that time as the default daily load would.
    """
    if target is None:
        return report.order_facts_report(Sources(spark, source_dir), from_date)
    from_key = int(as_date(from_date).strftime("%Y%m%d"))
    return report.ranked_rows(mart.report_rows(Warehouse(spark, target), from_key))


def category_revenue_by_month(spark, source_dir, first=FIRST_DAY, last=LAST_DAY, run_date=None):
    """Monthly revenue after tax per customer category with year-to-date sums."""
    return report.category_revenue_by_month(Sources(spark, source_dir), first, last, run_date)


def _stored(spark, source_dir, target) -> Warehouse:
    """The warehouse at ``target``, or a new one after the default daily load."""
    if target is None:
        target = new_run_dir(spark, "warehouse")
        daily_warehouse_load(spark, source_dir, target=target)
    return Warehouse(spark, target)


def sales_by_place_and_period(spark, source_dir, target=None) -> DataFrame:
    """Sums and distinct customers of the stored facts at every level of place and calendar."""
    return mart.sales_by_place_and_period(_stored(spark, source_dir, target))


def reconcile_warehouse(spark, source_dir, first=FIRST_DAY, last=LAST_DAY, target=None) -> DataFrame:
    """Staged order lines against the stored facts for each member, to find revenue that never arrived."""
    wh = _stored(spark, source_dir, target)
    src = Sources(spark, source_dir)
    with enough_tasks(src.order_lines):
        stage = materialise(resolve_orders(src, first, last, wh.dimensions()), "staged")
    return mart.reconcile(stage, wh)
