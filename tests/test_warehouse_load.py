"""Warehouse loads: reruns, empty days, stops and restarts, validation."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from conftest import data_dir, rows_of
from pyspark.sql import functions as F

from starloom.plans.warehouse import dimensions as dims
from starloom.plans.warehouse import jobs as warehouse
from starloom.plans.warehouse.load import EMPTY_DAY, Warehouse
from starloom.sources.sinks import EmptyExtractError, SnapshotStore
from starloom.sources.tables import Sources

FIRST, LAST = dt.date(2024, 1, 1), dt.date(2024, 3, 31)


def test_rerun_changes_nothing_and_empty_days_are_logged(spark, scratch_dir):
    folder = data_dir("sf0.001")
    first = warehouse.daily_warehouse_load(spark, folder, FIRST, LAST, target=scratch_dir,
                                           days_per_batch=40)
    before = rows_of(first)
    again = warehouse.daily_warehouse_load(spark, folder, FIRST, LAST, target=scratch_dir,
                                           days_per_batch=40)
    assert rows_of(again) == before
    expected = warehouse.build_order_facts(spark, folder, FIRST, LAST, run_date=LAST)
    assert before == rows_of(expected)
    days = Warehouse(spark, scratch_dir).latest_days()
    assert days.count() == (LAST - FIRST).days + 1
    guard = warehouse.extract_row_guard(spark, folder, FIRST, LAST)
    empty = {r[0] for r in guard.filter(F.col("staged_rows") == 0).select("order_date").collect()}
    logged_empty = {r[0] for r in days.filter(F.col("status") == EMPTY_DAY).select("order_date").collect()}
    assert empty == logged_empty and empty


def test_resume_after_a_stop_equals_an_uninterrupted_load(spark, scratch_dir):
    folder = data_dir("sf0.001")
    stop_after = dt.date(2024, 2, 10)
    warehouse.daily_warehouse_load(spark, folder, FIRST, stop_after, run_date=LAST, target=scratch_dir)
    # A half-written next day: its facts written twice, never logged.
    half = stop_after + dt.timedelta(days=1)
    facts = warehouse.build_order_facts(spark, folder, half, half, run_date=LAST)
    (facts.unionByName(facts).withColumn("load_id", F.lit("interrupted")).write.mode("append")
     .partitionBy("date_key", "load_id").parquet(Warehouse(spark, scratch_dir).facts_path))
    resumed = warehouse.resume_warehouse_load(spark, folder, scratch_dir, FIRST, LAST)
    expected = warehouse.build_order_facts(spark, folder, FIRST, LAST, run_date=LAST)
    assert rows_of(resumed) == rows_of(expected)


def test_a_default_load_that_stops_goes_on_after_its_logged_days(spark, scratch_dir, monkeypatch):
    folder, first, last = data_dir("sf0.001"), dt.date(2023, 6, 1), dt.date(2024, 8, 31)
    publish, groups = Warehouse.publish_days, []

    def stop_at_the_second(self, resolved, days, load_id):
        groups.append(days)
        if len(groups) == 2:
            raise KeyboardInterrupt
        publish(self, resolved, days, load_id)

    monkeypatch.setattr(Warehouse, "publish_days", stop_at_the_second)
    with pytest.raises(KeyboardInterrupt):
        warehouse.daily_warehouse_load(spark, folder, first, last, target=scratch_dir)
    resumed = warehouse.resume_warehouse_load(spark, folder, scratch_dir, first, last)
    assert len(groups) == 3 and groups[2] == groups[1]
    expected = warehouse.build_order_facts(spark, folder, first, last, run_date=last)
    assert rows_of(resumed) == rows_of(expected)
    log = Warehouse(spark, scratch_dir).day_log()
    assert log.count() == log.select("order_date").distinct().count() == (last - first).days + 1


def test_empty_extract_raises_50001_and_leaves_the_stage(spark, scratch_dir):
    folder = data_dir("sf0.001")
    staged = warehouse.extract_orders(spark, folder, FIRST, LAST, target=scratch_dir)
    rows = staged.count()
    with pytest.raises(EmptyExtractError) as error:
        warehouse.extract_orders(spark, folder, dt.date(1990, 1, 1), dt.date(1990, 1, 2),
                                 target=scratch_dir)
    assert error.value.code == 50001
    assert SnapshotStore(spark, scratch_dir).read("orders_stage").count() == rows


def test_late_day_reload_replaces_only_those_days(spark, scratch_dir):
    folder = data_dir("sf0.001")
    mark = dt.datetime(2024, 12, 1)
    first, last = dt.date(2024, 11, 1), dt.date(2024, 11, 30)
    wh = Warehouse(spark, scratch_dir)
    warehouse.daily_warehouse_load(spark, folder, first, last, target=scratch_dir)
    before = {r["order_date"]: r["load_id"] for r in wh.latest_days().collect()}

    days = warehouse.reload_late_days(spark, folder, watermark=mark, target=scratch_dir)
    listed = {r["order_date"]: r["edited_rows"] for r in days.collect()}
    after = {r["order_date"]: r["load_id"] for r in wh.latest_days().collect()}
    assert listed and set(after) == set(before) | set(listed)
    for day in before:
        assert (after[day] == before[day]) == (day not in listed)
    assert set(before) - set(listed), "no day was left alone, so the test shows nothing"
    assert wh.stored_watermark() > mark

    lines = spark.read.parquet(f"{folder}/order_lines.parquet").select("order_id", "last_edited_when")
    orders = spark.read.parquet(f"{folder}/sales_orders.parquet").select(
        "order_id", "order_date", "last_edited_when"
    )
    day_of = {r["order_id"]: r["order_date"] for r in orders.collect()}
    edited = [r["order_date"] for r in orders.collect() if r["last_edited_when"] > mark]
    edited += [day_of.get(r["order_id"]) for r in lines.collect() if r["last_edited_when"] > mark]
    assert listed == Counter(day for day in edited if day and day <= mark.date())


def test_dimension_load_reports_every_dimension(spark, scratch_dir):
    result = warehouse.load_dimensions(spark, data_dir("sf0.001"), target=scratch_dir)
    rows = {r["dimension"]: r for r in result.collect()}
    assert set(rows) == {"dim_customers", "dim_products", "dim_suppliers", "dim_cities",
                         "dim_salespeople"}
    assert all(r["status"] == "loaded" and r["rows"] >= r["current_rows"] for r in rows.values())
    scd = warehouse.scd2_customers(spark, data_dir("sf0.001"))
    assert rows["dim_customers"]["rows"] == scd.count()


def test_a_dimension_that_failed_at_first_gets_all_run_dates(spark, scratch_dir):
    src, wh = Sources(spark, data_dir("sf0.001")), Warehouse(spark, scratch_dir)
    without = src.with_tables(stock_items=src.stock_items.limit(0), people=src.people.limit(0))
    status = {load.dimension: load.status for load in wh.load_dimensions(without, "2024-12-31")}
    assert status["dim_products"] == status["dim_salespeople"] == "failed"
    assert status["dim_customers"] == "loaded"
    assert {load.status for load in wh.load_dimensions(src, "2024-12-31")} == {"loaded"}
    for spec in (dims.PRODUCTS, dims.SALESPEOPLE):
        store = SnapshotStore(spark, f"{scratch_dir}/alone")
        alone = dims.run_dimension(src, spec, dims.DEFAULT_RUN_DATES, store).dimension
        assert rows_of(wh.dimension(spec.name)) == rows_of(alone)


def test_fact_day_status_counts_visible_facts_and_reruns(spark, scratch_dir):
    folder = data_dir("sf0.001")
    first, last = FIRST, dt.date(2024, 1, 31)
    once = warehouse.fact_day_status(spark, folder, first, last, run_date=LAST, target=scratch_dir)
    rows = {r["order_date"]: r for r in once.collect()}
    assert sorted(rows) == [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    facts = Warehouse(spark, scratch_dir).visible_facts()
    per_day = {r[0]: r[1] for r in facts.groupBy("date_key").count().collect()}
    for day, r in rows.items():
        assert r["loads"] == 1
        assert r["staged_rows"] == r["fact_rows"] + r["reject_rows"]
        assert r["fact_rows"] == per_day.get(int(day.strftime("%Y%m%d")), 0)
        assert (r["status"] == EMPTY_DAY) == (r["staged_rows"] == 0)
    again = warehouse.fact_day_status(spark, folder, first, last, run_date=LAST, target=scratch_dir)
    rerun = {r["order_date"]: r for r in again.collect()}
    assert all(r["loads"] == 2 for r in rerun.values())
    assert {d: r["fact_rows"] for d, r in rerun.items()} == {d: r["fact_rows"] for d, r in rows.items()}
    assert all(rerun[d]["load_id"] != rows[d]["load_id"] for d in rows)


def test_refresh_keeps_the_member_of_every_key(spark, scratch_dir):
    folder = data_dir("sf0.001")
    warehouse.daily_warehouse_load(spark, folder, FIRST, dt.date(2024, 1, 31),
                                   run_date=dt.date(2023, 6, 30), target=scratch_dir)
    wh = Warehouse(spark, scratch_dir)
    names = lambda spec: {
        tuple(r)[0]: tuple(r)[1:]
        for r in wh.dimension(spec.name).select(spec.key, *spec.natural_key).collect()
    }
    before = {spec.name: names(spec) for spec in dims.ALL_DIMENSIONS}
    facts = warehouse.daily_warehouse_load(spark, folder, dt.date(2024, 2, 1), LAST,
                                           run_date=dt.date(2024, 12, 31), target=scratch_dir)
    wh = Warehouse(spark, scratch_dir)
    after = {spec.name: names(spec) for spec in dims.ALL_DIMENSIONS}
    for spec in dims.ALL_DIMENSIONS:
        assert before[spec.name].items() <= after[spec.name].items()
    assert len(after["dim_customers"]) > len(before["dim_customers"])
    newest = wh.dimension("dim_customers").agg(F.max("start_date")).first()[0]
    assert newest == dt.date(2024, 12, 31)
    assert facts.count() > 0
    status = warehouse.load_dimensions(spark, folder, dt.date(2024, 12, 31), target=scratch_dir)
    assert {r.status for r in status.collect()} == {"loaded"}
    wh = Warehouse(spark, scratch_dir)
    assert {spec.name: names(spec) for spec in dims.ALL_DIMENSIONS} == after


def test_a_new_warehouse_without_facts_returns_an_empty_table(spark, scratch_dir):
    day = dt.date(1990, 1, 1)
    for k, load in enumerate((warehouse.daily_warehouse_load, warehouse.load_order_facts)):
        facts = load(spark, data_dir("sf0.001"), day, day, run_date=LAST, target=f"{scratch_dir}/{k}")
        assert facts.count() == 0
        assert facts.dtypes == warehouse.build_order_facts(
            spark, data_dir("sf0.001"), FIRST, FIRST, run_date=LAST
        ).dtypes


@pytest.mark.parametrize("spec", [dims.SUPPLIERS, dims.SALESPEOPLE], ids=lambda spec: spec.name)
def test_an_empty_extract_leaves_the_dimension(spark, scratch_dir, spec):
    src = Sources(spark, data_dir("sf0.001"))
    store = SnapshotStore(spark, scratch_dir)
    loaded = dims.run_dimension(src, spec, [LAST], store).dimension
    rows = rows_of(loaded)
    empty = src.with_tables(supplier_accounts=src.supplier_accounts.limit(0), people=src.people.limit(0))
    with pytest.raises(EmptyExtractError) as error:
        dims.run_dimension(empty, spec, [dt.date(2024, 12, 31)], store)
    assert error.value.code == 50001
    assert rows_of(store.read(spec.name)) == rows
