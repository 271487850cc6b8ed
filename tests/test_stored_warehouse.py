"""Jobs on a stored warehouse: running refreshes, backfill, reports and their laws."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import data_dir, rows_of
from pyspark.sql import functions as F
from starloom.plans.warehouse import dimensions as dm
from starloom.plans.warehouse import jobs, mart
from starloom.plans.warehouse.extract import staged_orders
from starloom.plans.warehouse.facts import resolve_orders
from starloom.plans.warehouse.load import Warehouse
from starloom.sources.sinks import SnapshotStore
from starloom.sources.snapshots import join_over_time, valid_on, version_intervals


@pytest.fixture(scope="module")
def source():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def loaded(spark, source, tmp_path_factory):
    """A warehouse after the default daily load."""
    target = str(tmp_path_factory.mktemp("warehouse"))
    jobs.daily_warehouse_load(spark, source, target=target)
    return target


def test_an_earlier_version_counts_again_after_one_within_it(spark):
    day = lambda month: dt.datetime(2024, month, 1)
    rows = [(1, "open", day(1), None), (1, "within", day(5), day(8)), (1, "within", day(5), day(8)), (2, "only", day(3), day(4))]
    versions = spark.createDataFrame(rows, "id long, name string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    intervals = version_intervals(versions, "id")
    days = spark.createDataFrame([(dt.date(2024, month, 15),) for month in range(1, 11)], "day date")
    found = days.join(intervals, valid_on(F.col("day"), F.col("valid_from"), F.col("valid_until")))
    names = {(row.id, row.day.month): row.name for row in found.collect()}
    assert names == {(1, m): "within" if 5 <= m < 8 else "open" for m in range(1, 11)} | {(2, 3): "only"}
    assert found.count() == 11


def test_rows_are_cut_where_another_period_counts_and_keep_gaps(spark):
    day = lambda month: dt.datetime(2024, month, 1)
    times = "valid_from timestamp_ntz, valid_until timestamp_ntz"
    items = spark.createDataFrame([("a", 1, day(2), None), ("b", 2, day(1), day(3)), ("c", None, day(1), None)], f"item string, id long, {times}")
    periods = spark.createDataFrame([(7, 1, day(1), day(4)), (8, 1, day(6), day(9))], f"name long, member long, {times}")
    found = join_over_time(items, periods, {"id": "member"})
    assert found.columns == ["item", "id", "valid_from", "valid_until", "name"]
    assert sorted((r.item, r.valid_from.month, r.valid_until and r.valid_until.month, r.name) for r in found.collect()) == [
        ("a", 2, 4, 7), ("a", 4, 6, None), ("a", 6, 9, 8), ("a", 9, None, None), ("b", 1, 3, None), ("c", 1, None, None),
    ]


def test_lines_find_product_and_supplier_with_one_join(spark, small, loaded):
    dims = Warehouse(spark, loaded).dimensions()
    for on_date in (False, True):
        plan = resolve_orders(small, "2021-01-01", "2024-12-31", dims, on_date=on_date)._jdf.queryExecution().executedPlan().toString()
        assert "versions_named_item" in plan
        assert not [name for name in ("versions_supp", "lookup_product", "lookup_supplier") if name in plan]


def test_a_stage_with_keys_compares_like_one_with_names(spark, small, loaded):
    wh, days = Warehouse(spark, loaded), ("2021-01-01", "2024-12-31")
    with_keys = resolve_orders(small, *days, wh.dimensions())
    assert with_keys.filter("customer_key is not null and customer_name is not null").isEmpty()
    assert rows_of(mart.reconcile(with_keys, wh)) == rows_of(mart.reconcile(staged_orders(small, *days), wh))


def test_report_of_the_stored_warehouse_equals_the_computed_one(spark, source, loaded):
    stored = jobs.order_facts_report(spark, source, "2024-10-01", loaded)
    computed = jobs.order_facts_report(spark, source, "2024-10-01")
    assert stored.dtypes == computed.dtypes
    keys = [c for c in stored.columns if c.endswith("_key") and c != "date_key"]
    assert rows_of(stored.drop(*keys)) == rows_of(computed.drop(*keys))
    assert jobs.order_facts_report(spark, "/no/source", "2024-10-01", loaded).count() == stored.count() > 0


def test_levels_of_place_and_period_add_up(spark, source, loaded):
    rows = jobs.sales_by_place_and_period(spark, source, loaded).collect()
    facts = Warehouse(spark, loaded).visible_facts()
    measures = ("fact_rows", "quantity", "total_before_tax", "total_after_tax")
    sums: dict[tuple, dict] = {}
    for row in rows:
        period = (row.period_level, row.year, row.quarter, row.month)
        at = sums.setdefault(period, {}).setdefault(row.place_level, dict.fromkeys(measures, 0))
        for name in measures:
            at[name] += row[name]
    assert all(len(places) == 4 and len({repr(own) for own in places.values()}) == 1 for places in sums.values())
    total = next(row for row in rows if (row.place_level, row.period_level) == ("all", "all"))
    assert total.fact_rows == facts.count()
    assert total.customers == mart.named_facts(Warehouse(spark, loaded)).select("customer_name").distinct().count()
    place = ("place_level", "country_name", "state_prov_name", "city_name")
    keys = [tuple(row[c] for c in (*place, "period_level", "year", "quarter", "month")) for row in rows]
    assert len(set(keys)) == len(keys)
    month = mart.named_facts(Warehouse(spark, loaded)).filter("date_key between 20230301 and 20230331")
    want = {
        tuple(row[:3]): tuple(row[3:]) for row in month.groupBy("country_name", "state_prov_name", "city_name")
        .agg(F.countDistinct("customer_name"), F.sum("quantity"), F.sum("total_after_tax")).collect()
    }
    got = {
        (row.country_name, row.state_prov_name, row.city_name): (row.customers, row.quantity, row.total_after_tax)
        for row in rows if (row.place_level, row.period_level, row.year, row.month) == ("city", "month", 2023, 3)
    }
    assert got == want


def test_levels_are_shuffled_once_after_customers_are_counted(spark, source, loaded):
    plan = jobs.sales_by_place_and_period(spark, source, loaded)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(place_level") == 1


def test_missing_rows_are_the_rejected_ones(spark, source, loaded):
    rows = jobs.reconcile_warehouse(spark, source, target=loaded).collect()
    rejected = Warehouse(spark, loaded).rejects().filter("reason != 'no_line'").count()
    by_dimension: dict[str, int] = {}
    for row in rows:
        assert row.missing_rows == row.staged_rows - row.loaded_rows >= 0
        assert row.missing_total == row.staged_total - row.loaded_total
        by_dimension[row.dimension] = by_dimension.get(row.dimension, 0) + row.missing_rows
    assert by_dimension == dict.fromkeys(["customers", "cities", "products", "salespeople", "suppliers"], rejected)
    assert rejected > 0


def test_date_dimension_covers_the_order_history_once(spark, source, scratch_dir):
    days = jobs.dim_date(spark, source, scratch_dir)
    first, last = spark.read.parquet(f"{source}/sales_orders.parquet").agg(F.min("order_date"), F.max("order_date")).first()
    assert days.count() == days.select("date_value").distinct().count() == (last - first).days + 1
    leap = days.filter("date_key = 20240229").first()
    assert tuple(leap) == (20240229, dt.date(2024, 2, 29), 2024, 2, 29, 1, dt.date(2024, 2, 1), dt.date(2024, 2, 29),
                           "February", "Thursday")
    assert jobs.dim_date(spark, source, scratch_dir).count() == days.count()


@pytest.mark.parametrize("spec", [dm.PRODUCTS, dm.SUPPLIERS, dm.CITIES, dm.SALESPEOPLE], ids=lambda spec: spec.name)
def test_history_in_one_pass_equals_run_by_run(spark, small, scratch_dir, spec):
    dates = [dt.date(2021, 1, 1), dt.date(2023, 1, 1), dt.date(2024, 12, 31)]
    runs = dm.run_dimension(small, spec, dates, SnapshotStore(spark, scratch_dir)).dimension
    once = dm.dimension_history(small, spec, spark.createDataFrame([(d,) for d in dates], "run_date date"))
    assert rows_of(once.drop(spec.key).select(*runs.drop(spec.key).columns)) == rows_of(runs.drop(spec.key))


def test_refreshes_leave_loaded_facts_as_they_are(spark, scratch_dir):
    source = data_dir("sf0.01")
    dates = ["2021-12-31", "2022-12-31", "2023-12-31"]
    before = rows_of(jobs.refresh_running_warehouse(spark, source, dates[:2], scratch_dir))
    after = jobs.refresh_running_warehouse(spark, source, dates, scratch_dir)
    versions = ["date_key", "customer_name", "customer_category_name", "customer_start_date", "product_colour",
                "product_start_date", "supplier_start_date", "quantity", "total_after_tax"]
    kept = after.filter("date_key <= 20221231")
    at = [after.columns.index(c) for c in versions]
    assert rows_of(kept.select(*versions)) == sorted((tuple(row[k] for k in at) for row in before), key=repr)
    # Customers whose category changed keep the old one on old facts, and have the new one on later facts.
    categories = after.groupBy("customer_name").agg(F.countDistinct("customer_category_name").alias("n"))
    assert categories.filter("n > 1").count() > 0
    assert after.filter("customer_start_date > to_date(cast(date_key as string), 'yyyyMMdd')").count() < after.count()
    again = jobs.refresh_running_warehouse(spark, source, dates[-1:], scratch_dir)
    assert rows_of(again) == rows_of(after)


def test_an_empty_extract_leaves_its_dimension_as_it_was(spark, source, scratch_dir):
    # The small source has no suppliers before 2023.
    assert jobs.refresh_running_warehouse(spark, source, ["2021-12-31"], scratch_dir).isEmpty()
    wh = Warehouse(spark, scratch_dir)
    assert wh.dimension("dim_suppliers").isEmpty() and not wh.dimension("dim_customers").isEmpty()
    assert {row.reason for row in wh.rejects().select("reason").distinct().collect()} >= {"supplier"}


def test_backfilled_facts_name_the_versions_of_their_day(spark, source, small, scratch_dir):
    facts = jobs.backfill_warehouse(spark, source, scratch_dir)
    wh = Warehouse(spark, scratch_dir)
    stage = staged_orders(small, "2021-01-01", "2024-12-31")
    assert facts.count() + wh.rejects().count() == stage.count()
    day = F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")
    for member in ("customer", "product", "supplier"):
        assert facts.filter(F.col(f"{member}_start_date") > day).isEmpty()
    history = wh.dimension("dim_customers").select("customer_name", "customer_category_name", "start_date", "end_date")
    in_force = (F.col("start_date") <= day) & (F.col("end_date").isNull() | (F.col("end_date") >= day))
    named = facts.select("date_key", "customer_name", F.col("customer_category_name").alias("named"))
    found = named.join(history, "customer_name").filter(in_force)
    assert found.count() == facts.count()
    assert found.filter(~F.col("named").eqNullSafe(F.col("customer_category_name"))).isEmpty()
    # Members that were closed later have facts too, unlike in a load with current members.
    assert facts.count() > jobs.build_order_facts(spark, source).count()
    with pytest.raises(ValueError):
        jobs.backfill_warehouse(spark, source, scratch_dir)
