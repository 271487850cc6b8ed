"""The star report and the fact build against their reference SQL."""

from __future__ import annotations

from conftest import assert_same_rows, data_dir

from starloom.plans.warehouse import reference_sql, report
from starloom.plans.warehouse.dimensions import first_load_all
from starloom.plans.warehouse.extract import staged_orders
from starloom.plans.warehouse.facts import build_order_facts


def test_order_facts_report_matches_reference(small):
    result = report.order_facts_report(small)
    assert len(result.columns) == 33
    assert_same_rows(result, data_dir("sf0.001"), reference_sql.ORDER_FACTS_REPORT)


def test_wide_rows_of_the_report_are_shuffled_once(spark, small):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        plan = report.order_facts_report(small)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    scans = [line for line in plan.splitlines() if "FileScan" in line and "website_url" in line]
    assert len(scans) == 1 and plan.count("Exchange hashpartitioning(_row#") == 3


def test_facts_and_rejects_partition_the_stage(small):
    stage = staged_orders(small, "2021-01-01", "2024-12-31")
    built = build_order_facts(stage, first_load_all(small, "2024-12-31"))
    assert built.facts.count() + built.rejects.count() == stage.count()
    assert_same_rows(built.facts, data_dir("sf0.001"), reference_sql.BUILD_ORDER_FACTS)
    assert_same_rows(built.rejects, data_dir("sf0.001"), reference_sql.ORDER_FACT_REJECTS)


def test_approximate_category_rank_is_within_one_hundredth(spark):
    from conftest import duck

    from starloom.plans.orders import approx_category_rank

    folder = data_dir("sf0.001")
    exact_sql = f"""
        WITH r AS ({reference_sql.ORDER_FACTS_REPORT}),
        pairs AS (SELECT DISTINCT customer_category_name, total_after_tax FROM r)
        SELECT p.customer_category_name, p.total_after_tax,
               (SELECT count(*) FROM r WHERE r.customer_category_name IS NOT DISTINCT FROM
                    p.customer_category_name AND r.total_after_tax < p.total_after_tax)
               / (SELECT count(*) FROM r WHERE r.customer_category_name IS NOT DISTINCT FROM
                    p.customer_category_name) AS pct
        FROM pairs p"""
    exact = {(c, str(t)): p for c, t, p in duck(folder).execute(exact_sql).fetchall()}
    approx = {(r[0], str(r[1])): r[2] for r in approx_category_rank(spark, folder).collect()}
    assert set(approx) == set(exact)
    worst = max(abs(approx[k] - exact[k]) for k in exact)
    assert worst <= 0.01, worst
