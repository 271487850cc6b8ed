"""Every query with a reference SQL statement returns the same rows as that statement."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, data_dir

from starloom.plans import orders, organisation, quality
from starloom.plans import orders_reference_sql as orders_sql
from starloom.plans import organisation_reference_sql as organisation_sql
from starloom.plans import quality_reference_sql as quality_sql
from starloom.plans.warehouse import jobs as warehouse
from starloom.plans.warehouse import reference_sql as warehouse_sql

CASES = {
    "extract_customers": (warehouse.extract_customers, warehouse_sql.EXTRACT_CUSTOMERS),
    "extract_products": (warehouse.extract_products, warehouse_sql.EXTRACT_PRODUCTS),
    "extract_salespeople": (warehouse.extract_salespeople, warehouse_sql.EXTRACT_SALESPEOPLE),
    "extract_suppliers": (warehouse.extract_suppliers, warehouse_sql.EXTRACT_SUPPLIERS),
    "extract_orders": (warehouse.extract_orders, warehouse_sql.EXTRACT_ORDERS),
    "extract_row_guard": (warehouse.extract_row_guard, warehouse_sql.EXTRACT_ROW_GUARD),
    "daily_warehouse_load": (warehouse.daily_warehouse_load, warehouse_sql.DAILY_WAREHOUSE_LOAD),
    "category_revenue_by_month": (
        warehouse.category_revenue_by_month, warehouse_sql.CATEGORY_REVENUE_BY_MONTH),
    "latest_order_lines": (orders.latest_order_lines, orders_sql.LATEST_ORDER_LINES),
    "order_line_totals": (orders.order_line_totals, orders_sql.ORDER_LINE_TOTALS),
    "orders_without_lines": (orders.orders_without_lines, orders_sql.ORDERS_WITHOUT_LINES),
    "quarantine_order_lines": (orders.quarantine_order_lines, orders_sql.QUARANTINE_ORDER_LINES),
    "delete_by_join": (orders.delete_by_join, orders_sql.DELETE_BY_JOIN),
    "upsert_by_key": (orders.upsert_by_key, orders_sql.UPSERT_BY_KEY),
    "conform_schema": (orders.conform_schema, orders_sql.CONFORM_SCHEMA),
    "approx_distinct_customers_by_day": (
        orders.approx_distinct_customers_by_day, orders_sql.DISTINCT_CUSTOMERS_BY_DAY),
    "assign_keys": (orders.assign_keys, orders_sql.ASSIGN_KEYS),
    "detect_changes": (orders.detect_changes, orders_sql.DETECT_CHANGES),
    "department_salary_ranking": (
        organisation.department_salary_ranking, organisation_sql.DEPARTMENT_SALARY_RANKING),
    "employees_above_commission": (
        organisation.employees_above_commission, organisation_sql.EMPLOYEES_ABOVE_COMMISSION),
    "lookup_employee_id": (organisation.lookup_employee_id, organisation_sql.LOOKUP_EMPLOYEE_ID),
    "lookup_department_id": (organisation.lookup_department_id, organisation_sql.LOOKUP_DEPARTMENT_ID),
    "insert_departments": (organisation.insert_departments, organisation_sql.INSERT_DEPARTMENTS),
    "apply_defaults": (organisation.apply_defaults, organisation_sql.APPLY_DEFAULTS),
    "employee_hierarchy": (organisation.employee_hierarchy, organisation_sql.EMPLOYEE_HIERARCHY),
    "employee_management_depth": (
        organisation.employee_management_depth, organisation_sql.EMPLOYEE_MANAGEMENT_DEPTH),
    "hierarchy_cycles": (organisation.hierarchy_cycles, organisation_sql.HIERARCHY_CYCLES),
    "span_of_control": (organisation.span_of_control, organisation_sql.SPAN_OF_CONTROL),
    "validated_load": (organisation.validated_load, organisation_sql.VALIDATED_LOAD),
    "check_not_null": (quality.check_not_null, quality_sql.CHECK_NOT_NULL),
    "check_primary_key": (quality.check_primary_key, quality_sql.CHECK_PRIMARY_KEY),
    "check_unique": (quality.check_unique, quality_sql.CHECK_UNIQUE),
    "check_foreign_key": (quality.check_foreign_key, quality_sql.CHECK_FOREIGN_KEY),
    "check_predicate": (quality.check_predicate, quality_sql.CHECK_PREDICATE),
    "audit_source_schema": (quality.audit_source_schema, quality_sql.AUDIT_SOURCE_SCHEMA),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, name):
    job, sql = CASES[name]
    folder = data_dir("sf0.001")
    assert_same_rows(job(spark, folder), folder, sql)


@pytest.mark.parametrize("name", ["hierarchy_cycles", "span_of_control", "quarantine_order_lines",
                                  "check_primary_key", "audit_source_schema"])
def test_query_matches_reference_sql_on_odd_rows(spark, name):
    """The small copy with NULLs, repeated rows and repeated keys."""
    job, sql = CASES[name]
    folder = data_dir("odd")
    assert_same_rows(job(spark, folder), folder, sql)
