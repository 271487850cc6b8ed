"""Data-quality jobs over the source schema: each declared rule as a check, and an audit.

The declared rules are data (the ``*_RULES`` tables below); the checks are
the generic operators of ``starloom.operators.quality``. The audit runs
every rule in one Spark job (a union of the checks aggregated once) and
reports a count for every rule, zeros included.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators import quality as q
from starloom.session import enough_tasks
from starloom.sources.sinks import materialise
from starloom.sources.snapshots import snapshot_as_of
from starloom.sources.tables import Sources

RUN_DATE = dt.date(2024, 12, 31)

# Required columns: (table, column, row id column).
NOT_NULL_RULES = (
    ("departments", "department_desc", "department_id"),
    ("employees", "department_id", "employee_id"),
    ("sales_orders", "salesperson_person_id", "order_id"),
    ("order_lines", "unit_price", "order_line_id"),
)
# Primary keys: (table, key columns).
PRIMARY_KEY_RULES = (
    ("sales_orders", ("order_id",)),
    ("employees", ("employee_id",)),
    ("order_lines", ("order_line_id", "last_edited_when")),
    ("customer_accounts", ("customer_id", "valid_from")),
)
# Alternate keys among current members: (table, column, member id, copy key).
UNIQUE_RULES = (
    ("customer_accounts", "customer_name", "customer_id", ("customer_id", "valid_from")),
    ("people", "logon_name", "person_id", ("person_id", "valid_from")),
)
# References: (child table, column, child row id, parent table, parent key).
FOREIGN_KEY_RULES = (
    ("order_lines", "order_id", "order_line_id", "sales_orders", "order_id"),
    ("order_lines", "stock_item_id", "order_line_id", "stock_items", "stock_item_id"),
    ("sales_orders", "customer_id", "order_id", "customer_accounts", "customer_id"),
    ("customer_accounts", "delivery_city_id", "customer_id", "cities", "city_id"),
    ("customer_accounts", "postal_city_id", "customer_id", "cities", "city_id"),
    ("cities", "state_province_id", "city_id", "state_provinces", "state_province_id"),
    ("employees", "department_id", "employee_id", "departments", "department_id"),
    ("employees", "manager_employee_id", "employee_id", "employees", "employee_id"),
)
# Checks: (table, rule text, SQL predicate, row id column); the run date is a parameter.
PREDICATE_RULES = (
    ("employees", "employees.salary >= 0", "salary >= 0", "employee_id"),
    ("employees", "employees.commission_bonus >= 0", "commission_bonus >= 0", "employee_id"),
    ("onboarding_requests", "onboarding_requests.salary >= 0", "salary >= 0", "request_seq"),
    ("order_lines", "order_lines.quantity > 0", "quantity > 0", "order_line_id"),
    ("order_lines", "order_lines.picked_quantity <= quantity", "picked_quantity <= quantity", "order_line_id"),
    ("employees", "employees.hire_date <= run date", "hire_date <= DATE'{run_date}'", "employee_id"),
)
# Declared lengths: (table, column, characters, row id column).
LENGTH_RULES = (
    ("customer_accounts", "customer_name", 100, "customer_id"),
    ("supplier_accounts", "website_url", 50, "supplier_id"),
    ("employees", "file_folder", 256, "employee_id"),
    ("departments", "department_desc", 150, "department_id"),
)


def not_null_violations(src: Sources) -> DataFrame:
    return q.union_all(
        [q.check_not_null(src.table(t), t, c, rid) for t, c, rid in NOT_NULL_RULES]
    )


def primary_key_violations(src: Sources) -> DataFrame:
    return q.union_all([q.check_primary_key(src.table(t), t, list(k)) for t, k in PRIMARY_KEY_RULES])


def unique_violations(src: Sources, run_date: dt.date = RUN_DATE) -> DataFrame:
    parts = []
    for t, c, member, copy_key in UNIQUE_RULES:
        current = snapshot_as_of(src.table(t), run_date, list(copy_key))
        parts.append(q.check_unique(current, t, c, member))
    return q.union_all(parts)


def foreign_key_violations(src: Sources) -> DataFrame:
    return q.union_all(
        [
            q.check_foreign_key(src.table(t), t, c, rid, src.table(pt), pk)
            for t, c, rid, pt, pk in FOREIGN_KEY_RULES
        ]
    )


def predicate_violations(src: Sources, run_date: dt.date = RUN_DATE) -> DataFrame:
    return q.union_all(
        [
            q.check_predicate(src.table(t), t, rule, F.expr(sql.format(run_date=run_date)), rid)
            for t, rule, sql, rid in PREDICATE_RULES
        ]
    )


def length_violations(src: Sources) -> DataFrame:
    return q.union_all(
        [q.check_max_length(src.table(t), t, c, n, rid) for t, c, n, rid in LENGTH_RULES]
    )


def declared_rules() -> list[tuple[str, str]]:
    """Every (table, rule) the audit reports, in declaration order."""
    rules = [(t, f"not_null:{c}") for t, c, _ in NOT_NULL_RULES]
    rules += [(t, "primary_key") for t, _ in PRIMARY_KEY_RULES]
    rules += [(t, f"unique:{c}") for t, c, _, _ in UNIQUE_RULES]
    rules += [(t, f"fk:{c}") for t, c, _, _, _ in FOREIGN_KEY_RULES]
    rules += [(t, rule) for t, rule, _, _ in PREDICATE_RULES]
    rules += [(t, f"max_length:{c}") for t, c, _, _ in LENGTH_RULES]
    return rules


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return not_null_violations(Sources(spark, source_dir))


def check_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return primary_key_violations(Sources(spark, source_dir))


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return unique_violations(Sources(spark, source_dir))


def check_foreign_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return foreign_key_violations(Sources(spark, source_dir))


def check_predicate(spark: SparkSession, source_dir: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    return predicate_violations(Sources(spark, source_dir), run_date)


def audit_source_schema(spark: SparkSession, source_dir: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """One violation count per table and declared rule, zeros included, in one job."""
    src = Sources(spark, source_dir)
    found = q.union_all(
        [
            not_null_violations(src),
            primary_key_violations(src),
            unique_violations(src, run_date),
            foreign_key_violations(src),
            predicate_violations(src, run_date),
            length_violations(src),
        ]
    ).groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("violations"))
    # Counted here, so that each task's share of a join stays the same however many order lines there are.
    with enough_tasks(src.order_lines):
        found = materialise(found, "violations")
    listed = spark.createDataFrame(declared_rules(), "table_name string, rule string").dropDuplicates()
    return listed.join(found, ["table_name", "rule"], "left").select(
        "table_name", "rule", F.coalesce("violations", F.lit(0)).cast("long").alias("violations")
    )
