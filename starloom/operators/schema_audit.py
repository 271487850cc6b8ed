"""Declared table schemas applied to data: keys, uniqueness, references, checks, defaults.

A ``TableSpec`` states what a relational schema would enforce on write. The
audit evaluates every rule of every table as a query and reports one
violation count per (table, rule), zeros included; ``apply_defaults`` fills
omitted columns the way an ``INSERT`` with a column list would.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators import quality as q


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    kind: str
    not_null: bool = False
    max_length: int | None = None
    # Blank-padded fixed-width text: shorter values are padded, longer ones violate.
    fixed_width: bool = False
    # SQL expression used when the column is omitted; ``{run_date}`` is the load date.
    default: str | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    key: str
    columns: tuple[ColumnSpec, ...]
    unique: tuple[str, ...] = field(default=())
    references: tuple[tuple[str, str, str], ...] = field(default=())  # (column, parent, parent key)
    checks: tuple[tuple[str, str], ...] = field(default=())  # (rule text, SQL predicate)


def apply_defaults(rows: DataFrame, spec: TableSpec, run_date: dt.date) -> DataFrame:
    """Add omitted columns with their defaults (NULL without one); given NULLs stay NULL."""
    present = set(rows.columns)
    filled = {}
    for c in spec.columns:
        if c.name not in present:
            value = F.expr(c.default.format(run_date=run_date)) if c.default else F.lit(None)
            filled[c.name] = value.cast(c.kind)
    out = rows.withColumns(filled) if filled else rows
    return out.select(spec.key, *[c.name for c in spec.columns])


def table_rules(spec: TableSpec) -> list[str]:
    rules = ["primary_key"]
    rules += [f"not_null:{c.name}" for c in spec.columns if c.not_null]
    rules += [f"max_length:{c.name}" for c in spec.columns if c.max_length]
    rules += [f"unique:{u}" for u in spec.unique]
    rules += [f"fk:{c}" for c, _, _ in spec.references]
    rules += [rule for rule, _ in spec.checks]
    return rules


def table_violations(
    tables: dict[str, DataFrame], spec: TableSpec, run_date: dt.date
) -> DataFrame:
    """All violating rows of one table, shaped ``(table_name, rule, row_id, detail)``."""
    df = tables[spec.name]
    parts = [q.check_primary_key(df, spec.name, [spec.key])]
    for c in spec.columns:
        if c.not_null:
            parts.append(q.check_not_null(df, spec.name, c.name, spec.key))
        if c.max_length:
            parts.append(q.check_max_length(df, spec.name, c.name, c.max_length, spec.key))
    for u in spec.unique:
        # A relational UNIQUE rule counts two NULLs as a repeat.
        counted = df.groupBy(u).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
        parts.append(
            df.join(counted.select(u), df[u].eqNullSafe(counted[u]), "left_semi").select(
                F.lit(spec.name).alias("table_name"), F.lit(f"unique:{u}").alias("rule"),
                F.col(spec.key).cast("string").alias("row_id"), F.col(u).cast("string").alias("detail"),
            )
        )
    for column, parent, parent_key in spec.references:
        parts.append(
            q.check_foreign_key(df, spec.name, column, spec.key, tables[parent], parent_key)
        )
    for rule, sql in spec.checks:
        parts.append(
            q.check_predicate(df, spec.name, rule, F.expr(sql.format(run_date=run_date)), spec.key)
        )
    return q.union_all(parts)


def audit_tables(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    schema: Sequence[TableSpec],
    run_date: dt.date,
) -> DataFrame:
    """One violation count per (table, rule) of ``schema``, in one Spark job."""
    found = q.union_all([table_violations(tables, spec, run_date) for spec in schema]).groupBy(
        "table_name", "rule"
    ).agg(F.count(F.lit(1)).alias("violations"))
    listed = spark.createDataFrame(
        [(spec.name, rule) for spec in schema for rule in table_rules(spec)],
        "table_name string, rule string",
    )
    return listed.join(found, ["table_name", "rule"], "left").select(
        "table_name", "rule", F.coalesce("violations", F.lit(0)).cast("long").alias("violations")
    )
