"""Tables loaded under a declared schema: parents first, bad rows set aside with their reasons.

A relational database would refuse such rows one by one. Here each table is
checked as a whole: values are cast to the declared types, and a row stays out
if it breaks a rule or refers to a row that was not loaded itself.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.schema_audit import ColumnSpec, TableSpec, apply_defaults
from starloom.sources.sinks import materialise

REASONS = "reasons"
_ROW = "_row"


def load_order(schema: Sequence[TableSpec]) -> list[TableSpec]:
    """The tables, each after those that it refers to."""
    specs = {spec.name: spec for spec in schema}
    parents = {spec.name: {parent for _, parent, _ in spec.references} - {spec.name} for spec in schema}
    return [specs[name] for name in TopologicalSorter(parents).static_order()]


def _reason(broken: Column, rule: str) -> Column:
    return F.when(broken, F.lit(rule))


def _stored(column: ColumnSpec) -> Column:
    """The value as declared; fixed-width text is filled up with blanks."""
    value = F.col(column.name).try_cast(column.kind)
    if column.fixed_width:
        return F.when(F.length(value) < column.max_length, F.rpad(value, column.max_length, " ")).otherwise(value)
    return value


def _typed(rows: DataFrame, spec: TableSpec, run_date: dt.date) -> DataFrame:
    """Rows of declared types, with the rules that each breaks by itself."""
    given = apply_defaults(rows, spec, run_date)
    columns = [ColumnSpec(spec.key, "bigint", True), *spec.columns]
    lost = [_reason(F.col(c.name).isNotNull() & F.col(c.name).try_cast(c.kind).isNull(), f"type:{c.name}") for c in columns]
    typed = given.select(*[_stored(c).alias(c.name) for c in columns], F.array_compact(F.array(*lost)).alias(REASONS))
    broken = [_reason(F.col(c.name).isNull(), f"not_null:{c.name}") for c in columns if c.not_null]
    broken += [_reason(F.length(c.name) > c.max_length, f"max_length:{c.name}") for c in columns if c.max_length]
    broken += [_reason(~F.expr(sql.format(run_date=run_date)), rule) for rule, sql in spec.checks]
    return typed.withColumn(REASONS, F.concat(REASONS, F.array_compact(F.array(*broken))))


def _first_of_each(rows: DataFrame, column: str, rule: str) -> DataFrame:
    """Of the rows still good, keep one for each value of ``column``; the others repeat it.

    The choice depends on the rows' values only. It is joined by row number, so
    a value that many rows hold is no hot key.
    """
    values = [c for c in rows.columns if c not in (REASONS, _ROW)]
    good = rows.filter(F.size(REASONS) == 0)
    kept = good.groupBy(column).agg(F.min(F.struct(F.xxhash64(*values).alias("hash"), _ROW)).alias("kept"))
    kept = kept.select(F.col(f"kept.{_ROW}").alias(_ROW), F.lit(True).alias("_kept"))
    repeats = (F.size(REASONS) == 0) & F.col("_kept").isNull()
    return (
        rows.join(kept, _ROW, "left")
        .withColumn(REASONS, F.when(repeats, F.array(F.lit(rule))).otherwise(F.col(REASONS))).drop("_kept")
    )


def load_tables(
    tables: dict[str, DataFrame], schema: Sequence[TableSpec], target: str, run_date: dt.date
) -> dict[str, DataFrame]:
    """Write ``tables`` under ``target``, and return them with the ``reasons`` why a row stayed out.

    Each table has a folder of its name. Loaded rows lie under
    ``rejected=false``, others under ``rejected=true``. Omitted columns get
    their defaults; further columns are left out. A row is rejected for every
    type, NULL, length or check that it breaks and every parent that was not
    loaded; of otherwise good rows with the same key or unique value one is kept.
    Tables that exist already under ``target`` raise an error.
    """
    loaded: dict[str, DataFrame] = {}
    for spec in load_order(schema):
        # Written, so that row numbers stay the same if a task runs again.
        rows = materialise(
            _typed(tables[spec.name], spec, run_date).withColumn(_ROW, F.monotonically_increasing_id()), f"typed-{spec.name}"
        )
        for column, parent, parent_key in spec.references:
            keys = loaded[parent].filter(~F.col("rejected")).select(F.col(parent_key).alias("_parent"))
            orphan = _reason(F.col(column).isNotNull() & F.col("_parent").isNull(), f"fk:{column}")
            rows = rows.join(keys, F.col(column) == F.col("_parent"), "left").withColumn(
                REASONS, F.concat(REASONS, F.array_compact(F.array(orphan)))
            ).drop("_parent")
        for column, rule in [(spec.key, "primary_key"), *((u, f"unique:{u}") for u in spec.unique)]:
            rows = _first_of_each(rows, column, rule)
        path = f"{target.rstrip('/')}/{spec.name}"
        rows = rows.drop(_ROW).withColumn("rejected", F.size(REASONS) > 0)
        rows.write.partitionBy("rejected").parquet(path)
        loaded[spec.name] = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return loaded
