"""Data-quality checks: declared constraints evaluated as queries.

Parquet enforces no key, reference or check constraint, so each rule
becomes a query that returns the violating rows in one shape,
``(table_name, rule, row_id, detail)``, ready to count, fail a load or
quarantine. Checks aggregate with map-side combining (keys) or join on the
referenced key (references); none collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.session import tasks_for

VIOLATION_COLUMNS = ["table_name", "rule", "row_id", "detail"]


def _text(c: Column) -> Column:
    return c.cast("string")


def _shape(df: DataFrame, table: str, rule: str, row_id: Column, detail: Column) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"),
        F.lit(rule).alias("rule"),
        _text(row_id).alias("row_id"),
        _text(detail).alias("detail"),
    )


def check_not_null(df: DataFrame, table: str, column: str, row_id: str) -> DataFrame:
    """One row per row whose ``column`` is NULL (repeats kept)."""
    return _shape(
        df.filter(F.col(column).isNull()), table, f"not_null:{column}", F.col(row_id),
        F.lit(None).cast("string"),
    )


def key_text(cols: Sequence[str]) -> Column:
    """Key parts as text joined by ``|`` (a NULL part as an empty string)."""
    return F.concat_ws("|", *[F.coalesce(_text(F.col(c)), F.lit("")) for c in cols])


def check_primary_key(df: DataFrame, table: str, key: Sequence[str]) -> DataFrame:
    """One row per key value held by more than one row, or with a NULL part.

    Most keys occur once, so counting before the shuffle would only hold them all in
    memory. The rows are dealt by key instead, over as many tasks as their number needs.
    """
    null_part = F.lit(False)
    for c in key:
        null_part = null_part | F.col(c).isNull()
    counted = df.select(*key).repartition(tasks_for(df), *key).groupBy(*key).agg(F.count(F.lit(1)).alias("_rows"))
    bad = counted.filter((F.col("_rows") > 1) | null_part)
    return _shape(bad, table, "primary_key", key_text(key), F.col("_rows"))


def check_unique(df: DataFrame, table: str, column: str, member_id: str) -> DataFrame:
    """One row per value carried by two or more distinct members; two NULLs repeat too."""
    carriers = df.groupBy(column).agg(F.countDistinct(member_id).alias("_ids"))
    return _shape(
        carriers.filter(F.col("_ids") > 1), table, f"unique:{column}", F.col(column), F.col("_ids")
    )


def check_foreign_key(
    child: DataFrame, table: str, column: str, row_id: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """One row per child row whose non-NULL ``column`` matches no parent key."""
    # Not made distinct: an aggregate here would keep Spark from splitting a skewed join.
    keys = parent.select(F.col(parent_key).alias("_parent_key"))
    orphans = child.filter(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("_parent_key"), "left_anti"
    )
    return _shape(orphans, table, f"fk:{column}", F.col(row_id), F.col(column))


def check_predicate(df: DataFrame, table: str, rule: str, predicate: Column, row_id: str) -> DataFrame:
    """One row per row where ``predicate`` is FALSE; UNKNOWN (NULL) passes."""
    return _shape(
        df.filter(predicate == F.lit(False)), table, rule, F.col(row_id), F.lit(None).cast("string")
    )


def check_max_length(df: DataFrame, table: str, column: str, limit: int, row_id: str) -> DataFrame:
    """One row per row whose ``column`` exceeds ``limit`` characters."""
    return _shape(
        df.filter(F.length(column) > limit), table, f"max_length:{column}", F.col(row_id),
        F.length(column),
    )


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
