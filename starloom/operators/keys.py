"""Surrogate keys: increasing, gap-free, assigned in a stated order, computed in parallel.

A global ``row_number()`` without a partition runs on one task. Here the new
members are range partitioned and numbered per partition plus the row count
of the partitions before, which yields the same numbers as the global
ordered numbering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.windows import _PID, _sort_orders
from starloom.sources.sinks import materialise


def max_key(df: DataFrame | None, key: str) -> int:
    """The largest existing key, or 0 for an empty or missing table (one scalar)."""
    if df is None:
        return 0
    value = df.agg(F.max(key)).collect()[0][0]
    return int(value) if value is not None else 0


def assign_keys(
    members: DataFrame,
    order_by: Sequence[str],
    key: str,
    start_after: int = 0,
    ascending: bool | Sequence[bool] = True,
) -> DataFrame:
    """Number ``members`` ``start_after + 1, + 2, ...`` in ``order_by`` order.

    ``order_by`` must identify a row (members with equal order values would
    get numbers in arbitrary order). Comparisons are binary, so string keys
    sort by code point, and NULLs sort first. The members are range
    partitioned on the order and written once; each partition then numbers
    its rows and adds the count of all earlier partitions (a table with one
    row per partition, so broadcasting it is safe).
    """
    spark = members.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    orders = _sort_orders(order_by, ascending)
    ranged = materialise(
        members.repartitionByRange(n, *orders).withColumn(_PID, F.spark_partition_id()), "keys"
    )
    offsets = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_rows")).select(
        _PID,
        F.coalesce(
            F.sum("_rows").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    position = F.row_number().over(Window.partitionBy(_PID).orderBy(*orders))
    return (
        ranged.join(F.broadcast(offsets), _PID, "inner")
        .withColumn(key, (F.lit(start_after) + F.col("_offset") + position).cast("long"))
        .drop(_PID, "_offset")
    )


def key_mapping(
    existing: DataFrame,
    incoming: DataFrame,
    natural_key: str,
    key: str,
) -> DataFrame:
    """Keep the keys of existing members and give new members the next keys.

    ``existing`` holds ``(natural_key, key)``; ``incoming`` holds natural keys.
    New members are incoming values absent from ``existing`` (exact match,
    NULL excluded), numbered after the existing maximum in ascending order.
    Returns one row per member of both.
    """
    known = existing.select(natural_key, key)
    fresh = (
        incoming.select(natural_key)
        .filter(F.col(natural_key).isNotNull())
        .distinct()
        .join(known.select(natural_key), natural_key, "left_anti")
    )
    keyed = assign_keys(fresh, [natural_key], key, start_after=max_key(known, key))
    return known.unionByName(keyed)
