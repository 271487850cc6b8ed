"""Ordered aggregates that stay distributed when one group is huge.

``Window.partitionBy(g).orderBy(o)`` sends each group to one task. When a
group holds a large share of the rows (one customer category, one
department, or no partition at all for a company-wide running total) that
task becomes the whole job. ``group_prefix`` computes the same prefix
aggregates in two levels instead:

1. rows are pre-aggregated to distinct ``(group, order)`` tuples (map-side
   combine),
2. the tuples are range-partitioned on ``(group, order)``, which splits a hot
   group across many partitions, and written once to the shared folder so
   partition ids stay fixed however often the plan is re-read,
3. each partition computes its local prefix, and a small table of per
   partition totals gives every partition the total of everything before it.

Rank with gaps, row numbers over a total order, and range-frame running sums
(ties share a value) are all read off the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.sources.sinks import materialise

_PID = "_range_partition"
_AGGS = {"sum": F.sum, "max": F.max}


def _sort_orders(cols: Sequence[str], ascending: bool | Sequence[bool]) -> list[Column]:
    flags = [ascending] * len(cols) if isinstance(ascending, bool) else list(ascending)
    return [F.col(c).asc() if up else F.col(c).desc() for c, up in zip(cols, flags)]


def null_safe_join_condition(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def group_prefix(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    measures: dict[str, tuple[str, Column]],
    ascending: bool | Sequence[bool] = True,
    num_partitions: int | None = None,
) -> DataFrame:
    """Prefix aggregates over the distinct ``(partition_by, order_by)`` tuples of ``df``.

    ``measures`` maps a name to ``(kind, column)`` with kind ``"sum"`` or
    ``"max"``; a row count is ``("sum", F.lit(1))``. For each distinct tuple
    the result holds ``<name>_at`` (the tuple's own aggregate) and
    ``<name>_before`` (the aggregate over tuples strictly earlier in the same
    group; 0 for sums, NULL for max when there are none).
    """
    spark = df.sparkSession
    keys = list(partition_by) + list(order_by)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    flags = [ascending] * len(order_by) if isinstance(ascending, bool) else list(ascending)
    tuples = df.groupBy(*keys).agg(
        *[_AGGS[kind](col).alias(f"{name}_at") for name, (kind, col) in measures.items()]
    )
    # Materialised once so every later read sees the same partition ids.
    ranged = materialise(
        tuples.repartitionByRange(
            n, *_sort_orders(keys, [True] * len(partition_by) + flags)
        ).withColumn(_PID, F.spark_partition_id()),
        "prefix",
    )
    local_w = (
        Window.partitionBy(_PID, *partition_by)
        .orderBy(*_sort_orders(order_by, flags))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local = ranged.select(
        "*",
        *[
            _AGGS[kind](F.col(f"{name}_at")).over(local_w).alias(f"_local_{name}")
            for name, (kind, _) in measures.items()
        ],
    )
    totals = ranged.groupBy(_PID, *partition_by).agg(
        *[_AGGS[kind](f"{name}_at").alias(f"_total_{name}") for name, (kind, _) in measures.items()]
    )
    before_w = (
        Window.partitionBy(*partition_by)
        .orderBy(_PID)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = totals.select(
        _PID,
        *[F.col(c).alias(f"_o_{c}") for c in partition_by],
        *[
            _AGGS[kind](f"_total_{name}").over(before_w).alias(f"_offset_{name}")
            for name, (kind, _) in measures.items()
        ],
    )
    cond = local[_PID] == offsets[_PID]
    for c in partition_by:
        cond = cond & local[c].eqNullSafe(offsets[f"_o_{c}"])
    joined = local.join(offsets, cond, "inner")
    out = [F.col(c) for c in keys] + [F.col(f"{name}_at") for name in measures]
    for name, (kind, _) in measures.items():
        loc, off = F.col(f"_local_{name}"), F.col(f"_offset_{name}")
        if kind == "sum":
            before = F.coalesce(off, F.lit(0)) + F.coalesce(loc, F.lit(0))
        else:
            before = F.greatest(off, loc)
        out.append(before.alias(f"{name}_before"))
    return joined.select(*out)


def rank_with_gaps(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    out: str,
    ascending: bool | Sequence[bool] = True,
) -> DataFrame:
    """``RANK() OVER (PARTITION BY p ORDER BY o)`` computed without one task per group.

    Equal order values share a rank and the next rank skips. Rows are joined
    back to their tuple null-safely, so NULL groups and NULL order values keep
    their rank.
    """
    prefix = group_prefix(
        df, partition_by, order_by, {"rows": ("sum", F.lit(1).cast("long"))}, ascending
    )
    ranks = prefix.select(
        *[F.col(c).alias(f"_k_{c}") for c in list(partition_by) + list(order_by)],
        (F.col("rows_before") + 1).cast("long").alias(out),
    )
    keys = list(partition_by) + list(order_by)
    cond = F.lit(True)
    for c in keys:
        cond = cond & df[c].eqNullSafe(ranks[f"_k_{c}"])
    return df.join(ranks, cond, "inner").drop(*[f"_k_{c}" for c in keys])


def running_sum(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    out: str,
    ascending: bool | Sequence[bool] = True,
) -> DataFrame:
    """``SUM(v) OVER (PARTITION BY p ORDER BY o)`` with the default range frame.

    Rows with equal order values (ties) get the same running total, which
    includes all of them, exactly as the SQL range frame defines it.
    """
    prefix = group_prefix(df, partition_by, order_by, {"v": ("sum", value)}, ascending)
    totals = prefix.select(
        *[F.col(c).alias(f"_k_{c}") for c in list(partition_by) + list(order_by)],
        (F.col("v_before") + F.col("v_at")).alias(out),
    )
    keys = list(partition_by) + list(order_by)
    cond = F.lit(True)
    for c in keys:
        cond = cond & df[c].eqNullSafe(totals[f"_k_{c}"])
    return df.join(totals, cond, "inner").drop(*[f"_k_{c}" for c in keys])
