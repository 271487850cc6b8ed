"""Snapshots of versioned masters and latest versions of re-delivered rows.

A versioned master holds one row per member and version with a validity
interval ``[valid_from, valid_to)``. Two ways of reading it are needed:

* ``snapshot_as_of``: every row valid at the end of a run date, for extracts.
* ``version_intervals`` + ``as_of``: each fact-side row joined to the one
  version that was valid on its own date. This is an equi-join on the member
  id with a range condition, so it shuffles by id and never compares all
  versions with all rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def day_after(value: dt.date | str) -> Column:
    """Midnight of the following day, as a timestamp without zone."""
    return F.lit(as_date(value) + dt.timedelta(days=1)).cast("timestamp_ntz")


def snapshot_as_of(versions: DataFrame, run_date: dt.date | str, key: list[str]) -> DataFrame:
    """Rows valid at the end of ``run_date``; copies (rows equal in ``key``) count once.

    Valid means ``valid_from`` before the next midnight and ``valid_to`` NULL or
    at least that midnight. Both bounds are plain comparisons with a literal,
    so they reach the Parquet scan as pushed filters.
    """
    edge = day_after(run_date)
    current = (F.col("valid_from") < edge) & (
        F.col("valid_to").isNull() | (F.col("valid_to") >= edge)
    )
    return versions.filter(current).dropDuplicates(key)


def version_intervals(versions: DataFrame, member_id: str) -> DataFrame:
    """When each version of a member is the one that counts: in force, with the latest start.

    A member's time is cut wherever one of its versions starts or ends. Each
    piece belongs to the version in force that started last, so an earlier
    version counts again once a later one within it has ended. Returns the
    versions with ``valid_from`` and ``valid_until`` of these pieces; they never
    overlap, so an as-of join finds at most one. Copies (same id and start)
    count once. Write the result before joining many rows to it: Spark does not
    split a hot member's rows while this stands below the join.
    """
    once = versions.dropDuplicates([member_id, "valid_from"]).withColumn("_start", F.col("valid_from"))
    cuts = once.select(F.col(member_id).alias("_member"), F.col("valid_from").alias("_cut")).union(
        once.filter("valid_to is not null").select(member_id, "valid_to")
    ).distinct()
    following = F.lead("_cut").over(Window.partitionBy("_member").orderBy("_cut"))
    pieces = cuts.withColumn("_next", following)
    inside = (
        (F.col(member_id) == F.col("_member")) & (F.col("_start") <= F.col("_cut"))
        & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("_cut")))
    )
    latest = F.row_number().over(Window.partitionBy("_member", "_cut").orderBy(F.desc("_start")))
    return (
        once.join(pieces, inside).withColumn("_rank", latest).filter("_rank = 1")
        .withColumns({"valid_from": F.col("_cut"), "valid_until": F.col("_next")})
        .drop("_member", "_cut", "_next", "_start", "_rank")
    )


def _with_gaps(periods: DataFrame, member: list[str]) -> DataFrame:
    """``periods`` and a row for each time that a member has none; its other columns are NULL."""
    in_order = Window.partitionBy(*member).orderBy("valid_from")
    placed = periods.withColumns({
        "_before": F.lag("valid_until").over(in_order), "_next": F.lead("valid_from").over(in_order),
        "_first": F.row_number().over(in_order) == 1,
    })
    earlier = placed.filter("_first or _before < valid_from").select(
        *member, F.col("_before").alias("valid_from"), F.col("valid_from").alias("valid_until")
    )
    later = placed.filter("_next is null and valid_until is not null").select(
        *member, F.col("valid_until").alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_until")
    )
    return periods.unionByName(earlier.unionByName(later), allowMissingColumns=True)


def join_over_time(rows: DataFrame, periods: DataFrame, same: dict[str, str]) -> DataFrame:
    """Left-join ``rows`` to the ``periods`` of their member, cut wherever another period counts.

    Both have a time from ``valid_from`` to ``valid_until`` (NULL: no end), and
    ``same`` maps columns of ``rows`` to those that name a member in ``periods``.
    A member's periods must not overlap. A row keeps its time as a whole: in
    parts without a period the columns of ``periods`` are NULL.
    """
    whole = _with_gaps(periods.filter("valid_from is not null"), list(same.values())).withColumnsRenamed(
        {"valid_from": "_from", "valid_until": "_until"}
    )
    meets = (
        (F.col("_from").isNull() | F.col("valid_until").isNull() | (F.col("_from") < F.col("valid_until")))
        & (F.col("_until").isNull() | (F.col("_until") > F.col("valid_from")))
    )
    for own, other in same.items():
        meets = meets & (rows[own] == whole[other])
    return rows.join(whole, meets, "left").withColumns({
        "valid_from": F.greatest("valid_from", "_from"), "valid_until": F.least("valid_until", "_until"),
    }).drop("_from", "_until", *(whole[c] for c in same.values()))


def valid_on(day: Column, valid_from: Column, valid_until: Column) -> Column:
    """The version is valid at the end of ``day`` (a date column)."""
    edge = F.date_add(day, 1).cast("timestamp_ntz")
    return (valid_from < edge) & (valid_until.isNull() | (valid_until >= edge))


def latest_versions(rows: DataFrame, key: str, version_col: str) -> DataFrame:
    """Keep the row with the greatest ``version_col`` per ``key``.

    Written as ``row_number() = 1`` so Spark inserts a per-partition group
    limit before the shuffle and only one candidate per key and map task
    crosses the network.
    """
    ranked = Window.partitionBy(key).orderBy(F.col(version_col).desc())
    return rows.withColumn("_version_rank", F.row_number().over(ranked)).filter(
        F.col("_version_rank") == 1
    ).drop("_version_rank")


def latest_order_lines(order_lines: DataFrame) -> DataFrame:
    """Order lines reduced to their latest version per ``order_line_id``.

    Exact re-deliveries and superseded corrections disappear; rows equal in
    id and ``last_edited_when`` are copies, so which copy survives is moot.
    """
    return latest_versions(order_lines, "order_line_id", "last_edited_when")
