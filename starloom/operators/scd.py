"""Slowly changing dimensions: Type 1 and Type 2, one run or a replay of many.

A dimension is described by a ``DimensionSpec``. Each run takes a staged
image (one extract), rejects natural keys that are NULL or staged with two
attribute sets, and merges the rest with the dimension:

* Type 1 keeps one row per natural key: matched keys keep their surrogate key
  and take the staged attributes, new keys get the next keys, and keys absent
  from the stage stay as they are.
* Type 2 versions members by run date ``R`` against the current rows (NULL
  ``end_date``): a changed member's row ends on ``R - 1`` and a new row starts
  on ``R``; an unchanged one is left alone; a staged member without a current
  row (new or returning) starts a row on ``R``; a current member missing from
  the stage ends on ``R - 1``. Ended rows never change.

Attribute comparison is null-safe and exact (case and trailing blanks count).
``scd2_replay`` computes the result of many Type 2 runs in one pass for
backfills, without looping over run dates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.keys import assign_keys, max_key
from starloom.sources.snapshots import as_date


@dataclass(frozen=True)
class DimensionSpec:
    """How one dimension is keyed and what it tracks."""

    name: str
    key: str
    natural_key: tuple[str, ...]
    attributes: tuple[str, ...]
    # Natural-key parts whose NULL rejects a staged row.
    required: tuple[str, ...] = field(default=())
    # Type 1 cities and salespeople match composite keys null-safely.
    null_safe: bool = True

    @property
    def columns(self) -> list[str]:
        return list(self.natural_key) + list(self.attributes)


def _same(left: DataFrame, right: DataFrame, cols: Sequence[str], null_safe: bool) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & (left[c].eqNullSafe(right[c]) if null_safe else left[c] == right[c])
    return cond


def attributes_differ(cols: Sequence[str], left: str, right: str) -> Column:
    """Any tracked attribute differs, NULL versus a value counting as a difference."""
    differ = F.lit(False)
    for c in cols:
        differ = differ | ~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return differ


def split_stage(stage: DataFrame, spec: DimensionSpec) -> tuple[DataFrame, DataFrame]:
    """Split a staged image into accepted rows (one per natural key) and rejects.

    Exact repeated rows count once. A natural key staged with two attribute
    sets is rejected as ``conflicting_attributes``; a NULL required part as
    ``null_key``. Rejected rows carry ``reason``.
    """
    distinct = stage.select(*spec.columns).distinct()
    # Attribute sets per natural key: a partial aggregation joined back (null-safely),
    # so a key staged with very many sets is split like any skewed join key.
    sets = distinct.groupBy(*[F.col(c).alias(f"_k_{c}") for c in spec.natural_key]).agg(
        F.count(F.lit(1)).alias("_sets")
    )
    cond = F.lit(True)
    for c in spec.natural_key:
        cond = cond & distinct[c].eqNullSafe(sets[f"_k_{c}"])
    null_key = F.lit(False)
    for c in spec.required:
        null_key = null_key | F.col(c).isNull()
    classified = distinct.join(sets, cond, "inner").select(
        *spec.columns,
        F.when(null_key, F.lit("null_key"))
        .when(F.col("_sets") > 1, F.lit("conflicting_attributes"))
        .alias("reason"),
    )
    accepted = classified.filter(F.col("reason").isNull()).drop("reason")
    rejected = classified.filter(F.col("reason").isNotNull())
    return accepted, rejected


def scd1_apply(dim: DataFrame | None, accepted: DataFrame, spec: DimensionSpec) -> DataFrame:
    """One Type 1 run: overwrite matched members, add new ones, keep the rest."""
    if dim is None:
        return assign_keys(accepted, list(spec.natural_key), spec.key).select(spec.key, *spec.columns)
    d = dim.alias("d")
    s = accepted.withColumn("_staged", F.lit(True)).alias("s")
    staged = F.col("s._staged").isNotNull()
    rows = d.join(s, _same(d, s, spec.natural_key, spec.null_safe), "full_outer").select(
        F.col(f"d.{spec.key}").alias(spec.key),
        *[F.when(staged, F.col(f"s.{c}")).otherwise(F.col(f"d.{c}")).alias(c) for c in spec.columns],
    )
    existing = rows.filter(F.col(spec.key).isNotNull())
    fresh = rows.filter(F.col(spec.key).isNull()).drop(spec.key)
    keyed = assign_keys(fresh, list(spec.natural_key), spec.key, start_after=max_key(dim, spec.key))
    return existing.unionByName(keyed.select(spec.key, *spec.columns))


def scd2_apply(
    dim: DataFrame | None,
    accepted: DataFrame,
    rejected: DataFrame,
    spec: DimensionSpec,
    run_date: dt.date | str,
) -> DataFrame:
    """One Type 2 run at ``run_date`` against the current rows of ``dim``.

    Rejected natural keys leave their rows untouched. New rows are keyed after
    the existing maximum, in natural-key order.
    """
    day = as_date(run_date)
    start, end = F.lit(day), F.lit(day - dt.timedelta(days=1))
    out_cols = [spec.key, *spec.columns, "start_date", "end_date"]
    fresh_rows = accepted.select(*spec.columns).withColumns(
        {"start_date": start, "end_date": F.lit(None).cast("date")}
    )
    if dim is None:
        return assign_keys(fresh_rows, list(spec.natural_key), spec.key).select(*out_cols)
    current = dim.filter(F.col("end_date").isNull()).alias("c")
    ended = dim.filter(F.col("end_date").isNotNull())
    staged = accepted.withColumn("_accepted", F.lit(True)).unionByName(
        rejected.select(*spec.natural_key).distinct().withColumn("_accepted", F.lit(False)),
        allowMissingColumns=True,
    ).alias("s")
    joined = current.join(staged, _same(current, staged, spec.natural_key, spec.null_safe), "full_outer")
    has_current = F.col(f"c.{spec.key}").isNotNull()
    accepted_flag = F.col("s._accepted") == F.lit(True)
    in_stage = F.col("s._accepted").isNotNull()
    differ = attributes_differ(spec.attributes, "c", "s")
    kept = joined.filter(has_current).select(
        F.col(f"c.{spec.key}").alias(spec.key),
        *[F.col(f"c.{c}").alias(c) for c in spec.columns],
        F.col("c.start_date").alias("start_date"),
        F.when((accepted_flag & differ) | ~in_stage, end)
        .otherwise(F.lit(None).cast("date"))
        .alias("end_date"),
    )
    new_rows = joined.filter(accepted_flag & (~has_current | differ)).select(
        *[F.col(f"s.{c}").alias(c) for c in spec.columns],
        start.alias("start_date"),
        F.lit(None).cast("date").alias("end_date"),
    )
    keyed = assign_keys(new_rows, list(spec.natural_key), spec.key, start_after=max_key(dim, spec.key))
    return ended.select(*out_cols).unionByName(kept).unionByName(keyed.select(*out_cols))


def _tuple_hash(cols: Sequence[str]) -> Column:
    """A 64-bit hash of a tuple in which NULL differs from every value."""
    parts = [F.col(c) for c in cols] + [F.col(c).isNull() for c in cols]
    return F.xxhash64(*parts)


def scd2_replay(
    versions: DataFrame,
    run_dates: DataFrame,
    spec: DimensionSpec,
) -> DataFrame:
    """The Type 2 dimension after one run per date of ``run_dates``, from empty, in one pass.

    ``versions`` holds staged rows (``spec.columns``) with ``from_date`` and
    ``to_date``: the row is staged on every run date ``R`` with
    ``from_date <= R < to_date`` (NULL ``to_date``: open). The result equals
    running ``scd2_apply`` once per run date in order.

    A member's staged state (absent, one attribute set, or rejected because
    of two sets) can only change on run dates where one of its rows starts or
    ends. A sweep over those boundaries counts, per member, the distinct
    attribute sets in force: a +1/-1 event per row bound, a running count per
    attribute set, then a running count of active sets per member. Rejected
    stretches are transparent, and consecutive equal states merge into one
    version. Every window holds at most one row per run date of one member,
    so its size is bounded by the calendar, not by the data.
    """
    nk = list(spec.natural_key)
    spark = versions.sparkSession
    dates = run_dates.select(F.col("run_date").cast("date").alias("run_date")).distinct()
    indexed = dates.withColumn(
        "idx", (F.row_number().over(Window.orderBy("run_date")) - 1).cast("int")
    )
    bounds = indexed.agg(F.min("run_date"), F.max("run_date"), F.count(F.lit(1))).collect()[0]
    first, last, n = bounds[0], bounds[1], int(bounds[2])
    if n == 0:
        raise ValueError("scd2_replay needs at least one run date")
    # For every day between the first and last run date: how many run dates lie before it.
    calendar = (
        spark.sql(
            f"SELECT explode(sequence(DATE'{first.isoformat()}', DATE'{last.isoformat()}')) AS day"
        )
        .join(indexed.select(F.col("run_date").alias("day"), F.lit(1).alias("_is_run")), "day", "left")
        .withColumn(
            "before",
            F.coalesce(
                F.sum(F.coalesce("_is_run", F.lit(0))).over(
                    Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ).cast("int"),
        )
        .select("day", "before")
    )
    # One row per day between two run dates: bounded by the calendar, safe to broadcast.
    calendar = F.broadcast(calendar)

    def position(day_col: str, alias: str, open_value: int) -> tuple[DataFrame, Column]:
        cal = calendar.select(F.col("day").alias(f"_d_{alias}"), F.col("before").alias(f"_b_{alias}"))
        d = F.col(day_col)
        expr = (
            F.when(d.isNull(), F.lit(open_value))
            .when(d < F.lit(first), F.lit(0))
            .when(d > F.lit(last), F.lit(n))
            .otherwise(F.col(f"_b_{alias}"))
        )
        return cal, expr

    required_ok = F.lit(True)
    for c in spec.required:
        required_ok = required_ok & F.col(c).isNotNull()
    rows = versions.filter(required_ok)
    cal_s, start_idx = position("from_date", "s", 0)
    cal_e, end_idx = position("to_date", "e", n)
    rows = (
        rows.join(cal_s, F.col("from_date") == F.col("_d_s"), "left")
        .join(cal_e, F.col("to_date") == F.col("_d_e"), "left")
        .select(*spec.columns, start_idx.alias("s_idx"), end_idx.alias("e_idx"))
        .filter(F.col("s_idx") < F.col("e_idx"))
        .withColumn("_h", _tuple_hash(spec.attributes))
    )
    # Activity of each (member, attribute set): +1 where a row starts, -1 where it ends.
    events = (
        rows.select(*nk, "_h", F.col("s_idx").alias("idx"), F.lit(1).alias("delta"))
        .unionByName(
            rows.filter(F.col("e_idx") < n).select(
                *nk, "_h", F.col("e_idx").alias("idx"), F.lit(-1).alias("delta")
            )
        )
        .groupBy(*nk, "_h", "idx")
        .agg(F.sum("delta").alias("delta"))
    )
    per_set = Window.partitionBy(*nk, "_h").orderBy("idx").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    active = F.sum("delta").over(per_set)
    flips = (
        events.withColumn("_after", active)
        .withColumn(
            "flip",
            (F.col("_after") > 0).cast("int") - ((F.col("_after") - F.col("delta")) > 0).cast("int"),
        )
        .filter(F.col("flip") != 0)
    )
    # Per member: the number of distinct active sets and the sum of their hashes.
    per_member = Window.partitionBy(*nk).orderBy("idx").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    states = (
        flips.groupBy(*nk, "idx")
        .agg(
            F.sum("flip").alias("dk"),
            F.sum(F.col("flip").cast("decimal(20,0)") * F.col("_h").cast("decimal(20,0)")).alias("dh"),
        )
        .withColumn("sets", F.sum("dk").over(per_member))
        .withColumn("hash_sum", F.sum("dh").over(per_member))
        .filter(F.col("sets") <= 1)
        .withColumn(
            "state", F.when(F.col("sets") == 1, F.col("hash_sum").cast("long"))
        )
    )
    ordered = Window.partitionBy(*nk).orderBy("idx")
    changes = states.withColumn("_prev", F.lag("state").over(ordered)).filter(
        ~F.col("state").eqNullSafe(F.col("_prev"))
    )
    spans = changes.withColumn("end_idx", F.lead("idx").over(ordered)).filter(
        F.col("state").isNotNull()
    )
    sets = rows.select(*[F.col(c).alias(f"_set_{c}") for c in spec.columns], "_h").dropDuplicates(
        [*[f"_set_{c}" for c in nk], "_h"]
    )
    cond = F.col("state") == F.col("_h")
    for c in nk:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_set_{c}"))
    starts = indexed.select(F.col("idx").alias("_si"), F.col("run_date").alias("start_date"))
    ends = indexed.select(
        F.col("idx").alias("_ei"), F.date_sub("run_date", 1).alias("end_date")
    )
    versioned = (
        spans.select(*nk, "state", "idx", "end_idx")
        .join(sets, cond, "inner")
        .select(*[F.col(f"_set_{c}").alias(c) for c in spec.columns], "idx", "end_idx")
        .join(F.broadcast(starts), F.col("idx") == F.col("_si"), "inner")
        .join(F.broadcast(ends), F.col("end_idx") == F.col("_ei"), "left")
        .select(*spec.columns, "start_date", "end_date")
    )
    keyed = assign_keys(versioned, [*nk, "start_date"], spec.key)
    return keyed.select(spec.key, *spec.columns, "start_date", "end_date")


def change_summary(history: DataFrame, spec: DimensionSpec, run_dates: DataFrame) -> DataFrame:
    """Per run date, how the Type 2 runs that built ``history`` changed its members.

    ``run_dates`` holds one ``run_date`` per run to report. A run at ``R``
    starts versions on ``R`` and ends versions on ``R - 1``, so the history
    alone tells what each run did: a member that both ended and started a
    version on ``R`` changed, one that only started is new (or returning),
    one that only ended expired. Members current after the run that did not
    start a version on ``R`` are unchanged.

    Starts and ends meet in one join on (natural key, run date); a member has
    at most one version per run, so no key is hot. The counts are then
    aggregated per run date, and the current members after each run are a
    running sum of new minus expired over that short list of dates.
    """
    nk = list(spec.natural_key)
    starts = history.select(*nk, F.col("start_date").alias("run_date"), F.lit(True).alias("_started")).alias("s")
    ends = history.filter(F.col("end_date").isNotNull()).select(
        *nk, F.date_add("end_date", 1).alias("run_date"), F.lit(True).alias("_ended")
    ).alias("e")
    cond = _same(starts, ends, nk, spec.null_safe) & (starts["run_date"] == ends["run_date"])
    started, ended = F.col("s._started").isNotNull(), F.col("e._ended").isNotNull()
    per_day = (
        starts.join(ends, cond, "full_outer")
        .groupBy(F.coalesce(F.col("s.run_date"), F.col("e.run_date")).alias("run_date"))
        .agg(
            F.count_if(started & ~ended).alias("new_members"),
            F.count_if(started & ended).alias("changed_members"),
            F.count_if(~started & ended).alias("expired_members"),
        )
    )
    listed = run_dates.select("run_date").distinct().withColumn("_listed", F.lit(True))
    counts = ["new_members", "changed_members", "expired_members"]
    days = listed.join(per_day, "run_date", "full_outer").fillna(0, subset=counts)
    # One row per run date with any change or listed: a short, bounded list.
    upto = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    current = F.sum(F.col("new_members") - F.col("expired_members")).over(upto)
    return (
        days.withColumn("current_members", current)
        .filter(F.col("_listed"))
        .select(
            "run_date", *counts,
            (F.col("current_members") - F.col("new_members") - F.col("changed_members"))
            .alias("unchanged_members"),
            "current_members",
        )
    )
