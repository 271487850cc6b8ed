"""Loading the warehouse: dimensions once, then date rows and facts by day.

Layout under the warehouse root:

* ``tables/``: dimension and date-dimension snapshots with their commit log
  (``SnapshotStore``); a new image becomes current only after it is written.
* ``fact_orders/date_key=.../load_id=.../``: facts partitioned by day and by
  the load that wrote them. Loads only append; a reloaded day gets a new
  ``load_id`` folder, and the day log decides which one is visible, so a
  reloaded day is never doubled and nothing is ever deleted. Reads join the
  latest load per day on both partition columns, so partition pruning skips
  superseded loads without opening their files.
* ``fact_rejects/date_key=.../load_id=.../``: staged rows that did not become facts.
* ``fact_days/``: an append-only log, one row per day and load, written after
  that load's facts are committed: status (``loaded`` or ``error 50001``),
  staged, fact and reject counts. A day's facts are visible only if they
  carry the ``load_id`` of the day's latest log row. A load that dies
  mid-write therefore leaves no half day visible, a day reloaded to zero
  facts hides its old rows, and a restart can tell finished days from
  unfinished ones.

Days are processed set-based in batches (one Spark job per batch of days,
not one per day); the results equal loading each day in turn because days
are independent once the dimensions are fixed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.scalar import calendar_columns, date_key
from starloom.operators.history import history_violations
from starloom.plans.warehouse import dimensions as dims_mod
from starloom.plans.warehouse.facts import FACT_COLUMNS, LOOKUPS, fact_measures, resolve_orders
from starloom.session import enough_tasks
from starloom.sources.sinks import (
    EmptyExtractError,
    SnapshotStore,
    ValidationError,
    materialise,
    read_parquet_or_none,
)
from starloom.sources.snapshots import as_date
from starloom.sources.tables import Sources

DATE_DIMENSION = "dim_date"
EMPTY_DAY = "error 50001"
LOADED = "loaded"
#: Days that become visible together; a stopped load goes on after the last such group.
DAYS_PER_COMMIT = 366
_FACT_SCHEMA = (
    "customer_key long, city_key long, product_key long, salesperson_key long, supplier_key long, "
    "date_key int, quantity int, unit_price decimal(18,2), tax_rate decimal(18,3), "
    "total_before_tax decimal(18,2), total_after_tax decimal(18,2)"
)


def day_range(spark: SparkSession, first: dt.date | str, last: dt.date | str) -> DataFrame:
    """One row per day of ``[first, last]`` (a calendar, bounded by the range)."""
    return spark.sql(
        f"SELECT explode(sequence(DATE'{as_date(first)}', DATE'{as_date(last)}')) AS order_date"
    )


def date_rows(spark: SparkSession, first: dt.date | str, last: dt.date | str) -> DataFrame:
    cal = calendar_columns("order_date")
    return day_range(spark, first, last).select(*[c.alias(n) for n, c in cal.items()])


@dataclass
class DimensionLoad:
    dimension: str
    rows: int
    current_rows: int
    status: str
    #: The extract found no rows (error 50001).
    empty: bool = False


class Warehouse:
    """A warehouse under one root folder (shared storage on a cluster)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.store = SnapshotStore(spark, f"{self.root}/tables")
        self.facts_path = f"{self.root}/fact_orders"
        self.rejects_path = f"{self.root}/fact_rejects"
        self.days_path = f"{self.root}/fact_days"
        self.watermark_path = f"{self.root}/watermark"

    # Dimensions -----------------------------------------------------------------

    def dimension(self, name: str) -> DataFrame | None:
        return self.store.read(name)

    def dimensions(self) -> dict[str, DataFrame]:
        found = {spec.name: self.store.read(spec.name) for spec in dims_mod.ALL_DIMENSIONS}
        missing = [name for name, df in found.items() if df is None]
        if missing:
            raise RuntimeError(f"dimensions not loaded: {', '.join(missing)}")
        return found

    def has_dimensions(self) -> bool:
        return all(self.store.current_path(s.name) for s in dims_mod.ALL_DIMENSIONS)

    def load_dimensions(
        self,
        src: Sources,
        run_date: dt.date | str,
        run_dates: Sequence[dt.date] | None = None,
    ) -> list[DimensionLoad]:
        """Prepare each dimension image for the run dates up to ``run_date`` and upsert it.

        The image starts from the target's current table, so members keep
        their surrogate keys; run dates before the target's last change are
        not run again, and a target without a table gets all of them. It is built
        in a preparation store (one snapshot per run), replaces target rows with
        the same key and adds new keys. The merged table is validated before it is
        written; a failing dimension is left as it was and reported
        ``failed`` while the others load. The five dimensions are
        independent and load as concurrent jobs.
        """
        last = as_date(run_date)
        dates = [d for d in (run_dates or dims_mod.DEFAULT_RUN_DATES) if as_date(d) <= last] or [last]
        prep = SnapshotStore(self.spark, f"{self.root}/prepare/{uuid.uuid4().hex[:12]}")
        facts = self.visible_facts()

        changes = self.last_changes()
        latest = max(changes.values(), default=None)
        # Tables that are further than the run dates would fall back to an older state.
        outdated = latest is not None and max(map(as_date, dates)) < latest

        def load(spec) -> DimensionLoad:
            current = self.store.read(spec.name)
            # Type 1 tables hold no dates: the latest change of the others stands in.
            changed = changes.get(spec.name) if spec in dims_mod.TYPE2 else latest
            pending = [d for d in dates if current is None or changed is None or as_date(d) >= changed]
            if current is not None and (outdated or not pending):
                return self._loaded(spec, current, LOADED)
            try:
                image = dims_mod.run_dimension(src, spec, pending, prep, current).dimension
            except EmptyExtractError:
                return replace(self._loaded(spec, current, "failed"), empty=True)
            return self.upsert_dimension(spec, image, facts)

        done = dims_mod.in_parallel(
            {spec.name: (lambda s=spec: load(s)) for spec in dims_mod.ALL_DIMENSIONS}
        )
        return [done[spec.name] for spec in dims_mod.ALL_DIMENSIONS]

    def last_changes(self) -> dict[str, dt.date]:
        """For each Type 2 dimension with members, the latest run date at which one began or ended."""
        found = {}
        for spec in dims_mod.TYPE2:
            current = self.store.read(spec.name)
            if current is not None:
                ended = F.max(F.date_add("end_date", 1))
                found[spec.name] = current.agg(F.greatest(F.max("start_date"), ended)).first()[0]
        return {name: day for name, day in found.items() if day is not None}

    def upsert_dimension(self, spec, image: DataFrame, facts: DataFrame | None) -> DimensionLoad:
        target = self.store.read(spec.name)
        merged = image if target is None else target.join(
            image.select(spec.key), spec.key, "left_anti"
        ).unionByName(image)
        versioned = spec in dims_mod.TYPE2
        problems = history_violations(merged, spec.key, spec.natural_key, versioned)
        failed = not problems.isEmpty()
        if not failed and target is not None:
            # A key names one member for good: facts hold nothing else of it.
            names = [F.col(c).alias(f"_was_{c}") for c in spec.natural_key]
            moved = F.lit(False)
            for c in spec.natural_key:
                moved = moved | ~F.col(c).eqNullSafe(F.col(f"_was_{c}"))
            before = target.select(spec.key, *names)
            failed = not merged.join(before, spec.key).filter(moved).isEmpty()
        if not failed and facts is not None:
            used = facts.select(spec.key).distinct()
            failed = not used.join(merged.select(spec.key), spec.key, "left_anti").isEmpty()
        if failed:
            current = target
            status = "failed"
        else:
            current = self.store.write(spec.name, merged)
            status = LOADED
        return self._loaded(spec, current, status)

    def _loaded(self, spec, current: DataFrame | None, status: str) -> DimensionLoad:
        versioned = spec in dims_mod.TYPE2
        if current is None:
            return DimensionLoad(spec.name, 0, 0, status)
        counts = current.agg(
            F.count(F.lit(1)),
            F.sum(F.col("end_date").isNull().cast("long")) if versioned else F.count(F.lit(1)),
        ).collect()[0]
        return DimensionLoad(spec.name, int(counts[0]), int(counts[1] or 0), status)

    def add_dates(self, first: dt.date | str, last: dt.date | str) -> DataFrame:
        """Add the days of ``[first, last]`` that the date dimension lacks."""
        existing = self.store.read(DATE_DIMENSION)
        rows = date_rows(self.spark, first, last)
        if existing is not None:
            fresh = rows.join(existing.select("date_key"), "date_key", "left_anti")
            if fresh.isEmpty():
                return existing
            rows = existing.unionByName(fresh)
        return self.store.write(DATE_DIMENSION, rows)

    # Facts ----------------------------------------------------------------------

    def day_log(self) -> DataFrame | None:
        return read_parquet_or_none(self.spark, self.days_path)

    def latest_days(self) -> DataFrame | None:
        """The latest log row per day (one row per calendar day at most)."""
        log = self.day_log()
        if log is None:
            return None
        latest = F.max_by(F.struct(*[c for c in log.columns if c != "date_key"]), "logged_at")
        return log.groupBy("date_key").agg(latest.alias("d")).select("date_key", "d.*")

    def visible_facts(self, with_load_id: bool = False) -> DataFrame:
        """Facts of the latest load of each day; an empty table if no load had any."""
        facts = read_parquet_or_none(self.spark, self.facts_path)
        days = self.latest_days()
        if facts is None or days is None:
            extra = ", load_id string" if with_load_id else ""
            return self.spark.createDataFrame([], _FACT_SCHEMA + extra)
        # One row per logged day: bounded by the calendar, so broadcasting it is safe.
        visible = F.broadcast(days.filter(F.col("status") == LOADED).select("date_key", "load_id"))
        out = facts.join(visible, ["date_key", "load_id"], "left_semi")
        return out.select(*FACT_COLUMNS, *(["load_id"] if with_load_id else []))

    def completed_days(self) -> set[dt.date]:
        days = self.latest_days()
        if days is None:
            return set()
        return {r[0] for r in days.select("order_date").collect()}

    def _check_keys(self, facts: DataFrame, dims: dict[str, DataFrame], dates: DataFrame) -> None:
        """Every key of ``facts`` must exist in its dimension (one job for all six checks)."""
        parts = []
        for key, parent in [(lk.key, dims[lk.dimension]) for lk in LOOKUPS] + [("date_key", dates)]:
            used = facts.select(F.col(key).cast("long").alias("k")).distinct()
            known = parent.select(F.col(key).cast("long").alias("k"))
            parts.append(used.join(known, "k", "left_anti").select(F.lit(f"missing {key}").alias("rule")))
        missing = parts[0]
        for p in parts[1:]:
            missing = missing.unionByName(p)
        failures = {r["rule"]: int(r["n"]) for r in missing.groupBy("rule").agg(F.count(F.lit(1)).alias("n")).collect()}
        if failures:
            raise ValidationError("fact rows", failures)

    def load_days(
        self,
        src: Sources,
        first: dt.date | str,
        last: dt.date | str,
        days: list[dt.date] | None = None,
        on_date: bool = False,
    ) -> DataFrame:
        """Build the facts of ``[first, last]`` (or of ``days``) once, and publish them by groups of days.

        Returns the batch's day log rows. Days without orders are logged as
        ``error 50001`` and load nothing; the batch continues with the others.
        The date dimension must already hold the days (``add_dates``); the
        key check before the write fails otherwise. A load that stops between
        groups keeps the days it has logged. With ``on_date``, facts name the
        member versions that were valid on their order date.
        """
        dims = self.dimensions()
        dates = self.store.read(DATE_DIMENSION)
        if dates is None:
            dates = self.add_dates(first, last)
        load_id = uuid.uuid4().hex
        resolved = resolve_orders(src, first, last, dims, days, on_date=on_date)
        resolved = resolved.drop("city_name", "state_province_name", "country_name")
        if days is None:
            length = (as_date(last) - as_date(first)).days + 1
            days = [as_date(first) + dt.timedelta(days=k) for k in range(length)]
        groups = batches(sorted(as_date(d) for d in days), DAYS_PER_COMMIT)
        # Each group of days gets a folder of its own, so publishing it reads only its rows.
        number = F.lit(0)
        for group in groups[1:]:
            number = number + (F.col("order_date") >= F.lit(group[0])).cast("int")
        with enough_tasks(src.order_lines):
            resolved = materialise(resolved.withColumn("day_group", number), "resolved_orders", "day_group")
        self._check_keys(_fact_rows(resolved), dims, dates)
        for k, group in enumerate(groups):
            self.publish_days(resolved.filter(F.col("day_group") == k), group, load_id)
        return self.day_log().filter(F.col("load_id") == load_id)

    def publish_days(self, resolved: DataFrame, days: list[dt.date], load_id: str) -> None:
        """Write facts and rejects of ``days``, then the log rows that make them visible."""
        within = resolved.filter(F.col("order_date").between(days[0], days[-1]))
        # Rebalance by day: one file per day per load, while adaptive execution
        # still splits a day that is much larger than the others. Columns that
        # follow from others are added afterwards, so they are not shuffled.
        facts = _measured(within.filter(F.col("reason").isNull()).hint("rebalance", "order_date"))
        (facts.withColumn("load_id", F.lit(load_id)).write.mode("append")
         .partitionBy("date_key", "load_id").parquet(self.facts_path))
        rejects = self._named(within.filter(F.col("reason").isNotNull())).hint("rebalance", "order_date").select(
            date_key("order_date").alias("date_key"), "order_date", "customer_name",
            "stock_item_name", "logon_name", "supplier_name", "reason",
            F.lit(load_id).alias("load_id"),
        )
        (rejects.write.mode("append")
         .partitionBy("date_key", "load_id").parquet(self.rejects_path))
        counts = within.groupBy("order_date").agg(
            F.count(F.lit(1)).alias("staged_rows"),
            F.sum(F.col("reason").isNull().cast("long")).alias("fact_rows"),
            F.sum(F.col("reason").isNotNull().cast("long")).alias("reject_rows"),
        )
        calendar = day_range(self.spark, days[0], days[-1])
        if len(days) <= (days[-1] - days[0]).days:
            calendar = calendar.filter(F.col("order_date").isin(days))
        log = calendar.join(counts, "order_date", "left").select(
            date_key("order_date").alias("date_key"),
            "order_date",
            F.when(F.coalesce("staged_rows", F.lit(0)) > 0, F.lit(LOADED))
            .otherwise(F.lit(EMPTY_DAY)).alias("status"),
            F.coalesce("staged_rows", F.lit(0)).cast("long").alias("staged_rows"),
            F.coalesce("fact_rows", F.lit(0)).cast("long").alias("fact_rows"),
            F.coalesce("reject_rows", F.lit(0)).cast("long").alias("reject_rows"),
            F.lit(load_id).alias("load_id"),
            F.current_timestamp().alias("logged_at"),
        )
        log.coalesce(1).write.mode("append").parquet(self.days_path)

    def _named(self, rejects: DataFrame) -> DataFrame:
        """Rejected rows with the names of those members that were found for them."""
        for lk in LOOKUPS:
            if lk.reason != "city":
                (name,), (column,) = lk.stage_cols, lk.dim_cols
                members = self.dimension(lk.dimension).select(lk.key, F.col(column).alias("_name"))
                rejects = rejects.join(members, lk.key, "left").withColumn(name, F.coalesce(name, "_name")).drop("_name")
        return rejects

    def stored_watermark(self) -> dt.datetime | None:
        marks = read_parquet_or_none(self.spark, self.watermark_path)
        if marks is None:
            return None
        return marks.agg(F.max("watermark")).collect()[0][0]

    def store_watermark(self, src: Sources) -> None:
        """Record the latest edit time of the order sources as the new watermark."""
        latest = src.sales_orders.select("last_edited_when").unionByName(
            src.order_lines.select("last_edited_when")
        ).agg(F.max("last_edited_when").alias("watermark"))
        latest.withColumn("stored_at", F.current_timestamp()).coalesce(1).write.mode(
            "append"
        ).parquet(self.watermark_path)

    def rejects(self) -> DataFrame | None:
        rej = read_parquet_or_none(self.spark, self.rejects_path)
        days = self.latest_days()
        if rej is None or days is None:
            return None
        return rej.join(F.broadcast(days.select("date_key", "load_id")), ["date_key", "load_id"], "left_semi")


def _fact_rows(resolved: DataFrame) -> DataFrame:
    return _measured(resolved.filter(F.col("reason").isNull()))


def _measured(rows: DataFrame) -> DataFrame:
    return rows.select(
        *[F.col(lk.key).cast("long").alias(lk.key) for lk in LOOKUPS], *fact_measures(rows)
    ).select(*FACT_COLUMNS)


def batches(days: list[dt.date], size: int) -> list[list[dt.date]]:
    """Consecutive groups of at most ``size`` days, in order."""
    return [days[i:i + size] for i in range(0, len(days), size)]
