"""Type 1 and Type 2 dimensions: golden cases, and one-pass replay against run-by-run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starloom.operators.history import history_violations
from starloom.operators.scd import (
    DimensionSpec,
    change_summary,
    scd1_apply,
    scd2_apply,
    scd2_replay,
    split_stage,
)
from starloom.plans.warehouse import dimensions as dm
from starloom.sources.sinks import SnapshotStore

COLOURS = DimensionSpec(
    name="colours", key="product_key", natural_key=("product_name",),
    attributes=("product_colour",), required=("product_name",), null_safe=False,
)
RUNS = [
    (dt.date(2024, 1, 1), [("A", "red"), ("B", "blue"), ("C", None), ("D", "green")]),
    (dt.date(2024, 2, 1), [("A", "red"), ("B", "black"), ("C", "white"), ("E", "grey")]),
    (dt.date(2024, 3, 1), [("A", "red"), ("B", "black"), ("C", "white"), ("D", "green"), ("E", "grey")]),
]
EXPECTED = {
    (1, "A", "red", dt.date(2024, 1, 1), None),
    (2, "B", "blue", dt.date(2024, 1, 1), dt.date(2024, 1, 31)),
    (3, "C", None, dt.date(2024, 1, 1), dt.date(2024, 1, 31)),
    (4, "D", "green", dt.date(2024, 1, 1), dt.date(2024, 1, 31)),
    (5, "B", "black", dt.date(2024, 2, 1), None),
    (6, "C", "white", dt.date(2024, 2, 1), None),
    (7, "E", "grey", dt.date(2024, 2, 1), None),
    (8, "D", "green", dt.date(2024, 3, 1), None),
}


def _stage(spark, rows):
    return spark.createDataFrame(rows, "product_name string, product_colour string")


def test_type2_golden_runs(spark):
    dim = None
    for run_date, rows in RUNS:
        accepted, rejected = split_stage(_stage(spark, rows), COLOURS)
        dim = scd2_apply(dim, accepted, rejected, COLOURS, run_date)
        dim = spark.createDataFrame(dim.collect(), dim.schema)
    got = {tuple(r) for r in dim.collect()}
    assert got == EXPECTED


def test_type2_replay_equals_golden_runs(spark):
    versions = []
    for i, (run_date, rows) in enumerate(RUNS):
        end = RUNS[i + 1][0] if i + 1 < len(RUNS) else None
        versions += [(n, c, run_date, end) for n, c in rows]
    staged = spark.createDataFrame(
        versions, "product_name string, product_colour string, from_date date, to_date date"
    )
    run_dates = spark.createDataFrame([(r,) for r, _ in RUNS], "run_date date")
    got = {tuple(r)[1:] for r in scd2_replay(staged, run_dates, COLOURS).collect()}
    assert got == {row[1:] for row in EXPECTED}


def test_conflicting_and_null_keys_are_rejected_and_untouched(spark):
    first = _stage(spark, [("A", "red"), ("B", "blue")])
    accepted, rejected = split_stage(first, COLOURS)
    dim = scd2_apply(None, accepted, rejected, COLOURS, dt.date(2024, 1, 1))
    dim = spark.createDataFrame(dim.collect(), dim.schema)
    # Made-up second extract: A staged twice with two colours, a NULL name, B gone.
    second = _stage(spark, [("A", "red"), ("A", "pink"), (None, "grey"), ("A", "red")])
    accepted, rejected = split_stage(second, COLOURS)
    reasons = {(r["product_name"], r["reason"]) for r in rejected.collect()}
    assert reasons == {("A", "conflicting_attributes"), (None, "null_key")}
    after = {tuple(r) for r in scd2_apply(dim, accepted, rejected, COLOURS, dt.date(2024, 2, 1)).collect()}
    assert after == {
        (1, "A", "red", dt.date(2024, 1, 1), None),
        (2, "B", "blue", dt.date(2024, 1, 1), dt.date(2024, 1, 31)),
    }


def test_type1_shared_city_is_one_member_and_keeps_its_key(spark):
    spec = dm.CITIES
    cols = "city_name string, state_prov_code string, state_prov_name string, country_name string, country_formal_name string"
    first = spark.createDataFrame([("X", "S1", "State", "Land", "Land Rep")] * 2, cols)
    accepted, _ = split_stage(first, spec)
    dim = scd1_apply(None, accepted, spec)
    dim = spark.createDataFrame(dim.collect(), dim.schema)
    second = spark.createDataFrame([("X", "S9", "State", "Land", "Land Rep")], cols)
    accepted, _ = split_stage(second, spec)
    rows = scd1_apply(dim, accepted, spec).collect()
    assert [(r["city_key"], r["state_prov_code"]) for r in rows] == [(1, "S9")]


def test_customer_replay_equals_run_by_run(spark, small, scratch_dir):
    run_dates = list(dm.DEFAULT_RUN_DATES)
    store = SnapshotStore(spark, scratch_dir)
    iterative = dm.run_dimension(small, dm.CUSTOMERS, run_dates, store).dimension
    replay = dm.customer_history(
        small, spark.createDataFrame([(d,) for d in run_dates], "run_date date")
    )
    cols = [*dm.CUSTOMERS.columns, "start_date", "end_date"]
    a = sorted((tuple(r) for r in iterative.select(*cols).collect()), key=repr)
    b = sorted((tuple(r) for r in replay.select(*cols).collect()), key=repr)
    assert len(a) > 0
    assert a == b
    keys = iterative.groupBy(dm.CUSTOMERS.key).count().filter(F.col("count") > 1)
    assert keys.isEmpty()


def _brute_force_summary(snapshots):
    """Per run, compare the current members before and after it (one dict per snapshot)."""
    out = {}
    before = {}
    for run_date, rows in snapshots:
        after = {r[1]: r[0] for r in rows if r[4] is None}
        changed = {n for n in after if n in before and after[n] != before[n]}
        new = {n for n in after if n not in before}
        expired = {n for n in before if n not in after}
        unchanged = {n for n in after if n in before and after[n] == before[n]}
        out[run_date] = (len(new), len(changed), len(expired), len(unchanged), len(after))
        before = after
    return out


def test_change_summary_matches_snapshot_comparison(spark):
    runs = RUNS + [
        # A staged twice with two colours (rejected, left as is), B repeated exactly,
        # C with no colour, E missing (expires).
        (dt.date(2024, 4, 1), [("A", "pink"), ("A", "red"), ("B", "black"), ("B", "black"),
                               ("C", None), ("D", "green")]),
    ]
    dim, snapshots = None, []
    for run_date, rows in runs:
        accepted, rejected = split_stage(_stage(spark, rows), COLOURS)
        dim = scd2_apply(dim, accepted, rejected, COLOURS, run_date)
        dim = spark.createDataFrame(dim.collect(), dim.schema)
        snapshots.append((run_date, [tuple(r) for r in dim.collect()]))
    dates = spark.createDataFrame([(d,) for d, _ in runs], "run_date date")
    got = {
        r["run_date"]: (r["new_members"], r["changed_members"], r["expired_members"],
                        r["unchanged_members"], r["current_members"])
        for r in change_summary(dim, COLOURS, dates).collect()
    }
    assert got == _brute_force_summary(snapshots)
    assert got[dt.date(2024, 2, 1)] == (1, 2, 1, 1, 4)
    assert got[dt.date(2024, 4, 1)] == (0, 1, 1, 3, 4)


def test_dimension_change_summary_chains_runs(spark):
    from conftest import data_dir

    from starloom.plans.warehouse import jobs

    rows = jobs.dimension_change_summary(spark, data_dir("sf0.001")).collect()
    by_dim = {}
    for r in sorted(rows, key=lambda r: (r["dimension"], r["run_date"])):
        by_dim.setdefault(r["dimension"], []).append(r)
    assert set(by_dim) == {"customers", "products", "suppliers"}
    for runs in by_dim.values():
        assert [r["run_date"] for r in runs] == list(dm.DEFAULT_RUN_DATES)
        first = runs[0]
        assert first["new_members"] == first["current_members"]
        assert first["changed_members"] == first["expired_members"] == first["unchanged_members"] == 0
        for before, after in zip(runs, runs[1:]):
            assert before["current_members"] == (
                after["unchanged_members"] + after["changed_members"] + after["expired_members"])
            assert after["current_members"] == (
                before["current_members"] + after["new_members"] - after["expired_members"])


def test_history_check_finds_each_planted_violation(spark):
    day = dt.date
    rows = [
        # Sound: versions that follow each other, one that ended before it began to count.
        (1, "sound", day(2024, 1, 1), day(2024, 1, 31)),
        (2, "sound", day(2024, 2, 1), None),
        (3, "empty version", day(2024, 1, 1), day(2023, 12, 31)),
        (4, "empty version", day(2024, 1, 1), None),
        # One key on two rows, and a row without a key.
        (5, "same key", day(2024, 1, 1), day(2024, 1, 31)),
        (5, "same key", day(2024, 2, 1), None),
        (None, "no key", day(2024, 1, 1), None),
        # The first version has no end, so both are current and overlap.
        (6, "two current", day(2024, 1, 1), None),
        (7, "two current", day(2024, 2, 1), None),
        # The versions share one day.
        (8, "shared day", day(2024, 1, 1), day(2024, 2, 1)),
        (9, "shared day", day(2024, 2, 1), None),
        (10, "ends too early", day(2024, 1, 10), day(2024, 1, 8)),
    ]
    dim = spark.createDataFrame(rows, "member_key int, name string, start_date date, end_date date")
    got = {tuple(row) for row in history_violations(dim, "member_key", ["name"]).collect()}
    assert got == {
        ("key_repeated", "same key", 2),
        ("key_repeated", "no key", 1),
        ("many_current", "two current", 2),
        ("overlap", "two current", 2),
        ("overlap", "shared day", 2),
        ("inverted", "ends too early", 1),
    }
    unversioned = {
        tuple(row) for row in history_violations(dim, "member_key", ["name"], versioned=False).collect()
    }
    assert ("many_current", "sound", 2) in unversioned
    assert ("many_current", "no key", 1) not in unversioned
