"""Organisation analytics: pay rankings, lookups, onboarding and the management hierarchy.

Departments and employees are plain tables; a management hierarchy is the
``manager_employee_id`` self reference. Jobs take the Spark session and the
folder holding ``departments``, ``employees`` and ``onboarding_requests``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.scalar import concat_blank_separated, null_as_zero
from starloom.operators.hierarchy import (
    LOOP,
    ORPHAN,
    REACHED,
    ROOT,
    loop_members,
    resolve_chains,
    subtree_totals,
)
from starloom.operators.keys import assign_keys, max_key
from starloom.operators.windows import group_prefix, rank_with_gaps, running_sum
from starloom.session import new_run_dir
from starloom.sources.sinks import SnapshotStore
from starloom.sources.tables import Sources

MONEY = "decimal(19,4)"
# Declared defaults of an onboarding request.
DEFAULT_SALARY = Decimal("48000")
DEFAULT_BONUS = Decimal("4500")
# Folder path separator: a backslash followed by a blank.
PATH_SEPARATOR = "\\ "
DEFAULT_COMMISSION_THRESHOLD = Decimal("4500")


def exact_average(total: str, count: str, scale: int) -> Column:
    """``total / count`` rounded half away from zero at ``scale`` digits, exactly.

    Works on the integer ``u = total * 10**scale``: the rounded quotient is
    ``(2|u| + count) div (2 count)`` with the sign of ``u``, an integer
    division that cannot be tipped by intermediate rounding.
    """
    u = f"CAST({total} * {10**scale} AS DECIMAL(38,0))"
    q = f"((2 * abs({u}) + {count}) div (2 * {count}))"
    return F.expr(f"CAST(sign({u}) * {q} / {10**scale} AS DECIMAL(38,{scale}))")


# Pay ranking ----------------------------------------------------------------------


def department_salary_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank, pay neighbours, department average, bonus and company-wide running total.

    Rank and neighbours order by salary descending within a department (the
    neighbours break salary ties by employee id); the running total adds
    salary plus bonus over every employee paid at least as much. All three
    are distributed prefix computations, so one large department or the
    whole company never lands on one task.
    """
    src = Sources(spark, source_dir)
    depts = src.departments.select("department_id", "department_name")
    emps = src.employees.select(
        "employee_id", "department_id", "first_name", "last_name", "salary", "commission_bonus"
    )
    rows = emps.join(depts, "department_id", "inner").withColumn(
        "bonus", null_as_zero("commission_bonus", MONEY)
    )
    ranked = rank_with_gaps(rows, ["department_id"], ["salary"], "salary_rank", ascending=False)
    # Position in department order (salary descending, id ascending), then neighbours by position.
    positions = group_prefix(
        rows.select("department_id", "salary", "employee_id"),
        ["department_id"],
        ["salary", "employee_id"],
        {"rows": ("sum", F.lit(1).cast("long"))},
        ascending=[False, True],
    ).select("department_id", "employee_id", "salary", (F.col("rows_before") + 1).alias("pos"))
    prev = positions.select(
        F.col("department_id").alias("p_dept"), (F.col("pos") + 1).alias("p_pos"),
        F.col("employee_id").alias("next_higher_employee_id"), F.col("salary").alias("next_higher_salary"),
    )
    nxt = positions.select(
        F.col("department_id").alias("n_dept"), (F.col("pos") - 1).alias("n_pos"),
        F.col("employee_id").alias("next_lower_employee_id"), F.col("salary").alias("next_lower_salary"),
    )
    neighbours = (
        positions.join(prev, (positions["department_id"] == prev["p_dept"]) & (positions["pos"] == prev["p_pos"]), "left")
        .join(nxt, (positions["department_id"] == nxt["n_dept"]) & (positions["pos"] == nxt["n_pos"]), "left")
        .select(
            F.col("employee_id").alias("nb_id"), "next_higher_employee_id", "next_higher_salary",
            "next_lower_employee_id", "next_lower_salary",
        )
    )
    averages = rows.groupBy("department_id").agg(
        F.sum("salary").alias("_s"), F.count(F.lit(1)).alias("_c")
    ).select(
        F.col("department_id").alias("avg_dept"),
        exact_average("_s", "_c", 4).cast(MONEY).alias("dept_avg_salary"),
    )
    totals = running_sum(
        ranked, [], ["salary"], F.col("salary") + F.col("bonus"), "running_total", ascending=False
    )
    result = (
        totals.join(neighbours, totals["employee_id"] == neighbours["nb_id"], "left")
        .join(averages, totals["department_id"] == averages["avg_dept"], "left")
    )
    return result.select(
        F.col("employee_id").cast("long"),
        concat_blank_separated("first_name", "last_name").alias("full_name"),
        "department_name",
        F.col("salary").cast(MONEY),
        F.col("salary_rank").cast("int"),
        F.col("next_higher_employee_id").cast("long"),
        F.col("next_higher_salary").cast(MONEY),
        F.col("next_lower_employee_id").cast("long"),
        F.col("next_lower_salary").cast(MONEY),
        F.col("dept_avg_salary").cast(MONEY),
        F.col("bonus").cast(MONEY),
        F.col("running_total").cast("decimal(38,4)"),
    )


def employees_above_commission(
    spark: SparkSession, source_dir: str, threshold: Decimal | None = DEFAULT_COMMISSION_THRESHOLD
) -> DataFrame:
    """Employees whose bonus is at least ``threshold``, with their department.

    A negative or NULL threshold gives no rows; the guard is a literal
    predicate, so Spark folds it and skips the scan entirely.
    """
    src = Sources(spark, source_dir)
    t = F.lit(threshold).cast(MONEY)
    emps = src.employees.filter((t >= 0) & (F.col("commission_bonus") >= t))
    depts = src.departments.select("department_id", "department_name", "department_desc")
    return emps.join(depts, "department_id", "inner").select(
        "employee_id", "first_name", "last_name", "salary", "commission_bonus", "file_folder",
        "department_name", "department_desc",
    )


# Lookups --------------------------------------------------------------------------


def lookup_employee_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Manager names of the onboarding requests resolved to the highest matching id."""
    src = Sources(spark, source_dir)
    names = src.onboarding_requests.select(
        F.col("manager_first_name").alias("first_name"),
        F.col("manager_last_name").alias("last_name"),
    ).distinct()
    ids = src.employees.groupBy("first_name", "last_name").agg(F.max("employee_id").alias("employee_id"))
    return names.join(ids, ["first_name", "last_name"], "left").select(
        "first_name", "last_name", "employee_id"
    )


def lookup_department_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Department names of the onboarding requests resolved to the highest matching id."""
    src = Sources(spark, source_dir)
    names = src.onboarding_requests.select("department_name").distinct()
    ids = src.departments.groupBy("department_name").agg(F.max("department_id").alias("department_id"))
    return names.join(ids, "department_name", "left").select("department_name", "department_id")


# Departments and onboarding -------------------------------------------------------


def new_department_batch(departments: DataFrame, requests: DataFrame) -> DataFrame:
    """Requested department names that match no department, each with its first request."""
    return (
        requests.filter(F.col("department_name").isNotNull())
        .join(departments.select("department_name"), "department_name", "left_anti")
        .groupBy("department_name")
        .agg(F.min("request_seq").alias("first_seq"))
    )


def insert_departments(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Departments plus one new row per new requested name, ids continuing in request order."""
    src = Sources(spark, source_dir)
    depts = src.departments
    batch = new_department_batch(depts, src.onboarding_requests)
    keyed = assign_keys(batch, ["first_seq", "department_name"], "department_id", max_key(depts, "department_id"))
    added = keyed.select(
        "department_id", "department_name", F.col("department_name").alias("department_desc"),
        F.lit(None).cast("timestamp_ntz").alias("created_at"),
    )
    store = SnapshotStore(spark, target or new_run_dir(spark, "organisation"))
    written = store.write("departments", depts.unionByName(added))
    return written.select("department_id", "department_name", "department_desc")


def apply_defaults(spark: SparkSession, source_dir: str) -> DataFrame:
    """Omitted onboarding values filled: salary 48000, bonus 4500, folder from the names."""
    src = Sources(spark, source_dir)
    return with_request_defaults(src.onboarding_requests).select(
        "request_seq", "salary", "commission_bonus", "file_folder"
    )


def with_request_defaults(requests: DataFrame) -> DataFrame:
    return requests.withColumns(
        {
            "salary": F.coalesce("salary", F.lit(DEFAULT_SALARY).cast(MONEY)).cast(MONEY),
            "commission_bonus": F.coalesce("commission_bonus", F.lit(DEFAULT_BONUS).cast(MONEY)).cast(MONEY),
            "file_folder": F.concat("first_name", "last_name"),
        }
    )


def onboard(departments: DataFrame, employees: DataFrame, requests: DataFrame):
    """Apply onboarding requests in ``request_seq`` order, set-based.

    Returns ``(employees_after, departments_after, rejected)``. A request is
    rejected (changing nothing) for a NULL department or manager name or a
    negative salary or bonus. Otherwise its department is found by exact
    name (highest id) or created; its manager is found by exact names among
    the employees so far (highest id) or created as a root in that department
    with the request's pay; then the employee is added under that manager.

    The sequential semantics become set operations: each request yields a
    manager event and an employee event, ordered by (sequence, role). A
    manager event creates a row exactly when its name is absent from the
    original employees and no earlier event carried that name. New ids follow
    the event order, and a manager resolves to the highest id its name has
    up to its event: the latest created one, else the original maximum. The
    "latest so far" per name is a distributed running maximum, so one
    manager named by many requests does not land on one task.
    """
    req = with_request_defaults(requests)
    bad = (
        F.when(F.col("department_name").isNull(), F.lit("null_department"))
        .when(F.col("manager_first_name").isNull() | F.col("manager_last_name").isNull(), F.lit("null_manager"))
        .when(F.col("salary") < 0, F.lit("negative_salary"))
        .when(F.col("commission_bonus") < 0, F.lit("negative_bonus"))
    )
    req = req.withColumn("reason", bad)
    rejected = req.filter(F.col("reason").isNotNull())
    ok = req.filter(F.col("reason").isNull()).drop("reason")

    # Departments: existing by exact name (highest id), else created in order of first request.
    dept_ids = departments.groupBy("department_name").agg(F.max("department_id").alias("department_id"))
    new_depts = assign_keys(
        new_department_batch(departments, ok), ["first_seq", "department_name"], "department_id",
        max_key(departments, "department_id"),
    )
    all_dept_ids = dept_ids.unionByName(new_depts.select("department_name", "department_id"))
    ok = ok.join(all_dept_ids, "department_name", "left")

    # Events: role 0 = manager of the request, role 1 = the hired employee.
    events = ok.select(
        "request_seq", F.lit(0).alias("role"),
        F.col("manager_first_name").alias("first_name"), F.col("manager_last_name").alias("last_name"),
        "department_id", "salary", "commission_bonus",
    ).unionByName(
        ok.select(
            "request_seq", F.lit(1).alias("role"), "first_name", "last_name", "department_id",
            "salary", "commission_bonus",
        )
    )
    original = employees.groupBy("first_name", "last_name").agg(F.max("employee_id").alias("orig_id"))
    events = events.join(original, ["first_name", "last_name"], "left")
    earlier = group_prefix(
        events, ["first_name", "last_name"], ["request_seq", "role"],
        {"events": ("sum", F.lit(1).cast("long"))},
    ).select("first_name", "last_name", "request_seq", "role", "events_before")
    events = events.join(earlier, ["first_name", "last_name", "request_seq", "role"], "inner")
    creates = (F.col("role") == 1) | (F.col("orig_id").isNull() & (F.col("events_before") == 0))
    created = assign_keys(
        events.filter(creates), ["request_seq", "role"], "employee_id", max_key(employees, "employee_id")
    )
    # Every event carries the id it created (if any); the highest id of its name up to
    # and including the event is a running maximum over the name's events.
    events = events.join(
        created.select("request_seq", "role", "employee_id"), ["request_seq", "role"], "left"
    )
    latest = group_prefix(
        events, ["first_name", "last_name"], ["request_seq", "role"],
        {"id": ("max", F.col("employee_id"))},
    )
    resolved = events.filter(F.col("role") == 0).join(
        latest, ["first_name", "last_name", "request_seq", "role"], "inner"
    ).select(
        F.col("request_seq").alias("m_seq"),
        F.coalesce(F.greatest("id_before", "id_at"), F.col("orig_id")).alias("manager_employee_id"),
    )
    hires = created.filter(F.col("role") == 1).join(
        resolved, created["request_seq"] == resolved["m_seq"], "left"
    )
    new_managers = created.filter(F.col("role") == 0).select(
        "employee_id", "department_id", F.lit(None).cast("long").alias("manager_employee_id"),
        "first_name", "last_name", "salary", "commission_bonus",
        F.concat("first_name", "last_name").alias("file_folder"),
    )
    new_hires = hires.select(
        "employee_id", "department_id", "manager_employee_id", "first_name", "last_name", "salary",
        "commission_bonus", F.concat("first_name", "last_name").alias("file_folder"),
    )
    cols = ["employee_id", "department_id", "manager_employee_id", "first_name", "last_name",
            "salary", "commission_bonus", "file_folder"]
    after = employees.select(*cols).unionByName(new_managers).unionByName(new_hires)
    dept_after = departments.unionByName(
        new_depts.select(
            "department_id", "department_name", F.col("department_name").alias("department_desc"),
            F.lit(None).cast("timestamp_ntz").alias("created_at"),
        )
    )
    return after, dept_after, rejected


def onboard_employees(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Apply the onboarding requests; write new departments, employees and rejects."""
    src = Sources(spark, source_dir)
    employees, departments, rejected = onboard(src.departments, src.employees, src.onboarding_requests)
    store = SnapshotStore(spark, target or new_run_dir(spark, "organisation"))
    store.write("departments", departments)
    store.write("onboarding_rejects", rejected)
    return store.write("employees", employees)


# Hierarchy ------------------------------------------------------------------------


def management_chains(spark: SparkSession, source_dir: str, label: str | None = None) -> DataFrame:
    """Every employee's chain of managers; folder paths are built only if ``label`` names a column."""
    employees = Sources(spark, source_dir).employees
    return resolve_chains(employees, "employee_id", "manager_employee_id", label, PATH_SEPARATOR)


def employee_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each non-root employee reached from a root, its manager and its folder path."""
    src = Sources(spark, source_dir)
    chains = management_chains(spark, source_dir, "file_folder").filter(F.col("status") == REACHED)
    emps = src.employees.select(
        "employee_id", "last_name", "first_name", "department_id", "file_folder", "manager_employee_id"
    )
    mgr = src.employees.select(
        F.col("employee_id").alias("m_id"), F.col("last_name").alias("manager_last_name"),
        F.col("first_name").alias("manager_first_name"),
    )
    rows = emps.join(chains.select("employee_id", "path", "level"), "employee_id", "inner")
    return rows.join(mgr, rows["manager_employee_id"] == mgr["m_id"], "inner").select(
        "employee_id", "last_name", "first_name", "department_id", "file_folder", "path", "level",
        "manager_last_name", "manager_first_name", "manager_employee_id",
    )


def employee_management_depth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every employee's level below its root and that root, or unreachable."""
    chains = management_chains(spark, source_dir)
    return chains.select(
        "employee_id", "level", F.col("root_id").alias("root_employee_id"),
        F.col("status").isin(ROOT, REACHED).alias("reachable"),
    )


def hierarchy_cycles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employees whose chain never reaches a root: self, cycle, under_cycle or orphan."""
    chains = management_chains(spark, source_dir).filter(F.col("status").isin(ORPHAN, LOOP))
    looping = chains.filter(F.col("status") == LOOP)
    on_cycle = loop_members(looping, "employee_id", "manager_employee_id").withColumn("_on", F.lit(True))
    flagged = chains.join(on_cycle, "employee_id", "left")
    problem = (
        F.when(F.col("status") == ORPHAN, F.lit("orphan"))
        .when(F.col("manager_employee_id") == F.col("employee_id"), F.lit("self"))
        .when(F.col("_on"), F.lit("cycle"))
        .otherwise(F.lit("under_cycle"))
    )
    return flagged.select("employee_id", problem.alias("problem"))


def span_of_control(spark: SparkSession, source_dir: str) -> DataFrame:
    """Direct and indirect reports and their salary total, for managers that reach a root."""
    src = Sources(spark, source_dir)
    reaching = management_chains(spark, source_dir).filter(F.col("status").isin(ROOT, REACHED))
    tree = src.employees.select("employee_id", "manager_employee_id", "salary").join(
        reaching.select("employee_id"), "employee_id", "left_semi"
    )
    totals = subtree_totals(tree, "employee_id", "manager_employee_id", "salary")
    return totals.filter(F.col("direct_reports") > 0).select(
        "employee_id", "direct_reports", "all_reports",
        F.col("reports_total").cast("decimal(38,4)").alias("reports_salary"),
    )


# Validated load -------------------------------------------------------------------

EMPLOYEE_RULES = (
    "employee_id unique and not null",
    "salary >= 0",
    "commission_bonus null or >= 0",
    "department_id null or known",
    "manager_employee_id null or known",
)


def employee_rule_failures(batch: DataFrame, departments: DataFrame) -> DataFrame:
    """Rows failing each employee rule, one count per rule (zero included), in one job."""
    ids = batch.groupBy("employee_id").agg(F.count(F.lit(1)).alias("_n"))
    known_ids = batch.select(F.col("employee_id").alias("_mid")).filter(F.col("_mid").isNotNull()).distinct()
    known_depts = departments.select(F.col("department_id").alias("_did")).distinct()
    rows = (
        batch.join(ids, batch["employee_id"].eqNullSafe(ids["employee_id"]), "left")
        .drop(ids["employee_id"])
        .join(known_depts, F.col("department_id") == F.col("_did"), "left")
        .join(known_ids, F.col("manager_employee_id") == F.col("_mid"), "left")
    )
    checks = [
        F.col("employee_id").isNull() | (F.col("_n") > 1),
        F.coalesce(F.col("salary") < 0, F.lit(True)),
        F.coalesce(F.col("commission_bonus") < 0, F.lit(False)),
        F.col("department_id").isNotNull() & F.col("_did").isNull(),
        F.col("manager_employee_id").isNotNull() & F.col("_mid").isNull(),
    ]
    counts = rows.agg(*[F.sum(c.cast("long")).alias(f"r{i}") for i, c in enumerate(checks)])
    stacked = ", ".join(f"'{rule}', coalesce(r{i}, 0L)" for i, rule in enumerate(EMPLOYEE_RULES))
    return counts.select(F.expr(f"stack({len(EMPLOYEE_RULES)}, {stacked}) AS (rule, failures)"))


def validated_load(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write the employees batch only if every rule passes; report rows failing each rule."""
    src = Sources(spark, source_dir)
    batch = src.employees
    failures = employee_rule_failures(batch, src.departments)
    counts = {r["rule"]: int(r["failures"]) for r in failures.collect()}
    if not any(counts.values()):
        SnapshotStore(spark, target or new_run_dir(spark, "organisation")).write("employees", batch)
    return spark.createDataFrame(list(counts.items()), "rule string, failures bigint")
