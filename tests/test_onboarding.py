"""Set-based onboarding against a plain sequential replay of the requests."""

from __future__ import annotations

from decimal import Decimal

import pytest
from conftest import data_dir

from starloom.plans.organisation import onboard
from starloom.sources.tables import Sources


def sequential_onboarding(departments, employees, requests):
    """Apply requests one by one, exactly as the procedure describes."""
    depts = [dict(r) for r in departments]
    emps = [dict(r) for r in employees]
    next_dept = max([d["department_id"] for d in depts] or [0])
    next_emp = max([e["employee_id"] for e in emps] or [0])
    for r in sorted(requests, key=lambda r: r["request_seq"]):
        salary = r["salary"] if r["salary"] is not None else Decimal("48000")
        bonus = r["commission_bonus"] if r["commission_bonus"] is not None else Decimal("4500")
        if (r["department_name"] is None or r["manager_first_name"] is None
                or r["manager_last_name"] is None or salary < 0 or bonus < 0):
            continue
        matches = [d["department_id"] for d in depts if d["department_name"] == r["department_name"]]
        if matches:
            dept = max(matches)
        else:
            next_dept += 1
            dept = next_dept
            depts.append({"department_id": dept, "department_name": r["department_name"]})
        found = [e["employee_id"] for e in emps
                 if e["first_name"] == r["manager_first_name"] and e["last_name"] == r["manager_last_name"]]
        if found:
            manager = max(found)
        else:
            next_emp += 1
            manager = next_emp
            emps.append({
                "employee_id": manager, "department_id": dept, "manager_employee_id": None,
                "first_name": r["manager_first_name"], "last_name": r["manager_last_name"],
                "salary": salary, "commission_bonus": bonus,
                "file_folder": r["manager_first_name"] + r["manager_last_name"],
            })
        next_emp += 1
        emps.append({
            "employee_id": next_emp, "department_id": dept, "manager_employee_id": manager,
            "first_name": r["first_name"], "last_name": r["last_name"], "salary": salary,
            "commission_bonus": bonus, "file_folder": r["first_name"] + r["last_name"],
        })
    cols = ["employee_id", "department_id", "manager_employee_id", "first_name", "last_name",
            "salary", "commission_bonus", "file_folder"]
    return sorted((tuple(e.get(c) for c in cols) for e in emps), key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_onboarding_equals_sequential_replay(spark, scale):
    src = Sources(spark, data_dir(scale))
    employees, departments, rejected = onboard(src.departments, src.employees, src.onboarding_requests)
    got = sorted((tuple(r) for r in employees.collect()), key=repr)
    want = sequential_onboarding(
        [r.asDict() for r in src.departments.collect()],
        [r.asDict() for r in src.employees.collect()],
        [r.asDict() for r in src.onboarding_requests.collect()],
    )
    assert got == want
    invalid = src.onboarding_requests.filter(
        "department_name IS NULL OR manager_first_name IS NULL OR manager_last_name IS NULL "
        "OR coalesce(salary, 0) < 0 OR coalesce(commission_bonus, 0) < 0"
    )
    assert rejected.count() == invalid.count()


def test_later_request_can_name_an_earlier_hire_as_manager(spark):
    # Made-up requests: the second names the first request's hire as its manager.
    departments = spark.createDataFrame([(1, "Ops", "Ops team", None)],
                                        "department_id long, department_name string, department_desc string, created_at timestamp_ntz")
    employees = spark.createDataFrame(
        [(1, 1, None, "Ada", "Ames", Decimal("70000"), None, "AdaAmes", None)],
        "employee_id long, department_id long, manager_employee_id long, first_name string, last_name string, salary decimal(19,4), commission_bonus decimal(19,4), file_folder string, hire_date date",
    )
    requests = spark.createDataFrame(
        [(1, "Ops", "Bo", "Bell", None, "Ada", "Ames", None, None),
         (2, "Lab", "Cy", "Cole", Decimal("50000"), "Bo", "Bell", Decimal("100"), None),
         (3, "Lab", "Di", "Dunn", Decimal("-1"), "Bo", "Bell", None, None)],
        "request_seq long, department_name string, first_name string, last_name string, salary decimal(19,4), manager_first_name string, manager_last_name string, commission_bonus decimal(19,4), requested_at timestamp_ntz",
    )
    after, depts, rejected = onboard(departments, employees, requests)
    rows = {r["employee_id"]: r for r in after.collect()}
    assert rows[2]["manager_employee_id"] == 1 and rows[2]["department_id"] == 1
    assert rows[3]["manager_employee_id"] == 2 and rows[3]["department_id"] == 2
    assert rows[3]["file_folder"] == "CyCole"
    assert [r["reason"] for r in rejected.collect()] == ["negative_salary"]
    assert {r["department_name"] for r in depts.collect()} == {"Ops", "Lab"}
