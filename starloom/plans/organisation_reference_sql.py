"""Reference SQL (DuckDB dialect) stating what the organisation jobs return.

Hierarchies are walked with recursive CTEs here; the Spark jobs use pointer
jumping instead, and the tests compare both.
"""

DEPARTMENT_SALARY_RANKING = """
    WITH r AS (
        SELECT e.employee_id, e.first_name, e.last_name, e.department_id, d.department_name,
               e.salary, coalesce(e.commission_bonus, 0) AS bonus
        FROM employees e JOIN departments d ON d.department_id = e.department_id),
    avgs AS (
        SELECT department_id,
               CAST(sign(CAST(sum(salary) * 10000 AS HUGEINT))
                    * ((2 * abs(CAST(sum(salary) * 10000 AS HUGEINT)) + count(*)) // (2 * count(*)))
                    AS DECIMAL(38,0)) AS units
        FROM r GROUP BY department_id)
    SELECT r.employee_id,
           coalesce(r.first_name, '') || ' ' || coalesce(r.last_name, '') AS full_name,
           r.department_name, r.salary,
           CAST(rank() OVER (PARTITION BY r.department_id ORDER BY r.salary DESC) AS INTEGER)
               AS salary_rank,
           lag(r.employee_id) OVER w AS next_higher_employee_id,
           lag(r.salary) OVER w AS next_higher_salary,
           lead(r.employee_id) OVER w AS next_lower_employee_id,
           lead(r.salary) OVER w AS next_lower_salary,
           CAST(a.units * 0.0001 AS DECIMAL(19,4)) AS dept_avg_salary,
           CAST(r.bonus AS DECIMAL(19,4)) AS bonus,
           CAST(sum(r.salary + r.bonus) OVER (ORDER BY r.salary DESC
               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,4)) AS running_total
    FROM r JOIN avgs a ON a.department_id = r.department_id
    WINDOW w AS (PARTITION BY r.department_id ORDER BY r.salary DESC, r.employee_id)"""

EMPLOYEES_ABOVE_COMMISSION = """
    SELECT e.employee_id, e.first_name, e.last_name, e.salary, e.commission_bonus, e.file_folder,
           d.department_name, d.department_desc
    FROM employees e JOIN departments d ON d.department_id = e.department_id
    WHERE CAST(4500 AS DECIMAL(19,4)) >= 0 AND e.commission_bonus >= 4500"""

LOOKUP_EMPLOYEE_ID = """
    SELECT DISTINCT r.manager_first_name AS first_name, r.manager_last_name AS last_name,
           (SELECT max(e.employee_id) FROM employees e
            WHERE e.first_name = r.manager_first_name AND e.last_name = r.manager_last_name)
               AS employee_id
    FROM onboarding_requests r"""

LOOKUP_DEPARTMENT_ID = """
    SELECT DISTINCT r.department_name,
           (SELECT max(d.department_id) FROM departments d
            WHERE d.department_name = r.department_name) AS department_id
    FROM onboarding_requests r"""

INSERT_DEPARTMENTS = """
    WITH batch AS (
        SELECT department_name, min(request_seq) AS first_seq FROM onboarding_requests
        WHERE department_name IS NOT NULL
          AND department_name NOT IN (SELECT department_name FROM departments
                                      WHERE department_name IS NOT NULL)
        GROUP BY department_name)
    SELECT department_id, department_name, department_desc FROM departments
    UNION ALL
    SELECT (SELECT max(department_id) FROM departments)
               + row_number() OVER (ORDER BY first_seq, department_name),
           department_name, department_name FROM batch"""

APPLY_DEFAULTS = """
    SELECT request_seq, coalesce(salary, 48000)::DECIMAL(19,4) AS salary,
           coalesce(commission_bonus, 4500)::DECIMAL(19,4) AS commission_bonus,
           first_name || last_name AS file_folder
    FROM onboarding_requests"""

_DOWN_FROM_ROOTS = """
    RECURSIVE walk(employee_id, level, root_id, path) AS (
        SELECT employee_id, 0, employee_id, file_folder FROM employees
        WHERE manager_employee_id IS NULL
        UNION ALL
        SELECT e.employee_id, w.level + 1, w.root_id, w.path || '\\ ' || e.file_folder
        FROM employees e JOIN walk w ON e.manager_employee_id = w.employee_id)"""

EMPLOYEE_HIERARCHY = f"""
    WITH {_DOWN_FROM_ROOTS}
    SELECT e.employee_id, e.last_name, e.first_name, e.department_id, e.file_folder, w.path,
           CAST(w.level AS INTEGER) AS level, m.last_name AS manager_last_name,
           m.first_name AS manager_first_name, e.manager_employee_id
    FROM walk w JOIN employees e ON e.employee_id = w.employee_id
    JOIN employees m ON m.employee_id = e.manager_employee_id
    WHERE w.level > 0"""

EMPLOYEE_MANAGEMENT_DEPTH = f"""
    WITH {_DOWN_FROM_ROOTS}
    SELECT e.employee_id, CAST(w.level AS INTEGER) AS level, w.root_id AS root_employee_id,
           w.employee_id IS NOT NULL AS reachable
    FROM employees e LEFT JOIN walk w ON w.employee_id = e.employee_id"""

HIERARCHY_CYCLES = """
    WITH RECURSIVE up(start_id, at_id, steps) AS (
        SELECT employee_id, manager_employee_id, 1 FROM employees
        WHERE manager_employee_id IS NOT NULL
        UNION ALL
        SELECT u.start_id, e.manager_employee_id, u.steps + 1
        FROM up u JOIN employees e ON e.employee_id = u.at_id
        WHERE e.manager_employee_id IS NOT NULL AND u.steps <= (SELECT count(*) FROM employees)),
    reaching AS (
        SELECT u.start_id FROM up u JOIN employees e ON e.employee_id = u.at_id
        WHERE e.manager_employee_id IS NULL),
    orphans AS (
        SELECT u.start_id FROM up u WHERE u.at_id NOT IN (SELECT employee_id FROM employees)),
    on_loop AS (SELECT DISTINCT start_id FROM up WHERE at_id = start_id)
    SELECT e.employee_id,
           CASE WHEN e.employee_id IN (SELECT start_id FROM orphans) THEN 'orphan'
                WHEN e.manager_employee_id = e.employee_id THEN 'self'
                WHEN e.employee_id IN (SELECT start_id FROM on_loop) THEN 'cycle'
                ELSE 'under_cycle' END AS problem
    FROM employees e
    WHERE e.manager_employee_id IS NOT NULL
      AND e.employee_id NOT IN (SELECT start_id FROM reaching)"""

SPAN_OF_CONTROL = f"""
    WITH {_DOWN_FROM_ROOTS},
    tree AS (SELECT e.* FROM employees e JOIN walk w ON w.employee_id = e.employee_id),
    below(ancestor_id, employee_id, salary) AS (
        SELECT manager_employee_id, employee_id, salary FROM tree
        WHERE manager_employee_id IS NOT NULL
        UNION ALL
        SELECT t.manager_employee_id, b.employee_id, b.salary FROM below b
        JOIN tree t ON t.employee_id = b.ancestor_id WHERE t.manager_employee_id IS NOT NULL)
    SELECT b.ancestor_id AS employee_id,
           (SELECT count(*) FROM tree c WHERE c.manager_employee_id = b.ancestor_id)
               AS direct_reports,
           count(*) AS all_reports, CAST(sum(b.salary) AS DECIMAL(38,4)) AS reports_salary
    FROM below b GROUP BY b.ancestor_id"""

VALIDATED_LOAD = """
    WITH ids AS (SELECT employee_id, count(*) AS n FROM employees GROUP BY employee_id)
    SELECT 'employee_id unique and not null' AS rule,
           (SELECT count(*) FROM employees e JOIN ids i
              ON i.employee_id IS NOT DISTINCT FROM e.employee_id
            WHERE e.employee_id IS NULL OR i.n > 1) AS failures
    UNION ALL SELECT 'salary >= 0', (SELECT count(*) FROM employees
                                     WHERE salary IS NULL OR salary < 0)
    UNION ALL SELECT 'commission_bonus null or >= 0',
                     (SELECT count(*) FROM employees WHERE commission_bonus < 0)
    UNION ALL SELECT 'department_id null or known',
                     (SELECT count(*) FROM employees WHERE department_id IS NOT NULL
                        AND department_id NOT IN (SELECT department_id FROM departments))
    UNION ALL SELECT 'manager_employee_id null or known',
                     (SELECT count(*) FROM employees WHERE manager_employee_id IS NOT NULL
                        AND manager_employee_id NOT IN (SELECT employee_id FROM employees
                                                        WHERE employee_id IS NOT NULL))"""
