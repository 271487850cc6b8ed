"""Reference SQL (DuckDB dialect) stating what the source-schema checks return."""

_RUN_EDGE = "TIMESTAMP '2025-01-01'"

CHECK_NOT_NULL = """
    SELECT 'departments' AS table_name, 'not_null:department_desc' AS rule,
           CAST(department_id AS VARCHAR) AS row_id, CAST(NULL AS VARCHAR) AS detail
    FROM departments WHERE department_desc IS NULL
    UNION ALL SELECT 'employees', 'not_null:department_id', CAST(employee_id AS VARCHAR), NULL
    FROM employees WHERE department_id IS NULL
    UNION ALL SELECT 'sales_orders', 'not_null:salesperson_person_id', CAST(order_id AS VARCHAR), NULL
    FROM sales_orders WHERE salesperson_person_id IS NULL
    UNION ALL SELECT 'order_lines', 'not_null:unit_price', CAST(order_line_id AS VARCHAR), NULL
    FROM order_lines WHERE unit_price IS NULL"""

CHECK_PRIMARY_KEY = """
    SELECT 'sales_orders' AS table_name, 'primary_key' AS rule, CAST(order_id AS VARCHAR) AS row_id,
           CAST(count(*) AS VARCHAR) AS detail
    FROM sales_orders GROUP BY order_id HAVING count(*) > 1 OR order_id IS NULL
    UNION ALL SELECT 'employees', 'primary_key', CAST(employee_id AS VARCHAR), CAST(count(*) AS VARCHAR)
    FROM employees GROUP BY employee_id HAVING count(*) > 1 OR employee_id IS NULL
    UNION ALL SELECT 'order_lines', 'primary_key',
           CAST(order_line_id AS VARCHAR) || '|' || CAST(last_edited_when AS VARCHAR),
           CAST(count(*) AS VARCHAR)
    FROM order_lines GROUP BY order_line_id, last_edited_when
    HAVING count(*) > 1 OR order_line_id IS NULL OR last_edited_when IS NULL
    UNION ALL SELECT 'customer_accounts', 'primary_key',
           CAST(customer_id AS VARCHAR) || '|' || CAST(valid_from AS VARCHAR),
           CAST(count(*) AS VARCHAR)
    FROM customer_accounts GROUP BY customer_id, valid_from
    HAVING count(*) > 1 OR customer_id IS NULL OR valid_from IS NULL"""

CHECK_UNIQUE = f"""
    WITH c AS (SELECT DISTINCT * FROM customer_accounts WHERE valid_from < {_RUN_EDGE}
               AND (valid_to IS NULL OR valid_to >= {_RUN_EDGE})),
    p AS (SELECT DISTINCT * FROM people WHERE valid_from < {_RUN_EDGE}
          AND (valid_to IS NULL OR valid_to >= {_RUN_EDGE}))
    SELECT 'customer_accounts' AS table_name, 'unique:customer_name' AS rule, customer_name AS row_id,
           CAST(count(DISTINCT customer_id) AS VARCHAR) AS detail
    FROM c GROUP BY customer_name HAVING count(DISTINCT customer_id) > 1
    UNION ALL
    SELECT 'people', 'unique:logon_name', logon_name, CAST(count(DISTINCT person_id) AS VARCHAR)
    FROM p GROUP BY logon_name HAVING count(DISTINCT person_id) > 1"""


def _fk(child: str, column: str, row_id: str, parent: str, key: str) -> str:
    return f"""
    SELECT '{child}' AS table_name, 'fk:{column}' AS rule, CAST({row_id} AS VARCHAR) AS row_id,
           CAST({column} AS VARCHAR) AS detail
    FROM {child} WHERE {column} IS NOT NULL
      AND {column} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)"""


CHECK_FOREIGN_KEY = " UNION ALL ".join(
    [
        _fk("order_lines", "order_id", "order_line_id", "sales_orders", "order_id"),
        _fk("order_lines", "stock_item_id", "order_line_id", "stock_items", "stock_item_id"),
        _fk("sales_orders", "customer_id", "order_id", "customer_accounts", "customer_id"),
        _fk("customer_accounts", "delivery_city_id", "customer_id", "cities", "city_id"),
        _fk("customer_accounts", "postal_city_id", "customer_id", "cities", "city_id"),
        _fk("cities", "state_province_id", "city_id", "state_provinces", "state_province_id"),
        _fk("employees", "department_id", "employee_id", "departments", "department_id"),
        _fk("employees", "manager_employee_id", "employee_id", "employees", "employee_id"),
    ]
)

CHECK_PREDICATE = """
    SELECT 'employees' AS table_name, 'employees.salary >= 0' AS rule, CAST(employee_id AS VARCHAR) AS row_id,
           CAST(NULL AS VARCHAR) AS detail FROM employees WHERE NOT (salary >= 0)
    UNION ALL SELECT 'employees', 'employees.commission_bonus >= 0', CAST(employee_id AS VARCHAR), NULL
    FROM employees WHERE NOT (commission_bonus >= 0)
    UNION ALL SELECT 'onboarding_requests', 'onboarding_requests.salary >= 0', CAST(request_seq AS VARCHAR), NULL
    FROM onboarding_requests WHERE NOT (salary >= 0)
    UNION ALL SELECT 'order_lines', 'order_lines.quantity > 0', CAST(order_line_id AS VARCHAR), NULL
    FROM order_lines WHERE NOT (quantity > 0)
    UNION ALL SELECT 'order_lines', 'order_lines.picked_quantity <= quantity', CAST(order_line_id AS VARCHAR), NULL
    FROM order_lines WHERE NOT (picked_quantity <= quantity)
    UNION ALL SELECT 'employees', 'employees.hire_date <= run date', CAST(employee_id AS VARCHAR), NULL
    FROM employees WHERE NOT (hire_date <= DATE '2024-12-31')"""

CHECK_LENGTHS = """
    SELECT 'customer_accounts' AS table_name, 'max_length:customer_name' AS rule
    FROM customer_accounts WHERE length(customer_name) > 100
    UNION ALL SELECT 'supplier_accounts', 'max_length:website_url' FROM supplier_accounts
    WHERE length(website_url) > 50
    UNION ALL SELECT 'employees', 'max_length:file_folder' FROM employees
    WHERE length(file_folder) > 256
    UNION ALL SELECT 'departments', 'max_length:department_desc' FROM departments
    WHERE length(department_desc) > 150"""

_LISTED = """
    SELECT * FROM (VALUES
      ('departments', 'not_null:department_desc'), ('employees', 'not_null:department_id'),
      ('sales_orders', 'not_null:salesperson_person_id'), ('order_lines', 'not_null:unit_price'),
      ('sales_orders', 'primary_key'), ('employees', 'primary_key'), ('order_lines', 'primary_key'),
      ('customer_accounts', 'primary_key'), ('customer_accounts', 'unique:customer_name'),
      ('people', 'unique:logon_name'), ('order_lines', 'fk:order_id'),
      ('order_lines', 'fk:stock_item_id'), ('sales_orders', 'fk:customer_id'),
      ('customer_accounts', 'fk:delivery_city_id'), ('customer_accounts', 'fk:postal_city_id'),
      ('cities', 'fk:state_province_id'), ('employees', 'fk:department_id'),
      ('employees', 'fk:manager_employee_id'), ('employees', 'employees.salary >= 0'),
      ('employees', 'employees.commission_bonus >= 0'), ('onboarding_requests', 'onboarding_requests.salary >= 0'),
      ('order_lines', 'order_lines.quantity > 0'), ('order_lines', 'order_lines.picked_quantity <= quantity'),
      ('employees', 'employees.hire_date <= run date'), ('customer_accounts', 'max_length:customer_name'),
      ('supplier_accounts', 'max_length:website_url'), ('employees', 'max_length:file_folder'),
      ('departments', 'max_length:department_desc')) AS t(table_name, rule)"""

AUDIT_SOURCE_SCHEMA = f"""
    WITH found AS (
        SELECT table_name, rule FROM ({CHECK_NOT_NULL})
        UNION ALL SELECT table_name, rule FROM ({CHECK_PRIMARY_KEY})
        UNION ALL SELECT table_name, rule FROM ({CHECK_UNIQUE})
        UNION ALL SELECT table_name, rule FROM ({CHECK_FOREIGN_KEY})
        UNION ALL SELECT table_name, rule FROM ({CHECK_PREDICATE})
        UNION ALL SELECT table_name, rule FROM ({CHECK_LENGTHS})),
    counts AS (SELECT table_name, rule, count(*) AS n FROM found GROUP BY table_name, rule)
    SELECT l.table_name, l.rule, CAST(coalesce(c.n, 0) AS BIGINT) AS violations
    FROM ({_LISTED}) l LEFT JOIN counts c ON c.table_name = l.table_name AND c.rule = l.rule"""
