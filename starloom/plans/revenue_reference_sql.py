"""Reference SQL (DuckDB dialect) of the revenue reports, over views named like the source tables."""

from __future__ import annotations

_AMOUNT = """coalesce(CAST(round(CAST(quantity AS DECIMAL(10,0)) * unit_price * (100 + tax_rate), 0) * 0.01
                AS DECIMAL(18,2)), 0)"""

RESTATED_MONTHLY_REVENUE = f"""
    WITH orders AS (SELECT DISTINCT order_id, date_trunc('month', order_date) AS month FROM sales_orders),
    months AS (SELECT DISTINCT month FROM orders),
    versions AS (SELECT DISTINCT order_line_id, order_id, last_edited_when, {_AMOUNT} AS amount FROM order_lines),
    closed AS (
        SELECT m.month, v.order_line_id, arg_max(v.order_id, last_edited_when) AS order_id,
               arg_max(v.amount, last_edited_when) AS amount
        FROM months m JOIN versions v ON v.last_edited_when < m.month + INTERVAL 1 MONTH GROUP BY ALL),
    now AS (
        SELECT order_line_id, arg_max(order_id, last_edited_when) AS order_id,
               arg_max(amount, last_edited_when) AS amount
        FROM versions GROUP BY ALL),
    a AS (SELECT c.month, order_line_id, amount FROM closed c JOIN orders o ON o.order_id = c.order_id AND o.month = c.month),
    b AS (SELECT o.month, order_line_id, amount FROM now JOIN orders o USING (order_id)),
    lines AS (SELECT month, order_line_id, coalesce(a.amount, 0) AS x, coalesce(b.amount, 0) AS y
              FROM a FULL JOIN b USING (month, order_line_id))
    SELECT CAST(m.month AS DATE) AS month, coalesce(sum(x), 0), coalesce(sum(y), 0), coalesce(sum(y) - sum(x), 0),
           count(*) FILTER (x <> y)
    FROM months m LEFT JOIN lines l ON l.month = m.month GROUP BY m.month"""


def _category(day: str) -> str:
    return f"""(SELECT arg_max(coalesce(l.code_name, chr(0)), c.valid_from) FROM customer_accounts c
        LEFT JOIN code_lists l ON l.code_id = c.customer_category_id AND l.list_name = 'customer_category'
        WHERE c.customer_id = o.customer_id AND c.valid_from < {day} + INTERVAL 1 DAY
          AND (c.valid_to IS NULL OR c.valid_to >= {day} + INTERVAL 1 DAY))"""


CATEGORY_MIGRATION_REVENUE = f"""
    WITH latest AS (SELECT order_line_id, arg_max(order_id, last_edited_when) AS order_id,
                           arg_max({_AMOUNT}, last_edited_when) AS amount FROM order_lines GROUP BY ALL),
    orders AS (SELECT DISTINCT order_id, customer_id, order_date FROM sales_orders),
    named AS (SELECT o.*, {_category('o.order_date')} AS a, {_category("DATE '2024-12-31'")} AS b FROM orders o)
    SELECT year(order_date), nullif(a, chr(0)), nullif(b, chr(0)), count(*), sum(amount)
    FROM latest JOIN named USING (order_id) GROUP BY ALL"""
