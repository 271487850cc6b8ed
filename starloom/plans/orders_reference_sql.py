"""Reference SQL (DuckDB dialect) stating what the order-line jobs return.

Views are named like the source tables. Results compare order-insensitively.
"""

LATEST_LINES_CTE = """
    latest AS (
        SELECT * EXCLUDE (rn) FROM (
            SELECT *, row_number() OVER (PARTITION BY order_line_id
                                         ORDER BY last_edited_when DESC) AS rn
            FROM order_lines) WHERE rn = 1)"""

LATEST_ORDER_LINES = f"WITH {LATEST_LINES_CTE} SELECT * FROM latest"

ORDER_LINE_TOTALS = f"""WITH {LATEST_LINES_CTE}
    SELECT order_line_id, quantity, unit_price, tax_rate,
           CAST(round(CAST(quantity AS DECIMAL(10,0)) * unit_price, 2) AS DECIMAL(18,2))
               AS total_before_tax,
           CAST(round(CAST(quantity AS DECIMAL(10,0)) * unit_price * (100 + tax_rate), 0) * 0.01
                AS DECIMAL(18,2)) AS total_after_tax
    FROM latest"""

ORDERS_WITHOUT_LINES = """
    SELECT DISTINCT order_id, order_date, customer_id FROM sales_orders
    WHERE order_id NOT IN (SELECT order_id FROM order_lines WHERE order_id IS NOT NULL)"""

QUARANTINE_ORDER_LINES = f"""WITH {LATEST_LINES_CTE},
    tagged AS (
        SELECT order_line_id,
               list_sort(list_filter([
                   CASE WHEN quantity <= 0 THEN 'bad_quantity' END,
                   CASE WHEN unit_price IS NULL THEN 'null_price' END,
                   CASE WHEN stock_item_id NOT IN (SELECT stock_item_id FROM stock_items)
                        THEN 'unknown_item' END,
                   CASE WHEN order_id NOT IN (SELECT order_id FROM sales_orders)
                        THEN 'unknown_order' END], lambda x: x IS NOT NULL)) AS reasons
        FROM latest)
    SELECT order_line_id, len(reasons) > 0 AS quarantined, reasons FROM tagged"""

DELETE_BY_JOIN = """
    SELECT order_line_id, order_id, quantity, last_edited_when FROM order_lines
    WHERE order_id NOT IN (
        SELECT order_id FROM sales_orders
        WHERE is_undersupply_backordered = false AND customer_purchase_order_number IS NULL)"""

UPSERT_BY_KEY = """
    WITH before AS (
        SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_line_id
                                                    ORDER BY last_edited_when DESC) AS rn
                       FROM order_lines WHERE last_edited_when < TIMESTAMP '2024-01-01')
        WHERE rn = 1),
    batch AS (
        SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_line_id
                                                    ORDER BY last_edited_when DESC) AS rn
                       FROM order_lines WHERE last_edited_when >= TIMESTAMP '2024-01-01')
        WHERE rn = 1)
    SELECT order_line_id, order_id, quantity, unit_price, last_edited_when FROM batch
    UNION ALL
    SELECT order_line_id, order_id, quantity, unit_price, last_edited_when FROM before
    WHERE order_line_id NOT IN (SELECT order_line_id FROM batch)"""

CONFORM_SCHEMA = f"""WITH {LATEST_LINES_CTE},
    items AS (SELECT DISTINCT * FROM stock_items)
    SELECT l.order_line_id, i.stock_item_name, l.quantity, l.unit_price, l.tax_rate, l.description,
           list_sort(list_filter([
               CASE WHEN length(l.description) > 100 THEN 'description_too_long' END,
               CASE WHEN length(i.stock_item_name) > 100 THEN 'name_too_long' END],
               lambda x: x IS NOT NULL)) AS problems
    FROM latest l
    LEFT JOIN items i ON i.stock_item_id = l.stock_item_id
        AND i.valid_from < CAST(CAST(l.last_edited_when AS DATE) + INTERVAL 1 DAY AS TIMESTAMP)
        AND (i.valid_to IS NULL
             OR i.valid_to >= CAST(CAST(l.last_edited_when AS DATE) + INTERVAL 1 DAY AS TIMESTAMP))"""

DISTINCT_CUSTOMERS_BY_DAY = """
    SELECT order_date, count(DISTINCT customer_id) AS customers FROM sales_orders GROUP BY order_date"""

_SNAPSHOT_2023 = """(SELECT DISTINCT * FROM customer_accounts WHERE valid_from < TIMESTAMP '2024-01-01'
                     AND (valid_to IS NULL OR valid_to >= TIMESTAMP '2024-01-01'))"""
_SNAPSHOT_2024 = """(SELECT DISTINCT * FROM customer_accounts WHERE valid_from < TIMESTAMP '2025-01-01'
                     AND (valid_to IS NULL OR valid_to >= TIMESTAMP '2025-01-01'))"""

ASSIGN_KEYS = f"""
    WITH old AS (SELECT DISTINCT customer_name FROM {_SNAPSHOT_2023} WHERE customer_name IS NOT NULL),
    keyed AS (SELECT customer_name, row_number() OVER (ORDER BY customer_name) AS surrogate_key FROM old),
    fresh AS (SELECT DISTINCT customer_name FROM {_SNAPSHOT_2024}
              WHERE customer_name IS NOT NULL AND customer_name NOT IN (SELECT customer_name FROM old))
    SELECT customer_name, CAST(surrogate_key AS BIGINT) AS surrogate_key FROM keyed
    UNION ALL
    SELECT customer_name,
           CAST((SELECT count(*) FROM old) + row_number() OVER (ORDER BY customer_name) AS BIGINT)
    FROM fresh"""

DETECT_CHANGES = f"""
    WITH a AS {_SNAPSHOT_2023}, b AS {_SNAPSHOT_2024},
    d AS (
        SELECT a.customer_id, list_filter([
            CASE WHEN a.customer_category_id IS DISTINCT FROM b.customer_category_id
                 THEN 'customer_category_id' END,
            CASE WHEN a.customer_name IS DISTINCT FROM b.customer_name THEN 'customer_name' END,
            CASE WHEN a.delivery_city_id IS DISTINCT FROM b.delivery_city_id
                 THEN 'delivery_city_id' END,
            CASE WHEN a.postal_city_id IS DISTINCT FROM b.postal_city_id THEN 'postal_city_id' END],
            lambda x: x IS NOT NULL) AS changed
        FROM a JOIN b ON a.customer_id = b.customer_id)
    SELECT customer_id, changed FROM d WHERE len(changed) > 0"""
