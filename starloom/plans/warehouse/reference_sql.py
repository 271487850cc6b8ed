"""Reference SQL (DuckDB dialect) stating what the warehouse queries return.

Each constant is a complete query over views named like the source tables.
They follow the plain definitions (snapshots by validity filter, lookups by
exact match, windows as written) rather than the distributed plans of the
Spark jobs, and the tests compare the two. Surrogate keys of a first load
are numbered in natural-key order (NULLs first), as the jobs number them.
"""

from __future__ import annotations

import datetime as dt


def _snapshot(table: str, run_date: dt.date) -> str:
    edge = (run_date + dt.timedelta(days=1)).isoformat()
    return (
        f"(SELECT DISTINCT * FROM {table} WHERE valid_from < TIMESTAMP '{edge}' "
        f"AND (valid_to IS NULL OR valid_to >= TIMESTAMP '{edge}'))"
    )


def _as_of(alias: str, day: str) -> str:
    edge = f"CAST({day} + INTERVAL 1 DAY AS TIMESTAMP)"
    return f"{alias}.valid_from < {edge} AND ({alias}.valid_to IS NULL OR {alias}.valid_to >= {edge})"


def customers_stage_sql(run_date: dt.date) -> str:
    return f"""
    SELECT c.customer_name, cc.code_name AS customer_category_name,
           dc.city_name AS delivery_city_name, dp.state_province_code AS delivery_state_province_code,
           dp.state_province_name AS delivery_state_province_name,
           dp.country_name AS delivery_country_name, dp.formal_name AS delivery_formal_name,
           pc.city_name AS postal_city_name, pp.state_province_code AS postal_state_province_code,
           pp.state_province_name AS postal_state_province_name,
           pp.country_name AS postal_country_name, pp.formal_name AS postal_formal_name
    FROM {_snapshot('customer_accounts', run_date)} c
    LEFT JOIN code_lists cc ON cc.code_id = c.customer_category_id AND cc.list_name = 'customer_category'
    LEFT JOIN cities dc ON dc.city_id = c.delivery_city_id
    LEFT JOIN state_provinces dp ON dp.state_province_id = dc.state_province_id
    LEFT JOIN cities pc ON pc.city_id = c.postal_city_id
    LEFT JOIN state_provinces pp ON pp.state_province_id = pc.state_province_id"""


def products_stage_sql(run_date: dt.date) -> str:
    return f"""
    SELECT s.stock_item_name, s.brand, s.size, cl.code_name AS color_name
    FROM {_snapshot('stock_items', run_date)} s
    LEFT JOIN code_lists cl ON cl.code_id = s.color_id AND cl.list_name = 'color'"""


def salespeople_stage_sql(run_date: dt.date) -> str:
    return f"""
    SELECT full_name, preferred_name, logon_name, phone_number, fax_number, email_address
    FROM {_snapshot('people', run_date)} p WHERE p.is_salesperson"""


def suppliers_stage_sql(run_date: dt.date) -> str:
    return f"""
    SELECT s.supplier_name, s.phone_number, s.fax_number, s.website_url,
           cl.code_name AS supplier_category_name
    FROM {_snapshot('supplier_accounts', run_date)} s
    LEFT JOIN code_lists cl ON cl.code_id = s.supplier_category_id AND cl.list_name = 'supplier_category'"""


def orders_stage_sql(first: dt.date, last: dt.date) -> str:
    return f"""
    WITH o AS (
        SELECT DISTINCT order_id, order_date, customer_id, salesperson_person_id
        FROM sales_orders WHERE order_date BETWEEN DATE '{first}' AND DATE '{last}'),
    l AS (
        SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_line_id
                                                     ORDER BY last_edited_when DESC) AS rn
                       FROM order_lines) WHERE rn = 1),
    ca AS (SELECT DISTINCT * FROM customer_accounts),
    si AS (SELECT DISTINCT * FROM stock_items),
    sa AS (SELECT DISTINCT * FROM supplier_accounts),
    pe AS (SELECT DISTINCT * FROM people)
    SELECT o.order_date, l.quantity, l.unit_price, l.tax_rate, ca.customer_name, ci.city_name,
           sp.state_province_name, sp.country_name, si.stock_item_name, pe.logon_name,
           sa.supplier_name
    FROM o
    LEFT JOIN l ON l.order_id = o.order_id
    LEFT JOIN ca ON ca.customer_id = o.customer_id AND {_as_of('ca', 'o.order_date')}
    LEFT JOIN cities ci ON ci.city_id = ca.delivery_city_id
    LEFT JOIN state_provinces sp ON sp.state_province_id = ci.state_province_id
    LEFT JOIN si ON si.stock_item_id = l.stock_item_id AND {_as_of('si', 'o.order_date')}
    LEFT JOIN sa ON sa.supplier_id = si.supplier_id AND {_as_of('sa', 'o.order_date')}
    LEFT JOIN pe ON pe.person_id = o.salesperson_person_id AND {_as_of('pe', 'o.order_date')}"""


def first_load_dims_sql(run_date: dt.date) -> str:
    """CTEs ``dim_customers``, ``dim_cities``, ``dim_products``, ``dim_salespeople``,
    ``dim_suppliers``: one run at ``run_date`` from empty."""
    return f"""
    cs AS ({customers_stage_sql(run_date)}),
    cust_img AS (
        SELECT DISTINCT customer_name, customer_category_name, delivery_city_name,
               delivery_state_province_code AS delivery_state_prov_code, delivery_country_name,
               postal_city_name, postal_state_province_code AS postal_state_prov_code,
               postal_country_name FROM cs),
    dim_customers AS (
        SELECT row_number() OVER (ORDER BY customer_name) AS customer_key, *
        FROM cust_img WHERE customer_name IN (
            SELECT customer_name FROM cust_img WHERE customer_name IS NOT NULL
            GROUP BY customer_name HAVING count(*) = 1)),
    city_img AS (
        SELECT DISTINCT delivery_city_name AS city_name,
               delivery_state_province_code AS state_prov_code,
               delivery_state_province_name AS state_prov_name,
               delivery_country_name AS country_name, delivery_formal_name AS country_formal_name
        FROM cs),
    city_ok AS (
        SELECT * FROM city_img i WHERE i.city_name IS NOT NULL AND (
            SELECT count(*) FROM city_img j WHERE j.city_name IS NOT DISTINCT FROM i.city_name
              AND j.state_prov_name IS NOT DISTINCT FROM i.state_prov_name
              AND j.country_name IS NOT DISTINCT FROM i.country_name) = 1),
    dim_cities AS (
        SELECT row_number() OVER (ORDER BY city_name NULLS FIRST, state_prov_name NULLS FIRST,
                                           country_name NULLS FIRST) AS city_key, *
        FROM city_ok),
    prod_img AS (
        SELECT DISTINCT stock_item_name AS product_name, color_name AS product_colour,
               brand AS product_brand, size AS product_size
        FROM ({products_stage_sql(run_date)})),
    dim_products AS (
        SELECT row_number() OVER (ORDER BY product_name) AS product_key, *
        FROM prod_img WHERE product_name IN (
            SELECT product_name FROM prod_img WHERE product_name IS NOT NULL
            GROUP BY product_name HAVING count(*) = 1)),
    supp_img AS (
        SELECT DISTINCT supplier_name AS full_name, supplier_category_name, phone_number,
               fax_number, website_url FROM ({suppliers_stage_sql(run_date)})),
    dim_suppliers AS (
        SELECT row_number() OVER (ORDER BY full_name) AS supplier_key, *
        FROM supp_img WHERE full_name IN (
            SELECT full_name FROM supp_img WHERE full_name IS NOT NULL
            GROUP BY full_name HAVING count(*) = 1)),
    sp_img AS (SELECT DISTINCT * FROM ({salespeople_stage_sql(run_date)})),
    sp_ok AS (
        SELECT * FROM sp_img i WHERE i.logon_name IS NOT NULL AND (
            SELECT count(*) FROM sp_img j WHERE j.full_name IS NOT DISTINCT FROM i.full_name
              AND j.preferred_name IS NOT DISTINCT FROM i.preferred_name
              AND j.logon_name IS NOT DISTINCT FROM i.logon_name) = 1),
    dim_salespeople AS (
        SELECT row_number() OVER (ORDER BY full_name NULLS FIRST, preferred_name NULLS FIRST,
                                           logon_name NULLS FIRST) AS salesperson_key, *
        FROM sp_ok)"""


def resolved_stage_sql(first: dt.date, last: dt.date, run_date: dt.date) -> str:
    """CTE ``resolved``: every staged order row with its lookups and the first failing reason."""
    return f"""
    {first_load_dims_sql(run_date)},
    stage AS ({orders_stage_sql(first, last)}),
    cust_lk AS (SELECT customer_name AS k, count(*) AS n, max(customer_key) AS key
                FROM dim_customers GROUP BY customer_name),
    city_lk AS (SELECT city_name, state_prov_name, country_name, count(*) AS n,
                       max(city_key) AS key FROM dim_cities
                GROUP BY city_name, state_prov_name, country_name),
    prod_lk AS (SELECT product_name AS k, count(*) AS n, max(product_key) AS key
                FROM dim_products GROUP BY product_name),
    sp_lk AS (SELECT logon_name AS k, count(*) AS n, max(salesperson_key) AS key
              FROM dim_salespeople GROUP BY logon_name),
    supp_lk AS (SELECT full_name AS k, count(*) AS n, max(supplier_key) AS key
                FROM dim_suppliers GROUP BY full_name),
    resolved AS (
        SELECT s.*,
               CASE WHEN cu.n = 1 THEN cu.key END AS customer_key,
               CASE WHEN ci.n = 1 THEN ci.key END AS city_key,
               CASE WHEN pr.n = 1 THEN pr.key END AS product_key,
               CASE WHEN sp.n = 1 THEN sp.key END AS salesperson_key,
               CASE WHEN su.n = 1 THEN su.key END AS supplier_key,
               CASE WHEN s.quantity IS NULL AND s.tax_rate IS NULL THEN 'no_line'
                    WHEN s.quantity IS NULL OR s.unit_price IS NULL OR s.tax_rate IS NULL
                         THEN 'null_measure'
                    WHEN coalesce(cu.n, 0) <> 1 THEN 'customer'
                    WHEN coalesce(ci.n, 0) <> 1 THEN 'city'
                    WHEN coalesce(pr.n, 0) <> 1 THEN 'product'
                    WHEN coalesce(sp.n, 0) <> 1 THEN 'salesperson'
                    WHEN coalesce(su.n, 0) <> 1 THEN 'supplier' END AS reason
        FROM stage s
        LEFT JOIN cust_lk cu ON cu.k = s.customer_name
        LEFT JOIN city_lk ci ON ci.city_name IS NOT DISTINCT FROM s.city_name
             AND ci.state_prov_name IS NOT DISTINCT FROM s.state_province_name
             AND ci.country_name IS NOT DISTINCT FROM s.country_name
        LEFT JOIN prod_lk pr ON pr.k = s.stock_item_name
        LEFT JOIN sp_lk sp ON sp.k = s.logon_name
        LEFT JOIN supp_lk su ON su.k = s.supplier_name)"""


_FACT_SELECT = """
        customer_key, city_key, product_key, salesperson_key, supplier_key,
        CAST(year(order_date) * 10000 + month(order_date) * 100 + day(order_date) AS INTEGER)
            AS date_key,
        quantity, unit_price, tax_rate,
        CAST(round(CAST(quantity AS DECIMAL(10,0)) * unit_price, 2) AS DECIMAL(18,2))
            AS total_before_tax,
        CAST(round(CAST(quantity AS DECIMAL(10,0)) * unit_price * (100 + tax_rate), 0) * 0.01
             AS DECIMAL(18,2)) AS total_after_tax"""


def build_order_facts_sql(first: dt.date, last: dt.date, run_date: dt.date) -> str:
    return f"""WITH {resolved_stage_sql(first, last, run_date)}
    SELECT {_FACT_SELECT} FROM resolved WHERE reason IS NULL"""


def order_fact_rejects_sql(first: dt.date, last: dt.date, run_date: dt.date) -> str:
    return f"""WITH {resolved_stage_sql(first, last, run_date)}
    SELECT order_date, customer_name, stock_item_name, logon_name, supplier_name, reason
    FROM resolved WHERE reason IS NOT NULL"""


def order_facts_report_sql(
    from_date: dt.date, first: dt.date, last: dt.date, run_date: dt.date
) -> str:
    return f"""WITH {resolved_stage_sql(first, last, run_date)},
    facts AS (SELECT order_date, {_FACT_SELECT} FROM resolved WHERE reason IS NULL),
    wide AS (
        SELECT f.*, c.customer_name, c.customer_category_name, ci.city_name, ci.state_prov_name,
               ci.country_formal_name, sp.full_name AS salesperson_full_name, sp.preferred_name,
               sp.logon_name, sp.phone_number, sp.email_address, p.product_name,
               p.product_colour, p.product_brand, p.product_size,
               su.full_name AS supplier_full_name, su.phone_number AS supplier_phone_number,
               su.website_url
        FROM facts f
        JOIN dim_customers c ON c.customer_key = f.customer_key
        JOIN dim_cities ci ON ci.city_key = f.city_key
        JOIN dim_salespeople sp ON sp.salesperson_key = f.salesperson_key
        JOIN dim_products p ON p.product_key = f.product_key
        JOIN dim_suppliers su ON su.supplier_key = f.supplier_key
        WHERE f.order_date >= DATE '{from_date}')
    SELECT customer_key, customer_name, customer_category_name, city_key, city_name,
           state_prov_name, country_formal_name,
           CAST(rank() OVER (PARTITION BY customer_category_name
                             ORDER BY total_after_tax, date_key) AS BIGINT)
               AS customer_category_rank,
           salesperson_key, salesperson_full_name, preferred_name, logon_name, phone_number,
           email_address, product_key, product_name, product_colour, product_brand,
           product_size, supplier_key, supplier_full_name, supplier_phone_number, website_url,
           date_key, order_date AS date_value, CAST(year(order_date) AS SMALLINT) AS year,
           monthname(order_date) AS month_name, dayname(order_date) AS day_of_week_name,
           unit_price, tax_rate, total_before_tax, total_after_tax,
           CAST(CAST(sum(total_after_tax) OVER w * 100 AS HUGEINT)
                // (count(*) OVER w * 100) AS INTEGER) AS avg_by_date
    FROM wide
    WINDOW w AS (PARTITION BY customer_name ORDER BY date_key
                 RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""


_D1, _D2, _R, _F = dt.date(2021, 1, 1), dt.date(2024, 12, 31), dt.date(2024, 12, 31), dt.date(2024, 1, 1)

ORDER_FACTS_REPORT = order_facts_report_sql(_F, _D1, _D2, _R)
BUILD_ORDER_FACTS = build_order_facts_sql(_D1, _D2, _R)
ORDER_FACT_REJECTS = order_fact_rejects_sql(_D1, _D2, _R)

EXTRACT_CUSTOMERS = customers_stage_sql(_R)
EXTRACT_PRODUCTS = products_stage_sql(_R)
EXTRACT_SALESPEOPLE = salespeople_stage_sql(_R)
EXTRACT_SUPPLIERS = suppliers_stage_sql(_R)
EXTRACT_ORDERS = orders_stage_sql(_D1, _D2)
EXTRACT_ROW_GUARD = f"""
    WITH stage AS ({orders_stage_sql(_D1, _D2)}),
    days AS (SELECT CAST(unnest(generate_series(DATE '{_D1}', DATE '{_D2}', INTERVAL 1 DAY)) AS DATE)
             AS order_date),
    counts AS (SELECT order_date, count(*) AS n FROM stage GROUP BY order_date)
    SELECT d.order_date, CAST(coalesce(c.n, 0) AS BIGINT) AS staged_rows,
           CASE WHEN coalesce(c.n, 0) > 0 THEN 'ok' ELSE 'error 50001' END AS status
    FROM days d LEFT JOIN counts c ON c.order_date = d.order_date"""
# The daily load and a fact load of the whole range hold exactly the built facts.
DAILY_WAREHOUSE_LOAD = BUILD_ORDER_FACTS
LOAD_ORDER_FACTS = BUILD_ORDER_FACTS

CATEGORY_REVENUE_BY_MONTH = f"""WITH {resolved_stage_sql(_D1, _D2, _R)},
    facts AS (
        SELECT r.order_date, c.customer_category_name,
               CAST(round(CAST(r.quantity AS DECIMAL(10,0)) * r.unit_price * (100 + r.tax_rate), 0)
                    * 0.01 AS DECIMAL(18,2)) AS total_after_tax
        FROM resolved r JOIN dim_customers c ON c.customer_key = r.customer_key
        WHERE r.reason IS NULL),
    monthly AS (
        SELECT customer_category_name, CAST(year(order_date) AS SMALLINT) AS year,
               CAST(month(order_date) AS SMALLINT) AS month,
               CAST(sum(total_after_tax) AS DECIMAL(28,2)) AS revenue, count(*) AS fact_rows
        FROM facts GROUP BY ALL)
    SELECT *, CAST(sum(revenue) OVER (PARTITION BY customer_category_name, year ORDER BY month)
                   AS DECIMAL(28,2)) AS ytd_revenue
    FROM monthly"""
