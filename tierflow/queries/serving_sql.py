"""DuckDB reference SQL for ``queries.serving``, excluding columns that vary between runs."""

from tierflow.queries.gold_sql import (
    DAILY_REVENUE,
    FACTS_AFTER_WINDOW,
    LIFETIME_FEATURES,
    merged_products_sql,
)
from tierflow.queries.shared_sql import to_cents_sql, money_total_sql

ORDERS_WITH_PRODUCTS = """
SELECT order_id, customer_id, fact.product_id, sku AS product_sku, name AS product_name,
    category AS product_category, quantity, unit_price, amount, status, order_date, _date
FROM stored_orders AS fact LEFT JOIN stored_products AS item ON fact.product_id = item.product_id
WHERE order_date IS NOT NULL
"""

ORDERS_NOT_CANCELLED = f"""
SELECT * FROM ({ORDERS_WITH_PRODUCTS}) WHERE status IS NULL OR lower(status) != 'cancelled'
"""

CATEGORIES_BY_ROLE_BEFORE_AND_AFTER_LOAD = f"""
WITH phases AS (
    SELECT 'before' AS phase, * FROM stored_orders LEFT JOIN stored_products USING (product_id)
    UNION ALL
    SELECT 'after', * FROM ({FACTS_AFTER_WINDOW})
    LEFT JOIN ({merged_products_sql("_date = DATE '2024-03-08'")}) USING (product_id)
)
SELECT phase, role_name, category AS product_category, count(*) AS fact_rows,
    {money_total_sql("amount")} AS total_revenue, max(_date) AS last_loaded
FROM (SELECT *, unnest(['DataReader', 'RegionalAnalyst']) AS role_name FROM phases)
WHERE order_date IS NOT NULL
    AND (role_name = 'DataReader' OR status IS NULL OR lower(status) != 'cancelled')
GROUP BY phase, role_name, category
"""

CURRENT_CUSTOMERS = """
SELECT customer_id, last_known_status, valid_from FROM stored_customers WHERE is_current
"""

FEATURES_WITH_STATUS = f"""
SELECT features.customer_id, last_known_status, features.* EXCLUDE (customer_id)
FROM ({LIFETIME_FEATURES}) AS features
LEFT JOIN ({CURRENT_CUSTOMERS}) AS held ON held.customer_id = features.customer_id
"""

REVENUE_TREND = f"""
SELECT * EXCLUDE (_date), avg(total_revenue) OVER (
    ORDER BY order_date NULLS FIRST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS revenue_7d_avg
FROM ({DAILY_REVENUE})
"""

CALENDAR_WEEK_REVENUE = f"""
SELECT order_date, cents::DOUBLE / 100 AS total_revenue, count(cents) OVER seven AS days_present,
    (sum(cents) OVER seven)::DOUBLE / 100 AS revenue_7d,
    (sum(cents) OVER seven)::DOUBLE / days_present / 100 AS revenue_7d_avg
FROM (
    SELECT order_date, sum({to_cents_sql("amount")}) AS cents FROM stored_orders
    WHERE order_date IS NOT NULL GROUP BY order_date)
WINDOW seven AS (ORDER BY order_date RANGE INTERVAL 6 DAYS PRECEDING)
"""

_MEASURES = f"""
{money_total_sql("amount")} AS total_revenue, count(DISTINCT [order_id]) AS order_count,
total_revenue / order_count AS avg_order_value, sum(quantity)::BIGINT AS units_sold
"""

_SUNDAY_WEEK = """
strftime(calendar_day, '%U')::INT + (dayname(date_trunc('year', calendar_day)) != 'Sunday')::INT
"""

_ORDERS_IN_CALENDAR = f"""
SELECT *, if(year(order_date) BETWEEN 2020 AND 2030, order_date, NULL) AS calendar_day,
    year(calendar_day)::INT AS year, quarter(calendar_day)::INT AS quarter,
    month(calendar_day)::INT AS month, {_SUNDAY_WEEK} AS week
FROM stored_orders WHERE order_date IS NOT NULL
"""

CALENDAR_WITH_MEASURES = f"""
SELECT calendar_day::DATE AS date, year(calendar_day)::INT AS year,
    quarter(calendar_day)::INT AS quarter, month(calendar_day)::INT AS month,
    monthname(calendar_day) AS month_name, {_SUNDAY_WEEK} AS week,
    isodow(calendar_day)::INT AS day_of_week, day_of_week >= 6 AS is_weekend,
    daily.* EXCLUDE (order_date)
FROM generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY) AS dates (calendar_day)
LEFT JOIN (SELECT order_date, {_MEASURES} FROM stored_orders GROUP BY order_date) AS daily
    ON order_date = calendar_day
"""

MEASURES_BY_PERIOD = f"""
SELECT CASE grouping(year, quarter, month) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter'
        WHEN 3 THEN 'year' ELSE 'all' END AS level,
    year, quarter, month, {_MEASURES}
FROM ({_ORDERS_IN_CALENDAR}) GROUP BY ROLLUP (year, quarter, month) HAVING count(*) > 0
"""

MEASURES_BY_CATEGORY_AND_STATUS = f"""
SELECT CASE grouping(product_category, status) WHEN 0 THEN 'category_status'
        WHEN 1 THEN 'category' WHEN 2 THEN 'status' ELSE 'all' END AS level,
    product_category, status, {_MEASURES}
FROM ({ORDERS_WITH_PRODUCTS}) GROUP BY CUBE (product_category, status) HAVING count(*) > 0
"""

WEEKLY_MEASURES_BY_ROLE = f"""
SELECT role_name, year, week, {_MEASURES}
FROM (SELECT *, unnest(['DataReader', 'RegionalAnalyst']) AS role_name FROM ({_ORDERS_IN_CALENDAR}))
WHERE role_name = 'DataReader' OR status IS NULL OR status NOT ILIKE 'cancelled'
GROUP BY role_name, year, week
"""

SMOOTHED_REVENUE = f"""
SELECT if(grouping(order_month) = 1, 'all', order_month) AS period, count(*) AS day_count,
    avg(revenue_7d_avg) AS revenue_7d_avg
FROM (
    SELECT *, coalesce(strftime(order_date, '%Y-%m'), 'none') AS order_month
    FROM ({REVENUE_TREND}))
GROUP BY ROLLUP (order_month) HAVING count(*) > 0
"""

TOP_PRODUCTS = f"""
SELECT product_category,
    row_number() OVER (PARTITION BY product_category ORDER BY cents DESC, product_id)::INT
        AS revenue_rank,
    product_id, product_name, cents::DOUBLE / 100 AS total_revenue, units_sold,
    cents / nullif(sum(cents) OVER (PARTITION BY product_category), 0) AS revenue_share
FROM (
    SELECT product_category, product_id, product_name, sum({to_cents_sql("amount")}) AS cents,
        sum(quantity)::BIGINT AS units_sold
    FROM ({ORDERS_WITH_PRODUCTS}) WHERE product_id IS NOT NULL AND amount IS NOT NULL GROUP BY ALL)
QUALIFY revenue_rank <= 10
"""

_SELECT_WITH_REFRESHED_AT = "SELECT *, NULL AS feature_refreshed_at FROM"

PUBLISHED_RELATIONS = " UNION ALL ".join(
    f"""SELECT '{name}' AS relation_name, '{kind}' AS kind,
        (SELECT list(column_name ORDER BY column_name) FROM (DESCRIBE {query})) AS column_names,
        (SELECT count(*) FROM ({query})) AS row_count"""
    for name, kind, query in (
        ("dim_product", "table", "SELECT * FROM stored_products"),
        ("dim_customer", "table", "SELECT * FROM stored_customers"),
        ("fact_orders", "table", "SELECT * FROM stored_orders"),
        ("daily_revenue_summary", "table", DAILY_REVENUE),
        (
            "customer_features",
            "table",
            f"{_SELECT_WITH_REFRESHED_AT} ({LIFETIME_FEATURES})",
        ),
        ("v_fact_orders", "view", ORDERS_WITH_PRODUCTS),
        ("v_dim_customer_current", "view", CURRENT_CUSTOMERS),
        (
            "v_customer_features",
            "view",
            f"{_SELECT_WITH_REFRESHED_AT} ({FEATURES_WITH_STATUS})",
        ),
        ("v_daily_revenue_summary", "view", REVENUE_TREND),
    )
)

# The remaining queries provide the reference data for evaluating the estimates and models.
EXACT_ACTIVE_CUSTOMERS = """
WITH facts AS (
    SELECT * FROM stored_orders WHERE order_date IS NOT NULL AND customer_id IS NOT NULL
), recent AS (
    SELECT day, day - order_date AS age, customer_id
    FROM (SELECT DISTINCT order_date AS day FROM facts)
    JOIN facts ON order_date BETWEEN day - 29 AND day
)
SELECT day AS order_date, count(*) FILTER (age = 0) AS fact_rows,
    count(DISTINCT customer_id) FILTER (age = 0) AS customers_1d,
    count(DISTINCT customer_id) FILTER (age < 7) AS customers_7d,
    count(DISTINCT customer_id) AS customers_30d
FROM recent GROUP BY day
"""

CUSTOMER_PROFILES = f"""
SELECT customer_id, ln(1 + total_orders) AS orders, ln(1 + greatest(total_spend, 0)) AS spend,
    ln(1 + distinct_products) AS products,
    greatest(least(DATE '2024-03-01' - last_order_date, 365), 0)::DOUBLE AS idle_days
FROM ({LIFETIME_FEATURES}) WHERE customer_id IS NOT NULL
"""

KNOWN_CUSTOMERS = """
SELECT customer_id, count(DISTINCT order_id) FILTER (known) AS known_orders,
    max(order_date) FILTER (known) AS last_order,
    bool_or(order_date BETWEEN DATE '2024-02-01' AND DATE '2024-02-28') AS ordered_again
FROM (
    SELECT *, order_date < DATE '2024-02-01' AND _date < DATE '2024-02-01' AS known
    FROM stored_orders WHERE customer_id IS NOT NULL)
GROUP BY customer_id HAVING bool_or(known)
"""
