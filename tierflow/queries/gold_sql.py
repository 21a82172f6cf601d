"""DuckDB SQL equivalents of ``queries.gold``, excluding columns that vary between runs."""

from tierflow.feeds import SALES
from tierflow.queries.bronze_sql import API_ORDER_LINES, json_records_sql
from tierflow.queries.shared_sql import (
    KNOWN_STATUSES,
    SILVER_FACTS,
    fact_orders_sql,
    to_cents_sql,
    to_utc_sql,
    money_average_sql,
    money_total_sql,
    daily_revenue_sql,
    classify_sales_sql,
    scd2_versions_sql,
)
from tierflow.queries.silver_sql import SILVER_INVENTORY, SILVER_SALES

_IN_WINDOW = "_date BETWEEN DATE '2024-03-02' AND DATE '2024-03-08'"
_IN_MARCH = "order_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'"


def _latest_products_sql(date_filter: str = "true") -> str:
    return f"""
    SELECT product_id, sku, name, category, unit_cost FROM ({SILVER_INVENTORY}) WHERE {date_filter}
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY _date DESC, ingested_at DESC NULLS LAST, sku DESC) = 1
    """


def merged_products_sql(date_filter: str = "true") -> str:
    """Build SQL for the product dimension after upserting silver rows matching ``date_filter``."""
    return f"""
    WITH batch AS ({_latest_products_sql(date_filter)})
    SELECT * FROM batch UNION ALL SELECT * FROM stored_products ANTI JOIN batch USING (product_id)
    """


MERGED_PRODUCTS = merged_products_sql()

DAILY_STATUSES = f"""
SELECT customer_id, status AS last_known_status, _date FROM ({SILVER_SALES})
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id, _date ORDER BY ingested_at DESC NULLS LAST, order_id DESC) = 1
"""


def _merged_customers_sql(statuses_sql: str) -> str:
    """Build SQL for the customer dimension after an SCD2 merge.

    Each current row, whether existing or newly added, expires on the first day its status changes.
    """
    return f"""
    WITH statuses AS ({statuses_sql}), closing AS (
        SELECT *, (
            SELECT min(_date) FROM statuses
            WHERE old.is_current AND statuses.customer_id = old.customer_id
                AND statuses.last_known_status IS DISTINCT FROM old.last_known_status) AS closed_on
        FROM stored_customers AS old
    )
    SELECT customer_id, last_known_status, valid_from, coalesce(closed_on, valid_to) AS valid_to,
        is_current AND closed_on IS NULL AS is_current
    FROM closing
    UNION ALL
    SELECT * FROM ({scd2_versions_sql("statuses", "customer_id", "last_known_status")}) AS added
    WHERE NOT EXISTS (
        SELECT 1 FROM closing WHERE closing.is_current AND closing.customer_id = added.customer_id
            AND coalesce(closed_on > added.valid_from, true))
    """


MERGED_CUSTOMERS = _merged_customers_sql(DAILY_STATUSES)

BACKFILLED_FACTS = f"""
WITH facts AS ({SILVER_FACTS})
SELECT _date, order_id, facts.customer_id, product_id, order_date, amount, sku, category, unit_cost,
    last_known_status, valid_from, valid_to, customer_orders, total_revenue AS day_revenue
FROM facts
LEFT JOIN ({_latest_products_sql()}) USING (product_id)
LEFT JOIN ({daily_revenue_sql("facts")}) USING (order_date)
LEFT JOIN (
    SELECT customer_id, count(DISTINCT order_id) AS customer_orders FROM facts GROUP BY ALL
) USING (customer_id)
LEFT JOIN ({scd2_versions_sql(f"({DAILY_STATUSES})", "customer_id", "last_known_status")}) AS held
    ON held.customer_id = facts.customer_id AND valid_from <= _date AND _date < valid_to
"""

CUSTOMER_CHANGES = f"""
WITH batch AS (
    SELECT customer_id, last_known_status AS new_status FROM ({DAILY_STATUSES})
    QUALIFY _date = max(_date) OVER (PARTITION BY customer_id)
), compared AS (
    SELECT customer_id, new_status, count(is_current) AS current_rows,
        count(is_current) FILTER (last_known_status IS DISTINCT FROM new_status) AS rows_to_close
    FROM batch LEFT JOIN (SELECT * FROM stored_customers WHERE is_current) USING (customer_id)
    GROUP BY ALL
)
SELECT customer_id, new_status,
    CASE WHEN current_rows = 0 THEN 'new' WHEN rows_to_close > 0 THEN 'changed' ELSE 'unchanged'
    END AS change_type,
    rows_to_close, rows_to_close = current_rows AS opens_version
FROM compared
"""

PRODUCT_VERSIONS = scd2_versions_sql(
    f"({SILVER_INVENTORY})", "product_id, sku", "name, category, unit_cost"
)

CUSTOMER_HISTORY_VIOLATIONS = """
SELECT customer_id, count(*) AS versions, count(*) FILTER (is_current) AS current_rows,
    count(*) FILTER (valid_to < valid_from) AS reversed_rows,
    count(*) FILTER (valid_from > previous_end) AS gap_count,
    count(*) FILTER (valid_from < previous_end) AS overlap_count
FROM (
    SELECT *, lag(valid_to) OVER (PARTITION BY customer_id ORDER BY valid_from, valid_to)
        AS previous_end
    FROM stored_customers WHERE customer_id IS NOT NULL)
GROUP BY customer_id
HAVING current_rows != 1 OR reversed_rows > 0 OR gap_count > 0 OR overlap_count > 0
"""

ORDERS_WITH_VERSION = """
SELECT order_id, fact.customer_id, order_date, amount, _date,
    last_known_status AS status_at_order, valid_from AS version_from
FROM (SELECT *, row_number() OVER () AS fact_number FROM stored_orders) AS fact
LEFT JOIN stored_customers AS held
    ON held.customer_id = fact.customer_id AND valid_from <= order_date AND order_date < valid_to
QUALIFY row_number() OVER (
    PARTITION BY fact_number ORDER BY valid_from DESC, last_known_status DESC NULLS LAST) = 1
"""

FACTS_AFTER_WINDOW = f"""
SELECT * FROM stored_orders WHERE NOT {_IN_WINDOW}
UNION ALL SELECT * FROM ({SILVER_FACTS}) WHERE {_IN_WINDOW}
"""

FACTS_AFTER_MARCH_REPLACED = f"""
SELECT * FROM stored_orders WHERE ({_IN_MARCH}) IS NOT TRUE
UNION ALL SELECT * FROM ({SILVER_FACTS}) WHERE {_IN_MARCH}
"""

FACTS_FROM_API = fact_orders_sql(
    classify_sales_sql(f"({json_records_sql(API_ORDER_LINES, SALES)})", "arrival")
)

VALIDATED_WRITE_COUNTS = f"""
SELECT _date, count(*) AS offered_rows, count(kept) AS written_rows,
    count(*) FILTER (quantity < 1) AS refused_rows,
    coalesce({money_total_sql("kept")}, 0) AS written_amount
FROM (SELECT *, if(quantity < 1, NULL, amount) AS kept FROM ({SILVER_FACTS})) GROUP BY _date
"""

DAILY_REVENUE = f"SELECT *, order_date::VARCHAR AS _date FROM ({daily_revenue_sql('stored_orders')})"

REVENUE_AFTER_WINDOW = f"""
WITH touched AS (
    SELECT order_date FROM stored_orders WHERE {_IN_WINDOW}
    UNION SELECT order_date FROM ({SILVER_FACTS}) WHERE {_IN_WINDOW}
)
SELECT *, EXISTS (
    SELECT 1 FROM touched WHERE touched.order_date IS NOT DISTINCT FROM revenue.order_date
) AS recomputed
FROM ({daily_revenue_sql(f"({FACTS_AFTER_WINDOW})")}) AS revenue
"""

LIFETIME_FEATURES = f"""
SELECT customer_id, count(DISTINCT order_id) AS total_orders,
    {money_total_sql("amount")} AS total_spend, {money_average_sql("amount")} AS avg_order_value,
    max(order_date) AS last_order_date, count(DISTINCT product_id) AS distinct_products
FROM stored_orders GROUP BY customer_id
"""

ROLLING_FEATURES = f"""
WITH order_days AS (
    SELECT DISTINCT customer_id, order_date AS feature_date FROM stored_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), known AS (
    SELECT order_days.*, order_date, feature_date - order_date <= 30 AS recent,
        order_id, product_id, if(recent, amount, NULL) AS recent_amount
    FROM order_days LEFT JOIN stored_orders AS fact ON fact.customer_id = order_days.customer_id
        AND order_date < feature_date AND _date < feature_date
)
SELECT customer_id, feature_date, count(DISTINCT order_id) FILTER (recent) AS orders_30d,
    count(DISTINCT product_id) FILTER (recent) AS products_30d,
    coalesce({money_total_sql("recent_amount")}, 0) AS spend_30d,
    (feature_date - max(order_date))::INT AS days_since_last_order
FROM known GROUP BY customer_id, feature_date
"""

REVENUE_BY_CATEGORY = f"""
SELECT order_date, category AS product_category, count(*) AS fact_rows,
    {money_total_sql("amount")} AS total_revenue, count(DISTINCT order_id) AS order_count,
    count(DISTINCT customer_id) AS distinct_customers
FROM ({SILVER_FACTS}) LEFT JOIN ({_latest_products_sql()}) USING (product_id) GROUP BY ALL
"""

_LOAD_DAY_STATUSES = f"SELECT * FROM ({DAILY_STATUSES}) WHERE _date = DATE '2024-03-08'"

REGISTRY_AFTER_LOAD = f"""
WITH facts AS ({FACTS_AFTER_WINDOW})
SELECT 'dim_product' AS table_name, 'data-engineering' AS owner_team, count(*) AS row_count,
    '06:00' AS sla_by_utc
FROM (
    SELECT product_id FROM stored_products
    UNION SELECT product_id FROM ({SILVER_INVENTORY}) WHERE _date = DATE '2024-03-08')
UNION ALL
SELECT 'dim_customer', 'data-engineering', count(*), '06:00'
FROM ({_merged_customers_sql(_LOAD_DAY_STATUSES)}) WHERE is_current
UNION ALL
SELECT 'fact_orders', 'data-engineering', count(*), '06:00' FROM facts WHERE {_IN_WINDOW}
UNION ALL
SELECT 'daily_revenue_summary', 'analytics', count(*), '07:00'
FROM (SELECT DISTINCT order_date FROM facts)
UNION ALL
SELECT 'customer_features', 'ml-platform', count(*), '08:00'
FROM (SELECT DISTINCT customer_id FROM facts)
"""


def _rule_result_sql(
    table: str, rule: str, severity: str, relation: str, failure_predicate: str
) -> str:
    return f"""
    SELECT '{table}' AS table_name, '{rule}' AS rule_name, '{severity}' AS severity,
        count(*) AS checked_count, count(*) FILTER ({failure_predicate}) AS failing_count,
        failing_count = 0 AS passed
    FROM {relation}
    """


_ORDERS_WITH_VALID_AMOUNT = "stored_orders WHERE amount >= 0"
_ORDERS_WITH_VALID_AMOUNT_AND_DATE = (
    f"{_ORDERS_WITH_VALID_AMOUNT} AND order_date IS NOT NULL"
)
_PRODUCTS_WITH_VALID_COST = "stored_products WHERE unit_cost >= 0"
_MISSING_SKU = "coalesce(trim(sku, ' '), '') = ''"
_INVALID_COST = "coalesce(unit_cost, -1) < 0"

GOLD_RULE_RESULTS = " UNION ALL ".join(
    _rule_result_sql(*rule)
    for rule in (
        (
            "fact_orders",
            "non_negative_amount",
            "ERROR",
            "stored_orders",
            "ifnull(amount, -1) < 0",
        ),
        (
            "fact_orders",
            "valid_order_date",
            "ERROR",
            _ORDERS_WITH_VALID_AMOUNT,
            "order_date IS NULL",
        ),
        (
            "fact_orders",
            "known_status",
            "WARNING",
            _ORDERS_WITH_VALID_AMOUNT_AND_DATE,
            f"status NOT IN {KNOWN_STATUSES}",
        ),
        (
            "dim_product",
            "non_negative_unit_cost",
            "ERROR",
            "stored_products",
            _INVALID_COST,
        ),
        (
            "dim_product",
            "non_null_sku_gold",
            "ERROR",
            _PRODUCTS_WITH_VALID_COST,
            _MISSING_SKU,
        ),
    )
)

_VIOLATION_PREDICATES = {
    ("dim_product", "stored_products"): {
        "dim_product_id_not_null": "product_id IS NULL",
        "dim_product_sku_not_null": _MISSING_SKU,
        "dim_product_unit_cost_non_negative": "unit_cost < 0",
    },
    ("dim_customer", "stored_customers"): {
        "dim_customer_id_not_null": "customer_id IS NULL",
        "dim_customer_valid_to_after_from": "valid_to < valid_from",
    },
    ("fact_orders", "stored_orders"): {
        "fact_orders_order_id_not_null": "order_id IS NULL",
        "fact_orders_amount_non_negative": "amount < 0",
        "fact_orders_quantity_positive": "quantity < 1",
        "fact_orders_order_date_not_null": "order_date IS NULL",
    },
    ("daily_revenue_summary", f"({DAILY_REVENUE})"): {
        "daily_revenue_total_non_negative": "total_revenue < 0",
        "daily_revenue_order_count_positive": "order_count < 0",
    },
    ("customer_features", f"({LIFETIME_FEATURES})"): {
        "customer_features_id_not_null": "customer_id IS NULL",
        "customer_features_total_orders_non_negative": "total_orders < 0",
    },
}

CONSTRAINT_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS constraint_name, count(*) AS checked_rows,
        count(*) FILTER ({predicate}) AS violations FROM {relation}"""
    for (table, relation), constraints in _VIOLATION_PREDICATES.items()
    for name, predicate in constraints.items()
)


def _write_outcomes_sql(table: str, relation: str, constraints: dict[str, str]) -> str:
    """Build SQL that counts the rows written and the rows rejected by each constraint.

    The metric tables are computed from the written facts only.
    """
    if not relation.startswith("stored_"):
        any_violation = " OR ".join(
            _VIOLATION_PREDICATES["fact_orders", "stored_orders"].values()
        )
        relation = relation.replace(
            "stored_orders", f"(FROM stored_orders WHERE ({any_violation}) IS NOT TRUE)"
        )
    cases = " ".join(
        f"WHEN {predicate} THEN '{name}'" for name, predicate in constraints.items()
    )
    return f"""
    SELECT '{table}' AS table_name, outcome, count(found) AS row_count
    FROM (SELECT unnest({["written", *constraints]}) AS outcome)
    LEFT JOIN (SELECT CASE {cases} ELSE 'written' END AS found FROM {relation}) ON found = outcome
    GROUP BY outcome
    """


VALIDATED_LOAD_OUTCOMES = " UNION ALL ".join(
    _write_outcomes_sql(*table_spec, constraints)
    for table_spec, constraints in _VIOLATION_PREDICATES.items()
)

ORPHAN_KEYS = f"""
SELECT dimension, missing_key, count(*) AS fact_rows, {money_total_sql("amount")} AS total_amount,
    min(_date) AS first_loaded, max(_date) AS last_loaded
FROM (
    SELECT 'dim_product' AS dimension, product_id AS missing_key, amount, _date
    FROM stored_orders ANTI JOIN stored_products USING (product_id)
    UNION ALL
    SELECT 'dim_customer', customer_id, amount, _date
    FROM stored_orders
    ANTI JOIN (SELECT * FROM stored_customers WHERE is_current) USING (customer_id))
WHERE missing_key IS NOT NULL GROUP BY ALL
"""

FACT_RECONCILIATION = f"""
WITH silver AS ({SILVER_FACTS}), facts AS (
    SELECT *, row_number() OVER (PARTITION BY _date, order_id) AS copy FROM stored_orders
), paired AS (
    SELECT _date, order_id, copy, silver._date IS NOT NULL AS in_silver,
        in_silver AND coalesce(copy, 1) = 1 AS expected,
        coalesce(facts.amount, 0) AS stored, if(expected, silver.amount, 0) AS due,
        row(silver.customer_id, silver.product_id, silver.quantity, silver.unit_price,
            silver.amount, silver.status, silver.order_date)
        IS DISTINCT FROM row(facts.customer_id, facts.product_id, facts.quantity, facts.unit_price,
            facts.amount, facts.status, facts.order_date) AS differs
    FROM silver FULL JOIN facts USING (_date, order_id)
)
SELECT _date, count(*) FILTER (expected) AS silver_rows, count(copy) AS fact_rows,
    count(*) FILTER (copy IS NULL) AS missing_orders,
    count(DISTINCT order_id) FILTER (in_silver AND copy > 0 AND differs) AS changed_orders,
    count(*) FILTER (NOT expected) AS surplus_rows,
    sum({to_cents_sql("stored")} - {to_cents_sql("due")})::DOUBLE / 100 AS revenue_error,
    CASE WHEN silver_rows = 0 THEN 'NO_SILVER' WHEN fact_rows = 0 THEN 'MISSING'
        WHEN missing_orders + changed_orders + surplus_rows > 0 THEN 'OUTDATED' ELSE 'OK'
    END AS status
FROM paired GROUP BY _date
"""

OVERCOUNTED_REVENUE = f"""
SELECT order_date, count(*) AS fact_rows, count(*) FILTER (NOT stands) AS outdated_rows,
    coalesce({money_total_sql("amount")}, 0) AS reported_revenue,
    coalesce({money_total_sql("if(stands, amount, NULL)")}, 0) AS standing_revenue,
    coalesce({money_total_sql("if(stands, NULL, amount)")}, 0) AS overcount
FROM (
    SELECT *, order_id IS NULL OR row_number() OVER (
        PARTITION BY order_id
        ORDER BY _date DESC, {to_cents_sql("amount")} DESC NULLS LAST, order_date DESC NULLS LAST
    ) = 1 AS stands
    FROM stored_orders)
GROUP BY order_date
"""

REGISTRY_ENTRIES = f"""
SELECT table_name, owner_team, last_refreshed_at, row_count, sla_by_utc, description,
    count(*) OVER entries AS writes, max(last_refreshed_at) OVER entries AS newest_refresh
FROM {to_utc_sql("registry_writes", "last_refreshed_at")}
WINDOW entries AS (PARTITION BY table_name)
QUALIFY write_id = max(write_id) OVER entries
"""
