"""DuckDB SQL for the expected ``queries.streams`` tables after all input is processed."""

from tierflow.queries.shared_sql import (
    BRONZE_WRITES,
    CLASSIFIED_SALES,
    to_utc_sql,
    money_total_sql,
    silver_inventory_sql,
    scd2_versions_sql,
)
from tierflow.queries.silver_sql import CLASSIFIED_INVENTORY_FROM_FILES

_VALID_SALES = f"""(
    SELECT * FROM ({CLASSIFIED_SALES})
    WHERE bronze_rule IS NULL AND amount > 0 AND order_date IS NOT NULL)"""
_ORDER_BY_LATEST = "ORDER BY _date DESC, ingested_at DESC NULLS LAST, _id DESC"

SILVER_FROM_STOCK_FILES = silver_inventory_sql(CLASSIFIED_INVENTORY_FROM_FILES)

LATEST_ORDERS = f"""
SELECT order_id, customer_id, product_id, quantity, unit_price, amount, status, order_date,
    ingested_at, _date, count(*) OVER (PARTITION BY order_id) AS versions
FROM {_VALID_SALES} QUALIFY row_number() OVER (PARTITION BY order_id {_ORDER_BY_LATEST}) = 1
"""

RESTATED_REVENUE = f"""
SELECT order_date::DATE AS order_date, {money_total_sql("amount")} AS total_revenue,
    count(*) AS order_count, count(DISTINCT customer_id) AS distinct_customers
FROM (
    SELECT * FROM {_VALID_SALES} WHERE _date - order_date::DATE <= 6
    QUALIFY row_number() OVER (PARTITION BY order_id {_ORDER_BY_LATEST}) = 1)
GROUP BY ALL
"""

_DAILY_CUSTOMER_STATUS = f"""(
    SELECT customer_id, status AS last_known_status, _date FROM {_VALID_SALES}
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, _date {_ORDER_BY_LATEST}) = 1)"""

CUSTOMER_VERSIONS = scd2_versions_sql(
    _DAILY_CUSTOMER_STATUS, "customer_id", "last_known_status"
)

HOURLY_DISTINCT_RESULTS = f"""
SELECT date_trunc('hour', time_generated) AS hour_start, job_name,
    count(*) FILTER (status = 'Succeeded') AS succeeded,
    count(*) FILTER (status = 'Failed') AS failed, 100 * succeeded / count(*) AS success_rate
FROM (
    SELECT DISTINCT run_id, job_name, status, time_generated FROM {to_utc_sql("run_log")}
    WHERE status IN ('Succeeded', 'Failed'))
GROUP BY hour_start, job_name
"""

RUN_OUTCOMES = f"""
SELECT run_id, min(job_name) AS job_name,
    min(time_generated) FILTER (status = 'InProgress') AS started_at,
    min(time_generated) FILTER (is_end) AS ended_at,
    coalesce(first(status ORDER BY time_generated, status) FILTER (is_end), 'Open') AS outcome,
    (epoch_us(ended_at) - epoch_us(started_at)) / 1000000 AS duration_seconds,
    duration_seconds > 3600 AS over_limit
FROM (SELECT *, status IN ('Succeeded', 'Failed', 'Cancelled') AS is_end FROM {to_utc_sql("run_log")})
GROUP BY run_id
"""

INGESTION_GAPS = f"""
SELECT *, (
    coalesce(epoch_us(resumed_at), (SELECT epoch_us(max(time_generated)) FROM storage_log))
    - epoch_us(silent_from)) / 3600000000 AS silent_hours
FROM (
    SELECT source, time_generated AS silent_from,
        lead(time_generated) OVER (PARTITION BY source ORDER BY time_generated) AS resumed_at
    FROM (SELECT DISTINCT * FROM ({BRONZE_WRITES})))
WHERE silent_hours > 6
"""
