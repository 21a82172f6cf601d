"""Shared fragments of the DuckDB reference SQL used to test the Spark queries.

The SQL favors readability over performance and shares no logic with the Spark code.
All timestamps are timezone-naive UTC.
"""

NOW = "TIMESTAMP '2024-03-21 12:00:00'"
KNOWN_STATUSES = "('pending', 'processing', 'shipped', 'delivered', 'cancelled')"

_ISO_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    r"(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?)?"
)


def parse_timestamp_sql(expr: str) -> str:
    """Build SQL that parses an ISO 8601 string as a UTC timestamp, or null if it is invalid."""
    return rf"""CASE WHEN regexp_full_match({expr}, '{_ISO_TIMESTAMP_PATTERN}') AND {expr} NOT LIKE '0000%'
        THEN TRY_CAST(regexp_replace({expr}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
            - to_minutes(CASE WHEN regexp_matches({expr}, '[+-]\d\d:\d\d$')
                THEN ({expr}[-6] || '1')::INT * ({expr}[-5:-4]::INT * 60 + {expr}[-2:]::INT)
                ELSE 0 END) END"""


def to_utc_sql(table: str, column: str = "time_generated") -> str:
    """Build a subquery that converts ``column`` to naive UTC, regardless of the session time zone."""
    return f"(SELECT * REPLACE (make_timestamp(epoch_us({column})) AS {column}) FROM {table})"


def to_cents_sql(amount: str) -> str:
    """Build SQL that converts an amount to integer cents using decimal rounding."""
    return f"(round({amount}::VARCHAR::DECIMAL(30, 8), 2) * 100)::HUGEINT"


def money_total_sql(amount: str) -> str:
    """Build a SQL aggregate for the exact sum of the amounts, each rounded to the cent."""
    return f"sum({to_cents_sql(amount)})::DOUBLE / 100"


def money_average_sql(amount: str) -> str:
    """Build a SQL aggregate for the mean amount, rounded to the cent using integer arithmetic."""
    total = f"sum({to_cents_sql(amount)})"
    count = f"nullif(count({amount}), 0)"
    return f"(sign({total}) * ((2 * abs({total}) + {count}) // (2 * {count})))::DOUBLE / 100"


def _classify_records_sql(
    bronze_sql: str, key: str, arrival_col: str, silver_rule: str, silver_flag: str
) -> str:
    return f"""
    WITH ranked AS (
        SELECT *, bronze_rule IS NULL AND row_number() OVER (
            PARTITION BY _date, {key}, bronze_rule IS NULL
            ORDER BY ingested_at DESC NULLS LAST, {arrival_col} DESC) = 1 AS won
        FROM ({bronze_sql})
    ), checked AS (
        SELECT *, coalesce(bronze_rule, CASE WHEN won THEN {silver_rule} END) AS _rule_name
        FROM ranked
    )
    SELECT *,
        CASE WHEN _rule_name IS NOT NULL THEN 'quarantined' WHEN won THEN 'clean'
            ELSE 'superseded' END AS outcome,
        CASE WHEN bronze_rule IS NOT NULL THEN 'bronze'
            WHEN _rule_name IS NOT NULL THEN 'silver' END AS stage,
        nullif(list_filter([
            CASE WHEN bronze_rule IS NULL THEN bronze_flag END,
            CASE WHEN won AND _rule_name IS NULL THEN {silver_flag} END
        ], lambda flag: flag IS NOT NULL), []) AS _dq_flags
    FROM checked
    """


def classify_sales_sql(records: str, arrival_col: str = "_id") -> str:
    """Build SQL that normalizes order records and adds ``outcome``, failed rule, flags and ``raw``."""
    bronze_sql = f"""
    SELECT raw.* REPLACE (
            trim(raw.order_id, ' ') AS order_id, trim(raw.customer_id, ' ') AS customer_id,
            trim(raw.product_id, ' ') AS product_id, lower(trim(raw.status, ' ')) AS status,
            {parse_timestamp_sql("raw.order_date")} AS order_date, {parse_timestamp_sql("raw.ingested_at")} AS ingested_at),
        raw,
        CASE WHEN raw._corrupt_record IS NOT NULL THEN 'no_corrupt_record'
            WHEN raw.order_id IS NULL THEN 'no_null_order_id'
            WHEN coalesce(raw.unit_price, 0) <= 0 THEN 'positive_unit_price' END AS bronze_rule,
        CASE WHEN raw.status NOT IN {KNOWN_STATUSES} THEN 'valid_status' END AS bronze_flag
    FROM {records} AS raw
    """
    silver_rule = """CASE WHEN order_date IS NULL THEN 'no_null_order_date'
        WHEN coalesce(amount, 0) <= 0 THEN 'positive_amount' END"""
    silver_flag = "CASE WHEN coalesce(quantity, 0) < 1 THEN 'quantity_at_least_one' END"
    return _classify_records_sql(
        bronze_sql, "order_id", arrival_col, silver_rule, silver_flag
    )


def classify_inventory_sql(records: str, arrival_col: str = "_id") -> str:
    """Build SQL that normalizes inventory records and adds ``outcome``, failed rule, flags and ``raw``."""
    bronze_sql = f"""
    SELECT raw.* REPLACE (
            trim(raw.product_id, ' ') AS product_id, trim(raw.sku, ' ') AS sku,
            trim(raw.name, ' ') AS name, trim(raw.category, ' ') AS category,
            {parse_timestamp_sql("raw.last_updated")} AS last_updated,
            {parse_timestamp_sql("raw.ingested_at")} AS ingested_at),
        raw,
        CASE WHEN raw._corrupt_record IS NOT NULL THEN 'no_corrupt_record'
            WHEN raw.product_id IS NULL THEN 'no_null_product_id'
            WHEN raw.stock_qty < 0 THEN 'non_negative_stock_qty' END AS bronze_rule,
        CASE WHEN coalesce(trim(raw.category, ' '), 'UNKNOWN') = 'UNKNOWN'
            THEN 'valid_category' END AS bronze_flag
    FROM {records} AS raw
    """
    silver_rule = """CASE WHEN coalesce(sku, '') = '' THEN 'no_null_sku'
        WHEN coalesce(unit_cost, 0) <= 0 THEN 'positive_unit_cost' END"""
    silver_flag = (
        "CASE WHEN coalesce(reorder_level, -1) < 0 THEN 'reorder_level_positive' END"
    )
    return _classify_records_sql(
        bronze_sql, "product_id, sku", arrival_col, silver_rule, silver_flag
    )


def silver_inventory_sql(classified_sql: str) -> str:
    """Build SQL that selects the silver rows from a ``classify_inventory_sql`` query."""
    return f"""
    SELECT product_id, sku, name, category, stock_qty, reorder_level, unit_cost, last_updated,
        ingested_at, 'inventory' AS _source, _date, _dq_flags
    FROM ({classified_sql}) WHERE outcome = 'clean'
    """


def fact_orders_sql(classified_sql: str) -> str:
    """Build SQL that derives the order fact rows from a ``classify_sales_sql`` query."""
    return f"""
    SELECT order_id, customer_id, product_id, quantity, unit_price, amount, status,
        order_date::DATE AS order_date, _date
    FROM ({classified_sql}) WHERE outcome = 'clean'
    """


def daily_revenue_sql(facts: str) -> str:
    """Build SQL that aggregates a fact relation into daily revenue metrics."""
    return f"""
    SELECT order_date, {money_total_sql("amount")} AS total_revenue,
        count(DISTINCT order_id) AS order_count, {money_average_sql("amount")} AS avg_order_value,
        count(DISTINCT customer_id) AS distinct_customers
    FROM {facts} GROUP BY order_date
    """


def scd2_versions_sql(snapshots: str, key: str, tracked_cols: str) -> str:
    """Build SQL that derives SCD Type 2 versions from snapshots with one row per key and ``_date``."""
    return f"""
    SELECT {key}, {tracked_cols}, _date AS valid_from,
        coalesce(lead(_date) OVER days, DATE '9999-12-31') AS valid_to,
        lead(_date) OVER days IS NULL AS is_current
    FROM (
        SELECT * FROM {snapshots}
        QUALIFY row({tracked_cols}) IS DISTINCT FROM
            lag(row({tracked_cols})) OVER (PARTITION BY {key} ORDER BY _date))
    WINDOW days AS (PARTITION BY {key} ORDER BY _date)
    """


CLASSIFIED_SALES = classify_sales_sql("bronze_sales")
CLASSIFIED_INVENTORY = classify_inventory_sql("bronze_inventory")
SILVER_FACTS = fact_orders_sql(CLASSIFIED_SALES)

BRONZE_WRITES = f"""
SELECT source, time_generated FROM (
    SELECT time_generated, instr(translate(uri, 'BRONZE', 'bronze'), '/bronze/') AS found,
        split_part(split_part(uri[found + 8:], '/', 1), '?', 1) AS source
    FROM {to_utc_sql("storage_log")} WHERE operation_name IN ('PutBlob', 'PutBlock'))
WHERE found > 0 AND source != ''
"""
