"""DuckDB reference SQL for ``queries.silver``, excluding columns that vary between runs."""

from tierflow.feeds import INVENTORY, SALES
from tierflow.queries.bronze_sql import (
    CSV_ORDER_RECORDS,
    csv_cells_sql,
    file_lines_sql,
    json_records_sql,
)
from tierflow.queries.shared_sql import (
    CLASSIFIED_INVENTORY,
    KNOWN_STATUSES,
    CLASSIFIED_SALES,
    parse_timestamp_sql,
    classify_inventory_sql,
    classify_sales_sql,
    silver_inventory_sql,
)

SILVER_SALES = f"""
SELECT order_id, customer_id, product_id, quantity, unit_price, amount, status, order_date,
    ingested_at, 'sales' AS _source, _date, _dq_flags
FROM ({CLASSIFIED_SALES}) WHERE outcome = 'clean'
"""

SILVER_INVENTORY = silver_inventory_sql(CLASSIFIED_INVENTORY)

SILVER_CUSTOMERS = f"""
SELECT kept[1] AS customer_id, kept[2] AS first_name, kept[3] AS last_name, kept[4] AS email,
    kept[5] AS tier, kept[6] AS region, {parse_timestamp_sql("kept[7]")} AS signup_date,
    {parse_timestamp_sql("kept[8]")} AS ingested_at, _date
FROM (
    SELECT *, list_transform(cells, lambda cell: nullif(trim(cell, ' '), '')) AS kept
    FROM ({csv_cells_sql("customers")}))
WHERE len(kept) = 8 AND kept[1] IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY _date, customer_id ORDER BY ingested_at DESC NULLS LAST, arrival DESC) = 1
"""

CLASSIFIED_SALES_FROM_FILES = classify_sales_sql(
    f"({json_records_sql(file_lines_sql('sales', '.ndjson'), SALES)})", "arrival"
)
CLASSIFIED_INVENTORY_FROM_FILES = classify_inventory_sql(
    f"({json_records_sql(file_lines_sql('inventory', '.ndjson'), INVENTORY)})",
    "arrival",
)

_NDJSON_AND_CSV_ORDERS = f"""(
    ({json_records_sql(file_lines_sql("sales", ".ndjson"), SALES)}) UNION ALL ({CSV_ORDER_RECORDS}))"""

HASHED_SALES_FROM_ALL_FILES = f"""
SELECT {", ".join(SALES.fields)}, 'sales' AS _source, _date, _dq_flags,
    sha256(order_id) AS _row_hash
FROM ({classify_sales_sql(_NDJSON_AND_CSV_ORDERS, "arrival")}) WHERE outcome = 'clean'
"""

FILE_LOAD_SUMMARY = f"""
WITH fates AS (
    SELECT 'sales' AS source, _date, outcome, stage, _dq_flags FROM ({CLASSIFIED_SALES_FROM_FILES})
    UNION ALL
    SELECT 'inventory', _date, outcome, stage, _dq_flags FROM ({CLASSIFIED_INVENTORY_FROM_FILES})
), folders AS (
    SELECT DISTINCT source, _date FROM landed_files
    WHERE source IN ('sales', 'inventory') AND ends_with(file_name, '.ndjson')
)
SELECT source, _date, count(outcome) AS bronze_rows,
    count(*) FILTER (stage = 'bronze') AS quarantine_rows,
    count(*) FILTER (outcome = 'superseded') AS duplicate_rows,
    count(*) FILTER (stage = 'silver') AS silver_rejects,
    count(*) FILTER (outcome = 'clean') AS silver_rows,
    count(_dq_flags) FILTER (outcome = 'clean') AS warning_rows
FROM folders LEFT JOIN fates USING (source, _date) GROUP BY source, _date
"""

NORMALIZED_SALES = f"""
SELECT _id, order_id, customer_id, product_id, quantity, unit_price, amount, status, order_date,
    ingested_at
FROM ({CLASSIFIED_SALES})
"""

NORMALIZED_INVENTORY = f"""
SELECT _id, product_id, sku, name, category, stock_qty, reorder_level, unit_cost, last_updated,
    ingested_at
FROM ({CLASSIFIED_INVENTORY})
"""

LATEST_ORDER_RECORDS = f"""
SELECT _id, _date, cleaned.* EXCLUDE (_id)
FROM ({NORMALIZED_SALES}) AS cleaned JOIN (SELECT _id, _date FROM bronze_sales) USING (_id)
QUALIFY row_number() OVER (
    PARTITION BY _date, order_id ORDER BY ingested_at DESC NULLS LAST, _id DESC) = 1
"""

LATEST_STOCK_RECORDS = f"""
SELECT _id, _date, cleaned.* EXCLUDE (_id)
FROM ({NORMALIZED_INVENTORY}) AS cleaned JOIN (SELECT _id, _date FROM bronze_inventory) USING (_id)
QUALIFY row_number() OVER (
    PARTITION BY _date, product_id, sku ORDER BY ingested_at DESC NULLS LAST, _id DESC) = 1
"""

KEY_HASHES = """
SELECT 'sales' AS _source, _id, sha256(coalesce(trim(order_id, ' '), chr(0))) AS _row_hash
FROM bronze_sales
UNION ALL
SELECT 'inventory', _id,
    sha256(coalesce(trim(product_id, ' '), chr(0)) || chr(1) || coalesce(trim(sku, ' '), chr(0)))
FROM bronze_inventory
"""

MAPPED_STATUSES = f"""
SELECT _id, raw_status,
    CASE plain WHEN 'canceled' THEN 'cancelled' WHEN 'in transit' THEN 'shipped'
        WHEN 'in_transit' THEN 'shipped' WHEN 'complete' THEN 'delivered'
        WHEN 'new' THEN 'pending' ELSE plain END AS status,
    coalesce(status IN {KNOWN_STATUSES}, false) AS is_known
FROM (SELECT _id, status AS raw_status, lower(trim(status, ' ')) AS plain FROM bronze_sales)
"""

_OUTCOME_COLUMNS = "_id, _date, outcome, stage, _rule_name, _dq_flags"
SALES_RECORD_OUTCOMES = f"SELECT {_OUTCOME_COLUMNS} FROM ({CLASSIFIED_SALES})"
INVENTORY_RECORD_OUTCOMES = f"SELECT {_OUTCOME_COLUMNS} FROM ({CLASSIFIED_INVENTORY})"

_ALL_RECORD_OUTCOMES = f"""
SELECT 'sales' AS source, {_OUTCOME_COLUMNS}, order_id AS gold_key FROM ({CLASSIFIED_SALES})
UNION ALL
SELECT 'inventory', {_OUTCOME_COLUMNS}, product_id FROM ({CLASSIFIED_INVENTORY})
"""

QUARANTINED_RECORDS = f"""
SELECT 'sales' AS _source, _id, _date, stage, _rule_name, raw.order_id, raw.product_id,
    NULL AS sku, raw.amount, NULL AS unit_cost, raw.ingested_at, _corrupt_record
FROM ({CLASSIFIED_SALES}) WHERE outcome = 'quarantined'
UNION ALL
SELECT 'inventory', _id, _date, stage, _rule_name, NULL, raw.product_id,
    raw.sku, NULL, raw.unit_cost, raw.ingested_at, _corrupt_record
FROM ({CLASSIFIED_INVENTORY}) WHERE outcome = 'quarantined'
"""

_LOAD_RULES = """
    ('sales', 'bronze', 'no_corrupt_record', 'ERROR'),
    ('sales', 'bronze', 'no_null_order_id', 'ERROR'),
    ('sales', 'bronze', 'positive_unit_price', 'ERROR'),
    ('sales', 'bronze', 'valid_status', 'WARNING'),
    ('sales', 'silver', 'no_null_order_date', 'ERROR'),
    ('sales', 'silver', 'positive_amount', 'ERROR'),
    ('sales', 'silver', 'quantity_at_least_one', 'WARNING'),
    ('inventory', 'bronze', 'no_corrupt_record', 'ERROR'),
    ('inventory', 'bronze', 'no_null_product_id', 'ERROR'),
    ('inventory', 'bronze', 'non_negative_stock_qty', 'ERROR'),
    ('inventory', 'bronze', 'valid_category', 'WARNING'),
    ('inventory', 'silver', 'no_null_sku', 'ERROR'),
    ('inventory', 'silver', 'positive_unit_cost', 'ERROR'),
    ('inventory', 'silver', 'reorder_level_positive', 'WARNING')
"""

_GOLD_RULES = """
    ('sales', 'gold', 'non_negative_amount', 'ERROR'),
    ('sales', 'gold', 'valid_order_date', 'ERROR'),
    ('sales', 'gold', 'known_status', 'WARNING'),
    ('inventory', 'gold', 'non_negative_unit_cost', 'ERROR'),
    ('inventory', 'gold', 'non_null_sku_gold', 'ERROR')
"""

RULE_RESULTS = f"""
WITH rules (source, tier, rule_name, severity) AS (VALUES {_LOAD_RULES}), counted AS (
    SELECT _date, tier || '_' || source AS table_name, rule_name, severity,
        count(*) FILTER (_rule_name = rule_name OR list_contains(_dq_flags, rule_name)) AS failing
    FROM ({_ALL_RECORD_OUTCOMES}) JOIN rules USING (source) GROUP BY ALL
)
SELECT * EXCLUDE (failing), failing = 0 AS passed, failing AS failing_count FROM counted
"""

RULE_IMPACT = f"""
WITH findings AS (
    SELECT 'sales' AS source, _id, unnest([
        ('no_corrupt_record', _corrupt_record IS NOT NULL),
        ('no_null_order_id', order_id IS NULL),
        ('positive_unit_price', coalesce(unit_price, 0) <= 0),
        ('valid_status', raw.status NOT IN {KNOWN_STATUSES}),
        ('no_null_order_date', order_date IS NULL),
        ('positive_amount', coalesce(amount, 0) <= 0),
        ('quantity_at_least_one', coalesce(quantity, 0) < 1),
        ('non_negative_amount', coalesce(amount, -1) < 0),
        ('valid_order_date', order_date IS NULL),
        ('known_status', status NOT IN {KNOWN_STATUSES})]) AS finding
    FROM ({CLASSIFIED_SALES})
    UNION ALL
    SELECT 'inventory', _id, unnest([
        ('no_corrupt_record', _corrupt_record IS NOT NULL),
        ('no_null_product_id', product_id IS NULL),
        ('non_negative_stock_qty', stock_qty < 0),
        ('valid_category', coalesce(category, 'UNKNOWN') = 'UNKNOWN'),
        ('no_null_sku', coalesce(sku, '') = ''),
        ('positive_unit_cost', coalesce(unit_cost, 0) <= 0),
        ('reorder_level_positive', coalesce(reorder_level, -1) < 0),
        ('non_negative_unit_cost', coalesce(unit_cost, -1) < 0),
        ('non_null_sku_gold', coalesce(sku, '') = '')])
    FROM ({CLASSIFIED_INVENTORY})
), rules (source, tier, rule_name, severity) AS (VALUES {_LOAD_RULES}, {_GOLD_RULES}
), failures AS (
    SELECT rules.*, count(*) FILTER (severity = 'ERROR') OVER (
        PARTITION BY rules.source, _id ORDER BY list_position(['bronze', 'silver', 'gold'], tier)
    ) - (severity = 'ERROR')::INT AS other_errors
    FROM findings JOIN rules ON rules.source = findings.source AND rule_name = finding[1]
    WHERE finding[2]
)
SELECT tier || '_' || source AS table_name, rule_name, severity,
    count(other_errors) AS failing_rows, count(*) FILTER (other_errors = 0) AS decisive_rows
FROM rules LEFT JOIN failures USING (source, tier, rule_name, severity) GROUP BY ALL
"""

OUT_OF_RANGE_ORDERS = f"""
SELECT _date, order_id, customer_id, amount, _dq_flags, 'amount_positive_range' AS _rule_name
FROM ({SILVER_SALES}) WHERE amount NOT BETWEEN 0 AND 1000000
"""

ROWS_PER_TIER = f"""
SELECT source, _date, count(*) AS bronze_rows,
    count(*) FILTER (outcome = 'quarantined') AS quarantine_rows,
    count(*) FILTER (outcome = 'superseded') AS duplicate_rows,
    count(*) FILTER (outcome = 'clean') AS silver_rows,
    count(DISTINCT gold_key) FILTER (outcome = 'clean') AS gold_rows,
    (bronze_rows - gold_rows) / bronze_rows AS attrition
FROM ({_ALL_RECORD_OUTCOMES}) GROUP BY source, _date
"""

RESOLVED_REJECTS = f"""
WITH fates AS ({CLASSIFIED_SALES})
SELECT reject._id, reject._date, reject.order_id, reject._rule_name,
    min(good._date) AS resolved_on, (min(good._date) - reject._date)::INT AS days_open
FROM fates AS reject LEFT JOIN (SELECT * FROM fates WHERE outcome = 'clean') AS good
    ON good.order_id = reject.order_id AND good._date >= reject._date
WHERE reject.outcome = 'quarantined' AND reject.order_id IS NOT NULL
GROUP BY reject._id, reject._date, reject.order_id, reject._rule_name
"""

CORRECTION_DELAYS = f"""
WITH delivered AS (
    SELECT 'sales' AS source, 7 AS window_days, [order_id] AS id, order_date::DATE AS event_day,
        _date, json_array(customer_id, product_id, quantity, unit_price, amount, status) AS content
    FROM ({SILVER_SALES})
    UNION ALL
    SELECT 'inventory', 2, [product_id, sku], last_updated::DATE,
        _date, json_array(name, category, stock_qty, reorder_level, unit_cost)
    FROM ({SILVER_INVENTORY})
), corrected AS (
    SELECT source, window_days, greatest(_date - event_day, 0)::INT AS delay_days
    FROM delivered WHERE event_day IS NOT NULL
    QUALIFY content != lag(content) OVER (PARTITION BY source, id, event_day ORDER BY _date)
)
SELECT source, delay_days, count(*) AS corrections, max(rank) AS share_caught,
    delay_days < any_value(window_days) AS in_window
FROM (SELECT *, cume_dist() OVER (PARTITION BY source ORDER BY delay_days) AS rank FROM corrected)
GROUP BY source, delay_days
"""
