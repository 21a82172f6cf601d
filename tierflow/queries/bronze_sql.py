"""DuckDB SQL equivalents of ``queries.bronze``, excluding nondeterministic columns."""

from tierflow.feed import Feed
from tierflow.feeds import INVENTORY, SALES
from tierflow.queries.shared_sql import parse_timestamp_sql

LATEST_FILES = """
SELECT *, count(*) OVER same_path AS uploads FROM landed_files
WINDOW same_path AS (PARTITION BY source, _date, file_name)
QUALIFY file_id = max(file_id) OVER same_path
"""


def file_lines_sql(source: str, extension: str) -> str:
    """Build SQL that selects non-blank lines; ``arrival`` holds the file ID and line number."""
    return rf"""
    SELECT _date, line, [file_id, number] AS arrival FROM (
        SELECT _date, file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS number
        FROM (
            SELECT *, regexp_split_to_array(content, '\r?\n') AS lines FROM ({LATEST_FILES})
            WHERE source = '{source}' AND ends_with(file_name, '{extension}')))
    WHERE regexp_matches(line, '\S')
    """


def json_records_sql(lines_sql: str, feed: Feed) -> str:
    """Build SQL that parses JSON lines with the feed's schema."""
    allowed_types = {
        "bigint": "'BIGINT', 'UBIGINT'",
        "double": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    }
    type_checks = " AND ".join(
        f"""((doc ->> '{name}') IS NULL OR json_type(doc, '{name}') IN ({allowed_types[data_type]})
            AND TRY_CAST(doc ->> '{name}' AS {data_type}) IS NOT NULL)"""
        for name, data_type in feed.fields.items()
        if data_type in allowed_types
    )
    select_list = ", ".join(
        f"CASE WHEN fits THEN TRY_CAST(doc ->> '{name}' AS {data_type}) END AS {name}"
        for name, data_type in feed.fields.items()
    )
    return f"""
    SELECT {select_list}, CASE WHEN NOT fits THEN line END AS _corrupt_record, _date, arrival FROM (
        SELECT *, coalesce(json_type(doc) = 'OBJECT' AND {type_checks}, false) AS fits
        FROM (SELECT *, TRY_CAST(line AS JSON) AS doc FROM ({lines_sql})))
    """


def csv_cells_sql(source: str) -> str:
    """Build SQL that splits a source's CSV lines into ``cells``, skipping each file's header."""
    cell_pattern = '("([^"]|"")*"|[^",][^,]*|),'
    return f"""
    SELECT *, CASE WHEN regexp_full_match(line || ',', '({cell_pattern})*') THEN list_transform(
        regexp_extract_all(line || ',', '{cell_pattern}', 1),
        lambda cell: nullif(if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell), '')
    ) ELSE [] END AS cells
    FROM ({file_lines_sql(source, ".csv")}) WHERE arrival[2] > 1
    """


def _api_pages_sql(source: str, key: str) -> str:
    return f"""
    SELECT source, _date, pull_id, url, response_id,
        CASE json_type(held) WHEN 'ARRAY' THEN json_extract(held, '$[*]')
        WHEN 'NULL' THEN NULL ELSE if(held IS NULL, NULL, [held]) END AS records
    FROM (
        SELECT *, TRY_CAST(body AS JSON) AS doc,
            if(json_type(doc) = 'ARRAY', doc, json_extract(doc, '{key}')) AS held
        FROM api_pages WHERE source = '{source}' AND http_status BETWEEN 200 AND 299
        QUALIFY response_id = max(response_id) OVER (PARTITION BY pull_id, url))
    """


API_ORDER_LINES = f"""
SELECT *, [response_id, position] AS arrival FROM (
    SELECT _date, response_id, (generate_subscripts(records, 1) - 1)::INT AS position,
        coalesce(unnest(records)::VARCHAR, 'null') AS line
    FROM ({_api_pages_sql("sales", "orders")}))
"""

LANDED_ORDERS = f"""
SELECT _date, response_id, position, line ->> 'order_id' AS order_id FROM ({API_ORDER_LINES})
"""

LANDED_STOCK_DAYS = f"""
SELECT _date, count(*) AS page_count, count(*) - count(records) AS bad_pages,
    coalesce(sum(len(records)), 0)::BIGINT AS record_count,
    list_unique(flatten(list(
        list_transform(records, lambda record: record ->> 'product_id')
    )))::BIGINT AS distinct_products
FROM ({_api_pages_sql("inventory", "snapshots")}) GROUP BY _date
"""

PARTNER_FILES = f"""
SELECT _date, file_name, 'bronze/partner-drops/' || _date || '/' || file_name AS path,
    strlen(content) AS size_bytes, sha256(content) AS sha256, uploads
FROM ({LATEST_FILES}) WHERE source = 'partner-drops'
"""

NDJSON_ORDERS = f"""
SELECT * EXCLUDE (_date, arrival), 'sales' AS _source, _date
FROM ({json_records_sql(file_lines_sql("sales", ".ndjson"), SALES)})
"""

CSV_ORDER_RECORDS = rf"""
WITH checked AS (
    SELECT *, len(cells) = 9
        AND (cells[4] IS NULL OR regexp_full_match(cells[4], ' *[+-]?\d+ *')
            AND TRY_CAST(cells[4] AS BIGINT) IS NOT NULL)
        AND regexp_full_match(coalesce(cells[5], '0'), ' *[+-]?\d+(\.\d+)? *')
        AND regexp_full_match(coalesce(cells[6], '0'), ' *[+-]?\d+(\.\d+)? *') AS fits,
        if(fits, cells, []) AS kept
    FROM ({csv_cells_sql("sales")})
)
SELECT kept[1] AS order_id, kept[2] AS customer_id, kept[3] AS product_id,
    kept[4]::BIGINT AS quantity, kept[5]::DOUBLE AS unit_price, kept[6]::DOUBLE AS amount,
    kept[7] AS status, kept[8] AS order_date, kept[9] AS ingested_at,
    if(fits, NULL, line) AS _corrupt_record, _date, arrival
FROM checked
"""

CSV_ORDERS = f"SELECT * EXCLUDE (arrival) FROM ({CSV_ORDER_RECORDS})"


def _schema_drift_sql(feed: Feed) -> str:
    return f"""
    SELECT '{feed.name}' AS source, _date, field_name,
        CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer'
            WHEN 'UBIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'float' ELSE lower(kind)
        END AS json_type,
        count(*) AS records, field_name IN {tuple(feed.fields)} AS in_schema
    FROM (
        SELECT _date, member.key AS field_name, member.type AS kind
        FROM (
            SELECT *, TRY_CAST(line AS JSON) AS doc FROM ({file_lines_sql(feed.name, ".ndjson")})
            WHERE json_type(doc) = 'OBJECT'
        ), json_each(doc) AS member
        QUALIFY member.id = max(member.id) OVER (PARTITION BY arrival, member.key))
    GROUP BY ALL
    """


FIELD_TYPES = f"{_schema_drift_sql(SALES)} UNION ALL {_schema_drift_sql(INVENTORY)}"

DELIVERY_COMPLETENESS = f"""
WITH due AS (
    SELECT unnest(['sales', 'inventory', 'partner-drops']) AS source, _date FROM (
        SELECT unnest(generate_series(min(_date), max(_date), INTERVAL 1 DAY))::DATE AS _date
        FROM landed_files)
)
SELECT source, _date, count(file_id) AS file_count,
    coalesce(sum(strlen(content)), 0)::BIGINT AS total_bytes,
    CASE WHEN file_count = 0 THEN 'MISSING' WHEN total_bytes = 0 THEN 'EMPTY' ELSE 'OK'
    END AS status
FROM due LEFT JOIN ({LATEST_FILES}) USING (source, _date) GROUP BY source, _date
"""

DUPLICATE_UPLOADS = f"""
SELECT file_id, _date, file_name, first_value(file_id) OVER batch AS original_file_id,
    (_date - first_value(_date) OVER batch)::INT AS days_after, days_after <= 6 AS in_window
FROM ({LATEST_FILES}) WHERE source = 'partner-drops' AND content != ''
WINDOW batch AS (PARTITION BY content ORDER BY _date, file_id)
QUALIFY file_id != original_file_id
"""

_PAGINATION_CTES = """
answered AS (
    SELECT pull_id, url, TRY_CAST(body AS JSON) AS doc FROM responses
    WHERE http_status BETWEEN 200 AND 299
    QUALIFY response_id = max(response_id) OVER (PARTITION BY pull_id, url)
), linked AS (
    SELECT pull_id, url, doc IS NOT NULL AS readable, coalesce(
        nullif(if(json_type(doc, 'next') = 'VARCHAR', doc ->> 'next', ''), ''),
        nullif(if(json_type(doc, 'next_url') = 'VARCHAR', doc ->> 'next_url', ''), '')) AS link
    FROM answered
), pulls AS (
    SELECT pull_id, arg_min(url, response_id) FILTER (is_first) AS url FROM responses GROUP BY ALL
), walk AS (
    SELECT linked.*, [linked.url] AS seen FROM pulls JOIN linked USING (pull_id, url)
    UNION ALL
    SELECT linked.*, list_append(seen, linked.url)
    FROM walk JOIN linked ON linked.pull_id = walk.pull_id AND linked.url = walk.link
    WHERE NOT list_contains(seen, linked.url)
), ends AS (
    SELECT * FROM walk QUALIFY len(seen) = max(len(seen)) OVER (PARTITION BY pull_id)
)
"""

COMPLETE_PULL_RECORDS = f"""
WITH RECURSIVE responses AS (SELECT * FROM api_pages WHERE source IN ('sales', 'inventory')),
{_PAGINATION_CTES}, visited AS (
    SELECT * FROM (
        SELECT pull_id, unnest(seen) AS url, generate_subscripts(seen, 1)::INT AS page_number
        FROM ends WHERE readable AND link IS NULL)
    JOIN ({_api_pages_sql("sales", "orders")} UNION ALL {_api_pages_sql("inventory", "snapshots")})
        USING (pull_id, url)
    QUALIFY bool_and(records IS NOT NULL) OVER (PARTITION BY pull_id)
)
SELECT source, _date, pull_id, response_id, page_number,
    (generate_subscripts(records, 1) - 1)::INT AS position,
    unnest(records) ->> if(source = 'sales', 'order_id', 'product_id') AS record_key
FROM visited
"""

PULL_OUTCOMES = f"""
WITH RECURSIVE responses AS (SELECT * FROM api_pages), {_PAGINATION_CTES}
SELECT pull_id, coalesce(len(seen), 0) AS pages_reached,
    (SELECT count(*) FROM linked WHERE linked.pull_id = pulls.pull_id) - pages_reached
        AS pages_unreached,
    ends.url AS last_url,
    CASE WHEN seen IS NULL THEN 'broken' WHEN NOT readable THEN 'unreadable'
        WHEN link IS NULL THEN 'complete' WHEN list_contains(seen, link) THEN 'loop' ELSE 'broken'
    END AS outcome
FROM pulls LEFT JOIN ends USING (pull_id)
"""

REQUEST_HEALTH = """
WITH answers AS (
    SELECT *, (pull_id, url) AS request,
        bool_or(http_status // 100 = 2) OVER same_request AS answered,
        count(*) FILTER (http_status // 100 != 2) OVER same_request AS failures
    FROM api_pages WINDOW same_request AS (PARTITION BY source, _date, pull_id, url)
)
SELECT source, _date, count(DISTINCT request) AS requests,
    count(DISTINCT request) FILTER (answered AND failures > 0) AS retried_requests,
    count(DISTINCT request) FILTER (NOT answered) AS failed_requests,
    max(failures) AS most_failures,
    count(*) FILTER (http_status IN (401, 403)) AS refusals,
    count(*) FILTER (http_status = 429) AS throttles,
    count(*) FILTER (http_status >= 500) AS server_errors
FROM answers GROUP BY source, _date
"""

EVENT_TIMES = f"""
SELECT 'sales' AS source, 7 AS window_days, _date, {parse_timestamp_sql("order_date")} AS happened,
    {parse_timestamp_sql("ingested_at")} AS picked_up
FROM bronze_sales
UNION ALL
SELECT 'inventory', 2, _date, {parse_timestamp_sql("last_updated")}, {parse_timestamp_sql("ingested_at")}
FROM bronze_inventory
"""

ARRIVAL_PROFILE = f"""
SELECT source, _date,
    CASE WHEN lag_days IS NULL THEN 'unknown' WHEN lag_days < 0 THEN 'future'
        WHEN lag_days = 0 THEN 'on_time' WHEN lag_days < window_days THEN 'late' ELSE 'too_late'
    END AS arrival,
    count(*) AS records, max(lag_days)::INT AS max_lag_days
FROM (SELECT *, _date - happened::DATE AS lag_days FROM ({EVENT_TIMES})) GROUP BY ALL
"""

# Exact sorted lags, used as the reference for validating the approximate quantiles.
SORTED_LAGS = f"""
SELECT source, _date, list(lag ORDER BY lag) AS lags
FROM (SELECT *, (epoch_us(picked_up) - epoch_us(happened)) / 3600e6 AS lag FROM ({EVENT_TIMES}))
WHERE lag IS NOT NULL GROUP BY source, _date
"""
