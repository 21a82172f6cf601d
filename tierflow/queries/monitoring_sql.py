"""DuckDB SQL equivalents of ``queries.monitoring``."""

from tierflow.queries.gold_sql import REGISTRY_ENTRIES
from tierflow.queries.shared_sql import (
    BRONZE_WRITES,
    NOW,
    to_utc_sql,
    parse_timestamp_sql,
)

_RUNS = to_utc_sql("run_log")
_TRACES = f"""(
    SELECT *, TRY_CAST(properties AS JSON) AS doc FROM {to_utc_sql("app_traces")})"""
_CHECKS = f"""(SELECT DISTINCT *, {parse_timestamp_sql("run_timestamp")} AS run_at FROM dq_history)"""
_HEARTBEATS = f"""(
    SELECT * FROM {to_utc_sql("app_traces")} WHERE resource_type = 'ANALYSISSERVICES/SERVERS')"""
_STALE = f"last_refreshed_at < {NOW} - INTERVAL 26 HOURS"


def _within_last_hours_sql(hours: int, column: str = "time_generated") -> str:
    return f"{column} > {NOW} - INTERVAL {hours} HOURS AND {column} <= {NOW}"


def _ceil_to_hour_sql(timestamp: str) -> str:
    return f"date_trunc('hour', {timestamp} - INTERVAL 1 MICROSECOND) + INTERVAL 1 HOUR"


def _hourly_checks_sql(log_table: str, lookback_hours: int) -> str:
    first_check = _ceil_to_hour_sql(
        f"min(time_generated) + INTERVAL {lookback_hours} HOURS"
    )
    return f"""
    SELECT unnest(generate_series({first_check}, max(time_generated), INTERVAL 1 HOUR)) AS checked_at
    FROM {to_utc_sql(log_table)}
    """


HOURLY_SUCCESS_RATE = f"""
SELECT date_trunc('hour', time_generated) AS hour_start, job_name, count(*) AS total,
    count(*) FILTER (status = 'Succeeded') AS succeeded,
    count(*) FILTER (status = 'Failed') AS failed,
    ((2000 * succeeded + total) // (2 * total)) / 10 AS success_rate
FROM {_RUNS} WHERE {_within_last_hours_sql(12)} GROUP BY hour_start, job_name ORDER BY hour_start DESC, job_name
"""

FAILURE_RATE_ALERTS = f"""
SELECT {_ceil_to_hour_sql("time_generated")} AS checked_at, count(*) AS total,
    count(*) FILTER (status = 'Failed') AS failed, 100 * failed / total AS failure_rate
FROM {_RUNS} GROUP BY checked_at HAVING failed * 20 > total
"""

FAILED_RUNS = f"""
SELECT time_generated, job_name, run_id, error_message FROM {_RUNS}
WHERE status = 'Failed' AND {_within_last_hours_sql(2)} ORDER BY time_generated DESC
"""

INCIDENTS = f"""
WITH failures AS (
    SELECT DISTINCT job_name, run_id, time_generated FROM {_RUNS} WHERE status = 'Failed'
), successes AS (
    SELECT DISTINCT job_name, time_generated AS recovered_at FROM {_RUNS} WHERE status = 'Succeeded'
)
SELECT failures.job_name, min(time_generated) AS started_at, recovered_at, count(*) AS failures,
    (epoch_us(recovered_at) - epoch_us(started_at)) / 60e6 AS minutes_down
FROM failures ASOF LEFT JOIN successes
    ON failures.job_name = successes.job_name AND time_generated < recovered_at
GROUP BY failures.job_name, recovered_at
"""

LOAD_VOLUMES = rf"""
WITH loads AS (
    SELECT doc ->> 'source' AS source, time_generated::DATE AS load_date,
        TRY_CAST(regexp_extract(doc ->> 'record_count', '^\d+$') AS BIGINT) AS loaded
    FROM (SELECT DISTINCT * FROM {_TRACES}) WHERE message = 'ingestion.complete'
), daily AS (
    SELECT source, load_date, count(*) AS loads, sum(loaded)::BIGINT AS records
    FROM loads WHERE source IS NOT NULL AND loaded IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT *, (
        SELECT if(count(*) >= 7, quantile_cont(earlier.records, [0.25, 0.5, 0.75]), NULL)
        FROM daily AS earlier
        WHERE earlier.source = daily.source AND daily.load_date - earlier.load_date BETWEEN 1 AND 14
    ) AS quartiles
    FROM daily
)
SELECT source, load_date, loads, records, quartiles[2] AS usual_records,
    CASE WHEN quartiles IS NULL THEN 'NO_BASELINE' WHEN records < usual_records / factor THEN 'LOW'
        WHEN records > usual_records * factor THEN 'HIGH' ELSE 'OK' END AS status
FROM (SELECT *, greatest(((quartiles[3] + 1) / (quartiles[1] + 1)) ** 2, 2) AS factor FROM compared)
"""

LAST_WRITES = f"""
SELECT source, max(time_generated) AS last_write, date_diff('hour', last_write, {NOW}) AS age_hours,
    count(*) AS file_count, if(age_hours > 6, 'STALE', 'OK') AS status
FROM ({BRONZE_WRITES}) WHERE time_generated <= {NOW} GROUP BY source ORDER BY last_write
"""

INACTIVITY_ALERTS = f"""
WITH due AS (
    SELECT checked_at, unnest((
        SELECT list(DISTINCT job_name[8:]) FROM run_log
        WHERE starts_with(job_name, 'ingest_') AND job_name != 'ingest_')) AS source
    FROM ({_hourly_checks_sql("storage_log", 6)})
)
SELECT checked_at, due.source, time_generated AS last_write
FROM due ASOF LEFT JOIN ({BRONZE_WRITES}) AS written
    ON written.source = due.source AND checked_at >= time_generated
WHERE time_generated IS NULL OR time_generated <= checked_at - INTERVAL 6 HOURS
"""

ADAPTIVE_INACTIVITY_ALERTS = f"""
WITH writes AS ({BRONZE_WRITES}), pauses AS (
    SELECT *, lag(time_generated) OVER (PARTITION BY source ORDER BY time_generated) AS before
    FROM writes
), daily AS (
    SELECT source, time_generated::DATE AS day,
        ceil(max(epoch_us(time_generated) - epoch_us(before)) / 3600e6) AS pause
    FROM pauses WHERE before < date_trunc('hour', time_generated) GROUP BY ALL
), limits AS (
    SELECT source, day, (
        SELECT if(count(*) >= 3, ceil(median(pause) * 1.5), NULL) FROM daily
        WHERE daily.source = written.source AND written.day - daily.day BETWEEN 1 AND 28) AS usual
    FROM (SELECT DISTINCT source, time_generated::DATE AS day FROM writes) AS written
), checks AS (
    SELECT checked_at, due.source, time_generated AS last_write, last_write::DATE AS day
    FROM (
        SELECT * FROM ({_hourly_checks_sql("storage_log", 6)}),
            (SELECT DISTINCT job_name[8:] AS source FROM run_log WHERE job_name[:7] = 'ingest_')
        WHERE source != '') AS due
    ASOF LEFT JOIN writes ON due.source = writes.source AND checked_at >= time_generated
)
SELECT checked_at, source, greatest(usual, 6)::BIGINT AS limit_hours, last_write
FROM checks LEFT JOIN limits USING (source, day)
WHERE last_write IS NULL OR last_write <= checked_at - to_hours(limit_hours)
"""

FAILURE_BURSTS = f"""
SELECT resource_name, date_trunc('minute', time_generated) - to_minutes(back) AS window_start,
    window_start + INTERVAL 5 MINUTES AS window_end, count(*) AS failures
FROM (
    SELECT *, unnest(range(5)) AS back FROM {_TRACES}
    WHERE resource_type = 'WEB/SITES' AND (doc ->> 'status') = 'Failed')
GROUP BY ALL HAVING failures > 10
"""

MISSED_HEARTBEATS = f"""
SELECT checked_at, time_generated AS last_heartbeat
FROM ({_hourly_checks_sql("app_traces", 1)})
ASOF LEFT JOIN {_HEARTBEATS} ON checked_at >= time_generated
WHERE time_generated IS NULL OR time_generated <= checked_at - INTERVAL 1 HOUR
"""

LOGGED_RULE_FAILURES = rf"""
SELECT time_generated, coalesce(doc ->> 'rule_name', '') AS rule_name,
    TRY_CAST(regexp_extract(doc ->> 'failed_rows', '^[+-]?\d+$') AS INT) AS failed_rows,
    coalesce(doc ->> 'table_name', '') AS table_name
FROM {_TRACES} WHERE {_within_last_hours_sql(2)} AND severity_level >= 2 AND (doc ->> 'component') = 'dq-runner'
"""

LATEST_VIOLATIONS = f"""
SELECT {parse_timestamp_sql("run_timestamp")} AS run_at, run_id, table_name, rule_name, severity, passed,
    failing_count
FROM dq_history WHERE NOT passed AND run_at BETWEEN {NOW} - INTERVAL 7 DAYS AND {NOW}
ORDER BY run_at DESC, run_id, rule_name LIMIT 200
"""

DAILY_PASS_RATE = f"""
SELECT table_name, run_at::DATE AS run_date, count(*) AS checks,
    count(*) FILTER (passed) AS passed_checks, passed_checks / checks AS pass_rate,
    coalesce(sum(failing_count) FILTER (severity = 'ERROR'), 0)::BIGINT AS error_rows,
    coalesce(sum(failing_count) FILTER (severity = 'WARNING'), 0)::BIGINT AS warning_rows
FROM {_CHECKS} GROUP BY table_name, run_date
"""

TABLE_FRESHNESS = f"""
SELECT table_name, owner_team,
    strftime(entry.last_refreshed_at, '%Y-%m-%d %H:%M') AS last_refreshed_at, row_count,
    sla_by_utc, if(entry.{_STALE}, 'STALE', 'OK') AS freshness_status, description
FROM ({REGISTRY_ENTRIES}) AS entry ORDER BY table_name
"""

LATEST_REFRESHES = f"""
SELECT table_name, newest_refresh AS last_refreshed FROM ({REGISTRY_ENTRIES})
ORDER BY last_refreshed DESC NULLS LAST, table_name
"""

DAILY_SLA = rf"""
WITH firsts AS (
    SELECT table_name, last_refreshed_at::DATE AS sla_date, last_refreshed_at AS first_refresh,
        sla_by_utc,
        sla_date + TRY_CAST(regexp_extract(sla_by_utc, '^([01]\d|2[0-3]):[0-5]\d$') AS TIME) AS due
    FROM {to_utc_sql("registry_writes", "last_refreshed_at")} WHERE last_refreshed_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY table_name, sla_date ORDER BY last_refreshed_at, write_id) = 1
), table_days AS (
    SELECT table_name,
        unnest(generate_series(min(sla_date), {NOW}, INTERVAL 1 DAY))::DATE AS sla_date
    FROM firsts GROUP BY table_name
)
SELECT table_name, sla_date, first_refresh, sla_by_utc,
    CASE WHEN first_refresh IS NULL THEN 'missed' WHEN due IS NULL THEN 'no_sla'
        WHEN first_refresh <= due THEN 'met' ELSE 'late' END AS sla_status,
    CASE WHEN first_refresh > due
        THEN (epoch_us(first_refresh) - epoch_us(due) + 59999999) // 60000000 END AS minutes_late
FROM table_days LEFT JOIN firsts USING (table_name, sla_date)
"""

_LATEST_RUN_RESULTS = f"""
SELECT job_name, time_generated AS last_run_at, status AS last_status FROM {_RUNS}
WHERE time_generated <= {NOW} AND status IN ('Succeeded', 'Failed')
QUALIFY row_number() OVER (PARTITION BY job_name ORDER BY time_generated DESC, status) = 1
"""

SOURCE_HEALTH = rf"""
WITH sources AS (
    SELECT DISTINCT job_name, job_name[8:] AS source FROM {_RUNS}
    WHERE time_generated <= {NOW} AND starts_with(job_name, 'ingest_') AND job_name != 'ingest_'
), loaded AS (
    SELECT doc ->> 'source' AS source,
        sum(TRY_CAST(regexp_extract(doc ->> 'record_count', '^\d+$') AS BIGINT)) AS rows_loaded
    FROM {_TRACES} WHERE message = 'ingestion.complete' AND {_within_last_hours_sql(12)} GROUP BY ALL
), checked AS (
    SELECT table_name[8:] AS source, count(*) FILTER (passed) / count(*) AS dq_pass_rate,
        sum(failing_count) FILTER (severity = 'ERROR') AS rejects
    FROM {_CHECKS} WHERE table_name[:7] IN ('bronze_', 'silver_') AND {_within_last_hours_sql(12, "run_at")}
    GROUP BY ALL
)
SELECT source, last_run_at,
    CASE WHEN last_status = 'Failed' THEN 'failed'
        WHEN last_run_at IS NULL OR last_run_at < {NOW} - INTERVAL 6 HOURS THEN 'late' ELSE 'ok'
    END AS status,
    coalesce(rows_loaded, 0)::BIGINT AS rows_loaded, dq_pass_rate,
    coalesce(rejects, 0)::BIGINT AS quarantine_count
FROM sources LEFT JOIN ({_LATEST_RUN_RESULTS}) USING (job_name)
LEFT JOIN loaded USING (source) LEFT JOIN checked USING (source)
"""

ESCALATIONS = f"""
SELECT 'job_failure' AS reason, job_name AS subject, 30 AS response_minutes
FROM ({_LATEST_RUN_RESULTS}) WHERE last_status = 'Failed'
UNION ALL
SELECT 'dq_error_rate', table_name, 60 FROM {_CHECKS}
WHERE severity = 'ERROR' AND {_within_last_hours_sql(12, "run_at")}
GROUP BY table_name HAVING count(*) FILTER (NOT passed) * 20 > count(*)
UNION ALL
SELECT 'gold_stale', table_name, 120 FROM ({REGISTRY_ENTRIES}) WHERE {_STALE}
UNION ALL
SELECT 'server_unreachable', 'report_server', 15
WHERE NOT EXISTS (SELECT 1 FROM {_HEARTBEATS} WHERE {_within_last_hours_sql(1)})
"""

SUMMARY_KPIS = f"""
SELECT count(DISTINCT run_id) AS runs_today,
    100 * (count(DISTINCT ended) - count(DISTINCT failed)) / nullif(count(DISTINCT ended), 0)
        AS success_rate,
    CASE WHEN success_rate < 95 THEN 'red' WHEN success_rate >= 95 THEN 'green'
    END AS success_light,
    (SELECT 100 * count(*) FILTER (passed) / nullif(count(*), 0) FROM {_CHECKS}
        WHERE run_at BETWEEN date_trunc('day', {NOW}) AND {NOW}) AS dq_pass_rate,
    (SELECT count(DISTINCT table_name) FROM registry_writes) AS gold_tables,
    (SELECT count(*) FROM ({REGISTRY_ENTRIES}) WHERE {_STALE}) AS stale_tables
FROM (
    SELECT run_id, if(status IN ('Succeeded', 'Failed'), run_id, NULL) AS ended,
        if(status = 'Failed', run_id, NULL) AS failed
    FROM {_RUNS} WHERE time_generated BETWEEN date_trunc('day', {NOW}) AND {NOW})
"""
