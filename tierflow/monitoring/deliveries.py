"""Source delivery monitoring: completeness, latency, duplicates, API health and schema drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    datediff,
    explode,
    greatest,
    inline,
    lit,
    octet_length,
    percentile_approx,
    posexplode,
    sequence,
    sha2,
    split,
    struct,
    unhex,
    unix_date,
    when,
)

from tierflow.feed import Feed
from tierflow.functions.json_text import member_types
from tierflow.functions.times import HOUR, elapsed, parse_instant, utc_day
from tierflow.operators.dimensions import build_scd2_history
from tierflow.operators.lookup import salted_left_join
from tierflow.session import get_task_count
from tierflow.sources.api import REQUEST_KEY, is_successful
from tierflow.sources.uploads import FILE_KEY, get_latest_uploads

# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def check_delivery_completeness(
    uploads: DataFrame, expected_sources: Sequence[str]
) -> DataFrame:
    """Report OK, EMPTY or MISSING for each expected source and date in the uploads' date range."""
    file_sizes = uploads.select(
        *FILE_KEY, "file_id", octet_length("content").alias("size")
    )
    actual_deliveries = (
        get_latest_uploads(file_sizes.filter(col("source").isin(*expected_sources)))
        .groupBy("source", "_date")
        .agg(count("*").alias("file_count"), F.sum("size").alias("total_bytes"))
    )
    epoch_days = sequence(unix_date(F.min("_date")), unix_date(F.max("_date")))
    expected_deliveries = (
        uploads.agg(epoch_days.alias("days"))
        .select(explode("days").alias("day"))
        .select(
            explode(lit(list(expected_sources))).alias("source"),
            date_from_unix_date("day").alias("_date"),
        )
    )
    size = col("total_bytes")
    status = when(size.isNull(), "MISSING").when(size == 0, "EMPTY").otherwise("OK")
    return (
        expected_deliveries.join(actual_deliveries, ["source", "_date"], "left")
        .withColumn("status", status)
        .fillna(0)
    )


def find_duplicate_uploads(uploads: DataFrame, window_days: int) -> DataFrame:
    """Return files that duplicate an earlier upload's content, with the days since the original.

    Contents are compared by SHA-256, so only digests are shuffled. Each file is joined to a single
    original per digest, regardless of the number of duplicates.
    """
    digest = when(col("content") != "", unhex(sha2("content", 256)))
    files = get_latest_uploads(
        uploads.select(*FILE_KEY, "file_id", digest.alias("digest"))
    ).dropna()
    originals = files.groupBy("digest").agg(
        F.min(struct("_date", "file_id")).alias("original")
    )
    days_after = datediff("_date", "original._date")
    return (
        salted_left_join(files, originals, ["digest"])
        .filter(col("file_id") != col("original.file_id"))
        .select(
            *("file_id", "_date", "file_name"),
            col("original.file_id").alias("original_file_id"),
            days_after.alias("days_after"),
            (days_after < window_days).alias("in_window"),
        )
    )


def summarize_api_health(responses: DataFrame) -> DataFrame:
    """Count failed requests, requests recovered by retry and error causes per source and date.

    HTTP 401/403 suggests an expired API key, 429 an excessive request rate and 5xx a source fault.
    """
    status = col("http_status")
    error_conditions = {
        "refusals": status.isin(401, 403),
        "throttles": status == 429,
        "server_errors": status >= 500,
    }
    requests = responses.groupBy("source", "_date", *REQUEST_KEY).agg(
        count_if(is_successful()).alias("successes"),
        count_if(~is_successful()).alias("failures"),
        *(
            count_if(condition).alias(name)
            for name, condition in error_conditions.items()
        ),
    )
    succeeded = col("successes") > 0
    return requests.groupBy("source", "_date").agg(
        count("*").alias("requests"),
        count_if(succeeded & (col("failures") > 0)).alias("retried_requests"),
        count_if(~succeeded).alias("failed_requests"),
        F.max("failures").alias("most_failures"),
        *(F.sum(name).alias(name) for name in error_conditions),
    )


def detect_schema_drift(uploads: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """List the JSON fields and types per source and date, and whether each field is in the schema.

    Parsing costs far more than shuffling the lines, so they are repartitioned first to avoid
    parsing a large file in a single task.
    """
    source = col("source")
    is_feed_file = source.isin([feed.name for feed in feeds]) & col(
        "file_name"
    ).endswith(".ndjson")
    in_schema = lit(False)
    for feed in feeds:
        in_schema |= (source == feed.name) & col("field_name").isin(*feed.fields)
    lines = posexplode(split("content", "\n")).alias("position", "line")
    return (
        get_latest_uploads(
            uploads.filter(is_feed_file).select(*FILE_KEY, "file_id", "content")
        )
        .select("file_id", "source", "_date", lines)
        .repartition(get_task_count(uploads.sparkSession), "file_id", "position")
        .select("source", "_date", inline(member_types(col("line"))))
        .groupBy("source", "_date", "field_name", "json_type")
        .agg(count("*").alias("records"))
        .withColumn("in_schema", in_schema)
    )


def compute_arrival_profile(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Count on-time, late, too-late-to-restate and future-dated records per load date."""
    lag = col("lag")
    arrival_status = (
        when(lag.isNull(), "unknown")
        .when(lag < 0, "future")
        .when(lag == 0, "on_time")
        .when(lag < feed.restatement_days, "late")
        .otherwise("too_late")
    )
    event_date = utc_day(parse_instant(col(feed.event_time)))
    return (
        bronze.select("_date", datediff("_date", event_date).alias("lag"))
        .groupBy(
            lit(feed.name).alias("source"), "_date", arrival_status.alias("arrival")
        )
        .agg(count("*").alias("records"), F.max(lag).alias("max_lag_days"))
    )


def compute_correction_delays(silver: DataFrame, feed: Feed) -> DataFrame:
    """Count corrections by days elapsed since the event, to help size the restatement window.

    A correction is a record with the same key and event date, a later load date and different
    values; unchanged resends are ignored. ``share_caught`` is the cumulative fraction of
    corrections that a window covering that delay would capture.
    """
    key = [*feed.key, "event_day"]
    value_cols = [name for name in feed.fields if name not in (*feed.key, *feed.times)]
    dated_records = silver.withColumn("event_day", utc_day(col(feed.event_time)))
    superseded = build_scd2_history(
        dated_records, key, value_cols, col("_date")
    ).filter("NOT is_current")
    delay = greatest(datediff("valid_to", "event_day"), lit(0)).alias("delay_days")
    corrections = F.sum("corrections")
    source_window = Window.partitionBy("source")
    cumulative_share = corrections.over(
        source_window.orderBy("delay_days")
    ) / corrections.over(source_window)
    return (
        superseded.groupBy(lit(feed.name).alias("source"), delay)
        .agg(count("*").alias("corrections"))
        .withColumns(
            {
                "share_caught": cumulative_share,
                "in_window": col("delay_days") < feed.restatement_days,
            }
        )
    )


def compute_lag_quantiles(
    bronze: DataFrame, feed: Feed, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate quantiles of the event-to-ingestion lag in hours, per load date."""
    event_time, ingested_at = (
        parse_instant(col(name)) for name in (feed.event_time, "ingested_at")
    )
    probabilities = [pct / 100 for pct in percentiles]
    return (
        bronze.select("_date", elapsed(event_time, ingested_at, HOUR).alias("lag"))
        .groupBy("_date")
        .agg(
            count("lag").alias("records"),
            percentile_approx("lag", probabilities, _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
            F.max("lag").alias("max_hours"),
        )
        .filter("records > 0")
        .select(
            lit(feed.name).alias("source"),
            "_date",
            "records",
            *(
                col("quantiles")[i].alias(f"p{pct}_hours")
                for i, pct in enumerate(percentiles)
            ),
            "max_hours",
        )
    )
