"""Data quality metrics: rule result history and row attrition across tiers."""

from datetime import datetime, timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from tierflow.feed import Feed
from tierflow.functions.times import parse_instant, utc_day
from tierflow.operators.lookup import salted_left_join
from tierflow.operators.refine import (
    compute_load_counts,
    normalize,
    validate_and_deduplicate,
)
from tierflow.operators.validation import Rule, Severity

_CHECK_COLUMNS = (
    "run_id",
    "table_name",
    "rule_name",
    "severity",
    "passed",
    "failing_count",
)


def parse_check_timestamps(history: DataFrame) -> DataFrame:
    """Return rule results with ``run_timestamp`` parsed into the timestamp column ``run_at``."""
    return history.select(
        parse_instant(col("run_timestamp")).alias("run_at"), *_CHECK_COLUMNS
    )


def deduplicate_checks(history: DataFrame) -> DataFrame:
    """Apply ``parse_check_timestamps`` and drop duplicate rows left by repeated appends."""
    return parse_check_timestamps(history).distinct()


def compute_pass_rate() -> Column:
    """Return an aggregate for the fraction of checks that passed, or null if there are none."""
    return try_divide(count_if("passed"), count("*"))


def sum_failing_rows(severity: Severity) -> Column:
    """Return an aggregate that sums the rows rejected or flagged by rules of this severity."""
    return F.sum(
        when(col("severity") == severity.value, col("failing_count")).otherwise(0)
    )


def get_latest_violations(
    history: DataFrame, now: datetime, days: int = 7, limit: int = 200
) -> DataFrame:
    """Return up to ``limit`` failed checks from the last ``days`` days, newest first."""
    return (
        parse_check_timestamps(history.filter(~col("passed")))
        .filter(col("run_at").between(now - timedelta(days=days), now))
        .orderBy(desc("run_at"), "run_id", "rule_name")
        .limit(limit)
    )


def compute_daily_pass_rate(history: DataFrame) -> DataFrame:
    """Compute the check pass rate and failing row counts per table and day."""
    return (
        deduplicate_checks(history)
        .groupBy("table_name", utc_day(col("run_at")).alias("run_date"))
        .agg(
            count("*").alias("checks"),
            count_if("passed").alias("passed_checks"),
            compute_pass_rate().alias("pass_rate"),
            sum_failing_rows(Severity.ERROR).alias("error_rows"),
            sum_failing_rows(Severity.WARNING).alias("warning_rows"),
        )
    )


def compute_rule_impact(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Evaluate each rule independently on all records, since earlier rules mask it in a load.

    ``decisive_rows`` fail this rule and no other ERROR rule up to its stage. These rows would be
    accepted if an ERROR rule were removed, or rejected if a WARNING were promoted to ERROR.
    """
    stages = {
        "bronze": feed.bronze_rules,
        "silver": feed.silver_rules,
        "gold": feed.gold_rules,
    }

    def build_failure_flags(*rules: Rule) -> dict[str, Column]:
        return {
            f"_fails_{rule.name}": expr(rule.fails).eqNullSafe(True) for rule in rules
        }

    normalized = normalize(
        bronze.withColumns(build_failure_flags(*feed.bronze_rules)), feed
    )
    flagged = normalized.withColumns(
        build_failure_flags(*feed.silver_rules, *feed.gold_rules)
    )
    impacts, error_rules = [], []
    for stage, rules in stages.items():
        error_rules += [rule for rule in rules if rule.rejects]
        for rule in rules:
            fails = col(f"_fails_{rule.name}")
            passes_others = (
                ~col(f"_fails_{other.name}")
                for other in error_rules
                if other is not rule
            )
            impact = struct(
                lit(f"{stage}_{feed.name}").alias("table_name"),
                lit(rule.name).alias("rule_name"),
                lit(rule.severity.value).alias("severity"),
                count_if(fails).alias("failing_rows"),
                count_if(reduce(and_, passes_others, fails)).alias("decisive_rows"),
            )
            impacts.append(impact)
    return flagged.agg(array(*impacts).alias("findings")).select(inline("findings"))


def compute_tier_attrition(
    bronze: DataFrame, feed: Feed, gold_key: str | None = None
) -> DataFrame:
    """Compute daily row counts per tier and the fraction dropped between bronze and gold.

    The gold count is the silver row count, or the number of distinct ``gold_key`` values in silver.
    """
    is_valid = col("_rule_name").isNull()
    gold_count = (
        count_distinct(when(is_valid, col(gold_key)))
        if gold_key
        else count_if(is_valid)
    )
    return compute_load_counts(
        validate_and_deduplicate(bronze, feed, fields=()), feed, gold_rows=gold_count
    ).select(
        lit(feed.name).alias("source"),
        "_date",
        "bronze_rows",
        (col("quarantine_rows") + col("silver_rejects")).alias("quarantine_rows"),
        *("duplicate_rows", "silver_rows", "gold_rows"),
        ((col("bronze_rows") - col("gold_rows")) / col("bronze_rows")).alias(
            "attrition"
        ),
    )


def find_reject_resolutions(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Find when each rejected row's non-null key first reached silver, on or after the row's date.

    A key has at most one silver row per day, so its list of valid dates is bounded by the number
    of days, and each rejected row joins to a single row.
    """
    key = list(feed.key)
    # All branches use the same key filter, so Spark can reuse one scan and one shuffle.
    has_key = reduce(and_, (col(name).isNotNull() for name in key))
    validated = validate_and_deduplicate(bronze, feed, fields=()).filter(has_key)
    is_rejected = col("_rule_name").isNotNull()
    rejected = validated.filter(is_rejected)
    valid_dates = (
        validated.filter(~is_rejected)
        .groupBy(key)
        .agg(collect_list("_date").alias("good_days"))
    )
    resolved_on = array_min(F.filter("good_days", lambda day: day >= col("_date")))
    return (
        salted_left_join(rejected, valid_dates, key)
        .select("_id", "_date", *key, "_rule_name", resolved_on.alias("resolved_on"))
        .withColumn("days_open", datediff("resolved_on", "_date"))
    )
