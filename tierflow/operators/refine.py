"""Bronze-to-silver transformations: validate, normalize, deduplicate and validate again.

Bronze input has a source's fields, ``_corrupt_record``, the load date ``_date`` and a unique
``_id``. Deduplication breaks ties on ``ingested_at`` by the highest ``_arrival``, or by the
highest ``_id`` if that column is absent.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    inline,
    lit,
    lower,
    nullif,
    struct,
    trim,
    when,
)

from tierflow.feed import Feed
from tierflow.functions.text import key_hash, replace_aliases
from tierflow.functions.times import parse_instant
from tierflow.operators.latest import latest_per_key
from tierflow.operators.validation import (
    get_valid_rows,
    apply_rules,
    build_rule_results,
)

VERSION_ORDER = ("ingested_at", "_arrival")
ROW_COUNT_COLUMNS = (
    "bronze_rows",
    "quarantine_rows",
    "duplicate_rows",
    "silver_rejects",
    "silver_rows",
    "warning_rows",
)


def clean_field(feed: Feed, name: str) -> Column:
    """Build the expression that normalizes a raw field to its silver value."""
    value = col(name)
    if name in feed.stripped:
        value = nullif(trim(value), lit("")) if feed.empty_is_null else trim(value)
    if name in feed.lowered:
        value = lower(value)
    if feed.spellings.get(name):
        value = replace_aliases(value, feed.spellings[name])
    return parse_instant(value) if name in feed.times else value


def normalize(df: DataFrame, feed: Feed) -> DataFrame:
    """Normalize every field without dropping rows or raising on invalid values."""
    return df.withColumns({name: clean_field(feed, name) for name in feed.fields})


def with_row_hash(df: DataFrame, feed: Feed) -> DataFrame:
    """Add ``_row_hash``, a hash of the normalized business key."""
    return df.withColumn(
        "_row_hash", key_hash(*(clean_field(feed, name) for name in feed.key))
    )


def deduplicate(versions: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest version per business key and ``_date``. Expects normalized records."""
    order_cols = ["ingested_at", _get_arrival_column(versions)]
    return latest_per_key(versions, [*feed.key, "_date"], order_cols)


def validate_records(bronze_df: DataFrame, feed: Feed) -> DataFrame:
    """Normalize each record and annotate it with its bronze and silver validation results.

    Silver results only matter for records retained by deduplication. Evaluating them up front
    means the raw values (``_raw``) are carried downstream only for the few records that may be
    quarantined.
    """
    raw_struct = struct(*feed.fields, "_corrupt_record")
    records_df = bronze_df.withColumns(
        {"_raw": raw_struct, "_arrival": col(_get_arrival_column(bronze_df))}
    )
    bronze_validated_df = apply_rules(records_df, feed.bronze_rules).withColumns(
        {"_bronze_rule": col("_rule_name"), "_bronze_flags": col("_dq_flags")}
    )
    is_rejected = col("_rule_name").isNotNull()
    stage = when(col("_bronze_rule").isNotNull(), "bronze").when(is_rejected, "silver")
    return apply_rules(normalize(bronze_validated_df, feed), feed.silver_rules).select(
        *feed.fields,
        *("_id", "_date", "_arrival", "_rule_name", "_dq_flags", "_bronze_flags"),
        stage.alias("stage"),
        when(is_rejected, col("_raw")).alias("_raw"),
    )


def get_dedup_candidates(validated_df: DataFrame) -> DataFrame:
    """Return the records that passed the bronze rules and are eligible for deduplication."""
    return validated_df.filter(~_is_rejected_at("bronze"))


def validate_and_deduplicate(
    bronze_df: DataFrame, feed: Feed, fields: Sequence[str] | None = None
) -> DataFrame:
    """Return a load's deduplicated and rejected records using one scan and one shuffle.

    Keeps the latest version per day and key; bronze rejects are not deduplicated. Dropped
    duplicates are counted on the retained row for ``compute_load_counts``. Passing ``fields``
    prunes the other fields, including ``_raw`` unless listed, before the shuffle.
    """
    validated_df = validate_records(bronze_df, feed)
    if fields is not None:
        validated_df = validated_df.drop(
            *({*feed.fields, "_raw"} - {*feed.key, *VERSION_ORDER, *fields})
        )
    warning_cols = {
        _get_warning_count_column(rule.name): rule.failed("_bronze_flags")
        for rule in feed.bronze_rules
        if not rule.rejects
    }
    bronze_reject_id = when(_is_rejected_at("bronze"), col("_id"))
    return latest_per_key(
        validated_df.withColumns({"_apart": bronze_reject_id, **warning_cols}).drop(
            "_bronze_flags"
        ),
        [*feed.key, "_date", "_apart"],
        VERSION_ORDER,
        _records=F.count("*"),
        **{name: count_if(name) for name in warning_cols},
    ).drop("_apart")


def select_silver_rows(deduped_df: DataFrame, feed: Feed) -> DataFrame:
    """Project the valid, deduplicated records onto the silver table schema."""
    fields = [name for name in feed.fields if name in deduped_df.columns]
    source_col = lit(feed.name).alias("_source")
    hash_cols = (
        [key_hash(*map(col, feed.key)).alias("_row_hash")] if feed.row_hash else []
    )
    return get_valid_rows(deduped_df).select(
        *fields, source_col, "_date", "_dq_flags", *hash_cols
    )


def silver_rows(
    bronze_df: DataFrame, feed: Feed, fields: Sequence[str] | None = None
) -> DataFrame:
    """Return only the silver rows, with at least the given ``fields`` (all by default)."""
    return select_silver_rows(
        validate_and_deduplicate(
            bronze_df, feed, tuple(feed.fields) if fields is None else fields
        ),
        feed,
    )


def compute_load_counts(
    deduped_df: DataFrame, feed: Feed, **extra_aggs: Column
) -> DataFrame:
    """Count bronze rows by outcome per ``_date``, with per-rule counts in a ``failures`` struct."""
    is_valid = col("_rule_name").isNull()
    failure_counts = {
        rule.name: (
            count_if(rule.failed())
            if rule.rejects
            else F.sum(_get_warning_count_column(rule.name))
        )
        for rule in feed.bronze_rules
    } | {rule.name: count_if(rule.failed()) for rule in feed.silver_rules}
    return deduped_df.groupBy("_date").agg(
        F.sum("_records").alias("bronze_rows"),
        count_if(_is_rejected_at("bronze")).alias("quarantine_rows"),
        F.sum(col("_records") - 1).alias("duplicate_rows"),
        count_if(_is_rejected_at("silver")).alias("silver_rejects"),
        count_if(is_valid).alias("silver_rows"),
        count_if(is_valid & col("_dq_flags").isNotNull()).alias("warning_rows"),
        struct(*(count.alias(name) for name, count in failure_counts.items())).alias(
            "failures"
        ),
        *(count.alias(name) for name, count in extra_aggs.items()),
    )


def build_load_rule_results(counts_df: DataFrame, feed: Feed) -> DataFrame:
    """Expand ``compute_load_counts`` output to one row per ``_date`` and bronze or silver rule."""
    deduped_count = col("silver_rejects") + col("silver_rows")
    rule_results = concat(
        build_rule_results(
            f"bronze_{feed.name}", feed.bronze_rules, col("bronze_rows")
        ),
        build_rule_results(f"silver_{feed.name}", feed.silver_rules, deduped_count),
    )
    return counts_df.select("_date", inline(rule_results))


def classify_records(bronze_df: DataFrame, feed: Feed) -> DataFrame:
    """Classify each record as quarantined, superseded or clean.

    The latest records are joined back on the unique ``_id``. Ranking with a window function
    would cause skew by sending every duplicate of a hot key to one task.
    """
    validated_df = validate_records(bronze_df, feed)
    versions = normalize(
        get_valid_rows(apply_rules(bronze_df, feed.bronze_rules)), feed
    )
    arrival_col = col(_get_arrival_column(bronze_df)).alias("_arrival")
    latest_df = deduplicate(
        versions.select(*feed.key, "_date", "ingested_at", "_id", arrival_col), feed
    )
    is_retained = col("_won").isNotNull() | _is_rejected_at("bronze")
    outcome = when(~is_retained, "superseded").when(col("stage").isNull(), "clean")
    return validated_df.join(
        latest_df.select("_id", lit(True).alias("_won")), "_id", "left"
    ).select(
        "_id",
        "_date",
        outcome.otherwise("quarantined").alias("outcome"),
        when(is_retained, col("stage")).alias("stage"),
        when(is_retained, col("_rule_name")).alias("_rule_name"),
        when(is_retained, col("_dq_flags"))
        .otherwise(col("_bronze_flags"))
        .alias("_dq_flags"),
    )


def _get_arrival_column(df: DataFrame) -> str:
    return "_arrival" if "_arrival" in df.columns else "_id"


def _is_rejected_at(stage: str) -> Column:
    return col("stage").eqNullSafe(stage)


def _get_warning_count_column(rule_name: str) -> str:
    return f"_warned_{rule_name}"
