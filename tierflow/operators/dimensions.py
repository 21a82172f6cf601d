"""Slowly changing dimensions (SCD): Type 1 (overwrite) and Type 2 (versioned).

An SCD2 dimension has ``valid_from`` (inclusive), ``valid_to`` (exclusive) and ``is_current``.
Null keys never match: existing rows with a null key are kept, and incoming ones are dropped.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    bool_and,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    greatest,
    lag,
    lead,
    lit,
    raise_error,
    row_number,
    struct,
    to_json,
    when,
)

from tierflow.operators.lookup import salted_left_join

# Sentinel valid_to for open-ended versions.
OPEN_END_DATE = date(9999, 12, 31)


def upsert(
    target: DataFrame, batch: DataFrame, key: Sequence[str], update_cols: Sequence[str]
) -> DataFrame:
    """Overwrite ``update_cols`` on matching rows, even with nulls, and insert rows with new keys.

    The batch must have one row per key (see ``latest_per_key``). Duplicate keys raise an error.
    """
    value_cols = [name for name in target.columns if name not in key]
    unique_row = _raise_if_duplicate(
        count("*") > 1, key, any_value(struct(*value_cols))
    )
    incoming = _drop_null_keys(batch, key).to(target.schema.toNullable()).groupBy(*key)
    joined = target.select(*key, struct(*value_cols).alias("_old")).join(
        incoming.agg(unique_row.alias("_new")), list(key), "full"
    )

    def merge_column(name: str) -> Column:
        preferred, fallback = (
            ("_new", "_old") if name in update_cols else ("_old", "_new")
        )
        selected_row = coalesce(col(preferred), col(fallback))
        return col(name) if name in key else selected_row[name].alias(name)

    return joined.select(*map(merge_column, target.columns))


def build_scd2_history(
    snapshots: DataFrame,
    key: Sequence[str],
    tracked_cols: Sequence[str],
    effective_date: Column,
) -> DataFrame:
    """Build SCD2 history, opening a version whenever a tracked value changes between snapshots.

    Only one snapshot per key and day is allowed, which bounds the window size. Duplicates raise.
    """
    version_window = Window.partitionBy(*key).orderBy("valid_from")
    values = struct(*tracked_cols)
    is_duplicate = lag("valid_from").over(version_window) == col("valid_from")
    is_new_version = _raise_if_duplicate(
        is_duplicate, key, ~values.eqNullSafe(lag(values).over(version_window))
    )
    next_valid_from = lead("valid_from").over(version_window)
    return (
        _drop_null_keys(snapshots, key)
        .select(*key, *tracked_cols, effective_date.alias("valid_from"))
        .withColumn("_opens", is_new_version)
        .filter("_opens")
        .drop("_opens")
        .withColumns(
            {
                "valid_to": coalesce(next_valid_from, lit(OPEN_END_DATE)),
                "is_current": next_valid_from.isNull(),
            }
        )
    )


def merge_scd2_history(
    target: DataFrame,
    snapshots: DataFrame,
    key: Sequence[str],
    tracked_cols: Sequence[str],
    effective_date: Column,
) -> DataFrame:
    """Merge any number of daily snapshots in one batch, as if they were applied sequentially."""
    versions = flag_first_version(
        build_scd2_history(snapshots, key, tracked_cols, effective_date), key
    )
    return merge_scd2_versions(target, versions, key, tracked_cols)


def flag_first_version(versions: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``_first``, which is true for each key's earliest version."""
    version_window = Window.partitionBy(*key).orderBy("valid_from")
    return versions.withColumn("_first", row_number().over(version_window) == 1)


def merge_scd2_versions(
    target: DataFrame,
    versions: DataFrame,
    key: Sequence[str],
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Merge the output of ``flag_first_version`` into the target. ``versions`` is read twice.

    Only each key's first version is compared with the target. If its values differ, the current
    row is closed at that version's start. If they match, the current row is kept instead and takes
    that version's end date. Closed rows are never shuffled.
    """
    values = struct(*tracked_cols)
    current = target.filter("is_current")

    version_struct = struct(
        values.alias("values"), "valid_from", "valid_to", "is_current"
    )
    first_versions = versions.filter("_first").select(
        *key, version_struct.alias("_next")
    )
    next_version = col("_next")
    end_date = when(
        ~values.eqNullSafe(next_version["values"]), next_version["valid_from"]
    ).when(~next_version["is_current"], next_version["valid_to"])
    updated = salted_left_join(current, first_versions, key).withColumns(
        {"valid_to": coalesce(end_date, "valid_to"), "is_current": end_date.isNull()}
    )

    current_values = current.select(
        *key, values.alias("_values"), lit(True).alias("_first")
    ).distinct()
    new_versions = versions.withColumn("_values", values).join(
        current_values, current_values.columns, "left_anti"
    )

    return (
        target.filter("is_current IS NOT TRUE")
        .unionByName(updated.drop("_next"))
        .unionByName(new_versions.drop("_values", "_first"), allowMissingColumns=True)
    )


def roll_back_scd2_history(target: DataFrame, merge_dates: Sequence[date]) -> DataFrame:
    """Undo the latest ``merge_dates``: drop the versions they opened and reopen those they closed."""
    if not merge_dates:
        return target
    should_reopen = col("valid_to").isin(list(merge_dates)) & ~col("is_current")
    return target.filter(~col("valid_from").isin(list(merge_dates))).withColumns(
        {
            "valid_to": when(should_reopen, OPEN_END_DATE).otherwise(col("valid_to")),
            "is_current": should_reopen | col("is_current"),
        }
    )


def rebuild_scd2_history(
    versions: DataFrame,
    snapshots: DataFrame,
    key: Sequence[str],
    tracked_cols: Sequence[str],
    effective_date: Column,
    start_date: date,
) -> DataFrame:
    """Rebuild versions ending on or after ``start_date``, using snapshots from that date onward.

    Only the version in effect just before ``start_date`` is needed to represent earlier snapshots,
    so the cost of a late-arriving record depends on its delay rather than the full history.
    """
    valid_from = col("valid_from")
    seed_versions = versions.filter(
        (valid_from < start_date) & (col("valid_to") >= start_date)
    )
    recent_snapshots = snapshots.withColumn("valid_from", effective_date).filter(
        valid_from >= start_date
    )
    columns = [*key, *tracked_cols, "valid_from"]
    return build_scd2_history(
        seed_versions.select(columns).union(recent_snapshots.select(columns)),
        key,
        tracked_cols,
        valid_from,
    )


def preview_scd2_changes(
    target: DataFrame, batch: DataFrame, key: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Report how an SCD2 merge would change each key in a batch with one row per key."""
    values = struct(*tracked_cols)
    current_values = (
        target.filter("is_current").groupBy(*key, values.alias("_held")).count()
    )
    is_unchanged = values.eqNullSafe(col("_held"))
    compared = (
        _drop_null_keys(batch, key)
        .join(current_values, list(key), "left")
        .groupBy(*key, *tracked_cols)
        .agg(
            coalesce(F.sum(when(~is_unchanged, col("count"))), lit(0)).alias(
                "rows_to_close"
            ),
            bool_and(~is_unchanged).alias("opens_version"),
        )
    )
    change_type = when(col("rows_to_close") > 0, "changed").when(
        col("opens_version"), "new"
    )
    return compared.select(
        *key,
        *tracked_cols,
        change_type.otherwise("unchanged").alias("change_type"),
        "rows_to_close",
        "opens_version",
    )


def audit_scd2_history(dimension: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return keys with gaps, overlaps, reversed intervals or a current row count other than one.

    Versions with the same validity interval are grouped first, so the window sees distinct ones.
    Duplicates are treated as consecutive: they overlap, or leave a gap if the interval is reversed.
    """
    intervals = (
        _drop_null_keys(dimension, key)
        .groupBy(*key, "valid_from", "valid_to")
        .agg(count("*").alias("copies"), count_if("is_current").alias("current_rows"))
    )
    version_window = Window.partitionBy(*key).orderBy("valid_from", "valid_to")
    start = col("valid_from")
    end = col("valid_to")
    copies = col("copies")
    previous_end = col("_previous_end")

    def sum_if(condition: Column, amount: Column | int) -> Column:
        return F.sum(when(condition, amount).otherwise(0))

    return (
        intervals.withColumn("_previous_end", lag(end).over(version_window))
        .groupBy(*key)
        .agg(
            F.sum(copies).alias("versions"),
            F.sum("current_rows").alias("current_rows"),
            sum_if(end < start, copies).alias("reversed_rows"),
            (sum_if(start > previous_end, 1) + sum_if(start > end, copies - 1)).alias(
                "gap_count"
            ),
            (sum_if(start < previous_end, 1) + sum_if(start < end, copies - 1)).alias(
                "overlap_count"
            ),
        )
        .filter("current_rows != 1 OR reversed_rows + gap_count + overlap_count > 0")
    )


def join_as_of(
    facts: DataFrame,
    dimension: DataFrame,
    key: Sequence[str],
    date_col: str,
    tracked_cols: Sequence[str],
    unversioned: DataFrame | None = None,
) -> DataFrame:
    """Add the ``version`` struct (``valid_from`` and tracked values) valid as of ``date_col``.

    Overlapping versions are resolved by latest ``valid_from``, then greatest tracked values. To
    avoid a range join on the facts, the range condition is evaluated once per distinct key and
    date, and only against versions that are not fully superseded. The result is then joined back
    on key and date, so the facts are read twice.

    ``unversioned`` has one row per key. Its non-key columns are added to every fact with a date,
    even if no version is valid. They are part of the same lookup, which saves a fact shuffle.
    """
    intervals = dimension.groupBy(*key, "valid_from", "valid_to").agg(
        F.max(struct("valid_from", *tracked_cols)).alias("version")
    )
    higher_priority_window = (
        Window.partitionBy(*key, "valid_from")
        .orderBy(desc("version"), desc("valid_to"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    effective_intervals = (
        intervals.repartition(*key)
        .withColumn(
            "_from",
            greatest("valid_from", F.max("valid_to").over(higher_priority_window)),
        )
        .filter(col("_from") < col("valid_to"))
    )
    # Both uses of the counts have the same filters, so Spark reuses one scan and one shuffle.
    non_null_facts = facts.filter(
        " AND ".join(f"`{name}` IS NOT NULL" for name in (*key, date_col))
    )
    key_counts = non_null_facts.groupBy(*key, date_col).count().filter("count > 0")
    is_valid = (col("_from") <= col(date_col)) & (col(date_col) < col("valid_to"))
    if unversioned is None:
        unversioned_cols, candidates = [], key_counts.join(
            effective_intervals, list(key)
        ).filter(is_valid)
    else:
        unversioned_cols = [name for name in unversioned.columns if name not in key]
        enriched_keys = salted_left_join(
            key_counts.drop("count"), unversioned, key
        ).alias("known")
        key_conditions = [
            col(f"known.`{name}`") == col(f"visible.`{name}`") for name in key
        ]
        joined = enriched_keys.join(
            effective_intervals.alias("visible"), [*key_conditions, is_valid], "left"
        )
        candidates = joined.select("known.*", "version")
    lookup = candidates.groupBy(*key, date_col).agg(
        F.max("version").alias("version"),
        *(any_value(name).alias(name) for name in unversioned_cols),
    )
    return salted_left_join(facts, lookup, [*key, date_col], key_counts).select(
        *facts.columns, "version", *unversioned_cols
    )


def _raise_if_duplicate(
    is_duplicate: Column, key: Sequence[str], value: Column
) -> Column:
    message = concat(lit("more than one incoming row for "), to_json(struct(*key)))
    return when(is_duplicate, raise_error(message)).otherwise(value)


def _drop_null_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return df.dropna(subset=list(key))
