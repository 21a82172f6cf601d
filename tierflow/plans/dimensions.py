"""Upserts and SCD Type 2 merges into persisted dimension tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame

from tierflow.operators.dimensions import (
    build_scd2_history,
    merge_scd2_versions,
    roll_back_scd2_history,
    upsert,
    flag_first_version,
)
from tierflow.plans.checks import ConstraintEnforcer
from tierflow.session import cached
from tierflow.sources.table import Partition, StagedWrite, Table

SCD2_PARTITION_COLUMNS = ("valid_to", "is_current")


def upsert_dimension(
    table: Table,
    batch_df: DataFrame,
    key: Sequence[str],
    update_cols: Sequence[str],
    enforcer: ConstraintEnforcer | None = None,
) -> int:
    """Upsert a batch, creating the table on the first run. Returns the table's row count.

    If ``enforcer`` rejects a batch row, its key is left unchanged.
    """
    batch_df = enforcer.admit(batch_df) if enforcer else batch_df
    return table.overwrite(
        upsert(table.read(like=batch_df), batch_df, key, update_cols)
    )


def merge_scd2_dimension(
    table: Table,
    snapshots_df: DataFrame,
    key: Sequence[str],
    tracked_cols: Sequence[str],
    effective_date: Column,
    enforcer: ConstraintEnforcer | None = None,
) -> int:
    """Expire changed versions and insert new ones in one write. Returns the written row count.

    ``effective_date`` is a date literal, or a column if the snapshots span several days. The table
    is partitioned by ``SCD2_PARTITION_COLUMNS``, so a merge reads only current versions and those
    that expired on its effective dates, regardless of history size. If ``enforcer`` rejects an
    inserted or updated row, its key is left unchanged.
    """
    return table.publish(
        *stage_scd2_merge(
            table, snapshots_df, key, tracked_cols, effective_date, enforcer
        )
    )


def stage_scd2_merge(
    table: Table,
    snapshots_df: DataFrame,
    key: Sequence[str],
    tracked_cols: Sequence[str],
    effective_date: Column,
    enforcer: ConstraintEnforcer | None = None,
    undone: Sequence[date] = (),
) -> tuple[StagedWrite, list[Partition]]:
    """Stage the write for ``merge_scd2_dimension`` and return it with the partitions it replaces.

    Changes from earlier merges on the ``undone`` dates are rolled back first.
    """
    if table.partition_by != SCD2_PARTITION_COLUMNS:
        raise ValueError(
            f"{table.path} must be partitioned by {SCD2_PARTITION_COLUMNS}"
        )
    history_df = build_scd2_history(snapshots_df, key, tracked_cols, effective_date)
    if not (existing_partitions := table.partitions()):
        return table.stage(enforcer.admit(history_df) if enforcer else history_df), []

    with cached(flag_first_version(history_df, key)) as versions_df:
        # An existing version expires on the start date of a new version.
        start_dates = [
            day for (day,) in versions_df.select("valid_from").distinct().collect()
        ]
        end_dates = set(map(str, [*start_dates, *undone]))
        affected_partitions = [
            (valid_to, is_current)
            for valid_to, is_current in existing_partitions
            if is_current == "true" or valid_to in end_dates
        ]
        existing_df = roll_back_scd2_history(table.read(affected_partitions), undone)
        merged_df = merge_scd2_versions(existing_df, versions_df, key, tracked_cols)
        if enforcer and enforcer.is_active:
            new_violations_df = enforcer.violations(merged_df).exceptAll(
                enforcer.violations(existing_df)
            )
            enforcer.admit(new_violations_df)
            valid_df = versions_df.join(
                new_violations_df.select(*key).distinct(), list(key), "left_anti"
            )
            merged_df = merge_scd2_versions(existing_df, valid_df, key, tracked_cols)
        return table.stage(merged_df), affected_partitions
