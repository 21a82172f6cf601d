"""Data quality validation and constraint enforcement before gold table writes."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, lit

from tierflow.lake import Lake
from tierflow.marts.tables import GoldTable
from tierflow.operators.quarantine import build_table_quarantine_rows
from tierflow.operators.validation import (
    Rule,
    get_valid_rows,
    apply_rules,
    audit_constraints,
    count_failures,
    get_rejected_rows,
    build_rule_results,
)
from tierflow.plans.run import DailyCounts, RunContext
from tierflow.session import run_in_parallel


class OnViolation(StrEnum):
    """How a gold write handles rows that violate a table constraint."""

    KEEP = "keep"
    QUARANTINE = "quarantine"
    FAIL = "fail"


class ConstraintViolationError(ValueError):
    """Raised before writing when rows violate a table's constraints."""


def overwrite_quarantine(
    lake: Lake, source: str, rejected_df: DataFrame, days: Sequence[date]
) -> int:
    """Overwrite the quarantine partitions for ``source`` and ``days`` with ``rejected_df``."""
    quarantine = lake.quarantine
    return quarantine.publish(
        quarantine.stage(rejected_df), replacing=[(source, day) for day in days]
    )


def validate_days(
    lake: Lake,
    df: DataFrame,
    name: str,
    rules: Sequence[Rule],
    days: Sequence[date],
    run: RunContext,
) -> DataFrame:
    """Return the valid rows with their warning flags, and persist rule results and rejects.

    Appends one result per day and rule and overwrites the quarantine partitions for those days,
    both under ``name``. Failures are counted first because that reads only the validated columns
    and usually shows that the scan for rejected rows can be skipped.
    """
    validated_df = apply_rules(df, rules)
    daily_counts = DailyCounts.collect(
        count_failures(validated_df, rules, "_date"), days
    )
    results_df = daily_counts.frame.select(
        "_date", inline(build_rule_results(name, rules, col("checked_rows")))
    )
    tasks = [lambda: lake.rule_results.append(run.stamp(results_df))]

    has_rejects = any(counts["rejected_rows"] for counts in daily_counts.rows.values())
    if has_rejects or lake.quarantine.holds((name, day) for day in days):
        rejected_df = build_table_quarantine_rows(validated_df, name, "gold")
        tasks.append(lambda: overwrite_quarantine(lake, name, rejected_df, days))
    run_in_parallel(lake.spark, *tasks)
    return get_valid_rows(validated_df)


def validate_table(
    lake: Lake, df: DataFrame, name: str, rules: Sequence[Rule], run: RunContext
) -> DataFrame:
    """Run ``validate_days`` on a whole table, recording results and rejects under the run date."""
    run_date = run.started_at.date()
    dated_df = df.withColumnRenamed("_date", "load_date").withColumn(
        "_date", lit(run_date)
    )
    validate_days(lake, dated_df, name, rules, [run_date], run)
    return get_valid_rows(apply_rules(df, rules))


def require_constraints(df: DataFrame, table: GoldTable) -> None:
    """Raise if any row violates one of the table's constraints."""
    violations_df = audit_constraints(df, table.name, table.constraints).filter(
        "violations > 0"
    )
    violation_counts = {
        row.constraint_name: row.violations for row in violations_df.collect()
    }
    if violation_counts:
        raise ConstraintViolationError(
            f"rows for {table.name} violate {violation_counts}"
        )


@dataclass(frozen=True)
class ConstraintEnforcer:
    """Enforces a gold table's constraints on a single write.

    Rejected rows overwrite the quarantine partitions for ``days`` under the source
    ``<table>_refused``, labeled with the first constraint they violate. Fact rows are partitioned
    by their load date; rows from other tables use the latest of ``days``.
    """

    lake: Lake
    table: GoldTable
    on_violation: OnViolation
    days: Sequence[date]

    @property
    def is_active(self) -> bool:
        return OnViolation(self.on_violation) is not OnViolation.KEEP

    @property
    def origin(self) -> str:
        return f"{self.table.name}_refused"

    def violations(self, df: DataFrame) -> DataFrame:
        """Return the rows that violate a constraint."""
        return get_rejected_rows(apply_rules(df, self.table.constraints)).select(
            *df.columns
        )

    def admit(self, df: DataFrame) -> DataFrame:
        """Apply the policy and return the rows to write. Costs one extra scan when active."""
        if not self.is_active:
            return df
        if self.on_violation == OnViolation.FAIL:
            require_constraints(df, self.table)
            return df
        validated_df = dated_df = apply_rules(df, self.table.constraints)
        if ("_date", "date") not in df.dtypes:
            dated_df = validated_df.withColumn(
                "_date", lit(max(self.days, default=None)).cast("date")
            )
        rejected_df = build_table_quarantine_rows(dated_df, self.origin, "constraint")
        overwrite_quarantine(self.lake, self.origin, rejected_df, self.days)
        return get_valid_rows(validated_df).select(*df.columns)
