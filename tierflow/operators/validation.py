"""Ordered data quality rules, evaluated in one projection.

An ERROR rule rejects a row and excludes it from later rules. A WARNING rule only flags it. Rules
are row-level predicates, so any number of them costs one scan and no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    inline,
    lit,
    nullif,
    split,
    struct,
    when,
)

_RULE_RESULT_SCHEMA = """struct<table_name: string, rule_name: string, severity: string,
    checked_count: bigint, failing_count: bigint, passed: boolean>"""


class Severity(StrEnum):
    """Whether a row that fails a rule is quarantined (ERROR) or flagged (WARNING)."""

    ERROR = "ERROR"
    WARNING = "WARNING"


@dataclass(frozen=True)
class Rule:
    """A named data quality check. ``fails`` is a SQL predicate; a null result counts as a pass."""

    name: str
    severity: Severity
    fails: str
    description: str = ""
    tags: tuple[str, ...] = ()

    def __post_init__(self):
        if not self.name.isidentifier():
            raise ValueError(f"a rule name must be an identifier, not {self.name!r}")
        object.__setattr__(self, "severity", Severity(self.severity))

    @property
    def rejects(self) -> bool:
        """Whether a failing row is rejected rather than only flagged."""
        return self.severity is Severity.ERROR

    def failed(self, flags_col: str = "_dq_flags") -> Column:
        """Return a predicate for ``apply_rules`` output rows that reached and failed this rule."""
        if self.rejects:
            return col("_rule_name") == self.name
        return array_contains(flags_col, self.name)


def build_check_constraint(name: str, condition: str) -> Rule:
    """Build a CHECK constraint that is violated only when ``condition`` is false, not null."""
    return Rule(name, Severity.ERROR, f"NOT ({condition})", f"CHECK ({condition})")


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``_rule_name`` (the first failed ERROR rule) and ``_dq_flags`` (the warnings before it).

    Both are null when there are no such failures. If the columns already exist, previously
    rejected rows stay rejected and new flags are appended.
    """
    first_error = (
        col("_rule_name") if "_rule_name" in df.columns else lit(None).cast("string")
    )
    flags = [col("_dq_flags")] if "_dq_flags" in df.columns else []
    for rule in rules:
        if rule.rejects:
            first_error = coalesce(first_error, when(expr(rule.fails), rule.name))
        else:
            flags.append(when(expr(rule.fails) & first_error.isNull(), rule.name))
    # Unlike array_compact, concat_ws and split drop nulls without falling back from codegen.
    joined_flags = nullif(concat_ws(",", *flags), lit(""))
    return df.withColumns(
        {"_rule_name": first_error, "_dq_flags": split(joined_flags, ",")}
    )


def get_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed every ERROR rule, with their warning flags."""
    return validated_df.filter(col("_rule_name").isNull()).drop("_rule_name")


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed an ERROR rule."""
    return validated_df.filter(col("_rule_name").isNotNull())


def count_failures(
    validated_df: DataFrame, rules: Sequence[Rule], *group_cols: str
) -> DataFrame:
    """Count checked and rejected rows per group, with per-rule counts in a ``failures`` struct."""
    failure_counts = struct(
        *(count_if(rule.failed()).alias(rule.name) for rule in rules)
    )
    return validated_df.groupBy(*group_cols).agg(
        count("*").alias("checked_rows"),
        count("_rule_name").alias("rejected_rows"),
        failure_counts.alias("failures"),
    )


def build_rule_results(
    table_name: str, rules: Sequence[Rule], checked_count: Column
) -> Column:
    """Build an array of per-rule results from the ``failures`` struct and the input row count."""
    results = []
    for rule in rules:
        failing_count = col("failures")[rule.name]
        labels = map(lit, (table_name, rule.name, rule.severity.value))
        results.append(
            struct(*labels, checked_count, failing_count, failing_count == 0).cast(
                _RULE_RESULT_SCHEMA
            )
        )
        if rule.rejects:
            checked_count = checked_count - failing_count
    return array(*results).cast(f"array<{_RULE_RESULT_SCHEMA}>")


def audit_constraints(
    df: DataFrame, table_name: str, constraints: Sequence[Rule]
) -> DataFrame:
    """Count the violations of each constraint independently; a row may violate several."""
    results = (
        struct(
            lit(table_name).alias("table_name"),
            lit(constraint.name).alias("constraint_name"),
            count("*").alias("checked_rows"),
            count_if(expr(constraint.fails)).alias("violations"),
        )
        for constraint in constraints
    )
    return df.agg(array(*results).alias("findings")).select(inline("findings"))
