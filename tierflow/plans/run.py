"""Job run metadata: run ID, start time and daily counts."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, lit
from pyspark.sql.types import DataType, StructType

from tierflow.session import create_small_df


@dataclass(frozen=True)
class RunContext:
    """Run ID and start time, generated once so that task retries write identical values."""

    id: str = field(default_factory=lambda: uuid.uuid4().hex)
    started_at: datetime = field(default_factory=lambda: datetime.now(UTC))

    def stamp(self, rule_results: DataFrame) -> DataFrame:
        """Add run metadata for the results table, with a distinct ``run_id`` per table and day."""
        return rule_results.select(
            concat_ws("/", lit(self.id), "table_name", "_date").alias("run_id"),
            *("_date", "table_name", "rule_name", "severity", "passed"),
            *("checked_count", "failing_count"),
            lit(self.started_at.isoformat()).alias("run_timestamp"),
        )


@dataclass(frozen=True)
class DailyCounts:
    """One row of counts for each day of a run, both as Python values and as a DataFrame."""

    rows: dict[date, dict[str, Any]]
    frame: DataFrame

    @classmethod
    def collect(cls, counts: DataFrame, days: Sequence[date] | None) -> "DailyCounts":
        """Collect counts by ``_date`` to the driver, zero-filling any missing ``days``."""
        counts_by_day = {
            row["_date"]: row.asDict(recursive=True) for row in counts.collect()
        }
        zeros = _get_default_value(counts.schema)
        rows = {
            day: counts_by_day.get(day, {**zeros, "_date": day})
            for day in sorted(days or counts_by_day)
        }
        return cls(
            rows,
            create_small_df(counts.sparkSession, rows.values(), counts.schema).coalesce(
                1
            ),
        )


def _get_default_value(data_type: DataType) -> Any:
    if isinstance(data_type, StructType):
        return {
            column.name: _get_default_value(column.dataType) for column in data_type
        }
    return 0
