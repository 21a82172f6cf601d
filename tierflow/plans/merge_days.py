"""Merge daily silver partitions into the product and customer dimensions, in any load order.

A state file next to each dimension records which silver folder each day was merged from. Days
whose folder is unchanged are skipped. A late or restated day is reprocessed along with all later
merged days, so the result matches a chronological load.
"""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tierflow.feeds import INVENTORY, SALES, find_feed
from tierflow.lake import Lake
from tierflow.marts import inputs
from tierflow.marts.tables import DIM_CUSTOMER, DIM_PRODUCT, GoldTable
from tierflow.operators.dimensions import upsert
from tierflow.operators.validation import get_valid_rows, apply_rules
from tierflow.plans.checks import ConstraintEnforcer, OnViolation
from tierflow.plans.dimensions import stage_scd2_merge
from tierflow.sources.table import StagedWrite


def merge_products(
    lake: Lake,
    days: Sequence[date],
    on_violation: OnViolation = OnViolation.KEEP,
    watched: Sequence[date] = (),
) -> int:
    """Upsert inventory snapshots for ``days`` and any restated ``watched`` days.

    A late snapshot updates its product unless a later day already reported that product. Earlier
    silver partitions are read only when a day is restated. Returns the dimension's row count.
    """
    state = _MergeState(lake, DIM_PRODUCT, INVENTORY.name, days, watched)
    if state.table.exists() and not state.due:
        return state.table.read().count()
    # A restatement may remove a product, which then falls back to an earlier snapshot.
    batch = inputs.latest_products(
        state.silver(since=date.min if state.restated else state.first)
    )
    batch = ConstraintEnforcer(lake, DIM_PRODUCT, on_violation, state.due).admit(batch)
    full_rebuild = state.restated and state.began_empty
    existing_df = state.table.read([] if full_rebuild else None, like=batch)
    merged_df = upsert(
        existing_df, batch, inputs.PRODUCT_KEY, inputs.PRODUCT_ATTRIBUTES
    )
    return state.publish(state.table.stage(merged_df), None)


def merge_customers(
    lake: Lake,
    days: Sequence[date],
    on_violation: OnViolation = OnViolation.KEEP,
    watched: Sequence[date] = (),
) -> int:
    """Merge customer statuses for ``days`` and any restated ``watched`` days.

    SCD2 history is rebuilt from the earliest changed day; older versions are not read.
    Returns the number of current rows.
    """
    state = _MergeState(lake, DIM_CUSTOMER, SALES.name, days, watched)
    if state.due or not state.table.exists():
        staged, replaced_partitions = stage_scd2_merge(
            state.table,
            inputs.daily_customer_statuses(state.silver(since=state.first)),
            inputs.CUSTOMER_KEY,
            inputs.CUSTOMER_ATTRIBUTES,
            col("_date"),
            ConstraintEnforcer(lake, DIM_CUSTOMER, on_violation, state.due),
            undone=[day for day in state.merged_days if day >= state.first],
        )
        state.publish(staged, replaced_partitions)
    return state.table.read(
        key for key in state.table.partitions() if key[-1] == "true"
    ).count()


class _MergeState:
    """Track a dimension's pending (``due``) days and checkpoint the days already merged."""

    def __init__(
        self,
        lake: Lake,
        dimension: GoldTable,
        source: str,
        days: Sequence[date],
        watched: Sequence[date],
    ):
        self.table = lake.gold(dimension)
        self._silver = lake.silver(source)
        self._rules = find_feed(source).gold_rules
        self._note = lake.note("gold", dimension.name, "_merged.json")
        locations = self.table.locations().values()
        checkpoint = self._note.read() or {"days": {}, "began_empty": not locations}
        # A write-ahead checkpoint is valid only if its write was published.
        if "write" in checkpoint and any(
            checkpoint["write"] in path for path in locations
        ):
            checkpoint["days"] = checkpoint["then"]
        self.began_empty = checkpoint["began_empty"]
        self._merged = checkpoint["days"]
        self.merged_days = sorted(map(date.fromisoformat, self._merged))

        write_ids = {
            day: path.split("/")[-2]
            for (day,), path in self._silver.locations().items()
        }
        candidate_days = map(
            str, {*days, *(day for day in watched if day in self.merged_days)}
        )
        self._then = self._merged | {
            day: write_ids.get(day, "") for day in candidate_days
        }
        changed_days = (
            day
            for day, write_id in self._then.items()
            if self._merged.get(day) != write_id
        )
        self.due = sorted(map(date.fromisoformat, changed_days))
        self.first = min(self.due, default=date.max)
        self.restated = any(day in self.merged_days for day in self.due)

    def silver(self, since: date) -> DataFrame:
        """Read pending and merged days from ``since`` on, keeping rows that pass the gold rules."""
        df = self._silver.read(
            day for day in {*self.due, *self.merged_days} if day >= since
        )
        return get_valid_rows(apply_rules(df, self._rules))

    def publish(self, staged: StagedWrite, replacing: Iterable | None) -> int:
        checkpoint = {"days": self._merged, "began_empty": self.began_empty}
        self._note.write(checkpoint | {"write": staged.folder.name, "then": self._then})
        row_count = self.table.publish(staged, replacing)
        self._note.write(checkpoint | {"days": self._then})
        return row_count
