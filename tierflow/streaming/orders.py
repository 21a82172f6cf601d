"""Streaming gold tables built from bronze order records.

A record is *valid* if it passes every ERROR rule in both stages. Unlike in the daily load,
an invalid record never supersedes a valid one.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    datediff,
    isnull,
    lit,
    pmod,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tierflow.feeds import SALES
from tierflow.functions.money import money_sum
from tierflow.functions.times import utc_day
from tierflow.lake import Lake
from tierflow.marts.inputs import CUSTOMER_ATTRIBUTES, CUSTOMER_KEY
from tierflow.marts.tables import DIM_CUSTOMER
from tierflow.operators.dimensions import OPEN_END_DATE, rebuild_scd2_history
from tierflow.operators.latest import latest_per_key
from tierflow.operators.quarantine import build_quarantine_rows
from tierflow.operators.refine import validate_records
from tierflow.operators.validation import get_valid_rows
from tierflow.session import cached, run_in_parallel
from tierflow.sources.table import Log, Partition
from tierflow.sources.writes import (
    filter_by_batch_keys,
    merge_into,
    count_rows_by_partition,
)
from tierflow.streaming.batches import (
    MicroBatch,
    LiveTable,
    track_days_by_key,
    rows_and_days,
)

_VERSION_ORDER_COLUMNS = ("_date", "ingested_at", "_id")
_CLEANED_TYPES = {**SALES.fields, **dict.fromkeys(SALES.times, "timestamp")}
_VALID_ORDERS_SCHEMA = ", ".join(
    [*map(" ".join, _CLEANED_TYPES.items()), "_id bigint, _date date"]
)


class LatestOrders(LiveTable):
    """The latest valid version of each order across load dates, with a ``versions`` count."""

    def __init__(self, lake: Lake):
        super().__init__(lake, "live_orders", ["_date"])

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        valid_order_id = when(isnull("_rule_name"), col("order_id"))
        validated_df = validate_records(stream_df, SALES).drop(
            "_arrival", "_bronze_flags"
        )
        return super().start(
            track_days_by_key(validated_df, valid_order_id, col("_date")),
            trigger_interval,
        )

    def read(self) -> DataFrame:
        return self.table.read().select(*SALES.fields, "_date", "versions")

    def apply(self, batch: MicroBatch) -> None:
        with rows_and_days(batch) as (validated_df, days):
            quarantine_df = build_quarantine_rows(validated_df, f"{SALES.name}_stream")
            run_in_parallel(
                self.lake.spark,
                lambda: batch.append_once(self.lake.quarantine, quarantine_df),
                lambda: self._upsert(get_valid_rows(validated_df), days, batch.name),
            )

    def _upsert(
        self, valid_df: DataFrame, days: set[Partition], batch_name: str
    ) -> None:
        # Each row records the last batch included in its count, so replays are not double-counted.
        applied_count = F.max(when(col("_batch") == batch_name, col("versions")))

        def merge_versions(df: DataFrame) -> DataFrame:
            version_count = coalesce(applied_count, F.sum("versions"))
            latest_df = latest_per_key(
                df, SALES.key, _VERSION_ORDER_COLUMNS, versions=version_count
            )
            return latest_df.withColumn("_batch", lit(batch_name))

        initial_values = {"versions": lit(1).cast("bigint"), "_batch": lit("")}
        updates_df = valid_df.select(*SALES.fields, "_id", "_date").withColumns(
            initial_values
        )
        merge_into(self.table, updates_df, SALES.key, merge_versions, elsewhere=days)


class DailyRevenue(LiveTable):
    """Revenue per order date, counting only the latest version of each order.

    The latest versions are stored partitioned by order date. A correction replaces the stored
    version even if its date changes, and only the affected dates are re-aggregated. Records that
    arrive after the restatement window are written to ``too_late`` and do not affect revenue.
    """

    def __init__(self, lake: Lake, window_days: int = SALES.restatement_days):
        super().__init__(lake, "live_revenue", ["order_date"], tiny_partitions=True)
        late_path = lake.path("quarantine", "too_late_orders")
        self.too_late = Log(lake.spark, late_path, columns=_VALID_ORDERS_SCHEMA)
        self._orders = self._state("orders", ["order_date"])
        self._day = utc_day(col("order_date"))
        self._in_time = datediff("_date", self._day) < window_days

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        on_time_order_id = when(self._in_time, col("order_id"))
        return super().start(
            track_days_by_key(
                _get_valid_orders(stream_df), on_time_order_id, self._day
            ),
            trigger_interval,
        )

    def apply(self, batch: MicroBatch) -> None:
        with rows_and_days(batch) as (valid_df, days):
            late_df = valid_df.filter(~self._in_time).hint("rebalance")
            run_in_parallel(
                self.lake.spark,
                lambda: batch.append_once(self.too_late, late_df),
                lambda: self._restate(valid_df.filter(self._in_time), days),
            )

    def _restate(self, orders_df: DataFrame, days: set[Partition]) -> None:
        def get_latest_orders(df: DataFrame) -> DataFrame:
            return latest_per_key(df, SALES.key, _VERSION_ORDER_COLUMNS)

        order_date = self._day.alias("order_date")
        updates_df = orders_df.select(
            "order_id", "customer_id", "amount", order_date, *_VERSION_ORDER_COLUMNS
        )
        merge_into(
            self._orders, updates_df, SALES.key, get_latest_orders, elsewhere=days
        )
        self.table.replace_partitions(
            _aggregate_daily_revenue(self._orders.read(days)), days
        )


class CustomerHistory(LiveTable):
    """An SCD Type 2 customer dimension that handles out-of-order records.

    History cannot be rebuilt from versions alone because they omit days with no change, so each
    customer's daily status is also stored. A batch rebuilds only its own customers, starting from
    its earliest date, and rewrites only partitions with changed rows. Closed versions are
    partitioned by ``valid_to``; current versions are hashed by customer into ``num_buckets``.
    """

    def __init__(self, lake: Lake, num_buckets: int = 16):
        columns = f"{DIM_CUSTOMER.columns}, bucket int"
        super().__init__(
            lake, "live_dim_customer", ["valid_to", "bucket"], columns=columns
        )
        self._statuses = self._state("statuses", ["_date"])
        self._bucket = pmod(F.hash(*CUSTOMER_KEY), lit(num_buckets))

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        valid_df = _get_valid_orders(stream_df).dropna(subset=list(CUSTOMER_KEY))
        updates_df = valid_df.select(
            *CUSTOMER_KEY,
            col("status").alias("last_known_status"),
            *_VERSION_ORDER_COLUMNS,
        )
        return super().start(
            track_days_by_key(updates_df, col("customer_id"), col("_date")),
            trigger_interval,
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("bucket")

    def apply(self, batch: MicroBatch) -> None:
        customer_day_key = [*CUSTOMER_KEY, "_date"]

        def get_latest_statuses(df: DataFrame) -> DataFrame:
            return latest_per_key(df, customer_day_key, _VERSION_ORDER_COLUMNS)

        with rows_and_days(batch) as (updates_df, tracked_days):
            if batch_days := merge_into(
                self._statuses, updates_df, customer_day_key, get_latest_statuses
            ):
                self._rebuild(
                    updates_df,
                    sorted(day for day in tracked_days if day >= min(batch_days)),
                )

    def _rebuild(self, updates_df: DataFrame, days: list[Partition]) -> None:
        """Rebuild the history of the customers in ``updates_df``.

        ``days`` lists their status dates in order, starting from the batch's earliest date.
        """
        bucket_counts = dict(updates_df.groupBy(self._bucket).count().collect())

        def filter_by_customers(df: DataFrame, how: str = "left_semi") -> DataFrame:
            return filter_by_batch_keys(
                df, updates_df, CUSTOMER_KEY, sum(bucket_counts.values()), how
            )

        candidate_partitions = [(day, 0) for (day,) in days] + [
            (OPEN_END_DATE, bucket) for bucket in bucket_counts
        ]
        existing_df = filter_by_customers(self.table.read(candidate_partitions))
        statuses_df = filter_by_customers(self._statuses.read(days))
        start_date = date.fromisoformat(*days[0])
        key = CUSTOMER_KEY
        tracked_columns = CUSTOMER_ATTRIBUTES
        rebuilt_df = rebuild_scd2_history(
            existing_df, statuses_df, key, tracked_columns, col("_date"), start_date
        )
        bucket = when(col("is_current"), self._bucket).otherwise(0)
        with cached(rebuilt_df.withColumn("bucket", bucket)) as new_df:
            diff_df = (
                existing_df.unionByName(new_df)
                .groupBy(*existing_df.columns)
                .count()
                .filter("count = 1")
            )
            changed_partitions = count_rows_by_partition(self.table, diff_df)
            partition_keys = [" ".join(partition) for partition in changed_partitions]
            replacement_df = new_df.filter(
                concat_ws(" ", *self.table.partition_by).isin(partition_keys)
            )
            unaffected_df = filter_by_customers(
                self.table.read(changed_partitions), "left_anti"
            )
            self.table.replace_partitions(
                unaffected_df.unionByName(replacement_df), changed_partitions
            )


def _get_valid_orders(df: DataFrame) -> DataFrame:
    return get_valid_rows(validate_records(df, SALES)).select(
        *SALES.fields, "_id", "_date"
    )


def _aggregate_daily_revenue(orders_df: DataFrame) -> DataFrame:
    return orders_df.groupBy("order_date").agg(
        money_sum(col("amount")).alias("total_revenue"),
        count("*").alias("order_count"),
        count_distinct("customer_id").alias("distinct_customers"),
    )
