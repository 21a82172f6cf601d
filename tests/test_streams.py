"""The streaming jobs under deliveries out of order, and stops in the middle of a batch."""

import json
import os
import re
import time
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparison import assert_matches_sql
from tests.samples import (
    at,
    bronze,
    frame,
    march,
    order,
    get_rewritten_partitions,
    collect_rows,
    run_concurrently,
    stock_snapshot,
)
from tierflow.lake import Lake
from tierflow.operators.dimensions import OPEN_END_DATE, audit_scd2_history
from tierflow.plans.ingest import land_files
from tierflow.queries import monitoring_sql, streams_sql
from tierflow.queries.dataset import read_table
from tierflow.sources.table import Table
from tierflow.streaming.batches import LiveTable, read_parquet_stream
from tierflow.streaming.logs import (
    FailureBursts,
    HourlySuccess,
    RunOutcomes,
    SourceSilences,
)
from tierflow.streaming.orders import CustomerHistory, DailyRevenue, LatestOrders
from tierflow.streaming.silver import promote_files

JOBS = [
    (LatestOrders, "bronze_sales", streams_sql.LATEST_ORDERS),
    (DailyRevenue, "bronze_sales", streams_sql.RESTATED_REVENUE),
    (CustomerHistory, "bronze_sales", streams_sql.CUSTOMER_VERSIONS),
    (HourlySuccess, "run_log", streams_sql.HOURLY_DISTINCT_RESULTS),
    (RunOutcomes, "run_log", streams_sql.RUN_OUTCOMES),
    (SourceSilences, "storage_log", streams_sql.INGESTION_GAPS),
    (FailureBursts, "app_traces", monitoring_sql.FAILURE_BURSTS),
]


def process_rows(live: LiveTable, rows) -> None:
    """Add the rows to the job's inbox and run it until it has caught up."""
    inbox = f"{live.lake.root}/inbox"
    rows.coalesce(1).write.mode("append").parquet(inbox)
    live.start(
        read_parquet_stream(rows.sparkSession, inbox, rows.schema)
    ).awaitTermination()


def process_rows_with_failure(live: LiveTable, rows, faults, doomed) -> None:
    faults.stop_before_publishing(doomed.path)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        process_rows(live, rows)


def test_neither_the_order_of_arrival_nor_a_stop_changes_a_table(
    spark, tmp_path, awkward_dir, faults
):
    def check(case) -> None:
        job, source, sql = case
        live = job(Lake(spark, str(tmp_path / job.__name__)))
        first, second, third = read_table(spark, awkward_dir, source).randomSplit(
            [1.0] * 3, 7
        )
        process_rows(live, first)
        process_rows_with_failure(live, second, faults, live.table)
        process_rows(live, third)
        assert_matches_sql(live.read(), sql, awkward_dir)

    run_concurrently(check, JOBS)


def test_a_batch_that_only_one_table_got_is_not_counted_twice(spark, tmp_path, faults):
    records = bronze(
        spark, "sales", [order("A"), order("A"), order("A", day=2, amount=None)]
    )

    def stop_and_resume(doomed: int) -> tuple:
        live = LatestOrders(Lake(spark, str(tmp_path / str(doomed))))
        quarantine = live.lake.quarantine
        process_rows_with_failure(
            live, records, faults, [live.table, quarantine][doomed]
        )
        process_rows(live, records.limit(0))
        return collect_rows(live.read(), "_date", "versions"), collect_rows(
            quarantine.read(), "_rule_name"
        )

    expected = ([(march(1), 2)], [("positive_amount",)])
    assert run_concurrently(stop_and_resume, range(2)) == [expected] * 2


def test_a_correction_moves_revenue_between_days_unless_it_comes_too_late(spark, lake):
    live = DailyRevenue(lake)
    process_rows(
        live, bronze(spark, "sales", [order("A"), order("B", day=2), order("C", day=3)])
    )
    before = live.table.locations()
    corrections = [
        order("A", day=8, order_date="2024-03-02", amount=5.0),
        order("C", day=10, order_date="2024-03-03", amount=99.0),
    ]
    process_rows(live, bronze(spark, "sales", corrections))

    assert collect_rows(live.read()) == [(march(2), 15.0, 2, 1), (march(3), 10.0, 1, 1)]
    assert get_rewritten_partitions(before, live.table.locations()) == {
        ("2024-03-01",),
        ("2024-03-02",),
    }
    assert collect_rows(live.too_late.read(), "order_id", "amount") == [("C", 99.0)]


def test_a_late_record_splits_a_version_and_its_correction_joins_it_again(spark, lake):
    live = CustomerHistory(lake)
    whole = [("pending", march(1), OPEN_END_DATE)]
    split = [
        ("pending", march(1), march(3)),
        ("pending", march(5), OPEN_END_DATE),
        ("shipped", march(3), march(5)),
    ]
    steps = [
        ([order("A"), order("A", day=5)], whole),
        ([order("A", day=3, status="shipped")], split),
        ([order("A", day=3, ingested_at="2024-03-03T13:00:00")], whole),
    ]
    for records, versions in steps:
        process_rows(live, bronze(spark, "sales", records))
        assert (
            collect_rows(live.read(), "last_known_status", "valid_from", "valid_to")
            == versions
        )
        assert audit_scd2_history(live.read(), ["customer_id"]).isEmpty()


def test_a_late_write_shortens_a_silence(spark, lake):
    def writes(*hours: float):
        return frame(
            spark, "storage_log", ((at(h), "PutBlob", "/bronze/shop/f") for h in hours)
        )

    live = SourceSilences(lake)
    process_rows(live, writes(0, 13))
    assert collect_rows(live.read()) == [("shop", at(0), at(13), 13.0)]
    process_rows(live, writes(6))
    assert collect_rows(live.read()) == [("shop", at(6), at(13), 7.0)]


def test_a_late_burst_is_counted_across_batches_restarts_and_midnight(spark, lake):
    def failures(*hours: float):
        traces = (
            (at(h), "WEB/SITES", "app", 3, None, '{"status": "Failed"}') for h in hours
        )
        return frame(spark, "app_traces", traces)

    process_rows(FailureBursts(lake), failures(200, *[23.99] * 10))
    assert FailureBursts(lake).read().isEmpty()
    process_rows(FailureBursts(lake), failures(24))
    assert collect_rows(FailureBursts(lake).read(), "failures") == [(11,)] * 4


def test_one_record_neither_opens_nor_rewrites_unrelated_partitions(
    spark, tmp_path, monkeypatch
):
    opened, scan = [], Table._scan

    def watched_scan(table: Table, schema, base: str, paths: list[str]):
        opened.extend(paths)
        return scan(table, schema, base, paths)

    def events(source: str, *keys_and_days: tuple[int, int]):
        if source == "run_log":
            rows = (
                (f"R{key}", "job", "Failed", at(24 * day - 1))
                for key, day in keys_and_days
            )
            return frame(spark, source, rows)
        orders = (
            order(f"O{key}", day, customer_id=f"C{key}", status=f"as of {day}")
            for key, day in keys_and_days
        )
        return bronze(spark, "sales", orders)

    def check(case) -> None:
        job, source, _ = case
        live = job(Lake(spark, str(tmp_path / job.__name__)))
        process_rows(
            live, events(source, (1, 1), (1, 2), (3, 3), (3, 4), (5, 5), (5, 6))
        )
        before, seen = live.table.locations(), len(opened)
        process_rows(live, events(source, (1, 9)))
        touched = [path for path in opened[seen:] if path.startswith(live.lake.root)]
        changed = get_rewritten_partitions(before, live.table.locations())
        assert changed and len(changed & before.keys()) <= 1 < len(before)
        assert not re.search("2024-03-0[3-6]", str([touched, changed]))

    monkeypatch.setattr(Table, "_scan", watched_scan)
    run_concurrently(check, JOBS[:5])


def test_files_with_an_old_modification_time_are_not_skipped(spark, lake):
    folder = Path(lake.path("bronze", "inventory", march(1)))
    live = HourlySuccess(lake)
    folder.mkdir(parents=True)
    for age in (0, 30):
        file = folder / f"{age}.ndjson"
        inbox = Path(lake.root, "inbox", str(age))
        file.write_text(json.dumps(stock_snapshot(f"P{age}"), default=str))
        event = frame(spark, "run_log", [(f"R{age}", "job", "Failed", at(0), None)])
        event.write.parquet(str(inbox))
        for path in (file, *inbox.iterdir()):
            os.utime(path, (time.time() - age * 86400,) * 2)
        promote_files(lake, "inventory").awaitTermination()
        process_rows(live, event.limit(0))
    assert collect_rows(lake.silver("inventory").read(), "product_id") == [
        ("P0",),
        ("P30",),
    ]
    assert collect_rows(live.read(), "failed") == [(2,)]


def test_a_newer_rejected_snapshot_keeps_older_ones_out_of_silver(spark, lake, faults):
    def land(number: int, *records: dict) -> None:
        content = "\n".join(map(partial(json.dumps, default=str), records))
        upload = (number, "inventory", march(1), f"{number}.ndjson", None, content)
        land_files(lake, frame(spark, "landed_files", [upload]))

    newer = {"ingested_at": "2024-03-01T13:00:00", "unit_cost": None}
    land(
        1,
        stock_snapshot("good first"),
        stock_snapshot("bad first", **newer),
        stock_snapshot("stays"),
    )
    promote_files(lake, "inventory").awaitTermination()

    land(2, stock_snapshot("good first", **newer), stock_snapshot("bad first"))
    faults.stop_before_publishing(lake.silver("inventory").path)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        promote_files(lake, "inventory").awaitTermination()
    promote_files(lake, "inventory").awaitTermination()

    assert collect_rows(lake.silver("inventory").read(), "product_id") == [("stays",)]
    assert collect_rows(lake.quarantine.read(), "product_id") == [
        ("bad first",),
        ("good first",),
    ]
    assert lake.rule_results.read().count() == 2 * 7
