"""Tests for the bronze-to-silver job: outputs, failure recovery, reruns and concurrent loads."""

import json
from pathlib import Path

import pytest

from tests.faults import Stopped, fail_first_task_attempt
from tests.samples import (
    bronze,
    frame,
    march,
    order,
    get_rewritten_partitions,
    collect_rows,
    run_concurrently,
    stock_snapshot,
)
from tierflow.feed import NO_CORRUPT_RECORD, Feed
from tierflow.feeds import register_feed
from tierflow.lake import Lake
from tierflow.operators.validation import Rule
from tierflow.plans.silver import LoadedDay, load_records, load_silver
from tierflow.sources.bronze_writer import write_records

ORDERS = [
    order("A", status="Odd"),
    order("A", status="Other"),
    order("B"),
    order(" C ", amount=None, order_date="2024-03-01T10:00:00+02:00"),
    order(None),
    order(None),
    order("A", day=2),
]
EXPECTED_REPORT = [
    LoadedDay("sales", march(1), 6, 2, 1, 1, 2, 1),
    LoadedDay("sales", march(2), 1, 0, 0, 0, 1, 0),
]


@pytest.fixture
def orders(spark):
    return bronze(spark, "sales", ORDERS)


def collect_silver_and_quarantine(lake: Lake) -> tuple[list, list]:
    return (
        collect_rows(lake.silver("sales").read(), "_date", "order_id", "status"),
        collect_rows(lake.quarantine.read(), "_id", "stage", "_rule_name"),
    )


EXPECTED_ROWS = (
    [(march(1), "A", "other"), (march(1), "B", "pending"), (march(2), "A", "pending")],
    [
        (3, "silver", "positive_amount"),
        (4, "bronze", "no_null_order_id"),
        (5, "bronze", "no_null_order_id"),
    ],
)


def test_load_writes_silver_quarantine_and_rule_results(lake, orders):
    assert load_records(lake, "sales", orders) == EXPECTED_REPORT
    assert collect_silver_and_quarantine(lake) == EXPECTED_ROWS

    ((payload,),) = collect_rows(
        lake.quarantine.read().filter("stage = 'silver'"), "payload"
    )
    assert json.loads(payload) | {"_date": march(1)} == ORDERS[3] | {
        "_corrupt_record": None
    }

    results_df = lake.rule_results.read()
    assert (results_df.count(), results_df.select("run_id").distinct().count()) == (
        14,
        4,
    )
    assert collect_rows(
        results_df.filter("NOT passed"), "rule_name", "checked_count", "failing_count"
    ) == [
        ("no_null_order_id", 6, 2),
        ("positive_amount", 3, 1),
        ("valid_status", 4, 2),
    ]


def test_rerun_overwrites_only_target_partition_even_when_empty(spark, lake, orders):
    load_records(lake, "sales", orders)
    locations_before = lake.silver("sales").locations()
    report = load_records(
        lake, "sales", bronze(spark, "sales", ORDERS[-1:]), [march(1)]
    )

    assert report == [LoadedDay("sales", march(1), 0, 0, 0, 0, 0, 0)]
    assert collect_silver_and_quarantine(lake) == (EXPECTED_ROWS[0][2:], [])
    assert get_rewritten_partitions(
        locations_before, lake.silver("sales").locations()
    ) == {("2024-03-01",)}
    assert lake.rule_results.read().count() == 14 + 7


def test_load_can_be_retried_after_failure_at_any_write(
    spark, tmp_path, orders, faults
):
    def fail_and_retry(table_index: int) -> tuple:
        lake = Lake(spark, str(tmp_path / str(table_index)))
        silver = lake.silver("sales")
        faults.stop_before_publishing(
            [lake.quarantine, lake.rule_results, silver][table_index].path
        )
        with pytest.raises(Stopped):
            load_records(lake, "sales", orders)
        assert not silver.exists()
        load_records(lake, "sales", orders)
        return collect_silver_and_quarantine(lake)

    assert run_concurrently(fail_and_retry, range(3)) == [EXPECTED_ROWS] * 3


def test_task_retry_does_not_change_rows_or_counts(lake, orders):
    assert (
        load_records(lake, "sales", fail_first_task_attempt(orders)) == EXPECTED_REPORT
    )
    assert collect_silver_and_quarantine(lake) == EXPECTED_ROWS


def test_different_sources_can_load_concurrently(spark, lake, orders):
    inputs = {
        "sales": orders,
        "inventory": bronze(
            spark, "inventory", [stock_snapshot(None), stock_snapshot("P")]
        ),
    }
    run_concurrently(lambda source: load_records(lake, source, inputs[source]), inputs)
    assert collect_rows(lake.quarantine.read().groupBy("_source").count()) == [
        ("inventory", 1),
        ("sales", 3),
    ]
    assert lake.rule_results.read().count() == 14 + 7


@pytest.mark.parametrize(
    "source, days", [("nowhere", march(1)), ("sales", None), ("", march(1))]
)
def test_invalid_arguments_fail_before_any_write(lake, source, days):
    with pytest.raises((ValueError, TypeError)):
        load_silver(lake, source, days)
    assert not Path(lake.root).exists()


@pytest.mark.parametrize("file_format", ["ndjson", "csv"])
def test_new_source_requires_only_feed_registration(spark, lake, file_format):
    returns_feed = Feed(
        name="returns",
        fields={"return_id": "bigint", "reason": "string", "ingested_at": "string"},
        key=("return_id",),
        file_formats=(file_format,),
        stripped=("reason",),
        bronze_rules=(NO_CORRUPT_RECORD, Rule("has_id", "ERROR", "return_id IS NULL")),
    )
    records = [
        (1, "early", "2024-03-01"),
        (1, ' "late", too ', "2024-03-02"),
        (None, "", None),
    ]
    schema = "_date date, return_id bigint, reason string, ingested_at string"
    returns_df = frame(spark, schema, [(march(1), *record) for record in records])
    write_records(lake, returns_feed, returns_df, [march(1)])

    register_feed(returns_feed)
    report = load_silver(lake, "returns", march(1))
    assert report == [LoadedDay("returns", march(1), 3, 1, 1, 0, 1, 0)]
    assert collect_rows(lake.silver("returns").read(), "return_id", "reason") == [
        (1, '"late", too')
    ]
