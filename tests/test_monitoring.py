"""Tests for alert threshold boundaries and dashboard panel sort order."""

import json

import pytest

from tests.samples import at, bronze, frame, march, order, collect_rows
from tierflow.feeds import SALES
from tierflow.monitoring import deliveries, runs, storage, traces
from tierflow.operators.refine import silver_rows
from tierflow.queries import monitoring


def run_log(spark, *events: tuple[float, str]):
    rows = (
        (f"run {hours}", "job", status, at(hours), None) for hours, status in events
    )
    return frame(spark, "run_log", rows)


@pytest.mark.parametrize(
    "panel, column, descending",
    [
        (monitoring.job_success_rate, "hour_start", True),
        (monitoring.recent_failures, "time_generated", True),
        (monitoring.dq_violations_top, "run_at", True),
        (monitoring.source_freshness, "last_write", False),
        (monitoring.registry_freshness, "table_name", False),
    ],
)
def test_panel_rows_are_sorted(spark, awkward_dir, panel, column, descending):
    values = panel(spark, awkward_dir).toArrow()[column].to_pylist()
    assert len(set(values)) > 1
    assert values == sorted(values, reverse=descending)


def test_failure_rate_of_exactly_five_percent_does_not_alert(spark):
    at_threshold = [(1, "Failed"), *[(0.5, "Succeeded")] * 19]
    above_threshold = [(2, "Failed"), *[(1.5, "Succeeded")] * 18]
    alerts_df = runs.get_failure_rate_alerts(
        run_log(spark, *at_threshold, *above_threshold)
    )
    assert collect_rows(alerts_df, "checked_at", "total") == [(at(2), 19)]


def test_incident_spans_first_failure_to_next_success(spark):
    failures = [(hours, "Failed") for hours in (0.25, 0.5, 0.5, 2, 7.25, 9)]
    successes = [(hours, "Succeeded") for hours in (0, 0.5, 7.5, 8)]
    assert collect_rows(
        runs.detect_incidents(run_log(spark, *failures, *successes)).drop("job_name")
    ) == [
        (at(0.25), at(0.5), 1, 15.0),
        (at(0.5), at(7.5), 3, 420.0),
        (at(9), None, 1, None),
    ]


def test_source_with_no_writes_triggers_inactivity_alert(spark):
    writes = [
        (at(hours), "PutBlob", "https://store.example/bronze/shop/f")
        for hours in (0, 7)
    ]
    sources_df = frame(spark, "source string", [("shop",), ("never",)])
    assert collect_rows(
        storage.get_inactivity_alerts(frame(spark, "storage_log", writes), sources_df)
    ) == [
        (at(6), "never", 6, None),
        (at(6), "shop", 6, at(0)),
        (at(7), "never", 6, None),
    ]


def collect_cadence_alerts(spark, *hours: float) -> list[tuple]:
    requests_df = frame(
        spark, "storage_log", [(at(h), "PutBlob", "/bronze/shop/f") for h in hours]
    )
    sources_df = frame(spark, "source string", [("shop",)])
    return collect_rows(
        storage.get_inactivity_alerts(
            requests_df, sources_df, storage.compute_inactivity_thresholds(requests_df)
        )
    )


def test_learned_nightly_cadence_alerts_only_on_missed_load(spark):
    alerts = collect_cadence_alerts(
        spark, *(24 * night for night in (0, 1, 2, 3, 4, 5, 7))
    )
    warmup_alerts = [
        (at(hour), "shop", 6, at(hour // 24 * 24))
        for hour in range(96)
        if hour % 24 >= 6
    ]
    assert alerts == warmup_alerts + [
        (at(hour), "shop", 36, at(120)) for hour in range(156, 168)
    ]


def test_outage_does_not_inflate_its_own_inactivity_threshold(spark):
    alerts = collect_cadence_alerts(spark, 0, 1, 2, 3, 243)
    assert alerts == [(at(hour), "shop", 6, at(3)) for hour in range(9, 243)]


def make_daily_load_traces(spark, counts_by_day: dict[int, int]):
    rows = (
        {
            "time_generated": at(24 * (day - 1)),
            "message": "ingestion.complete",
            "properties": json.dumps({"source": "shop", "record_count": count}),
        }
        for day, count in counts_by_day.items()
    )
    return frame(spark, "app_traces", rows)


def test_load_volumes_ignore_duplicate_log_rows(spark):
    traces_df = make_daily_load_traces(spark, {1: 100})
    assert collect_rows(
        traces.compute_load_volumes(traces_df.union(traces_df)), "loads", "records"
    ) == [(1, 100)]


def test_high_variance_source_has_wider_volume_tolerance(spark):
    counts_by_day = dict(enumerate([100, 1000] * 4 + [20, 0], 1))
    volumes_df = traces.compute_load_volumes(
        make_daily_load_traces(spark, counts_by_day)
    )
    assert collect_rows(volumes_df, "load_date", "status")[-2:] == [
        (march(9), "OK"),
        (march(10), "LOW"),
    ]


def test_volume_outlier_is_flagged_without_shifting_baseline(spark):
    counts_by_day = {
        1: 100,
        2: 100,
        3: 100,
        4: 100,
        5: 5000,
        6: 49,
        7: 50,
        8: 200,
        20: 1,
    }
    volumes_df = traces.compute_load_volumes(
        make_daily_load_traces(spark, counts_by_day), days=7
    )
    assert collect_rows(volumes_df, "load_date", "usual_records", "status")[3:] == [
        (march(4), None, "NO_BASELINE"),
        (march(5), 100.0, "HIGH"),
        (march(6), 100.0, "LOW"),
        (march(7), 100.0, "OK"),
        (march(8), 100.0, "OK"),
        (march(20), None, "NO_BASELINE"),
    ]


def test_only_deliveries_with_changed_values_count_as_corrections(spark):
    statuses = {1: "pending", 2: "pending", 7: "shipped", 8: "delivered"}
    records = (
        order("A", day, status=status, order_date="2024-03-01")
        for day, status in statuses.items()
    )
    silver_df = silver_rows(bronze(spark, "sales", records), SALES)
    assert collect_rows(deliveries.compute_correction_delays(silver_df, SALES)) == [
        ("sales", 6, 1, 0.5, True),
        ("sales", 7, 1, 1.0, False),
    ]
