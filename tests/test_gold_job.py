"""Test the silver-to-gold job, its recovery paths and catalog publishing."""

import shutil
from datetime import date
from pathlib import Path

import pytest

from tests.faults import Stopped
from tests.samples import (
    bronze,
    march,
    order,
    get_rewritten_partitions,
    collect_rows,
    run_concurrently,
    stock_snapshot,
)
from tierflow.lake import Lake
from tierflow.marts.tables import (
    DAILY_REVENUE_SUMMARY,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_ORDERS,
    GOLD_TABLES,
)
from tierflow.operators.dimensions import OPEN_END_DATE
from tierflow.plans.catalog import publish_catalog
from tierflow.plans.checks import ConstraintViolationError
from tierflow.plans.gold import load_gold, replace_facts
from tierflow.plans.metrics import refresh_metrics
from tierflow.plans.recovery import (
    backfill,
    count_rows_per_tier,
    find_missing_fact_days,
    reconcile_days,
    recover_facts,
)
from tierflow.plans.run import RunContext
from tierflow.plans.silver import SilverNotLoadedError, load_records

DAYS = [march(1), march(2), march(9)]
ORDERS = [
    order("A"),
    order("B", customer_id="C2", amount=0.015, quantity=0),
    order("A", day=2, status="shipped", order_date="2024-03-01"),
    order("C", day=2, customer_id=None, order_date="2024-02-01"),
    order("D", day=9),
]
SNAPSHOTS = [
    stock_snapshot("P1"),
    stock_snapshot("P2"),
    stock_snapshot("P1", day=9, category=None, unit_cost=3.0),
]


def collect_gold_rows(lake: Lake) -> dict[str, list]:
    tables = {table.name: lake.gold(table).read() for table in GOLD_TABLES}
    return {
        name: collect_rows(df.drop("feature_refreshed_at"))
        for name, df in tables.items()
    }


@pytest.fixture(scope="module")
def records(spark):
    return {
        "sales": bronze(spark, "sales", ORDERS),
        "inventory": bronze(spark, "inventory", SNAPSHOTS),
    }


@pytest.fixture(scope="module")
def copy_of(spark, tmp_path_factory):
    return lambda lake: Lake(
        spark, str(shutil.copytree(lake.root, tmp_path_factory.mktemp("copy") / "lake"))
    )


@pytest.fixture(scope="module")
def after(spark, tmp_path_factory, records, copy_of) -> list[Lake]:
    """Return lake snapshots: one with only silver fully loaded, then one per daily gold load."""
    lakes = [Lake(spark, str(tmp_path_factory.mktemp("daily")))]
    run_concurrently(
        lambda source: load_records(lakes[0], source, records[source], DAYS), records
    )
    for day in DAYS:
        lakes.append(copy_of(lakes[-1]))
        load_gold(lakes[-1], day)
    return lakes


@pytest.fixture(scope="module")
def expected(after) -> dict[str, list]:
    return collect_gold_rows(after[-1])


def test_daily_loads_populate_all_gold_tables_and_registry(after, expected):
    assert expected["dim_product"] == [
        ("P1", "S1", "saw", None, 3.0),
        ("P2", "S1", "saw", "tools", 2.5),
    ]
    assert expected["dim_customer"] == [
        ("C1", "pending", march(1), march(2), False),
        ("C1", "pending", march(9), OPEN_END_DATE, True),
        ("C1", "shipped", march(2), march(9), False),
        ("C2", "pending", march(1), OPEN_END_DATE, True),
    ]
    assert len(expected["fact_orders"]) == len(ORDERS)
    assert expected["daily_revenue_summary"][1] == (
        march(1),
        20.02,
        2,
        6.67,
        2,
        "2024-03-01",
    )
    assert expected["customer_features"][1] == ("C1", 2, 30.0, 10.0, march(9), 1)
    assert collect_rows(after[-1].registry.read(), "table_name", "row_count") == [
        ("customer_features", 3),
        ("daily_revenue_summary", 3),
        ("dim_customer", 2),
        ("dim_product", 2),
        ("fact_orders", 1),
    ]


def test_backfill_repartitions_by_date_only_to_avoid_small_files(
    spark, tmp_path, monkeypatch, settings
):
    days = range(1, 11)
    orders = [order(f"O{i}", day) for day in days for i in range(20)]
    records = {
        "sales": bronze(spark, "sales", orders).repartition(4),
        "inventory": bronze(spark, "inventory", SNAPSHOTS),
    }

    def run_backfill(lake_name: str) -> tuple[list[int], dict[str, list]]:
        lake = Lake(spark, str(tmp_path / lake_name))
        backfill(lake, records=records)
        tables = (lake.silver("sales"), lake.gold(FACT_ORDERS))
        return [len(table.read().inputFiles()) for table in tables], collect_gold_rows(
            lake
        )

    settings({"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "false"})
    repartitioned_file_counts, repartitioned_rows = run_backfill("gathered")
    monkeypatch.setattr("tierflow.sources.table.ROWS_PER_FILE", 0)
    direct_file_counts, direct_rows = run_backfill("direct")
    assert repartitioned_file_counts == [len(days)] * 2
    assert min(direct_file_counts) > len(days)
    assert direct_rows == repartitioned_rows


def test_load_retains_earlier_dates_in_window_and_does_not_rewrite_older_partitions(
    after,
):
    second_load_paths, third_load_paths = (
        {
            day: path.removeprefix(lake.root)
            for day, path in lake.gold(FACT_ORDERS).locations().items()
        }
        for lake in after[2:]
    )
    assert second_load_paths.keys() == {("2024-03-01",), ("2024-03-02",)}
    assert get_rewritten_partitions(second_load_paths, third_load_paths) == {
        ("2024-03-09",)
    }


def test_gold_load_fails_when_silver_is_not_loaded(after, copy_of):
    lake = copy_of(after[0])
    with pytest.raises(SilverNotLoadedError, match="2024-03-03"):
        load_gold(lake, [march(2), march(3)])
    assert not Path(lake.path("gold")).exists()


def test_backfill_matches_daily_loads_and_is_idempotent(lake, records, expected):
    for _ in range(2):
        backfill(lake, date.min, date.max, records)
        assert collect_gold_rows(lake) == expected


def test_backfill_preserves_silver_for_dates_missing_from_bronze(
    after, copy_of, records, expected
):
    lake = copy_of(after[0])
    backfill(
        lake,
        records=records | {"sales": records["sales"].filter("_date > '2024-03-02'")},
    )
    assert collect_gold_rows(lake) == expected


def test_gold_load_is_idempotent_for_any_date(after, copy_of, expected):
    def rerun_load(day: date) -> dict:
        lake = copy_of(after[-1])
        load_gold(lake, day)
        return collect_gold_rows(lake)

    assert run_concurrently(rerun_load, DAYS) == [expected] * len(DAYS)


def test_loading_late_or_restated_date_matches_backfill(spark, tmp_path):
    days = [march(1), march(2), march(3)]
    adjacent_records = {
        "sales": [order("A"), order("B", customer_id="C2"), order("C", day=3)],
        "inventory": [
            stock_snapshot("P1", unit_cost=1.0),
            stock_snapshot("P2"),
            stock_snapshot("P2", day=3, unit_cost=3.0),
        ],
    }
    correct_records = {
        "sales": [order("D", day=2, status="shipped")],
        "inventory": [
            stock_snapshot("P1", day=2, unit_cost=2.0),
            stock_snapshot("P2", day=2, unit_cost=9.0),
        ],
    }
    incorrect_records = {
        "sales": [
            order(key, day=2, customer_id=key, status="cancelled")
            for key in ("C2", "C3")
        ],
        "inventory": [
            stock_snapshot("P1", day=2, unit_cost=7.0),
            stock_snapshot("P3", day=2),
        ],
    }

    def run_scenario(name: str) -> dict:
        lake = Lake(spark, str(tmp_path / name))
        for day2_records, load_dates in scenarios[name]:
            for source, rows in adjacent_records.items():
                load_records(
                    lake,
                    source,
                    bronze(spark, source, rows + day2_records[source]),
                    load_dates,
                )
            load_gold(
                lake,
                (
                    days[2:]
                    if name == "in window" and day2_records is correct_records
                    else load_dates
                ),
            )
        return collect_gold_rows(lake)

    scenarios = {
        "backfill": [(correct_records, days)],
        "late": [(correct_records, days[::2]), (correct_records, [march(2)])],
        "restated": [(incorrect_records, days), (correct_records, [march(2)])],
        "in window": [(incorrect_records, days), (correct_records, [march(2)])],
    }
    expected, *results = run_concurrently(run_scenario, scenarios)
    assert [(row[0], row[-1]) for row in expected["dim_product"]] == [
        ("P1", 2.0),
        ("P2", 3.0),
    ]
    assert ("C1", "shipped", march(2), march(3), False) in expected["dim_customer"]
    assert results == [expected] * 3


def test_load_interrupted_at_any_write_succeeds_on_retry(
    after, copy_of, expected, faults
):
    lakes = [copy_of(after[-2]) for _ in range(len(GOLD_TABLES) + 2)]
    for i, lake in enumerate(lakes):
        tables = [lake.rule_results, *map(lake.gold, GOLD_TABLES), lake.registry]
        faults.stop_before_publishing(tables[i].path)

    def fail_and_retry(lake: Lake) -> dict:
        with pytest.raises(Stopped):
            load_gold(lake, DAYS[-1])
        load_gold(lake, DAYS[-1])
        return collect_gold_rows(lake)

    assert run_concurrently(fail_and_retry, lakes) == [expected] * len(lakes)


def test_partition_missing_from_storage_is_detected_and_recovered(
    after, copy_of, expected, tmp_path
):
    lake = copy_of(after[-1])
    assert find_missing_fact_days(lake) == []
    Path(lake.gold(FACT_ORDERS).locations()["2024-03-02",]).rename(tmp_path / "lost")
    assert find_missing_fact_days(lake) == [march(2)]
    assert collect_rows(
        count_rows_per_tier(lake).filter("source = 'sales'").drop("source")
    ) == [
        (march(1), 2, 0, 2, 2, 0.0, 0),
        (march(2), 2, 0, 2, 0, 1.0, 2),
        (march(9), 1, 0, 1, 1, 0.0, 0),
    ]

    recover_facts(lake)
    assert collect_gold_rows(lake) == expected


def test_reloaded_silver_date_reconciles_as_outdated_until_recovered(
    spark, after, copy_of
):
    lake = copy_of(after[-2])
    restated = [order("A", amount=12.5), order("E")]
    load_records(lake, "sales", bronze(spark, "sales", restated), [march(1)])
    assert collect_rows(reconcile_days(lake)) == [
        (march(1), 2, 2, 1, 1, 1, -12.48, "OUTDATED"),
        (march(2), 2, 2, 0, 0, 0, 0.0, "OK"),
        (march(9), 1, 0, 1, 0, 0, -10.0, "MISSING"),
    ]
    recover_facts(lake, [march(1), march(9)])
    assert collect_rows(reconcile_days(lake), "status") == [("OK",)] * 3


def test_only_affected_revenue_partitions_are_rewritten_even_on_retry(
    spark, after, copy_of, expected, faults
):
    lake = copy_of(after[-1])
    revenue_table = lake.gold(DAILY_REVENUE_SUMMARY)
    locations_before = revenue_table.locations()
    load_records(lake, "sales", bronze(spark, "sales", ORDERS[2:3]), [march(2)])
    faults.stop_before_publishing(revenue_table.path)
    with pytest.raises(Stopped):
        load_gold(lake, march(2), window_days=1, affected_only=True)
    row_counts = load_gold(lake, march(2), window_days=1, affected_only=True)

    assert get_rewritten_partitions(locations_before, revenue_table.locations()) == {
        ("2024-02-01",),
        ("2024-03-01",),
    }
    assert collect_rows(revenue_table.read()) == expected["daily_revenue_summary"][1:]
    assert row_counts["daily_revenue_summary"] == 2


def test_constraint_violations_fail_load_or_are_quarantined(after, copy_of):
    lake = copy_of(after[0])
    with pytest.raises(ConstraintViolationError, match="quantity_positive"):
        load_gold(lake, march(1), on_violation="fail")
    assert not any(lake.gold(table).exists() for table in GOLD_TABLES)

    load_gold(lake, march(1), on_violation="quarantine")
    assert collect_rows(lake.gold(FACT_ORDERS).read(), "order_id") == [("A",)]
    assert collect_rows(lake.quarantine.read(), "order_id", "_rule_name") == [
        ("B", "fact_orders_quantity_positive")
    ]

    with pytest.raises(ConstraintViolationError):
        recover_facts(lake, [march(1)], on_violation="fail")
    recover_facts(lake, [march(1)], on_violation="quarantine")
    reconciliation_df = reconcile_days(lake, [march(1)], on_violation="quarantine")
    assert collect_rows(reconciliation_df, "fact_rows", "status") == [(1, "OK")]


def test_constraint_violation_in_fail_mode_leaves_table_unchanged(after, copy_of):
    lake = copy_of(after[-1])
    locations_before = lake.gold(FACT_ORDERS).locations()
    with pytest.raises(ConstraintViolationError):
        replace_facts(lake, lake.silver("sales").read(), DAYS, "fail")
    assert lake.gold(FACT_ORDERS).locations() == locations_before


def test_refresh_metrics_enforces_constraints(after, copy_of, expected):
    lake = copy_of(after[-1])
    with pytest.raises(ConstraintViolationError, match="customer_features_id_not_null"):
        refresh_metrics(lake, RunContext(), on_violation="fail")
    assert collect_gold_rows(lake) == expected
    refresh_metrics(lake, RunContext(), on_violation="quarantine")
    assert (
        collect_gold_rows(lake)["customer_features"]
        == expected["customer_features"][1:]
    )
    assert collect_rows(lake.quarantine.read(), "_source", "_rule_name") == [
        ("customer_features_refused", "customer_features_id_not_null")
    ]


def test_catalog_exposes_declared_schemas_and_reflects_new_loads(
    spark, after, copy_of, expected
):
    def list_data_files() -> set:
        return set(Path(lake.root).rglob("*.parquet"))

    publish_catalog(copy_of(after[1]), "reports")
    lake = copy_of(after[-2])
    files_before = list_data_files()
    for _ in range(2):
        publish_catalog(lake, "reports")
    assert list_data_files() == files_before
    assert (
        spark.table("reports.v_fact_orders_regional_analyst").count() == len(ORDERS) - 1
    )

    load_gold(Lake(spark, lake.root), DAYS[-1])
    assert spark.table("reports.v_fact_orders_regional_analyst").count() == len(ORDERS)
    for table in (DIM_PRODUCT, DIM_CUSTOMER, FACT_ORDERS, DAILY_REVENUE_SUMMARY):
        published_df = spark.table(f"reports.{table.name}")
        assert (published_df.schema, collect_rows(published_df)) == (
            table.schema,
            expected[table.name],
        )
    statuses_df = spark.sql(
        "SELECT customer_id, last_known_status FROM reports.v_customer_features"
    )
    assert collect_rows(statuses_df) == [
        (None, None),
        ("C1", "pending"),
        ("C2", "pending"),
    ]


def test_publish_catalog_never_drops_managed_table(spark, after, copy_of):
    spark.sql("CREATE DATABASE taken")
    spark.range(3).write.saveAsTable("taken.fact_orders")
    with pytest.raises(ValueError, match="managed"):
        publish_catalog(copy_of(after[-1]), "taken")
    assert spark.table("taken.fact_orders").count() == 3
