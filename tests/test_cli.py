"""End-to-end CLI tests, from seeding a lake to querying it with SQL."""

import shlex

import pytest

from tests.samples import bronze, march, order, collect_rows
from tierflow.cli import main
from tierflow.marts.tables import FACT_ORDERS
from tierflow.streaming.orders import LatestOrders


@pytest.fixture
def run(spark, capsys):
    """Return a function that runs a CLI command and returns its stdout."""

    def run_command(command: str) -> str:
        main(shlex.split(command), spark)
        return capsys.readouterr().out

    return run_command


def test_seeded_date_loads_through_all_tiers_and_is_queryable(run, lake):
    root_arg = f"--root '{lake.root}'"
    date_arg = "--date 2024-03-01"
    run(f"seed {root_arg} {date_arg} --orders 100")
    assert "quarantine_rows=5" in run(f"silver {root_arg} {date_arg} --source sales")
    assert "silver_rows=48" in run(f"silver {root_arg} {date_arg} --source customers")
    run(f"stream-silver {root_arg} --source inventory")
    assert "'fact_orders': 95" in run(f"gold {root_arg} {date_arg}")
    assert collect_rows(lake.gold(FACT_ORDERS).read().groupBy("_date").count()) == [
        (march(1), 95)
    ]

    count_sql = "SELECT count(*) AS n FROM shop.v_fact_orders"
    assert "| 95|" in run(f"publish {root_arg} --database shop --sql '{count_sql}'")
    assert "positive_unit_price" in run(f"status {root_arg}")
    assert "2024-03-01" not in run(f"reconcile {root_arg}")
    assert "|sales|2024-03-01|100|5|95|95|0.05|0|" in run(
        f"count-tiers {root_arg}"
    ).replace(" ", "")


def test_uploads_and_api_responses_can_be_landed_audited_and_recovered(
    run, lake, awkward_dir
):
    root_arg = f"--root '{lake.root}'"
    day = "2024-03-01"
    api_args = (
        f"--source inventory --responses {awkward_dir}/api_pages.parquet --dates {day}"
    )
    run(f"land {root_arg} --uploads {awkward_dir}/landed_files.parquet")
    assert day not in run(f"audit-bronze {root_arg}")
    assert run(f"ingest-api {root_arg} {api_args}").count("LandedDay") == 1
    assert run(f"recover-bronze {root_arg} {api_args}").count("LoadedDay") == 1
    assert collect_rows(lake.registry.read(), "table_name") == [("dim_product",)]
    assert "fact_orders" in run(
        f"backfill {root_arg} --date {day} --on-violation quarantine"
    )
    assert run(f"recover-facts {root_arg}") == ""


def test_follow_streams_inbox_into_live_table(spark, run, lake, tmp_path):
    bronze(spark, "sales", [order("A"), order("A", day=2)]).write.parquet(
        f"{tmp_path}/inbox/1"
    )
    run(f"follow latest-orders --root '{lake.root}' --inbox {tmp_path}/inbox")
    assert collect_rows(LatestOrders(lake).read(), "_date", "versions") == [
        (march(2), 2)
    ]


def test_query_accepts_parameters_and_optional_output_path(
    spark, run, awkward_dir, tmp_path
):
    command = f"query source_freshness --data {awkward_dir}"
    assert "OK" in run(command)
    run(f"{command} --set now=2025-01-01T00:00 --output {tmp_path}/later")
    assert set(collect_rows(spark.read.parquet(f"{tmp_path}/later"), "status")) == {
        ("STALE",)
    }


@pytest.mark.parametrize(
    "line",
    [
        "silver --root lake --source nowhere --date 2024-03-01",
        "silver --root lake --source sales",
        "gold --root lake --date yesterday",
        "query source_freshness --data tables --set colour=red",
        "query source_freshness --data tables --set now=soon",
    ],
)
def test_invalid_command_exits_before_running(run, line):
    with pytest.raises(SystemExit):
        run(line)
