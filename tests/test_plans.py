"""Physical plan checks for performance problems that timing small inputs would not reveal."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.samples import march, collect_rows
from tierflow.feeds import SALES
from tierflow.marts.tables import FACT_ORDERS
from tierflow.marts.views import join_orders_with_products
from tierflow.operators.refine import validate_records, validate_and_deduplicate
from tierflow.queries import bronze, gold, monitoring, serving, silver
from tierflow.queries.dataset import read_table
from tierflow.sources.bronze import read_bronze

REPORTS = [
    bronze.bronze_presence,
    bronze.bronze_schema_drift,
    bronze.partner_drop_resends,
    silver.validate_sales,
    silver.quarantine_resolution,
    gold.dim_customer_changes,
    gold.orders_asof_customer,
    gold.customer_features_rolling,
    gold.fact_orphan_keys,
    gold.fact_reconciliation,
    serving.revenue_7d_calendar,
    serving.measures_top_products,
    serving.approx_active_customers,
    monitoring.job_incidents,
    monitoring.bronze_absence_alert,
    monitoring.heartbeat_absence_alert,
    monitoring.registry_daily_sla,
    monitoring.escalation_list,
    monitoring.operations_kpi_row,
]


@pytest.fixture
def plan(capsys):
    """Return a helper that gets a DataFrame's physical plan (the executed plan after an action)."""

    def get_plan(df, mode: str = "simple") -> str:
        df.explain(mode)
        lines, initial_plan_depth = [], None
        # Skip AQE initial plans. Subqueries have their own, so use indentation to find each end.
        for line in capsys.readouterr().out.splitlines():
            depth = len(line) - len(line.lstrip(" :+-"))
            if initial_plan_depth is None or depth < initial_plan_depth:
                initial_plan_depth = depth if "== Initial Plan ==" in line else None
                lines.append(line)
        return "\n".join(lines)

    return get_plan


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_reports_avoid_cross_joins_and_python_udfs(spark, sample_dir, plan, report):
    assert not re.search(
        "Cartesian|NestedLoop|Python|InArrow", plan(report(spark, sample_dir))
    )


def test_validation_avoids_shuffle_and_dedup_shuffles_once_after_partial_agg(
    spark, sample_dir, plan
):
    bronze_df = read_table(spark, sample_dir, "bronze_sales")
    pattern = "Exchange|partial_max_by|FileScan"
    assert re.findall(pattern, plan(validate_records(bronze_df, SALES))) == ["FileScan"]
    assert re.findall(
        pattern, plan(validate_and_deduplicate(bronze_df, SALES))
    ) == pattern.split("|")


@pytest.mark.parametrize(
    "report", [silver.quarantine_resolution, bronze.partner_drop_resends]
)
def test_reused_report_input_is_scanned_once(spark, sample_dir, plan, report):
    result_df = report(spark, sample_dir)
    result_df.collect()
    assert plan(result_df).count("FileScan") == 1


def test_asof_join_reuses_exchange_for_key_and_date_counts(spark, sample_dir, plan):
    result_df = gold.orders_asof_customer(spark, sample_dir)
    result_df.collect()
    plan_text = plan(result_df)
    assert re.search(r"ReusedExchange \[customer_id\S* order_date\S* count", plan_text)
    assert len(re.findall(r"FileScan parquet \[\S*order_date", plan_text)) <= 2


def test_late_day_report_shuffles_facts_twice(spark, awkward_dir, plan, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan_text = plan(gold.gold_late_day_load(spark, awkward_dir), "formatted")
    shuffle_keys = re.findall(
        r"\) Exchange\nInput .*order_id.*\nArguments: \w+\((\w+)", plan_text
    )
    assert shuffle_keys == ["customer_id", "product_id"]


@pytest.mark.parametrize("read", [bronze.bronze_read_ndjson, bronze.bronze_read_csv])
def test_bronze_files_are_scanned_and_parsed_once(spark, awkward_dir, plan, read):
    plan_text = plan(read(spark, awkward_dir))
    assert len(re.findall("FileScan (text|binaryFile)", plan_text)) == 1
    assert len(re.findall(r"from_json\(|regexp_extract_all\(", plan_text)) == 1


def test_large_csv_headers_are_skipped_without_shuffle(spark, lake, plan, monkeypatch):
    monkeypatch.setattr("tierflow.sources.lines.SMALL_FILE_BYTES", 0)
    partition_dir = Path(lake.path("bronze", "sales", march(1)))
    partition_dir.mkdir(parents=True)
    for i in range(20):
        (partition_dir / f"{i}.csv").write_text(f"header\nO{i},C,P,1,1,1,pending,,")
    bronze_df = read_bronze(lake, SALES)
    assert "Exchange" not in plan(bronze_df)
    assert collect_rows(bronze_df, "_corrupt_record") == [(None,)] * 20


def test_upload_lines_are_repartitioned_before_parsing(spark, sample_dir, plan):
    plan_text = plan(bronze.bronze_schema_drift(spark, sample_dir))
    assert re.search(
        r"(?s)from_json.*Exchange hashpartitioning\(file_id\S* position", plan_text
    )


def test_panel_prunes_columns_and_pushes_down_time_filter(spark, sample_dir, plan):
    plan_text = plan(monitoring.job_success_rate(spark, sample_dir), "formatted")
    assert re.search(r"PushedFilters: .*GreaterThan\(time_generated", plan_text)
    assert (
        "ReadSchema: struct<job_name:string,status:string,time_generated:timestamp>"
        in plan_text
    )


def test_ranking_applies_window_group_limit_before_shuffle(spark, sample_dir, plan):
    plan_text = plan(serving.measures_top_products(spark, sample_dir))
    assert re.search("WindowGroupLimit .*Partial", plan_text)


def test_single_day_read_prunes_other_partitions(spark, awkward_dir, lake):
    lake.silver("sales").overwrite(read_table(spark, awkward_dir, "bronze_sales"))
    partition_dirs = {
        path.split("/")[-2]
        for path in lake.silver("sales").read([march(8)]).inputFiles()
    }
    assert partition_dirs == {"_date=2024-03-08"}


def test_fact_files_are_sorted_by_order_date(spark, awkward_dir, lake):
    fact_table = lake.gold(FACT_ORDERS)
    fact_table.overwrite(read_table(spark, awkward_dir, "stored_orders"))
    files = Path(fact_table.path).rglob("*.parquet")
    dates_per_file = [
        pq.ParquetFile(file).read()["order_date"].drop_null().to_pylist()
        for file in files
    ]
    assert dates_per_file and dates_per_file == list(map(sorted, dates_per_file))


def test_order_view_uses_aqe_skew_join_for_hot_product_key(
    spark, sample_dir, plan, settings
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_key = when(F.hash("order_id") % 4 != 0, "busy").otherwise(col("product_id"))
    facts_df = read_table(spark, sample_dir, "stored_orders").withColumn(
        "product_id", skewed_key
    )
    products_df = read_table(spark, sample_dir, "stored_products")
    joined_df = join_orders_with_products(
        facts_df.repartition(8, "order_id"), products_df
    )
    joined_df.collect()
    assert "skew=true" in plan(joined_df)
