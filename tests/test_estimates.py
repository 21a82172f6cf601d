"""Test sketch-based approximate counts and quantiles against exact values."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, date_add, expr, format_string, lit

from tests.comparison import connect
from tests.samples import march, collect_rows
from tierflow.feeds import SALES
from tierflow.marts.metrics import active_customers
from tierflow.monitoring.deliveries import compute_lag_quantiles
from tierflow.queries.bronze import approx_arrival_lag_quantiles
from tierflow.queries.bronze_sql import SORTED_LAGS
from tierflow.queries.serving import approx_active_customers
from tierflow.queries.serving_sql import EXACT_ACTIVE_CUSTOMERS


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


def test_active_customer_estimates_are_within_five_percent(spark, data_dir):
    exact = sorted(connect(data_dir).sql(EXACT_ACTIVE_CUSTOMERS).fetchall())
    estimated = collect_rows(approx_active_customers(spark, data_dir))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_high_cardinality_estimates_are_accurate_and_ignore_duplicates_and_row_order(
    spark,
):
    facts_df = spark.range(120_000).select(
        date_add(lit(march(1)), (col("id") % 3 * 5).cast("int")).alias("order_date"),
        format_string("C%d", "id").alias("customer_id"),
    )
    baseline = collect_rows(active_customers(facts_df).drop("fact_rows"))
    assert baseline[-1][1:] == pytest.approx((40_000, 80_000, 120_000), rel=0.03)
    assert (
        collect_rows(
            active_customers(facts_df.union(facts_df).repartition(5)).drop("fact_rows")
        )
        == baseline
    )


def test_lag_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact = sorted(connect(data_dir).sql(SORTED_LAGS).fetchall())
    estimated = collect_rows(approx_arrival_lag_quantiles(spark, data_dir))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for (_, _, row_count, *quantiles, max_lag), (_, _, lags) in zip(estimated, exact):
        assert (row_count, max_lag) == (len(lags), lags[-1])
        assert [*quantiles, max_lag] == sorted([*quantiles, max_lag])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert bisect_left(lags, value) / row_count <= probability + 0.005
            assert bisect_right(lags, value) / row_count >= probability - 0.005


def test_lag_quantiles_stay_accurate_when_daily_volume_exceeds_sketch_size(spark):
    row_count = 400_000
    ingested_at = expr(
        "TIMESTAMP_NTZ '2024-03-01 00:00:00' + make_dt_interval(0, 0, 0, id)"
    )
    records_df = spark.range(row_count, numPartitions=4).select(
        lit(march(1)).alias("_date"),
        lit("2024-03-01").alias("order_date"),
        ingested_at.cast("string").alias("ingested_at"),
    )
    (lag_hours,) = collect_rows(
        compute_lag_quantiles(records_df, SALES), "p50_hours", "p90_hours", "p99_hours"
    )
    assert [lag * 3600 / row_count for lag in lag_hours] == pytest.approx(
        [0.5, 0.9, 0.99], abs=0.005
    )
