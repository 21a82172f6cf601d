"""Test features, revenue checks and gold validation output against hand-computed values."""

from tests.samples import frame, march, collect_rows
from tierflow.lake import Lake
from tierflow.marts.features import rolling_features
from tierflow.marts.integrity import restated_revenue
from tierflow.queries import gold, silver
from tierflow.queries.dataset import read_table
from tierflow.sources.table import Table


def make_facts(spark, *rows: tuple):
    """Build a fact DataFrame from (order ID, amount, order day, load day) tuples."""
    fact_rows = (
        (order_id, "C", "P", 1, 1.0, amount, None, march(order_day), march(load_day))
        for order_id, amount, order_day, load_day in rows
    )
    return frame(spark, "stored_orders", fact_rows)


def test_restated_revenue_counts_order_only_on_corrected_date(spark):
    facts_df = make_facts(
        spark,
        ("A", 10.0, 1, 1),
        ("A", 12.0, 2, 3),
        (None, 1.0, 1, 1),
        (None, 1.0, 1, 2),
    )
    assert collect_rows(restated_revenue(facts_df)) == [
        (march(1), 3, 1, 12.0, 2.0, 10.0),
        (march(2), 1, 0, 12.0, 12.0, 0.0),
    ]


def test_extreme_amount_affects_only_rolling_windows_containing_it(spark):
    facts_df = make_facts(
        spark, ("A", 1e37, 1, 1), ("B", 0.01, 2, 2), ("C", 5.0, 2, 4), ("D", 1.0, 4, 4)
    )
    assert collect_rows(
        rolling_features(facts_df, days=2), "feature_date", "orders_2d", "spend_2d"
    ) == [
        (march(1), 0, 0.0),
        (march(2), 1, 1e37),
        (march(4), 1, 0.01),
    ]


def test_gold_validation_routes_every_row_to_clean_or_quarantine(
    spark, lake, awkward_dir, monkeypatch
):
    monkeypatch.setattr(Lake, "scratch", lambda spark: lake)
    results_df = gold.validate_gold(spark, awkward_dir).filter(
        "table_name = 'fact_orders'"
    )
    failure_counts = dict(collect_rows(results_df, "rule_name", "failing_count"))
    clean_df = Table(spark, lake.path("gold", "fact_orders_clean")).read()
    rejected_df = lake.quarantine.read().filter("_source = 'fact_orders'")

    assert clean_df.filter(
        "_dq_flags = array('known_status')"
    ).count() == failure_counts.pop("known_status")
    assert (
        dict(collect_rows(rejected_df.groupBy("_rule_name").count())) == failure_counts
    )
    assert clean_df.filter(
        "amount IS NULL OR amount < 0 OR order_date IS NULL"
    ).isEmpty()
    input_df = read_table(spark, awkward_dir, "stored_orders")
    assert clean_df.count() + rejected_df.count() == input_df.count()


def test_custom_rule_is_recorded_in_rule_results(spark, lake, awkward_dir, monkeypatch):
    monkeypatch.setattr(Lake, "scratch", lambda spark: lake)
    rejected_counts = dict(
        collect_rows(
            silver.custom_range_rule(spark, awkward_dir).groupBy("_date").count()
        )
    )
    results_df = lake.rule_results.read().filter("rule_name = 'amount_positive_range'")
    assert (
        dict(collect_rows(results_df.filter("NOT passed"), "_date", "failing_count"))
        == rejected_counts
        != {}
    )
    assert set(collect_rows(results_df, "table_name", "severity")) == {
        ("silver_sales", "ERROR")
    }
    assert lake.silver("sales").read().filter("amount > 1000000").isEmpty()
