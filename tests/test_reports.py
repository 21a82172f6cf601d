"""Tests for features, measures and role-based access, using facts small enough to check by hand."""

from datetime import date

import pytest

from tests.samples import frame, march, collect_rows
from tierflow.marts import measures
from tierflow.marts.features import rolling_features
from tierflow.marts.integrity import reconcile_facts
from tierflow.marts.metrics import calendar_week_revenue, daily_revenue
from tierflow.marts.views import compute_revenue_trend


def fact(
    order_id: str | None, day: date | None, amount: float | None = 10.0, **overrides
) -> dict:
    defaults = {
        "customer_id": "C1",
        "product_id": "P1",
        "quantity": 1,
        "status": "shipped",
    }
    fields = {
        "order_id": order_id,
        "amount": amount,
        "order_date": day,
        "_date": day or march(1),
    }
    return defaults | fields | overrides


@pytest.fixture
def facts(spark):
    return lambda *rows: frame(spark, "stored_orders", rows)


def test_rolling_features_use_only_previously_loaded_rows_within_window(facts):
    history_df = facts(
        fact("A", march(1), 1e20),
        fact("A", march(1), 1e20),
        fact("B", march(2), 0.01, _date=march(4)),
        fact("C", march(4), 0.1, product_id="P2"),
        fact(None, march(5), None, product_id=None),
        fact("D", march(20)),
    )
    assert collect_rows(rolling_features(history_df, days=3).drop("customer_id")) == [
        (march(1), 0, 0, 0.0, None),
        (march(2), 1, 1, 2e20, 1),
        (march(4), 1, 1, 2e20, 3),
        (march(5), 2, 2, 0.11, 1),
        (march(20), 0, 0, 0.0, 15),
    ]


def test_trend_uses_row_window_and_calendar_week_uses_date_range(facts):
    sparse_df = facts(
        fact("A", march(1), 10.0), fact("B", march(7), 20.0), fact("C", march(8), 60.0)
    )
    avg_by_rows = collect_rows(
        compute_revenue_trend(daily_revenue(sparse_df)), "revenue_7d_avg"
    )
    avg_by_days = collect_rows(calendar_week_revenue(sparse_df), "revenue_7d_avg")
    assert (avg_by_rows, avg_by_days) == (
        [(10.0,), (15.0,), (30.0,)],
        [(10.0,), (15.0,), (40.0,)],
    )


def test_order_in_multiple_groups_counts_once_in_grand_total(facts):
    orders_df = facts(
        fact("A", march(1), status="pending"),
        fact("A", march(2)),
        fact(None, march(2), 2.0),
        fact(None, march(2), 2.0),
        fact("undated", None),
    )
    levels = {"all": (), "status": ("status",)}
    assert collect_rows(
        measures.evaluate_levels(orders_df, measures.FULL_ACCESS_ROLE, levels)
    ) == [
        ("all", None, 24.0, 2, 12.0, 4),
        ("status", "pending", 10.0, 1, 10.0, 1),
        ("status", "shipped", 14.0, 2, 7.0, 3),
    ]
    weekend_df = measures.evaluate(
        orders_df, measures.FULL_ACCESS_ROLE, ["month_name"], where="is_weekend"
    )
    assert collect_rows(weekend_df) == [("March", 14.0, 2, 7.0, 3)]


@pytest.mark.parametrize(
    "role, seen", [("DataReader", "ABCD"), ("RegionalAnalyst", "CD"), ("Stranger", "")]
)
def test_role_filter_applies_to_rows_and_measures(facts, role, seen):
    statuses = {"A": "cancelled", "B": "CANCELLED", "C": "canceled", "D": None}
    orders_df = facts(
        *(fact(key, march(1), status=status) for key, status in statuses.items())
    )
    assert collect_rows(
        measures.filter_orders_by_role(orders_df, role), "order_id"
    ) == [(key,) for key in seen]
    assert collect_rows(measures.evaluate(orders_df, role), "order_count") == [
        (len(seen),)
    ]


def test_reconciliation_detects_swapped_column_values(facts):
    expected_df = facts(fact("A", march(1), customer_id="X", product_id=None))
    stored_df = facts(
        fact("A", march(1), customer_id=None, product_id="X"), fact("B", march(2))
    )
    assert collect_rows(
        reconcile_facts(expected_df, stored_df), "_date", "changed_orders", "status"
    ) == [
        (march(1), 1, "OUTDATED"),
        (march(2), 0, "NO_SILVER"),
    ]
