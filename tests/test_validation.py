"""Tests for ordered validation rules and the bronze-to-silver transformation."""

import itertools
from dataclasses import replace
from datetime import UTC, datetime

import pytest

from tests.samples import (
    bronze,
    frame,
    sort_rows,
    march,
    order,
    collect_rows,
    stock_snapshot,
)
from tierflow.feed import Feed
from tierflow.feeds import INVENTORY, SALES, find_feed
from tierflow.operators import refine
from tierflow.operators.validation import (
    Rule,
    get_valid_rows,
    apply_rules,
    audit_constraints,
    build_check_constraint,
    get_rejected_rows,
)

RULES = [
    Rule("first_warning", "WARNING", "a"),
    Rule("first_error", "ERROR", "b"),
    Rule("second_warning", "WARNING", "c"),
    Rule("second_error", "ERROR", "d"),
]
RULE_FLAGS_SCHEMA = "a boolean, b boolean, c boolean, d boolean"


def one_rule_after_another(row: tuple) -> tuple:
    warnings = []
    for rule, failed in zip(RULES, row):
        if failed and rule.rejects:
            return *row, rule.name, warnings or None
        warnings += [rule.name] if failed else []
    return *row, None, warnings or None


def test_single_pass_matches_sequential_rule_evaluation(spark):
    rows = list(itertools.product([True, False, None], repeat=len(RULES)))
    input_df = frame(spark, RULE_FLAGS_SCHEMA, rows)
    expected = sort_rows(map(one_rule_after_another, rows))
    assert collect_rows(apply_rules(input_df, RULES)) == expected
    assert (
        collect_rows(apply_rules(apply_rules(input_df, RULES[:2]), RULES[2:]))
        == expected
    )


def test_validation_preserves_duplicate_rows(spark):
    valid_row = (False,) * 4
    invalid_row = (False, True, False, False)
    validated_df = apply_rules(
        frame(spark, RULE_FLAGS_SCHEMA, [valid_row] * 3 + [invalid_row] * 2), RULES
    )
    assert (
        get_valid_rows(validated_df).count(),
        get_rejected_rows(validated_df).count(),
    ) == (3, 2)


def test_constraints_are_audited_independently_and_allow_nulls(spark):
    df = frame(spark, "amount int", [(-1,), (0,), (None,)])
    checks = [
        build_check_constraint("positive", "amount > 0"),
        build_check_constraint("not_negative", "amount >= 0"),
    ]
    assert collect_rows(audit_constraints(df, "t", checks)) == [
        ("t", "not_negative", 3, 1),
        ("t", "positive", 3, 2),
    ]


@pytest.mark.parametrize(
    "declare",
    [
        lambda: Rule("two words", "ERROR", "true"),
        lambda: Rule("name", "FATAL", "true"),
        lambda: Feed("shop", {"id": "string", "ingested_at": "string"}, key=("other",)),
        lambda: replace(SALES, file_formats=("xml",)),
        lambda: replace(SALES, gold_rules=SALES.silver_rules),
        lambda: find_feed("nowhere"),
    ],
)
def test_invalid_rule_or_feed_raises_value_error(declare):
    with pytest.raises(ValueError):
        declare()


def test_normalize_trims_only_spaces_and_lowercases_status(spark):
    raw_order = order(
        "  O1  ", customer_id="\tC1 ", status=" SHIPPED ", order_date="soon"
    )
    normalized_df = refine.normalize(bronze(spark, "sales", [raw_order]), SALES)
    assert collect_rows(
        normalized_df, "order_id", "customer_id", "status", "order_date", "ingested_at"
    ) == [("O1", "\tC1", "shipped", None, datetime(2024, 3, 1, 12, tzinfo=UTC))]


def test_deduplication_keeps_latest_record_per_key_and_day(spark):
    records = [
        order("later", status="shipped", ingested_at="2024-03-01T02:00:00"),
        order(" later", ingested_at="2024-03-01T02:30:00+01:00"),
        order("tied"),
        order("tied", status="shipped"),
        order("undated", status="shipped"),
        order("undated", ingested_at=None),
        order("tied", day=2, status="delivered"),
    ]
    silver_df = refine.silver_rows(bronze(spark, "sales", records), SALES)
    assert collect_rows(silver_df, "_date", "order_id", "status") == [
        (march(1), "later", "shipped"),
        (march(1), "tied", "shipped"),
        (march(1), "undated", "shipped"),
        (march(2), "tied", "delivered"),
    ]


def test_deduplication_on_composite_key_keeps_each_sku(spark):
    records = [
        stock_snapshot("P1"),
        stock_snapshot("P1", stock_qty=10),
        stock_snapshot("P1", sku="S2", stock_qty=3),
    ]
    silver_df = refine.silver_rows(bronze(spark, "inventory", records), INVENTORY)
    assert collect_rows(silver_df, "sku", "stock_qty") == [("S1", 10), ("S2", 3)]


def test_deduplication_runs_after_bronze_rules_and_before_silver_rules(spark):
    records = [
        order("A", status="Lost"),
        order("A", unit_price=None),
        order("B", status="Lost", quantity=0),
        order("B", amount=0.0),
    ]
    classified_df = refine.classify_records(bronze(spark, "sales", records), SALES)
    assert collect_rows(classified_df.drop("_date")) == [
        (0, "clean", None, None, ["valid_status"]),
        (1, "quarantined", "bronze", "positive_unit_price", None),
        (2, "superseded", None, None, ["valid_status"]),
        (3, "quarantined", "silver", "positive_amount", None),
    ]


def test_alias_mapping_is_idempotent(spark):
    feed = replace(SALES, spellings={"status": {"new": "pending"}})
    records = [order("A", status=status) for status in (" NEW", "Odd", None)]
    first_pass_df = refine.normalize(bronze(spark, "sales", records), feed)
    second_pass_df = first_pass_df.withColumn(
        "status", refine.clean_field(feed, "status")
    )
    assert (
        collect_rows(first_pass_df, "status")
        == collect_rows(second_pass_df, "status")
        == [(None,), ("odd",), ("pending",)]
    )
