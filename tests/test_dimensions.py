"""Test dimension operators against row-by-row Python reference implementations."""

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, isnotnull, lit, when

from tests.samples import frame, sort_rows, march, collect_rows
from tierflow.marts.tables import DIM_CUSTOMER, DIM_PRODUCT
from tierflow.operators import dimensions
from tierflow.operators.dimensions import OPEN_END_DATE
from tierflow.plans.checks import ConstraintViolationError, ConstraintEnforcer
from tierflow.plans.dimensions import (
    SCD2_PARTITION_COLUMNS,
    upsert_dimension,
    merge_scd2_dimension,
)
from tierflow.sources.table import Table

KEY = ["shop", "item"]
TRACKED = ["colour", "size"]
ATTRIBUTE_SCHEMA = "shop string, item int, colour string, size int"
SNAPSHOT_SCHEMA = f"{ATTRIBUTE_SCHEMA}, day date"
SCD2_SCHEMA = f"{ATTRIBUTE_SCHEMA}, valid_from date, valid_to date, is_current boolean"

KEYS = [(shop, item) for shop in (None, "", "a", "A") for item in (None, *range(12))]
VALUES = [(None, None), ("red", None), ("red", 1), ("Red", 1)]


@pytest.fixture
def snapshots() -> list[tuple]:
    rng = random.Random(1)
    key_dates = [
        (key, march(day)) for key in KEYS for day in range(10, 18) if rng.random() < 0.5
    ]
    return [(*key, *rng.choice(VALUES), day) for key, day in key_dates]


@pytest.fixture
def damaged_versions() -> list[tuple]:
    """SCD2 rows with gaps, overlaps, inverted ranges, duplicates and inconsistent current flags."""
    rng = random.Random(2)
    days = [*map(march, range(1, 9)), OPEN_END_DATE]
    rows = [
        (
            *rng.choice(KEYS),
            *rng.choice(VALUES),
            *rng.choices(days, k=2),
            rng.random() < 0.5,
        )
        for _ in range(150)
    ]
    return rows + rows[:10]


def reference_scd2_merge(existing: list[tuple], snapshots: list[tuple]) -> list[tuple]:
    history = [list(row) for row in existing]
    for *values, day in sorted(snapshots, key=lambda row: row[-1]):
        if None in values[:2]:
            continue
        current_rows = [row for row in history if row[:2] == values[:2] and row[-1]]
        for row in current_rows:
            if row[:4] != values:
                row[-2:] = day, False
        if not any(row[-1] for row in current_rows):
            history.append([*values, day, OPEN_END_DATE, True])
    return sort_rows(history)


def test_upsert_overwrites_only_update_columns_even_with_null(spark):
    target = [("a", 1, "red", 1), ("a", 2, "red", 2), (None, 1, "old", 0)]
    batch = [("a", 1, None, 9), ("b", 1, "blue", 3), (None, 1, "new", 0)]
    merged_df = dimensions.upsert(
        frame(spark, ATTRIBUTE_SCHEMA, target),
        frame(spark, ATTRIBUTE_SCHEMA, batch),
        KEY,
        ["colour"],
    )
    assert collect_rows(merged_df) == [
        (None, 1, "old", 0),
        ("a", 1, None, 1),
        ("a", 2, "red", 2),
        ("b", 1, "blue", 3),
    ]


def test_scd2_build_matches_merge_into_empty_table(spark, snapshots):
    batch_df = frame(spark, SNAPSHOT_SCHEMA, snapshots)
    history_df = dimensions.build_scd2_history(batch_df, KEY, TRACKED, batch_df.day)
    assert collect_rows(history_df) == reference_scd2_merge([], snapshots)


def test_scd2_multi_day_merge_matches_sequential_merges(
    spark, snapshots, damaged_versions
):
    target_df = frame(spark, SCD2_SCHEMA, damaged_versions)
    batch_df = frame(spark, SNAPSHOT_SCHEMA, snapshots)
    merged_df = dimensions.merge_scd2_history(
        target_df, batch_df, KEY, TRACKED, batch_df.day
    )
    assert collect_rows(merged_df) == reference_scd2_merge(damaged_versions, snapshots)


def test_scd2_rebuild_from_date_includes_late_arriving_snapshots(spark, snapshots):
    since = march(14)
    on_time = [row for i, row in enumerate(snapshots) if row[-1] < since or i % 2]
    history_df = frame(spark, SCD2_SCHEMA, reference_scd2_merge([], on_time))
    snapshots_df = frame(spark, SNAPSHOT_SCHEMA, snapshots)
    rebuilt_df = dimensions.rebuild_scd2_history(
        history_df, snapshots_df, KEY, TRACKED, snapshots_df.day, since
    )
    assert collect_rows(rebuilt_df) == [
        row for row in reference_scd2_merge([], snapshots) if row[-2] >= since
    ]


def test_as_of_join_matches_brute_force_lookup(spark, damaged_versions):
    facts = [
        (*key, day) for key in KEYS for day in (None, *map(march, range(1, 10)))
    ] * 2

    def find_version(shop, item, day) -> tuple:
        matches = [
            (start, colour, size)
            for *key, colour, size, start, end, _ in damaged_versions
            if None not in (shop, item, day)
            and key == [shop, item]
            and start <= day < end
        ]
        return sort_rows(matches)[-1] if matches else (None, None, None)

    joined_df = dimensions.join_as_of(
        frame(spark, "shop string, item int, day date", facts),
        frame(spark, SCD2_SCHEMA, damaged_versions),
        KEY,
        "day",
        TRACKED,
    )
    expected = sort_rows((*fact, *find_version(*fact)) for fact in facts)
    assert collect_rows(joined_df, *KEY, "day", "version.*") == expected


def test_as_of_join_matches_left_join_for_unversioned_columns(spark, damaged_versions):
    facts = [
        (*key, day)
        for key in KEYS
        for day in (None, OPEN_END_DATE, *map(march, range(1, 10)))
    ]
    facts_df = frame(spark, "shop string, item int, day date", facts * 2)
    history_df = frame(spark, SCD2_SCHEMA, damaged_versions)
    rank_rows = ((*key, i) for i, key in enumerate(KEYS) if i % 3)
    ranks_df = frame(spark, "shop string, item int, rank int", rank_rows)

    joined_df = dimensions.join_as_of(
        facts_df, history_df, KEY, "day", TRACKED, ranks_df
    )
    expected_df = dimensions.join_as_of(facts_df, history_df, KEY, "day", TRACKED).join(
        ranks_df, KEY, "left"
    )
    expected_df = expected_df.withColumn("rank", when(isnotnull("day"), col("rank")))
    columns = [*KEY, "day", "version.*", "rank"]
    assert collect_rows(joined_df, *columns) == collect_rows(expected_df, *columns)


def test_scd2_merge_does_not_rewrite_earlier_closed_partitions(
    spark, tmp_path, snapshots
):
    table = Table(spark, str(tmp_path), SCD2_PARTITION_COLUMNS)
    closed_partitions = {}
    for days in ([10, 11, 12], [13, 14], [15], [15]):
        batch_df = frame(
            spark, SNAPSHOT_SCHEMA, [row for row in snapshots if row[-1].day in days]
        )
        merge_scd2_dimension(table, batch_df, KEY, TRACKED, batch_df.day)
        earlier_partitions = {
            key: path
            for key, path in closed_partitions.items()
            if key[0] < str(march(days[0]))
        }
        closed_partitions = {
            key: path for key, path in table.locations().items() if key[1] == "false"
        }
        assert earlier_partitions.items() <= closed_partitions.items()
    assert len(earlier_partitions) == len(closed_partitions) - 1 > 0
    merged_snapshots = [row for row in snapshots if row[-1] <= march(15)]
    assert collect_rows(table.read()) == reference_scd2_merge([], merged_snapshots)


def test_upsert_creates_missing_table_but_does_not_overwrite_corrupt_table(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path))
    batch_df = frame(spark, ATTRIBUTE_SCHEMA, [("a", 1, "red", 1)])
    assert upsert_dimension(table, batch_df, KEY, TRACKED) == 1
    assert upsert_dimension(table, batch_df, KEY, TRACKED) == 1

    (tmp_path / "_current.json").write_text("damaged on purpose")
    with pytest.raises(ValueError):
        upsert_dimension(table, batch_df, KEY, TRACKED)
    assert (tmp_path / "_current.json").read_text() == "damaged on purpose"


def test_duplicate_source_key_fails_merge_without_committing(spark, tmp_path):
    batch_df = frame(
        spark, "id string, colour string", [("a", "red"), ("b", "red"), ("a", "blue")]
    )
    scd1_table = Table(spark, str(tmp_path / "plain"))
    scd2_table = Table(spark, str(tmp_path / "versioned"), SCD2_PARTITION_COLUMNS)
    expected_error = 'more than one incoming row for {"id":"a"}'
    with pytest.raises(PySparkException, match=expected_error):
        upsert_dimension(scd1_table, batch_df, ["id"], ["colour"])
    with pytest.raises(PySparkException, match=expected_error):
        merge_scd2_dimension(scd2_table, batch_df, ["id"], ["colour"], lit(march(1)))
    assert not scd1_table.exists() and not scd2_table.exists()


def test_inverted_validity_range_fails_merge_or_quarantines_customer_update(
    spark, lake
):
    table = lake.gold(DIM_CUSTOMER)

    def merge_customers(
        day: int, status: str, on_violation: str, *customer_ids: str
    ) -> None:
        rows = [(customer_id, status) for customer_id in customer_ids]
        batch_df = frame(spark, "customer_id string, last_known_status string", rows)
        enforcer = ConstraintEnforcer(lake, DIM_CUSTOMER, on_violation, [march(day)])
        merge_scd2_dimension(
            table,
            batch_df,
            ["customer_id"],
            batch_df.columns[1:],
            lit(march(day)),
            enforcer,
        )

    merge_customers(5, "pending", "fail", "C1")
    with pytest.raises(ConstraintViolationError, match="valid_to_after_from"):
        merge_customers(2, "shipped", "fail", "C1", "C2")
    existing_row = ("C1", "pending", march(5), OPEN_END_DATE, True)
    assert collect_rows(table.read()) == [existing_row]

    merge_customers(2, "shipped", "quarantine", "C1", "C2")
    assert collect_rows(table.read()) == [
        existing_row,
        ("C2", "shipped", march(2), OPEN_END_DATE, True),
    ]
    assert collect_rows(lake.quarantine.read(), "_rule_name") == [
        ("dim_customer_valid_to_after_from",)
    ]


def test_quarantined_product_update_preserves_existing_values(spark, lake):
    table = lake.gold(DIM_PRODUCT)
    enforcer = ConstraintEnforcer(lake, DIM_PRODUCT, "quarantine", [march(1)])
    for cost in (1.0, -1.0):
        batch_df = frame(
            spark, DIM_PRODUCT.columns, [("P1", "S1", "saw", "tools", cost)]
        )
        upsert_dimension(table, batch_df, ["product_id"], ["unit_cost"], enforcer)
    assert collect_rows(table.read(), "unit_cost") == [(1.0,)]
    assert collect_rows(lake.quarantine.read(), "product_id", "unit_cost") == [
        ("P1", -1.0)
    ]
