"""Check that Parquet table writes are atomic and rewrite only the affected partitions."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from tests.faults import Stopped
from tests.samples import (
    frame,
    sort_rows,
    march,
    get_rewritten_partitions,
    collect_rows,
    run_concurrently,
)
from tierflow.lake import Lake
from tierflow.operators.latest import latest_per_key
from tierflow.sources import writes
from tierflow.sources.filesystem import FileSystem
from tierflow.sources.table import Log, Table

TABLE_SCHEMA = "name string, amount int, day date"
INITIAL_ROWS = [
    ("a", 1, march(1)),
    ("b", None, march(1)),
    ("c", 3, march(2)),
    ("d", 4, None),
]


@pytest.fixture
def rows(spark):
    return lambda *values: frame(spark, TABLE_SCHEMA, values)


@pytest.fixture
def table(spark, tmp_path, rows) -> Table:
    table = Table(spark, str(tmp_path / "table"), ["day"])
    assert table.overwrite(rows(*INITIAL_ROWS)) == len(INITIAL_ROWS)
    return table


@pytest.fixture
def log(spark, tmp_path) -> Log:
    return Log(spark, str(tmp_path / "log"), ["day"], columns=TABLE_SCHEMA)


def list_table_files(table: Table | Log) -> set[Path]:
    return {path for path in Path(table.path).rglob("*") if path.is_file()}


def test_replace_partitions_clears_targets_without_rows_and_preserves_others(
    table, rows
):
    locations_before = table.locations()
    snapshot_df = table.read()
    table.replace_partitions(rows(("e", 5, march(3))), [march(2), march(3), None])
    assert collect_rows(table.read()) == [*INITIAL_ROWS[:2], ("e", 5, march(3))]
    assert get_rewritten_partitions(locations_before, table.locations()) == {
        ("2024-03-02",),
        ("2024-03-03",),
        (None,),
    }
    assert collect_rows(snapshot_df) == INITIAL_ROWS


def test_row_outside_target_partitions_fails_write_and_leaves_no_files(table, rows):
    files_before = list_table_files(table)
    with pytest.raises(ValueError, match="outside the partitions"):
        table.replace_partitions(rows(("e", 5, march(3))), [march(2)])
    assert list_table_files(table) == files_before


def test_interrupted_write_leaves_table_unchanged(table, rows, faults):
    faults.stop_before_publishing(table.path)
    with pytest.raises(Stopped):
        table.overwrite(rows(("e", 5, march(3))))
    assert collect_rows(table.read()) == INITIAL_ROWS


def test_empty_append_writes_no_files(log, rows):
    assert log.append(rows()) == 0
    assert not list_table_files(log)
    assert (log.read().schema, log.read().count()) == (rows().schema, 0)


def test_schema_change_requires_overwrite(table):
    evolved_df = table.read().withColumn("more", lit(True))
    with pytest.raises(ValueError, match="columns"):
        table.replace_partitions(evolved_df.filter("day IS NULL"), [None])
    table.overwrite(evolved_df)
    assert collect_rows(table.read()) == [(*row, True) for row in INITIAL_ROWS]


def test_partition_values_with_special_characters_round_trip(spark, tmp_path):
    names = ["a/b", "a=b", "100%", "%41", "x y+z", "{a,b}*", "007", None]
    table = Table(spark, str(tmp_path), ["name"])
    table.overwrite(frame(spark, "at int, name string", enumerate(names)))
    assert table.partitions() == {(name,) for name in names}
    assert collect_rows(table.read()) == list(enumerate(names))


def test_repeated_writes_do_not_grow_table_metadata(table, rows):
    pointer_file = Path(table.path, "_current.json")
    size_before = pointer_file.stat().st_size
    for amount in range(3):
        table.replace_partitions(rows(("c", amount, march(2))), [march(2)])
    assert {path.name for path in Path(table.path).iterdir()} == {
        "_current.json",
        "_data",
    }
    assert pointer_file.stat().st_size == size_before


def test_pointer_file_can_be_replaced_via_hadoop_rename(spark, tmp_path):
    fs = FileSystem(spark, str(tmp_path))
    path = f"{tmp_path}/pointer"
    for text in ("old", "new"):
        fs._put_and_rename(fs._path(fs.absolute(path)), text)
        assert fs.read_text(path) == text
    assert fs.children(str(tmp_path)) == ["pointer"]


def test_missing_table_or_non_table_directory_raises(spark, tmp_path, rows):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()
    (tmp_path / "notes.txt").write_text("someone else's")
    with pytest.raises(OSError, match="not a table"):
        Table(spark, str(tmp_path)).overwrite(rows(*INITIAL_ROWS))


def test_concurrent_appends_all_commit_and_are_readable_as_plain_parquet(
    spark, log, rows
):
    new_rows = [(f"new {i}", i, march(1)) for i in range(8)]
    run_concurrently(
        log.publish, run_concurrently(lambda row: log.stage(rows(row)), new_rows)
    )
    log.stage(rows(("unpublished", 0, march(1))))
    assert (
        collect_rows(log.read())
        == collect_rows(spark.read.parquet(log.path).drop("write"))
        == new_rows
    )


def test_named_append_is_idempotent_and_publish_replaces_partitions(log, rows):
    for _ in range(2):
        log.append(rows(*INITIAL_ROWS), name="batch-1")
    assert collect_rows(log.read()) == INITIAL_ROWS
    log.publish(log.stage(rows(("e", 5, march(1)))), replacing=[march(1), None])
    assert collect_rows(log.read()) == [INITIAL_ROWS[2], ("e", 5, march(1))]
    assert log.holds([march(2)]) and not log.holds([None])


def test_concurrent_writes_to_different_partitions_all_commit(table, rows):
    new_rows = [("new", day, march(day)) for day in range(10, 18)]
    run_concurrently(
        lambda row: table.replace_partitions(rows(row), [row[-1]]), new_rows
    )
    assert collect_rows(table.read()) == sort_rows(INITIAL_ROWS + new_rows)


def test_replace_where_spans_partitions_and_keeps_rows_where_condition_is_null(
    table, rows
):
    condition = col("amount") < 4
    null_partition_location = table.locations()[None,]
    for _ in range(2):
        writes.replace_where(table, rows(("e", 0, march(3))), condition)
        assert collect_rows(table.read(), "name") == [("b",), ("d",), ("e",)]
    assert table.locations()[None,] == null_partition_location

    for unmatched_amount in (4, None):
        with pytest.raises(ValueError, match="outside the replaced condition"):
            writes.replace_where(
                table, rows(("f", unmatched_amount, march(1))), condition
            )
    writes.replace_where(table, rows(), condition)
    assert collect_rows(table.read(), "name") == [("b",), ("d",)]


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_merge_matches_null_keys_and_preserves_unmatched_rows(
    table, rows, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(writes, "BROADCAST_KEYS", broadcast_keys)
    keep_max_amount = partial(latest_per_key, key=["name"], order=["amount"])
    merge = partial(writes.merge_into, table, key=["name"], combine=keep_max_amount)
    merge(rows((None, 1, march(1)), ("a", 0, march(5))))
    merge(
        rows((None, 2, march(2)), ("d", 7, march(2))),
        elsewhere={("2024-03-01",), (None,)},
    )
    assert collect_rows(table.read()) == [
        (None, 2, march(2)),
        *INITIAL_ROWS[:3],
        ("d", 7, march(2)),
    ]


def test_rejected_write_leaves_no_files(table, log, rows):
    files_before = list_table_files(table)
    with pytest.raises(ValueError, match="outside the partitions"):
        table.publish(table.stage(rows(*INITIAL_ROWS)), replacing=[march(1)])
    with pytest.raises(ValueError, match="columns"):
        log.append(rows(*INITIAL_ROWS).drop("amount"))
    with pytest.raises(ValueError, match="outside the replaced condition"):
        writes.replace_where(table, rows(*INITIAL_ROWS), col("amount") == 1)
    assert list_table_files(table) == files_before and not list_table_files(log)


def test_merge_moves_updated_row_to_new_partition(table, rows):
    keep_latest = partial(latest_per_key, key=["name"], order=["day"])
    updates_df = rows(("c", 9, march(3)))
    affected_partitions = writes.merge_into(
        table, updates_df, ["name"], keep_latest, elsewhere={("2024-03-02",)}
    )
    assert affected_partitions == {("2024-03-02",), ("2024-03-03",)}
    assert collect_rows(table.read()) == [
        *INITIAL_ROWS[:2],
        ("c", 9, march(3)),
        INITIAL_ROWS[3],
    ]


def test_lake_supports_per_tier_root_paths(spark):
    assert Lake(spark, "/data/").path("gold", "t") == "/data/gold/t"
    assert (
        Lake(spark, "hdfs://nn/{tier}-zone").path("gold", "t")
        == "hdfs://nn/gold-zone/t"
    )
