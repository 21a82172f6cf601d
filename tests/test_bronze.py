"""Tests for landing files and API pages in the bronze layer and reading them back.

All malformed lines and pages are synthetic.
"""

import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.faults import Stopped, fail_first_task_attempt
from tests.samples import frame, march, order, collect_rows
from tierflow.feeds import PARTNER_DROPS, SALES
from tierflow.lake import Lake
from tierflow.marts.tables import FACT_ORDERS
from tierflow.plans.ingest import (
    LandedDay,
    audit_files,
    ingest_api,
    ingest_pulls,
    land_files,
)
from tierflow.plans.recovery import recover_bronze
from tierflow.plans.silver import load_silver
from tierflow.queries.dataset import read_table
from tierflow.sources.bronze import MissingInputError, read_bronze
from tierflow.sources.filesystem import FileSystem
from tierflow.sources.uploads import write_files


def land_test_files(
    lake: Lake, source: str, *files: tuple[str, str], first_id: int = 0
) -> dict:
    uploads = (
        (file_id, source, march(1), name, None, content)
        for file_id, (name, content) in enumerate(files, first_id)
    )
    return land_files(lake, frame(lake.spark, "landed_files", uploads))


def make_api_responses(spark, *pages: tuple[int, str | None]):
    responses = (
        (page_id, 1, "sales", march(day), f"page {page_id}", False, None, 200, body)
        for page_id, (day, body) in enumerate(pages)
    )
    return frame(spark, "api_pages", responses)


def folder(lake: Lake, source: str, day: int = 1) -> Path:
    return Path(lake.path("bronze", source, march(day)))


def read_landed_records(lake: Lake, day: int) -> list:
    files = sorted(folder(lake, "sales", day).glob("part-*"))
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


@pytest.fixture(params=[0, 3400, 2**20], ids=["in splits", "by size", "whole"])
def any_file_size(request, monkeypatch) -> None:
    """Vary the small-file threshold so files are treated as all large, mixed, or all small."""
    monkeypatch.setattr("tierflow.sources.lines.SMALL_FILE_BYTES", request.param)


def test_partner_files_land_byte_for_byte_keeping_latest_upload(lake):
    files = {
        "_hidden": "a\r\nb",
        "100% #1 é.gz": "☕\x00",
        "empty": "",
        "again": "second",
    }
    for _ in range(2):
        assert land_test_files(
            lake, PARTNER_DROPS, ("again", "first"), *files.items()
        ) == {march(1): 4}
        actual = {
            file.name: file.read_bytes()
            for file in folder(lake, PARTNER_DROPS).iterdir()
        }
        assert actual == {name: content.encode() for name, content in files.items()}


def test_landing_task_retry_leaves_no_extra_files(lake, monkeypatch):
    def flaky_write_files(*args):
        return fail_first_task_attempt(write_files(*args))

    monkeypatch.setattr("tierflow.plans.ingest.write_files", flaky_write_files)
    assert land_test_files(lake, PARTNER_DROPS, ("a", "1"), ("b", "2")) == {march(1): 2}
    assert collect_rows(audit_files(lake), "file_name", "status") == [
        ("a", "OK"),
        ("b", "OK"),
    ]
    bronze_entries = {path.name for path in Path(lake.path("bronze")).iterdir()}
    assert bronze_entries == {PARTNER_DROPS, "_upload_log"}


def test_rejects_path_traversal_in_file_name(lake):
    with pytest.raises(PySparkException, match="not usable as one path segment"):
        land_test_files(lake, PARTNER_DROPS, ("../outside", "text"))


@pytest.mark.parametrize("broadcast_files", [0, 100])
@pytest.mark.usefixtures("any_file_size")
def test_reads_record_files_with_special_characters_in_names(
    lake, monkeypatch, broadcast_files
):
    monkeypatch.setattr("tierflow.sources.bronze.BROADCAST_FILES", broadcast_files)
    names = ["_a.ndjson", ".b.ndjson", "%5Fa.ndjson", "c:d.ndjson", "e [1]+*.ndjson"]
    land_test_files(
        lake,
        "sales",
        *((name, json.dumps({"order_id": name})) for name in [*names, "f.txt"]),
    )
    actual = collect_rows(read_bronze(lake, "sales"), "_arrival.file_id", "order_id")
    assert actual == list(enumerate(names))


def test_malformed_lines_are_preserved_as_corrupt_records(lake):
    corrupt_lines = [
        '{"order_id": "cut',
        '{"order_id": "A", "quantity": "2"}',
        "<html>",
        "[]",
    ]
    lines = ['{"order_id": 7, "amount": 3, "unknown": true}', "", " \t", *corrupt_lines]
    land_test_files(lake, "sales", ("a.ndjson", "\r\n".join(lines)))
    bronze_df = read_bronze(lake, "sales", [march(1), march(2)])
    assert collect_rows(bronze_df, "_id", "order_id", "amount", "_corrupt_record") == [
        (0, "7", 3.0, None),
        *(
            (line_number, None, None, line)
            for line_number, line in enumerate(corrupt_lines, 3)
        ),
    ]
    assert set(collect_rows(bronze_df, "_source", "_date", "_bronze_path")) == {
        ("sales", march(1), str(folder(lake, "sales")))
    }


@pytest.mark.parametrize("file_format", ["ndjson", "csv"])
def test_large_and_small_file_readers_return_same_records(
    lake, awkward_dir, monkeypatch, file_format
):
    feed = replace(SALES, file_formats=(file_format,))
    land_files(lake, read_table(lake.spark, awkward_dir, "landed_files"))
    land_test_files(
        lake,
        "sales",
        (f"marked.{file_format}", '\ufeff{"order_id": "A"}\r\n\ufeff{}\r\r\n\n'),
    )
    land_test_files(
        lake, "sales", (f"twice.{file_format}", '\ufeff\ufeff{"order_id": "A"}')
    )
    (folder(lake, "sales") / f"bytes.{file_format}").write_bytes(
        b'\n{"order_id": "\xff\xc3"}\r'
    )
    small_file_rows = collect_rows(read_bronze(lake, feed).drop("_id", "_arrival"))
    monkeypatch.setattr("tierflow.sources.lines.SMALL_FILE_BYTES", 0)
    assert (
        collect_rows(read_bronze(lake, feed).drop("_id", "_arrival")) == small_file_rows
    )


def test_read_bronze_rejects_unknown_source(lake):
    with pytest.raises(ValueError, match="unknown source"):
        read_bronze(lake, "nowhere")


@pytest.mark.usefixtures("any_file_size")
def test_split_reads_preserve_order_and_skip_only_header(lake, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    order_ids = [f"O{i}" for i in range(300)]
    csv_lines = [f"{order_id},C,P,1,1,1,pending,," for order_id in order_ids[:150]]
    json_lines = [json.dumps({"order_id": order_id}) for order_id in order_ids[150:]]
    land_test_files(
        lake, "sales", ("z.csv", "\n".join(["header", *csv_lines])), first_id=1
    )
    land_test_files(lake, "sales", ("a.ndjson", "\n".join(json_lines)), first_id=2)

    bronze_df = read_bronze(lake, replace(SALES, file_formats=("csv", "ndjson")))
    assert [
        row.order_id for row in bronze_df.orderBy("_arrival").collect()
    ] == order_ids
    assert bronze_df.select("_id").distinct().count() == len(order_ids)


def test_api_ingest_preserves_record_order_and_fields_and_quarantines_bad_pages(lake):
    records = [
        {"order_id": "A", "extra": {"x": [1.5, None]}},
        {"quantity": "two\n"},
        7,
        None,
    ]
    pages = [json.dumps({"orders": records[:2]}, indent=2), json.dumps(records[2:])]
    pages += [json.dumps({"orders": records[0]}), '{"orders": []}', "<html>", None]
    report = ingest_api(
        lake, "sales", make_api_responses(lake.spark, *((1, page) for page in pages))
    )

    assert report == [LandedDay(march(1), page_count=6, bad_pages=2, record_count=5)]
    assert read_landed_records(lake, 1) == [*records, records[0]]
    assert collect_rows(
        lake.quarantine.read(), "_source", "_id", "_corrupt_record"
    ) == [
        ("sales_api", 4, "<html>"),
        ("sales_api", 5, None),
    ]


def test_reingest_overwrites_only_target_partition_and_archives_old_files(lake):
    ingest_api(
        lake,
        "sales",
        make_api_responses(lake.spark, (1, "[1]"), (1, "broken"), (2, "[2]")),
    )
    ingest_api(
        lake,
        "sales",
        make_api_responses(lake.spark, (1, "[3]"), (2, "[4]")),
        [march(1)],
    )

    assert (read_landed_records(lake, 1), read_landed_records(lake, 2)) == ([3], [2])
    assert lake.quarantine.read().isEmpty()
    superseded = Path(lake.path("bronze", "_superseded")).rglob("part-*")
    assert [file.read_text() for file in superseded] == ["1\n"]


def test_audit_detects_lost_changed_and_unlogged_files(lake):
    land_test_files(lake, "sales", ("_intact", "a"), ("changed", "b"), ("lost", "c"))
    (folder(lake, "sales") / "changed").write_text("B")
    (folder(lake, "sales") / "lost").rename(folder(lake, "sales") / "unlogged")
    folder(lake, "stock", day=9).mkdir(parents=True)
    (folder(lake, "stock", day=9) / "_far").write_text(
        "in a folder that the log never names"
    )
    ingest_api(lake, "sales", make_api_responses(lake.spark, (2, "[1]")))
    assert collect_rows(audit_files(lake), "file_name", "status") == [
        ("_far", "UNLOGGED"),
        ("_intact", "OK"),
        ("changed", "CHANGED"),
        ("lost", "LOST"),
        ("unlogged", "UNLOGGED"),
    ]


def test_older_upload_does_not_overwrite_newer_upload(lake):
    land_test_files(lake, PARTNER_DROPS, ("a", "newer"), first_id=9)
    assert land_test_files(lake, PARTNER_DROPS, ("a", "older"), first_id=2) == {}
    assert (folder(lake, PARTNER_DROPS) / "a").read_text() == "newer"


def test_numeric_literals_are_preserved_when_landed_and_read_as_strings(lake):
    lines = [
        '{"order_id":12345678.5,"status":1e999,"amount":1.50}',
        '{"order_id":"1.0 \\" 2.50","x":[12345678901234567.89,{"#":-0.10E+2}]}',
        "2.50",
    ]
    ingest_api(
        lake,
        "sales",
        make_api_responses(lake.spark, (1, f'{{"orders": [{" , ".join(lines)}]}}')),
    )
    (file,) = folder(lake, "sales").glob("part-*")
    assert file.read_text().splitlines() == lines
    assert collect_rows(read_bronze(lake, "sales"), "order_id", "status", "amount")[
        1:
    ] == [
        ('1.0 " 2.50', None, None),
        ("12345678.5", "1e999", 1.5),
    ]


def test_missing_input_preserves_partition_but_empty_input_clears_it(lake, tmp_path):
    page_df = make_api_responses(lake.spark, (1, json.dumps([order("A")], default=str)))
    recover_bronze(lake, "sales", page_df)
    for failed_df in (
        page_df.replace(200, 503, "http_status"),
        make_api_responses(lake.spark, (1, "<html>")),
    ):
        with pytest.raises(MissingInputError, match="no readable page"):
            recover_bronze(lake, "sales", failed_df, [march(1)])
    assert len(read_landed_records(lake, 1)) == 1

    folder(lake, "sales").rename(tmp_path / "lost")
    with pytest.raises(MissingInputError, match="no folder for 2024-03-01"):
        load_silver(lake, "sales", march(1))
    assert (
        lake.silver("sales").read().count()
        == lake.gold(FACT_ORDERS).read().count()
        == 1
    )

    land_test_files(lake, "sales", ("empty.ndjson", ""))
    assert [
        day.silver_rows for day in load_silver(lake, "sales", [march(1), march(2)])
    ] == [0, 0]
    assert lake.silver("sales").read().isEmpty()


def test_moves_only_directories_and_next_job_completes_interrupted_swap(
    lake, monkeypatch
):
    ingest_api(lake, "sales", make_api_responses(lake.spark, (1, "[1]")))
    original_move = FileSystem.move

    def fail_on_final_move(fs: FileSystem, source: str, target: str) -> None:
        assert Path(source).is_dir()
        if target == str(folder(lake, "sales")):
            raise Stopped
        original_move(fs, source, target)

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(FileSystem, "move", fail_on_final_move)
        ingest_api(lake, "sales", make_api_responses(lake.spark, (1, "[2]")))
    ingest_api(lake, "sales", make_api_responses(lake.spark, (2, "[3]")))
    assert (read_landed_records(lake, 1), read_landed_records(lake, 2)) == ([2], [3])


def test_lands_only_complete_pulls_and_preserves_partitions_without_one(lake):
    ingest_api(lake, "sales", make_api_responses(lake.spark, (2, '["earlier"]')))
    pages = [
        (1, 1, "a", {"items": [], "more": "c", "next": "b"}),
        (1, 1, "b", {"items": ["unreached"]}),
        (1, 1, "c", {"items": [1, 2]}),
        (2, 1, "a", {"items": [3], "more": "lost"}),
        (3, 2, "a", {"more": "b"}),
        (3, 2, "b", {"items": [4]}),
    ]
    responses = (
        (
            page_id,
            pull_id,
            "sales",
            march(day),
            url,
            url == "a",
            None,
            200,
            json.dumps(body),
        )
        for page_id, (pull_id, day, url, body) in enumerate(pages)
    )
    feed = replace(SALES, records_key="items", link_keys=("more",))
    result = ingest_pulls(lake, [feed], frame(lake.spark, "api_pages", responses))

    assert [(day.day, day.record_count) for day in result.days] == [
        (march(1), 2),
        (march(2), None),
    ]
    assert collect_rows(result.records, "page_number", "record") == [(2, "1"), (2, "2")]
    assert (read_landed_records(lake, 1), read_landed_records(lake, 2)) == (
        [1, 2],
        ["earlier"],
    )
    assert collect_rows(lake.quarantine.read(), "_id", "_rule_name") == [
        (2, "broken"),
        (3, "bad_page"),
    ]
