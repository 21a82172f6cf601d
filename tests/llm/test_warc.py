"""Tests for reading and writing WARC files. All pages and corrupt archives are synthetic."""

import base64
import hashlib
import io
import random

import pytest
import zstandard
from pyspark import TaskContext
from pyspark.errors import PythonException

from tests.llm.samples import (
    frame,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tierflow.llm import warc
from tierflow.llm.warc_format import build_dictionary_frame, format_record, read_records

PAGE_SCHEMA = "page_id long, url string, html string"
HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x:1>",
    "WARC-Date": "2024-03-01T00:00:00Z",
    "WARC-Target-URI": "http://example.com/",
}
VALID_RECORD = format_record(HEADERS, b"hello\r\n\r\nworld")
compress = zstandard.ZstdCompressor(write_checksum=True).compress


def read(data: bytes, max_record_bytes: int = 1 << 20):
    return list(read_records(io.BytesIO(data), max_record_bytes))


def test_pages_round_trip_with_deduplicated_payloads(spark, tmp_path, as_on_a_cluster):
    hot_html = "é" * 60
    small_html = "x" * 99
    boundary_html = "y" * 100
    rows = [(n, f"http://example.com/{n}", hot_html) for n in range(100, 160)]
    rows += [(n, "http://example.com/", generate_text(n, 200)) for n in range(200, 400)]
    rows += [
        (1, None, None),
        (2, "", ""),
        (3, "u", small_html),
        (4, "u", small_html),
        (6, "u", boundary_html),
    ]
    rows += [
        (5, "a\r\nWARC-Type: x", boundary_html),
        (5, "again", boundary_html),
        (None, "u", boundary_html),
    ]
    rows += [(7, "u", "\r\n\r\nWARC/1.1\r\n\r\n")]
    rows += [(8, "u", random.Random(0).randbytes(3 << 20).hex())]
    archive_dir = tmp_path / "an archive, 100% é"
    files_df = warc.write_archives(
        with_conflicting_columns(frame(spark, rows, PAGE_SCHEMA)), str(archive_dir)
    )
    assert sum(row.records for row in files_df.collect()) == len(rows)
    assert b"\x5d\x2a\x4d\x18" in {
        path.read_bytes()[:4] for path in archive_dir.glob("*.warc.zst")
    }

    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        original_id = {hot_html: 100, boundary_html: 5}.get(html)
        original_id = original_id if page_id not in (None, original_id) else None
        record_type = "revisit" if original_id else "response"
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                record_type,
                original_id,
            )
        )
    records_df = warc.read_archives(spark, str(archive_dir))
    assert collect_sorted_rows(warc.build_page_index(records_df)) == sorted(
        expected, key=repr
    )
    assert {
        row.payload for row in records_df.filter("record_type = 'revisit'").collect()
    } == {b""}
    with pytest.raises(FileExistsError):
        warc.write_archives(frame(spark, [], PAGE_SCHEMA), str(archive_dir))


def test_task_retry_does_not_duplicate_records(spark, tmp_path):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost executor")

    pages_df = frame(
        spark, [(n, "u", generate_text(n, 50)) for n in range(40)], PAGE_SCHEMA
    ).coalesce(2)
    warc.write_archives(pages_df.mapInArrow(fail_once, PAGE_SCHEMA), str(tmp_path))
    assert warc.read_archives(spark, str(tmp_path)).count() == 40


@pytest.mark.parametrize("packed", [True, False])
def test_reads_dictionary_from_leading_frame(packed):
    records = [
        format_record(HEADERS, generate_text(n, 100).encode()) for n in range(200)
    ]
    dictionary = zstandard.train_dictionary(4096, records)
    raw = dictionary.as_bytes()
    dict_frame = (
        build_dictionary_frame(raw)
        if packed
        else b"]*M\x18" + len(raw).to_bytes(4, "little") + raw
    )
    frames = [
        zstandard.ZstdCompressor(dict_data=dictionary).compress(r) for r in records[:2]
    ]
    extension_frame = b"P*M\x18\x02\0\0\0ab"
    first, second = read(dict_frame + frames[0] + extension_frame + frames[1])
    assert (first.offset, first.length, second.error) == (
        len(dict_frame),
        len(frames[0]),
        None,
    )
    assert second.payload == generate_text(1, 100).encode()
    assert read(frames[0])[0].error


def test_parses_records_from_third_party_writers():
    digest = base64.b32encode(hashlib.sha1(b"\0" * 500_000).digest()).decode()
    record = (
        "WARC/1.0\r\nwarc-type:warcinfo\r\nWARC-Record-ID: <urn:x:1>\r\nNote: one\r\n\ttwo\r\n"
        f"WARC-Date: 2024-03-01T00:00:00Z\r\nWARC-Block-Digest: sha1:{digest}\r\n"
        "Content-Length: 500000\r\n\r\n" + "\0" * 500_000 + "\r\n\r\n"
    )
    (parsed,) = read(
        zstandard.ZstdCompressor(write_content_size=False).compress(record.encode())
    )
    assert (parsed.error, parsed.headers["note"], len(parsed.payload)) == (
        None,
        "one two",
        500_000,
    )


@pytest.mark.parametrize(
    "damaged, reason",
    [
        (compress(VALID_RECORD.replace(b"WARC/1.1", b"WARC/9.9")), "no WARC header"),
        (compress(VALID_RECORD.replace(b"WARC-Date", b"Other")), "missing warc-date"),
        (
            compress(VALID_RECORD.replace(b"2024-03", b"2024-13")),
            "unreadable warc-date",
        ),
        (
            compress(VALID_RECORD.replace(b"WARC-Target-URI", b"WARC-Type")),
            "repeated warc-type",
        ),
        (
            compress(VALID_RECORD.replace(b"WARC-Type:", b"WARC-Type")),
            "malformed header",
        ),
        (
            compress(VALID_RECORD.replace(b"Length: 14", b"Length: 13")),
            "content-length",
        ),
        (compress(VALID_RECORD + VALID_RECORD), "content-length"),
        (compress(VALID_RECORD[:-2]), "content-length"),
        (compress(VALID_RECORD.replace(b"hello", b"jello")), "warc-block-digest"),
        (
            compress(format_record({**HEADERS, "WARC-Payload-Digest": "sha1:AA"}, b"")),
            "payload",
        ),
        (compress(VALID_RECORD)[:-4] + b"\0\0\0\0", "checksum"),
        (compress(format_record(HEADERS, bytes(2 << 20))), "larger than"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corrupt_record_and_continues_reading(damaged, reason):
    before, corrupt, after = read(
        compress(VALID_RECORD) + damaged + compress(VALID_RECORD)
    )
    assert (
        reason in corrupt.error
        and before.payload == after.payload == b"hello\r\n\r\nworld"
    )


def test_truncation_at_any_offset_yields_error_record():
    compressed = compress(VALID_RECORD)
    for size in range(1, len(compressed)):
        assert [
            bool(record.error) for record in read(compressed + compressed[:size])
        ] == [False, True]


def test_corrupt_archive_fails_job_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "a.warc.zst").write_bytes(compress(VALID_RECORD) + b"junk")
    with pytest.raises(PythonException, match="no Zstandard frame"):
        warc.read_archives(spark, str(tmp_path)).collect()
    actual = warc.read_archives(spark, str(tmp_path), strict=False).collect()
    assert [row.url for row in actual] == ["http://example.com/", None]
    assert [bool(row.error) for row in actual] == [False, True]
