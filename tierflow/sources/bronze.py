"""Read ``bronze/<source>/<date>/`` with a source's fixed schema.

Files are split into lines and each line is parsed independently, with no schema inference. A line
that does not match the schema becomes a record with null fields and the raw line in
``_corrupt_record``.
"""

import re
from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    concat_ws,
    get,
    length,
    lit,
    struct,
    when,
)

from tierflow.feed import Feed
from tierflow.feeds import find_feed
from tierflow.functions.csv_text import (
    cell_text,
    cast_csv_field,
    is_fully_parsed,
    split_csv_fields,
)
from tierflow.functions.json_text import parse_object
from tierflow.functions.text import is_blank
from tierflow.lake import Lake
from tierflow.operators.lookup import salted_left_join
from tierflow.sources.filesystem import FileSystem
from tierflow.sources.lines import read_day_folders

# Broadcast the upload numbers for up to this many files to avoid shuffling the records.
BROADCAST_FILES = 200_000

_FILE_JOIN_KEY = ["_date", "file_name"]
_IDS_PER_FORMAT = 2**62


class MissingInputError(RuntimeError):
    """Raised before any write when a job would empty a day only because its input is missing."""


def list_bronze_days(lake: Lake, source: str) -> list[date]:
    """List the dates for which a source has a bronze directory."""
    root = lake.path("bronze", source)
    names = FileSystem(lake.spark, root).children(root)
    return [
        date.fromisoformat(name)
        for name in names
        if re.fullmatch(r"\d{4}-\d\d-\d\d", name)
    ]


def read_bronze(
    lake: Lake, source: str | Feed, days: Sequence[date] | None = None
) -> DataFrame:
    """Read bronze records for ``days`` (all by default), skipping days without a directory."""
    feed = find_feed(source)
    lines = {fmt: read_lines(lake, feed.name, fmt, days) for fmt in feed.file_formats}
    return parse_lines(lake, feed, lines, days)


def read_lines(
    lake: Lake, source: str, file_format: str, days: Sequence[date] | None = None
) -> DataFrame:
    """Read raw lines from a source's files of one format. See ``sources.lines`` for the schema."""
    existing_days = [
        day for day in list_bronze_days(lake, source) if days is None or day in days
    ]
    return read_day_folders(
        lake.spark, lake.path("bronze", source), existing_days, file_format
    )


def has_format(file_format: str) -> Column:
    """Check whether ``file_name`` has the format's extension."""
    return col("file_name").endswith(f".{file_format}")


def parse_lines(
    lake: Lake,
    feed: Feed,
    lines: Mapping[str, DataFrame],
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Parse each format's lines into bronze records. If given, ``days`` must cover all the lines.

    ``_arrival`` orders records by upload number, then file name (shorter first), then position
    in the file. Files missing from the upload log sort first.
    """
    parsers = {"ndjson": _parse_ndjson, "csv": _parse_csv}
    corrupt_record = when(col("record").isNull(), col("line")).alias("_corrupt_record")
    parsed = (
        parsers[fmt](lines[fmt], feed)
        .select("record", corrupt_record, "_id", *_FILE_JOIN_KEY, "split_start")
        .withColumn("_id", col("_id") + i * _IDS_PER_FORMAT)
        for i, fmt in enumerate(feed.file_formats)
    )
    name_length = length("file_name").alias("name_length")
    return _with_upload_number(
        lake, feed, reduce(DataFrame.union, parsed), days
    ).select(
        "record.*",
        "_corrupt_record",
        "_id",
        lit(feed.name).alias("_source"),
        "_date",
        concat_ws("/", lit(lake.path("bronze", feed.name)), "_date").alias(
            "_bronze_path"
        ),
        struct("file_id", name_length, "file_name", "split_start", "_id").alias(
            "_arrival"
        ),
    )


def _with_upload_number(
    lake: Lake, feed: Feed, records: DataFrame, days: Sequence[date] | None
) -> DataFrame:
    upload_log = lake.upload_log
    if not upload_log.holds():
        return records.withColumn("file_id", lit(None).cast("bigint"))
    uploads = upload_log.read().filter(col("source") == feed.name)
    if days is not None:
        uploads = uploads.filter(col("_date").isin(list(days)))
    file_ids = uploads.groupBy("_date", col("stored_as").alias("file_name")).agg(
        F.max("file_id").alias("file_id")
    )
    if uploads.count() <= BROADCAST_FILES:
        return records.join(broadcast(file_ids), _FILE_JOIN_KEY, "left")
    return salted_left_join(records, file_ids, _FILE_JOIN_KEY)


def _parse_ndjson(lines: DataFrame, feed: Feed) -> DataFrame:
    line = col("line")
    return lines.filter(~is_blank(line)).withColumn(
        "record", parse_object(line, feed.fields)
    )


def _parse_csv(lines: DataFrame, feed: Feed) -> DataFrame:
    data_lines = lines.filter(~col("is_first") & ~is_blank(col("line")))
    raw_cols = {
        f"text_{i}": cell_text(get("cells", i)) for i in range(len(feed.fields))
    }
    typed_cols = {
        f"value_{i}": cast_csv_field(col(f"text_{i}"), data_type)
        for i, data_type in enumerate(feed.fields.values())
    }
    matches_schema = array_size("cells") == len(feed.fields)
    matches_schema &= is_fully_parsed(col("cells"), col("line"))
    for raw, typed in zip(raw_cols, typed_cols):
        matches_schema &= col(raw).isNull() | col(typed).isNotNull()
    record = struct(
        *(col(typed).alias(name) for typed, name in zip(typed_cols, feed.fields))
    )
    return (
        data_lines.withColumn("cells", split_csv_fields(col("line")))
        .withColumns(raw_cols)
        .withColumns(typed_cols)
        .withColumn("record", when(matches_schema, record))
    )
