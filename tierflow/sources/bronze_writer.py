"""Overwrite date partitions in the bronze layer."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, to_json

from tierflow.feed import Feed
from tierflow.lake import Lake
from tierflow.sources.filesystem import FileSystem

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_json_lines(
    lake: Lake, source: str, lines: DataFrame, days: Sequence[date]
) -> None:
    """Overwrite the partitions for ``days`` with ``lines`` (``_date`` and one text column).

    File names follow Spark partition order, so sorted input is read back in the same order.
    """
    with _staged_overwrite(lake, source, days) as staging_path:
        lines.write.partitionBy("_date").text(staging_path)


def write_records(
    lake: Lake, feed: Feed, records: DataFrame, days: Sequence[date]
) -> None:
    """Overwrite the ``_date`` partitions for ``days`` with records in the feed's first format."""
    if feed.file_formats[0] == "csv":
        with _staged_overwrite(lake, feed.name, days) as staging_path:
            writer = records.select("_date", *feed.fields).write.partitionBy("_date")
            writer.options(**_CSV_OPTIONS).csv(staging_path)
    else:
        line = to_json(struct(*feed.fields))
        write_json_lines(lake, feed.name, records.select("_date", line), days)


def publish_staged_days(lake: Lake, source: str) -> None:
    """Publish partitions staged in ``bronze/_arriving``, including any from an interrupted job.

    Raw data cannot be regenerated, so replaced partitions are archived in ``bronze/_superseded``.
    """
    pending_dir = lake.path("bronze", "_arriving", source)
    fs = FileSystem(lake.spark, pending_dir)
    for day in fs.children(pending_dir):
        if fs.exists(target := lake.path("bronze", source, day)):
            fs.move(
                target, lake.path("bronze", "_superseded", source, day, uuid.uuid4())
            )
        fs.move(f"{pending_dir}/{day}", target)


@contextmanager
def _staged_overwrite(lake: Lake, source: str, days: Sequence[date]) -> Iterator[str]:
    """Yield a staging path for output partitioned by ``_date``, then publish each of ``days``."""
    fs = FileSystem(lake.spark, lake.path("bronze"))
    publish_staged_days(lake, source)
    with fs.new_folder(lake.path("bronze"), "_landing-") as staging_dir:
        yield staging_dir.path
        for day in days:
            fs.make_folder(partition_path := f"{staging_dir.path}/_date={day}")
            fs.move(partition_path, lake.path("bronze", "_arriving", source, day))
    publish_staged_days(lake, source)
