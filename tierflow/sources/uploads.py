"""Ingest uploaded files into the bronze layer.

An upload is a row with ``file_id``, ``source``, ``_date``, ``file_name`` and ``content``.
"""

import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    format_string,
    greatest,
    lit,
    octet_length,
    raise_error,
    regexp_replace,
    when,
)

from tierflow.operators.latest import latest_per_key
from tierflow.session import get_task_count
from tierflow.sources.filesystem import to_arrow_uri

# Uploads with the same key are written to the same path.
FILE_KEY = ("source", "_date", "file_name")
BROADCAST_PATHS = 200_000


def get_latest_uploads(uploads_df: DataFrame) -> DataFrame:
    """Return the latest upload for each path, with the path's upload count in ``uploads``."""
    return latest_per_key(uploads_df, FILE_KEY, ["file_id"], uploads=count("*"))


def drop_superseded_uploads(uploads_df: DataFrame, logged_df: DataFrame) -> DataFrame:
    """Deduplicate like ``get_latest_uploads``, and drop uploads superseded in ``logged_df``.

    The few paths with conflicting uploads are found using only the key columns. If there are at
    most ``BROADCAST_PATHS``, they are broadcast to avoid shuffling the file contents.
    """
    key, file_id = list(FILE_KEY), col("file_id")
    upload_stats_df = (
        uploads_df.groupBy(key)
        .agg(F.max(file_id), count("*"))
        .toDF(*key, "newest", "uploads")
    )
    latest_logged_df = logged_df.groupBy(key).agg(F.max(file_id).alias("held"))
    conflicts_df = (
        upload_stats_df.join(latest_logged_df, key, "left")
        .filter("uploads > 1 OR held > newest")
        .select(*key, "uploads", greatest("newest", "held").alias("newest"))
    )
    if conflicts_df.count() <= BROADCAST_PATHS:
        conflicts_df = broadcast(conflicts_df)
    latest_df = uploads_df.join(conflicts_df, key, "left").filter(
        file_id == coalesce("newest", file_id)
    )
    return latest_df.select(
        *uploads_df.columns, coalesce("uploads", lit(1)).alias("uploads")
    )


def escape_file_name(name: Column) -> Column:
    """Percent-encode colons and a leading ``_`` or dot, which hide a file from Spark's readers."""
    for pattern, replacement in (
        ("%", "%25"),
        (":", "%3A"),
        (r"\A_", "%5F"),
        (r"\A\.", "%2E"),
    ):
        name = regexp_replace(name, pattern, replacement)
    return name


def write_files(files_df: DataFrame, root_uri: str, staging_dir: str) -> DataFrame:
    """Write each file to ``<root>/<source>/<date>/<stored_as>`` on the executors.

    Uses a Python task because Spark's writers cannot set file names or write raw bytes. Writes
    are lazy and run when the result is evaluated. The result replaces ``content`` with the
    ``size_bytes`` and ``sha256`` of the written data. Files are staged in ``<root>/<staging_dir>``
    and renamed into place, so a failed or retried task leaves no partial file in a date directory.
    """
    root_uri, metadata_df = to_arrow_uri(root_uri), files_df.drop("content")

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pyarrow.fs.FileSystem.from_uri(root_uri)
        task_dir = f"{root}/{staging_dir}/{uuid.uuid4().hex}"
        fs.create_dir(task_dir)
        temp_path = f"{task_dir}/draft"
        created_dirs = set()
        for batch in batches:
            digests = []
            for path, content in zip(batch["path"], batch["content"]):
                target_path = f"{root}/{path}"
                data = content.as_buffer()
                parent_dir = target_path.rpartition("/")[0]
                if parent_dir not in created_dirs:
                    fs.create_dir(parent_dir)
                    created_dirs.add(parent_dir)
                with fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(data)
                fs.move(temp_path, target_path)
                digests.append(hashlib.sha256(data).hexdigest())
            metadata_batch = batch.drop_columns(["path", "content"])
            yield metadata_batch.append_column("sha256", pa.array(digests, pa.string()))

    size = octet_length("content").cast("bigint").alias("size_bytes")
    path = concat_ws(
        "/",
        _validate_path_segment("source"),
        "_date",
        _validate_path_segment("stored_as"),
    ).alias("path")
    return files_df.select(
        *metadata_df.columns, size, path, col("content").cast("binary")
    ).mapInArrow(
        write_batches, f"{metadata_df.schema.toDDL()}, size_bytes bigint, sha256 string"
    )


def scan_files(dirs_df: DataFrame, root_uri: str) -> DataFrame:
    """Return the name (``stored_as``), ``size_bytes`` and ``sha256`` of each stored file.

    ``dirs_df`` identifies the directories to scan by ``source`` and ``_date``. Spark's binary file
    source is not used because it skips empty files and names with a leading underscore. Executors
    list the directories, then the files are repartitioned and read in chunks, so neither a large
    directory nor a large file overloads a task.
    """
    root_uri = to_arrow_uri(root_uri)

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pyarrow.fs.FileSystem.from_uri(root_uri)
        for directory in (row for batch in batches for row in batch.to_pylist()):
            path = f"{root}/{directory['source']}/{directory['_date']}"
            entries = fs.get_file_info(
                pyarrow.fs.FileSelector(path, allow_not_found=True)
            )
            if files := [
                {**directory, "stored_as": e.base_name} for e in entries if e.is_file
            ]:
                yield pa.RecordBatch.from_pylist(files)

    def add_size_and_checksum(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fs, root = pyarrow.fs.FileSystem.from_uri(root_uri)
        for batch in batches:
            files = batch.to_pylist()
            for file in files:
                path = f"{root}/{file['source']}/{file['_date']}/{file['stored_as']}"
                with fs.open_input_file(path) as stream:
                    digest = hashlib.file_digest(stream, "sha256").hexdigest()
                    file.update(size_bytes=stream.size(), sha256=digest)
            yield pa.RecordBatch.from_pylist(files)

    num_tasks = get_task_count(dirs_df.sparkSession)
    listing_schema = "source string, _date date, stored_as string"
    return (
        dirs_df.select("source", "_date")
        .repartition(num_tasks, "source", "_date")
        .mapInArrow(list_files, listing_schema)
        .repartition(num_tasks, "source", "_date", "stored_as")
        .mapInArrow(
            add_size_and_checksum, f"{listing_schema}, size_bytes bigint, sha256 string"
        )
    )


def _validate_path_segment(column: str) -> Column:
    """Return the column's value, raising on invalid path segments to prevent path traversal."""
    value = col(column)
    error_message = format_string(
        f"{column} '%s' is not usable as one path segment", value
    )
    is_valid = ~value.contains("/") & ~value.isin("", ".", "..")
    return when(is_valid, value).otherwise(raise_error(error_message))
