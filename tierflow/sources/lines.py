"""Read files of any size from date partitions as lines.

Spark's text source splits large files across tasks, but takes milliseconds to open each file,
which dominates runtime when a source sends thousands of small files. Small files are read whole
with the ``binaryFile`` source instead. Both readers produce the same lines from the same bytes.

Each row has the text in ``line``, a unique ``_id``, the partition's ``_date`` and a ``file_name``.
Lines within a file are ordered by ``split_start``, then ``_id``; ``is_first`` flags the first line.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    left,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode,
    replace,
    split,
    substr,
    substring,
    substring_index,
    url_decode,
    when,
)

from tierflow.session import clone_session, create_small_df, get_task_count

# Files of up to this size are read whole.
SMALL_FILE_BYTES = 2**20
# Matches part files from Spark's text writer. In bronze, these contain NDJSON.
TEXT_PART_GLOB = "part-*-????????-????-????-????-????????????.c???.txt"

_LINES_SCHEMA = """line string, _id bigint, _date date, file_name string, split_start bigint,
    is_first boolean"""
_MIN_SPLIT_BYTES = 2**22
_BYTE_ORDER_MARK = b"\xef\xbb\xbf"
# Line IDs for large files start at this offset, above all IDs for small files.
_FIRST_SPLIT_ID = 2**61
# monotonically_increasing_id() starts each partition at a multiple of this value.
_IDS_PER_PARTITION = 2**33


def read_day_folders(
    spark: SparkSession, root: str, days: Sequence[date], file_format: str
) -> DataFrame:
    """Read lines from files of one format in the ``<root>/<day>`` directories, which must exist."""
    if not days:
        return create_small_df(spark, [], _LINES_SCHEMA)
    options = reader_options([file_format])
    is_large = col("_metadata.file_size") > SMALL_FILE_BYTES
    files = spark.read.load([f"{root}/{day}" for day in days], "binaryFile", **options)
    small_file_lines = _extract_whole_file_lines(files.filter(~is_large))

    large_files = (
        files.filter(is_large).select(_day(), "length").coalesce(get_task_count(spark))
    )
    if not (bytes_by_day := dict(large_files.groupBy("_date").sum("length").collect())):
        return small_file_lines
    reader = create_split_session(
        spark, sum(bytes_by_day.values()) // get_task_count(spark) + 1
    ).read
    text_df = reader.load(
        [f"{root}/{day}" for day in sorted(bytes_by_day)], "text", **options
    )
    return small_file_lines.union(extract_split_lines(text_df.filter(is_large)))


def reader_options(file_formats: Sequence[str]) -> dict[str, str]:
    """Return reader options that filter files by format and split lines on LF only."""
    globs = [f"*.{fmt}" for fmt in file_formats] + [TEXT_PART_GLOB] * (
        "ndjson" in file_formats
    )
    return {"lineSep": "\n", "pathGlobFilter": "{" + ",".join(globs) + "}"}


def create_split_session(
    spark: SparkSession,
    split_bytes: int = 2**25,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Create a session that reads each file split (up to ``split_bytes``) as its own partition."""
    split_settings = {
        "spark.sql.files.openCostInBytes": str(max(split_bytes, _MIN_SPLIT_BYTES)),
        "spark.sql.files.minPartitionNum": str(2**31 - 1),
        "spark.sql.files.maxPartitionNum": str(2**31 - 1),
    }
    return clone_session(spark, {**split_settings, **(settings or {})})


def extract_split_lines(text_df: DataFrame) -> DataFrame:
    """Extract lines and their file metadata from a text scan.

    The scan must use ``create_split_session`` so that each file's first line starts a partition.
    """
    lines = text_df.select(
        _strip_carriage_return(make_valid_utf8("value")),
        (monotonically_increasing_id() + _FIRST_SPLIT_ID).alias("_id"),
        _day(),
        _file_name(),
        col("_metadata.file_block_start").alias("split_start"),
    )
    is_first = (col("split_start") == 0) & (col("_id") % _IDS_PER_PARTITION == 0)
    return lines.withColumn("is_first", is_first)


def _extract_whole_file_lines(files: DataFrame) -> DataFrame:
    # Match the text source: strip one leading byte order mark (BOM) and keep any others.
    content = col("content")
    bom_len = len(_BYTE_ORDER_MARK)
    has_bom = substring(content, 1, bom_len) == lit(_BYTE_ORDER_MARK)
    text = (
        when(has_bom, substr(content, lit(bom_len + 1)))
        .otherwise(content)
        .cast("string")
    )
    return (
        files.select(_day(), _file_name(), make_valid_utf8(text).alias("text"))
        .coalesce(get_task_count(files.sparkSession))
        .select(
            "_date",
            "file_name",
            posexplode(split("text", "\n")).alias("position", "line"),
        )
        .select(
            _strip_carriage_return(col("line")),
            monotonically_increasing_id().alias("_id"),
            "_date",
            "file_name",
            lit(0).cast("bigint").alias("split_start"),
            (col("position") == 0).alias("is_first"),
        )
    )


def _day() -> Column:
    dir_name = substring_index(substring_index("_metadata.file_path", "/", -2), "/", 1)
    return dir_name.cast("date").alias("_date")


def _file_name() -> Column:
    # Names are URI-encoded with a literal "+", so escape it or url_decode turns it into a space.
    escaped = replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
    return url_decode(escaped).alias("file_name")


def _strip_carriage_return(line: Column) -> Column:
    stripped = left(line, length(line) - 1)
    return when(line.endswith("\r"), stripped).otherwise(line).alias("line")
