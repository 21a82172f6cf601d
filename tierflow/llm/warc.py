"""Read and write Zstandard-compressed WARC files. Tasks stream them, so they can be any size.

The directory must be on storage that Arrow can open from every executor: a shared mount, HDFS, S3,
GCS or Azure.
"""

import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tierflow.llm.skew import join_lookup, with_row_id
from tierflow.llm.warc_format import (
    ArchiveError,
    build_dictionary_frame,
    format_record,
    read_records,
)
from tierflow.session import materialize
from tierflow.sources.filesystem import FileSystem, to_arrow_uri

# WARC 1.1 profile for a revisit record whose payload is identical to an earlier record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
DICTIONARY_BYTES = 64 << 10
# An archive's compression dictionary is trained on its first records, up to this size.
TRAINING_BYTES = 2 << 20
_BATCH_BYTES = 4 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def read_archives(
    spark: SparkSession,
    input_dir: str,
    strict: bool = True,
    max_record_bytes: int = 1 << 30,
) -> DataFrame:
    """Recursively read the ``.warc.zst`` files in a directory, returning one row per record.

    Columns: ``file``, the frame's ``offset`` and ``length``, ``headers`` keyed by lowercase name,
    ``payload`` (the block without HTTP headers), ``error``, ``record_type``, ``record_id`` and
    ``url``. Checksums, required headers, lengths and digests are validated. Invalid data or a
    record larger than ``max_record_bytes`` fails the job if ``strict``, and otherwise produces a
    row with ``error`` set.
    """

    def decode_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for uri in (uri for batch in batches for uri in batch.column(0).to_pylist()):
            filesystem, path = fs.FileSystem.from_uri(
                quote(uri, safe=string.punctuation)
            )
            with filesystem.open_input_stream(
                path, compression=None, buffer_size=1 << 20
            ) as stream:
                for record in read_records(stream, max_record_bytes):
                    if record.error and strict:
                        raise ArchiveError(
                            f"{uri}, byte {record.offset}: {record.error}"
                        )
                    rows.append({"file": uri, **record._asdict()})
                    buffered_bytes += len(record.payload or b"") + 1024
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    reader = spark.read.options(pathGlobFilter="*.warc.zst", recursiveFileLookup=True)
    file_uri = regexp_replace("_metadata.file_path", "^s3a:", "s3:").alias("uri")
    files_df = reader.format("binaryFile").load(input_dir).select(file_uri)
    header_cols = {
        "record_type": "warc-type",
        "record_id": "warc-record-id",
        "url": "warc-target-uri",
    }
    records_df = files_df.mapInArrow(decode_archives, from_arrow_schema(_RECORD_SCHEMA))
    return records_df.withColumns(
        {name: col("headers")[header] for name, header in header_cols.items()}
    )


def build_page_index(records_df: DataFrame) -> DataFrame:
    """Index responses and revisits with their full payload's size, SHA-256 and source page.

    Columns: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``.
    For a revisit, the size, digest and source page are derived from the response it references, or
    are null if that response is missing.
    """
    headers = col("headers")
    page_id = headers["warc-page-id"].try_cast("long").alias("page_id")
    payload_bytes = octet_length("payload").cast("long").alias("payload_bytes")
    captures_df = with_row_id(
        records_df.where(col("record_type").isin("response", "revisit")).select(
            "record_type",
            "record_id",
            headers["warc-refers-to"].alias("named"),
            struct(
                page_id, payload_bytes, sha2("payload", 256).alias("payload_digest")
            ).alias("own"),
        )
    )
    responses_df = captures_df.where("record_type = 'response'")
    revisits_df = captures_df.where("record_type = 'revisit'")
    originals_df = (
        responses_df.select(col("record_id").alias("named"), "own")
        .join(revisits_df.select("named").distinct(), "named")
        .groupBy("named")
        .agg(F.min("own").alias("original"))
    )
    revisits_df = join_lookup(revisits_df, originals_df, ["named"], spread_by="row")
    payload_metadata = when(col("record_type") == "response", col("own")).otherwise(
        col("original")
    )
    return responses_df.unionByName(revisits_df, allowMissingColumns=True).select(
        "own.page_id",
        *(
            payload_metadata[name].alias(name)
            for name in ("payload_bytes", "payload_digest")
        ),
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write one record per page to an empty directory; return each ``file`` and its ``records`` count.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the smallest ID stores the payload and larger IDs become
    revisit records. Duplicates of the smallest ID and rows with a null ID are written as responses.
    A null or empty URL is written as ``about:blank``. Each file is renamed into place only once
    complete, so task retries do not create duplicates.
    """
    filesystem = FileSystem(pages_df.sparkSession, output_dir)
    if filesystem.children(output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    filesystem.make_folder(output_dir)
    output_uri = to_arrow_uri(filesystem.uri(output_dir))
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    payload = coalesce(col(html_col).cast("binary"), lit(b""))
    payloads_df = pages_df.select(
        col(id_col).cast("long").alias("id"),
        col(url_col).cast("binary").alias("url"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    duplicates_df = (
        payloads_df.where(octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
        .where("first_id < last_id")
    )
    payloads_df = join_lookup(
        payloads_df, duplicates_df.drop("last_id"), ["digest"], spread_by="id"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_struct_array())
        records = (_format_page_record(row.as_py(), warc_date) for row in rows)
        file_name = f"part-{TaskContext.get().partitionId():06d}.warc.zst"
        if record_count := _write_archive(output_uri, file_name, records):
            yield pa.record_batch(
                {"file": [f"{output_uri}/{file_name}"], "records": [record_count]}
            )

    return materialize(
        payloads_df.mapInArrow(write_partition, "file string, records long")
    )


def _format_page_record(page: dict, warc_date: str) -> bytes:
    def build_record_id(page_id: int | None) -> str:
        name = f"{page_id}:{page['digest']}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, name).urn}>"

    is_revisit = (
        None not in (page["id"], page["first_id"]) and page["id"] > page["first_id"]
    )
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(page['payload'])}\r\n\r\n"
    )
    warc_headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page["id"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Page-ID": page["id"],
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": build_record_id(page["first_id"]) if is_revisit else None,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    return format_record(
        warc_headers, http_headers.encode() + (b"" if is_revisit else page["payload"])
    )


def _write_archive(output_uri: str, file_name: str, records: Iterable[bytes]) -> int:
    buffered_records, buffered_bytes = [], 0
    for record in records:
        buffered_records.append(record)
        if (buffered_bytes := buffered_bytes + len(record)) >= TRAINING_BYTES:
            break
    if not buffered_records:
        return 0
    try:
        samples = [record[:TRAINING_BYTES] for record in buffered_records]
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:
        dictionary = None  # Too few records to train on; the format makes the dictionary optional.
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)

    filesystem, output_dir = fs.FileSystem.from_uri(output_uri)
    temp_path = f"{output_dir}/.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        if dictionary:
            stream.write(build_dictionary_frame(dictionary.as_bytes()))
        for record_count, record in enumerate(
            chain(buffered_records, records), start=1
        ):
            stream.write(compressor.compress(record))
    filesystem.move(temp_path, f"{output_dir}/{file_name}")
    return record_count
