"""Micro-batch processing utilities for exactly-once writes."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, explode, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tierflow.lake import Lake
from tierflow.session import cached
from tierflow.sources.table import Log, Partition, Table

# By default, file streams skip files over a week older than the newest, such as restored files.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "1000000d"}


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. When replayed after a restart, it has the same rows and name."""

    rows: DataFrame
    name: str

    def append_once(self, log: Log, df: DataFrame) -> None:
        """Append rows derived from this batch, unless the log already has them."""
        log.append(df, self.name)


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup="true", **UNLIMITED_FILE_AGE_OPTIONS
    )
    return reader.parquet(path)


def track_days_by_key(stream_df: DataFrame, key: Column, day: Column) -> DataFrame:
    """Add rows to each batch listing every ``day`` seen so far for the batch's keys.

    The state store holds a hash and a few dates per key. Use ``rows_and_days`` to split a batch.
    """
    grouped = stream_df.filter(key.isNotNull()).groupBy(xxhash64(key))
    days_df = grouped.agg(collect_set(day).alias("_days")).select("_days")
    return stream_df.unionByName(days_df, allowMissingColumns=True)


@contextmanager
def rows_and_days(batch: MicroBatch) -> Iterator[tuple[DataFrame, set[Partition]]]:
    """Split a ``track_days_by_key`` batch into its data rows and their keys' date partitions."""
    with cached(batch.rows) as batch_df:
        days_df = batch_df.select(explode("_days").alias("day")).distinct()
        partitions = {
            tuple(row) for row in days_df.select(col("day").cast("string")).collect()
        }
        yield batch_df.filter("_days IS NULL").drop("_days"), partitions


def for_each_batch(
    stream_df: DataFrame,
    handler: Callable[[MicroBatch], None],
    checkpoint_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls ``handler`` on each micro-batch.

    Without a ``trigger_interval``, the query stops after processing the available data. A batch
    contains the new rows, or the updated groups if the stream aggregates.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is tied to the checkpoint, so a fresh checkpoint counts as a new writer.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        writer_id = query_id or uuid.uuid5(uuid.NAMESPACE_URL, checkpoint_path)
        handler(MicroBatch(batch_df, f"batch-{batch_id}-of-{writer_id}"))

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", checkpoint_path).start()


class LiveTable(ABC):
    """A table at ``gold/<name>``, maintained by a stream with its own checkpoint and state.

    ``partition_by`` and ``table_options`` are passed to ``Table``.
    """

    def __init__(
        self,
        lake: Lake,
        name: str,
        partition_by: Sequence[str] = (),
        **table_options: Any,
    ):
        self.lake = lake
        self.table = Table(
            lake.spark, lake.path("gold", name), partition_by, **table_options
        )
        self._home = lake.path("gold", "_streams", name)

    @abstractmethod
    def apply(self, batch: MicroBatch) -> None:
        """Process one micro-batch. Must be idempotent, even after a partial failure."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint."""
        return for_each_batch(
            stream_df, self.apply, f"{self._home}/checkpoint", trigger_interval
        )

    def read(self) -> DataFrame:
        """Read the table as of the last completed batch, excluding internal columns."""
        return self.table.read()

    def _state(self, name: str, partition_by: Sequence[str] = ()) -> Table:
        return Table(self.lake.spark, f"{self._home}/{name}", partition_by)
