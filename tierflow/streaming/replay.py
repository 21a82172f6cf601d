"""Replay a stored table through a streaming job, for example to backfill the job's tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, floor, least, lit
from pyspark.sql.streaming import StreamingQuery

from tierflow.session import create_temp_dir
from tierflow.sources.filesystem import FileSystem
from tierflow.streaming.batches import read_parquet_stream

DEFAULT_NUM_DELIVERIES = 3


def with_delivery(
    df: DataFrame, order: str, num_deliveries: int = DEFAULT_NUM_DELIVERIES
) -> DataFrame:
    """Add a zero-based ``delivery`` column by splitting ``order`` into equal-width buckets.

    ``order`` is a numeric or timestamp SQL expression.
    """
    order_value = expr(order).cast("double")
    min_value, max_value = df.agg(F.min(order_value), F.max(order_value)).first()
    if min_value == max_value:
        return df.withColumn("delivery", lit(0))
    bucket = floor((order_value - min_value) / (max_value - min_value) * num_deliveries)
    return df.withColumn("delivery", least(bucket, lit(num_deliveries - 1)))


def replay(
    df: DataFrame,
    order: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> None:
    """Replay all rows, unchanged, through the streaming query created by ``start_query``.

    The query stops after each delivery and resumes from its checkpoint for the next, as it
    does when run by a scheduler.
    """
    spark = df.sparkSession
    temp_dir = create_temp_dir(spark)
    fs = FileSystem(spark, temp_dir)
    staging_dir = f"{temp_dir}/waiting"
    input_dir = f"{temp_dir}/inbox"
    with_delivery(df, order, num_deliveries).write.partitionBy("delivery").parquet(
        staging_dir
    )
    delivery_ids = [
        i for i in range(num_deliveries) if fs.exists(f"{staging_dir}/delivery={i}")
    ]
    if not delivery_ids:
        # An empty delivery still lets the job create its tables.
        delivery_ids = [0]
        df.write.parquet(f"{staging_dir}/delivery=0")
    for delivery_id in delivery_ids:
        fs.move(f"{staging_dir}/delivery={delivery_id}", f"{input_dir}/{delivery_id}")
        start_query(read_parquet_stream(spark, input_dir, df.schema)).awaitTermination()
