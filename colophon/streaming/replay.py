"""Backfill a streaming job from stored data."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from colophon.session import temporary_defaults


def replay(
    df: DataFrame,
    arrival_order: Column,
    landing_dir: str,
    job: Callable[[DataFrame], DataStreamWriter],
    num_batches: int = 3,
) -> None:
    """Feed rows to a job through the new directory ``landing_dir``, batched by ranges of the integer ``arrival_order``.

    After each batch is written, the job resumes from its checkpoint, processes the available data and stops,
    exactly as in a scheduled run.
    """
    spark = df.sparkSession
    min_arrival, max_arrival = df.agg(
        F.min(arrival_order), F.max(arrival_order)
    ).first()
    min_arrival, span = (
        (0, 0) if min_arrival is None else (min_arrival, max_arrival - min_arrival)
    )
    writer = None
    for batch_index in range(num_batches):
        start, end = (
            min_arrival + span * boundary // num_batches
            for boundary in (batch_index, batch_index + 1)
        )
        is_after_start = arrival_order > start if batch_index else F.lit(True)
        df.filter(is_after_start & (arrival_order <= end)).write.mode("append").parquet(
            landing_dir
        )
        writer = writer or job(spark.readStream.schema(df.schema).parquet(landing_dir))
        # Every state store partition commits files on every batch, so use no more partitions than cores.
        with temporary_defaults(
            spark,
            {"spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism},
        ):
            writer.trigger(availableNow=True).start().awaitTermination()
