"""Compute exact row numbers within groups of any size, without sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from colophon.llm.scratch import ScratchStore, get_partition_count

_ROWS_PER_RANGE = 1_000_000


def with_group_positions(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    scratch: ScratchStore,
) -> DataFrame:
    """Add each row's zero-based ``position`` in its group and the group's ``size``. ``group_col`` must be non-null.

    Rows are range-partitioned and numbered within each partition, so the window only processes one count
    per partition and group. Ties get consecutive positions in arbitrary order and may span partitions.
    """
    df, row_count = scratch.store_and_sum(
        df.withColumn("serial", F.monotonically_increasing_id())
    )
    sort_keys = [group_col, *order_by, "serial"]
    partitioned = df.repartitionByRange(
        get_partition_count(df.sparkSession, row_count, _ROWS_PER_RANGE), *sort_keys
    )
    id_columns = {
        "range": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    # Materialize, because recomputing would sample different range boundaries.
    numbered = scratch.store(
        partitioned.sortWithinPartitions(*sort_keys).withColumns(id_columns)
    )

    range_stats = numbered.groupBy(group_col, "range").agg(
        F.count("*").alias("rows"), F.max("serial").alias("last")
    )
    group_window = Window.partitionBy(group_col)
    offset = F.sum("rows").over(group_window.orderBy("range")) - F.col("last") - 1
    offsets = range_stats.select(
        group_col,
        "range",
        offset.alias("shift"),
        F.sum("rows").over(group_window).alias("size"),
    )
    ranked = numbered.join(offsets, [group_col, "range"]).withColumn(
        "position", F.col("serial") + F.col("shift")
    )
    return ranked.drop("range", "serial", "shift")
