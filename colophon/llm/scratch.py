"""Materialize intermediate tables in shared storage so that they survive executor loss."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from colophon.sources.files import remove_folder
from colophon.sources.workspace import Workspace

# Small row groups keep a writer's buffers small, and let a large file be read by several tasks.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 16 << 20,
}


class ScratchStore:
    """Intermediate tables in a new scratch directory. Storing a DataFrame evaluates it once and truncates lineage."""

    def __init__(self, spark: SparkSession):
        self.folder = Workspace(spark).folder("scratch")
        self._tables = 0

    def store(self, df: DataFrame) -> DataFrame:
        self._tables += 1
        path = f"{self.folder}/{self._tables}"
        df.write.options(**_WRITE_OPTIONS).parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def store_and_sum(
        self, df: DataFrame, sum_col: Column | None = None
    ) -> tuple[DataFrame, int]:
        """Materialize ``df`` and sum ``sum_col`` in the same pass, or count the rows if it is omitted."""
        observation = Observation()
        total = F.count("*") if sum_col is None else F.sum(sum_col)
        stored = self.store(df.observe(observation, total.alias("total")))
        return stored, observation.get["total"] or 0


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[ScratchStore]:
    """Yield a scratch store that is deleted on exit. DataFrames used after the block must not depend on it."""
    scratch = ScratchStore(spark)
    try:
        yield scratch
    finally:
        remove_folder(spark, scratch.folder)


def get_partition_count(
    spark: SparkSession, total_size: int, partition_size: int
) -> int:
    """Return a partition count that caps partitions at roughly ``partition_size`` and leaves no core idle."""
    return max(
        math.ceil(total_size / partition_size), spark.sparkContext.defaultParallelism
    )
