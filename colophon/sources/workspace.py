"""Fault-tolerant storage for intermediate results, so that they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from colophon.sources.files import remove_folder

_SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, from ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(_SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {_SHARED_DIR_CONFIG_KEY} to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="colophon-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory, truncating its lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with(rows: DataFrame, metric: Column) -> tuple[DataFrame, object]:
    """Materialize the DataFrame and compute an aggregate metric in the same pass."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, metric.alias("metric")))
    return materialized_df, observation.get["metric"]


def store_as_table(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the DataFrame as Parquet and return it with its row count.

    A checkpoint inherits its plan's size estimate, and iterative self-joins multiply that estimate
    until planning takes longer than execution. Parquet files give the planner an actual size.
    """
    observation = Observation()
    path = Workspace(rows.sparkSession).folder("rows")
    return (
        stage_as_parquet(rows.observe(observation, F.count("*").alias("rows")), path),
        observation.get["rows"],
    )


@contextmanager
def temporary_dir(spark: SparkSession) -> Iterator[str]:
    """Yield a unique path in the shared directory. It is deleted on exit, so returned results must not read from it."""
    path = f"{get_shared_dir(spark)}/colophon_{uuid.uuid4().hex}"
    try:
        yield path
    finally:
        remove_folder(spark, path)


def stage_as_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write the DataFrame to a new Parquet directory and read it back, enabling column pruning downstream."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame on executor disks while several outputs are written from it.

    Lineage is preserved, so a lost executor's partitions are recomputed. The data is unpersisted on exit.
    """
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()


class Workspace:
    """A unique directory and database under the shared directory, for the files and tables of one run."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._name = f"colophon_{uuid.uuid4().hex}"
        self._root = f"{get_shared_dir(spark)}/{self._name}"

    def folder(self, name: str) -> str:
        """Return the path of a directory in this workspace."""
        return f"{self._root}/{name}"

    def table(self, name: str) -> str:
        """Return the qualified name of a table in this workspace, creating the database if needed."""
        self._spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self._name} LOCATION ?",
            [self.folder("tables")],
        )
        return f"{self._name}.{name}"
