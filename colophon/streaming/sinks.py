"""Table sinks for idempotent micro-batch writes.

After a restart, Spark retries the unfinished batch with the same ID. Every partition therefore records
the ``batch_id`` that wrote it, and no partition is dropped until its replacement is fully written.
"""

from collections import Counter
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter

from colophon.functions.expressions import quote_identifier, quote_literal
from colophon.operators.newest import get_latest_records
from colophon.sources.tables import ensure_view, sibling_table_name

COMPACT_AFTER_BATCHES = 32


def foreach_batch_writer(
    stream_df: DataFrame, checkpoint: str, write_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that passes the new or changed rows of each micro-batch to ``write_batch``."""
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )


class BatchTable:
    """A Parquet table partitioned by an optional column and then by ``batch_id``. Created if missing."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        schema: StructType,
        partition: str | None = None,
    ):
        self._spark = spark
        self._name = name
        self._partition = partition
        partition_columns = ", ".join(filter(None, (partition, "batch_id")))
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({schema.toNullable().toDDL()}, batch_id BIGINT) USING parquet "
            f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({partition_columns})"
        )
        self._columns = self.read().columns

    def read(self) -> DataFrame:
        """Refresh the table and return its current rows without ``batch_id``."""
        self._spark.catalog.refreshTable(self._name)
        return self._spark.table(self._name).drop("batch_id")

    def append(self, rows: DataFrame, batch_id: int, replace: bool = True) -> None:
        """Append a batch's rows, by default overwriting the output of an earlier attempt at the same batch."""
        rows.select(*self._columns, F.lit(batch_id).cast("long")).write.insertInto(
            self._name, overwrite=replace
        )
        self._spark.catalog.refreshTable(self._name)

    def rewrite(
        self,
        partitions: Collection,
        batch_id: int,
        merge: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the given partitions by applying ``merge`` to their existing rows. Other partitions are not read.

        Partitions already completed by an earlier attempt at this batch are skipped.
        """
        partitions = set(map(str, partitions))
        versions = [
            (value, version)
            for value, version in self._versions()
            if value in partitions
        ]
        pending = sorted(
            partitions - {value for value, version in versions if version == batch_id}
        )
        if pending:
            is_pending = F.col(self._partition).cast("string").isin(pending)
            self.append(
                merge(self.read().filter(is_pending)).filter(is_pending), batch_id
            )
        self._drop(
            [(value, version) for value, version in versions if version != batch_id]
        )

    def append_and_compact(
        self, rows: DataFrame, batch_id: int, compact_after: int = COMPACT_AFTER_BATCHES
    ) -> None:
        """Append a batch's rows and compact every partition that holds at least ``compact_after`` earlier batches.

        A retried batch appends its rows again, so readers of the table must deduplicate.
        """
        previous_versions = [
            (value, version)
            for value, version in self._versions()
            if version != batch_id
        ]
        partitions_to_compact = [
            value
            for value, count in Counter(value for value, _ in previous_versions).items()
            if count >= compact_after
        ]
        compacted_df = (
            self.read()
            .filter(F.col(self._partition).cast("string").isin(partitions_to_compact))
            .distinct()
        )
        self.append(
            rows.unionByName(compacted_df).hint("rebalance", self._partition),
            batch_id,
            replace=False,
        )
        self._drop(
            [
                (value, version)
                for value, version in previous_versions
                if value in partitions_to_compact
            ]
        )

    def _drop(self, versions: list[tuple[str, int]]) -> None:
        specs = [
            f"PARTITION ({self._partition} = {quote_literal(value)}, batch_id = {batch_id})"
            for value, batch_id in versions
        ]
        if specs:
            self._spark.sql(f"ALTER TABLE {self._name} DROP {', '.join(specs)}")

    def _versions(self) -> list[tuple[str, int]]:
        """Return the value and ``batch_id`` of every partition in the catalog."""
        specs = (
            row[0].partition("=")[2]
            for row in self._spark.sql(f"SHOW PARTITIONS {self._name}").collect()
        )
        return [
            (value, int(version))
            for value, version in (spec.split("/batch_id=") for spec in specs)
        ]


class KeyedTable:
    """A merge-on-read view of the latest ``version`` of each ``key`` in the table ``<name>_log``.

    Each batch only appends its own rows. Duplicates from a retried batch are harmless because the view selects
    one row per key. Once the log holds ``compact_after`` batches, the next compacts it to the latest row per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        schema: StructType,
        key: str,
        version: Sequence[str],
        compact_after: int = COMPACT_AFTER_BATCHES,
    ):
        self._spark = spark
        self._log_name = sibling_table_name(name, "_log")
        self._log = BatchTable(spark, self._log_name, schema)
        self._key = key
        self._version = version
        self._compact_after = compact_after
        value_columns = ", ".join(
            quote_identifier(column) for column in schema.names if column != key
        )
        select_latest_sql = f"SELECT {key}, max_by(struct({value_columns}), struct({', '.join(version)})) AS newest"
        ensure_view(
            spark,
            name,
            f"SELECT {key}, newest.* FROM ({select_latest_sql} FROM {self._log_name} GROUP BY {key})",
        )

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch's latest row per key and periodically compact the log."""
        partitions = [
            row[0]
            for row in self._spark.sql(f"SHOW PARTITIONS {self._log_name}").collect()
        ]
        previous_specs = [
            f"PARTITION ({partition})"
            for partition in partitions
            if partition != f"batch_id={batch_id}"
        ]
        should_compact = len(previous_specs) >= self._compact_after
        rows = rows.unionByName(self._log.read()) if should_compact else rows
        self._log.append(
            get_latest_records(rows, [self._key], self._version),
            batch_id,
            replace=False,
        )
        if should_compact:
            self._spark.sql(
                f"ALTER TABLE {self._log_name} DROP {', '.join(previous_specs)}"
            )
