"""Salted joins for skewed keys.

Adaptive query execution splits a skewed partition only if both sides were shuffled for that specific
join, which is not the case when one side comes from an aggregation on the join key. This module
detects and salts hot keys instead. Salting only affects partitioning, never the join result.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys with fewer rows than this are not worth salting.
MIN_HOT_ROWS = 500
MAX_BROADCAST_BYTES = 64 << 20
# Keys ranked beyond this limit cannot account for a large share of the rows.
_MAX_HOT_KEYS = 2_000
_PROBES_PER_HOT_KEY = 15
_ROW_OVERHEAD_BYTES = 64


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the skewed values of ``keys``, grouped by the number of salt buckets each needs."""

    keys: tuple[str, ...]
    hashes_by_tasks: dict[int, list[int]] = field(default_factory=dict)

    def spread(self, rows: DataFrame, salt_col: str) -> DataFrame:
        """Add a salt column that distributes each hot key's rows across its salt buckets."""
        # The salt depends only on the row's values and partition ID, so it is stable across task retries.
        return rows.withColumn(
            salt_col,
            F.pmod(F.hash(F.spark_partition_id(), *rows.columns), self._tasks()),
        )

    def copy(self, rows: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each hot key's rows once for every salt value that ``spread`` can assign."""
        return rows.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), self._tasks() - 1))
        )

    def _tasks(self) -> Column:
        cases = (
            f"IF(xxhash64({', '.join(self.keys)}) IN ({', '.join(f'{key_hash}L' for key_hash in hashes)}), {num_buckets}, NULL)"
            for num_buckets, hashes in self.hashes_by_tasks.items()
        )
        return F.expr(f"coalesce({', '.join([*cases, '1'])})")


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> HotKeys:
    """Estimate from a sample which keys have more rows than an average shuffle partition.

    Pass ``row_count``, if known, to skip the scan when there are too few rows for any key to be hot.
    """
    hot = HotKeys(tuple(keys))
    if row_count is not None and row_count <= MIN_HOT_ROWS:
        return hot
    fraction = min(1.0, _PROBES_PER_HOT_KEY / MIN_HOT_ROWS)
    sampled_keys = rows.select(F.xxhash64(*keys).alias("key")).sample(fraction, seed=0)
    frequent_keys = (
        sampled_keys.rollup("key")
        .count()
        .filter(F.col("count") > MIN_HOT_ROWS * fraction)
    )
    counts = dict(frequent_keys.orderBy(F.desc("count"), "key").take(_MAX_HOT_KEYS))
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    skew_threshold = max(counts.pop(None, 0) / num_partitions, MIN_HOT_ROWS * fraction)
    for key_hash, count in counts.items():
        if count > skew_threshold:
            # Use several salt buckets per partition's worth of rows, since buckets can hash to the same partition.
            hot.hashes_by_tasks.setdefault(
                4 << math.ceil(math.log2(count / skew_threshold)), []
            ).append(key_hash)
    return hot


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join possibly skewed ``rows`` to a lookup ``table`` with few rows per key, salting hot keys.

    Supports inner and left (outer, semi, anti) joins. Unless ``hot`` is provided, hot key detection
    scans ``rows`` an extra time, so it should be materialized.
    """
    hot = hot or find_hot_keys(rows, keys)
    if not hot.hashes_by_tasks:
        return rows.join(table, list(keys), how)
    _check_key_types(rows, table, keys)
    return (
        hot.spread(rows, "_salt")
        .join(hot.copy(table, "_salt"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def join_many(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join two materialized DataFrames, salting hot keys on either or both sides."""
    hot_left = find_hot_keys(left, keys)
    hot_right = find_hot_keys(right, keys)
    if not hot_right.hashes_by_tasks:
        return lookup(left, right, keys, hot=hot_left)
    _check_key_types(left, right, keys)
    salt_col = "_right_salt"
    return lookup(
        hot_right.copy(left, salt_col),
        hot_right.spread(right, salt_col),
        [*keys, salt_col],
        hot=hot_left,
    ).drop(salt_col)


def hint_shuffle_join(rows: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that neither side is broadcast through the driver.

    Spark estimates exploded rows at their pre-explode size and stored rows at their compressed file
    size, so it may otherwise broadcast a table many times larger than its estimate.
    """
    return rows.hint("merge")


def split_by_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into (matched, unmatched) against the materialized ``keys`` DataFrame.

    Measures the size of ``keys`` and broadcasts it if small enough, which avoids a shuffle.
    """
    size_bytes = F.sum(F.octet_length(F.to_json(F.struct("*"))) + _ROW_OVERHEAD_BYTES)
    if (keys.agg(size_bytes).first()[0] or 0) <= MAX_BROADCAST_BYTES:
        table = F.broadcast(keys)
        hot = HotKeys(tuple(keys.columns))
    else:
        table = keys.distinct()
        hot = find_hot_keys(rows, keys.columns)
    return lookup(rows, table, hot.keys, "left_semi", hot), lookup(
        rows, table, hot.keys, "left_anti", hot
    )


def _check_key_types(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> None:
    # Equal values of different types hash differently, so a hot key would be salted on only one side.
    for key in keys:
        if (
            left.schema[key].dataType.simpleString()
            != right.schema[key].dataType.simpleString()
        ):
            raise TypeError(f"The join key {key} must have the same type on both sides")
