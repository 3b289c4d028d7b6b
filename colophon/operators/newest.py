"""Deduplicate versioned rows to the latest record per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_records(
    df: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the latest record for each key, ordered by ``version_cols`` with nulls lowest.

    Uses an aggregation rather than a window: map-side partial aggregation leaves one row per key in
    each task, so keys with many versions do not cause skew. If set, ``count_as`` names an extra
    column holding the version count.
    """
    value_cols = [name for name in df.columns if name not in keys]
    count_cols = [count_as] if count_as else []
    latest_records = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*version_cols)).alias("_newest"),
        *(F.count("*").alias(name) for name in count_cols),
    )
    return latest_records.select(*keys, "_newest.*", *count_cols)
