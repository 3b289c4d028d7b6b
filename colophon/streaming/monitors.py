"""Streaming jobs that monitor the registry's change feed, counting each message once.

To drop duplicates however late they arrive, the state store retains every ``update_id``; the recommended
session settings keep it on disk. If there is a known limit on how far out of ``received_at`` order first
deliveries can arrive, pass it as the watermark delay ``disorder`` (such as '1 day') to bound the state.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from colophon.functions.expressions import MICROS_PER_SECOND, floor_div, utc_date
from colophon.functions.text import doi_key
from colophon.operators.bursts import BURST_SCHEMA, BURST_GAP, deposit_bursts
from colophon.operators.joins import lookup, split_by_keys
from colophon.operators.newest import get_latest_records
from colophon.schemas import from_ddl
from colophon.sources.tables import sibling_table_name
from colophon.sources.workspace import cached, materialize_with
from colophon.streaming.sinks import (
    COMPACT_AFTER_BATCHES,
    BatchTable,
    foreach_batch_writer,
)

# An update is late if it is received more than this long after its event time.
LATE_AFTER = timedelta(hours=48)


def count_daily_updates(
    updates: DataFrame, table: str, checkpoint: str, disorder: str | None = None
) -> DataStreamWriter:
    """Count updates per UTC event date and publisher.

    Late updates count toward their event date and are also reported in ``late_updates``.
    """
    keys = ["indexed_day", "member_id"]
    deduped_df = _deduplicate_updates(
        updates.filter("indexed_at IS NOT NULL"), disorder, "member_id", "indexed_at"
    )
    counts_df = (
        deduped_df.withColumn("indexed_day", utc_date(F.col("indexed_at")))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("updates"),
            F.count_if(_is_late()).alias("late_updates"),
            floor_div(F.max(_lag_micros()), MICROS_PER_SECOND).alias("max_lag_seconds"),
        )
    )
    counts_df = counts_df.withColumn("month", F.trunc("indexed_day", "month"))
    counts_sink = BatchTable(
        updates.sparkSession, table, counts_df.schema, partition="month"
    )

    def write_batch(changed_df: DataFrame, batch_id: int) -> None:
        with cached(changed_df):
            months = changed_df.agg(F.collect_set("month")).first()[0]
            # Counts increase monotonically, so the row with the highest count is the latest.
            counts_sink.rewrite(
                months,
                batch_id,
                lambda existing_df: get_latest_records(
                    existing_df.unionByName(changed_df), keys, ["updates"]
                ),
            )

    return foreach_batch_writer(counts_df, checkpoint, write_batch)


def detect_bursts(
    updates: DataFrame,
    table: str,
    checkpoint: str,
    disorder: str | None = None,
    compact_after: int = COMPACT_AFTER_BATCHES,
) -> DataStreamWriter:
    """Sessionize each publisher's on-time updates into bursts, including the burst that is still open.

    A session window would put all of a large publisher's updates in one task and not emit its last burst.
    Instead, updates are logged in ``<table>_log``, and each batch recomputes only the bursts it can affect
    for the publishers it contains. This also merges two bursts when an update bridges the gap between them.
    The log is partitioned by week and compacted, so a batch scans only as far back as those bursts extend.
    """
    spark = updates.sparkSession
    on_time_df = updates.filter(F.isnotnull("member_id") & ~_is_late())
    derived_columns = {
        "doi": doi_key(F.col("doi")),
        "micros": F.unix_micros("indexed_at"),
        "week": _week_start(F.col("indexed_at")),
    }
    deposits_df = (
        _deduplicate_updates(on_time_df, disorder, "member_id", "indexed_at", "doi")
        .drop("received_at")
        .withColumns(derived_columns)
    )
    log_sink = BatchTable(
        spark, sibling_table_name(table, "_log"), deposits_df.schema, partition="week"
    )
    bursts_sink = BatchTable(
        spark, table, from_ddl(f"{BURST_SCHEMA}, month date"), partition="month"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            log_sink.append_and_compact(batch_df, batch_id, compact_after)
            members_df = batch_df.groupBy("member_id").agg(
                F.min("micros").alias("earliest")
            )
            members_df, earliest = materialize_with(members_df, F.min("earliest"))
        if earliest is None:
            return

        def get_unaffected_bursts(existing_df: DataFrame) -> DataFrame:
            return (
                existing_df.join(members_df, "member_id", "left")
                .filter(~_is_burst_updatable())
                .drop("earliest")
            )

        recomputed_df = deposit_bursts(
            _deposits_to_revisit(
                log_sink.read(), bursts_sink.read(), members_df, earliest
            )
        )
        with cached(
            recomputed_df.withColumn(
                "month", F.trunc(utc_date(F.col("last_at")), "month")
            )
        ) as recomputed_df:
            affected_df = (
                bursts_sink.read()
                .filter(_is_burst_updatable(earliest))
                .join(members_df, "member_id")
                .filter(_is_burst_updatable())
            )
            months = (
                affected_df.select("month")
                .union(recomputed_df.select("month"))
                .agg(F.collect_set("month"))
                .first()[0]
            )
            bursts_sink.rewrite(
                months,
                batch_id,
                lambda existing_df: get_unaffected_bursts(existing_df).unionByName(
                    recomputed_df
                ),
            )

    return foreach_batch_writer(deposits_df, checkpoint, write_batch)


def tag_updates(
    updates: DataFrame,
    labels: DataFrame,
    table: str,
    checkpoint: str,
    disorder: str | None = None,
) -> DataStreamWriter:
    """Append each update enriched with its work's research label, or nulls if there is no match.

    ``labels`` is a materialized ``labels_by_doi`` result.
    """
    labels = labels.select("doi", "work_id", "is_research", "proba")
    deduped_df = (
        _deduplicate_updates(updates, disorder, "doi", "indexed_at")
        .drop("received_at")
        .withColumn("doi", F.lower("doi"))
    )
    tagged_sink = BatchTable(
        updates.sparkSession, table, deduped_df.join(labels, "doi", "left").schema
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # Filter labels to this batch's join keys first to avoid shuffling all labels on every batch.
            matched_labels_df, _ = split_by_keys(labels, batch_df.select("doi"))
            tagged_sink.append(
                lookup(batch_df, matched_labels_df, ["doi"], "left"), batch_id
            )

    return foreach_batch_writer(deduped_df, checkpoint, write_batch)


def _deposits_to_revisit(
    log: DataFrame, stored: DataFrame, members: DataFrame, earliest: int
) -> DataFrame:
    """Return the logged updates for each publisher in a batch, from the start of its earliest affected burst."""
    affected_df = (
        stored.filter(_is_burst_updatable(earliest))
        .join(members, "member_id")
        .filter(_is_burst_updatable())
    )
    starts_df = members.union(
        affected_df.select("member_id", F.unix_micros("first_at"))
    )
    starts_df, min_start = materialize_with(
        starts_df.groupBy("member_id").agg(F.min("earliest").alias("since")),
        F.min("since"),
    )
    recent_df = log.filter(
        (F.col("week") >= _week_start(F.timestamp_micros(F.lit(min_start))))
        & (F.col("micros") >= min_start)
    )
    return (
        lookup(recent_df, starts_df, ["member_id"])
        .filter("micros >= since")
        .drop("since")
        .distinct()
    )


def _week_start(timestamp: Column) -> Column:
    return F.trunc(utc_date(timestamp), "week")


def _is_burst_updatable(earliest: int | None = None) -> Column:
    """Check whether an update at or after ``earliest`` can change a burst. Defaults to the ``earliest`` column."""
    start = F.col("earliest") if earliest is None else F.lit(earliest)
    return F.coalesce(
        F.unix_micros("last_at") >= start - _to_micros(BURST_GAP), F.lit(False)
    )


def _deduplicate_updates(
    updates: DataFrame, disorder: str | None, *columns: str
) -> DataFrame:
    # A duplicate has the original's ``received_at``, so it is dropped as late data once the watermark passes that time.
    messages_df = updates.select("update_id", "received_at", *columns)
    if disorder:
        return messages_df.withWatermark("received_at", disorder).dropDuplicates(
            ["update_id", "received_at"]
        )
    return messages_df.dropDuplicates(["update_id"])


def _lag_micros() -> Column:
    return F.unix_micros("received_at") - F.unix_micros("indexed_at")


def _is_late() -> Column:
    return _lag_micros() > _to_micros(LATE_AFTER)


def _to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)
