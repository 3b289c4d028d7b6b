"""Sessionize each publisher's deposits into bursts separated by an inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from colophon.functions.expressions import floor_div
from colophon.operators.joins import lookup

BURST_GAP = timedelta(minutes=30)
BURST_SCHEMA = "member_id bigint, first_at timestamp, last_at timestamp, updates bigint, works bigint"


def deposit_bursts(deposits: DataFrame, gap: timedelta = BURST_GAP) -> DataFrame:
    """Return one row per burst from materialized ``deposits`` with ``member_id``, ``indexed_at`` and ``doi``.

    Inactivity longer than ``gap`` starts a new burst. Updates are pre-aggregated into time buckets of
    width ``gap``, so a bucket never spans two bursts. The window that detects gaps therefore processes
    at most one row per bucket, however many updates a publisher sends.
    """
    gap_micros = gap // timedelta(microseconds=1)
    bucketed = deposits.withColumn(
        "slot", floor_div(F.unix_micros("indexed_at"), gap_micros)
    )
    bucket_bounds = bucketed.groupBy("member_id", "slot").agg(
        F.min("indexed_at").alias("opens"), F.max("indexed_at").alias("closes")
    )
    member_window = Window.partitionBy("member_id").orderBy("slot")
    idle_micros = F.unix_micros("opens") - F.unix_micros(
        F.lag("closes").over(member_window)
    )
    burst_numbers = bucket_bounds.withColumn("pause", idle_micros).select(
        "member_id",
        "slot",
        F.count_if(F.col("pause") > gap_micros).over(member_window).alias("burst_no"),
    )
    by_burst = lookup(bucketed, burst_numbers, ["member_id", "slot"]).groupBy(
        "member_id", "burst_no"
    )
    return by_burst.agg(
        F.expr("min(indexed_at) AS first_at"),
        F.expr("max(indexed_at) AS last_at"),
        F.expr("count(*) AS updates"),
        F.expr("count(DISTINCT doi) AS works"),
    ).drop("burst_no")
