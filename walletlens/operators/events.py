"""Web tracker analytics: daily counts, traffic sources, and each wallet's decisive event."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlens.functions.addresses import not_blank
from walletlens.functions.timecut import epoch_seconds_to_utc_date, ms_to_second_ceil

CONNECT = "WALLET_CONNECT"
SUBMIT = "FORM_SUBMIT"


def event_day(ms_col: str = "timestamp"):
    """UTC day of an epoch-millisecond time rounded up to the second."""
    return epoch_seconds_to_utc_date(ms_to_second_ceil(F.col(ms_col)))


def daily_event_counts(events: DataFrame) -> DataFrame:
    """Distinct events per non-empty tracker, type and UTC day."""
    kept = events.where(not_blank(F.col("tracker_id")))
    return kept.groupBy(
        "tracker_id", F.col("type").alias("event_type"), event_day().alias("timestamp")
    ).agg(F.count_distinct("id").alias("count")).select(
        "tracker_id", "event_type", "count", "timestamp"
    )


def event_sources(events: DataFrame) -> DataFrame:
    """Distinct events per non-empty tracker, type and UTM source (NULL shown as ``empty``)."""
    kept = events.where(not_blank(F.col("tracker_id")))
    return kept.groupBy(
        "tracker_id",
        F.col("type").alias("event_type"),
        F.coalesce(F.col("page_utm_source"), F.lit("empty")).alias("source"),
    ).agg(F.count_distinct("id").alias("count"))


def wallet_last_events(events: DataFrame) -> DataFrame:
    """Per (tracker, wallet): the later of the first connect and the first form submit.

    Two aggregates: the first event of each type by (timestamp, id), then the later
    of the two (a submit wins a tie). All fields come from the chosen event.
    """
    kept = events.where(F.col("type").isin(CONNECT, SUBMIT)).where(
        F.col("user_wallet_address").isNotNull()
    ).select(
        "tracker_id",
        F.lower("user_wallet_address").alias("address"),
        "type",
        F.struct("timestamp", "id", "page_utm_source").alias("_e"),
    )
    firsts = kept.groupBy("tracker_id", "address", "type").agg(F.min("_e").alias("_e"))
    later = firsts.groupBy("tracker_id", "address").agg(
        F.max(
            F.struct(
                F.col("_e.timestamp").alias("ts"),
                (F.col("type") == SUBMIT).alias("submit"),
                F.col("type").alias("type"),
                F.col("_e.page_utm_source").alias("source"),
            )
        ).alias("_w")
    )
    return later.select(
        "tracker_id",
        "address",
        F.col("_w.type").alias("last_event"),
        F.timestamp_seconds(ms_to_second_ceil(F.col("_w.ts"))).alias("last_event_timestamp"),
        F.col("_w.source").alias("source"),
    )


# The event counts as plain SQL over the raw events.
DAILY_EVENT_COUNTS_SQL = """
SELECT tracker_id, type AS event_type, COUNT(DISTINCT id) AS count,
       CAST(to_timestamp(CEIL(timestamp / 1000.0)) AS DATE) AS timestamp
FROM tracker_events
WHERE tracker_id IS NOT NULL AND tracker_id <> ''
GROUP BY tracker_id, type, CAST(to_timestamp(CEIL(timestamp / 1000.0)) AS DATE)
"""

EVENT_SOURCES_SQL = """
SELECT tracker_id, type AS event_type, COALESCE(page_utm_source, 'empty') AS source, COUNT(DISTINCT id) AS count
FROM tracker_events
WHERE tracker_id IS NOT NULL AND tracker_id <> ''
GROUP BY tracker_id, type, COALESCE(page_utm_source, 'empty')
"""
