"""The combined alert feed: batch demand alerts and stream surge alerts.

Batch and stream alerts are produced by different jobs and stored in
separate tables; this view reads them together under shared columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.schemas import ALERT_FEED

FEED_COLUMNS = [f.name for f in ALERT_FEED.fields]


def batch_feed_rows(alerts: DataFrame) -> DataFrame:
    """Batch alerts: product is the family, store the store number as text,
    the alert time midnight UTC of the alert day."""
    return alerts.select(F.lit("batch").alias("origin"), "alert_type",
                         F.col("family").alias("product"),
                         F.col("store_nbr").cast("string").alias("store"),
                         F.to_timestamp(F.col("alert_date")).alias("alert_at"), "message",
                         F.lit(None).cast("string").alias("severity"))


def stream_feed_rows(alerts: DataFrame) -> DataFrame:
    """Stream alerts: product and store ids as they are, the window end as time."""
    return alerts.select(F.lit("stream").alias("origin"), "alert_type",
                         F.col("product_id").alias("product"), F.col("store_id").alias("store"),
                         F.col("alert_date").cast("timestamp").alias("alert_at"), "message",
                         "severity")


def combined_feed(batch_alerts: DataFrame, stream_alerts: DataFrame) -> DataFrame:
    """One row per batch alert and per stream alert, no order promised."""
    return batch_feed_rows(batch_alerts).unionByName(stream_feed_rows(stream_alerts))
