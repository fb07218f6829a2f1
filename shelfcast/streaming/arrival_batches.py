"""A stream whose watermark moves with every arrival batch, many batches to a trigger.

Spark moves a watermark once per trigger, so a feed of hourly batches needs a
trigger for each of them to drop the right late events.  Here a trigger takes as
many batches as there are: the watermark of each batch is worked out from the
batches before it, and the events that still count are summed.  Between triggers
only two times are kept, those of the last batch and of all before it.

A trigger writes its part of each window's total; readers add the parts up.  One
that runs again after a crash writes its part again, and only the latest attempt
counts.  Batches must arrive in order; the last one of a trigger may go on in the
next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.events import parse_events
from shelfcast.operators.windows import flatten_windows
from shelfcast.session import new_run_id
from shelfcast.sources.store import path_exists
from shelfcast.streaming.surge import (TOTALS, WINDOW_KEYS, StreamConfig, batch_maxima, flagged_windows, read_feed,
                                       stream_session)

MAXIMA = "batch_id int, latest timestamp"


def _latest_attempts(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What the latest attempt of each trigger wrote."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], f"{schema}, trigger bigint, attempt string")
    rows = spark.read.schema(f"{schema}, trigger bigint, attempt string").parquet(path)
    latest = rows.select("trigger", "attempt").distinct().groupBy("trigger").agg(F.max("attempt").alias("attempt"))
    # One row for each trigger: sent to the rows, which so never gather by trigger.
    return rows.join(F.broadcast(latest), ["trigger", "attempt"])


def _maxima_before(spark: SparkSession, sink: str, trigger: int | None) -> DataFrame:
    """The times kept by the last trigger before ``trigger``, or by the last of all."""
    kept = _latest_attempts(spark, f"{sink}/latest", MAXIMA)
    if trigger is not None:
        kept = kept.where(F.col("trigger") < trigger)
    return kept.where(F.col("trigger") == kept.select(F.max("trigger")).scalar()).select("batch_id", "latest")


def _writer(sink: str, delay_seconds: int):
    def write(events: DataFrame, trigger: int) -> None:
        place = f"trigger={trigger}/attempt={new_run_id()}"
        events = events.persist()
        maxima = (batch_maxima(events).unionByName(_maxima_before(events.sparkSession, sink, trigger))
                  .groupBy("batch_id").agg(F.max("latest").alias("latest")))
        counted = flagged_windows(events, maxima, delay_seconds).where("counted")
        totals = counted.groupBy("window", "product_id", "store_id").agg(F.sum("sales").alias("total_sales"))
        flatten_windows(totals).write.parquet(f"{sink}/totals/{place}")
        last = F.col("batch_id") == maxima.select(F.max("batch_id")).scalar()
        (maxima.groupBy(F.when(last, F.col("batch_id")).alias("batch_id")).agg(F.max("latest").alias("latest"))
         .coalesce(1).write.parquet(f"{sink}/latest/{place}"))
        events.unpersist()
    return write


def run_until_idle(spark: SparkSession, config: StreamConfig, delay_seconds: int = 120) -> None:
    """Process everything the source holds now, then stop; a later run goes on from there."""
    session = stream_session(spark, config)
    events = parse_events(read_feed(session, config), keep=("batch_id",))
    query = (events.writeStream.option("checkpointLocation", config.checkpoint)
             .foreachBatch(_writer(config.sink.rstrip("/"), delay_seconds)).trigger(availableNow=True).start())
    query.awaitTermination()


def counted_totals(spark: SparkSession, sink: str) -> DataFrame:
    """The total of each window, product and store, without the events that came too late."""
    keys = ["window_start", "window_end", *WINDOW_KEYS[1:]]
    # A trigger holds a window once, so sums before the shuffle would only take memory.
    return (_latest_attempts(spark, f"{sink.rstrip('/')}/totals", TOTALS).repartition(*keys).groupBy(*keys)
            .agg(F.sum("total_sales").alias("total_sales")))


def closed_totals(spark: SparkSession, sink: str, delay_seconds: int = 120) -> DataFrame:
    """The totals that no event can change any more: of windows that ended before the watermark."""
    latest = _maxima_before(spark, sink.rstrip("/"), None).select(F.max("latest")).scalar()
    return counted_totals(spark, sink).where(F.col("window_end") <= latest - F.make_interval(secs=F.lit(delay_seconds)))
