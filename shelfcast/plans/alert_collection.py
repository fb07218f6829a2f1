"""The shared alert collection: batch and stream alerts as documents in one table.

Nothing is rewritten.  Each run appends the documents that it changes, and of the
stream alerts with the same product, store and window end those of the latest run
count.  A run that finds its alerts stored already appends nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.plans.stored import ALERT_CONTENT, STREAM_TYPE
from shelfcast.schemas import ALERT_DOC
from shelfcast.session import use_utc
from shelfcast.sources.store import append_run

STREAM_KEY = ["product_id", "store_id", "alert_date"]
STREAM_CONTENT = [*STREAM_KEY, "alert_type", "message", "severity"]
FIRST_RUN = "00000000T000000000000"


def start_collection(docs: DataFrame, path: str) -> None:
    """Store existing alert documents as the collection's first run."""
    append_run(docs.select(ALERT_CONTENT), path, run_id=FIRST_RUN)


def _null_safe(left: DataFrame, right: DataFrame):
    condition = F.lit(True)
    for c in STREAM_KEY:
        condition = condition & left[c].eqNullSafe(right[c])
    return condition


def stored_stream_alerts(spark: SparkSession, path: str) -> DataFrame:
    """The stream alerts that count now; copies that one run stored are all kept."""
    schema = T.StructType([*(f for f in ALERT_DOC if f.name in ALERT_CONTENT), T.StructField("run_id", T.StringType())])
    docs = spark.read.schema(schema).parquet(path).where(F.col("alert_type") == STREAM_TYPE)
    latest = docs.groupBy(*STREAM_KEY).agg(F.max("run_id").alias("latest")).alias("latest")
    return (docs.join(latest, _null_safe(docs, latest) & (F.col("run_id") == F.col("latest.latest")), "left_semi")
            .select(STREAM_CONTENT))


def stream_documents(alerts: DataFrame) -> DataFrame:
    """Stream alerts as documents: the window end as ``yyyy-MM-dd HH:mm:ss`` text in UTC."""
    use_utc(alerts.sparkSession)
    return alerts.withColumn("alert_date", F.date_format("alert_date", "yyyy-MM-dd HH:mm:ss")).select(STREAM_CONTENT)


def publish_stream_alerts(spark: SparkSession, alerts: DataFrame, path: str) -> DataFrame:
    """Store stream alerts in the collection and return all stream alerts it holds then.

    An alert replaces all documents with its product, store and window end, nulls
    being equal.  Other documents, batch alerts among them, stay as they are.
    """
    new = stream_documents(alerts)
    held = (stored_stream_alerts(spark, path).groupBy(*STREAM_KEY)
            .agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("alert_type", "message", "severity")).alias("content")))
    same = _null_safe(new, held) & (held["copies"] == 1) & held["content"].eqNullSafe(F.struct(*[new[c] for c in STREAM_CONTENT[3:]]))
    changed = new.join(held, same, "left_anti")
    append_run(changed.select(*[F.col(c) if c in STREAM_CONTENT else F.lit(None).cast(ALERT_DOC[c].dataType).alias(c)
                                for c in ALERT_CONTENT]), path)
    return stored_stream_alerts(spark, path)
