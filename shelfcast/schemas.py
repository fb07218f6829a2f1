"""Declared schemas of every relation the engine reads or writes.

Raw extracts are read with these schemas rather than with type inference:
inference costs an extra pass over the input and can change types from one
load to the next.
"""

from pyspark.sql import types as T

SERIES_KEYS = ["store_nbr", "family"]
HISTORY_KEYS = ["store_nbr", "family", "date"]

# Raw daily sales rows as delivered by the nightly extracts (date still text).
RAW_DAILY_SALES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("store_nbr", T.IntegerType()),
    T.StructField("family", T.StringType()),
    T.StructField("sales", T.DoubleType()),
    T.StructField("onpromotion", T.IntegerType()),
    T.StructField("ingested_at", T.TimestampType()),
])

# Validated history rows: the raw columns with a typed date.
HISTORY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("store_nbr", T.IntegerType()),
    T.StructField("family", T.StringType()),
    T.StructField("sales", T.DoubleType()),
    T.StructField("onpromotion", T.IntegerType()),
    T.StructField("ingested_at", T.TimestampType()),
])

QUARANTINE = T.StructType(RAW_DAILY_SALES.fields + [
    T.StructField("reason", T.StringType()),
    T.StructField("quarantined_at", T.TimestampType()),
])

FORECAST = T.StructType([
    T.StructField("store_nbr", T.IntegerType()),
    T.StructField("family", T.StringType()),
    T.StructField("forecast_date", T.DateType()),
    T.StructField("predicted_sales", T.DoubleType()),
])

# Stored forecast documents: the date is kept as yyyy-MM-dd text.
FORECAST_DOC = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("store_nbr", T.IntegerType()),
    T.StructField("family", T.StringType()),
    T.StructField("forecast_date", T.StringType()),
    T.StructField("predicted_sales", T.DoubleType()),
])

BATCH_ALERT = T.StructType([
    T.StructField("family", T.StringType()),
    T.StructField("store_nbr", T.IntegerType()),
    T.StructField("alert_date", T.DateType()),
    T.StructField("alert_type", T.StringType()),
    T.StructField("message", T.StringType()),
])

# The shared alert collection holds batch and stream alerts side by side.
ALERT_DOC = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("store_nbr", T.IntegerType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("alert_date", T.StringType()),
    T.StructField("alert_type", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("severity", T.StringType()),
])

# One text line per received point-of-sale message.
POS_LINE = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("batch_id", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# The fixed schema of one sale event inside a feed line.
SALE_EVENT = T.StructType([
    T.StructField("event_time", T.TimestampType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("sales", T.IntegerType()),
])

STREAM_ALERT = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("alert_date", T.TimestampType()),
    T.StructField("alert_type", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("total_sales", T.LongType()),
])

WHATIF_REQUEST = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("store_nbr", T.IntegerType()),
    T.StructField("family", T.StringType()),
    T.StructField("target_date", T.DateType()),
    T.StructField("is_promo", T.BooleanType()),
    T.StructField("requested_at", T.TimestampType()),
])

ALERT_FEED = T.StructType([
    T.StructField("origin", T.StringType()),
    T.StructField("alert_type", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("store", T.StringType()),
    T.StructField("alert_at", T.TimestampType()),
    T.StructField("message", T.StringType()),
    T.StructField("severity", T.StringType()),
])
