"""Jobs over the stored forecast and alert documents.

Forecast documents keep their date as ``yyyy-MM-dd`` text, and the shared
alert collection mixes batch alerts (family, store_nbr, a date) with stream
alerts (product_id, store_id, a window-end timestamp).  These jobs type both,
collapse repeated documents and produce the reporting views.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import strict_date
from shelfcast.operators.alerts import ALERT_COLUMNS, baseline_table, demand_alerts, rule_table
from shelfcast.functions.rules import classify_demand
from shelfcast.operators.series import DEFAULT_SINCE, forecast_features, moving_average
from shelfcast.schemas import SERIES_KEYS
from shelfcast.session import scratch_path
from shelfcast.sources import store
from shelfcast.sources.history import load_current_history
from shelfcast.sources.tables import read_table

FORECAST_COLUMNS = ["store_nbr", "family", "forecast_date", "predicted_sales"]
BATCH_TYPES = ("RESTOCK", "SPIKE", "DROP")
STREAM_TYPE = "REALTIME_SPIKE"
ALERT_CONTENT = ["family", "store_nbr", "product_id", "store_id", "alert_date", "alert_type",
                 "message", "severity"]

# Stored alert dates: a day, or a window end to the second.
DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
SECOND_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def alert_time(text) -> Column:
    """Stored alert date text as a UTC timestamp; any other layout gives null."""
    t = F.col(text) if isinstance(text, str) else text
    return (F.when(t.rlike(DAY_PATTERN),
                   F.try_to_timestamp(F.concat(t, F.lit(" 00:00:00")), F.lit("yyyy-MM-dd HH:mm:ss")))
             .when(t.rlike(SECOND_PATTERN), F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss"))))


def typed_forecasts(docs: DataFrame, distinct: bool = True) -> DataFrame:
    """Forecast documents without ``_id``, date parsed (null when not a real
    yyyy-MM-dd date); documents equal apart from ``_id`` count once."""
    body = docs.select("store_nbr", "family", "forecast_date", "predicted_sales")
    if distinct:
        body = body.distinct()
    return body.withColumn("forecast_date", strict_date("forecast_date")).select(*FORECAST_COLUMNS)


def stored_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_forecasts(read_table(spark, data_dir, "forecast_docs"))


def read_stored_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every forecast document typed for reporting, repeats included."""
    return typed_forecasts(read_table(spark, data_dir, "forecast_docs"), distinct=False)


def read_stored_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every alert document typed, both date layouts parsed to ``alert_at``."""
    docs = read_table(spark, data_dir, "alert_docs")
    return docs.select("family", "store_nbr", "product_id", "store_id",
                       alert_time("alert_date").alias("alert_at"), "alert_type", "message",
                       "severity")


def normalise_alerts(docs: DataFrame) -> DataFrame:
    """Batch and stream alerts under one set of columns (origin, product, store, time)."""
    is_stream = F.col("alert_type") == STREAM_TYPE
    return docs.select(
        F.when(is_stream, F.lit("stream")).otherwise(F.lit("batch")).alias("origin"),
        "alert_type",
        F.when(is_stream, F.col("product_id")).otherwise(F.col("family")).alias("product"),
        F.when(is_stream, F.col("store_id"))
         .otherwise(F.col("store_nbr").cast("string")).alias("store"),
        alert_time("alert_date").alias("alert_at"), "message", "severity")


def alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert panel's list: every stored alert under shared columns."""
    return normalise_alerts(read_table(spark, data_dir, "alert_docs"))


def distinct_alerts(docs: DataFrame) -> DataFrame:
    """One row per distinct alert content (nulls equal) with its number of copies."""
    return docs.groupBy(*ALERT_CONTENT).agg(F.count(F.lit(1)).alias("copies"))


def dedupe_stored_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct stored alert once, with its number of stored copies."""
    return store.published(distinct_alerts(read_table(spark, data_dir, "alert_docs")),
                           scratch_path(spark, "distinct-alerts") + "/alerts")


def rewrite_deduplicated(spark: SparkSession, docs: DataFrame, target: str) -> str | None:
    """Store one document per distinct alert as a new run of ``target``."""
    return store.append_run(distinct_alerts(docs), target)


def alert_counts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored documents and distinct alerts per alert type."""
    per_alert = distinct_alerts(read_table(spark, data_dir, "alert_docs"))
    return per_alert.groupBy("alert_type").agg(F.sum("copies").alias("documents"),
                                               F.count(F.lit(1)).alias("distinct_alerts"))


def _forecast_order(descending: bool = False):
    cols = ["store_nbr", "family", "forecast_date", "predicted_sales"]
    if descending:
        return [F.col(c).desc_nulls_last() for c in cols]
    return [F.col(c).asc_nulls_first() for c in cols]


def forecast_tail(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The last ``n`` stored forecasts in (store, family, date, value) order."""
    last = stored_forecasts(spark, data_dir).orderBy(*_forecast_order(True)).limit(n)
    return last.orderBy(*_forecast_order())


def forecast_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` stored forecasts in (store, family, date, value) order."""
    return stored_forecasts(spark, data_dir).orderBy(*_forecast_order()).limit(n)


def trend_rows(history: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Actuals and forecasts on one date axis, labelled by origin."""
    actual = history.select("store_nbr", "family", "date", F.col("sales").alias("value"),
                            F.lit("actual").alias("origin"))
    predicted = forecasts.where(F.col("forecast_date").isNotNull()).select(
        "store_nbr", "family", F.col("forecast_date").alias("date"),
        F.col("predicted_sales").alias("value"), F.lit("forecast").alias("origin"))
    return actual.unionByName(predicted)


def series_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual sales and stored forecasts of every series on one date axis."""
    return trend_rows(load_current_history(spark, data_dir), stored_forecasts(spark, data_dir))


def single_series_history(spark: SparkSession, data_dir: str, store_nbr: int = 1,
                          family: str = "DAIRY") -> DataFrame:
    """One series' actuals and forecasts in date order, numbered from 1."""
    pick = (F.col("store_nbr") == F.lit(store_nbr)) & (F.col("family") == F.lit(family))
    rows = trend_rows(load_current_history(spark, data_dir).where(pick),
                      stored_forecasts(spark, data_dir).where(pick))
    w = Window.orderBy("date", "origin", F.col("value").asc_nulls_first())
    return rows.select(F.row_number().over(w).cast("int").alias("seq"), "date", "value", "origin")


# -- stored forecasts against the baselines -----------------------------------------

def all_store_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak moving average per series over the training rows of every store."""
    return baseline_table(forecast_features(load_current_history(spark, data_dir, DEFAULT_SINCE), stores=None))


def demand_rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored forecast with a baseline, its change and the rule it meets."""
    ruled = rule_table(stored_forecasts(spark, data_dir), all_store_baseline(spark, data_dir))
    return ruled.select("store_nbr", "family", "forecast_date", "predicted_sales", "current_ma",
                        "change", "alert_type")


def classify_stored_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """RESTOCK / SPIKE / DROP alerts for the stored forecasts of every store."""
    alerts = demand_alerts(stored_forecasts(spark, data_dir), all_store_baseline(spark, data_dir))
    return alerts.select(*ALERT_COLUMNS)


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of stored forecasts against the actual sales of the same day."""
    actual = load_current_history(spark, data_dir).select(
        "store_nbr", "family", F.col("date").alias("forecast_date"), "sales")
    pairs = (stored_forecasts(spark, data_dir)
             .join(actual, ["store_nbr", "family", "forecast_date"], "inner")
             .where(F.col("predicted_sales").isNotNull() & ~F.isnan("predicted_sales")
                    & F.col("sales").isNotNull() & ~F.isnan("sales")))
    err = F.col("predicted_sales") - F.col("sales")
    return pairs.groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("pairs"), F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"), F.avg(err).alias("bias"))


PUBLISHED_COLUMNS = ["family", "store_nbr", "alert_date", "alert_type", "message"]


def as_documents(alerts: DataFrame) -> DataFrame:
    """Batch alerts as stored documents: the date written as yyyy-MM-dd text."""
    return alerts.select("family", "store_nbr",
                         F.date_format("alert_date", "yyyy-MM-dd").alias("alert_date"),
                         "alert_type", "message")


def publish_alerts(spark: SparkSession, alerts: DataFrame, target: str) -> str | None:
    """Replace the stored batch alerts with ``alerts`` as one new run.

    An empty result writes nothing, so the previous alerts stay current.
    Stream alerts are stored in their own table and are never touched.
    """
    return store.append_run(as_documents(alerts), target)


def publish_batch_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored batch alerts after publishing this run's alerts.

    The batch alerts already in the alert collection are the table's first
    run; this run's alerts replace them unless there are none.
    """
    target = scratch_path(spark, "batch-alerts") + "/batch_alerts"
    old = (read_table(spark, data_dir, "alert_docs")
           .where(F.col("alert_type").isin(*BATCH_TYPES)).select(*PUBLISHED_COLUMNS))
    store.append_run(old, target, run_id="00000000T000000000000-stored")
    publish_alerts(spark, classify_stored_forecasts(spark, data_dir), target)
    return store.read_latest_run(spark, target, schema=old.schema).select(*PUBLISHED_COLUMNS)


def latest_stock(counts: DataFrame, *per: str) -> DataFrame:
    """The last usable count of each store and family, and of each value of the columns ``per``."""
    usable = counts.where(F.col("family").isNotNull() & F.col("on_hand").isNotNull() & ~F.isnan("on_hand"))
    last = F.max_by(F.struct("on_hand", "capacity", "counted_at"), F.struct("counted_at", "count_id"))
    return usable.groupBy(*SERIES_KEYS, *per).agg(last.alias("_s")).select(*SERIES_KEYS, *per, "_s.*")


def restock_by_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per counted series: forecast demand after the count, the first day that
    asks for more than the store can hold, and the day the stock runs out."""
    forecasts = (read_table(spark, data_dir, "forecast_docs")
                 .withColumn("forecast_date", strict_date("forecast_date"))
                 .where(F.col("forecast_date").isNotNull() & F.col("predicted_sales").isNotNull()
                        & ~F.isnan("predicted_sales"))
                 .groupBy(*SERIES_KEYS, "forecast_date")
                 .agg(F.max_by("predicted_sales", "_id").alias("predicted")))
    stock = latest_stock(read_table(spark, data_dir, "stock_levels"))
    due = forecasts.join(stock, SERIES_KEYS).where(F.col("forecast_date") > F.to_date("counted_at"))
    so_far = F.sum("predicted").over(Window.partitionBy(*SERIES_KEYS).orderBy("forecast_date"))

    def first_day(condition: Column) -> Column:
        return F.min(F.when(condition, F.col("forecast_date")))

    return (due.withColumn("_so_far", so_far)
               .groupBy(*SERIES_KEYS)
               .agg(F.first("on_hand").alias("on_hand"), F.first("capacity").alias("capacity"),
                    F.sum("predicted").alias("demand"),
                    first_day(F.col("predicted") > F.col("capacity")).alias("restock_date"),
                    first_day(F.col("_so_far") > F.col("on_hand")).alias("stockout_date")))


# -- alerts against what was sold -----------------------------------------------------

def alert_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many stored demand alerts came true, per type.

    An alert is judged when its day has usable sales and its series a baseline by
    then, the peak moving average of the days before.  It came true if the demand
    rules give its type for what was sold.  Alerts and history meet once, dealt by
    series: an alert takes its place before the history row of its day.
    """
    alerts = (read_table(spark, data_dir, "alert_docs").where(F.col("alert_type").isin(*BATCH_TYPES))
              .select(ALERT_CONTENT).distinct()
              .select(*SERIES_KEYS, strict_date("alert_date").alias("date"), "alert_type"))
    history = moving_average(load_current_history(spark, data_dir, DEFAULT_SINCE))
    usable = F.col("sales").isNotNull() & ~F.isnan("sales")
    average = F.when(usable & F.col("onpromotion").isNotNull() & ~F.isnan("moving_avg_7d"), F.col("moving_avg_7d"))
    days = history.select(*SERIES_KEYS, "date", F.when(usable, F.col("sales")).alias("actual"), average.alias("average"))
    before = Window.partitionBy(*SERIES_KEYS).orderBy("date", F.col("alert_type").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    same_day = Window.partitionBy(*SERIES_KEYS, "date")
    judged = (alerts.unionByName(days, allowMissingColumns=True)
              .withColumns({"base": F.max("average").over(before), "actual": F.max("actual").over(same_day)})
              .where(F.col("alert_type").isNotNull()))
    known = F.col("actual").isNotNull() & F.col("base").isNotNull()
    return judged.groupBy("alert_type").agg(
        F.count(F.lit(1)).alias("alerts"), F.count_if(known).alias("judged"),
        F.count_if(known & (classify_demand("actual", "base") == F.col("alert_type"))).alias("came_true"))
