"""Per-series operators over the daily history.

A series is one (store_nbr, family) pair.  Every window here is partitioned
by the series keys, so Spark shuffles the history once by series and each
task sorts only the days of the series it owns.  A series holds at most one
row per day, so no window partition can grow beyond the length of the
calendar, however many stores or families are added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import with_calendar
from shelfcast.schemas import SERIES_KEYS

DEFAULT_SINCE = "2017-07-01"
DEFAULT_STORES = (1, 2, 3)


def training_slice(history: DataFrame, since: str | None = DEFAULT_SINCE,
                   stores: Sequence[int] | None = DEFAULT_STORES,
                   date_col: str = "date") -> DataFrame:
    """Rows dated on or after ``since`` (no upper bound) for the listed stores.

    ``None`` for either parameter keeps everything along that dimension.
    """
    cond = F.lit(True)
    if since is not None:
        cond = cond & (F.col(date_col) >= F.lit(since).cast("date"))
    if stores is not None:
        cond = cond & F.col("store_nbr").isin(list(stores))
    return history.where(cond)


def moving_average(df: DataFrame, keys: Sequence[str] = SERIES_KEYS, n: int = 7,
                   value_col: str = "sales", order_col: str = "date",
                   out_col: str = "moving_avg_7d") -> DataFrame:
    """Mean of ``value_col`` over the row and the ``n - 1`` rows before it.

    The frame counts rows, not days, so it spans date gaps; early rows use a
    shorter frame.  Nulls take a slot but are left out of the mean, a frame of
    only nulls gives null, and a NaN makes the mean NaN.
    """
    w = Window.partitionBy(*keys).orderBy(order_col).rowsBetween(-(n - 1), 0)
    return df.withColumn(out_col, F.avg(value_col).over(w))


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns`` (all columns by default)."""
    return df.na.drop(how="any", subset=list(columns) if columns else None)


FEATURE_COLUMNS = ["store_nbr", "family", "date", "sales", "onpromotion",
                   "day_of_year", "day_of_week", "month", "moving_avg_7d"]


def forecast_features(history: DataFrame, since: str | None = DEFAULT_SINCE,
                      stores: Sequence[int] | None = DEFAULT_STORES,
                      weekday: str = "sunday1") -> DataFrame:
    """The training table: slice, calendar features, 7-row moving average, then
    drop incomplete rows.

    The order matters: rows dropped at the end have already fed their
    neighbours' moving averages.
    """
    sliced = training_slice(history, since, stores).select(
        "store_nbr", "family", "date", "sales", "onpromotion")
    featured = moving_average(with_calendar(sliced, "date", weekday))
    return drop_incomplete(featured.select(*FEATURE_COLUMNS))


def series_baseline(features: DataFrame, keys: Sequence[str] = SERIES_KEYS,
                    ma_col: str = "moving_avg_7d") -> DataFrame:
    """Per series: the peak moving average, the latest one and the row count.

    One grouped aggregate with partial aggregation; ``max_by`` picks the value
    of the latest-dated row.
    """
    return features.groupBy(*keys).agg(
        F.max(ma_col).alias("peak_ma"),
        F.max_by(F.col(ma_col), F.col("date")).alias("latest_ma"),
        F.count(F.lit(1)).alias("rows"))


def last_observed_date(features: DataFrame, date_col: str = "date") -> DataFrame:
    """One row: the latest date over all rows (not per series); null when empty."""
    return features.agg(F.max(date_col).alias("last_date"))


def series_row_counts(history: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Rows, rows with a usable sales value, and the date range of every series."""
    usable = F.col("sales").isNotNull() & ~F.isnan("sales")
    return history.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(usable, F.lit(1))).alias("sales_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"))


def recent_rows(history: DataFrame, n: int = 10, keys: Sequence[str] = SERIES_KEYS,
                date_col: str = "date") -> DataFrame:
    """The ``n`` latest rows of every series, ranked 1 for the latest date.

    Spark plans this as a window group limit: each map task keeps only its
    top ``n`` rows per series before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(date_col).desc())
    return (history.withColumn("rank", F.row_number().over(w))
                   .where(F.col("rank") <= n))


def date_gaps(history: DataFrame, keys: Sequence[str] = SERIES_KEYS,
              date_col: str = "date") -> DataFrame:
    """Missing days inside every series: one row per run of missing days."""
    w = Window.partitionBy(*keys).orderBy(date_col)
    nxt = F.lead(date_col).over(w)
    return (history.select(*keys, F.col(date_col).alias("_d"), nxt.alias("_next"))
                   .where(F.datediff("_next", "_d") > 1)
                   .select(*keys,
                           F.date_add("_d", 1).alias("gap_start"),
                           F.date_sub("_next", 1).alias("gap_end"),
                           (F.datediff("_next", "_d") - 1).cast("int").alias("missing_days")))


def weekday_profile(features: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Mean sales per series and weekday, next to the series mean."""
    per_day = features.groupBy(*keys, "day_of_week").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("sales").alias("_sum"))
    w = Window.partitionBy(*keys)
    return per_day.select(
        *keys, "day_of_week", "rows",
        (F.col("_sum") / F.col("rows")).alias("mean_sales"),
        (F.sum("_sum").over(w) / F.sum("rows").over(w)).alias("series_mean"))
