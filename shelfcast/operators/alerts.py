"""Demand alerts: forecasts against each series' moving-average baseline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.rules import (CHANGE_THRESHOLD, MIN_BASELINE, RESTOCK_THRESHOLD,
                                       alert_message, classify_demand, relative_change)
from shelfcast.operators.series import series_baseline
from shelfcast.schemas import SERIES_KEYS

ALERT_COLUMNS = ["family", "store_nbr", "alert_date", "alert_type", "message",
                 "predicted_sales", "current_ma"]


def baseline_table(features: DataFrame, mode: str = "peak",
                   keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """``current_ma`` per series: the peak moving average, or the latest one."""
    base = series_baseline(features, keys)
    col = {"peak": "peak_ma", "latest": "latest_ma"}[mode]
    return base.select(*keys, F.col(col).alias("current_ma"))


def rule_table(forecasts: DataFrame, baseline: DataFrame,
               restock: float = RESTOCK_THRESHOLD, min_base: float = MIN_BASELINE,
               change: float = CHANGE_THRESHOLD, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Every forecast with a baseline, its relative change and the rule it meets.

    An inner join: a forecast of a series without a baseline raises nothing.
    Both sides hold one row per series (times the horizon), so Spark joins
    them with a shuffle on the series keys, or broadcasts the baseline when
    adaptive execution measures it small.
    """
    joined = forecasts.join(baseline, list(keys), "inner")
    chg = relative_change("predicted_sales", "current_ma")
    return (joined.withColumn("change", chg)
                  .withColumn("alert_type", classify_demand("predicted_sales", "current_ma",
                                                            F.col("change"), restock, min_base,
                                                            change)))


def demand_alerts(forecasts: DataFrame, baseline: DataFrame, **rules) -> DataFrame:
    """RESTOCK / SPIKE / DROP rows with their messages; NORMAL rows are dropped."""
    ruled = rule_table(forecasts, baseline, **rules)
    return (ruled.where(F.col("alert_type") != "NORMAL")
                 .select("family", "store_nbr", F.col("forecast_date").alias("alert_date"),
                         "alert_type",
                         alert_message("alert_type", "predicted_sales", "change").alias("message"),
                         "predicted_sales", "current_ma"))
