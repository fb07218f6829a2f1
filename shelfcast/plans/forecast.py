"""Week-ahead forecast jobs.

Flow: current history -> training slice -> calendar features and 7-row moving
average -> drop incomplete rows -> fit one model on all series -> score the
grid of stores × families × the next seven days -> compare with each series'
baseline for alerts.

The training table is materialised once in the shared checkpoint folder:
the forest makes many passes over it, the grid and the baselines read it
again, and a lost executor then re-reads the table instead of recomputing
the history de-duplication.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import with_calendar
from shelfcast.models.demand_model import (FEATURES, ForestSettings, family_index, fit_forest, fit_linear,
                                           predict)
from shelfcast.operators.alerts import ALERT_COLUMNS, baseline_table, demand_alerts
from shelfcast.operators.grid import family_days, future_grid, in_stores
from shelfcast.operators.series import (DEFAULT_SINCE, DEFAULT_STORES, drop_incomplete, forecast_features,
                                        last_observed_date, series_baseline, weekday_profile)
from shelfcast.schemas import SERIES_KEYS
from shelfcast.session import checkpoint_root, scratch_path
from shelfcast.sources.history import load_current_history
from shelfcast.sources.store import append_run, published

LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class ForecastConfig:
    """Settings of one forecast run."""
    since: str | None = DEFAULT_SINCE
    stores: Sequence[int] | None = DEFAULT_STORES
    horizon: int = 7
    forest: ForestSettings = field(default_factory=ForestSettings)
    baseline: str = "peak"
    fit_partitions: int | None = None


def materialise(df: DataFrame, partitions: int | None = None,
                keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Pin a table's partitioning and order, then cut its lineage with a
    reliable checkpoint in the shared checkpoint folder.

    Without an explicit count, adaptive execution sizes the partitions from
    the shuffled bytes, so a small training table is not scattered over many
    tiny tasks and a large one still spreads out.  Either way the layout is a
    function of the data, which makes the forest's per-partition sampling,
    and so its output, repeatable from run to run.
    """
    checkpoint_root(df.sparkSession)
    spread = df.repartition(partitions, *keys) if partitions else df.repartition(*keys)
    return spread.sortWithinPartitions(*keys, "date").checkpoint(eager=True)


def features_for(spark: SparkSession, data_dir: str, since=DEFAULT_SINCE,
                 stores=DEFAULT_STORES) -> DataFrame:
    return forecast_features(load_current_history(spark, data_dir, since, stores), since, stores)


def forecast_from_features(features: DataFrame, config: ForecastConfig) -> DataFrame:
    """Fit the forest on ``features`` and score the week-ahead grid.

    Unless the store is a feature, each family and day is scored once for all stores.
    """
    model = fit_forest(features, config.forest)
    columns = ["store_nbr", "family", "forecast_date"]
    if "store_nbr" in config.forest.features:
        return predict(model, future_grid(features, config.horizon, config.stores), columns)
    scored = predict(model, family_days(features, config.horizon), columns[1:])
    return in_stores(scored, features, config.horizon, config.stores)


def run_forecast(spark: SparkSession, data_dir: str,
                 config: ForecastConfig = ForecastConfig()) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The whole batch flow: (features, forecasts, alerts)."""
    features = materialise(features_for(spark, data_dir, config.since, config.stores),
                           config.fit_partitions)
    forecasts = forecast_from_features(features, config)
    alerts = demand_alerts(forecasts, baseline_table(features, config.baseline))
    return features, forecasts, alerts.select(*ALERT_COLUMNS)


def forecast_job(spark: SparkSession, data_dir: str, forecasts_target: str, alerts_target: str,
                 config: ForecastConfig = ForecastConfig(),
                 partition_by_date: bool = False) -> dict:
    """Run the batch forecast from one entry point and publish its results.

    Forecasts and batch alerts each become a new run of their tables (the
    forecasts optionally partitioned by forecast date); an empty result
    writes nothing and leaves the stored run current.  Stream alerts live in
    a table of their own and are never touched here.
    """
    from shelfcast.plans.stored import publish_alerts
    _, forecasts, alerts = run_forecast(spark, data_dir, config)
    parts = ("forecast_date",) if partition_by_date else ()
    return {"forecasts": append_run(forecasts, forecasts_target, partition_by=parts),
            "alerts": publish_alerts(spark, alerts, alerts_target)}


# -- queries -----------------------------------------------------------------

def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast's training table for stores 1-3 since 2017-07-01."""
    return features_for(spark, data_dir)


def baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak and latest moving average and row count per series of the training table."""
    return series_baseline(features_for(spark, data_dir))


def horizon_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last date of the training table, from which the horizon starts."""
    return last_observed_date(features_for(spark, data_dir))


def forecast_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores 1-3 × trained families × the seven days after the last date."""
    return future_grid(features_for(spark, data_dir))


def family_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's category numbering of families (most frequent first)."""
    return family_index(features_for(spark, data_dir))


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five-feature vector (as an array) and label of every training row."""
    features = features_for(spark, data_dir)
    idx = family_index(features).select("family", "family_idx")
    joined = features.join(idx, "family", "left")
    vec = F.array(*[F.col(c).cast("double") for c in
                    ("day_of_year", "day_of_week", "month", "family_idx", "onpromotion")])
    return joined.select("store_nbr", "family", "date", vec.alias("features"),
                         F.col("sales").alias("label"))


def weekday_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sales per series and weekday over the training rows."""
    return weekday_profile(features_for(spark, data_dir))


def forecast_next_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest forecast of every store 1-3 and family for the next seven days."""
    _, forecasts, _ = run_forecast(spark, data_dir)
    return published(forecasts, scratch_path(spark, "forecasts") + "/forecasts")


def forecast_demand_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """RESTOCK / SPIKE / DROP alerts from the week-ahead forecast."""
    _, _, alerts = run_forecast(spark, data_dir)
    return published(alerts, scratch_path(spark, "alerts") + "/batch_alerts")


ALL_STORES = ForecastConfig(stores=None)


def forecast_all_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The week-ahead forecast for every store and family of the training rows."""
    _, forecasts, _ = run_forecast(spark, data_dir, ALL_STORES)
    return published(forecasts, scratch_path(spark, "forecasts") + "/forecasts", ("forecast_date",))


BY_STORE = ForecastConfig(stores=None, forest=ForestSettings(features=("store_nbr", *FEATURES)))


def forecast_by_store_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """The week-ahead forecast of a model that also knows the store, so that stores
    selling one family get forecasts of their own."""
    _, forecasts, _ = run_forecast(spark, data_dir, BY_STORE)
    return published(forecasts, scratch_path(spark, "forecasts-by-store") + "/forecasts", ("forecast_date",))


def demand_alerts_all_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts from the all-store forecast against each series' peak moving average."""
    _, _, alerts = run_forecast(spark, data_dir, ALL_STORES)
    return published(alerts, scratch_path(spark, "alerts") + "/batch_alerts")


def linear_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares forecast for stores 1-3 over the same grid as the forest."""
    features = materialise(features_for(spark, data_dir), ForecastConfig().fit_partitions)
    model = fit_linear(features)
    return predict(model, future_grid(features), ["store_nbr", "family", "forecast_date"])


def backtest_rmse(spark: SparkSession, data_dir: str, holdout_days: int = 7) -> DataFrame:
    """Forest against linear model on a chronological holdout of the last days.

    Training rows are those before ``last - (holdout_days - 1)``; the test rows
    are the rest.  Both models are scored on the same test rows and the
    errors are reduced in one distributed aggregate per model.
    """
    features = materialise(features_for(spark, data_dir), ForecastConfig().fit_partitions)
    cutoff = F.date_sub(features.select(F.max("date")).scalar(), holdout_days - 1)
    train = features.where(F.col("date") < cutoff)
    test = features.where(F.col("date") >= cutoff)
    results = []
    for name, model in (("forest", fit_forest(train)), ("linear", fit_linear(train))):
        scored = model.transform(test)
        err = F.col("predicted_sales") - F.col("sales")
        results.append(scored.agg(F.count(F.lit(1)).alias("test_rows"),
                                  F.sqrt(F.avg(err * err)).alias("rmse"))
                             .select(F.lit(name).alias("model"), "test_rows", "rmse"))
    return results[0].unionByName(results[1])


BACKTEST_COLUMNS = ["cutoff", *SERIES_KEYS, "date", "sales", "predicted_sales", "naive_sales"]


def replay_forecasts(history: DataFrame, weeks: int = 12, fit_days: int = 62,
                     forest: ForestSettings = ForestSettings()) -> DataFrame:
    """The forecasts of the last ``weeks`` weeks as they would have been issued, beside what was sold.

    Each week's model sees only the ``fit_days`` days up to its cutoff and no
    promotions of the week itself.  ``naive_sales`` repeats the week before.
    ``history`` is the current history; incomplete rows don't count.  Weeks without
    rows to fit on, and families that the fit lacks, give no rows.
    """
    complete = drop_incomplete(history.select(*SERIES_KEYS, "date", "sales", "onpromotion"))
    week_before = (Window.partitionBy(*SERIES_KEYS).orderBy(F.unix_date("date")).rangeBetween(-7, -7))
    rows = materialise(with_calendar(complete.withColumn("naive_sales", F.max("sales").over(week_before))))
    days = F.date_diff(rows.select(F.max("date")).scalar(), "date")
    rows = rows.withColumn("days_ago", days)
    held = {r["week"] for r in rows.select(F.floor(F.col("days_ago") / 7).alias("week")).distinct()
            .where(F.col("week") < weeks).collect()}
    replayed = rows.limit(0).select(F.col("date").alias("cutoff"), *SERIES_KEYS, "date", "sales",
                                    F.col("sales").alias("predicted_sales"), "naive_sales")
    for week in sorted(held):
        cutoff = 7 * (week + 1)
        fitted = rows.where((F.col("days_ago") >= cutoff) & (F.col("days_ago") < cutoff + fit_days))
        if fitted.isEmpty():
            continue
        model = fit_forest(fitted, forest)
        known = len(model.stages[0].labelsArray[0])
        issued = rows.where(F.floor(F.col("days_ago") / 7) == week).withColumn("onpromotion", F.lit(0))
        scored = model.transform(issued).where(F.col("family_idx") < known)
        ends = F.date_add("date", F.col("days_ago") - cutoff)
        replayed = replayed.unionByName(scored.withColumn("cutoff", ends).select(*BACKTEST_COLUMNS))
    return replayed


def backtest_report(replayed: DataFrame) -> DataFrame:
    """Root mean squared errors per cutoff: the forecast's and those of repeating the week before."""
    def rmse(column: str):
        error = F.col(column) - F.col("sales")
        return F.sqrt(F.avg(error * error))
    return replayed.groupBy("cutoff").agg(F.count(F.lit(1)).alias("rows"), rmse("predicted_sales").alias("forecast_rmse"),
                                          F.count("naive_sales").alias("naive_rows"), rmse("naive_sales").alias("naive_rmse"))


def rolling_forecast_backtest(spark: SparkSession, data_dir: str, weeks: int = 12, fit_days: int = 62) -> DataFrame:
    """The last twelve week-ahead forecasts beside the actual sales.

    Their errors per cutoff are stored as a report next to the rows, and logged.
    """
    complete = drop_incomplete(load_current_history(spark, data_dir).select("date", "sales", "onpromotion"))
    first = complete.select(F.date_format(F.date_sub(F.max("date"), 7 * weeks + fit_days), "yyyy-MM-dd")).scalar()
    target = scratch_path(spark, "backtest")
    replayed = published(replay_forecasts(load_current_history(spark, data_dir, first), weeks, fit_days), target + "/rows")
    for row in published(backtest_report(replayed), target + "/report").orderBy("cutoff").collect():
        LOG.info("week after %s: forecast RMSE %.2f, repeated week %.2f", row["cutoff"], row["forecast_rmse"],
                 float("nan") if row["naive_rmse"] is None else row["naive_rmse"])
    return replayed
