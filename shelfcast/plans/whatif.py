"""Promotion what-if predictions from per-series forests.

A request names a store, a family, a target day and whether that day is a
promotion day.  Its series' own history (rows with a usable sales value)
trains a forest of 20 fully grown trees on day of year, Monday-based
weekday and the promotion flag; series with ten rows or fewer get no
prediction.

Spark does the distribution: history and the different days asked about are
co-grouped by series, each group is fitted and scored in one task, and the answers
are joined back to the requests.  A series has at most a few thousand different
days, so no number of requests makes a group large.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import promo_flag, weekday_monday0
from shelfcast.models.series_forest import forest_predict
from shelfcast.schemas import SERIES_KEYS
from shelfcast.session import checkpoint_root
from shelfcast.sources.history import current_history
from shelfcast.sources.tables import read_table

MIN_ROWS = 11
TREES = 20
SEED = 42
#: What a prediction depends on besides the promotion.
DAY = ["day_of_year", "weekday"]

PREDICTION_SCHEMA = ("store_nbr int, family string, day_of_year int, weekday int, "
                     "with_promo double, without_promo double")


def training_rows(history: DataFrame) -> DataFrame:
    """Per-series training rows: features and sales, usable sales only."""
    usable = F.col("sales").isNotNull() & ~F.isnan("sales")
    return history.where(usable).select(
        *SERIES_KEYS, "date", F.dayofyear("date").alias("day_of_year"),
        weekday_monday0("date").alias("weekday"), promo_flag("onpromotion").alias("is_promo"),
        "sales")


def with_history_rows(requests: DataFrame, train: DataFrame) -> DataFrame:
    """Each request with its series' training row count (0 when unknown)."""
    counts = train.groupBy(*SERIES_KEYS).agg(F.count(F.lit(1)).alias("history_rows"))
    return (requests.join(counts, SERIES_KEYS, "left")
                    .withColumn("history_rows", F.coalesce("history_rows", F.lit(0)).cast("long")))


def _fit_and_score(history: pd.DataFrame, days: pd.DataFrame) -> pd.DataFrame:
    """Predictions with and without promotion for the distinct days asked of one series."""
    if days.empty or len(history) < MIN_ROWS:
        return pd.DataFrame(columns=[*SERIES_KEYS, *DAY, "with_promo", "without_promo"])
    history = history.sort_values("date", kind="stable")
    asked = np.tile(days[DAY].to_numpy(), (2, 1))
    promo = np.repeat([1, 0], len(days))
    pred = forest_predict(history[[*DAY, "is_promo"]].to_numpy(), history["sales"].to_numpy(dtype=float),
                          np.column_stack([asked, promo]), trees=TREES, seed=SEED)
    return days.assign(with_promo=pred[:len(days)], without_promo=pred[len(days):])


def score_requests(train: DataFrame, requests: DataFrame) -> DataFrame:
    """The eligible requests with their predictions with and without promotion.

    Each series fits one forest and answers each different day once, however many
    requests ask for it.
    """
    eligible = requests.where(F.col("history_rows") >= MIN_ROWS).withColumns(
        {"day_of_year": F.dayofyear("target_date"), "weekday": weekday_monday0("target_date")})
    days = eligible.select(*SERIES_KEYS, *DAY).distinct()
    # The groups are small in bytes but costly in CPU, so both sides are
    # hash-partitioned to an explicit task count (adaptive execution would
    # otherwise merge them into a few partitions by size).
    tasks = max(4 * train.sparkSession.sparkContext.defaultParallelism, 1)
    scored = (train.repartition(tasks, *SERIES_KEYS).groupBy(*SERIES_KEYS)
              .cogroup(days.repartition(tasks, *SERIES_KEYS).groupBy(*SERIES_KEYS))
              .applyInPandas(_fit_and_score, PREDICTION_SCHEMA))
    return eligible.join(scored, [*SERIES_KEYS, *DAY]).drop(*DAY)


def _requests_and_training(spark: SparkSession, data_dir: str):
    """The requests with their history rows, and the training rows of the series asked about."""
    requests = read_table(spark, data_dir, "whatif_requests")
    asked = requests.select(*SERIES_KEYS).distinct()
    raw = read_table(spark, data_dir, "daily_sales").join(asked, SERIES_KEYS, "left_semi")
    train = training_rows(current_history(raw))
    return train, with_history_rows(requests, train)


def _scored(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """All requests, and those with predictions; the training rows are stored once for both."""
    checkpoint_root(spark)
    train, _ = _requests_and_training(spark, data_dir)
    train = train.checkpoint(eager=True)
    requests = with_history_rows(read_table(spark, data_dir, "whatif_requests"), train)
    return requests, score_requests(train, requests)


def whatif_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each request: its series' usable history rows and whether that is enough."""
    _, requests = _requests_and_training(spark, data_dir)
    return requests.select("request_id", "store_nbr", "family", "history_rows",
                           (F.col("history_rows") >= MIN_ROWS).alias("eligible"))


def what_if_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request answered by its series' forest (null when not enough history)."""
    requests, scored = _scored(spark, data_dir)
    answered = scored.select("request_id", F.when(F.col("is_promo"), F.col("with_promo")).otherwise(F.col("without_promo"))
                             .alias("predicted_sales"))
    return requests.join(answered, "request_id", "left").select(
        "request_id", "store_nbr", "family", "target_date", "is_promo", "history_rows", "predicted_sales")


def whatif_promo_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """For eligible requests: predictions with and without promotion, and the difference."""
    _, scored = _scored(spark, data_dir)
    return scored.select("request_id", "store_nbr", "family", "target_date", "with_promo", "without_promo",
                         (F.col("with_promo") - F.col("without_promo")).alias("uplift"))
