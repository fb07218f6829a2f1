"""The forecast grid: series × the days after the last observed date.

The horizon start is a scalar subquery, one value that Spark plans.  Families are
expanded into days, and a list of stores into rows; stores that come from the data
are joined by day, so that neither families nor stores are gathered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import weekday_number


def horizon_dates(last_date: Column, horizon: int = 7) -> Column:
    """The ``horizon`` days after ``last_date``, as an array to explode."""
    return F.sequence(F.date_add(last_date, 1), F.date_add(last_date, horizon))


def family_days(features: DataFrame, horizon: int = 7, onpromotion: int = 0,
                weekday: str = "sunday1") -> DataFrame:
    """Every trained family on each of the ``horizon`` days after the last date."""
    last = features.select(F.max("date")).scalar()
    days = features.select("family").distinct().withColumn("forecast_date", F.explode(horizon_dates(last, horizon)))
    d = F.col("forecast_date")
    return days.select("family", "forecast_date", F.dayofyear(d).alias("day_of_year"),
                       weekday_number(d, weekday).alias("day_of_week"), F.month(d).alias("month"),
                       F.lit(int(onpromotion)).alias("onpromotion"))


def in_stores(days: DataFrame, features: DataFrame, horizon: int = 7,
              stores: Sequence[int] | None = (1, 2, 3)) -> DataFrame:
    """The rows of ``days`` for each listed store, or for every store of ``features``."""
    if stores is not None:
        return days.select(F.explode(F.array(*[F.lit(int(s)) for s in stores])).alias("store_nbr"), "*")
    last = features.select(F.max("date")).scalar()
    open_days = features.select("store_nbr").distinct().withColumn("forecast_date", F.explode(horizon_dates(last, horizon)))
    return open_days.join(days, "forecast_date").select("store_nbr", *days.columns)


def future_grid(features: DataFrame, horizon: int = 7, stores: Sequence[int] | None = (1, 2, 3)) -> DataFrame:
    """Stores × trained families × the ``horizon`` days after the last date.

    ``stores=None`` pairs every store of the training rows with every family
    of the training rows.  Pairs without history are included; the alert
    join drops them later.
    """
    return in_stores(family_days(features, horizon), features, horizon, stores)
