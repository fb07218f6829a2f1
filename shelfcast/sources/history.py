"""The daily sales history: raw extract, validation and the current version.

Raw rows arrive as nightly extracts and are dirty: the same row loaded twice,
corrections that re-send a store, family and day with a new id and a later
``ingested_at``, junk date texts, missing keys.  The functions here turn that
into

* ``valid_history``: rows with a real ``yyyy-MM-dd`` date and both keys, one
  row per input row (copies kept), with a typed date;
* ``current_history``: one row per (store_nbr, family, date), the version
  with the latest ``ingested_at`` and then the larger ``id``.

Family names are compared exactly: 'DAIRY', 'dairy' and 'DAIRY ' are
different series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import strict_date
from shelfcast.schemas import HISTORY_KEYS, RAW_DAILY_SALES, SERIES_KEYS
from shelfcast.session import use_utc
from shelfcast.sources.csv_files import read_csv

HISTORY_COLUMNS = [f.name for f in RAW_DAILY_SALES.fields]


def read_csv_history(spark: SparkSession, path: str) -> DataFrame:
    """Every row of a history kept in CSV files with a header, date typed.

    Only the date changes: text that is no real ``yyyy-MM-dd`` date is null.
    """
    use_utc(spark)
    return (read_csv(spark, path, RAW_DAILY_SALES).withColumn("date", strict_date("date"))
            .select(*HISTORY_COLUMNS))


def rejection_reason(raw: DataFrame):
    """The first reason a raw row cannot enter the history, or null when valid."""
    parsed = strict_date("date")
    return (F.when(parsed.isNull(), F.lit("bad_date"))
             .when(F.col("store_nbr").isNull(), F.lit("null_store"))
             .when(F.col("family").isNull(), F.lit("null_family")))


def valid_history(raw: DataFrame) -> DataFrame:
    """Rows with a real yyyy-MM-dd date and non-null store and family, date typed.

    Every valid input row gives one output row; copies are kept.
    """
    return (raw.withColumn("date", strict_date("date"))
               .where(F.col("date").isNotNull() & F.col("store_nbr").isNotNull()
                      & F.col("family").isNotNull())
               .select(*HISTORY_COLUMNS))


def latest_versions(history: DataFrame, keys=HISTORY_KEYS) -> DataFrame:
    """Keep, per key, the row with the latest ``ingested_at``, ties to the larger ``id``.

    The rows are dealt by series and sorted by day, which is also what windows
    and aggregates over a series need: they follow without another exchange.
    """
    others = [c for c in history.columns if c not in keys and c not in ("ingested_at", "id")]
    newest_first = Window.partitionBy(*keys).orderBy(*[F.desc(c) for c in ("ingested_at", "id", *others)])
    return (history.repartition(*SERIES_KEYS).withColumn("_version", F.row_number().over(newest_first))
            .where(F.col("_version") == 1).drop("_version"))


def version_periods(history: DataFrame) -> DataFrame:
    """Every version of each store, family and day with the time during which it was current.

    ``valid_from`` is when the version was loaded, ``valid_to`` when the next one
    was (null for the current version).  Sorted by load time and id, the last row
    of each load time is its version, and the row after that one ends it.
    """
    loads = Window.partitionBy(*HISTORY_KEYS).orderBy("ingested_at", "id")
    periods = history.withColumn("valid_to", F.lead("ingested_at").over(loads))
    return (periods.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("ingested_at")))
            .select(*HISTORY_KEYS, "id", "sales", "onpromotion", F.col("ingested_at").alias("valid_from"), "valid_to"))


def history_as_of(periods: DataFrame, moment) -> DataFrame:
    """The history as it stood at ``moment``, restored from ``version_periods``."""
    moment = F.lit(moment).cast("timestamp")
    return (periods.where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))
            .withColumnRenamed("valid_from", "ingested_at").select(*HISTORY_COLUMNS))


def current_history(raw: DataFrame, since: str | Column | None = None, stores: Sequence[int] | None = None) -> DataFrame:
    """One row per (store_nbr, family, date): the latest valid version.

    ``since`` (a ``yyyy-MM-dd`` text, or a scalar subquery that gives one) and ``stores`` bound the raw rows that are
    read: valid date texts sort like their dates, so both reach the scan.
    """
    if since is not None:
        raw = raw.where(F.col("date") >= since)
    if stores is not None:
        raw = raw.where(F.col("store_nbr").isin(list(stores)))
    return latest_versions(valid_history(raw))


def load_current_history(spark: SparkSession, data_dir: str, since: str | Column | None = None,
                         stores: Sequence[int] | None = None) -> DataFrame:
    """Current history from the ``daily_sales`` table under ``data_dir``."""
    from shelfcast.sources.tables import read_table
    return current_history(read_table(spark, data_dir, "daily_sales"), since, stores)
