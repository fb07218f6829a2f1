"""History jobs: load, merge, extract, validate and describe the sales history.

Each public job takes ``(spark, data_dir)``, where ``data_dir`` holds the
``daily_sales`` table, and returns a DataFrame.  The jobs that store results
write them under the session's shared checkpoint folder.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import (iso_weekday, promo_flag, strict_date, weekday_monday0,
                                       year_range)
from shelfcast.functions.rules import CHANGE_THRESHOLD, MIN_BASELINE, relative_change
from shelfcast.operators.series import (DEFAULT_SINCE, DEFAULT_STORES, date_gaps, moving_average, recent_rows,
                                        series_row_counts as _series_row_counts, training_slice)
from shelfcast.schemas import HISTORY, HISTORY_KEYS, RAW_DAILY_SALES, SERIES_KEYS
from shelfcast.session import scratch_path
from shelfcast.sources import store
from shelfcast.sources.csv_files import read_csv, write_csv
from shelfcast.sources.history import (HISTORY_COLUMNS, load_current_history, read_csv_history,
                                       rejection_reason, valid_history, version_periods)
from shelfcast.sources.tables import read_table, table_path

LOG = logging.getLogger(__name__)

QUALITY_CHECKS = ("bad_date", "null_store", "null_family", "null_sales", "nan_sales",
                  "negative_sales", "null_onpromotion", "repeated_row", "superseded")


#: A load fails if a larger share of its rows has no real date, store or family.
MAX_BAD_SHARE = 0.5


def _usable_sales():
    return F.col("sales").isNotNull() & ~F.isnan("sales")


# -- validation and loading ----------------------------------------------------

def quality_counts(raw: DataFrame) -> DataFrame:
    """Count raw-history defects by kind: one row per check, zeros included.

    Rows are first collapsed to distinct rows with their multiplicity (a
    partial aggregate, so copies merge before the shuffle); every count is
    then one pass over the distinct rows.  'superseded' counts distinct
    valid rows that are not the current version of their key, which is the
    number of distinct valid rows minus the number of valid keys.
    """
    distinct = raw.groupBy(*HISTORY_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    d = F.col("_date")
    good = d.isNotNull() & F.col("store_nbr").isNotNull() & F.col("family").isNotNull()

    def rows_where(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("long")

    counts = distinct.withColumn("_date", strict_date("date")).agg(
        rows_where(d.isNull()).alias("bad_date"),
        rows_where(F.col("store_nbr").isNull()).alias("null_store"),
        rows_where(F.col("family").isNull()).alias("null_family"),
        rows_where(F.col("sales").isNull()).alias("null_sales"),
        rows_where(F.isnan("sales")).alias("nan_sales"),
        rows_where(F.col("sales") < 0).alias("negative_sales"),
        rows_where(F.col("onpromotion").isNull()).alias("null_onpromotion"),
        (F.coalesce(F.sum("n"), F.lit(0)) - F.count(F.lit(1))).cast("long").alias("repeated_row"),
        (F.count(F.when(good, F.lit(1)))
         - F.count_distinct(F.when(good, F.struct("store_nbr", "family", "_date"))))
        .cast("long").alias("superseded"))
    stack = ", ".join(f"'{c}', {c}" for c in QUALITY_CHECKS)
    return counts.select(F.expr(f"stack({len(QUALITY_CHECKS)}, {stack}) AS (check, rows)"))


def check_bad_share(raw: DataFrame, most: float | None) -> dict:
    """Numbers of all and of rejected rows; a ``ValueError`` when more than the share ``most`` is rejected."""
    totals = raw.select(rejection_reason(raw).alias("reason")).agg(
        F.count(F.lit(1)).alias("rows"), F.count("reason").alias("rejected")).first().asDict()
    if most is not None and totals["rejected"] > most * totals["rows"]:
        raise ValueError(f"load rejected: {totals['rejected']} of {totals['rows']} rows are bad")
    return totals


def load_history(spark: SparkSession, raw: DataFrame, history_path: str, quarantine_path: str,
                 report_path: str | None = None, max_bad_share: float | None = None) -> dict:
    """Validate one raw load and store it.

    Rejected rows go to the quarantine table with their reason and the load
    time; valid rows are appended to the history table.  The defect report
    is stored with the load time.  When ``max_bad_share`` is set and the
    share of rejected rows is above it, the load fails before anything is
    written.
    """
    loaded_at = F.current_timestamp()
    tagged = raw.withColumn("reason", rejection_reason(raw))
    report = quality_counts(raw).withColumn("loaded_at", loaded_at).checkpoint(eager=True)
    totals = check_bad_share(raw, max_bad_share)
    (tagged.where(F.col("reason").isNotNull())
           .withColumn("quarantined_at", loaded_at)
           .write.mode("append").parquet(quarantine_path))
    valid_history(raw).write.mode("append").parquet(history_path)
    if report_path:
        report.write.mode("append").parquet(report_path)
    return totals


def load_sales_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw extract into a fresh history table and return its rows.

    Every valid input row appears once per copy; rejected rows are in the
    quarantine table next to it.
    """
    root = scratch_path(spark, "history-load")
    raw = read_table(spark, data_dir, "daily_sales")
    load_history(spark, raw, f"{root}/history", f"{root}/quarantine", f"{root}/load_report")
    return spark.read.schema(HISTORY).parquet(f"{root}/history").select(*HISTORY_COLUMNS)


def upsert_sales_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the extract into a history store; one row per key, latest version."""
    path = scratch_path(spark, "history-store") + "/history"
    store.merge_history(spark, valid_history(read_table(spark, data_dir, "daily_sales")), path)
    return store.current_stored_history(spark, path)


def history_quality_report(spark: SparkSession, data_dir: str, path: str | None = None,
                           max_bad_share: float = MAX_BAD_SHARE) -> DataFrame:
    """Defect counts of the raw history, one row per check, as stored for the load.

    The report is stored at ``path`` with the load's time.  Too large a share of
    rows that can't enter the history fails the load.
    """
    raw = read_table(spark, data_dir, "daily_sales")
    path = path or scratch_path(spark, "quality-report") + "/report"
    report = store.published(quality_counts(raw).withColumn("loaded_at", F.current_timestamp()), path)
    check_bad_share(raw, max_bad_share)
    return report.drop("loaded_at")


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys held in two or more distinct versions, with the spread of their sales."""
    valid = valid_history(read_table(spark, data_dir, "daily_sales")).distinct()
    usable = F.when(_usable_sales(), F.col("sales"))
    latest = F.max(F.struct("ingested_at", "id", "sales"))
    return (valid.groupBy(*HISTORY_KEYS)
                 .agg(F.count(F.lit(1)).alias("versions"), F.min(usable).alias("min_sales"),
                      F.max(usable).alias("max_sales"), latest.alias("_v"))
                 .where(F.col("versions") >= 2)
                 .select(*HISTORY_KEYS, "versions", "min_sales", "max_sales",
                         F.col("_v.sales").alias("current_sales"),
                         F.col("_v.ingested_at").alias("last_ingested_at")))


# -- extracts and dashboard views -----------------------------------------------

def year_extract(history: DataFrame, year: int = 2017,
                 stores: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """One calendar year of the listed stores, every column."""
    return history.where(F.col("store_nbr").isin(list(stores)) & year_range("date", year))


def dated_rows(raw: DataFrame) -> DataFrame:
    """Raw rows with a real yyyy-MM-dd date, date typed; nothing else checked."""
    return (raw.withColumn("date", strict_date("date")).where(F.col("date").isNotNull())
               .select(*HISTORY_COLUMNS))


def write_store_year_extract(spark: SparkSession, raw: DataFrame, path: str, year: int = 2017,
                             stores: Sequence[int] = (1, 2, 3)) -> dict:
    """Write the year extract as CSV with a header and report what it holds."""
    write_csv(year_extract(dated_rows(raw), year, stores), path)
    written = read_csv(spark, path, HISTORY)
    summary = written.agg(F.array_sort(F.collect_set("store_nbr")).alias("stores"),
                          F.count(F.lit(1)).alias("rows")).first()
    report = {"stores": list(summary["stores"]), "rows": summary["rows"]}
    LOG.info("extract at %s: %s", path, report)
    return report


def extract_store_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2017 extract of stores 1-3, written as CSV and read back."""
    path = scratch_path(spark, "extract") + "/store_1_2_3_2017"
    write_store_year_extract(spark, read_table(spark, data_dir, "daily_sales"), path)
    return read_csv(spark, path, HISTORY)


def reporting_slice(history: DataFrame, stores: Sequence[int] = (1, 2, 3),
                    year: int | None = None) -> DataFrame:
    """Every row of the listed stores, of one ``year`` if given."""
    kept = history.where(F.col("store_nbr").isin(list(stores)))
    return kept if year is None else kept.where(year_range("date", year))


def history_sources(data_dir: str, stored_history: str | None = None,
                    three_store_extract: str | None = None,
                    one_store_extract: str | None = None) -> list[dict]:
    """The dashboard's source order: stored history, three-store extract,
    one-store extract, then the raw table of ``data_dir``."""
    sources = []
    if stored_history:
        sources.append({"path": stored_history, "format": "parquet", "schema": HISTORY})
    for extract in (three_store_extract, one_store_extract):
        if extract:
            sources.append({"path": extract, "csv": True})
    sources.append({"path": table_path(data_dir, "daily_sales"), "format": "parquet",
                    "schema": RAW_DAILY_SALES, "raw": True})
    return sources


def first_history(spark: SparkSession, sources: list[dict]) -> DataFrame:
    """History rows (date typed) from the first source that exists and has rows."""
    from shelfcast.session import use_utc
    use_utc(spark)
    for src in sources:
        if src.get("csv"):
            if store.path_exists(spark, src["path"]):
                df = read_csv_history(spark, src["path"]).where(F.col("date").isNotNull())
                if not df.isEmpty():
                    return df
            continue
        try:
            df = store.read_first_available(spark, [src])
        except ValueError:
            continue
        df = df.select(*HISTORY_COLUMNS)
        return dated_rows(df) if src.get("raw") else df
    raise ValueError("no history source has rows: " + ", ".join(s["path"] for s in sources))


def reporting_history(spark: SparkSession, data_dir: str, year: int | None = None,
                      sources: list[dict] | None = None) -> DataFrame:
    """The history that reports show: stores 1-3, all years or the one given.

    The history comes from the first of ``sources`` that exists and has rows
    (by default only the raw table of ``data_dir``); a ``ValueError`` names
    every source tried when none has rows.
    """
    sources = sources or history_sources(data_dir)
    return reporting_slice(first_history(spark, sources), year=year)


def history_source_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """History from the first source with rows, trying a stored history table,
    then the three-store extract, then the one-store extract, then the raw table.

    Here no history store has been written yet, so the three-store extract
    (written first from the raw table) is the one found.
    """
    root = scratch_path(spark, "fallback")
    extract = f"{root}/store_1_2_3_2017"
    write_store_year_extract(spark, read_table(spark, data_dir, "daily_sales"), extract)
    sources = history_sources(data_dir, stored_history=f"{root}/history",
                              three_store_extract=extract,
                              one_store_extract=f"{root}/store1_2017")
    return first_history(spark, sources)


def sales_kpis(history: DataFrame, approximate: bool = False, rsd: float = 0.02) -> DataFrame:
    """Total sales (nulls and NaN left out, 0 when none), families and stores.

    ``approximate`` counts distinct families and stores with HyperLogLog++
    sketches, which merge partially per task instead of shuffling every
    distinct value.
    """
    distinct = (lambda c: F.approx_count_distinct(c, rsd)) if approximate else F.count_distinct
    return history.agg(
        F.coalesce(F.sum(F.when(_usable_sales(), F.col("sales"))), F.lit(0.0)).alias("total_sales"),
        distinct(F.col("family")).cast("long").alias("families"),
        distinct(F.col("store_nbr")).cast("long").alias("stores"))


def reporting_kpis(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """Total sales, families and stores of the reporting history, for all years or one."""
    raw = read_table(spark, data_dir, "daily_sales")
    return sales_kpis(reporting_slice(dated_rows(raw), year=year))


def approx_dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures over every store and year, with approximate distinct counts."""
    return sales_kpis(dated_rows(read_table(spark, data_dir, "daily_sales")), approximate=True)


# -- per-series views of the current history -------------------------------------

def recent_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current history of stores 1-3 since 2017-07-01, all columns."""
    return training_slice(load_current_history(spark, data_dir, DEFAULT_SINCE, DEFAULT_STORES))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day of year, month and the three weekday numberings of every history row."""
    h = load_current_history(spark, data_dir)
    d = F.col("date")
    return h.select("store_nbr", "family", "date", F.dayofyear(d).alias("day_of_year"),
                    F.month(d).alias("month"), F.dayofweek(d).alias("day_of_week"),
                    iso_weekday(d).alias("iso_weekday"), weekday_monday0(d).alias("weekday_mon0"))


def moving_average_7(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing seven-row moving average of every series over its whole history."""
    h = load_current_history(spark, data_dir).select("store_nbr", "family", "date", "sales")
    return moving_average(h)


def series_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, usable sales rows and date range of every series."""
    return _series_row_counts(load_current_history(spark, data_dir))


def series_recent_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ten latest rows of every series, ranked from the latest."""
    h = load_current_history(spark, data_dir).select("store_nbr", "family", "date", "sales",
                                                     "onpromotion")
    return recent_rows(h, n).withColumn("rank", F.col("rank").cast("int"))


def series_date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of missing days inside every series."""
    return date_gaps(load_current_history(spark, data_dir))


def dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stores and families of the current history, for selection lists."""
    h = load_current_history(spark, data_dir)
    stores = h.select(F.lit("store").alias("kind"),
                      F.col("store_nbr").cast("string").alias("value")).distinct()
    families = h.select(F.lit("family").alias("kind"), F.col("family").alias("value")).distinct()
    return stores.unionByName(families)


def top_series_by_sales(spark: SparkSession, data_dir: str, n: int = 10,
                        days: int = 28) -> DataFrame:
    """The ``n`` series that sold most over the last ``days`` days of history.

    The window end is a scalar subquery over the history; the ranking is a
    top-k (each task keeps its best ``n`` rows) rather than a full sort.
    """
    h = load_current_history(spark, data_dir)
    last = h.select(F.max("date")).scalar()
    recent = h.where((F.col("date") >= F.date_sub(last, days - 1)) & (F.col("date") <= last))
    totals = (recent.groupBy(*SERIES_KEYS)
                    .agg(F.sum(F.when(_usable_sales(), F.col("sales"))).alias("total_sales"))
                    .where(F.col("total_sales").isNotNull()))
    top = totals.orderBy(F.col("total_sales").desc(), F.col("store_nbr").asc(),
                         F.col("family").asc()).limit(n)
    w = Window.orderBy(F.col("total_sales").desc(), F.col("store_nbr").asc(), F.col("family").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "store_nbr", "family",
                      "total_sales")


def approx_sales_quantiles(spark: SparkSession, data_dir: str,
                           accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of daily sales per family.

    ``percentile_approx`` keeps a mergeable sketch per group, so a family
    with a large share of the rows never gathers its values in one place;
    its rank error is at most rows / ``accuracy``.
    """
    h = load_current_history(spark, data_dir).where(_usable_sales())
    q = F.percentile_approx("sales", [0.5, 0.9], accuracy)
    return (h.groupBy("family").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
             .select("family", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def promo_lift_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sales on promotion and plain days per family and weekday, and the lift."""
    h = (load_current_history(spark, data_dir)
         .where(_usable_sales() & F.col("onpromotion").isNotNull()))
    promo = F.col("onpromotion") > 0
    plain = F.col("onpromotion") == 0
    agg = (h.groupBy("family", F.dayofweek("date").alias("day_of_week"))
            .agg(F.count(F.when(promo, F.lit(1))).alias("promo_rows"),
                 F.count(F.when(plain, F.lit(1))).alias("plain_rows"),
                 F.avg(F.when(promo, F.col("sales"))).alias("promo_mean"),
                 F.avg(F.when(plain, F.col("sales"))).alias("plain_mean")))
    return agg.withColumn("lift", F.try_divide(F.col("promo_mean"), F.col("plain_mean")) - 1)


def whatif_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-series what-if training rows: day of year, Monday-based weekday, promotion flag."""
    h = load_current_history(spark, data_dir).where(_usable_sales())
    return h.select("store_nbr", "family", "date", F.dayofyear("date").alias("day_of_year"),
                    weekday_monday0("date").alias("weekday"),
                    promo_flag("onpromotion").alias("is_promo"), "sales")


def weekly_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold per store and ISO week (Monday start) over the current history.

    ``week_start`` is the Monday of the week; ``family_days`` counts the
    store's family rows in it and ``sales_rows`` those with a usable value.
    """
    h = load_current_history(spark, data_dir)
    week_start = F.date_sub("date", weekday_monday0("date"))
    return (h.groupBy("store_nbr", week_start.alias("week_start"))
             .agg(F.coalesce(F.sum(F.when(_usable_sales(), F.col("sales"))), F.lit(0.0))
                   .alias("total_sales"),
                  F.count(F.lit(1)).alias("family_days"),
                  F.count(F.when(_usable_sales(), F.lit(1))).alias("sales_rows")))


def daily_demand_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a series sold over 30% more or less than in its seven rows before.

    Only baselines above 10 units count, as for the forecast's alerts.
    """
    h = load_current_history(spark, data_dir).where(_usable_sales())
    before = Window.partitionBy(*SERIES_KEYS).orderBy("date").rowsBetween(-7, -1)
    change = relative_change("sales", "baseline")
    anomaly = F.when(change > CHANGE_THRESHOLD, "SPIKE").when(change < -CHANGE_THRESHOLD, "DROP")
    return (h.select(*HISTORY_KEYS, "sales", F.avg("sales").over(before).alias("baseline"))
             .where(F.col("baseline") > MIN_BASELINE)
             .withColumn("change", change).withColumn("anomaly", anomaly)
             .where(F.col("anomaly").isNotNull()))


def sales_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of the sales history with the time during which it was current."""
    return version_periods(valid_history(read_table(spark, data_dir, "daily_sales")))
