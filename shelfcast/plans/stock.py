"""Jobs that hold stock counts against what was sold.

Counts are taken after closing time, so a count already lacks what was sold on
its day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import utc_date
from shelfcast.plans.stored import latest_stock
from shelfcast.schemas import SERIES_KEYS
from shelfcast.sources.history import load_current_history
from shelfcast.sources.tables import read_table

#: Days of sales that a store should have in stock.
COVER_DAYS = 7


def sales_since(spark: SparkSession, data_dir: str, counts: DataFrame, days_before: int = 0) -> DataFrame:
    """Usable sales of the current history from ``days_before`` days before the first count on."""
    first = counts.select(F.date_format(F.date_sub(F.min("day"), days_before), "yyyy-MM-dd")).scalar()
    history = load_current_history(spark, data_dir, since=first)
    return history.where(F.col("sales").isNotNull() & ~F.isnan("sales")).select(*SERIES_KEYS, "date", "sales")


def reconcile_counts(counts: DataFrame, sales: DataFrame) -> DataFrame:
    """What changed between two counts that sales don't explain.

    ``counts`` has one row per series and ``day``, ``sales`` one per series and
    ``date``.  Both meet once, dealt by series: a sale belongs to the next count of
    its own day or later, so the counts before a row number its period.
    """
    rows = (counts.select(*SERIES_KEYS, F.col("day").alias("date"), "on_hand")
            .unionByName(sales, allowMissingColumns=True))
    counted = F.col("on_hand").isNotNull()
    earlier = (Window.partitionBy(*SERIES_KEYS).orderBy("date", counted)
               .rowsBetween(Window.unboundedPreceding, -1))
    periods = (rows.withColumn("period", F.count("on_hand").over(earlier))
               .groupBy(*SERIES_KEYS, "period")
               .agg(F.max(F.when(counted, F.col("date"))).alias("to_date"), F.max("on_hand").alias("closing"),
                    F.coalesce(F.sum("sales"), F.lit(0.0)).alias("sold"), F.count("sales").alias("sales_days")))
    in_order = Window.partitionBy(*SERIES_KEYS).orderBy("period")
    return (periods.withColumns({"from_date": F.lag("to_date").over(in_order), "opening": F.lag("closing").over(in_order)})
            .where(F.col("from_date").isNotNull() & F.col("to_date").isNotNull())
            .select(*SERIES_KEYS, "from_date", "to_date", "opening", "closing", "sold", "sales_days",
                    (F.col("closing") - F.col("opening") + F.col("sold")).alias("difference")))


def stock_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goods that came in (above 0) or went missing (below 0) between consecutive counts."""
    counts = latest_stock(read_table(spark, data_dir, "stock_levels").withColumn("day", utc_date("counted_at")), "day")
    return reconcile_counts(counts, sales_since(spark, data_dir, counts))


def match_stores(needs: DataFrame) -> DataFrame:
    """Units to move between stores, the largest shortages and surpluses first.

    ``needs`` has family, store_nbr, ``shortage`` and ``surplus`` in whole units, one
    of them above 0.  Laid end to end, the shortages of a family cover a stretch of
    units, and so do its surpluses.  Cut at every end of either, each piece lies in
    one shortage and one surplus: the move from this store to that one.
    """
    short = F.col("shortage") > 0
    largest_first = Window.partitionBy("family", short).orderBy(F.desc(F.greatest("shortage", "surplus")), "store_nbr")
    ends = needs.withColumn("end", F.sum(F.greatest("shortage", "surplus")).over(largest_first))
    by_end = Window.partitionBy("family").orderBy("end", "store_nbr")
    onwards = by_end.rowsBetween(Window.currentRow, Window.unboundedFollowing)

    def next_store(condition):
        return F.first(F.when(condition, F.col("store_nbr")), ignorenulls=True).over(onwards)

    return (ends.select("family", next_store(~short).alias("from_store"), next_store(short).alias("to_store"),
                        (F.col("end") - F.lag("end", 1, 0).over(by_end)).alias("units"))
            .where(F.col("from_store").isNotNull() & F.col("to_store").isNotNull() & (F.col("units") > 0)))


def stock_transfer_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves of spare stock to stores that hold less than they sold in the week up to their count.

    A shortage never exceeds what the store has room for.
    """
    stock = latest_stock(read_table(spark, data_dir, "stock_levels")).withColumn("day", utc_date("counted_at"))
    sales = sales_since(spark, data_dir, stock, COVER_DAYS - 1)
    week = F.col("date").between(F.date_sub("day", COVER_DAYS - 1), F.col("day"))
    demand = (sales.join(stock, SERIES_KEYS).where(week).groupBy(*SERIES_KEYS)
              .agg(F.sum("sales").alias("demand"), F.first("on_hand").alias("on_hand"), F.first("capacity").alias("capacity")))
    wanted = F.least("demand", F.nanvl("capacity", F.lit(None).cast("double")))
    needs = demand.select(
        *SERIES_KEYS, F.greatest(F.ceil(F.round(wanted - F.col("on_hand"), 3)), F.lit(0)).alias("shortage"),
        F.greatest(F.floor(F.round(F.col("on_hand") - F.col("demand"), 3)), F.lit(0)).alias("surplus"))
    return match_stores(needs.where((F.col("shortage") > 0) | (F.col("surplus") > 0)))
