"""Stock jobs, restored histories and the replayed forecasts on rows made up for these tests."""

import datetime as dt

from pyspark.sql import functions as F
from shelfcast.plans import forecast, stock
from shelfcast.sources.history import current_history, history_as_of, valid_history, version_periods

DAY = dt.date(2017, 8, 1)


def day(n):
    return DAY + dt.timedelta(days=n)


def test_moves_fill_the_largest_shortages_from_the_largest_surpluses(spark):
    needs = spark.createDataFrame(
        [("A", 1, 5, 0), ("A", 2, 5, 0), ("A", 3, 2, 0), ("A", 4, 0, 7), ("A", 5, 0, 3), ("B", 1, 4, 0), ("C", 9, 0, 4)],
        "family string, store_nbr int, shortage bigint, surplus bigint")
    assert sorted(map(tuple, stock.match_stores(needs).collect())) == [("A", 4, 1, 5), ("A", 4, 2, 2), ("A", 5, 2, 3)]


def test_sales_belong_to_the_next_count(spark):
    counts = spark.createDataFrame([(1, "A", day(0), 10.0), (1, "A", day(2), 4.0), (1, "A", day(9), 20.0), (2, "A", day(1), 1.0)],
                                   "store_nbr int, family string, day date, on_hand double")
    sales = spark.createDataFrame([(1, "A", day(n), s) for n, s in ((0, 100.0), (1, 2.0), (2, 3.0), (3, -1.0), (10, 50.0))],
                                  "store_nbr int, family string, date date, sales double")
    rows = stock.reconcile_counts(counts, sales).orderBy("from_date").collect()
    assert [tuple(r)[2:] for r in rows] == [(day(0), day(2), 10.0, 4.0, 5.0, 2, -1.0), (day(2), day(9), 4.0, 20.0, -1.0, 1, 15.0)]


def test_any_past_history_can_be_restored(spark):
    loads = [dt.datetime(2017, 8, d) for d in (2, 3, 4)]
    raw = spark.createDataFrame(
        [(1, "2017-08-01", 1, "A", 5.0, 0, loads[0]), (2, "2017-08-01", 1, "A", None, 1, loads[1]),
         (3, "2017-08-01", 1, "A", 7.0, 1, loads[1]), (3, "2017-08-01", 1, "A", 7.0, 1, loads[1]),
         (4, "2017-08-01", 1, "A", 7.0, 1, loads[2]), (5, "2017-08-01", 1, "a", 1.0, 0, loads[2])],
        "id bigint, date string, store_nbr int, family string, sales double, onpromotion int, ingested_at timestamp")
    periods = version_periods(valid_history(raw))
    assert sorted(r["id"] for r in periods.collect()) == [1, 3, 4, 5]
    for load in loads:
        expected = current_history(raw.where(F.col("ingested_at") <= F.lit(load)))
        assert sorted(history_as_of(periods, load).collect()) == sorted(expected.collect())


def test_replayed_forecasts_know_only_the_past(spark):
    rows = [(store, family, day(n), float(store + n % 7), n % 2) for store in (1, 2) for family in ("A", "B")
            for n in range(40) if family == "A" or n >= 35]
    history = spark.createDataFrame(rows + [(1, "A", day(40), None, 0)],
                                    "store_nbr int, family string, date date, sales double, onpromotion int")
    replayed = forecast.replay_forecasts(history, weeks=12, fit_days=14).toPandas()
    last = day(39)
    assert set(replayed["family"]) == {"A"}
    assert sorted(set(replayed["cutoff"])) == [last - dt.timedelta(days=7 * k) for k in (5, 4, 3, 2, 1)]
    assert ((replayed["date"] - replayed["cutoff"]).map(lambda d: d.days).between(1, 7)).all()
    assert replayed["predicted_sales"].between(1, 8).all()
    assert (replayed.groupby("date")["predicted_sales"].nunique() == 1).all()
    repeated = replayed[replayed["naive_sales"].notna()]
    assert (repeated["naive_sales"] == repeated["sales"]).all() and len(repeated) == len(replayed) - 4
    report = forecast.backtest_report(spark.createDataFrame(replayed)).collect()
    assert len(report) == 5


def test_nothing_to_replay(spark):
    empty = spark.createDataFrame([], "store_nbr int, family string, date date, sales double, onpromotion int")
    assert forecast.replay_forecasts(empty).collect() == []
