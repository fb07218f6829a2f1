"""Scalar rules and per-series windows on small hand-made rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfcast.functions.dates import iso_weekday, strict_date, weekday_monday0
from shelfcast.functions.rules import alert_message, classify_demand, relative_change
from shelfcast.operators.series import (date_gaps, forecast_features, moving_average,
                                        series_baseline)

RULE_CASES = [
    # prediction, baseline, type, number shown in the message
    (500.0, 500.0, "NORMAL", None),
    (600.0, 2000.0, "RESTOCK", "600.0"),
    (130.0, 100.0, "NORMAL", None),
    (131.0, 100.0, "SPIKE", "31.0"),
    (70.0, 100.0, "NORMAL", None),
    (65.0, 100.0, "DROP", "-35.0"),
    (14.3, 11.0, "SPIKE", "30.0"),
    (100.0, 10.0, "NORMAL", None),
    (100.0, 0.0, "NORMAL", None),
    (None, 100.0, "NORMAL", None),
    (12345678.9, 20.0, "RESTOCK", "12345678.9"),
    (0.25 + 500, 1.0, "RESTOCK", "500.3"),
]


def test_alert_rules(spark):
    df = spark.createDataFrame([(p, b) for p, b, _, _ in RULE_CASES], "pred double, base double")
    out = (df.withColumn("change", relative_change("pred", "base"))
             .withColumn("kind", classify_demand("pred", "base", F.col("change")))
             .withColumn("message", alert_message("kind", "pred", "change"))).collect()
    for row, (_, _, kind, number) in zip(out, RULE_CASES):
        assert row["kind"] == kind, (row, kind)
        if number is None:
            assert row["message"] is None
        else:
            assert f"{number}" in row["message"], row["message"]
    assert out[6]["change"] == pytest.approx(0.30000000000000004)
    assert out[5]["message"] == "Demand Drop: -35.0% decrease expected."
    assert out[1]["message"] == "High demand predicted (600.0). Check stock levels."
    assert out[3]["message"] == "Demand Spike: 31.0% increase expected."


def test_weekday_numberings(spark):
    df = spark.createDataFrame([(dt.date(2017, 8, 16),), (dt.date(2017, 8, 20),)], "d date")
    rows = df.select(F.dayofweek("d"), iso_weekday("d"), weekday_monday0("d")).collect()
    assert [tuple(r) for r in rows] == [(4, 3, 2), (1, 7, 6)]


def test_strict_dates(spark):
    texts = ["2017-08-16", "2017-02-30", "31/12/2016", "2016/01/05", "", "n/a", None, "NULL",
             " 2017-08-16", "2017-08-16 ", "2017-8-16", "2017-08-16\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    parsed = [r[0] for r in df.select(strict_date("t")).collect()]
    assert parsed[0] == dt.date(2017, 8, 16)
    assert all(p is None for p in parsed[1:])


def _series(spark, sales, start=dt.date(2017, 7, 1), step=1):
    rows = [(1, "DAIRY", start + dt.timedelta(days=i * step), None if s is None else float(s), 0)
            for i, s in enumerate(sales)]
    return spark.createDataFrame(rows, "store_nbr int, family string, date date, sales double, "
                                       "onpromotion int")


def test_moving_average_rows_not_days(spark):
    ma = [r["moving_avg_7d"] for r in
          moving_average(_series(spark, [80, 10, 10, 10, 10, 10, 10, 10])).orderBy("date").collect()]
    assert ma[0] == 80 and ma[1] == 45 and ma[6] == pytest.approx(20) and ma[7] == 10
    gapped = _series(spark, [10, 30], step=30)
    assert [r["moving_avg_7d"] for r in moving_average(gapped).orderBy("date").collect()] == [10, 20]


def test_nulls_feed_neighbours_then_drop(spark):
    feats = forecast_features(_series(spark, [10, None, 30]), since="2017-01-01", stores=(1,))
    rows = feats.orderBy("date").collect()
    assert [r["moving_avg_7d"] for r in rows] == [10, 20]
    base = series_baseline(feats).first()
    assert base["peak_ma"] == 20 and base["latest_ma"] == 20 and base["rows"] == 2


def test_nan_spreads_through_frame(spark):
    ma = [r["moving_avg_7d"] for r in
          moving_average(_series(spark, [1.0, float("nan"), 3.0] + [5.0] * 7)).orderBy("date").collect()]
    assert ma[0] == 1.0
    assert all(x != x for x in ma[1:8])
    assert ma[8] == pytest.approx(33 / 7) and ma[9] == 5.0


def test_baseline_peak_and_latest(spark):
    feats = forecast_features(_series(spark, [80, 10, 10, 10, 10, 10, 10, 10]),
                              since="2017-01-01", stores=(1,))
    base = series_baseline(feats).first()
    assert base["peak_ma"] == 80 and base["latest_ma"] == 10


def test_date_gaps(spark):
    df = spark.createDataFrame(
        [(1, "A", dt.date(2017, 1, d)) for d in (1, 2, 5, 6, 8)] + [(2, "A", dt.date(2017, 1, 1))],
        "store_nbr int, family string, date date")
    gaps = sorted(tuple(r) for r in date_gaps(df).collect())
    assert gaps == [(1, "A", dt.date(2017, 1, 3), dt.date(2017, 1, 4), 2),
                    (1, "A", dt.date(2017, 1, 7), dt.date(2017, 1, 7), 1)]
