"""Job steps that write tables: feed split, finished days, alert dedupe
rewrite, and the reporting view's one-year cut (rows made up for the test)."""

import datetime as dt

from pyspark.sql import functions as F

from shelfcast.plans import history, stored
from shelfcast.schemas import ALERT_DOC, RAW_DAILY_SALES
from shelfcast.sources import store

UTC = dt.timezone.utc


def test_dedupe_rewrite_keeps_one_document_per_alert(spark, tmp_path):
    doc = (None, None, "P1", "S1", "2024-01-02 10:00:30", "REALTIME_SPIKE",
           "Real-time surge! 60 items sold in last minute.", "CRITICAL")
    docs = spark.createDataFrame([(f"{i:024x}",) + doc for i in range(3)] +
                                 [("f" * 24, "DAIRY", 1, None, None, "2017-09-01", "DROP",
                                   "Demand Drop: -40.0% decrease expected.", None)], ALERT_DOC)
    stored.rewrite_deduplicated(spark, docs, str(tmp_path / "alerts"))
    rewritten = store.read_latest_run(spark, str(tmp_path / "alerts"))
    assert rewritten.count() == 2
    assert rewritten.agg(F.sum("copies")).first()[0] == 4


def test_reporting_slice_keeps_every_row_of_the_chosen_years(spark):
    t0 = dt.datetime(2017, 9, 1, tzinfo=UTC)
    rows = [(i, f"{2016 + i % 2}-03-0{1 + i % 5}", 1 + i % 4, "DAIRY", 1.0, 0, t0) for i in range(40)]
    dated = history.dated_rows(spark.createDataFrame(rows, RAW_DAILY_SALES))
    assert history.reporting_slice(dated).count() == 30
    one_year = history.reporting_slice(dated, year=2017)
    assert one_year.count() == 10 and one_year.where(F.year("date") != 2017).count() == 0
