"""Loading, merging, extracts, fallback order and result replacement, on rows
built here (names and values are made up for the test)."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from shelfcast.plans import history, stored
from shelfcast.schemas import HISTORY, RAW_DAILY_SALES
from shelfcast.sources import csv_files, store
from shelfcast.sources.history import current_history, read_csv_history, valid_history

T0 = dt.datetime(2017, 8, 1, 3, 0, tzinfo=dt.timezone.utc)


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW_DAILY_SALES)


RAW_ROWS = [
    (1, "2017-08-01", 1, "DAIRY", 10.0, 0, T0),
    (1, "2017-08-01", 1, "DAIRY", 10.0, 0, T0),                         # loaded twice
    (2, "2017-08-01", 1, "DAIRY", 12.0, 1, T0 + dt.timedelta(days=3)),  # correction
    (3, "2017-08-01", 1, "dairy", 5.0, None, T0),                       # other series
    (4, "2017-08-01", 1, "DAIRY ", float("nan"), 0, T0),                # trailing space
    (5, "2017-02-30", 1, "DAIRY", 1.0, 0, T0),                          # impossible day
    (6, "n/a", 1, "DAIRY", 1.0, 0, T0),
    (7, "2017-08-02", None, "DAIRY", 1.0, 0, T0),
    (8, "2017-08-02", 2, None, 1.0, 0, T0),
    (9, "2017-08-02", 2, "CAFÉ & TÉ", -2.0, 0, T0),
    (10, "2017-08-03", 2, "CAFÉ & TÉ", None, 3, T0),
]


def _scratch():
    return tempfile.mkdtemp(prefix="shelfcast-store-test-")


def test_load_splits_rows_without_losing_any(spark):
    root = _scratch()
    raw = _raw(spark, RAW_ROWS)
    counts = history.load_history(spark, raw, f"{root}/h", f"{root}/q", f"{root}/r")
    loaded = spark.read.parquet(f"{root}/h")
    quarantined = spark.read.parquet(f"{root}/q")
    assert loaded.count() + quarantined.count() == len(RAW_ROWS) == counts["rows"]
    assert loaded.count() == 7
    reasons = sorted(r["reason"] for r in quarantined.collect())
    assert reasons == ["bad_date", "bad_date", "null_family", "null_store"]
    assert spark.read.parquet(f"{root}/r").count() == 9


def test_load_fails_above_bad_share(spark):
    root = _scratch()
    with pytest.raises(ValueError):
        history.load_history(spark, _raw(spark, RAW_ROWS), f"{root}/h", f"{root}/q",
                             max_bad_share=0.1)
    assert not store.path_exists(spark, f"{root}/h")


def _key_rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_merge_is_idempotent_and_order_free(spark):
    valid = valid_history(_raw(spark, RAW_ROWS))
    early = valid.where(F.col("id") != 2)
    late = valid.where(F.col("id") == 2)
    expected = _key_rows(current_history(_raw(spark, RAW_ROWS)))

    one = _scratch() + "/h"
    store.merge_history(spark, valid, one)
    assert store.merge_history(spark, valid, one) == 0            # applying again appends nothing
    assert _key_rows(store.current_stored_history(spark, one)) == expected

    two = _scratch() + "/h"
    store.merge_history(spark, late, two)
    store.merge_history(spark, early, two)                        # older rows arrive later
    assert _key_rows(store.current_stored_history(spark, two)) == expected
    by_key = {(r["store_nbr"], r["family"]): r
              for r in store.current_stored_history(spark, two).collect()}
    assert by_key[(1, "DAIRY")]["id"] == 2
    assert (1, "dairy") in by_key and (1, "DAIRY ") in by_key


def test_a_merge_reads_only_the_months_it_touches(spark):
    path = _scratch() + "/h"
    days = [(i, f"2017-{m:02d}-05", 1, "DAIRY", 1.0, 0, T0) for i, m in enumerate(range(1, 9))]
    store.merge_history(spark, valid_history(_raw(spark, days)), path)
    other_months = f"{path}/month=2017-01"
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = fs_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    part = next(s.getPath() for s in fs.listStatus(fs_path(other_months)) if s.getPath().getName().endswith(".parquet"))
    with open(part.toUri().getPath(), "wb") as damaged:  # a read of this month would fail
        damaged.write(b"damaged for the test")
    fs.delete(fs_path(f"{other_months}/.{part.getName()}.crc"), False)
    late = valid_history(_raw(spark, [(99, "2017-08-05", 1, "DAIRY", 2.0, 0, T0 + dt.timedelta(days=1))]))
    assert store.merge_history(spark, late, path) == 1
    assert store.merge_history(spark, late, path) == 0


def test_the_quality_report_is_stored_with_its_time_and_can_fail_the_load(spark, tmp_path):
    _raw(spark, RAW_ROWS).write.parquet(str(tmp_path / "daily_sales.parquet"))
    path = str(tmp_path / "report")
    report = history.history_quality_report(spark, str(tmp_path), path)
    assert report.columns == ["check", "rows"] and report.count() == 9
    assert spark.read.parquet(path).where("loaded_at IS NOT NULL").count() == 9
    with pytest.raises(ValueError, match="4 of 11"):
        history.history_quality_report(spark, str(tmp_path), path, max_bad_share=0.3)


def test_quality_report_counts(spark):
    rows = {r["check"]: r["rows"] for r in history.quality_counts(_raw(spark, RAW_ROWS)).collect()}
    assert rows == {"bad_date": 2, "null_store": 1, "null_family": 1, "null_sales": 1,
                    "nan_sales": 1, "negative_sales": 1, "null_onpromotion": 1,
                    "repeated_row": 1, "superseded": 1}


def test_csv_extract_round_trip_keeps_spaces_and_commas(spark):
    rows = [(1, "2017-03-01", 1, "DAIRY ", 1.5, 0, T0),
            (2, "2017-03-01", 2, "IMPORTED FOODS, SAUCES", float("nan"), None, T0),
            (3, "2016-03-01", 1, "DAIRY", 1.0, 0, T0),
            (4, "2017-03-01", 4, "DAIRY", 1.0, 0, T0)]
    path = _scratch() + "/extract"
    report = history.write_store_year_extract(spark, _raw(spark, rows), path)
    assert report == {"stores": [1, 2], "rows": 2}
    back = sorted(map(tuple, csv_files.read_csv(spark, path, HISTORY).collect()), key=lambda r: r[0])
    assert back[0][3] == "DAIRY " and back[1][3] == "IMPORTED FOODS, SAUCES"
    assert back[1][4] != back[1][4] and back[1][5] is None


def test_csv_extract_keeps_every_character_and_replaces_the_one_before(spark):
    texts = ["two\nlines", 'a "quoted" word', "back\\slash", "", " spaces ", "comma, comma", "\r\n", "CAFÉ"]
    rows = [(i, "2017-03-01", 1, t, None, None, T0) for i, t in enumerate(texts)]
    path = _scratch() + "/extract"
    for part in (rows[:3], rows):
        history.write_store_year_extract(spark, _raw(spark, part), path)
        back = csv_files.read_csv(spark, path, HISTORY).orderBy("id").collect()
        assert [r["family"] for r in back] == texts[:len(part)]
        assert all(r["sales"] is None and r["ingested_at"] is not None for r in back)
    assert history.write_store_year_extract(spark, _raw(spark, []), path) == {"stores": [], "rows": 0}


def test_ordinary_csv_with_a_header_is_a_history_source(spark, tmp_path):
    path = tmp_path / "sales.csv"
    path.write_text('date,id,family,store_nbr,sales,extra\n2017-01-02,7,"BREAD, ""WHITE""",2,NaN,x\n2017-01-03,8,,2,1.5,\n')
    got = history.first_history(spark, [{"path": str(path), "csv": True}]).orderBy("id").collect()
    assert [(r["id"], str(r["date"]), r["store_nbr"], r["family"]) for r in got] == [
        (7, "2017-01-02", 2, 'BREAD, "WHITE"'), (8, "2017-01-03", 2, None)]
    assert got[0]["sales"] != got[0]["sales"] and got[0]["onpromotion"] is None


def test_csv_columns_are_found_by_name_in_every_file(spark, tmp_path):
    folder = tmp_path / "nightly [1] loads"
    folder.mkdir()
    (folder / "a.csv").write_text("id,date,store_nbr,family,sales,onpromotion,ingested_at\n"
                                  "1,2017-01-02,1,DAIRY,9,7,2017-01-03T00:00:00.000001Z\n")
    (folder / "b.csv").write_text("\ufeffonpromotion,sales,Family,id,date,note\n7,9,\"\",2,02/01/2017,\"two\nlines\"\n,,,3,,\n")
    (folder / "c 100%.csv").write_text("\nfamily,id,id\n\"EGGS, \"\"XL\"\"\",4,5\n")
    got = {r["id"]: r for r in read_csv_history(spark, str(folder).replace("[", "\\[").replace("]", "\\]")).collect()}
    assert [tuple(got[i])[1:6] for i in (1, 2, 3, 4)] == [
        (dt.date(2017, 1, 2), 1, "DAIRY", 9.0, 7), (None, None, "", 9.0, 7), (None,) * 5, (None, None, 'EGGS, "XL"', None, None)]
    assert got[1]["ingested_at"].microsecond == 1


def test_text_in_a_column_of_numbers_fails(spark, tmp_path):
    (tmp_path / "sales.csv").write_text("id,sales\n1,2.5\n2,many\n")
    with pytest.raises(Exception, match="many"):
        read_csv_history(spark, str(tmp_path)).collect()


def test_an_unfinished_extract_is_not_read(spark):
    path = _scratch() + "/extract"
    first = csv_files.write_csv(spark.range(3), path)
    schema = spark.range(1).schema
    csv_files.write_csv(spark.range(5), path)
    unfinished = f"{path}/{csv_files.VERSION}9"
    spark.range(9).write.option("header", True).option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).csv(unfinished)
    assert csv_files.read_csv(spark, path, schema).count() == 5
    assert csv_files.read_csv(spark, first, schema).count() == 3


def test_fallback_order_and_empty_sources(spark, sf_small):
    root = _scratch()
    empty = f"{root}/empty_history"
    spark.createDataFrame([], HISTORY).write.parquet(empty)
    extract = f"{root}/extract"
    history.write_store_year_extract(spark, _raw(spark, RAW_ROWS[:3] + [
        (11, "2017-05-05", 3, "EGGS", 4.0, 0, T0)]), extract)
    sources = history.history_sources(sf_small, stored_history=empty,
                                      three_store_extract=f"{root}/missing",
                                      one_store_extract=extract)
    got = history.first_history(spark, sources)
    assert got.count() == 4 and got.where(F.col("family") == "EGGS").count() == 1
    with pytest.raises(ValueError):
        history.first_history(spark, [{"path": f"{root}/missing"}, {"path": empty}])


def test_publish_keeps_old_alerts_when_run_is_empty(spark):
    target = _scratch() + "/alerts"
    first = spark.createDataFrame(
        [("DAIRY", 1, dt.date(2017, 9, 1), "DROP", "Demand Drop: -40.0% decrease expected.")],
        "family string, store_nbr int, alert_date date, alert_type string, message string")
    assert stored.publish_alerts(spark, first, target) is not None
    assert stored.publish_alerts(spark, first.limit(0), target) is None
    latest = store.read_latest_run(spark, target).collect()
    assert len(latest) == 1 and latest[0]["alert_date"] == "2017-09-01"


def test_published_result_of_an_empty_first_run_is_empty(spark):
    path = _scratch() + "/results"
    rows = spark.range(3)
    assert store.published(rows.limit(0), path).count() == 0
    assert store.published(rows, path).count() == 3
    assert store.published(rows.limit(0), path).count() == 3
