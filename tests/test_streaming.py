"""The surge stream on hand-made feed files, one file per trigger (the lines
are made up for the test)."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from shelfcast.schemas import POS_LINE

UTC = dt.timezone.utc


def _line(ts, sales, product="P1", store="S1"):
    return json.dumps({"timestamp": ts, "product_id": product, "store_id": store, "sales": sales})


# One key, one file per trigger: 60 units, 5 more, two far-later events, then 100 late units.
BATCHES = [
    [_line("2024-01-15T08:00:10", 60)],
    [_line("2024-01-15T08:00:20", 5), "PING", '{"timestamp": null, "sales": 9}'],
    [_line("2024-01-15T08:10:00", 1)],
    [_line("2024-01-15T08:20:00", 1), '{"timestamp": "2024-01-15T08:20:01", "sales": 7.5}'],
    [_line("2024-01-15T08:00:15", 100)],
]


def _write_batches(spark, source, batches, first_id=0):
    os.makedirs(source, exist_ok=True)
    line_id = first_id * 100
    for b, lines in enumerate(batches, start=first_id):
        rows = []
        for v in lines:
            rows.append((line_id, b, dt.datetime(2024, 1, 15, 9, tzinfo=UTC), v))
            line_id += 1
        path = os.path.join(source, f"batch-{b:05d}")
        spark.createDataFrame(rows, POS_LINE).coalesce(1).write.parquet(path + ".tmp")
        part = [f for f in os.listdir(path + ".tmp") if f.endswith(".parquet")][0]
        os.rename(os.path.join(path + ".tmp", part), path + ".parquet")
        stamp = 1_700_000_000 + b
        os.utime(path + ".parquet", (stamp, stamp))


def _totals_by_end(df):
    return {r["window_end"].astimezone(UTC).strftime("%H:%M:%S"): r["total_sales"]
            for r in df.where((F.col("product_id") == "P1") & (F.col("total_sales") > 50)).collect()}


def _damage(folder):
    """Make every data file below a folder unreadable, so that a later read of it fails."""
    for path in folder.rglob("*.parquet"):
        path.write_bytes(b"damaged for the test")
        path.with_name(f".{path.name}.crc").unlink(missing_ok=True)


def test_stream_alerts_replace_documents_by_product_store_and_time(spark, tmp_path):
    from shelfcast.plans import alert_collection
    from shelfcast.schemas import ALERT_DOC, STREAM_ALERT

    end = "2024-01-15 08:01:00"
    # Documents made up for the test: a stream alert stored twice, one without ids, one of another time, a batch alert.
    docs = [("a", None, None, "P1", "S1", end, "REALTIME_SPIKE", "old", "CRITICAL"), ("b", None, None, "P1", "S1", end, "REALTIME_SPIKE", "old", "CRITICAL"),
            ("c", None, None, None, None, end, "REALTIME_SPIKE", "old", None), ("d", None, None, "P2", "S1", end, "REALTIME_SPIKE", "kept", "CRITICAL"),
            ("e", None, None, "P2", "S1", end, "REALTIME_SPIKE", "kept", "CRITICAL"), ("f", "DAIRY", 1, None, None, "2024-01-15", "DROP", "batch", None)]
    path = str(tmp_path / "alerts")
    alert_collection.start_collection(spark.createDataFrame(docs, ALERT_DOC), path)
    at = dt.datetime(2024, 1, 15, 8, 1, tzinfo=UTC)
    alerts = spark.createDataFrame([(p, s, at, "REALTIME_SPIKE", "new", "CRITICAL", 60) for p, s in (("P1", "S1"), (None, None), ("P3", None))], STREAM_ALERT)
    expected = sorted(str((p, s, end, m)) for p, s, m in [("P1", "S1", "new"), (None, None, "new"), ("P3", None, "new"), ("P2", "S1", "kept"), ("P2", "S1", "kept")])
    for _ in range(2):
        stored = alert_collection.publish_stream_alerts(spark, alerts, path)
        assert sorted(str((r.product_id, r.store_id, r.alert_date, r.message)) for r in stored.collect()) == expected
    assert spark.read.parquet(path).count() == len(docs) + 3
    assert spark.read.parquet(path).where("alert_type = 'DROP'").count() == 1
