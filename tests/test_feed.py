"""Feed line parsing and window totals on hand-made lines (all lines below are
made up for the test)."""

import datetime as dt

from shelfcast.functions.events import parse_events
from shelfcast.schemas import POS_LINE

UTC = dt.timezone.utc

LINES = [
    '{"timestamp": "2024-01-15T10:30:00", "product_id": "P7", "store_id": "S3", "sales": 2}',
    '  {"store_id":"S3","product_id":"P7","sales":3,"timestamp":"2024-01-15T10:30:10.250"}  ',
    '{"timestamp": "2024-01-15T10:30:20Z", "product_id": "p7", "store_id": null, "sales": 7.5}',
    '{"timestamp": "2024-01-15T11:30:20+01:00", "product_id": 7, "store_id": "S3", "sales": "7"}',
    '{"timestamp": "15/01/2024 10:30", "product_id": "P7", "store_id": "S3", "sales": 1}',
    '{"product_id": "P7", "store_id": "S3", "sales": 3000000000}',
    '{"timestamp": null, "product_id": "P7", "store_id": "S3", "sales": -1, "note": "café"}',
    "PING", "", "null", "[]", "{", "﻿{}", "<html><body>502 Bad Gateway</body></html>",
]


def _lines(spark, values=LINES):
    return spark.createDataFrame([(i, 1, v) for i, v in enumerate(values)],
                                 "line_id long, batch_id int, value string")


def test_parse_members_by_json_type(spark):
    rows = {r["line_id"]: r for r in parse_events(_lines(spark), keep=("line_id",)).collect()}
    assert sorted(rows) == [0, 1, 2, 3, 4, 5, 6]
    t = dt.datetime(2024, 1, 15, 10, 30, tzinfo=UTC)
    assert rows[0]["event_time"].astimezone(UTC) == t and rows[0]["sales"] == 2
    assert rows[1]["event_time"].astimezone(UTC) == t + dt.timedelta(seconds=10, milliseconds=250)
    assert rows[2]["product_id"] == "p7" and rows[2]["store_id"] is None and rows[2]["sales"] is None
    assert rows[3]["event_time"].astimezone(UTC) == t + dt.timedelta(seconds=20)
    assert rows[3]["product_id"] is None and rows[3]["sales"] is None
    assert rows[4]["event_time"] is None and rows[4]["sales"] == 1
    assert rows[5]["event_time"] is None and rows[5]["sales"] is None
    assert rows[6]["sales"] == -1


def _event(spark, rows):
    return spark.createDataFrame(
        [(dt.datetime.fromisoformat(t).replace(tzinfo=UTC), p, s, n) for t, p, s, n in rows],
        "event_time timestamp, product_id string, store_id string, sales int")


def test_parse_plan_stays_in_jvm(spark):
    plan = parse_events(_lines(spark))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
