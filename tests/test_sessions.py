"""User sessions from a stream: late events, the exact gap, and sessions that leave the state."""

from __future__ import annotations

import datetime as dt

from pyspark.sql.types import StructType

from tidewater.session import run_scratch
from tidewater.streaming.jobs import await_and_refresh, user_sessions, user_sessions_stream

START = dt.datetime(2024, 3, 31, 1, 50)  # some countries skip the hour after this


def test_sessions_grow_join_and_finish(spark):
    schema = StructType.fromDDL("event_id long, ts timestamp_ntz, user_id long, event_type string")
    landing, checkpoint, table = run_scratch(spark, "events"), run_scratch(spark, "sessions"), "streams.user_sessions"
    at = lambda minutes: START + dt.timedelta(minutes=minutes)
    rounds = [
        [(1, at(0), 7, "a"), (2, at(20), 7, "a"), (2, at(20), 7, "again"), (3, at(50), 7, "gap"), (4, at(100), 7, "b"), (5, at(0), None, "a"), (6, None, 7, "a")],
        [(7, at(75), 7, "late: joins two"), (8, at(60 * 24 * 45), 8, "much later")],
        [(9, at(60 * 24 * 46), 8, "b")],
    ]
    finished = []
    for rows in rounds:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        await_and_refresh(spark, user_sessions_stream(spark, landing, schema, table, checkpoint), table)
        finished.append(spark.read.table(table).count())
    found = sorted(tuple(r) for r in user_sessions(spark, table, checkpoint).collect())
    assert found == [(7, at(0), at(20), 2), (7, at(50), at(100), 3), (8, at(60 * 24 * 45), at(60 * 24 * 45), 1), (8, at(60 * 24 * 46), at(60 * 24 * 46), 1)]
    assert finished[0] == 0 and finished[-1] == 2
