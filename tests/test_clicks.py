"""Click-log jobs against DuckDB statements, plus timestamp rules on hand-made rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from quarry.functions.timefmt import click_timestamp, written_hour


def test_timestamp_rules(spark):
    # Made-up timestamp texts covering each validity rule.
    cases = [
        ("2025-03-03 00:00:00", 0), ("2025-03-03 05:59:59", 5), ("2025-03-03 06:00:00", 6),
        ("2025-03-03 23:59:59", 23), ("  2025-03-03 12:00:00 ", 12),
        ("2025-03-03T18:00:00Z", 18), ("2025-03-03 07:30:00.125", 7),
        ("2025-03-03 24:00:00", None), ("2025-03-03 25:00:00", None),
        ("2025-13-03 10:00:00", None), ("2025-03-32 10:00:00", None),
        ("2025-02-30 10:00:00", None), ("2025/03/03 10:00:00", None), ("1741000000", None),
        ("N/A", None), ("", None), (None, None),
    ]
    df = spark.createDataFrame(cases, "t STRING, hour INT")
    got = df.select("t", "hour", written_hour("t").alias("h")).collect()
    assert [(r.t, r.h) for r in got] == [(r.t, r.hour) for r in got]
    ts = df.select(click_timestamp("t").alias("ts")).collect()
    assert ts[6].ts == dt.datetime(2025, 3, 3, 7, 30, 0, 125000)
