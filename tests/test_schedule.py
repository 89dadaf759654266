"""Timetable cleaning, publishing and station counts."""

from __future__ import annotations

import json

import pytest
from comparing import assert_same_rows
from pyspark.sql import functions as F

from quarry.plans import schedule


@pytest.mark.parametrize("name, sql", [
    ("schedule_rejects", schedule.SCHEDULE_REJECTS_SQL),
    ("hourly_station_arrivals", schedule.HOURLY_STATION_ARRIVALS_SQL),
    ("station_peak_window", schedule.STATION_PEAK_WINDOW_SQL),
    ("station_dwell_profile", schedule.STATION_DWELL_PROFILE_SQL),
    ("direct_train_routes", schedule.DIRECT_TRAIN_ROUTES_SQL),
    ("next_train_connections", schedule.NEXT_TRAIN_CONNECTIONS_SQL),
    ("train_journeys", schedule.TRAIN_JOURNEYS_SQL),
    ("schedule_null_profile", schedule.SCHEDULE_NULL_PROFILE_SQL),
    ("stops_unknown_station", schedule.STOPS_UNKNOWN_STATION_SQL),
    ("station_time_of_day_histogram", schedule.STATION_TIME_OF_DAY_HISTOGRAM_SQL),
])
def test_matches_duckdb(spark, sf001, name, sql):
    assert_same_rows(getattr(schedule, name)(spark, sf001), sql, sf001)


def _stop(arrival, departure):
    return ("1234567", "Test Mail", 1, "ABC", "Abc", arrival, departure, 10, "S", "Src", "D", "Dst")


def test_cleaning_cases(spark):
    # Made-up stops covering each cleaning rule.
    cases = [("09:10:00", "09:12:00", "keep"), ("7:05:00", "7:06:00", "keep"),
             (None, "09:12:00", "keep"), ("09:10:00", None, "not after"),
             ("09:10:00", "09:10:00", "not after"), ("23:58:00", "00:03:00", "not after"),
             ("junk", "09:12:00", "bad time"), ("24:00:00", "09:00:00", "bad time"),
             ("9.30", "10:00:00", "bad time"), ("12:60:00", "13:00:00", "bad time")]
    df = spark.createDataFrame([_stop(a, d) for a, d, _ in cases], schedule.TIMETABLE_SCHEMA)
    kept = [(r.arrival_time, r.departure_time) for r in schedule.clean_stops(df).collect()]
    assert kept == [("09:10:00", "09:12:00"), ("07:05:00", "07:06:00"), ("00:00:00", "09:12:00")]
    reasons = [r.reason for r in schedule.rejected_stops(df).collect()]
    assert reasons == [c[2] for c in cases if c[2] != "keep"]


def test_clean_job_reads_csv_with_leading_zeros(spark, sf001, tmp_path):
    from quarry.sources.files import write_delimited
    write_delimited(schedule.table(spark, sf001, "train_stops"), str(tmp_path / "csv"))
    cleaned = schedule.clean_schedule_job(spark, str(tmp_path / "csv"))
    direct = schedule.clean_stops(schedule.table(spark, sf001, "train_stops"))
    assert sorted(map(tuple, cleaned.collect())) == sorted(map(tuple, direct.collect()))


def test_messages_omit_nulls(spark):
    df = spark.createDataFrame([_stop("09:10:00", "09:12:00")], schedule.TIMETABLE_SCHEMA) \
        .withColumn("distance", F.lit(None).cast("int"))
    message = json.loads(schedule.stop_messages(df).first().message)
    assert "distance" not in message and message["seq"] == 1 and message["train_no"] == "1234567"


def test_connections_past_midnight_and_back_to_the_same_train(spark):
    """Made-up stops at one station: (train, seq, arrival, departure)."""
    stops = [("1", 1, "23:50:00", "23:55:00"), ("1", 9, "23:56:00", "23:57:00"), ("2", 1, None, "23:57:00"),
             ("2", 5, "00:10:00", None), ("3", 1, "7:00:00", "23:55:00"), ("4", 1, "23:57:01", "junk")]
    df = spark.createDataFrame([(t, None, s, "ABC", "Abc", a, d, 1, *"SSDD") for t, s, a, d in stops * 2],
                               schedule.TIMETABLE_SCHEMA)
    got = {(r.train_no, r.seq): (r.next_train_no, r.next_seq, r.next_departure_time, r.wait_seconds)
           for r in schedule.connections(df).collect()}
    assert got == {("1", 1): ("3", 1, "23:55:00", 300), ("1", 9): ("2", 1, "23:57:00", 60),
                   ("2", 5): ("1", 1, "23:55:00", 85500), ("3", 1): ("1", 1, "23:55:00", 60900),
                   ("4", 1): ("1", 1, "23:55:00", 86279)}


def test_directory_marks_listed_and_conflicting_pairs(spark):
    """Made-up stations: one listed, one name written in two ways, one without a name."""
    listed = spark.createDataFrame([("A", "Alpha"), ("B", "Beta")], "station_code string, station_name string")
    stops = spark.createDataFrame([("1", "T", 1, "A", "Alpha ", None, None, 1, "A", "Alpha", "C", None)] * 2,
                                  schedule.TIMETABLE_SCHEMA)
    assert sorted(map(tuple, schedule.directory(listed, stops).collect()), key=str) == [
        ("A", "Alpha ", False, 2), ("A", "Alpha", True, 2), ("B", "Beta", True, 1), ("C", None, False, 0)]


def test_rides_are_listed_by_tasks_with_few_stops(spark, sf0001, monkeypatch):
    monkeypatch.setattr(schedule, "STOPS_PER_TASK", 50)
    tasks = -(-schedule.table(spark, sf0001, "train_stops").count() // 50)
    routes = schedule.direct_train_routes(spark, sf0001)
    assert f", {tasks})" in routes._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(routes, schedule.DIRECT_TRAIN_ROUTES_SQL, sf0001)


def test_micro_batches_do_not_grow_in_number_with_the_timetable(spark, sf0001, monkeypatch):
    monkeypatch.setattr(schedule, "STOPS_PER_PART", 50)
    batches = schedule.rolling_counts_update_batches(spark, sf0001)
    assert batches.select("batch_id").distinct().count() == schedule.STREAM_STEPS
    assert_same_rows(schedule.current_rolling_counts(batches), schedule.ROLLING_ARRIVAL_COUNTS_SQL, sf0001)


def test_times_are_read_after_the_rows_are_dealt(spark, sf0001):
    """Few tasks may hold a stored table, so costly checks must not move before its repartition."""
    stops = schedule.table(spark, sf0001, "train_stops").repartition(4)
    plan = schedule.clean_stops(stops)._jdf.queryExecution().optimizedPlan().toString()
    assert "Filter" in plan and "Filter" not in plan.partition("Repartition")[2]
