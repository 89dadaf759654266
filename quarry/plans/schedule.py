"""Train timetable jobs: cleaning, rejects, JSON publishing and arrival counts per station.

Cleaning fills a missing arrival or departure with midnight, drops rows whose times are
not ``H:M:S`` (one or two digits each, a real time of day), then drops rows whose departure
is not strictly after the arrival within the day. Kept rows are unchanged except that both
times are rewritten zero-padded. Cleaning is a per-row projection and filter: no shuffle.

Arrivals are placed on a service date in UTC and counted per station in 20-minute windows
sliding every 10 seconds, in batch (:mod:`quarry.operators.windows`) or as a stream of JSON
messages. Both count 10-second panes first; windows are sums of panes. The stream stores the
windows that each micro-batch changes, and the current state is the latest count per window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.timefmt import (anchor_on_date, format_time_of_day, time_interval_label,
                                      time_of_day_seconds)
from quarry.operators.relational import null_profile, partitions_for, with_computed
from quarry.operators.windows import sliding_window_counts, tumbling_window_counts, window_sums
from quarry.session import scratch_path, table
from quarry.sources.files import read_csv_inferred, read_csv_strings
from quarry.sources.messages import Topic, publish, subscribe
from quarry.streaming.runner import batch_sink, current_state, read_batches, run

MIDNIGHT = "00:00:00"
SERVICE_DATE = "2025-03-10"
# Rolling counts cover 20 minutes and slide by 10 seconds.
PANE_SECONDS, PANES_PER_WINDOW = 10, 120
# Stops whose rides one task lists.
STOPS_PER_TASK = 20_000
# A replayed timetable is published in parts of so many stops and taken up in so many micro-batches.
STOPS_PER_PART, STREAM_STEPS = 100_000, 2

TIMETABLE_COLUMNS = [
    "train_no", "train_name", "seq", "station_code", "station_name", "arrival_time",
    "departure_time", "distance", "source_station", "source_station_name",
    "destination_station", "destination_station_name"]

# Declared message and file schema of a timetable row; times stay text until checked.
TIMETABLE_SCHEMA = (
    "train_no STRING, train_name STRING, seq INT, station_code STRING, station_name STRING, "
    "arrival_time STRING, departure_time STRING, distance INT, source_station STRING, "
    "source_station_name STRING, destination_station STRING, destination_station_name STRING")


def check_stops(stops: DataFrame, fill: str = MIDNIGHT) -> DataFrame:
    """Add ``_arr`` and ``_dep`` (seconds since midnight after filling) and ``_reason``."""
    arr = time_of_day_seconds(F.coalesce(F.col("arrival_time"), F.lit(fill)))
    dep = time_of_day_seconds(F.coalesce(F.col("departure_time"), F.lit(fill)))
    checked = with_computed(stops, {"_arr": arr, "_dep": dep})
    reason = (F.when(F.col("_arr").isNull() | F.col("_dep").isNull(), F.lit("bad time"))
              .when(F.col("_dep") <= F.col("_arr"), F.lit("not after")))
    return checked.withColumn("_reason", reason)


def clean_stops_timed(stops: DataFrame, fill: str = MIDNIGHT) -> DataFrame:
    """Kept rows with zero-padded times, plus ``_arr``: the arrival in seconds since midnight.

    Later steps reuse ``_arr`` instead of parsing the rewritten text again.
    """
    checked = check_stops(stops, fill).where(F.col("_reason").isNull())
    return checked.withColumns({
        "arrival_time": format_time_of_day("_arr"),
        "departure_time": format_time_of_day("_dep"),
    }).select(*TIMETABLE_COLUMNS, "_arr")


def clean_stops(stops: DataFrame, fill: str = MIDNIGHT) -> DataFrame:
    """Kept timetable rows with zero-padded ``HH:mm:ss`` times."""
    return clean_stops_timed(stops, fill).select(*TIMETABLE_COLUMNS)


def rejected_stops(stops: DataFrame, fill: str = MIDNIGHT) -> DataFrame:
    """Rows cleaning drops, with the original times and the reason."""
    return (check_stops(stops, fill).where(F.col("_reason").isNotNull())
            .select("train_no", "seq", "station_code", "arrival_time", "departure_time",
                    F.col("_reason").alias("reason")))


def stop_messages(cleaned: DataFrame) -> DataFrame:
    """One JSON object per cleaned row; null fields are left out."""
    return cleaned.select("train_no", "seq",
                          F.to_json(F.struct(*TIMETABLE_COLUMNS)).alias("message"))


def publish_stops(cleaned: DataFrame, topic: Topic) -> None:
    """Send each cleaned row as one unkeyed UTF-8 JSON message."""
    publish(stop_messages(cleaned), topic, F.encode("message", "UTF-8"))


def decode_stops(messages: DataFrame) -> DataFrame:
    """Timetable rows from JSON messages, with the declared schema."""
    parsed = F.from_json(F.col("value").cast("string"), TIMETABLE_SCHEMA)
    return with_computed(messages, {"r": parsed}).select("r.*")


def _arrival_seconds(cleaned: DataFrame):
    return F.col("_arr") if "_arr" in cleaned.columns else time_of_day_seconds("arrival_time")


def arrivals(cleaned: DataFrame, service_date: str = SERVICE_DATE) -> DataFrame:
    """(station_code, arrival_ts): cleaned arrival times placed on the service date."""
    return cleaned.select("station_code", anchor_on_date(
        _arrival_seconds(cleaned), service_date).alias("arrival_ts"))


def rolling_counts(cleaned: DataFrame, service_date: str = SERVICE_DATE) -> DataFrame:
    """Batch 20-minute rolling arrivals per station, sliding every 10 seconds."""
    return sliding_window_counts(arrivals(cleaned, service_date), "arrival_ts",
                                 ["station_code"], PANES_PER_WINDOW * PANE_SECONDS, PANE_SECONDS, "count")


def _changed_windows(changed: DataFrame, panes: DataFrame) -> DataFrame:
    """Counts of all windows that hold a changed pane, from the latest count of every pane."""
    near = changed.groupBy("station_code").agg(F.min("pane").alias("low"), F.max("pane").alias("high"))
    reach = PANES_PER_WINDOW - 1
    current = current_state(panes, ["pane", "station_code"]).join(near, "station_code").where(
        F.col("pane").between(F.col("low") - reach, F.col("high") + reach))
    marked = current.withColumn("touched", (F.col("batch_id") == F.col("now")).cast("int"))
    return window_sums(marked, "pane", ["station_code"], ["touched", "count"], PANES_PER_WINDOW).select(
        F.timestamp_seconds(F.col("_w") * PANE_SECONDS).alias("window_start"),
        F.timestamp_seconds((F.col("_w") + PANES_PER_WINDOW) * PANE_SECONDS).alias("window_end"),
        "station_code", "count")


def run_rolling_count_stream(spark: SparkSession, topic: Topic, out_path: str,
                             checkpoint: str, service_date: str = SERVICE_DATE,
                             trigger: str | None = None,
                             max_files: int | None = 1,
                             watermark: str | None = None) -> DataFrame:
    """Stream the rolling counts, storing the windows that each micro-batch changes.

    The stream's state holds one count per station and 10-second pane. The sink stores the
    panes that changed (in ``panes`` beside the windows) and adds up the windows around them.
    By default late messages always count (no watermark) and panes are never evicted. A
    long-running stream passes ``watermark`` (such as ``"30 minutes"``): arrivals that far behind
    the latest one are then dropped, and so are their panes. Returns the stored batches;
    the current state is :func:`current_rolling_counts` of them.
    """
    stops = decode_stops(subscribe(spark, topic, max_files))
    cleaned = check_stops(stops).where(F.col("_reason").isNull())
    timed = cleaned.select("station_code", anchor_on_date(F.col("_arr"), service_date).alias("arrival_ts"))
    if watermark:
        timed = timed.withWatermark("arrival_ts", watermark)
    counts = (timed.groupBy(F.window("arrival_ts", f"{PANE_SECONDS} seconds"), "station_code").count()
              .select((F.unix_seconds("window.start") / PANE_SECONDS).cast("bigint").alias("pane"),
                      "station_code", "count"))
    windows_path, panes_path = f"{out_path}/windows", f"{out_path}/panes"

    def store(changed: DataFrame, batch_id: int) -> None:
        batch_sink(panes_path)(changed, batch_id)
        panes = read_batches(changed.sparkSession, panes_path).where(F.col("batch_id") <= batch_id)
        windows = _changed_windows(panes.where(F.col("batch_id") == batch_id),
                                   panes.withColumn("now", F.lit(batch_id)))
        batch_sink(windows_path)(windows, batch_id)

    run(counts.writeStream.outputMode("update").foreachBatch(store), checkpoint, trigger)
    return read_batches(spark, windows_path)


def current_rolling_counts(batches: DataFrame) -> DataFrame:
    state = current_state(batches.drop("window_end"), ["window_start", "station_code"])
    return state.select("window_start",
                        (F.col("window_start") + F.expr("INTERVAL 20 MINUTES")).alias("window_end"),
                        "station_code", "count")


def peak_windows(counts: DataFrame) -> DataFrame:
    """Per station, the largest count and the earliest window start reaching it."""
    best = F.max(F.struct(F.col("count"), (-F.unix_micros("window_start")).alias("_neg")))
    peaks = counts.groupBy("station_code").agg(best.alias("_best"))
    start = F.timestamp_micros(-F.col("_best._neg"))
    return peaks.select("station_code", start.alias("peak_start"),
                        (start + F.expr("INTERVAL 20 MINUTES")).alias("peak_end"),
                        F.col("_best.count").alias("peak_count"))


def time_of_day_histogram(cleaned: DataFrame) -> DataFrame:
    hours = cleaned.select("station_code", F.floor(_arrival_seconds(cleaned) / 3600).alias("_h"))
    return (hours.groupBy("station_code", time_interval_label(F.col("_h")).alias("time_interval"))
            .agg(F.count(F.lit(1)).alias("count")))


def unknown_stations(stops: DataFrame, stations: DataFrame) -> DataFrame:
    """Codes missing from the station list, with their stop counts.

    Stops are counted per code first (partial aggregation absorbs the busiest station), so
    the anti join sees one row per distinct code.
    """
    per_code = stops.groupBy("station_code").agg(F.count(F.lit(1)).alias("n_stops"))
    listed = stations.select("station_code")
    return per_code.join(listed, "station_code", "left_anti")


def clean_schedule_job(spark: SparkSession, csv_path: str) -> DataFrame:
    """Read the timetable CSV (header, declared types) and clean it.

    Types are declared rather than inferred: inference reads the seven-digit train numbers
    as integers and loses their leading zeros.
    """
    return clean_stops(read_csv_strings(spark, csv_path, schema=TIMETABLE_SCHEMA))


# --- entry points over the tables folder ---------------------------------------------------

def _stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "train_stops")


def schedule_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejected_stops(_stops(spark, tables_dir))


def publish_schedule_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    cleaned = clean_stops(_stops(spark, tables_dir))
    topic = Topic.folder(scratch_path(spark, "timetable_topic"))
    publish_stops(cleaned, topic)
    return stop_messages(cleaned)


def _streamed_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    topic = Topic.folder(scratch_path(spark, "timetable_topic"))
    stops = _stops(spark, tables_dir)
    parts = partitions_for(stops, STOPS_PER_PART)
    publish_stops(clean_stops(stops.repartition(parts)), topic)
    return run_rolling_count_stream(spark, topic, scratch_path(spark, "rolling_counts"),
                                    scratch_path(spark, "rolling_counts_checkpoint"),
                                    max_files=-(-parts // STREAM_STEPS))


def rolling_arrival_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_rolling_counts(_streamed_counts(spark, tables_dir))


def rolling_counts_update_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _streamed_counts(spark, tables_dir).select(
        "batch_id", "window_start", "window_end", "station_code", "count")


def hourly_station_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tumbling_window_counts(arrivals(clean_stops_timed(_stops(spark, tables_dir))),
                                  "arrival_ts", ["station_code"], 3600, "arrivals")


def station_peak_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peak_windows(rolling_counts(clean_stops_timed(_stops(spark, tables_dir))))


def dwell_profile(stops: DataFrame) -> DataFrame:
    """Per station, how long trains with a written arrival stand there, in seconds."""
    dwell = F.col("_dep") - F.col("_arr")
    return (check_stops(stops).where(F.col("_reason").isNull() & F.col("arrival_time").isNotNull())
            .groupBy("station_code").agg(F.count("*").alias("n_stops"), F.avg(dwell).alias("mean_dwell_seconds"),
                                         F.max(dwell).cast("bigint").alias("max_dwell_seconds")))


def journeys(stops: DataFrame) -> DataFrame:
    """Per train: stops, first and last station, distance, running time and average speed.

    Running time is the sum of the steps from each readable time to the next, each less than
    a day, so journeys may cross midnight. Rows that repeat a train and ``seq`` are one stop.
    """
    timed = stops.dropDuplicates(["train_no", "seq"]).select(
        "train_no", "seq", "station_code", "distance",
        time_of_day_seconds("arrival_time").alias("arr"), time_of_day_seconds("departure_time").alias("dep"))
    before = Window.partitionBy("train_no").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    left = F.last(F.coalesce("dep", "arr"), ignorenulls=True).over(before)
    running = F.pmod(F.coalesce("arr", "dep") - F.col("left"), F.lit(86400))
    standing = F.pmod(F.col("dep") - F.col("arr"), F.lit(86400))
    step = F.when(running.isNull(), standing).otherwise(running + F.coalesce(standing, F.lit(0)))
    speed = F.when(F.col("duration_seconds") > 0, F.col("distance_km") * 3600.0 / F.col("duration_seconds"))
    return (timed.withColumn("left", left).groupBy("train_no")
            .agg(F.count("*").alias("n_stops"), F.min_by("station_code", "seq").alias("first_station"),
                 F.max_by("station_code", "seq").alias("last_station"), F.max("distance").alias("distance_km"),
                 F.sum(step).alias("duration_seconds"))
            .withColumn("avg_speed_kmh", speed))


def directory(stations: DataFrame, stops: DataFrame) -> DataFrame:
    """Every distinct pair of station code and name in the station list or the timetable.

    ``listed`` says whether the list has exactly this pair, n_names how many names its code has.
    The timetable is scanned once, and each task passes on distinct pairs only.
    """
    named = F.explode(F.array(*[
        F.struct(F.col(code).alias("station_code"), F.col(name).alias("station_name"))
        for code, name in (("station_code", "station_name"), ("source_station", "source_station_name"),
                           ("destination_station", "destination_station_name"))]))
    used = stops.select(named.alias("pair")).select("pair.*", F.lit(False).alias("listed"))
    pairs = (stations.select("station_code", "station_name", F.lit(True).alias("listed")).unionByName(used)
             .where(F.col("station_code").isNotNull())
             .groupBy("station_code", "station_name").agg(F.max("listed").alias("listed")))
    return pairs.withColumn("n_names", F.count("station_name").over(Window.partitionBy("station_code")))


def directory_job(stations_csv: str, stops: DataFrame) -> DataFrame:
    """`directory` of a station list in CSV with a header, its types inferred."""
    return directory(read_csv_inferred(stops.sparkSession, stations_csv), stops)


def connections(stops: DataFrame) -> DataFrame:
    """For each stop with a readable arrival, the next departure of another train there.

    The timetable repeats daily. Stops are not paired: each station's day has 86,400 seconds,
    and for each second of arrival only the next departure and the next one of a different
    train are looked up, whatever the number of trains.
    """
    day = 86400
    timed = stops.dropDuplicates(["train_no", "seq"]).select(
        "train_no", "seq", "station_code", time_of_day_seconds("arrival_time").alias("arr"),
        time_of_day_seconds("departure_time").alias("dep"))
    # The first two trains of every second, twice, so that the search runs past midnight.
    first_two = F.row_number().over(Window.partitionBy("station_code", "dep").orderBy("train_no"))
    leaving = (timed.where(F.col("dep").isNotNull()).groupBy("station_code", "dep", "train_no")
               .agg(F.min("seq").alias("seq")).withColumn("_n", first_two).where("_n <= 2")
               .select("station_code", F.explode(F.array(F.col("dep"), F.col("dep") + day)).alias("at"),
                       F.struct("train_no", "seq", "dep").alias("train")))
    # Latest first, so that "the next one" is the last value seen and every window runs in one pass.
    backwards = Window.partitionBy("station_code").orderBy(F.desc("at"), F.desc("train.train_no"))
    changes = F.col("train.train_no") != F.lead("train.train_no").over(backwards)
    other = F.last("_other", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, -1))
    leaving = leaving.withColumn("_other", F.when(changes, F.col("train"))).select(
        "station_code", "at", F.struct("train", other.alias("other")).alias("found"))
    arriving = timed.where(F.col("arr").isNotNull())
    asked = arriving.select("station_code", F.col("arr").alias("at")).distinct()
    seen = Window.partitionBy("station_code").orderBy(
        F.desc("at"), F.col("found").isNull(), F.desc("found.train.train_no")).rowsBetween(Window.unboundedPreceding, -1)
    answers = (leaving.unionByName(asked, allowMissingColumns=True)
               .withColumn("next", F.last("found", ignorenulls=True).over(seen)).where("found IS NULL")
               .select("station_code", F.col("at").alias("arr"), "next"))
    best = F.when(F.col("next.train.train_no") != F.col("train_no"), F.col("next.train")) \
        .otherwise(F.col("next.other"))
    return (arriving.join(answers, ["station_code", "arr"]).withColumn("best", best)
            .select("train_no", "seq", "station_code", format_time_of_day("arr").alias("arrival_time"),
                    F.col("best.train_no").alias("next_train_no"), F.col("best.seq").alias("next_seq"),
                    F.when(F.col("best.dep").isNotNull(), format_time_of_day("best.dep")).alias("next_departure_time"),
                    F.pmod(F.col("best.dep") - F.col("arr"), F.lit(day)).cast("bigint").alias("wait_seconds")))


def direct_routes(stops: DataFrame) -> DataFrame:
    """For every two stations that a train joins directly: how many trains do, and the fastest.

    All readable times of a train are put on one clock that runs on past midnight, so a ride takes
    the difference of two readings. Only a train's own stops are paired; as that makes many rides of
    few stops, a task gets only so many stops.
    """
    trains = stops.select("train_no", "seq", "station_code", "arrival_time", "departure_time").repartition(
        partitions_for(stops, STOPS_PER_TASK), "train_no")
    times = trains.dropDuplicates(["train_no", "seq"]).select("train_no", "seq", "station_code", F.explode(F.array(*[
        F.struct(F.lit(leaves).alias("leaves"), time_of_day_seconds(c).alias("at"))
        for leaves, c in ((False, "arrival_time"), (True, "departure_time"))])).alias("t")).where("t.at IS NOT NULL")
    travel = Window.partitionBy("train_no").orderBy("seq", "t.leaves")
    step = F.coalesce(F.pmod(F.col("t.at") - F.lag("t.at").over(travel), F.lit(86400)), F.lit(0))
    clock = times.withColumn("step", step).withColumn("clock", F.sum("step").over(travel))
    leaving, arriving = (clock.where(F.col("t.leaves") == leaves).select(
        "train_no", F.col("seq").alias(f"{end}_seq"), F.col("station_code").alias(f"{end}_station"),
        F.col("clock").alias(f"{end}_clock")) for leaves, end in ((True, "from"), (False, "to")))
    rides = leaving.join(arriving, "train_no").where("to_seq > from_seq AND to_station != from_station")
    per_train = rides.groupBy("from_station", "to_station", "train_no").agg(
        F.min(F.col("to_clock") - F.col("from_clock")).alias("seconds"))
    fastest = F.min(F.struct("seconds", "train_no"))
    return (per_train.groupBy("from_station", "to_station")
            .agg(F.count("*").alias("n_trains"), fastest.alias("best"))
            .select("from_station", "to_station", "n_trains", F.col("best.seconds").alias("fastest_seconds"),
                    F.col("best.train_no").alias("fastest_train_no")))


def direct_train_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return direct_routes(_stops(spark, tables_dir))


def next_train_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return connections(_stops(spark, tables_dir))


def station_dwell_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dwell_profile(_stops(spark, tables_dir))


def train_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys(_stops(spark, tables_dir))


def schedule_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return null_profile(_stops(spark, tables_dir), TIMETABLE_COLUMNS)


def stops_unknown_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unknown_stations(_stops(spark, tables_dir), table(spark, tables_dir, "stations"))


def station_time_of_day_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return time_of_day_histogram(clean_stops_timed(_stops(spark, tables_dir)))


# --- DuckDB statements of the same results ----------------------------------------------

_CHECKED = r"""
WITH filled AS (
  SELECT *, coalesce(arrival_time, '00:00:00') AS fa, coalesce(departure_time, '00:00:00') AS fd
  FROM train_stops),
parts AS (
  SELECT *,
    CASE WHEN regexp_full_match(fa, '\d{1,2}:\d{1,2}:\d{1,2}') THEN
      CASE WHEN CAST(split_part(fa, ':', 1) AS INT) < 24 AND CAST(split_part(fa, ':', 2) AS INT) < 60
                AND CAST(split_part(fa, ':', 3) AS INT) < 60
           THEN CAST(split_part(fa, ':', 1) AS INT) * 3600 + CAST(split_part(fa, ':', 2) AS INT) * 60
                + CAST(split_part(fa, ':', 3) AS INT) END END AS a,
    CASE WHEN regexp_full_match(fd, '\d{1,2}:\d{1,2}:\d{1,2}') THEN
      CASE WHEN CAST(split_part(fd, ':', 1) AS INT) < 24 AND CAST(split_part(fd, ':', 2) AS INT) < 60
                AND CAST(split_part(fd, ':', 3) AS INT) < 60
           THEN CAST(split_part(fd, ':', 1) AS INT) * 3600 + CAST(split_part(fd, ':', 2) AS INT) * 60
                + CAST(split_part(fd, ':', 3) AS INT) END END AS d
  FROM filled),
checked AS (
  SELECT *, CASE WHEN a IS NULL OR d IS NULL THEN 'bad time' WHEN d <= a THEN 'not after' END AS reason
  FROM parts),
clean AS (
  SELECT train_no, train_name, seq, station_code, station_name,
         printf('%02d:%02d:%02d', a // 3600, a % 3600 // 60, a % 60) AS arrival_time,
         printf('%02d:%02d:%02d', d // 3600, d % 3600 // 60, d % 60) AS departure_time,
         distance, source_station, source_station_name, destination_station,
         destination_station_name, a
  FROM checked WHERE reason IS NULL)
"""

SCHEDULE_REJECTS_SQL = _CHECKED + """
SELECT train_no, seq, station_code, arrival_time, departure_time, reason
FROM checked WHERE reason IS NOT NULL
"""

STATION_DWELL_PROFILE_SQL = _CHECKED + """
SELECT station_code, CAST(count(*) AS BIGINT) AS n_stops, avg(d - a) AS mean_dwell_seconds,
       CAST(max(d - a) AS BIGINT) AS max_dwell_seconds
FROM checked WHERE reason IS NULL AND arrival_time IS NOT NULL GROUP BY station_code
"""

TRAIN_JOURNEYS_SQL = _CHECKED + """
, stops AS (
  SELECT train_no, seq, any_value(station_code) AS station_code, max(distance) AS distance,
         max(CASE WHEN arrival_time IS NOT NULL THEN a END) AS a,
         max(CASE WHEN departure_time IS NOT NULL THEN d END) AS d
  FROM checked GROUP BY train_no, seq),
times AS (
  SELECT train_no, seq, 0 AS leaves, a AS t FROM stops WHERE a IS NOT NULL
  UNION ALL SELECT train_no, seq, 1, d FROM stops WHERE d IS NOT NULL),
steps AS (
  SELECT train_no, (t - lag(t) OVER (PARTITION BY train_no ORDER BY seq, leaves) + 86400) % 86400 AS step FROM times),
durations AS (SELECT train_no, CAST(sum(step) AS BIGINT) AS duration FROM steps GROUP BY train_no),
trains AS (
  SELECT train_no, CAST(count(*) AS BIGINT) AS n_stops, arg_min(station_code, seq) AS first_station,
         arg_max(station_code, seq) AS last_station, max(distance) AS distance_km
  FROM stops GROUP BY train_no)
SELECT trains.*, duration AS duration_seconds,
       CASE WHEN duration > 0 THEN distance_km * 3600.0::DOUBLE / duration END AS avg_speed_kmh
FROM trains LEFT JOIN durations USING (train_no)
"""

_WINDOW_STARTS = """
, starts AS (
  SELECT station_code, (epoch(TIMESTAMP '2025-03-10') + a) // 10 * 10 - k * 10 AS s
  FROM clean, range(120) r(k))
"""

ROLLING_ARRIVAL_COUNTS_SQL = _CHECKED + _WINDOW_STARTS + """
SELECT make_timestamp(CAST(s AS BIGINT) * 1000000) AS window_start,
       make_timestamp(CAST(s + 1200 AS BIGINT) * 1000000) AS window_end,
       station_code, CAST(count(*) AS BIGINT) AS count
FROM starts GROUP BY s, station_code
"""

STATION_PEAK_WINDOW_SQL = _CHECKED + _WINDOW_STARTS + """
, counts AS (SELECT station_code, s, count(*) AS n FROM starts GROUP BY 1, 2)
SELECT station_code, make_timestamp(CAST(min(s) AS BIGINT) * 1000000) AS peak_start,
       make_timestamp(CAST(min(s) + 1200 AS BIGINT) * 1000000) AS peak_end,
       CAST(max_n AS BIGINT) AS peak_count
FROM (SELECT *, max(n) OVER (PARTITION BY station_code) AS max_n FROM counts)
WHERE n = max_n GROUP BY station_code, max_n
"""

HOURLY_STATION_ARRIVALS_SQL = _CHECKED + """
SELECT TIMESTAMP '2025-03-10' + to_hours(a // 3600) AS window_start,
       TIMESTAMP '2025-03-10' + to_hours(a // 3600 + 1) AS window_end,
       station_code, CAST(count(*) AS BIGINT) AS arrivals
FROM clean GROUP BY 1, 2, 3
"""

STATION_TIME_OF_DAY_HISTOGRAM_SQL = _CHECKED + """
SELECT station_code, printf('%02d-%02d', a // 21600 * 6, a // 21600 * 6 + 6) AS time_interval,
       CAST(count(*) AS BIGINT) AS count
FROM clean GROUP BY 1, 2
"""

SCHEDULE_NULL_PROFILE_SQL = "SELECT " + ", ".join(
    f"CAST(count(*) - count({c}) AS BIGINT) AS {c}" for c in TIMETABLE_COLUMNS) + " FROM train_stops"

STOPS_UNKNOWN_STATION_SQL = """
SELECT station_code, CAST(count(*) AS BIGINT) AS n_stops FROM train_stops
WHERE station_code NOT IN (SELECT station_code FROM stations) GROUP BY station_code
"""

_SECONDS = """CASE WHEN regexp_full_match({c}, '([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]')
 THEN CAST(split_part({c}, ':', 1) AS INT) * 3600 + CAST(split_part({c}, ':', 2) AS INT) * 60
      + CAST(split_part({c}, ':', 3) AS INT) END"""
_CLOCK = "printf('%02d:%02d:%02d', {s} // 3600, {s} // 60 % 60, {s} % 60)"

# All pairs of trains at a station are compared here.
NEXT_TRAIN_CONNECTIONS_SQL = f"""
WITH timed AS (
  SELECT DISTINCT train_no, seq, station_code, {_SECONDS.format(c='arrival_time')} AS arr,
         {_SECONDS.format(c='departure_time')} AS dep
  FROM train_stops),
ranked AS (
  SELECT a.train_no, a.seq, a.station_code, a.arr, b.train_no AS next_no, b.seq AS next_seq, b.dep,
         (b.dep - a.arr + 86400) % 86400 AS wait,
         row_number() OVER (PARTITION BY a.train_no, a.seq
                            ORDER BY (b.dep - a.arr + 86400) % 86400, b.train_no, b.seq) AS place
  FROM timed a LEFT JOIN timed b
    ON a.station_code = b.station_code AND a.train_no <> b.train_no AND b.dep IS NOT NULL
  WHERE a.arr IS NOT NULL)
SELECT train_no, seq, station_code, {_CLOCK.format(s='arr')}, next_no, next_seq,
       CASE WHEN dep IS NOT NULL THEN {_CLOCK.format(s='dep')} END, CAST(wait AS BIGINT)
FROM ranked WHERE place = 1
"""

DIRECT_TRAIN_ROUTES_SQL = f"""
WITH stops AS (SELECT DISTINCT train_no, seq, station_code, {_SECONDS.format(c='arrival_time')} AS arr,
                      {_SECONDS.format(c='departure_time')} AS dep FROM train_stops),
times AS (SELECT train_no, seq, station_code, 0 AS kind, arr AS sec FROM stops WHERE arr IS NOT NULL
          UNION ALL SELECT train_no, seq, station_code, 1, dep FROM stops WHERE dep IS NOT NULL),
steps AS (SELECT *, coalesce((sec - lag(sec) OVER w + 86400) % 86400, 0) AS step
          FROM times WINDOW w AS (PARTITION BY train_no ORDER BY seq, kind)),
clock AS (SELECT *, sum(step) OVER (PARTITION BY train_no ORDER BY seq, kind) AS t FROM steps)
SELECT a.station_code, b.station_code, count(DISTINCT a.train_no), CAST(min(b.t - a.t) AS BIGINT),
       min({{'s': b.t - a.t, 'n': a.train_no}}).n
FROM clock a JOIN clock b ON a.train_no = b.train_no AND a.kind = 1 AND b.kind = 0 AND b.seq > a.seq
                          AND a.station_code <> b.station_code
GROUP BY 1, 2
"""
