"""Type-2 slowly changing dimension of persons: append and change-detecting merge.

A version is a row ``(idx, name, dob, start_date, end_date)`` valid over the half-open
range ``[start_date, end_date)``; dates are ``dd-MM-yyyy`` text and are compared as parsed
dates, never as text. A version is open when its end date parses and lies after the run
date. The update feed ``(seq, name, dob)`` may repeat rows and hold several updates per
name; per name only the update with the highest ``seq`` counts.

Both merges are set-based: one keyed reduction of the updates, one join of the dimension to
the winning updates and one union, so the plan does not grow with the number of updates.
New surrogate keys continue from the largest existing key, numbered by ``seq`` with the
distributed numbering of :func:`quarry.operators.relational.number_rows`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.timefmt import day_first_date, format_day_first
from quarry.operators.relational import latest_per_key, number_rows
from quarry.session import scratch_path, table
from quarry.sources.files import read_csv_strings
from quarry.sources.tables import replace_table

RUN_DATE = "01-04-2025"
OPEN_END = "31-12-9999"
DIM_COLUMNS = ["idx", "name", "dob", "start_date", "end_date"]
DIM_SCHEMA = "idx BIGINT, name STRING, dob STRING, start_date STRING, end_date STRING"
UPDATES_SCHEMA = "seq BIGINT, name STRING, dob STRING"


def _date_literal(day_first: str) -> Column:
    return F.lit(dt.datetime.strptime(day_first, "%d-%m-%Y").date())


def is_open(as_of: str, end_col: str = "end_date") -> Column:
    """The version's end date parses and is strictly after ``as_of``."""
    return F.coalesce(day_first_date(end_col) > _date_literal(as_of), F.lit(False))


def winning_updates(updates: DataFrame) -> DataFrame:
    """One row per exact name: the ``seq``, ``name`` and ``dob`` of its highest ``seq``."""
    return latest_per_key(updates.select("seq", "name", "dob"), ["name"], "seq") \
        .select("seq", "name", "dob")


def next_key(dim: DataFrame, key: str = "idx") -> int:
    """One more than the largest surrogate key, or 1 for an empty dimension."""
    top = dim.agg(F.max(key)).first()[0]
    return (top or 0) + 1


def number_new_versions(new_rows: DataFrame, first_key: int) -> DataFrame:
    """Give new rows consecutive keys from ``first_key`` in ascending ``seq``."""
    return number_rows(new_rows, [F.col("seq").asc()], "idx", start=first_key)


def _close_and_add(dim: DataFrame, versioned: DataFrame, run_date: str,
                   open_end: str) -> DataFrame:
    """Close the open versions of the names in ``versioned`` and append one version each."""
    touched = versioned.select("name", F.lit(True).alias("_touched"))
    closing = F.coalesce(F.col("_touched"), F.lit(False)) & is_open(run_date)
    kept = (dim.join(touched, "name", "left")
            .withColumn("end_date", F.when(closing, F.lit(run_date))
                        .otherwise(F.col("end_date")))
            .select(*DIM_COLUMNS))
    added = number_new_versions(versioned, next_key(dim)).select(
        "idx", "name", "dob", F.lit(run_date).alias("start_date"),
        F.lit(open_end).alias("end_date"))
    return kept.unionByName(added)


def append_versions(dim: DataFrame, updates: DataFrame, run_date: str = RUN_DATE,
                    open_end: str = OPEN_END) -> DataFrame:
    """Close every updated name's open versions and add each winning update, changed or not."""
    return _close_and_add(dim, winning_updates(updates), run_date, open_end)


def changed_updates(dim: DataFrame, updates: DataFrame, run_date: str = RUN_DATE) -> DataFrame:
    """Winning updates that no open version of their name already matches (null-safe)."""
    winners = winning_updates(updates).alias("u")
    opens = dim.where(is_open(run_date)).select("name", "dob").alias("v")
    same = (F.col("u.name") == F.col("v.name")) & F.col("u.dob").eqNullSafe(F.col("v.dob"))
    return winners.join(opens, same, "left_anti").select("seq", "name", "dob")


def merge_versions(dim: DataFrame, updates: DataFrame, run_date: str = RUN_DATE,
                   open_end: str = OPEN_END) -> DataFrame:
    """Change-detecting merge: only changed or new names get a new version; history stays."""
    return _close_and_add(dim, changed_updates(dim, updates, run_date), run_date, open_end)


def renumber_by_start(versions: DataFrame) -> DataFrame:
    """Replace ``idx`` by 1..n ordered by start date, name, end date and the old ``idx``."""
    order = [day_first_date("start_date").asc_nulls_last(), F.col("name").asc(),
             day_first_date("end_date").asc_nulls_last(), F.col("_old_idx").asc()]
    return number_rows(versions.withColumnRenamed("idx", "_old_idx"), order,
                       "idx", start=1).select(*DIM_COLUMNS)


def current_versions(dim: DataFrame, as_of: str) -> DataFrame:
    return dim.where(is_open(as_of)).select(*DIM_COLUMNS)


def snapshot(dim: DataFrame, as_of: str) -> DataFrame:
    """Versions valid on ``as_of``: start <= as_of < end, both dates parsed."""
    day = _date_literal(as_of)
    valid = (day_first_date("start_date") <= day) & (day < day_first_date("end_date"))
    return dim.where(F.coalesce(valid, F.lit(False))).select(*DIM_COLUMNS)


def changed_pairs(dim: DataFrame, updates: DataFrame, run_date: str = RUN_DATE) -> DataFrame:
    """(winning update, open version of its name) pairs whose dob differs, null-safely."""
    winners = winning_updates(updates).alias("u")
    opens = dim.where(is_open(run_date)).select("idx", "name", "dob").alias("v")
    differs = (F.col("u.name") == F.col("v.name")) & ~F.col("u.dob").eqNullSafe(F.col("v.dob"))
    return winners.join(opens, differs, "inner").select(
        F.col("u.seq").alias("seq"), F.col("u.name").alias("name"), F.col("v.idx").alias("idx"),
        F.col("v.dob").alias("old_dob"), F.col("u.dob").alias("new_dob"))


def unknown_name_updates(dim: DataFrame, updates: DataFrame) -> DataFrame:
    """Winning updates whose exact name appears in no version."""
    names = dim.select("name").distinct()
    return winning_updates(updates).join(names, "name", "left_anti").select("seq", "name", "dob")


def update_flags(dim: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version with ``has_update``: some update names it exactly."""
    pending = updates.select("name").distinct().withColumn("_pending", F.lit(True))
    return dim.join(pending, "name", "left").select(
        "idx", "name", F.coalesce("_pending", F.lit(False)).alias("has_update"))


def parse_dates(dim: DataFrame) -> DataFrame:
    return dim.select("idx", "name", day_first_date("dob").alias("dob"),
                      day_first_date("start_date").alias("start_date"),
                      day_first_date("end_date").alias("end_date"))


def integrity_report(dim: DataFrame, run_date: str = RUN_DATE) -> DataFrame:
    """Names with several open versions, overlapping versions or bad bounds.

    Overlapping pairs are counted without forming pairs: among the m versions of a name with
    non-empty ranges, every pair overlaps unless one ends on or before the other starts, so
    overlaps = m(m-1)/2 minus the number of (start, earlier-or-equal end) pairs, which is a
    running count of ends over the name's bounds in time order.
    """
    start, end = day_first_date("start_date"), day_first_date("end_date")
    typed = dim.select("name", start.alias("_s"), end.alias("_e"),
                       is_open(run_date).alias("_open"))
    bad = F.col("_s").isNull() | F.col("_e").isNull() | (F.col("_e") < F.col("_s"))
    per_name = typed.groupBy("name").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.count_if("_open").alias("n_open"),
        F.count_if(bad).alias("n_bad"),
        F.count_if(~bad & (F.col("_s") < F.col("_e"))).alias("_m"))
    spans = typed.where(F.col("_s") < F.col("_e"))
    # Ends sort before starts on the same day: an end on day d does not cover d.
    events = (spans.select("name", F.col("_e").alias("_t"), F.lit(0).alias("_kind"))
              .unionByName(spans.select("name", F.col("_s").alias("_t"), F.lit(1).alias("_kind"))))
    running = Window.partitionBy("name").orderBy("_t", "_kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ends_before = (events.withColumn("_ends", F.sum(F.when(F.col("_kind") == 0, 1)
                                                     .otherwise(0)).over(running))
                   .where(F.col("_kind") == 1)
                   .groupBy("name").agg(F.sum("_ends").alias("_disjoint")))
    report = (per_name.join(ends_before, "name", "left")
              .withColumn("n_overlaps", (F.col("_m") * (F.col("_m") - 1) / 2
                                         - F.coalesce("_disjoint", F.lit(0))).cast("bigint")))
    return (report.where((F.col("n_open") > 1) | (F.col("n_overlaps") > 0) | (F.col("n_bad") > 0))
            .select("name", "n_versions", F.col("n_open").cast("bigint").alias("n_open"),
                    "n_overlaps", F.col("n_bad").cast("bigint").alias("n_bad")))


# --- jobs that read CSV and write the new dimension ----------------------------------------

def read_dimension_csv(spark: SparkSession, dim_csv: str, updates_csv: str):
    """Dimension and update feed from CSV files with a header."""
    return (read_csv_strings(spark, dim_csv, schema=DIM_SCHEMA),
            read_csv_strings(spark, updates_csv, schema=UPDATES_SCHEMA))


def append_job(spark: SparkSession, dim_csv: str, updates_csv: str, table_root: str,
               run_date: str = RUN_DATE, open_end: str = OPEN_END) -> DataFrame:
    """Read dimension and updates from CSV; replace the table in ``table_root`` by the result."""
    dim, updates = read_dimension_csv(spark, dim_csv, updates_csv)
    return replace_table(append_versions(dim, updates, run_date, open_end), table_root)


def merge_job(dim: DataFrame, updates: DataFrame, table_root: str, run_date: str = RUN_DATE,
              open_end: str = OPEN_END) -> DataFrame:
    """Replace the table in ``table_root`` by the merged dimension; ``dim`` may be that table."""
    return replace_table(merge_versions(dim, updates, run_date, open_end), table_root)


def repair_open_versions(dim: DataFrame, run_date: str = RUN_DATE) -> DataFrame:
    """End each open version of a name where the next one starts, if it would last longer.

    Open versions follow each other by start date, then by idx; those without a readable start
    date take no part. All other rows stay as they are.
    """
    start = day_first_date("start_date")
    dated = dim.withColumn("_takes_part", is_open(run_date) & start.isNotNull()).withColumn("_start", start)
    following = Window.partitionBy("name", "_takes_part").orderBy("_start", "idx")
    lasts = F.col("_takes_part") & (day_first_date("end_date") > F.lead("_start").over(following))
    return dated.select("idx", "name", "dob", "start_date", F.when(
        lasts, F.lead("start_date").over(following)).otherwise(F.col("end_date")).alias("end_date"))


def backdate_updates(dim: DataFrame, updates: DataFrame, open_end: str = OPEN_END) -> DataFrame:
    """Insert updates (seq, name, dob, effective) at their place in each name's history.

    Per name and effective day the highest ``seq`` counts. An update lasts until the next day on
    which a version of its name starts or ends or another update takes effect; the version it falls
    into ends there. Rows without two real dates in order stay as they are.
    """
    start, end = day_first_date("start_date"), day_first_date("end_date")
    dated = dim.withColumn("_start", F.when(start < end, start)).withColumn("_end", end)
    news = latest_per_key(updates.select("seq", "name", "dob", "effective"), ["name", "effective"], "seq")
    marks = dated.where(F.col("_start").isNotNull()).select("name", F.explode(F.array("_start", "_end")).alias("day"))
    days = (marks.unionByName(news.select("name", F.col("effective").alias("day"), F.lit(True).alias("new")),
                              allowMissingColumns=True).groupBy("name", "day").agg(F.max("new").alias("new")))
    backwards = Window.partitionBy("name").orderBy(F.desc("day"))
    days = days.select("name", "day", F.lag("day").over(backwards).alias("next_day"), F.last(
        F.when(F.col("new"), F.col("day")), ignorenulls=True).over(backwards).alias("next_new"))
    placed = news.join(days.withColumnRenamed("day", "effective"), ["name", "effective"])
    added = number_new_versions(placed, next_key(dim)).select(
        "idx", "name", "dob", format_day_first("effective").alias("start_date"),
        F.coalesce(format_day_first("next_day"), F.lit(open_end)).alias("end_date"))
    cut = dated.join(days.select("name", F.col("day").alias("_start"), "next_new"), ["name", "_start"], "left")
    return cut.select("idx", "name", "dob", "start_date", F.when(
        F.col("next_new") < F.col("_end"), format_day_first("next_new")).otherwise(F.col("end_date"))
        .alias("end_date")).unionByName(added)


# --- entry points over the tables folder ----------------------------------------------------

def _tables(spark: SparkSession, tables_dir: str):
    return table(spark, tables_dir, "person_dim"), table(spark, tables_dir, "person_updates")


def scd2_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    dim, updates = _tables(spark, tables_dir)
    return merge_job(dim, updates, scratch_path(spark, "scd2_merge"))


def scd2_repair_open_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    repaired = repair_open_versions(table(spark, tables_dir, "person_dim"))
    return replace_table(repaired, scratch_path(spark, "scd2_repair"))


def scd2_merge_renumbered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return renumber_by_start(scd2_merge(spark, tables_dir))


def scd2_current_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_versions(table(spark, tables_dir, "person_dim"), RUN_DATE)


def scd2_as_of_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot(table(spark, tables_dir, "person_dim"), "01-01-2020")


def scd2_changed_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changed_pairs(*_tables(spark, tables_dir))


def scd2_new_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unknown_name_updates(*_tables(spark, tables_dir))


def scd2_latest_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return winning_updates(table(spark, tables_dir, "person_updates"))


def scd2_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity_report(table(spark, tables_dir, "person_dim"))


def person_dim_date_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_dates(table(spark, tables_dir, "person_dim"))


def person_dim_update_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return update_flags(*_tables(spark, tables_dir))


def scd2_new_key_numbering(spark: SparkSession, tables_dir: str) -> DataFrame:
    dim, updates = _tables(spark, tables_dir)
    return number_new_versions(unknown_name_updates(dim, updates), next_key(dim)) \
        .select("seq", "name", "idx")


# Changes of a person's value between two days, both included.
_CHANGES_STATEMENT = """
SELECT idx, name, start AS changed_on, old_dob, dob AS new_dob
FROM (SELECT *, lag(dob) OVER versions AS old_dob, lag(idx) OVER versions IS NOT NULL AS follows
      FROM {versions}
      WINDOW versions AS (PARTITION BY name ORDER BY start, idx))
WHERE follows AND start BETWEEN :first_day AND :last_day AND NOT (dob <=> old_dob)
"""


def value_changes(dim: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """idx, name, changed_on, old_dob, new_dob of every version that changed its predecessor's value."""
    dated = dim.withColumn("start", day_first_date("start_date")).where(F.col("start").isNotNull())
    return dim.sparkSession.sql(_CHANGES_STATEMENT, args={"first_day": first_day, "last_day": last_day},
                                versions=dated)


def history_depth(versions: DataFrame, updates: DataFrame) -> DataFrame:
    """(name, n_versions, n_updates) per name of the dimension; repeated updates count once."""
    depth = versions.groupBy("name").agg(F.count("*").alias("n_versions"))
    fed = updates.select("name", "seq").distinct().groupBy("name").agg(F.count("*").alias("n_updates"))
    return depth.join(fed, "name", "left").fillna(0, ["n_updates"])


def scd2_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return value_changes(table(spark, tables_dir, "person_dim"), dt.date(2020, 1, 1), dt.date(2024, 12, 31))


def scd2_history_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history_depth(scd2_merge(spark, tables_dir), table(spark, tables_dir, "person_updates"))


# --- DuckDB statements of the same results ----------------------------------------------

_PARSE = r"""CASE WHEN regexp_full_match({c}, '\d{{2}}-\d{{2}}-\d{{4}}')
            THEN CAST(try_strptime({c}, '%d-%m-%Y') AS DATE) END"""


def _p(c: str) -> str:
    return _PARSE.format(c=c)


_WINNERS = """
winners AS (
  SELECT seq, name, dob FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY seq DESC) AS rk
    FROM (SELECT DISTINCT seq, name, dob FROM person_updates)) WHERE rk = 1)
"""

SCD2_LATEST_UPDATES_SQL = "WITH " + _WINNERS + "SELECT seq, name, dob FROM winners"

SCD2_CURRENT_VERSIONS_SQL = f"""
SELECT idx, name, dob, start_date, end_date FROM person_dim
WHERE {_p('end_date')} > DATE '2025-04-01'
"""

SCD2_AS_OF_SNAPSHOT_SQL = f"""
SELECT idx, name, dob, start_date, end_date FROM person_dim
WHERE {_p('start_date')} <= DATE '2020-01-01' AND DATE '2020-01-01' < {_p('end_date')}
"""

PERSON_DIM_DATE_PARSE_SQL = f"""
SELECT idx, name, {_p('dob')} AS dob, {_p('start_date')} AS start_date,
       {_p('end_date')} AS end_date FROM person_dim
"""

PERSON_DIM_UPDATE_FLAGS_SQL = """
SELECT idx, name, name IN (SELECT name FROM person_updates) AS has_update FROM person_dim
"""

SCD2_NEW_KEYS_SQL = "WITH " + _WINNERS + """
SELECT seq, name, dob FROM winners WHERE name NOT IN (SELECT name FROM person_dim)
"""

SCD2_CHANGED_KEYS_SQL = "WITH " + _WINNERS + f"""
SELECT u.seq, u.name, v.idx, v.dob AS old_dob, u.dob AS new_dob
FROM winners u JOIN person_dim v ON u.name = v.name
WHERE {_p('v.end_date')} > DATE '2025-04-01' AND u.dob IS DISTINCT FROM v.dob
"""

SCD2_NEW_KEY_NUMBERING_SQL = "WITH " + _WINNERS + """
SELECT seq, name,
       CAST((SELECT coalesce(max(idx), 0) FROM person_dim)
            + row_number() OVER (ORDER BY seq) AS BIGINT) AS idx
FROM winners WHERE name NOT IN (SELECT name FROM person_dim)
"""

_MERGE_BODY = "WITH " + _WINNERS + f""",
opens AS (SELECT * FROM person_dim WHERE {_p('end_date')} > DATE '2025-04-01'),
changed AS (
  SELECT * FROM winners u
  WHERE NOT EXISTS (SELECT 1 FROM opens v WHERE v.name = u.name AND v.dob IS NOT DISTINCT FROM u.dob)),
merged AS (
  SELECT d.idx, d.name, d.dob, d.start_date,
         CASE WHEN d.name IN (SELECT name FROM changed)
                   AND {_p('d.end_date')} > DATE '2025-04-01' THEN '01-04-2025'
              ELSE d.end_date END AS end_date
  FROM person_dim d
  UNION ALL
  SELECT CAST((SELECT coalesce(max(idx), 0) FROM person_dim)
              + row_number() OVER (ORDER BY seq) AS BIGINT), name, dob, '01-04-2025', '31-12-9999'
  FROM changed)
"""

SCD2_MERGE_SQL = _MERGE_BODY + "SELECT * FROM merged"

SCD2_HISTORY_DEPTH_SQL = _MERGE_BODY + """
SELECT name, CAST(count(*) AS BIGINT) AS n_versions,
       CAST((SELECT count(DISTINCT seq) FROM person_updates u WHERE u.name = merged.name) AS BIGINT) AS n_updates
FROM merged GROUP BY name
"""

SCD2_CHANGE_LOG_SQL = f"""
WITH v AS (
  SELECT idx, name, dob, {_p('start_date')} AS s,
         row_number() OVER (PARTITION BY name ORDER BY {_p('start_date')}, idx) AS nth
  FROM person_dim WHERE {_p('start_date')} IS NOT NULL)
SELECT b.idx, b.name, b.s AS changed_on, a.dob AS old_dob, b.dob AS new_dob
FROM v a JOIN v b ON a.name = b.name AND b.nth = a.nth + 1
WHERE b.s BETWEEN DATE '2020-01-01' AND DATE '2024-12-31' AND a.dob IS DISTINCT FROM b.dob
"""

SCD2_MERGE_RENUMBERED_SQL = _MERGE_BODY + f"""
SELECT CAST(row_number() OVER (ORDER BY {_p('start_date')} NULLS LAST, name,
                                        {_p('end_date')} NULLS LAST, idx) AS BIGINT) AS idx,
       name, dob, start_date, end_date
FROM merged
"""

SCD2_INTEGRITY_REPORT_SQL = f"""
WITH v AS (
  SELECT row_number() OVER () AS rid, name, {_p('start_date')} AS s, {_p('end_date')} AS e,
         coalesce({_p('end_date')} > DATE '2025-04-01', false) AS is_open
  FROM person_dim),
per AS (
  SELECT name, CAST(count(*) AS BIGINT) AS n_versions,
         CAST(count(*) FILTER (WHERE is_open) AS BIGINT) AS n_open,
         CAST(count(*) FILTER (WHERE s IS NULL OR e IS NULL OR e < s) AS BIGINT) AS n_bad
  FROM v GROUP BY name),
ov AS (
  SELECT a.name, CAST(count(*) AS BIGINT) AS n_overlaps
  FROM v a JOIN v b ON a.name = b.name AND a.rid < b.rid
  WHERE a.s < a.e AND b.s < b.e AND a.s < b.e AND b.s < a.e
  GROUP BY a.name)
SELECT per.name, n_versions, n_open, coalesce(n_overlaps, 0) AS n_overlaps, n_bad
FROM per LEFT JOIN ov USING (name)
WHERE n_open > 1 OR coalesce(n_overlaps, 0) > 0 OR n_bad > 0
"""

SCD2_REPAIR_OPEN_VERSIONS_SQL = f"""
WITH dated AS (
  SELECT *, {_p('start_date')} AS s, {_p('end_date')} AS e,
         coalesce({_p('end_date')} > DATE '2025-04-01', false) AND {_p('start_date')} IS NOT NULL AS takes_part
  FROM person_dim),
followed AS (
  SELECT *, lead(s) OVER w AS next_s, lead(start_date) OVER w AS next_start
  FROM dated WINDOW w AS (PARTITION BY name, takes_part ORDER BY s, idx))
SELECT idx, name, dob, start_date,
       CASE WHEN takes_part AND e > next_s THEN next_start ELSE end_date END AS end_date
FROM followed
"""
