"""Versioned person dimension: DuckDB statements, merge laws and hand-made cases."""

from __future__ import annotations

import datetime as dt

import pytest
from comparing import assert_same_rows
from pyspark.sql import functions as F

from quarry.operators.relational import number_rows
from quarry.plans import scd
from quarry.sources.tables import read_table, replace_table

DIM = "idx BIGINT, name STRING, dob STRING, start_date STRING, end_date STRING"
UPD = "seq BIGINT, name STRING, dob STRING"


@pytest.mark.parametrize("name, sql", [
    ("scd2_merge", scd.SCD2_MERGE_SQL),
    ("scd2_repair_open_versions", scd.SCD2_REPAIR_OPEN_VERSIONS_SQL),
    ("scd2_merge_renumbered", scd.SCD2_MERGE_RENUMBERED_SQL),
    ("scd2_history_depth", scd.SCD2_HISTORY_DEPTH_SQL),
    ("scd2_change_log", scd.SCD2_CHANGE_LOG_SQL),
    ("scd2_current_versions", scd.SCD2_CURRENT_VERSIONS_SQL),
    ("scd2_as_of_snapshot", scd.SCD2_AS_OF_SNAPSHOT_SQL),
    ("scd2_changed_keys", scd.SCD2_CHANGED_KEYS_SQL),
    ("scd2_new_keys", scd.SCD2_NEW_KEYS_SQL),
    ("scd2_latest_updates", scd.SCD2_LATEST_UPDATES_SQL),
    ("scd2_integrity_report", scd.SCD2_INTEGRITY_REPORT_SQL),
    ("person_dim_date_parse", scd.PERSON_DIM_DATE_PARSE_SQL),
    ("person_dim_update_flags", scd.PERSON_DIM_UPDATE_FLAGS_SQL),
    ("scd2_new_key_numbering", scd.SCD2_NEW_KEY_NUMBERING_SQL),
])
def test_matches_duckdb(spark, sf001, name, sql):
    assert_same_rows(getattr(scd, name)(spark, sf001), sql, sf001)


def test_append_job_from_csv(spark, sf001, tmp_path):
    from quarry.sources.files import write_delimited
    write_delimited(scd.table(spark, sf001, "person_dim"), str(tmp_path / "dim"))
    write_delimited(scd.table(spark, sf001, "person_updates"), str(tmp_path / "upd"))
    out = scd.append_job(spark, str(tmp_path / "dim"), str(tmp_path / "upd"), str(tmp_path / "out"))
    direct = scd.append_versions(*scd._tables(spark, sf001))
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, direct.collect()))


def test_merge_is_idempotent_and_leaves_one_open_version(spark, sf001):
    dim, updates = scd._tables(spark, sf001)
    once = scd.merge_versions(dim, updates)
    twice = scd.merge_versions(once, updates)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    changed = scd.changed_updates(dim, updates).select("name")
    open_counts = (once.where(scd.is_open(scd.RUN_DATE)).join(changed, "name")
                   .groupBy("name").count())
    assert open_counts.where("count <> 1").count() == 0


def test_hand_made_cases(spark):
    # Made-up persons: A changes, B repeats its value, C is new, D only has a closed version,
    # E has two updates (the later wins), F's open version ends on a date that sorts
    # before the run date as text but is later as a date.
    dim = spark.createDataFrame([
        (1, "A", "01-01-1990", "01-01-2020", "31-12-9999"),
        (2, "B", "02-02-1990", "01-01-2020", "31-12-9999"),
        (3, "D", "03-03-1990", "01-01-2010", "01-01-2015"),
        (4, "E", None, "01-01-2020", "31-12-9999"),
        (7, "F", "05-05-1990", "01-01-2020", "10-12-2077"),
    ], DIM)
    updates = spark.createDataFrame([
        (10, "A", "09-09-1999"), (11, "B", "02-02-1990"), (12, "C", "07-07-1977"),
        (13, "E", "01-01-2001"), (14, "E", None), (14, "E", None), (15, "F", "06-06-1991"),
    ], UPD)
    merged = {r.idx: tuple(r) for r in scd.merge_versions(dim, updates).collect()}
    assert merged[1][4] == "01-04-2025"          # A closed
    assert merged[2][4] == "31-12-9999"          # B unchanged, still open
    assert merged[4][4] == "31-12-9999"          # E's winner is null = current null: no-op
    assert merged[7][4] == "01-04-2025"          # F closed: compared as dates
    added = sorted(v for k, v in merged.items() if k > 7)
    assert [r[1] for r in added] == ["A", "C", "F"]
    assert [r[0] for r in added] == [8, 9, 10]
    appended = scd.append_versions(dim, updates).collect()
    assert len(appended) == 5 + 5                # every winning update is a new version


def test_empty_dimension_numbers_from_one(spark):
    dim = spark.createDataFrame([], DIM)
    updates = spark.createDataFrame([(5, "X", None), (3, "Y", "01-01-2000")], UPD)
    got = sorted((r.name, r.idx) for r in scd.merge_versions(dim, updates).collect())
    assert got == [("X", 2), ("Y", 1)]


def test_number_rows_is_gap_free_on_skewed_keys(spark):
    # Made-up keys: one value holds a third of the rows.
    df = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id")).alias("k"), "id")
    numbered = number_rows(df, [F.col("k").asc(), F.col("id").asc()], "n", start=1,
                           num_partitions=8)
    rows = numbered.orderBy("n").collect()
    assert [r.n for r in rows] == list(range(1, 3001))
    assert [(r.k, r.id) for r in rows] == sorted((r.k, r.id) for r in rows)


def test_merge_replaces_the_table_it_reads(spark, sf0001, tmp_path):
    root = str(tmp_path / "person_dim")
    dim, updates = scd._tables(spark, sf0001)
    replace_table(dim, root)
    merged = scd.merge_job(read_table(spark, root), updates, root)
    assert_same_rows(read_table(spark, root), scd.SCD2_MERGE_SQL, sf0001)
    # Merging again changes nothing, and a write that fails half-way leaves the table as it is.
    again = scd.merge_job(read_table(spark, root), updates, root)
    assert again.exceptAll(merged).count() == 0
    failing = merged.withColumn("name", F.when(F.col("idx") > 5, F.raise_error(F.lit("lost"))).otherwise("x"))
    with pytest.raises(Exception, match="lost"):
        replace_table(failing, root)
    assert read_table(spark, root).exceptAll(merged).count() == 0
    assert replace_table(dim.limit(3), root).count() == read_table(spark, root).count() == 3


def test_no_table_yet(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path / "none"))


def test_repaired_versions_share_no_day(spark):
    """Made-up versions: three open ones, one of them on the same day, and rows that take no part."""
    rows = [(1, "a", "x", "01-01-2020", "31-12-9999"), (2, "a", "y", "01-01-2021", "31-12-9999"),
            (3, "a", "z", "01-01-2021", "10-12-2077"), (4, "a", "w", "??", "31-12-9999"),
            (5, "a", "v", "01-01-2019", "01-01-2020"), (6, "b", None, "01-01-2020", "31-12-9999")]
    once = scd.repair_open_versions(spark.createDataFrame(rows, DIM))
    ends = {r.idx: r.end_date for r in once.collect()}
    assert ends == {1: "01-01-2021", 2: "01-01-2021", 3: "10-12-2077", 4: "31-12-9999", 5: "01-01-2020",
                    6: "31-12-9999"}
    assert scd.repair_open_versions(once).exceptAll(once).count() == 0


def test_late_news_takes_its_place_in_the_history(spark):
    """Made-up persons: news inside, at the start of and after versions, and for an unknown name."""
    dim = spark.createDataFrame([(1, "a", "x", "01-01-2020", "01-01-2021"), (2, "a", "y", "01-01-2021", "31-12-9999"),
                                 (3, "a", "z", "??", "01-01-2022")], DIM)
    updates = spark.createDataFrame(
        [(seq, name, f"u{seq}", dt.date(year, 6, 1) if month else dt.date(year, 1, 1)) for seq, name, year, month in [
            (5, "a", 2020, 1), (6, "a", 2020, 1), (7, "a", 2021, 0), (8, "a", 2018, 0), (9, "b", 2019, 0), (9, "b", 2019, 0)]],
        "seq long, name string, dob string, effective date")
    got = {r.idx: (r.name, r.dob, r.start_date, r.end_date) for r in scd.backdate_updates(dim, updates).collect()}
    assert got == {1: ("a", "x", "01-01-2020", "01-06-2020"), 2: ("a", "y", "01-01-2021", "01-01-2021"),
                   3: ("a", "z", "??", "01-01-2022"), 4: ("a", "u6", "01-06-2020", "01-01-2021"),
                   5: ("a", "u7", "01-01-2021", "31-12-9999"), 6: ("a", "u8", "01-01-2018", "01-01-2020"),
                   7: ("b", "u9", "01-01-2019", "31-12-9999")}
