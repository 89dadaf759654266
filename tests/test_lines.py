"""Line counts, stripping and stored-file jobs against Python's own string rules."""

from __future__ import annotations

import io
import math

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.functions.lines import line_count, strip_whitespace
from quarry.sources.files import few_listing_tasks

# (text, universal, segments, unicode)
TRUTH = [
    ("", 0, 1, 0), ("a\nb", 2, 2, 2), ("a\nb\n", 2, 3, 2), ("a\r\nb\r\n", 2, 3, 2),
    ("a\rb", 2, 1, 2), ("a\fb", 1, 1, 2), ("\n\n", 2, 3, 2), ("\n\r", 2, 2, 2),
    ("a\u2028b", 1, 1, 2), ("a\r\nb", 2, 2, 2), ("x\x1cy\x85z", 1, 1, 3),
]
ALPHABET = "ab \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\u2028\u2029\xa0é"


def _universal(text: str) -> int:
    return sum(1 for _ in io.StringIO(text, newline=None))


def test_truth_table_in_spark(spark):
    df = spark.createDataFrame([(t,) for t, *_ in TRUTH], "t STRING")
    got = df.select(*[line_count("t", m).alias(m) for m in ("universal", "segments", "unicode")])
    assert [tuple(r) for r in got.collect()] == [tuple(x[1:]) for x in TRUTH]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=8))
def test_counts_and_strip_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    rows = df.select("t", line_count("t", "universal").alias("u"),
                     line_count("t", "segments").alias("s"), line_count("t", "unicode").alias("x"),
                     strip_whitespace("t").alias("stripped")).collect()
    for r in rows:
        assert r.u == _universal(r.t)
        assert r.s == r.t.count("\n") + 1
        assert r.x == len(r.t.splitlines())
        assert r.stripped == r.t.strip()


def test_looking_up_arrived_files_takes_few_tasks(spark):
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    with few_listing_tasks(spark):
        assert int(spark.conf.get(setting)) == spark.sparkContext.defaultParallelism < int(before)
    assert spark.conf.get(setting) == before
