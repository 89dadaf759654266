"""Text messages: decoding, rejects, publishing lines and the stream monitor."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import functions as F

from quarry.plans import text_stream as ts

# Made-up message values, one per decoding rule.
VALUES = [
    (1, b'{"text": "Hello world, this is long enough"}', "Hello world, this is long enough", None),
    (2, b'{"text": "short"}', "short", None),
    (3, b'{"text": "caf\\u00e9 \\"q\\""}', 'café "q"', None),
    (4, b'{"text": "trunc', None, "bad json"),
    (5, b'{"txt": "wrong field"}', None, "no text"),
    (6, b'{"text": null}', None, "no text"),
    (7, b'{"text": 12}', None, "no text"),
    (8, b'{"text": "  \\t "}', "  \t ", "blank"),
    (9, b'{"text": "ok\xff"}', "ok�", "not utf-8"),
    (10, b'12', None, "bad json"),
    (11, b'{"text": "x", "extra": 1}', "x", None),
]


def _messages(spark):
    rows = [(o, o % 3, None, bytearray(v)) for o, v, _, _ in VALUES]
    rows.append(rows[0])  # a redelivered record
    return spark.createDataFrame(
        rows, "msg_offset BIGINT, partition_no INT, published_at TIMESTAMP, value BINARY")


def test_decoding_rules(spark):
    decoded = ts.decode_records(ts.as_bus_records(_messages(spark))).dropDuplicates(["msg_offset"])
    got = {r.msg_offset: (r.text, r.paragraph_start) for r in decoded.collect()}
    for offset, _, text, _ in VALUES:
        assert got[offset] == (text, None if text is None else text[:20])


def test_rejects(spark):
    got = {r.msg_offset: r.reason for r in ts.rejects(_messages(spark)).collect()}
    assert got == {o: reason for o, _, _, reason in VALUES if reason}


def test_text_lines_follow_python_strip(spark):
    # Made-up stored text with blank, padded and CRLF lines.
    body = "first\r\n\n   \t\n  padded  \n\x1cgs\x1d\n" + "x\n" * 1200
    objects = spark.createDataFrame([("store://b/a.txt", body)], "path STRING, body STRING")
    got = [(r.position, r.chunk_no, r.text) for r in ts.text_lines(objects).collect()]
    want = [(i, i // 1000 + 1, p.strip()) for i, p in enumerate(body.split("\n")) if p.strip()]
    assert got == want


def test_relay_keeps_every_line(spark, sf0001):
    objects = ts.table(spark, sf0001, "text_objects")
    rows, log = ts.relay(spark, objects)
    published = sorted(r.text for r in ts.text_lines(objects).collect())
    assert sorted(r.text for r in rows.collect()) == published
    assert log.agg(F.sum("n_rows")).first()[0] == len(published)


def test_line_message_is_json(spark):
    df = spark.createDataFrame([('say "hi"\t',)], "text STRING")
    value = df.select(ts.line_message(F.col("text")).alias("v")).first().v
    assert json.loads(bytes(value).decode("utf-8")) == {"text": 'say "hi"\t'}


def test_text_behind_the_json_object_is_rejected(spark):
    # Made-up messages, whole and followed by junk.
    raw = spark.createDataFrame([('{"text":"a"} ',), ('{"text":"a"} junk',), ('{"text":"a"},{"text":"b"}',),
                                 ('{"text":"a"}],[{"b":1}',), ('{"text":"a"},"b":{"c":1}',), ('{"text":"a"}}',)], "r string")
    assert [r[0] for r in raw.select(ts.text_member(F.col("r"))).collect()] == ["a"] + [None] * 5


def test_line_lengths_match_sorted_lines(spark, sf001):
    lengths = {}
    for r in ts.text_lines(ts.table(spark, sf001, "text_objects")).collect():
        lengths.setdefault(r.path, []).append(len(r.text))
    for r in ts.text_line_length_profile(spark, sf001).collect():
        n = sorted(lengths.pop(r.path, []))
        if not n:
            assert tuple(r)[1:] == (0,) + (None,) * 6
            continue
        quartiles = [n[-(-len(n) * k // 4) - 1] for k in (1, 2, 3)]
        assert tuple(r)[1:7] == (len(n), n[0], *quartiles, n[-1])
        assert abs(r.mean_length - sum(n) / len(n)) < 1e-9
    assert not lengths


def test_one_call_handles_many_texts():
    """Texts share a call and its state; made-up messages, an hour being 3,600,000,000 microseconds."""
    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    def deliver(*rows):
        frame = pd.DataFrame(rows, columns=["msg_offset", "us", "text"])
        return [tuple(r) for out in ts._deliver((0,), iter([frame]), state)
                for r in out[["msg_offset", "text", "n_held_back"]].itertuples(index=False)]

    state, hour = State(), 3_600_000_000
    assert deliver((2, 5, "a"), (1, 0, "b"), (3, 6, "a"), (3, 6, "a")) == [(1, "b", 0), (2, "a", 0)]
    assert deliver((3, 6, "a"), (4, 5 + hour, "a"), (5, 9, "b"), (6, 9, "c")) == [(4, "a", 1), (6, "c", 0)]
