"""Text lines as JSON messages: publishing stored text, monitoring and quarantining streams.

A text message is the UTF-8 JSON object ``{"text": <line>}``. Decoding never fails a
batch: bytes are read as UTF-8 with U+FFFD for invalid sequences, parsed as JSON with
``try_parse_json``, and ``text`` is kept only when the value is an object whose ``text``
member is a JSON string. Records of a message bus carry ``offset``, ``partition``,
``timestamp`` and ``value``; a redelivered record repeats its offset and counts once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quarry.functions.lines import is_blank, preview, split_lf, strip_whitespace, utf8_text
from quarry.session import scratch_path, table
from quarry.sources.messages import Topic, publish, subscribe
from quarry.streaming.runner import batch_sink, read_batches, read_log, run_until_done

# Records as a message bus source gives them.
BUS_RECORD_SCHEMA = "offset BIGINT, partition INT, timestamp TIMESTAMP, value BINARY"
CHUNK_LINES = 1000
PREVIEW_CHARS = 20


def _parsed(raw: Column) -> Column:
    """The one JSON value a text consists of, else null.

    The parser stops behind the first value. So the text is read as a list's item and again as an
    object's member: what could close or continue one of them is an error in the other.
    """
    item, member = (F.try_parse_json(F.concat(F.lit(before), raw, F.lit(after)))
                    for before, after in (("[", "]"), ('{"value":', "}")))
    return F.when(item.isNotNull() & member.isNotNull(), F.try_variant_get(item, "$[0]", "variant"))


def _member(parsed: Column) -> tuple[Column, Column]:
    is_object = F.schema_of_variant(parsed).startswith("OBJECT")
    member = F.try_variant_get(parsed, "$.text", "variant")
    is_string = F.schema_of_variant(member) == "STRING"
    return is_object, is_object & F.coalesce(is_string, F.lit(False))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, as the item of a list, however often it is used."""
    return F.transform(F.array(value), use)[0]


def text_member(raw: Column) -> Column:
    """The string member ``text`` of a JSON object text, else null."""
    return _once(_parsed(raw), lambda parsed: F.when(
        _member(parsed)[1], F.try_variant_get(parsed, "$.text", "string")))


def reject_reason(value: Column) -> Column:
    """Why a message holds no usable line: 'not utf-8', 'bad json', 'no text', 'blank'."""
    def reason(parsed: Column) -> Column:
        is_object, has_text = _member(parsed)
        return (F.when(~F.is_valid_utf8(value.cast("string")), F.lit("not utf-8"))
                .when(~F.coalesce(is_object, F.lit(False)), F.lit("bad json"))
                .when(~has_text, F.lit("no text"))
                .when(is_blank(F.try_variant_get(parsed, "$.text", "string")), F.lit("blank")))

    return _once(_parsed(utf8_text(value)), reason)


def decode_records(records: DataFrame) -> DataFrame:
    """msg_offset, partition_no, published_at, raw (decoded value), text, paragraph_start."""
    raw = utf8_text("value")
    text = text_member(raw)
    return records.select(
        F.col("offset").alias("msg_offset"), F.col("partition").alias("partition_no"),
        F.col("timestamp").alias("published_at"), raw.alias("raw"), text.alias("text"),
        preview(text, PREVIEW_CHARS).alias("paragraph_start"))


def as_bus_records(messages: DataFrame) -> DataFrame:
    """The captured ``text_messages`` table in the shape of bus records."""
    return messages.select(F.col("msg_offset").alias("offset"),
                           F.col("partition_no").alias("partition"),
                           F.col("published_at").alias("timestamp"), "value")


def rejects(messages: DataFrame) -> DataFrame:
    reason = reject_reason(F.col("value"))
    # The few rejects are filtered first, so that no other message body is shuffled.
    return (messages.select("msg_offset", "partition_no", reason.alias("reason"),
                            utf8_text("value").alias("raw"))
            .where(F.col("reason").isNotNull()).dropDuplicates(["msg_offset", "partition_no"]))


def latest(messages: DataFrame, n: int = 20) -> DataFrame:
    """The n most recently published distinct records (ties by offset, newest first)."""
    newest = (messages.select("published_at", "msg_offset", "partition_no").distinct()
              .orderBy(F.col("published_at").desc(), F.col("msg_offset").desc()).limit(n))
    # Bodies are fetched for the n records alone; a repeated record is an exact copy.
    return (messages.join(F.broadcast(newest), ["published_at", "msg_offset", "partition_no"], "left_semi")
            .dropDuplicates(["msg_offset", "partition_no"])
            .orderBy(F.col("published_at").desc(), F.col("msg_offset").desc())
            .select("msg_offset", "partition_no", "published_at",
                    utf8_text("value").alias("value")))


def text_lines(objects: DataFrame) -> DataFrame:
    """Stripped non-blank LF-separated pieces of each body, numbered in chunks of 1,000."""
    pieces = objects.select("path", F.posexplode(split_lf("body")).alias("position", "piece"))
    return (pieces.select("path", F.col("position").cast("bigint").alias("position"),
                          (F.floor(F.col("position") / CHUNK_LINES) + 1).cast("bigint")
                          .alias("chunk_no"),
                          strip_whitespace("piece").alias("text"))
            .where(F.col("text") != ""))


def line_lengths(objects: DataFrame) -> DataFrame:
    """Per stored text: number of lines, and smallest, quartile, largest and mean length.

    A quartile is the smallest length that so large a share of the lines does not exceed.
    Lines are counted per length first, so only distinct lengths are put in order.
    """
    counts = (text_lines(objects).groupBy("path", F.char_length("text").cast("bigint").alias("length"))
              .agg(F.count("*").alias("n")))
    ranked = counts.withColumns({
        "upto": F.sum("n").over(Window.partitionBy("path").orderBy("length")),
        "total": F.sum("n").over(Window.partitionBy("path"))})

    def quartile(quarters: int) -> Column:
        return F.min(F.when(F.col("upto") * 4 >= F.col("total") * quarters, F.col("length")))

    profile = ranked.groupBy("path").agg(
        F.sum("n").alias("n_lines"), F.min("length").alias("min_length"), quartile(1).alias("q1_length"),
        quartile(2).alias("median_length"), quartile(3).alias("q3_length"), F.max("length").alias("max_length"),
        (F.sum(F.col("length") * F.col("n")) / F.sum("n")).alias("mean_length"))
    return objects.select("path").join(profile, "path", "left").fillna(0, ["n_lines"])


def line_message(text: Column) -> Column:
    """UTF-8 JSON ``{"text": ...}`` message value."""
    return F.encode(F.to_json(F.struct(text.alias("text"))), "UTF-8")


def publish_lines(objects: DataFrame, topic: Topic) -> DataFrame:
    lines = text_lines(objects)
    publish(lines, topic, line_message(F.col("text")))
    return lines


def run_monitor(spark: SparkSession, topic: Topic, out_path: str, log_path: str,
                checkpoint: str, record_schema: str = BUS_RECORD_SCHEMA,
                dedupe: bool = True, max_files: int | None = 1) -> DataFrame:
    """Decode a stream of text messages, append rows per micro-batch and log each batch.

    With ``dedupe`` a redelivered record (same partition and offset) is dropped by streaming de-duplication, whose
    state is kept in the checkpoint, so a restart neither loses nor repeats a record.
    """
    records = subscribe(spark, topic, max_files, record_schema)
    if dedupe:
        records = records.dropDuplicates(["partition", "offset"])
    if "offset" not in records.columns:
        records = records.select(F.lit(None).cast("bigint").alias("offset"),
                                 F.lit(None).cast("int").alias("partition"),
                                 F.lit(None).cast("timestamp").alias("timestamp"), "value")
    decoded = decode_records(records).select("msg_offset", "text", "paragraph_start")
    run_until_done(decoded.writeStream.foreachBatch(batch_sink(out_path, log_path)), checkpoint)
    return read_batches(spark, out_path)


REPEAT_SECONDS = 3600
_DELIVERED = "msg_offset BIGINT, published_at TIMESTAMP, text STRING, n_held_back BIGINT"
# What is known of each text of a group, keyed by the text's digest.
_REPEAT_STATE = "digest ARRAY<BINARY>, last_offset ARRAY<BIGINT>, delivered_us ARRAY<BIGINT>, held_back ARRAY<BIGINT>"
# Texts are dealt into so many groups. A call for each text would cost far more than the work on it.
_TEXT_GROUPS = 4096


def _deliver(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Records of a group of texts, in offset order: pass on a text's first one and any an hour after the last passed on."""
    codes: dict[str, int] = {}
    parts = [np.stack([frame["msg_offset"], frame["us"], [codes.setdefault(text, len(codes)) for text in frame["text"]]])
             for frame in frames]
    rows = np.concatenate(parts, axis=1)
    known = {bytes(digest): seen for digest, *seen in zip(*state.get)} if state.exists else {}
    texts = list(codes)
    digests = [hashlib.sha256(text.encode("utf-8", "surrogatepass")).digest() for text in texts]
    found = [known.setdefault(digest, [-1, None, 0]) for digest in digests]
    passed = []
    for offset, at, code in zip(*map(lambda column: map(int, column), rows[:, np.argsort(rows[0], kind="stable")])):
        seen = found[code]
        last_offset, delivered, held = seen
        if offset <= last_offset:  # redelivered
            continue
        if delivered is None or at - delivered >= REPEAT_SECONDS * 1_000_000:
            passed.append((offset, pd.Timestamp(at, unit="us"), texts[code], held))
            seen[:] = offset, at, 0
        else:
            seen[:] = offset, delivered, held + 1
    state.update((list(known), *map(list, zip(*known.values()))))
    yield pd.DataFrame(passed, columns=["msg_offset", "published_at", "text", "n_held_back"])


def run_without_repeats(spark: SparkSession, topic: Topic, out_path: str, checkpoint: str,
                        max_files: int | None = 1) -> DataFrame:
    """Pass on a stream of text messages, each text at most once an hour.

    Messages must come in the order of their offsets; one that is redelivered is skipped. The state
    holds a digest and three numbers for each text. A text that fills much of a batch is handled by
    one task, which holds 24 bytes for each of its messages.
    """
    records = decode_records(subscribe(spark, topic, max_files, BUS_RECORD_SCHEMA)).where("text IS NOT NULL")
    group = F.pmod(F.xxhash64("text"), F.lit(_TEXT_GROUPS)).alias("text_group")
    delivered = (records.select("msg_offset", F.unix_micros("published_at").alias("us"), "text", group).groupBy("text_group")
                 .applyInPandasWithState(_deliver, _DELIVERED, _REPEAT_STATE, "append", GroupStateTimeout.NoTimeout))
    run_until_done(delivered.writeStream.outputMode("append").foreachBatch(batch_sink(out_path)), checkpoint)
    return read_batches(spark, out_path)


def _monitor_paths(spark: SparkSession, name: str) -> tuple[str, str, str]:
    return (scratch_path(spark, name, "rows"), scratch_path(spark, name, "log"),
            scratch_path(spark, name, "checkpoint"))


def relay(spark: SparkSession, objects: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Publish stored text as line messages, then consume them: (rows, batch log)."""
    topic = Topic.folder(scratch_path(spark, "line_topic"))
    publish_lines(objects, topic)
    out, log, checkpoint = _monitor_paths(spark, "relay")
    rows = run_monitor(spark, topic, out, log, checkpoint, record_schema="value BINARY",
                       dedupe=False)
    return rows, read_log(spark, log)


# --- entry points over the tables folder ---------------------------------------------------

def text_line_length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_lengths(table(spark, tables_dir, "text_objects"))


def publish_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    topic = Topic.folder(scratch_path(spark, "line_topic"))
    return publish_lines(table(spark, tables_dir, "text_objects"), topic)


def text_relay_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows, _ = relay(spark, table(spark, tables_dir, "text_objects"))
    return rows.select("text", "paragraph_start")


def text_message_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejects(table(spark, tables_dir, "text_messages"))


def latest_text_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest(table(spark, tables_dir, "text_messages"))
