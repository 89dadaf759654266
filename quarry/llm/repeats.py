"""Removing passages that already occur earlier in the corpus, to the byte.

A byte goes when it lies in any string of 100 bytes that also starts earlier, in a document
of a smaller id or earlier in the same one. Texts equal to an earlier text go as a whole.
The others are compared in two steps, so that a long repeat costs few rows:

1. Every string of 100 bytes belongs to its anchor, the one of its runs of 32 bytes with the
   smallest hash. Neighbouring strings of one anchor form a stretch. Stretches of equal bytes
   hold equal strings, so all but the earliest of them go as a whole.
2. Equal strings have equal anchors in the same place. So only stretches that differ but
   share an anchor are taken apart, into groups of up to eight strings, cut at fixed
   distances from the anchor. Equal strings also share the bytes common to their group, its
   core. Of the groups whose core occurs again, all but the earliest of equal strings go.

Most stretches have an anchor of their own. They move once, to be told from the others, and are never stored.
Stretches and strings are compared by 64-bit hash. The earliest of each comes from a keyed
minimum, so a passage of any frequency leaves each task once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.components import stored
from quarry.llm.textbytes import RunHashes, TextSlice, mix, text_slices
from quarry.session import table

LENGTH = 100
ANCHOR = 32
GROUP = 8
_U = np.uint64
_VALUES = mix(np.arange(1, 257, dtype=_U))


def _smallest(hashes: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """(value, place) of the first smallest of every ``span`` neighbours."""
    place, width = np.arange(len(hashes), dtype=np.int32), 1
    while width < span:
        step = min(width, span - width)
        later = hashes[step:] < hashes[:-step]
        hashes = np.where(later, hashes[step:], hashes[:-step])
        place = np.where(later, place[step:], place[:-step])
        width += step
    return hashes, place


def stretches_of(part: TextSlice) -> tuple[np.ndarray, ...]:
    """(row, at, n, ahead, anchor, content): stretches of ``n`` strings, from byte ``at`` of a row on.

    The anchor lies ``ahead`` bytes after ``at``.
    """
    size = len(part.data)
    if size < LENGTH:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, _U),) * 2
    hashes, start = RunHashes(part.data, _VALUES), np.arange(size - ANCHOR + 1)
    anchor, place = _smallest(hashes.between(start, start + ANCHOR), LENGTH - ANCHOR + 1)
    # Strings never cross from one text into the next.
    crossing = np.zeros(size + 1, np.int32)
    np.add.at(crossing, np.maximum(part.bounds[1:-1] - LENGTH + 1, 0), 1)
    np.add.at(crossing, part.bounds[1:-1], -1)
    start = np.flatnonzero(np.cumsum(crossing)[:len(anchor)] == 0)
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1] + 1) | (place[start[1:]] != place[start[:-1]])
    first = np.flatnonzero(new)
    n, start = np.diff(np.r_[first, len(start)]), start[first]
    row = np.searchsorted(part.bounds, start, "right") - 1
    return (row, start - part.bounds[row], n, place[start] - start, anchor[start],
            hashes.between(start, start + n - 1 + LENGTH))


def _numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every value, how many equal ones stand before it and how many there are."""
    order = np.argsort(values, kind="stable")
    held = values[order]
    first = np.flatnonzero(np.r_[np.ones(min(len(held), 1), bool), held[1:] != held[:-1]])
    count = np.diff(np.r_[first, len(held)])
    nth, uses = np.empty((2, len(held)), np.int64)
    nth[order], uses[order] = np.arange(len(held)) - np.repeat(first, count), np.repeat(count, count)
    return nth, uses


def _stretch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All stretches; ``nth`` and ``uses`` number those of one anchor within a slice of the texts.

    ``span`` holds at, n and ahead in one number, as most of what moves between tasks are stretches.
    """
    for batch in batches:
        for part in text_slices(batch.column(1)):
            row, at, n, ahead, anchor, content = stretches_of(part)
            yield pa.record_batch([
                batch.column(0).slice(part.first_row, part.rows).take(pa.array(row)),
                pa.array((at << 16) + (n << 8) + ahead),
                *[pa.array(x.astype(np.int32)) for x in _numbered(anchor)],
                pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64))],
                names=["id", "span", "nth", "uses", "anchor", "content"])


def _covered(size: int, parts: pa.Scalar, length: int) -> np.ndarray:
    """Which of ``size`` places lie in one of the (at, n) ``parts``, each longer by ``length`` - 1."""
    edge = np.zeros(size + 1, np.int32)
    if parts.values is not None:
        at, n = (parts.values.field(i).to_numpy() for i in range(2))
        np.add.at(edge, at, 1)
        np.add.at(edge, at + n + length - 1, -1)
    return np.cumsum(edge)[:-1] > 0


def _group_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The strings of the listed stretches, in groups with the hash of their core."""
    for batch in batches:
        for part in text_slices(batch.column(1)):
            spans = batch.column(2).slice(part.first_row, part.rows)
            row = np.repeat(np.arange(part.rows), spans.value_lengths().to_numpy())
            span = spans.flatten().to_numpy()
            at, n, ahead = (span >> 16) + part.bounds[row], span >> 8 & 255, span & 255
            start = np.repeat(at - np.cumsum(n) + n, n) + np.arange(n.sum())
            anchor = np.repeat(at + ahead, n)
            # The last place at which a string of the group could begin; its core starts there.
            last = anchor - (anchor - start) // GROUP * GROUP
            first = np.flatnonzero(np.r_[True, (last[1:] != last[:-1]) | (anchor[1:] != anchor[:-1])])
            hashes = RunHashes(part.data, _VALUES)
            strings, last, row = hashes.between(start, start + LENGTH), last[first], np.repeat(row, n)[first]
            core = hashes.between(last, last + LENGTH - GROUP + 1)
            yield pa.record_batch([
                batch.column(0).slice(part.first_row, part.rows).take(pa.array(row)),
                pa.array((start[first] - part.bounds[row]).astype(np.int32)),
                *[pa.array(x.astype(np.int32)) for x in _numbered(core)], pa.array(core.view(np.int64)),
                pa.ListArray.from_arrays(pa.array(np.r_[first, len(start)].astype(np.int32)),
                                         pa.array(strings.view(np.int64)))],
                names=["id", "at", "nth", "uses", "core", "strings"])


def _met(found: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` occurs more than once.

    Of one key, every slice of the texts sends one row to each group, so a key in all texts makes no large one.
    """
    return (found.withColumn("slices", F.count("*").over(Window.partitionBy(key, "nth")))
            .where("uses > 1 OR slices > 1").drop("nth", "uses", "slices"))


def _kept_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts (bytes) without the strings that begin in the listed parts."""
    for batch in batches:
        rows = []
        for row, value in enumerate(batch.column(1)):
            data = np.frombuffer(value.as_buffer(), np.uint8)
            gone = (np.ones(len(data), bool) if batch.column(3)[row].as_py()
                    else _covered(len(data), batch.column(2)[row], LENGTH))
            spans = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[:1].sum())
            rows.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
        columns = list(zip(*rows)) or [[]] * 4
        yield pa.record_batch([batch.column(0), *[pa.array(c, pa.int64()) for c in columns[:3]],
                               pa.array(columns[3], pa.binary())],
                              names=["id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, n_bytes, n_removed, n_spans, kept (the remaining bytes).

    Null counts as an empty text. Ids are whole numbers, unique and not null. What remains may
    begin or end inside a character, so it is binary. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    long = texts.where(F.octet_length("text") >= LENGTH)
    named = long.select("id", F.md5("text").alias("m"), F.octet_length("text").alias("n"))
    firsts = named.groupBy("m", "n").agg(F.min("id").alias("first"))
    copies = stored(named.join(firsts, ["m", "n"]).where("id != first").select("id"), "copies")
    own = long.join(copies, "id", "left_anti")
    stretches = stored(_met(own.mapInArrow(
        _stretch_batches, "id long, span long, nth int, uses int, anchor long, content long"), "anchor"), "shared")
    earliest = stored(stretches.groupBy("anchor", "content").agg(
        F.min(F.struct("id", "span")).alias("first"), F.count("*").alias("uses")), "earliest")
    repeated = (stretches.join(earliest.where("uses > 1").select("content", "anchor", "first"), ["anchor", "content"])
                .where(F.struct("id", "span") > F.col("first"))
                .select("id", F.shiftright("span", 16).cast("int").alias("at"),
                        F.shiftright("span", 8).bitwiseAND(255).cast("int").alias("n")))

    varied = earliest.groupBy("anchor").agg(F.count("*").alias("forms")).where("forms > 1").select("anchor")
    parts = (earliest.join(varied, "anchor", "left_semi").select("first.*")
             .groupBy("id").agg(F.collect_list("span").alias("parts")))
    groups = own.join(parts, "id").select("id", "text", "parts").mapInArrow(
        _group_batches, "id long, at int, nth int, uses int, core long, strings array<long>")
    strings = stored(_met(groups, "core").select("id", "at", F.posexplode("strings").alias("nth", "string"))
                     .select("id", (F.col("at") + F.col("nth")).alias("at"), "string"), "strings")
    place = F.struct("id", "at")
    first = (strings.groupBy("string").agg(F.min(place).alias("first"), F.count("*").alias("uses"))
             .where("uses > 1").select("string", "first"))
    later = strings.join(first, "string").where(place > F.col("first")).select("id", "at", F.lit(1).alias("n"))

    marks = (repeated.unionByName(later).groupBy("id").agg(F.collect_list(F.struct("at", "n")).alias("parts"))
             .unionByName(copies.select("id", F.lit(None).cast("array<struct<at:int,n:int>>").alias("parts"))))
    return (texts.join(marks.withColumn("whole", F.col("parts").isNull()), "id", "left")
            .select("id", F.col("text").cast("binary").alias("text"), "parts",
                    F.coalesce("whole", F.lit(False)).alias("whole"))
            .mapInArrow(_kept_batches, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
            .withColumnRenamed("id", id_col))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated passages in ``documents``, with a digest of what remains."""
    return remove_repeats(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
