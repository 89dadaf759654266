"""Near-duplicate documents by weighted Jaccard similarity of their word shingles.

A document is the multiset of its five-word shingles; the similarity of two documents is
the sum of smaller counts over the sum of larger counts. Signatures are BagMinHash: every
unit of weight of every shingle owns a Poisson process over time and signature slots, units
are organised in doubling levels, and a slot holds the earliest point that falls into it.
Two signatures agree in a slot with a probability equal to the weighted similarity.
Processes of one level share one stream of points, and points later than a slot could still
use are never drawn, so most shingles cost a single draw.

Signatures are cut into bands; documents that agree in a band meet in a bucket. In each
bucket all members are compared with one of them, the hub, and linked documents form a
class. Buckets that still hold several classes go into further rounds, in which members are
compared with up to eight new hubs of other classes, until a round merges few classes. So a
round costs a bounded number of comparisons per member, however large its bucket.

Documents of buckets that then still hold several classes are joined by their rarest
shingles. With all shingles in one order, rarest first, two similar documents share one
within the first fifth of the larger and the first ninth of the smaller, so no pair is lost.
Pages of one template differ in more than that, so what they all share is not joined.

A comparison first counts the slots in which short sketches of the signatures differ. Only
pairs that could be similar by that count go on to the exact multiset overlap, which needs
the shingles of both texts. Of pairs with a similarity of 0.8, this sets aside about one in
100,000; the bands miss one in 5,000.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import components, stored, without_repeated_rows
from quarry.llm.textbytes import mix, shingles_of, text_slices, words_of
from quarry.session import table

SLOTS = 64
BAND_ROWS = 4
SIMILARITY = 0.8
SHINGLE_WORDS = 5
LATER_HUBS = 8
FEW_MERGED = 0.05  # of the documents left: a round that merges fewer into other classes is the last
SKETCH_BITS = 4
MOST_DIFFERING = 26  # slots of 64; 12 are expected at a similarity of 0.8
COMMON_MARKS = 500_000  # shingles whose frequency is known when they are ordered

_U = np.uint64
_KEY_BITS = 44


def _bags(part, words: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, shingle) of a slice in sorted order; repeats of a shingle stand together."""
    row, shingle = shingles_of(words_of(part), words)
    keys = (row.astype(_U) << _U(_KEY_BITS)) | (shingle >> _U(64 - _KEY_BITS))
    keys.sort()
    return (keys >> _U(_KEY_BITS)).astype(np.int64), keys & _U((1 << _KEY_BITS) - 1)


def _runs(row: np.ndarray, shingle: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of every run of one shingle within one row."""
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (shingle[1:] != shingle[:-1])
    start = np.flatnonzero(new)
    return start, np.diff(np.r_[start, len(row)])


def bag_minhash(row: np.ndarray, element: np.ndarray, weight: np.ndarray, rows: int,
                slots: int = SLOTS) -> np.ndarray:
    """Signature per row (``rows`` x ``slots``) of weighted elements; rows without any are inf.

    ``weight`` holds whole numbers above 0. ``slots`` is a power of two.
    """
    signature = np.full(rows * slots, np.inf)
    total = np.bincount(row, weights=weight, minlength=rows)
    pending, reach = total > 0, np.log(slots) + 5.0
    while pending.any():
        # Up to this time all slots of a row are filled, but for a few rows that go again.
        horizon = np.where(pending, reach / np.maximum(total, 1), 0.0)
        level, low = 0, 0
        while True:
            width = max(low, 1)
            held = np.flatnonzero((weight > low) & pending[row])
            if not len(held):
                break
            seed = mix(element[held] + _U((level + 1) * 0x5851F42D4C957F2D % (1 << 64)))
            time, step = np.zeros(len(held)), 0
            while len(held):
                draw = mix(seed + _U(step + 1))
                time = time - np.log1p((draw >> _U(11)) * -(2.0 ** -53)) / (slots * width)
                near = time < horizon[row[held]]
                held, seed, time, draw = held[near], seed[near], time[near], mix(draw[near])
                unit = low + ((draw >> _U(32)) & _U(width - 1)).astype(np.int64)
                owned = unit < weight[held]
                slot = row[held] * slots + (draw & _U(slots - 1)).astype(np.int64)
                np.minimum.at(signature, slot[owned], time[owned])
                step += 1
            level, low = level + 1, width if level == 0 else low * 2
        pending &= np.isinf(signature.reshape(rows, slots)).any(axis=1)
        reach *= 2
    return signature.reshape(rows, slots)


def _band_keys(signature: np.ndarray) -> np.ndarray:
    rows, slots = signature.shape
    bits = signature.view(_U).reshape(rows, slots // BAND_ROWS, BAND_ROWS)
    keys = np.broadcast_to(np.arange(slots // BAND_ROWS, dtype=_U), bits.shape[:2])
    for i in range(BAND_ROWS):
        keys = mix(keys * _U(0xD6E8FEB86659FD93) + bits[:, :, i])
    return keys.view(np.int64)


def _sketches(signature: np.ndarray) -> np.ndarray:
    """Some bits of every slot: word ``b`` of a row holds the b-th bit of each of its 64 slots."""
    bits, slot = mix(signature.view(_U)), np.arange(SLOTS, dtype=_U)
    return np.stack([(((bits >> _U(b)) & _U(1)) << slot).sum(axis=1, dtype=_U)
                     for b in range(SKETCH_BITS)], axis=1)


def _differing(a: Column, b: Column) -> Column:
    """Number of slots in which two sketches differ."""
    words = [a[i].bitwiseXOR(b[i]) for i in range(SKETCH_BITS)]
    return F.bit_count(reduce(Column.bitwiseOR, words))


def _signature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch.column(1)):
            row, shingle = _bags(part, SHINGLE_WORDS)
            start, count = _runs(row, shingle)
            signature = bag_minhash(row[start], shingle[start], count, part.rows)
            n = np.bincount(row, minlength=part.rows)
            kept = np.flatnonzero(n)
            keys = _band_keys(signature[kept])
            marks = mix(mix(shingle[start]) + count.astype(_U))
            first = np.r_[0, np.cumsum(np.bincount(row[start], minlength=part.rows))][:-1][kept]
            bag = [np.add.reduceat(m, first) if len(kept) else np.zeros(0, _U)
                   for m in (marks, mix(marks))]
            lists = [pa.ListArray.from_arrays(
                pa.array(np.arange(len(kept) + 1, dtype=np.int32) * x.shape[1]), pa.array(x.ravel()))
                for x in (keys, _sketches(signature[kept]).view(np.int64))]
            yield pa.record_batch([
                batch.column(0).slice(part.first_row, part.rows).take(pa.array(kept)),
                pa.array(n[kept]), pa.array(bag[0].view(np.int64)), pa.array(bag[1].view(np.int64)),
                *lists], names=["id", "n_shingles", "bag_a", "bag_b", "bands", "sketch"])


def _element_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each bag as sorted 32-bit marks, one per unit of weight, so overlap is a set overlap.

    Two texts of a thousand words share a mark by chance once in four thousand comparisons.
    """
    for batch in batches:
        for part in text_slices(batch.column(1)):
            row, shingle = _bags(part, SHINGLE_WORDS)
            start, count = _runs(row, shingle)
            nth = np.arange(len(row)) - np.repeat(start, count)
            marks = (mix(shingle + (nth.astype(_U) << _U(_KEY_BITS))) >> _U(32)).astype(np.uint32)
            bounds = np.r_[0, np.cumsum(np.bincount(row, minlength=part.rows))]
            yield pa.record_batch([
                batch.column(0).slice(part.first_row, part.rows),
                pa.array([np.sort(marks[a:b]).tobytes() for a, b in zip(bounds, bounds[1:])],
                         pa.binary())], names=["id", "marks"])


def _overlap_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        similarity = np.zeros(batch.num_rows)
        for i, (a, b) in enumerate(zip(batch.column(2), batch.column(3))):
            a, b = (np.frombuffer(x.as_buffer(), np.uint32) for x in (a, b))
            if min(len(a), len(b)) < SIMILARITY / 2 * max(len(a), len(b)):
                similarity[i] = min(len(a), len(b)) / max(len(a), len(b))  # an upper bound
                continue
            both = np.concatenate([a, b])
            both.sort(kind="stable")
            common = np.count_nonzero(both[1:] == both[:-1])
            similarity[i] = common / (len(both) - common)
        yield pa.record_batch([batch.column(0), batch.column(1), pa.array(similarity)],
                              names=["id", "hub", "similarity"])


def _repeated_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Marks that occur more than once in a batch, with their counts."""
    for batch in batches:
        held = [np.frombuffer(x.as_buffer(), np.int32) for x in batch.column(0)]
        mark, n = np.unique(np.concatenate([np.zeros(0, np.int32), *held]), return_counts=True)
        yield pa.record_batch([pa.array(mark[n > 1]), pa.array(n[n > 1].astype(np.int64))], names=["mark", "n"])


def _common_marks(marks: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most common marks, sorted, and about how often each occurs."""
    counted = stored(marks.select("marks").mapInArrow(_repeated_batches, "mark int, n long")
                     .groupBy("mark").agg(F.sum("n").alias("n")), "common")
    sizes = sorted(((r.n, r.marks) for r in counted.groupBy("n").agg(F.count("*").alias("marks")).collect()),
                   reverse=True)
    total, least = 0, np.iinfo(np.int64).max
    for n, held in sizes:
        total += held
        if total > COMMON_MARKS:
            break
        least = n
    common = counted.where(F.col("n") >= int(least)).toArrow()
    mark, n = (common.column(c).to_numpy() for c in ("mark", "n"))
    order = np.argsort(mark)
    return mark[order], n[order]


def _rarest_marks(documents: DataFrame, common: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """(id, class, size, place, mark): the rarest marks of each document that a similar one may share."""
    known, counts = np.r_[common[0], np.int32(0)], np.r_[common[1], 0]

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, sizes = [np.zeros(0, np.int32)], []
            for x in batch.column(2):
                mark = np.frombuffer(x.as_buffer(), np.int32)
                at = np.searchsorted(known[:-1], mark)
                often = np.where(known[at] == mark, counts[at], 0)
                kept = len(mark) - int(np.ceil(SIMILARITY * len(mark) - 1e-6)) + 1
                first.append(mark[np.lexsort((mark, often))[:kept]])
                sizes.append(len(mark))
            held = np.array([len(m) for m in first[1:]], np.int64)
            row = np.repeat(np.arange(len(held)), held)
            place = np.arange(len(row)) - np.repeat(np.cumsum(held) - held, held)
            yield pa.record_batch([
                batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)),
                pa.array(np.array(sizes, np.int32)[row]), pa.array(place.astype(np.int32)),
                pa.array(np.concatenate(first))], names=["id", "class", "size", "place", "mark"])

    return documents.select("id", "class", "marks").mapInArrow(
        rarest, "id long, class long, size int, place int, mark int")


def _remaining_pairs(mixed: DataFrame, marks: DataFrame) -> DataFrame:
    """(id, hub) of all documents of two classes that may be similar, by their rarest shingles."""
    documents = stored(mixed.select("id", "class", "sketch").dropDuplicates(["id"]), "remaining")
    held = marks.join(documents.select("id", "class"), "id")
    rare = stored(_rarest_marks(held, _common_marks(held)), "rarest")
    several = (rare.groupBy("mark").agg(F.min("class").alias("a"), F.max("class").alias("b"))
               .where("a != b").select("mark"))
    rare = stored(rare.join(several, "mark", "left_semi"), "rarest")
    # Similar documents share at least this part of the sum of their sizes.
    part = SIMILARITY / (1 + SIMILARITY)
    small = (rare.where(F.col("size") - F.col("place") >= 2 * part * F.col("size") - 1e-6)
             .select("mark", *[F.col(c).alias(f"small_{c}") for c in ("id", "class", "size", "place")]))
    # The first mark that two documents share leaves room for all others they must share.
    room = F.least(F.col("size") - F.col("place"), F.col("small_size") - F.col("small_place"))
    pairs = (rare.join(small, (rare["mark"] == small["mark"]) & (F.col("class") != F.col("small_class"))
                       & (F.struct("size", "id") > F.struct(F.col("small_size").alias("size"),
                                                            F.col("small_id").alias("id")))
                       & (room >= part * (F.col("size") + F.col("small_size")) - 1e-6))
             .select(F.greatest("id", "small_id").alias("id"), F.least("id", "small_id").alias("hub")).distinct())
    return (pairs.join(documents.select("id", "sketch"), "id")
            .join(documents.select(F.col("id").alias("hub"), F.col("sketch").alias("hub_sketch")), "hub")
            .where(_differing(F.col("sketch"), F.col("hub_sketch")) <= MOST_DIFFERING).select("id", "hub"))


def _similarities(pairs: DataFrame, marks: DataFrame) -> DataFrame:
    """(id, hub, similarity) of pairs of documents, as a stored table."""
    return stored(
        pairs.join(marks.withColumnRenamed("marks", "a"), "id")
        .join(marks.select(F.col("id").alias("hub"), F.col("marks").alias("b")), "hub")
        .select("id", "hub", "a", "b")
        .mapInArrow(_overlap_batches, "id long, hub long, similarity double"), "compared")


def _hub_pairs(mixed: DataFrame, turn: int) -> DataFrame:
    """(id, hub) of members and hubs of their buckets that may be similar and are of two classes."""
    # All buckets rank documents alike, so buckets of the same members choose the same hubs.
    order = F.xxhash64("id", F.lit(turn))
    parts = LATER_HUBS if turn else 1
    member = F.struct(order.alias("order"), "id", "class", "sketch")
    hubs = mixed.groupBy("key").agg(F.array_compact(F.array(*[
        F.min(F.when(F.pmod(order, F.lit(parts)) == part, member)) for part in range(parts)])).alias("hubs"))
    # Documents share many buckets, and so their hubs: each document gathers its own, at most eight a band, only once.
    similar = F.filter("hubs", lambda hub: (F.col("class") != hub["class"])
                       & (_differing(F.col("sketch"), hub["sketch"]) <= MOST_DIFFERING))
    return (mixed.join(hubs, "key").select("id", F.transform(similar, lambda hub: hub["id"]).alias("hubs"))
            .groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("hubs"))).alias("hubs"))
            .select("id", F.explode("hubs").alias("hub"))
            .select(F.greatest("id", "hub").alias("id"), F.least("id", "hub").alias("hub")).distinct())


def _bucket_classes(members: DataFrame, marks: DataFrame) -> DataFrame:
    """(node, root) of all documents linked by similarities to others of their buckets."""
    compared = members.sparkSession.createDataFrame([], "id long, hub long, similarity double")
    mixed, turn, merged = members.withColumn("class", F.col("id")), 0, 0
    while True:
        pairs = _hub_pairs(mixed, turn).join(compared, ["id", "hub"], "left_anti")
        latest = _similarities(pairs, marks)
        compared = compared.unionByName(latest)
        links = compared.where(F.col("similarity") >= SIMILARITY)
        documents, before = marks.count(), merged
        if not latest.where(F.col("similarity") >= SIMILARITY).isEmpty():
            roots = stored(components(links, "id", "hub"), "roots")
            merged = roots.where("node != root").count()
            # A bucket of one class stays one, so only the buckets of the last round are looked at again.
            classed = (mixed.join(roots, F.col("id") == F.col("node"), "left")
                       .select("key", "id", "sketch", F.coalesce("root", "id").alias("class")))
            several = (classed.groupBy("key").agg(F.min("class").alias("a"), F.max("class").alias("b"))
                       .where("a != b").select("key"))
            mixed, turn = stored(classed.join(several, "key", "left_semi"), "mixed"), turn + 1
            if turn == 1:  # Most documents are settled, so later rounds move only the shingles of the rest.
                left = mixed.select("id").distinct()
                marks = stored(marks.join(left, "id", "left_semi"), "marks")
        if merged - before <= FEW_MERGED * documents:
            rest = _remaining_pairs(mixed, marks).join(compared, ["id", "hub"], "left_anti")
            return components(links.unionByName(
                _similarities(rest, marks).where(F.col("similarity") >= SIMILARITY)), "id", "hub")


def _shared(members: DataFrame) -> DataFrame:
    """Members of buckets that hold more than one."""
    sizes = members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    return members.join(sizes, "key", "left_semi")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, class_id, kept, n_shingles.

    ``class_id`` is the smallest id of all documents connected by similarities of at least
    0.8; that document is the one ``kept``. A text of one to four words is a single shingle.
    Null texts and texts without words are alone in their class. Ids are whole numbers, not
    null, with one text each; a repeated row gets the result of its document again. Other
    columns are ignored. No rows give no rows.
    """
    every = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    texts = without_repeated_rows(every, "id", "text")
    signed = stored(texts.mapInArrow(
        _signature_batches,
        "id long, n_shingles long, bag_a long, bag_b long, bands array<long>, sketch array<long>"), "signatures")
    same = signed.groupBy("bag_a", "bag_b").agg(F.min("id").alias("first"))
    firsts = signed.select("id", "bands").join(same.select(F.col("first").alias("id")), "id", "left_semi")
    members = stored(_shared(firsts.select(F.explode("bands").alias("key"), "id"))
                     .join(signed.select("id", "sketch"), "id"), "members")
    # Stored, so that Spark knows its size and leaves the texts where they are if the ids are few.
    met = stored(members.select("id").distinct(), "met")
    marks = stored(texts.join(met, "id", "left_semi")
                   .mapInArrow(_element_batches, "id long, marks binary"), "marks")
    roots = _bucket_classes(members, marks)
    classed = (signed.select("id", "n_shingles", "bag_a", "bag_b").join(same, ["bag_a", "bag_b"])
               .join(roots, F.col("first") == F.col("node"), "left")
               .select("id", "n_shingles", F.coalesce("root", "first").alias("class_id")))
    return (every.select("id").join(classed, "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"),
                    (F.coalesce("class_id", "id") == F.col("id")).alias("kept"),
                    F.coalesce("n_shingles", F.lit(0)).alias("n_shingles")))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each class, with all its columns; a repeated row stays once."""
    dropped = stored(near_copies(docs, id_col, text_col).where(~F.col("kept")).select(id_col), "dropped")
    return without_repeated_rows(docs, id_col, text_col).join(dropped, id_col, "left_anti")


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of near-duplicate ``documents``."""
    return near_copies(table(spark, tables_dir, "documents"))
