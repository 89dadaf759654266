"""Aligning two tokenizers over a corpus: which tokens of one stand for which of the other.

Texts are encoded by a byte-level merge vocabulary (A) and by a SentencePiece model (B). Both
token sequences spell the same bytes, so the byte offsets at which tokens end line them up.
In each task, a slice of documents is cut into words that no token crosses. Arrow flattens the
token lists of the distinct words, adds up token lengths to offsets and joins both sides on
them; a token of A and one of B are linked where their bytes overlap. Links are counted by id
pair in each batch, and Spark adds up the counts.

How often a pair is linked in the whole corpus comes back to the documents in two ways: the
most common pairs, a fixed number, go to every task; all others are joined by key.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.components import stored
from quarry.llm.textbytes import TextSlice, strings_of, text_slices
from quarry.session import table

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
COMMON_PAIRS = 300_000
SLICE_BYTES = 4 << 20
# How byte-level merge vocabularies cut a text before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def entry_bytes(entry: str) -> bytes:
    """The bytes that an entry of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, U+0100 and up for the other bytes in turn.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return bytes(ord(c) if ord(c) < 256 else others[ord(c) - 256] for c in entry)


@lru_cache(maxsize=2)
def load_merges(model: bytes) -> tuple:
    """(encode, token bytes by id) of a byte-level merge vocabulary in JSON, given as file content."""
    import tiktoken
    parts = json.loads(model)["model"]
    ids = parts["vocab"]
    merges = ["".join(m.split(" ") if isinstance(m, str) else m) for m in parts["merges"]]
    if [ids[m] for m in merges] != sorted(ids[m] for m in merges):
        raise ValueError("token ids must follow the order of merges")
    ranks = {entry_bytes(entry): i for entry, i in ids.items()}
    encoding = tiktoken.Encoding("merges", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
    tokens = [b""] * (max(ids.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    return (lambda texts: [encoding.encode_ordinary(" " + t) for t in texts]), pa.array(tokens, pa.binary())


@lru_cache(maxsize=2)
def load_pieces(model: bytes) -> tuple:
    """(encode, token bytes by id) of a SentencePiece model that puts a space before each text."""
    from sentencepiece import SentencePieceProcessor
    pieces = SentencePieceProcessor(model_proto=model)
    tokens = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
              else pieces.id_to_piece(i).replace("▁", " ").encode() for i in range(pieces.get_piece_size())]
    return (lambda texts: pieces.encode(texts, num_threads=1)), pa.array(tokens, pa.binary())


def _units(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every text with a space before it, and where its units start: (data, starts, texts' bounds).

    A unit begins at a space behind a visible character. No token holds such a space behind
    another character, and none is cut differently for what stands there, so units can be encoded
    one by one. Behind characters that share a lead byte with white space, a unit goes on.
    """
    filled = np.diff(part.bounds) > 0
    data = np.insert(part.data, part.bounds[:-1][filled], 32)
    bounds = part.bounds + np.r_[0, np.cumsum(filled)]
    before = np.r_[np.zeros(3, np.uint8), data]
    one, two, three = before[2:-1], before[1:-2], before[:-3]
    starts = (data == 32) & (one > 32) & ((one < 128) | ((two != 0xC2) & ((three < 0xE1) | (three > 0xE3))))
    starts[bounds[1:][filled] - 1] = False  # a last space is no unit: with nothing behind it, it gets no piece
    starts[bounds[:-1][filled]] = True
    return data, np.flatnonzero(starts), bounds


def _token_lists(encoded: list[list[int]]) -> pa.ListArray:
    bounds = np.cumsum([0, *map(len, encoded)])
    flat = np.fromiter(chain.from_iterable(encoded), np.int32, bounds[-1])
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat))


def _spelled(lists: pa.ListArray, tokens: pa.Array) -> pa.Array:
    """The joined token bytes of each list."""
    return pc.binary_join(pa.ListArray.from_arrays(lists.offsets, tokens.take(lists.values)), b"")


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.r_[0, np.cumsum(values, dtype=np.int64)][bounds])


@dataclass
class Alignment:
    """Links in the order of the bytes they cover: unit, both token ids, and which tokens end there."""

    unit: np.ndarray
    a: np.ndarray
    b: np.ndarray
    a_ends: np.ndarray
    b_ends: np.ndarray


def aligned(a: pa.ListArray, b: pa.ListArray, a_tokens: pa.Array, b_tokens: pa.Array) -> Alignment:
    """Link the tokens of lists that spell the same bytes row by row.

    Rows follow each other, so one running sum of token lengths names the row and the offset in it.
    """
    sides = []
    for name, lists, tokens in (("a", a, a_tokens), ("b", b, b_tokens)):
        ids = pc.list_flatten(lists)
        ends = pc.cumulative_sum(pc.cast(pc.binary_length(tokens), pa.int64()).take(ids))
        sides.append(pa.table({"end": ends, name: ids} | (
            {"unit": pc.cast(pc.list_parent_indices(lists), pa.int32())} if name == "a" else {})))
    links = sides[0].join(sides[1], "end", join_type="full outer", use_threads=False).sort_by("end")
    ends = [pc.is_valid(links[c]).to_numpy() for c in ("a", "b")]
    # A token that does not end here ends at the next offset of its own side.
    return Alignment(*[pc.fill_null_backward(links[c]).to_numpy() for c in ("unit", "a", "b")], *ends)


def group_texts(links: Alignment, n_units: int) -> pa.Array:
    """``a1,a2|b1;a3|b2,b3;`` for each unit: groups end where tokens of both sides do."""
    closes = links.a_ends & links.b_ends
    group = np.cumsum(closes) - closes
    n_a, n_b = (np.bincount(group[ends], minlength=int(closes.sum())) for ends in (links.a_ends, links.b_ends))
    size = int(n_a.sum() + n_b.sum())
    ids, marks, units = np.empty(size, np.int64), np.empty(size, np.uint8), np.empty(size, np.int32)
    # In every group, the tokens of A stand before those of B.
    for own, ends, others, mark in ((links.a, links.a_ends, np.cumsum(n_b) - n_b, "|"),
                                    (links.b, links.b_ends, np.cumsum(n_a), ";")):
        of = group[ends]
        place = np.arange(len(of)) + others[of]
        ids[place], units[place] = own[ends], links.unit[ends]
        marks[place] = np.where(np.r_[of[1:] != of[:-1], True], ord(mark), ord(","))
    width = len(str(ids.max()))
    powers = 10 ** np.arange(width - 1, -1, -1)
    rows = np.column_stack([ids[:, None] // powers % 10 + ord("0"), marks]).astype(np.uint8)
    shown = np.ones(rows.shape, bool)
    shown[:, :-2] = ids[:, None] >= powers[:-1]
    ends = np.r_[0, np.cumsum(shown.sum(axis=1))]
    return strings_of(rows[shown], ends[np.searchsorted(units, np.arange(n_units + 1))])


def _slice_rows(part: TextSlice, byte_model: bytes, piece_model: bytes) -> dict[str, pa.Array]:
    """Counts, digest, and distinct id pairs with their number of links, for each text.

    Each distinct unit of the slice is encoded and aligned once.
    """
    (encode_a, a_tokens), (encode_b, b_tokens) = load_merges(byte_model), load_pieces(piece_model)
    data, starts, text_bounds = _units(part)
    if not len(starts):
        return _rows_without_tokens(part.rows)
    coded = strings_of(data, np.r_[starts, len(data)]).dictionary_encode()
    words, unit = coded.dictionary, coded.indices.to_numpy()
    texts = [w[1:] for w in words.to_pylist()]
    a, b = _token_lists(encode_a(texts)), _token_lists(encode_b(texts))
    plain = words.cast(pa.binary())
    same = pc.and_(pc.equal(_spelled(a, a_tokens), plain), pc.equal(_spelled(b, b_tokens), plain))

    # Texts with a unit that a tokenizer does not give back have no tokens.
    bounds = np.searchsorted(starts, text_bounds)
    lost = _sums(~same.to_numpy(zero_copy_only=False)[unit], bounds) > 0
    unit = unit[~np.repeat(lost, np.diff(bounds))]
    bounds = np.r_[0, np.cumsum(np.where(lost, 0, np.diff(bounds)))]
    if not len(unit):
        return _rows_without_tokens(part.rows)
    kept = np.cumsum(same.to_numpy(zero_copy_only=False)) - 1
    unit, a, b = kept[unit], a.filter(same), b.filter(same)

    links = aligned(a, b, a_tokens, b_tokens)
    ends = (links.unit[links.a_ends], links.unit[links.b_ends], links.unit[links.a_ends & links.b_ends], links.unit)
    out = {name: pa.array(_sums(np.bincount(of, minlength=len(a))[unit], bounds)) for name, of in zip(_COUNTS, ends)}
    groups = group_texts(links, len(a)).take(pa.array(unit))
    cuts = np.frombuffer(groups.buffers()[1], np.int32)[bounds].tolist()
    whole = memoryview(groups.buffers()[2])
    out["groups_sha256"] = pa.array([hashlib.sha256(whole[s:e - 1]).hexdigest() if e > s else ""
                                     for s, e in zip(cuts[:-1], cuts[1:])], pa.string())
    first = np.searchsorted(links.unit, np.arange(len(a) + 1))
    pairs = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(links.a.astype(np.int64) << 32 | links.b))
    per_text = pa.table({
        "text": np.repeat(np.arange(part.rows, dtype=np.int32), out["n_links"].to_numpy()),
        "pair": pairs.take(pa.array(unit)).flatten()}).group_by(
            ["text", "pair"], use_threads=False).aggregate([([], "count_all")]).sort_by(
            [("text", "ascending"), ("pair", "ascending")])
    offsets = pa.array(np.searchsorted(per_text["text"].to_numpy(), np.arange(part.rows + 1)), pa.int32())
    return out | {name: pa.ListArray.from_arrays(offsets, per_text[column].combine_chunks())
                  for name, column in (("pairs", "pair"), ("links", "count_all"))}


def _rows_without_tokens(n: int) -> dict[str, pa.Array]:
    empty = pa.array([[]] * n, pa.list_(pa.int64()))
    return {c: pa.array(np.zeros(n, np.int64)) for c in _COUNTS} | {
        "groups_sha256": pa.array([""] * n, pa.string()), "pairs": empty, "links": empty}


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs, links = (pc.list_flatten(c) for c in batch.columns)
        counts = pa.table({"pair": pairs, "links": links}).group_by("pair", use_threads=False).aggregate(
            [("links", "sum")]).rename_columns(["pair", "links"])
        yield from counts.to_batches()


def pair_totals(links: DataFrame) -> DataFrame:
    """(pair, links, best) over all documents: best is 1 if no token of A has more links with that of B."""
    totals = links.select("pairs", "links").mapInArrow(_pair_counts, "pair long, links long") \
        .groupBy("pair").agg(F.sum("links").alias("links"))
    # A token of B meets at most as many others as vocabulary A holds.
    most = F.max("links").over(Window.partitionBy(F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))))
    return totals.withColumn("best", (F.col("links") == most).cast("long"))


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id",
                 text_col: str = "text", common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """One row per document: how its tokens in two vocabularies line up.

    Columns: ``id_col``, n_a, n_b (tokens), n_groups (stretches between offsets where tokens
    of both end), n_links (pairs of overlapping tokens), n_best (links to the token of A
    that the token of B is linked with most often in the corpus, ties included), count_sum
    (corpus-wide links of the id pair, summed over links) and groups_sha256.

    Null and empty texts, and texts that a tokenizer does not give back byte by byte, have zeros
    and an empty digest. Repeated rows are documents of their own; other columns are ignored;
    no rows give no rows. ``common_pairs`` sets how much goes to every task, not the result.
    The model files are read where the job starts; a task holds a few megabytes of text, or the
    longest one.
    """
    spark = docs.sparkSession
    models = []
    for path in (byte_file, piece_file):
        with open(path, "rb") as file:
            models.append(file.read())
    shipped = spark.sparkContext.broadcast(models)
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                        F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    head = f"row long, id {id_type}, " + "".join(f"{c} long, " for c in _COUNTS) + "groups_sha256 string, "

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(2), SLICE_BYTES):
                held = batch.slice(part.first_row, part.rows)
                found = _slice_rows(part, *shipped.value)
                yield pa.record_batch([held.column(0), held.column(1), *found.values()], ["row", "id", *found])

    links = stored(texts.mapInArrow(link, head + "pairs array<long>, links array<long>"), "token_links")
    totals = stored(pair_totals(links), "pair_totals")
    common = totals.orderBy(F.desc("links"), "pair").limit(common_pairs).toPandas().sort_values("pair")
    known = spark.sparkContext.broadcast([common[c].to_numpy(np.int64) for c in ("pair", "best", "links")])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, *values = known.value
        for batch in batches:
            pairs, links, bounds = (x.to_numpy() for x in (
                pc.list_flatten(batch.column("pairs")), pc.list_flatten(batch.column("links")),
                pc.cumulative_sum(pc.fill_null(pc.list_value_length(batch.column("pairs")), 0))))
            bounds = np.r_[0, bounds]
            at = np.minimum(np.searchsorted(keys, pairs), max(len(keys) - 1, 0))
            hit = keys[at] == pairs if len(keys) else np.zeros(len(pairs), bool)
            sums = []
            for value in values:
                held = np.zeros(len(pairs), np.int64)
                held[hit] = value[at[hit]] * links[hit]
                sums.append(pa.array(np.diff(np.r_[0, np.cumsum(held)][bounds])))
            offsets = pa.array(np.r_[0, np.cumsum(~hit)][bounds], pa.int32())
            rest = [pa.ListArray.from_arrays(offsets, pa.array(x[~hit])) for x in (pairs, links)]
            yield pa.record_batch([*batch.columns[:-2], *sums, *rest],
                                  [*batch.schema.names[:-2], "n_best", "count_sum", "pairs", "links"])

    weighed = stored(links.mapInArrow(weigh, head + "n_best long, count_sum long, pairs array<long>, links array<long>"),
                     "weighed_links")
    rare = (weighed.select("row", F.explode(F.arrays_zip("pairs", "links")).alias("x"))
            .select("row", F.col("x.pairs").alias("pair"), F.col("x.links").alias("n"))
            .join(totals, "pair").groupBy("row")
            .agg(F.sum(F.col("n") * F.col("best")).alias("more_best"), F.sum(F.col("n") * F.col("links")).alias("more")))
    added = [(F.col(c) + F.coalesce(more, F.lit(0))).alias(c)
             for c, more in (("n_best", "more_best"), ("count_sum", "more"))]
    return weighed.join(rare, "row", "left").select(F.col("id").alias(id_col), *_COUNTS, *added, "groups_sha256")


def document_alignment(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How ``documents`` line up in the vocabularies in ``tokenizers`` (default: TOKENIZER_DIR)."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return align_tokens(table(spark, tables_dir, "documents"), os.path.join(folder, BYTE_FILE),
                        os.path.join(folder, PIECE_FILE))
