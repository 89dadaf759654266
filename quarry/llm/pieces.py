"""Encoding texts as SentencePiece ids, and decoding them, with batched numpy Viterbi search.

Texts are cut wherever no piece could span the cut, which splits them into word-sized
units; each distinct unit of a batch is segmented once. Units of equal length advance
together: at every position the hashes of their substrings probe the sorted hashes of all
pieces of that length, and the best score and piece length that reach the next positions
are kept as backpointers. Bytes that no piece covers become byte pieces, so decoding gives
back every text exactly. Text is taken as it is: no Unicode normalisation is applied.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quarry.llm.textbytes import mix, strings_of, text_slices
from quarry.session import table

MODEL_FILE = "piece_bpe_32k.model"
SLICE_BYTES = 2 << 20
_U = np.uint64
_STEP = _U(0x9E3779B97F4A7C15)
_SPACE_MARK = "▁"


@dataclass(frozen=True)
class Pieces:
    """A piece vocabulary: bytes per id, and per length the sorted hashes with ids and scores."""

    data: np.ndarray
    bounds: np.ndarray
    byte_ids: np.ndarray
    byte_score: float
    by_length: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]
    spans: np.ndarray  # spans[a, b]: some piece holds byte b right after byte a


def load_pieces(model_file: str) -> Pieces:
    """Read a SentencePiece model that has byte pieces.

    A unigram model's scores are log-probabilities and used as they are. Merge models store
    ranks instead; a piece of rank r then gets the score -log(r + 2).
    """
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=model_file)
    size = model.get_piece_size()
    scores = np.array([model.get_score(i) for i in range(size)])
    if (scores == np.round(scores)).all():
        scores = -np.log(2 - scores)
    texts, byte_ids, found = [], np.full(256, -1), {}
    for i in range(size):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            value = int(piece[1:-1], 16)
            byte_ids[value] = i
            texts.append(bytes([value]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            texts.append(b"")
        else:
            texts.append(piece.replace(_SPACE_MARK, " ").encode())
            found.setdefault(len(texts[-1]), []).append(i)
    if (byte_ids < 0).any():
        raise ValueError("the model has no byte pieces, so it cannot hold every text")
    spans, by_length = np.zeros((256, 256), bool), {}
    for length, ids in found.items():
        letters = np.frombuffer(b"".join(texts[i] for i in ids), np.uint8).reshape(-1, length)
        spans[letters[:, :-1], letters[:, 1:]] = True
        keys = np.zeros(len(ids), _U)
        for column in letters.T:
            keys = (keys + column + _U(1)) * _STEP
        order = np.argsort(keys)
        by_length[length] = keys[order], np.array(ids)[order], scores[ids][order]
    return Pieces(np.frombuffer(b"".join(texts), np.uint8), np.r_[0, np.cumsum([len(t) for t in texts])],
                  byte_ids, float(scores.min()) - 10, dict(sorted(by_length.items())), spans)


def segment(units: np.ndarray, pieces: Pieces) -> np.ndarray:
    """Best segmentation of equally long units (rows of bytes).

    Returns the id of the piece that starts at each byte, or -1 inside a piece.
    """
    n, length = units.shape
    best = np.full((length + 1, n), -np.inf)
    best[0] = 0
    back, taken = np.zeros((length + 1, n), np.int32), np.zeros((length + 1, n), np.int32)
    for at in range(length):
        key, score = np.zeros(n, _U), best[at] + pieces.byte_score
        better = score > best[at + 1]
        best[at + 1][better], back[at + 1][better] = score[better], 1
        taken[at + 1][better] = pieces.byte_ids[units[better, at]]
        possible = np.arange(n)
        for size in range(1, min(max(pieces.by_length, default=0), length - at) + 1):
            if size > 1:  # go on only where some piece has these two bytes in a row
                joined = pieces.spans[units[possible, at + size - 2], units[possible, at + size - 1]]
                possible, key = possible[joined], key[joined]
                if not len(possible):
                    break
            key = (key + units[possible, at + size - 1] + _U(1)) * _STEP
            if size not in pieces.by_length:
                continue
            keys, ids, scores = pieces.by_length[size]
            place = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            hit = np.flatnonzero(keys[place] == key)
            where, place = possible[hit], place[hit]
            score = best[at][where] + scores[place]
            better = score > best[at + size][where]
            where, place = where[better], place[better]
            best[at + size][where], back[at + size][where] = score[better], size
            taken[at + size][where] = ids[place]
    chosen, end, rows = np.full((n, length), -1, np.int32), np.full(n, length), np.arange(n)
    while len(rows):
        begin = end - back[end, rows]
        chosen[rows, begin] = taken[end, rows]
        rows, end = rows[begin > 0], begin[begin > 0]
    return chosen


def _ragged(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Indices start[i], start[i] + 1, ... (count[i] of them) for every i, in one array."""
    ends = np.cumsum(count)
    return np.repeat(start - ends + count, count) + np.arange(ends[-1] if len(ends) else 0)


def encode_slice(data: np.ndarray, bounds: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """(ids, bounds) of texts given as bytes; a text that is not empty gets a leading space."""
    sizes = np.diff(bounds)
    filled = (sizes > 0).astype(np.int64)
    begins = np.r_[0, np.cumsum(sizes + filled)]
    spaced = np.full(begins[-1], 32, np.uint8)
    spaced[np.arange(len(data)) + np.repeat(np.cumsum(filled), sizes)] = data
    if not len(spaced):
        return np.zeros(0, np.int32), np.zeros(len(bounds), np.int64)
    cut = np.ones(len(spaced), bool)
    cut[1:] = ~pieces.spans[spaced[:-1], spaced[1:]]
    cut[begins[:-1][filled > 0]] = True
    start = np.flatnonzero(cut)
    length = np.diff(np.r_[start, len(spaced)])
    # Units are named by a hash of their bytes, summed with position-dependent factors.
    offset = np.arange(len(spaced)) - np.repeat(start, length)
    name = np.add.reduceat(mix((spaced.astype(_U) << _U(40)) + offset.astype(_U) + _U(1)), start)
    _, first, unit = np.unique(name, return_index=True, return_inverse=True)
    unit_length = length[first]
    held, made = [], np.zeros(len(first), np.int64)
    order = np.argsort(unit_length, kind="stable")
    cuts = np.flatnonzero(np.diff(unit_length[order])) + 1
    for group in np.split(order, cuts):
        rows = spaced[start[first[group]][:, None] + np.arange(unit_length[group[0]])]
        chosen = segment(rows, pieces)
        made[group] = (chosen >= 0).sum(axis=1)
        held.append(chosen[chosen >= 0])
    tokens = np.concatenate(held)
    places = np.zeros(len(first), np.int64)
    places[order] = np.r_[0, np.cumsum(made[order])][:-1]
    ids = tokens[_ragged(places[unit], made[unit])]
    ends = np.r_[0, np.cumsum(made[unit])]
    return ids, ends[np.searchsorted(start, begins)]


def decode_slice(ids: np.ndarray, bounds: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, bounds) of the texts behind piece ids, without each text's leading space."""
    size = np.diff(pieces.bounds)[ids]
    data = pieces.data[_ragged(pieces.bounds[:-1][ids], size)]
    begins = np.r_[0, np.cumsum(size)][bounds]
    filled = np.diff(begins) > 0
    leading = begins[:-1][filled]
    leading = leading[data[leading] == 32]
    kept = np.ones(len(data), bool)
    kept[leading] = False
    return data[kept], begins - np.searchsorted(leading, begins)


def _encoded(rows: Iterator[pa.RecordBatch], pieces: Pieces) -> Iterator[pa.RecordBatch]:
    """(id, text, ids) of batches of (id, text)."""
    for batch in rows:
        for part in text_slices(batch.column(1), SLICE_BYTES):
            own = batch.slice(part.first_row, part.rows)
            ids, bounds = encode_slice(part.data, part.bounds, pieces)
            coded = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids),
                                             mask=own.column(1).is_null())
            yield pa.record_batch([own.column(0), own.column(1), coded], names=["id", "text", "ids"])


def _decoded(rows: Iterator[pa.RecordBatch], pieces: Pieces, place: int, out_col: str) -> Iterator[pa.RecordBatch]:
    """The batches with the texts behind the ids in column ``place``."""
    for batch in rows:
        step = 1024
        for at in range(0, batch.num_rows, step):
            own = batch.slice(at, step)
            ids = own.column(place)
            counts = np.r_[0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy())]
            data, bounds = decode_slice(ids.flatten().to_numpy(zero_copy_only=False), counts, pieces)
            texts = strings_of(data, bounds)
            if ids.null_count:
                texts = pc.if_else(ids.is_null(), pa.scalar(None, pa.string()), texts)
            yield pa.record_batch([*own.columns, texts], names=[*own.schema.names, out_col])


def encode(df: DataFrame, pieces: Pieces, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per text: ``id_col``, ``text_col``, ids. Null gives null, an empty text no ids."""
    coded = (df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
             .mapInArrow(lambda rows: _encoded(rows, pieces), "id long, text string, ids array<int>"))
    return coded.select(F.col("id").alias(id_col), F.col("text").alias(text_col), "ids")


def decode(df: DataFrame, pieces: Pieces, ids_col: str = "ids", out_col: str = "decoded") -> DataFrame:
    """Add the text behind an array of ids; null gives null. Other columns stay as they are."""
    schema = StructType([*df.schema.fields, StructField(out_col, StringType())])
    place = df.columns.index(ids_col)
    return df.mapInArrow(lambda rows: _decoded(rows, pieces, place, out_col), schema)


def model_path(folder: str | None = None) -> str:
    """The model file in a folder of tokenizers; by default the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encoded_documents(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """doc_id, ids, n_tokens of every document and whether decoding gives its text back."""
    pieces = load_pieces(model_file or model_path())

    # Both ways in one pass: two would keep twice as many Python workers, and send every text to them twice.
    def there_and_back(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _decoded(_encoded(rows, pieces), pieces, 2, "decoded"):
            text, decoded = batch.column("text"), batch.column("decoded")
            same = pc.if_else(text.is_null(), decoded.is_null(), pc.fill_null(pc.equal(text, decoded), False))
            yield pa.record_batch([batch.column("id"), batch.column("ids"), same], names=["doc_id", "ids", "restored"])

    coded = (docs.select(F.col("doc_id").cast("long"), "text")
             .mapInArrow(there_and_back, "doc_id long, ids array<int>, restored boolean"))
    return coded.select("doc_id", "ids", F.coalesce(F.size("ids"), F.lit(0)).alias("n_tokens"), "restored")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``documents`` as piece ids, decoded again to prove them whole."""
    return encoded_documents(table(spark, tables_dir, "documents"))
