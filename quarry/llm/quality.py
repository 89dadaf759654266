"""A document quality classifier that learns from heuristics instead of labelled rows.

Overlapping heuristic labellers vote on every document: good, poor or no opinion. Spark
counts how often each combination of votes occurs over the whole corpus (at most three to
the power of the number of labellers). Expectation-maximisation over those counts estimates
how accurate each labeller is, without true labels. The posterior probabilities of
a bounded sample then train a linear scorer over hashed word features, which scores every
document by its whole text.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import stored
from quarry.llm.textbytes import IS_WORD, TextSlice, Words, mix, text_slices, words_of
from quarry.session import table

BUCKETS = 2048
SAMPLE_ROWS = 6000

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"!#$%&*+/<=>@[\\]^_`{|}~", np.uint8))
_CAPITAL = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_SMALL = (np.arange(256) >= 97) & (np.arange(256) <= 122)
# What a character is: part of no word, a letter, a mark on a letter, or a letter of a script
# that sets no spaces between words (the last entry stands for all rarer Chinese characters).
_APART, _LETTER, _MARK, _UNSPACED = range(4)
_CHARACTERS = np.array([{"L": _LETTER, "N": _LETTER, "M": _MARK}.get(unicodedata.category(chr(c))[0], _APART)
                        for c in range(0x20000)] + [_UNSPACED], np.uint8)
for _low, _high in ((0x0E00, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x31F0, 0x31FF),
                    (0x3400, 0x9FFF), (0xF900, 0xFAFF)):
    _CHARACTERS[_low:_high + 1][_CHARACTERS[_low:_high + 1] == _LETTER] = _UNSPACED
_STOP = np.isin(np.arange(256), np.frombuffer(b".!?", np.uint8))

# Share at which each labeller calls a text poor; below it, the labeller has no opinion.
LABELLERS = {
    "capitals": 0.5,       # letters that are ASCII capitals
    "symbols": 0.15,       # symbols per word
    "repeats": 0.2,        # words equal to one of the two words before
    "monotony": 0.5,       # words taken by the most common 1/16 of hash space
    "marked_words": 0.3,   # words with a symbol right behind
    "unbroken": 0.8,       # mean word length over 16
}
# One more labeller looks at all measures: good if each is under this part of its bound,
# poor if one is over half of it.
PLAIN, ODD = 0.4, 0.5
N_LABELLERS = len(LABELLERS) + 1


def _split_words(part: TextSlice) -> tuple[TextSlice, Words, np.ndarray]:
    """The slice with spaces for non-ASCII punctuation, its words, and their lengths in letters.

    Words of scripts without spaces between words have length 0.
    """
    data = part.data
    lead = np.flatnonzero(data >= 0xC0)
    one, two, three, four = (np.append(data, np.zeros(3, np.uint8))[lead + i].astype(np.int64) for i in range(4))
    two, three, four = two & 63, three & 63, four & 63
    code = np.where(one < 0xE0, (one & 31) << 6 | two, np.where(
        one < 0xF0, (one & 15) << 12 | two << 6 | three, (one & 7) << 18 | two << 12 | three << 6 | four))
    kind = _CHARACTERS[np.minimum(code, len(_CHARACTERS) - 1)]
    apart, size = lead[kind == _APART], 2 + (one >= 0xE0) + (one >= 0xF0)
    data = data.copy()
    for i in range(4):
        data[apart[size[kind == _APART] > i] + i] = 32
    part = TextSlice(part.first_row, data, part.bounds)
    words = words_of(part)
    letters, unspaced = IS_WORD[data] & (data < 128), np.zeros(len(data), bool)
    letters[lead[kind == _LETTER]] = True
    unspaced[lead[kind == _UNSPACED]] = True
    letters, unspaced = (np.r_[0, np.cumsum(x)] for x in (letters, unspaced))
    spaced = unspaced[words.end] == unspaced[words.start]
    return part, words, np.where(spaced, letters[words.end] - letters[words.start], 0)


def _per_row(flags: np.ndarray, part: TextSlice) -> np.ndarray:
    sums = np.r_[0, np.cumsum(flags, dtype=np.int64)]
    return np.diff(sums[part.bounds])


def _behind(part: TextSlice, words: Words) -> np.ndarray:
    """The byte behind each word, past one quote, comma or stop and one space; 32 at the end."""
    data = np.append(part.data, np.uint8(32))
    at, last = words.end, len(data) - 1
    for skipped in (b".,;:'\"", b" "):
        at = np.minimum(at + np.isin(data[at], np.frombuffer(skipped, np.uint8)), last)
    return np.where(at < part.bounds[1:][words.row], data[at], np.uint8(32))


def _repeated(words: Words) -> np.ndarray:
    again = np.zeros(len(words.hash), bool)
    for back in (1, 2):
        again[back:] |= ((words.hash[back:] == words.hash[:-back])
                         & (words.row[back:] == words.row[:-back]))
    return again


def measures(part: TextSlice, words: Words, lengths: np.ndarray) -> np.ndarray:
    """One row per text, one column per labeller."""
    n = np.maximum(words.per_row, 1)
    letters = np.maximum(_per_row((_CAPITAL | _SMALL)[part.data] | (part.data >= 0xC0), part), 1)

    def share(flags: np.ndarray) -> np.ndarray:
        return np.bincount(words.row, weights=flags, minlength=part.rows) / n

    sixteenth = words.row * 16 + (words.hash >> np.uint64(60)).astype(np.int64)
    common = np.bincount(sixteenth, minlength=part.rows * 16).reshape(-1, 16).max(axis=1)
    measured = np.maximum(np.bincount(words.row, weights=lengths > 0, minlength=part.rows), 1)
    return np.column_stack([
        _per_row(_CAPITAL[part.data], part) / letters,
        _per_row(_SYMBOLS[part.data], part) / n,
        share(_repeated(words)), common / n, share(_SYMBOLS[_behind(part, words)]),
        np.bincount(words.row, weights=lengths, minlength=part.rows) / measured / 16])


def votes(part: TextSlice, words: Words, lengths: np.ndarray) -> np.ndarray:
    """Votes per text and labeller: 0 poor, 1 good, 2 no opinion (also for under 8 words)."""
    values = measures(part, words, lengths) / np.array(list(LABELLERS.values()))
    # Mean word length, where known, and monotony are well above zero in any text.
    steady = np.array([name in ("monotony", "unbroken") for name in LABELLERS])
    worst = np.where(steady, values - 0.5, values).max(axis=1)
    overall = np.where(worst < PLAIN, 1, np.where(worst > ODD, 0, 2))
    cast = np.column_stack([np.where(values >= 1, 0, 2), overall])
    cast[words.per_row < 8] = 2
    return cast


def hashed_words(part: TextSlice, words: Words, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, bucket) of two features per word: the word itself, and its form.

    The form is whether the word is in capitals or repeats a recent word and the symbol behind
    it; words with none of these have their length, up to 20, as form.
    """
    capital = _CAPITAL[part.data[words.start]] & _CAPITAL[part.data[words.end - 1]]
    behind = _behind(part, words)
    behind = np.where(_SYMBOLS[behind], behind, 0).astype(np.uint64)
    length = np.minimum(lengths, 20).astype(np.uint64)
    form = ((behind << np.uint64(8)) | (capital.astype(np.uint64) << np.uint64(1))
            | _repeated(words).astype(np.uint64))
    form = np.where(form == 0, length << np.uint64(2), form)
    half = np.uint64(BUCKETS // 2)
    return np.r_[words.row, words.row], np.r_[words.hash % half, half + mix(form + np.uint64(1)) % half]


def _vote_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch.column(1)):
            part, words, lengths = _split_words(part)
            cast = votes(part, words, lengths)
            pattern = cast @ (3 ** np.arange(cast.shape[1]))
            yield pa.record_batch([batch.column(0).slice(part.first_row, part.rows),
                                   pa.array(pattern.astype(np.int64))], names=["id", "pattern"])


def _feature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch.column(1)):
            part, words, lengths = _split_words(part)
            row, bucket = hashed_words(part, words, lengths)
            cells, counts = np.unique(row * BUCKETS + bucket.astype(np.int64), return_counts=True)
            bounds = np.searchsorted(cells, np.arange(part.rows + 1) * BUCKETS).astype(np.int32)
            shares = (counts / np.maximum(words.per_row, 1)[cells // BUCKETS]).astype(np.float32)
            yield pa.record_batch([
                batch.column(0).slice(part.first_row, part.rows),
                pa.ListArray.from_arrays(pa.array(bounds), pa.array((cells % BUCKETS).astype(np.int32))),
                pa.ListArray.from_arrays(pa.array(bounds), pa.array(shares))],
                names=["pattern", "buckets", "shares"])


@dataclass(frozen=True)
class LabelModel:
    """Share of good documents, and how often each labeller is right when it has an opinion."""

    prior: float
    accuracy: np.ndarray

    def posterior(self, cast: np.ndarray) -> np.ndarray:
        """Probability of a good document per row of votes; no opinion says nothing."""
        weight = np.log(self.accuracy / (1 - self.accuracy))
        odds = np.log(self.prior / (1 - self.prior)) + np.array([-1, 1, 0])[cast] @ weight
        return 1 / (1 + np.exp(-odds))


def pattern_votes(patterns: np.ndarray) -> np.ndarray:
    """The votes behind pattern numbers, one column per labeller."""
    return patterns[:, None] // 3 ** np.arange(N_LABELLERS) % 3


def fit_labels(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> LabelModel:
    """Expectation-maximisation over vote patterns and how many documents show each.

    Labellers start at, and stay, better than chance, which settles what "good" means.
    """
    cast = pattern_votes(patterns)
    model = LabelModel(0.5, np.full(cast.shape[1], 0.8))
    for _ in range(rounds):
        belief = model.posterior(cast)
        right = np.where(cast == 1, belief[:, None], np.where(cast == 0, 1 - belief[:, None], 0))
        given = counts @ (cast != 2)
        model = LabelModel(
            float(np.clip((counts @ belief + 1) / (counts.sum() + 2), 0.01, 0.99)),
            np.clip((counts @ right + 0.8) / (given + 1), 0.55, 0.99))
    return model


def fit_scorer(features: np.ndarray, target: np.ndarray, steps: int = 400) -> np.ndarray:
    """Weights (last: intercept) of a logistic regression on soft labels, by Adam."""
    x = np.column_stack([features, np.ones(len(features), np.float32)]).astype(np.float32)
    weights, mean, spread = (np.zeros(x.shape[1], np.float32) for _ in range(3))
    for step in range(1, steps + 1):
        error = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) - target
        slope = x.T @ error.astype(np.float32) / max(len(x), 1) + 1e-5 * weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        weights -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return weights


def fit_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Scorer weights learned from a corpus; at most ``sample_rows`` documents train the scorer.

    Vote counts cover all documents. The sample is picked by a hash of the id.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    cast = stored(texts.mapInArrow(_vote_batches, "id long, pattern long"), "votes")
    counted = cast.groupBy("pattern").count().toPandas()
    if not len(counted):
        return np.zeros(BUCKETS + 1, np.float32)
    labels = fit_labels(counted["pattern"].to_numpy(), counted["count"].to_numpy(float))
    share = min(1.0, sample_rows / counted["count"].sum())
    picked = (F.pmod(F.xxhash64(F.col("id"), F.lit(7)), F.lit(1_000_000)) < int(share * 1_000_000) + 1)
    sample = (texts.where(picked).join(cast.where(picked), "id").select("pattern", "text")
              .mapInArrow(_feature_batches, "pattern long, buckets array<int>, shares array<float>")
              .limit(sample_rows).toArrow())
    features = np.zeros((len(sample), BUCKETS), np.float32)
    buckets, shares = (sample.column(c).combine_chunks() for c in ("buckets", "shares"))
    rows = np.repeat(np.arange(len(sample)), np.diff(buckets.offsets.to_numpy()))
    features[rows, buckets.flatten().to_numpy()] = shares.flatten().to_numpy()
    return fit_scorer(features, labels.posterior(pattern_votes(sample.column("pattern").to_numpy())))


def score_quality(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id",
                  text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """One row per document: ``id_col``, score (0 to 1) and kept (score of ``threshold`` or more).

    Null texts and texts without words score 0. Other columns are ignored.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                part, words, lengths = _split_words(part)
                row, bucket = hashed_words(part, words, lengths)
                total = np.bincount(row, weights=weights[bucket], minlength=part.rows)
                margin = total / np.maximum(words.per_row, 1) + weights[-1]
                scores = np.where(words.per_row > 0, 1 / (1 + np.exp(-np.clip(margin, -500, 500))), 0)
                yield pa.record_batch([batch.column(0).slice(part.first_row, part.rows),
                                       pa.array(scores)], names=["id", "score"])

    scored = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
              .mapInArrow(score, "id long, score double"))
    return scored.select(F.col("id").alias(id_col), "score", (F.col("score") >= threshold).alias("kept"))


def keep_good(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that the classifier fitted on them accepts, with all their columns."""
    rejected = (score_quality(docs, fit_quality(docs, id_col, text_col), id_col, text_col)
                .where(~F.col("kept")).select(id_col))
    return docs.join(rejected, id_col, "left_anti")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of ``documents``, from a classifier fitted on the same table."""
    docs = table(spark, tables_dir, "documents")
    return score_quality(docs, fit_quality(docs))
