"""Language identification with a small convolutional network over bytes, in numpy.

Texts are cut into windows of fixed length. Filters of several widths slide over each
window's embedded bytes, each filter keeps its largest response, and a softmax layer turns
those into languages. The network trains on a bounded sample of labelled windows; a text's
language is the best mean log-probability over all of its windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.textbytes import LOWER, text_slices
from quarry.session import table

WINDOW = 256
STRIDE = 2
WIDTHS = (3, 5)
FILTERS = 16
EMBEDDING = 8
SAMPLE_PER_LANGUAGE = 400
UNKNOWN = "und"


@dataclass
class Network:
    """Weights: byte embedding, one filter bank per width, and the softmax layer."""

    languages: list[str]
    weights: list[np.ndarray]

    @classmethod
    def fresh(cls, languages: list[str], seed: int = 1) -> Network:
        draw = np.random.default_rng(seed).standard_normal
        shapes = [(256, EMBEDDING), *[(w * EMBEDDING, FILTERS) for w in WIDTHS],
                  (len(WIDTHS) * FILTERS + 1, len(languages))]
        return cls(languages, [(draw(s) / np.sqrt(s[0] if i else 4)).astype(np.float32)
                               for i, s in enumerate(shapes)])

    def features(self, windows: np.ndarray) -> tuple[np.ndarray, list]:
        """Pooled responses per window, and where each filter responded most."""
        embedded = self.weights[0][windows]
        pooled, places = [np.ones((len(windows), 1), np.float32)], []
        for width, bank in zip(WIDTHS, self.weights[1:]):
            patches = np.lib.stride_tricks.sliding_window_view(embedded, width, axis=1)[:, ::STRIDE]
            patches = patches.transpose(0, 1, 3, 2).reshape(-1, width * EMBEDDING)
            response = (patches @ bank).reshape(len(windows), -1, FILTERS)
            places.append(response.argmax(axis=1) if self.training else None)
            pooled.append(np.maximum(response.max(axis=1), 0))
        return np.concatenate(pooled, axis=1), places

    training = False

    def log_odds(self, windows: np.ndarray) -> np.ndarray:
        """Log-probability of each language per window."""
        scores = self.features(windows)[0] @ self.weights[-1]
        scores -= scores.max(axis=1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))

    def slopes(self, windows: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
        """Gradient of the mean cross-entropy for every weight array."""
        pooled, places = self.features(windows)
        scores = pooled @ self.weights[-1]
        chance = np.exp(scores - scores.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        chance[np.arange(len(target)), target] -= 1
        chance /= len(target)
        out = [np.zeros_like(self.weights[0])]
        back = (chance @ self.weights[-1].T)[:, 1:] * (pooled[:, 1:] > 0)
        for i, (width, bank) in enumerate(zip(WIDTHS, self.weights[1:])):
            own = back[:, i * FILTERS:(i + 1) * FILTERS]
            at = places[i][:, :, None] * STRIDE + np.arange(width)
            seen = windows[np.arange(len(windows))[:, None, None], at]
            patches = self.weights[0][seen].reshape(*seen.shape[:2], -1)
            out.append(np.einsum("nf,nfp->pf", own, patches))
            per_byte = own[:, :, None] * bank.T[None]
            np.add.at(out[0], seen.ravel(), per_byte.reshape(-1, EMBEDDING))
        return [*out, pooled.T @ chance]


def fit_network(windows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 12,
                batch: int = 64, rate: float = 0.01) -> Network:
    """Train by Adam on windows (rows of bytes) and language numbers."""
    net = Network.fresh(languages)
    net.training = True
    mean, spread = ([np.zeros_like(w) for w in net.weights] for _ in range(2))
    order, step = np.random.default_rng(2), 0
    for _ in range(epochs):
        shuffled = order.permutation(len(windows))
        for at in range(0, len(windows), batch):
            rows, step = shuffled[at:at + batch], step + 1
            for i, slope in enumerate(net.slopes(windows[rows], labels[rows])):
                mean[i] = 0.9 * mean[i] + 0.1 * slope
                spread[i] = 0.99 * spread[i] + 0.01 * slope ** 2
                net.weights[i] -= (rate * (mean[i] / (1 - 0.9 ** step))
                                   / (np.sqrt(spread[i] / (1 - 0.99 ** step)) + 1e-7)).astype(np.float32)
    net.training = False
    return net


def windows_of(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, windows) of all texts; the last window of a text is filled up with zeros."""
    sizes = np.diff(bounds)
    count = -(-sizes // WINDOW)
    row = np.repeat(np.arange(len(sizes)), count)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    at = (bounds[:-1][row] + nth * WINDOW)[:, None] + np.arange(WINDOW)
    inside = at < bounds[1:][row][:, None]
    return row, np.where(inside, LOWER[data[np.minimum(at, max(len(data) - 1, 0))]], 0).astype(np.uint8)


def fit_languages(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang", per_language: int = SAMPLE_PER_LANGUAGE) -> Network | None:
    """Train on rows where ``learn`` holds: one random window each of ``per_language`` texts.

    None when no row has a language and a text. The sample is picked by a hash of the id.
    """
    known = docs.where(learn & F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    order = F.xxhash64(F.col(id_col), F.lit(3))
    counts = {r[0]: r[1] for r in known.groupBy(lang_col).count().collect()}
    if not counts:
        return None
    space = 1 << 20
    share = F.create_map(*[F.lit(x) for lang, n in sorted(counts.items())
                           for x in (lang, min(space, int(1 + space * per_language / n)))])
    start = 1 + F.pmod(F.xxhash64(F.col(id_col), F.lit(4)),
                       F.greatest(F.length(text_col) - WINDOW, F.lit(1))).cast("int")
    rows = (known.where(F.pmod(order, F.lit(space)) < share[F.col(lang_col)])
            .select(F.col(lang_col).alias("lang"), F.substr(text_col, start, F.lit(WINDOW)).alias("t"))
            .limit(2 * per_language * len(counts)).toArrow())
    languages = sorted(counts)
    part = next(text_slices(rows.column("t"), 1 << 40))
    row, windows = windows_of(part.data, part.bounds)
    first = np.r_[True, row[1:] != row[:-1]]
    labels = np.array([languages.index(x) for x in rows.column("lang").to_pylist()])
    return fit_network(windows[first], labels[row[first]], languages)


def predict_languages(docs: DataFrame, net: Network | None, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """(``id_col``, lang_pred, score) per text, from every window of it.

    Texts that are null or hold no letter, and all texts without a network, are ``und`` with score 0.
    """
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for part in text_slices(batch.column(1), 1 << 20):
                row, windows = windows_of(part.data, part.bounds)
                odds = np.zeros((part.rows, len(net.languages)))
                for at in range(0, len(row), 256):
                    own = slice(at, at + 256)
                    filled = (windows[own] > 0).mean(axis=1, keepdims=True)
                    np.add.at(odds, row[own], net.log_odds(windows[own]) * filled)
                odds /= np.maximum(np.diff(part.bounds) / WINDOW, 1e-9)[:, None]
                chance = np.exp(odds - odds.max(axis=1, keepdims=True))
                chance /= chance.sum(axis=1, keepdims=True)
                named = np.array(net.languages, object)[chance.argmax(axis=1)]
                blank = np.diff(part.bounds) == 0
                yield pa.record_batch([
                    batch.column(0).slice(part.first_row, part.rows),
                    pa.array(np.where(blank, UNKNOWN, named), pa.string()),
                    pa.array(np.where(blank, 0.0, chance.max(axis=1)))], names=["id", "lang", "score"])

    # A text without letters arrives empty.
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(
        F.when(F.col(text_col).rlike(r"\p{L}"), F.col(text_col)), F.lit("")).alias("text"))
    if net is None:
        return texts.select(F.col("id").alias(id_col), F.lit(UNKNOWN).alias("lang_pred"),
                            F.lit(0.0).alias("score"))
    found = texts.mapInArrow(batches, "id long, lang string, score double")
    return found.select(F.col("id").alias(id_col), F.col("lang").alias("lang_pred"), "score")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every text of ``documents``; a quarter of the rows is held out of training."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = predict_languages(docs, fit_languages(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
