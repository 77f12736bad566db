"""Scoring text quality with an additive model of per-feature tables.

The model is a sum of one curve per text feature and a few surfaces for pairs
of features, each stored as a table over bins. Boosting visits the features in
turn and adds a shallow tree to each, so no feature takes the credit of
another, and a score is a handful of table lookups.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelcast.llm import texts
from parcelcast.llm.rows import annotate, column

#: Most labelled documents that a model is fitted on.
TRAINING_ROWS = 20_000
#: Bins per feature; pairs use every fourth border.
BINS = 32
ROUNDS, PAIR_ROUNDS, PAIRS, RATE = 150, 60, 6, 0.15
#: Score from which a document is predicted to be good.
GOOD = 0.3

FEATURES = (
    "log words", "characters per word", "share of capitals", "share of digits", "symbols per word",
    "exclamations per word", "other punctuation per word", "words per line", "share of distinct words",
    "share of distinct word triples",
)
_SYMBOLS, _STOPS = b"#*$%&|<>=+~^@\\{}[]_", b".,;:?'\"()-/"


def _measure(batch: pa.Array) -> np.ndarray:
    """One row of features for each text."""
    table = texts.byte_classes("alnum", fold_case=True)
    kind = np.zeros(256, dtype=np.uint8)
    kind[65:91], kind[48:58], kind[33], kind[10] = 1, 2, 4, 6
    kind[list(_SYMBOLS)], kind[list(_STOPS)] = 3, 5
    out = [np.zeros((0, len(FEATURES)))]
    for part in texts.slices(batch):
        n = len(part.bounds) - 1
        kinds = kind[part.data]
        counts = []
        for k in range(1, 7):
            total = np.concatenate([[0], np.cumsum(kinds == k, dtype=np.int64)])
            counts.append(total[part.bounds[1:]] - total[part.bounds[:-1]])
        capitals, digits, symbols, shouts, stops, breaks = counts
        found = texts.words(part, table)
        n_words = np.bincount(found.row, minlength=n)
        letters = np.bincount(found.row, weights=found.end - found.start, minlength=n)
        per_word, per_byte = np.maximum(n_words, 1), np.maximum(letters, 1)
        row, _ = texts.distinct(found.row, found.hash)
        triple, triples = texts.shingles(found, n, 3)
        own, _ = texts.distinct(triple, triples)
        out.append(np.stack([
            np.log1p(n_words), letters / per_word, capitals / per_byte, digits / per_byte, symbols / per_word,
            shouts / per_word, stops / per_word, n_words / (breaks + 1), np.bincount(row, minlength=n) / per_word,
            np.bincount(own, minlength=n) / np.maximum(np.bincount(triple, minlength=n), 1),
        ], axis=1))
    return np.concatenate(out)


def _tree(gain: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Leaf value of every bin, for a tree that splits the bins in order at the best borders."""
    value = np.full(len(gain), gain.sum() / (weight.sum() + 1.0))
    if depth == 0 or len(gain) < 2:
        return value
    g, w = np.cumsum(gain)[:-1], np.cumsum(weight)[:-1]
    score = g**2 / (w + 1.0) + (gain.sum() - g) ** 2 / (weight.sum() - w + 1.0)
    at = int(np.argmax(score)) + 1
    return np.concatenate([_tree(gain[:at], weight[:at], depth - 1), _tree(gain[at:], weight[at:], depth - 1)])


def _surface(gain: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Leaf values over a grid, split once along one axis and then along the other; and how much they explain."""
    best, most = np.zeros_like(gain), -1.0
    for flip in (False, True):
        g, w = (gain.T, weight.T) if flip else (gain, weight)
        for at in range(1, len(g)):
            halves = [np.tile(_tree(g[part].sum(0), w[part].sum(0), 1), (len(g[part]), 1)) for part in (slice(at), slice(at, None))]
            value = np.concatenate(halves)
            explained = float((2 * value * g - value**2 * w).sum())
            if explained > most:
                best, most = (value.T if flip else value), explained
    return best, most


@dataclass
class AdditiveModel:
    """Bin borders, a table per feature, and tables for pairs of features."""

    base: float
    borders: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray]]

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(b, values[:, k], side="right") for k, b in enumerate(self.borders)], axis=1)

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of a good text for each row of features."""
        bins = self.bins(values)
        total = np.full(len(values), self.base)
        for k, table in enumerate(self.tables):
            total += table[bins[:, k]]
        for a, b, table in self.pairs:
            total += table[bins[:, a] // 4, bins[:, b] // 4]
        return 1 / (1 + np.exp(-total))


def fit_additive_model(values: np.ndarray, good: np.ndarray) -> AdditiveModel:
    """Fit feature tables in turn, then tables for the pairs that explain most of what is left.

    Without rows every score is 0.5; with one class only, scores lean to it.
    """
    borders = [np.unique(np.quantile(v, np.linspace(0, 1, BINS + 1)[1:-1])) if len(v) else np.zeros(0) for v in values.T]
    share = (good.sum() + 0.5) / (len(good) + 1)
    model = AdditiveModel(float(np.log(share / (1 - share))), borders, [np.zeros(len(b) + 1) for b in borders], [])
    if not len(good):
        return model
    bins, total = model.bins(values), np.full(len(good), model.base)

    def residual() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return good - p, p * (1 - p)

    for _ in range(ROUNDS):
        for k, table in enumerate(model.tables):
            rest, weight = residual()
            size = len(table)
            step = RATE * _tree(np.bincount(bins[:, k], rest, size), np.bincount(bins[:, k], weight, size), 2)
            table += step
            total += step[bins[:, k]]
    wide = BINS // 4 + 1

    def grid(a: int, b: int) -> tuple[np.ndarray, float]:
        rest, weight = residual()
        cell = bins[:, a] // 4 * wide + bins[:, b] // 4
        return _surface(*(np.bincount(cell, x, wide * wide).reshape(wide, wide) for x in (rest, weight)))

    n = len(borders)
    gains = sorted(((grid(a, b)[1], a, b) for a in range(n) for b in range(a + 1, n)), reverse=True)
    model.pairs = [(a, b, np.zeros((wide, wide))) for _, a, b in gains[:PAIRS]]
    for _ in range(PAIR_ROUNDS):
        for a, b, table in model.pairs:
            step = RATE * grid(a, b)[0]
            table += step
            total += step[bins[:, a] // 4, bins[:, b] // 4]
    return model


def train_quality_model(
    documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", rows: int = TRAINING_ROWS
) -> AdditiveModel:
    """Fit a model on at most ``rows`` labelled documents, chosen by the hash of their key.

    ``labels`` has ``key`` and ``quality`` (1 good, 0 bad; others are left out).
    """
    chosen = labels.where(column("quality").isin(0, 1)).select(column(key).alias("key"), column("quality").alias("quality"))
    chosen = chosen.dropDuplicates(["key"]).orderBy(F.xxhash64("key"), "key").limit(rows)
    own = documents.select(column(key).alias("key"), column(text).alias("text")).join(F.broadcast(chosen), "key")
    field = T.StructField("features", T.ArrayType(T.DoubleType()))
    # A repeated key could bring in more documents than labels, so the bound holds for these as well.
    found = annotate(own, lambda: lambda batch: [pa.array(list(_measure(batch)), pa.list_(pa.float64()))], [field], keep=["key", "quality"])
    sample = found.select("document.quality", "features").limit(rows).toPandas()
    values = np.array(sample["features"].tolist(), dtype=float).reshape(-1, len(FEATURES))
    return fit_additive_model(values, sample["quality"].to_numpy(dtype=float))


def score_quality(documents: DataFrame, model: AdditiveModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, the probability that a text is good, beside ``document`` (the input row or its columns ``keep``).

    Null and empty texts have the features of a text without words and are scored like it.
    """
    held = documents.sparkSession.sparkContext.broadcast(model)
    field = T.StructField("score", T.DoubleType())
    return annotate(documents, lambda: lambda batch: [pa.array(held.value.score(_measure(batch)))], [field], text, keep)


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether a key belongs to one of ``folds`` parts of the corpus, by the CRC-32 of its digits."""
    return F.coalesce(F.crc32(key.cast("string")) % folds == fold, F.lit(False))


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: a quality score from a model that has not seen the labels of every fifth document."""
    model = train_quality_model(documents, labels.where(~in_fold(F.col("doc_id"), 5, 0)))
    scored = score_quality(documents, model, keep=["doc_id"])
    return scored.select(
        "document.doc_id", in_fold(F.col("document.doc_id"), 5, 0).alias("held_out"), "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"),
    )
