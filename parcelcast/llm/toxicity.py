"""Grading how toxic texts are, with an ordinal regression on words.

The grades are ordered: 0 harmless, then 1 to 3. One set of word weights
places a text on a line, and three rising thresholds cut that line into
grades, so all grades learn from the same words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelcast.llm import texts
from parcelcast.llm.rows import annotate, column, stored

#: Most labelled documents that a model is fitted on.
TRAINING_ROWS = 20_000
#: Near copies of a labelled text share one of ``BANDS`` marks, each made of the least of ``MINIMA`` scrambled shingle hashes.
BANDS, MINIMA, SHINGLE = 6, 3, 5
#: Shorter texts, in words, recur without being copied.
SHORT = 10
#: Fewest labelled documents that a word stands in.
LEAST_DOCUMENTS = 5
#: How many times as often a word must stand in toxic texts as in others, or the reverse, to have a weight.
TELLING = 4
GRADES = 3
#: Lengths in bytes of the word beginnings that count as features beside whole words.
STEMS = (4, 5, 6)
#: Probability of a grade above 0 from which a text counts as toxic.
TOXIC = 0.4
STEPS, DECAY = 800, 1e-4


def word_parts(part: texts.Slice, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of the features of a slice: its words, and the first bytes of longer words.

    Beginnings stand for a word's stem, so that one weight serves all its endings.
    """
    found = texts.words(part, table)
    longer = [np.flatnonzero(found.end - found.start >= size) for size in STEMS]
    at = np.concatenate(longer)
    end = found.start[at] + np.repeat(STEMS, [len(x) for x in longer])
    stems = texts.span_hashes(table[part.data], found.start[at], end) + np.uint64(1)
    return np.concatenate([found.row, found.row[at]]), np.concatenate([found.hash, stems])


def _copy_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``BANDS`` marks for each labelled text of ``SHORT`` words or more. Near copies with the same label share at least one, almost surely."""
    table = texts.byte_classes("alnum", fold_case=True)
    salts = texts.mixed(np.arange(1, BANDS * MINIMA + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in batches:
        for part in texts.slices(batch.column(2)):
            found, n_rows = texts.words(part, table), len(part.bounds) - 1
            row, shingle = texts.distinct(*texts.shingles(found, n_rows, SHINGLE))
            long = np.bincount(found.row, minlength=n_rows)[row] >= SHORT
            row, shingle = row[long], shingle[long]
            if not len(row):
                continue
            first = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
            at = pa.array(row[first] + part.first)
            label = batch.column(1).take(at).to_numpy().astype(np.uint64)
            for band in range(BANDS):
                mark = label + np.uint64(2 * band)
                for salt in salts[band * MINIMA : (band + 1) * MINIMA]:
                    mark = texts.mixed(mark + np.minimum.reduceat(texts.mixed(shingle * salt), first))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(at), pa.array(mark.view(np.int64))], ["id", "mark"])


def copied_texts(labelled: DataFrame) -> DataFrame:
    """Keys ``id`` of all but one text of each group of near copies with the same label.

    ``labelled`` has columns ``id``, ``toxic`` and ``text``.
    """
    marks = stored(labelled.mapInArrow(_copy_marks, "id long, mark long"))
    first = marks.groupBy("mark").agg(F.min("id").alias("first"))
    return marks.join(first, "mark").where("id <> first").select("id").distinct()


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each distinct word and word beginning of each labelled text."""
    table = texts.byte_classes("alnum", fold_case=True)
    for batch in batches:
        for part in texts.slices(batch.column(2)):
            row, word = word_parts(part, table)
            order = np.lexsort((word, row))
            row, word = row[order], word[order]
            first = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (word[1:] != word[:-1]))[: len(row)])
            n = np.diff(np.append(first, len(row)))
            at = pa.array(row[first] + part.first)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(at), batch.column(1).take(at), pa.array(word[first].view(np.int64)), pa.array(n, pa.int32())],
                ["id", "toxic", "word", "n"],
            )


@dataclass
class ToxicityModel:
    """Sorted hashes of the weighted words, their weights, and the thresholds between grades."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def grades(self, row: np.ndarray, word: np.ndarray, n: int) -> np.ndarray:
        """Probability of each grade for each of ``n`` texts, from the features in them."""
        total = np.zeros(n)
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, word), len(self.words) - 1)
            hit = self.words[at] == word
            key, count = np.unique(row[hit] * len(self.words) + at[hit], return_counts=True)
            total = np.bincount(key // len(self.words), np.log1p(count) * self.weights[key % len(self.words)], n)
        above = 1 / (1 + np.exp(self.thresholds[None, :] - total[:, None]))
        return -np.diff(np.concatenate([np.ones((n, 1)), above, np.zeros((n, 1))], axis=1), axis=1)


def fit_ordinal(
    row: np.ndarray, at: np.ndarray, value: np.ndarray, grade: np.ndarray, times: np.ndarray, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of a cumulative-link model, by gradient steps with momentum.

    ``row``, ``at`` and ``value`` list the filled cells of the table of texts and words.
    Each text counts ``times`` times.
    """
    n = max(times.sum(), 1)
    weights = np.zeros(n_words)
    thresholds = np.arange(1.0, GRADES + 1)
    above = grade[:, None] > np.arange(GRADES)[None, :]
    memory = [np.zeros(n_words), np.zeros(GRADES), np.full(n_words, 1e-8), np.full(GRADES, 1e-8)]
    for step in range(1, STEPS + 1):
        total = np.bincount(row, value * weights[at], len(grade))
        p = 1 / (1 + np.exp(thresholds[None, :] - total[:, None]))
        error = (p - above) * times[:, None]
        slopes = (np.bincount(at, value * error.sum(axis=1)[row], n_words) / n + DECAY * weights, -error.sum(axis=0) / n)
        for k, (parameter, slope) in enumerate(zip((weights, thresholds), slopes, strict=True)):
            memory[k] = 0.9 * memory[k] + 0.1 * slope
            memory[k + 2] = 0.99 * memory[k + 2] + 0.01 * slope**2
            parameter -= 0.1 * memory[k] / (1 - 0.9**step) / (np.sqrt(memory[k + 2] / (1 - 0.99**step)) + 1e-8)
        thresholds.sort()
    return weights, thresholds


def telling_words(cells: DataFrame, bad: int, good: int) -> DataFrame:
    """The rows of ``cells`` whose word stands much more often in one kind of text; ``bad`` says whether in toxic ones.

    There are at most as many such words as cells divided by ``LEAST_DOCUMENTS``, whatever the size of the corpus.
    """
    rate = lambda n, total: (n + 0.5) / (total + 1)
    told = cells.groupBy("word").agg(F.sum("toxic").alias("in_bad"), F.sum(1 - F.col("toxic")).alias("in_good"))
    lean = F.log(rate(F.col("in_bad"), bad) / rate(F.col("in_good"), good))
    chosen = told.where((F.col("in_bad") + F.col("in_good") >= LEAST_DOCUMENTS) & (F.abs(lean) > math.log(TELLING)))
    return cells.join(F.broadcast(chosen.select("word", (lean > 0).alias("bad"))), "word").select("id", "toxic", "word", "n", "bad")


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", rows: int = TRAINING_ROWS
) -> ToxicityModel:
    """Fit a model on at most ``rows`` labelled documents, chosen by the hash of their key.

    ``labels`` has ``key`` and ``toxic`` (0 or 1; others are left out); a key
    with both labels is toxic. Of near copies with the same label only one is
    read, so that much copied texts don't decide which words tell. Toxic
    documents are graded into equal parts by how many telling words they hold.
    Without toxic documents that hold such words nothing is toxic.
    """
    chosen = labels.where(column("toxic").isin(0, 1)).groupBy(column(key).alias("key")).agg(F.max(column("toxic").cast("int")).alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("key"), "key").limit(rows).select(F.xxhash64("key").alias("id"), "toxic")
    own = documents.select(F.xxhash64(column(key)).alias("id"), column(text).alias("text"))
    read = lambda keys: own.join(F.broadcast(keys), "id").select("id", "toxic", "text")
    originals = stored(chosen.join(copied_texts(read(chosen)), "id", "left_anti"))
    cells = stored(read(originals).mapInArrow(_word_counts, "id long, toxic int, word long, n int"))
    totals = {r[0]: r[1] for r in own.join(F.broadcast(originals), "id").groupBy("toxic").agg(F.countDistinct("id")).collect()}
    bad, good = totals.get(1, 0), totals.get(0, 0)
    harmless = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), np.full(GRADES, 10.0))
    if not bad:
        return harmless
    found = telling_words(cells, bad, good).toPandas()
    words = np.unique(found["word"].to_numpy().view(np.uint64))
    at = np.searchsorted(words, found["word"].to_numpy().view(np.uint64))
    ids, row = np.unique(found["id"].to_numpy(), return_inverse=True)
    n = found["n"].to_numpy(float)
    strong = np.bincount(row, n * found["bad"].to_numpy(), len(ids))
    toxic = np.zeros(len(ids), int)
    toxic[row] = found["toxic"].to_numpy()
    if not toxic.any():
        return harmless
    # Texts without a weighted word are alike but for their label: one row for each label stands for all of them.
    silent = [totals.get(label, 0) - int((toxic == label).sum()) for label in (0, 1)]
    times = np.append(np.ones(len(ids)), silent)
    toxic, strong = np.append(toxic, [0, 1]), np.append(strong, [0, 0])
    borders = np.quantile(np.repeat(strong, times.astype(int) * toxic), [k / GRADES for k in range(1, GRADES)])
    grade = toxic * (1 + np.searchsorted(borders, strong, side="left"))
    weights, thresholds = fit_ordinal(row, at, np.log1p(n), grade, times, len(words))
    return ToxicityModel(words, weights, thresholds)


def grade_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Grade whole texts, beside ``document`` (the input row or its columns ``keep``).

    ``severity`` is the expected grade (0 to 3), ``toxic_p`` the probability of
    any grade above 0 and ``toxic`` whether it is at least ``TOXIC``. Texts
    without a weighted word, null and empty ones included, get the grade of a text without evidence.
    """
    held = documents.sparkSession.sparkContext.broadcast(model)

    def grade(batch: pa.Array) -> list:
        table = texts.byte_classes("alnum", fold_case=True)
        out = [np.zeros((0, GRADES + 1))]
        for part in texts.slices(batch):
            out.append(held.value.grades(*word_parts(part, table), len(part.bounds) - 1))
        p = np.concatenate(out)
        return [pa.array(p @ np.arange(GRADES + 1)), pa.array(1 - p[:, 0]), pa.array(p[:, 0] <= 1 - TOXIC)]

    fields = [T.StructField("severity", T.DoubleType()), T.StructField("toxic_p", T.DoubleType()), T.StructField("toxic", T.BooleanType())]
    return annotate(documents, lambda: grade, fields, text, keep)


def toxicity_grades(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: expected severity, probability of being toxic, and the decision."""
    model = train_toxicity_model(documents, labels)
    return grade_toxicity(documents, model, keep=["doc_id"]).select("document.doc_id", "severity", "toxic_p", "toxic")
