"""Identifying languages with character language models.

Each language has an interpolated Kneser-Ney model of letter triples, counted
over all its labelled documents. A text belongs to the language whose model
needs the fewest bits per letter for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelcast.llm import texts
from parcelcast.llm.quality_model import in_fold
from parcelcast.llm.rows import annotate, column

#: Bits of a code point. Three code points fill one 64-bit key, so different triples never share a key.
BITS = 21
#: Share of a language's labelled texts that may fit worse than its limit, and the slack added to it in nats per letter.
REJECTED, SLACK = 0.005, 0.5

_letters: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    """For every code point: whether it is a letter."""
    if not _letters:
        _letters.append(np.array([chr(p).isalpha() for p in range(0x110000)]))
    return _letters[0]


def _ending(length: int) -> int:
    """Mask for the last ``length`` letters of a key."""
    return (1 << BITS * length) - 1


def letter_triples(part: texts.Slice) -> tuple[np.ndarray, np.ndarray]:
    """Row and key of each triple of neighbouring letters.

    Letters are lower-case code points. Whatever stands between two words, or
    at an end of the text, counts as one blank (1).
    """
    raw = part.data.tobytes().replace(b"\0", b" ")
    spoken = (raw[a:b].decode() for a, b in zip(part.bounds[:-1].tolist(), part.bounds[1:].tolist(), strict=True))
    points = np.frombuffer("\0".join(f" {text} " for text in spoken).lower().encode("utf-32-le"), dtype=np.uint32)
    codes = np.where(_is_letter()[points], points, points != 0)
    keep = np.ones(len(codes), dtype=bool)
    keep[1:] = (codes[1:] != 1) | (codes[:-1] != 1)
    codes, row = codes[keep].astype(np.int64), np.cumsum(points == 0, dtype=np.int32)[keep]
    a, b, c = codes[:-2], codes[1:-1], codes[2:]
    whole = (a != 0) & (b != 0) & (c != 0)
    return row[:-2][whole], (a << (2 * BITS) | b << BITS | c)[whole]


def count_triples(documents: DataFrame, language: str = "lang", text: str = "text") -> DataFrame:
    """How often each triple of letters occurs in each language: columns ``lang``, ``triple``, ``n``.

    Counts cover the whole text of every document with a language. Tasks count
    batch by batch before anything is shuffled.
    """
    rows = documents.where(column(language).isNotNull()).select(column(language).alias("lang"), column(text).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded = batch.column(0).dictionary_encode()
            number = coded.indices.to_numpy().astype(np.int32)
            for part in texts.slices(batch.column(1)):
                row, triple = letter_triples(part)
                own = number[part.first + row]
                for k in np.unique(own).tolist():
                    keys, n = np.unique(triple[own == k], return_counts=True)
                    name = pa.repeat(coded.dictionary[k], len(keys))
                    yield pa.RecordBatch.from_arrays([name, pa.array(keys), pa.array(n, pa.int64())], ["lang", "triple", "n"])

    counted = rows.mapInArrow(count, "lang string, triple long, n long")
    return counted.groupBy("lang", "triple").agg(F.sum("n").alias("n"))


class Level(NamedTuple):
    """What the models know of runs of one length, for the runs of all languages in sorted order.

    ``log_p`` has a row per language: the log probability of a run's last
    letter after the others. ``log_rest`` is the log weight that the shorter
    model has after the run.
    """

    runs: np.ndarray
    log_p: np.ndarray
    log_rest: np.ndarray


def kneser_ney(counts: list[tuple[np.ndarray, np.ndarray]]) -> list[Level]:
    """Interpolated Kneser-Ney models from the triples of each language and their counts.

    Counts of triples are discounted and mixed with a model of pairs, which
    counts in how many places a pair continues. That one is mixed with single
    letters, and those with an equal chance for every letter there is.
    Returns the levels for runs of no letter, one, two and three letters.
    """
    runs = [np.unique(np.concatenate([triples for triples, _ in counts]))]
    for length in (2, 1, 0):
        runs.insert(0, np.unique(np.concatenate([runs[0] >> BITS, runs[0] & _ending(length)])))
    log_p = [np.zeros((len(counts), len(own)), np.float32) for own in runs]
    log_rest = [np.zeros((len(counts), len(own)), np.float32) for own in runs]
    for k, (triples, n) in enumerate(counts):
        seen = [np.zeros(0), np.zeros(0), np.zeros(0), np.zeros(len(runs[3]))]
        seen[3][np.searchsorted(runs[3], triples)] = n
        for length in (2, 1):
            longer = runs[length + 1][seen[length + 1] > 0]
            seen[length] = np.bincount(np.searchsorted(runs[length], longer & _ending(length)), minlength=len(runs[length]))
        p = np.full(len(runs[0]), 1 / _is_letter().sum())
        log_p[0][k] = np.log(p)
        for length in (1, 2, 3):
            own, shorter = seen[length], runs[length - 1]
            once, twice = (own == 1).sum(), (own == 2).sum()
            less = once / (once + 2 * twice) if once and twice else 0.5
            before = np.searchsorted(shorter, runs[length] >> BITS)
            total = np.bincount(before, weights=own, minlength=len(shorter))
            kinds = np.bincount(before, weights=own > 0, minlength=len(shorter))
            rest = np.where(total > 0, less * kinds / np.maximum(total, 1), 1.0)
            after = np.searchsorted(shorter, runs[length] & _ending(length - 1))
            p = np.maximum(own - less, 0) / np.maximum(total, 1)[before] + rest[before] * p[after]
            log_p[length][k], log_rest[length - 1][k] = np.log(p), np.log(rest)
    return [Level(*level) for level in zip(runs, log_p, log_rest, strict=True)]


@dataclass
class LanguageModels:
    """Character models of all languages, and the entropy that a text of each hardly ever exceeds."""

    languages: list[str]
    levels: list[Level]
    limits: np.ndarray

    def log_p(self, runs: np.ndarray, length: int) -> np.ndarray:
        """Log probability of the last letter of each run, a row per language; shorter runs stand in for unknown ones."""
        at, known = _find(self.levels[length].runs, runs)
        found = self.levels[length].log_p[:, at]
        if not known.all():
            found[:, ~known] = self._unknown(runs[~known], length)
        return found

    def _unknown(self, runs: np.ndarray, length: int) -> np.ndarray:
        shorter = self.levels[length - 1]
        before, met = _find(shorter.runs, runs >> BITS)
        return np.where(met, shorter.log_rest[:, before], 0) + self.log_p(runs & _ending(length - 1), length - 1)

    def entropy(self, part: texts.Slice) -> tuple[np.ndarray, np.ndarray]:
        """Nats per letter of each text in each language, and the number of its letters."""
        row, triple = letter_triples(part)
        n = len(part.bounds) - 1
        letters = np.bincount(row, minlength=n)
        at, known = _find(self.levels[3].runs, triple)
        lost = np.flatnonzero(~known)
        rare, where = np.unique(triple[lost], return_inverse=True)
        unknown = self._unknown(rare, 3)
        total = np.zeros((n, len(self.languages)))
        for k, own in enumerate(self.levels[3].log_p):
            log_p = own[at]
            log_p[lost] = unknown[k, where]
            total[:, k] = np.bincount(row, weights=log_p, minlength=n)
        return -total / np.maximum(letters, 1)[:, None], letters


def _find(runs: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted run stands among sorted ones, and whether it does."""
    at = np.minimum(np.searchsorted(runs, wanted), len(runs) - 1)
    return at, runs[at] == wanted


def train_language_models(documents: DataFrame, language: str = "lang", text: str = "text") -> LanguageModels:
    """Fit one model per language on every document that has one, and set each model's limit.

    The limit is what all labelled texts that are told to be of the language
    hardly ever exceed; a second pass over them finds it. Every task holds all
    models: 4 bytes for each language and each different triple of letters.
    A language none of whose texts has a letter gets no model.
    """
    counts = count_triples(documents, language, text).toArrow()
    coded = counts["lang"].combine_chunks().dictionary_encode()
    number, triples, n = coded.indices.to_numpy(), counts["triple"].to_numpy(), counts["n"].to_numpy()
    names = sorted(coded.dictionary.to_pylist())
    if not names:
        return LanguageModels([], [], np.zeros(0))
    places = [coded.dictionary.to_pylist().index(name) for name in names]
    levels = kneser_ney([(triples[number == k], n[number == k]) for k in places])
    models = LanguageModels(names, levels, np.full(len(names), np.inf))
    spoken = documents.where(column(language).isNotNull()).select(column(language).alias("lang"), column(text).alias("text"))
    told = identify_languages(spoken, models).where("document.lang = lang_pred").groupBy("lang_pred")
    highest = {r[0]: r[1] for r in told.agg(F.percentile_approx("entropy", 1 - REJECTED)).collect()}
    models.limits = np.array([highest.get(name, np.inf) + SLACK for name in names])
    return models


def identify_languages(
    documents: DataFrame, models: LanguageModels, text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Find the language of each text, beside ``document`` (the input row or its columns ``keep``).

    ``lang_pred`` is the language with the lowest cross-entropy per letter, or
    ``und`` for a text that is null or has no letter. ``score`` is its share
    of the evidence and ``entropy`` its nats per letter (null for ``und``). ``rejected`` is true if even that model fits worse than
    its limit allows, as for a language that none of the models knows, and for ``und``.
    """
    held = documents.sparkSession.sparkContext.broadcast(models)
    fields = [T.StructField("lang_pred", T.StringType()), *[T.StructField(c, T.DoubleType()) for c in ("score", "entropy")], T.StructField("rejected", T.BooleanType())]

    def start():
        model = held.value
        names = np.array([*model.languages, "und"], dtype=object)

        def identify(batch: pa.Array) -> list:
            pred, score, entropy, rejected = [], [], [], []
            for part in texts.slices(batch):
                if not model.languages:
                    n = len(part.bounds) - 1
                    pred, score, entropy = [*pred, np.full(n, "und", object)], [*score, np.zeros(n)], [*entropy, np.full(n, np.nan)]
                    rejected.append(np.ones(n, bool))
                    continue
                bits, letters = model.entropy(part)
                known = letters > 0
                best = bits.argmin(axis=1)
                evidence = np.exp(-(bits - bits.min(axis=1, keepdims=True)) * np.minimum(letters, 50)[:, None])
                pred.append(names[np.where(known, best, len(model.languages))])
                score.append(np.where(known, 1 / evidence.sum(axis=1), 0.0))
                entropy.append(np.where(known, bits.min(axis=1), np.nan))
                rejected.append(~known | (bits.min(axis=1) > model.limits[best]))
            if not pred:
                return [pa.array([], kind) for kind in (pa.string(), pa.float64(), pa.float64(), pa.bool_())]
            return [
                pa.array(np.concatenate(pred), pa.string()), pa.array(np.concatenate(score)),
                pa.array(np.concatenate(entropy), from_pandas=True), pa.array(np.concatenate(rejected)),
            ]

        return identify

    return annotate(documents, start, fields, text, keep)


def document_languages(documents: DataFrame) -> DataFrame:
    """Per document: its language by models that have not seen every fourth document."""
    held_out = lambda key: in_fold(key, 4, 2)
    models = train_language_models(documents.where(~held_out(F.col("doc_id"))))
    found = identify_languages(documents, models, keep=["doc_id"])
    return found.select(
        "document.doc_id", held_out(F.col("document.doc_id")).alias("held_out"), "lang_pred", "score", "rejected"
    )
