"""Finding stretches of text that repeat themselves, and cutting them down to one round.

A run is a stretch of words with a period: words that far apart are equal. Its
last two rounds form a square, ``w w``, after which the texts of the two rounds
part. In the suffix array of the words, the two rounds therefore lie in one
interval of suffixes that share just ``len(w)`` words, but on different sides of
it. Checking the smaller side of every interval finds all such squares; moving
a square to the left for as long as it stays one gives its run.

Everything works on flat arrays that hold many texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelcast.llm import texts
from parcelcast.llm.rows import annotate

#: Fewest words of a run, and fewest rounds.
LEAST_WORDS, LEAST_ROUNDS = 24, 3
#: Suffixes checked at once.
BLOCK = 1 << 21


def suffix_array(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of all suffixes, the place of each in it, and the length that each shares with the one before.

    Suffixes are sorted by their first word, then by twice as many words each
    time; those that are told apart already are left alone.
    """
    n = len(words)
    _, rank = np.unique(words, return_inverse=True)
    order = np.argsort(rank, kind="stable")
    levels: list[np.ndarray] = []
    place = np.empty(n + 1, np.int64)
    place[n] = -1  # the end of all texts
    key = rank[order]
    active = np.arange(n)  # places whose suffix may still tie with a neighbour
    step = 1
    while True:
        # Suffixes at the active places are sorted by key; equal keys share the first place of their group.
        first = np.ones(len(active), bool)
        first[1:] = key[1:] != key[:-1]
        heads = active[np.flatnonzero(first)]
        place[order[active]] = heads[np.cumsum(first) - 1]
        levels.append(place.copy())
        alone = first.copy()
        alone[:-1] &= first[1:]
        active = active[~alone]
        if not len(active):
            break
        suffix = order[active]
        key = place[suffix] * (n + 1) + place[suffix + step] + 1
        by_key = np.argsort(key, kind="stable")
        order[active] = suffix[by_key]
        key = key[by_key]
        step *= 2
    shared = np.zeros(n, np.int64)
    a, b = order[:-1].copy(), order[1:].copy()
    for k in range(len(levels) - 1, -1, -1):
        equal = levels[k][a] == levels[k][b]
        a[equal] += 1 << k
        b[equal] += 1 << k
        shared[1:][equal] += 1 << k
    return order, place[:n], shared


def _borders(shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place, the nearest place before it that shares no more, and the nearest after it that shares less."""
    n = len(shared)
    least = [np.append(shared, -1)]
    while (1 << len(least)) <= n:
        last, half = least[-1], 1 << (len(least) - 1)
        least.append(np.minimum(last, np.append(last[half:], np.full(half, -1))))
    before, after = np.arange(n), np.arange(n) + 1
    for k in range(len(least) - 1, -1, -1):
        size = 1 << k
        back = np.flatnonzero(before >= size)
        back = back[least[k][before[back] - size] > shared[back]]
        before[back] -= size
        ahead = np.flatnonzero(after + size <= n)
        ahead = ahead[least[k][after[ahead]] >= shared[ahead]]
        after[ahead] += size
    return before - 1, after


def last_squares(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and half length of every square ``w w`` that can't be moved one word to the right."""
    order, place, shared = suffix_array(words)
    n = len(words)
    place = np.append(place, -1)
    before, after = _borders(shared)
    # Suffixes from ``low`` up to ``middle`` and from there up to ``high`` share ``depth`` words, but no more across the middle.
    middle = np.flatnonzero(shared > 0)
    depth, low, high = shared[middle], before[middle], after[middle]
    left_smaller = middle - low <= high - middle
    start = np.where(left_smaller, low, middle)
    size = np.where(left_smaller, middle - low, high - middle)
    other_low, other_high = np.where(left_smaller, middle, low), np.where(left_smaller, high, middle)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    upto = np.cumsum(size)
    first = 0
    while first < len(size):
        done = upto[first - 1] if first else 0
        last = max(int(np.searchsorted(upto, done + BLOCK, side="right")), first + 1)
        node = np.repeat(np.arange(first, last), size[first:last])
        at = np.arange(len(node)) - np.repeat(upto[first:last] - size[first:last] - done, size[first:last]) + start[node]
        suffix = order[at]
        for sign in (1, -1):
            partner = suffix + sign * depth[node]
            rank = place[np.where((partner >= 0) & (partner < n), partner, n)]
            hit = (rank >= other_low[node]) & (rank < other_high[node])
            found.append((np.minimum(suffix[hit], partner[hit]), depth[node[hit]]))
        first = last
    return np.concatenate([s for s, _ in found]), np.concatenate([d for _, d in found])


def _moved_left(words: np.ndarray, start: np.ndarray, period: np.ndarray) -> np.ndarray:
    """How far each square can move to the left: the first words of its halves are compared backwards, in growing blocks."""
    moved = np.zeros(len(start), np.int64)
    going, size = np.arange(len(start)), 8
    while len(going):
        right = start[going] - moved[going]
        length = np.minimum(size, right)
        going, right, length = going[length > 0], right[length > 0], length[length > 0]
        if not len(going):
            break
        total = np.cumsum(length)
        back = np.arange(total[-1]) - np.repeat(total - length, length)
        at = np.repeat(right - 1, length) - back
        differs = words[at] != words[at + np.repeat(period[going], length)]
        stop = np.minimum.reduceat(np.where(differs, back, np.iinfo(np.int64).max), total - length)
        moved[going] += np.minimum(stop, length)
        going = going[stop > length]
        size *= 2
    return moved


def word_runs(
    words: np.ndarray, least_words: int = LEAST_WORDS, least_rounds: int = LEAST_ROUNDS
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of all runs in a sequence, ordered by start and period.

    Each run is as long as its period allows. ``least_rounds`` is 2 or more.
    """
    start, period = last_squares(words)
    end = start + 2 * period
    order = np.lexsort((period, end))
    end, period = end[order], period[order]
    runs = [(np.zeros(0, np.int64),) * 3]
    while len(end):
        # Of the squares with the same end, the shortest gives a run. Squares in it whose half is several of its
        # rounds give the same run again.
        first = np.ones(len(end), bool)
        first[1:] = end[1:] != end[:-1]
        size = 2 * period[first]
        size += _moved_left(words, end[first] - size, period[first])
        runs.append((end[first] - size, size, period[first]))
        group = np.cumsum(first) - 1
        left = ~first & ((period % period[first][group] != 0) | (2 * period > size[group]))
        end, period = end[left], period[left]
    start, length, period = (np.concatenate(values) for values in zip(*runs, strict=True))
    long = np.flatnonzero(length >= np.maximum(least_words, least_rounds * period))
    start, length, period = start[long], length[long], period[long]
    # A stretch with a period has its multiples too; they give the same stretch again.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _slice_runs(found: texts.Words, least_words: int, least_rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of all texts of a slice, with starts counted from the first word of the slice."""
    # A run of three rounds holds more than half of its words twice. Texts without such a repeated window have none.
    window = max(least_words - least_words // least_rounds, 1)
    hashes = texts.window_hashes(found.hash, window)
    same = np.flatnonzero(found.row[: len(hashes)] == found.row[window - 1 :]) if len(hashes) else np.zeros(0, np.int64)
    marks = hashes[same] + found.row[same].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(marks, kind="stable")
    twice = np.flatnonzero(marks[order][1:] == marks[order][:-1])
    rows = np.unique(found.row[same[order[twice]]])
    at = np.flatnonzero(np.isin(found.row, rows))
    if not len(at):
        return at, at, at
    _, word = np.unique(found.hash[at], return_inverse=True)
    # Words of different texts are different, so no run crosses from one text into the next.
    own = found.row[at].astype(np.int64) * (int(word.max()) + 1) + word
    start, length, period = word_runs(own, least_words, least_rounds)
    return at[start], length, period


def _joined(part: texts.Slice, found: texts.Words, kept: np.ndarray, n_rows: int) -> pa.Array:
    """Each text's words ``kept``, with one blank between them."""
    start, row = found.start[kept], found.row[kept]
    size = found.end[kept] - start + 1
    upto = np.cumsum(size)
    total = int(upto[-1]) if len(upto) else 0
    at = np.arange(total) + np.repeat(start - (upto - size), size)
    out = part.data[np.minimum(at, max(len(part.data) - 1, 0))] if total else np.zeros(0, np.uint8)
    blanks = upto - 1
    out[blanks] = 32
    last = np.ones(len(row), bool)
    last[:-1] = row[1:] != row[:-1]
    inside = np.ones(total, bool)
    inside[blanks[last]] = False
    lengths = np.bincount(row, size, n_rows).astype(np.int64) - np.bincount(row[last], minlength=n_rows)
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), n_rows, [None, pa.py_buffer(offsets), pa.py_buffer(out[inside])]).cast(pa.string())


RUNS = T.ArrayType(
    T.StructType([T.StructField("start", T.LongType()), T.StructField("length", T.LongType()), T.StructField("period", T.LongType())])
)


def find_runs(
    documents: DataFrame, text: str = "text", keep: list[str] | None = None,
    least_words: int = LEAST_WORDS, least_rounds: int = LEAST_ROUNDS,
) -> DataFrame:
    """Find all runs of whole texts, beside ``document`` (the input row or its columns ``keep``).

    Words are what ASCII white space separates, compared exactly and numbered from 0.
    ``runs`` lists start, length and smallest period of each run, by start and
    period; ``collapsed`` is the text without the words that follow a run's
    first round, joined by blanks. Null and empty texts have no runs and an empty ``collapsed``.
    """
    table = texts.byte_classes("visible")
    table[0] = 255  # a null character belongs to a word; this byte stands in no text

    def search(batch: pa.Array) -> list:
        counts, triples, collapsed = [np.zeros(0, np.int64)], [[np.zeros(0, np.int64)] * 3], [pa.array([], pa.string())]
        for part in texts.slices(batch):
            n_rows = len(part.bounds) - 1
            found = texts.words(part, table)
            start, length, period = _slice_runs(found, least_words, least_rounds)
            edges = np.zeros(len(found.row) + 1, np.int64)
            np.add.at(edges, start + period, 1)
            np.add.at(edges, start + length, -1)
            collapsed.append(_joined(part, found, np.flatnonzero(np.cumsum(edges[:-1]) == 0), n_rows))
            row = found.row[start]
            counts.append(np.bincount(row, minlength=n_rows))
            triples.append([start - np.searchsorted(found.row, row), length, period])
        bounds = pa.array(np.append(0, np.cumsum(np.concatenate(counts))), pa.int32())
        fields = [pa.array(np.concatenate(values)) for values in zip(*triples, strict=True)]
        runs = pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
        return [runs, pa.chunked_array(collapsed).combine_chunks()]

    return annotate(documents, lambda: search, [T.StructField("runs", RUNS), T.StructField("collapsed", T.StringType())], text, keep)


def run_report(documents: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the one with most rounds, and digests of all runs and of the collapsed text.

    Of runs with equally many rounds the first counts, then the one with the shorter period.
    """
    rounds = lambda r: F.struct((r["length"] / r["period"]).alias("rounds"), -r["start"], -r["period"], r.alias("run"))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    found = find_runs(documents, keep=["doc_id"]).withColumn("top", F.array_max(F.transform("runs", rounds))["run"])
    return found.select(
        "document.doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.floor(1000 * F.col("top.length") / F.col("top.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
