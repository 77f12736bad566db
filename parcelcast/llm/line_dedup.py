"""Removing passages that repeat across documents, by winnowing over line hashes.

Every run of lines with at least ``MIN_WORDS`` words is a window. Each window
selects its line with the smallest hash as fingerprint: two texts that share
such a run select the same line in it. Neighbouring windows mostly select the
same line, so only few lines are compared across the corpus, and all windows
around a line that is selected once are done with. The others are joined with
the first place that holds them, matches are extended line by line in both
directions, and all but the first place lose the run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelcast.llm import texts
from parcelcast.llm.rows import annotate, column, stored

#: Fewest words in a repeated run of lines that is removed.
MIN_WORDS = 50
#: Groups that the places of one fingerprint are dealt to, so that no task gets all places of a very frequent one.
SPREAD = 64

LINE_FIELDS = [
    T.StructField("lines", T.ArrayType(T.LongType())),
    T.StructField("at", T.ArrayType(T.IntegerType())),
    T.StructField("sizes", T.ArrayType(T.IntegerType())),
]


def _lists(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list column from flat values and the number of values in each row."""
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), pa.array(values, kind))


def _line_reader():
    """Per task: a function from texts to hash, line number and word count of their lines with words."""
    table = texts.byte_classes("alnum", fold_case=True)

    def read(batch: pa.Array) -> list:
        columns: list[list] = [[], [], []]
        for part in texts.slices(batch):
            found = texts.words(part, table)
            n = len(part.bounds) - 1
            breaks = np.concatenate([[0], np.cumsum(part.data == 10, dtype=np.int64)])
            line = breaks[found.start] - breaks[part.bounds[found.row]]
            first = np.ones(len(line), dtype=bool)
            first[1:] = (line[1:] != line[:-1]) | (found.row[1:] != found.row[:-1])
            start = np.flatnonzero(first)
            end = np.append(start[1:], len(line)).astype(np.int64)
            counts = np.bincount(found.row[start], minlength=n)
            hashes = texts.span_hashes(found.hash, start, end).view(np.int64)
            for out, values, kind in zip(columns, (hashes, line[start], end - start), (pa.int64(), pa.int32(), pa.int32()), strict=True):
                out.append(_lists(values, counts, kind))
        return [pa.concat_arrays(c) if c else pa.array([], pa.list_(k)) for c, k in zip(columns, (pa.int64(), pa.int32(), pa.int32()), strict=True)]

    return read


def windows(lines: np.ndarray, sizes: np.ndarray, owner: np.ndarray, min_words: int) -> tuple[np.ndarray, ...]:
    """First line, selected line and content hash of every window.

    ``owner`` numbers the document of each line. The window that starts at a
    line is the shortest run from there with ``min_words`` words. It selects
    the first of its lines with the smallest hash.
    """
    total = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    last = np.searchsorted(total, total[:-1] + min_words) - 1
    start = np.flatnonzero(last < len(lines))
    start = start[owner[last[start]] == owner[start]]
    last = last[start]
    selected = start.copy()
    for k in range(1, int((last - start).max(initial=0)) + 1):
        better = np.flatnonzero(start + k <= last)
        better = better[lines[start[better] + k] < lines[selected[better]]]
        selected[better] = start[better] + k
    return start, selected, texts.span_hashes(lines.view(np.uint64), start, last + 1).view(np.int64)


def _selected_lines(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """One row per selected line, with all windows that select it."""
    for batch in batches:
        key, lines, sizes = batch.column(0), batch.column(1), batch.column(2)
        owner = np.repeat(np.arange(len(key)), lines.value_lengths().to_numpy(zero_copy_only=False))
        flat = lines.flatten().to_numpy()
        start, selected, content = windows(flat, sizes.flatten().to_numpy(), owner, min_words)
        # Later windows never select earlier lines, so the windows of a line are neighbours.
        chosen, counts = np.unique(selected, return_counts=True)
        line = start - np.searchsorted(owner, owner[start])
        around = pa.StructArray.from_arrays([pa.array(content), pa.array(line, pa.int32())], ["content", "line"])
        bounds = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
        yield pa.RecordBatch.from_arrays(
            [pa.array(flat[chosen]), key.take(pa.array(owner[chosen])), pa.ListArray.from_arrays(bounds, around)],
            ["fingerprint", "place", "windows"],
        )


def _extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extend matches both ways; yields runs of lines to remove."""
    for batch in batches:
        rows, firsts, lasts = [], [], []
        own, other = batch.column("lines"), batch.column("source_lines")
        for i, matches in enumerate(batch.column("matches")):
            pairs = np.array([(m["line"], m["source_line"]) for m in matches.as_py()])
            mine, theirs = own[i].values.to_numpy(), other[i].values.to_numpy()
            for shift in np.unique(pairs[:, 0] - pairs[:, 1]).tolist():
                low, high = max(0, shift), min(len(mine), len(theirs) + shift)
                equal = np.concatenate([[False], mine[low:high] == theirs[low - shift : high - shift], [False]])
                edges = np.flatnonzero(equal[1:] != equal[:-1]).reshape(-1, 2) + low
                at = pairs[pairs[:, 0] - pairs[:, 1] == shift, 0]
                for k in np.unique(np.searchsorted(edges[:, 0], at, side="right") - 1).tolist():
                    rows.append(i)
                    firsts.append(edges[k, 0])
                    lasts.append(edges[k, 1] - 1)
        yield pa.RecordBatch.from_arrays(
            [batch.column("uid").take(pa.array(rows, pa.int32())), batch.column("source").take(pa.array(rows, pa.int32())),
             pa.array(firsts, pa.int32()), pa.array(lasts, pa.int32())],
            ["uid", "source", "first", "last"],
        )


def repeated_runs(documents: DataFrame, min_words: int = MIN_WORDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Runs of lines that an earlier place holds too.

    Returns ``uid`` (a hash of key and text), ``runs`` (first and last line
    number of each run) and ``sources`` (keys of the documents that keep them).
    """
    ids = documents.select(column(key).alias("key"), column(text).alias("text"))
    uid = F.xxhash64("key", "text")
    lined = stored(
        annotate(ids.withColumn("uid", uid), _line_reader, LINE_FIELDS, keep=["key", "uid"])
        .where(F.aggregate("sizes", F.lit(0), lambda a, b: a + b) >= min_words)
        .select("document.key", "document.uid", "lines", "at", "sizes")
    )
    place = T.StructType([T.StructField("key", lined.schema["key"].dataType), T.StructField("uid", T.LongType())])
    window = T.StructType([T.StructField("content", T.LongType()), T.StructField("line", T.IntegerType())])
    schema = T.StructType([
        T.StructField("fingerprint", T.LongType()), T.StructField("place", place), T.StructField("windows", T.ArrayType(window)),
    ])
    selected = lined.select(F.struct("key", "uid").alias("place"), "lines", "sizes").mapInArrow(
        lambda batches: _selected_lines(batches, min_words), schema
    ).withColumn("part", F.pmod("place.uid", F.lit(SPREAD)))
    again = (
        selected.groupBy("fingerprint", "part").agg(F.count("*").alias("n"))
        .groupBy("fingerprint").agg(F.sum("n").alias("n"), F.collect_list("part").alias("parts"))
        .where("n > 1").select("fingerprint", F.explode("parts").alias("part"))
    )
    found = selected.join(again, ["fingerprint", "part"], "left_semi").select("fingerprint", "place", F.inline("windows"))
    firsts = (
        found.groupBy("fingerprint", "content")
        .agg(F.min(F.struct("place", "line")).alias("source"), F.max(F.struct("place", "line")).alias("latest"))
        .where("source <> latest").drop("latest")
    )
    matches = (
        found.join(firsts, ["fingerprint", "content"])
        .where(F.struct("place", "line") > F.col("source"))
        .groupBy(F.col("place.uid").alias("uid"), F.col("source.place").alias("source"))
        .agg(F.collect_set(F.struct("line", F.col("source.line").alias("source_line"))).alias("matches"))
    )
    # Rows with equal key and text count as one document.
    arrays = lined.groupBy("uid").agg(F.first("lines").alias("lines"), F.first("at").alias("at"))
    paired = matches.join(arrays.select("uid", "lines"), "uid").join(
        arrays.select(F.col("uid").alias("source_uid"), F.col("lines").alias("source_lines")),
        F.col("source.uid") == F.col("source_uid"),
    )
    removed = paired.select("uid", "source", "matches", "lines", "source_lines").mapInArrow(
        _extended,
        T.StructType([T.StructField("uid", T.LongType()), T.StructField("source", place),
                      T.StructField("first", T.IntegerType()), T.StructField("last", T.IntegerType())]),
    )
    runs = removed.groupBy("uid").agg(
        F.collect_set(F.struct("first", "last")).alias("runs"), F.array_sort(F.collect_set("source.key")).alias("sources")
    )
    number = lambda i: F.get("at", i)
    return runs.join(arrays.select("uid", "at"), "uid").select(
        "uid", F.transform("runs", lambda r: F.struct(number(r["first"]).alias("first"), number(r["last"]).alias("last"))).alias("runs"),
        "sources",
    )


def remove_repeated_lines(
    documents: DataFrame, min_words: int = MIN_WORDS, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Delete runs of lines with ``min_words`` words or more that an earlier place holds.

    Places are ordered by key, then by line; the first keeps the run. Lines are
    compared by their words, without ASCII case and punctuation. Returns
    ``document`` (the input row), ``text`` (without the runs), ``n_removed``
    (lines) and ``sources`` (keys of the documents that keep the runs).

    Null and shorter texts stay as they are. A document whose lines all stand
    elsewhere keeps an empty text. Rows with equal key and text count as one
    document, so all of them keep what the first place keeps.
    """
    runs = repeated_runs(documents, min_words, key, text)
    rows = documents.select(
        F.struct(*[column(c).alias(c) for c in documents.columns]).alias("document"),
        column(text).alias("text"), F.xxhash64(column(key), column(text)).alias("uid"),
    )
    gone = lambda i: F.exists("runs", lambda r: (r["first"] <= i) & (i <= r["last"]))
    lines = F.split("text", "\n")
    return rows.join(runs, "uid", "left").withColumn(
        "left", F.when(F.col("runs").isNotNull(), F.filter(lines, lambda line, i: ~gone(i)))
    ).select(
        "document",
        F.when(F.col("left").isNull(), F.col("text")).otherwise(F.array_join("left", "\n")).alias("text"),
        F.when(F.col("left").isNull(), 0).otherwise(F.size(lines) - F.size("left")).alias("n_removed"),
        F.coalesce("sources", F.array().cast(runs.schema["sources"].dataType)).alias("sources"),
    )


def deduplicated_lines(documents: DataFrame) -> DataFrame:
    """Per document: its text without repeated runs of lines, their number, and who keeps them."""
    return remove_repeated_lines(documents.select("doc_id", "text")).select(
        "document.doc_id", "text", "n_removed", "sources"
    )
