"""Finding and removing benchmark passages in training text.

The word windows of all test items form a hash set that every task holds.
Tasks slide the same windows over their documents, look the hashes up and
compare the words of each hit, so a hash collision never marks clean text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelcast.llm import texts
from parcelcast.llm.rows import annotate, column, stored

#: Words per window.
WINDOW = 10
#: Bytes of test items whose windows the tasks hold at once; a larger test set takes several passes.
ITEM_BYTES = 16 << 20
#: Pattern of a character that belongs to a word: ASCII letters and digits, and everything outside ASCII.
WORD_CHARACTER = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

FIELDS = [
    T.StructField("n_words", T.LongType()),
    T.StructField("hits", T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))),
    T.StructField("items", T.ArrayType(T.StringType())),
]


class WindowSet:
    """The distinct word windows of test items: sorted hashes, their words and their items."""

    def __init__(self, ids: list, item_texts: list, window: int):
        table = texts.byte_classes("alnum", fold_case=True)
        gathered: dict[int, dict[bytes, set[str]]] = {}
        for item, text in zip(ids, item_texts, strict=True):
            words = table[np.frombuffer((text or "").encode(), np.uint8)].tobytes().replace(b"\0", b" ").split()
            size = min(window, len(words))
            for k in range(len(words) - size + 1 if size else 0):
                gathered.setdefault(size, {}).setdefault(b" ".join(words[k : k + size]), set()).add(str(item))
        self.by_size = {}
        for size, windows in gathered.items():
            keys = list(windows)
            found = texts.words(next(texts.slices(pa.array([b" ".join(keys).decode()]), 1 << 62)), table)
            hashes = texts.window_hashes(found.hash, size)[::size]
            order = np.argsort(hashes, kind="stable")
            self.by_size[size] = (hashes[order], [keys[i] for i in order], [sorted(windows[keys[i]]) for i in order])


def _marker(held, window: int):
    """Per task: a function from texts to word counts, hit word runs and item ids."""
    sizes = held.value.by_size
    table = texts.byte_classes("alnum", fold_case=True)

    def mark(batch: pa.Array) -> list:
        n_words, spans, items = [], [], []
        for part in texts.slices(batch):
            found = texts.words(part, table)
            n = len(part.bounds) - 1
            counts = np.bincount(found.row, minlength=n)
            change = np.zeros(len(found.hash) + 1, dtype=np.int32)
            per_row: list[set[str]] = [set() for _ in range(n)]
            for size, (hashes, keys, owners) in sizes.items():
                seen = texts.window_hashes(found.hash, size)
                if not len(seen):
                    continue
                at = np.searchsorted(hashes, seen)
                at[at == len(hashes)] = 0
                hit = np.flatnonzero((hashes[at] == seen) & (found.row[: len(seen)] == found.row[size - 1 :]))
                for i, key in zip(hit.tolist(), at[hit].tolist(), strict=True):
                    raw = table[part.data[found.start[i] : found.end[i + size - 1]]].tobytes()
                    if b" ".join(raw.replace(b"\0", b" ").split()) == keys[key]:
                        change[i] += 1
                        change[i + size] -= 1
                        per_row[found.row[i]].update(owners[key])
            inside = np.cumsum(change[:-1]) > 0
            firsts = np.cumsum(counts) - counts
            opens = inside.copy()
            opens[1:] &= ~inside[:-1] | (found.row[1:] != found.row[:-1])
            closes = inside.copy()
            closes[:-1] &= ~inside[1:] | (found.row[1:] != found.row[:-1])
            row_spans: list[list] = [[] for _ in range(n)]
            for first, last in zip(np.flatnonzero(opens).tolist(), np.flatnonzero(closes).tolist(), strict=True):
                row = found.row[first]
                row_spans[row].append({"start": first - firsts[row], "end": last + 1 - firsts[row]})
            n_words += counts.tolist()
            spans += row_spans
            items += [sorted(x) for x in per_row]
        return [pa.array(n_words, pa.int64()), pa.array(spans, HITS), pa.array(items, pa.list_(pa.string()))]

    return mark


HITS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def find_benchmark_words(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    text: str = "text",
    keep: list[str] | None = None,
    item_bytes: int = ITEM_BYTES,
) -> DataFrame:
    """Mark the words of each document that stand in a word window of a test item.

    Words are runs of ASCII letters, digits and non-ASCII characters, compared
    without ASCII case. A window is ``window`` consecutive words of an item; an
    item of fewer words is one window, an item without words has none.

    ``benchmark`` has columns ``item_id`` and ``text``. Returns ``document``
    (the input row, or its columns ``keep``), ``n_words``, ``hits`` (runs of
    marked words as word positions, end exclusive) and ``items`` (ids, as
    strings, of the items with a window in the document, sorted).

    Null and empty texts have no words and no hits. Repeated documents are
    marked alike; repeated items count once. Without items nothing is hit.
    Test sets over ``item_bytes`` are searched part by part, each in one pass.
    """
    spark = documents.sparkSession
    tests = benchmark.select(column("item_id").cast("string").alias("item_id"), column("text").alias("text"))
    total = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-total // item_bytes) or 1
    result = None
    for k in range(parts):
        own = tests.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == k) if parts > 1 else tests
        rows = own.collect()
        held = spark.sparkContext.broadcast(WindowSet([r[0] for r in rows], [r[1] for r in rows], window))
        if result is None:
            result = annotate(documents, lambda held=held: _marker(held, window), FIELDS, text, _with(documents, keep, text, parts))
        else:
            before = stored(result)
            again = annotate(
                before.select("*", F.col("document")[text].alias("again")),
                lambda held=held: _marker(held, window), FIELDS, "again", before.columns,
            )
            result = again.select(
                "document.document", "n_words", _merged("document.hits", "hits").alias("hits"),
                F.array_sort(F.array_union("document.items", "items")).alias("items"),
            )
    if parts > 1 and keep is not None:
        result = result.withColumn("document", F.struct(*[F.col("document")[c].alias(c) for c in keep]))
    return result


def _with(documents: DataFrame, keep: list[str] | None, text: str, parts: int) -> list[str] | None:
    """The carried columns; several passes also need the text itself."""
    return keep if keep is None or parts == 1 or text in keep else [*keep, text]


def _merged(a: str, b: str):
    """The union of two lists of runs, as runs that neither overlap nor touch."""
    runs = F.array_sort(F.concat(a, b))
    last = lambda acc: F.element_at(acc, -1)
    join = lambda acc, x: F.when(
        (F.size(acc) > 0) & (F.try_element_at(acc, F.lit(-1))["end"] >= x["start"]),
        F.concat(
            F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))),
            F.array(F.struct(last(acc)["start"].alias("start"), F.greatest(last(acc)["end"], x["end"]).alias("end"))),
        ),
    ).otherwise(F.concat(acc, F.array(x)))
    return F.aggregate(runs, F.slice(runs, 1, 0), join)


def _without(text: str, hits: list[dict], table: np.ndarray) -> str:
    """A text without the given runs of words and what stands between those words."""
    found = texts.words(next(texts.slices(pa.array([text]), 1 << 62)), table)
    raw, at, left = text.encode(), 0, []
    for hit in hits:
        left.append(raw[at : found.start[hit["start"]]])
        at = found.end[hit["end"] - 1]
    return b"".join([*left, raw[at:]]).decode()


def remove_hits(marked: DataFrame, text: str = "text") -> DataFrame:
    """The marked documents with their hit word runs cut out.

    Returns the columns that the documents came with and ``was_clean`` (no
    word was marked). Such texts, null and empty ones included, stay as they are.
    """
    document = marked.schema["document"]
    was_clean = F.coalesce(F.size("hits") == 0, F.lit(True)).alias("was_clean")
    rows = marked.select("document", F.col("document")[text].alias("text"), "hits", was_clean)

    def run(batches):
        table = texts.byte_classes("alnum", fold_case=True)
        for batch in batches:
            clean = [
                _without(t, hits, table) if hits else t
                for t, hits in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(clean, pa.string()), batch.column(3)], ["document", "text", "was_clean"])

    cut = rows.mapInArrow(run, T.StructType([document, T.StructField("text", T.StringType()), rows.schema["was_clean"]]))
    return cut.select(*[F.col("text") if c == text else F.col("document")[c].alias(c) for c in document.dataType.names], "was_clean")


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: word and hit counts, and a digest of the items found in it."""
    marked = find_benchmark_words(documents, benchmark, keep=["doc_id"])
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, x: n + (x["end"] - x["start"]))
    return marked.select(
        "document.doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
    )
