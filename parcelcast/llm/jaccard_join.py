"""Finding near-duplicate documents: a set similarity join on word shingles.

Candidates come from a chosen-path join. Each run splits the corpus by a token
that similar sets are likely to share, taken from their min-hash sketches. Buckets that are still large are split again on further
tokens; small ones are compared sketch by sketch. Runs repeat until a pair at
the threshold is missed less often than the target allows. Then the full
shingle sets of the candidates are compared, so the links are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelcast.llm import texts
from parcelcast.llm.components import connected_components
from parcelcast.llm.rows import annotate, column, stored

#: Words per shingle, and the least share of shingles that near duplicates have in common.
SHINGLE, THRESHOLD = 5, 0.8
#: Probability of finding a pair at the threshold.
RECALL = 0.999999
#: Tokens in a sketch.
TOKENS = 128
#: Sketches that are compared with each other in one task.
SMALL = 4096
#: Splits of a bucket before its rows are compared block by block.
LEVELS = 6
#: Tokens that a bucket is split on; similar sets share one of two nearly always.
SPLITS = 2
#: Shingle sets of one block in the exact comparison.
BLOCK = 1024


def _sketcher(size: int):
    """Per task: a function from texts to the hash, size and sketch of their shingle sets."""
    table = texts.byte_classes("alnum", fold_case=True)
    factors = texts.mixed(np.arange(1, TOKENS + 1, dtype=np.uint64)) | np.uint64(1)

    def sketch(batch: pa.Array) -> list:
        hashes, sizes, sketches = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)], [np.zeros((0, TOKENS), np.uint32)]
        for part in texts.slices(batch):
            n = len(part.bounds) - 1
            row, shingle = texts.distinct(*texts.shingles(texts.words(part, table), n, size))
            count = np.bincount(row, minlength=n)
            full = np.flatnonzero(count)
            start = (np.cumsum(count) - count)[full]
            lowest = np.zeros((n, TOKENS), dtype=np.uint32)
            total = np.zeros(n, dtype=np.uint64)
            if len(full):
                for k, factor in enumerate(factors):
                    lowest[full, k] = np.minimum.reduceat(shingle * factor, start) >> np.uint64(32)
                total[full] = np.add.reduceat(shingle, start)
            hashes.append(texts.mixed(total + count.astype(np.uint64)).view(np.int64))
            sizes.append(count.astype(np.int32))
            sketches.append(lowest)
        flat = np.concatenate(sketches)
        ends = np.arange(len(flat) + 1, dtype=np.int32) * (TOKENS * 4)
        held = pa.Array.from_buffers(pa.binary(), len(flat), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(flat))])
        return [pa.array(np.concatenate(hashes)), pa.array(np.concatenate(sizes)), held]

    return sketch


def _matrix(sketches: pa.Array) -> np.ndarray:
    """The sketches of a batch as one row of tokens each."""
    return np.frombuffer(b"".join(sketches.to_pylist()), dtype=np.uint32).reshape(len(sketches), TOKENS)


def _split(batches: Iterator[pa.RecordBatch], tokens: int) -> Iterator[pa.RecordBatch]:
    """Move every row of a bucket to new buckets by ``tokens`` sketch tokens; the bucket decides which."""
    for batch in batches:
        path = batch.column("path").to_numpy().view(np.uint64)
        values = _matrix(batch.column("sketch")).astype(np.uint64)
        at = np.arange(len(path))
        new = []
        for k in range(tokens):
            choice = texts.mixed(path + np.uint64(2 * k + 1))
            token = (choice % np.uint64(TOKENS)).astype(np.int64)
            new.append(texts.mixed(choice ^ values[at, token] * np.uint64(0x9E3779B97F4A7C15)).view(np.int64))
        again = pa.array(np.tile(at, tokens))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(new)), batch.column("uid").take(again), batch.column("sketch").take(again)],
            ["path", "uid", "sketch"],
        )


def groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Consecutive rows with an equal ``key``, from batches in which equal keys are adjacent."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
        if held and held[0].column(key)[0].as_py() != values[0]:
            yield pa.Table.from_batches(held)
            held = []
        for first, last in zip(cuts, cuts[1:], strict=False):
            held.append(batch.slice(first, last - first))
            if last < len(values):
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def _alike(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Compare the sketches of each small bucket; yields a link for every row that joins another."""
    a, b = [], []
    for bucket in groups(batches, "path"):
        uid = bucket["uid"].to_numpy()
        values = _matrix(bucket["sketch"].combine_chunks())
        root = np.arange(len(uid))
        for i in range(len(uid) - 1):
            rest = np.flatnonzero(root[i + 1 :] != root[i]) + i + 1
            near = rest[np.count_nonzero(values[rest] == values[i], axis=1) >= least * TOKENS]
            for other in np.unique(root[near]).tolist():
                a.append(uid[i])
                b.append(uid[other])
                root[root == other] = root[i]
        if len(a) > 50_000:
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
            a, b = [], []
    yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _in_blocks(rows: DataFrame, group: str, size: str, block: int) -> DataFrame:
    """Spread each group over pairs of blocks, so that every two rows meet and no pair of blocks is large.

    Adds ``own`` (the row's block), ``low`` and ``high`` (the pair of blocks).
    """
    n = F.ceil(F.col(size) / block).cast("int")
    own = F.pmod(F.xxhash64("uid", F.lit(1)), n).cast("int")
    return rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), n - 1))).select(
        "*", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")
    ).drop("other")


def candidates(sketched: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """Links that connect all sets whose sketches are about as similar as ``threshold``: columns ``a``, ``b``.

    ``sketched`` has columns ``uid`` and ``sketch``, one row per set.
    """
    shape = T.StructType([T.StructField("path", T.LongType()), *[sketched.schema[c] for c in ("uid", "sketch")]])
    link = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])
    # Two sets at the threshold share a run's first token with that probability, and nearly always one token of each later split.
    chance = threshold * (1 - (1 - threshold) ** SPLITS)
    runs = math.ceil(math.log(1 - recall) / math.log(1 - chance))
    # An estimate from a sketch lies four standard deviations too low once in thirty thousand pairs.
    least = threshold - 4 * math.sqrt(threshold * (1 - threshold) / TOKENS)
    compared = []
    rows = sketched.withColumn("path", F.lit(0).cast("long")).mapInArrow(lambda batches: _split(batches, runs), shape)
    for level in range(LEVELS):
        # Counting needs only the bucket of each row; sketches follow for rows that share theirs.
        sizes = rows.groupBy("path").agg(F.count("*").alias("size")).where("size > 1")
        shared = stored(rows.select("path", "uid").join(sizes, "path"))
        small = shared.where(F.col("size") <= SMALL)
        compared.append(small.select("path", "uid"))
        large = shared.where(F.col("size") > SMALL)
        if large.isEmpty():
            break
        if level == LEVELS - 1:
            pairs = _in_blocks(large, "path", "size", SMALL // 2)
            compared.append(pairs.select(F.xxhash64("path", "low", "high").alias("path"), "uid"))
            break
        rows = large.select("path", "uid").join(sketched, "uid").select("path", "uid", "sketch")
        rows = rows.mapInArrow(lambda batches: _split(batches, SPLITS), shape)
    buckets = compared[0]
    for more in compared[1:]:
        buckets = buckets.unionByName(more)
    return (
        buckets.join(sketched, "uid").select("path", "uid", "sketch")
        .repartition("path").sortWithinPartitions("path")
        .mapInArrow(lambda batches: _alike(batches, least), link).distinct()
    )


def _shingler(size: int):
    """Per task: a function from texts to their shingle sets, as sorted 64-bit hashes."""
    table = texts.byte_classes("alnum", fold_case=True)

    def shingle(batch: pa.Array) -> list:
        out: list[bytes] = []
        for part in texts.slices(batch):
            n = len(part.bounds) - 1
            row, hashes = texts.distinct(*texts.shingles(texts.words(part, table), n, size))
            ends = np.searchsorted(row, np.arange(n + 1))
            out += [hashes[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
        return [pa.array(out, pa.binary())]

    return shingle


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """Number of shingles that each two sets have in common."""
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    _, where, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[where] > 1
    number = np.cumsum(count > 1) - 1
    owner, at = owner[shared], number[where[shared]]
    order = np.argsort(at, kind="stable")
    owner, at = owner[order], at[order]
    total = np.zeros((n, n), dtype=np.float32)
    width = 4096
    for first in range(0, int(at[-1]) + 1 if len(at) else 0, width):
        a, b = np.searchsorted(at, [first, first + width])
        held = np.zeros((n, min(width, int(at[-1]) + 1 - first)), dtype=np.float32)
        held[owner[a:b], at[a:b] - first] = 1
        total += held @ held.T
    return total


def _linked(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Exact links in each pair of blocks; yields a row per set: numbers of links and a set it is connected to."""
    names = ["uid", "root", "texts", "documents"]
    for block in groups(batches, "group"):
        uid, own = block["uid"].to_numpy(), block["own"].to_numpy()
        copies = block["copies"].to_numpy()
        sets = [np.frombuffer(s, dtype=np.uint64) for s in block["set"].to_pylist()]
        size = np.array([len(s) for s in sets], dtype=np.float32)
        common = _common(sets)
        near = common >= (threshold - 1e-9) * (size[:, None] + size[None, :] - common)
        np.fill_diagonal(near, False)
        if block["low"][0].as_py() != block["high"][0].as_py():
            near &= own[:, None] != own[None, :]
        root = uid.copy()
        while True:
            lower = np.minimum(root, np.where(near, root[None, :], np.iinfo(np.int64).max).min(axis=1))
            if (lower == root).all():
                break
            root = lower
        yield pa.RecordBatch.from_arrays(
            [pa.array(uid), pa.array(root), pa.array(near.sum(axis=1), pa.int64()), pa.array(near @ copies, pa.int64())], names
        )


def join_near_duplicates(
    documents: DataFrame, threshold: float = THRESHOLD, shingle: int = SHINGLE, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Group documents whose word shingles have a Jaccard similarity of ``threshold`` or more.

    Words are runs of ASCII letters, digits and non-ASCII characters, compared
    without ASCII case. Returns one row per input row: ``key``; ``row`` (a hash
    of key and text); ``class_id`` (smallest key among all documents connected
    by links); ``first`` (true for the row that represents the class);
    ``n_links`` (other documents that are similar to this one, copies included);
    ``n_text_links`` (different shingle sets among them).

    Texts without words, null ones included, are similar to nothing. Copies
    are compared once and share their links. Rows that repeat key and text have
    equal results, so all repeats of a first row are marked as first.
    """
    rows = documents.select(
        column(key).alias("key"), F.xxhash64(column(key), column(text)).alias("row"), column(text).alias("text")
    )
    fields = [T.StructField("uid", T.LongType()), T.StructField("size", T.IntegerType()), T.StructField("sketch", T.BinaryType())]
    found = stored(annotate(rows, lambda: _sketcher(shingle), fields, keep=["key", "row"]).select("document.*", "uid", "size", "sketch"))
    sets = stored(
        found.where("size > 0").groupBy("uid")
        .agg(F.min(F.struct("key", "row")).alias("first"), F.count("*").alias("copies"), F.min("sketch").alias("sketch"))
    )
    cluster = connected_components(candidates(sets.select("uid", "sketch"), threshold))
    sizes = cluster.groupBy("component").agg(F.count("*").alias("members"))
    wanted = cluster.join(sizes, "component").join(sets.drop("sketch"), F.col("node") == F.col("uid")).select(
        "component", "members", "uid", "copies", F.col("first.row").alias("row")
    )
    full = annotate(
        rows.select("row", "text").join(wanted, "row").dropDuplicates(["row"]), lambda: _shingler(shingle),
        [T.StructField("set", T.BinaryType())], keep=["component", "members", "uid", "copies"],
    ).select("document.*", "set")
    blocks = _in_blocks(full, "component", "members", BLOCK).withColumn("group", F.xxhash64("component", "low", "high"))
    shape = T.StructType([T.StructField(c, T.LongType()) for c in ("uid", "root", "texts", "documents")])
    links = stored(
        blocks.repartition("group").sortWithinPartitions("group").mapInArrow(lambda batches: _linked(batches, threshold), shape)
    )
    counts = links.groupBy("uid").agg(F.sum("texts").alias("texts"), F.sum("documents").alias("documents"))
    classes = connected_components(links, "uid", "root").withColumnRenamed("node", "uid")
    members = sets.select("uid", "first", "copies").join(classes, "uid", "left").join(counts, "uid", "left")
    members = members.withColumn("component", F.coalesce("component", "uid"))
    leaders = members.groupBy("component").agg(F.min("first").alias("leader"))
    told = members.join(leaders, "component").select("uid", "leader", "copies", "texts", "documents")
    return found.select("key", "row", F.when(F.col("size") > 0, F.col("uid")).alias("uid")).join(told, "uid", "left").select(
        F.col("key").alias(key), "row",
        F.when(F.col("leader").isNull(), F.col("key")).otherwise(F.col("leader.key")).alias("class_id"),
        (F.col("leader").isNull() | (F.col("leader.row") == F.col("row"))).alias("first"),
        (F.coalesce("documents", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        F.coalesce("texts", F.lit(0)).alias("n_text_links"),
    )


def keep_one_of_each(documents: DataFrame, classes: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that represent their class in the result of :func:`join_near_duplicates`, each once."""
    mark = "_row"
    while mark in (c.lower() for c in documents.columns):
        mark += "_"
    marked = documents.withColumn(mark, F.xxhash64(column(key), column(text)))
    firsts = classes.where("first").select(F.col("row").alias(mark)).distinct()
    return marked.join(firsts, mark).dropDuplicates([mark]).select(*[column(c) for c in documents.columns])


def duplicate_classes(documents: DataFrame) -> DataFrame:
    """Per document: its class of near duplicates and its number of links."""
    return join_near_duplicates(documents).select("doc_id", "class_id", "n_links", "n_text_links")
