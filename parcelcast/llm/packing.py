"""Packing documents into training sequences along a space-filling curve.

Documents with similar words get nearby places on a Hilbert curve. The corpus
is cut into ranges of the curve, and each range is packed in curve order, so a
sequence holds related documents and only its range's last one needs padding.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelcast.llm import texts
from parcelcast.llm.rows import annotate

#: Tokens per sequence.
SEQUENCE = 1024
#: Bytes of text per range of the curve, about.
RANGE_BYTES = 32 << 20
#: Most ranges; a very large corpus has larger ranges instead.
MAX_RANGES = 20_000
#: Dimensions that document vectors are projected to, and bits of each.
DIMENSIONS, BITS = 3, 10
#: How the vocabulary's tokenizer splits text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = [
    T.StructField("start", T.LongType()), T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType()),
    T.StructField("doc_tokens", T.LongType()), T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()),
]


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position on the Hilbert curve of integer points, one row of coordinates each (Skilling's method)."""
    x = points.T.astype(np.int64).copy()
    n = len(x)
    q = 1 << (bits - 1)
    while q > 1:
        for i in range(n):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(high, q - 1, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        flip ^= np.where((x[n - 1] & q) != 0, q - 1, 0)
        q >>= 1
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[i] >> bit & 1)
    return key


PLACE = [T.StructField("curve", T.LongType()), T.StructField("range", T.IntegerType())]


def _curve(borders: np.ndarray):
    """Per task: a function from texts to their place on the curve and its range between ``borders``.

    A document's vector counts its hashed words. Random signs, taken from the
    hash, project it; the length of the vector is divided out. Below the
    curve's bits stands a hash of the row's position, which spreads equal texts.
    """
    table = texts.byte_classes("alnum", fold_case=True)
    context = TaskContext.get()
    position = (context.partitionId() if context else 0) << 40

    def place(batch: pa.Array) -> list:
        nonlocal position
        out = [np.zeros(0, np.int64)]
        for part in texts.slices(batch):
            found = texts.words(part, table)
            n = len(part.bounds) - 1
            count = np.maximum(np.bincount(found.row, minlength=n), 1)
            points = []
            for k in range(DIMENSIONS):
                sign = ((found.hash >> np.uint64(20 + k)) & np.uint64(1)).astype(np.float64) * 2 - 1
                mean = np.bincount(found.row, weights=sign, minlength=n) / count
                points.append(np.clip((mean + 0.5) * (1 << BITS), 0, (1 << BITS) - 1))
            spread = texts.mixed(np.arange(position, position + n, dtype=np.uint64)) >> np.uint64(34)
            out.append(hilbert_key(np.stack(points, axis=1)) << 30 | spread.astype(np.int64))
            position += n
        keys = np.concatenate(out)
        return [pa.array(keys), pa.array(np.searchsorted(borders, keys, side="right"), pa.int32())]

    return place


class Encoder:
    """Byte-level token ids by the ranks of a vocabulary file (a base64 token and its id on each line)."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, batch: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some texts, each text followed by id 0; and their number for each text."""
        end, coded = np.zeros(1, dtype=np.uint32), []
        for text in batch:
            coded += [self.encoding.encode_to_numpy(text, disallowed_special=()), end]
        return np.concatenate(coded), np.array([len(ids) + 1 for ids in coded[::2]], dtype=np.int64)


def _packed(batches: Iterator[pa.RecordBatch], path: str, size: int) -> Iterator[pa.RecordBatch]:
    """Cut the token stream of one range into sequences; yields a row per piece of a document."""
    encoder, filled = Encoder(path), 0
    for batch in batches:
        documents, ranges = batch.column(0), batch.column(2)
        whole = batch.column(1).fill_null("")
        for part in texts.slices(whole):
            ids, per_text = encoder.encode(whole[part.first : part.first + len(part.bounds) - 1].to_pylist())
            begin = np.cumsum(per_text) - per_text
            cuts = np.arange(-(filled % size) % size, len(ids), size)
            start = np.union1d(begin, cuts)
            end = np.append(start[1:], len(ids)).astype(np.int64)
            row = np.searchsorted(begin, start, side="right") - 1
            place = filled + start
            base = int(ranges[0].as_py()) << 32
            held = pa.Array.from_buffers(
                pa.large_binary(), len(start),
                [None, pa.py_buffer(np.append(start, len(ids)).astype(np.int64) * 4), pa.py_buffer(ids.astype("<u4"))],
            ).cast(pa.binary())
            yield pa.RecordBatch.from_arrays(
                [documents.take(pa.array(row + part.first)), pa.array(start - begin[row]), pa.array(end - start), held,
                 pa.array(per_text[row]), pa.array(base + place // size), pa.array(place % size)],
                ["document", *[f.name for f in PIECES]],
            )
            filled += len(ids)
    pa.default_memory_pool().release_unused()


def pack_documents(
    documents: DataFrame, tokenizer: str, size: int = SEQUENCE, text: str = "text",
    keep: list[str] | None = None, range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Encode all texts and pack them into sequences of ``size`` tokens, similar documents together.

    ``tokenizer`` is the path of a rank file for a byte-level tokenizer that all
    executors can read. A text's ids are followed by id 0. Documents are cut wherever a
    sequence is full; no id is lost or repeated. Returns one row per piece:
    ``document`` (the input row, or its columns ``keep``), ``start`` (ids of the
    document before the piece), ``length``, ``ids`` (little-endian 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. The last
    sequence of each range of the curve may be short and wants padding.

    Null and empty texts consist of id 0 alone. Repeated rows are packed each;
    texts that are equal share a place on the curve and are spread over ranges
    by the hash of their position, so no range grows with a group of copies.
    """
    total, rows = documents.agg(F.sum(F.octet_length(text)), F.count("*")).first()
    n = min(max(1, round((total or 0) / range_bytes)), MAX_RANGES)
    borders = np.zeros(0, np.int64)
    if n > 1:
        # The sample only places the borders between ranges; every document is packed.
        some = documents.sample(min(1.0, 400 * n / rows), seed=7)
        keys = annotate(some, lambda: _curve(np.zeros(0, np.int64)), PLACE, text, [text])
        found = keys.agg(F.percentile_approx("curve", [k / n for k in range(1, n)], 100 * n)).first()[0]
        borders = np.array(found or [], dtype=np.int64)
    placed = annotate(documents, lambda: _curve(borders), PLACE, text, _with(documents, keep, text))
    ordered = placed.repartitionById(n, "range").sortWithinPartitions("curve")
    kept = documents.columns if keep is None else keep
    ready = ordered.select(
        F.struct(*[F.col("document")[c].alias(c) for c in kept]).alias("document"), F.col("document")[text].alias("text"), "range"
    )
    return ready.mapInArrow(lambda batches: _packed(batches, tokenizer, size), T.StructType([ready.schema["document"], *PIECES]))


def _with(documents: DataFrame, keep: list[str] | None, text: str) -> list[str]:
    return documents.columns if keep is None else [*keep, *[c for c in [text] if c not in keep]]


def packed_pieces(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Per piece of a document: its place in the document and in a sequence, and a checksum of its ids."""
    return pack_documents(documents.select("doc_id", "text"), tokenizer, keep=["doc_id"]).select(
        "document.doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
