"""Dealing a corpus into shards in random order.

The shuffle takes two passes, as for data that no single machine can hold:
rows are scattered over buckets small enough for a task's memory, then every
bucket is put in random order by itself. A shard is a run of such buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelcast.llm.rows import column

#: Bytes of text that one bucket holds on average.
BUCKET_BYTES = 8 << 20


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key: the one that scores highest in a hash of key and shard number.

    Only the key and the number of shards decide. With one more shard, a key
    either stays or moves to the new one.
    """
    scores = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.struct(F.xxhash64(key, s).alias("score"), s.alias("shard"))
    )
    return F.array_max(scores)["shard"]


def shuffle_into_shards(
    documents: DataFrame,
    shards: int,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Put every row into one of ``shards`` shards and give it a random place there.

    Returns ``document`` (the input row), ``shard`` and ``slot``; the slots of
    a shard run from 0 without gaps. Rows with the same key share a shard; rows
    with a null key count as one key. Within a shard, rows go to buckets by a
    seeded hash of their position in the input, so a key or text that fills a
    third of the corpus fills no bucket. Null and empty texts are rows like any
    other, and an empty table gives no rows. The input should be a stored table,
    whose rows keep their positions if a task runs again.
    """
    size = documents.agg(F.sum(F.coalesce(F.octet_length(column(text)), F.lit(0)) + 1)).first()[0] or 0
    buckets = max(1, round(size / shards / bucket_bytes))
    dealt = documents.select(
        F.struct(*[column(c).alias(c) for c in documents.columns]).alias("document"),
        shard_of(column(key), shards).alias("shard"),
        F.monotonically_increasing_id().alias("position"),
    ).withColumn("bucket", F.pmod(F.xxhash64("position", F.lit(seed)), F.lit(buckets)))
    in_order = F.array_sort(
        F.collect_list(F.struct("position", "document")), lambda a, b: F.signum(a["position"] - b["position"]).cast("int")
    )
    gathered = dealt.groupBy("shard", "bucket").agg(in_order.alias("rows"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    # Counting again from the keys costs a narrow scan; taking the counts from the buckets would shuffle all texts twice.
    offsets = dealt.groupBy("shard", "bucket").agg(F.count("*").alias("rows")).select(
        "shard", "bucket", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset")
    )
    shuffled = gathered.select("shard", "bucket", F.posexplode(F.shuffle("rows", seed)).alias("place", "row"))
    return shuffled.join(offsets, ["shard", "bucket"]).select(
        F.col("row.document").alias("document"), "shard", (F.col("offset") + F.col("place")).alias("slot")
    )


def write_shards(shuffled: DataFrame, path: str) -> None:
    """Write shuffled rows as one folder per shard; each task writes whole buckets in their random order."""
    fields = [F.col("document")[c].alias(c) for c in shuffled.schema["document"].dataType.names]
    shuffled.select(*fields, "slot", "shard").write.partitionBy("shard").parquet(path)


def shard_plan(documents: DataFrame, shards: int = 16) -> DataFrame:
    """Where each document goes: shard, slot, size, checksum, and its shard if there were one more."""
    text = F.coalesce(F.col("document.text"), F.lit(""))
    return shuffle_into_shards(documents.select("doc_id", "text"), shards).select(
        "document.doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot", shard_of(F.col("document.doc_id"), shards + 1).alias("grown_shard"),
    )
