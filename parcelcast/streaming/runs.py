"""Following the run-tracking log as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelcast.plans.history import regressor_name


def run_counts(stream: DataFrame) -> DataFrame:
    """Per regressor: runs by status, each run id counted once across all batches.

    Deduplication keeps one state entry per run id (a small record per run);
    the counts are a streaming aggregation over the deduplicated runs.
    """
    runs = stream.dropDuplicates(["run_id"]).withColumn("model", regressor_name())
    return runs.groupBy("model").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(F.col("status") == "FINISHED", 1)).alias("finished"),
        F.count(F.when(F.col("status") == "FAILED", 1)).alias("failed"),
        F.count(F.when(F.col("status") == "RUNNING", 1)).alias("running"),
    )


def monitor_runs(stream: DataFrame, table: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Keep the complete per-regressor counts in a Parquet table, replaced each batch."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    writer = (run_counts(stream).writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
