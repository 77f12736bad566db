"""Scoring listings as they go live, with the saved no-leak pipeline."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from parcelcast.plans import recipe
from parcelcast.plans.scoring import clean_listings


def score_stream(stream: DataFrame, model_path: str, sink: str, checkpoint: str,
                 process_date: str = recipe.DEFAULT_PROCESS_DATE,
                 available_now: bool = True) -> StreamingQuery:
    """Load the pipeline once, score each batch, append ``(listing_id, prediction)`` once each.

    The file sink's commit log, kept with the checkpoint, makes every listing
    land exactly once across stops and restarts.
    """
    model = PipelineModel.load(model_path)
    scored = model.transform(clean_listings(stream, process_date)).select("listing_id", "prediction")
    writer = (scored.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", sink))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
