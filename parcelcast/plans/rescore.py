"""A job of its own that scores rows with a saved pipeline: ``python -m parcelcast.plans.rescore MODEL ROWS OUT``."""

from __future__ import annotations

import os
import subprocess
import sys

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from parcelcast.plans import recipe


def score_stored(spark: SparkSession, model: str, rows: str, out: str) -> None:
    """Write key and prediction of the stored rows to ``out``."""
    PipelineModel.load(model).transform(spark.read.parquet(rows)).select(recipe.KEY, "prediction").write.parquet(out)


def score_in_new_process(spark: SparkSession, model: str, rows: str, out: str) -> DataFrame:
    """Run the scoring as a separate Spark application, which knows only what is stored, and return its result.

    It runs on this machine's own cores: the running session may hold all those
    of the cluster, and would wait forever for an application that waits for them.
    """
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    # Without these the new process would join this one's Java gateway.
    own = {k: v for k, v in os.environ.items() if not k.startswith("PYSPARK_GATEWAY")}
    paths = os.pathsep.join(p for p in (root, own.get("PYTHONPATH")) if p)
    command = [sys.executable, "-m", "parcelcast.plans.rescore", model, rows, out]
    done = subprocess.run(command, env={**own, "PYTHONPATH": paths}, capture_output=True, text=True)
    if done.returncode:
        raise RuntimeError(f"scoring in a new process failed: {done.stderr[-2000:]}")
    return spark.read.parquet(out)


if __name__ == "__main__":
    session = SparkSession.builder.master("local[*]").appName("rescore").config("spark.ui.enabled", "false").getOrCreate()
    score_stored(session, *sys.argv[1:])
    session.stop()
