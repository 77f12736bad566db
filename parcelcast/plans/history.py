"""Reports over the run-tracking history.

Exact duplicate log rows (a retried write) are dropped first; every report is
then one grouped aggregation. The best run of a group is an ``argmin`` over a
struct, which Spark combines map-side, so no window ranks all runs of a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcast.operators.quantiles import lower_medians
from parcelcast.plans import recipe
from parcelcast.plans.catalog import read_table


def runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged runs with exact duplicate rows counted once."""
    return read_table(spark, tables_dir, "model_runs").distinct()


def regressor_name(col: str = "run_name") -> Column:
    """The canonical regressor name that equals ``col`` ignoring case, else null."""
    lowered = F.lower(F.col(col))
    expr = None
    for name in recipe.REGRESSORS:
        expr = (F.when(lowered == name.lower(), F.lit(name)) if expr is None
                else expr.when(lowered == name.lower(), F.lit(name)))
    return expr


def finished(df: DataFrame) -> DataFrame:
    return df.where((F.col("status") == "FINISHED") & F.col("rmse").isNotNull())


def best_runs(df: DataFrame) -> DataFrame:
    """Per (experiment, environment): the finished run with the lowest RMSE.

    Ties go to the earlier start, then the smaller run id.
    """
    best = F.min(F.struct("rmse", "started_at", "run_id", "run_name", "feature_set"))
    return finished(df).groupBy("experiment", "environment").agg(
        best.alias("b"), F.countDistinct("run_id").alias("finished_runs")
    ).select("experiment", "environment", "b.run_id", "b.run_name", "b.feature_set", "b.rmse",
             "finished_runs")


def best_run_per_experiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best finished run of each experiment and environment."""
    return best_runs(runs(spark, tables_dir))


DISTINCT_RUNS_SQL = "SELECT DISTINCT * FROM model_runs"

BEST_RUN_PER_EXPERIMENT_SQL = f"""
WITH cand AS (SELECT * FROM ({DISTINCT_RUNS_SQL}) AS d WHERE status = 'FINISHED' AND rmse IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY experiment, environment
                                        ORDER BY rmse, started_at, run_id) AS rn,
                  count(DISTINCT run_id) OVER (PARTITION BY experiment, environment) AS finished_runs
           FROM cand)
SELECT experiment, environment, run_id, run_name, feature_set, rmse, finished_runs
FROM ranked WHERE rn = 1
"""

REGRESSOR_SQL = ("CASE lower(run_name) " + " ".join(
    f"WHEN '{n.lower()}' THEN '{n}'" for n in recipe.REGRESSORS) + " END")


def history_summary(df: DataFrame) -> DataFrame:
    """Per (experiment, regressor): runs by status, best and mean RMSE, latest start."""
    is_finished = F.col("status") == "FINISHED"
    return df.withColumn("model", regressor_name()).groupBy("experiment", "model").agg(
        F.countDistinct("run_id").alias("runs"),
        F.countDistinct(F.when(is_finished, F.col("run_id"))).alias("finished"),
        F.countDistinct(F.when(F.col("status") == "FAILED", F.col("run_id"))).alias("failed"),
        F.countDistinct(F.when(F.col("status") == "RUNNING", F.col("run_id"))).alias("running"),
        F.min(F.when(is_finished, F.col("rmse"))).alias("min_rmse"),
        F.avg(F.when(is_finished, F.col("rmse"))).alias("mean_rmse"),
        F.max("started_at").alias("last_started"),
    )


def run_history_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run counts by status, best and typical RMSE and latest start per experiment and regressor."""
    return history_summary(runs(spark, tables_dir))


RUN_HISTORY_SUMMARY_SQL = f"""
SELECT experiment, {REGRESSOR_SQL} AS model, count(DISTINCT run_id) AS runs,
       count(DISTINCT run_id) FILTER (WHERE status = 'FINISHED') AS finished,
       count(DISTINCT run_id) FILTER (WHERE status = 'FAILED') AS failed,
       count(DISTINCT run_id) FILTER (WHERE status = 'RUNNING') AS running,
       min(rmse) FILTER (WHERE status = 'FINISHED') AS min_rmse,
       avg(rmse) FILTER (WHERE status = 'FINISHED') AS mean_rmse,
       max(started_at) AS last_started
FROM ({DISTINCT_RUNS_SQL}) AS d GROUP BY 1, 2
"""


def feature_set_effects(df: DataFrame) -> DataFrame:
    """Per (feature set, regressor): runs, list length, leak flag, lower median and mean RMSE."""
    done = finished(df).withColumn("model", regressor_name())
    keys = ["feature_set", "model"]
    stats = done.groupBy(*keys).agg(
        F.countDistinct("run_id").alias("runs"),
        F.max(F.size("features")).cast("int").alias("features_count"),
        F.bool_or(F.array_contains("features", recipe.PRICE_PER_SF)).alias("contains_price_per_sf"),
        F.avg("rmse").alias("mean_rmse"),
    )
    medians = lower_medians(done, ["rmse"], by=keys).select(*keys, F.col("value").alias("median_rmse"))
    joined = stats.join(medians, [stats[k].eqNullSafe(medians[k]) for k in keys], "left")
    return joined.select(*[stats[k] for k in keys], "runs", "features_count",
                         "contains_price_per_sf", "median_rmse", "mean_rmse")


def feature_set_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged RMSE by feature set and regressor, showing the leaking feature's effect."""
    return feature_set_effects(runs(spark, tables_dir))


FEATURE_SET_COMPARISON_SQL = f"""
SELECT feature_set, {REGRESSOR_SQL} AS model, count(DISTINCT run_id) AS runs,
       CAST(max(len(features)) AS INTEGER) AS features_count,
       bool_or(list_contains(features, 'PricePerSF')) AS contains_price_per_sf,
       quantile_disc(rmse, 0.5) AS median_rmse, avg(rmse) AS mean_rmse
FROM ({DISTINCT_RUNS_SQL}) AS d
WHERE status = 'FINISHED' AND rmse IS NOT NULL
GROUP BY 1, 2
"""


def run_durations(df: DataFrame) -> DataFrame:
    """Per regressor and status: runs, and exact lower median and 90th percentile duration.

    Durations are ``ended_at - started_at`` in seconds over runs that have
    ended; running runs count in ``runs`` only.
    """
    from parcelcast.operators.quantiles import lower_quantiles

    timed = df.withColumn("model", regressor_name()).withColumn(
        "seconds", (F.unix_micros("ended_at") - F.unix_micros("started_at")) / 1e6)
    keys = ["model", "status"]
    counts = timed.groupBy(*keys).agg(F.countDistinct("run_id").alias("runs"))
    ended = timed.where(F.col("seconds").isNotNull())
    p50 = lower_quantiles(ended, ["seconds"], 0.5, by=keys).select(
        *keys, F.col("value").alias("median_seconds"))
    p90 = lower_quantiles(ended, ["seconds"], 0.9, by=keys).select(
        *keys, F.col("value").alias("p90_seconds"))
    on = [counts[k].eqNullSafe(p50[k]) for k in keys]
    joined = counts.join(p50, on, "left").select(*[counts[k] for k in keys], "runs",
                                                 "median_seconds")
    on90 = [joined[k].eqNullSafe(p90[k]) for k in keys]
    return joined.join(p90, on90, "left").select(*[joined[k] for k in keys], "runs",
                                                 "median_seconds", "p90_seconds")


def run_duration_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long runs of each regressor take, by status, to size cluster time per run."""
    return run_durations(runs(spark, tables_dir))


RUN_DURATION_REPORT_SQL = f"""
WITH d AS (
  SELECT {REGRESSOR_SQL} AS model, status, run_id,
         (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS seconds
  FROM ({DISTINCT_RUNS_SQL}) AS r
),
ranked AS (
  SELECT model, status, seconds,
         row_number() OVER (PARTITION BY model, status ORDER BY seconds) AS rn,
         count(*) OVER (PARTITION BY model, status) AS n
  FROM d WHERE seconds IS NOT NULL
),
q AS (
  SELECT model, status,
         min(seconds) FILTER (WHERE rn = greatest(1, ceil(0.5 * n))) AS median_seconds,
         min(seconds) FILTER (WHERE rn = greatest(1, ceil(0.9 * n))) AS p90_seconds
  FROM ranked GROUP BY model, status
),
c AS (SELECT model, status, count(DISTINCT run_id) AS runs FROM d GROUP BY model, status)
SELECT c.model, c.status, c.runs, q.median_seconds, q.p90_seconds
FROM c LEFT JOIN q ON c.model IS NOT DISTINCT FROM q.model AND c.status = q.status
"""
