"""Jobs that select the best run per experiment and compare hyperparameters from a runs table.

``location`` is a data directory containing ``training_runs.parquet``, or the path to a runs table,
such as the ``runs`` table that training and tuning append to. A run is *scored* if its F1 is finite.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    min_by,
    struct,
    transform,
    try_divide,
    when,
)

from cohortlens.functions.numbers import is_finite
from cohortlens.model.runs import read_runs
from cohortlens.operators.evaluation import METRICS
from cohortlens.sources import files

TUNED_PARAMS = ["learning_rate", "hidden_units", "dropout"]


def _load_unique_runs(
    spark: SparkSession, location: str, *extra_columns: Column | str
) -> DataFrame:
    """Load runs deduplicated by ``run_id``, pruning columns before the shuffle.

    Adds a ``standing`` sort key, which is lowest for the best run.
    """
    nested_path = f"{location}/training_runs.parquet"
    path = nested_path if files.exists(spark, nested_path) else location
    files.require_exists(spark, path, "runs table")
    param_columns = (f"params.{name}" for name in TUNED_PARAMS)
    projected_df = read_runs(spark, path).select(
        "run_id",
        "experiment",
        "started_at",
        "metrics.*",
        *param_columns,
        *extra_columns,
    )
    sort_key = struct((-col("f1_score")).alias("shortfall"), "started_at", "run_id")
    runs = projected_df.dropDuplicates(["run_id"])
    return runs.withColumn("standing", when(is_finite("f1_score"), sort_key))


def best_runs(spark: SparkSession, location: str) -> DataFrame:
    """Return the run with the highest F1 in each experiment, breaking ties by earliest start.

    Experiments without a scored run are omitted.
    """
    run_details = struct(
        "run_id", "run_name", "trial", "started_at", *TUNED_PARAMS, *METRICS
    )
    return (
        _load_unique_runs(spark, location, "run_name", "trial")
        .groupBy("experiment")
        .agg(
            min_by(run_details, "standing").alias("best"),
            count("*").alias("run_count"),
            count("standing").alias("scored_count"),
        )
        .filter("scored_count > 0")
        .select("experiment", "best.*", "run_count", "scored_count")
    )


def _best_epoch() -> Column:
    valid_epochs = F.filter(
        "history", lambda e: e["epoch"].isNotNull() & is_finite(e["val_loss"])
    )
    return array_min(
        transform(
            valid_epochs,
            lambda e: struct(*(e[n].alias(n) for n in ("val_loss", "epoch"))),
        )
    )


def compare_run_settings(spark: SparkSession, location: str) -> DataFrame:
    """Compare hyperparameter configurations across experiments by F1, win count and best epoch.

    ``mean_f1_gap`` is the mean F1 difference between a configuration's runs and the best runs of
    their experiments, which avoids penalizing a configuration mostly tried on harder data. Runs
    are pre-aggregated to one row per experiment and configuration before that comparison.
    """
    is_scored = isnotnull("standing")
    runs = _load_unique_runs(spark, location, _best_epoch().alias("lowest"))
    config_stats = runs.groupBy("experiment", *TUNED_PARAMS).agg(
        count("*").alias("runs"),
        count("standing").alias("scored"),
        F.min("standing").alias("standing"),
        F.sum(when(is_scored, col("f1_score"))).alias("f1_sum"),
        count(when(is_scored, col("lowest"))).alias("histories"),
        F.sum(when(is_scored, col("lowest.epoch"))).alias("epoch_sum"),
        F.sum(when(is_scored, col("lowest.val_loss"))).alias("loss_sum"),
    )
    stats_with_best = config_stats.withColumn(
        "winner", F.min("standing").over(Window.partitionBy("experiment"))
    )
    gap_sum = greatest(
        -col("winner.shortfall") * col("scored") - col("f1_sum"), lit(0.0)
    )

    def pooled_mean(sum_col: Column | str, count_col: str) -> Column:
        return try_divide(F.sum(sum_col), F.sum(count_col))

    has_valid_params = (
        is_finite("learning_rate") & isnotnull("hidden_units") & is_finite("dropout")
    )
    return (
        stats_with_best.filter(has_valid_params)
        .groupBy(*TUNED_PARAMS)
        .agg(
            F.sum("runs").alias("run_count"),
            count("*").alias("experiment_count"),
            count_if(col("standing.run_id") == col("winner.run_id")).alias("win_count"),
            F.sum("scored").alias("scored_count"),
            pooled_mean("f1_sum", "scored").alias("mean_f1_score"),
            pooled_mean(gap_sum, "scored").alias("mean_f1_gap"),
            F.sum("histories").alias("history_count"),
            pooled_mean("epoch_sum", "histories").alias("mean_best_epoch"),
            pooled_mean("loss_sum", "histories").alias("mean_best_val_loss"),
        )
    )
