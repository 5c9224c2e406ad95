"""Helpers for checkpointing the steps of a long job and for joining on skewed keys."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.session import scoped_settings
from cohortlens.sources.workspace import materialize

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder and delete its upstream shuffle files.

    A job then needs disk space for only one step at a time, and losing an executor recomputes at
    most that step.
    """
    with scoped_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        # The setting is read when a plan is created, so force a new plan with a projection.
        replanned_df = df.select("*")
    return materialize(replanned_df)


def join_with_skew_handling(
    df: DataFrame, aggregated_df: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate that has one row per key, splitting hot keys across tasks.

    Adaptive query execution splits a skewed join only if neither side is aggregated in the join's
    own stage, so the aggregate is checkpointed first.
    """
    return df.join(checkpoint_and_cleanup(aggregated_df), keys, how)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
