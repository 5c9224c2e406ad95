"""Partition sizing based on row counts.

Spark sizes scans and shuffles by compressed bytes. A click or a sample takes three bytes in a file
and over a hundred in a sort, so a default-sized partition would need gigabytes of memory.
"""

import math

from pyspark.sql import DataFrame

from cohortlens.session import scoped_settings
from cohortlens.sources.workspace import new_scratch_path, publish

ROWS_PER_TASK_CONF = "spark.cohortlens.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 2_000_000

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


def scale_shuffle_partitions(df: DataFrame, input_row_count: int) -> DataFrame:
    """Compute ``df`` with a partition count that scales with ``input_row_count``.

    If the session's parallelism is sufficient, ``df`` stays lazy. Otherwise it is eagerly written to
    the shared scratch directory, because the overrides only apply to jobs that run while they are set.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    min_tasks = math.ceil(
        input_row_count
        / int(spark.conf.get(ROWS_PER_TASK_CONF, str(DEFAULT_ROWS_PER_TASK)))
    )
    if min_tasks <= min(cores, int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF))):
        return df
    num_partitions = str(max(min_tasks, cores))
    settings = {
        "spark.sql.files.minPartitionNum": num_partitions,
        _SHUFFLE_PARTITIONS_CONF: num_partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with scoped_settings(spark, settings):
        return publish(df, new_scratch_path(spark, "result"))
