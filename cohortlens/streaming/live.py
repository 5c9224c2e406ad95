"""Helpers for starting streaming queries that commit each micro-batch exactly once."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from cohortlens.session import scoped_settings
from cohortlens.sources import files
from cohortlens.sources.stored import UpsertTable

# Processing-time trigger interval, such as "1 minute". Each micro-batch produces a commit.
TRIGGER_INTERVAL_CONF = "spark.cohortlens.triggerInterval"

# On a mounted disk a plain rename is atomic; Spark's default manager forks several processes for it.
_CHECKPOINT_MANAGER_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    )
}


class LiveJob(NamedTuple):
    """A running query and a function that reads its committed output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]


def start_query(
    df: DataFrame,
    output_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    once: bool,
) -> StreamingQuery:
    """Start an update-mode query that passes each micro-batch to ``process_batch``.

    If ``once`` is true, the query stops after processing all available input.
    """
    writer = df.writeStream.outputMode("update").foreachBatch(process_batch)
    interval = df.sparkSession.conf.get(TRIGGER_INTERVAL_CONF, "10 seconds")
    writer = (
        writer.trigger(availableNow=True)
        if once
        else writer.trigger(processingTime=interval)
    )
    # No output depends on a watermark, so no-data micro-batches would only create empty commits.
    settings = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    if files.is_mounted(df.sparkSession, output_dir):
        settings |= _CHECKPOINT_MANAGER_CONF
    with scoped_settings(df.sparkSession, settings):
        return writer.start(checkpointLocation=f"{output_dir}/checkpoint")


def start_upsert_stream(
    df: DataFrame,
    key_columns: Sequence[str],
    output_dir: str,
    once: bool,
    partition_expr: Column | None = None,
    transform_batch: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> LiveJob:
    """Upsert a streaming aggregate into a stored table, writing only the keys that change.

    ``transform_batch`` is applied to each micro-batch's updated rows before they are written.
    Commits are keyed by batch id, so a batch replayed after a restart is not written twice.
    """
    table = UpsertTable(
        df.sparkSession, f"{output_dir}/table", key_columns, partition_expr
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.holds(batch_id):
            # Force evaluation: Spark commits a batch's state only once its rows are computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.commit(batch_id, transform_batch(batch_df))

    return LiveJob(start_query(df, output_dir, upsert_batch, once), table.read)
