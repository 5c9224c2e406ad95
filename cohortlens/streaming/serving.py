"""Serve scoring requests from a stream."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from cohortlens.model.bundle import Bundle
from cohortlens.operators.requests import answer_requests, each_once
from cohortlens.operators.traffic import (
    class_count_aggs,
    is_counted,
    request_count_aggs,
)
from cohortlens.sources.stored import AppendTable, partition_by_day
from cohortlens.streaming.live import LiveJob, start_query

_COUNTER_COLUMNS = ["requests", "errors", "good_count", "at_risk_count"]


def serve_requests(
    requests: DataFrame,
    get_deployed_bundle: Callable[[], Bundle | None],
    folder: str,
    once: bool = False,
) -> LiveJob:
    """Append one response per request id to a log, and maintain the service's running totals.

    Each micro-batch is scored with the bundle that ``get_deployed_bundle`` returns at that time,
    and later bundles never change a logged response. The query is stateless: a duplicate can arrive
    at any time, but it has the same ``ts`` as the original, so only that time range of the log is
    scanned for its id.
    """
    spark = requests.sparkSession
    response_log = AppendTable(spark, f"{folder}/answers", partition_by_day("ts"))
    totals_table = AppendTable(spark, f"{folder}/totals")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        responses = each_once(answer_requests(batch_df, get_deployed_bundle()))
        if response_log.exists():
            responses = responses.join(
                _read_recent_request_ids(response_log, batch_df),
                "request_id",
                "left_anti",
            )
        response_log.commit(batch_id, responses)
        counted_responses = response_log.latest().filter(is_counted())
        counts = counted_responses.agg(
            *request_count_aggs(), *class_count_aggs()
        ).select(*_COUNTER_COLUMNS)
        if totals_table.exists():
            counts = counts.unionByName(totals_table.latest())
        totals_table.commit(
            batch_id,
            counts.agg(*(F.sum(name).alias(name) for name in _COUNTER_COLUMNS)),
        )

    return LiveJob(
        start_query(requests, folder, process_batch, once), response_log.read
    )


def _read_recent_request_ids(
    response_log: AppendTable, requests: DataFrame
) -> DataFrame:
    min_micros_by_day = dict(
        requests.groupBy(partition_by_day("ts")).agg(F.min(unix_micros("ts"))).collect()
    )
    min_ts = timestamp_micros(lit(min(min_micros_by_day.values(), default=0)))
    return (
        response_log.read(min_micros_by_day)
        .filter(col("ts") >= min_ts)
        .select("request_id")
    )


def running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return a serving stream's cumulative request, error and per-label prediction counts."""
    return AppendTable(spark, f"{folder}/totals").latest()
