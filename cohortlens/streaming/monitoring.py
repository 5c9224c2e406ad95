"""Streaming request counts, latency histograms and latest metric values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import window

from cohortlens.functions.numbers import is_finite
from cohortlens.functions.times import SECONDS_PER_FIVE_MINUTES, window_start
from cohortlens.operators.readings import SERIES_KEY, get_latest_values
from cohortlens.operators.traffic import (
    class_count_aggs,
    latency_histogram_aggs,
    is_counted,
    request_count_aggs,
)
from cohortlens.sources.stored import partition_by_day
from cohortlens.streaming.copies import deduplicate_within_batches
from cohortlens.streaming.live import LiveJob, start_upsert_stream


def _deduplicate_counted_requests(
    request_log: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Deduplicate the counted requests by ``request_id`` and select the given columns.

    A backfill or delayed log shipping can deliver a request or its duplicate arbitrarily late.
    No watermark is set for that reason, so the state retains every id and window.
    """
    counted_requests = deduplicate_within_batches(
        request_log.filter(is_counted()).select("request_id", *columns)
    )
    return counted_requests.dropDuplicates(["request_id"]).select(*columns)


def start_request_count_stream(
    request_log: DataFrame, output_dir: str, once: bool = False
) -> LiveJob:
    """Maintain request, error and class counts over five-minute windows sliding every minute."""
    windowed_counts = (
        _deduplicate_counted_requests(request_log, ["ts", "status", "prediction"])
        .groupBy(window("ts", "5 minutes", "1 minute"))
        .agg(*request_count_aggs(), *class_count_aggs())
    )
    counts = windowed_counts.selectExpr(
        "window.start AS window_start", "window.end AS window_end", "*"
    )
    key_columns = ["window_start"]
    return start_upsert_stream(
        counts.drop("window"),
        key_columns,
        output_dir,
        once,
        partition_by_day("window_start"),
    )


def start_latency_histogram_stream(
    request_log: DataFrame, output_dir: str, once: bool = False
) -> LiveJob:
    """Maintain a latency histogram per instance and five-minute tumbling window."""
    requests_with_latency = request_log.filter(is_finite("latency_seconds"))
    histograms = (
        _deduplicate_counted_requests(
            requests_with_latency, ["instance", "ts", "latency_seconds"]
        )
        .groupBy(
            "instance",
            window_start("ts", SECONDS_PER_FIVE_MINUTES).alias("window_start"),
        )
        .agg(*latency_histogram_aggs())
    )
    key_columns = ["instance", "window_start"]
    return start_upsert_stream(
        histograms, key_columns, output_dir, once, partition_by_day("window_start")
    )


def start_latest_value_stream(
    samples: DataFrame, output_dir: str, once: bool = False
) -> LiveJob:
    """Maintain the latest reading per series and instance; older readings never overwrite it."""
    return start_upsert_stream(get_latest_values(samples), SERIES_KEY, output_dir, once)
