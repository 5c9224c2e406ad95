"""Monitoring jobs for the scoring service: traffic, latency and scraped metrics."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators.readings import (
    availability,
    resample_forward_fill,
    compute_counter_increase,
    get_latest_values,
    find_gaps,
)
from cohortlens.operators.traffic import (
    estimate_histogram_quantiles,
    count_buckets_per_window,
    latency_histogram_aggs,
    compute_hourly_latency,
    count_predictions_per_window,
    count_requests_per_minute,
    compute_service_metrics,
    select_timed_requests,
)
from cohortlens.sources.tables import read_table
from cohortlens.sources.workspace import new_scratch_path, publish


def export_service_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a snapshot of each instance's request, error and class counters and latency buckets."""
    metrics = compute_service_metrics(read_table(spark, data_dir, "request_log"))
    return publish(
        metrics, f"{output_dir or new_scratch_path(spark, 'metrics')}/service_metrics"
    )


def request_counts_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and errors per instance and minute, with running totals."""
    return count_requests_per_minute(read_table(spark, data_dir, "request_log"))


def prediction_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of predicted labels per five-minute window."""
    return count_predictions_per_window(read_table(spark, data_dir, "request_log"))


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cumulative latency histogram per five-minute window, with running totals."""
    return count_buckets_per_window(read_table(spark, data_dir, "request_log"))


def latency_quantiles_from_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per instance from histogram buckets, as dashboards do."""
    requests = select_timed_requests(
        read_table(spark, data_dir, "request_log"), "instance"
    )
    histograms = requests.groupBy("instance").agg(*latency_histogram_aggs())
    return estimate_histogram_quantiles(histograms).select(
        "instance", "percentile", "latency_count", "estimate_seconds"
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per instance and hour from raw request latencies."""
    return compute_hourly_latency(read_table(spark, data_dir, "request_log"))


def latest_metric_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of each gauge and counter per instance."""
    return get_latest_values(read_table(spark, data_dir, "metric_samples"))


def dashboard_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to one-minute intervals using forward fill."""
    return resample_forward_fill(read_table(spark, data_dir, "metric_samples"))


def no_data_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each series and flag those that exceed the alert lookback window."""
    return find_gaps(read_table(spark, data_dir, "metric_samples"))


def counter_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each counter's increase per five-minute window, accounting for counter resets."""
    return compute_counter_increase(read_table(spark, data_dir, "metric_samples"))


def instance_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report API uptime and model readiness per instance."""
    return availability(read_table(spark, data_dir, "metric_samples"))
