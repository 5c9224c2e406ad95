"""Counters and latency histograms of the scoring service, computed from its request log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    get,
    inline,
    lit,
    max_by,
    posexplode,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from cohortlens.domain import AT_RISK, CLASS_LABELS, ENROLMENT_KEY, ERROR, GOOD, SUCCESS
from cohortlens.functions.literals import double_array_literal, string_array_literal
from cohortlens.functions.numbers import finite_or_null, is_finite, zero_if_null
from cohortlens.functions.times import (
    SECONDS_PER_FIVE_MINUTES,
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    window_start,
)
from cohortlens.operators.frames import running_aggregate
from cohortlens.operators.quantiles import approx_quantile_aggs

# Upper bounds of the latency buckets, in seconds. An unbounded +Inf bucket follows them.
LATENCY_BOUNDS = (
    0.005,
    0.01,
    0.025,
    0.05,
    0.075,
    0.1,
    0.25,
    0.5,
    0.75,
    1.0,
    2.5,
    5.0,
    7.5,
    10.0,
)
BUCKET_LABELS = (*map(str, LATENCY_BOUNDS), "+Inf")

LATENCY_PERCENTILES = (50, 95, 99)
# Maximum rank error of an approximate latency percentile, as a fraction of the request count.
PERCENTILE_RELATIVE_ERROR = 0.002


def is_counted() -> Column:
    """Return whether a log row is included in the counters. Requests with a rejected body never are."""
    return col("status").isin(SUCCESS, ERROR)


def select_counted_requests(log: DataFrame, *columns: str) -> DataFrame:
    """Select ``request_id`` and the given columns of the counted requests, deduplicated.

    Rows with the same id are exact duplicates, so a distinct over the selected columns removes
    them, mostly before the shuffle.
    """
    return log.filter(is_counted()).select("request_id", *columns).distinct()


def select_timed_requests(log: DataFrame, *columns: str) -> DataFrame:
    """Like ``select_counted_requests``, but only for requests with a finite ``latency_seconds``."""
    return select_counted_requests(
        log.filter(is_finite("latency_seconds")), "latency_seconds", *columns
    )


def request_count_aggs() -> list[Column]:
    """Return aggregates for ``requests`` (including errors), ``errors`` and ``error_rate``."""
    requests = F.count("*")
    errors = count_if(col("status") == ERROR)
    return [
        requests.alias("requests"),
        errors.alias("errors"),
        try_divide(errors, requests).alias("error_rate"),
    ]


def class_count_aggs() -> list[Column]:
    """Return aggregates counting successful predictions per label: ``good_count`` and ``at_risk_count``."""
    return [
        count_if(_successful_prediction() == label).alias(f"{label.lower()}_count")
        for label in (GOOD, AT_RISK)
    ]


def _successful_prediction() -> Column:
    return when(col("status") == SUCCESS, col("prediction"))


def latency_histogram_aggs() -> list[Column]:
    """Return aggregates for ``latency_count``, ``latency_sum`` and the cumulative ``bucket_counts``."""
    count = F.count("latency_seconds")
    buckets = [
        expr(f"count_if(latency_seconds <= {bound}D)") for bound in LATENCY_BOUNDS
    ]
    return [
        count.alias("latency_count"),
        zero_if_null(F.sum("latency_seconds")).alias("latency_sum"),
        array(*buckets, count).alias("bucket_counts"),
    ]


def compute_service_metrics(log: DataFrame) -> DataFrame:
    """Compute each instance's published counters and histogram, one row per metric and label."""
    requests = select_counted_requests(
        log, "instance", "status", "prediction", "latency_seconds"
    )
    per_label = (
        requests.withColumn("latency_seconds", finite_or_null("latency_seconds"))
        .groupBy("instance", _successful_prediction().alias("answered"))
        .agg(*request_count_aggs(), *latency_histogram_aggs())
    )

    def build_metric(name: str, value: Column, label: Column | str = "") -> Column:
        return struct(
            lit(name).alias("metric"),
            lit(label).alias("label"),
            value.cast("double").alias("value"),
        )

    totals = array(
        build_metric("prediction_requests_total", col("requests")),
        build_metric("prediction_errors_total", col("errors")),
        build_metric("prediction_class_total", col("requests"), col("answered")),
        build_metric("prediction_latency_seconds_count", col("latency_count")),
        build_metric("prediction_latency_seconds_sum", col("latency_sum")),
    )
    labels = string_array_literal(BUCKET_LABELS)
    buckets = transform(
        "bucket_counts",
        lambda count, index: build_metric(
            "prediction_latency_seconds_bucket", count, labels[index]
        ),
    )
    return (
        per_label.select("instance", inline(concat(totals, buckets)))
        .filter("label IS NOT NULL")
        .groupBy("instance", "metric", "label")
        .agg(F.sum("value").alias("value"))
    )


def count_requests_per_minute(log: DataFrame) -> DataFrame:
    """Count each instance's requests and errors for every minute with traffic, with running totals."""
    per_minute = (
        select_counted_requests(log, "instance", "ts", "status")
        .groupBy(
            "instance", window_start("ts", SECONDS_PER_MINUTE).alias("minute_start")
        )
        .agg(*request_count_aggs())
    )
    return per_minute.withColumns(
        {
            f"{name}_total": running_aggregate(
                F.sum(name), ["instance"], "minute_start"
            )
            for name in ("requests", "errors")
        }
    )


def count_predictions_per_window(
    log: DataFrame, window_seconds: int = SECONDS_PER_FIVE_MINUTES
) -> DataFrame:
    """Compute the distribution of predicted labels among the successful requests of each window."""
    successful = log.filter(_successful_prediction().isNotNull())
    label_counts = (
        select_counted_requests(successful, "ts", "prediction", "probability_good")
        .groupBy(window_start("ts", window_seconds).alias("window_start"), "prediction")
        .agg(
            F.count("*").alias("predictions"),
            avg(finite_or_null("probability_good")).alias("mean_probability_good"),
        )
    )
    window_total = F.sum("predictions").over(Window.partitionBy("window_start"))
    return label_counts.select(
        "window_start",
        "prediction",
        "predictions",
        (col("predictions") / window_total).alias("share"),
        "mean_probability_good",
        running_aggregate(F.sum("predictions"), ["prediction"], "window_start").alias(
            "predictions_total"
        ),
    )


def count_buckets_per_window(
    log: DataFrame, window_seconds: int = SECONDS_PER_FIVE_MINUTES
) -> DataFrame:
    """Return one row per window and latency bucket, with the bucket's running total."""
    buckets = (
        select_timed_requests(log, "ts")
        .groupBy(window_start("ts", window_seconds).alias("window_start"))
        .agg(*latency_histogram_aggs())
        .select("*", posexplode("bucket_counts").alias("bucket", "bucket_count"))
    )
    return buckets.select(
        "window_start",
        get(string_array_literal(BUCKET_LABELS), "bucket").alias("upper_bound"),
        "bucket_count",
        running_aggregate(F.sum("bucket_count"), ["bucket"], "window_start").alias(
            "bucket_total"
        ),
        col("latency_count").alias("window_count"),
        col("latency_sum").alias("window_sum"),
    )


def estimate_histogram_quantiles(
    histograms: DataFrame, percentiles: Sequence[int] = LATENCY_PERCENTILES
) -> DataFrame:
    """Add ``percentile`` and ``estimate_seconds``, interpolated within the bucket containing the rank.

    If the rank falls in the +Inf bucket, the estimate is the highest finite bound.
    """
    rank = col("rank")
    bucket = col("bucket")
    counts = col("bucket_counts")
    bounds = double_array_literal(LATENCY_BOUNDS)
    lower = zero_if_null(get(bounds, bucket - 1))
    count_below = zero_if_null(get(counts, bucket - 1))
    fraction = try_divide(rank - count_below, get(counts, bucket) - count_below)
    interpolated = lower + (get(bounds, bucket) - lower) * fraction
    return (
        histograms.withColumn("percentile", explode(lit(list(percentiles))))
        .withColumn("rank", col("latency_count") * col("percentile") / 100)
        .withColumn("bucket", size(F.filter(counts, lambda count: count < rank)))
        .withColumn("estimate_seconds", coalesce(interpolated, lit(LATENCY_BOUNDS[-1])))
        .drop("rank", "bucket")
    )


def compute_hourly_latency(log: DataFrame) -> DataFrame:
    """Compute approximate latency percentiles and the exact count and maximum per instance and hour."""
    quantiles = {
        f"p{percentile}_seconds": percentile / 100 for percentile in LATENCY_PERCENTILES
    }
    return (
        select_timed_requests(log, "instance", "ts")
        .groupBy("instance", window_start("ts", SECONDS_PER_HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("latency_count"),
            *approx_quantile_aggs(
                "latency_seconds", quantiles, PERCENTILE_RELATIVE_ERROR
            ),
            F.max("latency_seconds").alias("max_seconds"),
        )
    )


def get_latest_served_predictions(log: DataFrame) -> DataFrame:
    """Return the latest successfully served prediction for each enrolment in the request log."""
    successful = log.filter(_successful_prediction().isin(CLASS_LABELS)).dropna(
        subset=ENROLMENT_KEY
    )
    latest = max_by("prediction", struct("ts", "request_id"))
    return successful.groupBy(*ENROLMENT_KEY).agg(latest.alias("prediction"))
