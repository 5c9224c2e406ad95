"""Directory-based entry points for the streaming jobs.

Input arrives as Parquet files under ``INBOX_DIR/TABLE``. Static tables come from ``DATA_DIR``.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.model.deployment import DeployedBundleCache
from cohortlens.operators.alert_rules import collect_active_rules
from cohortlens.operators.enrolments import build_enrolment_background
from cohortlens.sources.tables import read_stream, read_table, read_tables
from cohortlens.streaming.alerts import start_alert_state_stream
from cohortlens.streaming.enrolments import (
    start_activity_feature_stream,
    start_assessment_feature_stream,
    start_risk_score_stream,
)
from cohortlens.streaming.live import LiveJob
from cohortlens.streaming.monitoring import (
    start_latency_histogram_stream,
    start_latest_value_stream,
    start_request_count_stream,
)
from cohortlens.streaming.serving import serve_requests


def _read_inbox_stream(spark: SparkSession, inbox_dir: str, table: str) -> DataFrame:
    return read_stream(spark, f"{inbox_dir}/{table}", table)


def serve_request_stream(
    spark: SparkSession,
    inbox_dir: str,
    bundle_location: str,
    output_dir: str,
    once: bool = False,
) -> LiveJob:
    """Serve scoring requests as they arrive, and log each response exactly once.

    The stream can start before a model is deployed. Valid requests get error responses until a
    complete bundle appears at ``bundle_location``. Newer bundles are loaded without a restart.
    """
    requests = _read_inbox_stream(spark, inbox_dir, "prediction_requests")
    return serve_requests(
        requests, DeployedBundleCache(spark, bundle_location), output_dir, once
    )


def stream_request_counts(
    spark: SparkSession, inbox_dir: str, output_dir: str, once: bool = False
) -> LiveJob:
    """Maintain the service's request, error and class counts over five-minute sliding windows."""
    request_log = _read_inbox_stream(spark, inbox_dir, "request_log")
    return start_request_count_stream(request_log, output_dir, once)


def stream_latency_histogram(
    spark: SparkSession, inbox_dir: str, output_dir: str, once: bool = False
) -> LiveJob:
    """Maintain a latency histogram per instance and five-minute tumbling window."""
    request_log = _read_inbox_stream(spark, inbox_dir, "request_log")
    return start_latency_histogram_stream(request_log, output_dir, once)


def stream_latest_values(
    spark: SparkSession, inbox_dir: str, output_dir: str, once: bool = False
) -> LiveJob:
    """Maintain the latest value of each metric series."""
    return start_latest_value_stream(
        _read_inbox_stream(spark, inbox_dir, "metric_samples"), output_dir, once
    )


def stream_alert_states(
    spark: SparkSession,
    inbox_dir: str,
    data_dir: str,
    output_dir: str,
    once: bool = False,
) -> LiveJob:
    """Evaluate the alert rules as samples arrive, and log every state transition."""
    samples = _read_inbox_stream(spark, inbox_dir, "metric_samples")
    rules = collect_active_rules(read_table(spark, data_dir, "alert_rules"))
    return start_alert_state_stream(samples, rules, output_dir, once)


def stream_activity_features(
    spark: SparkSession, inbox_dir: str, output_dir: str, once: bool = False
) -> LiveJob:
    """Maintain the click features for each enrolment."""
    return start_activity_feature_stream(
        _read_inbox_stream(spark, inbox_dir, "student_vle"), output_dir, once
    )


def stream_assessment_features(
    spark: SparkSession,
    inbox_dir: str,
    data_dir: str,
    output_dir: str,
    once: bool = False,
) -> LiveJob:
    """Maintain the submission features for each enrolment."""
    submissions = _read_inbox_stream(spark, inbox_dir, "student_assessment")
    assessments = read_table(spark, data_dir, "assessments")
    return start_assessment_feature_stream(submissions, assessments, output_dir, once)


def stream_risk_scores(
    spark: SparkSession,
    inbox_dir: str,
    data_dir: str,
    bundle_location: str,
    output_dir: str,
    once: bool = False,
) -> LiveJob:
    """Rescore an enrolment whenever new clicks or submissions arrive for it."""
    static_tables = read_tables(
        spark, data_dir, ["student_info", "courses", "student_registration"]
    )
    return start_risk_score_stream(
        _read_inbox_stream(spark, inbox_dir, "student_vle"),
        _read_inbox_stream(spark, inbox_dir, "student_assessment"),
        read_table(spark, data_dir, "assessments"),
        build_enrolment_background(**static_tables),
        DeployedBundleCache(spark, bundle_location),
        output_dir,
        once,
    )
