"""Verify that each job with a SQL equivalent returns the same rows as its reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cohortlens.plans import (
    alerting,
    alerting_sql,
    deliveries,
    deliveries_sql,
    evaluation,
    evaluation_sql,
    experiments,
    experiments_sql,
    exploration,
    exploration_sql,
    feature_table,
    feature_table_sql,
    measures,
    measures_sql,
    monitoring,
    monitoring_sql,
)
from tests.support import assert_same_rows, collect_rows, sample_dir, run_duckdb_query

SQL_BY_JOB = {
    exploration.profile_raw_dataset: exploration_sql.RAW_DATASET_PROFILE,
    exploration.preview_activity: exploration_sql.ACTIVITY_PREVIEW,
    exploration.unknown_outcomes: exploration_sql.UNKNOWN_OUTCOMES,
    exploration.outcomes_by_category: exploration_sql.OUTCOMES_BY_CATEGORY,
    exploration.join_key_audit: exploration_sql.JOIN_KEY_AUDIT,
    exploration.feature_gaps_by_course: exploration_sql.MISSING_FEATURES_BY_COURSE,
    exploration.describe_features_by_label: exploration_sql.MEASURES_BY_LABEL,
    exploration.results_by_assessment: exploration_sql.RESULTS_BY_ASSESSMENT,
    exploration.activity_by_resource_type: exploration_sql.ACTIVITY_BY_RESOURCE_TYPE,
    measures.submission_details: measures_sql.SUBMISSION_DETAILS,
    measures.assessment_features: measures_sql.ASSESSMENT_FEATURES,
    measures.activity_features: measures_sql.ACTIVITY_FEATURES,
    measures.enrolment_features: measures_sql.ENROLMENT_FEATURES,
    measures.features_as_of_day: measures_sql.FEATURES_AS_OF_DAY,
    measures.weekly_activity_snapshots: measures_sql.WEEKLY_ACTIVITY_SNAPSHOTS,
    feature_table.build_feature_table: feature_table_sql.FEATURE_TABLE,
    feature_table.dataset_manifest: feature_table_sql.DATASET_MANIFEST,
    feature_table.validate_feature_export: feature_table_sql.FEATURE_EXPORT_COLUMNS,
    feature_table.feature_medians: feature_table_sql.FEATURE_MEDIANS,
    feature_table.category_vocabulary: feature_table_sql.CATEGORY_VOCABULARY,
    feature_table.transform_new_presentation: feature_table_sql.NEW_PRESENTATION_VECTORS,
    deliveries.merge_activity_batches: deliveries_sql.MERGED_ACTIVITY,
    deliveries.merge_active_days: deliveries_sql.ACTIVE_DAY_GROWTH,
    deliveries.refresh_enrolment_features: deliveries_sql.REFRESHED_ENROLMENTS,
    deliveries.upsert_metric_rollups: deliveries_sql.METRIC_ROLLUPS,
    evaluation.check_model_bundles: evaluation_sql.BUNDLE_READINESS,
    evaluation.score_enrolments: evaluation_sql.ENROLMENT_SCORES,
    evaluation.rank_model_bundles: evaluation_sql.BUNDLE_RANKING,
    evaluation.confusion_matrix_by_course: evaluation_sql.CONFUSION_MATRIX_BY_COURSE,
    evaluation.metrics_by_category: evaluation_sql.METRICS_BY_CATEGORY,
    evaluation.threshold_sweep: evaluation_sql.THRESHOLD_SWEEP,
    evaluation.at_risk_watchlist: evaluation_sql.AT_RISK_WATCHLIST,
    evaluation.served_prediction_quality: evaluation_sql.SERVED_PREDICTION_QUALITY,
    experiments.best_runs: experiments_sql.BEST_RUNS,
    experiments.compare_run_settings: experiments_sql.HYPERPARAMETER_COMPARISON,
    monitoring.export_service_metrics: monitoring_sql.SERVICE_METRICS,
    monitoring.request_counts_per_minute: monitoring_sql.REQUEST_COUNTS_PER_MINUTE,
    monitoring.prediction_mix: monitoring_sql.PREDICTION_MIX,
    monitoring.latency_histogram: monitoring_sql.LATENCY_HISTOGRAM,
    monitoring.latency_quantiles_from_buckets: monitoring_sql.LATENCY_QUANTILES_FROM_BUCKETS,
    monitoring.latest_metric_values: monitoring_sql.LATEST_VALUES,
    monitoring.dashboard_series: monitoring_sql.DASHBOARD_SERIES,
    monitoring.no_data_gaps: monitoring_sql.NO_DATA_GAPS,
    monitoring.counter_increase: monitoring_sql.COUNTER_INCREASE,
    monitoring.instance_availability: monitoring_sql.INSTANCE_AVAILABILITY,
    alerting.threshold_breaches: alerting_sql.THRESHOLD_BREACHES,
    alerting.evaluate_alert_rules: alerting_sql.ALERT_STATE_CHANGES,
    alerting.alert_episodes: alerting_sql.ALERT_EPISODES,
    alerting.requests_during_alerts: alerting_sql.REQUESTS_DURING_ALERTS,
}

MAIN_JOBS = [
    exploration.profile_raw_dataset,
    feature_table.build_feature_table,
    evaluation.score_enrolments,
    monitoring.export_service_metrics,
    alerting.evaluate_alert_rules,
]


@pytest.fixture(scope="module")
def results(request, spark, awkward_dir):
    """Run the selected jobs on the edge-case dataset and return their futures, keyed by job.

    The jobs run concurrently in one Spark session, as they might under a scheduler.
    """
    tests = [
        item for item in request.session.items if item.function is test_on_awkward_rows
    ]

    def run_job(job):
        return collect_rows(job(spark, awkward_dir))

    with ThreadPoolExecutor(4) as pool:
        jobs = [test.callspec.params["job"] for test in tests]
        return {job: pool.submit(run_job, job) for job in jobs}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_on_awkward_rows(results, awkward_dir, job):
    expected = run_duckdb_query(awkward_dir, SQL_BY_JOB[job])
    assert expected
    assert_same_rows(results[job].result(), expected)


@pytest.mark.parametrize("job", MAIN_JOBS, ids=lambda job: job.__name__)
def test_on_sample_tables(spark, job):
    data_dir = sample_dir("sf0.001")
    assert_same_rows(job(spark, data_dir), run_duckdb_query(data_dir, SQL_BY_JOB[job]))
