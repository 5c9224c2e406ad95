"""Command-line interface. Each job is a subcommand with arguments derived from its signature."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass, replace
from typing import Any

from cohortlens.plans import (
    alerting,
    chain,
    deliveries,
    deployment,
    evaluation,
    experiments,
    exploration,
    feature_table,
    ingestion,
    measures,
    monitoring,
    serving,
    training,
    tuning,
)
from cohortlens.session import build_session
from cohortlens.streaming import jobs as streams
from cohortlens.streaming.live import LiveJob
from cohortlens.streaming.serving import running_totals

JOBS = (
    ingestion.ingest_raw_exports,
    ingestion.raw_file_inventory,
    exploration.profile_raw_dataset,
    exploration.preview_export,
    exploration.preview_activity,
    exploration.unknown_outcomes,
    exploration.outcomes_by_category,
    exploration.join_key_audit,
    exploration.feature_gaps_by_course,
    exploration.describe_features_by_label,
    exploration.results_by_assessment,
    exploration.activity_by_resource_type,
    exploration.approx_describe_facts,
    exploration.approx_active_students,
    measures.submission_details,
    measures.assessment_features,
    measures.activity_features,
    measures.enrolment_features,
    measures.features_as_of_day,
    measures.weekly_activity_snapshots,
    feature_table.build_feature_table,
    feature_table.dataset_manifest,
    feature_table.validate_feature_export,
    feature_table.feature_medians,
    feature_table.approx_feature_medians,
    feature_table.category_vocabulary,
    feature_table.transform_new_presentation,
    deliveries.merge_activity_batches,
    deliveries.merge_active_days,
    deliveries.refresh_enrolment_features,
    deliveries.upsert_metric_rollups,
    training.stratified_split,
    training.standardize_features,
    training.train_model,
    training.train_classifier,
    training.early_stopping_history,
    training.continue_training_deployed,
    training.train_early_warning,
    training.score_early_warning,
    training.predict_new_presentation,
    tuning.tune_model,
    tuning.tune_classifier,
    experiments.best_runs,
    experiments.compare_run_settings,
    deployment.train_and_deploy,
    chain.raw_files_to_predictions,
    evaluation.check_model_bundles,
    evaluation.score_enrolments,
    evaluation.rank_model_bundles,
    evaluation.confusion_matrix_by_course,
    evaluation.metrics_by_category,
    evaluation.threshold_sweep,
    evaluation.at_risk_watchlist,
    evaluation.served_prediction_quality,
    evaluation.early_warning_quality_by_day,
    serving.build_request_payloads,
    serving.validate_requests,
    serving.score_requests,
    serving.align_request_features,
    serving.request_feature_coverage,
    serving.request_feature_drift,
    serving.shadow_score_requests,
    monitoring.export_service_metrics,
    monitoring.request_counts_per_minute,
    monitoring.prediction_mix,
    monitoring.latency_histogram,
    monitoring.latency_quantiles_from_buckets,
    monitoring.approx_latency_percentiles,
    monitoring.latest_metric_values,
    monitoring.dashboard_series,
    monitoring.no_data_gaps,
    monitoring.counter_increase,
    monitoring.instance_availability,
    alerting.threshold_breaches,
    alerting.evaluate_alert_rules,
    alerting.alert_episodes,
    alerting.requests_during_alerts,
    streams.serve_request_stream,
    running_totals,
    streams.stream_request_counts,
    streams.stream_latency_histogram,
    streams.stream_latest_values,
    streams.stream_alert_states,
    streams.stream_activity_features,
    streams.stream_assessment_features,
    streams.stream_risk_scores,
)


def _get_cli_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding the session and keyword-only (Python API) ones."""
    _, *parameters = inspect.signature(job).parameters.values()
    return [param for param in parameters if param.kind is not param.KEYWORD_ONLY]


def _add_argument(parser: argparse.ArgumentParser, name: str, default: Any) -> None:
    flag = f"--{name.replace('_', '-')}"
    if default is inspect.Parameter.empty:
        parser.add_argument(name)
    elif is_dataclass(default):
        for field, value in asdict(default).items():
            _add_argument(parser, field, value)
    elif default is None:
        parser.add_argument(flag)
    elif default is False:
        parser.add_argument(flag, action="store_true")
    elif isinstance(default, tuple):
        parser.add_argument(flag, nargs="+", type=type(default[0]), default=default)
    else:
        parser.add_argument(
            flag, type=type(default), default=default, help="default: %(default)s"
        )


def build_parser(jobs: Sequence[Callable] | None = None) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job. ``jobs`` defaults to ``JOBS``."""
    parser = argparse.ArgumentParser(
        prog="cohortlens", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs or JOBS:
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        for parameter in _get_cli_parameters(job):
            _add_argument(subparser, parameter.name, parameter.default)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result as new Parquet"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
    return parser


def _get_argument_value(parameter: inspect.Parameter, options: dict[str, Any]) -> Any:
    if is_dataclass(parameter.default):
        return replace(
            parameter.default, **{f: options[f] for f in asdict(parameter.default)}
        )
    return options[parameter.name]


def main(
    argv: Sequence[str] | None = None, jobs: Sequence[Callable] | None = None
) -> None:
    """Run one job, then preview its result or write it to Parquet if ``--save`` is set."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options["job"]
    spark = build_session(dict(conf.split("=", 1) for conf in options["conf"]))
    result = job(
        spark,
        *(
            _get_argument_value(parameter, options)
            for parameter in _get_cli_parameters(job)
        ),
    )
    if isinstance(result, LiveJob):
        result.query.awaitTermination()
        result = result.read()
    if options["save"]:
        result.write.parquet(options["save"])
    else:
        result.show(truncate=40)
