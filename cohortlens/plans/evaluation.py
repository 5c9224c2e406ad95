"""Jobs that validate saved models, score enrolments and evaluate model performance.

``bundle_location`` is the path to a bundles table or a saved bundle directory. It defaults to the
bundles table in ``data_dir``.
"""

from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col

from cohortlens.domain import AT_RISK, COURSE_KEY, ENROLMENT_KEY
from cohortlens.functions.literals import create_literal_df
from cohortlens.functions.numbers import safe_ratio
from cohortlens.model.bundle import (
    Bundle,
    resolve_bundles_path,
    export_bundles,
    load_deployed_bundle,
    inspect_bundles,
    read_bundles,
    iter_bundle_batches,
)
from cohortlens.model.early_warning import EarlyWarningModel
from cohortlens.model.runs import RUN_SCHEMA, evaluate, new_run, record_runs
from cohortlens.model.scoring import score
from cohortlens.operators.enrolments import (
    CourseData,
    build_enrolment_features,
    filter_labelled,
    with_labels,
)
from cohortlens.operators.evaluation import (
    CELLS,
    METRICS,
    cell_total,
    confusion_counts,
    confusion_matrix,
    flag_best,
    most_at_risk,
    sweep_thresholds,
    with_metrics,
)
from cohortlens.operators.profiling import unpivot_categories
from cohortlens.operators.traffic import get_latest_served_predictions
from cohortlens.plans.feature_table import compute_feature_rows
from cohortlens.sources.tables import read_table
from cohortlens.sources.workspace import materialize, new_scratch_path, publish

WATCHLIST_SIZE = 15


def check_model_bundles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bundle_location: str | None = None,
) -> DataFrame:
    """Export each bundle to its own directory, reload it and report whether it is servable."""
    output_dir = output_dir or new_scratch_path(spark, "bundles")
    stored_bundles = read_bundles(
        spark, resolve_bundles_path(data_dir, bundle_location)
    )
    bundles = inspect_bundles(export_bundles(stored_bundles, f"{output_dir}/bundles"))
    deployed_version = bundles.filter("is_ready").agg(F.max("model_version")).scalar()
    return bundles.select(
        "model_version",
        "is_ready",
        col("model_version").eqNullSafe(deployed_version).alias("is_deployed"),
        "missing_pieces",
        array_size("feature_columns").alias("feature_count"),
        "feature_columns",
        "parameter_count",
    )


def _score_with_bundle(features_df: DataFrame, bundle: Bundle | None) -> DataFrame:
    return score(features_df if bundle else features_df.limit(0), bundle)


def _load_scored_enrolments(
    spark: SparkSession, data_dir: str, location: str | None
) -> DataFrame:
    """Return the feature table scored by the deployed model; empty if no model is deployed."""
    bundle = load_deployed_bundle(spark, resolve_bundles_path(data_dir, location))
    return _score_with_bundle(compute_feature_rows(spark, data_dir), bundle)


def write_predictions(
    features_df: DataFrame, bundle: Bundle | None, output_dir: str
) -> DataFrame:
    """Score feature rows and write the ``predictions`` table, which is empty without a bundle."""
    predictions = _score_with_bundle(features_df, bundle).select(
        *ENROLMENT_KEY,
        "target_label",
        "model_version",
        "probability_good",
        "prediction",
    )
    return publish(predictions, f"{output_dir}/predictions")


def score_enrolments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bundle_location: str | None = None,
) -> DataFrame:
    """Score the full feature table with the deployed model and write the predictions."""
    bundle = load_deployed_bundle(
        spark, resolve_bundles_path(data_dir, bundle_location)
    )
    output_dir = output_dir or new_scratch_path(spark, "scores")
    return write_predictions(compute_feature_rows(spark, data_dir), bundle, output_dir)


def rank_model_bundles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    experiment: str = "bundle-ranking",
    bundle_location: str | None = None,
) -> DataFrame:
    """Evaluate every complete bundle on the current data, record the runs and flag the best."""
    runs_path = f"{output_dir or new_scratch_path(spark, 'ranking')}/runs"
    features_df = compute_feature_rows(spark, data_dir)
    runs = [
        new_run(f"version-{result['model_version']}")
        | result
        | {"params": {"data_path": data_dir}}
        for bundles in iter_bundle_batches(
            read_bundles(spark, resolve_bundles_path(data_dir, bundle_location))
        )
        for result in evaluate(features_df, bundles)
    ]
    record_runs(spark, runs_path, experiment, runs)
    results = create_literal_df(spark, runs, RUN_SCHEMA).select(
        "model_version", *CELLS, "metrics.*"
    )
    return flag_best(results, tie_break="model_version")


def confusion_matrix_by_course(
    spark: SparkSession, data_dir: str, bundle_location: str | None = None
) -> DataFrame:
    """Compute the deployed model's confusion matrix for each course."""
    scored_df = _load_scored_enrolments(spark, data_dir, bundle_location)
    return confusion_matrix(confusion_counts(scored_df, COURSE_KEY), COURSE_KEY)


def metrics_by_category(
    spark: SparkSession, data_dir: str, bundle_location: str | None = None
) -> DataFrame:
    """Evaluate the deployed model per category level, to find groups where it underperforms."""
    scored_df = _load_scored_enrolments(spark, data_dir, bundle_location)
    unpivoted_df = unpivot_categories(scored_df, ["target_label", "prediction"])
    return with_metrics(confusion_counts(unpivoted_df, ["category", "level"])).select(
        "category",
        "level",
        cell_total().alias("enrolments"),
        cell_total(predicted=AT_RISK).alias("predicted_at_risk"),
        col("false_good").alias("missed_at_risk"),
        *METRICS,
    )


def threshold_sweep(
    spark: SparkSession, data_dir: str, bundle_location: str | None = None
) -> DataFrame:
    """Evaluate the deployed model at 99 thresholds, to help choose how many students to flag."""
    counts = sweep_thresholds(_load_scored_enrolments(spark, data_dir, bundle_location))
    return flag_best(with_metrics(counts), tie_break="threshold_percent")


def at_risk_watchlist(
    spark: SparkSession,
    data_dir: str,
    per_course: int = WATCHLIST_SIZE,
    bundle_location: str | None = None,
) -> DataFrame:
    """List the highest-risk students in each course according to the deployed model."""
    scored_df = _load_scored_enrolments(spark, data_dir, bundle_location)
    predictions = materialize(
        scored_df.select(*ENROLMENT_KEY, "probability_good", "prediction")
    )
    return most_at_risk(predictions, per_course)


def served_prediction_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the latest served predictions against actual outcomes for each course."""
    predictions = get_latest_served_predictions(
        read_table(spark, data_dir, "request_log")
    )
    outcomes = filter_labelled(with_labels(read_table(spark, data_dir, "student_info")))
    counts = confusion_counts(predictions.join(outcomes, ENROLMENT_KEY), COURSE_KEY)
    return with_metrics(counts).select(
        *COURSE_KEY, cell_total().alias("enrolments"), *CELLS, *METRICS
    )


def early_warning_quality_by_day(
    spark: SparkSession, data_dir: str, model_location: str | None = None
) -> DataFrame:
    """Evaluate each complete early-warning model at its cutoff day, to see how soon it is reliable.

    At_Risk is the positive class: ``precision`` is the share of warnings that were correct, and
    ``recall`` the share of at-risk students who were flagged. ``at_risk_share`` is the baseline
    precision of flagging everyone. Unlabelled enrolments are excluded, and a zero denominator
    yields 0. The fact tables are scanned once per distinct cutoff day.
    """
    location = model_location or f"{data_dir}/early_warning_bundles.parquet"
    data = CourseData.read(spark, data_dir)
    models = EarlyWarningModel.find_all(spark, location)
    results = []
    for cutoff_day, cutoff_models in groupby(models, lambda model: model.cutoff_day):
        enrolments = materialize(
            filter_labelled(build_enrolment_features(data.known_by(cutoff_day)))
        )
        for model in cutoff_models:
            scored_df = score(model.encoder.encode(enrolments), model.bundle)
            cell_counts = confusion_counts(scored_df).first().asDict()
            results.append(
                {
                    "model_version": model.bundle.version,
                    "cutoff_day": cutoff_day,
                    **cell_counts,
                }
            )
    schema_fields = [
        "model_version bigint",
        "cutoff_day int",
        *(f"{cell} bigint" for cell in CELLS),
    ]
    counts = create_literal_df(spark, results, ", ".join(schema_fields)).withColumns(
        {
            "enrolments": cell_total(),
            "at_risk_share": safe_ratio(cell_total(actual=AT_RISK), cell_total()),
        }
    )
    return with_metrics(counts, positive=AT_RISK)
