"""Grid search over the classifier's hyperparameters."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from cohortlens.model.bundle import Bundle
from cohortlens.model.runs import (
    evaluate,
    new_run,
    read_runs,
    record_runs,
    training_record,
)
from cohortlens.model.training import Settings, train_side_by_side, training_id
from cohortlens.operators.evaluation import CELLS, cell_total, flag_best
from cohortlens.plans.feature_table import build_feature_table
from cohortlens.plans.training import scaled_shards, split_three_ways
from cohortlens.sources.feature_files import KEYED_TABLE, read_training_frame
from cohortlens.sources.workspace import new_scratch_path

# Candidate values for each hyperparameter; the last one varies fastest.
SEARCH_GRID = {
    "learning_rate": (0.001, 0.0005),
    "hidden_units": (64, 128),
    "dropout": (0.2, 0.3),
}
TUNING_SETTINGS = Settings(epochs=20)


def expand_grid(base: Settings, grid: Mapping[str, Sequence]) -> list[Settings]:
    """Return the settings for each hyperparameter combination in the grid."""
    return [
        replace(base, **dict(zip(grid, values))) for values in product(*grid.values())
    ]


def _format_run_name(settings: Settings) -> str:
    return f"tuning-lr{settings.learning_rate}-hu{settings.hidden_units}-do{settings.dropout}"


def tune_model(
    spark: SparkSession,
    data_path: str,
    output_dir: str,
    settings: Settings = TUNING_SETTINGS,
    experiment: str = "at-risk-tuning",
    *,
    grid: Mapping[str, Sequence] = SEARCH_GRID,
) -> DataFrame:
    """Train every trial in the grid on the same split of a feature table and flag the best by F1.

    All trials share each pass over the data. As soon as a trial finishes, its bundle is saved
    under ``trials`` and its run is recorded. A rerun skips trials already recorded for the same
    training data and resumes the rest. The best trial's bundle is copied to ``bundle``.
    """
    runs_path = f"{output_dir}/runs"
    base_run = new_run(experiment)
    frame = split_three_ways(read_training_frame(spark, data_path), settings)
    trial_numbers = {
        trial: number for number, trial in enumerate(expand_grid(settings, grid), 1)
    }
    with scaled_shards(frame, settings) as (scaler, shards):
        # Trials share a start time, so the run id encodes the trial number as a tie-breaker.
        run_ids = {
            trial: number << 48 | int(training_id(shards, trial)[:12], 16)
            for trial, number in trial_numbers.items()
        }
        run_filter = (col("experiment") == experiment) & col("run_id").isin(
            *run_ids.values()
        )
        recorded_ids = {
            row.run_id
            for row in read_runs(spark, runs_path).filter(run_filter).collect()
        }
        pending_trials = [
            trial for trial in trial_numbers if run_ids[trial] not in recorded_ids
        ]
        for finished in train_side_by_side(
            shards, pending_trials, f"{output_dir}/training_state"
        ):
            bundles = [
                Bundle(p.best_network, scaler, trial_numbers[p.settings])
                for p in finished
            ]
            runs = evaluate(frame.rows.filter("split = 'test'"), bundles)
            for progress, bundle, run in zip(finished, bundles, runs, strict=True):
                trial = progress.settings
                bundle.save(spark, f"{output_dir}/trials/{run_ids[trial]}")
                run |= base_run | training_record(progress, data_path)
                run.update(
                    run_id=run_ids[trial],
                    run_name=_format_run_name(trial),
                    trial=trial_numbers[trial],
                )
            record_runs(spark, runs_path, experiment, runs)

    report = _build_trial_report(read_runs(spark, runs_path).filter(run_filter))
    best_run_id = report.filter("is_best").first().run_id
    Bundle.load(spark, f"{output_dir}/trials/{best_run_id}").save(
        spark, f"{output_dir}/bundle"
    )
    return report.drop("run_id")


def _build_trial_report(runs: DataFrame) -> DataFrame:
    trials = runs.select(
        "run_id",
        "trial",
        "run_name",
        "params.learning_rate",
        "params.hidden_units",
        "params.dropout",
        cell_total().alias("test_rows"),
        size("history").alias("epochs_run"),
        *CELLS,
        "metrics.*",
    )
    return flag_best(trials, tie_break="trial")


def tune_classifier(
    spark: SparkSession,
    raw_dir: str,
    output_dir: str | None = None,
    settings: Settings = TUNING_SETTINGS,
) -> DataFrame:
    """Build the feature table from the raw exports, then run the grid search on it."""
    output_dir = output_dir or new_scratch_path(spark, "tuning")
    build_feature_table(spark, raw_dir, f"{output_dir}/feature_table")
    return tune_model(
        spark, f"{output_dir}/feature_table/{KEYED_TABLE}", output_dir, settings
    )
