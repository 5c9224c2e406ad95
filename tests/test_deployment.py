"""Tests for publishing and reloading models, and for scoring with saved early-warning models."""

import math
from collections import Counter
from operator import itemgetter

import pytest

from cohortlens.domain import (
    CATEGORICAL_COLUMNS,
    CLICK_FEATURES,
    ENROLMENT_KEY,
    NUMERIC_FEATURES,
    SUBMISSION_FEATURES,
)
from cohortlens.model import deployment
from cohortlens.model.bundle import Bundle, read_bundles
from cohortlens.model.deployment import DeployedBundleCache, publish_bundle
from cohortlens.plans import evaluation, measures
from cohortlens.plans.deployment import train_and_deploy
from tests import plain_scoring as plain
from tests.awkward_data import (
    FEATURES,
    generate_edge_case_tables,
    make_bundle_row,
    make_early_warning_row,
)
from tests.support import assert_same_rows, ts_at, collect_rows, write_tables


def read_bundle_versions(spark, path: str) -> list[int]:
    return sorted(row.model_version for row in read_bundles(spark, path).collect())


def test_publish_is_idempotent_and_atomic(spark, tmp_path, monkeypatch):
    table_path = str(tmp_path / "published.parquet")
    empty_dir = write_tables(tmp_path, model_bundles=[])
    empty_df = read_bundles(spark, f"{empty_dir}/model_bundles.parquet")
    first, second = (
        Bundle.from_pieces(make_bundle_row(seed, FEATURES)) for seed in (20, 30)
    )
    assert [publish_bundle(first, empty_df, table_path) for _ in range(2)] == [1, 1]

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(deployment.files, "rename", raise_interrupted)
        publish_bundle(second, empty_df, table_path)
    assert read_bundle_versions(spark, table_path) == [1]
    assert [
        publish_bundle(bundle, empty_df, table_path) for bundle in (second, first)
    ] == [2, 1]
    assert read_bundle_versions(spark, table_path) == [1, 2]


def test_cache_keeps_previous_bundle_during_partial_overwrite(spark, tmp_path):
    bundle_cache = DeployedBundleCache(spark, str(tmp_path / "live"))
    assert bundle_cache() is None
    Bundle.from_pieces(make_bundle_row(1, FEATURES)).save(spark, str(tmp_path / "live"))
    assert bundle_cache().version == 1
    deployment.files.write_json(
        spark, str(tmp_path / "live/scaler.json"), {"digest": "next"}
    )
    assert bundle_cache().version == 1
    Bundle.from_pieces(make_bundle_row(2, FEATURES)).save(spark, str(tmp_path / "live"))
    assert bundle_cache().version == 2


def reference_early_warnings(spark, data_dir: str, model: dict) -> list[dict]:
    fill_values = {entry["measure"]: entry["fill_value"] for entry in model["medians"]}
    enrolments_df = measures.enrolment_features(spark, data_dir)
    static_features_df = enrolments_df.drop(*SUBMISSION_FEATURES, *CLICK_FEATURES)
    as_of_features_df = measures.features_as_of_day(
        spark, data_dir, (model["cutoff_day"],)
    )
    expected = []
    for row in collect_rows(static_features_df.join(as_of_features_df, ENROLMENT_KEY)):
        one_hot_features = {
            f"{category}_{row[category]}": 1.0 for category in CATEGORICAL_COLUMNS
        }
        non_null_features = {
            name: row[name] for name in NUMERIC_FEATURES if row[name] is not None
        }
        prob_good = plain.predict_probability(
            fill_values | non_null_features | one_hot_features, model
        )
        expected.append(
            {
                **{name: row[name] for name in ENROLMENT_KEY},
                "model_version": model["model_version"],
                "cutoff_day": model["cutoff_day"],
                "filled_count": len(NUMERIC_FEATURES) - len(non_null_features),
                "unseen_count": len(one_hot_features.keys() - model["feature_columns"]),
                "probability_good": prob_good,
                "prediction": plain.probability_to_label(prob_good),
            }
        )
    return expected


def test_each_complete_early_warning_model_is_evaluated_at_its_cutoff_day(
    spark, awkward_dir, tmp_path
):
    models = [
        make_early_warning_row(1, 45),
        make_early_warning_row(2, 10),
        make_early_warning_row(9, 45),
    ]
    incomplete_models = generate_edge_case_tables()["early_warning_bundles"][2:]
    bundles_dir = write_tables(
        tmp_path, early_warning_bundles=models + incomplete_models
    )
    get_key = itemgetter(*ENROLMENT_KEY)
    enrolments_df = measures.enrolment_features(spark, awkward_dir)
    true_labels = {
        get_key(row): row["target_label"] for row in collect_rows(enrolments_df)
    }
    expected = []
    for model in models:
        predictions = reference_early_warnings(spark, awkward_dir, model)
        confusion_matrix = Counter(
            (true_labels[get_key(row)], row["prediction"]) for row in predictions
        )
        tp = confusion_matrix["At_Risk", "At_Risk"]
        fn = confusion_matrix["At_Risk", "Good"]
        fp = confusion_matrix["Good", "At_Risk"]
        tn = confusion_matrix["Good", "Good"]
        total = tp + fn + fp + tn
        expected.append(
            {
                "model_version": model["model_version"],
                "cutoff_day": model["cutoff_day"],
                "true_good": tn,
                "false_good": fn,
                "true_at_risk": tp,
                "false_at_risk": fp,
                "enrolments": total,
                "at_risk_share": (tp + fn) / total,
                "accuracy": (tp + tn) / total,
                "precision": tp / max(tp + fp, 1),
                "recall": tp / (tp + fn),
                "f1_score": 2 * tp / (2 * tp + fn + fp),
            }
        )
    table_path = f"{bundles_dir}/early_warning_bundles.parquet"
    assert_same_rows(
        evaluation.early_warning_quality_by_day(spark, awkward_dir, table_path),
        expected,
    )
