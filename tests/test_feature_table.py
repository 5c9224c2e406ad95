import csv
import json

import pytest
from pyspark.sql.functions import col, lit

from cohortlens import limits
from cohortlens.domain import NUMERIC_FEATURES
from cohortlens.functions.vectors import as_features
from cohortlens.operators.encoding import (
    FeatureEncoder,
    MedianImputer,
    Scaler,
    Vocabulary,
)
from cohortlens.operators.enrolments import UnknownOutcomesError, filter_labelled
from cohortlens.plans.exploration import unknown_outcomes
from cohortlens.plans.feature_table import (
    build_feature_table,
    check_feature_export,
    validate_feature_table,
    transform_new_presentation,
)
from cohortlens.plans.measures import activity_features, enrolment_features
from cohortlens.session import scoped_settings
from tests.support import assert_same_rows, make_df, collect_rows, write_tables

ART, BIO = ("ART", "2023A"), ("BIO", "2024A")


def make_student_row(course, student_id, final_result):
    return (
        *course,
        student_id,
        "F",
        "North",
        "School",
        "?",
        "16-29",
        "0",
        "60",
        "N",
        final_result,
    )


SMALL_SCHOOL_TABLES = {
    "student_info": [
        make_student_row(ART, 1, "Pass"),
        make_student_row(ART, 2, "Fail"),
        make_student_row(ART, 3, "Withdrawn"),
        make_student_row(BIO, 1, "Distinction"),
        make_student_row(("ZOO", "2023A"), 9, "Deferred"),
    ],
    "courses": [(*ART, "268")],
    "student_registration": [(*ART, 1, "-10"), (*ART, 2, "?"), (*ART, 3, "-31")],
    "assessments": [
        (10, *ART, "x", "20", "10"),
        (11, *ART, "x", "50", "30"),
        (12, *ART, "x"),
    ],
    "student_assessment": [
        (10, 1, "20", "0", "80", 1),
        (11, 1, "51", "1", "60", 1),
        (12, 1, "200", "?", "100", 1),
        (10, 2, "25", "0", "?", 1),
        (12, 2, "?", "0", "40", 1),
        (99, 3, "5", "0", "70", 1),
    ],
    "student_vle": [
        (*ART, student_id, 1, day, clicks, 1)
        for student_id, day, clicks in [
            (1, "-1", "2"),
            (1, "0", "3"),
            (1, "0", "4"),
            (1, "30", "5"),
            (1, "31", "6"),
            (1, "60", "7"),
            (1, "61", "?"),
            (2, "?", "9"),
        ]
    ],
}

# Hand-computed values for the four labelled enrolments, sorted by enrolment key.
EXPECTED_FEATURES = {
    "module_presentation_length": [268, 268, 268, 268],
    "date_registration": [-10, -20.5, -31, -20.5],
    "assessment_submitted_count": [3, 2, 2.5, 2.5],
    "assessment_mean_score": [80, 40, 60, 60],
    "assessment_min_score": [60, 40, 50, 50],
    "assessment_max_score": [100, 40, 70, 70],
    "assessment_late_count": [1, 1, 1, 1],
    "assessment_banked_count": [1, 0, 0.5, 0.5],
    "assessment_weighted_score": [65, 65, 65, 65],
    "vle_total_clicks": [27, 9, 18, 18],
    "vle_interaction_count": [7, 1, 4, 4],
    "vle_first_click_day": [-1, -1, -1, -1],
    "vle_last_click_day": [61, 61, 61, 61],
    "vle_clicks_before_start": [2, 0, 1, 1],
    "vle_clicks_first_30_days": [12, 0, 6, 6],
    "vle_clicks_first_60_days": [25, 0, 12.5, 12.5],
    "vle_active_days": [6, 0, 3, 3],
    "vle_avg_clicks_per_active_day": [4.5, 0, 2.25, 2.25],
    "indicators": [[1, 0, 1, 0, 1, 1, 1, 1, 1, 1]] * 3
    + [[0, 1, 0, 1, 1, 1, 1, 1, 1, 1]],
    "target": [1, 0, 0, 1],
}


@pytest.fixture(scope="module")
def school_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("school"), **SMALL_SCHOOL_TABLES)


@pytest.fixture(scope="module")
def built(spark, awkward_dir, school_dir, tmp_path_factory):
    """Build the small-school feature table, overwriting the output of a larger dataset."""
    output_dir = tmp_path_factory.mktemp("built")
    build_feature_table(spark, awkward_dir, str(output_dir))
    rows = collect_rows(build_feature_table(spark, school_dir, str(output_dir)))
    return output_dir, sorted(
        rows, key=lambda row: (row["code_module"], row["id_student"])
    )


def test_features_match_hand_computed_values(built):
    _, rows = built
    assert {
        name: [row[name] for row in rows] for name in EXPECTED_FEATURES
    } == EXPECTED_FEATURES


def test_csv_export_matches_manifest(built):
    output_dir, _ = built
    manifest = json.loads((output_dir / "manifest.json").read_text())
    csv_texts = [path.read_text() for path in output_dir.glob("features.csv/*.csv")]
    parts = [list(csv.reader(text.splitlines())) for text in csv_texts]
    assert {tuple(part[0]) for part in parts} == {
        (*manifest["feature_columns"], "target_label", "target")
    }
    assert sum(len(part) - 1 for part in parts) == manifest["rows"] == 4
    assert manifest["feature_columns"][:22] == [
        *NUMERIC_FEATURES,
        "code_module_ART",
        "code_module_BIO",
    ]
    assert "imd_band_Unknown" in manifest["feature_columns"]
    assert manifest["target_distribution"] == {"At_Risk": 2, "Good": 2}


def test_unknown_outcomes_are_quarantined(spark, built):
    output_dir, _ = built
    (row,) = spark.read.parquet(str(output_dir / "quarantine")).collect()
    assert (row.id_student, row.final_result) == (9, "Deferred")


def test_reloaded_encoder_reproduces_encoded_rows(spark, school_dir, built):
    output_dir, rows = built
    enrolments_df = filter_labelled(enrolment_features(spark, school_dir))
    encoded_df = FeatureEncoder.load(spark, str(output_dir)).encode(enrolments_df)
    assert_same_rows(encoded_df.select(*rows[0]), rows)


def test_strict_mode_fails_before_any_write(spark, awkward_dir, tmp_path):
    with pytest.raises(ValueError, match=r"\['\?', 'Fail ', 'pass'\]"):
        build_feature_table(spark, awkward_dir, str(tmp_path), strict=True)
    assert not list(tmp_path.iterdir())


def test_strict_mode_error_exposes_all_unknown_outcomes(spark, tmp_path):
    outcomes = [f"outcome {i:03d}" for i in range(150)]
    students = [
        make_student_row(ART, student_id, outcome)
        for student_id, outcome in enumerate(outcomes[::-1])
    ]
    with pytest.raises(UnknownOutcomesError, match="150 outcomes") as exc_info:
        unknown_outcomes(
            spark, write_tables(tmp_path, student_info=students), strict=True
        )
    assert [row.final_result for row in exc_info.value.outcomes.collect()] == outcomes


def test_strict_mode_accepts_known_outcomes(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, student_info=SMALL_SCHOOL_TABLES["student_info"][:4]
    )
    assert unknown_outcomes(spark, data_dir, strict=True).count() == 0


def test_export_check_detects_missing_values_and_row_count_mismatch(spark, tmp_path):
    (tmp_path / "features.csv").write_text("x,target\n,1\n?,0\n3,1\n")
    (tmp_path / "manifest.json").write_text('{"rows": 4, "feature_columns": ["x"]}')
    _, report = check_feature_export(spark, str(tmp_path))
    assert report == {
        "rows": 3,
        "columns": 2,
        "missing_cells": 2,
        "has_targets": False,
        "matches_manifest": False,
    }


def test_validation_rejects_corrupt_feature_table(spark, built, tmp_path):
    output_dir, _ = built
    validate_feature_table(spark, str(output_dir))
    (tmp_path / "manifest.json").write_text((output_dir / "manifest.json").read_text())
    truncated_df = spark.read.parquet(str(output_dir / "features.parquet")).limit(3)
    corrupt_df = truncated_df.drop("features").select(
        "*", as_features(lit([1.0, None]), ["a", "b"])
    )
    corrupt_df.write.parquet(str(tmp_path / "features.parquet"))
    with pytest.raises(ValueError, match="gaps and other features .* and other rows"):
        validate_feature_table(spark, str(tmp_path))


def test_new_presentation_without_history_returns_no_rows(spark, tmp_path):
    tables = {
        **SMALL_SCHOOL_TABLES,
        "student_info": SMALL_SCHOOL_TABLES["student_info"][:3],
    }
    assert (
        transform_new_presentation(spark, write_tables(tmp_path, **tables)).count() == 0
    )


def test_active_days_counts_distinct_values_of_any_magnitude(spark, tmp_path):
    days = [
        "0",
        "-0",
        "63",
        "64",
        "-1",
        "-64",
        "-65",
        "0.5",
        "64.5",
        "-1e-20",
        "-2e-20",
        "1e300",
        "9223372036854775807",
        "-9223372036854775808",
        "64.0",
    ]
    clicks = [(*ART, 1, 1, day, "1", 1) for day in days]
    (row,) = activity_features(
        spark, write_tables(tmp_path, student_vle=clicks)
    ).collect()
    assert row.vle_active_days == len(set(map(float, days)))


def test_imputer_fills_all_null_column_with_zero(spark):
    df = make_df(spark, [(1, None), (2, None), (None, None)], "a long, b double")
    imputer = MedianImputer.fit(df, ["a", "b"])
    assert sorted(map(tuple, imputer.fill(df).collect())) == [(1, 0), (1.5, 0), (2, 0)]


def test_vocabulary_sorts_by_code_point_and_encodes_unseen_levels_as_zeros(spark):
    levels = ["B", "a", "a ", "é", "￮", "😀"]
    vocabulary = Vocabulary.fit(
        make_df(spark, [(x,) for x in levels[::-1]], "c string"), ["c"]
    )
    assert vocabulary.levels == {"c": levels}
    new_df = make_df(spark, [("a ",), ("new",)], "c string").orderBy("c")
    encoded = new_df.select(
        vocabulary.indicators(), vocabulary.unseen_count()
    ).collect()
    assert list(map(tuple, encoded)) == [([0, 0, 1, 0, 0, 0], 0), ([0] * 6, 1)]


def test_vocabulary_rejects_high_cardinality_column_unless_limit_is_increased(spark):
    df = spark.range(4).selectExpr("string(id) AS c")
    expected_error = "at most 3 category levels; raise spark.cohortlens.maxLevels"
    low_limit_conf = {limits.LEVEL_LIMIT.setting: "3"}
    with scoped_settings(spark, low_limit_conf), pytest.raises(
        ValueError, match=expected_error
    ):
        Vocabulary.fit(df, ["c"])
    with scoped_settings(spark, {limits.LEVEL_LIMIT.setting: "4"}):
        assert len(Vocabulary.fit(df, ["c"]).feature_names) == 4


def test_scaler_uses_population_stddev_and_unit_scale_for_constant_features(spark):
    def make_features_df(*rows):
        arrays_df = make_df(spark, [(row,) for row in rows], "x array<double>")
        return arrays_df.select(as_features(col("x"), ["varying", "constant"]))

    scaler = Scaler.fit(make_features_df(*[[1.0, 0.1], [3.0, 0.1]] * 3))
    assert (scaler.mean, scaler.scale) == ([2.0, 0.1], [pytest.approx(1.0), 1.0])
    assert make_features_df([3.0, 2.1]).select(scaler.scaled()).first()[
        0
    ] == pytest.approx([1, 2])
