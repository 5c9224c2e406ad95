"""Build the feature table (one imputed numeric row per labelled enrolment) and its fitted state."""

import logging
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    array_sort,
    col,
    concat_ws,
    count,
    count_if,
    element_at,
    lit,
    map_keys,
)

from cohortlens.domain import AT_RISK, ENROLMENT_KEY, GOOD, NUMERIC_FEATURES
from cohortlens.functions.literals import double_array_literal, string_array_literal
from cohortlens.functions.numbers import is_finite
from cohortlens.functions.vectors import feature_names
from cohortlens.operators.encoding import (
    FeatureEncoder,
    MedianImputer,
    Scaler,
    Vocabulary,
    count_levels,
    estimate_medians,
)
from cohortlens.operators.enrolments import (
    CourseData,
    build_enrolment_features,
    filter_labelled,
    require_known_outcomes,
    split_by_latest_presentation,
    filter_unlabelled,
    with_labels,
)
from cohortlens.operators.profiling import count_non_null, profile_cells
from cohortlens.operators.splitting import class_sizes
from cohortlens.session import run_concurrently
from cohortlens.sources import files
from cohortlens.sources.csv_files import read_csv_as_arrays
from cohortlens.sources.feature_files import (
    KEYED_TABLE,
    MANIFEST,
    TARGET_COLUMNS,
    WIDE_TABLE,
    read_manifest,
    read_training_frame,
    write_keyed_table,
    write_manifest,
    write_wide_table,
)
from cohortlens.sources.tables import read_table
from cohortlens.sources.workspace import materialize, new_scratch_path, publish

logger = logging.getLogger(__name__)


def _materialize_labelled_enrolments(data: CourseData) -> DataFrame:
    """Materialize labelled enrolments so fitting and encoding share one scan of the fact tables."""
    return materialize(filter_labelled(build_enrolment_features(data)))


def compute_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table (keys, categories and a ``features`` vector) without writing it."""
    enrolments = _materialize_labelled_enrolments(CourseData.read(spark, data_dir))
    return FeatureEncoder.fit(enrolments).encode(enrolments)


def build_feature_table(
    spark: SparkSession,
    raw_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build the feature table from six exports and write it with its manifest and fitted state.

    Numeric nulls are imputed with the median, and categorical columns are one-hot encoded.
    Enrolments with an unknown outcome go to ``quarantine``; in strict mode they fail the job
    before anything is written.
    """
    data = CourseData.read(spark, raw_dir)
    if strict:
        require_known_outcomes(data.student_info)
    enrolments = _materialize_labelled_enrolments(data)
    encoder = FeatureEncoder.fit(enrolments)
    encoded = encoder.encode(enrolments)

    output_dir = output_dir or new_scratch_path(spark, "feature-table")
    class_counts, *_ = run_concurrently(
        spark,
        partial(class_sizes, enrolments),
        partial(write_wide_table, encoded, f"{output_dir}/{WIDE_TABLE}"),
        partial(write_keyed_table, encoded, f"{output_dir}/{KEYED_TABLE}"),
        partial(
            publish, filter_unlabelled(data.student_info), f"{output_dir}/quarantine"
        ),
        partial(encoder.save, spark, output_dir),
    )
    write_manifest(
        spark, f"{output_dir}/{MANIFEST}", raw_dir, feature_names(encoded), class_counts
    )
    return encoded.select(
        *ENROLMENT_KEY, *NUMERIC_FEATURES, "indicators", *TARGET_COLUMNS
    )


def dataset_manifest(
    spark: SparkSession, raw_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the feature table and return its manifest as read back from disk."""
    output_dir = output_dir or new_scratch_path(spark, "feature-table")
    build_feature_table(spark, raw_dir, output_dir)
    label_to_id = col("label_to_id")
    labels = array_sort(
        map_keys(label_to_id), lambda a, b: label_to_id[a] - label_to_id[b]
    )
    return read_manifest(spark, f"{output_dir}/{MANIFEST}").select(
        col("rows").alias("row_count"),
        col("columns").alias("column_count"),
        "feature_count",
        "target_column",
        "target_label_column",
        labels.alias("class_labels"),
        col("target_distribution")[AT_RISK].alias("at_risk_count"),
        col("target_distribution")[GOOD].alias("good_count"),
        "feature_columns",
    )


def check_feature_export(
    spark: SparkSession, table_dir: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Profile an exported CSV feature table and compare it with its manifest.

    Returns the per-column profile and the validation report, which is also saved next to the table.
    """
    header, cells = read_csv_as_arrays(spark, f"{table_dir}/{WIDE_TABLE}")
    profile = materialize(profile_cells(cells, header))
    row_count, missing_cells = profile.agg(
        F.max("row_count"), F.sum("missing_count")
    ).first()
    manifest = files.read_json(spark, f"{table_dir}/{MANIFEST}")
    expected_header = [*manifest["feature_columns"], *TARGET_COLUMNS]
    report = {
        "rows": row_count,
        "columns": len(header),
        "missing_cells": missing_cells,
        "has_targets": all(name in header for name in TARGET_COLUMNS),
        "matches_manifest": (row_count, header) == (manifest["rows"], expected_header),
    }
    files.write_json(spark, f"{table_dir}/validation.json", report)
    logger.info("Checked the feature table in %s: %s", table_dir, report)
    return profile, report


def validate_feature_table(spark: SparkSession, table_dir: str) -> None:
    """Raise if the keyed feature table has missing values or does not match its manifest."""
    manifest = files.read_json(spark, f"{table_dir}/{MANIFEST}")
    frame = read_training_frame(spark, f"{table_dir}/{KEYED_TABLE}")
    finite_count = array_size(F.filter("features", is_finite))
    incomplete_count, row_count, *class_counts = frame.rows.agg(
        count_if(~finite_count.eqNullSafe(manifest["feature_count"])),
        count("*"),
        *(
            count_if(col("target_label") == label)
            for label in manifest["target_distribution"]
        ),
    ).first()
    violations = {
        "gaps": incomplete_count > 0,
        "other features than its manifest": frame.feature_names
        != manifest["feature_columns"],
        "other rows than its manifest": (
            [row_count, *class_counts]
            != [manifest["rows"], *manifest["target_distribution"].values()]
        ),
    }
    if any(violations.values()):
        details = " and ".join(
            message for message, failed in violations.items() if failed
        )
        raise ValueError(f"The feature table in {table_dir} has {details}")


def validate_feature_export(
    spark: SparkSession, raw_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the feature table, read its CSV export back and profile each column."""
    output_dir = output_dir or new_scratch_path(spark, "feature-table")
    build_feature_table(spark, raw_dir, output_dir)
    profile, _ = check_feature_export(spark, output_dir)
    return profile


def _build_median_report(enrolments: DataFrame, imputer: MedianImputer) -> DataFrame:
    return count_non_null(enrolments, NUMERIC_FEATURES).select(
        col("column_name").alias("measure"),
        "position",
        "present_count",
        col("missing_count").alias("null_count"),
        element_at(
            double_array_literal(imputer.fill_values.values()), col("position")
        ).alias("fill_value"),
    )


def feature_medians(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the exact medians used for imputation, and count nulls per numeric feature."""
    enrolments = _materialize_labelled_enrolments(CourseData.read(spark, data_dir))
    imputer = MedianImputer.fit(enrolments)
    imputer.save(spark, output_dir or new_scratch_path(spark, "medians"))
    return _build_median_report(enrolments, imputer)


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the medians from sketches in a single pass, without persisting anything."""
    enrolments = filter_labelled(
        build_enrolment_features(CourseData.read(spark, data_dir))
    )
    return estimate_medians(enrolments)


def category_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the categorical vocabulary, and list each level with its one-hot position."""
    students = filter_labelled(with_labels(read_table(spark, data_dir, "student_info")))
    vocabulary = Vocabulary.fit(students)
    vocabulary.save(spark, output_dir or new_scratch_path(spark, "vocabulary"))
    name = concat_ws("_", "category", "level")
    position = array_position(
        string_array_literal(vocabulary.feature_names), name
    ).cast("int")
    return count_levels(students).select(
        "category",
        "level",
        name.alias("feature_name"),
        position.alias("position"),
        "enrolments",
    )


def transform_new_presentation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Preprocess the latest presentation for scoring, fitting on earlier presentations only."""
    output_dir = output_dir or new_scratch_path(spark, "preparation")
    enrolments = materialize(build_enrolment_features(CourseData.read(spark, data_dir)))
    history, latest = split_by_latest_presentation(enrolments)
    encoder = FeatureEncoder.fit(history)
    encoder.save(spark, output_dir)
    Scaler.fit(encoder.encode(history)).save(spark, output_dir)
    has_history = bool(encoder.vocabulary.feature_names)
    return prepare_enrolments(latest.filter(lit(has_history)), output_dir)


def prepare_enrolments(enrolments: DataFrame, state_dir: str) -> DataFrame:
    """Apply the saved encoder and scaler, counting imputed values and unseen levels per row."""
    spark = enrolments.sparkSession
    encoder = FeatureEncoder.load(spark, state_dir)
    scaler = Scaler.load(spark, state_dir)
    with_counts = enrolments.withColumns(
        {
            "filled_count": encoder.medians.filled_count(),
            "unseen_count": encoder.vocabulary.unseen_count(),
        }
    )
    return encoder.encode(with_counts).select(
        *ENROLMENT_KEY,
        "features",
        scaler.scaled().alias("scaled"),
        "filled_count",
        "unseen_count",
    )
