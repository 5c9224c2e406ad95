"""Per-enrolment features before imputation: current, point-in-time and weekly snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortlens.domain import COURSE_KEY
from cohortlens.operators.clicks import summarize_clicks, build_weekly_snapshots
from cohortlens.operators.enrolments import (
    CourseData,
    build_enrolment_features,
    compute_features_as_of,
)
from cohortlens.operators.submissions import summarize_submissions, join_assessments
from cohortlens.sources.tables import read_table, read_tables

_SUBMISSION_TABLES = ["student_assessment", "assessments"]


def submission_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each submission with its feature contributions, to trace values to their source rows."""
    submissions, assessments = read_tables(spark, data_dir, _SUBMISSION_TABLES).values()
    return join_assessments(submissions, assessments).select(
        "id_assessment",
        "id_student",
        *COURSE_KEY,
        "date_submitted",
        "due_day",
        "is_banked",
        "score",
        "weight",
        "late_submission",
        "weighted_score_part",
        "score_weight",
    )


def assessment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate submissions per enrolment: count, score statistics, and late and banked counts."""
    submissions, assessments = read_tables(spark, data_dir, _SUBMISSION_TABLES).values()
    return summarize_submissions(submissions, assessments)


def activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate clicks per enrolment: totals, first and last day, early clicks and active days."""
    return summarize_clicks(read_table(spark, data_dir, "student_vle"))


def enrolment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all features into one row per enrolment key, leaving missing values null."""
    return build_enrolment_features(CourseData.read(spark, data_dir))


def features_as_of_day(
    spark: SparkSession, data_dir: str, cutoff_days: Sequence[int] = (30, 60)
) -> DataFrame:
    """Compute point-in-time submission and click features as of each cutoff day of the course."""
    tables = read_tables(
        spark, data_dir, ["student_info", *_SUBMISSION_TABLES, "student_vle"]
    )
    return compute_features_as_of(*tables.values(), cutoff_days)


def weekly_activity_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each enrolment's click features for every week in which it was active."""
    return build_weekly_snapshots(read_table(spark, data_dir, "student_vle"))
