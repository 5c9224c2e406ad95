"""Per-enrolment feature table: categorical columns, nullable numeric features and the label."""

from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, lit

from cohortlens.domain import (
    BACKGROUND_FEATURES,
    COURSE_KEY,
    DEMOGRAPHIC_COLUMNS,
    ENROLMENT_KEY,
    NUMERIC_FEATURES,
    UNKNOWN_LEVEL,
)
from cohortlens.functions.labels import label_target, outcome_label
from cohortlens.operators.clicks import summarize_clicks
from cohortlens.operators.submissions import summarize_submissions
from cohortlens.sources.tables import read_tables

MISSING_OUTCOME = "?"
_MAX_OUTCOMES_IN_MESSAGE = 100


class UnknownOutcomesError(ValueError):
    """Raised when final results map to no label. ``outcomes`` holds all ``total`` of them, sorted."""

    def __init__(self, outcomes: DataFrame, total: int):
        names = [row.final_result for row in outcomes.take(_MAX_OUTCOMES_IN_MESSAGE)]
        suffix = (
            "; this error's `outcomes` lists the rest" if total > len(names) else ""
        )
        super().__init__(f"{total:,} outcomes map to no label: {names}{suffix}")
        self.outcomes, self.total = outcomes, total


class CourseData(NamedTuple):
    """The six source tables for features, with numeric columns parsed and missing values as null."""

    student_info: DataFrame
    courses: DataFrame
    student_registration: DataFrame
    assessments: DataFrame
    student_assessment: DataFrame
    student_vle: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Self:
        """Read the six source tables from a directory. Raises an error listing any missing ones."""
        return cls(**read_tables(spark, data_dir, cls._fields))

    def facts_where(self, condition: Column) -> Self:
        """Filter submissions and clicks by a condition on their shared columns."""
        return self._replace(
            student_assessment=self.student_assessment.filter(condition),
            student_vle=self.student_vle.filter(condition),
        )

    def known_by(self, cutoff_day: int) -> Self:
        """Filter submissions and clicks to those dated on or before the given course day."""
        return self._replace(
            student_assessment=self.student_assessment.filter(
                col("date_submitted") <= cutoff_day
            ),
            student_vle=self.student_vle.filter(col("date") <= cutoff_day),
        )


def with_labels(student_info: DataFrame) -> DataFrame:
    """Add ``target_label`` and fill null demographic columns with the Unknown level."""
    filled_df = student_info.fillna(UNKNOWN_LEVEL, subset=DEMOGRAPHIC_COLUMNS)
    return filled_df.withColumn("target_label", outcome_label("final_result"))


def filter_labelled(enrolments: DataFrame) -> DataFrame:
    """Return the labelled enrolments with a numeric ``target`` column for training."""
    return enrolments.filter(col("target_label").isNotNull()).withColumn(
        "target", label_target("target_label")
    )


def filter_unlabelled(student_info: DataFrame) -> DataFrame:
    """Return the rows whose final result maps to no label."""
    return student_info.filter(outcome_label("final_result").isNull())


def count_unknown_outcomes(student_info: DataFrame) -> DataFrame:
    """Count enrolments and distinct courses for each final result that maps to no label."""
    return (
        filter_unlabelled(student_info)
        .fillna({"final_result": MISSING_OUTCOME})
        .groupBy("final_result")
        .agg(
            count("*").alias("enrolments"), count_distinct(*COURSE_KEY).alias("courses")
        )
    )


def require_known_outcomes(student_info: DataFrame) -> None:
    """Raise ``UnknownOutcomesError`` with the sorted unknown outcomes, if there are any."""
    outcomes = count_unknown_outcomes(student_info).orderBy("final_result")
    if total := outcomes.count():
        raise UnknownOutcomesError(outcomes, total)


def build_enrolment_background(
    student_info: DataFrame, courses: DataFrame, student_registration: DataFrame
) -> DataFrame:
    """Build each enrolment's demographics, course and registration features, and label."""
    return (
        with_labels(student_info)
        .join(courses, COURSE_KEY, "left")
        .join(student_registration, ENROLMENT_KEY, "left")
        .select(
            *ENROLMENT_KEY, *DEMOGRAPHIC_COLUMNS, *BACKGROUND_FEATURES, "target_label"
        )
    )


def build_enrolment_features(data: CourseData) -> DataFrame:
    """Build each enrolment's demographics, 20 numeric features (not imputed) and label.

    Both fact tables are aggregated to one row per enrolment before joining, so a highly active
    student cannot skew a join, and the joins reuse the partitioning of the aggregations.
    """
    return (
        build_enrolment_background(
            data.student_info, data.courses, data.student_registration
        )
        .join(
            summarize_submissions(data.student_assessment, data.assessments),
            ENROLMENT_KEY,
            "left",
        )
        .join(summarize_clicks(data.student_vle), ENROLMENT_KEY, "left")
        .select(*ENROLMENT_KEY, *DEMOGRAPHIC_COLUMNS, *NUMERIC_FEATURES, "target_label")
    )


def compute_features_as_of(
    student_info: DataFrame,
    submissions: DataFrame,
    assessments: DataFrame,
    clicks: DataFrame,
    cutoff_days: Sequence[int],
) -> DataFrame:
    """Compute point-in-time submission and click features for each cutoff day in a single scan."""
    keys = [*ENROLMENT_KEY, "cutoff_day"]

    def explode_cutoffs(df: DataFrame) -> DataFrame:
        return df.withColumn("cutoff_day", explode(lit(sorted(set(cutoff_days)))))

    submissions_as_of = explode_cutoffs(submissions).filter(
        "date_submitted <= cutoff_day"
    )
    clicks_as_of = explode_cutoffs(clicks).filter("date <= cutoff_day")
    return (
        explode_cutoffs(student_info.select(*ENROLMENT_KEY))
        .join(summarize_submissions(submissions_as_of, assessments, keys), keys, "left")
        .join(summarize_clicks(clicks_as_of, keys), keys, "left")
    )


def split_by_latest_presentation(enrolments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the labelled enrolments of earlier presentations and all enrolments of the latest."""
    presentation = col("code_presentation")
    latest_presentation = lit(enrolments.agg(F.max(presentation)).first()[0])
    historical_df = filter_labelled(
        enrolments.filter(presentation != latest_presentation)
    )
    return historical_df, enrolments.filter(presentation == latest_presentation)
