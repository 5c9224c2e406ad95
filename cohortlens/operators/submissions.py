"""Features from assessment submissions.

Means are stored as sums and counts until the final step, so merging the summaries of separate
batches gives exactly the same result as aggregating all their rows at once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    expr,
    struct,
    try_divide,
    when,
)

from cohortlens.domain import COURSE_KEY, ENROLMENT_KEY, SUBMISSION_FEATURES
from cohortlens.functions.numbers import zero_if_null
from cohortlens.operators.quantiles import exact_quantiles

# Summary column -> (aggregate function that merges it, SQL expression for a single submission).
_SUMMARY_AGG_SPECS = {
    "assessment_submitted_count": ("sum", "1"),
    "assessment_min_score": ("min", "score"),
    "assessment_max_score": ("max", "score"),
    "assessment_late_count": ("sum", "late_submission"),
    "assessment_banked_count": ("sum", "is_banked"),
    "scored_count": ("sum", "int(score IS NOT NULL)"),
    "score_sum": ("sum", "score"),
    "weighted_sum": ("sum", "weighted_score_part"),
    "weight_sum": ("sum", "score_weight"),
}


def join_assessments(submissions: DataFrame, assessments: DataFrame) -> DataFrame:
    """Enrich each submission with its course, due day, late flag and weighted score components.

    Submissions with no matching assessment are kept, with nulls in the assessment columns.
    """
    lookup = assessments.select(
        "id_assessment",
        *COURSE_KEY,
        col("date").alias("due_day"),
        zero_if_null("weight").alias("weight"),
    )
    weight = col("weight")
    return submissions.join(lookup, "id_assessment", "left").withColumns(
        {
            "is_banked": zero_if_null("is_banked"),
            "late_submission": when(
                col("date_submitted") > col("due_day"), 1
            ).otherwise(0),
            "weighted_score_part": zero_if_null("score") * weight,
            "score_weight": when(col("score").isNotNull(), weight).otherwise(0.0),
        }
    )


def to_submission_summaries(
    details: DataFrame, id_columns: Sequence[str] = ENROLMENT_KEY
) -> DataFrame:
    """Convert each ``join_assessments`` row with a non-null enrolment key to a mergeable summary."""
    summary_exprs = (
        f"{row_expr} AS {name}" for name, (_, row_expr) in _SUMMARY_AGG_SPECS.items()
    )
    return details.dropna(subset=ENROLMENT_KEY).selectExpr(*id_columns, *summary_exprs)


def submission_merge_aggs() -> list[Column]:
    """Return the aggregates that merge submission summaries."""
    return [
        expr(f"{agg_func}({name}) AS {name}")
        for name, (agg_func, _) in _SUMMARY_AGG_SPECS.items()
    ]


def with_mean_scores(totals: DataFrame) -> DataFrame:
    """Add the unweighted and weighted mean scores; each is null if its denominator is zero or null."""
    return totals.withColumns(
        {
            "assessment_mean_score": try_divide("score_sum", "scored_count"),
            "assessment_weighted_score": try_divide("weighted_sum", "weight_sum"),
        }
    )


def aggregate_submission_measures(
    summaries: DataFrame,
    keys: Sequence[str] = ENROLMENT_KEY,
    keep_summary: bool = False,
) -> DataFrame:
    """Aggregate per-row or previously merged summaries into the seven submission measures per key.

    ``keep_summary`` adds ``submission_summary`` for later merges. Supports streaming.
    """
    summary_columns = (
        [struct(*_SUMMARY_AGG_SPECS).alias("submission_summary")]
        if keep_summary
        else []
    )
    totals = summaries.groupBy(*keys).agg(*submission_merge_aggs())
    return with_mean_scores(totals).select(
        *keys, *SUBMISSION_FEATURES, *summary_columns
    )


def unpack_submission_summaries(stored: DataFrame) -> DataFrame:
    """Flatten the struct kept by ``aggregate_submission_measures`` for a union with new summaries."""
    return stored.dropna(subset=["submission_summary"]).select(
        *ENROLMENT_KEY, "submission_summary.*"
    )


def summarize_submissions(
    submissions: DataFrame, assessments: DataFrame, keys: Sequence[str] = ENROLMENT_KEY
) -> DataFrame:
    """Compute the seven submission measures per key directly from the submissions."""
    details = join_assessments(submissions, assessments)
    return aggregate_submission_measures(to_submission_summaries(details, keys), keys)


def compute_assessment_stats(
    submissions: DataFrame, assessments: DataFrame
) -> DataFrame:
    """Compute counts and score statistics for every assessment, including those with no submissions."""
    details = join_assessments(submissions, assessments)
    count_aggs = {
        "submitted_count": count("*"),
        "student_count": count_distinct("id_student"),
        "scored_count": count("score"),
        "late_count": F.sum("late_submission"),
    }
    totals = details.groupBy("id_assessment").agg(
        *(agg.alias(name) for name, agg in count_aggs.items()),
        avg("score").alias("mean_score"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
    )
    medians = exact_quantiles(
        submissions, ["id_assessment"], "score", {"median_score": 0.5}
    )
    return (
        assessments.join(totals, "id_assessment", "left")
        .join(medians, "id_assessment", "left")
        .select(
            "id_assessment",
            *COURSE_KEY,
            *(zero_if_null(name).alias(name) for name in count_aggs),
            "mean_score",
            "min_score",
            "median_score",
            "max_score",
        )
    )
