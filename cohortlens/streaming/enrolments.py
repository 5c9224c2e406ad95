"""Streaming enrolment features and risk scores, computed from clicks and submissions.

The aggregation state is one row per enrolment. Each micro-batch is partially aggregated before the
shuffle, so a very active account does not cause skew.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr

from cohortlens.domain import (
    CATEGORICAL_COLUMNS,
    CLICK_FEATURES,
    ENROLMENT_KEY,
    NUMERIC_FEATURES,
)
from cohortlens.model.bundle import Bundle
from cohortlens.model.scoring import score
from cohortlens.operators.clicks import (
    to_click_summaries,
    click_total_aggregates,
    with_daily_average,
)
from cohortlens.operators.encoding import FeatureEncoder, MedianImputer, Vocabulary
from cohortlens.operators.submissions import (
    to_submission_summaries,
    submission_merge_aggs,
    summarize_submissions,
    join_assessments,
    with_mean_scores,
)
from cohortlens.sources.stored import partition_by_course
from cohortlens.sources.workspace import materialize
from cohortlens.streaming.live import LiveJob, start_upsert_stream

# Two months before course start to a year after, aligned to ``to_click_summaries``' 64-day blocks.
# Days outside this range are still counted, but each takes a row of state instead of a bit.
_BITMAP_DAY_RANGE = range(-64, 384)


def _with_out_of_range_days(summaries: DataFrame) -> DataFrame:
    """Add one row for each distinct enrolment and active day outside the bitmap range.

    Spark lists the input directory separately for each side of the union. If a file lands between
    the two listings, the added row and its clicks are processed one micro-batch apart.
    """
    active_days = summaries.select(
        *ENROLMENT_KEY, col("vle_first_click_day").alias("stray_day")
    )
    out_of_range_days = active_days.filter(
        ~col("stray_day").isin(*_BITMAP_DAY_RANGE)
    ).dropDuplicates()
    return summaries.unionByName(out_of_range_days, allowMissingColumns=True)


def _active_day_count_agg() -> Column:
    """Count distinct days in ``_with_out_of_range_days`` output: set bits plus out-of-range rows.

    The aggregation buffers are fixed-width, so a task holds one row per enrolment. Collecting a
    set of days instead would make Spark sort every click in the task.
    """
    block_counts = (
        expr(f"bit_count(bit_or(if(day_block = {block_start}, day_bits, 0)))")
        for block_start in _BITMAP_DAY_RANGE[::64]
    )
    return sum(block_counts, count("stray_day")).alias("vle_active_days")


def start_activity_feature_stream(
    clicks: DataFrame, output_dir: str, once: bool = False
) -> LiveJob:
    """Maintain the nine click features for each enrolment."""
    summaries = _with_out_of_range_days(to_click_summaries(clicks))
    totals = summaries.groupBy(*ENROLMENT_KEY).agg(
        *click_total_aggregates(), _active_day_count_agg()
    )
    totals_with_clicks = totals.dropna(subset="vle_interaction_count")
    features = with_daily_average(totals_with_clicks).select(
        *ENROLMENT_KEY, *CLICK_FEATURES
    )
    return start_upsert_stream(
        features, ENROLMENT_KEY, output_dir, once, partition_by_course()
    )


def start_assessment_feature_stream(
    submissions: DataFrame, assessments: DataFrame, output_dir: str, once: bool = False
) -> LiveJob:
    """Maintain the seven submission features for each enrolment."""
    features = summarize_submissions(submissions, assessments)
    return start_upsert_stream(
        features, ENROLMENT_KEY, output_dir, once, partition_by_course()
    )


def _build_request_encoder(feature_columns: list[str]) -> FeatureEncoder:
    """Build an encoder that matches scoring requests, where missing values default to 0."""
    levels = {
        category: [
            name.removeprefix(f"{category}_")
            for name in feature_columns
            if name.startswith(f"{category}_")
        ]
        for category in CATEGORICAL_COLUMNS
    }
    return FeatureEncoder(
        MedianImputer(dict.fromkeys(NUMERIC_FEATURES, 0.0)), Vocabulary(levels)
    )


def start_risk_score_stream(
    clicks: DataFrame,
    submissions: DataFrame,
    assessments: DataFrame,
    background: DataFrame,
    get_deployed_bundle: Callable[[], Bundle | None],
    output_dir: str,
    once: bool = False,
) -> LiveJob:
    """Rescore an enrolment whenever new clicks or submissions arrive for it.

    ``background`` is the result of ``build_enrolment_background`` on the static tables, and is
    materialized once per start. Enrolments missing from it are not scored. Each micro-batch uses
    the bundle that ``get_deployed_bundle`` returns at that time. If there is none, nothing is
    scored, but the batch still updates the aggregates used for later scores.
    """
    summaries = _with_out_of_range_days(to_click_summaries(clicks)).unionByName(
        to_submission_summaries(join_assessments(submissions, assessments)),
        allowMissingColumns=True,
    )
    totals = summaries.groupBy(*ENROLMENT_KEY).agg(
        *click_total_aggregates(), _active_day_count_agg(), *submission_merge_aggs()
    )
    totals = totals.dropna(
        "all", subset=["vle_interaction_count", "assessment_submitted_count"]
    )
    background_df = materialize(background)

    def rescore(updated_totals: DataFrame) -> DataFrame:
        # Materialize first: Spark commits state only if all rows are computed, and a join with an
        # empty DataFrame would skip computing them.
        features = with_mean_scores(with_daily_average(materialize(updated_totals)))
        bundle = get_deployed_bundle()
        enrolments = features.join(
            background_df if bundle else background_df.limit(0), ENROLMENT_KEY
        )
        encoder = _build_request_encoder(bundle.feature_columns if bundle else [])
        return score(encoder.encode(enrolments), bundle, saturate=False).select(
            *ENROLMENT_KEY,
            "model_version",
            "probability_good",
            "prediction",
            col("assessment_submitted_count").cast("long"),
            col("vle_interaction_count").cast("long"),
        )

    return start_upsert_stream(
        totals, ENROLMENT_KEY, output_dir, once, partition_by_course(), rescore
    )
