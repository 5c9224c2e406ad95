"""Features derived from the click log.

Single-click, per-delivery and cumulative summaries share one schema, so the same aggregates
serve batch jobs, incremental merges and streams.

Distinct day counts are not additive, so a summary has one row per 64-day block, with a bitmap
of its active days. This needs only plain hash aggregates, and each task shuffles just a few
rows per enrolment regardless of its click count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    struct,
    when,
)

from cohortlens.domain import CLICK_FEATURES, COURSE_KEY, ENROLMENT_KEY, UNKNOWN_LEVEL
from cohortlens.functions.numbers import safe_ratio
from cohortlens.functions.times import course_week
from cohortlens.operators.frames import running_aggregate
from cohortlens.operators.sizing import scale_shuffle_partitions

# Maps each feature to the range of course days over which its clicks are summed.
DAY_RANGES = {
    "vle_clicks_before_start": "date < 0",
    "vle_clicks_first_30_days": "date BETWEEN 0 AND 30",
    "vle_clicks_first_60_days": "date BETWEEN 0 AND 60",
}

_CLICK_COUNT_SQL = "coalesce(sum_click, 0)"
# Maps each total to (aggregate function that merges it, SQL expression for a single click row).
_TOTAL_AGGREGATES = {
    "vle_total_clicks": ("sum", _CLICK_COUNT_SQL),
    "vle_interaction_count": ("sum", "1L"),
    "vle_first_click_day": ("min", "date"),
    "vle_last_click_day": ("max", "date"),
    **{
        name: ("sum", f"if({condition}, {_CLICK_COUNT_SQL}, 0)")
        for name, condition in DAY_RANGES.items()
    },
}
SUMMARY_COLUMNS = ["day_block", "day_bits", *_TOTAL_AGGREGATES]

# 16,384 HyperLogLog registers give a 0.8% standard error on distinct student counts.
_SKETCH_PRECISION = 14


def to_click_summaries(
    clicks: DataFrame, keys: Sequence[str] = ENROLMENT_KEY
) -> DataFrame:
    """Convert each click row to the summary schema, dropping rows with a null in the enrolment key."""
    # A fractional day gets its own block.
    bit_offset = (
        "if(try_cast(date AS bigint) = date, int(try_cast(date AS bigint) & 63), 0)"
    )
    return clicks.dropna(subset=ENROLMENT_KEY).selectExpr(
        *keys,
        f"date - {bit_offset} AS day_block",
        f"if(date IS NULL, 0, shiftleft(1L, {bit_offset})) AS day_bits",
        *(f"{row_expr} AS {name}" for name, (_, row_expr) in _TOTAL_AGGREGATES.items()),
    )


def click_total_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge summaries, excluding the active-day bitmap."""
    return [
        expr(f"{agg_func}({name}) AS {name}")
        for name, (agg_func, _) in _TOTAL_AGGREGATES.items()
    ]


def merge_click_summaries(
    summaries: DataFrame, keys: Sequence[str] = ENROLMENT_KEY
) -> DataFrame:
    """Merge per-click or pre-aggregated summaries into one row per key and day block."""
    return summaries.groupBy(*keys, "day_block").agg(
        bit_or("day_bits").alias("day_bits"), *click_total_aggregates()
    )


def _count_active_days() -> Column:
    return F.sum(bit_count("day_bits"))


def with_daily_average(totals: DataFrame) -> DataFrame:
    """Add average clicks per active day: 0 if no click has a date, null if there are no clicks."""
    average = safe_ratio("vle_total_clicks", "vle_active_days")
    has_clicks = col("vle_interaction_count").isNotNull()
    return totals.withColumn("vle_avg_clicks_per_active_day", when(has_clicks, average))


def click_measures(
    summaries: DataFrame,
    keys: Sequence[str] = ENROLMENT_KEY,
    keep_summary: bool = False,
) -> DataFrame:
    """Compute the nine click features per key from per-click or pre-aggregated summaries.

    ``keep_summary`` adds ``click_summary``, a small array of the key's day blocks, for later merges.
    """
    summary_aggs = (
        {"click_summary": collect_list(struct(*SUMMARY_COLUMNS))}
        if keep_summary
        else {}
    )
    totals = (
        merge_click_summaries(summaries, keys)
        .groupBy(*keys)
        .agg(
            *click_total_aggregates(),
            _count_active_days().alias("vle_active_days"),
            *(column.alias(name) for name, column in summary_aggs.items()),
        )
    )
    return with_daily_average(totals).select(*keys, *CLICK_FEATURES, *summary_aggs)


def unpack_click_summaries(stored_features: DataFrame) -> DataFrame:
    """Explode ``click_summary`` from ``click_measures`` for a union with new summaries."""
    return stored_features.select(*ENROLMENT_KEY, inline("click_summary"))


def summarize_clicks(
    clicks: DataFrame, keys: Sequence[str] = ENROLMENT_KEY
) -> DataFrame:
    """Compute the nine click features per key directly from the click log."""
    return click_measures(to_click_summaries(clicks, keys), keys)


def _with_week(clicks: DataFrame) -> DataFrame:
    return clicks.filter(col("date").isNotNull()).withColumn(
        "week", course_week("date")
    )


def build_weekly_snapshots(clicks: DataFrame) -> DataFrame:
    """Compute weekly activity and running totals for each enrolment and active week."""
    keys = [*ENROLMENT_KEY, "week"]
    weekly_totals = (
        merge_click_summaries(to_click_summaries(_with_week(clicks), keys), keys)
        .repartition(*ENROLMENT_KEY)
        .groupBy(*keys)
        .agg(*click_total_aggregates(), _count_active_days().alias("week_active_days"))
    )

    def running_sum(column: str) -> Column:
        return running_aggregate(F.sum(column), ENROLMENT_KEY, "week")

    snapshots = weekly_totals.select(
        *keys,
        col("vle_total_clicks").alias("week_clicks"),
        "week_active_days",
        running_sum("vle_total_clicks").alias("total_clicks"),
        running_sum("vle_interaction_count").alias("interaction_count"),
        running_sum("week_active_days").alias("active_days"),
        col("vle_last_click_day").alias("last_click_day"),
    ).withColumn("avg_clicks_per_active_day", safe_ratio("total_clicks", "active_days"))
    return scale_shuffle_partitions(snapshots, clicks.count())


def aggregate_clicks_by_resource_type(
    clicks: DataFrame, resources: DataFrame
) -> DataFrame:
    """Aggregate activity by course and resource type, with exact distinct student counts."""
    joined_df = clicks.join(
        resources.select("id_site", "activity_type"), "id_site", "left"
    )
    filled_df = joined_df.fillna({"activity_type": UNKNOWN_LEVEL})
    summaries = to_click_summaries(filled_df, [*ENROLMENT_KEY, "activity_type"])
    return summaries.groupBy(*COURSE_KEY, "activity_type").agg(
        count("*").alias("interaction_count"),
        F.sum("vle_total_clicks").alias("total_clicks"),
        count_distinct("id_student").alias("student_count"),
        F.sum("vle_clicks_before_start").alias("clicks_before_start"),
        F.sum("vle_clicks_first_30_days").alias("clicks_first_30_days"),
    )


def estimate_weekly_reach(clicks: DataFrame) -> DataFrame:
    """Estimate weekly and cumulative distinct student counts for each course.

    Each task shuffles only one fixed-size HyperLogLog sketch per course week.
    """
    weekly_sketches = (
        _with_week(clicks.dropna(subset=ENROLMENT_KEY))
        .groupBy(*COURSE_KEY, "week")
        .agg(
            count("*").alias("interaction_count"),
            hll_sketch_agg("id_student", _SKETCH_PRECISION).alias("active"),
        )
        .withColumn(
            "reached", running_aggregate(hll_union_agg("active"), COURSE_KEY, "week")
        )
    )

    def estimate_distinct(sketch_col: str) -> Column:
        # Union the sketch with itself: the estimate of an unmerged sketch depends on row order.
        return hll_sketch_estimate(hll_union(sketch_col, sketch_col))

    return weekly_sketches.select(
        *COURSE_KEY,
        "week",
        "interaction_count",
        estimate_distinct("active").alias("active_students"),
        estimate_distinct("reached").alias("reached_students"),
    )
