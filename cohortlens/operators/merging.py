"""Incremental updates that merge one batch into stored tables without rereading earlier batches.

Each function ends in a single atomic commit and skips batches that the table already contains,
so it is idempotent and safe to retry after a failure. Reads of a stored table are pruned to the
course or day partitions that the batch affects.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    inline,
    isnull,
    lit,
    when,
)

from cohortlens.domain import BACKGROUND_FEATURES, DEMOGRAPHIC_COLUMNS, ENROLMENT_KEY
from cohortlens.functions.numbers import zero_if_null
from cohortlens.functions.times import SECONDS_PER_FIVE_MINUTES, window_start
from cohortlens.operators.clicks import (
    click_measures,
    to_click_summaries,
    unpack_click_summaries,
)
from cohortlens.operators.enrolments import CourseData, build_enrolment_background
from cohortlens.operators.readings import SERIES_KEY, readings, rollups
from cohortlens.operators.submissions import (
    unpack_submission_summaries,
    aggregate_submission_measures,
    to_submission_summaries,
    join_assessments,
)
from cohortlens.sources.stored import AppendTable, DeliveryId, UpsertTable
from cohortlens.sources.workspace import materialize


def merge_clicks(table: UpsertTable, batch_no: int, clicks: DataFrame) -> None:
    """Merge a batch of clicks into a table of click features per enrolment."""
    if table.holds(batch_no):
        return
    updates = click_measures(to_click_summaries(clicks), keep_summary=True)
    if table.exists():
        incoming = materialize(
            updates.select(*ENROLMENT_KEY, col("click_summary").alias("delivered"))
        )
        summaries = incoming.join(
            table.read(table.parts_of(incoming)), ENROLMENT_KEY, "left"
        ).select(
            *ENROLMENT_KEY,
            (zero_if_null("batch_count") + 1).alias("batch_count"),
            greatest("last_batch_no", lit(batch_no)).alias("last_batch_no"),
            inline(concat("delivered", coalesce("click_summary", array()))),
        )
        keys = [*ENROLMENT_KEY, "batch_count", "last_batch_no"]
        updates = click_measures(summaries, keys, keep_summary=True)
    else:
        updates = updates.withColumns(
            {"batch_count": lit(1), "last_batch_no": lit(batch_no)}
        )
    table.commit(batch_no, updates)


def add_active_days(
    days_table: AppendTable, log_table: AppendTable, batch_no: int, clicks: DataFrame
) -> None:
    """Append a batch's new active days to ``days_table`` and an audit row to ``log_table``."""
    if log_table.holds(batch_no):
        return
    day_key = [*ENROLMENT_KEY, "date"]
    daily_counts = materialize(clicks.groupBy(*day_key).count())
    active = daily_counts.dropna(subset=day_key).select(*day_key)
    partitions = days_table.parts_of(active)
    new_days = (
        active.join(days_table.read(partitions), day_key, "left_anti")
        if days_table.exists()
        else active
    )
    days_table.commit(batch_no, new_days.withColumn("batch_no", lit(batch_no)))

    has_null_key = array_contains(array(*map(isnull, day_key)), True)
    summary = daily_counts.agg(
        lit(batch_no).alias("batch_no"),
        zero_if_null(F.sum("count")).alias("row_count"),
        zero_if_null(F.sum(when(has_null_key, col("count")))).alias("skipped_rows"),
        count_if(~has_null_key).alias("batch_days"),
    )
    new_day_count = (
        days_table.read(partitions)
        .filter(col("batch_no") == batch_no)
        .agg(count("*"))
        .scalar()
    )
    log_table.commit(batch_no, summary.withColumn("new_days", new_day_count))


def _join_activity_features(
    background: DataFrame, submissions: DataFrame, clicks: DataFrame
) -> DataFrame:
    return background.join(
        aggregate_submission_measures(submissions, keep_summary=True),
        ENROLMENT_KEY,
        "left",
    ).join(click_measures(clicks, keep_summary=True), ENROLMENT_KEY, "left")


def _build_row_summaries(data: CourseData) -> tuple[DataFrame, DataFrame]:
    details = join_assessments(data.student_assessment, data.assessments)
    return to_submission_summaries(details), to_click_summaries(data.student_vle)


def _get_affected_keys(data: CourseData) -> DataFrame:
    submissions, clicks = _build_row_summaries(data)
    return (
        submissions.select(*ENROLMENT_KEY)
        .union(clicks.select(*ENROLMENT_KEY))
        .distinct()
    )


def _build_background(data: CourseData) -> DataFrame:
    return build_enrolment_background(
        data.student_info, data.courses, data.student_registration
    )


def initialize_enrolments(
    table: UpsertTable, batch_nos: Sequence[int], data: CourseData
) -> None:
    """Run the initial load of an enrolment table from ``data``, whose facts cover ``batch_nos``."""
    features = _join_activity_features(
        _build_background(data), *_build_row_summaries(data)
    )
    table.commit(
        "start", features.withColumn("refreshed_by", lit(None).cast("int")), batch_nos
    )


def upsert_changed_enrolments(
    table: UpsertTable, latest_batch_no: int, data: CourseData
) -> None:
    """Fully recompute and upsert the enrolments that are new or whose background has changed.

    The table must already contain every batch in ``data``, up to and including ``latest_batch_no``.
    """
    background = _build_background(data)
    changed = materialize(background.subtract(table.read().select(*background.columns)))
    if not changed.count():
        return
    summaries = (
        df.join(changed, ENROLMENT_KEY, "left_semi")
        for df in _build_row_summaries(data)
    )
    affected_keys = _get_affected_keys(
        data.facts_where(col("batch_no") == latest_batch_no)
    )
    refreshed = affected_keys.withColumn("refreshed_by", lit(latest_batch_no))
    updates = _join_activity_features(changed, *summaries).join(
        refreshed, ENROLMENT_KEY, "left"
    )
    table.commit(f"catch-up-{uuid.uuid4().hex}", updates)


def refresh_enrolments(table: UpsertTable, batch_no: int, batch: CourseData) -> None:
    """Update the stored enrolments that have submissions or clicks in a batch.

    ``refreshed_by`` is the highest batch number that updated the row. Unknown keys are never inserted.
    """
    if table.holds(batch_no):
        return
    submissions, clicks = _build_row_summaries(batch)
    affected = materialize(_get_affected_keys(batch))
    existing = materialize(
        table.read(table.parts_of(affected)).join(affected, ENROLMENT_KEY, "left_semi")
    )
    updates = _join_activity_features(
        existing.select(
            *ENROLMENT_KEY,
            *DEMOGRAPHIC_COLUMNS,
            *BACKGROUND_FEATURES,
            "target_label",
            "refreshed_by",
        ),
        submissions.unionByName(unpack_submission_summaries(existing)),
        clicks.unionByName(unpack_click_summaries(existing)),
    )
    max_batch_no = greatest("refreshed_by", lit(batch_no))
    table.commit(batch_no, updates.withColumn("refreshed_by", max_batch_no))


def update_rollups(
    table: UpsertTable, history: AppendTable, batch_id: DeliveryId, samples: DataFrame
) -> None:
    """Upsert the five-minute rollups affected by a batch of samples.

    A late-arriving sample may duplicate or increase a reading that is already counted, so rollups
    are not additive. Readings are stored in ``history`` and affected windows are recomputed from it.
    """
    if table.holds(batch_id):
        return
    window_key = [*SERIES_KEY, "window_start"]
    windowed = readings(samples).withColumn(
        "window_start", window_start("ts", SECONDS_PER_FIVE_MINUTES)
    )
    incoming = history.latest() if history.commit(batch_id, windowed) else windowed
    # Parquet statistics let this lower bound skip the files of batches that ended earlier.
    time_filter = col("ts") >= incoming.agg(F.min("window_start")).scalar()
    recent = history.read(history.parts_of(incoming)).filter(time_filter)
    affected = recent.join(
        incoming.select(*window_key).distinct(), window_key, "left_semi"
    )
    table.commit(batch_id, rollups(affected))
