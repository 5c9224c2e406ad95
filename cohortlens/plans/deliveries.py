"""Incremental jobs that update stored tables as new batches arrive.

Each job applies, in order, the batches that its store has not processed yet. Rerunning a job
against the same store therefore resumes after an interruption and picks up new batches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from cohortlens import limits
from cohortlens.domain import CLICK_FEATURES, ENROLMENT_KEY, NUMERIC_FEATURES
from cohortlens.functions.times import SECONDS_PER_HOUR, floor_step, step_time
from cohortlens.operators.enrolments import CourseData
from cohortlens.operators.frames import running_aggregate
from cohortlens.operators.merging import (
    add_active_days,
    upsert_changed_enrolments,
    merge_clicks,
    refresh_enrolments,
    initialize_enrolments,
    update_rollups,
)
from cohortlens.operators.readings import SERIES_KEY
from cohortlens.sources.stored import (
    AppendTable,
    UpsertTable,
    partition_by_course,
    partition_by_day,
)
from cohortlens.sources.tables import read_table
from cohortlens.sources.workspace import new_scratch_path

# Placeholder batch ID for empty input, so that the store is still created and can be read.
_EMPTY_DELIVERY_ID = -(2**31)


def _list_delivery_ids(rows: DataFrame) -> list[int]:
    batch_rows = limits.BATCH_LIMIT.collect(rows.select("batch_no").distinct())
    return sorted(batch_no for (batch_no,) in batch_rows) or [_EMPTY_DELIVERY_ID]


def click_store(spark: SparkSession, store_dir: str) -> UpsertTable:
    """Return the click feature table maintained by ``merge_activity_batches``."""
    return UpsertTable(
        spark, f"{store_dir}/click_measures", ENROLMENT_KEY, partition_by_course()
    )


def merge_activity_batches(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge each new batch of clicks into the click feature table and return its contents."""
    clicks = read_table(spark, data_dir, "student_vle")
    table = click_store(spark, store_dir or new_scratch_path(spark, "click-store"))
    for batch_no in _list_delivery_ids(clicks):
        merge_clicks(table, batch_no, clicks.filter(col("batch_no") == batch_no))
    return table.read().select(
        *ENROLMENT_KEY, *CLICK_FEATURES, "batch_count", "last_batch_no"
    )


def merge_active_days(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Add each new batch's active days to the stored set and report its growth per batch."""
    store_dir = store_dir or new_scratch_path(spark, "day-store")
    clicks = read_table(spark, data_dir, "student_vle")
    days_table = AppendTable(spark, f"{store_dir}/active_days", partition_by_course())
    batch_log = AppendTable(spark, f"{store_dir}/active_day_deliveries")
    for batch_no in _list_delivery_ids(clicks):
        add_active_days(
            days_table, batch_log, batch_no, clicks.filter(col("batch_no") == batch_no)
        )
    report = batch_log.read().filter("row_count > 0")
    return report.withColumn(
        "stored_days", running_aggregate(F.sum("new_days"), [], "batch_no")
    )


def refresh_enrolment_features(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert the enrolments affected by new batches and return the full table.

    An empty store is first backfilled from all but the latest batch. In an existing store,
    enrolments added or corrected since the last run are recomputed from all their facts.
    ``refreshed`` indicates whether the latest batch affected a row.
    """
    data = CourseData.read(spark, data_dir)
    store_dir = store_dir or new_scratch_path(spark, "enrolment-store")
    table = UpsertTable(
        spark, f"{store_dir}/enrolments", ENROLMENT_KEY, partition_by_course()
    )
    batch_col = col("batch_no")
    facts = data.student_vle.select(batch_col).union(
        data.student_assessment.select(batch_col)
    )
    *earlier_batches, latest_batch = _list_delivery_ids(facts)
    table_existed = table.exists()
    if not table_existed:
        initialize_enrolments(
            table, earlier_batches, data.facts_where(batch_col < latest_batch)
        )
    for batch_no in (*earlier_batches, latest_batch):
        refresh_enrolments(table, batch_no, data.facts_where(batch_col == batch_no))
    if table_existed:
        upsert_changed_enrolments(table, latest_batch, data)
    is_refreshed = col("refreshed_by").eqNullSafe(latest_batch).alias("refreshed")
    current_enrolments = table.read().join(
        data.student_info, ENROLMENT_KEY, "left_semi"
    )
    return current_enrolments.select(
        *ENROLMENT_KEY, *NUMERIC_FEATURES, "target_label", is_refreshed
    )


def upsert_metric_rollups(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert five-minute rollups for all series, updating past windows as late samples arrive.

    A batch contains the samples received in one UTC hour. Its ID includes the row count and a
    checksum, so an hour that has gained rows since an earlier run is reprocessed.
    """
    store_dir = store_dir or new_scratch_path(spark, "rollup-store")
    samples = read_table(spark, data_dir, "metric_samples")
    partitioning = partition_by_day("window_start")
    table = UpsertTable(
        spark, f"{store_dir}/rollups", [*SERIES_KEY, "window_start"], partitioning
    )
    history = AppendTable(spark, f"{store_dir}/readings", partitioning)
    received_at = col("received_at")
    checksum_expr = F.sum(xxhash64(*samples.columns).cast("decimal(20)"))
    hourly_stats = samples.groupBy(floor_step(received_at, SECONDS_PER_HOUR)).agg(
        count("*"), checksum_expr
    )
    for hour, row_count, checksum in sorted(
        limits.BATCH_LIMIT.collect(hourly_stats)
    ) or [(0, 0, 0)]:
        start, end = (
            step_time(lit(step), SECONDS_PER_HOUR) for step in (hour, hour + 1)
        )
        batch_df = samples.filter((received_at >= start) & (received_at < end))
        update_rollups(table, history, f"{hour}_{row_count}_{checksum}", batch_df)
    return table.read()
