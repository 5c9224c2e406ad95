"""Alert episodes and their impact on request traffic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    least,
    sequence,
    try_divide,
    when,
)

from cohortlens.functions.numbers import finite_or_null, zero_if_null
from cohortlens.functions.times import (
    SECONDS_PER_FIVE_MINUTES,
    floor_div,
    floor_step,
    step_time,
)
from cohortlens.operators.alert_rules import ALERT_KEY, TICK_SECONDS, with_rule_columns
from cohortlens.operators.alerts import (
    ALERTING,
    NO_DATA,
    NORMAL,
    SLICE_KEY,
    Timeline,
    build_state_spans,
)
from cohortlens.operators.frames import running_aggregate
from cohortlens.operators.sizing import scale_shuffle_partitions
from cohortlens.operators.traffic import select_counted_requests, request_count_aggs


def find_alert_episodes(timeline: Timeline) -> DataFrame:
    """Return one row per episode, a contiguous run of Alerting ticks.

    Episodes are pre-aggregated within each slice, so the window that merges them across slices
    processes one row per slice and episode rather than one per reading.
    """
    start = col("start")
    is_alerting = col("state") == ALERTING
    is_resolution = col("is_change") & (col("previous_state") == ALERTING)
    reading = when(is_alerting, col("reading"))
    spans = build_state_spans(timeline).filter(is_alerting | is_resolution)
    # Within a slice, an episode and the span that resolves it share the same firing tick.
    partial_episodes = spans.groupBy(*SLICE_KEY, "fires_at").agg(
        F.min(start).alias("first_tick"),
        F.min(when(is_alerting & col("is_change"), start)).alias("fired"),
        F.min(when(is_resolution, start)).alias("resolved"),
        F.max(when(is_resolution, col("state") == NORMAL)).alias("recovered"),
        F.sum(when(reading.isNotNull(), col("stop") - start)).alias("read_ticks"),
        F.min(reading).alias("lowest"),
        F.max(reading).alias("highest"),
    )
    merged_episodes = (
        partial_episodes.withColumn(
            "fired",
            running_aggregate(F.max("fired"), ["rule_no", "instance"], "first_tick"),
        )
        .groupBy("rule_no", "instance", "fired")
        .agg(
            F.min("resolved").alias("resolved"),
            F.max("recovered").alias("recovered"),
            zero_if_null(F.sum("read_ticks")).alias("read_ticks"),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
        )
    )
    fired_tick = col("fired")
    is_recovered = col("recovered")
    alerting_ticks = (
        coalesce("resolved", floor_step(timeline.end, TICK_SECONDS) + 1) - fired_tick
    )
    worst_reading = when(col("comparator") == "lt", col("lowest")).otherwise(
        col("highest")
    )
    episodes = with_rule_columns(merged_episodes, timeline.rules).select(
        *ALERT_KEY,
        step_time(fired_tick, TICK_SECONDS).alias("fired_at"),
        "severity",
        step_time(fired_tick - col("hold_ticks"), TICK_SECONDS).alias("breach_since"),
        step_time("resolved", TICK_SECONDS).alias("resolved_at"),
        when(is_recovered, NORMAL).when(~is_recovered, NO_DATA).alias("next_state"),
        alerting_ticks.alias("alerting_ticks"),
        (alerting_ticks - col("read_ticks")).alias("no_data_ticks"),
        worst_reading.alias("worst_reading"),
    )
    return scale_shuffle_partitions(episodes, timeline.workload)


def aggregate_episode_traffic(
    episodes: DataFrame, request_log: DataFrame, end_ts: Column
) -> DataFrame:
    """Aggregate requests, errors and latency on each episode's instance over its duration.

    Episodes start and end on ticks, so requests are pre-aggregated per tick. The range join then
    runs as an equi-join on instance and five-minute window, with at most 60 ticks in each.
    Requests after ``end_ts``, the end of the metric history, are assigned to its last tick,
    which only unresolved episodes cover.
    """
    latency = finite_or_null("latency_seconds")
    traffic_per_tick = (
        select_counted_requests(
            request_log, "instance", "ts", "status", "latency_seconds"
        )
        .withColumn("tick", floor_step(least("ts", end_ts), TICK_SECONDS))
        .groupBy(col("instance").alias("served_by"), "tick")
        .agg(
            *request_count_aggs(),
            count(latency).alias("timed"),
            F.sum(latency).alias("latency_sum"),
            F.max(latency).alias("slowest"),
        )
    )
    ticks_per_window = SECONDS_PER_FIVE_MINUTES // TICK_SECONDS
    first_tick = floor_step("fired_at", TICK_SECONDS)
    last_tick = first_tick + col("alerting_ticks") - 1
    windows = sequence(
        floor_div(first_tick, ticks_per_window), floor_div(last_tick, ticks_per_window)
    )
    join_condition = (
        (col("served_by") == col("instance"))
        & (floor_div(col("tick"), ticks_per_window) == col("window"))
        & col("tick").between(first_tick, last_tick)
    )
    return (
        episodes.withColumn("window", explode(windows))
        .join(traffic_per_tick, join_condition, "left")
        .groupBy(*ALERT_KEY, "fired_at", "resolved_at")
        .agg(
            zero_if_null(F.sum("requests")).alias("requests"),
            zero_if_null(F.sum("errors")).alias("errors"),
            try_divide(F.sum("latency_sum"), F.sum("timed")).alias(
                "mean_latency_seconds"
            ),
            F.max("slowest").alias("max_latency_seconds"),
        )
    )
