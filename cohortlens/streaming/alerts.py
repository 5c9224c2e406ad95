"""Continuous evaluation of alert rules over the metric sample stream.

The event-time clock is the maximum ``ts`` seen. Each micro-batch evaluates all ticks up to the
clock, including for instances with no new samples, so alerts are logged without waiting for a
watermark. A late sample triggers re-evaluation of its instance's ticks from its timestamp onward.
If that changes the history, new state transitions are upserted and obsolete ones are retracted.
The log therefore matches a replay of all samples received so far, regardless of arrival order.
"""

import sys
from collections.abc import Container, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct

from cohortlens.functions.numbers import zero_if_null
from cohortlens.functions.times import SECONDS_PER_DAY, ceil_step, floor_step, step_time
from cohortlens.operators.alert_rules import ALERT_KEY, TICK_SECONDS, Rule
from cohortlens.operators.alerts import (
    Timeline,
    find_state_transitions,
    get_latest_reading_per_tick,
)
from cohortlens.session import run_concurrently
from cohortlens.sources.stored import AppendTable, UpsertTable, partition_by_day
from cohortlens.streaming.live import LiveJob, start_query

_CHANGE_KEY = [*ALERT_KEY, "tick"]
_CHANGE_VALUE_COLUMNS = ["state", "previous_state", "reading", "severity"]


class AlertLog:
    """Log of alert state transitions, with the readings and instance state needed to update it."""

    def __init__(self, spark: SparkSession, rules: Sequence[Rule], output_dir: str):
        self._rules = rules
        self._reach = max((rule.reach_ticks for rule in rules), default=0) + 1
        self._readings = AppendTable(
            spark, f"{output_dir}/readings", partition_by_day("ts")
        )
        self._instances = UpsertTable(spark, f"{output_dir}/instances", ["instance"])
        self._changes = UpsertTable(
            spark, f"{output_dir}/table", _CHANGE_KEY, partition_by_day("tick")
        )

    def read(self, days: Container[int] | None = None) -> DataFrame:
        """Return the non-retracted state transitions, optionally for the given days only."""
        return self._changes.read(days).filter("NOT withdrawn").drop("withdrawn")

    def apply(self, samples: DataFrame, batch_id: int) -> None:
        """Process a micro-batch. Idempotent, so a batch can be replayed after a restart."""
        run_concurrently(
            samples.sparkSession,
            partial(
                self._readings.commit,
                batch_id,
                get_latest_reading_per_tick(samples, self._rules),
            ),
            partial(self._instances.commit, batch_id, self._all_instances(samples)),
        )
        instances = self._instances.latest()
        min_open_tick, clock_tick = instances.agg(
            zero_if_null(F.min("open_from")), zero_if_null(F.max("clock"))
        ).first()

        def filter_open_ticks(
            df: DataFrame, timestamp_col: str, lookback_ticks: int = 0
        ) -> DataFrame:
            def is_at_or_after(tick: Column) -> Column:
                return col(timestamp_col) >= step_time(
                    tick - lookback_ticks, TICK_SECONDS
                )

            # The literal bound is pushed down to the scan, ahead of the per-instance bound.
            candidates_df = df.filter(is_at_or_after(lit(min_open_tick))).join(
                instances, "instance"
            )
            return candidates_df.filter(is_at_or_after(col("open_from"))).select(
                *df.columns
            )

        days = range(
            (min_open_tick - self._reach) * TICK_SECONDS // SECONDS_PER_DAY, sys.maxsize
        )
        recent_readings = filter_open_ticks(
            self._readings.read(days), "ts", self._reach
        )
        # Deduplicate again: several micro-batches may have written a reading for the same tick.
        readings = get_latest_reading_per_tick(recent_readings, self._rules)
        end_ts = step_time(lit(clock_tick), TICK_SECONDS)
        timeline = Timeline(
            self._rules, readings, instances, end_ts, recent_readings.count()
        )
        transitions = filter_open_ticks(find_state_transitions(timeline), "tick")
        logged_transitions = (
            filter_open_ticks(self.read(days), "tick")
            if self._changes.exists()
            else transitions.limit(0)
        )
        self._changes.commit(
            batch_id, _diff_state_changes(logged_transitions, transitions)
        )

    def _all_instances(self, samples: DataFrame) -> DataFrame:
        """Return each known instance's first timestamp, latest tick and first tick to evaluate."""
        instances = samples.select(
            "instance",
            col("ts").alias("first_ts"),
            floor_step("ts", TICK_SECONDS).alias("clock"),
            ceil_step("ts", TICK_SECONDS).alias("open_from"),
        )
        if self._instances.exists():
            stored_instances = self._instances.latest()
            next_tick = stored_instances.agg(F.max("clock") + 1).scalar()
            instances = instances.unionByName(
                stored_instances.withColumn("open_from", next_tick)
            )
        return instances.groupBy("instance").agg(
            F.min("first_ts").alias("first_ts"),
            F.max("clock").alias("clock"),
            F.min("open_from").alias("open_from"),
        )


def _diff_state_changes(logged_df: DataFrame, evaluated_df: DataFrame) -> DataFrame:
    """Return the upserts and tombstones that make the log match the evaluated transitions."""
    old_df = logged_df.select(*_CHANGE_KEY, struct(*_CHANGE_VALUE_COLUMNS).alias("old"))
    new_df = evaluated_df.select(
        *_CHANGE_KEY, struct(*_CHANGE_VALUE_COLUMNS).alias("new")
    )
    diff_df = new_df.join(old_df, _CHANGE_KEY, "full").filter("NOT new <=> old")
    return diff_df.select(*_CHANGE_KEY, "new.*", isnull("new").alias("withdrawn"))


def start_alert_state_stream(
    samples: DataFrame, rules: Sequence[Rule], output_dir: str, once: bool = False
) -> LiveJob:
    """Maintain a log of alert state transitions. Rules must not change for an output directory."""
    alert_log = AlertLog(samples.sparkSession, rules, output_dir)
    return LiveJob(
        start_query(samples, output_dir, alert_log.apply, once), alert_log.read
    )
