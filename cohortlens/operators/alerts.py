"""Alert state history and state transitions.

Every rule is evaluated for every instance at each tick, a multiple of five seconds. A tick
breaches if its latest fresh reading crosses the threshold, or if there is none and the rule
alerts on missing data. A breach is Pending until it has lasted the rule's hold time and
Alerting after that. Other ticks are Normal, or NoData without a reading.

Ticks are never enumerated: readings and data gaps are both represented as spans of ticks.
The state at a tick depends only on the preceding hold plus lookback time (``reach_ticks``). Time
is therefore partitioned into slices, each with a copy of the readings in the ``reach_ticks``
before its start, so slices are evaluated independently regardless of the length of the history.
"""

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from cohortlens.functions.times import (
    SECONDS_PER_HOUR,
    ceil_step,
    floor_div,
    floor_step,
    add_seconds,
    step_time,
)
from cohortlens.operators.alert_rules import (
    ALERT_KEY,
    TICK_SECONDS,
    Rule,
    breaches_threshold,
    explode_all_rules,
    explode_matching_rules,
    filter_monitored_samples,
    with_rule_columns,
)
from cohortlens.operators.readings import (
    SERIES_KEY,
    latest_ts_subquery,
    latest_reading_aggs,
)
from cohortlens.operators.sizing import scale_shuffle_partitions
from cohortlens.sources.workspace import materialize

NORMAL = "Normal"
PENDING = "Pending"
ALERTING = "Alerting"
NO_DATA = "NoData"

# Window partition key: one alert within one time slice.
SLICE_KEY = ["rule_no", "instance", "slice"]


def get_latest_reading_per_tick(samples: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the latest reading in each ``tick`` interval per monitored series and instance.

    Partial aggregation means each task shuffles at most one row per series, instance and tick.
    """
    tick = ceil_step("ts", TICK_SECONDS).alias("tick")
    return (
        filter_monitored_samples(samples, rules)
        .groupBy(tick, *SERIES_KEY)
        .agg(*latest_reading_aggs())
    )


class Timeline(NamedTuple):
    """Evaluation inputs: rules, per-tick readings, each instance's ``first_ts`` and the end time.

    ``sample_count`` determines the number of tasks and ``slice_seconds`` the size of each window
    partition. Neither affects the results.
    """

    rules: Sequence[Rule]
    readings: DataFrame
    instances: DataFrame
    end: Column
    sample_count: int
    slice_seconds: int = SECONDS_PER_HOUR

    @classmethod
    def of(cls, samples: DataFrame, rules: Sequence[Rule]) -> Self:
        """Build a timeline covering the full history of a samples table."""
        ts_range_aggs = F.min("ts").alias("first_ts"), F.max("ts").alias("ts")
        instances = materialize(samples.groupBy("instance").agg(*ts_range_aggs))
        readings = get_latest_reading_per_tick(samples, rules)
        return cls(
            rules,
            readings,
            instances.drop("ts"),
            latest_ts_subquery(instances),
            samples.count(),
        )

    @property
    def workload(self) -> int:
        """Upper bound on evaluations, counting each reading once per rule on its series."""
        rules_per_series = Counter(rule.series for rule in self.rules)
        return self.sample_count * max(rules_per_series.values(), default=0)


def _slice_alert_events(timeline: Timeline, slice_ticks: Column) -> DataFrame:
    """Assign each alert's readings, plus a null-valued event at its first tick, to time slices."""
    rules = timeline.rules
    readings = timeline.readings.select(
        "instance", "tick", "ts", "value", explode_matching_rules(rules)
    )
    start_events = timeline.instances.select(
        "instance",
        ceil_step("first_ts", TICK_SECONDS).alias("tick"),
        explode_all_rules(rules),
    )
    tick = col("tick")
    stale_at = ceil_step(add_seconds("ts", col("lookback_seconds")), TICK_SECONDS)
    slices = sequence(
        floor_div(tick, slice_ticks), floor_div(tick + col("reach_ticks"), slice_ticks)
    )
    events = readings.unionByName(start_events, allowMissingColumns=True)
    return with_rule_columns(events, rules).select(
        "rule_no",
        "instance",
        "tick",
        "value",
        coalesce(stale_at, tick).alias("stale_at"),
        explode(slices).alias("slice"),
    )


def _build_reading_spans(timeline: Timeline) -> DataFrame:
    """Build half-open tick spans ``[start, stop)``, each with a single ``reading`` or null.

    A slice's spans are contiguous, from ``reach_ticks`` before its start to its end.
    """
    # Slices are at least 4x reach_ticks long, so at most a quarter of the readings are duplicated.
    min_slice_ticks = col("reach_ticks") * 4
    slice_ticks = greatest(lit(timeline.slice_seconds // TICK_SECONDS), min_slice_ticks)
    tick_window = Window.partitionBy(*SLICE_KEY).orderBy(
        "tick", asc_nulls_first("value")
    )
    events = _slice_alert_events(timeline, slice_ticks).withColumns(
        {
            "next_tick": lead("tick").over(tick_window),
            "follows_silence": (row_number().over(tick_window) == 1)
            & isnotnull("value"),
        }
    )

    def make_span(start: Column, stop: Column, reading: Column) -> Column:
        return struct(
            start.alias("start"), stop.alias("stop"), reading.alias("reading")
        )

    slice_start = col("slice") * slice_ticks
    null_reading = lit(None).cast("double")
    slice_stop = least(
        slice_start + slice_ticks, floor_step(timeline.end, TICK_SECONDS) + 1
    )
    event_stop = least("next_tick", "limit")
    leading_gap_start = when(col("follows_silence"), slice_start - col("reach_ticks"))
    leading_gap = make_span(leading_gap_start, least("tick", "limit"), null_reading)
    fresh_span = make_span(col("tick"), least("stale_at", event_stop), col("value"))
    trailing_gap = make_span(col("stale_at"), event_stop, null_reading)
    return (
        with_rule_columns(events, timeline.rules)
        .withColumns({"slice_start": slice_start, "limit": slice_stop})
        .select("*", inline(array(leading_gap, fresh_span, trailing_gap)))
        .filter("start < stop")
    )


def build_state_spans(timeline: Timeline) -> DataFrame:
    """Build half-open tick spans ``[start, stop)``, each with a single ``state`` and ``reading``.

    ``is_change`` flags spans that begin with a transition from ``previous_state``. A slice with
    no events in range has no spans, because the state cannot change within it.
    """
    start, stop = col("start"), col("stop")
    is_breach = coalesce(
        breaches_threshold(col("reading")), col("no_data_state") == ALERTING
    )
    span_window = Window.partitionBy(*SLICE_KEY).orderBy("start")
    preceding_window = span_window.rowsBetween(Window.unboundedPreceding, -1)
    last_non_breach_stop = F.max(when(~col("breaches"), stop)).over(preceding_window)
    breach_since = coalesce(
        last_non_breach_stop, F.min(start).over(preceding_window), start
    )
    is_change = (start >= col("slice_start")) & ~col("state").eqNullSafe(
        col("previous_state")
    )
    return (
        _build_reading_spans(timeline)
        .withColumn("breaches", is_breach)
        .withColumn("fires_at", breach_since + col("hold_ticks"))
        .withColumn("state_before", lag(_state_at(stop - 1)).over(span_window))
        .select(
            *SLICE_KEY, "slice_start", "reading", "fires_at", inline(_split_at_firing())
        )
        .withColumn("is_change", is_change)
        .withColumn("start", greatest(start, "slice_start"))
        .filter(start < stop)
    )


def _state_at(tick: Column) -> Column:
    breach_state = when(tick >= col("fires_at"), ALERTING).otherwise(PENDING)
    return (
        when(col("breaches"), breach_state)
        .when(isnull("reading"), NO_DATA)
        .otherwise(NORMAL)
    )


def _split_at_firing() -> Column:
    """Split a span in two at the tick where the alert fires. The second part is usually empty."""
    start = col("start")
    stop = col("stop")
    fires_at = col("fires_at")
    fires_within_span = col("breaches") & (fires_at > start) & (fires_at < stop)
    split_tick = when(fires_within_span, fires_at).otherwise(stop)

    def make_span(
        span_start: Column, span_stop: Column, state: Column, previous_state: Column
    ) -> Column:
        return struct(
            span_start.alias("start"),
            span_stop.alias("stop"),
            state.alias("state"),
            previous_state.alias("previous_state"),
        )

    return array(
        make_span(start, split_tick, _state_at(start), col("state_before")),
        make_span(split_tick, stop, lit(ALERTING), lit(PENDING)),
    )


def find_state_transitions(timeline: Timeline) -> DataFrame:
    """Return each alert's first tick and every tick at which its state changes."""
    tick = step_time("start", TICK_SECONDS).alias("tick")
    transitions = with_rule_columns(
        build_state_spans(timeline).filter("is_change"), timeline.rules
    ).select(*ALERT_KEY, tick, "state", "previous_state", "reading", "severity")
    return scale_shuffle_partitions(transitions, timeline.workload)
