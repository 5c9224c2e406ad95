"""Threshold alert rules and their evaluation against the latest readings."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, get, try_element_at, when

from cohortlens import limits
from cohortlens.functions.literals import typed_literal
from cohortlens.functions.times import add_seconds
from cohortlens.operators.readings import (
    SERIES_KEY,
    latest_ts_subquery,
    latest_reading_aggs,
    filter_valid_samples,
)

# Rules are evaluated at every multiple of this many seconds.
TICK_SECONDS = 5

# An alert is a rule applied to one instance.
ALERT_KEY = ["rule_id", "instance"]

_RULE_TYPE = (
    "struct<rule_id: bigint, series: string, comparator: string, threshold: double,"
    " lookback_seconds: int, no_data_state: string, severity: string,"
    " hold_ticks: bigint, reach_ticks: bigint>"
)


class Rule(NamedTuple):
    """An active (unpaused) rule from the rules table."""

    rule_id: int
    series: str
    comparator: str
    threshold: float
    hold_seconds: int
    lookback_seconds: int
    no_data_state: str
    severity: str

    @property
    def hold_ticks(self) -> int:
        """Number of ticks from the start of a breach to its first Alerting tick."""
        return math.ceil(self.hold_seconds / TICK_SECONDS)

    @property
    def reach_ticks(self) -> int:
        """Number of ticks after a reading during which it can still affect a state transition."""
        return self.hold_ticks + math.ceil(self.lookback_seconds / TICK_SECONDS)


def collect_active_rules(rules_df: DataFrame) -> list[Rule]:
    """Collect the unpaused rules to the driver."""
    active_df = rules_df.filter(~col("is_paused")).select(*Rule._fields)
    return [Rule(*row) for row in limits.RULE_LIMIT.collect(active_df)]


def with_rule_columns(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the columns of the rule at index ``rule_no``, so only the index needs to be shuffled."""
    rule_records = [
        {
            **rule._asdict(),
            "hold_ticks": rule.hold_ticks,
            "reach_ticks": rule.reach_ticks,
        }
        for rule in rules
    ]
    rule = get(typed_literal(rule_records, f"array<{_RULE_TYPE}>"), "rule_no")
    return df.withColumn("rule", rule).select(*df.columns, "rule.*")


def explode_all_rules(rules: Sequence[Rule]) -> Column:
    """Generate one ``rule_no`` row per rule."""
    return explode(typed_literal(list(range(len(rules))), "array<int>")).alias(
        "rule_no"
    )


def explode_matching_rules(rules: Sequence[Rule]) -> Column:
    """Generate one ``rule_no`` row per rule that monitors the input row's series."""
    indices_by_series: dict[str, list[int]] = {}
    for index, rule in enumerate(rules):
        indices_by_series.setdefault(rule.series, []).append(index)
    matching_indices = try_element_at(
        typed_literal(indices_by_series, "map<string, array<int>>"), "series"
    )
    return explode(matching_indices).alias("rule_no")


def filter_monitored_samples(samples: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the valid samples whose series is monitored by at least one rule."""
    return filter_valid_samples(samples).filter(
        col("series").isin(sorted({rule.series for rule in rules}))
    )


def breaches_threshold(value: Column) -> Column:
    """Check whether a value is strictly below (``lt``) or above the rule's threshold."""
    threshold = col("threshold")
    return when(col("comparator") == "lt", value < threshold).otherwise(
        value > threshold
    )


def evaluate_current_rules(samples: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Compute the ``verdict`` for each rule and instance as of the latest sample timestamp."""
    latest_ts = latest_ts_subquery(samples)
    max_lookback = max((rule.lookback_seconds for rule in rules), default=0)
    recent_samples = filter_monitored_samples(samples, rules).filter(
        col("ts") > add_seconds(latest_ts, -max_lookback)
    )
    alerts = (
        samples.select("instance")
        .distinct()
        .select("instance", explode_all_rules(rules))
    )
    is_fresh = col("ts") > add_seconds("evaluated_at", -col("lookback_seconds"))
    return (
        with_rule_columns(alerts, rules)
        .withColumn("evaluated_at", latest_ts)
        .join(
            recent_samples.groupBy(*SERIES_KEY).agg(*latest_reading_aggs()),
            SERIES_KEY,
            "left",
        )
        .select(
            *ALERT_KEY,
            "series",
            "threshold",
            "severity",
            "evaluated_at",
            when(is_fresh, col("value")).alias("reading"),
            when(is_fresh, col("ts")).alias("reading_ts"),
            when(
                is_fresh,
                when(breaches_threshold(col("value")), "breach").otherwise("ok"),
            )
            .otherwise("no_data")
            .alias("verdict"),
        )
    )
