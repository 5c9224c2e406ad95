"""Jobs that apply the alert rules to the metric history."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators.alert_rules import (
    Rule,
    collect_active_rules,
    evaluate_current_rules,
)
from cohortlens.operators.alerts import Timeline, find_state_transitions
from cohortlens.operators.incidents import (
    aggregate_episode_traffic,
    find_alert_episodes,
)
from cohortlens.sources.tables import read_table, read_tables
from cohortlens.sources.workspace import new_scratch_path, publish


def _load_samples_and_rules(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[Rule]]:
    samples, rules = read_tables(
        spark, data_dir, ["metric_samples", "alert_rules"]
    ).values()
    return samples, collect_active_rules(rules)


def threshold_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every active rule against each instance's latest reading, for a status page."""
    return evaluate_current_rules(*_load_samples_and_rules(spark, data_dir))


def write_state_changes(
    samples: DataFrame, rules: list[Rule], output_dir: str
) -> DataFrame:
    """Replay the rules over the samples and write the state transitions, overwriting earlier output."""
    return publish(
        find_state_transitions(Timeline.of(samples, rules)),
        f"{output_dir}/state_changes",
    )


def evaluate_alert_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Record every transition between Normal, Pending, Alerting and NoData in the metric history."""
    samples, rules = _load_samples_and_rules(spark, data_dir)
    return write_state_changes(
        samples, rules, output_dir or new_scratch_path(spark, "alerts")
    )


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each alert episode with its start, end and worst reading."""
    return find_alert_episodes(Timeline.of(*_load_samples_and_rules(spark, data_dir)))


def requests_during_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the affected instance's requests, errors and latency during each alert episode."""
    timeline = Timeline.of(*_load_samples_and_rules(spark, data_dir))
    log = read_table(spark, data_dir, "request_log")
    return aggregate_episode_traffic(find_alert_episodes(timeline), log, timeline.end)
