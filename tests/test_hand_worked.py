"""Small test cases with hand-computed expected results, independent of the reference SQL."""

import math

import pytest

from cohortlens.plans import alerting, exploration, experiments, monitoring
from tests.awkward_data import make_rule_row, make_run_row
from tests.support import ts_at, collect_rows, write_tables


def values(df, *columns: str) -> list[tuple]:
    return sorted(tuple(row.values()) for row in collect_rows(df.select(*columns)))


def make_sample_rows(series: str, readings: list[tuple]) -> list[tuple]:
    return [
        (ts_at(second), series, "a", value, ts_at(9000)) for second, value in readings
    ]


def make_log_row(
    request_id: int, second: int, status: str, latency: float | None, instance="a"
) -> dict:
    timestamps = {"ts": ts_at(second), "received_at": ts_at(second)}
    outcome = {"status": status, "latency_seconds": latency}
    return {"request_id": request_id, "instance": instance, **timestamps, **outcome}


@pytest.fixture(scope="module")
def outage_dir(tmp_path_factory) -> str:
    """Write an outage scenario: up, down at 40s, up at 100s, no data for 900s, then down."""
    readings = [
        (10, 1),
        (40, 0),
        (40, -1),
        (70, math.nan),
        (100, 1),
        (1000, 0),
        (1045, None),
    ]
    up_samples = make_sample_rows("api_up", readings)
    log = [
        make_log_row(1, 49, "error", 9.0),
        *[make_log_row(2, 50, "error", 3.0)] * 2,
        make_log_row(3, 99, "success", 1.0),
        make_log_row(4, 99, "success", None),
        make_log_row(5, 60, "rejected", 9.0),
        make_log_row(6, 60, "error", 9.0, instance="b"),
        make_log_row(7, 100, "error", 9.0),
    ]
    rules = [make_rule_row(1, "api_up", "lt", 1.0, 10, 600, "NoData")]
    data_dir = tmp_path_factory.mktemp("outage")
    return write_tables(
        data_dir, metric_samples=up_samples, request_log=log, alert_rules=rules
    )


def test_availability_is_time_weighted(spark, outage_dir):
    (row,) = monitoring.instance_availability(spark, outage_dir).collect()
    assert (row.up_seconds, row.down_seconds, row.unknown_seconds) == (630, 105, 300)
    assert row.outages == 2
    assert row.availability == pytest.approx(6 / 7)


def test_reports_only_gaps_longer_than_thirty_seconds(spark, outage_dir):
    gaps_df = monitoring.no_data_gaps(spark, outage_dir)
    assert values(
        gaps_df, "gap_start", "gap_seconds", "is_open", "exceeds_lookback"
    ) == [
        (ts_at(40), 60, False, False),
        (ts_at(100), 900, False, True),
        (ts_at(1000), 45, True, False),
    ]


def test_dashboard_forward_fills_for_under_ten_minutes(spark, outage_dir):
    forward_filled = [(ts_at(second), 1, ts_at(100)) for second in range(120, 661, 60)]
    series_df = monitoring.dashboard_series(spark, outage_dir)
    assert values(series_df, "step_time", "value", "sample_ts") == [
        (ts_at(60), 0, ts_at(40)),
        *forward_filled,
        (ts_at(1020), 0, ts_at(1000)),
    ]


def test_alert_window_includes_fired_at_and_excludes_resolved_at(spark, outage_dir):
    impact_df = alerting.requests_during_alerts(spark, outage_dir).drop(
        "rule_id", "instance"
    )
    columns = (
        "fired_at resolved_at requests errors mean_latency_seconds max_latency_seconds"
    )
    assert values(impact_df, *columns.split()) == [
        (ts_at(50), ts_at(100), 3, 1, 2.0, 3.0),
        (ts_at(1010), None, 0, 0, None, None),
    ]


def test_counter_decrease_is_treated_as_reset(spark, tmp_path):
    readings = [
        (0, 10),
        (100, 25),
        (100, 40),
        (299, 4),
        (300, 10),
        (400, None),
        (2000, 10),
    ]
    counter_and_gauge = make_sample_rows("cpu_total", readings) + make_sample_rows(
        "cpu", readings
    )
    data_dir = write_tables(tmp_path, metric_samples=counter_and_gauge)
    columns = "window_start step_count reset_count increase rate_per_second"
    assert values(monitoring.counter_increase(spark, data_dir), *columns.split()) == [
        (ts_at(0), 2, 1, 34, 34 / 300),
        (ts_at(300), 1, 0, 6, 0.02),
        (ts_at(1800), 1, 0, 0, 0),
    ]


def test_quantiles_are_interpolated_within_a_bucket(spark, tmp_path):
    latencies = [0.1] * 6 + [0.2] * 8 + [2.0] * 5 + [60.0]
    log = [
        make_log_row(request_id, 0, "success", latency)
        for request_id, latency in enumerate(latencies)
    ]
    data_dir = write_tables(tmp_path, request_log=log)
    quantiles_df = monitoring.latency_quantiles_from_buckets(spark, data_dir)
    assert values(quantiles_df, "percentile", "latency_count", "estimate_seconds") == [
        (50, 20, pytest.approx(0.175)),
        (95, 20, 2.5),
        (99, 20, 10),
    ]


def test_join_key_audit_distinguishes_null_from_unmatched_keys(spark, tmp_path):
    art, bio = ("ART", "2023A"), ("BIO", "2023A")
    data_dir = write_tables(
        tmp_path,
        courses=[art],
        assessments=[(1, *art), (2, None, "2023A")],
        student_info=[(*art, 1), (*bio, 1), (*bio, 2)],
        student_registration=[(*art, 1), (*art, 9)],
        student_assessment=[(1, 1), (1, 1), (1, 2), (2, 1), (7, 1), (None, 1)],
        student_vle=[(*art, 1), ("art", "2023A", 1), ("art", "2023A", 1), (*art, None)],
    )
    count_columns = (
        "source_rows null_key_rows matched_rows unmatched_rows unmatched_keys"
    )
    columns = f"source_table target_table {count_columns}"
    assert values(exploration.join_key_audit(spark, data_dir), *columns.split()) == [
        ("student_assessment", "assessments", 6, 1, 4, 1, 1),
        ("student_assessment", "student_info", 6, 3, 2, 1, 1),
        ("student_info", "courses", 3, 0, 1, 2, 1),
        ("student_info", "student_registration", 3, 0, 1, 2, 2),
        ("student_registration", "student_info", 2, 0, 1, 1, 1),
        ("student_vle", "student_info", 4, 1, 1, 2, 1),
    ]


@pytest.fixture(scope="module")
def runs_dir(tmp_path_factory) -> str:
    runs = [
        *[
            make_run_row(
                5, "a", 10, 0.1, 0.75, [(2, 0.5), (1, 0.5), (None, 0.1), (3, math.nan)]
            )
        ]
        * 2,
        make_run_row(6, "a", 10, 0.2, 0.75, [(4, 0.25)]),
        make_run_row(1, "a", 20, 0.1, 0.75, [(5, 0.25)]),
        make_run_row(2, "a", 0, 0.2, 0.25, []),
        make_run_row(3, "a", 0, 0.2, math.nan, [(9, 0.0)]),
        make_run_row(7, "a ", 0, None, 0.5, None),
        make_run_row(8, "a ", 0, 0.1, 0.0, None),
        make_run_row(9, "broken", 0, 0.3, None, None),
    ]
    return write_tables(tmp_path_factory.mktemp("runs"), training_runs=runs)


def test_best_runs_breaks_ties_by_earliest_run_then_lowest_id(spark, runs_dir):
    best_df = experiments.best_runs(spark, f"{runs_dir}/training_runs.parquet")
    assert values(
        best_df, "experiment", "run_id", "f1_score", "run_count", "scored_count"
    ) == [("a", 5, 0.75, 5, 4), ("a ", 7, 0.5, 2, 2)]


def test_comparison_includes_best_runs_with_null_hyperparameters(spark, runs_dir):
    comparison_df = experiments.compare_run_settings(spark, runs_dir).drop(
        "hidden_units", "dropout"
    )
    assert values(comparison_df, "*") == [
        (0.1, 3, 2, 1, 3, 0.5, 0.5 / 3, 2, 3.0, 0.375),
        (0.2, 3, 1, 0, 2, 0.5, 0.25, 1, 4.0, 0.25),
        (0.3, 1, 1, 0, 0, None, None, 0, None, None),
    ]
