"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql.functions import col, lit

from cohortlens.domain import ENROLMENT_KEY
from cohortlens.operators.clicks import to_click_summaries, merge_click_summaries
from cohortlens.operators.sizing import ROWS_PER_TASK_CONF
from cohortlens.plans import alerting, evaluation, exploration, measures, monitoring
from cohortlens.plans.measures_sql import WEEKLY_ACTIVITY_SNAPSHOTS
from cohortlens.session import scoped_settings
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    count_tasks_by_stage,
    write_tables,
)


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        measures.enrolment_features,
        measures.features_as_of_day,
        measures.weekly_activity_snapshots,
        exploration.results_by_assessment,
        exploration.activity_by_resource_type,
        exploration.join_key_audit,
        evaluation.served_prediction_quality,
        monitoring.dashboard_series,
        monitoring.instance_availability,
        monitoring.latency_histogram,
        alerting.threshold_breaches,
        alerting.requests_during_alerts,
    ],
    ids=lambda job: job.__name__,
)
def test_no_forced_broadcast_cross_join_python_udf_or_unbounded_aggregate(
    spark, awkward_dir, job
):
    unscalable_pattern = (
        r"Broadcast|Cartesian|EvalPython|collect_list|collect_set|percentile\("
    )
    assert not re.findall(
        unscalable_pattern, get_physical_plan(job(spark, awkward_dir))
    )


def test_click_log_is_scanned_once_with_column_pruning(spark, awkward_dir):
    with scoped_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(measures.enrolment_features(spark, awkward_dir))
    (scan,) = [line for line in plan.splitlines() if "student_vle.parquet" in line]
    assert "id_site" not in scan and "batch_no" not in scan


def test_hot_key_aggregates_to_one_row_per_day_block(spark):
    clicks_df = spark.range(200_000).select(
        *(lit("robot").alias(name) for name in ENROLMENT_KEY),
        (col("id") % 256).cast("double").alias("date"),
        lit(1.0).alias("sum_click"),
    )
    assert merge_click_summaries(to_click_summaries(clicks_df)).count() == 4


@pytest.mark.parametrize("count, expected", [(1100, 11), (2300, 23)])
def test_backfill_task_count_scales_with_click_log_size(
    spark, tmp_path, count, expected
):
    clicks = [
        ("AAA", "2024A", n % 50, 1, str(n % 97 - 9), str(n % 5), 1)
        for n in range(count)
    ]
    data_dir = write_tables(tmp_path, student_vle=clicks)
    with scoped_settings(spark, {ROWS_PER_TASK_CONF: "100"}):
        task_counts, rows = count_tasks_by_stage(
            spark, lambda: measures.weekly_activity_snapshots(spark, data_dir)
        )
    assert task_counts.count(expected) >= 2
    assert_same_rows(rows, run_duckdb_query(data_dir, WEEKLY_ACTIVITY_SNAPSHOTS))


def test_watchlist_limit_is_applied_before_shuffle(spark, awkward_dir):
    plan = get_physical_plan(evaluation.at_risk_watchlist(spark, awkward_dir))
    assert re.search(r"WindowGroupLimit .* 15, Partial", plan)
