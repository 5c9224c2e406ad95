"""Check exact quantiles, sketch-based estimates and splits against Python reference results."""

import math
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from cohortlens.domain import NUMERIC_FEATURES
from cohortlens.operators.clicks import estimate_weekly_reach
from cohortlens.operators.quantiles import exact_quantiles
from cohortlens.plans import measures_sql, monitoring_sql
from cohortlens.plans.exploration import approx_active_students, approx_describe_facts
from cohortlens.plans.feature_table import approx_feature_medians
from cohortlens.plans.monitoring import approx_latency_percentiles
from cohortlens.sources.tables import read_table
from tests.support import make_df, collect_rows, sample_dir, run_duckdb_query

QUANTILES = {"least": 0.0, "p25": 0.25, "p50": 0.5, "p90": 0.9, "greatest": 1.0}
VALUE_STRATEGY = st.floats(-1e9, 1e9) | st.integers(-3, 3).map(float) | st.none()


@given(st.lists(st.lists(VALUE_STRATEGY, max_size=40), min_size=3, max_size=8))
@example(
    [[1, 2, 3, 10], [None], [0.0, -0.0, 5e-324, -5e-324], [1e9 + n for n in range(99)]]
)
def test_exact_quantiles_interpolate_like_numpy(spark, groups):
    rows = [
        (group_id, value) for group_id, group in enumerate(groups) for value in group
    ]
    quantiles_df = exact_quantiles(
        make_df(spark, rows, "g int, x double"), ["g"], "x", QUANTILES
    )
    non_null = {
        group_id: [x for x in group if x is not None]
        for group_id, group in enumerate(groups)
    }
    assert {row.g: list(row[1:]) for row in quantiles_df.collect()} == {
        group_id: pytest.approx(
            np.quantile(values, list(QUANTILES.values())).tolist(), rel=1e-12
        )
        for group_id, values in non_null.items()
        if values
    }


def assert_near_rank(estimate, values, quantile, rank_error):
    assert min(values) <= estimate <= max(values)
    assert (
        sum(value < estimate for value in values)
        <= (quantile + rank_error) * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (quantile - rank_error) * len(values) - 1
    )


def test_approx_medians_are_within_rank_error(spark):
    data_dir = sample_dir("sf0.01")
    rows = run_duckdb_query(
        data_dir, f"{measures_sql.ENROLMENT_FEATURES} WHERE target_label IS NOT NULL"
    )
    estimates = approx_feature_medians(spark, data_dir).collect()
    assert [row.measure for row in estimates] == NUMERIC_FEATURES
    for feature, non_null_count, fill_value in estimates:
        values = [row[feature] for row in rows if row[feature] is not None]
        assert non_null_count == len(values)
        assert_near_rank(fill_value, values, 0.5, 0.001)


def test_fact_profiles_have_exact_moments_and_approx_quartiles(spark, awkward_dir):
    profiles = approx_describe_facts(spark, awkward_dir).collect()
    assert len(profiles) == 2 * 2 * 3
    table_names = {row.table_name for row in profiles}
    tables = {
        name: collect_rows(read_table(spark, awkward_dir, name)) for name in table_names
    }
    for row in profiles:
        batch_rows = [
            fact for fact in tables[row.table_name] if fact["batch_no"] == row.batch_no
        ]
        column_values = [fact[row.column_name] for fact in batch_rows]
        values = [value for value in column_values if value is not None]
        assert (row.value_count, row.missing_count) == (
            len(values),
            column_values.count(None),
        )
        assert (row.mean, row.std) == pytest.approx(
            (np.mean(values), np.std(values, ddof=1))
        )
        for quantile, estimate in [(0.25, row.p25), (0.5, row.p50), (0.75, row.p75)]:
            assert_near_rank(estimate, values, quantile, 0.01)


def test_approx_latency_percentiles_are_within_rank_error(spark):
    data_dir = sample_dir("sf0.01")
    latencies = defaultdict(list)
    for row in run_duckdb_query(data_dir, monitoring_sql.COUNTED_REQUESTS):
        if row["latency"] is not None:
            hour = row["ts"].replace(minute=0, second=0, microsecond=0)
            latencies[row["instance"], hour].append(row["latency"])
    estimates = collect_rows(approx_latency_percentiles(spark, data_dir))
    assert len(estimates) == len(latencies)
    for row in estimates:
        values = latencies[row["instance"], row["hour_start"]]
        assert (row["latency_count"], row["max_seconds"]) == (len(values), max(values))
        for percentile in (50, 95, 99):
            assert_near_rank(
                row[f"p{percentile}_seconds"], values, percentile / 100, 0.002
            )


def test_approx_distinct_student_counts_are_within_tolerance(spark, awkward_dir):
    ids_by_week = defaultdict(list)
    for row in run_duckdb_query(
        awkward_dir, f"{measures_sql.CLICKS} WHERE {measures_sql.HAS_KEY}"
    ):
        if row["day_no"] is not None:
            week_key = row["code_module"], row["code_presentation"], row["day_no"] // 7
            ids_by_week[week_key].append(row["id_student"])
    estimates = approx_active_students(spark, awkward_dir).collect()
    assert len(estimates) == len(ids_by_week)
    for row in estimates:
        cumulative_ids = [
            ids
            for week_key, ids in ids_by_week.items()
            if week_key[:2] == row[:2] and week_key <= row[:3]
        ]
        assert row.interaction_count == len(ids_by_week[row[:3]])
        assert row.active_students == pytest.approx(
            len(set(ids_by_week[row[:3]])), rel=0.05, abs=3
        )
        assert row.reached_students == pytest.approx(
            len(set().union(*cumulative_ids)), rel=0.05, abs=3
        )


def test_high_cardinality_estimates_ignore_duplicates_and_row_order(spark):
    clicks_df = spark.range(60_000, numPartitions=1).selectExpr(
        "'ART' AS code_module",
        "'2023A' AS code_presentation",
        "id AS id_student",
        "double(id % 2 * 7) AS date",
    )
    baseline = estimate_weekly_reach(clicks_df).orderBy("week").collect()
    with_duplicates = (
        estimate_weekly_reach(clicks_df.union(clicks_df).repartition(5))
        .orderBy("week")
        .collect()
    )
    assert [row[4:] for row in baseline] == [row[4:] for row in with_duplicates]
    assert baseline[1][4:] == pytest.approx((30_000, 60_000), rel=0.05)
