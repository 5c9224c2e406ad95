"""Stored tables end up the same whatever happens on the way."""

import pytest
from pyspark.sql.functions import col

from cohortlens.functions.times import SECONDS_PER_DAY
from cohortlens.operators.merging import merge_clicks
from cohortlens.plans import deliveries, deliveries_sql
from cohortlens.sources.stored import AppendTable, partition_by_course
from cohortlens.sources.tables import read_table
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    ts_at,
    run_duckdb_query,
    stopping_at_write,
    read_table_rows,
    touched_parts,
    write_tables,
)


def test_clicks_merge_in_any_order_and_count_once(spark, awkward_dir, tmp_path):
    clicks = read_table(spark, awkward_dir, "student_vle")
    table = deliveries.click_store(spark, str(tmp_path))
    for batch_no in (5, 1, 5, 2):
        merge_clicks(table, batch_no, clicks.filter(col("batch_no") == batch_no))
    expected = run_duckdb_query(awkward_dir, deliveries_sql.MERGED_ACTIVITY)
    assert_same_rows(table.read().select(*expected[0]), expected)


@pytest.mark.parametrize(
    "job, statement, failing_write",
    [
        (deliveries.merge_activity_batches, deliveries_sql.MERGED_ACTIVITY, 2),
        (deliveries.merge_active_days, deliveries_sql.ACTIVE_DAY_GROWTH, 4),
        (deliveries.refresh_enrolment_features, deliveries_sql.REFRESHED_ENROLMENTS, 2),
        (deliveries.upsert_metric_rollups, deliveries_sql.METRIC_ROLLUPS, 4),
    ],
    ids=["clicks", "days", "enrolments", "rollups"],
)
def test_a_stopped_job_resumes_and_a_finished_one_writes_nothing(
    spark, awkward_dir, tmp_path, job, statement, failing_write
):
    with stopping_at_write(failing_write), pytest.raises(InterruptedError):
        job(spark, awkward_dir, str(tmp_path))
    job(spark, awkward_dir, str(tmp_path))
    with stopping_at_write(1):
        assert_same_rows(
            job(spark, awkward_dir, str(tmp_path)),
            run_duckdb_query(awkward_dir, statement),
        )


def test_an_hour_that_was_still_filling_is_completed_by_the_next_run(
    spark, awkward_dir, tmp_path
):
    samples = sorted(
        read_table_rows(awkward_dir, "metric_samples"),
        key=lambda row: row["received_at"],
    )
    so_far = write_tables(
        tmp_path / "so_far", metric_samples=samples[: len(samples) // 4]
    )
    deliveries.upsert_metric_rollups(spark, so_far, str(tmp_path / "store"))
    rollups = deliveries.upsert_metric_rollups(
        spark, awkward_dir, str(tmp_path / "store")
    )
    assert_same_rows(
        rollups, run_duckdb_query(awkward_dir, deliveries_sql.METRIC_ROLLUPS)
    )


def test_each_active_day_is_stored_once(spark, awkward_dir, tmp_path):
    report = deliveries.merge_active_days(spark, awkward_dir, str(tmp_path)).collect()
    days = AppendTable(spark, str(tmp_path / "active_days")).read().collect()
    assert len(days) == len(set(days)) == max(row.stored_days for row in report)


def test_a_refresh_writes_only_the_affected_enrolments(spark, awkward_dir, tmp_path):
    result = deliveries.refresh_enrolment_features(spark, awkward_dir, str(tmp_path))
    written = AppendTable(spark, str(tmp_path / "enrolments")).latest()
    assert written.count() == result.filter("refreshed").count() < result.count()


def test_a_late_file_with_earlier_arrivals_is_applied(spark, tmp_path):
    first = [
        (ts_at(10), "cpu", "a", 1.0, ts_at(10)),
        (ts_at(3000), "cpu", "a", 2.0, ts_at(3000)),
    ]
    late = (ts_at(900), "cpu", "b", 3.0, ts_at(900))
    for name, samples in {"first": first, "all": [*first, late]}.items():
        data_dir = write_tables(tmp_path / name, metric_samples=samples)
        rollups = deliveries.upsert_metric_rollups(
            spark, data_dir, str(tmp_path / "store")
        )
    assert sorted(row.last_value for row in rollups.collect()) == [1, 2, 3]


def test_a_used_store_takes_new_changed_and_removed_enrolments_and_a_late_delivery(
    spark, awkward_dir, tmp_path
):
    tables = generate_edge_case_tables()
    tables["student_info"] = [*tables["student_info"][25:], ("ART", "2023A", 7)]
    tables["student_registration"] = tables["student_registration"][:-20]
    for facts in ("student_vle", "student_assessment"):
        tables[facts] = [row for row in tables[facts] if row[-1] != 1]
    store = str(tmp_path / "store")
    deliveries.refresh_enrolment_features(
        spark, write_tables(tmp_path / "before", **tables), store
    )
    reused = deliveries.refresh_enrolment_features(spark, awkward_dir, store)
    assert_same_rows(
        reused, run_duckdb_query(awkward_dir, deliveries_sql.REFRESHED_ENROLMENTS)
    )


@pytest.mark.parametrize(
    "job, step, table",
    [
        (deliveries.merge_activity_batches, "merge_clicks", "click_measures"),
        (deliveries.merge_active_days, "add_active_days", "active_days"),
        (deliveries.refresh_enrolment_features, "refresh_enrolments", "enrolments"),
        (deliveries.upsert_metric_rollups, "update_rollups", "readings"),
    ],
    ids=["clicks", "days", "enrolments", "rollups"],
)
def test_a_delivery_for_one_course_or_day_opens_and_writes_no_other(
    spark, tmp_path, monkeypatch, job, step, table
):
    tables = generate_edge_case_tables()
    apply = getattr(deliveries, step)
    last_delivery = {}
    tables["student_vle"].append((*tables["student_info"][20][:3], 1, "200", "3", 6))
    tables["metric_samples"] = [
        (ts_at(day * SECONDS_PER_DAY), "cpu", "a", 1.0, ts_at(day * SECONDS_PER_DAY))
        for day in range(3)
    ]
    data_dir = write_tables(tmp_path / "data", **tables)

    def watched(*arguments):
        with touched_parts() as touched:
            apply(*arguments)
        last_delivery.update(touched)

    monkeypatch.setattr(deliveries, step, watched)
    job(spark, data_dir, str(tmp_path / "store"))
    course = (
        read_table(spark, data_dir, "student_vle")
        .filter("batch_no = 6")
        .select(partition_by_course())
    )
    part = (
        ts_at(2 * SECONDS_PER_DAY).timestamp() // SECONDS_PER_DAY
        if table == "readings"
        else course.first()[0]
    )
    assert last_delivery[table] == {part}
