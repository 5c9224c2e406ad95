"""Shared test helpers for sample data, DuckDB reference queries and row comparison."""

import math
import os
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortlens.sources import stored
from cohortlens.sources.schemas import raw_schema

BASE_TIME = datetime(2025, 1, 1, tzinfo=UTC)


def sample_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def ts_at(seconds: float) -> datetime:
    return BASE_TIME + timedelta(seconds=seconds)


def make_arrow_table(rows: list, schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(data_dir: Path, **tables: list) -> str:
    """Write each table as Parquet using its raw schema and return the data directory."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, raw_schema(name)), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def arrow_to_rows(table: pa.Table) -> list[dict]:
    utc_type = pa.timestamp("us", "UTC")
    fields = [
        f.with_type(utc_type) if pa.types.is_timestamp(f.type) else f
        for f in table.schema
    ]
    return table.cast(pa.schema(fields)).to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return arrow_to_rows(df.toArrow())


def run_duckdb_query(data_dir: str, query: str) -> list[dict]:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in query:
                conn.read_parquet(str(path)).create_view(path.stem)
        return arrow_to_rows(pa.table(conn.sql(query)))


@contextmanager
def stopping_at_write(number: int, after: bool = False):
    """Simulate a crash just before (or after) the nth commit, counted across all stored tables."""
    original_publish = stored.AppendTable._publish
    call_counter = count(1)

    def publish_or_fail(*args):
        should_fail = next(call_counter) == number
        if after or not should_fail:
            original_publish(*args)
        if should_fail:
            raise InterruptedError

    with patch.object(stored.AppendTable, "_publish", publish_or_fail):
        yield


@contextmanager
def touched_parts():
    """Record the partitions each stored table reads or writes, keyed by table directory name."""
    accessed = defaultdict(set)
    scan = stored.AppendTable._scan
    write = stored.AppendTable._write

    def record_access(table, locations):
        accessed[Path(table.path).name].update(
            int(partition) for partition, _ in locations
        )
        return locations

    with (
        patch.object(
            stored.AppendTable,
            "_scan",
            lambda t, index, locations: scan(t, index, record_access(t, locations)),
        ),
        patch.object(
            stored.AppendTable, "_write", lambda t, df: record_access(t, write(t, df))
        ),
    ):
        yield accessed


def accuracy_gain_over_baseline(rows: list[dict]) -> float:
    labels = [
        row.get("target_label") or ["At_Risk", "Good"][row["target"]] for row in rows
    ]
    num_correct = sum(label == row["prediction"] for label, row in zip(labels, rows))
    return (num_correct - max(Counter(labels).values())) / len(rows)


def _sort_key(value):
    if isinstance(value, list):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return 1, float(f"{value:.7g}")
    return (0, 0) if value is None else (1, value)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that both inputs have the same columns in the same order and the same rows in any order."""
    actual, expected = (
        collect_rows(x) if isinstance(x, DataFrame) else x for x in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not actual:
        return
    assert list(actual[0]) == list(
        expected[0]
    ), f"{list(actual[0])} != {list(expected[0])}"
    float_columns = {
        name
        for row in actual
        for name, value in row.items()
        if isinstance(value, float)
    }
    sort_columns = sorted(actual[0], key=lambda name: name in float_columns)

    def sort_rows(rows: list[dict]) -> list[dict]:
        return sorted(
            rows, key=lambda row: [_sort_key(row[name]) for name in sort_columns]
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        mismatched_columns = [
            name
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ: {actual_row} != {expected_row}"


def count_tasks_by_stage(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> tuple[list[int], list]:
    """Run a job and return the completed task count for each stage, along with the result rows."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        rows = collect_rows(job())
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = map(
        tracker.getStageInfo,
        {stage_id for job_info in job_infos for stage_id in job_info.stageIds},
    )
    return [stage.numCompletedTasks for stage in stages if stage], rows
