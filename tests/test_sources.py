import csv
from collections import Counter
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, spark_partition_id

from cohortlens.plans.ingestion import ingest_raw_exports, raw_file_inventory
from cohortlens.plans.measures import enrolment_features
from cohortlens.session import scoped_settings
from cohortlens.sources import csv_files, files, workspace
from cohortlens.sources.schemas import EXPORT_TABLES
from cohortlens.sources.stored import AppendTable, UpsertTable
from cohortlens.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    make_df,
    collect_rows,
    stopping_at_write,
    read_table_rows,
    touched_parts,
)


def write_plain_csv(path: Path, header, rows) -> str:
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n").writerows([header, *rows])
    return str(path)


@pytest.fixture(scope="module")
def raw_dir(spark, awkward_dir, tmp_path_factory):
    """Write the raw CSV exports as an external system would, with the column order reversed."""
    export_dir = tmp_path_factory.mktemp("raw")
    for table, columns in EXPORT_TABLES.items():
        header = list(columns)[::-1]
        rows = [
            [row[name] for name in header]
            for row in read_table_rows(awkward_dir, table)
        ]
        write_plain_csv(export_dir / f"{table}.csv", header, rows)
    multiline_files = ",".join(f"{table}.csv" for table in EXPORT_TABLES)
    with scoped_settings(spark, {csv_files.MULTILINE_CONF: multiline_files}):
        yield export_dir


def test_ingestion_writes_all_typed_rows_and_reconciles_null_counts(
    spark, awkward_dir, raw_dir, tmp_path
):
    ingest_raw_exports(spark, str(raw_dir), str(tmp_path))
    report = collect_rows(ingest_raw_exports(spark, str(raw_dir), str(tmp_path)))
    ingested = {
        table: collect_rows(read_table(spark, str(tmp_path), table))
        for table in EXPORT_TABLES
    }
    for table, rows in ingested.items():
        assert_same_rows(rows, read_table(spark, awkward_dir, table))
    assert len(report) == sum(map(len, EXPORT_TABLES.values()))
    for column_stats in report:
        values = [
            row[column_stats["column_name"]]
            for row in ingested[column_stats["table_name"]]
        ]
        numbers = [value for value in values if isinstance(value, float)]
        assert column_stats["row_count"] == len(values)
        assert column_stats["missing_count"] + column_stats[
            "unreadable_count"
        ] == values.count(None)
        assert column_stats["value_sum"] == (
            pytest.approx(sum(numbers)) if numbers else None
        )
    assert any(column_stats["unreadable_count"] for column_stats in report)
    with pytest.raises(ValueError, match="already ingested"):
        ingest_raw_exports(spark, str(tmp_path), str(tmp_path))


def test_inventory_reports_file_sizes_and_row_and_column_counts(
    spark, awkward_dir, raw_dir
):
    inventory = collect_rows(raw_file_inventory(spark, str(raw_dir)))
    assert {row["table_name"] for row in inventory} == set(EXPORT_TABLES)
    for row in inventory:
        assert row["size_bytes"] == (raw_dir / row["file_name"]).stat().st_size
        assert row["size_mb"] == round(row["size_bytes"] / 2**20, 2)
        assert row["row_count"] == len(read_table_rows(awkward_dir, row["table_name"]))
        assert row["column_count"] == len(EXPORT_TABLES[row["table_name"]])


def test_errors_list_missing_files_and_columns(spark, tmp_path):
    write_plain_csv(tmp_path / "courses.csv", ["code_module"], [])
    with pytest.raises(
        FileNotFoundError, match="student_info.csv.*student_vle.csv"
    ) as exc_info:
        enrolment_features(spark, str(tmp_path))
    assert "courses" not in str(exc_info.value)
    with pytest.raises(ValueError, match="lacks the columns code_presentation"):
        read_table(spark, str(tmp_path), "courses")


def test_reads_camel_case_export_without_batch_numbers(spark, tmp_path):
    header = "﻿code_module,code_presentation,id_student,id_site,date,sum_click,note"
    (tmp_path / "studentVle.csv").write_bytes(
        f'{header}\r\n"",NA,"7",,"-3",?,x\r\n'.encode()
    )
    (row,) = read_table(spark, str(tmp_path), "student_vle").collect()
    assert tuple(row) == ("", "NA", 7, None, -3.0, None, 1)


@pytest.mark.parametrize("multiline", ["", "mixed.csv"])
@pytest.mark.parametrize("header_end", [b"\n", b"\r\n"])
def test_reads_mixed_lf_and_crlf_line_endings(spark, tmp_path, header_end, multiline):
    records = b'1,x\r\n2,y\n3,"z"\r\n\r\n4,\r\n5,""\n6,\0\na,b\r\n7\n8,w'
    (tmp_path / "mixed.csv").write_bytes(b"a,b" + header_end + records)
    expected = [
        *map(list, zip("123456a78", ["x", "y", "z", None, "", "\0", "b", None, "w"]))
    ]
    with scoped_settings(spark, {csv_files.MULTILINE_CONF: multiline}):
        df = csv_files.read_csv(spark, str(tmp_path / "mixed.csv"))
        header, arrays_df = csv_files.read_csv_as_arrays(
            spark, str(tmp_path / "mixed.csv")
        )
    assert df.columns == header == ["a", "b"] and df.count() == 9
    assert (
        list(map(list, df.collect()))
        == [row.cells for row in arrays_df.collect()]
        == expected
    )


def test_csv_with_unescaped_quotes_is_split_across_partitions(spark, tmp_path):
    lines = [f'{n},5" disk\r\n{n},"say ""hi"", twice"\n' for n in range(100)]
    (tmp_path / "large.csv").write_text("n,remark\n" + "".join(lines), newline="")
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        df = csv_files.read_csv(spark, str(tmp_path / "large.csv"))
        rows = df.withColumn("task", spark_partition_id()).collect()
    assert Counter(row.remark for row in rows) == {
        '5" disk': 100,
        'say "hi", twice': 100,
    }
    assert len({row.task for row in rows}) > 1


@pytest.mark.parametrize("row", [("two\r\nlines", "x"), ("x", "two\nlines")])
def test_quoted_line_break_fails_unless_multiline_is_configured(spark, tmp_path, row):
    path = write_plain_csv(tmp_path / "notes.csv", ["a", "b"], [row])
    lazy_df = csv_files.read_csv(spark, path)
    with pytest.raises(Exception, match=csv_files.MULTILINE_CONF):
        lazy_df.count()
    with scoped_settings(spark, {csv_files.MULTILINE_CONF: "other.csv,notes.csv"}):
        assert csv_files.read_csv(spark, path).collect() == [row]


@pytest.mark.parametrize("text", ["plain", "a\nb", "ends in CR\r"])
def test_write_csv_adds_multiline_marker_only_for_line_breaks(spark, tmp_path, text):
    csv_files.write_csv(
        make_df(spark, [(1, text)], "n int, remark string"), str(tmp_path)
    )
    assert csv_files.read_csv(spark, str(tmp_path)).collect() == [("1", text)]
    assert (tmp_path / "_MULTILINE").exists() == (text != "plain")


def test_empty_table_preserves_header(spark, tmp_path):
    csv_files.write_csv(
        spark.range(9).filter("id < 0").groupBy("id").count(), str(tmp_path)
    )
    df = csv_files.read_csv(spark, str(tmp_path))
    assert (df.columns, df.count()) == (["id", "count"], 0)


def test_header_names_round_trip_through_csv(spark, tmp_path):
    header = ["a", "A", "a ", " a", 'q"1, x.y', "`é`"]
    csv_files.write_csv(
        spark.range(1).select(*"id id id id id id".split()), str(tmp_path), header
    )
    names, arrays_df = csv_files.read_csv_as_arrays(spark, str(tmp_path))
    assert (names, arrays_df.first().cells) == (header, ["0"] * 6)
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_write_json_overwrites_entire_file(spark, tmp_path):
    path = str(tmp_path / "new" / "state.json")
    files.write_json(spark, path, {"levels": ["é"] * 1000})
    files.write_json(spark, path, {"levels": []})
    assert files.read_json(spark, path) == {"levels": []}


def test_scratch_data_uses_only_configured_checkpoint_dir(spark, tmp_path):
    configured_dir = spark.conf.get("spark.checkpoint.dir")
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    materialized_df = workspace.materialize(spark.range(3))
    scratch_dir = Path(workspace.get_scratch_dir(spark).removeprefix("file:"))
    assert str(scratch_dir.parent) == configured_dir
    assert list(scratch_dir.glob("rdd-*/part-*")) and not list(tmp_path.glob("*/rdd-*"))
    assert str(scratch_dir) in workspace.new_scratch_path(spark, "scores")
    assert materialized_df.count() == 3


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_local_scratch_dir_is_rejected_on_cluster(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace._get_local_scratch_dir(master)


def make_key_value_df(spark, rows):
    return make_df(spark, rows, "k int, v string")


def test_upserts_replace_by_key_in_commit_order_and_across_compaction(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["k"], col("k") % 2, fan_in=2)
    expected = {}
    for batch_id, keys in [(7, [1, 2]), (3, [2, 3]), (-5, []), (9, [1]), (4, [3, 4])]:
        updates = {key: f"from {batch_id}" for key in keys}
        assert table.commit(batch_id, make_key_value_df(spark, list(updates.items())))
        expected |= updates
        reloaded_df = UpsertTable(spark, str(tmp_path), ["k"]).read()
        assert sorted(map(tuple, reloaded_df.collect())) == sorted(expected.items())
        layer_dirs = {Path(file_path).parent for file_path in reloaded_df.inputFiles()}
        assert max(Counter(layer_dir.name for layer_dir in layer_dirs).values()) <= 2
    assert not table.commit(3, make_key_value_df(spark, [(2, "again")]))
    assert [batch_id for batch_id in range(-9, 12) if table.holds(batch_id)] == [
        -5,
        3,
        4,
        7,
        9,
    ]


def test_compaction_is_tiered_and_limited_to_modified_partitions(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), col("k"), fan_in=3)
    table.commit("history", make_key_value_df(spark, [(0, "old")]))
    with touched_parts() as touched_partitions:
        for batch_id in range(10):
            table.commit(batch_id, make_key_value_df(spark, [(1, str(batch_id))]))
    assert list(touched_partitions.values()) == [{1}]
    assert sorted(row.v for row in table.read({1}).collect()) == list("0123456789")
    assert (len(table.read({1}).inputFiles()), table.read({5}).count()) == (2, 0)
    assert table.latest().collect() == [(1, "9")]


def test_failed_or_uncommitted_write_is_not_visible(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    table.commit(1, make_key_value_df(spark, [(1, "kept")]))
    with pytest.raises(Exception, match="no power"):
        table.commit(
            2,
            spark.range(1).selectExpr("2 AS k", "string(raise_error('no power')) AS v"),
        )
    with stopping_at_write(1), pytest.raises(InterruptedError):
        table.commit(2, make_key_value_df(spark, [(2, "half")]))
    assert [row.v for row in table.read().collect()] == ["kept"]
    assert table.commit(2, make_key_value_df(spark, [(2, "whole")]))
    assert sorted(row.v for row in table.read().collect()) == ["kept", "whole"]


def test_retried_task_writes_rows_exactly_once(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError

    table = AppendTable(spark, str(tmp_path))
    table.commit(
        1, spark.range(100, numPartitions=2).mapInArrow(fail_first_attempt, "id long")
    )
    assert sorted(row.id for row in table.read().collect()) == list(range(100))
