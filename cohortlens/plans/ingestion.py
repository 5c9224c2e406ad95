"""Inventory the seven raw exports and ingest them as typed tables for downstream jobs."""

from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, struct

from cohortlens.functions.cleaning import is_missing
from cohortlens.functions.literals import create_literal_df
from cohortlens.functions.numbers import zero_if_null, rounded_ratio
from cohortlens.operators.frames import union_all
from cohortlens.operators.profiling import summarize_table_shapes
from cohortlens.session import run_concurrently
from cohortlens.sources.schemas import EXPORT_TABLES, ColumnKind, get_columns_by_kind
from cohortlens.sources.tables import (
    TYPED_SUFFIX,
    build_cleaning_exprs,
    resolve_table_paths,
    open_table,
    read_raw,
)
from cohortlens.sources.workspace import publish

_MEBIBYTE = 1024 * 1024
_REPORT_SCHEMA = (
    "table_name string, column_name string, row_count bigint, missing_count bigint,"
    " unreadable_count bigint, value_sum double"
)


def ingest_raw_exports(spark: SparkSession, raw_dir: str, output_dir: str) -> DataFrame:
    """Write the exports as typed tables and report missing and unparseable values per column.

    The output directory can be passed to any other job as its data directory. Report metrics
    are observed during the write, so each file is parsed only once.
    """
    paths = resolve_table_paths(spark, raw_dir, EXPORT_TABLES)
    if any(path.endswith(TYPED_SUFFIX) for path in paths.values()):
        raise ValueError(f"{raw_dir} holds tables that are already ingested")
    jobs = [
        partial(_ingest_table, spark, table, path, output_dir)
        for table, path in paths.items()
    ]
    report_rows = [row for report in run_concurrently(spark, *jobs) for row in report]
    return publish(
        create_literal_df(spark, report_rows, _REPORT_SCHEMA),
        f"{output_dir}/ingestion_report",
    )


def _ingest_table(
    spark: SparkSession, table: str, path: str, output_dir: str
) -> list[dict]:
    column_kinds = EXPORT_TABLES[table]
    observation = Observation()
    stats_aggs = [
        _column_stats_agg(name, kind).alias(name) for name, kind in column_kinds.items()
    ]
    typed_df = (
        read_raw(spark, path, table)
        .withColumns(
            {
                f"{name}_text": col(name)
                for name in get_columns_by_kind(table, ColumnKind.NUMBER)
            }
        )
        .withColumns(build_cleaning_exprs(table))
        .observe(observation, *stats_aggs)
        .select(*column_kinds)
    )
    typed_df.write.mode("overwrite").parquet(f"{output_dir}/{table}{TYPED_SUFFIX}")
    return [
        {"table_name": table, "column_name": name, **stats.asDict()}
        for name, stats in observation.get.items()
    ]


def _column_stats_agg(name: str, kind: ColumnKind) -> Column:
    is_null = isnull(name)
    unparseable_count = lit(0)
    value_sum = lit(None).cast("double")
    if kind is ColumnKind.NUMBER:
        unparseable_count = count_if(is_null & ~is_missing(f"{name}_text"))
        value_sum = F.sum(name)
    return struct(
        count("*").alias("row_count"),
        (count_if(is_null) - unparseable_count).alias("missing_count"),
        unparseable_count.alias("unreadable_count"),
        value_sum.alias("value_sum"),
    )


def raw_file_inventory(spark: SparkSession, raw_dir: str) -> DataFrame:
    """List the seven exports with their size on disk, row count and column count."""
    paths = resolve_table_paths(spark, raw_dir, EXPORT_TABLES)
    sizes = union_all(
        spark.read.format("binaryFile")
        .load(path)
        .agg(
            lit(table).alias("table_name"),
            lit(path.rpartition("/")[2]).alias("file_name"),
            zero_if_null(F.sum("length")).alias("size_bytes"),
        )
        for table, path in paths.items()
    )
    shapes = summarize_table_shapes(
        {table: open_table(spark, path, table) for table, path in paths.items()}
    )
    size_mb = rounded_ratio("size_bytes", lit(_MEBIBYTE))
    return sizes.withColumn("size_mb", size_mb).join(shapes, "table_name")
