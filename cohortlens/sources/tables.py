"""Locate and read the input tables in a data directory.

A table is a file or a directory of files. ``NAME.parquet`` holds the raw data. An export may
also be ``NAME.csv``, in snake or camel case, or ``NAME.typed.parquet`` as written by ingestion.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from cohortlens.functions.cleaning import text_or_null, to_number
from cohortlens.sources import files
from cohortlens.sources.csv_files import read_csv
from cohortlens.sources.schemas import (
    EXPORT_TABLES,
    RAW_TYPES,
    ColumnKind,
    clean_schema,
    raw_schema,
)

TYPED_SUFFIX = ".typed.parquet"

_CLEANERS = {ColumnKind.TEXT: text_or_null, ColumnKind.NUMBER: to_number}


def resolve_table_paths(
    spark: SparkSession, data_dir: str, tables: Iterable[str]
) -> dict[str, str]:
    """Return the path of each table, or raise ``FileNotFoundError`` listing all missing tables."""
    paths = {table: _find_table_path(spark, data_dir, table) for table in tables}
    missing_tables = [table for table, path in paths.items() if path is None]
    if missing_tables:
        expected = "; ".join(
            f"{table} ({' or '.join(_candidate_file_names(table))})"
            for table in missing_tables
        )
        raise FileNotFoundError(f"{data_dir} lacks {expected}")
    return paths


def _find_table_path(spark: SparkSession, data_dir: str, table: str) -> str | None:
    candidates = (f"{data_dir}/{name}" for name in _candidate_file_names(table))
    return next((path for path in candidates if files.exists(spark, path)), None)


def _candidate_file_names(table: str) -> list[str]:
    if table not in EXPORT_TABLES:
        return [f"{table}.parquet"]
    first, *rest = table.split("_")
    camel_case = first + "".join(word.title() for word in rest)
    names = [
        f"{table}.parquet",
        f"{table}{TYPED_SUFFIX}",
        f"{table}.csv",
        f"{camel_case}.csv",
    ]
    return list(dict.fromkeys(names))


def open_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a table as stored: Parquet with its declared schema, CSV as string columns."""
    if path.endswith(".csv"):
        return read_csv(spark, path)
    schema = clean_schema(table) if path.endswith(TYPED_SUFFIX) else raw_schema(table)
    return spark.read.schema(schema).parquet(path)


def read_raw(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a table in its raw schema, leaving missing-value markers and numeric strings as is."""
    return to_raw_schema(open_table(spark, path, table), path, table)


def to_raw_schema(df: DataFrame, path: str, table: str) -> DataFrame:
    """Conform the DataFrame that ``open_table`` returned for ``path`` to the raw schema."""
    return (
        _conform_to_schema(df, path, table)
        if path.endswith((".csv", TYPED_SUFFIX))
        else df
    )


def _conform_to_schema(df: DataFrame, path: str, table: str) -> DataFrame:
    """Select and cast the declared columns by name. A missing ``batch_no`` column defaults to 1."""
    column_kinds = EXPORT_TABLES[table]
    if "batch_no" in column_kinds and "batch_no" not in df.columns:
        df = df.withColumn("batch_no", lit(1))
    missing_columns = [name for name in column_kinds if name not in df.columns]
    if missing_columns:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")
    return df.selectExpr(
        *(
            f"try_cast({name} AS {RAW_TYPES[kind]}) AS {name}"
            for name, kind in column_kinds.items()
        )
    )


def build_cleaning_exprs(table: str) -> dict[str, Column]:
    """Return a cleaning expression for each text and numeric column of an export table."""
    column_kinds = EXPORT_TABLES.get(table, {})
    return {
        name: _CLEANERS[kind](name)
        for name, kind in column_kinds.items()
        if kind in _CLEANERS
    }


def read_tables(
    spark: SparkSession, data_dir: str, tables: Iterable[str]
) -> dict[str, DataFrame]:
    """Read and clean tables, parsing numeric strings as doubles and missing values as null."""
    return {
        table: (
            open_table(spark, path, table)
            if path.endswith(TYPED_SUFFIX)
            else read_raw(spark, path, table).withColumns(build_cleaning_exprs(table))
        )
        for table, path in resolve_table_paths(spark, data_dir, tables).items()
    }


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read and clean a single table. See ``read_tables``."""
    return read_tables(spark, data_dir, [table])[table]


def read_stream(
    spark: SparkSession,
    input_dir: str,
    table: str,
    max_bytes_per_trigger: int = 64 * 1024**3,
) -> DataFrame:
    """Stream a table's cleaned rows from Parquet files arriving anywhere under ``input_dir``.

    A backlog is processed in micro-batches of up to roughly ``max_bytes_per_trigger``.
    """
    reader = spark.readStream.schema(raw_schema(table)).options(
        recursiveFileLookup=True, maxBytesPerTrigger=max_bytes_per_trigger
    )
    return reader.parquet(input_dir).withColumns(build_cleaning_exprs(table))
