"""Read and write CSV with a header and RFC 4180 quoting, as a single file or a directory.

LF and CRLF both terminate a record, even when mixed in one file. By default, files are split
across tasks at line boundaries, and a record broken by a quoted newline fails the job. To read a
table with multiline values, add its file or directory name to the comma-separated config
``MULTILINE_CONF``. Each of its files is then read by a single task. Multiline tables written by
this module are detected automatically through a marker file.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql.functions import (
    concat_ws,
    count_if,
    lit,
    raise_error,
    regexp_count,
    regexp_replace,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from cohortlens.session import scoped_settings
from cohortlens.sources import files

MULTILINE_CONF = "spark.cohortlens.multilineCsv"

_MULTILINE_MARKER = "_MULTILINE"
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Never occurs in the data. Spark reads a quoted empty string as null unless nullValue is changed.
_SENTINEL_TEXT = f"unused_{uuid.uuid4().hex}"


def write_csv(df: DataFrame, path: str, header: Sequence[str] | None = None) -> None:
    """Overwrite ``path`` with ``df`` as CSV. Header names may differ only by case or whitespace."""
    string_columns = [
        df[i] for i, (_, dtype) in enumerate(df.dtypes) if dtype == "string"
    ]
    row_text = concat_ws("", *string_columns)
    observation = Observation()
    has_newline = row_text.contains("\n") | row_text.contains("\r")
    df = df.observe(observation, count_if(has_newline).alias("broken"))
    with scoped_settings(
        df.sparkSession, {"spark.sql.caseSensitive": "true"} if header else {}
    ):
        output_df = df.toDF(*header) if header else df
        output_df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(
            path, header=True, lineSep="\n"
        )
    if observation.get["broken"] or set("\r\n") & set("".join(output_df.columns)):
        files.write_bytes(df.sparkSession, f"{path}/{_MULTILINE_MARKER}", b"")


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read every column as a string, named from the header. All files must have the same header."""
    table = _CsvTable(spark, path)
    return table.records(
        table.reader().csv(path, header=True).columns, check_headers=True
    )


def read_csv_as_arrays(spark: SparkSession, path: str) -> tuple[list[str], DataFrame]:
    """Return the header and each row as a ``cells`` array, allowing names Spark would reject."""
    table = _CsvTable(spark, path)
    raw_df = table.reader().csv(path)
    header = raw_df.first()
    if header is None:
        raise ValueError(f"{path} has no header")
    records = table.records(raw_df.columns, check_headers=False)
    return table.names([name or "" for name in header]), records.selectExpr(
        "array(*) AS cells"
    )


class _CsvTable:
    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        name = path.rstrip("/").rpartition("/")[2]
        is_configured = name in spark.conf.get(MULTILINE_CONF, "").split(",")
        has_marker = files.exists(spark, f"{path}/{_MULTILINE_MARKER}")
        self._multiline = is_configured or has_marker
        # Multiline mode splits on LF, leaving a trailing CR in externally written CRLF files.
        self._has_returns = is_configured and not has_marker

    def reader(self) -> DataFrameReader:
        reader = self._spark.read.options(**_CSV_OPTIONS, nullValue=_SENTINEL_TEXT)
        return (
            reader.options(multiLine=True, lineSep="\n") if self._multiline else reader
        )

    def names(self, header: list[str]) -> list[str]:
        return (
            [name.removesuffix("\r") for name in header]
            if self._has_returns
            else header
        )

    def records(self, header: list[str], check_headers: bool) -> DataFrame:
        """Read the data rows of every file, using the raw ``header`` names as a string schema."""
        schema = StructType([StructField(name, StringType()) for name in header])
        reader = self.reader().options(header=True, enforceSchema=not check_headers)
        if not self._multiline:
            return self._whole_lines(reader, schema)
        df = reader.schema(schema).csv(self._path).toDF(*self.names(header))
        return _strip_carriage_returns(df) if self._has_returns else df

    def _whole_lines(self, reader: DataFrameReader, schema: StructType) -> DataFrame:
        """Read one record per line, failing on fragments of a multiline record.

        A line is a fragment if it has the wrong number of fields and an unbalanced quote.
        """
        reader = reader.options(
            columnNameOfCorruptRecord=_SENTINEL_TEXT, columnPruning=False
        )
        df = reader.schema(schema.add(_SENTINEL_TEXT, StringType())).csv(self._path)
        is_fragment = regexp_count(_SENTINEL_TEXT, lit('"')) % 2 == 1
        message = f"A cell in {self._path} spans lines; name the table in {MULTILINE_CONF}. Near:"
        # Including a data column also avoids Spark's ban on querying only the corrupt record column.
        error_expr = raise_error(concat_ws(" ", lit(message), df[0]))
        return df.filter(when(is_fragment, error_expr).otherwise(True)).drop(
            _SENTINEL_TEXT
        )


def _strip_carriage_returns(df: DataFrame) -> DataFrame:
    *other_cols, last_col = (df[i] for i in range(len(df.columns)))
    is_blank_line = df[0].eqNullSafe("\r") & (
        concat_ws("", *other_cols, last_col) == "\r"
    )
    trimmed = when(last_col != "\r", regexp_replace(last_col, r"\r\z", ""))
    return df.filter(~is_blank_line).select(*other_cols, trimmed).toDF(*df.columns)
