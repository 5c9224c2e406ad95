"""Small-file I/O and listing helpers for any Hadoop-compatible file system."""

import json
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Return whether the path is on a local disk or mounted network share (``file`` scheme)."""
    fs, _ = _resolve_hadoop_path(spark, path)
    return fs.getUri().getScheme() == "file"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path with its scheme and authority, so it resolves the same on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def rename(spark: SparkSession, draft: str, path: str) -> None:
    """Move a staged file or directory to its final path, which must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{path} already exists")
    if not fs.rename(_resolve_hadoop_path(spark, draft)[1], hadoop_path):
        raise OSError(f"Could not write {path}")


def require_exists(spark: SparkSession, path: str, what: str) -> None:
    """Raise ``FileNotFoundError`` naming the missing input if the path does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"There is no {what} at {path}")


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def compute_fingerprint(spark: SparkSession, *paths: str) -> str:
    """Return a fingerprint that changes when a data file is added, removed or rewritten."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    checksum = "bit_xor(xxhash64(path, length, modificationTime))"
    return files_df.selectExpr(f"concat_ws('-', count(*), {checksum})").first()[0]


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file, such as fitted state, into memory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file via a hidden temporary file, so readers never see a partial write."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{hadoop_path.getParent().toString()}/_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path):
        hadoop_fs = spark._jvm.org.apache.hadoop.fs
        rename_options = spark.sparkContext._gateway.new_array(
            hadoop_fs.Options.Rename, 1
        )
        rename_options[0] = hadoop_fs.Options.Rename.OVERWRITE
        file_context = hadoop_fs.FileContext.getFileContext(fs.getUri(), fs.getConf())
        file_context.rename(temp_path, hadoop_path, rename_options)
    elif not fs.rename(temp_path, hadoop_path):
        raise OSError(f"Could not write {path}")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a single JSON document."""
    require_exists(spark, path, "document")
    return json.loads(read_bytes(spark, path))


def write_json(
    spark: SparkSession, path: str, document: Any, indent: int | None = 2
) -> None:
    """Write a single JSON document, overwriting any existing file."""
    write_bytes(
        spark, path, json.dumps(document, indent=indent, ensure_ascii=False).encode()
    )


def read_json_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a JSON document as a single-row DataFrame with the given schema."""
    return spark.read.schema(schema).json(path, multiLine=True, mode="FAILFAST")
