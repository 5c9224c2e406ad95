"""Write a table as ordered shard files with an atomic commit.

Rows are range-partitioned by key, and each task writes one range. Each file is written under a
temporary name and renamed to one that includes its digest, so retried or duplicate tasks can only
overwrite a file with identical bytes. The manifest, which lists the files of the successful tasks,
is renamed into place last. Readers use only the manifest, so files orphaned by a lost executor are
never read.
"""

import hashlib
import json
import math
import uuid
from typing import Any, Self

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    from_json,
    get,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from cohortlens.llm.steps import get_shuffle_partitions
from cohortlens.sources import files

MANIFEST_DIR = "manifest"
SHARD_SCHEMA = "file string, n_bytes long, sha256 string"

# Each range holds about _TARGET_RANGE_BYTES, unless the range count is clamped to these limits.
_TARGET_RANGE_BYTES = 64 << 20
_MIN_RANGES, _MAX_RANGES = 12, 99_000
_SAMPLES_PER_RANGE = 64


def compute_range_bounds(sizes_df: DataFrame) -> list[int]:
    """Return boundary keys that split (integer key, size in bytes) rows into similar-sized ranges.

    Rows are sampled by key hash with probability proportional to their size, and every n-th sampled
    key becomes a bound. Unlike random sampling, the result depends only on the data.
    """
    sizes_df = sizes_df.toDF("key", "size").filter("key IS NOT NULL")
    weight = col("size").cast("long") + 1
    total_weight = sizes_df.agg(F.sum(weight)).first()[0] or 1
    n_ranges = min(
        max(math.ceil(total_weight / _TARGET_RANGE_BYTES), _MIN_RANGES), _MAX_RANGES
    )
    sample_interval = math.ceil(total_weight / n_ranges / _SAMPLES_PER_RANGE)
    sampled_keys_df = (
        sizes_df.filter(pmod(xxhash64("key"), lit(sample_interval)) < weight)
        .select("key")
        .distinct()
    )
    ranked_df = sampled_keys_df.withColumn(
        "number", row_number().over(Window.orderBy("key"))
    )
    bounds_df = ranked_df.filter(col("number") % _SAMPLES_PER_RANGE == 0)
    return sorted(row.key for row in bounds_df.collect())


def partition_by_bounds(df: DataFrame, key: str, bounds: list[int]) -> DataFrame:
    """Range-partition rows so that key range i is in partition i. Null keys go to partition 0."""
    bounds_array = from_json(lit(json.dumps(bounds)), "array<long>")
    search_steps = lit([1 << bit for bit in range(len(bounds).bit_length(), -1, -1)])

    def binary_search_step(index: Column, step: Column) -> Column:
        is_at_or_above_bound = get(bounds_array, index + step - 1) <= col(key)
        return when(is_at_or_above_bound, index + step).otherwise(index)

    return df.repartitionById(
        len(bounds) + 1, aggregate(search_steps, lit(0), binary_search_step)
    )


def prepare_output_folder(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified output path. Raise if it already contains committed shards."""
    if files.exists(spark, f"{folder}/{MANIFEST_DIR}"):
        raise FileExistsError(f"{folder} already holds committed shards")
    return files.qualify_path(spark, folder)


def commit_manifest(entries_df: DataFrame, folder: str) -> DataFrame:
    """Run the job that writes the shards, commit ``entries_df`` as the manifest and read it back."""
    spark = entries_df.sparkSession
    staging_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    entries_df.repartition(1).sortWithinPartitions("file").write.parquet(staging_path)
    files.rename(spark, staging_path, f"{folder}/{MANIFEST_DIR}")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per committed file. Sorting by file name gives the order of the data."""
    files.require_exists(
        spark, f"{folder}/{MANIFEST_DIR}", "manifest of committed shards"
    )
    return spark.read.parquet(f"{folder}/{MANIFEST_DIR}")


def list_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the manifest with each file's full ``path``, repartitioned for parallel reads."""
    path = concat(lit(f"{files.qualify_path(spark, folder)}/"), "file")
    return (
        read_manifest(spark, folder)
        .withColumn("path", path)
        .repartition(get_shuffle_partitions(spark))
    )


def open_shard(path: str) -> pa.NativeFile:
    """Open a shard for random access, using a memory map if local and range reads otherwise."""
    filesystem, resolved_path = _resolve_filesystem(path)
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    return (
        pa.memory_map(resolved_path)
        if is_local
        else filesystem.open_input_file(resolved_path)
    )


class ShardFile:
    """The ``number``-th output file of the current task. Deleted on exit unless committed."""

    def __init__(self, folder: str, number: int, suffix: str):
        self._system, self._folder = _resolve_filesystem(folder)
        self._stem = f"part-{TaskContext.get().partitionId():06d}-{number:06d}"
        self._suffix = suffix
        self._digest = hashlib.sha256()
        self.size = 0
        self._draft = f"{self._folder}/_draft-{uuid.uuid4().hex}"
        self._system.create_dir(self._folder)
        self._stream = self._system.open_output_stream(self._draft, buffer_size=1 << 20)

    @property
    def closed(self) -> bool:
        return self._stream.closed

    def write(self, content: bytes) -> None:
        self._digest.update(content)
        self.size += self._stream.write(content)

    def commit(self) -> dict[str, Any]:
        """Rename the file to its final name and return the base fields of its manifest entry."""
        digest = self._digest.hexdigest()
        name = f"{self._stem}-{digest[:16]}{self._suffix}"
        self._stream.close()
        self._system.move(self._draft, f"{self._folder}/{name}")
        return {"file": name, "n_bytes": self.size, "sha256": digest}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        if not self.closed:
            self._stream.close()
            self._system.delete_file(self._draft)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
