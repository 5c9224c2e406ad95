"""Parquet tables with atomic, idempotent batch commits.

A table is partitioned, for example by course or day, and a batch reads and writes only the
partitions it affects. It adds one layer of files to each. When a partition has ``fan_in`` layers at
one level they are compacted into one at the next, so a row is rewritten O(log n) times.

A commit becomes visible once its index, which lists each partition's layers, has been written. A
job that fails midway therefore leaves the table unchanged. Files are never modified in place or
deleted. Concurrent writers are not supported.
"""

import uuid
from bisect import bisect_left
from collections.abc import Container, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, desc, lit, row_number, xxhash64
from pyspark.sql.types import StructType

from cohortlens import limits
from cohortlens.domain import COURSE_KEY
from cohortlens.functions.times import SECONDS_PER_DAY, floor_step
from cohortlens.session import scoped_settings
from cohortlens.sources import files

DeliveryId = int | str

# List paths on the driver. By default, more than 32 paths trigger a job with one task per path.
_DRIVER_LISTING_CONF = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "512"}


def partition_by_course() -> Column:
    """Return a partition expression that hashes the course key."""
    return xxhash64(*COURSE_KEY)


def partition_by_day(timestamp_col: str) -> Column:
    """Return a partition expression that maps a timestamp to UTC days since the epoch."""
    return floor_step(timestamp_col, SECONDS_PER_DAY)


class AppendTable:
    """Append-only table, partitioned by the integer expression ``partition_expr``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_expr: Column | None = None,
        fan_in: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.fan_in = fan_in
        self._part = (
            lit(0) if partition_expr is None else coalesce(partition_expr, lit(0))
        )

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return files.exists(self.spark, self._index_path(0))

    def holds(self, batch_id: DeliveryId) -> bool:
        """Return whether the batch has already been committed."""
        has_marker = files.exists(self.spark, f"{self.path}/applied/{batch_id}")
        return has_marker or batch_id in self._index()["deliveries"]

    def parts_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partitions that the given rows map to."""
        return {
            partition
            for (partition,) in limits.PARTITION_LIMIT.collect(
                df.select(self._part).distinct()
            )
        }

    def read(self, partitions: Container[int] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without scanning the others."""
        index = self._index()
        selected = [
            partition
            for partition in index["layers"]
            if partitions is None or int(partition) in partitions
        ]
        locations = [
            (partition, data_dir)
            for partition in selected
            for _, data_dir in index["layers"][partition]
        ]
        df = self._scan(index, locations)
        return (self._current(df) if len(locations) > len(selected) else df).drop(
            "_commit"
        )

    def latest(self) -> DataFrame:
        """Return the rows written by the latest commit."""
        index = self._index()
        return self._scan(index, index["latest"]).drop("_commit")

    def commit(
        self,
        batch_id: DeliveryId,
        df: DataFrame,
        covered_batch_ids: Iterable[DeliveryId] = (),
    ) -> bool:
        """Commit a batch unless it is already committed, and return whether it was written.

        The batches in ``covered_batch_ids`` are recorded as committed along with it.
        """
        if self.holds(batch_id):
            return False
        index = self._index()
        versioned_df = df.withColumn("_commit", lit(index["number"] + 1))
        index["schema"], index["latest"] = versioned_df.schema.jsonValue(), self._write(
            versioned_df
        )
        for partition, data_dir in index["latest"]:
            index["layers"].setdefault(partition, []).append((0, data_dir))
        self._merge_layers(index)
        self._publish(index, [batch_id, *covered_batch_ids])
        return True

    def _current(self, df: DataFrame) -> DataFrame:
        return df

    def _write(self, df: DataFrame) -> list[tuple[str, str]]:
        data_dir = f"rows-{uuid.uuid4().hex[:16]}"
        partitioned_df = df.withColumn("_part", self._part).hint("rebalance", "_part")
        partitioned_df.write.partitionBy("_part").parquet(f"{self.path}/{data_dir}")
        partition_paths = files.glob(self.spark, f"{self.path}/{data_dir}/_part=*")
        return [(path.rpartition("=")[2], data_dir) for path in partition_paths]

    def _merge_layers(self, index: dict) -> None:
        fan_in = self.fan_in
        while to_compact := {
            partition: layers
            for partition, layers in index["layers"].items()
            if len(layers) >= fan_in and layers[-fan_in][0] == layers[-1][0]
        }:
            locations = [
                (partition, data_dir)
                for partition in to_compact
                for _, data_dir in to_compact[partition][-fan_in:]
            ]
            for partition, data_dir in self._write(
                self._current(self._scan(index, locations))
            ):
                to_compact[partition][-fan_in:] = [
                    (to_compact[partition][-1][0] + 1, data_dir)
                ]

    def _scan(self, index: dict, locations: Iterable[tuple[str, str]]) -> DataFrame:
        if "schema" not in index:
            raise FileNotFoundError(f"No delivery has been stored at {self.path}")
        paths = [
            f"{self.path}/{data_dir}/_part={partition}"
            for partition, data_dir in locations
        ]
        with scoped_settings(self.spark, _DRIVER_LISTING_CONF):
            return self.spark.read.schema(StructType.fromJson(index["schema"])).parquet(
                *paths
            )

    def _publish(self, index: dict, batch_ids: list[DeliveryId]) -> None:
        """Write the next index. It lists only its own batches; earlier ones get marker files."""
        for previous_batch_id in index["deliveries"]:
            files.write_bytes(
                self.spark, f"{self.path}/applied/{previous_batch_id}", b""
            )
        index |= {"number": index["number"] + 1, "deliveries": batch_ids}
        files.write_json(
            self.spark, self._index_path(index["number"]), index, indent=None
        )

    def _index(self) -> dict:
        """Load the latest index, using binary search to avoid listing all commits."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._index_path(version))

        upper_bound = next(
            bound for power in range(64) if is_missing(bound := 4**power - 1)
        )
        if num_commits := bisect_left(range(upper_bound), True, key=is_missing):
            return files.read_json(self.spark, self._index_path(num_commits - 1))
        return {"number": -1, "deliveries": [], "layers": {}, "latest": []}

    def _index_path(self, version: int) -> str:
        return f"{self.path}/index/{version}.json"


class UpsertTable(AppendTable):
    """Merge-on-read table in which each batch upserts rows by key.

    Reads return the latest row for each key. The key must determine the partition. Filters and
    semi-joins on the key are pushed down to the scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        partition_expr: Column | None = None,
        fan_in: int = 16,
    ):
        super().__init__(spark, path, partition_expr, fan_in)
        self.key = list(key)

    def _current(self, df: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(*self.key).orderBy(desc("_commit"))
        ranked_df = df.withColumn("_age", row_number().over(newest_first))
        return ranked_df.filter("_age = 1").drop("_age")
