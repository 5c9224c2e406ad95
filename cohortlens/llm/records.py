"""Shuffle large numbers of small records by packing them into far fewer binary rows.

A Spark row has about 40 bytes of overhead, so records with the same destination are packed together.
They are byte-transposed, which lets shuffle compression nearly eliminate slowly changing fields. To
keep the packed rows large at any scale, each sender writes to at most ``fan_out`` buckets. With more
buckets than that, records are shuffled in multiple stages, each narrowing the target bucket range.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlens.llm.arrays import mix_hash64, find_runs

PACKED_SCHEMA = "bucket long, records binary"


@dataclass(frozen=True)
class Exchange:
    """Hash-partitions records into ``buckets`` buckets, co-locating those with the same key."""

    fields: list[tuple[str, str]]
    buckets: int
    fan_out: int = 4096

    @property
    def layout(self) -> np.dtype:
        """The record dtype: ``fields`` plus the destination bucket."""
        return np.dtype([*self.fields, ("bucket", "<u4")])

    def send(self, records: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
        """Pack records by key within a task. Keys must be well-distributed unsigned integers."""
        records["bucket"] = keys % self.buckets
        return _pack_records(
            records, self._strides()[0], int(mix_hash64(keys.sum(keepdims=True))[0])
        )

    def receive(
        self, packed_df: DataFrame, func: Callable[[np.ndarray], pa.Table], schema: str
    ) -> DataFrame:
        """Shuffle the packed records and apply ``func`` to all records of each bucket."""

        def make_repacker(stride: int) -> Callable[[pa.Table], pa.Table]:
            return lambda table: pa.table(
                _pack_records(unpack(table), stride, table["bucket"][0].as_py())
            )

        def unpack(table: pa.Table) -> np.ndarray:
            return _unpack_records(table, self.layout)

        for stride in self._strides()[1:]:
            packed_df = packed_df.groupBy("bucket").applyInArrow(
                make_repacker(stride), PACKED_SCHEMA
            )
        return packed_df.groupBy("bucket").applyInArrow(
            lambda table: func(unpack(table)), schema
        )

    def _strides(self) -> list[int]:
        """Return, for each shuffle stage, how many consecutive buckets are routed as one range."""
        strides = [1]
        while strides[0] * self.fan_out < self.buckets:
            strides.insert(0, strides[0] * self.fan_out)
        return strides


def _pack_records(records: np.ndarray, stride: int, salt: int) -> pa.RecordBatch:
    """Pack records by target bucket range, preserving order. ``salt`` picks a bucket in each range."""
    range_ids = records["bucket"] // stride
    # The narrowest type lets NumPy use a radix sort.
    order = np.argsort(
        range_ids.astype(np.min_scalar_type(range_ids.max(initial=0))), kind="stable"
    )
    range_ids = range_ids[order]
    byte_matrix = (
        records.view(np.uint8).reshape(-1, records.itemsize).take(order, axis=0)
    )
    starts, counts = find_runs(range_ids)
    payloads = [
        byte_matrix[start : start + count].T.tobytes()
        for start, count in zip(starts, counts)
    ]
    buckets = range_ids[starts].astype(np.int64) * stride + salt % stride
    return pa.record_batch(
        {"bucket": buckets, "records": pa.array(payloads, pa.binary())}
    )


def _unpack_records(table: pa.Table, layout: np.dtype) -> np.ndarray:
    byte_columns = [
        np.frombuffer(payload.as_buffer(), np.uint8).reshape(layout.itemsize, -1)
        for payload in table["records"]
    ]
    return np.ascontiguousarray(np.hstack(byte_columns).T).view(layout).ravel()
