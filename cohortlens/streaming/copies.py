"""Deduplication of requests in a stream."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def _deduplicate_arrow_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        request_ids = batch["request_id"]
        yield batch.take(pc.index_in(request_ids.unique(), value_set=request_ids))


def deduplicate_within_batches(requests: DataFrame) -> DataFrame:
    """Keep one row per ``request_id`` in each Arrow batch, without a shuffle.

    On a stream, ``dropDuplicates`` shuffles every duplicate to the task that holds the id's state.
    Running this map-side step first prevents a heavily duplicated request from skewing that task.
    """
    return requests.mapInArrow(_deduplicate_arrow_batches, requests.schema)
