"""Read and write web pages as sharded, byte-for-byte reproducible WARC archives.

Records are sorted by ``page_id`` and compressed individually, as archive tools expect. Payloads are
deduplicated: later pages with the same payload become revisit records.
"""

import gzip
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    octet_length,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cohortlens.llm import shards
from cohortlens.llm.arrays import BLOCK_BYTES, iter_chunk_slices
from cohortlens.llm.shards import ShardFile, open_shard
from cohortlens.llm.steps import join_with_skew_handling, checkpoint_and_cleanup
from cohortlens.llm.warc_records import (
    build_warcinfo_record,
    build_page_record,
    read_pages,
)

_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "file": pa.string(),
    }
)


@dataclass(frozen=True)
class ArchiveSettings:
    """WARC writer settings.

    A file rolls over after the record that brings it to ``file_bytes`` compressed bytes. Payloads
    smaller than ``min_revisit_bytes`` are not deduplicated. ``date`` is the capture time written to
    every record; it is a setting because the system clock would make the output nondeterministic.
    """

    file_bytes: int = 100_000_000
    min_revisit_bytes: int = 0
    date: str = "1970-01-01T00:00:00Z"
    compression_level: int = 6


def write_archives(
    pages: DataFrame, folder: str, settings: ArchiveSettings = ArchiveSettings()
) -> DataFrame:
    """Write a record for each ``page_id``, ``url`` and ``html``, and return the file manifest.

    Among pages with identical payloads, the one with the smallest id is the response record. Null
    html becomes an empty payload, and a missing URL becomes ``urn:page:ID``. Rows are deduplicated
    on all three columns; distinct rows that share an id each get a record. Pages with a null id
    sort first and are never the source or target of a revisit. Other columns are ignored. Empty
    input produces no archive files.
    """
    folder = shards.prepare_output_folder(pages.sparkSession, folder)
    payloads = pages.select(
        col("page_id").cast("long"),
        nullif(col("url").cast("string"), lit("")).alias("url"),
        coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    index = checkpoint_and_cleanup(
        payloads.withColumn("size", octet_length("payload")).drop("payload")
    )

    # Sort each revisit marker just before its page, so payloads are shuffled only once.
    revisit_markers = _find_revisits(
        index.where(col("size") >= settings.min_revisit_bytes)
    )
    rows = payloads.unionByName(revisit_markers, allowMissingColumns=True)
    bounds = shards.compute_range_bounds(index.select("page_id", "size"))
    sorted_rows = shards.partition_by_bounds(
        rows, "page_id", bounds
    ).sortWithinPartitions("page_id", "content", col("original").isNull(), "url")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = _serialize_records(batches, settings.date)
        for file_index, first_record in enumerate(records):
            with ShardFile(folder, file_index, ".warc.gz") as file:
                stats = _write_until_full(file, first_record, records, settings)
                entry = file.commit() | stats
            yield pa.record_batch(
                {
                    name: pa.array(
                        [value], pa.string() if isinstance(value, str) else pa.int64()
                    )
                    for name, value in entry.items()
                }
            )

    schema = (
        f"{shards.SHARD_SCHEMA}, n_records long, first_page_id long, last_page_id long"
    )
    return shards.commit_manifest(
        sorted_rows.mapInArrow(write_partition, schema), folder
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per page record from the committed archives, verifying each block digest.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) describe the full payload. A revisit has
    a null ``payload``, and its ``refers_to`` is the id of the page that stores the payload.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_shard(entry["path"]) as source, gzip.open(source) as stream:
                if source.size() != entry["n_bytes"]:
                    raise ValueError(
                        f"{entry['path']} does not have the size in its manifest"
                    )
                for page in read_pages(stream):
                    buffer.append(page | {"file": entry["file"]})
                    buffered_bytes += (
                        page["payload_bytes"]
                        + len(page["record_id"])
                        + len(page["url"])
                    )
                    if buffered_bytes >= BLOCK_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
                        buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)

    return shards.list_shards(spark, folder).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def _find_revisits(index: DataFrame) -> DataFrame:
    """Return pages that duplicate the content of a lower-id page, each with its ``original``."""
    pages = index.where("page_id IS NOT NULL")
    content_groups = pages.groupBy("content").agg(
        F.min(struct("page_id", "url")).alias("original"), F.count("*").alias("count")
    )
    duplicates = join_with_skew_handling(
        pages, content_groups.where("count > 1"), ["content"]
    )
    return duplicates.where("page_id > original.page_id").select(
        "page_id", "content", "original"
    )


def _serialize_records(
    batches: Iterable[pa.RecordBatch], date: str
) -> Iterator[tuple[int | None, bytes]]:
    rows = chain.from_iterable(
        batch[chunk].to_pylist()
        for batch in batches
        for chunk in iter_chunk_slices(batch["payload"].fill_null(b""))
    )
    for (page_id, _), page_rows in groupby(rows, itemgetter("page_id", "content")):
        original = None
        for (revisit_marker, url), duplicates in groupby(
            page_rows, itemgetter("original", "url")
        ):
            if revisit_marker:
                original = revisit_marker
            else:
                yield page_id, build_page_record(
                    page_id, url, next(duplicates)["payload"], original, date
                )


def _write_until_full(
    file: ShardFile,
    first_record: tuple,
    remaining_records: Iterator[tuple],
    settings: ArchiveSettings,
) -> dict[str, int | None]:
    """Write records until the file is full, and return the record stats for its manifest entry."""

    def write_record(record: bytes) -> None:
        file.write(gzip.compress(record, settings.compression_level, mtime=0))

    write_record(build_warcinfo_record(first_record[1], settings.date))
    for count, (page_id, record) in enumerate(
        chain([first_record], remaining_records), 1
    ):
        write_record(record)
        if file.size >= settings.file_bytes:
            break
    return {
        "n_records": count,
        "first_page_id": first_record[0],
        "last_page_id": page_id,
    }
