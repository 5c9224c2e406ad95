"""Read and write token ids as Arrow files that a trainer can memory-map.

The token ids of all documents, each followed by an end-of-document id, form one stream in ascending
``doc_id`` order. A shard holds whole documents from that stream, split into fixed-length sequences:

* ``input_ids``: a fixed-size list of ``uint16``, or ``uint32`` for a larger vocabulary;
* ``attention_mask``: a fixed-size list of booleans, false for the padding at the end of a shard;
* ``documents``: the ``doc_id``, ``offset`` and ``n_tokens`` of documents starting in the sequence.

A shard is an uncompressed Arrow IPC stream followed by the IPC file footer, and every batch except
the last has the same number of rows. Any sequence can therefore be located directly from its index
and read zero-copy.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from cohortlens.llm import shards
from cohortlens.llm.arrays import (
    split_batches,
    serialize_token_ids,
    build_list_array,
    lengths_to_offsets,
)
from cohortlens.llm.documents import text_or_empty
from cohortlens.llm.shards import ShardFile, open_shard
from cohortlens.llm.steps import checkpoint_and_cleanup
from cohortlens.llm.tokenizing import ENCODING_BLOCK_BYTES, TextTokenizer
from cohortlens.operators.frames import running_aggregate

_DOCUMENT_STARTS_TYPE = pa.list_(
    pa.struct(
        [("doc_id", pa.int64()), ("offset", pa.int32()), ("n_tokens", pa.int64())]
    )
)
_EncodedDocument = tuple[int | None, np.ndarray]


@dataclass(frozen=True)
class TokenLayout:
    """Token file layout. A shard is closed after the document that brings it to ``shard_tokens``."""

    end_id: int
    pad_id: int = 0
    sequence_length: int = 2048
    batch_sequences: int = 256
    shard_tokens: int = 1 << 28


def write_token_files(
    docs_df: DataFrame, folder: str, tokenizer: TextTokenizer, layout: TokenLayout
) -> DataFrame:
    """Tokenize every row's text, write the shards and return their manifest.

    In addition to file name, size and digest, the manifest has each shard's ``n_documents``,
    ``n_sequences``, ``n_tokens`` and ``first_token``, the token count of all preceding shards.

    A null or empty text is written as just the end-of-document id. Every row is written: rows with a
    null id come first, and rows with the same id are ordered by text.
    """
    folder = shards.prepare_output_folder(docs_df.sparkSession, folder)
    texts_df = docs_df.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    bounds = shards.compute_range_bounds(
        checkpoint_and_cleanup(texts_df.select("doc_id", octet_length("text")))
    )
    sorted_df = shards.partition_by_bounds(
        texts_df, "doc_id", bounds
    ).sortWithinPartitions(*texts_df.columns)
    max_token_id = max(
        layout.end_id, layout.pad_id, *tokenizer.load().get_vocab().values()
    )
    id_dtype = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = _encode_documents(batches, tokenizer)
        for shard_index, first_document in enumerate(documents):
            with ShardFile(folder, shard_index, ".arrow") as file:
                counts = _SequenceWriter(file, layout, id_dtype).fill(
                    chain([first_document], documents)
                )
                entry = file.commit() | counts
            yield pa.RecordBatch.from_pylist([entry])

    schema = f"{shards.SHARD_SCHEMA}, n_documents long, n_sequences long, n_tokens long"
    first_token = running_aggregate(F.sum("n_tokens"), [], "file") - col("n_tokens")
    entries_df = sorted_df.mapInArrow(write_partition, schema).withColumn(
        "first_token", first_token
    )
    return shards.commit_manifest(entries_df, folder)


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` offset in the stream and token ``ids``.

    The ids include the end-of-document id. They are returned as an array or, if ``as_bytes`` is set,
    serialized as little-endian 32-bit integers.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_shard(entry["path"]) as source:
                for docs in TokenShard(source).documents(entry["first_token"]):
                    yield (
                        docs.set_column(2, "ids", serialize_token_ids(docs["ids"]))
                        if as_bytes
                        else docs
                    )

    schema = f"doc_id long, start long, ids {'binary' if as_bytes else 'array<int>'}"
    return shards.list_shards(spark, folder).mapInArrow(read_partition, schema)


class TokenShard:
    """Random-access reader for the sequences of a shard opened with ``shards.open_shard``."""

    def __init__(self, source: pa.NativeFile):
        self._file = pa.ipc.open_file(source)
        self._batch_rows = self._file.get_batch(0).num_rows
        self.sequence_length = self._file.schema.field("input_ids").type.list_size

    def __len__(self) -> int:
        last_index = self._file.num_record_batches - 1
        return last_index * self._batch_rows + self._file.get_batch(last_index).num_rows

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.BooleanArray]:
        """Return the token ids and attention mask of a sequence as zero-copy views of the file."""
        batch_index, row = divmod(range(len(self))[index], self._batch_rows)
        batch = self._file.get_batch(batch_index)
        return batch["input_ids"][row].values, batch["attention_mask"][row].values

    def documents(self, first_token: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield batches of the shard's documents, with token ids reassembled across sequences."""
        for batch_index in range(self._file.num_record_batches):
            doc_starts = self._file.get_batch(batch_index)["documents"]
            doc_ids, offsets, lengths = doc_starts.flatten().flatten()
            if len(doc_ids):
                sequence_index = (
                    batch_index * self._batch_rows
                    + doc_starts.value_parent_indices()[0].as_py()
                )
                start = sequence_index * self.sequence_length + offsets[0].as_py()
                list_offsets = lengths_to_offsets(lengths.to_numpy())
                tokens = build_list_array(
                    list_offsets,
                    self._tokens(start, int(list_offsets[-1])).cast(pa.int32()),
                )
                stream_offsets = first_token + start + list_offsets[:-1]
                yield pa.record_batch(
                    {"doc_id": doc_ids, "start": stream_offsets, "ids": tokens}
                )

    def _tokens(self, start: int, count: int) -> pa.Array:
        tokens_per_batch = self._batch_rows * self.sequence_length
        batch_indices = range(
            start // tokens_per_batch, (start + count - 1) // tokens_per_batch + 1
        )
        chunks = [
            self._file.get_batch(batch_index)["input_ids"].values
            for batch_index in batch_indices
        ]
        return (
            pa.chunked_array(chunks)
            .slice(start % tokens_per_batch, count)
            .combine_chunks()
        )


def _encode_documents(
    batches: Iterable[pa.RecordBatch], tokenizer: TextTokenizer
) -> Iterator[_EncodedDocument]:
    encode = tokenizer.encoder()
    for batch in split_batches(batches, ENCODING_BLOCK_BYTES):
        token_lists = encode(batch["text"])
        token_ids, spans = token_lists.values.to_numpy(), pairwise(
            token_lists.offsets.to_numpy()
        )
        yield from zip(
            batch["doc_id"].to_pylist(), (token_ids[start:end] for start, end in spans)
        )


class _SequenceWriter:
    """Buffers one batch of sequences at a time and flushes it when full."""

    def __init__(self, file: ShardFile, layout: TokenLayout, id_dtype: np.dtype):
        length = layout.sequence_length
        self._schema = pa.schema(
            {
                "input_ids": pa.list_(pa.from_numpy_dtype(id_dtype), length),
                "attention_mask": pa.list_(pa.bool_(), length),
                "documents": _DOCUMENT_STARTS_TYPE,
            }
        )
        self._writer = pa.ipc.new_file(file, self._schema)
        self._layout = layout
        self._ids = np.empty(layout.batch_sequences * length, id_dtype)
        self._used = 0
        self._beginnings = [[] for _ in range(layout.batch_sequences)]

    def fill(self, documents: Iterator[_EncodedDocument]) -> dict[str, int]:
        """Write documents until the shard is full, then close the writer and return the counts."""
        n_documents = n_tokens = 0
        for doc_id, token_ids in documents:
            row, offset = divmod(self._used, self._layout.sequence_length)
            self._beginnings[row].append((doc_id, offset, len(token_ids) + 1))
            self._append(np.append(token_ids, self._layout.end_id))
            n_documents = n_documents + 1
            n_tokens = n_tokens + len(token_ids) + 1
            if n_tokens >= self._layout.shard_tokens:
                break
        if self._used:
            self._flush()
        self._writer.close()
        n_sequences = -(-n_tokens // self._layout.sequence_length)
        return {
            "n_documents": n_documents,
            "n_sequences": n_sequences,
            "n_tokens": n_tokens,
        }

    def _append(self, token_ids: np.ndarray) -> None:
        while len(token_ids):
            chunk = token_ids[: len(self._ids) - self._used]
            self._ids[self._used : self._used + len(chunk)] = chunk
            self._used, token_ids = self._used + len(chunk), token_ids[len(chunk) :]
            if self._used == len(self._ids):
                self._flush()

    def _flush(self) -> None:
        length = self._layout.sequence_length
        n_rows = -(-self._used // length)
        self._ids[self._used :] = self._layout.pad_id
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(values), length)
            for values in (
                self._ids[: n_rows * length],
                np.arange(n_rows * length) < self._used,
            )
        ]
        columns.append(pa.array(self._beginnings[:n_rows], _DOCUMENT_STARTS_TYPE))
        self._writer.write_batch(pa.record_batch(columns, schema=self._schema))
        self._used, self._beginnings = 0, [[] for _ in self._beginnings]
