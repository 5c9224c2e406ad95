"""Substring deduplication: remove passages found in an earlier document, using fixed-block anchors.

Each document is split into non-overlapping blocks of ``b`` words. Any repeat of ``2b - 1`` words
contains a whole block of the source document, regardless of alignment. This gives two phases:

1. **Anchor.** The blocks are indexed by hash and probed with the rolling ``b``-word window at every
   position of every document. Both sides of a match are hits. Most words have no hit and need no
   further work.
2. **Extend.** Each hit is extended left and right to the full-length windows that contain it.
   Windows that also occur in a document with a smaller id are duplicates, and overlapping duplicates
   are merged into maximal spans. Hits are grouped by extended window rather than joined pairwise, so
   a passage shared by a million documents costs only a million records.

Identical windows are pre-aggregated to one document's within each batch of texts before the shuffle,
which prevents a very common passage from skewing one bucket.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    get,
    lit,
    octet_length,
    regexp_extract_all,
    struct,
    when,
    zip_with,
)

from cohortlens.llm.arrays import (
    split_batches,
    hash_words,
    build_list_array,
    mix_hash64,
    find_runs,
    rolling_hashes,
)
from cohortlens.llm.documents import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    apply_text_edits,
    select_texts_with_id,
    remove_array_ranges,
    deduplicate_by_doc_id,
    text_or_empty,
)
from cohortlens.llm.records import PACKED_SCHEMA, Exchange
from cohortlens.llm.steps import checkpoint_and_cleanup, get_shuffle_partitions

MIN_WORDS = 13

# Each bucket receives the windows of about this many bytes of text, so at most half as many records.
_BYTES_PER_BUCKET = 6 << 20

# ``known`` flags a record already identified as a hit or a duplicate within its own batch.
# Probes use a short hash because a false positive only costs an extra extension.
_POSITION_FIELDS = [("doc_id", "<i8"), ("position", "<i4")]
_PROBE_FIELDS = [*_POSITION_FIELDS, ("known", "?"), ("hash", "<u4"), ("is_block", "?")]
_EXTENSION_FIELDS = [*_POSITION_FIELDS, ("known", "?"), ("high", "<u8"), ("low", "<u8")]


def find_repeated_passages(docs_df: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return each document's ``doc_id``, repeated ``spans`` and ``text`` with those spans removed.

    A word is repeated if it is part of ``min_words`` consecutive words that also occur in an input
    document with a smaller id; these windows are compared by 128-bit hash. Repeats within a single
    document are kept. Each span has the zero-based ``start`` and exclusive ``end`` of a maximal run
    of repeated words. Words are removed along with their trailing whitespace.

    Null texts are returned as empty strings. Rows are deduplicated by id, and rows with a null id
    have no spans.
    """
    docs_df = deduplicate_by_doc_id(docs_df)
    text, spans = col("text"), col("spans")
    texts_df = docs_df.select("doc_id", text_or_empty().alias("text"))
    return texts_df.join(
        _find_repeated_spans(docs_df, min_words), "doc_id", "left"
    ).select(
        "doc_id",
        coalesce(spans, array().cast("array<struct<start: int, end: int>>")).alias(
            "spans"
        ),
        when(spans.isNull(), text).otherwise(_remove_spans(text, spans)).alias("text"),
    )


def remove_repeated_passages(
    docs_df: DataFrame, min_words: int = MIN_WORDS
) -> DataFrame:
    """Remove the spans reported by ``find_repeated_passages``, keeping all documents and columns.

    A document whose words are all removed is kept with an empty text.
    """
    docs_df = deduplicate_by_doc_id(docs_df)
    edits_df = _find_repeated_spans(docs_df, min_words)
    return apply_text_edits(
        docs_df, edits_df, lambda text, edit: _remove_spans(text, edit["spans"])
    )


def _find_repeated_spans(docs_df: DataFrame, min_words: int) -> DataFrame:
    if min_words < 1:
        raise ValueError("min_words must be positive")
    texts_df = select_texts_with_id(docs_df)
    block_words = (min_words + 1) // 2
    total_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_buckets = max(
        get_shuffle_partitions(docs_df.sparkSession),
        math.ceil(total_bytes / _BYTES_PER_BUCKET),
    )
    probe_exchange = Exchange(_PROBE_FIELDS, n_buckets)
    extension_exchange = Exchange(_EXTENSION_FIELDS, n_buckets)

    hits_df = checkpoint_and_cleanup(
        _find_marked_positions(
            texts_df,
            partial(_build_probe_records, block_words),
            probe_exchange,
            _mark_probe_hits,
        )
    )
    build_extensions = partial(_build_extension_records, block_words, min_words)
    duplicates_df = _find_marked_positions(
        texts_df.join(hits_df, "doc_id"),
        build_extensions,
        extension_exchange,
        _mark_later_duplicates,
    )
    spans = _merge_windows_into_spans(col("positions"), min_words)
    return checkpoint_and_cleanup(duplicates_df.select("doc_id", spans.alias("spans")))


def _find_marked_positions(
    texts_df: DataFrame,
    build_records: Callable,
    exchange: Exchange,
    mark_records: Callable,
) -> DataFrame:
    """Return, per document, the ascending ``positions`` of the records flagged ``known``.

    ``build_records`` converts a batch of texts to records, and ``mark_records`` flags each bucket of
    them in place after the shuffle.
    """
    position_exchange = replace(exchange, fields=_POSITION_FIELDS)

    def emit_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (build_records(batch, exchange) for batch in split_batches(batches))

    def emit_marked_positions(records: np.ndarray) -> pa.Table:
        mark_records(records)
        positions = np.zeros(
            np.count_nonzero(records["known"]), position_exchange.layout
        )
        for name, _ in _POSITION_FIELDS:
            positions[name] = records[name][records["known"]]
        return pa.table(position_exchange.send(positions, _hash_doc_ids(positions)))

    marked_df = exchange.receive(
        texts_df.mapInArrow(emit_records, PACKED_SCHEMA),
        emit_marked_positions,
        PACKED_SCHEMA,
    )
    return position_exchange.receive(
        marked_df, _group_positions_by_document, "doc_id long, positions array<int>"
    )


def _build_probe_records(
    width: int, batch: pa.RecordBatch, exchange: Exchange
) -> pa.RecordBatch:
    """Build a probe for every ``width``-word window. Those at multiples of ``width`` are blocks."""
    offsets, (word_hashes, _) = hash_words(batch["text"])
    starts, probes = _build_window_records(
        batch, offsets, np.ones(len(word_hashes), bool), width, exchange.layout
    )
    hashes = rolling_hashes(word_hashes, width)[starts]
    probes["hash"] = hashes >> 32
    probes["is_block"] = probes["position"] % width == 0

    # Windows duplicated within this batch count as hits; only one representative is routed by hash.
    order = np.argsort(hashes)
    run_starts, counts = find_runs(hashes[order])
    probes["known"][order] = np.repeat(counts > 1, counts)
    representatives = np.minimum.reduceat(order, run_starts)
    probes["is_block"][representatives] = np.logical_or.reduceat(
        probes["is_block"][order], run_starts
    )
    needs_lookup = np.zeros(len(probes), bool)
    needs_lookup[representatives] = True
    return _route_records(probes, needs_lookup, hashes, exchange)


def _mark_probe_hits(probes: np.ndarray) -> None:
    """Set ``known`` on probes that share a hash, provided at least one of them is a block."""
    order = np.argsort(probes["hash"])
    run_starts, counts = find_runs(probes["hash"][order])
    is_hit = (counts > 1) & np.logical_or.reduceat(
        probes["is_block"][order], run_starts
    )
    probes["known"][order[np.repeat(is_hit, counts)]] = True


def _build_extension_records(
    hit_width: int, width: int, batch: pa.RecordBatch, exchange: Exchange
) -> pa.RecordBatch:
    """Build a record for every ``width``-word window that contains a hit."""
    offsets, (high, low) = hash_words(batch["text"])
    doc_starts = np.repeat(
        offsets[:-1], pc.list_value_length(batch["positions"]).to_numpy()
    )
    hits = doc_starts + batch["positions"].flatten().to_numpy()
    start_mask = np.zeros(len(high), bool)
    for shift in range(width - hit_width + 1):
        start_mask[np.maximum(hits - shift, doc_starts)] = True
    starts, windows = _build_window_records(
        batch, offsets, start_mask, width, exchange.layout
    )
    windows["high"] = rolling_hashes(high, width)[starts]
    windows["low"] = rolling_hashes(low, width)[starts]
    _mark_later_duplicates(windows)
    return _route_records(windows, ~windows["known"], windows["low"], exchange)


def _mark_later_duplicates(windows: np.ndarray) -> None:
    """Set ``known`` on windows that also occur in a document with a smaller id."""
    order = np.lexsort((windows["low"], windows["high"]))
    run_starts, counts = find_runs(windows["high"][order], windows["low"][order])
    doc_ids = windows["doc_id"][order]
    windows["known"][
        order[doc_ids > np.repeat(np.minimum.reduceat(doc_ids, run_starts), counts)]
    ] = True


def _build_window_records(
    batch: pa.RecordBatch,
    offsets: np.ndarray,
    start_mask: np.ndarray,
    width: int,
    layout: np.dtype,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected starts whose window fits within its document, and a record for each."""
    doc_indices = np.repeat(np.arange(len(batch)), np.diff(offsets))
    starts = np.flatnonzero(
        start_mask & (np.arange(len(start_mask)) + width <= offsets[1:][doc_indices])
    )
    doc_indices = doc_indices[starts]
    records = np.zeros(len(starts), layout)
    records["doc_id"] = batch["doc_id"].to_numpy()[doc_indices]
    records["position"] = starts - offsets[doc_indices]
    return starts, records


def _route_records(
    records: np.ndarray,
    needs_lookup: np.ndarray,
    hashes: np.ndarray,
    exchange: Exchange,
) -> pa.RecordBatch:
    """Partition records that need a lookup by window hash, and pass-through records by document."""
    return exchange.send(
        records, np.where(needs_lookup, hashes, _hash_doc_ids(records))
    )


def _hash_doc_ids(records: np.ndarray) -> np.ndarray:
    return mix_hash64(records["doc_id"].astype(np.uint64))


def _group_positions_by_document(places: np.ndarray) -> pa.Table:
    doc_ids = pa.array(places["doc_id"]).dictionary_encode()
    sorted_keys = np.sort(
        doc_ids.indices.to_numpy().astype(np.int64) << 32 | places["position"]
    )
    run_starts, _ = find_runs(sorted_keys >> 32)
    position_lists = build_list_array(
        np.append(run_starts, len(sorted_keys)), sorted_keys.astype(np.int32)
    )
    return pa.table({"doc_id": doc_ids.dictionary, "positions": position_lists})


def _merge_windows_into_spans(starts: Column, width: int) -> Column:
    """Merge overlapping or adjacent windows into spans. ``starts`` must be ascending."""

    def is_span_boundary(direction: int):
        return lambda start, i: coalesce(
            F.abs(get(starts, i + direction) - start) > width, lit(True)
        )

    first_starts = F.filter(starts, is_span_boundary(-1))
    last_starts = F.filter(starts, is_span_boundary(1))
    return zip_with(
        first_starts,
        last_starts,
        lambda first, last: struct(first.alias("start"), (last + width).alias("end")),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    words_with_whitespace = regexp_extract_all(
        text, lit(f"{WHITESPACE_PATTERN}*+{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
    )
    return array_join(
        remove_array_ranges(words_with_whitespace, spans["start"], spans["end"]), ""
    )
