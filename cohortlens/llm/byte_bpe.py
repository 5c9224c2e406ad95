"""Byte-level BPE encoding and decoding using a token rank file.

Each task pre-tokenizes its partition with the vocabulary's regex and applies the merges once per
distinct piece in each large chunk. No shuffle is required. The functions are column expressions,
so each row is processed independently of its id and other columns.
"""

import base64
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit

from cohortlens.llm.arrays import (
    to_python_list,
    iter_chunk_slices,
    serialize_token_ids,
    build_list_array,
    lengths_to_offsets,
)
from cohortlens.llm.merge_replay import MergeTable, apply_bpe_merges

# Standard byte-level BPE pre-tokenization: contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MERGE_BLOCK_BYTES = 12 << 20
_DECODE_BATCH_ROWS = 500


@dataclass(frozen=True)
class RankedVocabulary:
    """Token bytes indexed by rank (None for unused ranks) and the pre-tokenization regex."""

    tokens: tuple[bytes | None, ...]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> "RankedVocabulary":
        """Load a vocabulary from a file with one base64-encoded token and its rank per line."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        tokens = {int(rank): base64.b64decode(token) for token, rank in entries}
        return cls(tuple(map(tokens.get, range(max(tokens) + 1))), pattern)


def encode(text: Column, vocabulary: RankedVocabulary) -> Column:
    """Encode the full text as token ids, without special tokens. Null or empty text gives ``[]``."""
    return _apply_codec_udf(_ByteBpeCodec(vocabulary).encode, text, "array<int>")


def decode(ids: Column, vocabulary: RankedVocabulary) -> Column:
    """Decode token ids to bytes. Return null if the array is null or any id is null or unknown."""
    codec = _ByteBpeCodec(vocabulary)

    @arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return codec.decode(id_lists)

    return decode_ids(ids)


def round_trip(text: Column, vocabulary: RankedVocabulary) -> Column:
    """Return a struct of token ``ids`` (little-endian 32-bit integers) and the ``decoded`` bytes.

    Equivalent to ``encode`` followed by ``decode``, without sending the ids to the JVM and back.
    """
    codec = _ByteBpeCodec(vocabulary)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        return pa.StructArray.from_arrays(
            [serialize_token_ids(ids), codec.decode(ids)], ["ids", "decoded"]
        )

    return _apply_codec_udf(
        encode_and_decode, text, "struct<ids: binary, decoded: binary>"
    )


def _apply_codec_udf(
    codec_fn: Callable[[pa.Array], pa.Array], text: Column, result_type: str
) -> Column:
    @arrow_udf(result_type)
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            codec_fn(texts[chunk])
            for texts in batches
            for chunk in iter_chunk_slices(texts, _MERGE_BLOCK_BYTES)
        )

    # Mark the UDF nondeterministic so Spark does not rerun it for every expression using its result.
    return encode_texts.asNondeterministic()(coalesce(text, lit("")))


class _ByteBpeCodec:
    def __init__(self, vocabulary: RankedVocabulary):
        self._pattern = regex.compile(vocabulary.pattern)
        self._merges = MergeTable(vocabulary.tokens)
        self._tokens = pa.array(vocabulary.tokens, pa.binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pretokenized = [
            pa.array(self._pattern.findall(text), pa.string())
            for text in to_python_list(texts)
        ]
        offsets = lengths_to_offsets(list(map(len, pretokenized)))
        pieces = pa.concat_arrays(pretokenized).cast(pa.binary()).dictionary_encode()
        del pretokenized
        # A piece found in the vocabulary maps directly to its id, even if no merges produce it.
        vocab_ids = pc.index_in(pieces.dictionary, self._tokens)
        merged_ids = apply_bpe_merges(pieces.dictionary, self._merges)
        ids = pc.if_else(
            vocab_ids.is_valid(),
            build_list_array(np.arange(len(vocab_ids) + 1), vocab_ids),
            merged_ids,
        )
        ids_per_piece = ids.take(pieces.indices)
        return build_list_array(
            ids_per_piece.offsets.to_numpy()[offsets], ids_per_piece.values
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        starts = range(0, len(id_lists), _DECODE_BATCH_ROWS)
        return pa.concat_arrays(
            [self._decode(id_lists.slice(i, _DECODE_BATCH_ROWS)) for i in starts]
        )

    def _decode(self, id_lists: pa.ListArray) -> pa.Array:
        flat_ids = id_lists.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        offsets = pa.array(
            lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0)), pa.int32()
        )
        token_bytes = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, token_bytes, mask=id_lists.is_null()), b""
        )
