"""Executor-side NumPy and Arrow helpers for chunking, word splitting and rolling hashes."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLOCK_BYTES = 4 << 20

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def build_list_array(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def serialize_token_ids(ids: pa.ListArray) -> pa.BinaryArray:
    """Serialize each list of token ids as little-endian 32-bit integers."""
    offsets = pa.array(
        4 * lengths_to_offsets(pc.list_value_length(ids).to_numpy()), pa.int32()
    )
    data_buffer = pa.py_buffer(ids.flatten().to_numpy().astype("<i4", copy=False))
    return pa.Array.from_buffers(
        pa.binary(), len(ids), [None, offsets.buffers()[1], data_buffer]
    )


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Sorting is several times faster here than ``np.unique``."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def iter_chunk_slices(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield slices covering ``texts``, each at most ``max_bytes`` excluding its last text."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    target_bytes = offsets[-1] // (offsets[-1] // max_bytes + 1) + 1
    starts, _ = find_runs(offsets[:-1] // target_bytes)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches by ``text`` size to bound each task's memory usage."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in iter_chunk_slices(batch["text"], max_bytes)
    )


def to_python_list(values: pa.Array) -> list:
    """Convert strings or bytes to a Python list, avoiding ``to_pylist``'s Arrow scalar overhead."""
    return values.to_numpy(zero_copy_only=False).tolist()


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Split on whitespace, returning per-text offsets and a flat dictionary-encoded word array."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
    return offsets, tokens.values.dictionary_encode().filter(pa.array(is_word))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text offsets and the 128-bit word hashes as a ``(2, n_words)`` uint64 array."""
    offsets, words = split_words(texts)
    digests = b"".join(
        map(xxhash.xxh3_128_digest, to_python_list(words.dictionary.cast(pa.binary())))
    )
    hash_halves = np.frombuffer(digests, "<u8").reshape(-1, 2).T
    return offsets, hash_halves.take(words.indices.to_numpy(), axis=1)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = values + _GOLDEN
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of the ``width`` items from each position, zero-padding the end."""
    padded = np.concatenate([hashes, np.zeros(width - 1, np.uint64)])
    window_hashes = hashes.copy()
    for offset in range(1, width):
        window_hashes *= _GOLDEN
        window_hashes += padded[offset : offset + len(hashes)]
    return mix_hash64(window_hashes)
