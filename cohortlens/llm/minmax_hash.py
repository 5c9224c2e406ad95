"""Shingle sets and their min-max hash signatures (Ji, Li, Yan, Tian and Zhang, 2013).

Under a random permutation, two sets have the same smallest element with a probability equal to
their Jaccard similarity, and the same holds for the largest. Keeping both gives two signature
values for each hash evaluation. The two events are negatively correlated, so the share of equal
values estimates the similarity without bias and with less variance than as many minima would.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from cohortlens.llm.arrays import (
    split_batches,
    hash_words,
    build_list_array,
    mix_hash64,
    lengths_to_offsets,
    sorted_unique,
    rolling_hashes,
)

_SHINGLES_PER_PASS = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are near copies if their sets of word shingles agree to ``min_percent`` (Jaccard).

    Words are compared with A to Z in lower case. A text with fewer than ``shingle_words`` words has
    its whole word sequence as its one shingle. Shingles are represented by 64-bit hashes.

    Half of the ``bands`` hold minima and half maxima, so the rows of one band are independent. The
    defaults need 144 permutations and overlook a pair at 80 percent once in two million times.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 48
    band_rows: int = 6
    seed: int = 0

    def __post_init__(self):
        if self.bands % 2 or min(self.bands, self.band_rows, self.shingle_words) < 1:
            raise ValueError(
                "bands must be even, and bands, band_rows and shingle_words positive"
            )

    def holds(self, shared, size, other_size):
        """The test itself, on integers: for arrays and for columns alike."""
        return 100 * shared >= self.min_percent * (size + other_size - shared)


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The ascending, distinct shingle hashes of each text."""
    offsets, (words, _) = hash_words(pc.ascii_lower(texts))
    windows = rolling_hashes(words, width)
    return [
        (
            sorted_unique(windows[start : end - width + 1])
            if end - start >= width
            else rolling_hashes(words[start:end], width)[:1]
        )
        for start, end in pairwise(offsets.tolist())
    ]


def compute_signatures(
    sets: list[np.ndarray], permutations: int, seed: int
) -> np.ndarray:
    """A row for each set: its minimum under each permutation, then its maximum under each."""
    draws = mix_hash64(
        mix_hash64(np.array([seed], np.uint64))
        + np.arange(permutations, dtype=np.uint64)
    )
    factors = draws.astype(np.uint32) | 1
    shifts = (draws >> 32).astype(np.uint32)
    minima = np.full((len(sets), permutations), np.iinfo(np.uint32).max, np.uint32)
    maxima = np.zeros_like(minima)
    for shingles, lowest, highest in zip(sets, minima, maxima):
        for start in range(0, len(shingles), _SHINGLES_PER_PASS):
            some = shingles[start : start + _SHINGLES_PER_PASS].astype(np.uint32)
            permuted = factors[:, None] * some
            permuted += shifts[:, None]
            np.minimum(lowest, permuted.min(axis=1), out=lowest)
            np.maximum(highest, permuted.max(axis=1), out=highest)
    return np.hstack([minima, maxima])


def compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Per text: ``doc_id``, ``n_shingles``, the set's 128-bit ``digest`` and band ``buckets``."""
    bands = similarity.bands
    rows = similarity.band_rows

    def sketch_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches(batches):
            sets = compute_shingle_sets(block["text"], similarity.shingle_words)
            values = compute_signatures(
                sets, bands * rows // 2, similarity.seed
            ).reshape(-1, bands, rows)
            buckets = np.arange(bands, dtype=np.uint64)
            for row in range(rows):
                buckets = mix_hash64(buckets) + values[:, :, row]
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                    "buckets": build_list_array(
                        np.arange(len(sets) + 1) * bands, buckets.view("i8").ravel()
                    ),
                }
            )

    schema = "doc_id long, n_shingles long, digest binary, buckets array<long>"
    return texts.mapInArrow(sketch_blocks, schema)


def extract_shingles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Per text: ``doc_id`` and all its ``shingles``."""

    def shingle_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches(batches):
            sets = compute_shingle_sets(block["text"], similarity.shingle_words)
            shingles = build_list_array(
                lengths_to_offsets(list(map(len, sets))),
                np.concatenate(sets).view("i8"),
            )
            yield pa.record_batch({"doc_id": block["doc_id"], "shingles": shingles})

    return texts.mapInArrow(shingle_blocks, "doc_id long, shingles array<long>")
