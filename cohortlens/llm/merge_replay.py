"""Vectorized byte-pair encoding (BPE) merges over a batch of words.

All words share one linked list of tokens. An inverted index maps each mergeable pair, keyed by the
rank of the merged token, to the positions where it occurs. Each step merges the lowest rank across
all words and reindexes only the pairs on either side of each merge. The cost is therefore
proportional to the number of merges rather than to ranks times words.
"""

import heapq
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortlens.llm.arrays import (
    to_python_list,
    build_list_array,
    lengths_to_offsets,
    find_runs,
    sorted_unique,
)

_NO_MERGE_RANK = np.iinfo(np.int32).max
# Sentinel for word boundaries and for tokens that were merged into their left neighbour.
_NO_TOKEN = -1


class MergeTable:
    """Lookup table from a token pair to its merged token. A token's ID is its rank."""

    def __init__(self, tokens: Sequence[bytes | None]):
        ranks = {token: rank for rank, token in enumerate(tokens) if token}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        pairs = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        pairs.append((np.iinfo(np.int64).max, _NO_MERGE_RANK))
        self._pairs = np.array([pair for pair, _ in pairs], np.int64)
        self._ranks = np.array([rank for _, rank in pairs], np.int32)
        self.byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or ``_NO_MERGE_RANK`` (above all ranks) if it has none."""
        pairs = left.astype(np.int64) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(
            self._pairs[indices] == pairs, self._ranks[indices], _NO_MERGE_RANK
        )


def apply_bpe_merges(words: pa.BinaryArray, table: MergeTable) -> pa.ListArray:
    """Tokenize each word, equivalent to repeatedly merging its lowest-ranked, leftmost pair."""
    return _BpeMerger(words, table).run()


class _BpeMerger:
    def __init__(self, words: pa.BinaryArray, table: MergeTable):
        padded_lengths = pc.binary_length(words).to_numpy() + 1
        self.table = table
        self.fences = lengths_to_offsets(padded_lengths)
        self.word = np.repeat(np.arange(len(words), dtype=np.int32), padded_lengths)
        positions = np.arange(self.fences[-1] + 1, dtype=np.int32)
        self.before = positions - 1
        self.after = positions + 1
        byte_positions = np.delete(positions, self.fences)
        self.token = np.full(len(positions), _NO_TOKEN, np.int32)
        self.token[byte_positions] = table.byte_tokens[
            np.frombuffer(b"".join(to_python_list(words)), np.uint8)
        ]
        self.due = np.full(len(positions), _NO_MERGE_RANK, np.int32)
        self.index: dict[int, list[np.ndarray]] = {}
        self.waiting: list[int] = []
        self._file(byte_positions)

    def run(self) -> pa.ListArray:
        while self.waiting:
            rank = heapq.heappop(self.waiting)
            positions = np.concatenate(self.index.pop(rank))
            positions = np.sort(positions[self.due[positions] == rank])
            if len(positions):
                self._merge(self._mergeable_together(positions, rank), rank)
        has_token = self.token != _NO_TOKEN
        return build_list_array(
            lengths_to_offsets(has_token)[self.fences], self.token[has_token]
        )

    def _file(self, positions: np.ndarray) -> None:
        """Index the pairs that start at these positions. Their older entries become stale."""
        ranks = self.due[positions] = self.table.rank(
            self.token[positions], self.token[self.after[positions]]
        )
        order = np.argsort(ranks)
        ranks, positions = ranks[order], positions[order]
        starts, counts = find_runs(ranks)
        for rank, start, count in zip(
            ranks[starts].tolist(), starts.tolist(), counts.tolist()
        ):
            if rank == _NO_MERGE_RANK:
                break
            if rank not in self.index:
                self.index[rank] = []
                heapq.heappush(self.waiting, rank)
            self.index[rank].append(positions[start : start + count])

    def _merge(self, positions: np.ndarray, rank: int) -> None:
        right_positions = self.after[positions]
        next_positions = self.after[right_positions]
        (
            self.token[positions],
            self.token[right_positions],
            self.due[right_positions],
        ) = (rank, _NO_TOKEN, _NO_MERGE_RANK)
        self.after[positions], self.before[next_positions] = next_positions, positions
        self._file(sorted_unique(np.concatenate([self.before[positions], positions])))

    def _mergeable_together(self, positions: np.ndarray, rank: int) -> np.ndarray:
        """Filter one rank's sorted positions to those a left-to-right pass would merge."""
        same_word = self.word[positions[:-1]] == self.word[positions[1:]]
        if not same_word.any():
            return positions
        if self._may_open_lower_rank(positions[:-1][same_word], rank):
            self._file(positions[1:][same_word])
            return positions[np.append(True, ~same_word)]
        # In a chain of overlapping pairs, as in "aaaa", only every other pair is merged.
        indices = np.arange(len(positions))
        overlaps = np.append(False, self.after[positions[:-1]] == positions[1:])
        chain_starts = np.maximum.accumulate(np.where(overlaps, 0, indices))
        return positions[(indices - chain_starts) % 2 == 0]

    def _may_open_lower_rank(self, positions: np.ndarray, rank: int) -> bool:
        """Check whether merging here could create a lower-ranked pair that must be merged first."""
        merged = np.full(len(positions), rank, np.int32)
        prev_tokens = self.token[self.before[positions]]
        next_tokens = self.token[self.after[self.after[positions]]]
        left_tokens = np.hstack([prev_tokens, merged, rank])
        right_tokens = np.hstack([merged, next_tokens, rank])
        return self.table.rank(left_tokens, right_tokens).min() < rank
