"""Best-fit packing of documents into training sequences of several allowed lengths.

Only documents longer than the maximum sequence length are split (Ding et al., 2024). The chunks are
hash-partitioned into groups, each a representative sample of all lengths and large enough that
packing them independently adds negligible padding. Within a group, in descending order of length:

1. each chunk goes into the open sequence, of any length, that it fits most tightly;
2. if none has room, a new sequence is opened at the length that fits with the lowest cost per token;
3. finally, each sequence is resized to the cheapest length that fits its contents.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from cohortlens.llm.steps import join_with_skew_handling, checkpoint_and_cleanup

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)

_PLACEMENT_SCHEMA = "doc_id long, token_start long, n_tokens long, sequence_id long, offset long, capacity long"


def compute_transformer_costs(
    lengths: Iterable[int] = SEQUENCE_LENGTHS,
    overhead: float = 64,
    attention_scale: float = 65_536,
) -> dict[int, float]:
    """Return the cost of each sequence length, in tokens: fixed overhead + length + attention.

    The attention term is quadratic in the length and equals the linear term at ``attention_scale``.
    """
    return {
        length: overhead + length + length**2 / attention_scale for length in lengths
    }


def pack_sequences(
    lengths_df: DataFrame,
    costs: Mapping[int, float] | None = None,
    chunks_per_group: int = 10_000,
) -> DataFrame:
    """Pack documents, given as ``doc_id`` and ``n_tokens``, into sequences.

    ``costs`` maps each allowed length to its cost and defaults to ``compute_transformer_costs()``.
    The result has one row per chunk: ``doc_id``, its ``token_start`` in the document, ``n_tokens``,
    the ``sequence_id``, its ``offset`` in that sequence and the sequence's ``capacity``.

    Chunks of equal length are placed in id order, so with unique ids the result does not depend on
    partitioning. Rows with duplicate or null ids are packed too. Rows with a null or non-positive
    length produce no chunks. Other columns are ignored.
    """
    costs = dict(compute_transformer_costs() if costs is None else costs)
    if not costs or min(costs) < 1:
        raise ValueError(
            "costs must name at least one sequence length, and only positive ones"
        )
    max_length = lit(max(costs))
    n_tokens = col("n_tokens")
    projected_df = lengths_df.select(col("doc_id").cast("long"), n_tokens.cast("long"))
    sizes_df = checkpoint_and_cleanup(
        projected_df.withColumn("row", monotonically_increasing_id())
    ).filter(n_tokens > 0)
    # Salt duplicate and null ids with the row id, or they would all hash to the same group.
    duplicate_ids_df = sizes_df.groupBy("doc_id").count().filter("count > 1")
    salt = when(isnotnull("count") | isnull("doc_id"), col("row"))
    chunks_df = (
        join_with_skew_handling(sizes_df, duplicate_ids_df, ["doc_id"], "left")
        .withColumn("token_start", explode(sequence(lit(0), n_tokens - 1, max_length)))
        .withColumn("lot", xxhash64("doc_id", "token_start", salt))
        .withColumn("n_tokens", least(n_tokens - col("token_start"), max_length))
    )
    n_chunks = sizes_df.agg(F.sum(ceil(n_tokens / max_length))).first()[0] or 1
    group_id = pmod("lot", lit(math.ceil(n_chunks / chunks_per_group)))
    assigned_df = chunks_df.select(
        "doc_id", "token_start", "n_tokens", group_id.alias("group")
    )
    return assigned_df.groupBy("group").applyInArrow(
        lambda chunks: _pack_group(chunks, costs), _PLACEMENT_SCHEMA
    )


def pack_best_fit(
    sizes: Iterable[int], costs: Mapping[int, float]
) -> list[tuple[int, int, int]]:
    """Pack sizes in input order and return ``(bin id, offset, final bin capacity)`` for each."""
    by_unit_cost = sorted(
        costs, key=lambda capacity: (costs[capacity] / capacity, -capacity)
    )
    by_cost = sorted(costs, key=lambda capacity: (costs[capacity], capacity))
    loads, placements = [], []
    free_spaces = []
    bins_by_free_space = defaultdict(list)
    for size in sizes:
        best_fit_index = bisect_left(free_spaces, size)
        if best_fit_index < len(free_spaces):
            free_space = free_spaces[best_fit_index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_fit_index]
        else:
            free_space, bin_id = _find_first_fitting_capacity(by_unit_cost, size), len(
                loads
            )
            loads.append(0)
        placements.append((bin_id, loads[bin_id]))
        loads[bin_id] += size
        if not bins_by_free_space[free_space - size]:
            insort(free_spaces, free_space - size)
        bins_by_free_space[free_space - size].append(bin_id)
    capacities = [_find_first_fitting_capacity(by_cost, load) for load in loads]
    return [(bin_id, offset, capacities[bin_id]) for bin_id, offset in placements]


def _find_first_fitting_capacity(capacities: list[int], load: int) -> int:
    return next(capacity for capacity in capacities if capacity >= load)


def _pack_group(chunks: pa.Table, costs: Mapping[int, float]) -> pa.Table:
    sort_keys = [
        ("n_tokens", "descending"),
        ("doc_id", "ascending"),
        ("token_start", "ascending"),
    ]
    chunks = chunks.sort_by(sort_keys)
    bin_ids, offsets, capacities = zip(
        *pack_best_fit(chunks["n_tokens"].to_pylist(), costs)
    )
    base_sequence_id = chunks["group"][0].as_py() << 32
    return (
        chunks.drop_columns("group")
        .append_column(
            "sequence_id", pa.array([base_sequence_id + bin_id for bin_id in bin_ids])
        )
        .append_column("offset", pa.array(offsets))
        .append_column("capacity", pa.array(capacities))
    )
