"""Near deduplication using min-max hash LSH, exact Jaccard verification and connected components.

Every candidate pair in an LSH bucket is accounted for without materializing the pairs:

1. Documents with identical shingle sets are represented by the one with the smallest ID.
2. Each bucket member is compared with the bucket's representative, its smallest ID (``first``).
   This takes linear time and connects nearly all of a duplicate cluster, however large.
3. If a representative's candidates still span several components, they are compared across
   components in bounded-size tiles (block pairs), which emit only edges that merge components.

Two documents that share a bucket therefore end up in the same component unless their shingle sets
were found to be below the similarity threshold.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cohortlens.llm.components import connected_components, map_to_roots
from cohortlens.llm.documents import (
    select_texts_with_id,
    deduplicate_by_doc_id,
    exclude_documents,
)
from cohortlens.llm.minmax_hash import (
    SimilarityConfig,
    extract_shingles,
    compute_sketches,
)
from cohortlens.llm.steps import join_with_skew_handling, checkpoint_and_cleanup
from cohortlens.operators.frames import union_all

# Target size of each block in a tile, and the fixed overhead per document, both in shingles.
_TILE_WEIGHT = 1 << 18
_DOCUMENT_WEIGHT = 1 << 10


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    ``component_id`` is the smallest ID in a connected component of near duplicates, and that
    document is kept. The similarity threshold is inclusive. A text without words has no shingles
    and matches nothing. Rows are first deduplicated by ``doc_id``. A row with a null ID is kept,
    with nulls in the other columns.
    """
    docs = deduplicate_by_doc_id(docs)
    assignments, component_maps = _cluster_documents(docs, config)
    for mapping in component_maps:
        assignments = map_to_roots(assignments, "component_id", mapping)
    null_id_docs = docs.filter("doc_id IS NULL").select(col("doc_id").cast("long"))
    all_docs = assignments.unionByName(null_id_docs, allowMissingColumns=True)
    return all_docs.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that ``find_near_duplicates`` keeps, with all their columns."""
    docs = deduplicate_by_doc_id(docs)
    assignments, component_maps = _cluster_documents(docs, config)
    identical_set_ids = assignments.filter("doc_id != component_id").select("doc_id")
    merged_ids = (
        mapping.select(col("node").alias("doc_id")) for mapping in component_maps
    )
    return exclude_documents(docs, union_all([identical_set_ids, *merged_ids]))


def _cluster_documents(
    docs: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, list[DataFrame]]:
    """Return groups of identical shingle sets and two component mappings to apply in order."""
    texts = select_texts_with_id(docs)
    sketches = checkpoint_and_cleanup(compute_sketches(texts, config))
    duplicate_digests = _min_id_per_shared_key(
        sketches.filter("n_shingles > 0"), "digest"
    )
    initial_component = coalesce("first", "doc_id").alias("component_id")
    joined_sketches = join_with_skew_handling(
        sketches, duplicate_digests, ["digest"], "left"
    )
    assignments = checkpoint_and_cleanup(
        joined_sketches.select("doc_id", "n_shingles", initial_component, "buckets")
    )

    doc_buckets = assignments.filter("n_shingles > 0 AND doc_id = component_id").select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    collisions = join_with_skew_handling(
        doc_buckets, _min_id_per_shared_key(doc_buckets, "bucket"), ["bucket"]
    )
    members = checkpoint_and_cleanup(collisions.drop("bucket").distinct())
    shingle_sets = checkpoint_and_cleanup(
        extract_shingles(texts.join(members, "doc_id", "left_semi"), config)
    )

    candidates = members.filter("doc_id != first")
    components = connected_components(
        _find_edges_to_representative(candidates, shingle_sets, config)
    )
    labeled = map_to_roots(
        candidates.withColumn("component", col("doc_id")), "component", components
    )
    merged_components = connected_components(
        _find_cross_component_edges(
            checkpoint_and_cleanup(labeled), shingle_sets, config
        )
    )
    return assignments.drop("buckets"), [components, merged_components]


def _min_id_per_shared_key(rows: DataFrame, key: str) -> DataFrame:
    """Return each key that occurs in multiple rows, with its minimum ``doc_id`` as ``first``."""
    groups = rows.groupBy(key).agg(
        F.min("doc_id").alias("first"), count("*").alias("size")
    )
    return groups.filter("size > 1").drop("size")


def _find_edges_to_representative(
    candidates: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    pairs = candidates.join(shingle_sets, "doc_id").join(
        shingle_sets.toDF("first", "others"), "first"
    )
    jaccard_inputs = (
        array_intersect("shingles", "others"),
        col("shingles"),
        col("others"),
    )
    is_similar = config.holds(
        *(size(shingles).cast("long") for shingles in jaccard_inputs)
    )
    return pairs.filter(is_similar).select("doc_id", "first")


def _find_cross_component_edges(
    candidates: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Find edges between different components among the candidates of each representative.

    The largest (main) component and the remaining (minor) components are hash-partitioned into
    separate blocks. Each minor block forms a tile with every block, so the main component is never
    compared with itself.
    """
    weight = F.sum(col("n_shingles") + _DOCUMENT_WEIGHT).alias("weight")
    multi_component_groups = (
        candidates.groupBy("first", "component")
        .agg(weight)
        .groupBy("first")
        .agg(
            F.max(struct("weight", "component")).alias("main"),
            F.sum("weight").alias("weight"),
        )
        .filter("weight > main.weight")
    )
    n_minor_blocks = ceil((col("weight") - col("main.weight")) / _TILE_WEIGHT)
    n_main_blocks = ceil(col("main.weight") / _TILE_WEIGHT)
    is_minor = col("component") != col("main.component")
    id_hash = xxhash64("doc_id")
    block = when(is_minor, pmod(id_hash, n_minor_blocks)).otherwise(
        n_minor_blocks + pmod(id_hash, n_main_blocks)
    )
    n_paired_blocks = when(is_minor, n_minor_blocks + n_main_blocks).otherwise(
        n_minor_blocks
    )
    block_assignments = join_with_skew_handling(
        candidates, multi_component_groups, ["first"]
    ).select(
        "doc_id",
        "first",
        "component",
        block.alias("block"),
        n_paired_blocks.alias("partners"),
    )
    tiles = (
        block_assignments.join(shingle_sets, "doc_id")
        .withColumn("partner", explode(sequence(lit(0), col("partners") - 1)))
        .withColumn("tile", sort_array(array("block", "partner")))
        .select("first", "tile", "block", "component", "shingles")
    )
    return tiles.groupBy("first", "tile").applyInArrow(
        lambda tile: _cluster_block_pair(tile, config), "a long, b long"
    )


def _cluster_block_pair(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Compare a tile's two blocks, or its only block with itself, and return the merging edges."""
    tile = tile.sort_by("block")
    block_ids = tile["block"].to_numpy()
    component_ids = tile["component"].to_numpy().copy()
    shingle_sets = tile["shingles"].combine_chunks()
    offsets = shingle_sets.offsets.to_numpy().astype(np.int64)
    sizes = np.diff(offsets)
    shingle_ids = shingle_sets.values.dictionary_encode().indices.to_numpy()
    first_block_size = np.count_nonzero(block_ids == block_ids[0])

    edges = []
    for row in range(first_block_size):
        start = row + 1 if first_block_size == len(block_ids) else first_block_size
        in_other_component = component_ids[start:] != component_ids[row]
        if not in_other_component.any():
            continue
        in_row = np.zeros(len(shingle_ids), bool)
        in_row[shingle_ids[offsets[row] : offsets[row + 1]]] = True
        is_shared = in_row[shingle_ids[offsets[start] :]]
        intersection_sizes = np.add.reduceat(
            is_shared, offsets[start:-1] - offsets[start], dtype=np.int64
        )
        is_match = in_other_component & config.holds(
            intersection_sizes, sizes[row], sizes[start:]
        )
        for other_id in np.unique(component_ids[start:][is_match]):
            edges.append((component_ids[row], other_id))
            component_ids[component_ids == other_id] = component_ids[row]
    edge_array = np.array(edges, np.int64).reshape(-1, 2)
    return pa.table({"a": edge_array[:, 0], "b": edge_array[:, 1]})
