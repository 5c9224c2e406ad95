import random

import numpy as np
import pytest

from cohortlens.llm import near_dedup
from cohortlens.llm.arrays import mix_hash64
from cohortlens.llm.components import connected_components
from cohortlens.llm.minmax_hash import SimilarityConfig, compute_signatures
from cohortlens.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.llm import plain
from tests.llm.corpora import (
    documents,
    random_words,
    table,
    mutate_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df


def test_minmax_hash_is_unbiased_with_lower_variance_than_minhash():
    shingles = mix_hash64(np.arange(6, dtype=np.uint64))
    estimates = [
        np.equal(*compute_signatures([shingles[:5], shingles[2:]], 16, seed)).mean()
        for seed in range(4000)
    ]
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.02)
    assert np.var(estimates) < 0.95 * 0.5 * 0.5 / 32


def test_similarity_threshold_is_inclusive(spark):
    docs = documents(["a b c d e", "A B C D", "p q r s", "p q r", "É", "é", " ", " "])
    result_df = find_near_duplicates(
        table(spark, docs), SimilarityConfig(shingle_words=1)
    ).orderBy("doc_id")
    assert [row.component_id for row in result_df.collect()] == [0, 0, 2, 3, 4, 5, 6, 7]


def test_transitive_near_duplicates_form_one_component(spark):
    words = random_words(1, 400, vocabulary=10**9)
    ids = random.Random(2).sample(range(1000), 30)
    docs = documents(
        {doc_id: " ".join(words[8 * i : 8 * i + 100]) for i, doc_id in enumerate(ids)}
    )
    input_df = with_conflicting_columns(table(spark, docs))
    deduped_df = drop_near_duplicates(input_df)
    assert deduped_df.dtypes == input_df.dtypes
    assert [row.doc_id for row in deduped_df.collect()] == [min(ids)]


@pytest.mark.parametrize("tile_weight", [1 << 18, 12_000])
def test_finds_all_near_duplicates_in_skewed_buckets(spark, monkeypatch, tile_weight):
    """Pages built from one template share buckets, but most pairs are just below the threshold."""
    monkeypatch.setattr(near_dedup, "_TILE_WEIGHT", tile_weight)
    template = random_words(3, 150)
    pages = [mutate_words(template, seed, 4 + seed % 5) for seed in range(120)]
    pages += [
        mutate_words(page, 1000 + seed, 2) for seed, page in enumerate(pages[60:])
    ]
    docs = documents([" ".join(page) for page in pages])
    expected = plain.near_copies(docs)
    assert 20 < len({row["component_id"] for row in expected}) < 120
    assert_same_rows(
        find_near_duplicates(table(spark, docs), SimilarityConfig(shingle_words=2)),
        expected,
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(4)
    shuffled = rng.sample(range(1000, 1200), 200)
    edges = [(i, i + 1) for i in range(200)] + list(zip(shuffled, shuffled[1:]))
    edges += [(5000, leaf) for leaf in range(4000, 4300)] + [
        (7, 7),
        (9000, 9000),
        (1, 0),
    ]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(250)
    ]
    roots = plain.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        make_df(spark, [*edges, (None, 3)], "a long, b long")
    )
    assert sorted(components_df.collect()) == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )
