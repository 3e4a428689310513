"""Test tiled embedding comparison with early termination against the full cosine similarity matrix."""

import math

import numpy as np
import pytest

from tests.llm.support import (
    collect_by_id,
    add_conflicting_columns_and_null_ids,
    brute_force_components,
)
from tests.support import make_df
from tiffin.llm.embedding_dedup import near_duplicate_vectors


def make_embeddings_df(spark, vectors, element_type="float"):
    return make_df(
        spark, f"vec_id long, embedding array<{element_type}>", enumerate(vectors)
    ).repartition(3)


@pytest.mark.parametrize(
    ("dimensions", "threshold", "tile_values"), [(32, 0.95, 1500), (3, 0.995, 1 << 19)]
)
def test_link_counts_and_clusters_match_brute_force(
    spark, dimensions, threshold, tile_values
):
    rng = np.random.default_rng(dimensions)
    centroids = rng.normal(size=(60, dimensions)) * np.linspace(2, 0.3, dimensions)
    vectors = centroids[rng.geometric(0.1, 600) % 60] + 0.3 * rng.normal(
        size=(600, dimensions)
    )
    vectors = rng.permutation(
        [*vectors, *vectors[:20] * 3, *[vectors[0]] * 200]
    ).astype(np.float32)

    unit_vectors = vectors.astype(np.float64) / np.linalg.norm(
        vectors.astype(np.float64), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    roots = brute_force_components(range(len(unit_vectors)), np.argwhere(adjacency))
    assert 20 < len(set(roots.values())) < 500

    actual = collect_by_id(
        near_duplicate_vectors(
            make_embeddings_df(spark, vectors.tolist()), threshold, tile_values
        )
    )
    assert {vec_id: row[1:] for vec_id, row in actual.items()} == {
        vec_id: (adjacency[vec_id].sum(), root, root == vec_id)
        for vec_id, root in roots.items()
    }


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    vectors = [
        [1.0, 2.0],
        [1e300, 2e300],
        [1e-300, 2e-300],
        [1.0, 2.0, 0.0],
        [2.0, 4.0, 0.1],
        [5.0],
        [-1.0, -2.0],
    ]
    embeddings_df = make_embeddings_df(spark, vectors + invalid_vectors, "double")
    actual = collect_by_id(
        near_duplicate_vectors(
            add_conflicting_columns_and_null_ids(
                embeddings_df.union(embeddings_df), "vec_id"
            )
        )
    )
    expected = [(2, 0)] * 3 + [(1, 3)] * 2 + [(0, vec_id) for vec_id in range(5, 19)]
    assert [actual[vec_id][1:3] for vec_id in sorted(actual)] == expected


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(make_embeddings_df(spark, [])).isEmpty()
