from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import compute_expected_components, add_conflicting_columns
from tests.support import make_df, collect_sorted_rows
from zaranda.llm import embedding_duplicates
from zaranda.llm.embedding_duplicates import embedding_groups
from zaranda.llm.pigeonhole import PigeonholeSearch
from zaranda.llm.tiles import map_tiles


def make_embeddings_df(spark, rows):
    return add_conflicting_columns(
        make_df(spark, rows, "vec_id long, embedding array<double>, label int")
    )


@pytest.mark.parametrize("dims, chunk_rows", [(64, 1024), (21, 40)])
def test_link_counts_and_groups_match_brute_force(spark, dims, chunk_rows):
    rng = np.random.default_rng(dims)
    centroids = rng.standard_normal((40, dims))[
        np.minimum(rng.integers(60, size=600), 39)
    ]
    vectors = (centroids + 0.28 * rng.standard_normal(centroids.shape)) * rng.random(
        (600, 1)
    )
    vectors[550:] = vectors[:10].repeat(5, axis=0)
    labels = rng.integers(2, size=600)
    ids = rng.permutation(600).tolist()
    embeddings_df = make_embeddings_df(
        spark, zip(ids, vectors.tolist(), labels.tolist())
    )

    result_df = embedding_groups(embeddings_df, chunk_rows=chunk_rows)

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(600, dtype=bool)
    )
    edges = [(ids[a], ids[b]) for a, b in np.argwhere(adjacency)]
    degrees = Counter(a for a, _ in edges)
    components = compute_expected_components(ids, edges)
    assert len(edges) > 5000
    assert collect_sorted_rows(result_df) == [
        (n, degrees[n], components[n], components[n] == n) for n in range(600)
    ]


@pytest.mark.parametrize("chunk_rows", [100, 1500, 4096])
def test_shuffle_volume_is_bounded_for_large_label_group(
    spark, monkeypatch, chunk_rows
):
    rng = np.random.default_rng(0)
    n_rows = 3000
    shuffled_row_counts = []
    centroids = rng.standard_normal((300, 32))[rng.integers(300, size=n_rows)]
    vectors = centroids + 0.27 * rng.standard_normal(centroids.shape)

    def map_tiles_spy(tiles_df, *args):
        shuffled_row_counts.append(tiles_df.count())
        return map_tiles(tiles_df, *args)

    monkeypatch.setattr(embedding_duplicates, "map_tiles", map_tiles_spy)
    embeddings_df = make_embeddings_df(
        spark, [(n, vector, 1) for n, vector in enumerate(vectors.tolist())]
    )
    result_df = embedding_groups(embeddings_df, chunk_rows=chunk_rows)

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    degrees = (unit_vectors @ unit_vectors.T >= 0.93).sum(axis=1) - 1
    assert collect_sorted_rows(result_df, "vec_id", "n_links") == list(
        enumerate(degrees.tolist())
    )
    assert n_rows <= sum(shuffled_row_counts) <= 6 * n_rows


def test_invalid_vectors_never_match_and_threshold_is_inclusive(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(12, [1.0, 0.0], None), (13, [1.0, 0.0], None), (14, [1.0, 0.0, 0.0], 1)]
    rows += [(20, [1e300, 0.0], 1), (21, [1e-300, 0.0], 1), (21, [1e-300, 0.0], 1)]
    rows += [(30, [1.0, 0.0], 2), (31, [4.0, 3.0], 2), (None, [1.0, 0.0], 2)]

    result_df = embedding_groups(
        make_embeddings_df(spark, rows), PigeonholeSearch(threshold=0.8)
    )

    assert collect_sorted_rows(result_df) == [
        (None, 0, None, True),
        *((n, 0, n, True) for n in range(15)),
        (20, 2, 20, True),
        (21, 2, 20, False),
        (21, 2, 20, False),
        (30, 1, 30, True),
        (31, 1, 30, False),
    ]


def test_empty_input_returns_no_groups(spark):
    assert embedding_groups(make_embeddings_df(spark, [])).collect() == []
