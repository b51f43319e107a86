import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm.corpus import compute_expected_components
from tests.support import make_df
from zaranda.llm.batches import group_batches_by_key, split_batch
from zaranda.llm.components import connected_components, local_components
from zaranda.llm.tiles import split_into_tiles
from zaranda.sources.workspace import materialize


def test_connected_components_assigns_min_node_in_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(-40, 40), 80)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(500, 700))]
    edges += [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(120)]
    degenerate_edges = [(5000, 5000), (None, 6000), edges[0]]

    result_df = connected_components(
        make_df(spark, edges + degenerate_edges, "a long, b long"), materialize
    )

    expected = compute_expected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(result_df.collect()) == sorted(
        (a, b) for a, b in expected.items() if a != b
    )


def test_local_components_matches_reference():
    left, right = np.random.default_rng(0).integers(300, size=(2, 200))
    expected = compute_expected_components(range(300), zip(left, right))
    assert local_components(300, left, right).tolist() == list(expected.values())


def test_tiles_are_bounded_and_cover_each_pair_with_an_active_node_once(spark):
    members = [(1, node, node % 3 == 0) for node in range(90)]
    members += [(2, 100, True), (3, 101, False), (3, 102, False)]
    members_df = make_df(spark, members, "group long, node long, active boolean")
    tiles = {}
    for row in split_into_tiles(members_df, F.lit(1), 10).collect():
        tiles.setdefault(row.tile, []).append(row)

    pair_counts = Counter(
        (a.node, b.node)
        for tile in tiles.values()
        for a, b in combinations(sorted(tile), 2)
        if a.is_probe and b.is_target or b.is_probe and a.is_target
    )
    assert pair_counts == {
        (a, b): 1 for a, b in combinations(range(90), 2) if a % 3 == 0 or b % 3 == 0
    }
    assert max(map(len, tiles.values())) < 40


def test_batches_are_split_by_weight_and_regrouped_by_key():
    batch = pa.record_batch({"key": [1, 1, 2, 2, 2, 3]})
    chunks = list(split_batch(batch, np.array([5, 5, 50, 0, 1, 1]), 10))
    assert [len(chunk) for chunk in chunks] == [2, 1, 3]
    assert [
        group["key"].to_pylist() for group in group_batches_by_key(chunks, "key")
    ] == [[1, 1], [2, 2, 2], [3]]
