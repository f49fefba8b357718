"""Tests comparing connected components with a brute-force reference."""

import random

from scorekeep.llm.components import LINKS_SCHEMA, find_connected_components
from tests.llm.support import components


def test_components_match_brute_force_for_chain_star_and_degenerate_edges(spark):
    chain = random.Random(1).sample(range(-60, 60), 120)
    edges = [*zip(chain, chain[1:]), *((500, n) for n in range(400, 450)), (7000, 7000)]
    result_df = find_connected_components(
        spark.createDataFrame([*edges, *edges[:5], (None, 3)], LINKS_SCHEMA)
    )
    edge_set = {frozenset(edge) for edge in edges}
    expected = components(
        {n for edge in edges for n in edge}, lambda *nodes: set(nodes) in edge_set
    )
    assert sorted(result_df.collect()) == sorted(
        pair for pair in expected.items() if pair[0] > pair[1]
    )
