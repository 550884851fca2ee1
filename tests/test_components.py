import random
from itertools import pairwise

import pytest

from playtally.operators.components import connected_components
from tests.awkward_tables import USERS
from tests.support import to_multiset, create_dataframe


def find_roots_brute_force(edges):
    components = []
    for edge in map(set, edges):
        overlapping = [component for component in components if component & edge]
        components = [component for component in components if not component & edge] + [
            edge.union(*overlapping)
        ]
    return [
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    ]


_rng = random.Random(3)
_NODES = [*USERS, *map(str, range(200))]
GRAPHS = {
    "long chain": list(pairwise(_rng.sample(_NODES, len(_NODES)))),
    "star around the last node": [(node, max(_NODES)) for node in _NODES],
    "sparse with repeats and loops": [
        tuple(_rng.choices(_NODES, k=2)) for _ in range(120)
    ]
    * 2
    + [("7", "7")],
}


@pytest.mark.parametrize("graph", GRAPHS)
def test_nodes_map_to_smallest_node_in_component(spark, graph):
    roots_df = connected_components(
        create_dataframe(spark, "one string, other string", GRAPHS[graph])
    )

    assert to_multiset(roots_df) == to_multiset(find_roots_brute_force(GRAPHS[graph]))


@pytest.mark.parametrize("graph", GRAPHS)
def test_tasks_can_process_edges_in_small_batches(spark, graph):
    roots_df = connected_components(
        create_dataframe(spark, "one string, other string", GRAPHS[graph]),
        links_at_once=2,
    )

    assert to_multiset(roots_df) == to_multiset(find_roots_brute_force(GRAPHS[graph]))


def test_supports_integer_node_ids(spark):
    edges = list(pairwise(_rng.sample(range(-1000, 1000), 2000)))

    roots_df = connected_components(
        create_dataframe(
            spark, "one bigint, other bigint", _rng.sample(edges, len(edges))
        )
    )

    assert to_multiset(roots_df) == to_multiset(
        [(node, -1000) for node in range(-999, 1000)]
    )
