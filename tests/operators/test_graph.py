"""Tests that connected components and chain resolution match a sequential graph traversal."""

import random

from lotline.operators.graph import resolve_chain_ends, find_connected_groups
from tests.support import to_multiset, compute_connected_components, table


def test_connected_groups_handle_long_chains_hot_keys_and_random_graphs(spark):
    rng = random.Random(3)
    shuffled_ids = rng.sample(range(10_000, 20_000), 300)
    memberships = [
        *(
            (member, f"chain {member + offset}")
            for member in range(1_000)
            for offset in (0, 1)
        ),
        *(
            (member, f"mixed {i + offset}")
            for i, member in enumerate(shuffled_ids)
            for offset in (0, 1)
        ),
        *((member, "hot") for member in range(2_000, 3_500)),
        *(
            (rng.randrange(5_000, 5_400), f"tangle {rng.randrange(400)}")
            for _ in range(500)
        ),
        *[(-1, None), (-2, None), (-3, "lone"), (-3, "lone"), (-3, None)],
    ]
    groups_df = find_connected_groups(
        table(spark, "member long, key string", memberships)
    )
    assert to_multiset(groups_df) == to_multiset(
        compute_connected_components(memberships).items()
    )


def test_chains_resolve_to_terminal_node_or_null_for_cycles(spark):
    rng = random.Random(4)
    successors = {
        **{node: node + 1 for node in range(700)},
        **{node: 0 for node in range(1_000, 1_500)},
        **{node: rng.randrange(2_000, 2_105) for node in range(2_000, 2_100)},
        **{-1: -1, -2: -1, -3: -4, -4: -3, -5: -3, -6: -7, -7: -8, -8: -6},
    }

    def traverse_chain(start):
        node, visited = start, set()
        while successors.get(node, node) != node:
            if node in visited:
                return start, None, None
            visited.add(node)
            node = successors[node]
        return start, node, len(visited)

    chain_ends_df = resolve_chain_ends(
        table(spark, "node long, successor long", successors.items())
    )
    assert to_multiset(chain_ends_df) == to_multiset(map(traverse_chain, successors))
