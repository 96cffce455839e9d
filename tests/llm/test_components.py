import random

from featureworks.llm.components import connected_components
from tests.frames import collect_by_key, make_df


def reference_connected_components(edges) -> dict:
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def test_chains_stars_and_random_edges_match_label_propagation(no_broadcasts):
    rng = random.Random(0)
    chain = rng.sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((500, leaf) for leaf in range(100, 400))]
    edges += [(rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(60)]
    actual_df = connected_components(
        make_df("a bigint, b bigint", edges * 2 + [(None, 3), (7777, 7777)])
    )
    expected = {
        node: root
        for node, root in reference_connected_components(edges).items()
        if node != root
    }
    assert collect_by_key(actual_df, "node", "component") == expected


def test_empty_graph_returns_no_rows():
    assert connected_components(make_df("a string, b string", [])).count() == 0
