import pytest

from tests import brute_force
from tests.support import frame, collect_sorted_tuples
from trilane.operators.graphs import shortest_path_lengths, node_degrees, page_rank

SCHEMA = "source INT, target INT, weight BIGINT"

GRAPHS = {
    "one edge": [(0, 1, 3)],
    "cycles, a dead end and an island": [
        *((node, (node + 1) % 7, 1) for node in range(7)),
        (0, 7, 2),
        (8, 3, 1),
        (20, 21, 1),
        (21, 20, 50),
    ],
}


@pytest.mark.parametrize("edges", GRAPHS.values(), ids=GRAPHS)
def test_page_rank_matches_stationary_distribution(spark, edges):
    scores = dict(
        collect_sorted_tuples(page_rank(frame(spark, SCHEMA, edges)), "node", "score")
    )
    assert scores == pytest.approx(brute_force.page_rank(edges), rel=1e-7)


def test_shortest_paths_follow_directed_edges_to_any_depth(spark):
    edges_df = frame(
        spark, SCHEMA, [*((n, n + 1, 1) for n in range(16)), (0, 4, 1), (99, 0, 1)]
    )
    nodes_df = node_degrees(edges_df)
    distances = dict(
        collect_sorted_tuples(
            shortest_path_lengths(edges_df, nodes_df, nodes_df.filter("node = 0"))
        )
    )
    assert distances == {node: node if node < 4 else node - 3 for node in range(17)}
