from itertools import pairwise, permutations
from random import Random

import numpy as np
import pytest

from tests.helpers import assert_same_rows, create_df, rows
from touchline.operators import linear_system
from touchline.operators.components import connected_components
from touchline.operators.pairs import find_missing_pairs


def test_connected_components_of_shuffled_chain_star_cycle_and_self_loop(spark):
    chain = Random(2).sample(range(200), 200)
    star = [(499, leaf) for leaf in range(300, 499)]
    cycle = [(601, 602), (602, 600), (600, 601), (600, 601)]
    self_loop = [(700, 700)]
    edges_df = create_df(
        spark, "a int, b int", [*pairwise(chain), *star, *cycle, *self_loop]
    )
    components = [range(200), range(300, 500), range(600, 603), [700]]
    expected = [(node, component[0]) for component in components for node in component]
    assert rows(connected_components(edges_df, "a", "b")) == expected


def test_connected_components_without_edges(spark):
    assert (
        rows(connected_components(create_df(spark, "a int, b int", []), "a", "b")) == []
    )


@pytest.mark.usefixtures("as_if_large")
def test_missing_pairs_are_the_complement_within_each_group(spark):
    pairs_by_group = {
        "sparse": Random(4).sample([*permutations("abcdefgh", 2)], 15),
        "complete": [*permutations("abc", 2)],
        "one way": [("y", "z")],
    }
    pairs = [
        (group, *pair)
        for group, existing in pairs_by_group.items()
        for pair in existing
    ]
    expected = [
        (group, *pair)
        for group, existing in pairs_by_group.items()
        for pair in permutations({member for pair in existing for member in pair}, 2)
        if pair not in existing
    ]
    input_df = create_df(spark, "league string, host string, guest string", pairs)
    assert_same_rows(
        find_missing_pairs(input_df, ["league"], "host", "guest"), expected
    )


def test_solve_matches_dense_solver_when_hub_node_is_salted(spark, monkeypatch):
    monkeypatch.setattr(linear_system, "_NEIGHBOURS_PER_SALT", 2)
    matrix = np.zeros((9, 9))
    for a, b in [(0, leaf) for leaf in range(1, 8)] + [(1, 2), (2, 3)]:
        matrix[a, b] = matrix[b, a] = -(1 + b)
    clusters = np.arange(9) // 4
    couplings = [
        (a, b, matrix[a, b], clusters[a] == clusters[b]) for a, b in np.argwhere(matrix)
    ]
    np.fill_diagonal(matrix, 2 - matrix.sum(axis=1))
    constants = np.arange(9.0) - 3

    solution_df = linear_system.solve(
        create_df(
            spark,
            "unknown int, cluster int, diagonal double, constant double",
            zip(range(9), clusters, matrix.diagonal(), constants),
        ),
        create_df(
            spark,
            "unknown int, neighbour int, weight double, in_same_cluster boolean",
            couplings,
        ),
        max_residual=1e-10,
    )
    actual = [solution for _, solution in rows(solution_df)]
    assert actual == pytest.approx(np.linalg.solve(matrix, constants), abs=1e-9)
