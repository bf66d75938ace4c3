import numpy as np
import pytest

from tests.helpers import create_df
from touchline.operators import linear_system
from touchline.scratch import checkpoint


def test_each_iteration_checkpoints_one_row_per_cluster_with_hub_node(
    spark, monkeypatch
):
    size, checkpoints = 12, []
    adjacency = np.zeros((size, size))
    adjacency[0, 1:] = adjacency[1:, 0] = 1
    matrix = np.diag(2 + adjacency.sum(axis=1)) - adjacency
    constants = np.arange(size) - 4.0

    def record_checkpoint(state_df):
        checkpoints.append(checkpoint(state_df))
        return checkpoints[-1]

    monkeypatch.setattr(linear_system, "_NEIGHBOURS_PER_SALT", 4)
    monkeypatch.setattr(linear_system, "checkpoint", record_checkpoint)
    equations_df = create_df(
        spark,
        "unknown long, diagonal double, constant double, cluster long",
        [(n, matrix[n, n], constants[n], n // 6) for n in range(size)],
    )
    couplings_df = create_df(
        spark,
        "unknown long, neighbour long, weight long, in_same_cluster boolean",
        [(a, b, -1, a // 6 == b // 6) for a, b in np.argwhere(adjacency).tolist()],
    )
    solution = dict(
        linear_system.solve(equations_df, couplings_df, max_residual=1e-10).collect()
    )

    assert solution == pytest.approx(
        dict(enumerate(np.linalg.solve(matrix, constants))), abs=1e-9
    )
    assert {state_df.count() for state_df in checkpoints} == {2}
