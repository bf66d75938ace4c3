"""Solve a large sparse linear system by conjugate gradients, with the vectors as DataFrames.

Uses the Chronopoulos and Gear (1989) variant, which needs one matrix-vector product and one
reduction per iteration, so each iteration is a single Spark query. The preconditioner combines
diagonal (Jacobi) scaling with a coarse correction per *cluster* of strongly coupled unknowns. The
coarse correction removes the slowest-converging errors, roughly halving the iteration count.

Each cluster is one row with an array per vector, and its matrix entries are co-located in one
task. An iteration thus shuffles little beyond the values, and pre-aggregates a cluster's products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from touchline.operators.joins import skew_join, disable_broadcast
from touchline.scratch import checkpoint, stage

# Clusters with more neighbours than this are salted across several tasks.
_NEIGHBOURS_PER_SALT = 4096

_MIN_ENTRIES_PER_TASK = 100_000
_MAX_ITERATIONS = 10_000

# State columns that stay constant across iterations.
_STATIC_COLUMNS = ("cluster", "salts", "diagonal", "cluster_gain")


def solve(equations: DataFrame, couplings: DataFrame, max_residual: float) -> DataFrame:
    """Solve a symmetric positive definite system, returning ``unknown`` and ``solution`` columns.

    Args:
        equations: One row per ``unknown`` with its ``diagonal`` entry, its ``constant`` term and
            its ``cluster``. Clusters affect only performance, and each must fit in one task.
        couplings: The off-diagonal entries, in both directions: ``unknown``, ``neighbour``,
            a negative ``weight``, and an ``in_same_cluster`` flag.
        max_residual: The maximum absolute residual allowed for any equation.
    """
    position_sql = (
        "row_number() OVER (PARTITION BY cluster ORDER BY unknown) - 1 AS place"
    )
    terms = "double(diagonal) AS diagonal", "double(constant) AS constant"
    indexed = stage(equations.selectExpr("unknown", "cluster", position_sql, *terms))
    entries = stage(_build_matrix_entries(indexed, couplings))
    state = checkpoint(_build_initial_state(indexed, entries))
    # Partition and cache the matrix once, so iterations shuffle the much smaller vector instead.
    matrix = (
        skew_join(
            entries.drop("in_same_cluster"),
            state.select("cluster", "salts"),
            ["cluster"],
        )
        .selectExpr(
            "* EXCEPT (salts)", "pmod(xxhash64(to_cluster, to_place), salts) AS salt"
        )
        .repartition(_choose_num_partitions(couplings), "cluster", "salt")
        .sortWithinPartitions("cluster", "salt")
        .persist()
    )
    try:
        solved = _iterate(state, matrix, max_residual)
    finally:
        matrix.unpersist()
    solutions = solved.selectExpr(
        "cluster", "posexplode(solution) AS (place, solution)"
    )
    return indexed.join(disable_broadcast(solutions), ["cluster", "place"]).select(
        "unknown", "solution"
    )


def _choose_num_partitions(couplings: DataFrame) -> int:
    """Use fewer partitions for a small matrix, since AQE does not coalesce cached partitions."""
    configured = int(couplings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(configured, 1 + couplings.count() // _MIN_ENTRIES_PER_TASK)


def _vector_sum_sql(vector: str) -> str:
    return f"aggregate({vector}, 0D, (x, y) -> x + y)"


def _dot_product_sql(left: str, right: str) -> str:
    return _vector_sum_sql(f"zip_with({left}, {right}, (x, y) -> x * y)")


def _add_scaled_sql(vector: str, factor: float, other: str) -> str:
    return f"zip_with({vector}, {other}, (x, y) -> x + {factor!r}D * y)"


def _build_matrix_entries(indexed: DataFrame, couplings: DataFrame) -> DataFrame:
    """Build all matrix entries, indexing rows and columns by cluster and position within it."""
    sources = indexed.select("unknown", "cluster", "place")
    targets = sources.toDF("neighbour", "to_cluster", "to_place")
    off_diagonal = skew_join(couplings, targets, ["neighbour"], "inner")
    off_diagonal = skew_join(off_diagonal, sources, ["unknown"], "inner").select(
        "cluster", "place", "to_cluster", "to_place", "weight", "in_same_cluster"
    )
    diagonal = indexed.selectExpr(
        "cluster", "place", "cluster", "place", "diagonal", "true"
    )
    return off_diagonal.union(diagonal)


def _build_initial_state(indexed: DataFrame, entries: DataFrame) -> DataFrame:
    cluster_stats = entries.groupBy("cluster").agg(
        F.expr("count(*) AS neighbours"),
        F.expr("sum(weight) FILTER (WHERE in_same_cluster) AS inner_weight"),
    )
    clusters = indexed.groupBy("cluster").agg(
        F.expr(
            "sort_array(collect_list(struct(place, diagonal, constant))) AS members"
        ),
        F.expr("sum(diagonal) AS trace"),
    )
    # A cluster's vector is replicated per salt, so it must not be larger than a salt's entries.
    entries_per_salt = f"greatest({_NEIGHBOURS_PER_SALT}, size(members))"
    zeros = "array_repeat(0D, size(members))"
    return clusters.join(cluster_stats, "cluster").selectExpr(
        "cluster",
        f"ceil(neighbours / {entries_per_salt}) AS salts",
        "members.diagonal AS diagonal",
        "1 / inner_weight - 1 / trace AS cluster_gain",
        "members.constant AS residual",
        *(
            f"{zeros} AS {name}"
            for name in ("solution", "direction", "direction_image")
        ),
    )


def _iterate(state: DataFrame, matrix: DataFrame, max_residual: float) -> DataFrame:
    gamma, alpha = float("inf"), 1.0
    for _ in range(_MAX_ITERATIONS):
        state, metrics = _apply_matrix(state, matrix)
        if metrics["worst"] <= max_residual:
            return state
        beta = metrics["energy"] / gamma
        gamma = metrics["energy"]
        alpha = gamma / (metrics["curvature"] - beta * gamma / alpha)
        state = _update_state(state, beta, alpha)
    raise ArithmeticError(
        f"No solution within {max_residual} after {_MAX_ITERATIONS} steps"
    )


def _apply_matrix(
    state: DataFrame, matrix: DataFrame
) -> tuple[DataFrame, dict[str, float]]:
    """Add the preconditioned residual (``correction``) and its matrix product (``image``).

    Also returns the maximum absolute residual and the dot products needed for the next update.
    """
    coarse_sql = (
        f"array_repeat(cluster_gain * {_vector_sum_sql('residual')}, size(residual))"
    )
    jacobi_sql = "zip_with(residual, diagonal, (x, y) -> x / y)"
    state = state.selectExpr(
        "*", f"{_add_scaled_sql(jacobi_sql, 1.0, coarse_sql)} AS correction"
    )
    salted = state.selectExpr(
        "cluster", "explode(sequence(0, salts - 1)) AS salt", "correction"
    )
    products = matrix.join(disable_broadcast(salted), ["cluster", "salt"]).selectExpr(
        "to_cluster", "to_place", "weight * correction[place] AS image"
    )
    product_vectors = (
        products.groupBy("to_cluster", "to_place")
        .agg(F.expr("sum(image) AS image"))
        .repartition("to_cluster")
        .groupBy(F.expr("to_cluster AS cluster"))
        .agg(F.expr("sort_array(collect_list(struct(to_place, image))).image AS image"))
    )
    observation = Observation()
    multiplied = state.join(disable_broadcast(product_vectors), "cluster").observe(
        observation,
        F.expr(
            "coalesce(max(greatest(array_max(residual), -array_min(residual))), 0) AS worst"
        ),
        F.expr(f"sum({_dot_product_sql('residual', 'correction')}) AS energy"),
        F.expr(f"sum({_dot_product_sql('image', 'correction')}) AS curvature"),
    )
    return checkpoint(multiplied), observation.get


def _update_state(state: DataFrame, beta: float, alpha: float) -> DataFrame:
    with_direction = state.withColumns(
        {
            "direction": F.expr(_add_scaled_sql("correction", beta, "direction")),
            "direction_image": F.expr(
                _add_scaled_sql("image", beta, "direction_image")
            ),
        }
    )
    return with_direction.selectExpr(
        *_STATIC_COLUMNS,
        f"{_add_scaled_sql('solution', alpha, 'direction')} AS solution",
        f"{_add_scaled_sql('residual', -alpha, 'direction_image')} AS residual",
        "direction",
        "direction_image",
    )
