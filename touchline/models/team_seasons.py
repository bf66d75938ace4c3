"""Team-season models: regression of points on squad value, and k-means clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.gold.standings import TEAM_SEASON_KEYS
from touchline.scratch import stage

# With fewer matches, per-match metrics are mostly noise.
_HAS_ENOUGH_DATA = "matches_played >= 10 AND market_value_eur IS NOT NULL"

_FEATURES = {
    "attack": "goals_for / matches_played",
    "defence": "goals_against / matches_played",
    "wealth": "ln(market_value_eur)",
    "age": "double(avg_player_age)",
}

_SEED = 7


def points_from_value(team_seasons: DataFrame) -> DataFrame:
    """Fit a least-squares regression of points per match on log squad value per competition."""
    return (
        team_seasons.filter(_HAS_ENOUGH_DATA)
        .selectExpr(
            "*", "ln(market_value_eur) AS x", "total_points / matches_played AS y"
        )
        .groupBy("competition")
        .agg(
            F.expr("count(*) AS team_seasons"),
            F.expr("regr_slope(y, x) AS slope"),
            F.expr("regr_intercept(y, x) AS intercept"),
            F.expr("IF(min(y) < max(y), regr_r2(y, x), NULL) AS r_squared"),
            F.expr("min(x) < max(x) AS values_differ"),
        )
        .filter("team_seasons >= 3 AND values_differ")
        .drop("values_differ")
    )


def _standardise_features(features: DataFrame) -> DataFrame:
    """Scale each feature to mean 0 and standard deviation 1; constant features become 0."""
    stats = features.selectExpr(
        *(
            f"array(avg({c}), IF(min({c}) < max({c}), stddev_pop({c}), 0))"
            for c in _FEATURES
        )
    ).first()
    scaled_exprs = (
        f"({name} - {mean!r}D) / {stddev!r}D AS {name}" if stddev else f"0D AS {name}"
        for name, (mean, stddev) in zip(_FEATURES, stats)
    )
    return features.selectExpr(*TEAM_SEASON_KEYS, *scaled_exprs)


def cluster_team_seasons(team_seasons: DataFrame, num_clusters: int) -> DataFrame:
    """Cluster team seasons with k-means and return each one's ``distance`` to its centroid."""
    features = stage(
        team_seasons.filter(
            f"{_HAS_ENOUGH_DATA} AND avg_player_age IS NOT NULL"
        ).selectExpr(
            *TEAM_SEASON_KEYS,
            *(f"{expr} AS {name}" for name, expr in _FEATURES.items()),
        )
    )
    if features.isEmpty():
        return features.selectExpr(
            *TEAM_SEASON_KEYS, "0 AS cluster_no", "0D AS distance"
        )
    vectors = _standardise_features(features).withColumn(
        "features", array_to_vector(F.array(*_FEATURES))
    )
    # Unlike the default solver, the row solver handles fewer distinct rows than clusters.
    model = KMeans(
        k=num_clusters, seed=_SEED, solver="row", predictionCol="cluster_no"
    ).fit(vectors)
    assignments = model.transform(vectors)
    # The model's centres lag one iteration behind its assignments, so recompute the centroids.
    centroids = assignments.groupBy("cluster_no").agg(
        *(F.avg(c).alias(f"mean_{c}") for c in _FEATURES)
    )
    squared_distance = " + ".join(f"pow({name} - mean_{name}, 2)" for name in _FEATURES)
    return assignments.join(F.broadcast(centroids), "cluster_no").selectExpr(
        *TEAM_SEASON_KEYS, "cluster_no", f"sqrt({squared_distance}) AS distance"
    )
