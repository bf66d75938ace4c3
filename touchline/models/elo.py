"""Elo ratings, where each update depends on the ratings after all earlier matches.

Matches are processed sequentially within a competition, and competitions run in parallel. Spark
sorts narrow rows chronologically, spilling to disk if needed. Each task streams the rows and keeps
only the current ratings in memory.
"""

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

INITIAL_RATING = 1500.0
HOME_ADVANTAGE = 60.0
SCALE = 400.0
K_FACTOR = 20.0

_RATINGS_SCHEMA = "competition string, team string, matches_played long, rating double, peak_rating double"


@dataclass
class _TeamRating:
    matches_played: int = 0
    rating: float = INITIAL_RATING
    peak_rating: float = INITIAL_RATING

    def record(self, delta: float) -> None:
        self.matches_played += 1
        self.rating += delta
        self.peak_rating = max(self.peak_rating, self.rating)


def compute_elo_ratings(matches: DataFrame) -> DataFrame:
    """Compute each team's final and peak rating per competition, across all seasons."""
    match_columns = ("competition", "home_team", "away_team", "score")
    return (
        matches.selectExpr("*", "(sign(home_goals - away_goals) + 1) / 2 AS score")
        .repartition("competition")
        .sortWithinPartitions("competition", "match_date", "match_id")
        .select(*match_columns)
        .mapInArrow(_compute_partition_ratings, _RATINGS_SCHEMA)
    )


def _compute_partition_ratings(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    matches = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for competition, competition_matches in groupby(matches, itemgetter(0)):
        ratings = defaultdict(_TeamRating)
        for _, home_team, away_team, score in competition_matches:
            home = ratings[home_team]
            away = ratings[away_team]
            expected = 1 / (
                1 + 10 ** ((away.rating - home.rating - HOME_ADVANTAGE) / SCALE)
            )
            home.record(K_FACTOR * (score - expected))
            away.record(K_FACTOR * (expected - score))
        yield pa.RecordBatch.from_pylist(
            [
                {"competition": competition, "team": team, **vars(r)}
                for team, r in ratings.items()
            ]
        )
