"""Poisson goal model: expected goals = venue mean * team attack * opponent defence.

Implements Maher (1982) with a gamma prior that shrinks each strength towards 1. Unseen teams get
a strength of exactly 1.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.config import FRIENDLIES_COMPETITION
from touchline.functions.football import DRAW_POINTS, WIN_POINTS
from touchline.gold.standings import unpivot_team_results
from touchline.models.registry import ModelStore
from touchline.operators.joins import join_roles
from touchline.scratch import stage
from touchline.store.table import Table

STRENGTHS = Table(
    "strengths", {"team": "string", "attack": "double", "defence": "double"}
)

# Weight of the prior in goals, equivalent to most of a team's season total.
_PRIOR_GOALS = 40

# The first iteration assumes average opponents; the second adjusts for opponent strength.
_NUM_ITERATIONS = 2

# A score this many standard deviations from its expected value gets half weight.
_OUTLIER_SCALE = 12

# Keeps expected goals positive when the training data has no goals.
_FALLBACK_MEAN = 1.0


@dataclass(frozen=True)
class GoalModel:
    """Mean home and away goals, with per-team attack and defence multipliers."""

    home_mean: float
    away_mean: float
    strengths: DataFrame

    @classmethod
    def fit(cls, matches: DataFrame) -> GoalModel:
        """Estimate each strength as observed goals divided by an average team's expected goals."""
        home_mean, away_mean = _robust_mean_goals(matches)
        results = unpivot_team_results(matches).selectExpr(
            "team",
            "opponent AS other_team",
            "goals_for",
            "goals_against",
            f"IF(side = 'home', {home_mean!r}D, {away_mean!r}D) AS usual_for",
            f"IF(side = 'home', {away_mean!r}D, {home_mean!r}D) AS usual_against",
        )

        def strength_sql(observed: str, baseline: str, opponent_strength: str) -> str:
            expected = f"({baseline} * coalesce({opponent_strength}, 1))"
            smoothed_sum = f"(sum({_cauchy_weight_sql(observed, expected)} * {{}}) + {_PRIOR_GOALS})".format
            return f"{smoothed_sum(observed)} / {smoothed_sum(expected)}"

        attack = F.expr(
            f"{strength_sql('goals_for', 'usual_for', 'other_defence')} AS attack"
        )
        defence = F.expr(
            f"{strength_sql('goals_against', 'usual_against', 'other_attack')} AS defence"
        )
        strengths = STRENGTHS.empty(matches.sparkSession)
        for _ in range(_NUM_ITERATIONS):
            with_opponent_strengths = join_roles(results, strengths, "team", ["other"])
            strengths = stage(
                with_opponent_strengths.groupBy("team").agg(attack, defence)
            )
        return cls(home_mean, away_mean, strengths)

    @classmethod
    def load(cls, store: ModelStore) -> GoalModel:
        """Load a saved model."""
        return cls(**store.parameters(), strengths=store.read(STRENGTHS))

    def save(
        self, store: ModelStore, predictions: DataFrame, train_df: DataFrame
    ) -> None:
        """Save the model with its Poisson loss and a baseline loss from the ``train_df`` means."""
        baseline_means = train_df.selectExpr(
            "avg(home_goals)", "avg(away_goals)"
        ).first()

        def loss_sql(home: str, away: str) -> str:
            side_losses = (
                f"IF({y} = 0, 0, {y} * ln({y} / {mu})) - {y} + {mu}"
                for y, mu in (("home_goals", home), ("away_goals", away))
            )
            return f"avg({' + '.join(side_losses)}) / 2"

        metrics = predictions.selectExpr(
            "count(*) AS matches",
            f"{loss_sql('expected_home', 'expected_away')} AS loss",
            f"{loss_sql(*(f'{mean or _FALLBACK_MEAN!r}D' for mean in baseline_means))} AS baseline_loss",
        )
        means = {"home_mean": self.home_mean, "away_mean": self.away_mean}
        store.save(means, metrics, {STRENGTHS: self.strengths})

    def predict(self, fixtures: DataFrame) -> DataFrame:
        """Add ``expected_home`` and ``expected_away``, using only the team names as input."""

        def expected_goals_sql(mean: float, side: str, opponent_side: str) -> str:
            factors = (
                f"coalesce({side}_attack, 1) * coalesce({opponent_side}_defence, 1)"
            )
            return f"{mean!r}D * {factors} AS expected_{side}"

        return join_roles(
            fixtures, self.strengths, "team", ["home", "away"]
        ).selectExpr(
            *fixtures.columns,
            expected_goals_sql(self.home_mean, "home", "away"),
            expected_goals_sql(self.away_mean, "away", "home"),
        )


def _cauchy_weight_sql(observed: str, expected: str) -> str:
    """Build SQL for a score's Cauchy loss weight, which downweights outliers and data errors."""
    return (
        f"1 / (1 + pow(({observed} - {expected}) / {_OUTLIER_SCALE}, 2) / {expected})"
    )


def _robust_mean_goals(matches: DataFrame) -> list[float]:
    """Compute robust home and away goal means by reweighting around their geometric means."""

    def compute_means(exprs: Iterable[str]) -> list[float]:
        return [mean or _FALLBACK_MEAN for mean in matches.selectExpr(*exprs).first()]

    goal_columns = ("home_goals", "away_goals")
    initial_means = compute_means(
        f"expm1(avg(log1p({goals})))" for goals in goal_columns
    )
    weights = (
        _cauchy_weight_sql(goals, f"{mean!r}D")
        for goals, mean in zip(goal_columns, initial_means)
    )
    return compute_means(
        f"sum({w} * {goals}) / sum({w})" for goals, w in zip(goal_columns, weights)
    )


def train_and_score(matches: DataFrame, season: str, store: ModelStore) -> DataFrame:
    """Train on earlier seasons, predict goals for ``season``, and save the model."""
    train_df = matches.filter(F.col("season_id") < season)
    model = GoalModel.fit(train_df)
    predictions = model.predict(matches.filter(F.col("season_id") == season))
    model.save(store, predictions, train_df)
    goal_columns = ("home_goals", "away_goals", "expected_home", "expected_away")
    return predictions.select("match_id", *goal_columns)


def expected_points(team_mean: str, opponent_mean: str) -> Column:
    """Compute expected points, modelling both teams' goals as independent Poisson variables.

    Sums over the weaker team's goal counts until their probability is far below rounding error.
    All remaining probability is a win for the stronger team, so its score is not truncated.
    """
    min_mean = f"least({team_mean}, {opponent_mean})"
    max_mean = f"greatest({team_mean}, {opponent_mean})"
    win_probability = (
        f"IF({team_mean} < {opponent_mean}, p.upset, greatest(1 - p.upset - p.draw, 0))"
    )
    return F.expr(f"""aggregate(
            sequence(1L, ceil({min_mean} + 10 * sqrt({min_mean})) + 15),
            named_struct('ln_weak', -{min_mean}, 'ln_strong', -{max_mean}, 'fewer', 0D,
                         'upset', 0D, 'draw', 0D),
            (p, goals) -> named_struct(
                'ln_weak', p.ln_weak + ln({min_mean} / goals),
                'ln_strong', p.ln_strong + ln({max_mean} / goals),
                'fewer', p.fewer + exp(p.ln_strong),
                'upset', p.upset + exp(p.ln_weak) * p.fewer,
                'draw', p.draw + exp(p.ln_weak + p.ln_strong)),
            p -> {WIN_POINTS} * {win_probability} + {DRAW_POINTS} * p.draw)""")


def forecast_points(matches: DataFrame, season: str, cutoff: datetime) -> DataFrame:
    """Add expected points from remaining fixtures to each league team's points at ``cutoff``.

    Later results are used only to report ``final_points`` alongside the forecast.
    """
    matches = matches.withColumn("is_known", F.col("match_date") < F.lit(cutoff))
    model = GoalModel.fit(matches.filter("is_known"))
    fixtures = matches.filter(
        (F.col("season_id") == season)
        & (F.col("competition") != FRIENDLIES_COMPETITION)
    )
    return (
        unpivot_team_results(model.predict(fixtures))
        .selectExpr(
            "*",
            "IF(side = 'home', expected_home, expected_away) AS own_goals",
            "IF(side = 'home', expected_away, expected_home) AS other_goals",
        )
        .withColumn("expected_points", expected_points("own_goals", "other_goals"))
        .groupBy("competition", "team")
        .agg(
            F.expr("count_if(is_known) AS played"),
            F.expr("sum(IF(is_known, points, 0)) AS points_so_far"),
            F.expr("count_if(NOT is_known) AS remaining"),
            F.expr("sum(points) AS final_points"),
            F.expr("sum(IF(is_known, points, expected_points)) AS forecast_points"),
        )
        .filter("played > 0")
    )
