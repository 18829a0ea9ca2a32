"""Team ratings: a team's mean score margin plus a fraction of its opponents' mean rating."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from seasonlake.sources.files import read_table

OPPONENT_WEIGHT = 0.8
TOLERANCE = 1e-6

_RATINGS_SCHEMA = (
    "season int, team string, n_games bigint, mean_margin double, rating double"
)


def rate_teams(
    schedules: DataFrame, opponent_weight: float = OPPONENT_WEIGHT
) -> DataFrame:
    """Compute each team's rating per season by fixed-point iteration.

    Games are first aggregated by matchup. The size of the result depends on the number of teams
    rather than the number of games, so each season can be solved in a single task.
    """
    if not 0 < opponent_weight < 1:
        raise ValueError(
            "the ratings converge only for an opponent weight between 0 and 1"
        )

    def solve_season(matchups: pd.DataFrame) -> pd.DataFrame:
        teams = matchups.groupby(["season", "team"], as_index=False)[
            ["n_games", "margin"]
        ].sum()
        teams["mean_margin"] = teams.pop("margin") / teams["n_games"]
        codes = pd.Index(teams["team"])
        team_idx = codes.get_indexer(matchups["team"])
        opponent_idx = codes.get_indexer(matchups["opponent"])
        weight = (
            opponent_weight
            * matchups["n_games"].to_numpy()
            / teams["n_games"].to_numpy()[team_idx]
        )
        rating = margin = teams["mean_margin"].to_numpy()
        # No rating exceeds this bound, and each iteration scales the error by at most opponent_weight.
        bound = max(np.abs(margin).max(), 1) / (1 - opponent_weight)
        for _ in range(math.ceil(math.log(TOLERANCE / bound, opponent_weight))):
            rating = margin + np.bincount(team_idx, weight * rating[opponent_idx])
        return teams.assign(rating=rating)

    return (
        _aggregate_matchups(schedules)
        .groupBy("season")
        .applyInPandas(solve_season, _RATINGS_SCHEMA)
    )


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute team ratings from the source schedules."""
    return rate_teams(read_table(spark, data_dir, "schedules"))


def _aggregate_matchups(schedules: DataFrame) -> DataFrame:
    """Return the game count and total score margin per season, team and opponent."""
    games = schedules.withColumn(
        "lead", col("home_score").cast("bigint") - col("away_score")
    )
    team_games = games.where("lead IS NOT NULL AND home_team != away_team").selectExpr(
        "season",
        "stack(2, home_team, away_team, lead, away_team, home_team, -lead)"
        " AS (team, opponent, margin)",
    )
    return team_games.groupBy("season", "team", "opponent").agg(
        count("*").alias("n_games"), F.sum("margin").alias("margin")
    )
