"""Win probability model for the possession team, based on the pre-play game state."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, bool_or, col, rint, sqrt, when

from seasonlake.analytics.plays import filter_scrimmage_plays
from seasonlake.models.linear import (
    FIRST_SCORED_SEASON,
    clip_and_impute,
    fit_logistic_regression,
)
from seasonlake.operators.joins import join_lookup
from seasonlake.sources.files import read_table

RIDGE = 0.02

_GAME_STATE_COLUMNS = ("lead", "minutes_left", "yards_to_goal", "expected_lead")


def predict_win_probability(
    plays: DataFrame,
    schedules: DataFrame,
    first_scored_season: int = FIRST_SCORED_SEASON,
) -> DataFrame:
    """Train on seasons before ``first_scored_season`` and predict ``win_probability`` for the rest.

    Game states are rounded and clipped, so their cardinality is bounded. Training iterates over
    the aggregated state counts and scans the plays only once.
    """
    game_states = _build_game_states(plays, schedules)
    is_training = col("season") < first_scored_season
    outcome_counts = (
        game_states.filter(is_training).groupBy(*_GAME_STATE_COLUMNS, "won").count()
    )
    probability = fit_logistic_regression(
        outcome_counts, _build_features(), col("won"), col("count"), RIDGE
    )
    return (
        game_states.filter(~is_training)
        .groupBy("game_id", "play_id", "posteam")
        .agg(bool_or("won").alias("won"), avg(probability).alias("win_probability"))
    )


def win_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the plays in ``data_dir`` from 2020 onward with a model trained on earlier seasons."""
    plays, schedules = (
        read_table(spark, data_dir, name) for name in ("pbp_data", "schedules")
    )
    return predict_win_probability(plays, schedules)


def _build_game_states(plays: DataFrame, schedules: DataFrame) -> DataFrame:
    """Return the possession team's game state for each scrimmage play in games with a winner."""
    decided_games = schedules.filter(col("home_score") != col("away_score")).select(
        "game_id",
        col("home_team").alias("host"),
        col("away_team").alias("guest"),
        (col("home_score") > col("away_score")).alias("host_won"),
        rint(clip_and_impute("spread_line", -25, 25, typical=0)).alias("spread"),
    )
    is_home = col("posteam") == col("host")
    is_away = col("posteam") == col("guest")
    return (
        join_lookup(filter_scrimmage_plays(plays), decided_games, ["game_id"], "inner")
        .filter(is_home != is_away)
        .select(
            "game_id",
            "play_id",
            "posteam",
            "season",
            (is_home == col("host_won")).alias("won"),
            clip_and_impute("score_differential", -40, 40, typical=0).alias("lead"),
            rint(clip_and_impute("game_seconds_remaining", 0, 3600, 1800) / 60).alias(
                "minutes_left"
            ),
            (rint(clip_and_impute("yardline_100", 0, 100, typical=50) / 10) * 10).alias(
                "yards_to_goal"
            ),
            when(is_home, col("spread"))
            .otherwise(-col("spread"))
            .alias("expected_lead"),
        )
    )


def _build_features() -> list[Column]:
    """Build features scaled by score volatility, which grows as the square root of time left."""
    time_left = col("minutes_left") / 60
    volatility = sqrt(time_left + 0.02)
    return [
        col("lead") / volatility,
        col("expected_lead") * time_left / volatility,
        (75 - col("yards_to_goal")) / volatility,
    ]
