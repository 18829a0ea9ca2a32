"""Forecast a player's fantasy points from their position and prior weeks."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, last

from seasonlake.analytics.players import aggregate_player_weeks, add_rolling_form
from seasonlake.functions.values import normalize_code
from seasonlake.models.linear import (
    FIRST_SCORED_SEASON,
    clip_and_impute,
    fit_ridge_regression,
)
from seasonlake.sources.files import read_table

RIDGE = 0.05
POSITIONS = ("QB", "RB", "WR", "TE")


def forecast_points(
    weekly: DataFrame, first_scored_season: int = FIRST_SCORED_SEASON
) -> DataFrame:
    """Train on earlier seasons and return ``predicted_points`` for each later player-week.

    Every window excludes the current week to prevent target leakage.
    """
    player_weeks = aggregate_player_weeks(
        weekly, F.max(normalize_code("position")).alias("position")
    )
    career_window = Window.partitionBy("player_id").orderBy("season", "week")
    prior_weeks = career_window.rowsBetween(Window.unboundedPreceding, -1)
    history = add_rolling_form(player_weeks).withColumns(
        {
            "career_mean": avg("fantasy_points").over(prior_weeks),
            "position": coalesce(
                "position", last("position", ignorenulls=True).over(prior_weeks)
            ),
        }
    )
    is_training = col("season") < first_scored_season
    prediction = fit_ridge_regression(
        history.filter(is_training), _build_features(), col("fantasy_points"), RIDGE
    )
    return history.filter(~is_training).select(
        "player_id",
        "season",
        "week",
        "fantasy_points",
        prediction.alias("predicted_points"),
    )


def next_game_points_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast points for ``weekly_data`` from 2020 onward, training on the earlier seasons."""
    return forecast_points(read_table(spark, data_dir, "weekly_data"))


def _build_features() -> list[Column]:
    """Build features that weight player history by its length, shrinking toward a position prior."""
    history_weight = col("n_earlier") / (col("n_earlier") + 2)
    position_flags = [
        col("position").eqNullSafe(position).cast("int") for position in POSITIONS
    ]
    return [
        history_weight,
        history_weight * clip_and_impute("career_mean", -20, 80, typical=0),
        history_weight * clip_and_impute("form", -20, 80, typical=0),
        *((1 - history_weight) * flag for flag in position_flags),
    ]
