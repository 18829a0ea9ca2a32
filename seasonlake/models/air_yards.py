"""Impute air yards for seasons and plays where they were not recorded."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from seasonlake.functions.values import finite_or_null
from seasonlake.models.linear import (
    FIRST_SCORED_SEASON,
    clip_and_impute,
    fit_ridge_regression,
)
from seasonlake.sources.files import read_table

RIDGE = 0.01

# Use only columns available in every season so that the oldest seasons can be scored.
_INPUT_COLUMNS = (
    "complete_pass",
    "yards_gained",
    "ydstogo",
    "yardline_100",
    "interception",
)


def estimate_air_yards(
    plays: DataFrame, first_scored_season: int = FIRST_SCORED_SEASON
) -> DataFrame:
    """Train on earlier seasons' passes with recorded air yards, and score all other passes.

    Predictions go in a separate column from ``air_yards`` so they are not mistaken for measurements.
    """
    passes = (
        plays.filter(
            (col("play_type") == "pass") & col("receiver_player_id").isNotNull()
        )
        .groupBy("game_id", "play_id", "season")
        .agg(
            *(
                F.max(finite_or_null(name)).alias(name)
                for name in ("air_yards", *_INPUT_COLUMNS)
            )
        )
    )
    is_training = (col("season") < first_scored_season) & col("air_yards").isNotNull()
    prediction = fit_ridge_regression(
        passes.filter(is_training), _build_features(), col("air_yards"), RIDGE
    )
    return passes.filter(~is_training).select(
        "game_id",
        "play_id",
        "season",
        "air_yards",
        prediction.alias("predicted_air_yards"),
    )


def impute_air_yards_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict air yards for passes in ``pbp_data`` that lack them or are from 2020 onward."""
    return estimate_air_yards(read_table(spark, data_dir, "pbp_data"))


def _build_features() -> list[Column]:
    """Build the feature columns for the air yards model.

    Yards gained is the best predictor for completions. Incompletions rely on the game situation.
    """
    completed = clip_and_impute("complete_pass", 0, 1, typical=0)
    yards_gained = clip_and_impute("yards_gained", -20, 100, typical=0)
    yards_to_go = clip_and_impute("ydstogo", 0, 30, typical=10)
    yards_to_end_zone = clip_and_impute("yardline_100", 0, 25, typical=25)
    return [
        completed,
        yards_gained,
        greatest(yards_gained - 10, lit(0)),
        yards_to_go,
        yards_to_go * completed,
        yards_to_end_zone,
        yards_to_end_zone * completed,
        clip_and_impute("interception", 0, 1, typical=0),
    ]
