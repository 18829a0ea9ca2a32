"""Reconciliation checks between datasets that report the same facts at different grains.

Both sides are aggregated to one row per join key, so duplicate rows do not affect the result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from seasonlake.functions.values import finite_or_null
from seasonlake.sources.files import read_table

YARD_TOLERANCE = 0.001


def compare_rushing(plays_df: DataFrame, weekly_df: DataFrame) -> DataFrame:
    """Return player-games whose weekly carries or rushing yards differ from the play-by-play data.

    Multiple versions of an amended play are deduplicated to one carry with the minimum yardage.
    """
    join_keys = ["game_id", "player_id"]
    play_totals_df = (
        plays_df.filter(
            (col("play_type") == "run") & col("rusher_player_id").isNotNull()
        )
        .groupBy("game_id", col("rusher_player_id").alias("player_id"), "play_id")
        .agg(F.min(finite_or_null("yards_gained")).alias("yards"))
        .groupBy(*join_keys)
        .agg(count("*").alias("play_carries"), F.sum("yards").alias("play_yards"))
    )
    weekly_totals_df = (
        weekly_df.filter(col("game_id").isNotNull())
        .groupBy(*join_keys)
        .agg(
            F.max("carries").cast("bigint").alias("weekly_carries"),
            F.max(finite_or_null("rushing_yards")).alias("weekly_yards"),
        )
    )
    metrics = ["play_carries", "weekly_carries", "play_yards", "weekly_yards"]
    joined_df = (
        play_totals_df.join(weekly_totals_df, join_keys, "full")
        .select(*join_keys, *metrics)
        .fillna(0, metrics)
    )
    return joined_df.filter(
        (col("play_carries") != col("weekly_carries"))
        | (F.abs(col("play_yards") - col("weekly_yards")) > YARD_TOLERANCE)
    )


def reconcile_weekly_with_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the source's weekly rushing totals with the play-by-play data."""
    plays_df, weekly_df = (
        read_table(spark, data_dir, name) for name in ("pbp_data", "weekly_data")
    )
    return compare_rushing(plays_df, weekly_df)


def compare_season_yards(seasonal_df: DataFrame, weekly_df: DataFrame) -> DataFrame:
    """Return season totals that are missing, have no weekly rows, or differ from the weekly sum."""
    join_keys = ["player_id", "season", "season_type"]
    passing, rushing, receiving = (
        coalesce(finite_or_null(f"{yard_type}_yards"), lit(0.0))
        for yard_type in ("passing", "rushing", "receiving")
    )
    max_yards = F.max(passing + rushing + receiving)
    weekly_totals_df = (
        weekly_df.groupBy(*join_keys, "week")
        .agg(max_yards.alias("yards"))
        .groupBy(*join_keys)
        .agg(F.sum("yards").alias("weekly_yards"))
    )
    seasonal_totals_df = seasonal_df.groupBy(*join_keys).agg(
        max_yards.alias("seasonal_yards")
    )
    mismatch_reason = (
        when(col("seasonal_yards").isNull(), "no_seasonal")
        .when(col("weekly_yards").isNull(), "no_weekly")
        .when(
            F.abs(col("weekly_yards") - col("seasonal_yards")) > YARD_TOLERANCE,
            "differs",
        )
    )
    joined_df = weekly_totals_df.join(seasonal_totals_df, join_keys, "full").withColumn(
        "problem", mismatch_reason
    )
    return joined_df.filter(col("problem").isNotNull())


def reconcile_seasonal_with_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the source's season totals with the weekly statistics."""
    seasonal_df, weekly_df = (
        read_table(spark, data_dir, name) for name in ("seasonal_data", "weekly_data")
    )
    return compare_season_yards(seasonal_df, weekly_df)
