"""Aggregations over plays from scrimmage (passes and runs)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    min_by,
)

from seasonlake.conventions import LOAD_TIMESTAMP_COLUMN
from seasonlake.functions.values import hash_columns, finite_or_null
from seasonlake.operators.joins import join_lookup
from seasonlake.sources.files import read_table


def filter_scrimmage_plays(plays: DataFrame) -> DataFrame:
    """Keep passes and runs, excluding kicks, timeouts and plays nullified by a penalty."""
    return plays.filter(col("play_type").isin("pass", "run"))


def summarize_drives(plays: DataFrame) -> DataFrame:
    """Return one row per drive with its play count, yards, starting yard line and outcome.

    Multiple versions of an amended play are deduplicated by taking the minimum of each measure.
    """
    drive_keys = ["game_id", "drive", "posteam"]
    measures = (
        "yards_gained",
        "yardline_100",
        "touchdown",
        "interception",
        "fumble_lost",
    )
    distinct_plays = (
        filter_scrimmage_plays(plays)
        .filter(col("drive").isNotNull() & (col("posteam") != ""))
        .groupBy(*drive_keys, "play_id")
        .agg(*(F.min(finite_or_null(name)).alias(name) for name in measures))
    )
    is_turnover = (col("interception") == 1) | (col("fumble_lost") == 1)
    return distinct_plays.groupBy(*drive_keys).agg(
        count("*").alias("n_plays"),
        coalesce(F.sum("yards_gained"), lit(0.0)).alias("yards"),
        min_by("yardline_100", "play_id").alias("start_yardline"),
        (count_if(col("touchdown") == 1) > 0).alias("touchdown"),
        (count_if(is_turnover) > 0).alias("turnover"),
    )


def drive_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the source play-by-play data by drive."""
    return summarize_drives(read_table(spark, data_dir, "pbp_data"))


def summarize_offenses(plays: DataFrame, teams: DataFrame) -> DataFrame:
    """Aggregate offensive stats per franchise and season, across all of its team codes.

    Exact duplicates within a play are removed using a row hash. This keeps the play descriptions,
    which make up most of the table, out of the shuffle.
    """
    content_columns = [name for name in plays.columns if name != LOAD_TIMESTAMP_COLUMN]
    hashed_plays = filter_scrimmage_plays(plays).select(
        "game_id",
        "play_id",
        "season",
        "posteam",
        "play_type",
        *(
            finite_or_null(name).alias(name)
            for name in ("yards_gained", "epa", "air_yards")
        ),
        hash_columns(content_columns).alias("digest"),
    )
    franchises = teams.select(col("team_abbr").alias("posteam"), "team_id")
    return (
        join_lookup(hashed_plays.distinct(), franchises, ["posteam"], "inner")
        .groupBy("team_id", "season")
        .agg(
            count_distinct("game_id").alias("n_games"),
            count("*").alias("n_plays"),
            avg((col("play_type") == "pass").cast("double")).alias("pass_rate"),
            avg("yards_gained").alias("yards_per_play"),
            avg("epa").alias("epa_per_play"),
            avg("air_yards").alias("mean_air_yards"),
        )
    )


def team_season_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize team offenses from the source plays and team descriptions."""
    plays, teams = (
        read_table(spark, data_dir, name) for name in ("pbp_data", "team_desc")
    )
    return summarize_offenses(plays, teams)
