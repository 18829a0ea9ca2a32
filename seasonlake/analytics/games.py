"""Player-game fact tables built by joining several datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    explode,
    min_by,
    struct,
    to_date,
    when,
)

from seasonlake.functions.values import finite_or_null
from seasonlake.operators.joins import join_lookup
from seasonlake.sinks.lake import open_isolated_lake
from seasonlake.sources.files import read_table

INJURY_LOOKBACK_DAYS = 7

_PLAYER_GAME_KEYS = ["player_id", "game_id"]


def build_player_games(
    weekly: DataFrame,
    schedules: DataFrame,
    teams: DataFrame,
    registry: DataFrame,
    snaps: DataFrame,
) -> DataFrame:
    """Return one row per player and game, with team, opponent, fantasy points and snaps.

    Snap counts use different player ids from the weekly stats, so ids are mapped through the
    oldest registry entry. Every lookup is unique on its join key, so the left joins neither drop
    nor duplicate rows.
    """
    player_games = (
        weekly.filter(col("game_id").isNotNull())
        .groupBy(*_PLAYER_GAME_KEYS)
        .agg(
            F.min("recent_team").alias("team"),
            F.max(finite_or_null("fantasy_points")).alias("fantasy_points"),
        )
    )
    team_names = teams.select(col("team_abbr").alias("team"), "team_name")
    games = schedules.select("game_id", "gameday", "home_team", "away_team")
    id_mapping = (
        registry.filter(col("ref_id") != "")
        .groupBy("player_id")
        .agg(min_by("ref_id", "registry_id").alias("ref_id"))
    )
    snap_totals = snaps.groupBy("ref_id", "game_id").agg(
        F.max("offense_snaps").alias("offense_snaps")
    )
    team = col("team")
    home = col("home_team")
    away = col("away_team")
    return (
        player_games.transform(join_lookup, team_names, ["team"])
        .transform(join_lookup, games, ["game_id"])
        .transform(join_lookup, id_mapping, ["player_id"])
        .transform(join_lookup, snap_totals, ["ref_id", "game_id"])
        .select(
            *_PLAYER_GAME_KEYS,
            "team",
            "team_name",
            "gameday",
            when(team == home, away).when(team == away, home).alias("opponent"),
            "ref_id",
            "fantasy_points",
            "offense_snaps",
        )
    )


def player_game_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ``lake.player_games`` table from five source datasets."""
    inputs = ("weekly_data", "schedules", "team_desc", "player_ids", "snap_counts")
    mart = open_isolated_lake(spark).table("player_games")
    mart.replace(
        build_player_games(*(read_table(spark, data_dir, name) for name in inputs))
    )
    return mart.read()


def attach_injury_status(
    weekly: DataFrame, schedules: DataFrame, injuries: DataFrame
) -> DataFrame:
    """Join each player-game to the latest injury report from the seven days before game day.

    A range join between a player's games and reports would be quadratic. Instead, reports are
    aggregated per day and exploded over the following seven days, which allows an equi-join on
    player and game day.
    """
    report_versions = (
        injuries.dropna(subset=["player_id", "date_modified"])
        .groupBy("player_id", col("date_modified").alias("reported_at"))
        .agg(F.max("report_status").alias("report_status"))
    )
    daily_reports = report_versions.groupBy(
        "player_id", to_date("reported_at").alias("day")
    ).agg(
        count("*").alias("n"),
        F.max(struct("reported_at", "report_status")).alias("latest"),
    )
    effective_dates = array(
        *(date_add("day", n + 1) for n in range(INJURY_LOOKBACK_DAYS))
    )
    status_by_gameday = (
        daily_reports.withColumn("gameday", explode(effective_dates))
        .groupBy("player_id", "gameday")
        .agg(F.sum("n").alias("n_versions"), F.max("latest").alias("latest"))
    )
    return (
        weekly.select(*_PLAYER_GAME_KEYS)
        .distinct()
        .transform(
            join_lookup, schedules.select("game_id", "gameday"), ["game_id"], "inner"
        )
        .transform(join_lookup, status_by_gameday, ["player_id", "gameday"])
        .select(*_PLAYER_GAME_KEYS, "gameday", "n_versions", "latest.*")
        .fillna({"n_versions": 0})
    )


def injury_status_before_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's point-in-time injury status before each game, ignoring later updates."""
    inputs = ("weekly_data", "schedules", "injuries")
    return attach_injury_status(*(read_table(spark, data_dir, name) for name in inputs))
