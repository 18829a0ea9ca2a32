"""Player time-series analytics: top weekly performances, rolling form and team stints.

Rows are first aggregated to one per player and week. This bounds each player's window partition by
the number of weeks, even when the data is so skewed that one id appears on a third of all rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    lag,
    rank,
    row_number,
    struct,
)

from seasonlake.functions.values import finite_or_null, normalize_code
from seasonlake.sources.files import read_table

FORM_WINDOW_WEEKS = 4
TOP_N = 10

_PLAYER_WEEK_KEYS = ("player_id", "season", "week")


def rank_performances(weekly: DataFrame, places: int = TOP_N) -> DataFrame:
    """Return the top regular-season weekly fantasy scores per season and position, including ties.

    Spark pushes the rank limit down to each task, so only candidate rows reach the window.
    """
    performances = (
        weekly.withColumn("position", normalize_code("position"))
        .filter((col("season_type") == "REG") & (col("position") != ""))
        .filter(finite_or_null("fantasy_points").isNotNull())
        .groupBy("season", "position", "player_id", "week")
        .agg(F.max("fantasy_points").alias("fantasy_points"))
    )
    rank_window = Window.partitionBy("season", "position").orderBy(
        desc("fantasy_points")
    )
    ranked = performances.withColumn("place", rank().over(rank_window))
    return ranked.filter(col("place") <= places)


def top_weekly_performances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten weekly performances for each season and position."""
    return rank_performances(read_table(spark, data_dir, "weekly_data"))


def aggregate_player_weeks(weekly: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the maximum score and ``extra_aggs`` per player-week, over rows with a finite score."""
    scored = weekly.filter(finite_or_null("fantasy_points").isNotNull())
    return scored.groupBy(*_PLAYER_WEEK_KEYS).agg(
        F.max("fantasy_points").alias("fantasy_points"), *extra_aggs
    )


def add_rolling_form(player_weeks: DataFrame) -> DataFrame:
    """Add the count of prior weeks, their trailing average score and a running season total.

    ``player_weeks`` is the output of :func:`aggregate_player_weeks`.
    """
    career_window = Window.partitionBy("player_id").orderBy("season", "week")
    season_window = Window.partitionBy("player_id", "season").orderBy("week")
    return player_weeks.withColumns(
        {
            "n_earlier": row_number().over(career_window).cast("bigint") - 1,
            "form": avg("fantasy_points").over(
                career_window.rowsBetween(-FORM_WINDOW_WEEKS, -1)
            ),
            "season_points": F.sum("fantasy_points").over(season_window),
        }
    )


def rolling_player_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling form and running season total for each player-week."""
    return add_rolling_form(
        aggregate_player_weeks(read_table(spark, data_dir, "weekly_data"))
    )


def find_stints(rosters: DataFrame) -> DataFrame:
    """Return each player's team stints. A stint ends on a team change, not on a gap in weeks."""
    roster_weeks = (
        rosters.withColumn("team", normalize_code("team"))
        .filter((col("player_id") != "") & (col("team") != ""))
        .groupBy(*_PLAYER_WEEK_KEYS)
        .agg(F.min("team").alias("team"))
    )
    career_window = Window.partitionBy("player_id").orderBy("season", "week")
    team_changed = ~col("team").eqNullSafe(lag("team").over(career_window))
    stint_weeks = roster_weeks.withColumn("moved", team_changed).withColumn(
        "stint_no", count_if("moved").over(career_window).cast("int")
    )
    first, last = (agg_fn(struct("season", "week")) for agg_fn in (F.min, F.max))
    return stint_weeks.groupBy("player_id", "stint_no", "team").agg(
        first["season"].alias("first_season"),
        first["week"].alias("first_week"),
        last["season"].alias("last_season"),
        last["week"].alias("last_week"),
        count("*").alias("n_weeks"),
    )


def roster_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the weekly rosters into each player's team history."""
    return find_stints(read_table(spark, data_dir, "weekly_rosters"))
