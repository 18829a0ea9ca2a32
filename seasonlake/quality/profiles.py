"""Column profiles for detecting data drift that does not change the schema.

Fixed-size statistics are computed for all columns in one aggregation, and only the results are
unpivoted. Each task therefore shuffles one row per season.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnan,
    lag,
    lead,
    least,
    lit,
    percentile_approx,
    stddev_samp,
    struct,
    when,
    xxhash64,
)

from seasonlake.conventions import SEASON_COLUMN
from seasonlake.functions.names import column, quote_identifier, string_literal
from seasonlake.functions.values import finite_or_null
from seasonlake.sources.files import read_table

PLAY_KEYS = (
    "game_id",
    "posteam",
    "passer_player_id",
    "rusher_player_id",
    "receiver_player_id",
)
PLAY_TEXT_COLUMNS = (*PLAY_KEYS, "offense_players", "play_desc")
PLAY_MEASURES = (
    "yards_gained",
    "epa",
    "air_yards",
    "yards_after_catch",
    "time_to_throw",
)
PLAY_CODES = ("play_type", "season_type", "posteam", "shotgun", "run_location")

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
RANK_ERROR = 0.0005
SKETCH_BITS = 14
"""2**14 HyperLogLog registers have a standard error of 0.8%."""


def profile_floats(df: DataFrame) -> DataFrame:
    """Compute null, NaN and infinity counts and finite-value stats per season and double column."""

    def build_aggregates(name: str) -> list[Column]:
        value = column(name)
        finite_value = finite_or_null(name)
        return [
            count_if(value.isNull()).alias("n_null"),
            count_if(isnan(value)).alias("n_nan"),
            count_if(F.abs(value) == math.inf).alias("n_infinite"),
            count(finite_value).alias("n_finite"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            avg(finite_value).alias("mean_value"),
            stddev_samp(finite_value).alias("stddev_value"),
        ]

    double_columns = [name for name, data_type in df.dtypes if data_type == "double"]
    return _aggregate_by_season_and_column(df, double_columns, build_aggregates)


def numeric_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the float columns of the weekly statistics."""
    return profile_floats(read_table(spark, data_dir, "weekly_data"))


def estimate_distinct_values(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Estimate the per-season and cumulative distinct counts of each column.

    The cumulative count merges the per-season sketches, so it needs no second scan.
    """

    def build_aggregates(name: str) -> list[Column]:
        # Hash values first because the sketch ignores empty strings.
        hashed = when(column(name).isNotNull(), xxhash64(column(name)))
        return [
            count(column(name)).alias("n_values"),
            hll_sketch_agg(hashed, SKETCH_BITS).alias("sketch"),
        ]

    cumulative_window = Window.partitionBy("column_name").orderBy(SEASON_COLUMN)
    return _aggregate_by_season_and_column(df, column_names, build_aggregates).select(
        SEASON_COLUMN,
        "column_name",
        "n_values",
        hll_sketch_estimate("sketch").alias("n_distinct"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
            "n_distinct_so_far"
        ),
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of the play-by-play ID and text columns."""
    return estimate_distinct_values(
        read_table(spark, data_dir, "pbp_data"), PLAY_TEXT_COLUMNS
    )


def estimate_quantiles(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Estimate ``QUANTILES`` of the finite values per season and column, omitting empty groups."""

    def build_aggregates(name: str) -> list[Column]:
        quantiles = percentile_approx(
            finite_or_null(name), list(QUANTILES.values()), round(1 / RANK_ERROR)
        )
        return [count(finite_or_null(name)).alias("n_values"), quantiles.alias("cuts")]

    profile_df = _aggregate_by_season_and_column(
        df, column_names, build_aggregates
    ).filter(col("n_values") > 0)
    quantile_columns = [
        col("cuts")[i].alias(label) for i, label in enumerate(QUANTILES)
    ]
    return profile_df.select(
        SEASON_COLUMN, "column_name", "n_values", *quantile_columns
    )


def approx_quantile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the play-by-play measures to detect unit changes and outliers."""
    return estimate_quantiles(read_table(spark, data_dir, "pbp_data"), PLAY_MEASURES)


def find_frequent_values(
    df: DataFrame, column_names: Sequence[str], one_in: int = 500
) -> DataFrame:
    """Return values that account for at least ``1 / one_in`` of their column's non-null values.

    Map-side aggregation shuffles each value once per task, regardless of skew. This costs about
    as much as a sketch and gives exact counts.
    """
    values_df = _unpivot_columns(df, column_names).filter(col("value").isNotNull())
    counts_df = values_df.groupBy("column_name", "value").agg(
        count("*").alias("n_estimate")
    )
    column_totals_df = counts_df.groupBy("column_name").agg(
        F.sum("n_estimate").alias("n_values")
    )
    return (
        counts_df.join(broadcast(column_totals_df), "column_name")
        .filter(col("n_estimate") * one_in >= col("n_values"))
        .withColumnRenamed("value", "frequent_value")
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys (teams, games and placeholder IDs) in the play-by-play key columns."""
    return find_frequent_values(read_table(spark, data_dir, "pbp_data"), PLAY_KEYS)


def measure_value_drift(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Compute each column's total variation distance between consecutive seasons."""
    # Filter up front. Otherwise Spark infers this filter on one join side, preventing scan reuse.
    filtered_df = df.filter(col(SEASON_COLUMN).isNotNull())
    counts_df = (
        _unpivot_columns(filtered_df, column_names, SEASON_COLUMN)
        .groupBy("column_name", SEASON_COLUMN, "value")
        .count()
    )
    season_window = Window.partitionBy("column_name").orderBy(SEASON_COLUMN)
    season_totals_df = (
        counts_df.groupBy("column_name", SEASON_COLUMN)
        .agg(F.sum("count").alias("n_rows"))
        .withColumn("before", lag(SEASON_COLUMN).over(season_window))
        .withColumn("after", lead(SEASON_COLUMN).over(season_window))
    )
    frequencies_df = counts_df.join(
        broadcast(season_totals_df), ["column_name", SEASON_COLUMN]
    )

    # Emit each relative frequency twice, to compare it with both the previous and the next season.
    comparison_keys = ["column_name", SEASON_COLUMN, "previous_season"]
    stacked_df = frequencies_df.selectExpr(
        "column_name",
        "value",
        f"stack(2, {SEASON_COLUMN}, before, count / n_rows, 0D, after, {SEASON_COLUMN}, 0D, count / n_rows)"
        f" AS ({SEASON_COLUMN}, previous_season, later, earlier)",
    ).dropna(subset=comparison_keys)
    comparison_df = stacked_df.groupBy(*comparison_keys, "value").agg(
        F.sum("later").alias("later"), F.sum("earlier").alias("earlier")
    )
    is_not_null = col("value").isNotNull()
    distance = F.sum(F.abs(col("later") - col("earlier"))) / 2
    return comparison_df.groupBy(*comparison_keys).agg(
        least(distance, lit(1.0)).alias("distance"),
        count_if(is_not_null & (col("earlier") == 0)).alias("n_new_values"),
        count_if(is_not_null & (col("later") == 0)).alias("n_lost_values"),
    )


def value_drift_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure season-over-season drift in the play-by-play categorical columns."""
    return measure_value_drift(read_table(spark, data_dir, "pbp_data"), PLAY_CODES)


def _aggregate_by_season_and_column(
    df: DataFrame,
    column_names: Sequence[str],
    build_aggregates: Callable[[str], list[Column]],
) -> DataFrame:
    column_stats = [
        struct(lit(name).alias("column_name"), *build_aggregates(name))
        for name in column_names
    ]
    season_stats_df = df.groupBy(SEASON_COLUMN).agg(
        array(*column_stats).alias("columns")
    )
    return season_stats_df.select(SEASON_COLUMN, inline("columns"))


def _unpivot_columns(
    df: DataFrame, column_names: Sequence[str], *id_columns: str
) -> DataFrame:
    """Unpivot the given columns into (``column_name``, ``value``) rows, with values as strings."""
    pairs = ", ".join(
        f"{string_literal(name)}, string({quote_identifier(name)})"
        for name in column_names
    )
    return df.selectExpr(
        *id_columns, f"stack({len(column_names)}, {pairs}) AS (column_name, value)"
    )
