"""Audits of unenforced constraints: coverage, uniqueness, foreign keys and completeness."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from seasonlake.conventions import DEFAULT_SEASONS, SEASON_COLUMN
from seasonlake.functions.values import hash_columns
from seasonlake.operators.batches import filter_seasons, nans_to_nulls, union_all
from seasonlake.plans.presets import JSON_DATASETS, PERIODIC_TABLES
from seasonlake.session import create_metadata_df
from seasonlake.sources.files import read_table
from seasonlake.sources.json_feed import filter_dataset_lines, parse_valid_lines

# Columns that identify a row within a season.
NATURAL_KEYS = {
    "pbp_data": ("game_id", "play_id"),
    "weekly_data": ("player_id", "week"),
    "weekly_rosters": ("player_id", "week"),
    "injuries": ("player_id", "week"),
    "snap_counts": ("game_id", "ref_id"),
}


class ForeignKey(NamedTuple):
    """A column whose values should all exist in the referenced lookup table column."""

    table: str
    column: str
    lookup_table: str
    lookup_column: str

    @property
    def lookup(self) -> str:
        return f"{self.lookup_table}.{self.lookup_column}"


FOREIGN_KEYS = (
    ForeignKey("pbp_data", "game_id", "schedules", "game_id"),
    ForeignKey("pbp_data", "posteam", "team_desc", "team_abbr"),
    ForeignKey("pbp_data", "passer_player_id", "player_ids", "player_id"),
    ForeignKey("pbp_data", "rusher_player_id", "player_ids", "player_id"),
    ForeignKey("pbp_data", "receiver_player_id", "player_ids", "player_id"),
    ForeignKey("weekly_data", "player_id", "player_ids", "player_id"),
    ForeignKey("weekly_rosters", "team", "team_desc", "team_abbr"),
    ForeignKey("snap_counts", "game_id", "schedules", "game_id"),
    ForeignKey("snap_counts", "ref_id", "player_ids", "ref_id"),
)


def find_season_gaps(
    datasets: Mapping[str, DataFrame], seasons: Sequence[int]
) -> DataFrame:
    """Count rows per dataset and season, and label each 'present', 'not_started' or 'gap'."""
    spark = next(iter(datasets.values())).sparkSession
    expected_df = create_metadata_df(
        spark,
        [(name, season, 0) for name in datasets for season in seasons],
        f"dataset string, {SEASON_COLUMN} int, n_rows bigint",
    )
    source_dfs = [
        filter_seasons(df, seasons).select(
            lit(name).alias("dataset"), SEASON_COLUMN, lit(1).alias("n_rows")
        )
        for name, df in datasets.items()
    ]
    counts_df = (
        union_all([expected_df, *source_dfs])
        .groupBy("dataset", SEASON_COLUMN)
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    running_total = F.sum("n_rows").over(
        Window.partitionBy("dataset").orderBy(SEASON_COLUMN)
    )
    coverage = when(col("n_rows") > 0, "present").when(
        running_total == 0, "not_started"
    )
    return counts_df.withColumn("coverage", coverage.otherwise("gap"))


def season_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of the default seasons are available in the nine periodic sources."""
    feed_df = read_table(spark, data_dir, "json_feed")
    tables = {name: read_table(spark, data_dir, name) for name in PERIODIC_TABLES}
    feeds = {
        name: parse_valid_lines(filter_dataset_lines(feed_df, name))
        for name in JSON_DATASETS
    }
    return find_season_gaps(tables | feeds, DEFAULT_SEASONS)


def count_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Count the duplicate keys in each season, and how many of them have conflicting rows.

    Conflicts are detected by comparing each key's min and max row hash, to avoid shuffling rows.
    """
    non_empty_checks = [
        col(name).isNotNull() & (col(name).cast("string") != "") for name in key_columns
    ]
    has_key = reduce(and_, non_empty_checks)
    hashed_df = nans_to_nulls(df).select(
        SEASON_COLUMN,
        has_key.alias("has_key"),
        *(when(has_key, col(name)).alias(name) for name in key_columns),
        hash_columns(df.columns).alias("digest"),
    )
    high_differs, low_differs = (
        F.min(field) != F.max(field) for field in ("digest.high", "digest.low")
    )
    key_counts_df = hashed_df.groupBy(SEASON_COLUMN, "has_key", *key_columns).agg(
        count("*").alias("n"), (high_differs | low_differs).alias("differs")
    )
    has_key_col = col("has_key")
    return key_counts_df.groupBy(SEASON_COLUMN).agg(
        F.sum("n").alias("n_rows"),
        F.sum(when(has_key_col, 0).otherwise(col("n"))).alias("n_keyless"),
        count_if(has_key_col).alias("n_keys"),
        count_if(has_key_col & (col("n") > 1)).alias("n_repeated_keys"),
        count_if(has_key_col & col("differs")).alias("n_conflicting_keys"),
    )


def repeated_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate and conflicting natural keys for each dataset in ``NATURAL_KEYS``."""
    return union_all(
        count_duplicate_keys(read_table(spark, data_dir, name), key_columns).select(
            lit(name).alias("dataset"), "*"
        )
        for name, key_columns in NATURAL_KEYS.items()
    )


def find_orphans(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Return foreign key values missing from their lookup table, with row counts and season ranges.

    Each table is scanned once. Values are aggregated before the join to avoid skew, so a hot key
    such as a team or placeholder ID is joined as a single row.
    """

    def unpivot_foreign_keys(table: str) -> DataFrame:
        fk_structs = [
            struct(
                lit(fk.column).alias("column_name"),
                lit(fk.lookup).alias("lookup"),
                col(fk.column).cast("string").alias("value"),
            )
            for fk in foreign_keys
            if fk.table == table
        ]
        dataset = lit(table).alias("dataset")
        return tables[table].select(dataset, SEASON_COLUMN, inline(array(fk_structs)))

    fk_counts_df = (
        union_all(
            map(unpivot_foreign_keys, dict.fromkeys(fk.table for fk in foreign_keys))
        )
        .filter(col("value").isNotNull())
        .groupBy("dataset", "column_name", "lookup", "value")
        .agg(
            count("*").alias("n_rows"),
            F.min(SEASON_COLUMN).alias("first_season"),
            F.max(SEASON_COLUMN).alias("last_season"),
        )
    )
    lookup_keys_df = union_all(
        tables[fk.lookup_table].select(
            lit(lookup).alias("lookup"),
            col(fk.lookup_column).cast("string").alias("value"),
        )
        for lookup, fk in {fk.lookup: fk for fk in foreign_keys}.items()
    ).distinct()
    return fk_counts_df.join(lookup_keys_df, ["lookup", "value"], "left_anti").select(
        "dataset",
        "column_name",
        col("value").alias("orphan_value"),
        "n_rows",
        "first_season",
        "last_season",
    )


def orphan_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players, teams and games that are missing from the separately loaded lookup datasets."""
    names = {name for fk in FOREIGN_KEYS for name in (fk.table, fk.lookup_table)}
    return find_orphans(
        {name: read_table(spark, data_dir, name) for name in names}, FOREIGN_KEYS
    )


def check_game_completeness(schedules_df: DataFrame, plays_df: DataFrame) -> DataFrame:
    """Reconcile schedules with plays, returning a ``status`` for each game in either input."""
    played_df = plays_df.groupBy("game_id").agg(
        count_distinct("play_id").alias("n_plays"),
        F.max("total_home_score").alias("plays_home_score"),
        F.max("total_away_score").alias("plays_away_score"),
    )
    scheduled_df = schedules_df.select(
        "game_id", "home_score", "away_score", lit(True).alias("listed")
    )
    scores_match = expr(
        "home_score = plays_home_score AND away_score = plays_away_score"
    )
    status = (
        when(col("listed").isNull(), "unscheduled")
        .when(col("home_score").isNull() | col("away_score").isNull(), "not_played")
        .when(col("n_plays") == 0, "no_plays")
        .when(scores_match, "ok")
        .otherwise("score_mismatch")
    )
    games_df = scheduled_df.join(played_df, "game_id", "full").fillna({"n_plays": 0})
    return games_df.select(
        "game_id",
        "n_plays",
        "home_score",
        "away_score",
        "plays_home_score",
        "plays_away_score",
        status.alias("status"),
    )


def game_completeness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag games with missing or truncated play-by-play data, or mismatched scores."""
    return check_game_completeness(
        *(read_table(spark, data_dir, name) for name in ("schedules", "pbp_data"))
    )
