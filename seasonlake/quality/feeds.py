"""Reports on the records that are rejected or overwritten when loading the raw feeds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from seasonlake.functions.csv_lines import get_record_error
from seasonlake.sinks.lake import open_isolated_lake
from seasonlake.sources import csv_feed
from seasonlake.sources.files import read_table
from seasonlake.sources.json_feed import parse_lines


def find_bad_lines(json_lines_df: DataFrame, csv_lines_df: DataFrame) -> DataFrame:
    """Return every line the loader rejects, with the first matching ``reason``.

    The loader uses the same validation expressions, so each line is either loaded or reported here.
    """
    bad_json_df = _select_bad_lines(
        parse_lines(json_lines_df), "json_feed", "IF(is_object, NULL, 'not_object')"
    )
    return bad_json_df.unionByName(
        _select_bad_lines(csv_lines_df, "csv_feed", _csv_error_reason_sql())
    )


def quarantine_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rejected lines from both feeds to ``lake.quarantine`` with their raw payloads."""
    feed_dfs = (read_table(spark, data_dir, name) for name in ("json_feed", "csv_feed"))
    quarantine = open_isolated_lake(spark).table("quarantine")
    quarantine.replace(find_bad_lines(*feed_dfs))
    return quarantine.read()


def compare_spread_downloads(feed_df: DataFrame) -> DataFrame:
    """Return the point spreads added, removed or changed by the current download.

    Both downloads are compared in a single aggregation, using the last line per key from each.
    """
    key_columns = ["game_id", "side", "book"]
    old_df, new_df = (
        csv_feed.read_download(
            feed_df, "sc_lines", fetch_no, keep=("line_id", "fetch_no")
        )
        for fetch_no in (csv_feed.EARLIER_FETCH, csv_feed.CURRENT_FETCH)
    )

    def get_last_line(fetch_no: int) -> Column:
        return F.max(
            when(col("fetch_no") == fetch_no, struct("line_id", "spread", "odds"))
        )

    lines_df = old_df.unionByName(new_df).dropna(subset=key_columns)
    comparison_df = lines_df.groupBy(*key_columns).agg(
        get_last_line(csv_feed.EARLIER_FETCH).alias("old"),
        get_last_line(csv_feed.CURRENT_FETCH).alias("new"),
    )
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .when(~expr("old.spread <=> new.spread AND old.odds <=> new.odds"), "changed")
    )
    return comparison_df.select(
        *key_columns,
        change_type.alias("change"),
        col("old.spread").alias("old_spread"),
        col("new.spread").alias("new_spread"),
        col("old.odds").alias("old_odds"),
        col("new.odds").alias("new_odds"),
    ).filter(col("change").isNotNull())


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report changes to the point spreads before a refresh overwrites the previous snapshot."""
    return compare_spread_downloads(read_table(spark, data_dir, "csv_feed"))


def _select_bad_lines(lines_df: DataFrame, feed_name: str, error_sql: str) -> DataFrame:
    reason_sql = f"IF(coalesce(payload, '') = '', 'empty', {error_sql}) AS reason"
    checked_df = lines_df.selectExpr(
        f"'{feed_name}' AS feed", "line_id", "dataset", reason_sql, "payload"
    )
    return checked_df.filter("reason IS NOT NULL")


def _csv_error_reason_sql() -> str:
    schemas = {
        f"dataset = '{name}' AND fetch_no = {fetch_no}": csv_feed.get_fetch_schema(
            name, fetch_no
        )
        for name, fetch_no in csv_feed.FETCH_SCHEMAS
    }
    schemas |= {
        f"dataset = '{name}'": csv_feed.get_fetch_schema(name)
        for name in csv_feed.CSV_SCHEMAS
    }
    when_clauses = [
        f"WHEN {predicate} THEN {get_record_error('payload', schema)}"
        for predicate, schema in schemas.items()
    ]
    return f"CASE {' '.join(when_clauses)} ELSE 'unknown_dataset' END"
