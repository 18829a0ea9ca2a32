"""Jobs that monitor a table during and after a load."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from seasonlake.conventions import DEFAULT_SEASONS, SEASON_COLUMN
from seasonlake.jobs.common import FIRST_RUN_TIME, read_columns, create_source_and_table
from seasonlake.operators.loads import backfill, prepare_rows_for_write
from seasonlake.operators.reload import compare_seasons
from seasonlake.operators.reports import count_non_nulls
from seasonlake.session import create_isolated_session, create_metadata_df
from seasonlake.sinks.lake import LOAD_PARTITION_COLUMNS

SEASONS_PER_COMMIT = 9
POLL_INTERVAL_SECONDS = 0.25


def column_fill_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the plays, then report row counts and column fill rates per season.

    A fill rate that jumps from or to zero indicates a column that the source added or dropped.
    """
    source, table = create_source_and_table(spark, data_dir, "pbp_data")
    backfill(source, table, DEFAULT_SEASONS, FIRST_RUN_TIME)
    schema = source.read().schema
    counts_df = count_non_nulls(
        read_columns(spark, table, schema), schema.names, by=[SEASON_COLUMN]
    )
    return counts_df.withColumn("fill_rate", col("n_filled") / col("n_rows"))


def verify_stored_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the weekly statistics, then reconcile each stored season against the source.

    Every value is compared, so corruption is detected even when the row counts match.
    """
    source, table = create_source_and_table(spark, data_dir, "weekly_data")
    backfill(source, table, DEFAULT_SEASONS, FIRST_RUN_TIME)
    report_rows = [
        (result.season, result.n_offered, result.n_stored, result.action == "unchanged")
        for result in compare_seasons(source, table, DEFAULT_SEASONS)
    ]
    schema_ddl = (
        f"{SEASON_COLUMN} int, n_source bigint, n_stored bigint, identical boolean"
    )
    return create_metadata_df(spark, report_rows, schema_ddl)


def read_during_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check read isolation by polling play counts per season during a backfill.

    The reader uses plain SQL in a separate session. At least one query runs after each write's
    files are on disk but before they are committed, and another runs before the next write.

    Returns one row per season: the source row count (``n_rows``); the minimum and maximum counts
    observed once the season was visible; ``always_whole`` (no query saw a partial write);
    ``hidden_in_mid_write`` (not visible to the last query before its commit); and
    ``seen_after_commit`` (visible to the last query before the next write).
    """
    source, table = create_source_and_table(spark, data_dir, "pbp_data")
    reader_session = create_isolated_session(spark)
    count_query = f"SELECT {SEASON_COLUMN}, count(*) FROM {table.catalog_name} GROUP BY {SEASON_COLUMN}"
    poll_results: list[dict[int, int]] = []

    def run_with_polling(func: Callable, *args):
        """Run ``func`` in a thread, polling row counts while it runs and once after it finishes."""
        with ThreadPoolExecutor(max_workers=1) as pool:
            future, finished = (
                pool.submit(inheritable_thread_target(spark)(func), *args),
                False,
            )
            while not finished:
                finished = bool(wait([future], POLL_INTERVAL_SECONDS).done)
                table_exists = reader_session.catalog.tableExists(table.catalog_name)
                poll_results.append(
                    dict(
                        reader_session.sql(count_query).collect()
                        if table_exists
                        else []
                    )
                )
        return future.result()

    batches = source.batches(DEFAULT_SEASONS)
    visibility_flags = []
    for start in range(0, len(batches), SEASONS_PER_COMMIT):
        commit_batches = batches[start : start + SEASONS_PER_COMMIT]
        df = prepare_rows_for_write(
            source, commit_batches, table.schema(), FIRST_RUN_TIME
        )
        pending_write, pre_commit_counts = (
            run_with_polling(table.prepare, df, LOAD_PARTITION_COLUMNS),
            poll_results[-1],
        )
        run_with_polling(table.publish, pending_write)
        visibility_flags += [
            (b.season not in pre_commit_counts, b.season in poll_results[-1])
            for b in commit_batches
        ]

    report_rows = []
    for batch, flags in zip(batches, visibility_flags, strict=True):
        observed_counts = {
            counts[batch.season] for counts in poll_results if batch.season in counts
        } or {0}
        is_complete = observed_counts == {batch.n_rows}
        report_rows.append(
            (
                batch.season,
                batch.n_rows,
                min(observed_counts),
                max(observed_counts),
                is_complete,
                *flags,
            )
        )
    return create_metadata_df(
        spark,
        report_rows,
        f"{SEASON_COLUMN} int, n_rows bigint, fewest_seen bigint, most_seen bigint, always_whole boolean, "
        "hidden_in_mid_write boolean, seen_after_commit boolean",
    )
