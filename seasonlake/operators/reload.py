"""Idempotent in-place season reloads: rerunning an update does not duplicate rows."""

from collections.abc import Iterable, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from seasonlake.conventions import SEASON_COLUMN, LOAD_TIMESTAMP_COLUMN
from seasonlake.functions.values import hash_columns
from seasonlake.operators.batches import (
    filter_seasons,
    nans_to_nulls,
    union_keeping_first_types,
)
from seasonlake.operators.loads import prepare_rows_for_write
from seasonlake.operators.schema import without_load_timestamp
from seasonlake.sinks.base import Table
from seasonlake.sinks.lake import LakeTable
from seasonlake.sources.base import Batch, Source

_IS_STORED = "_is_stored"


class SeasonSync(NamedTuple):
    """The result of comparing a stored season with its source, and the resulting sync action.

    The action is 'added', 'replaced' or 'unchanged'. A stored season missing from the source is
    'kept', or 'removed' on request.
    """

    season: int
    n_stored: int
    n_offered: int
    action: str


def replace_seasons(
    source: Source,
    table: LakeTable,
    seasons: Iterable[int],
    run_time: datetime,
    remove_missing: bool = False,
) -> None:
    """Overwrite each of ``seasons`` with the source's rows, leaving other seasons unchanged.

    New rows are written before the old ones are deleted, so a failure loses no data. In between,
    a season has two loads; :func:`~seasonlake.operators.history.read_latest_loads` returns only one.
    A season with no source rows usually indicates a broken source, so its stored rows are kept
    unless ``remove_missing`` is set.
    """
    seasons = set(seasons)
    batches = source.batches(seasons)
    table.recover()
    seasons_to_replace = (
        seasons if remove_missing else {batch.season for batch in batches}
    )
    _append_and_remove_old_loads(source, batches, table, seasons_to_replace, run_time)


def compare_seasons(
    source: Source, table: Table, seasons: Iterable[int]
) -> list[SeasonSync]:
    """Dry-run :func:`sync_seasons`. Can also be used after a load to verify that it is complete."""
    seasons = set(seasons)
    return _compare_checksums(source, source.batches(seasons), table, seasons)


def sync_seasons(
    source: Source,
    table: LakeTable,
    seasons: Iterable[int],
    run_time: datetime,
    remove_missing: bool = False,
) -> list[SeasonSync]:
    """Like :func:`replace_seasons`, but only for seasons that differ from the source."""
    seasons = set(seasons)
    batches = source.batches(seasons)
    table.recover()
    report = [
        (
            result._replace(action="removed")
            if remove_missing and result.action == "kept"
            else result
        )
        for result in _compare_checksums(source, batches, table, seasons)
    ]
    changed_seasons = {
        result.season for result in report if result.action not in ("unchanged", "kept")
    }
    _append_and_remove_old_loads(
        source,
        [b for b in batches if b.season in changed_seasons],
        table,
        changed_seasons,
        run_time,
    )
    return report


def _append_and_remove_old_loads(
    source: Source,
    batches: Sequence[Batch],
    table: LakeTable,
    seasons: set[int],
    run_time: datetime,
) -> None:
    if batches:
        df = prepare_rows_for_write(source, batches, table.schema(), run_time)
        table.add_load(df, in_place_of=lambda load: load.season in seasons)
        return
    for load in table.loads():
        if load.season in seasons:
            table.remove_load(*load)


def _compare_checksums(
    source: Source, batches: Sequence[Batch], table: Table, seasons: set[int]
) -> list[SeasonSync]:
    """Compare each season as a multiset of rows, in one pass that shuffles only partial sums.

    Each row's 128-bit hash is added to its season's checksum for stored rows and subtracted for
    source rows. The checksum is zero if both sides have the same rows with the same counts,
    regardless of order.
    """
    dfs = []
    if table.exists():
        dfs.append(
            filter_seasons(table.read(), seasons).withColumn(_IS_STORED, lit(True))
        )
    if batches:
        source_df = source.read_batches(batches, without_load_timestamp(table.schema()))
        dfs.append(source_df.withColumn(_IS_STORED, lit(False)))
    if not dfs:
        return []
    combined_df = nans_to_nulls(
        union_keeping_first_types([df.drop(LOAD_TIMESTAMP_COLUMN) for df in dfs])
    )
    data_columns = [name for name in combined_df.columns if name != _IS_STORED]
    digests = combined_df.select(
        SEASON_COLUMN, _IS_STORED, hash_columns(data_columns).alias("digest")
    )
    sign = when(col(_IS_STORED), 1).otherwise(-1)
    high_sum = F.sum(sign * col("digest.high").cast("decimal(20)"))
    low_sum = F.sum(sign * col("digest.low").cast("decimal(20)"))
    totals = digests.groupBy(SEASON_COLUMN).agg(
        count_if(_IS_STORED).alias("n_stored"),
        count_if(~col(_IS_STORED)).alias("n_offered"),
        ((high_sum == 0) & (low_sum == 0)).alias("cancels"),
    )
    action = (
        when(col("n_stored") == 0, "added")
        .when(col("n_offered") == 0, "kept")
        .when(col("cancels") & (col("n_stored") == col("n_offered")), "unchanged")
        .otherwise("replaced")
    )
    season_results = totals.select(
        SEASON_COLUMN, "n_stored", "n_offered", action
    ).collect()
    return sorted(SeasonSync(*row) for row in season_results)
