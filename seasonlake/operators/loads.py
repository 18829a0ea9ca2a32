"""The two dataset load modes: full refresh, and incremental append by season."""

import logging
from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from seasonlake.conventions import SEASON_COLUMN
from seasonlake.errors import IncompatibleBatch, WriteFailed
from seasonlake.operators.batches import (
    nans_to_nulls,
    add_load_timestamp,
    normalize_column_names,
)
from seasonlake.operators.schema import evolve_schema, without_load_timestamp
from seasonlake.sinks.base import Table
from seasonlake.sources.base import Batch, Source, read_batch, read_season

logger = logging.getLogger(__name__)

ROWS_PER_FILE_RANGE = range(50_000, 8_000_000)
"""Row counts large enough to justify a separate file, but small enough for a single task."""


def replace_snapshot(df: DataFrame, table: Table, run_time: datetime) -> None:
    """Overwrite ``table`` with ``df`` plus a load timestamp. On failure the table is unchanged."""
    table.replace(
        nans_to_nulls(
            add_load_timestamp(normalize_column_names(df, StructType()), run_time)
        )
    )


def stage_season(
    source: Source, table: Table, season: int, run_time: datetime
) -> Table:
    """Overwrite the staging table of ``table`` with one season and return it for inspection."""
    staging = table.staging()
    replace_snapshot(read_season(source, season, table.schema()), staging, run_time)
    return staging


def append_season(
    source: Source, table: Table, season: int, run_time: datetime
) -> None:
    """Append one season via the staging table, where it remains for later inspection.

    A table's first season skips staging because there is nothing to compare it with.
    """
    if not table.exists():
        backfill(source, table, [season], run_time)
    elif not stage_season(source, table, season, run_time).read().isEmpty():
        table.append_staged()


def backfill(
    source: Source,
    table: Table,
    seasons: Iterable[int],
    run_time: datetime,
    seasons_per_commit: int | None = None,
    stage_last: bool = False,
    resume_from: datetime | None = None,
) -> list[Batch]:
    """Append ``seasons`` to ``table``, creating or evolving it as needed, and return their batches.

    Equivalent to appending the seasons one at a time in ascending order: the table has every
    column seen, each with its first type. If a season is rejected or fails to write, the table
    keeps exactly the rows and columns of the preceding seasons. If schema discovery fails for
    the source, nothing is written.

    Not idempotent: a season already in the table is appended again, even with the same
    ``run_time``. To retry a backfill, pass its run time as ``resume_from`` to skip the seasons
    loaded since then.

    Takes one pass to discover the seasons' schemas and one to write them. ``seasons_per_commit``
    splits the write to limit the work lost if the job is interrupted. With ``stage_last``, the
    last season, or the rejected one if there is one, is left in the staging table.
    """
    seasons = set(seasons)
    if resume_from:
        table.recover()
        seasons -= {
            load.season for load in table.loads() if load.run_time >= resume_from
        }
    # Staging needs the season's own schema. For a single season, one schema discovery pass
    # serves both validation and staging.
    stage_single_season = stage_last and len(seasons) == 1 and table.exists()
    batches = (
        source.batches(seasons, None if stage_single_season else table.schema())
        if seasons
        else []
    )
    accepted, rejected = validate_batches(table.schema(), batches)
    if rejected:
        accepted = [batch for batch in accepted if batch.season < min(rejected)]
    batch_to_stage = (
        accepted.pop() if stage_last and accepted and not rejected else None
    )
    append_batches(source, table, accepted, run_time, seasons_per_commit)
    if batch_to_stage and stage_single_season:
        replace_snapshot(
            read_batch(source, batch_to_stage, table.schema()),
            table.staging(),
            run_time,
        )
        table.append_staged()
    elif batch_to_stage:
        append_season(source, table, batch_to_stage.season, run_time)
    if rejected:
        if stage_last:
            stage_season(source, table, min(rejected), run_time)
        raise rejected[min(rejected)]
    return batches


def validate_batches(
    table_schema: StructType, batches: Sequence[Batch]
) -> tuple[list[Batch], dict[int, IncompatibleBatch]]:
    """Evolve ``table_schema`` batch by batch, and return compatible batches and errors by season."""
    accepted, rejected = [], {}
    for batch in batches:
        try:
            table_schema = evolve_schema(
                table_schema, without_load_timestamp(batch.schema)
            )
        except IncompatibleBatch as error:
            error.add_note(f"The batch is season {batch.season}.")
            rejected[batch.season] = error
        else:
            accepted.append(batch)
    return accepted, rejected


def append_batches(
    source: Source,
    table: Table,
    batches: Sequence[Batch],
    run_time: datetime,
    seasons_per_commit: int | None = None,
) -> None:
    """Append ``batches``, combining several into each write.

    If a task of a write fails, its batches are bisected and retried in order. This commits all
    seasons before the failing one and raises that season's error, without slowing successful runs.
    """

    def commit(chunk: Sequence[Batch]) -> None:
        try:
            table.add_load(
                prepare_rows_for_write(source, chunk, table.schema(), run_time)
            )
            return
        except WriteFailed as error:
            if len(chunk) == 1:
                raise
            first_season = chunk[0].season
            last_season = chunk[-1].season
            logger.warning(
                "%s: halving seasons %d to %d: %s",
                table.name,
                first_season,
                last_season,
                error,
            )
        midpoint = len(chunk) // 2
        commit(chunk[:midpoint])
        commit(chunk[midpoint:])

    chunk_size = seasons_per_commit or table.seasons_per_commit or max(len(batches), 1)
    for start in range(0, len(batches), chunk_size):
        commit(batches[start : start + chunk_size])


def prepare_rows_for_write(
    source: Source,
    batches: Sequence[Batch],
    table_schema: StructType,
    run_time: datetime,
) -> DataFrame:
    """Read ``batches``, cast them to ``table_schema`` and add the load timestamp.

    The rebalance coalesces a small season into one file and splits a large one across tasks. The
    shuffle is skipped when the input partitioning already produces well-sized files.
    """
    cast_df = source.read_batches(batches, without_load_timestamp(table_schema))
    df = nans_to_nulls(add_load_timestamp(cast_df, run_time))
    return df if _has_well_sized_files(batches) else df.hint("rebalance", SEASON_COLUMN)


def _has_well_sized_files(batches: Sequence[Batch]) -> bool:
    """Check that one file per read task and season gives acceptable file sizes.

    The average file must be large enough overall, and not too large in any season.
    """
    if not batches or not all(
        b.n_tasks and b.n_rows < b.n_tasks * ROWS_PER_FILE_RANGE.stop for b in batches
    ):
        return False
    return (
        sum(b.n_rows for b in batches) // sum(b.n_tasks for b in batches)
        in ROWS_PER_FILE_RANGE
    )
