"""Read and roll back the runs of a periodic table.

Each season of each run is a partition, so these operations only select partitions and never shuffle.
"""

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, unix_micros

from seasonlake.conventions import SEASON_COLUMN, LOAD_TIMESTAMP_COLUMN
from seasonlake.sinks.base import Load, Table
from seasonlake.sinks.lake import LakeTable


def read_loads(table: Table, loads: Iterable[Load]) -> DataFrame:
    """Read the rows of ``loads``. Partition pruning skips the files of all other loads."""
    epoch = datetime.fromtimestamp(0, UTC)
    microsecond = timedelta(microseconds=1)
    load_keys = [
        f"{(load.run_time - epoch) // microsecond}/{load.season}" for load in loads
    ]
    season = coalesce(col(SEASON_COLUMN).cast("string"), lit(str(None)))
    return table.read().filter(
        concat_ws("/", unix_micros(LOAD_TIMESTAMP_COLUMN), season).isin(load_keys)
    )


def read_latest_loads(table: Table) -> DataFrame:
    """Read only the most recent load of each season. Older loads are not deleted."""
    loads_oldest_first = table.loads()
    return read_loads(
        table, {load.season: load for load in loads_oldest_first}.values()
    )


def read_snapshot(table: Table) -> DataFrame:
    """Read a snapshot of the table that excludes any loads committed later.

    A report that scans the table several times during a backfill sees the same rows each time.
    """
    return read_loads(table, table.loads())


def roll_back(table: LakeTable, run_time: datetime) -> list[int]:
    """Delete the rows with load timestamp ``run_time`` and return the affected seasons.

    Raises ``ValueError`` if compaction has merged the run with others, since its rows then
    represent those runs too.
    """
    if run_time in table.merged_runs():
        raise ValueError(
            f"a compaction has merged the run of {run_time.isoformat()} with others"
        )
    table.recover()
    seasons = [load.season for load in table.loads() if load.run_time == run_time]
    if seasons:
        table.remove_load(run_time)
    return seasons
