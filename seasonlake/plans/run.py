"""Run orchestration: load the selected datasets in order with a shared load timestamp."""

import logging
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Sequence
from concurrent.futures import CancelledError, Future, ThreadPoolExecutor
from datetime import UTC, datetime
from threading import Event

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from seasonlake.conventions import (
    DEFAULT_NAMESPACE,
    DEFAULT_SEASONS,
    LOAD_TIMESTAMP_COLUMN,
)
from seasonlake.errors import RunStopped
from seasonlake.operators.loads import backfill, replace_snapshot
from seasonlake.operators.reports import summarize_tables
from seasonlake.plans.datasets import Dataset, Mode
from seasonlake.session import create_metadata_df
from seasonlake.sinks.base import Table, Target
from seasonlake.sinks.lake import Lake, LakeTable
from seasonlake.sinks.writes import concurrent_file_writers

logger = logging.getLogger(__name__)

ALL = "all"

MAX_CONCURRENT_DATASETS = 6
"""Maximum number of concurrent dataset loads. A single load often leaves most cores idle."""

Keys = str | Collection[str]


def run_loader(
    target: Target,
    datasets: Iterable[Dataset],
    *,
    seasons: Collection[int] = DEFAULT_SEASONS,
    namespace: str = DEFAULT_NAMESPACE,
    pick: Keys = ALL,
    exclude: Keys = (),
    run_time: datetime | None = None,
    resume_from: datetime | None = None,
    seasons_per_commit: int | None = None,
    stage_first_load: bool = False,
) -> datetime:
    """Load the selected ``datasets`` into ``target`` and return the load timestamp.

    Snapshots are overwritten. ``seasons`` are appended to periodic tables, even if already
    present. Updating an existing table leaves the last season loaded in the staging table.
    With ``stage_first_load``, so does a multi-season load into a new table.

    The first error aborts the run with :class:`RunStopped`; committed data is not rolled back. To
    resume, pass the failed run's timestamp as ``resume_from``: snapshots and seasons loaded at or
    after that timestamp are skipped.

    If the target is a lake and all datasets enable ``read_ahead``, their data files are written
    concurrently. Tables are still committed in order, and none is committed after an error.
    """
    run_time = run_time or datetime.now(UTC)
    if any(
        timestamp and timestamp.utcoffset() is None
        for timestamp in (run_time, resume_from)
    ):
        raise ValueError("the time of a run needs a time zone")
    logger.info("starting the run of %s", run_time.isoformat())

    def load(dataset: Dataset, table: Table) -> None:
        logger.info("loading %s into %s.%s", dataset.key, namespace, dataset.table)
        try:
            if dataset.mode is Mode.PERIODIC:
                stage_last = stage_first_load or table.exists()
                options = {"stage_last": stage_last, "resume_from": resume_from}
                backfill(
                    dataset, table, seasons, run_time, seasons_per_commit, **options
                )
            elif not _refreshed_since(table, resume_from):
                replace_snapshot(dataset.read(), table, run_time)
        except Exception as error:
            raise RunStopped(dataset.key, resume_from or run_time) from error

    selected = select_datasets(datasets, pick, exclude)
    if (
        isinstance(target, Lake)
        and len(selected) > 1
        and all(d.read_ahead for d in selected)
    ):
        _load_concurrently(target, namespace, selected, load)
    else:
        for dataset in selected:
            load(dataset, target.table(dataset.table, namespace))
    return run_time


def select_datasets(
    datasets: Iterable[Dataset], pick: Keys = ALL, exclude: Keys = ()
) -> list[Dataset]:
    """Return the datasets in ``pick`` but not in ``exclude``, preserving their original order.

    Keys must match exactly. Unknown keys raise ``ValueError``, since a typo would otherwise look
    like a successful run.
    """
    datasets = list(datasets)
    for names in ([d.key for d in datasets], [d.table for d in datasets]):
        if duplicates := sorted(name for name, n in Counter(names).items() if n > 1):
            raise ValueError(f"several datasets share a key or a table: {duplicates}")
    known_keys = {dataset.key for dataset in datasets}
    included = known_keys if pick == ALL else _as_set(pick)
    excluded = _as_set(exclude)
    if unknown_keys := (included | excluded) - known_keys:
        raise ValueError(
            f"unknown datasets {sorted(unknown_keys)}; the keys are {sorted(known_keys)}"
        )
    return [dataset for dataset in datasets if dataset.key in included - excluded]


def report_datasets(
    target: Target, datasets: Iterable[Dataset], namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Return the row count, season range and load timestamp of each dataset's target table."""
    datasets = list(datasets)
    datasets_df = create_metadata_df(
        target.spark,
        [(dataset.key, dataset.table, dataset.mode.value) for dataset in datasets],
        "dataset string, table_name string, mode string",
    )
    summary_df = summarize_tables(
        target.spark, [target.table(d.table, namespace) for d in datasets]
    )
    return datasets_df.join(summary_df, "table_name").select(
        *datasets_df.columns,
        "n_rows",
        "first_season",
        "last_season",
        LOAD_TIMESTAMP_COLUMN,
    )


def _load_concurrently(
    lake: Lake,
    namespace: str,
    datasets: Sequence[Dataset],
    load: Callable[[Dataset, Table], None],
) -> None:
    """Load datasets concurrently, blocking each table's commits until the previous load is done."""
    stop_event = Event()

    def load_in_order(previous_future: Future | None, dataset: Dataset) -> None:
        def wait_for_previous() -> None:
            if (previous_future and previous_future.exception()) or stop_event.is_set():
                raise CancelledError

        if previous_future and previous_future.done():
            wait_for_previous()
        load(dataset, LakeTable(lake, namespace, dataset.table, wait_for_previous))
        # A load that wrote nothing has not waited yet. Wait so the next one cannot commit early.
        wait_for_previous()

    with concurrent_file_writers(lake.spark):
        pool = ThreadPoolExecutor(MAX_CONCURRENT_DATASETS)
        futures = []
        try:
            for dataset in datasets:
                load_in_job_group = inheritable_thread_target(lake.spark)(load_in_order)
                futures.append(
                    pool.submit(
                        load_in_job_group, futures[-1] if futures else None, dataset
                    )
                )
            for future in futures:
                future.result()
        finally:
            stop_event.set()
            pool.shutdown(cancel_futures=True)


def _as_set(keys: Keys) -> set[str]:
    return {keys} if isinstance(keys, str) else set(keys)


def _refreshed_since(table: Table, timestamp: datetime | None) -> bool:
    if timestamp is None or not table.exists():
        return False
    return not table.read().filter(col(LOAD_TIMESTAMP_COLUMN) >= timestamp).isEmpty()
