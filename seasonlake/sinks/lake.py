"""A data lake of external Parquet tables registered in the Spark catalog.

::

    <root>/<namespace>/<table>/definition-000001.json
    <root>/<namespace>/<table>/data-<id>/_write=<id>/_date_loaded=<time>/season=<season>/*.parquet

Data is first written to a temporary folder. Once the write completes, the table schema is evolved
and the data is committed with a single folder rename. Each season therefore becomes visible
atomically, and finding the latest load or rolling back a run requires no scan. Backfills and
streams use the same layout, so they can share a table.

The definition file duplicates the catalog metadata. It lets a session without a persistent
catalog restore the table, including its evolved schema, from the root path alone.
"""

from __future__ import annotations

import dataclasses
import re
import zlib
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from seasonlake.conventions import (
    DEFAULT_NAMESPACE,
    SEASON_COLUMN,
    STAGING_SUFFIX,
    LOAD_TIMESTAMP_COLUMN,
    WRITE_ID_COLUMN,
)
from seasonlake.folders import Folder
from seasonlake.functions.names import quote_identifier
from seasonlake.operators.batches import cast_to_schema
from seasonlake.operators.schema import evolve_schema, new_columns
from seasonlake.session import create_isolated_session, scratch_folder
from seasonlake.sinks import writes
from seasonlake.sinks.base import Load
from seasonlake.sinks.catalog import CatalogEntry, TableDefinition, is_data_folder
from seasonlake.sinks.writes import PendingWrite, new_id

LOAD_PARTITION_COLUMNS = (WRITE_ID_COLUMN, LOAD_TIMESTAMP_COLUMN, SEASON_COLUMN)
"""The partition columns of a periodic table."""

WRITE_PARTITION_COLUMNS = (WRITE_ID_COLUMN,)
"""The partition columns of a table partitioned only by write ID."""

_PARTITION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Auto-updating size statistics would list every file in the table on each append.
    "spark.sql.statistics.size.autoUpdate.enabled": "false",
}


@dataclass(frozen=True)
class Lake:
    """A collection of tables stored under ``root``.

    Tables are queried as ``<catalog_prefix><namespace>.<table>``. The prefix lets several lakes,
    such as ``dev_`` and ``prod_``, share one catalog. A namespace that is not a valid catalog
    identifier, such as ``nfl-2024``, is sanitized; see each table's ``catalog_name``.
    """

    spark: SparkSession
    root: str
    catalog_prefix: str = ""
    own_partitions: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )
    """Partition folders written by this instance, which are the only ones it ever deletes."""

    def table(self, name: str, namespace: str = DEFAULT_NAMESPACE) -> LakeTable:
        return LakeTable(self, namespace, name)

    def tables(self, namespace: str = DEFAULT_NAMESPACE) -> list[LakeTable]:
        names = Folder(
            self.spark, f"{self.root}/{_sanitize_namespace(namespace)}"
        ).names()
        candidates = (
            self.table(name, namespace) for name in names if _is_safe_identifier(name)
        )
        return [table for table in candidates if table.exists()]

    @cached_property
    def partition_session(self) -> SparkSession:
        """The session used for partition DDL, isolated from the caller's settings."""
        return create_isolated_session(self.spark, _PARTITION_SETTINGS)


def open_isolated_lake(spark: SparkSession, root: str | None = None) -> Lake:
    """Open a lake with a unique catalog prefix, at ``root`` or in a new scratch folder."""
    return Lake(spark, root or scratch_folder(spark, "lake"), f"p{new_id()}_")


class LakeTable:
    """A table in a :class:`Lake`. Implements :class:`~seasonlake.sinks.base.Table`.

    Written files are committed to the table or its staging table only after ``pre_commit`` returns.
    """

    seasons_per_commit = None

    def __init__(
        self,
        lake: Lake,
        namespace: str,
        name: str,
        pre_commit: Callable[[], None] = lambda: None,
    ):
        if not _is_safe_identifier(name):
            raise ValueError(
                f"{name!r} is not made of lower-case letters, digits and '_'"
            )
        self.lake = lake
        self.namespace = namespace
        self.name = name
        self._spark = lake.spark
        safe_namespace = _sanitize_namespace(namespace)
        self._folder = Folder(lake.spark, f"{lake.root}/{safe_namespace}/{name}")
        self.location = self._folder.uri
        self._entry = CatalogEntry(
            lake.spark,
            lake.partition_session,
            lake.catalog_prefix + safe_namespace,
            name,
            self.location,
        )
        self.catalog_name = self._entry.name
        self._registered: TableDefinition | None = None
        self._wait = pre_commit

    def exists(self) -> bool:
        return self._find() is not None

    def schema(self) -> StructType:
        definition = self._find()
        return definition.schema if definition else StructType()

    def partition_columns(self) -> tuple[str, ...]:
        """Return the partition columns, excluding the write ID."""
        return tuple(
            name for name in self._definition().partition_by if name != WRITE_ID_COLUMN
        )

    def read(self) -> DataFrame:
        ordered_columns = map(quote_identifier, self._definition().schema.names)
        return self._spark.table(self.catalog_name).selectExpr(*ordered_columns)

    def loads(self) -> list[Load]:
        if not self.exists():
            return []
        self._require_layout(LOAD_PARTITION_COLUMNS)
        loads = set(map(_parse_load_path, self._entry.partitions()))
        return sorted(
            loads, key=lambda load: (load.run_time, load.season is None, load.season)
        )

    def merged_runs(self) -> set[datetime]:
        """Return the timestamps of runs that compaction has merged with other runs."""
        definition = self._find()
        return set(
            map(datetime.fromisoformat, definition.merged_runs if definition else ())
        )

    def recover(self) -> None:
        if definition := self._find():
            tombstoned = writes.list_tombstoned_partitions(self._data(definition))
            self._entry.switch_partitions(
                definition, self._live_partitions(definition), tombstoned
            )

    def staging(self) -> LakeTable:
        return LakeTable(
            self.lake, self.namespace + STAGING_SUFFIX, self.name, self._wait
        )

    def superseded_folders(self) -> list[str]:
        """List the unreferenced folders left by overwrites and failed writes.

        They are retained so that running queries can finish. A retention job may delete them while
        the table has no active writer.
        """
        definition = self._definition()
        data_folder = self._data(definition)
        names = set(self._folder.names()) - {definition.data_folder}
        unused = [
            name for name in names if is_data_folder(name.replace("draft-", "data-"))
        ]
        written = writes.list_written_partitions(data_folder, definition.partition_by)
        tombstoned = writes.list_tombstoned_partitions(data_folder).intersection(
            written
        )
        unused += [f"{definition.data_folder}/{path}" for path in tombstoned]
        return sorted(f"{self.location}/{path}" for path in unused)

    def create(self, schema: StructType, partition_by: Sequence[str] = ()) -> None:
        """Create an empty table."""
        if self.exists():
            raise ValueError(f"{self.catalog_name} exists already")
        data_folder = f"data-{new_id()}"
        self._folder.child(data_folder).make()
        self._define(data_folder, schema, partition_by)

    def replace(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        merged_runs: Iterable[datetime] = (),
    ) -> None:
        """Overwrite the table by writing ``df`` to a new folder and then switching to it.

        The old folder is left untouched, so ``df`` may read from this table. A snapshot table
        whose schema is unchanged stays available in the catalog throughout.
        """
        df = cast_to_schema(df, StructType())
        data_folder = f"data-{new_id()}"
        write_suffix = (
            f"/{WRITE_ID_COLUMN}={new_id()}" if WRITE_ID_COLUMN in partition_by else ""
        )
        writes.write_parquet(
            df, f"{self.location}/{data_folder}{write_suffix}", partition_by
        )
        self._wait()
        self._define(data_folder, df.schema, partition_by, merged_runs)

    def rewrite(self, df: DataFrame, merged_runs: Iterable[datetime] = ()) -> None:
        """Call :meth:`replace`, preserving the partitioning and adding to the merged runs."""
        self.replace(
            df, self._definition().partition_by, self.merged_runs().union(merged_runs)
        )

    def widen(self, batch_schema: StructType) -> list[StructField]:
        """Add and return the new columns in ``batch_schema``. No data is rewritten."""
        current = self._definition()
        new_fields = new_columns(current.schema, batch_schema)
        if not new_fields:
            return []
        if set(self._spark.table(self.catalog_name).columns) - {
            WRITE_ID_COLUMN,
            *current.schema.names,
        }:
            # An interrupted schema evolution updated the catalog but did not save the definition.
            self._entry.rebuild(current, self._live_partitions(current))
        evolved_schema = StructType([*current.schema, *new_fields])
        definition = dataclasses.replace(
            current, number=current.number + 1, schema=evolved_schema
        )
        # Update the catalog first, or a reader would treat the entry as stale and rebuild it.
        self._entry.add_columns(definition, new_fields)
        self._folder.add_file(definition.file_name, definition.to_json().encode())
        self._registered = definition
        return new_fields

    def prepare(self, df: DataFrame, partition_by: Sequence[str]) -> PendingWrite:
        """Cast ``df`` to the table's types and write it out without modifying the table."""
        if self.exists():
            self._require_layout(partition_by)
        df = cast_to_schema(df, self.schema())
        name = f"draft-{new_id()}"
        writes.write_parquet(df, f"{self.location}/{name}", partition_by)
        return PendingWrite(name, df.schema, tuple(partition_by))

    def publish(
        self,
        pending: PendingWrite,
        replaced_paths: Sequence[str] = (),
        write: str | None = None,
    ) -> None:
        """Create or evolve the table, then commit ``pending`` and tombstone ``replaced_paths``.

        Only the new partitions are registered, so the cost does not grow with table history.
        """
        self._wait()
        if self.exists():
            self.widen(pending.schema)
        else:
            self.create(pending.schema, pending.partition_by)
        definition, pending_folder, added_paths = (
            self._definition(),
            self._folder.child(pending.name),
            [],
        )
        if pending.partition_by:
            data_folder = self._data(definition)
            write = write or new_id()
            writes.write_tombstones(pending_folder, replaced_paths)
            self._folder.rename(
                pending.name, f"{definition.data_folder}/{WRITE_ID_COLUMN}={write}"
            )
            added_paths = writes.list_written_partitions(
                data_folder, pending.partition_by, write
            )
            self.lake.own_partitions.update(
                f"{data_folder.uri}/{path}" for path in added_paths
            )
        else:
            for file in pending_folder.matching("*.parquet"):
                self._folder.rename(
                    f"{pending.name}/{file}", f"{definition.data_folder}/{file}"
                )
        self._entry.switch_partitions(definition, added_paths, replaced_paths)

    def append(self, df: DataFrame) -> None:
        definition = self._find()
        self.publish(self.prepare(df, definition.partition_by if definition else ()))

    def add_load(
        self, df: DataFrame, in_place_of: Callable[[Load], bool] | None = None
    ) -> None:
        """Append ``df``, replacing any loads that match ``in_place_of`` in the same commit."""
        pending = self.prepare(df, LOAD_PARTITION_COLUMNS)
        self.publish(pending, self._partitions_of(in_place_of) if in_place_of else ())

    def append_staged(self) -> None:
        self.add_load(self.staging().read())

    def put_partitions(self, df: DataFrame, partition_by: Sequence[str]) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        Old files are retained, so ``df`` may read from them and an interruption loses no data.
        """
        if not partition_by:
            raise ValueError("name at least one partition column")
        pending = self.prepare(df, (WRITE_ID_COLUMN, *partition_by))
        incoming = set(
            writes.list_written_partitions(
                self._folder.child(pending.name), partition_by
            )
        )
        existing = self._live_partitions(self._find())
        self.publish(
            pending, [path for path in existing if path.partition("/")[2] in incoming]
        )

    def put_delivery(
        self,
        df: DataFrame,
        batch_id: int,
        partition_by: Sequence[str] = LOAD_PARTITION_COLUMNS,
    ) -> None:
        """Write a streaming micro-batch idempotently, skipping it if already committed."""
        write_id = f"delivery-{batch_id:d}"
        if self._folder.matching(f"data-*/{WRITE_ID_COLUMN}={write_id}"):
            # A stateful stream commits its state only if the micro-batch is evaluated.
            df.write.format("noop").mode("append").save()
            self.recover()
        else:
            self.publish(self.prepare(df, partition_by), write=write_id)

    def remove_load(self, run_time: datetime, season: int | None = None) -> None:
        """Remove the rows written by one run, optionally limited to ``season``.

        Files written by this :class:`Lake` instance are deleted. Files from an earlier process are
        only tombstoned, and are listed by :meth:`superseded_folders`.
        """
        definition = self._definition()
        empty_write_name = f"draft-{new_id()}"
        self._require_layout(LOAD_PARTITION_COLUMNS)
        paths = self._partitions_of(
            lambda load: load[0] == run_time and season in (None, load[1])
        )
        if paths:
            self.publish(
                PendingWrite(empty_write_name, StructType(), LOAD_PARTITION_COLUMNS),
                paths,
            )
        folders = (f"{self.location}/{definition.data_folder}/{path}" for path in paths)
        for owned_folder in self.lake.own_partitions.intersection(folders):
            Folder(self._spark, owned_folder).delete()

    def _partitions_of(self, predicate: Callable[[Load], bool]) -> list[str]:
        return [
            path
            for path in self._live_partitions(self._find())
            if predicate(_parse_load_path(path))
        ]

    def _live_partitions(self, definition: TableDefinition | None) -> list[str]:
        if definition is None or not definition.partition_by:
            return []
        data_folder = self._data(definition)
        written = writes.list_written_partitions(data_folder, definition.partition_by)
        return sorted(set(written) - writes.list_tombstoned_partitions(data_folder))

    def _require_layout(self, partition_by: Sequence[str]) -> None:
        if (layout := self._definition().partition_by) != tuple(partition_by):
            raise ValueError(
                f"{self.catalog_name} is partitioned by {layout}, "
                f"but this operation needs {tuple(partition_by)}"
            )

    def _data(self, definition: TableDefinition) -> Folder:
        return self._folder.child(definition.data_folder)

    def _definition(self) -> TableDefinition:
        definition = self._find()
        if definition is None:
            raise LookupError(f"there is no table at {self.location}")
        return definition

    def _find(self) -> TableDefinition | None:
        """Return the latest definition, if any, and update the catalog entry if it is stale."""
        file_names = [
            name for name in self._folder.names() if name.startswith("definition-")
        ]
        if not file_names:
            return None
        if self._registered is None or self._registered.file_name != file_names[-1]:
            definition = TableDefinition.from_json(
                self._folder.read_text(file_names[-1])
            )
            if self._entry.number() < definition.number:
                self._register(definition)
            self._registered = definition
        return self._registered

    def _define(
        self,
        data_folder: str,
        schema: StructType,
        partition_by: Sequence[str],
        merged_runs: Iterable[datetime] = (),
    ) -> None:
        if partition_by and partition_by[0] != WRITE_ID_COLUMN:
            raise ValueError(f"the first partition column must be {WRITE_ID_COLUMN}")
        previous = self._find()
        version = (previous.number if previous else self._entry.number()) + 1
        table_schema = evolve_schema(StructType(), schema)
        merged_times = tuple(sorted(run_time.isoformat() for run_time in merged_runs))
        definition = TableDefinition(
            version, data_folder, table_schema, tuple(partition_by), merged_times
        )
        self._folder.add_file(definition.file_name, definition.to_json().encode())
        self._register(definition)
        self._registered = definition

    def _register(self, definition: TableDefinition) -> None:
        if not self._entry.repoint(definition):
            self._entry.rebuild(definition, self._live_partitions(definition))


def _parse_load_path(path: str) -> Load:
    values = writes.parse_partition_values(path)
    season = None if values[SEASON_COLUMN] is None else int(values[SEASON_COLUMN])
    return Load(
        datetime.fromisoformat(values[LOAD_TIMESTAMP_COLUMN]).replace(tzinfo=UTC),
        season,
    )


def _is_safe_identifier(name: str) -> bool:
    return re.fullmatch(r"[a-z][a-z0-9_]*", name) is not None


def _sanitize_namespace(namespace: str) -> str:
    """Convert ``namespace`` to a name that is valid in the catalog and on any file system."""
    if _is_safe_identifier(namespace):
        return namespace
    return f"{re.sub('[^a-z0-9]', '_', namespace.lower())}_{zlib.crc32(namespace.encode()):08x}"
