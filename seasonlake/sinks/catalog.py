"""Lake table definitions and the Spark catalog entries that mirror them."""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from seasonlake.functions.names import quote_identifier, string_literal
from seasonlake.sinks.writes import new_id, parse_partition_values

PARTITIONS_PER_STATEMENT = 500

_HOME = "seasonlake.home"
_NUMBER = "seasonlake.definition"
_LAYOUT = "seasonlake.layout"


@dataclass(frozen=True)
class TableDefinition:
    """Versioned table metadata. Each change increments ``number`` and is saved next to the data."""

    number: int
    data_folder: str
    schema: StructType
    partition_by: tuple[str, ...]
    merged_runs: tuple[str, ...] = ()
    """Timestamps of runs merged by compaction, whose rows can no longer be distinguished."""

    @property
    def file_name(self) -> str:
        return f"definition-{self.number:06d}.json"

    def to_json(self) -> str:
        return json.dumps({**vars(self), "schema": self.schema.jsonValue()}, indent=1)

    @classmethod
    def from_json(cls, text: str) -> TableDefinition:
        metadata = json.loads(text)
        if not is_data_folder(metadata["data_folder"]):
            raise ValueError(
                f"{metadata['data_folder']!r} is not a data folder of this lake"
            )
        schema = StructType.fromJson(metadata["schema"])
        tuple_fields = (
            tuple(metadata.get(name, ())) for name in ("partition_by", "merged_runs")
        )
        return cls(metadata["number"], metadata["data_folder"], schema, *tuple_fields)


def is_data_folder(name: str) -> bool:
    """Return whether ``name`` matches the data folder pattern ``data-<id>``."""
    return re.fullmatch(r"data-[0-9a-f]{12}", name) is not None


class CatalogEntry:
    """The external table ``namespace.name`` for the lake table at ``location``.

    All statements are metadata-only. Partition DDL runs in ``utc_session``.
    """

    def __init__(
        self,
        spark: SparkSession,
        utc_session: SparkSession,
        namespace: str,
        name: str,
        location: str,
    ):
        self._spark = spark
        self._in_utc = utc_session
        self._location = location
        self._namespace = quote_identifier(namespace)
        self._own_name = name
        self.name = f"{self._namespace}.{quote_identifier(name)}"

    def number(self) -> int:
        """Return the registered definition version, or 0 if there is no entry.

        Raises ``ValueError`` if the name belongs to a table outside this lake.
        """
        return int(self._current_properties().get(_NUMBER, 0))

    def repoint(self, definition: TableDefinition) -> bool:
        """Atomically set the table location to the data folder of ``definition``.

        Returns ``False`` and does nothing if the table is partitioned or its layout has changed.
        """
        same_layout = self._current_properties().get(_LAYOUT) == _layout_digest(
            definition
        )
        if definition.partition_by or not same_layout:
            return False
        self._alter(f"SET LOCATION {self._path(definition)}")
        self._alter(f"SET {self._properties(definition)}")
        return True

    def rebuild(self, definition: TableDefinition, partitions: Iterable[str]) -> None:
        """Recreate the entry via a temporary name so readers never see it partially registered."""
        sql = self._spark.sql
        temp_table = (
            f"{self._namespace}.{quote_identifier(f'{self._own_name}_{new_id()}')}"
        )
        namespace_path = string_literal(self._location.rpartition("/")[0])
        path_only_columns = [
            n for n in definition.partition_by if n not in definition.schema.names
        ]
        columns = [
            *definition.schema,
            *(StructField(n, StringType()) for n in path_only_columns),
        ]
        partition_sql = ", ".join(map(quote_identifier, definition.partition_by))
        sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self._namespace} LOCATION {namespace_path}"
        )
        sql(
            f"CREATE TABLE {temp_table} ({_columns_ddl(columns)}) USING parquet "
            f"OPTIONS (timeZone 'UTC') {f'PARTITIONED BY ({partition_sql})' if partition_sql else ''} "
            f"LOCATION {self._path(definition)} {self._properties(definition)}"
        )
        self._add_partitions(temp_table, definition, partitions)
        sql(f"DROP TABLE IF EXISTS {self.name}")
        sql(f"ALTER TABLE {temp_table} RENAME TO {self.name}")

    def add_columns(
        self, definition: TableDefinition, new_fields: Sequence[StructField]
    ) -> None:
        """Add ``new_fields`` and update the table properties to match ``definition``."""
        self._alter(f"ADD COLUMNS ({_columns_ddl(new_fields)})")
        self._alter(f"SET {self._properties(definition)}")

    def switch_partitions(
        self, definition: TableDefinition, added: Iterable[str], dropped: Iterable[str]
    ) -> None:
        """Register the ``added`` partition paths before unregistering the ``dropped`` ones."""
        self._add_partitions(self.name, definition, added)
        self._alter_partitions(
            self.name, "DROP IF EXISTS", ", ", [*map(_partition_spec, dropped)]
        )
        self._spark.catalog.refreshTable(self.name)

    def partitions(self) -> list[str]:
        """List the partition paths registered in the catalog."""
        return [
            path
            for (path,) in self._spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        ]

    def _add_partitions(
        self, table: str, definition: TableDefinition, paths: Iterable[str]
    ) -> None:
        clauses = [
            f"{_partition_spec(path)} LOCATION {self._path(definition, path)}"
            for path in paths
        ]
        self._alter_partitions(table, "ADD IF NOT EXISTS", " ", clauses)

    def _alter_partitions(
        self, table: str, action: str, separator: str, clauses: list[str]
    ) -> None:
        for start in range(0, len(clauses), PARTITIONS_PER_STATEMENT):
            batch_sql = separator.join(
                clauses[start : start + PARTITIONS_PER_STATEMENT]
            )
            self._in_utc.sql(f"ALTER TABLE {table} {action} {batch_sql}")

    def _alter(self, clause: str) -> None:
        self._spark.sql(f"ALTER TABLE {self.name} {clause}")

    def _path(self, definition: TableDefinition, *subpaths: str) -> str:
        return string_literal(
            "/".join([self._location, definition.data_folder, *subpaths])
        )

    def _current_properties(self) -> dict[str, str]:
        if not self._spark.catalog.tableExists(self.name):
            return {}
        properties = dict(self._spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())
        if properties.get(_HOME) != _digest(self._location):
            raise ValueError(f"{self.name} is taken by a table outside this lake")
        return properties

    def _properties(self, definition: TableDefinition) -> str:
        values = {
            _HOME: _digest(self._location),
            _NUMBER: definition.number,
            _LAYOUT: _layout_digest(definition),
        }
        return (
            "TBLPROPERTIES ("
            + ", ".join(f"'{k}' = '{v}'" for k, v in values.items())
            + ")"
        )


def _partition_spec(path: str) -> str:
    terms = [
        f"{quote_identifier(name)} = {'NULL' if value is None else string_literal(value)}"
        for name, value in parse_partition_values(path).items()
    ]
    return f"PARTITION ({', '.join(terms)})"


def _layout_digest(definition: TableDefinition) -> str:
    return _digest(repr((definition.schema.json(), definition.partition_by)))


def _digest(text: str) -> str:
    # Store digests because Spark redacts table properties containing words like "url" or "token".
    return hashlib.sha256(text.encode()).hexdigest()


def _columns_ddl(fields: Sequence[StructField]) -> str:
    return StructType(list(fields)).toDDL()
