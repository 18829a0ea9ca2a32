"""Sink interfaces used by the loader."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from seasonlake.conventions import DEFAULT_NAMESPACE


class Load(NamedTuple):
    """One season written to a periodic table by one run. Streamed rows may have no season."""

    run_time: datetime
    season: int | None


class Table(Protocol):
    """A handle to a table that may not exist yet. Concurrent writers are not supported."""

    name: str
    seasons_per_commit: int | None
    """Number of seasons a backfill should write per commit, or ``None`` for all of them."""

    def exists(self) -> bool:
        """Return whether the table exists."""

    def schema(self) -> StructType:
        """Return the table schema, or an empty schema if the table does not exist."""

    def read(self) -> DataFrame:
        """Read the table as a DataFrame."""

    def loads(self) -> list[Load]:
        """List the loads in this periodic table, oldest first."""

    def recover(self) -> None:
        """Publish data that an interrupted writer fully wrote but did not make visible."""

    def staging(self) -> Table:
        """Return the table of the same name in the staging namespace."""

    def replace(self, df: DataFrame) -> None:
        """Overwrite the data and schema with ``df``. On failure, the table is unchanged."""

    def append(self, df: DataFrame) -> None:
        """Append by column name, first creating the table or adding missing columns as needed."""

    def add_load(self, df: DataFrame) -> None:
        """Append complete seasons that carry a load timestamp, committing each atomically."""

    def append_staged(self) -> None:
        """Append the staged load without clearing the staging table."""


class Target(Protocol):
    """A lake or database that organizes tables into namespaces."""

    spark: SparkSession

    def table(self, name: str, namespace: str = DEFAULT_NAMESPACE) -> Table:
        """Return a handle to the table ``namespace.name``."""

    def tables(self, namespace: str = DEFAULT_NAMESPACE) -> Sequence[Table]:
        """List the existing tables in ``namespace``, sorted by name."""
