"""Source interface used by the loader."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NullType, StructType

from seasonlake.conventions import SEASON_COLUMN
from seasonlake.session import create_metadata_df


@dataclass(frozen=True)
class Batch:
    """Metadata for one season of a source, including that season's schema."""

    season: int
    schema: StructType
    n_rows: int
    n_tasks: int | None = field(default=None, compare=False)
    """Number of scan tasks that read the season's rows, if known."""


class Source(Protocol):
    """A dataset reader. Construction performs no I/O, so a skipped dataset costs nothing."""

    def read(self) -> DataFrame:
        """Read the entire dataset."""

    def batches(
        self,
        seasons: Iterable[int] | None = None,
        table_schema: StructType | None = None,
    ) -> list[Batch]:
        """Return a batch per non-empty season in ascending order, limited to ``seasons`` if given.

        A batch's schema may include a column with the same type as in ``table_schema``, even if
        the season does not have that column.
        """

    def read_batches(
        self, batches: Sequence[Batch], table_schema: StructType
    ) -> DataFrame:
        """Read ``batches`` into one DataFrame with the union of their columns.

        Each column takes its type from ``table_schema``, or else from the first batch that has it.
        """


def read_season(
    source: Source, season: int, table_schema: StructType | None = None
) -> DataFrame:
    """Read one season with its own schema. An empty season has only the season column.

    ``NullType`` columns take their type from ``table_schema``, defaulting to string.
    """
    batches = source.batches([season])
    if not batches:
        return create_metadata_df(SparkSession.active(), [], f"{SEASON_COLUMN} int")
    return read_batch(source, batches[0], table_schema)


def read_batch(
    source: Source, batch: Batch, table_schema: StructType | None = None
) -> DataFrame:
    """Read ``batch`` with its own schema, using ``table_schema`` only for ``NullType`` columns."""
    untyped_columns = {f.name for f in batch.schema if f.dataType == NullType()}
    return source.read_batches(
        [batch],
        StructType([f for f in table_schema or [] if f.name in untyped_columns]),
    )


def column_names(batches: Sequence[Batch]) -> list[str]:
    """Return the distinct column names across ``batches``, in order of first appearance."""
    return list(dict.fromkeys(name for batch in batches for name in batch.schema.names))
