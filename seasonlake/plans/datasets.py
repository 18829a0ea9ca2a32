"""Dataset definitions."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from seasonlake.conventions import SEASON_COLUMN
from seasonlake.operators.batches import downcast_doubles
from seasonlake.operators.schema import evolve_schema
from seasonlake.sources.base import Batch, Source, column_names
from seasonlake.sources.variants import Variant


class Mode(StrEnum):
    """The load mode of a dataset."""

    SNAPSHOT = "snapshot"
    """Read the full dataset, regardless of the run's seasons, and overwrite its table."""

    PERIODIC = "periodic"
    """Append each of the run's seasons to the dataset's table."""


@dataclass(frozen=True)
class Dataset:
    """A dataset's source, target table and load options.

    A dataset can be used as a source: it returns its source's rows with its options applied.
    """

    key: str
    table: str
    mode: Mode
    source: Source
    variant: Variant = Variant()
    downcast: bool = False
    """Whether to store doubles as 32-bit floats."""

    read_ahead: bool = False
    """Whether it can be prefetched because it does not depend on earlier datasets' tables."""

    def __post_init__(self):
        object.__setattr__(self, "mode", Mode(self.mode))

    def read(self) -> DataFrame:
        return self._with_options(self.source.read())

    def batches(
        self,
        seasons: Iterable[int] | None = None,
        table_schema: StructType | None = None,
    ) -> list[Batch]:
        """Return the source batches with rows matching the variant, counting only those rows."""
        batches = self.source.batches(seasons, table_schema)
        if not batches or self.variant == Variant():
            return batches
        # Read every column as a string so that schema drift between seasons cannot break the count.
        string_schema = StructType(
            [StructField(n, StringType()) for n in column_names(batches)]
        )
        df = self.source.read_batches(
            batches, evolve_schema(StructType(), string_schema)
        )
        counts = dict(
            self.variant.select(df)
            .groupBy(col(SEASON_COLUMN).cast("int"))
            .count()
            .collect()
        )
        return [
            Batch(b.season, b.schema, counts[b.season])
            for b in batches
            if b.season in counts
        ]

    def read_batches(
        self, batches: Sequence[Batch], table_schema: StructType
    ) -> DataFrame:
        return self._with_options(self.source.read_batches(batches, table_schema))

    def _with_options(self, df: DataFrame) -> DataFrame:
        variant_df = self.variant.select(df)
        return downcast_doubles(variant_df) if self.downcast else variant_df
