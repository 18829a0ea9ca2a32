"""A source that holds all seasons in one table."""

import uuid
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property
from itertools import compress

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, expr, spark_partition_id
from pyspark.sql.types import StructType

from seasonlake.conventions import SEASON_COLUMN
from seasonlake.functions.names import quote_identifier
from seasonlake.operators.batches import (
    cast_to_schema,
    filter_seasons,
    normalize_column_names,
)
from seasonlake.session import truncate_lineage
from seasonlake.sources.base import Batch, Source, column_names


class TableSource:
    """Source backed by a DataFrame, or by a callable that creates one lazily.

    A column missing from a season's files is null for that entire season in the combined table,
    so it is omitted from the season's batch.
    """

    def __init__(self, df_or_factory: DataFrame | Callable[[], DataFrame]):
        self._given = df_or_factory

    @cached_property
    def _rows(self) -> DataFrame:
        df = self._given if isinstance(self._given, DataFrame) else self._given()
        return normalize_column_names(df, StructType())

    def read(self) -> DataFrame:
        return self._rows

    def batches(
        self,
        seasons: Iterable[int] | None = None,
        table_schema: StructType | None = None,
    ) -> list[Batch]:
        """Return one batch per season, scanning only columns that do not match ``table_schema``."""
        fields = self._rows.schema.fields
        existing_fields = {(field.name, field.dataType) for field in table_schema or []}
        presence_exprs = [
            (
                "true"
                if (f.name, f.dataType) in existing_fields
                else f"count({quote_identifier(f.name)}) > 0"
            )
            for f in fields
        ]
        partition_id_column = f"task_{uuid.uuid4().hex}"
        df = filter_seasons(self._rows, seasons).withColumn(
            partition_id_column, spark_partition_id()
        )
        stats_df = df.groupBy(SEASON_COLUMN).agg(
            count("*"),
            count_distinct(partition_id_column),
            expr(f"array({', '.join(presence_exprs)}) AS present"),
        )
        return [
            Batch(
                season,
                StructType(list(compress(fields, presence_mask))),
                n_rows,
                n_tasks,
            )
            for season, n_rows, n_tasks, presence_mask in sorted(stats_df.collect())
        ]

    def read_batches(
        self, batches: Sequence[Batch], table_schema: StructType
    ) -> DataFrame:
        df = filter_seasons(self._rows, [batch.season for batch in batches])
        return cast_to_schema(
            df.selectExpr(*map(quote_identifier, column_names(batches))), table_schema
        )


def partition_by_season(source: Source) -> TableSource:
    """Stage ``source`` in the shared directory, partitioned by season to allow partition pruning.

    Useful when an unpartitioned table is committed one season at a time, e.g. to a database.
    """
    return TableSource(lambda: truncate_lineage(source.read(), SEASON_COLUMN))
