"""Sources that read each season separately, with its own schema."""

import re
from collections.abc import Callable, Iterable, Sequence
from functools import cache, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit
from pyspark.sql.types import StringType, StructType

from seasonlake.conventions import SEASON_COLUMN
from seasonlake.folders import Folder
from seasonlake.functions.names import quote_identifier
from seasonlake.operators.batches import union_all, union_keeping_first_types
from seasonlake.operators.schema import evolve_schema
from seasonlake.sources.base import Batch
from seasonlake.sources.files import read_files
from seasonlake.sources.text_files import NULL_MARKER, TextFiles


class SeasonSource:
    """Source that calls ``fetch(season)`` for the seasons returned by ``list_seasons()``.

    Requesting an unavailable season raises an error, unless ``skip_missing`` is set, in which case
    it is treated as empty. Each season is fetched once and tagged with the season column.
    """

    def __init__(
        self,
        fetch: Callable[[int], DataFrame],
        list_seasons: Callable[[], Iterable[int]],
        skip_missing: bool = False,
    ):
        self._fetch = cache(
            lambda season: fetch(season).withColumn(SEASON_COLUMN, lit(season))
        )
        self._available = list_seasons
        self._skip_missing = skip_missing

    def read(self) -> DataFrame:
        return union_keeping_first_types(
            [self._fetch(s) for s in sorted(self._available())]
        )

    def batches(
        self,
        seasons: Iterable[int] | None = None,
        table_schema: StructType | None = None,
    ) -> list[Batch]:
        available = set(self._available())
        requested = available if seasons is None else set(seasons)
        if requested - available and not self._skip_missing:
            raise LookupError(
                f"the source lacks the seasons {sorted(requested - available)}"
            )
        return (
            self._describe(sorted(requested & available))
            if requested & available
            else []
        )

    def read_batches(
        self, batches: Sequence[Batch], table_schema: StructType
    ) -> DataFrame:
        return union_keeping_first_types(
            [self._fetch(batch.season) for batch in batches], table_schema
        )

    def _describe(self, seasons: list[int]) -> list[Batch]:
        seasons_df = union_all(
            self._fetch(season).select(SEASON_COLUMN) for season in seasons
        )
        return [
            Batch(season, self._fetch(season).schema, n_rows)
            for season, n_rows in sorted(
                seasons_df.groupBy(SEASON_COLUMN).count().collect()
            )
        ]


class _TextSeasonSource(SeasonSource):
    """Season source for raw CSV or JSON ``files``. Infers every season's schema in a single pass."""

    def __init__(self, files: TextFiles, *args):
        super().__init__(*args)
        self._files = files

    def read(self) -> DataFrame:
        return self.read_batches(self.batches(), StructType())

    def read_batches(
        self, batches: Sequence[Batch], table_schema: StructType
    ) -> DataFrame:
        """Read the batches, leaving columns stored as strings unparsed so ``1.50`` is preserved."""
        evolved_schema = reduce(
            evolve_schema, (batch.schema for batch in batches), table_schema
        )
        string_fields = {
            field.name: field
            for field in evolved_schema
            if field.dataType == StringType()
        }
        schemas = [
            StructType([string_fields.get(f.name, f) for f in batch.schema])
            for batch in batches
        ]
        typed_dfs = map(
            self._files.typed, (self._fetch(batch.season) for batch in batches), schemas
        )
        return union_keeping_first_types(list(typed_dfs), table_schema)

    def _describe(self, seasons: list[int]) -> list[Batch]:
        files = self._files
        season_dfs = [
            raw_df.select(
                SEASON_COLUMN, *map(quote_identifier, files.open_columns(raw_df))
            )
            for raw_df in map(self._fetch, seasons)
        ]
        union_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), season_dfs
        )
        names = union_df.columns[1:]
        stats_df = union_df.groupBy(SEASON_COLUMN).agg(
            count("*"), *(expr(files.types_found(n)) for n in names)
        )
        return [
            Batch(
                season,
                files.schema_of(self._fetch(season), dict(zip(names, type_masks))),
                n_rows,
            )
            for season, n_rows, *type_masks in sorted(stats_df.collect())
        ]


def season_folders(
    spark: SparkSession,
    root: str,
    file_format: str = "parquet",
    skip_missing: bool = False,
    column_types: str = "",
    null_marker: str | None = NULL_MARKER,
) -> SeasonSource:
    """Return a source for a dataset partitioned by season, as in ``<root>/season=1999/``.

    Each partition is read separately: reading all of ``root`` would drop columns added in later
    seasons, or fail on a type change. Partitions of unrequested seasons are never listed. The last
    two options are passed to :class:`~seasonlake.sources.text_files.TextFiles`.
    """

    def list_seasons() -> list[int]:
        folder = Folder(spark, root)
        if not folder.exists():
            raise FileNotFoundError(f"nothing has been landed at {folder.uri}")
        matches = (
            re.fullmatch(rf"{SEASON_COLUMN}=(\d+)", name) for name in folder.names()
        )
        return [int(match[1]) for match in matches if match]

    def make_fetcher(
        read: Callable[[SparkSession, str], DataFrame],
    ) -> Callable[[int], DataFrame]:
        return lambda season: read(spark, f"{root}/{SEASON_COLUMN}={season}")

    if file_format == "parquet":
        return SeasonSource(make_fetcher(read_files), list_seasons, skip_missing)
    files = TextFiles(file_format, column_types, null_marker)
    return _TextSeasonSource(
        files, make_fetcher(files.read_raw), list_seasons, skip_missing
    )
