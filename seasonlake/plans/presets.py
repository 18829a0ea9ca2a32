"""Presets for the 19 American football datasets and their two supported landing layouts."""

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from seasonlake.plans.datasets import Dataset, Mode
from seasonlake.sources import csv_feed
from seasonlake.sources.base import Source
from seasonlake.sources.files import read_files, read_table
from seasonlake.sources.json_feed import JsonFeed, filter_dataset_lines
from seasonlake.sources.seasons import season_folders
from seasonlake.sources.tables import TableSource
from seasonlake.sources.text_files import NULL_MARKER, TextFiles
from seasonlake.sources.variants import Variant

# (key, target table, load mode) for each dataset, in load order.
FOOTBALL_DATASET_SPECS = (
    ("pbp_data", "pbp", Mode.PERIODIC),
    ("weekly_data", "weekly", Mode.PERIODIC),
    ("seasonal_data", "seasonal", Mode.PERIODIC),
    ("seasonal_rosters", "seasonal_rosters", Mode.PERIODIC),
    ("weekly_rosters", "weekly_rosters", Mode.PERIODIC),
    ("win_totals", "win_totals", Mode.SNAPSHOT),
    ("sc_lines", "sc_lines", Mode.SNAPSHOT),
    ("officials", "officials", Mode.SNAPSHOT),
    ("draft_picks", "draft_picks", Mode.SNAPSHOT),
    ("draft_values", "draft_values", Mode.SNAPSHOT),
    ("team_desc", "teams", Mode.SNAPSHOT),
    ("schedules", "schedules", Mode.PERIODIC),
    ("combine_data", "combine", Mode.SNAPSHOT),
    ("player_ids", "player_ids", Mode.SNAPSHOT),
    ("depth_charts", "depth_charts", Mode.PERIODIC),
    ("injuries", "injuries", Mode.PERIODIC),
    ("qbr_nfl", "qbr_nfl", Mode.SNAPSHOT),
    ("qbr_college", "qbr_college", Mode.SNAPSHOT),
    ("snap_counts", "snap_counts", Mode.PERIODIC),
)

# Both datasets are variants of the same quarterback ratings source table.
QBR_VARIANTS = {
    "qbr_nfl": Variant(level="nfl", frequency="weekly"),
    "qbr_college": Variant(level="college", frequency="weekly"),
}

# Identifier columns that must stay strings, even if all values in a season look numeric.
CODE_COLUMNS = "game_id string, player_id string, ref_id string, jersey_number string"

JSON_DATASETS = ("seasonal_rosters", "depth_charts")
PERIODIC_TABLES = tuple(
    key
    for key, _, mode in FOOTBALL_DATASET_SPECS
    if mode is Mode.PERIODIC and key not in JSON_DATASETS
)


def delivered_datasets(spark: SparkSession, data_dir: str) -> dict[str, Dataset]:
    """Return the datasets by key, sourced from ``<data_dir>/<name>.parquet``.

    Most read from a table named after their key. The rest read from ``qbr`` or from the raw lines
    in ``json_feed`` and ``csv_feed``.
    """

    @cache
    def get_table(name: str) -> DataFrame:
        return read_table(spark, data_dir, name)

    def create_source(key: str, _: Mode) -> Source:
        if key in JSON_DATASETS:
            return JsonFeed(lambda: filter_dataset_lines(get_table("json_feed"), key))
        if key in csv_feed.CSV_SCHEMAS:
            return TableSource(
                lambda: csv_feed.read_download(get_table("csv_feed"), key)
            )
        return TableSource(lambda: get_table(_landing_name(key)))

    return _build_football_datasets(create_source)


def folder_datasets(
    spark: SparkSession,
    root: str,
    file_format: str = "parquet",
    column_types: Mapping[str, str] | None = None,
    null_marker: str | None = NULL_MARKER,
) -> dict[str, Dataset]:
    """Return the datasets by key, sourced from files in ``<root>/<key>/`` or ``<root>/qbr/``.

    Periodic datasets have one ``season=<year>`` partition directory per available season. For CSV
    and JSON, ``column_types`` declares types by dataset key, e.g. ``{"injuries": "week int"}``.
    """

    def create_source(key: str, mode: Mode) -> Source:
        folder = f"{root.rstrip('/')}/{_landing_name(key)}"
        declared_types = ", ".join(
            filter(None, [CODE_COLUMNS, (column_types or {}).get(key)])
        )
        options = {"column_types": declared_types, "null_marker": null_marker}
        if mode is Mode.PERIODIC:
            return season_folders(
                spark, folder, file_format, skip_missing=True, **options
            )
        read = (
            read_files
            if file_format == "parquet"
            else TextFiles(file_format, **options).read
        )
        return TableSource(lambda: read(spark, folder))

    return _build_football_datasets(create_source)


def _landing_name(key: str) -> str:
    return "qbr" if key in QBR_VARIANTS else key


def _build_football_datasets(
    create_source: Callable[[str, Mode], Source],
) -> dict[str, Dataset]:
    return {
        key: Dataset(
            key,
            table,
            mode,
            create_source(key, mode),
            QBR_VARIANTS.get(key, Variant()),
            read_ahead=True,
        )
        for key, table, mode in FOOTBALL_DATASET_SPECS
    }
