"""Load datasets into tables with Spark, handling schema drift between seasons."""

from seasonlake.errors import IncompatibleBatch, RunStopped
from seasonlake.plans.datasets import Dataset, Mode
from seasonlake.plans.presets import delivered_datasets, folder_datasets
from seasonlake.plans.run import report_datasets, run_loader
from seasonlake.session import build_session
from seasonlake.sinks.lake import Lake
from seasonlake.sources.json_feed import JsonFeed
from seasonlake.sources.seasons import SeasonSource, season_folders
from seasonlake.sources.tables import TableSource
from seasonlake.sources.variants import Variant

__all__ = [
    "Dataset",
    "IncompatibleBatch",
    "JsonFeed",
    "Lake",
    "Mode",
    "RunStopped",
    "SeasonSource",
    "TableSource",
    "Variant",
    "build_session",
    "delivered_datasets",
    "folder_datasets",
    "report_datasets",
    "run_loader",
    "season_folders",
]
