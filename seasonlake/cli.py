"""Command-line interface. See ``python -m seasonlake --help``."""

import argparse
import logging
import os
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from seasonlake.conventions import DEFAULT_NAMESPACE, DEFAULT_SEASONS
from seasonlake.errors import RunStopped
from seasonlake.plans.presets import (
    FOOTBALL_DATASET_SPECS,
    delivered_datasets,
    folder_datasets,
)
from seasonlake.plans.run import ALL, select_datasets, report_datasets, run_loader
from seasonlake.session import build_session
from seasonlake.sinks.base import Target
from seasonlake.sinks.database import Database
from seasonlake.sinks.lake import Lake
from seasonlake.sources.files import FILE_FORMATS
from seasonlake.sources.text_files import NULL_MARKER

logger = logging.getLogger("seasonlake")


def main(argv: Sequence[str] | None = None) -> int:
    """Run the loader once, print a summary of the target tables, and return the exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.password_variable and args.password_variable not in os.environ:
        parser.error(f"the environment variable {args.password_variable} is not set")
    logging.basicConfig(
        filename=args.log_file, format="%(asctime)s %(levelname)s %(message)s"
    )
    logger.setLevel(logging.INFO)

    spark = SparkSession.getActiveSession() or build_session()
    if args.folders:
        column_types = dict(args.column_types)
        registry = folder_datasets(
            spark, args.source, args.folders, column_types, args.null_marker
        )
    else:
        registry = delivered_datasets(spark, args.source)
    datasets = select_datasets(registry.values(), args.pick or ALL, args.exclude)
    target = _build_target(spark, args)
    try:
        run_loader(
            target,
            datasets,
            seasons=range(args.first_season, args.end_season),
            namespace=args.namespace,
            resume_from=args.resume_from,
            seasons_per_commit=args.seasons_per_commit,
        )
    except RunStopped as exc:
        logger.exception(
            "to finish the run, add --resume-from %s", exc.run_time.isoformat()
        )
        return 1
    report = report_datasets(target, datasets, args.namespace)
    report.orderBy("dataset").show(len(registry), truncate=False)
    return 0


def _build_target(spark: SparkSession, args: argparse.Namespace) -> Target:
    if args.lake:
        return Lake(spark, args.lake, args.catalog_prefix)
    properties = {"user": args.user} if args.user else {}
    if args.password_variable:
        properties["password"] = os.environ[args.password_variable]
    return Database(spark, args.jdbc_url, properties)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="seasonlake",
        description="Load football datasets into a lake or a database.",
    )
    add = parser.add_argument
    key_options = {
        "nargs": "+",
        "default": (),
        "metavar": "KEY",
        "choices": [d[0] for d in FOOTBALL_DATASET_SPECS],
    }

    add("--source", required=True, help="where the datasets have been landed")
    add(
        "--folders",
        choices=FILE_FORMATS,
        help="each dataset is a folder of files in this format",
    )
    pair_options = {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("KEY", "COLUMNS"),
    }
    add(
        "--column-types",
        help="declare types in CSV or JSON, as in: injuries 'week int'",
        **pair_options,
    )
    add(
        "--null-marker",
        default=NULL_MARKER,
        help="a null field in CSV; default: %(default)s",
    )
    target_group = parser.add_mutually_exclusive_group(required=True)
    target_group.add_argument(
        "--lake", help="load into Parquet tables below this folder"
    )
    target_group.add_argument("--jdbc-url", help="load into this database")
    add(
        "--catalog-prefix",
        default="",
        help="put this before the lake's names in the catalog",
    )
    add("--user", help="the database user")
    add(
        "--password-variable",
        help="the environment variable that holds the database password",
    )
    add("--namespace", default=DEFAULT_NAMESPACE, help="default: %(default)s")
    add(
        "--first-season",
        type=int,
        default=DEFAULT_SEASONS.start,
        help="default: %(default)s",
    )
    add(
        "--end-season",
        type=int,
        default=DEFAULT_SEASONS.stop,
        help="the first season not loaded",
    )
    add("--pick", help="load only these datasets", **key_options)
    add("--exclude", help="skip these datasets, even if picked", **key_options)
    add(
        "--resume-from",
        type=_parse_timestamp,
        help="finish the stopped run of this ISO 8601 time",
    )
    add(
        "--seasons-per-commit",
        type=int,
        help="store a backfill in steps of this many seasons",
    )
    add("--log-file", help="log here in place of the standard error stream")
    return parser
