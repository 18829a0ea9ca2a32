"""File layout of a partitioned table: one folder per write, committed with a single rename.

::

    <data folder>/_write=<id>/_date_loaded=<run time>/season=<season>/*.parquet
    <data folder>/_write=<id>/_retires

Files are never overwritten. A write that replaces earlier partitions lists them in its ``_retires``
tombstone file, so the same rename commits the new rows and logically deletes the old ones.
"""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from seasonlake.conventions import WRITE_ID_COLUMN
from seasonlake.errors import WriteFailed
from seasonlake.folders import Folder

MAX_OPEN_FILES = 32
"""Maximum number of partitions a task writes concurrently before it falls back to sorting."""

ROW_GROUP_BYTES = 16 << 20
"""Parquet row group size, which limits how much a task buffers per open file."""

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_TOMBSTONES = "_retires"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class PendingWrite:
    """Data fully written to the temporary folder ``name`` but not yet committed to the table."""

    name: str
    schema: StructType
    partition_by: tuple[str, ...]


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write ``df`` as Parquet to ``path``, a new folder that represents a single write."""
    # Format timestamps in partition paths as UTC, regardless of the session time zone.
    writer = df.write.option("timeZone", "UTC").option(
        "parquet.block.size", ROW_GROUP_BYTES
    )
    try:
        with concurrent_file_writers(df.sparkSession):
            writer.partitionBy(
                *(name for name in partition_by if name != WRITE_ID_COLUMN)
            ).parquet(path)
    except AnalysisException:
        raise
    except (Py4JJavaError, PySparkException) as error:
        raise WriteFailed(f"could not write {path}: {error}") from error


def list_written_partitions(
    data_folder: Folder, partition_by: Sequence[str], write_id: str = "*"
) -> list[str]:
    """List the relative partition paths of one write or all writes, including tombstoned ones."""
    return data_folder.matching(
        "/".join(
            f"{WRITE_ID_COLUMN}={write_id}" if n == WRITE_ID_COLUMN else "*=*"
            for n in partition_by
        )
    )


def list_tombstoned_partitions(data_folder: Folder) -> set[str]:
    """Return the partition paths tombstoned by later writes, relative to ``data_folder``."""
    tombstone_files = data_folder.matching(f"{WRITE_ID_COLUMN}=*/{_TOMBSTONES}")
    return {
        path
        for file in tombstone_files
        for path in data_folder.read_text(file).split("\n")
    }


def write_tombstones(pending_folder: Folder, partitions: Iterable[str]) -> None:
    """Write tombstones for ``partitions`` that take effect when ``pending_folder`` is committed."""
    if content := "\n".join(partitions):
        pending_folder.add_file(_TOMBSTONES, content.encode())


def parse_partition_values(path: str) -> dict[str, str | None]:
    """Parse a Hive-style partition path into column names and string values."""
    pairs = (folder.split("=") for folder in path.split("/"))
    return {
        unquote(n): None if value == _NULL_PARTITION else unquote(value)
        for n, value in pairs
    }


def new_id() -> str:
    """Generate a random ID for use in unique folder names."""
    return uuid.uuid4().hex[:12]


@contextmanager
def concurrent_file_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent file writers so tasks need not buffer and sort their rows.

    Spark has no per-write option for this. A limit already set on the session is preserved.
    Writes from multiple threads must share a single enclosing ``with`` block.
    """
    original_limit = spark.conf.get(_OPEN_FILES_SETTING, None)
    if int(original_limit or 0) > 0:
        yield
        return
    spark.conf.set(_OPEN_FILES_SETTING, MAX_OPEN_FILES)
    try:
        yield
    finally:
        if original_limit is None:
            spark.conf.unset(_OPEN_FILES_SETTING)
        else:
            spark.conf.set(_OPEN_FILES_SETTING, original_limit)
