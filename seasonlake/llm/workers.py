"""Helpers for running Python functions over Arrow batches on the executors."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from seasonlake.folders import Folder
from seasonlake.session import scratch_folder

SLICE_BYTES = 2 << 20
"""Target bytes of text for a task to process at a time. A single text is never split."""

_applications_with_library: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package so that executors can import it without installing it."""
    sc = spark.sparkContext
    if sc.applicationId in _applications_with_library:
        return
    package = Path(__file__).parents[1]
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in package.rglob("*.py"):
            zip_file.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, scratch_folder(spark, "library"))
    name = f"{uuid.uuid4().hex}.zip"
    folder.add_file(name, archive.getvalue())
    sc.addPyFile(f"{folder.uri}/{name}")
    _applications_with_library.add(sc.applicationId)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str | StructType,
) -> DataFrame:
    """Call ``mapInArrow`` after making this package available on the executors."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    *extra_columns: Column | str,
) -> DataFrame:
    """Apply ``func`` to size-bounded slices of ``doc_id``, ``text`` and ``extra_columns``.

    Null text is replaced with an empty string.
    """

    def apply_to_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).to_numpy()
            slice_ids = (np.cumsum(sizes) - sizes) // SLICE_BYTES
            _, starts, lengths = np.unique(
                slice_ids, return_index=True, return_counts=True
            )
            for start, length in zip(starts, lengths):
                yield func(batch.slice(start, length))

    texts = docs.select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text"), *extra_columns
    )
    return map_batches(texts, apply_to_slices, schema)


def text_or_empty(name: str = "text") -> Column:
    """Return column ``name`` with nulls replaced by an empty string."""
    return coalesce(col(name), lit(""))
