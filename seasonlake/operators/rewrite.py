"""Maintenance operations that rewrite a table. Old rows stay visible until the rewrite commits."""

import math
from collections import Counter
from collections.abc import Sequence
from datetime import datetime
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, pmod, xxhash64
from pyspark.sql.types import StructField, StructType

from seasonlake.conventions import LOAD_TIMESTAMP_COLUMN
from seasonlake.functions.names import column
from seasonlake.operators.batches import cast_to_schema
from seasonlake.session import create_metadata_df
from seasonlake.sinks.lake import LakeTable
from seasonlake.sinks.writes import new_id

VALUES_PER_TASK = 1 << 24
"""Target number of values (rows times columns) that a compaction task compares and writes."""


def compact(table: LakeTable) -> None:
    """Deduplicate the table, keeping the latest load timestamp of each distinct row.

    A single shuffle both co-locates duplicates and splits every partition into evenly sized files.
    Heavily duplicated rows that would skew a task are deduplicated before that shuffle.
    Runs that shared a season can no longer be rolled back afterwards.
    """
    if not table.exists():
        return
    table.recover()
    df = table.read()
    partition_columns = table.partition_columns()
    bucket_column = f"task_{new_id()}"
    rows_per_bucket = math.ceil(VALUES_PER_TASK / len(df.columns))
    bucketed_df, n_buckets = _assign_hash_buckets(
        df,
        [name for name in partition_columns if name != LOAD_TIMESTAMP_COLUMN],
        bucket_column,
        rows_per_bucket,
    )
    skewed_counts = (
        bucketed_df.groupBy(bucket_column)
        .count()
        .filter(col("count") > 2 * rows_per_bucket)
    )
    if skewed_buckets := [row[bucket_column] for row in skewed_counts.collect()]:
        is_skewed = col(bucket_column).isin(skewed_buckets)
        bucketed_df = bucketed_df.filter(~is_skewed).unionByName(
            _deduplicate_keep_latest(bucketed_df.filter(is_skewed))
        )
    compacted_df = _deduplicate_keep_latest(
        bucketed_df.repartitionById(n_buckets, bucket_column)
    ).select(*map(column, df.columns))
    table.rewrite(
        compacted_df,
        (
            _find_overlapping_runs(table)
            if LOAD_TIMESTAMP_COLUMN in partition_columns
            else ()
        ),
    )


def merge_columns(table: LakeTable, old: str, new: str) -> None:
    """Coalesce column ``old`` into ``new`` after a rename has left both partially populated."""
    if old in table.schema().names:
        table.recover()
        table.rewrite(_coalesce_columns(table.read(), old, new))


def _assign_hash_buckets(
    df: DataFrame,
    partition_columns: Sequence[str],
    bucket_column: str,
    rows_per_bucket: int,
) -> tuple[DataFrame, int]:
    """Return ``df`` with a hash bucket id in ``bucket_column``, and the number of buckets.

    Duplicates share a bucket. Each table partition gets its own buckets, one for every
    ``rows_per_bucket`` rows.
    """
    key_column, offset_column, count_column = (
        f"{bucket_column}_{name}" for name in ("key", "first", "share")
    )
    keyed_df = df.withColumn(
        key_column, xxhash64(lit(0), *map(column, partition_columns))
    )
    bucket_counts = {
        k: math.ceil(n / rows_per_bucket)
        for k, n in keyed_df.groupBy(key_column).count().collect()
    }
    bucket_ranges = create_metadata_df(
        df.sparkSession,
        zip(
            bucket_counts,
            accumulate(bucket_counts.values(), initial=0),
            bucket_counts.values(),
        ),
        f"{key_column} bigint, {offset_column} int, {count_column} int",
    )
    # Exclude map columns: Spark can compare them but cannot hash them.
    hashable_columns = [
        f.name
        for f in df.schema
        if f.name != LOAD_TIMESTAMP_COLUMN and "map<" not in f.dataType.simpleString()
    ]
    local_bucket = pmod(
        F.hash(key_column, *map(column, hashable_columns)), col(count_column)
    )
    bucketed_df = keyed_df.join(
        broadcast(bucket_ranges), key_column, "left"
    ).withColumn(bucket_column, col(offset_column) + local_bucket)
    return bucketed_df.drop(key_column, offset_column, count_column), max(
        sum(bucket_counts.values()), 1
    )


def _deduplicate_keep_latest(df: DataFrame) -> DataFrame:
    data_columns = [
        column(name) for name in df.columns if name != LOAD_TIMESTAMP_COLUMN
    ]
    return df.groupBy(*data_columns).agg(
        F.max(LOAD_TIMESTAMP_COLUMN).alias(LOAD_TIMESTAMP_COLUMN)
    )


def _find_overlapping_runs(table: LakeTable) -> set[datetime]:
    loads = table.loads()
    runs_per_season = Counter(load.season for load in loads)
    return {load.run_time for load in loads if runs_per_season[load.season] > 1}


def _coalesce_columns(df: DataFrame, old: str, new: str) -> DataFrame:
    if old == new:
        raise ValueError(f"cannot merge the column {old!r} into itself")
    if new not in df.columns:
        return df.withColumnRenamed(old, new)
    df = cast_to_schema(df, StructType([StructField(old, df.schema[new].dataType)]))
    return df.withColumn(new, coalesce(column(new), column(old))).drop(old)
