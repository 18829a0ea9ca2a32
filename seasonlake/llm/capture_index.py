"""Build a globally sorted index of web captures with an external merge sort.

Each task that reads archives writes its captures as a sorted run. The runs are range-partitioned
into shards of bounded size, and one task per shard does a k-way merge with a loser tree.
Partitioning uses the full sort key, so even a single URL's history can span many shards.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    reverse,
    sort_array,
    spark_partition_id,
    split,
    struct,
    trim,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import StructType

from seasonlake.llm.workers import map_batches
from seasonlake.session import truncate_lineage

_SORT_KEYS = ["url_key", "time", "tie"]


def url_key(url: Column) -> Column:
    """Build a SURT-style key that sorts URLs by site, e.g. ``com,example,blog)/post?a=1&b=2``.

    Lowercases the URL, sorts its query parameters, and strips the scheme, user info, ``www``,
    default port and fragment. A null URL is treated as an empty string.
    """
    pattern = r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\d*\.)?([^/?#:]*)"
    pattern += r"(?::(?:80|443)(?![^/?#]))?([^/?#]*)/?([^?#]*)\??([^#]*)"
    normalized_url = lower(trim(coalesce(url, lit(""))))
    host, port, path, query = (
        regexp_extract(normalized_url, pattern, group) for group in range(1, 5)
    )
    reversed_host = array_join(reverse(split(host, r"\.")), ",")
    sorted_query = nullif(array_join(sort_array(split(query, "&")), "&"), lit(""))
    return concat_ws("?", concat(reversed_host, port, lit(")/"), path), sorted_query)


def merge_captures(captures_df: DataFrame, shard_rows: int = 20_000) -> DataFrame:
    """Sort captures by ``url_key`` and ``fetched_at``, and number them by ``shard`` and ``line``.

    Reading by shard and line gives each URL's history, oldest first. Null timestamps sort first,
    and ties are broken by a row hash. Duplicate rows are kept. Empty input gives an empty index.
    Other columns pass through, except that ``url_key``, ``shard`` and ``line`` are overwritten.
    """
    keyed_df = captures_df.select(
        url_key(col("url")).cast("binary").alias("url_key"),
        coalesce(unix_micros("fetched_at"), lit(-(2**63))).alias("time"),
        xxhash64(struct("*")).alias("tie"),
        struct("*").alias("capture"),
    )
    runs_df = truncate_lineage(keyed_df.sortWithinPartitions(*_SORT_KEYS))
    n_shards = max(math.ceil(runs_df.count() / shard_rows), 1)
    schema = StructType(list(runs_df.schema)).add("line", "long")
    merged_df = map_batches(
        runs_df.repartitionByRange(n_shards, *_SORT_KEYS), _merge_partition, schema
    )
    capture = (
        col("capture")
        .withField("url_key", col("url_key").cast("string"))
        .withField("shard", col("shard"))
        .withField("line", col("line"))
    )
    sharded_df = merged_df.withColumn("shard", spark_partition_id())
    return sharded_df.select(capture.alias("capture")).select("capture.*")


def merge_sorted_runs(keys: Sequence, run_bounds: Sequence[int]) -> Iterator[int]:
    """Merge the sorted runs delimited by ``run_bounds``, yielding indices of ``keys`` in key order.

    Uses a loser tree, where each internal node stores the run that lost its comparison. After the
    winning run advances, only the comparisons on its path to the root are repeated.
    """
    cursors = list(run_bounds[:-1])
    ends = run_bounds[1:]
    n_runs = len(run_bounds) - 1

    def sorts_before(run: int, other_run: int) -> bool:
        if cursors[run] == ends[run] or cursors[other_run] == ends[other_run]:
            return cursors[run] < ends[run]
        return keys[cursors[run]] < keys[cursors[other_run]]

    winners = [0] * n_runs + list(range(n_runs))
    losers = [0] * n_runs
    for node in range(n_runs - 1, 0, -1):
        left, right = winners[2 * node : 2 * node + 2]
        winners[node], losers[node] = (
            (right, left) if sorts_before(right, left) else (left, right)
        )

    winner = winners[1]
    for _ in keys:
        yield cursors[winner]
        cursors[winner] += 1
        node = n_runs + winner
        while node := node // 2:
            if sorts_before(losers[node], winner):
                winner, losers[node] = losers[node], winner


def _merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the sorted runs in a partition. A new run starts wherever the sort key decreases."""
    if input_batches := list(batches):
        table = pa.Table.from_batches(input_batches)
        keys = list(zip(*(table[name].to_numpy().tolist() for name in _SORT_KEYS)))
        run_starts = [
            index for index, (a, b) in enumerate(pairwise(keys), start=1) if b < a
        ]
        sort_indices = np.fromiter(
            merge_sorted_runs(keys, [0, *run_starts, len(keys)]), np.int64
        )
        yield from table.take(sort_indices).append_column(
            "line", [np.arange(len(keys))]
        ).to_batches()
