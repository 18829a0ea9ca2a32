"""Exact top-k search by inner product over a forest of M-trees.

Rows are hash-partitioned by id into trees of bounded size, so duplicate vectors and dense clusters
do not cause skew. The index is a table of pages. Queries run against each tree in blocks, and only
``k`` results per query and tree are shuffled.

Both tables have a ``vec_id`` and an ``embedding`` of integers or floats. A row is dropped if its id
or vector is null, or if any component is null or non-finite. Short vectors are zero-padded.
Duplicate rows are separate candidates; queries are deduplicated by id, keeping the minimum vector.
Empty input produces an empty result, and extra columns are ignored.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from seasonlake.llm import mtree
from seasonlake.llm.tokens import group_indices, positions_in_group
from seasonlake.llm.workers import ship_library
from seasonlake.session import truncate_lineage


def build_index(
    vectors: DataFrame, rows_per_tree: int = 16_384, page_capacity: int = 128
) -> DataFrame:
    """Build M-trees of about ``rows_per_tree`` vectors each and return one row per page."""
    if page_capacity < 2:
        raise ValueError("a page needs room for two entries")

    def build_tree(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        pages = mtree.bulk_load(
            rows["vec_id"].to_numpy(), _to_matrix(rows["embedding"]), page_capacity
        )
        columns = {
            name: [vars(page)[name].ravel() for page in pages]
            for name in vars(pages[0])
        }
        tree_ids = pa.repeat(rows["tree"][0], len(pages))
        return pa.table({"tree": tree_ids, "page": np.arange(len(pages)), **columns})

    ship_library(vectors.sparkSession)
    schema = (
        f"tree long, page long, ids array<long>, vectors array<{_widened_element_type(vectors, 'embedding')}>, "
        "parent_distances array<double>, radii array<double>, children array<long>"
    )
    tree_id = _hash_bucket(math.ceil(vectors.count() / rows_per_tree))
    rows = _filter_valid_vectors(vectors).withColumn("tree", tree_id)
    return truncate_lineage(rows.groupBy("tree").applyInArrow(build_tree, schema))


def top_k(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    skip_own_id: bool = False,
    block_rows: int = 4096,
) -> DataFrame:
    """Return the top ``k`` matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Ties are broken by the smaller id. Integer scores are exact; the search fails rather than
    letting them overflow 64 bits.
    """
    unique_queries = truncate_lineage(
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    n_blocks = math.ceil(unique_queries.count() / block_rows)
    n_trees = (index.agg(F.max("tree")).first()[0] or 0) + 1
    is_integral = (
        _widened_element_type(index, "vectors")
        == _widened_element_type(unique_queries, "embedding")
        == "long"
    )

    def search_block(pages: pa.Table, block: pa.Table) -> pa.Table:
        if len(pages) and len(block):
            return _search_tree(pages, block, k, skip_own_id)
        empty = np.empty(0, np.int64)
        return pa.table(
            {
                "query_id": empty,
                "vec_id": empty,
                "score": empty if is_integral else empty * 1.0,
            }
        )

    ship_library(index.sparkSession)
    n_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    trees, blocks = (
        df.repartition(n_partitions, "tree", "block").groupBy("tree", "block")
        for df in (
            index.withColumn("block", _explode_buckets(n_blocks)),
            unique_queries.withColumn("block", _hash_bucket(n_blocks)).withColumn(
                "tree", _explode_buckets(n_trees)
            ),
        )
    )
    schema = f"query_id long, vec_id long, score {'long' if is_integral else 'double'}"
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        trees.cogroup(blocks)
        .applyInArrow(search_block, schema)
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
    )


def is_valid_vector(vector: Column | str) -> Column:
    """Return whether ``vector`` is non-null and all of its components are finite."""
    all_finite = forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return coalesce(all_finite, lit(False))


def _search_tree(
    pages: pa.Table, block: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    sorted_pages = pages.sort_by("page").select(
        ["ids", "vectors", "parent_distances", "radii", "children"]
    )
    tree = [
        mtree.Page(ids, flat_vectors.reshape(len(ids), -1), *rest)
        for ids, flat_vectors, *rest in zip(
            *(column.to_numpy() for column in sorted_pages.columns)
        )
    ]
    query_ids = block["vec_id"].to_numpy()
    queries = _to_matrix(block["embedding"], tree[0].vectors.shape[1])
    matches = mtree.search(tree, queries, query_ids if skip_own_id else None, k)
    return pa.table(
        {
            "query_id": np.repeat(query_ids, matches.found.sum(axis=1)),
            "vec_id": matches.ids[matches.found],
            "score": matches.scores[matches.found],
        }
    )


def _to_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack ``vectors`` as rows, zero-padded or truncated to ``width`` (default: the maximum length)."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), width or 0)), values.dtype)
    matrix[group_indices(lengths), positions_in_group(lengths)] = values
    return matrix[:, :width]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    embedding = col("embedding").cast(
        f"array<{_widened_element_type(vectors, 'embedding')}>"
    )
    rows = vectors.select(col("vec_id").cast("long"), embedding)
    return rows.filter(isnotnull("vec_id") & is_valid_vector("embedding"))


def _widened_element_type(df: DataFrame, column: str) -> str:
    element_type = df.select(column).schema[0].dataType.elementType
    return "long" if isinstance(element_type, IntegralType) else "double"


def _hash_bucket(n_buckets: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(max(n_buckets, 1)))


def _explode_buckets(n_buckets: int) -> Column:
    return expr(f"explode(sequence(0L, {max(n_buckets, 1) - 1}L))")
