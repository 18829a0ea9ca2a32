"""Joins, filters and running totals that tolerate heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from seasonlake.session import truncate_lineage

FILTER_WORDS = 1 << 20
"""Size of the broadcast Bloom filter in 64-bit words, regardless of the number of ids."""


def null_safe_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join that is eligible for Spark's skew join optimization.

    Wrapping the keys in a struct gives each side its own shuffle, even if it was just grouped by
    those keys. Spark only splits skewed partitions for joins of that shape.
    """
    join_key = struct(*keys)
    right_df = other.withColumn("_key", join_key).drop(*keys)
    return df.withColumn("_key", join_key).join(right_df, "_key", how).drop("_key")


def pack_rows(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and pack all columns into a ``row`` struct to avoid name collisions."""
    return docs_df.select(col("doc_id").cast("bigint"), struct("*").alias("row"))


def unpack_rows(df: DataFrame) -> DataFrame:
    """Expand the ``row`` struct into columns, reversing :func:`pack_rows`."""
    return df.select("row.*")


class IdBloomFilter:
    """A fixed-size Bloom filter over the ``key`` column of ``ids``.

    Avoids shuffling most of the text when only some documents need a join. There are no false
    negatives, but as the filter fills up, more false positives go through the join.
    """

    def __init__(self, ids: DataFrame, key: str = "doc_id"):
        key_hash = xxhash64(col(key).cast("bigint"))
        self._word = pmod(shiftright(key_hash, 12), lit(FILTER_WORDS))
        first_bit, second_bit = (
            call_function("shiftleft", lit(1).cast("bigint"), pmod(bits, lit(64)))
            for bits in (key_hash, shiftright(key_hash, 6))
        )
        self._mask = first_bit.bitwiseOR(second_bit)
        words_df = ids.groupBy(self._word.alias("_word")).agg(
            bit_or(self._mask).alias("_bits")
        )
        self._words = broadcast(truncate_lineage(words_df))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches."""
        probed_df = df.join(self._words, self._word == col("_word"), "left")
        might_match = col("_bits").bitwiseAND(self._mask).eqNullSafe(self._mask)
        return probed_df.filter(might_match).drop("_word", "_bits"), probed_df.filter(
            ~might_match
        ).drop("_word", "_bits")


def anti_join_ids(docs_df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs_df`` whose ``doc_id`` is not in ``ids``. Matching is null-safe."""
    candidates_df, unmatched_df = IdBloomFilter(ids).split(pack_rows(docs_df))
    false_positives_df = null_safe_join(
        candidates_df, ids.select("doc_id"), ["doc_id"], "anti"
    )
    return unpack_rows(unmatched_df.unionByName(false_positives_df))


def semi_join_ids(docs_df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs_df`` whose ``doc_id`` is in ``ids``. Matching is null-safe.

    Bloom filter false positives are found using ids alone, so few matching texts are shuffled.
    """
    candidates_df, _ = IdBloomFilter(ids).split(pack_rows(docs_df))
    false_positives_df = null_safe_join(
        candidates_df.select("doc_id"), ids.select("doc_id"), ["doc_id"], "anti"
    )
    return anti_join_ids(
        unpack_rows(candidates_df), truncate_lineage(false_positives_df)
    )


def add_key_counts(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Add ``times``, the number of rows in ``ids`` with the same ``key``. Matching is null-safe.

    Only Bloom filter false positives and duplicate keys need a join, so few rows are shuffled.
    """
    candidates_df, unmatched_df = IdBloomFilter(ids, key).split(df)
    counts_df = ids.groupBy(key).agg(count("*").alias("times"))
    lookup_keys_df = null_safe_join(
        candidates_df.select(key), counts_df.filter("times = 1"), [key], "anti"
    ).distinct()
    lookup_df = truncate_lineage(
        null_safe_join(
            lookup_keys_df, counts_df.filter("times > 1"), [key], "left"
        ).fillna(0, "times")
    )
    needs_lookup_df, single_match_df = IdBloomFilter(lookup_df, key).split(
        candidates_df
    )
    joined_df = null_safe_join(needs_lookup_df, lookup_df, [key], "left").fillna(
        1, "times"
    )
    known_counts_df = unmatched_df.withColumn("times", lit(0)).unionByName(
        single_match_df.withColumn("times", lit(1))
    )
    return known_counts_df.unionByName(joined_df)


def add_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    bucket: Column,
    amount: Column,
) -> DataFrame:
    """Add ``before``, the sum of ``amount`` over the preceding rows with the same ``keys``.

    ``bucket`` subdivides each group and must be non-decreasing in ``order_by`` order. Buckets are
    summed independently, and only their totals are combined. ``df`` is read twice.
    """
    df = df.withColumn("_part", bucket)
    bucket_keys = [*keys, "_part"]
    frame_bounds = (Window.unboundedPreceding, Window.currentRow)
    group_window = Window.partitionBy(*keys).orderBy("_part").rowsBetween(*frame_bounds)
    bucket_window = (
        Window.partitionBy(*bucket_keys).orderBy(*order_by).rowsBetween(*frame_bounds)
    )
    totals_df = df.groupBy(*bucket_keys).agg(F.sum(amount).alias("_total"))
    offsets_df = totals_df.select(
        *bucket_keys,
        (F.sum("_total").over(group_window) - col("_total")).alias("_base")
    )
    joined_df = null_safe_join(
        df.withColumn("before", F.sum(amount).over(bucket_window) - amount),
        offsets_df,
        bucket_keys,
    )
    return joined_df.withColumn("before", col("before") + col("_base")).drop(
        "_part", "_base"
    )


def get_partition_bits(spark: SparkSession) -> int:
    """Return how many leading hash bits to use to spread a group across all shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions")).bit_length()
