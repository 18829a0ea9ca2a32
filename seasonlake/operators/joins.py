"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` that has one row per join key. Null keys never match.

    Spark broadcasts the lookup if it is small enough, and otherwise splits a skewed key across
    tasks. The skew join optimization only applies when both sides come directly from a shuffle,
    which is not true of a lookup that was just grouped by the key. Wrapping the join key in a
    struct forces a separate shuffle on each side.
    """
    join_key = struct(*on)
    keyed_lookup = lookup.dropna(subset=list(on)).withColumn("_key", join_key).drop(*on)
    return (
        rows.withColumn("_key", join_key).join(keyed_lookup, "_key", how).drop("_key")
    )
