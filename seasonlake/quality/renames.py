"""Detect renamed columns, which additive schema evolution stores as two partly null columns."""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    lower,
)
from pyspark.sql.types import StringType, StructField, StructType

from seasonlake.functions.names import quote_identifier, string_literal
from seasonlake.operators.batches import union_all
from seasonlake.operators.schema import resolve_stored_names
from seasonlake.plans.presets import JSON_DATASETS, delivered_datasets
from seasonlake.session import truncate_lineage, create_metadata_df
from seasonlake.sources.base import Batch, Source, column_names

# Value overlap is weighted highest: a rename can change the name entirely but preserves the data.
VALUE_WEIGHT = 0.6
NAME_WEIGHT = 0.25
TYPE_WEIGHT = 0.15
MIN_SCORE = 0.4

_PAIR_COLUMNS = ["old_column", "new_column"]


class _ColumnChange(NamedTuple):
    season: int
    name: str
    data_type: str


def suggest_renames(spark: SparkSession, source: Source) -> DataFrame:
    """Score each permanently dropped column against the columns first added in the same season.

    ``name_similarity`` is one minus the normalized Levenshtein distance. ``value_overlap`` is the
    overlap of the two columns' value distributions. A pair is ``suggested`` if its ``score`` is at
    least ``MIN_SCORE`` and neither column has a higher-scoring match.
    """
    batches = source.batches()
    dropped, added = _find_dropped_and_added_columns(batches)
    old_df = create_metadata_df(
        spark, dropped, "season int, old_column string, old_type string"
    )
    new_df = create_metadata_df(
        spark, added, "season int, new_column string, new_type string"
    )
    overlaps_df = _compute_value_overlaps(
        spark, source, batches, [c.name for c in dropped], [c.name for c in added]
    )

    max_length = greatest(length("old_column"), length("new_column"))
    candidates_df = (
        old_df.join(new_df, "season")
        .join(overlaps_df, _PAIR_COLUMNS, "left")
        .fillna({"value_overlap": 0.0})
        .withColumn(
            "name_similarity", 1 - levenshtein(*map(lower, _PAIR_COLUMNS)) / max_length
        )
    )
    score = (
        VALUE_WEIGHT * col("value_overlap")
        + NAME_WEIGHT * col("name_similarity")
        + TYPE_WEIGHT * (col("old_type") == col("new_type")).cast("int")
    )
    best_scores = [
        F.max("score").over(Window.partitionBy(column)) for column in _PAIR_COLUMNS
    ]
    return candidates_df.withColumn("score", F.round(score, 6)).select(
        *_PAIR_COLUMNS,
        "season",
        "old_type",
        "new_type",
        "name_similarity",
        "value_overlap",
        "score",
        (col("score") >= greatest(lit(MIN_SCORE), *best_scores)).alias("suggested"),
    )


def suggest_column_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest column renames for the play-by-play dataset and the two JSON datasets."""
    datasets = delivered_datasets(spark, data_dir)
    return union_all(
        suggest_renames(spark, datasets[key].source).select(
            lit(key).alias("dataset"), "*"
        )
        for key in ("pbp_data", *JSON_DATASETS)
    )


def _find_dropped_and_added_columns(
    batches: Sequence[Batch],
) -> tuple[list[_ColumnChange], list[_ColumnChange]]:
    """Return the permanently dropped and newly added columns, for seasons that have both."""
    dropped: dict[str, _ColumnChange] = {}
    added: list[_ColumnChange] = []
    for previous, current in pairwise(batches):
        for field in previous.schema:
            if field.name not in current.schema.names:
                dropped[field.name] = _ColumnChange(
                    current.season, field.name, field.dataType.simpleString()
                )
        for field in current.schema:
            is_readded = dropped.pop(field.name, None) is not None
            if field.name not in previous.schema.names and not is_readded:
                added.append(
                    _ColumnChange(
                        current.season, field.name, field.dataType.simpleString()
                    )
                )
    common_seasons = {change.season for change in dropped.values()} & {
        change.season for change in added
    }
    return [c for c in dropped.values() if c.season in common_seasons], [
        c for c in added if c.season in common_seasons
    ]


def _compute_value_overlaps(
    spark: SparkSession,
    source: Source,
    batches: Sequence[Batch],
    old_names: list[str],
    new_names: list[str],
) -> DataFrame:
    """Compute the histogram intersection of each pair of old and new columns.

    The data is aggregated to one row per column and value before joining on value.
    """
    names = sorted({*old_names, *new_names})
    if not names:
        schema_ddl = "old_column string, new_column string, value_overlap double"
        return create_metadata_df(spark, [], schema_ddl)
    all_names = column_names(batches)
    stored_names = dict(
        zip(all_names, resolve_stored_names(all_names, StructType()), strict=True)
    )
    string_schema = StructType(
        [StructField(name, StringType()) for name in stored_names.values()]
    )
    stack_args = ", ".join(
        f"{string_literal(name)}, {quote_identifier(stored_names[name])}"
        for name in names
    )
    df = source.read_batches(batches, string_schema)
    unpivoted_df = df.selectExpr(
        f"stack({len(names)}, {stack_args}) AS (name, value)"
    ).dropna()
    counts_df = truncate_lineage(
        unpivoted_df.groupBy("name", "value").agg(count("*").alias("n"))
    )
    totals_df = counts_df.groupBy("name").agg(F.sum("n").alias("total"))
    # The totals are small enough to broadcast: one row per column.
    shares_df = counts_df.join(broadcast(totals_df), "name").selectExpr(
        "name", "value", "n / total"
    )
    old_df = shares_df.filter(col("name").isin(old_names)).toDF(
        "old_column", "value", "old_share"
    )
    new_df = shares_df.filter(col("name").isin(new_names)).toDF(
        "new_column", "value", "new_share"
    )
    overlap = F.round(F.sum(least("old_share", "new_share")), 6)
    return (
        old_df.join(new_df, "value")
        .groupBy(*_PAIR_COLUMNS)
        .agg(overlap.alias("value_overlap"))
    )
