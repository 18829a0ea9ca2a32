"""Streaming appends with exactly-once semantics.

Each micro-batch is a single write identified by its batch ID. If a stream stops between writing a
batch and checkpointing it, the restart detects the existing write and does not duplicate it. The
table has the same layout as any periodic table, so a stream can continue from a backfill.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, sha2, struct, to_json, unhex, when
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from seasonlake.conventions import SEASON_COLUMN, LOAD_TIMESTAMP_COLUMN, WRITE_ID_COLUMN
from seasonlake.functions.casts import FLOAT_TYPES
from seasonlake.functions.names import column
from seasonlake.operators.batches import (
    nans_to_nulls,
    add_load_timestamp,
    normalize_column_names,
)
from seasonlake.operators.loads import prepare_rows_for_write
from seasonlake.session import truncate_lineage
from seasonlake.sinks.lake import LakeTable
from seasonlake.sources.files import MICROSECONDS
from seasonlake.sources.json_feed import JsonFeed, validate_lines, filter_dataset_lines
from seasonlake.streaming.deliveries import start_stream


def append_rows(
    stream_df: DataFrame, table: LakeTable, run_time: datetime, every: str | None = None
) -> StreamingQuery:
    """Append every row with a load timestamp, including late-arriving rows and duplicates."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.put_delivery(batch_df.hint("rebalance", SEASON_COLUMN), batch_id)

    return start_stream(
        add_load_timestamp(_normalize_for_write(stream_df), run_time),
        table,
        write_batch,
        every=every,
    )


def append_distinct_rows(
    stream_df: DataFrame, table: LakeTable, run_time: datetime, every: str | None = None
) -> StreamingQuery:
    """Append rows, deduplicating across micro-batches and restarts.

    The state store holds the SHA-256 of each row seen, so the table is never read back.
    """
    normalized_df = _normalize_for_write(stream_df).drop(LOAD_TIMESTAMP_COLUMN)
    # The write ID column name is reserved, so using it for the digest cannot collide with data.
    deduped_df = (
        normalized_df.withColumn(WRITE_ID_COLUMN, _row_digest(normalized_df.schema))
        .dropDuplicates([WRITE_ID_COLUMN])
        .drop(WRITE_ID_COLUMN)
    )
    return append_rows(deduped_df, table, run_time, every)


def append_json_lines(
    lines_df: DataFrame, table: LakeTable, run_time: datetime, every: str | None = None
) -> StreamingQuery:
    """Append the records of a JSON feed, evolving the table schema when new fields appear."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        _write_feed_batch(JsonFeed(batch_df), table, batch_id, run_time)

    return start_stream(lines_df, table, write_batch, every=every)


def append_or_quarantine(
    lines_df: DataFrame,
    tables: Mapping[str, LakeTable],
    quarantine: LakeTable,
    numeric_fields: Mapping[str, Sequence[str]],
    run_time: datetime,
    every: str | None = None,
) -> StreamingQuery:
    """Append each valid line, with its ``line_id``, to its dataset's table and quarantine the rest.

    Rejected lines are written unchanged to ``quarantine``, with the reason from
    :func:`~seasonlake.sources.json_feed.validate_lines`, or ``unknown_dataset`` if the dataset is
    not in ``tables``. Each table tracks its committed batches, so if the stream stops between two
    table writes, the restart performs only the missing ones.
    """
    unknown_dataset_reason = when(col("dataset").isin(*tables), None).otherwise(
        "unknown_dataset"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = validate_lines(batch_df, numeric_fields).withColumn(
            "reason", coalesce("reason", unknown_dataset_reason)
        )
        materialized_df = truncate_lineage(validated_df)
        for dataset, table in tables.items():
            valid_df = filter_dataset_lines(materialized_df, dataset).filter(
                "reason IS NULL"
            )
            _write_feed_batch(
                JsonFeed(valid_df, keep=["line_id"]), table, batch_id, run_time
            )
        rejected_df = add_load_timestamp(
            materialized_df.filter("reason IS NOT NULL"), run_time
        )
        quarantine.put_delivery(rejected_df.hint("rebalance", SEASON_COLUMN), batch_id)

    return start_stream(lines_df, quarantine, write_batch, every=every)


def _write_feed_batch(
    feed: JsonFeed, table: LakeTable, batch_id: int, run_time: datetime
) -> None:
    if batches := feed.batches():
        table.put_delivery(
            prepare_rows_for_write(feed, batches, table.schema(), run_time), batch_id
        )


def _normalize_for_write(stream_df: DataFrame) -> DataFrame:
    return nans_to_nulls(normalize_column_names(stream_df, StructType()))


def _row_digest(schema: StructType) -> Column:
    # Adding zero normalizes -0.0 to 0.0, so equal values get the same hash.
    values = [
        (
            column(f.name) + 0
            if isinstance(f.dataType, FLOAT_TYPES)
            else column(f.name)
        ).alias(f.name)
        for f in sorted(schema, key=lambda field: field.name)
    ]
    row_json = to_json(struct(*values), {**MICROSECONDS, "timeZone": "UTC"})
    return unhex(sha2(row_json, 256))
