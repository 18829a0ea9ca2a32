"""Read a feed of raw CSV lines containing multiple downloads of each snapshot dataset.

The feed has one row per line, with the ``dataset``, the download's ``fetch_no`` and the raw text
in ``payload``. Headers and malformed lines are skipped; the quarantine job reports them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from seasonlake.functions import csv_lines
from seasonlake.functions.names import quote_identifier

EARLIER_FETCH = 1
CURRENT_FETCH = 2

# DDL schema of each dataset, in CSV field order.
CSV_SCHEMAS = {
    "win_totals": (
        "market_id string, season int, team string, book string, win_line double, "
        "over_odds int, under_odds int"
    ),
    "sc_lines": (
        "game_id string, season int, week int, side string, book string, spread double, odds int"
    ),
    "officials": (
        "game_id string, season int, off_pos string, official_id string, official_name string"
    ),
    "draft_picks": (
        "season int, draft_round int, pick int, team string, player_id string, "
        "player_name string, position string, college string"
    ),
    "draft_values": "chart string, pick int, pick_value double",
    "combine_data": (
        "season int, ref_id string, player_name string, position string, school string, "
        "ht string, wt int, forty double, bench int, vertical double"
    ),
}

# Overrides for downloads that differ from their dataset's default schema.
FETCH_SCHEMAS = {
    ("win_totals", EARLIER_FETCH): CSV_SCHEMAS["win_totals"] + ", source_note string",
}


def get_fetch_schema(dataset: str, fetch_no: int = CURRENT_FETCH) -> StructType:
    """Return the schema of one download of ``dataset``."""
    return StructType.fromDDL(
        FETCH_SCHEMAS.get((dataset, fetch_no), CSV_SCHEMAS[dataset])
    )


def read_records(
    lines_df: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each valid line into a row with the ``keep`` columns followed by the typed fields."""
    valid_df = lines_df.filter(csv_lines.is_valid_record("payload", schema))
    # Spark would re-evaluate a projected split in every downstream filter; a generator runs it once.
    split_df = valid_df.selectExpr(
        *keep, f"explode(array({csv_lines.split_raw_fields('payload')})) AS fields"
    )
    field_exprs = [
        f"{csv_lines.parse_field(f'get(fields, {i})', field.dataType)} AS {quote_identifier(field.name)}"
        for i, field in enumerate(schema)
    ]
    return split_df.selectExpr(*keep, *field_exprs)


def read_download(
    feed_df: DataFrame,
    dataset: str,
    fetch_no: int = CURRENT_FETCH,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the parsed records from one download of ``dataset``."""
    lines_df = feed_df.filter(
        (col("dataset") == dataset) & (col("fetch_no") == fetch_no)
    )
    return read_records(lines_df, get_fetch_schema(dataset, fetch_no), keep)
