"""Read a feed of raw JSON lines with schema drift: fields are added, dropped or retyped by season.

The feed has one row per line, with the ``dataset``, the ``season`` and the raw text in ``payload``.
Lines that are not exactly one JSON object are skipped; the quarantine job reports them.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cached_property, reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, collect_list, expr, struct, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    NullType,
    StringType,
    StructField,
    StructType,
)

from seasonlake.conventions import SEASON_COLUMN
from seasonlake.functions import json_lines
from seasonlake.functions.casts import cast_value
from seasonlake.functions.names import quote_identifier
from seasonlake.operators.batches import cast_to_schema, filter_seasons
from seasonlake.operators.schema import evolve_schema, resolve_stored_names
from seasonlake.sources.base import Batch, column_names

_TYPES = {
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "string": StringType(),
}


class JsonFeed:
    """Source for one dataset's JSON lines, given as a DataFrame or a callable that returns one.

    The season and ``keep`` columns come from the feed and override JSON fields of the same name.
    """

    def __init__(
        self, lines: DataFrame | Callable[[], DataFrame], keep: Sequence[str] = ()
    ):
        self._given, self._keep = lines, keep

    @cached_property
    def _lines(self) -> DataFrame:
        return self._given if isinstance(self._given, DataFrame) else self._given()

    def read(self) -> DataFrame:
        return self.read_batches(self.batches(), StructType())

    def batches(
        self,
        seasons: Iterable[int] | None = None,
        table_schema: StructType | None = None,
    ) -> list[Batch]:
        keep_fields = [self._lines.schema[name] for name in self._keep]
        passthrough_schema = StructType(
            [StructField(SEASON_COLUMN, IntegerType()), *keep_fields]
        )
        return _describe_seasons(
            filter_seasons(self._lines, seasons), passthrough_schema
        )

    def read_batches(
        self, batches: Sequence[Batch], table_schema: StructType
    ) -> DataFrame:
        """Read all batches in a single scan, casting each line's fields using its season's schema."""
        table_schema = reduce(
            evolve_schema, (batch.schema for batch in batches), table_schema
        )
        passthrough_columns = [SEASON_COLUMN, *self._keep]
        names = [
            name for name in column_names(batches) if name not in passthrough_columns
        ]
        lines_df = filter_seasons(self._lines, [batch.season for batch in batches])
        tokens_df, token_columns = _extract_tokens(
            lines_df, names, keep=passthrough_columns
        )
        field_exprs = [
            _cast_field_sql(token, name, batches, table_schema[stored_name])
            for token, name, stored_name in zip(
                token_columns, names, resolve_stored_names(names, table_schema)
            )
        ]
        return cast_to_schema(
            tokens_df.selectExpr(*passthrough_columns, *field_exprs), table_schema
        )


def filter_dataset_lines(feed_df: DataFrame, dataset: str) -> DataFrame:
    """Return the lines that belong to ``dataset``."""
    return feed_df.filter(col("dataset") == dataset)


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add an ``is_object`` flag and, where it is true, a ``members`` map of the JSON fields."""
    # Spark would re-evaluate a projected parse in every filter on it; a generator runs it once.
    parse_expr = f"explode(array({json_lines.parse_line('payload')})) AS parsed"
    parsed_df = lines_df.selectExpr("*", parse_expr)
    return parsed_df.selectExpr(
        "* EXCEPT (parsed)",
        f"{json_lines.is_object('parsed')} AS is_object",
        f"{json_lines.extract_members('parsed')} AS members",
    )


def validate_lines(
    lines_df: DataFrame, numeric_fields: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add a ``reason`` column with each line's first validation failure, or null if it is valid.

    The reason is ``empty``, ``not_object``, or ``bad_number`` if one of the dataset's
    ``numeric_fields`` is neither a number nor null. Quoted numbers count as strings.
    """
    reason = when(expr("coalesce(payload, '') = ''"), "empty")
    reason = reason.when(~col("is_object"), "not_object")
    for dataset, names in numeric_fields.items():
        for name in names:
            is_number = expr(
                json_lines.is_number(json_lines.get_member_token("members", name))
            )
            reason = reason.when((col("dataset") == dataset) & ~is_number, "bad_number")
    return (
        parse_lines(lines_df).withColumn("reason", reason).drop("is_object", "members")
    )


def parse_valid_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines that are a single JSON object, with the parsed ``members`` map."""
    return parse_lines(lines_df).filter("is_object").drop("is_object")


def read_json_fields(
    lines_df: DataFrame, schema: StructType, keep: Sequence[str] = (SEASON_COLUMN,)
) -> DataFrame:
    """Parse each valid line into a row with the ``keep`` columns followed by the ``schema`` fields.

    Fields that are missing, null or of the wrong type are read as null.
    """
    tokens_df, token_columns = _extract_tokens(lines_df, schema.names, keep)
    field_exprs = [
        f"{json_lines.cast_token(token, field.dataType)} AS {quote_identifier(field.name)}"
        for token, field in zip(token_columns, schema)
    ]
    return tokens_df.selectExpr(*keep, *field_exprs)


def profile_json_fields(lines_df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Profile the JSON fields of all valid lines in each group, in a single aggregation.

    Return one row per group and ``column_name``, with the inferred ``data_type``, the number of
    lines where the field is present (``n_present``), non-null (``n_filled``) and fractional
    (``n_fractions``), and its minimum ``position`` in a line. ``n_lines_opened`` counts the lines
    that start with the field. Empty objects produce a row with a null name, so that this count
    sums to the total number of valid lines.
    """
    entries_df = parse_valid_lines(lines_df).selectExpr(
        *group_by, "posexplode_outer(members) AS (place, key, token)"
    )
    agg_exprs = [
        f"{json_lines.decode_member_name('key')} AS column_name",
        f"{json_lines.infer_token_type('token')} AS data_type",
        "count(*) AS n_present",
        "count(token) AS n_filled",
        f"count_if({json_lines.has_fraction('token')}) AS n_fractions",
        "min(place) AS position",
        "count_if(coalesce(place, 0) = 0) AS n_lines_opened",
    ]
    return entries_df.groupBy(*group_by, "key").agg(*map(expr, agg_exprs)).drop("key")


def _extract_tokens(
    lines_df: DataFrame, names: Sequence[str], keep: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Return the valid lines with one token column per named field, and the token column names."""
    token_columns = [f"_token_{i}" for i in range(len(names))]
    token_exprs = [
        f"{json_lines.get_member_token('members', n)} AS {c}"
        for n, c in zip(names, token_columns)
    ]
    return parse_valid_lines(lines_df).selectExpr(*keep, *token_exprs), token_columns


def _cast_field_sql(
    token: str, name: str, batches: Sequence[Batch], target_field: StructField
) -> str:
    """Return SQL that parses field ``name`` as its season's type and casts it to the target type."""
    seasons_by_type: dict[DataType, list[str]] = {}
    for batch in batches:
        if name in batch.schema.names:
            seasons_by_type.setdefault(batch.schema[name].dataType, []).append(
                str(batch.season)
            )
    cases = [
        f"WHEN {SEASON_COLUMN} IN ({', '.join(seasons)}) "
        f"THEN {cast_value(json_lines.cast_token(token, source_type), source_type, target_field.dataType, name)}"
        for source_type, seasons in seasons_by_type.items()
    ]
    return f"CASE {' '.join(cases)} END AS {quote_identifier(target_field.name)}"


def _describe_seasons(
    lines_df: DataFrame, passthrough_schema: StructType
) -> list[Batch]:
    """Build one batch per season, collecting only one row of per-season statistics for each field."""
    stats = struct(SEASON_COLUMN, "position", "data_type", "n_filled", "n_lines_opened")
    profile_df = (
        profile_json_fields(lines_df, [SEASON_COLUMN])
        .groupBy("column_name")
        .agg(collect_list(stats))
    )
    stats_by_season: dict[int, dict[str | None, Row]] = defaultdict(dict)
    for name, season_stats in profile_df.collect():
        for field_stats in season_stats:
            stats_by_season[field_stats[SEASON_COLUMN]][name] = field_stats
    return [
        _build_batch(season, stats_by_season[season], passthrough_schema)
        for season in sorted(stats_by_season)
    ]


def _build_batch(
    season: int, stats_by_field: dict[str | None, Row], passthrough_schema: StructType
) -> Batch:
    """Build a season's batch. All-null fields get ``NullType``, so they match any target type."""
    entries = [
        (s.position, n, s)
        for n, s in stats_by_field.items()
        if n not in (None, *passthrough_schema.names)
    ]
    fields = [
        StructField(name, _TYPES[stats.data_type] if stats.n_filled else NullType())
        for _, name, stats in sorted(entries)
    ]
    schema = StructType([*passthrough_schema, *fields])
    return Batch(
        season, schema, sum(stats.n_lines_opened for stats in stats_by_field.values())
    )
