"""DuckDB SQL reference implementations of the sources, used to build the jobs' expected results.

The dataset lists are duplicated on purpose, so that a mistake in the loader's lists fails a test.
"""

JSON_DATASETS = ("seasonal_rosters", "depth_charts")
PERIODIC_TABLES = "pbp_data weekly_data seasonal_data weekly_rosters schedules injuries snap_counts".split()

# Ordered fields of each CSV dataset. Fields without a type suffix are strings.
CSV_SCHEMAS = {
    "win_totals": "market_id season:int team book win_line:double over_odds:int under_odds:int",
    "sc_lines": "game_id season:int week:int side book spread:double odds:int",
    "officials": "game_id season:int off_pos official_id official_name",
    "draft_picks": "season:int draft_round:int pick:int team player_id player_name position college",
    "draft_values": "chart pick:int pick_value:double",
    "combine_data": (
        "season:int ref_id player_name position school ht wt:int forty:double bench:int "
        "vertical:double"
    ),
}

_OTHER_SNAPSHOTS = ("team_desc", "player_ids", "qbr_nfl", "qbr_college")

# Each dataset's key, target table and load mode.
FOOTBALL_DATASET_SPECS = [
    (key, "teams" if key == "team_desc" else key.removesuffix("_data"), mode)
    for mode, keys in (
        ("periodic", (*PERIODIC_TABLES, *JSON_DATASETS)),
        ("snapshot", (*CSV_SCHEMAS, *_OTHER_SNAPSHOTS)),
    )
    for key in keys
]

IS_JSON_OBJECT = "coalesce(json_type(TRY_CAST(payload AS JSON)) = 'OBJECT', false)"

JSON_OBJECTS = f"""(
SELECT line_id, dataset, season, TRY_CAST(payload AS JSON) AS line
FROM json_feed WHERE {IS_JSON_OBJECT}
)"""

MEMBER_PROFILE = f"""(
SELECT dataset, season, key AS column_name,
       CASE WHEN bool_and(is_whole) FILTER (type <> 'NULL') THEN 'bigint'
            WHEN bool_and(number IS NOT NULL) FILTER (type <> 'NULL') THEN 'double'
            WHEN bool_and(type = 'BOOLEAN') FILTER (type <> 'NULL') THEN 'boolean'
            ELSE 'string' END AS data_type,
       count(*) AS n_present,
       count(*) FILTER (type <> 'NULL') AS n_filled,
       count(*) FILTER (number <> floor(number)) AS n_fractions
FROM (
    SELECT dataset, season, m.key, m.type,
           m.type LIKE '%BIGINT' AND TRY_CAST(m.value AS BIGINT) IS NOT NULL AS is_whole,
           CASE WHEN m.type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN TRY_CAST(m.value AS DOUBLE) END AS number
    FROM {JSON_OBJECTS} AS o, json_each(o.line) AS m
    QUALIFY row_number() OVER (PARTITION BY line_id, m.key ORDER BY m.id DESC) = 1
)
GROUP BY dataset, season, key
)"""

_FLOAT_COLUMNS = {
    "pbp_data": (
        "down yardline_100 yards_gained penalty_yards epa air_yards yards_after_catch time_to_throw"
    ),
    "weekly_data": (
        "passing_yards rushing_yards receiving_yards receiving_air_yards target_share "
        "air_conversion fantasy_points"
    ),
    "seasonal_data": (
        "passing_yards rushing_yards receiving_yards receiving_air_yards target_share "
        "fantasy_points"
    ),
    "weekly_rosters": "height weight",
    "schedules": "spread_line total_line temperature wind",
    "snap_counts": "offense_pct defense_pct",
    "player_ids": "draft_year",
    "qbr": "qbr_total pts_added",
}

_CSV_FIELD = r'("(?:[^"]|"")*"|[^",\r\n]*)'
_PLAIN_NUMBER = {"int": "-?[0-9]{1,9}", "double": r"-?[0-9]{1,9}(\.[0-9]+)?"}


def without_nans(table: str) -> str:
    """Return SQL for a source table with NaN values replaced by null."""
    float_columns = _FLOAT_COLUMNS.get(table, "").split()
    # DuckDB may evaluate isnan() from Parquet statistics, which exclude NaN, so compare as strings.
    replacements = ", ".join(
        f"if({name}::VARCHAR LIKE '%nan', NULL, {name}) AS {name}"
        for name in float_columns
    )
    return (
        f"(SELECT * REPLACE ({replacements}) FROM {table})" if float_columns else table
    )


def csv_fields(dataset: str, fetch_no: int = 2) -> dict[str, str]:
    """Return a mapping of field name to type for one download."""
    dropped_field = " source_note" if (dataset, fetch_no) == ("win_totals", 1) else ""
    fields = (
        field.partition(":") for field in (CSV_SCHEMAS[dataset] + dropped_field).split()
    )
    return {name: dtype or "string" for name, _, dtype in fields}


def checked_csv_lines(dataset: str, fetch_no: int, fetch_condition: str) -> str:
    """Return SQL that splits a dataset's lines into string fields and adds any reject ``reason``."""
    fields = csv_fields(dataset, fetch_no)
    record_pattern = "^" + ",".join([_CSV_FIELD] * len(fields)) + "$"
    string_exprs = ", ".join(
        f"""nullif(nullif(CASE WHEN raw.{name} LIKE '"%' THEN replace(raw.{name}[2:-2], '""', '"')
            ELSE raw.{name} END, ''), 'NA') AS {name}"""
        for name in fields
    )
    has_invalid_number = " OR ".join(
        f"NOT regexp_full_match({name}, '{_PLAIN_NUMBER[dtype]}')"
        for name, dtype in fields.items()
        if dtype in _PLAIN_NUMBER
    )
    return f"""(
SELECT *, CASE WHEN coalesce(payload, '') = '' THEN 'empty'
               WHEN payload = '{",".join(fields)}' THEN 'header'
               WHEN NOT regexp_matches(payload, '{record_pattern}') THEN 'bad_fields'
               WHEN {has_invalid_number} THEN 'bad_number' END AS reason
FROM (SELECT line_id, dataset, payload, {string_exprs}
      FROM (SELECT *, regexp_extract(payload, '{record_pattern}', {list(fields)}) AS raw
            FROM csv_feed WHERE dataset = '{dataset}' AND fetch_no {fetch_condition}))
)"""


def csv_records(dataset: str, fetch_no: int = 2, keep: str = "") -> str:
    """Return SQL for one download's valid records: the ``keep`` columns, then the typed fields."""
    fields = csv_fields(dataset, fetch_no)
    cast_exprs = ", ".join(
        f"TRY_CAST({name} AS {dtype}) AS {name}" for name, dtype in fields.items()
    )
    lines_sql = checked_csv_lines(dataset, fetch_no, f"= {fetch_no}")
    return f"(SELECT {keep and keep + ','} {cast_exprs} FROM {lines_sql} WHERE reason IS NULL)"


def non_null_counts(table: str, season_filter: str = "true") -> str:
    """Return SQL for a source table's type, row count and non-null count per season and column."""
    return f"""(
SELECT batch AS season, column_name, n_rows, n_filled,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                        WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'VARCHAR[]' THEN 'array<string>'
                        ELSE lower(column_type) END AS data_type
FROM (UNPIVOT (SELECT season AS batch, count(*) AS n_rows, count(COLUMNS(*))
               FROM {table} WHERE {season_filter} GROUP BY season)
      ON COLUMNS(* EXCLUDE (batch, n_rows)) INTO NAME column_name VALUE n_filled)
JOIN (DESCRIBE SELECT * FROM {table}) USING (column_name)
)"""
