"""Expected results of the predefined load jobs, as DuckDB SQL over the source tables."""

from seasonlake.sources.expected_sql import (
    FOOTBALL_DATASET_SPECS,
    JSON_DATASETS,
    JSON_OBJECTS,
    CSV_SCHEMAS,
    MEMBER_PROFILE,
    csv_records,
    non_null_counts,
    without_nans,
)

FIRST_RUN_TIME = "TIMESTAMP '2025-01-01'"
SECOND_RUN_TIME = "TIMESTAMP '2025-01-02'"
THIRD_RUN_TIME = "TIMESTAMP '2025-01-03'"
SEASON_RANGE_FILTER = "season BETWEEN 1999 AND 2024"


def loaded_rows_sql(
    table: str,
    columns: str = "*",
    stamp: str = FIRST_RUN_TIME,
    where: str = SEASON_RANGE_FILTER,
) -> str:
    """Build a query for a source table's rows as they should be stored after a load."""
    return f"SELECT {columns}, {stamp} AS _date_loaded FROM {without_nans(table)} WHERE {where}"


def load_timestamp_sql(season: int, stamp: str = SECOND_RUN_TIME) -> str:
    """Build a load timestamp expression: the first run time before ``season``, else ``stamp``."""
    return f"CASE WHEN season < {season} THEN {FIRST_RUN_TIME} ELSE {stamp} END"


def _csv_snapshot_sql(dataset: str) -> str:
    return f"SELECT *, {FIRST_RUN_TIME} AS _date_loaded FROM {csv_records(dataset)}"


def _source_rows_sql(key: str) -> str:
    if key in JSON_DATASETS:
        return f"(SELECT * FROM {JSON_OBJECTS} WHERE dataset = '{key}')"
    if key.startswith("qbr_"):
        level = key.removeprefix("qbr_")
        return f"(SELECT * FROM qbr WHERE level = '{level}' AND frequency = 'weekly')"
    return csv_records(key) if key in CSV_SCHEMAS else key


def _dataset_report_sql(
    key: str, table: str, mode: str, stamp: str = FIRST_RUN_TIME
) -> str:
    season_expr = (
        "NULL::INTEGER"
        if key in ("draft_values", "team_desc", "player_ids")
        else "season"
    )
    return f"""
SELECT '{key}' AS dataset, '{table}' AS table_name, '{mode}' AS mode, count(*) AS n_rows,
       min({season_expr}) AS first_season, max({season_expr}) AS last_season, max({stamp}) AS _date_loaded
FROM {_source_rows_sql(key)} WHERE {SEASON_RANGE_FILTER if mode == "periodic" else "true"}"""


_SNAPSHOT_DATASETS = [
    dataset for dataset in FOOTBALL_DATASET_SPECS if dataset[2] == "snapshot"
]

STORED_PLAYS = loaded_rows_sql("pbp_data")
STORED_WEEKLY = loaded_rows_sql("weekly_data")
STORED_SEASONAL = loaded_rows_sql("seasonal_data")
STORED_WEEKLY_ROSTERS = loaded_rows_sql("weekly_rosters")
STORED_SCHEDULES = loaded_rows_sql("schedules")
STORED_INJURIES = loaded_rows_sql("injuries")
STORED_SNAP_COUNTS = loaded_rows_sql("snap_counts")

STORED_SEASONAL_ROSTERS = f"""
SELECT season, line->>'team' AS team, line->>'player_id' AS player_id,
       line->>'player_name' AS player_name, line->>'position' AS position,
       line->>'jersey_number' AS jersey_number, (line->>'height')::DOUBLE AS height,
       round_even((line->>'weight')::DOUBLE, 0)::BIGINT AS weight, line->>'college' AS college,
       (line->>'rookie')::BOOLEAN AS rookie, line->>'draft club' AS draft_club,
       {FIRST_RUN_TIME} AS _date_loaded
FROM {_source_rows_sql("seasonal_rosters")} WHERE {SEASON_RANGE_FILTER}
"""

STORED_DEPTH_CHARTS = f"""
SELECT season, (line->>'week')::BIGINT AS week, line->>'club_code' AS club_code,
       line->>'team' AS team, line->>'player_id' AS player_id, line->>'full_name' AS full_name,
       line->>'position' AS position, line->>'depth_team' AS depth_team,
       round_even((line->>'jersey_number')::DOUBLE, 0)::BIGINT AS jersey_number,
       line->>'formation' AS formation, (line->>'$."pos.slot"')::BIGINT AS pos_slot,
       line->>'desc' AS description, {FIRST_RUN_TIME} AS _date_loaded
FROM {_source_rows_sql("depth_charts")} WHERE {SEASON_RANGE_FILTER}
"""

STORED_WIN_TOTALS = _csv_snapshot_sql("win_totals")
STORED_SPREADS = _csv_snapshot_sql("sc_lines")
STORED_OFFICIALS = _csv_snapshot_sql("officials")
STORED_DRAFT_PICKS = _csv_snapshot_sql("draft_picks")
STORED_DRAFT_VALUES = _csv_snapshot_sql("draft_values")
STORED_COMBINE = _csv_snapshot_sql("combine_data")
STORED_TEAMS = loaded_rows_sql("team_desc", where="true")
STORED_PLAYER_IDS = loaded_rows_sql("player_ids", where="true")
STORED_PRO_RATINGS = loaded_rows_sql(
    "qbr", where="level = 'nfl' AND frequency = 'weekly'"
)
_COLLEGE_WEEKLY_FILTER = "level = 'college' AND frequency = 'weekly'"
STORED_COLLEGE_RATINGS = loaded_rows_sql("qbr", where=_COLLEGE_WEEKLY_FILTER)
REPUBLISHED_COLLEGE_RATINGS = loaded_rows_sql(
    "qbr", stamp=SECOND_RUN_TIME, where=_COLLEGE_WEEKLY_FILTER
)

WIN_TOTALS_AFTER_EACH_LOAD = f"""
SELECT 1 AS after_load, market_id, season, team, win_line, 9 AS n_columns,
       {FIRST_RUN_TIME} AS _date_loaded
FROM {csv_records("win_totals", 1)}
UNION ALL
SELECT 2, market_id, season, team, win_line, 8, {SECOND_RUN_TIME} FROM {csv_records("win_totals", 2)}
"""

_SEASON_TOTAL_COLUMNS = "player_id, season, season_type, games, fantasy_points"
ORIGINAL_AND_ARCHIVED_TOTALS = " UNION ALL ".join(
    loaded_rows_sql(
        "seasonal_data", f"'{namespace}' AS schema_name, {_SEASON_TOTAL_COLUMNS}", stamp
    )
    for namespace, stamp in (("lake", FIRST_RUN_TIME), ("archive", SECOND_RUN_TIME))
)

DEFAULT_RUN_REPORT = " UNION ALL ".join(
    _dataset_report_sql(*dataset) for dataset in FOOTBALL_DATASET_SPECS
)
YEARLY_UPDATE_REPORT = " UNION ALL ".join(
    _dataset_report_sql(
        key,
        table,
        mode,
        load_timestamp_sql(2024) if mode == "periodic" else SECOND_RUN_TIME,
    )
    for key, table, mode in FOOTBALL_DATASET_SPECS
)


def _updated_tables_sql(key: str, table: str, mode: str) -> str:
    source_sql = _source_rows_sql(key)
    stamp = load_timestamp_sql(2023)
    if mode == "snapshot":
        return f"""
SELECT 'lake' AS schema_name, table_name, _date_loaded, n_rows, first_season, last_season,
       (SELECT count(*) FROM (DESCRIBE SELECT * FROM {source_sql}))::INT AS n_columns
FROM ({_dataset_report_sql(key, table, mode, SECOND_RUN_TIME)}) WHERE n_rows > 0"""
    columns_sql = f"SELECT season, column_name FROM {non_null_counts(key, SEASON_RANGE_FILTER)} WHERE n_filled > 0"
    if key in JSON_DATASETS:
        columns_sql = f"""SELECT season, unnest(['season', column_name]) AS column_name
                      FROM {MEMBER_PROFILE} WHERE dataset = '{key}' AND {SEASON_RANGE_FILTER}"""
    return f"""(
WITH batches AS (SELECT season, count(*) AS n FROM {source_sql} WHERE {SEASON_RANGE_FILTER} GROUP BY season),
present AS ({columns_sql})
SELECT 'lake' AS schema_name, '{table}' AS table_name, {stamp} AS _date_loaded,
       sum(n)::BIGINT AS n_rows, min(season) AS first_season, max(season) AS last_season,
       (SELECT count(DISTINCT column_name) FROM present)::INT AS n_columns
FROM batches GROUP BY _date_loaded
UNION ALL
SELECT 'lake_staging', '{table}', {stamp}, n, season, season, count(DISTINCT column_name)::INT
FROM batches JOIN present USING (season)
WHERE season = (SELECT max(season) FROM batches HAVING count(*) > 1) GROUP BY season, n)"""


TABLES_AFTER_UPDATE = " UNION ALL ".join(
    _updated_tables_sql(*dataset) for dataset in FOOTBALL_DATASET_SPECS
)

SNAPSHOT_TABLE_SIZES = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, count(*) AS n_rows,
       (SELECT count(*) + 1 FROM (DESCRIBE SELECT * FROM {_source_rows_sql(key)}))::INT AS n_columns,
       max({FIRST_RUN_TIME}) AS _date_loaded
FROM {_source_rows_sql(key)}""" for key, table, _ in _SNAPSHOT_DATASETS)

SELECTED_INJURY_SEASONS = f"""
SELECT 'injuries' AS table_name, season, count(*) AS n_rows,
       count(DISTINCT player_id) AS n_players, {FIRST_RUN_TIME} AS _date_loaded
FROM injuries WHERE season BETWEEN 2016 AND 2022 GROUP BY season
"""


def rows_per_run_sql(*loads: tuple[str, str, str]) -> str:
    """Build a row count query for loads given as (target table, source table, load timestamp)."""
    return " UNION ALL ".join(
        f"""
SELECT '{table}' AS table_name, {stamp} AS _date_loaded, count(*) AS n_rows FROM {source}
WHERE {"true" if source in ("team_desc", "player_ids") else SEASON_RANGE_FILTER} HAVING count(*) > 0"""
        for table, source, stamp in loads
    )


ROWS_AFTER_PARTIAL_RERUN = rows_per_run_sql(
    ("schedules", "schedules", FIRST_RUN_TIME),
    ("schedules", "schedules", SECOND_RUN_TIME),
    ("injuries", "injuries", FIRST_RUN_TIME),
    ("teams", "team_desc", SECOND_RUN_TIME),
    ("player_ids", "player_ids", FIRST_RUN_TIME),
)

STORED_COLUMNS = f"""
SELECT 'schedules' AS table_name, column_name, data_type
FROM {non_null_counts("schedules", SEASON_RANGE_FILTER)} WHERE n_filled > 0
UNION SELECT 'weekly_rosters', column_name, data_type
FROM {non_null_counts("weekly_rosters", SEASON_RANGE_FILTER)} WHERE n_filled > 0
UNION SELECT 'player_ids', column_name, data_type
FROM {non_null_counts("(SELECT *, 0 AS season FROM player_ids)")} WHERE column_name <> 'season'
UNION SELECT unnest(['schedules', 'weekly_rosters', 'player_ids']), '_date_loaded', 'timestamp'
"""

PLAYS_AFTER_YEARLY_UPDATE = loaded_rows_sql(
    "pbp_data",
    "game_id, play_id, season, posteam, epa, run_lane, run_location, was_pressure",
    load_timestamp_sql(2024),
)

ROSTERS_AFTER_RESTART = loaded_rows_sql(
    "weekly_rosters",
    "player_id, season, week, team, weight, college, headshot_url",
    load_timestamp_sql(2021),
)

_SNAP_COUNT_COLUMNS = (
    "game_id, ref_id, season, week, team, offense_snaps, offense_pct, st_snaps"
)
SNAP_COUNTS_AFTER_RERUN = f"""
{loaded_rows_sql("snap_counts", _SNAP_COUNT_COLUMNS)}
UNION ALL {loaded_rows_sql("snap_counts", _SNAP_COUNT_COLUMNS, SECOND_RUN_TIME, "season BETWEEN 2022 AND 2024")}
"""

STAGED_ROSTERS = loaded_rows_sql(
    "weekly_rosters",
    f"""player_id, season, week, team, status, height,
    (SELECT count(*) + 1 FROM {non_null_counts("weekly_rosters", "season = 2022")}
     WHERE n_filled > 0)::INT AS n_columns""",
    SECOND_RUN_TIME,
    "season = 2022",
)

EVOLVED_PLAY_COLUMNS = f"""
WITH columns AS (
    SELECT column_name, data_type, min(season) = 2016 AS added
    FROM {non_null_counts("pbp_data", "season BETWEEN 1999 AND 2005 OR season = 2016")}
    WHERE n_filled > 0 GROUP BY ALL
), fill AS (
    SELECT column_name, sum(n_rows)::BIGINT AS n_rows, sum(n_filled)::BIGINT AS n_filled
    FROM {non_null_counts(without_nans("pbp_data"), "season BETWEEN 1999 AND 2005")} GROUP BY ALL
)
SELECT * FROM columns JOIN fill USING (column_name)
UNION ALL SELECT '_date_loaded', 'timestamp', false, max(n_rows), max(n_rows) FROM fill
"""

RETYPED_ROSTERS = loaded_rows_sql(
    "weekly_rosters",
    """player_id, season::BIGINT AS season, week::VARCHAR AS week,
    birth_date::TIMESTAMP AS birth_date, height::DOUBLE AS height,
    round_even(weight, 0)::INT AS weight, years_exp::DOUBLE AS years_exp""",
)

REJECTED_ROSTER_SEASONS = f"""
SELECT season, n_offered, CASE WHEN refused_column IS NULL THEN n_offered ELSE 0 END AS n_stored,
       CASE WHEN refused_column IS NULL THEN 'loaded' ELSE 'refused' END AS status, refused_column
FROM (
    SELECT season, count(*) AS n_offered,
           min(CASE WHEN json_type(line, 'height') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
                    THEN 'height'
                    WHEN json_type(line, 'weight') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
                    THEN 'weight' END) AS refused_column
    FROM {_source_rows_sql("seasonal_rosters")} GROUP BY season
)
"""

_DOWNCAST_YARD_COLUMNS = """passing_yards::FLOAT AS passing_yards, rushing_yards::FLOAT AS rushing_yards,
    receiving_yards::FLOAT AS receiving_yards, receiving_air_yards::FLOAT AS receiving_air_yards,
    target_share::FLOAT AS target_share"""

DOWNCAST_WEEKLY = loaded_rows_sql(
    "weekly_data",
    f"""player_id, season, week, game_id, targets, {_DOWNCAST_YARD_COLUMNS},
    air_conversion::FLOAT AS air_conversion, fantasy_points::FLOAT AS fantasy_points""",
)

DOWNCAST_SEASON_TOTALS = f"""
SELECT * REPLACE ({_DOWNCAST_YARD_COLUMNS}, fantasy_points::FLOAT AS fantasy_points)
FROM {without_nans("seasonal_data")}
"""

PLAYS_WITH_MERGED_LOCATION = loaded_rows_sql(
    "pbp_data",
    "game_id, play_id, season, play_type, coalesce(run_location, run_lane) AS run_location",
)

PLAY_COLUMN_FILL_RATES = f"""
SELECT season, column_name, n_rows, n_filled, n_filled / n_rows AS fill_rate
FROM {non_null_counts(without_nans("pbp_data"), SEASON_RANGE_FILTER)}
"""

VERIFIED_WEEKLY_SEASONS = f"""
SELECT season, count(*) AS n_source, count(*) AS n_stored, true AS identical
FROM weekly_data WHERE {SEASON_RANGE_FILTER} GROUP BY season
"""

CONCURRENT_READ_COUNTS = f"""
SELECT season, count(*) AS n_rows, count(*) AS fewest_seen, count(*) AS most_seen,
       true AS always_whole, true AS hidden_in_mid_write, true AS seen_after_commit
FROM pbp_data WHERE {SEASON_RANGE_FILTER} GROUP BY season
"""

OFFICIALS = f"SELECT * FROM {csv_records('officials')}"
DRAFT_PICKS = f"SELECT * FROM {csv_records('draft_picks')}"
SEASON_TOTALS = "SELECT * FROM seasonal_data"
WEEKLY_IN_RANGE = f"SELECT * FROM weekly_data WHERE {SEASON_RANGE_FILTER}"
TIMESTAMPED_SNAP_COUNTS = f"SELECT *, {FIRST_RUN_TIME} AS _date_loaded FROM snap_counts"
RATINGS_WITHOUT_NANS = f"SELECT * FROM {without_nans('qbr')}"
SCHEDULES_AS_SNAPSHOT = loaded_rows_sql(
    "schedules", stamp=SECOND_RUN_TIME, where="true"
)

REGISTRY_WITH_JSON_ALIASES = f"""
SELECT * REPLACE (to_json(aliases)::VARCHAR AS aliases) FROM {without_nans("player_ids")}
"""

PLAYS_OF_2009 = """
SELECT * EXCLUDE (run_location, offense_players, time_to_throw, was_pressure)
FROM pbp_data WHERE season = 2009
"""

DEPTH_CHARTS_OF_2019 = f"""
SELECT line_id, season, (line->>'week')::BIGINT AS week, line->>'club_code' AS club_code,
       line->>'player_id' AS player_id, line->>'full_name' AS full_name,
       line->>'position' AS position, (line->>'depth_team')::BIGINT AS depth_team,
       (line->>'jersey_number')::DOUBLE AS jersey_number, line->>'formation' AS formation,
       (line->>'$."pos.slot"')::BIGINT AS pos_slot
FROM {_source_rows_sql("depth_charts")} WHERE season = 2019
"""

REGULAR_SEASON_RECEIVERS = f"""
SELECT player_id, season, week, season_type, position, game_id, targets, receiving_yards,
       target_share
FROM {without_nans("weekly_data")} WHERE season_type = 'REG' AND position = 'WR'
"""

SEASON_TOTALS_IN_WEEKLY_COLUMNS = """
SELECT * FROM weekly_data WHERE false UNION ALL BY NAME SELECT * EXCLUDE (games) FROM seasonal_data
"""

COMPACT_PLAYS = f"""
SELECT * REPLACE (
    play_id::INT AS play_id, season::SMALLINT AS season,
    if(down % 1 = 0, down::BIGINT::VARCHAR, down::VARCHAR) AS down,
    round_even(yards_gained, 0)::SMALLINT AS yards_gained, epa::FLOAT AS epa,
    round_even(time_to_throw, 0)::INT AS time_to_throw, time_of_day::DATE AS time_of_day
)
FROM {without_nans("pbp_data")}
"""

STORED_MEMBER_COLUMNS = f"""
WITH members AS (SELECT * FROM {MEMBER_PROFILE} WHERE {SEASON_RANGE_FILTER})
SELECT dataset AS table_name, column_name, arg_min(data_type, season) AS data_type
FROM members GROUP BY ALL
UNION SELECT dataset, 'season', 'int' FROM members
UNION SELECT dataset, '_date_loaded', 'timestamp' FROM members
"""

NEW_DEPTH_CHART_COLUMNS = f"""
WITH members AS (SELECT * FROM {MEMBER_PROFILE} WHERE dataset = 'depth_charts')
SELECT dataset AS table_name, column_name, data_type FROM members
WHERE season = 2024
  AND column_name NOT IN (SELECT column_name FROM members WHERE season BETWEEN 1999 AND 2023)
"""

EVOLVED_WIN_TOTALS = (
    f"SELECT *, NULL::VARCHAR AS source_note FROM {csv_records('win_totals')}"
)

BOTH_WIN_TOTAL_DOWNLOADS = f"""
SELECT 2 AS fetch_no, * FROM {csv_records("win_totals", 2)}
UNION ALL BY NAME SELECT 1 AS fetch_no, * FROM {csv_records("win_totals", 1)}
"""

SEASON_TOTALS_AND_WEEKS = (
    "SELECT * FROM seasonal_data UNION ALL BY NAME SELECT * FROM weekly_data"
)
