"""DuckDB queries that compute the expected results of the quality checks from the source tables."""

from seasonlake.sources.expected_sql import (
    IS_JSON_OBJECT,
    JSON_DATASETS,
    JSON_OBJECTS,
    CSV_SCHEMAS,
    MEMBER_PROFILE,
    PERIODIC_TABLES,
    checked_csv_lines,
    csv_records,
    non_null_counts,
    without_nans,
)

# Keys and columns the checks must cover, duplicated here so an implementation mistake fails a test.
NATURAL_KEYS = {
    "pbp_data": ("game_id", "play_id"),
    **dict.fromkeys(
        ("weekly_data", "weekly_rosters", "injuries"), ("player_id", "week")
    ),
    "snap_counts": ("game_id", "ref_id"),
}
FOREIGN_KEYS = (
    ("pbp_data", "game_id", "schedules", "game_id"),
    ("pbp_data", "posteam", "team_desc", "team_abbr"),
    ("pbp_data", "passer_player_id", "player_ids", "player_id"),
    ("pbp_data", "rusher_player_id", "player_ids", "player_id"),
    ("pbp_data", "receiver_player_id", "player_ids", "player_id"),
    ("weekly_data", "player_id", "player_ids", "player_id"),
    ("weekly_rosters", "team", "team_desc", "team_abbr"),
    ("snap_counts", "game_id", "schedules", "game_id"),
    ("snap_counts", "ref_id", "player_ids", "ref_id"),
)
PLAY_KEYS = (
    "game_id",
    "posteam",
    "passer_player_id",
    "rusher_player_id",
    "receiver_player_id",
)
PLAY_CODES = ("play_type", "season_type", "posteam", "shotgun", "run_location")

_BAD_CSV_LINES = " UNION ALL ".join(
    f"""SELECT 'csv_feed', line_id, dataset, reason, payload
    FROM {checked_csv_lines(dataset, fetch_no, fetch_filter)} WHERE reason IS NOT NULL"""
    for dataset in CSV_SCHEMAS
    for fetch_no, fetch_filter in ((1, "= 1"), (2, "<> 1"))
)

BAD_FEED_LINES = f"""
SELECT 'json_feed' AS feed, line_id, dataset,
       CASE WHEN coalesce(payload, '') = '' THEN 'empty' ELSE 'not_object' END AS reason, payload
FROM json_feed WHERE NOT {IS_JSON_OBJECT}
UNION ALL
SELECT 'csv_feed', line_id, dataset,
       CASE WHEN coalesce(payload, '') = '' THEN 'empty' ELSE 'unknown_dataset' END, payload
FROM csv_feed WHERE dataset NOT IN {tuple(CSV_SCHEMAS)}
UNION ALL {_BAD_CSV_LINES}
"""

_LAST_SPREADS = """(
SELECT * FROM {} WHERE game_id IS NOT NULL AND side IS NOT NULL AND book IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY game_id, side, book ORDER BY line_id DESC) = 1
)"""

SPREAD_CHANGES = f"""
SELECT game_id, side, book,
       CASE WHEN a.line_id IS NULL THEN 'added' WHEN b.line_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       a.spread AS old_spread, b.spread AS new_spread, a.odds AS old_odds, b.odds AS new_odds
FROM {_LAST_SPREADS.format(csv_records("sc_lines", 1, "line_id"))} AS a
FULL JOIN {_LAST_SPREADS.format(csv_records("sc_lines", 2, "line_id"))} AS b
USING (game_id, side, book)
WHERE a.line_id IS NULL OR b.line_id IS NULL
   OR a.spread IS DISTINCT FROM b.spread OR a.odds IS DISTINCT FROM b.odds
"""

NEW_COLUMNS = " UNION ALL ".join(
    f"""
SELECT '{table}' AS dataset, column_name, min(season) FILTER (n_filled > 0) AS season, data_type
FROM {non_null_counts(table, "season BETWEEN 1999 AND 2024")} AS f
GROUP BY column_name, data_type HAVING min(f.season) FILTER (n_filled > 0) > min(f.season)"""
    for table in PERIODIC_TABLES
)

BATCH_SCHEMAS = f"SELECT * EXCLUDE (n_fractions) FROM {MEMBER_PROFILE}"

SCHEMA_CHANGES = f"""
WITH members AS {MEMBER_PROFILE},
seasons AS (
    SELECT *, lag(season) OVER (PARTITION BY dataset ORDER BY season) AS previous
    FROM (SELECT DISTINCT dataset, season FROM {JSON_OBJECTS})
),
names AS (SELECT dataset, column_name, min(season) AS debut FROM members GROUP BY ALL)
SELECT s.dataset, s.season, n.column_name,
       CASE WHEN b.data_type IS NULL THEN 'dropped' WHEN a.data_type IS NOT NULL THEN 'retyped'
            WHEN debut = s.season THEN 'added' ELSE 'returned' END AS change,
       a.data_type AS old_type, b.data_type AS new_type
FROM seasons s JOIN names n USING (dataset)
LEFT JOIN members a
       ON a.dataset = s.dataset AND a.column_name = n.column_name AND a.season = s.previous
LEFT JOIN members b
       ON b.dataset = s.dataset AND b.column_name = n.column_name AND b.season = s.season
WHERE s.previous IS NOT NULL AND a.data_type IS DISTINCT FROM b.data_type
"""

TYPE_DRIFT = f"""
WITH members AS (SELECT * FROM {MEMBER_PROFILE} WHERE season >= 1999),
firsts AS (
    SELECT dataset, column_name, arg_min(data_type, season) AS stored_type FROM members GROUP BY ALL
)
SELECT dataset, season, column_name, stored_type, data_type AS batch_type,
       CASE WHEN stored_type = 'string' THEN 'converts'
            WHEN stored_type IN ('bigint', 'double') AND data_type IN ('bigint', 'double')
            THEN 'converts' ELSE 'fails' END AS verdict,
       n_filled AS n_values, CASE stored_type WHEN 'bigint' THEN n_fractions ELSE 0 END AS n_rounded
FROM members JOIN firsts USING (dataset, column_name)
WHERE n_filled > 0 AND data_type <> stored_type
"""

WEEKLY_FLOAT_PROFILE = """
SELECT season, column_name, count(*) - count(x) AS n_null, count(*) FILTER (isnan(x)) AS n_nan,
       count(*) FILTER (isinf(x)) AS n_infinite, count(*) FILTER (isfinite(x)) AS n_finite,
       min(x) FILTER (isfinite(x)) AS min_value, max(x) FILTER (isfinite(x)) AS max_value,
       avg(x) FILTER (isfinite(x)) AS mean_value,
       stddev_samp(x) FILTER (isfinite(x)) AS stddev_value
FROM weekly_data UNPIVOT INCLUDE NULLS (x FOR column_name IN (
    passing_yards, rushing_yards, receiving_yards, receiving_air_yards, target_share,
    air_conversion, fantasy_points))
GROUP BY season, column_name
"""

FREQUENT_PLAY_KEYS = " UNION ALL ".join(f"""
SELECT '{name}' AS column_name, {name} AS frequent_value, count(*) AS n_estimate,
       (SELECT count({name}) FROM pbp_data) AS n_values
FROM pbp_data WHERE {name} IS NOT NULL GROUP BY {name}
HAVING count(*) * 500 >= (SELECT count({name}) FROM pbp_data)""" for name in PLAY_KEYS)

_CODE_SHARES = " UNION ALL ".join(f"""
SELECT '{name}' AS column_name, season, {name}::VARCHAR AS code,
       count(*) / sum(count(*)) OVER (PARTITION BY season) AS share
FROM pbp_data GROUP BY season, {name}""" for name in PLAY_CODES)

PLAY_VALUE_DRIFT = f"""
WITH shares AS ({_CODE_SHARES}),
seasons AS (
    SELECT season, lag(season) OVER (ORDER BY season) AS previous_season
    FROM (SELECT DISTINCT season FROM pbp_data) QUALIFY previous_season IS NOT NULL
),
compared AS (
    SELECT column_name, s.season, previous_season, code,
           coalesce(sum(share) FILTER (h.season = s.season), 0) AS later,
           coalesce(sum(share) FILTER (h.season = previous_season), 0) AS earlier
    FROM seasons s JOIN shares h ON h.season IN (s.season, previous_season)
    GROUP BY column_name, s.season, previous_season, code
)
SELECT column_name, season, previous_season, sum(abs(later - earlier)) / 2 AS distance,
       count(code) FILTER (earlier = 0) AS n_new_values,
       count(code) FILTER (later = 0) AS n_lost_values
FROM compared GROUP BY ALL
"""

_DELIVERED_SEASONS = " UNION ALL ".join(
    [
        f"SELECT dataset, season FROM {JSON_OBJECTS}",
        *(f"SELECT '{table}', season FROM {table}" for table in PERIODIC_TABLES),
    ]
)

SEASON_COVERAGE = f"""
WITH expected AS (
    SELECT dataset, unnest(range(1999, 2025))::INT AS season
    FROM (SELECT unnest({[*PERIODIC_TABLES, *JSON_DATASETS]}) AS dataset)
),
counted AS (SELECT dataset, season, count(*) AS n FROM ({_DELIVERED_SEASONS}) GROUP BY ALL)
SELECT dataset, season, coalesce(n, 0) AS n_rows,
       CASE WHEN n > 0 THEN 'present'
            WHEN count(n) OVER (PARTITION BY dataset ORDER BY season) = 0 THEN 'not_started'
            ELSE 'gap' END AS coverage
FROM expected LEFT JOIN counted USING (dataset, season)
"""

DUPLICATE_KEYS = " UNION ALL ".join(f"""
SELECT '{table}' AS dataset, season, sum(n)::BIGINT AS n_rows,
       coalesce(sum(n) FILTER (NOT keyed), 0)::BIGINT AS n_keyless,
       count(*) FILTER (keyed) AS n_keys, count(*) FILTER (keyed AND n > 1) AS n_repeated_keys,
       count(*) FILTER (keyed AND n_versions > 1) AS n_conflicting_keys
FROM (SELECT season, coalesce({first_key}::VARCHAR <> '' AND {second_key}::VARCHAR <> '', false) AS keyed,
             sum(n_copies) AS n, count(*) AS n_versions
      FROM (SELECT *, count(*) AS n_copies FROM {without_nans(table)} GROUP BY ALL)
      GROUP BY season, {first_key}, {second_key})
GROUP BY season""" for table, (first_key, second_key) in NATURAL_KEYS.items())

ORPHANS = " UNION ALL ".join(f"""
SELECT '{table}' AS dataset, '{column}' AS column_name, {column} AS orphan_value,
       count(*) AS n_rows, min(season) AS first_season, max(season) AS last_season
FROM {table} t
WHERE {column} IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM {lookup_table} l WHERE l.{lookup_column} = t.{column})
GROUP BY {column}""" for table, column, lookup_table, lookup_column in FOREIGN_KEYS)

GAME_COMPLETENESS = """
SELECT game_id, coalesce(n, 0) AS n_plays, home_score, away_score, plays_home_score,
       plays_away_score,
       CASE WHEN s.game_id IS NULL THEN 'unscheduled'
            WHEN home_score IS NULL OR away_score IS NULL THEN 'not_played'
            WHEN n IS NULL THEN 'no_plays'
            WHEN home_score = plays_home_score AND away_score = plays_away_score THEN 'ok'
            ELSE 'score_mismatch' END AS status
FROM schedules s
FULL JOIN (SELECT game_id, count(DISTINCT play_id) AS n, max(total_home_score) AS plays_home_score,
                  max(total_away_score) AS plays_away_score
           FROM pbp_data GROUP BY game_id) USING (game_id)
"""

RUSHING_MISMATCHES = """
WITH carries AS (
    SELECT game_id, rusher_player_id AS player_id,
           coalesce(min(yards_gained) FILTER (isfinite(yards_gained)), 0) AS yards
    FROM pbp_data WHERE play_type = 'run' AND rusher_player_id IS NOT NULL
    GROUP BY game_id, rusher_player_id, play_id
),
played AS (SELECT game_id, player_id, count(*) AS n, sum(yards) AS yards FROM carries GROUP BY ALL),
stated AS (
    SELECT game_id, player_id, max(carries) AS n,
           max(rushing_yards) FILTER (isfinite(rushing_yards)) AS yards
    FROM weekly_data WHERE game_id IS NOT NULL GROUP BY ALL
)
SELECT game_id, player_id, coalesce(p.n, 0) AS play_carries,
       coalesce(s.n, 0)::BIGINT AS weekly_carries, coalesce(p.yards, 0) AS play_yards,
       coalesce(s.yards, 0) AS weekly_yards
FROM played p FULL JOIN stated s USING (game_id, player_id)
WHERE play_carries <> weekly_carries OR abs(play_yards - weekly_yards) > 0.001
"""

_YARDS = " + ".join(
    f"CASE WHEN isfinite({yard_type}_yards) THEN {yard_type}_yards ELSE 0 END"
    for yard_type in ("passing", "rushing", "receiving")
)

SEASON_YARD_MISMATCHES = f"""
WITH weeks AS (
    SELECT player_id, season, season_type, week, max({_YARDS}) AS yards
    FROM weekly_data GROUP BY ALL
)
SELECT *, CASE WHEN seasonal_yards IS NULL THEN 'no_seasonal'
               WHEN weekly_yards IS NULL THEN 'no_weekly' ELSE 'differs' END AS problem
FROM (SELECT player_id, season, season_type, sum(yards) AS weekly_yards FROM weeks GROUP BY ALL)
FULL JOIN (SELECT player_id, season, season_type, max({_YARDS}) AS seasonal_yards
           FROM seasonal_data GROUP BY ALL) USING (player_id, season, season_type)
WHERE coalesce(abs(weekly_yards - seasonal_yards) > 0.001, true)
"""
