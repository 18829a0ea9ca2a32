"""DuckDB reference queries over the source tables, defining the expected marts and summaries."""

DRIVES = """
WITH plays AS (
    SELECT game_id, drive, posteam, play_id,
           min(yards_gained) FILTER (isfinite(yards_gained)) AS yards,
           min(yardline_100) FILTER (isfinite(yardline_100)) AS yardline,
           min(touchdown) = 1 AS scored, min(interception) = 1 OR min(fumble_lost) = 1 AS lost
    FROM pbp_data WHERE play_type IN ('pass', 'run') AND drive IS NOT NULL AND posteam <> ''
    GROUP BY game_id, drive, posteam, play_id
)
SELECT game_id, drive, posteam, count(*) AS n_plays, coalesce(sum(yards), 0) AS yards,
       first(yardline ORDER BY play_id) AS start_yardline,
       coalesce(bool_or(scored), false) AS touchdown, coalesce(bool_or(lost), false) AS turnover
FROM plays GROUP BY game_id, drive, posteam
"""

OFFENSES = """
SELECT team_id, season, count(DISTINCT game_id) AS n_games, count(*) AS n_plays,
       count(*) FILTER (play_type = 'pass') / count(*) AS pass_rate,
       avg(yards_gained) FILTER (isfinite(yards_gained)) AS yards_per_play,
       avg(epa) FILTER (isfinite(epa)) AS epa_per_play,
       avg(air_yards) FILTER (isfinite(air_yards)) AS mean_air_yards
FROM (SELECT DISTINCT * FROM pbp_data WHERE play_type IN ('pass', 'run'))
JOIN team_desc ON posteam = team_abbr
GROUP BY team_id, season
"""

TOP_PERFORMANCES = """
SELECT *, (rank() OVER (PARTITION BY season, position ORDER BY fantasy_points DESC))::INT AS place
FROM (SELECT season, upper(trim(position, ' ')) AS position, player_id, week,
             max(fantasy_points) AS fantasy_points
      FROM weekly_data WHERE season_type = 'REG' AND isfinite(fantasy_points) GROUP BY ALL)
WHERE position <> '' QUALIFY place <= 10
"""

PLAYER_FORM = """
SELECT *, row_number() OVER career - 1 AS n_earlier,
       avg(fantasy_points) OVER (career ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS form,
       sum(fantasy_points) OVER (PARTITION BY player_id, season ORDER BY week) AS season_points
FROM (SELECT player_id, season, week, max(fantasy_points) AS fantasy_points
      FROM weekly_data WHERE isfinite(fantasy_points) GROUP BY ALL)
WINDOW career AS (PARTITION BY player_id ORDER BY season, week)
"""

STINTS = """
WITH listings AS (
    SELECT player_id, season, week, min(upper(trim(team, ' '))) AS team
    FROM weekly_rosters WHERE player_id <> '' AND trim(team, ' ') <> '' GROUP BY ALL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY season, week) AS n,
           n - row_number() OVER (PARTITION BY player_id, team ORDER BY season, week) AS island
    FROM listings
)
SELECT player_id, (row_number() OVER (PARTITION BY player_id ORDER BY min(n)))::INT AS stint_no,
       team, arg_min(season, n) AS first_season, arg_min(week, n) AS first_week,
       arg_max(season, n) AS last_season, arg_max(week, n) AS last_week, count(*) AS n_weeks
FROM numbered GROUP BY player_id, team, island
"""

PLAYER_GAMES = """
WITH played AS (
    SELECT player_id, game_id, min(recent_team) AS team,
           max(fantasy_points) FILTER (isfinite(fantasy_points)) AS fantasy_points
    FROM weekly_data WHERE game_id IS NOT NULL GROUP BY ALL
),
ids AS (
    SELECT player_id, arg_min(ref_id, registry_id) AS ref_id
    FROM player_ids WHERE ref_id <> '' GROUP BY player_id
),
snaps AS (SELECT ref_id, game_id, max(offense_snaps) AS offense_snaps FROM snap_counts GROUP BY ALL)
SELECT player_id, game_id, team, team_name, gameday,
       CASE team WHEN home_team THEN away_team WHEN away_team THEN home_team END AS opponent,
       ref_id, fantasy_points, offense_snaps
FROM played
LEFT JOIN team_desc ON team = team_abbr
LEFT JOIN schedules USING (game_id)
LEFT JOIN ids USING (player_id)
LEFT JOIN snaps USING (ref_id, game_id)
"""

STATUS_BEFORE_GAME = """
SELECT g.player_id, g.game_id, gameday, count(DISTINCT date_modified) AS n_versions,
       max(date_modified) AS reported_at,
       first(report_status ORDER BY date_modified DESC, report_status DESC NULLS LAST)
           AS report_status
FROM (SELECT DISTINCT player_id, game_id, gameday FROM weekly_data JOIN schedules USING (game_id)) g
LEFT JOIN injuries i
       ON i.player_id = g.player_id
      AND date_modified < gameday::TIMESTAMP AND date_modified >= gameday - INTERVAL 168 HOUR
GROUP BY g.player_id, g.game_id, gameday
"""

IDENTITY_GROUPS = """
WITH RECURSIVE ids AS (
    SELECT registry_id,
           unnest(['p' || nullif(player_id, ''), 'r' || nullif(ref_id, ''), 'm' || media_id]) AS id
    FROM player_ids
),
links AS (SELECT DISTINCT a.registry_id AS a, b.registry_id AS b FROM ids a JOIN ids b USING (id)),
reached(registry_id, other) AS (
    SELECT registry_id, registry_id FROM player_ids
    UNION SELECT registry_id, b FROM reached JOIN links ON other = a
),
grouped AS (SELECT registry_id, min(other) AS group_id FROM reached GROUP BY registry_id)
SELECT registry_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       count(DISTINCT nullif(player_id, '')) OVER (PARTITION BY group_id) AS n_player_ids
FROM grouped JOIN player_ids USING (registry_id)
"""
