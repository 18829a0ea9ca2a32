"""DuckDB reference queries over the source tables, defining the rows each model must score."""

_THROWS = """(
SELECT game_id, play_id, season, max(air_yards) FILTER (isfinite(air_yards)) AS air_yards
FROM pbp_data WHERE play_type = 'pass' AND receiver_player_id IS NOT NULL GROUP BY ALL
)"""

_APPEARANCES = """(
SELECT player_id, season, week, max(fantasy_points) AS fantasy_points
FROM weekly_data WHERE isfinite(fantasy_points) GROUP BY ALL
)"""

SCORED_PLAYS = """
SELECT DISTINCT game_id, play_id, posteam,
       (posteam = s.home_team) = (home_score > away_score) AS won
FROM pbp_data p JOIN schedules s USING (game_id)
WHERE p.season >= 2020 AND play_type IN ('pass', 'run') AND home_score <> away_score
  AND (posteam = s.home_team) <> (posteam = s.away_team)
"""

ESTIMATED_THROWS = f"SELECT * FROM {_THROWS} WHERE season >= 2020 OR air_yards IS NULL"
MEAN_TRAINING_AIR_YARDS = f"SELECT avg(air_yards) FROM {_THROWS} WHERE season < 2020"

FORECAST_APPEARANCES = f"SELECT * FROM {_APPEARANCES} WHERE season >= 2020"
MEAN_TRAINING_POINTS = (
    f"SELECT avg(fantasy_points) FROM {_APPEARANCES} WHERE season < 2020"
)
