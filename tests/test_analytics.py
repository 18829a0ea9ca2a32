"""Tests for marts and summaries, using small tables with duplicate, amended and missing rows."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from seasonlake.analytics import games, players, plays, ratings
from seasonlake.analytics.identity import resolve_identities
from seasonlake.operators.components import connected_components
from seasonlake.sources.files import read_table
from tests.support import (
    INF,
    NAN,
    T1,
    T2,
    collect_row_counts,
    get_source_data_dir,
    make_row_counts,
)

SCHEDULES_SCHEMA = (
    "season int, home_team string, away_team string, home_score int, away_score int"
)


def test_drive_summary_deduplicates_plays_using_min_values(frame):
    plays_df = frame(
        "game_id string, drive int, posteam string, play_type string, play_id int, "
        "yards_gained double, yardline_100 double, touchdown int, interception int, "
        "fumble_lost int",
        ("g", 1, "VOR", "run", 1, 4.0, NAN, 1, 0, 0),
        ("g", 1, "VOR", "run", 1, 6.0, None, 0, 0, 0),
        ("g", 1, "VOR", "pass", 2, -INF, 71.0, None, None, 1),
        ("g", 2, "VOR", "pass", 3, None, 50.0, None, None, None),
        ("g", 2, "VOR", "punt", 4, 40.0, 50.0, 1, 0, 0),
        ("g", 3, "", "run", 5, 1.0, 50.0, 0, 0, 0),
        ("g", None, "VOR", "run", 6, 1.0, 50.0, 0, 0, 0),
    )
    assert collect_row_counts(plays.summarize_drives(plays_df)) == make_row_counts(
        ("g", 1, "VOR", 2, 4.0, None, False, True),
        ("g", 2, "VOR", 1, 0.0, 50.0, False, False),
    )


def test_offense_summary_merges_team_codes_and_drops_duplicates_but_keeps_amendments(
    frame,
):
    plays_df = frame(
        "game_id string, play_id int, season int, posteam string, play_type string, "
        "play_desc string, yards_gained double, epa double, air_yards double, "
        "_date_loaded timestamp",
        ("g1", 1, 2000, "OLD", "pass", "short", 2.0, NAN, None, T1),
        ("g1", 1, 2000, "OLD", "pass", "short", 2.0, NAN, None, T2),
        ("g1", 1, 2000, "OLD", "pass", "short, amended", 2.0, NAN, None, T1),
        ("g1", 2, 2000, "OLD", "pass", None, INF, None, None, T1),
        ("g2", 1, 2000, "NEW", "run", None, 8.0, 0.5, None, T1),
        ("g3", 1, 2000, "new", "run", None, 99.0, 9.0, 9.0, T1),
    )
    teams_df = frame("team_abbr string, team_id bigint", ("OLD", 7), ("NEW", 7))
    offenses_df = plays.summarize_offenses(plays_df, teams_df)
    assert collect_row_counts(offenses_df) == make_row_counts(
        (7, 2000, 2, 4, 0.75, 4.0, 0.5, None)
    )


def test_tied_performances_share_a_rank_and_are_all_kept(frame):
    performances = [
        ("a", "wr ", 9.0),
        ("a", "WR", 5.0),
        ("b", "WR", 7.0),
        ("c", " WR", 7.0),
        ("d", "WR", 6.0),
        ("e", "WR", NAN),
        ("f", " ", 99.0),
        ("g", None, 99.0),
    ]
    weekly_df = frame(
        "season int, week int, season_type string, player_id string, position string, "
        "fantasy_points double",
        *((1, 1, "REG", *row) for row in performances),
        (1, 19, "POST", "h", "WR", 99.0),
    )
    ranked_df = players.rank_performances(weekly_df, places=2)
    assert collect_row_counts(
        ranked_df, "position", "player_id", "place"
    ) == make_row_counts(("WR", "a", 1), ("WR", "b", 2), ("WR", "c", 2))


def test_rolling_form_spans_seasons_and_running_total_resets(frame):
    weekly_df = frame(
        "player_id string, season int, week int, fantasy_points double",
        ("a", 1, 1, 10.0),
        ("a", 1, 1, 3.0),
        ("a", 1, 2, INF),
        ("a", 1, 5, 2.0),
        ("a", 1, 6, 3.0),
        ("a", 3, 1, 5.0),
        ("a", 3, 2, 6.0),
        ("a", 3, 3, 1.0),
    )
    assert collect_row_counts(
        players.add_rolling_form(players.aggregate_player_weeks(weekly_df)).drop(
            "player_id"
        )
    ) == make_row_counts(
        (1, 1, 10.0, 0, None, 10.0),
        (1, 5, 2.0, 1, 10.0, 12.0),
        (1, 6, 3.0, 2, 6.0, 15.0),
        (3, 1, 5.0, 3, 5.0, 5.0),
        (3, 2, 6.0, 4, 5.0, 11.0),
        (3, 3, 1.0, 5, 4.0, 12.0),
    )


def test_stint_spans_gaps_and_rejoining_a_team_starts_a_new_stint(frame):
    rosters_df = frame(
        "player_id string, season int, week int, team string",
        ("a", 1, 9, "vor "),
        ("a", 2, 1, " "),
        ("a", 3, 2, "VOR"),
        ("a", 3, 3, "VOR"),
        ("a", 3, 3, "ELV"),
        ("a", 3, 4, "VOR"),
        ("", 1, 1, "VOR"),
        (None, 1, 1, "VOR"),
    )
    assert collect_row_counts(
        players.find_stints(rosters_df).drop("player_id")
    ) == make_row_counts(
        (1, "VOR", 1, 9, 3, 2, 2), (2, "ELV", 3, 3, 3, 3, 1), (3, "VOR", 3, 4, 3, 4, 1)
    )


def test_lookup_joins_do_not_drop_or_duplicate_player_games(frame):
    gameday = date(2020, 9, 13)
    mart_df = games.build_player_games(
        frame(
            "player_id string, game_id string, recent_team string, fantasy_points double",
            ("a", "g", "VOR", 5.0),
            ("a", "g", "vor", INF),
            ("b", "g", None, NAN),
            ("c", "unlisted", "VOR", 1.0),
            ("d", None, "VOR", 1.0),
        ),
        frame(
            "game_id string, gameday date, home_team string, away_team string",
            ("g", gameday, "ELV", "VOR"),
        ),
        frame("team_abbr string, team_name string", ("VOR", "Voles")),
        frame(
            "registry_id int, player_id string, ref_id string",
            (1, "a", ""),
            (2, "a", "z"),
            (3, "a", "y"),
            (4, "b", None),
            (5, None, "z"),
        ),
        frame(
            "ref_id string, game_id string, offense_snaps int",
            ("z", "g", 30),
            ("z", "g", 40),
            ("y", "g", 99),
            (None, "g", 99),
        ),
    )
    assert collect_row_counts(mart_df) == make_row_counts(
        ("a", "g", "VOR", "Voles", gameday, "ELV", "z", 5.0, 40),
        ("b", "g", None, None, gameday, None, None, None, None),
        ("c", "unlisted", "VOR", "Voles", None, None, None, 1.0, None),
    )


def test_injury_status_uses_seven_day_lookback_excluding_gameday(frame):
    midnight = datetime(2020, 9, 13)
    microsecond = timedelta(microseconds=1)
    window_start = midnight - timedelta(days=7)
    injuries_df = frame(
        "player_id string, date_modified timestamp_ntz, report_status string",
        ("a", window_start - microsecond, "too early"),
        ("a", window_start, "Out"),
        ("a", midnight, "too late"),
        *[
            ("a", midnight - microsecond, status)
            for status in (None, "Questionable", "doubtful ")
        ],
        ("b", window_start, "Out"),
        ("b", window_start + microsecond, None),
        ("c", None, "Out"),
    )
    weekly_df = frame("player_id string, game_id string", *zip("aabcc", "ggggx"))
    schedules_df = frame("game_id string, gameday date", ("g", midnight.date()))
    statuses_df = games.attach_injury_status(weekly_df, schedules_df, injuries_df).drop(
        "game_id", "gameday"
    )
    assert collect_row_counts(statuses_df) == make_row_counts(
        ("a", 2, midnight - microsecond, "doubtful "),
        ("b", 2, window_start + microsecond, None),
        ("c", 0, None, None),
    )


def test_identities_link_only_on_non_empty_ids_from_the_same_system(frame):
    registry_df = frame(
        "registry_id bigint, player_id string, ref_id string, media_id bigint",
        (5, "p", None, None),
        (3, "p", "r", None),
        (9, "", "r", 7),
        (4, "other", "", 7),
        (1, "r", "7", None),
        (2, "", "", None),
        (6, None, None, None),
    )
    assert collect_row_counts(resolve_identities(registry_df)) == make_row_counts(
        *((registry_id, 3, 4, 2) for registry_id in (5, 3, 9, 4)),
        (1, 1, 1, 1),
        (2, 2, 1, 0),
        (6, 6, 1, 0),
    )


def reference_component_roots(edges):
    neighbours, roots = {}, {}
    for a, b in edges:
        neighbours.setdefault(a, []).append(b)
        neighbours.setdefault(b, []).append(a)
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbours[node]
    return {(node, root) for node, root in roots.items() if node != root}


@pytest.mark.parametrize("edges_per_merge", [1_000_000, 16])
def test_connected_components_match_dfs_on_chain_star_and_random_edges(
    frame, edges_per_merge
):
    rng = random.Random(2014)
    chain = rng.sample(range(-500, 500), 1000)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((2**62, leaf) for leaf in range(1000, 2000)),
        *((rng.randrange(3000, 4000), rng.randrange(3000, 4000)) for _ in range(600)),
        (5000, 5000),
        (5001, 5002),
        (5002, 5001),
    ]
    rng.shuffle(edges)
    edges_df = frame("a bigint, b bigint", *edges, (None, 1))
    assert collect_row_counts(
        connected_components(edges_df, edges_per_merge)
    ) == make_row_counts(*reference_component_roots(edges))


def test_empty_graph_returns_no_components(frame):
    assert connected_components(frame("a bigint, b bigint")).isEmpty()


def assert_ratings_match_exact_solution(result_df, schedules, weight):
    games_by_team = {}
    for season, home, away, home_score, away_score in schedules:
        if None not in (home_score, away_score) and home != away:
            games_by_team.setdefault((season, home), []).append(
                (away, home_score - away_score)
            )
            games_by_team.setdefault((season, away), []).append(
                (home, away_score - home_score)
            )
    team_index = {key: i for i, key in enumerate(games_by_team)}
    matrix = np.eye(len(team_index))
    for (season, team), team_games in games_by_team.items():
        for opponent, _ in team_games:
            matrix[
                team_index[season, team], team_index[season, opponent]
            ] -= weight / len(team_games)
    margins = [
        np.mean([margin for _, margin in team_games])
        for team_games in games_by_team.values()
    ]
    exact_ratings = np.linalg.solve(matrix, margins)

    actual = {(season, team): metrics for season, team, *metrics in result_df.collect()}
    assert actual.keys() == team_index.keys()
    for key, i in team_index.items():
        expected = [len(games_by_team[key]), margins[i], exact_ratings[i]]
        assert actual[key] == pytest.approx(expected, abs=ratings.TOLERANCE)


@pytest.mark.parametrize("weight", [0.8, 0.1])
def test_ratings_match_exact_solution(frame, weight):
    schedules = [
        (1, "A", "B", 30, 0),
        (1, "A", "B", 3, 10),
        (1, "B", "C", 7, 7),
        (1, "a", "D", 1, 0),
        (1, "A", "A", 9, 0),
        (1, "C", "E", None, 3),
        (2, "A", "B", 0, 14),
    ]
    result_df = ratings.rate_teams(frame(SCHEDULES_SCHEMA, *schedules), weight)
    assert_ratings_match_exact_solution(result_df, schedules, weight)


def test_ratings_from_source_data_match_exact_solution(spark):
    data_dir = get_source_data_dir("sf0.01")
    column_names = [column.split()[0] for column in SCHEDULES_SCHEMA.split(", ")]
    schedules = read_table(spark, data_dir, "schedules").select(column_names).collect()
    result_df = ratings.team_strength_ratings(spark, data_dir)
    assert_ratings_match_exact_solution(result_df, schedules, 0.8)


def test_empty_schedule_returns_no_ratings(frame):
    assert ratings.rate_teams(frame(SCHEDULES_SCHEMA)).isEmpty()
