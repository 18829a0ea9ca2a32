"""Tests for source data quality checks, using small tables with known defects."""

import pytest

from seasonlake.quality import audits, feeds, reconcile, schema_drift
from seasonlake.quality.renames import suggest_column_renames, suggest_renames
from seasonlake.sources.json_feed import JsonFeed
from seasonlake.sources.tables import TableSource
from tests.support import (
    INF,
    NAN,
    collect_row_counts,
    get_source_data_dir,
    make_row_counts,
)

JSON_FEED_SCHEMA = "line_id bigint, dataset string, season int, payload string"
CSV_FEED_SCHEMA = "line_id bigint, dataset string, fetch_no int, payload string"


@pytest.fixture
def feed(frame):
    """Return a factory for feed DataFrames with sequential line IDs starting at 0."""
    return lambda schema, *lines: frame(
        schema, *((line_id, *line) for line_id, line in enumerate(lines))
    )


def test_bad_lines_report_first_matching_reason(feed):
    # The malformed lines are synthetic test data.
    header = "market_id,season,team,book,win_line,over_odds,under_odds"
    json_cases = {
        "{}": None,
        None: "empty",
        "": "empty",
        " ": "not_object",
        "[]": "not_object",
    }
    csv_cases = {
        ("draft_values", 2, "chart-1,1,2.5"): None,
        ("mystery", 2, ""): "empty",
        ("mystery", 2, "a,b"): "unknown_dataset",
        ("win_totals", 2, header): "header",
        ("win_totals", 1, header): "bad_fields",
        ("win_totals", 1, f"{header},source_note"): "header",
        ("draft_values", 3, "chart-1,one,2.5"): "bad_number",
    }
    bad_lines_df = feeds.find_bad_lines(
        feed(JSON_FEED_SCHEMA, *(("any", 2000, payload) for payload in json_cases)),
        feed(CSV_FEED_SCHEMA, *csv_cases),
    )
    assert set(collect_row_counts(bad_lines_df, "feed", "line_id", "reason")) == {
        (feed_name, line_id, reason)
        for feed_name, cases in (("json_feed", json_cases), ("csv_feed", csv_cases))
        for line_id, reason in enumerate(cases.values())
        if reason
    }


def test_download_comparison_uses_last_line_per_key(feed):
    lines = [
        (1, "same", "3,-110"),
        (2, "same", "9,9"),
        (2, "same", "3.0,-110"),
        (1, "blank", "NA,"),
        (2, "blank", ",NA"),
        (1, "gone", ","),
        (2, "new", "1,1"),
        (1, "moved", "1.5,100"),
        (2, "moved", "1.5,NA"),
        (2, "NA", "1,1"),
        (2, "bad", "x,1"),
    ]
    spreads_df = feed(
        CSV_FEED_SCHEMA,
        *(
            ("sc_lines", fetch_no, f"{game_id},2020,1,VOR,B,{values}")
            for fetch_no, game_id, values in lines
        ),
    )
    assert collect_row_counts(
        feeds.compare_spread_downloads(spreads_df).drop("side", "book")
    ) == make_row_counts(
        ("gone", "removed", None, None, None, None),
        ("new", "added", None, 1.0, None, 1),
        ("moved", "changed", 1.5, 1.5, 100, None),
    )


def test_new_columns_are_reported_once_and_never_for_first_season(frame):
    games_df = frame(
        "season int, early int, late double, never int",
        (1, 1, None, None),
        (3, None, NAN, None),
        (4, None, None, None),
        (5, 1, 1.0, None),
    )
    assert collect_row_counts(
        schema_drift.find_new_columns({"games": games_df})
    ) == make_row_counts(("games", "late", 3, "double"))


def test_schema_history_skips_seasons_without_valid_lines(feed):
    payloads = ['{"a":1,"b":1}', "cut", '{"a":1.5,"B":null}', "{}", '{"b":true}']
    feed_df = feed(
        JSON_FEED_SCHEMA,
        *(("d", season, payload) for season, payload in enumerate(payloads)),
        ("other", 9, '{"z":1}'),
    )
    assert collect_row_counts(
        schema_drift.find_schema_changes(feed_df).drop("dataset")
    ) == make_row_counts(
        (2, "a", "retyped", "bigint", "double"),
        (2, "b", "dropped", "bigint", None),
        (2, "B", "added", None, "string"),
        (3, "a", "dropped", "double", None),
        (3, "B", "dropped", "string", None),
        (4, "b", "returned", None, "boolean"),
    )


def test_type_drift_reports_cast_compatibility_and_rounding(feed):
    feed_df = feed(
        JSON_FEED_SCHEMA,
        ("d", 1, '{"w":1,"blank":null,"flag":true}'),
        ("d", 2, '{"w":1.5,"blank":7,"flag":null}'),
        ("d", 2, '{"w":2.0}'),
        ("d", 3, '{"w":"9","flag":1}'),
        ("d", 3, '{"w":0.5}'),
    )
    assert collect_row_counts(
        schema_drift.find_type_drift(feed_df).drop("dataset")
    ) == make_row_counts(
        (2, "w", "bigint", "double", "converts", 2, 1),
        (2, "blank", "string", "bigint", "converts", 1, 0),
        (3, "w", "bigint", "string", "fails", 2, 1),
        (3, "flag", "boolean", "bigint", "fails", 1, 0),
    )


def test_rename_detection_prefers_value_overlap_to_name_similarity(spark, frame):
    schema = "season int, club string, kit string, team string, clubs string"
    old_rows = [(1, code, "red", None, None) for code in ("VOR", "VOR", "ELV")]
    new_rows = [(2, None, None, code, "chess") for code in ("VOR", "VOR", "ELV")]
    candidates_df = suggest_renames(
        spark, TableSource(frame(schema, *old_rows, *new_rows))
    )
    assert candidates_df.count() == 4
    assert collect_row_counts(
        candidates_df.filter("suggested"),
        "old_column",
        "new_column",
        "season",
        "value_overlap",
    ) == (make_row_counts(("club", "team", 2, 1.0)))
    assert suggest_renames(spark, TableSource(frame(schema, *old_rows))).isEmpty()


def test_detects_case_only_and_chained_renames(spark, feed):
    payloads = ['{"team":"VOR","away":1}', '{"Team":"VOR"}', '{"club":"VOR","away":1}']
    feed_df = feed(
        JSON_FEED_SCHEMA,
        *(("d", season, payload) for season, payload in enumerate(payloads)),
    )
    candidates_df = suggest_renames(spark, JsonFeed(feed_df))
    assert collect_row_counts(
        candidates_df, "old_column", "new_column", "value_overlap", "suggested"
    ) == make_row_counts(("team", "Team", 1.0, True), ("Team", "club", 1.0, True))


def test_suggests_only_known_renames_in_source_data(spark):
    suggested_df = suggest_column_renames(spark, get_source_data_dir("sf0.01")).filter(
        "suggested"
    )
    assert collect_row_counts(
        suggested_df, "dataset", "old_column", "new_column"
    ) == make_row_counts(
        ("pbp_data", "run_lane", "run_location"), ("depth_charts", "club_code", "team")
    )


def test_season_coverage_distinguishes_late_start_from_gap(frame):
    datasets = {
        "games": frame("season int", (0,), (2,), (2,)),
        "none": frame("season int"),
    }
    assert collect_row_counts(
        audits.find_season_gaps(datasets, [1, 2, 3])
    ) == make_row_counts(
        ("games", 1, 0, "not_started"),
        ("games", 2, 2, "present"),
        ("games", 3, 0, "gap"),
        *(("none", season, 0, "not_started") for season in (1, 2, 3)),
    )


def test_duplicate_keys_conflict_only_when_rows_differ(frame):
    reports_df = frame(
        "season int, id string, week int, x double, note string",
        (1, None, 1, 1.0, "a"),
        (1, "", 1, 2.0, "b"),
        (1, "a", None, 3.0, "c"),
        (1, "copy", 1, NAN, None),
        (1, "copy", 1, None, None),
        (1, "copy", 2, 1.0, None),
        (1, "amended", 1, 1.0, None),
        (1, "amended", 1, 1.0, ""),
        (2, "copy", 1, 1.0, None),
    )
    assert collect_row_counts(
        audits.count_duplicate_keys(reports_df, ["id", "week"])
    ) == make_row_counts((1, 8, 3, 3, 2, 1), (2, 1, 0, 1, 0, 0))


def test_orphan_check_uses_exact_match_and_ignores_null_foreign_keys(frame):
    tables = {
        "plays": frame(
            "season int, team string",
            (1, "VOR"),
            (1, "vor"),
            (3, "vor"),
            (2, ""),
            (2, None),
            (2, "P1"),
        ),
        "teams": frame(
            "code string, coach string", ("VOR", "P1"), ("VOR", None), (None, None)
        ),
    }
    orphans_df = audits.find_orphans(
        tables, [audits.ForeignKey("plays", "team", "teams", "code")]
    )
    assert collect_row_counts(
        orphans_df.drop("dataset", "column_name")
    ) == make_row_counts(("vor", 2, 1, 3), ("", 1, 2, 2), ("P1", 1, 2, 2))


def test_game_completeness_reports_first_matching_status(frame):
    schedules_df = frame(
        "game_id string, home_score int, away_score int",
        ("ok", 7, 0),
        ("not_played", 7, None),
        ("no_plays", 7, 0),
        ("score_mismatch", 7, 0),
    )
    plays_df = frame(
        "game_id string, play_id bigint, total_home_score int, total_away_score int",
        ("ok", 1, 0, 0),
        ("ok", 2, 7, None),
        ("ok", 2, 7, None),
        ("not_played", 1, 7, 0),
        ("score_mismatch", 1, 7, None),
        ("unscheduled", 1, None, None),
    )
    expected_play_counts = {
        "ok": 2,
        "not_played": 1,
        "no_plays": 0,
        "score_mismatch": 1,
        "unscheduled": 1,
    }
    assert collect_row_counts(
        audits.check_game_completeness(schedules_df, plays_df),
        "game_id",
        "status",
        "n_plays",
    ) == make_row_counts(
        *((status, status, n_plays) for status, n_plays in expected_play_counts.items())
    )


def test_rushing_reconciliation_deduplicates_amended_plays(frame):
    plays_df = frame(
        "game_id string, play_id int, play_type string, rusher_player_id string, "
        "yards_gained double",
        ("g", 1, "run", "agrees", 5.0),
        ("g", 1, "run", "agrees", 3.0),
        ("g", 2, "run", "agrees", -INF),
        ("g", 3, "pass", "agrees", 9.0),
        ("g", 4, "run", "UNKNOWN", NAN),
        ("g", 5, "run", None, 1.0),
    )
    weekly_df = frame(
        "game_id string, player_id string, carries int, rushing_yards double",
        ("g", "agrees", 2, 3.0005),
        ("g", "agrees", None, NAN),
        ("g", "idle", None, None),
        ("g", "invented", 0, 4.0),
        (None, "gameless", 1, 1.0),
    )
    assert collect_row_counts(
        reconcile.compare_rushing(plays_df, weekly_df)
    ) == make_row_counts(
        ("g", "UNKNOWN", 1, 0, 0.0, 0.0), ("g", "invented", 0, 0, 0.0, 4.0)
    )


def test_season_reconciliation_uses_max_yards_row_per_week(frame):
    schema = (
        "player_id string, season int, season_type string, week int, "
        "passing_yards double, rushing_yards double, receiving_yards double"
    )
    weekly_rows = [
        ("ok", 1, 5.0),
        ("ok", 1, 4.0),
        ("ok", 2, 1.0),
        ("off", 1, 1.0),
        ("new", 1, NAN),
    ]
    seasonal_rows = [("ok", 0, 6.0), ("off", 0, 2.0), ("old", 0, None)]
    weekly_df, seasonal_df = (
        frame(
            schema,
            *(
                (player_id, 1, "REG", week, yards, INF, None)
                for player_id, week, yards in rows
            ),
        )
        for rows in (weekly_rows, seasonal_rows)
    )
    mismatches_df = reconcile.compare_season_yards(seasonal_df, weekly_df).drop(
        "season", "season_type"
    )
    assert collect_row_counts(mismatches_df) == make_row_counts(
        ("off", 1.0, 2.0, "differs"),
        ("new", 0.0, None, "no_seasonal"),
        ("old", None, 0.0, "no_weekly"),
    )
