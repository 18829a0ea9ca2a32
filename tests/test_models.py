"""Tests that evaluate the models on holdout seasons."""

import math
import random

import pytest
from pyspark.sql.functions import avg, col, count, lit

from seasonlake.models import expected_sql
from seasonlake.models.air_yards import estimate_air_yards, impute_air_yards_model
from seasonlake.models.fantasy_points import forecast_points, next_game_points_model
from seasonlake.models.win_probability import (
    predict_win_probability,
    win_probability_model,
)
from tests.support import (
    INF,
    NAN,
    assert_matches_sql,
    collect_row_counts,
    get_source_data_dir,
    make_row_counts,
    run_sql,
)

PLAYS_SCHEMA = (
    "game_id string, play_id int, season int, posteam string, play_type string, "
    "score_differential int, game_seconds_remaining int, yardline_100 double"
)
GAMES_SCHEMA = (
    "game_id string, home_team string, away_team string, home_score int, away_score int, "
    "spread_line double"
)
PASSES_SCHEMA = (
    "game_id string, play_id int, season int, play_type string, receiver_player_id string, "
    "air_yards double, complete_pass int, yards_gained double, ydstogo int, yardline_100 double, "
    "interception int"
)
WEEKLY_STATS_SCHEMA = (
    "player_id string, season int, week int, position string, fantasy_points double"
)

parametrize_scales = pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])


def compute_mse(scored_df, label_col, prediction):
    squared_error = (col(label_col).cast("double") - prediction) ** 2
    n_rows, n_scored, mse = scored_df.agg(
        count("*"), count(prediction), avg(squared_error)
    ).first()
    assert n_rows == n_scored and math.isfinite(mse)
    return mse


def compute_relative_rmse(scored_df, label_col, prediction_col, mean_sql, data_dir):
    training_mean = run_sql(mean_sql, data_dir)[0][0]
    baseline_mse = compute_mse(scored_df, label_col, lit(training_mean.as_py()))
    return math.sqrt(
        compute_mse(scored_df, label_col, col(prediction_col)) / baseline_mse
    )


@parametrize_scales
def test_win_probability_meets_brier_score_threshold_on_holdout(spark, scale):
    scored_df = win_probability_model(spark, get_source_data_dir(scale))
    assert_matches_sql(
        scored_df.drop("win_probability"),
        expected_sql.SCORED_PLAYS,
        get_source_data_dir(scale),
    )
    assert compute_mse(scored_df, "won", col("win_probability")) <= 0.21


@parametrize_scales
def test_air_yards_model_beats_mean_baseline_on_holdout(spark, scale):
    data_dir = get_source_data_dir(scale)
    scored_df = impute_air_yards_model(spark, data_dir)
    assert_matches_sql(
        scored_df.drop("predicted_air_yards"), expected_sql.ESTIMATED_THROWS, data_dir
    )
    mean_sql = expected_sql.MEAN_TRAINING_AIR_YARDS
    assert (
        compute_relative_rmse(
            scored_df, "air_yards", "predicted_air_yards", mean_sql, data_dir
        )
        <= 0.9
    )


@parametrize_scales
def test_points_forecast_beats_mean_baseline_on_holdout(spark, scale):
    data_dir = get_source_data_dir(scale)
    scored_df = next_game_points_model(spark, data_dir)
    assert_matches_sql(
        scored_df.drop("predicted_points"), expected_sql.FORECAST_APPEARANCES, data_dir
    )
    mean_sql = expected_sql.MEAN_TRAINING_POINTS
    relative_rmse = compute_relative_rmse(
        scored_df, "fantasy_points", "predicted_points", mean_sql, data_dir
    )
    assert relative_rmse <= 0.95


def test_holdout_labels_do_not_leak_into_win_probabilities(frame):
    rng = random.Random(1)
    leads = [rng.randint(-14, 14) for _ in range(300)]
    training_games = [
        (f"g{n}", "H", "A", 50 + lead, rng.randint(40, 60), 0.0)
        for n, lead in enumerate(leads)
    ]
    plays_df = frame(
        PLAYS_SCHEMA,
        *(
            (f"g{n}", 1, 2000, "H", "run", lead, 600, 50.0)
            for n, lead in enumerate(leads)
        ),
        ("new", 1, 2020, "H", "run", 14, 60, 50.0),
        ("new", 1, 2020, "H", "run", 13, 60, 50.0),
        ("new", 2, 2020, "A", "pass", -(2**31), -5, INF),
        ("new", 3, 2020, "A", "run", None, None, NAN),
        ("new", 4, 2020, "X", "run", 0, 60, 50.0),
        ("tie", 1, 2020, "H", "run", 0, 60, 50.0),
    )

    def get_predictions(home_score):
        holdout_games = [
            ("new", "H", "A", home_score, 10, NAN),
            ("tie", "H", "A", 3, 3, 0.0),
        ]
        games_df = frame(GAMES_SCHEMA, *training_games, *holdout_games)
        return [
            p
            for _, p in sorted(
                collect_row_counts(
                    predict_win_probability(plays_df, games_df),
                    "play_id",
                    "win_probability",
                )
            )
        ]

    leading_prob, trailing_prob, unknown_prob = get_predictions(home_score=30)
    assert leading_prob > 0.9 > unknown_prob > 0.1 > trailing_prob >= 0
    assert get_predictions(home_score=0) == pytest.approx(
        [leading_prob, trailing_prob, unknown_prob]
    )


def test_air_yards_model_handles_missing_features_and_keeps_observed_values_separate(
    frame,
):
    passes_df = frame(
        PASSES_SCHEMA,
        *(
            ("old", n, 2010, "pass", "r", n / 2, 1, float(n), 10, 50.0, 0)
            for n in range(40)
        ),
        ("g", 1, 2000, "pass", "r", NAN, 1, 30.0, 10, 50.0, 0),
        *[
            ("g", 2, 2020, "pass", "r", yards, None, INF, None, NAN, None)
            for yards in (3.0, 4.0)
        ],
        ("g", 3, 2020, "pass", None, 1.0, 1, 1.0, 10, 50.0, 0),
    )
    unlabeled_row, holdout_row = sorted(
        collect_row_counts(estimate_air_yards(passes_df))
    )
    assert unlabeled_row == ("g", 1, 2000, None, pytest.approx(15, abs=0.5))
    assert holdout_row[:4] == ("g", 2, 2020, 4.0) and math.isfinite(holdout_row[4])


def test_forecast_does_not_leak_current_or_future_weeks(frame):
    training_rows = [
        (f"p{n}", 2000, week, "WR", n + week % 2.0)
        for n in range(20)
        for week in range(9)
    ]

    def get_forecasts(week_2_points):
        holdout_rows = [
            ("new", 2020, 1, None, 5.0),
            ("new", 2020, 2, "wr", week_2_points),
        ]
        holdout_rows += [("new", 2020, 3, None, 5.0), ("new", 2020, 4, "WR", NAN)]
        weekly_df = frame(WEEKLY_STATS_SCHEMA, *training_rows, *holdout_rows)
        return [
            p
            for _, p in sorted(
                collect_row_counts(
                    forecast_points(weekly_df), "week", "predicted_points"
                )
            )
        ]

    baseline = get_forecasts(5.0)
    perturbed = get_forecasts(30.0)
    assert (
        baseline[:2] == pytest.approx(perturbed[:2])
        and baseline[2] < perturbed[2]
        and len(perturbed) == 3
    )


def test_empty_training_set_returns_default_predictions(frame):
    plays_df = frame(PLAYS_SCHEMA, ("g", 1, 2020, "H", "run", 7, 60, 50.0))
    scored_df = predict_win_probability(
        plays_df, frame(GAMES_SCHEMA, ("g", "H", "A", 7, 0, 0.0))
    )
    assert collect_row_counts(scored_df, "won", "win_probability") == make_row_counts(
        (True, 0.5)
    )
    weekly_df = frame(WEEKLY_STATS_SCHEMA, ("a", 2020, 1, "QB", 9.0))
    assert collect_row_counts(
        forecast_points(weekly_df), "predicted_points"
    ) == make_row_counts((0.0,))


def test_single_training_example_returns_finite_predictions(frame):
    weekly_df = frame(
        WEEKLY_STATS_SCHEMA, ("a", 2000, 1, "QB", 4.0), ("a", 2020, 1, "QB", 9.0)
    )
    assert collect_row_counts(
        forecast_points(weekly_df), "predicted_points"
    ) == make_row_counts((4.0,))
    zero_label_df = frame(
        WEEKLY_STATS_SCHEMA, ("a", 2000, 1, "QB", 0.0), ("a", 2020, 1, "QB", 9.0)
    )
    assert collect_row_counts(
        forecast_points(zero_label_df), "predicted_points"
    ) == make_row_counts((0.0,))
    plays_df = frame(
        PLAYS_SCHEMA,
        *(("g", 1, season, "H", "run", 7, 60, 50.0) for season in (2000, 2020)),
    )
    scored_df = predict_win_probability(
        plays_df, frame(GAMES_SCHEMA, ("g", "H", "A", 7, 0, 0.0))
    )
    assert 0.5 <= scored_df.first().win_probability <= 1
