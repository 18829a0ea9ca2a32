"""Tests that compare data profiles and sketch estimates with exact results."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from seasonlake.quality import profiles
from seasonlake.sources.files import read_table
from tests.support import (
    INF,
    NAN,
    collect_row_counts,
    get_source_data_dir,
    make_row_counts,
)


def group_values_by_column_and_season(df, columns):
    grouped_values = {column: defaultdict(list) for column in columns}
    for row in df.select("season", *columns).toArrow().to_pylist():
        for column in columns:
            grouped_values[column][row["season"]] += (
                [] if row[column] is None else [row[column]]
            )
    return grouped_values


def assert_distinct_counts_are_close(profile_df, source_df, columns):
    estimates = {(row.column_name, row.season): row for row in profile_df.collect()}
    for column, values_by_season in group_values_by_column_and_season(
        source_df, columns
    ).items():
        cumulative_values = set()
        for season, values in sorted(values_by_season.items()):
            cumulative_values |= set(values)
            row = estimates.pop((column, season))
            assert row.n_values == len(values)
            for estimate, distinct_values in (
                (row.n_distinct, set(values)),
                (row.n_distinct_so_far, cumulative_values),
            ):
                assert estimate == pytest.approx(len(distinct_values), rel=0.03)
    assert not estimates


def assert_quantiles_are_close(profile_df, source_df, columns):
    estimates = {(row.column_name, row.season): row for row in profile_df.collect()}
    for column, values_by_season in group_values_by_column_and_season(
        source_df, columns
    ).items():
        for season, values in values_by_season.items():
            if values := sorted(filter(math.isfinite, values)):
                row, n = estimates.pop((column, season)), len(values)
                assert row.n_values == n
                for label, q in profiles.QUANTILES.items():
                    lower_rank = bisect_left(values, row[label])
                    upper_rank = bisect_right(values, row[label])
                    assert lower_rank < upper_rank
                    assert (
                        lower_rank <= (q + 0.002) * n + 1
                        and upper_rank >= (q - 0.002) * n - 1
                    )
    assert not estimates


def test_distinct_counts_include_empty_strings_and_handle_all_null_seasons(frame):
    df = frame(
        "season int, id string",
        (1, None),
        (2, ""),
        (2, ""),
        (3, None),
        *((4, f"a{n}") for n in range(40_000)),
        *((5, f"a{n // 2}") for n in range(40_000, 140_000)),
    ).repartition(7)
    profile_df = profiles.estimate_distinct_values(df, ["id"])
    assert_distinct_counts_are_close(profile_df, df, ["id"])


def test_quantiles_ignore_null_and_non_finite_values_and_handle_skew(frame):
    rng = random.Random(7)
    df = frame(
        "season int, x double",
        (1, None),
        (1, NAN),
        (2, INF),
        (2, -3.0),
        (2, -INF),
        *(
            (3, rng.choice([0.0, rng.expovariate(1), rng.random()]))
            for _ in range(90_000)
        ),
    ).repartition(40)
    assert_quantiles_are_close(profiles.estimate_quantiles(df, ["x"]), df, ["x"])


def test_play_by_play_sketches_are_within_tolerance(spark):
    data_dir = get_source_data_dir("sf0.01")
    plays_df = read_table(spark, data_dir, "pbp_data")
    distinct_counts_df = profiles.approx_distinct_profile(spark, data_dir)
    assert_distinct_counts_are_close(
        distinct_counts_df, plays_df, profiles.PLAY_TEXT_COLUMNS
    )
    quantiles_df = profiles.approx_quantile_profile(spark, data_dir)
    assert_quantiles_are_close(quantiles_df, plays_df, profiles.PLAY_MEASURES)


def test_frequency_threshold_is_relative_to_non_null_count(frame):
    df = frame(
        "id string, blank string", *((v, None) for v in ["", "", "a", "A", *[None] * 9])
    )
    assert collect_row_counts(
        profiles.find_frequent_values(df, ["id", "blank"], one_in=2)
    ) == make_row_counts(("id", "", 2, 4))


def test_float_profile_counts_null_nan_and_inf_and_summarizes_finite_values(frame):
    df = frame(
        "season int, x double, other int",
        *((1, x, 0) for x in (None, NAN, INF, -INF, 1.0, 3.0, 5.0)),
        (2, 4.0, 0),
        (3, NAN, 0),
    )
    assert collect_row_counts(profiles.profile_floats(df)) == make_row_counts(
        (1, "x", 1, 1, 2, 3, 1.0, 5.0, 3.0, 2.0),
        (2, "x", 0, 0, 0, 1, 4.0, 4.0, 4.0, None),
        (3, "x", 0, 1, 0, 0, None, None, None, None),
    )


def test_value_drift_includes_null_in_distribution_but_not_in_new_or_lost_counts(frame):
    df = frame(
        "season int, code string", (1, "a"), (1, "b"), (4, "a"), (4, None), (5, "")
    )
    assert collect_row_counts(
        profiles.measure_value_drift(df, ["code"])
    ) == make_row_counts(("code", 4, 1, 0.5, 0, 1), ("code", 5, 4, 1.0, 1, 1))
