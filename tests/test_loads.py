"""Tests for snapshot loads, staging and backfills."""

from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from seasonlake.errors import IncompatibleBatch, WriteFailed
from seasonlake.operators.loads import (
    append_season,
    backfill,
    replace_snapshot,
    stage_season,
)
from seasonlake.sinks.catalog import CatalogEntry
from seasonlake.sinks.lake import open_isolated_lake
from seasonlake.sources.json_feed import JsonFeed
from seasonlake.sources.tables import TableSource
from tests.support import (
    NAN,
    T1,
    T2,
    collect_row_counts,
    make_failing_df,
    list_data_files,
    make_row_counts,
    make_season_source,
)


def test_snapshot_adds_load_timestamp_and_converts_nan_to_null(table, frame):
    replace_snapshot(
        frame("x double, tags array<string>", (NAN, []), (1.5, None)), table, T1
    )
    assert sorted(table.read().toArrow().to_pylist(), key=str) == [
        {"x": 1.5, "tags": None, "_date_loaded": T1},
        {"x": None, "tags": [], "_date_loaded": T1},
    ]


def test_backfill_preserves_duplicates_and_keeps_renamed_columns_separate(table, frame):
    source = TableSource(
        frame(
            "season int, lane string, location string, never double",
            (1998, "x", None, 1.0),
            (1999, "left", None, None),
            (1999, "left", None, None),
            (2001, None, "right", None),
            (2002, "x", None, 1.0),
        )
    )
    backfill(source, table, range(1999, 2002), T1)
    assert sorted(table.schema().names) == [
        "_date_loaded",
        "lane",
        "location",
        "season",
    ]
    assert collect_row_counts(
        table.read(), "season", "lane", "location"
    ) == make_row_counts(
        (1999, "left", None), (1999, "left", None), (2001, None, "right")
    )
    assert len(list_data_files(table)) == 2


def test_empty_backfill_does_not_create_table(table, frame):
    source = TableSource(frame("season int, id int", (1999, 1)))
    assert backfill(source, table, range(1999, 1999), T1) == []
    assert backfill(source, table, [2005], T1) == []
    assert not table.exists()


def test_loaded_season_is_appended_again_unless_resuming(table, frame):
    for value in (1, 2):
        append_season(
            make_season_source({1999: frame("id int", (value,))}), table, 1999, T1
        )
    source = make_season_source(
        {1999: frame("id int", (3,)), 2000: frame("id int", (4,))}
    )
    backfill(source, table, [1999, 2000], T1, resume_from=T1)
    assert collect_row_counts(table.read()) == make_row_counts(
        (1, 1999, T1), (2, 1999, T1), (4, 2000, T1)
    )
    assert table.loads() == [(T1, 1999), (T1, 2000)]


def test_failed_season_leaves_schema_unchanged_and_can_retry_with_new_type(
    spark, table, frame, caplog
):
    season_dfs = {1: frame("id bigint", (1,)), 3: frame("later int", (3,))}
    with pytest.raises(WriteFailed):
        backfill(
            make_season_source(season_dfs | {2: make_failing_df(spark, "note")}),
            table,
            [1, 2, 3],
            T1,
        )
    assert table.schema().names == ["id", "season", "_date_loaded"]
    assert "the source broke" in caplog.text

    repaired_source = make_season_source(season_dfs | {2: frame("note string", ("x",))})
    backfill(repaired_source, table, [1, 2, 3], T2, resume_from=T1)
    assert collect_row_counts(table.read(), "note", "later") == make_row_counts(
        (None, None), ("x", None), (None, 3)
    )


def test_catalog_failure_does_not_trigger_split_and_retry(table, frame, monkeypatch):
    def raise_catalog_error(*_):
        raise OSError("the catalog is down")

    source = make_season_source(
        {season: frame("id int", (season,)) for season in (1, 2)}
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(CatalogEntry, "switch_partitions", raise_catalog_error)
        backfill(source, table, [1, 2], T1)
    backfill(source, table, [1, 2], T2, resume_from=T1)
    assert (
        collect_row_counts(table.read()) == make_row_counts((1, 1, T1), (2, 2, T1))
        and len(list_data_files(table)) == 2
    )


@pytest.mark.parametrize("seasons_per_commit", [None, 1, 2])
def test_backfill_commits_only_seasons_before_failure(
    spark, table, frame, seasons_per_commit
):
    season_dfs = {season: frame("id bigint", (season,)) for season in range(1, 6)}
    source = make_season_source(season_dfs | {4: make_failing_df(spark)})
    with pytest.raises(Exception, match="the source broke"):
        backfill(source, table, range(1, 6), T1, seasons_per_commit=seasons_per_commit)
    assert collect_row_counts(table.read(), "id") == make_row_counts((1,), (2,), (3,))


def test_incompatible_season_stops_backfill_before_schema_evolution(table, frame):
    source = make_season_source(
        {
            1: frame("w int", (1,)),
            2: frame("w string, y int", ("2", 0)),
            3: frame("w int", (3,)),
        }
    )
    with pytest.raises(IncompatibleBatch, match="'w'(.|\n)*season 2"):
        backfill(source, table, [1, 2, 3], T1)
    assert collect_row_counts(table.read()) == make_row_counts((1, 1, T1))


def test_all_null_json_field_is_compatible_with_numeric_column(table, frame):
    payloads = ['{"w":1,"club":null}', '{"w":null,"club":7}', '{"w":2.5,"club":8.0}']
    feed = JsonFeed(frame("season int, payload string", *enumerate(payloads)))
    backfill(feed, table, range(3), T1)
    assert collect_row_counts(table.read(), "w", "club") == make_row_counts(
        (1, None), (None, "7"), (2, "8")
    )
    append_season(feed, table, 1, T2)
    assert table.read().count() == 4


def test_json_numbers_preserve_precision_and_fail_on_overflow(table, frame):
    payloads = ['{"id":9007199254740993}', '{"id":2.0}', '{"id":1e30}']
    feed = JsonFeed(frame("season int, payload string", *enumerate(payloads)))
    with pytest.raises(Exception, match="column 'id' of type bigint cannot hold"):
        backfill(feed, table, range(3), T1)
    assert collect_row_counts(table.read(), "id") == make_row_counts(
        (9007199254740993,), (2,)
    )


def test_source_load_timestamp_is_overwritten_regardless_of_type(table, frame):
    source = TableSource(
        frame("season int, id int, _date_loaded string", (1, 1, "yesterday"))
    )
    for run_time in (T1, T2):
        backfill(source, table, [1], run_time)
    assert collect_row_counts(table.read()) == make_row_counts((1, 1, T1), (1, 1, T2))


def test_stage_season_overwrites_staging_without_writing_target(table, frame):
    source = make_season_source({1: frame("a int", (1,)), 2: frame("b double", (NAN,))})
    stage_season(source, table, 1, T1)
    staging = stage_season(source, table, 2, T2)
    assert (staging.namespace, staging.schema().names[0]) == ("lake_staging", "b")
    assert collect_row_counts(staging.read()) == make_row_counts((None, 2, T2))
    assert not table.exists()


def test_first_append_skips_staging_and_later_appends_retain_staged_rows(table, frame):
    source = make_season_source(
        {1: frame("a int", (1,)), 2: frame("b string, a double", ("x", 2.5))}
    )
    append_season(source, table, 1, T1)
    assert not table.staging().exists()
    append_season(source, table, 2, T2)
    assert collect_row_counts(table.read()) == make_row_counts(
        (1, 1, T1, None), (2, 2, T2, "x")
    )
    assert collect_row_counts(table.staging().read(), "a") == make_row_counts((2.5,))


VALUE_STRATEGIES = {
    "bigint": st.integers(-99, 99),
    "double": st.sampled_from([NAN, 0.5, 1.5, -2.5, 7.0]),
    "string": st.sampled_from(["", "7", "x"]),
}


@st.composite
def season(draw):
    column_types = draw(
        st.dictionaries(
            st.sampled_from("abc"), st.sampled_from([*VALUE_STRATEGIES]), min_size=1
        )
    )
    row_strategy = st.tuples(
        *(st.none() | VALUE_STRATEGIES[dtype] for dtype in column_types.values())
    )
    return column_types, draw(st.lists(row_strategy, min_size=1, max_size=3))


def reference_append_seasons(seasons):
    """Return the expected column types and rows after appending ``seasons`` until one is incompatible."""
    table_types, table_rows = {}, []
    converters = {
        "bigint": round,
        "double": float,
        "string": lambda v: str(v).removesuffix(".0"),
    }
    for season_index, (batch_types, rows) in enumerate(seasons):
        if any(
            dtype == "string" != table_types.get(name, dtype)
            for name, dtype in batch_types.items()
        ):
            break
        table_types = batch_types | table_types
        for row in rows:
            non_null = {
                name: v for name, v in zip(batch_types, row) if v is not None and v == v
            }
            table_rows.append(
                {"season": season_index}
                | {
                    name: converters[table_types[name]](v)
                    for name, v in non_null.items()
                }
            )
    return table_types, table_rows


@given(st.lists(season(), min_size=2, max_size=4))
@settings(
    max_examples=15,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
def test_single_pass_backfill_matches_sequential_appends(spark, frame, seasons):
    season_dfs = [
        frame(", ".join(map(" ".join, column_types.items())), *rows)
        for column_types, rows in seasons
    ]
    expected_types, expected_rows = reference_append_seasons(seasons)
    table = open_isolated_lake(spark).table("games")
    rejected = False
    try:
        backfill(
            make_season_source(dict(enumerate(season_dfs))),
            table,
            range(len(seasons)),
            T1,
        )
    except IncompatibleBatch:
        rejected = True
    assert rejected == (expected_rows[-1]["season"] < len(seasons) - 1)
    assert dict(table.read().drop("season", "_date_loaded").dtypes) == expected_types
    columns = ["season", *expected_types]
    assert collect_row_counts(table.read(), *columns) == Counter(
        tuple(map(row.get, columns)) for row in expected_rows
    )
