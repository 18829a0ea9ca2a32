"""Tests for table maintenance: load history, rollback, reload, upsert, compaction and reports."""

from datetime import datetime
from itertools import permutations

import pytest
from pyspark.sql.functions import lit

from seasonlake import Dataset, Mode, Variant
from seasonlake.folders import Folder
from seasonlake.operators import reports, rewrite
from seasonlake.operators.history import read_latest_loads, read_snapshot, roll_back
from seasonlake.operators.loads import backfill, replace_snapshot, stage_season
from seasonlake.operators.reload import compare_seasons, replace_seasons, sync_seasons
from seasonlake.operators.rewrite import compact, merge_columns
from seasonlake.operators.upsert import merge_injury_reports, upsert
from seasonlake.session import create_isolated_session
from seasonlake.sinks.catalog import CatalogEntry
from seasonlake.sinks.lake import LakeTable, open_isolated_lake
from seasonlake.sources.tables import TableSource
from tests.support import (
    NAN,
    T1,
    T2,
    T3,
    collect_row_counts,
    make_failing_df,
    list_data_files,
    get_physical_plan,
    make_row_counts,
    make_season_source,
)


@pytest.fixture
def source(frame):
    """Return a factory that builds a ``TableSource`` from (season, id) rows."""
    return lambda *rows: TableSource(frame("season int, id bigint", *rows))


def test_reads_latest_load_per_season(table, source):
    backfill(source((1, 10), (2, 20), (2, 21)), table, [1, 2], T1)
    backfill(source((2, 22), (2, 22)), table, [1, 2], T2)
    assert collect_row_counts(read_latest_loads(table)) == make_row_counts(
        (1, 10, T1), (2, 22, T2), (2, 22, T2)
    )
    assert table.read().count() == 5


def test_snapshot_excludes_later_loads(table, source):
    backfill(source((1, 10)), table, [1], T1)
    snapshot_df = read_snapshot(table)
    live_df = table.read()
    backfill(source((2, 20)), table, [2], T1)
    assert (snapshot_df.count(), live_df.count()) == (1, 2)


def test_rollback_deletes_only_files_from_target_run(spark, lake, table, source):
    games_source = source((1, 10), (2, 20), (3, 30))
    backfill(games_source, table, [1, 2], T1)
    backfill(games_source, table, [1], T3)
    files_before = list_data_files(table)
    backfill(games_source, table, [2, 3], T2)
    assert roll_back(table, T2) == [2, 3]
    assert roll_back(table, T2) == []
    assert list_data_files(table) == files_before
    for reader in (table, open_isolated_lake(spark, lake.root).table("games")):
        assert collect_row_counts(reader.read()) == make_row_counts(
            (1, 10, T1), (2, 20, T1), (1, 10, T3)
        )


def test_rollback_of_earlier_process_marks_files_superseded_without_deleting(
    spark, lake, table, source
):
    for run_time in (T1, T2):
        backfill(source((1, 10)), table, [1], run_time)
    files_before = list_data_files(table)
    reopened_table = open_isolated_lake(spark, lake.root).table("games")
    roll_back(reopened_table, T2)
    table.recover()
    assert (
        collect_row_counts(reopened_table.read())
        == collect_row_counts(table.read())
        == make_row_counts((1, 10, T1))
    )
    assert (
        list_data_files(table) == files_before
        and len(reopened_table.superseded_folders()) == 1
    )


def test_rollback_rejects_run_merged_by_compaction(spark, lake, table, source):
    for season, run_time in ((1, T1), (1, T2), (2, T3)):
        backfill(source((1, 10), (2, 20)), table, [season], run_time)
    compact(table)
    merge_columns(table, old="id", new="game")
    reopened_table = open_isolated_lake(spark, lake.root).table("games")
    with pytest.raises(ValueError, match="compaction"):
        roll_back(reopened_table, T2)
    assert roll_back(reopened_table, T3) == [2]
    assert collect_row_counts(reopened_table.read()) == make_row_counts((1, 10, T2))


def test_season_is_not_replaced_when_no_rows_match_variant(table, frame):
    def make_nfl_dataset(level):
        ratings_source = TableSource(frame("season int, level string", (1, level)))
        return Dataset(
            "ratings", "ratings", Mode.PERIODIC, ratings_source, Variant(level="nfl")
        )

    backfill(make_nfl_dataset("nfl"), table, [1], T1)
    replace_seasons(make_nfl_dataset("college"), table, [1], T2)
    assert collect_row_counts(table.read()) == make_row_counts((1, "nfl", T1))


@pytest.mark.parametrize(
    "step", [(Folder, "rename"), (CatalogEntry, "switch_partitions")]
)
def test_upsert_commit_failure_preserves_all_keys(
    spark, lake, table, frame, monkeypatch, step
):
    def raise_os_error(*_):
        raise OSError("the writer was killed")

    def publish_with_failure(*args):
        patch.setattr(*step, raise_os_error)
        original_publish(*args)

    upsert_options = {
        "key": ["part", "id"],
        "rank_by": ["version"],
        "partition_by": "part",
    }
    schema = "part int, id int, version int"
    original_publish = LakeTable.publish
    before = make_row_counts((1, 1, 1), (1, 2, 1))
    after = make_row_counts((1, 1, 2), (1, 2, 1))
    upsert(table, frame(schema, *before), **upsert_options)
    files_before = list_data_files(table)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(LakeTable, "publish", publish_with_failure)
        upsert(table, frame(schema, (1, 1, 2)), **upsert_options)
    assert (
        files_before < list_data_files(table)
        and collect_row_counts(table.read()) == before
    )
    assert collect_row_counts(
        open_isolated_lake(spark, lake.root).table("games").read()
    ) in (before, after)
    upsert(table, frame(schema, (1, 1, 2)), **upsert_options)
    assert collect_row_counts(table.read()) == after


def test_rollback_after_schema_evolution_with_dynamic_partition_overwrite(
    spark, lake, frame
):
    dynamic_session = create_isolated_session(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    )
    table = open_isolated_lake(dynamic_session, lake.root).table("games")
    backfill(make_season_source({1: frame("id int", (1,))}), table, [1], T1)
    for run_time, column_name in ((T2, "a"), (T3, "b")):
        backfill(
            make_season_source({1: frame(f"{column_name} int", (0,))}),
            table,
            [1],
            run_time,
        )
        roll_back(table, run_time)
    assert collect_row_counts(table.read()) == make_row_counts((1, 1, T1, None, None))
    assert (
        dynamic_session.conf.get("spark.sql.sources.partitionOverwriteMode")
        == "dynamic"
    )


def test_replace_seasons_is_idempotent(table, source):
    for run_time in (T1, T2):
        backfill(source((1, 10), (2, 20), (3, 30)), table, [1, 2, 3], run_time)
    for _ in range(2):
        replace_seasons(
            source((1, 11), (2, 21)), table, [2, 3], T3, remove_missing=True
        )
    assert collect_row_counts(table.read()) == make_row_counts(
        (1, 10, T1), (1, 10, T2), (2, 21, T3)
    )
    superseded_prefixes = tuple(
        folder.removeprefix("file:") + "/" for folder in table.superseded_folders()
    )
    assert (
        sum(
            not str(file).startswith(superseded_prefixes)
            for file in list_data_files(table)
        )
        == 3
    )


def test_empty_source_preserves_existing_rows_by_default(table, source):
    backfill(source((1, 10)), table, [1], T1)
    replace_seasons(source(), table, [1], T2)
    assert sync_seasons(source(), table, [1], T2) == [(1, 1, 0, "kept")]
    assert collect_row_counts(table.read()) == make_row_counts((1, 10, T1))


def test_failed_reload_preserves_existing_season(spark, table, source):
    backfill(source((1, 10)), table, [1], T1)
    with pytest.raises(Exception, match="the source broke"):
        replace_seasons(make_season_source({1: make_failing_df(spark)}), table, [1], T2)
    assert collect_row_counts(table.read()) == make_row_counts((1, 10, T1))


def test_sync_detects_changes_when_row_counts_match(table, frame):
    schema = "season int, a string, b string, x double"
    unchanged_rows = [(1, "p", None, NAN), (1, "q", "", 0.5)]
    target_rows = [
        *unchanged_rows,
        (2, "p", None, None),
        *[(3, "p", "p", None)] * 2,
        (3, "q", "q", None),
    ]
    source_rows = [
        *unchanged_rows[::-1],
        (2, None, "p", None),
        (3, "p", "p", None),
        *[(3, "q", "q", None)] * 2,
    ]
    backfill(
        TableSource(frame(schema, *target_rows, (4, "p", "p", None))),
        table,
        range(9),
        T1,
    )
    updated_source = TableSource(frame(schema, *source_rows, (5, "p", "p", None)))

    assert sync_seasons(updated_source, table, range(9), T2, remove_missing=True) == [
        (1, 2, 2, "unchanged"),
        (2, 1, 1, "replaced"),
        (3, 3, 3, "replaced"),
        (4, 1, 0, "removed"),
        (5, 0, 1, "added"),
    ]
    assert {
        result.action for result in sync_seasons(updated_source, table, range(9), T3)
    } == {"unchanged"}
    assert table.loads() == [(T1, 1), (T2, 2), (T2, 3), (T2, 5)]


def test_sync_compares_cast_values_and_detects_new_columns(table, frame):
    season_dfs = {1: frame("w bigint", (1,)), 2: frame("w double", (2.5,))}
    sync_seasons(make_season_source(season_dfs), table, [1, 2], T1)
    season_dfs[1] = frame("w bigint, added string", (1, "x"))
    preview = compare_seasons(make_season_source(season_dfs), table, [1, 2])
    assert [result.action for result in preview] == ["replaced", "unchanged"]
    assert sync_seasons(make_season_source(season_dfs), table, [1, 2], T2) == preview


def test_compaction_keeps_distinct_rows_with_latest_load_timestamp(table, frame):
    schema = "season int, id int, text string, x double"
    initial_rows = [
        (1, 1, None, NAN),
        (1, 1, None, None),
        (1, 2, "a", 1.0),
        (1, 2, "A", 1.0),
    ]
    backfill(TableSource(frame(schema, *initial_rows)), table, [1], T1)
    backfill(TableSource(frame(schema, (1, 2, "a", 1.0))), table, [1], T2)
    for _ in range(2):
        compact(table)
        assert collect_row_counts(table.read()) == make_row_counts(
            (1, 1, None, None, T1), (1, 2, "a", 1.0, T2), (1, 2, "A", 1.0, T1)
        )
    assert table.loads() == [(T1, 1), (T2, 1)]


def test_compaction_uses_single_shuffle(table, source, monkeypatch):
    for run_time in (T1, T2):
        backfill(source((1, 10), (1, 10), (2, 20)), table, [1, 2], run_time)
    captured_dfs = []
    monkeypatch.setattr(table, "rewrite", lambda df, _: captured_dfs.append(df))
    compact(table)
    assert get_physical_plan(captured_dfs[0]).count("- Exchange") == 1
    assert collect_row_counts(captured_dfs[0]) == make_row_counts(
        (1, 10, T2), (2, 20, T2)
    )


def test_compaction_splits_large_season_and_deduplicates_skewed_rows(
    spark, table, monkeypatch
):
    monkeypatch.setattr(rewrite, "VALUES_PER_TASK", 500)
    plays_df = spark.range(1000).selectExpr(
        "1 AS season",
        "least(id, 299) AS id",
        "map('a', 1) AS tags",
        "IF(id % 2 = 0, 0D, -0D) AS x",
    )
    backfill(TableSource(plays_df), table, [1], T1)
    compact(table)
    assert collect_row_counts(table.read(), "id") == make_row_counts(
        *((i,) for i in range(300))
    )
    assert len(table.read().inputFiles()) == 10


def test_merge_columns_prefers_new_column_and_casts_old_values(table, frame):
    table.replace(frame("`o.ld` int, new string", (1, None), (2, ""), (None, None)))
    for _ in range(2):
        merge_columns(table, old="o.ld", new="new")
    assert collect_row_counts(table.read()) == make_row_counts(("1",), ("",), (None,))
    merge_columns(table, old="new", new="newer")
    assert table.schema().names == ["newer"]


def test_merge_injury_reports_is_independent_of_batch_order(lake, frame):
    schema = (
        "player_id string, season int, week int, date_modified timestamp_ntz, "
        "report_status string, practice_status string, primary_injury string"
    )
    monday = datetime(2020, 9, 7)
    friday = datetime(2020, 9, 11)
    expected_rows = [
        ("a", 2020, 1, friday, None, None, None),
        ("b", 2020, 1, monday, "out", None, None),
        ("b", 2021, 1, None, None, "Full", "😀"),
    ]
    discarded_rows = [
        ("a", 2020, 1, monday, "Out", "Full", "Knee"),
        ("a", 2020, 1, None, "Out", "Full", "Knee"),
        ("b", 2020, 1, monday, "Questionable", "Full", "Knee"),
        ("b", 2021, 1, None, None, "Full", "\uffff"),
        ("", 2020, 1, friday, "Out", None, None),
        (None, 2020, 1, friday, "Out", None, None),
    ]
    for n, batches in enumerate(permutations([expected_rows * 2, discarded_rows])):
        table = lake.table(f"reports_{n}")
        for batch in batches:
            merge_injury_reports(table, frame(schema, *batch))
        assert collect_row_counts(table.read()) == make_row_counts(*expected_rows)


def test_upsert_rewrites_only_affected_partitions_and_adds_new_columns(table, frame):
    upsert_options = {
        "key": ["part", "id"],
        "rank_by": ["version"],
        "partition_by": "part",
    }
    schema = "part int, id int, version int"
    upsert(table, frame(schema, (1, 1, 1), (2, 1, 1), (None, 1, 5)), **upsert_options)
    unaffected_files = {
        path for path in list_data_files(table) if path.parent.name == "part=1"
    }
    updates_df = frame(schema, (2, 1, 2), (None, 2, 1))
    upsert(table, updates_df.withColumn("note", lit("new")), **upsert_options)
    assert unaffected_files < list_data_files(table)
    assert collect_row_counts(table.read()) == make_row_counts(
        (1, 1, 1, None), (2, 1, 2, "new"), (None, 1, 5, None), (None, 2, 1, "new")
    )


def test_reports_handle_empty_and_missing_tables(spark, lake, table, source, frame):
    backfill(source((1, 10), (3, 30)), table, [1, 3], T1)
    backfill(source((3, 30)), table, [3], T2)
    replace_snapshot(frame("id int"), lake.table("empty"), T1)
    tables = [table, lake.table("empty"), lake.table("absent")]
    assert collect_row_counts(reports.count_by_run(spark, tables)) == make_row_counts(
        ("games", T1, 2), ("games", T2, 1)
    )
    assert collect_row_counts(
        reports.summarize_tables(spark, tables)
    ) == make_row_counts(
        ("games", 3, 3, 1, 3, T2),
        ("empty", 0, 2, None, None, None),
        ("absent", 0, 0, None, None, None),
    )
    stage_season(
        make_season_source({4: frame("id string, x date", ("a", None))}), table, 4, T3
    )
    assert collect_row_counts(
        reports.find_staged_new_columns(spark, tables)
    ) == make_row_counts(("games", "x", "date"))


def test_count_non_nulls_counts_empty_strings_and_reports_missing_columns(frame):
    counts_df = reports.count_non_nulls(
        frame("`it's` string", ("",), (None,)), ["it's", "absent"]
    )
    assert collect_row_counts(counts_df) == make_row_counts(
        ("it's", 2, 1), ("absent", 2, 0)
    )
