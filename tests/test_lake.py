"""Tests for lake table reads, writes and catalog registration."""

from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from seasonlake.errors import IncompatibleBatch
from seasonlake.folders import Folder
from seasonlake.operators.batches import add_load_timestamp
from seasonlake.session import create_isolated_session, create_metadata_df
from seasonlake.sinks.lake import LOAD_PARTITION_COLUMNS, Lake, open_isolated_lake
from tests.support import (
    T1,
    T2,
    collect_row_counts,
    make_failing_df,
    list_data_files,
    make_row_counts,
)


def test_replace_overwrites_data_and_schema(table, frame):
    table.replace(frame("id int, old string", (1, "x")))
    table.replace(frame("id string", ("a",), ("a",)))
    assert table.read().dtypes == [("id", "string")]
    assert collect_row_counts(table.read()) == make_row_counts(("a",), ("a",))


def test_failed_replace_preserves_existing_table(spark, lake, table, frame):
    table.replace(frame("id int", (1,)))
    with pytest.raises(Exception, match="the source broke"):
        table.replace(make_failing_df(spark))
    assert collect_row_counts(table.read()) == make_row_counts((1,))
    assert collect_row_counts(
        open_isolated_lake(spark, lake.root).table("games").read()
    ) == make_row_counts((1,))


def test_existing_reader_keeps_its_snapshot_after_replace(table, frame):
    table.replace(frame("id int", (1,)))
    snapshot_df = table.read()
    original_files = list_data_files(table)
    table.replace(table.read().selectExpr("id + 1 AS id"))
    assert (collect_row_counts(snapshot_df), collect_row_counts(table.read())) == (
        make_row_counts((1,)),
        make_row_counts((2,)),
    )
    assert {f"file:{path.parent}" for path in original_files} == set(
        table.superseded_folders()
    )


def test_append_matches_by_name_and_evolves_schema_without_rewriting_files(
    table, frame
):
    table.append(frame("id bigint, a string", (1, "a")))
    original_files = list_data_files(table)
    table.append(frame("z int, b string, id double", (0, "b", 2.5)))
    assert table.read().dtypes == [
        ("id", "bigint"),
        ("a", "string"),
        ("z", "int"),
        ("b", "string"),
    ]
    assert collect_row_counts(table.read()) == make_row_counts(
        (1, "a", None, None), (2, None, 0, "b")
    )
    assert original_files < list_data_files(table)


def test_empty_batch_adds_new_columns(table, frame):
    table.append(frame("id int", (1,)))
    table.append(frame("id int, c int"))
    assert collect_row_counts(table.read()) == make_row_counts((1, None))


def test_rejected_batch_leaves_data_and_schema_unchanged(table, frame):
    table.append(frame("x double", (1.0,)))
    with pytest.raises(IncompatibleBatch, match="'x'"):
        table.append(frame("x string, y int", ("1", 2)))
    assert collect_row_counts(table.read()) == make_row_counts((1.0,))


def test_null_type_columns_default_to_string_or_cast_to_existing_type(table, frame):
    table.append(frame("id int", (1,)).withColumn("n", lit(None)))
    table.append(frame("n int", (5,)).withColumn("id", lit(None)))
    assert collect_row_counts(table.read()) == make_row_counts((1, None), (None, "5"))


def test_supports_special_characters_in_column_names_and_paths(spark, frame, tmp_path):
    names = ["desc", "a b", "x.y", "back`tick", "it's", "a,b", "ø=1"]
    root = str(tmp_path / "the team's 100% lake")
    table = open_isolated_lake(spark, root).table("games")
    table.add_load(add_load_timestamp(frame("season int, id int", (1999, 0)), T1))
    batch_df = spark.range(1).select(
        lit(2000).alias("season"), *(lit(n).alias(n) for n in names)
    )
    table.add_load(add_load_timestamp(batch_df, T1))
    reloaded_df = (
        open_isolated_lake(spark, root).table("games").read().filter("season = 2000")
    )
    assert reloaded_df.columns[3:] == names == list(reloaded_df.first())[3:]


def test_new_session_recovers_rows_and_metadata_only_columns(spark, lake, table, frame):
    table.add_load(add_load_timestamp(frame("id int, season int", (1, 1999)), T1))
    table.widen(frame("only_declared bigint").schema)
    reopened_table = open_isolated_lake(
        create_isolated_session(spark), lake.root
    ).table("games")
    reopened_table.add_load(
        add_load_timestamp(frame("only_declared double, season int", (1.5, 2000)), T2)
    )
    assert collect_row_counts(reopened_table.read()) == make_row_counts(
        (1, 1999, T1, None), (None, 2000, T2, 2)
    )


def test_stale_catalog_is_refreshed_on_read(spark, lake, table, frame):
    table.replace(frame("id int", (1,)))
    open_isolated_lake(spark, lake.root).table("games").replace(
        frame("name string", ("x",))
    )
    assert collect_row_counts(table.read()) == make_row_counts(("x",))


def test_table_is_recognized_when_spark_redacts_its_path(spark, frame, tmp_path):
    lake = open_isolated_lake(spark, str(tmp_path / "hourly-tokens"))
    lake.table("games").replace(frame("id int", (1,)))
    assert collect_row_counts(lake.table("games").read()) == make_row_counts((1,))


def test_concurrent_read_does_not_interfere_with_schema_evolution(
    lake, table, frame, monkeypatch
):
    table.append(frame("id int", (1,)))
    original_add_file = Folder.add_file
    row_counts = []

    def add_file_between_reads(*args):
        row_counts.append(lake.table("games").read().count())
        original_add_file(*args)
        row_counts.append(lake.table("games").read().count())

    monkeypatch.setattr(Folder, "add_file", add_file_between_reads)
    table.append(frame("id int, added int", (2, 0)))
    assert (row_counts, collect_row_counts(table.read())) == (
        [1, 1],
        make_row_counts((1, None), (2, 0)),
    )


def test_interrupted_schema_evolution_does_not_commit_column_type(
    table, frame, monkeypatch
):
    def simulate_crash(*_):
        raise OSError("the writer was killed")

    table.append(frame("id int", (1,)))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "add_file", simulate_crash)
        table.append(frame("id int, added int", (2, 0)))
    table.append(frame("id int, added string", (2, "x")))
    assert collect_row_counts(table.read()) == make_row_counts((1, None), (2, "x"))


def test_load_timestamps_are_independent_of_session_time_zone(spark, lake):
    dst_gap_timestamp = datetime(2025, 3, 9, 2, 30, 0, 120000, tzinfo=UTC)
    new_york_session = create_isolated_session(
        spark, {"spark.sql.session.timeZone": "America/New_York"}
    )
    table = open_isolated_lake(new_york_session, lake.root).table("games")
    games_df = create_metadata_df(
        new_york_session, [(1, 1999), (2, 2000)], "id int, season int"
    )
    table.add_load(add_load_timestamp(games_df, dst_gap_timestamp))
    table.remove_load(dst_gap_timestamp, 2000)
    for reader in (table, open_isolated_lake(spark, lake.root).table("games")):
        assert reader.loads() == [(dst_gap_timestamp, 1999)]
        assert collect_row_counts(reader.read()) == make_row_counts(
            (1, 1999, dst_gap_timestamp)
        )


def test_uncommitted_files_are_not_visible_to_readers(spark, lake, table, frame):
    table.add_load(add_load_timestamp(frame("id int, season int", (1, 1999)), T1))
    uncommitted_write = table.prepare(
        add_load_timestamp(frame("x int, season int", (9, 2000)), T1),
        LOAD_PARTITION_COLUMNS,
    )
    assert table.superseded_folders() == [f"{table.location}/{uncommitted_write.name}"]
    reopened_table = open_isolated_lake(spark, lake.root).table("games")
    reopened_table.add_load(
        add_load_timestamp(frame("id int, season int", (2, 2000)), T2)
    )
    assert collect_row_counts(reopened_table.read()) == make_row_counts(
        (1, 1999, T1), (2, 2000, T2)
    )


def test_tables_are_queryable_by_name_in_spark_sql(spark, frame, tmp_path):
    Lake(spark, str(tmp_path)).table("teams", "scouting").replace(frame("id int", (1,)))
    assert collect_row_counts(
        spark.sql("SELECT id FROM scouting.teams")
    ) == make_row_counts((1,))
    assert [table.name for table in spark.catalog.listTables("scouting")] == ["teams"]


def test_cannot_replace_table_registered_by_another_lake(
    spark, lake, table, frame, tmp_path
):
    table.replace(frame("id int", (1,)))
    conflicting_table = Lake(
        spark, str(tmp_path / "elsewhere"), lake.catalog_prefix
    ).table("games")
    with pytest.raises(ValueError, match="outside this lake"):
        conflicting_table.replace(frame("id int", (2,)))
    assert collect_row_counts(table.read()) == make_row_counts((1,))


def test_preserves_preexisting_files_in_table_directory(table, frame):
    notes_path = Path(table.location.removeprefix("file:")) / "notes.txt"
    notes_path.parent.mkdir(parents=True)
    notes_path.write_text("keep")
    table.add_load(add_load_timestamp(frame("id int, season int", (1, 1999)), T1))
    table.remove_load(T1)
    table.replace(frame("id int", (2,)))
    assert notes_path.read_text() == "keep"


def test_rejects_path_traversal_in_table_definition(spark, lake, table, frame):
    table.replace(frame("id int", (1,)))
    folder = Folder(spark, table.location)
    # The tampered definition is synthetic test data.
    tampered_definition = folder.read_text("definition-000001.json").replace(
        '"data-', '"../data-'
    )
    folder.add_file("definition-000002.json", tampered_definition.encode())
    with pytest.raises(ValueError, match="not a data folder"):
        table.read()


def test_snapshot_table_rejects_partitioned_load(table, frame):
    season_df = add_load_timestamp(frame("id int, season int", (1, 1999)), T1)
    table.replace(season_df)
    with pytest.raises(ValueError, match="partitioned by"):
        table.add_load(season_df)


@pytest.mark.parametrize("name", ["../games", "a.b", "Games", ""])
def test_rejects_invalid_table_names(lake, name):
    with pytest.raises(ValueError, match="lower-case letters"):
        lake.table(name)


def test_only_existing_tables_are_listed(spark, lake, frame):
    lake.table("teams").replace(frame("id int"))
    with pytest.raises(Exception, match="the source broke"):
        lake.table("broken").replace(make_failing_df(spark))
    assert [table.name for table in lake.tables()] == ["teams"]
    assert lake.tables("empty") == []


def test_second_writer_cannot_overwrite_definition_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.add_file("definition", "ø".encode())
    with pytest.raises(FileExistsError):
        folder.add_file("definition", b"other")
    assert folder.read_text("definition") == "ø"


@pytest.fixture
def statements(monkeypatch):
    """Capture the SQL statements executed by any Spark session."""
    original_sql, executed = SparkSession.sql, []
    monkeypatch.setattr(
        SparkSession,
        "sql",
        lambda session, sql: executed.append(sql) or original_sql(session, sql),
    )
    return executed


def test_replace_with_same_schema_does_not_drop_or_rename_table(
    table, frame, statements
):
    table.replace(frame("id int", (1,)))
    statements.clear()
    table.replace(frame("id int", (2,)))
    assert not any("DROP" in sql or "RENAME" in sql for sql in statements)
    assert collect_row_counts(table.read()) == make_row_counts((2,))


def test_append_registers_only_new_partitions(table, frame, statements):
    table.add_load(
        add_load_timestamp(frame("id int, season int", (1, 1999), (2, 2000)), T1)
    )
    statements.clear()
    table.add_load(add_load_timestamp(frame("id int, season int", (3, 2001)), T2))
    assert [sql.count("PARTITION") for sql in statements] == [1]
    assert table.read().count() == 3


def test_arbitrary_namespaces_map_to_distinct_directories_under_lake_root(lake, frame):
    namespaces = ["lake", "Lake", "nfl-2024", "nfl_2024", "../ø", "2024"]
    for namespace in namespaces:
        lake.table("games", namespace).replace(frame("name string", (namespace,)))
    for namespace in namespaces:
        (table,) = lake.tables(namespace)
        assert collect_row_counts(table.read()) == make_row_counts((namespace,))
    assert len(list(Path(lake.root).iterdir())) == len(namespaces)


def test_task_writes_season_partitions_without_buffering_all_rows(
    spark, table, tmp_path
):
    def count_open_files(batches):
        for batch in batches:
            n_files = len(list(tmp_path.rglob("*.parquet")))
            yield batch.append_column("n_files", [n_files] * len(batch))

    plays_df = spark.range(400_000, numPartitions=1).selectExpr(
        "id", "int(id % 3) AS season"
    )
    instrumented_df = plays_df.mapInArrow(
        count_open_files, "id long, season int, n_files long"
    )
    original_conf = spark.conf.getAll
    table.replace(instrumented_df, ("_write", "season"))
    assert collect_row_counts(
        table.read().selectExpr("count(*)", "max(n_files)")
    ) == make_row_counts((400_000, 3))
    assert spark.conf.getAll == original_conf
