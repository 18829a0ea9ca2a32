"""Tests for streaming from a landing folder, with query restarts between batches."""

from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from seasonlake.conventions import LOAD_TIMESTAMP_COLUMN
from seasonlake.operators.history import read_snapshot, roll_back
from seasonlake.operators.loads import backfill
from seasonlake.operators.reports import count_non_nulls
from seasonlake.operators.rewrite import compact
from seasonlake.session import create_isolated_session
from seasonlake.sinks.lake import LakeTable
from seasonlake.streaming.appends import (
    append_distinct_rows,
    append_json_lines,
    append_or_quarantine,
    append_rows,
)
from seasonlake.streaming.deliveries import read_file_stream
from seasonlake.streaming.summaries import (
    DAILY_PLAYS,
    INJURY_STATUS,
    count_daily_plays,
    track_injury_status,
)
from tests.support import (
    NAN,
    T1,
    T2,
    T3,
    collect_row_counts,
    list_data_files,
    make_row_counts,
    make_season_source,
)

REPORTS_SCHEMA = "player_id string, date_modified timestamp_ntz, report_status string"


@pytest.fixture
def deliver(spark, frame, tmp_path):
    """Return a helper that writes rows to the landing folder and runs a new query to completion."""

    def write_and_run(start_query, schema, *new_rows):
        batch_df = frame(schema, *new_rows)
        landing_dir = str(tmp_path / "landing")
        if new_rows:
            batch_df.coalesce(1).write.mode("append").parquet(landing_dir)
        start_query(
            read_file_stream(spark, landing_dir, batch_df.schema)
        ).awaitTermination()

    return write_and_run


@pytest.fixture
def deliver_and_crash(deliver, monkeypatch):
    """Like ``deliver``, but the query fails between the table write and the checkpoint commit."""

    def inject_failure_after(write_batch):
        def write_and_fail(*args):
            write_batch(*args)
            raise OSError("the stream was killed")

        return write_and_fail

    def run_with_failure(*args):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="killed"
        ):
            patch.setattr(
                LakeTable, "put_delivery", inject_failure_after(LakeTable.put_delivery)
            )
            deliver(*args)

    return run_with_failure


def test_appends_rows_exactly_once_after_crash(table, deliver, deliver_and_crash):
    schema = "season int, x double"
    deliver(
        lambda stream: append_rows(stream, table, T1), schema, (2000, NAN), (2000, NAN)
    )
    deliver_and_crash(
        lambda stream: append_rows(stream, table, T1), schema, (2001, 1.0)
    )
    assert table.read().count() == 3
    deliver(
        lambda stream: append_rows(stream, table, T2), schema, (2000, 2.0), (None, 3.0)
    )
    assert (
        collect_row_counts(read_snapshot(table))
        == collect_row_counts(table.read())
        == make_row_counts(
            (2000, None, T1),
            (2000, None, T1),
            (2001, 1.0, T1),
            (2000, 2.0, T2),
            (None, 3.0, T2),
        )
    )


def test_deduplicates_across_restarts(table, deliver, deliver_and_crash):
    def start_query(stream):
        return append_distinct_rows(stream, table, T1)

    schema = "season int, id string, x double"
    deliver_and_crash(
        start_query, schema, (1, None, NAN), (1, "a", 0.5), (1, "a", 0.5), (1, "z", 0.0)
    )
    deliver(
        start_query,
        schema,
        (1, None, None),
        (1, "a", 0.5),
        (1, "A", 0.5),
        (1, "z", -0.0),
    )
    assert collect_row_counts(
        table.read().drop(LOAD_TIMESTAMP_COLUMN)
    ) == make_row_counts((1, None, None), (1, "a", 0.5), (1, "A", 0.5), (1, "z", 0.0))


def test_schema_evolves_while_streaming_and_keeps_first_seen_types(
    spark, table, frame, tmp_path
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    schema = "season int, payload string"
    stream = read_file_stream(spark, str(landing_dir), frame(schema).schema)
    query = append_json_lines(stream, table, T1, every="100 milliseconds")
    try:
        for row in [
            (1, '{"w":200}'),
            (2, "cut off"),
            (3, '{"draft club":null,"w":212.5}'),
        ]:
            frame(schema, row).write.mode("append").parquet(str(landing_dir))
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_row_counts(
        table.read(), "season", "w", "draft club"
    ) == make_row_counts((1, 200, None), (3, 212, None))


def test_late_report_is_counted_without_overwriting_latest_status(
    table, deliver, deliver_and_crash
):
    def start_query(stream):
        return track_injury_status(stream, table)

    schema = REPORTS_SCHEMA
    old_ts = datetime(2009, 9, 1)
    latest_ts = datetime(2024, 9, 1)
    deliver(
        start_query,
        schema,
        ("a", latest_ts, "Out"),
        ("b", latest_ts, None),
        ("c", latest_ts, "Out"),
    )
    deliver_and_crash(
        start_query, schema, ("a", latest_ts, "out "), ("b", old_ts, "Out")
    )
    deliver(
        start_query,
        schema,
        ("a", old_ts, "zzz"),
        ("", latest_ts, "Out"),
        ("c", None, "Probable"),
    )
    assert collect_row_counts(INJURY_STATUS.read(table)) == make_row_counts(
        ("a", 3, old_ts, latest_ts, "out "),
        ("b", 2, old_ts, latest_ts, None),
        ("c", 1, latest_ts, latest_ts, "Out"),
    )


def test_daily_counts_are_updated_after_each_batch(table, deliver):
    def start_query(stream):
        return count_daily_plays(stream, table)

    schema = (
        "time_of_day timestamp_ntz, posteam string, touchdown int, yards_gained double"
    )
    noon = datetime(2003, 9, 7, 12)
    end_of_day = datetime(2003, 9, 7, 23, 59, 59)
    latest_ts = datetime(2024, 1, 1)
    deliver(
        start_query,
        schema,
        (end_of_day, "VOR", 1, NAN),
        (latest_ts, "VOR", 0, 1.0),
        (None, "VOR", 1, 1.0),
    )
    assert collect_row_counts(table.read(), "n_rows") == make_row_counts((1,), (1,))
    deliver(start_query, schema, (noon, "VOR", None, None), (noon, "", 1, 1.0))
    assert collect_row_counts(DAILY_PLAYS.read(table)) == make_row_counts(
        (date(2003, 9, 7), "VOR", 2, 1, 2, end_of_day),
        (date(2024, 1, 1), "VOR", 1, 0, 0, latest_ts),
    )


def test_backfill_streaming_rollback_and_compaction_on_same_table(
    table, frame, deliver
):
    schema = "id int, season int"
    backfill(make_season_source({1: frame("id int", (10,))}), table, [1], T1)
    deliver(lambda stream: append_rows(stream, table, T2), schema, (11, 1), (20, 2))
    for _ in range(2):
        deliver(lambda stream: append_rows(stream, table, T3), schema, (21, 2))
    backfill(make_season_source({3: frame("id int", (30,))}), table, [3], T3)
    assert roll_back(table, T2) == [1, 2] and table.read().count() == 4
    compact(table)
    assert collect_row_counts(table.read()) == make_row_counts(
        (10, 1, T1), (21, 2, T3), (30, 3, T3)
    )


def test_small_batch_does_not_rewrite_existing_files(table, deliver):
    def start_query(stream):
        return track_injury_status(stream, table)

    deliver(
        start_query,
        REPORTS_SCHEMA,
        *((f"p{n}", datetime(2024, 9, 1), "Out") for n in range(2000)),
    )
    files_before = list_data_files(table)
    deliver(
        start_query,
        REPORTS_SCHEMA,
        *((f"p{n}", datetime(2024, 9, 2), "Fit") for n in range(40)),
    )
    assert files_before < list_data_files(table) and table.read().count() == 2040
    INJURY_STATUS.compact(table)
    assert collect_row_counts(table.read(), "n_reports", "report_status") == {
        (1, "Out"): 1960,
        (2, "Fit"): 40,
    }


def test_json_field_names_are_preserved_in_table_and_reports(table, deliver):
    def start_query(stream):
        return append_json_lines(stream, table, T1)

    schema = "season int, payload string"
    deliver(
        start_query,
        schema,
        (1, '{"team":"a","Team":"b","_delivery":"c","${x}":1,"_write":2}'),
    )
    deliver(start_query, schema, (2, '{"Team":"d","${x}":2.5,"_DATE_LOADED":"e"}'))
    payload_columns = [
        name
        for name in table.schema().names
        if name not in ("season", LOAD_TIMESTAMP_COLUMN)
    ]
    assert collect_row_counts(
        count_non_nulls(table.read(), payload_columns), "column_name", "n_filled"
    ) == make_row_counts(
        ("team", 1),
        ("Team", 2),
        ("_delivery", 1),
        ("${x}", 2),
        ("_write", 1),
        ("_DATE_LOADED", 1),
    )


def test_stream_inherits_session_shuffle_partitions(spark, frame, tmp_path):
    session = create_isolated_session(spark, {"spark.sql.shuffle.partitions": "37"})
    stream = read_file_stream(session, str(tmp_path), frame("id int").schema)
    assert stream.sparkSession.conf.get("spark.sql.shuffle.partitions") == "37"


def test_routes_rows_exactly_once_after_crash_before_quarantine_write(
    lake, table, deliver, deliver_and_crash
):
    quarantine = lake.table("quarantine")

    def start_query(stream):
        return append_or_quarantine(
            stream, {"games": table}, quarantine, {"games": ["a.b"]}, T1
        )

    # The malformed payloads are synthetic test data.
    payloads = [
        '{"a.b": "x", "a.b": 1, "line_id": 9}',
        "{}",
        None,
        "",
        "[1]",
        '{"a.b": "2"}',
    ]
    rows = [
        (line_id, "games", 2000, payload) for line_id, payload in enumerate(payloads)
    ]
    schema = "line_id long, dataset string, season int, payload string"
    deliver_and_crash(start_query, schema, *rows)
    assert not quarantine.exists()
    deliver(start_query, schema, (6, "other", 2001, "{}"))
    assert collect_row_counts(table.read(), "line_id", "`a.b`") == make_row_counts(
        (0, 1), (1, None)
    )
    assert collect_row_counts(
        quarantine.read(), "line_id", "reason", "payload"
    ) == make_row_counts(
        (2, "empty", None),
        (3, "empty", ""),
        (4, "not_object", "[1]"),
        (5, "bad_number", '{"a.b": "2"}'),
        (6, "unknown_dataset", "{}"),
    )
