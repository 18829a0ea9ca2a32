"""Tests for file, table and season folder sources, and for variant filters."""

from datetime import UTC, date, datetime

import pytest

from seasonlake.operators.loads import backfill
from seasonlake.sources.base import read_season
from seasonlake.sources.files import FILE_FORMATS, read_files, write_files
from seasonlake.sources.seasons import season_folders
from seasonlake.sources.tables import TableSource
from seasonlake.sources.variants import Variant
from tests.support import (
    INF,
    NAN,
    T1,
    collect_row_counts,
    make_row_counts,
    make_season_source,
)

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    '""',
    '"',
    "NA",
    "null",
    "\\N",
    "#comment",
    "a,b",
    'say "hi"',
    "back\\",
    " \n",
    "two\nlines",
    "dos\r\nlines",
    "bare\rreturn",
    "\ttab ",
    "é and e\u0301 😀",
]


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_file_round_trip_preserves_values(spark, frame, tmp_path, file_format):
    ts = datetime(2021, 3, 14, 2, 30, 59, 999999)
    original_df = frame(
        "first string, at timestamp_ntz, stamp timestamp, day date, x double, last string",
        *(
            (text, ts, ts.replace(tzinfo=UTC), date(1999, 1, 2), INF, text)
            for text in EDGE_CASE_STRINGS
        ),
        (None,) * 6,
        (None,) * 6,
    )
    write_files(original_df, f"{tmp_path}/files", file_format)
    result_df = read_files(spark, f"{tmp_path}/files", file_format, original_df.schema)
    assert collect_row_counts(result_df) == collect_row_counts(original_df)


@pytest.mark.parametrize(
    ("file_format", "content"), [("csv", "id\nseven\n"), ("json", '{"id":')]
)
def test_read_fails_on_malformed_file(spark, frame, tmp_path, file_format, content):
    # The malformed content is synthetic test data.
    (tmp_path / "part").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_files(spark, str(tmp_path), file_format, frame("id int").schema).collect()


def test_rejects_unsupported_file_format(spark):
    with pytest.raises(ValueError, match="not 'xlsx'"):
        read_files(spark, "anywhere", "xlsx")


def test_table_source_drops_all_null_columns_per_season(frame):
    source = TableSource(
        frame(
            "season int, old string, new double",
            (2001, None, NAN),
            (1999, "", None),
            (1999, None, None),
            (1998, "out of range", 1.0),
        )
    )
    actual = [
        (batch.season, batch.schema.names, batch.n_rows)
        for batch in source.batches(range(1999, 2005))
    ]
    assert actual == [(1999, ["season", "old"], 2), (2001, ["season", "new"], 1)]
    assert collect_row_counts(read_season(source, 1999)) == make_row_counts(
        (1999, ""), (1999, None)
    )
    assert read_season(source, 2000).isEmpty()


def test_read_batches_uses_table_types_and_falls_back_to_first_seen_types(frame):
    source = make_season_source(
        {
            1: frame("a int", (1,)),
            2: frame("b string, a int", ("x", 2)),
            3: frame("a double", (3.5,)),
        }
    )
    first_seen_types_df = source.read_batches(
        source.batches(), frame("other int").schema
    )
    assert collect_row_counts(first_seen_types_df) == make_row_counts(
        (1, 1, None), (2, 2, "x"), (4, 3, None)
    )
    string_df = source.read_batches(source.batches(), frame("a string").schema)
    assert collect_row_counts(string_df, "a") == make_row_counts(
        ("1",), ("2",), ("3.5",)
    )


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_each_season_folder_is_read_with_its_own_schema(
    spark, frame, tmp_path, file_format
):
    write_files(frame("w int", (200,)), f"{tmp_path}/season=1999", file_format)
    write_files(
        frame("w double, c string", (212.5, "x")),
        f"{tmp_path}/season=2001",
        file_format,
    )
    source = season_folders(spark, str(tmp_path), file_format)
    assert collect_row_counts(read_season(source, 2001), "w", "c") == make_row_counts(
        (212.5, "x")
    )
    assert collect_row_counts(source.read(), "season", "w", "c") == make_row_counts(
        (1999, 200, None), (2001, 212, "x")
    )


def test_missing_season_folder_raises_unless_skipped(spark, frame, tmp_path):
    write_files(frame("w int", (200,)), f"{tmp_path}/season=1999")
    with pytest.raises(LookupError, match=r"\[2000\]"):
        season_folders(spark, str(tmp_path)).batches([1999, 2000])
    lenient_source = season_folders(spark, str(tmp_path), skip_missing=True)
    assert [batch.season for batch in lenient_source.batches([1999, 2000])] == [1999]
    assert read_season(lenient_source, 2000).isEmpty()
    with pytest.raises(FileNotFoundError, match="typo"):
        season_folders(spark, f"{tmp_path}/typo", skip_missing=True).batches([1999])


@pytest.mark.parametrize(
    ("variant", "kept"),
    [
        (Variant(), [1, 2, 3, 4, 5, 6]),
        (Variant(s_type="REG", positions="WR"), [1]),
        (Variant(positions=["WR", "TE"]), [1, 2, 6]),
        (Variant(positions=[]), []),
    ],
)
def test_variant_filters_by_exact_match_and_ignores_unset_options(frame, variant, kept):
    weekly_df = frame(
        "id int, season_type string, position string",
        (1, "REG", "WR"),
        (2, "POST", "WR"),
        (3, "REG", "wr"),
        (4, "REG", "WR "),
        (5, "REG", None),
        (6, None, "TE"),
    )
    assert sorted(collect_row_counts(variant.select(weekly_df), "id")) == [
        (row_id,) for row_id in kept
    ]


@pytest.fixture
def landed(spark, tmp_path):
    """Return a factory that builds a source with one file per season, starting at season 0."""

    def make_source(file_format, *contents, **options):
        for season, content in enumerate(contents):
            (tmp_path / f"season={season}").mkdir()
            (tmp_path / f"season={season}" / "part").write_text(content)
        return season_folders(spark, str(tmp_path), file_format, **options)

    return make_source


def test_csv_type_inference_is_lossless(landed):
    columns = {
        "clock string": ("17:00", "09:30"),
        "jersey string": ("01", "12"),
        "signed string": ("+1", "2"),
        "code string": ("1e5", "2"),
        "huge string": ("12345678901234567890", "1"),
        "no_day string": ("2023-02-30", "2023-02-01"),
        "whole bigint": ("-3", "NA"),
        "fraction double": ("1", "2.5e-1"),
        "flag boolean": ("True", "false"),
        "day date": ("2020-09-13", ""),
        "at timestamp_ntz": ("2020-09-13 17:00:00", "2020-09-13T17:00:00.5"),
    }
    header = [column.split()[0] for column in columns]
    df = landed(
        "csv", "\n".join(map(",".join, [header, *zip(*columns.values())]))
    ).read()
    assert [" ".join(column) for column in df.drop("season").dtypes] == [*columns]
    assert collect_row_counts(
        df, "clock", "jersey", "whole", "fraction"
    ) == make_row_counts(("17:00", "01", -3, 1.0), ("09:30", "12", None, 0.25))


@pytest.mark.parametrize(
    "files",
    [
        ("csv", "id,wind\n0,4.5\n", "id,wind\n1,\n", "id,wind\n2,NA\n"),
        ("json", '{"id":0,"wind":4.5}', '{"id":1,"wind":null}', '{"id":2}'),
    ],
    ids=["csv", "json"],
)
def test_all_null_season_column_is_compatible_with_numeric_type(landed, table, files):
    backfill(landed(*files), table, range(3), T1, seasons_per_commit=2)
    assert collect_row_counts(table.read(), "id", "wind") == make_row_counts(
        (0, 4.5), (1, None), (2, None)
    )


def test_csv_numbers_keep_original_formatting_in_string_column(landed):
    assert collect_row_counts(
        landed("csv", "line\neven\n", "line\n1.50\n").read(), "line"
    ) == make_row_counts(("even",), ("1.50",))


def test_read_fails_when_value_cannot_be_cast_to_declared_type(landed):
    source = landed(
        "csv", "week\n01\n", "week\nbye\n", column_types="week int, absent date"
    )
    assert collect_row_counts(read_season(source, 0)) == make_row_counts((1, 0))
    with pytest.raises(Exception, match="column 'week' of type int cannot hold bye"):
        source.read().collect()
