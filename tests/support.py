"""Helpers for building small inputs and comparing results."""

import math
import os
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from seasonlake.sinks.lake import LakeTable
from seasonlake.sources.seasons import SeasonSource

T1, T2, T3 = (datetime(2025, 1, day, tzinfo=UTC) for day in (1, 2, 3))
NAN, INF = math.nan, math.inf


def get_source_data_dir(scale_factor: str) -> str:
    """Return the directory containing the source tables for ``scale_factor``."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows of ``df`` as a multiset of tuples, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return Counter(zip(*(column.to_pylist() for column in table.columns), strict=True))


def make_row_counts(*rows: tuple) -> Counter:
    """Build a multiset of expected rows to compare with :func:`collect_row_counts`."""
    return Counter(rows)


def make_season_source(dfs_by_season: Mapping[int, DataFrame]) -> SeasonSource:
    """Create a source that serves each DataFrame in ``dfs_by_season`` as one season."""
    return SeasonSource(
        dfs_by_season.__getitem__, dfs_by_season.keys, skip_missing=True
    )


def make_failing_df(spark: SparkSession, column_name: str = "id") -> DataFrame:
    """Create a 100-row DataFrame whose last task fails after the others have written their output."""
    return spark.range(100, numPartitions=4).selectExpr(
        f"IF(id = 99, raise_error('the source broke'), id) AS {column_name}"
    )


def list_data_files(table: LakeTable) -> set[Path]:
    """Return all Parquet files under the location of ``table``."""
    return set(Path(table.location.removeprefix("file:")).rglob("*.parquet"))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df``; after a ``collect``, this is the final adaptive plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB with every table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` matches the schema and rows returned by ``sql``, within float tolerance."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (f.name, str(f.type).partition("[")[0].partition("<")[0]) for f in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        column.cast("int64") if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return sorted(
        zip(*(column.to_pylist() for column in columns), strict=True), key=_sort_key
    )


def _sort_key(row: Sequence) -> Iterable:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6g}" if isinstance(value, float) else "" for value in row
    ]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
