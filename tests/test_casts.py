"""Tests for casting batch values to the target column type."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from seasonlake.errors import IncompatibleBatch
from seasonlake.operators.batches import cast_to_schema
from seasonlake.session import create_isolated_session, create_metadata_df

SAMPLE_TIMESTAMP = datetime(2025, 3, 9, 2, 30, 0, 123456)


@pytest.fixture(scope="module", params=["true", "false"], ids=["ansi", "lenient"])
def converted(spark, request):
    """Return a function that casts values in a non-UTC session, with ANSI mode on and off."""
    session = create_isolated_session(
        spark,
        {
            "spark.sql.ansi.enabled": request.param,
            "spark.sql.session.timeZone": "America/New_York",
        },
    )

    def cast_values(source_type, target_type, values):
        batch_df = create_metadata_df(
            session, [(value,) for value in values], f"x {source_type}"
        )
        result_df = cast_to_schema(batch_df, StructType.fromDDL(f"x {target_type}"))
        assert result_df.dtypes == [("x", target_type)]
        return result_df.toArrow()["x"].to_pylist()

    return cast_values


@pytest.mark.parametrize(
    ("offered", "stored", "values", "expected"),
    [
        (
            "double",
            "bigint",
            [2.5, 2.7, 3.5, -2.5, float("nan"), None],
            [2, 3, 4, -2, None, None],
        ),
        ("double", "int", [2147483647.4, -2147483648.5], [2147483647, -2147483648]),
        ("float", "smallint", [212.5, 213.5], [212, 214]),
        ("decimal(5,2)", "int", [Decimal("2.50"), Decimal("2.51")], [2, 3]),
        ("int", "bigint", [7, None], [7, None]),
        ("bigint", "smallint", [32767], [32767]),
        ("bigint", "double", [74], [74.0]),
        ("float", "double", [74.5, float("nan")], [74.5, None]),
        (
            "double",
            "float",
            [0.5, float("inf"), float("nan")],
            [0.5, float("inf"), None],
        ),
        ("bigint", "string", [12, -3], ["12", "-3"]),
        (
            "double",
            "string",
            [12.0, 12.5, 1e10, float("nan")],
            ["12", "12.5", "10000000000", None],
        ),
        ("double", "string", [float("inf"), 1e300], ["Infinity", "1.0E300"]),
        ("boolean", "string", [True], ["true"]),
        (
            "array<string>",
            "string",
            [["a", None], [], None],
            ['["a",null]', "[]", None],
        ),
        ("date", "timestamp_ntz", [date(2001, 2, 3)], [datetime(2001, 2, 3)]),
        ("date", "timestamp", [date(2001, 2, 3)], [datetime(2001, 2, 3, tzinfo=UTC)]),
        (
            "timestamp_ntz",
            "timestamp",
            [SAMPLE_TIMESTAMP],
            [SAMPLE_TIMESTAMP.replace(tzinfo=UTC)],
        ),
        (
            "timestamp",
            "timestamp_ntz",
            [SAMPLE_TIMESTAMP.replace(tzinfo=UTC)],
            [SAMPLE_TIMESTAMP],
        ),
        (
            "timestamp",
            "date",
            [SAMPLE_TIMESTAMP.replace(tzinfo=UTC)],
            [date(2025, 3, 9)],
        ),
    ],
)
def test_casts_values_to_target_type(converted, offered, stored, values, expected):
    assert converted(offered, stored, values) == expected


@pytest.mark.parametrize(
    ("offered", "stored", "value"),
    [
        ("double", "int", 2147483647.5),
        ("double", "bigint", 2.0**63),
        ("double", "int", float("inf")),
        ("bigint", "int", 2**31),
        ("double", "float", 1e39),
        ("bigint", "decimal(3,0)", 1000),
    ],
)
def test_overflow_raises_error_with_column_name(converted, offered, stored, value):
    with pytest.raises(Exception, match="column 'x' of type .* cannot hold"):
        converted(offered, stored, [value])


@pytest.mark.parametrize(
    ("offered", "stored"),
    [("string", "double"), ("boolean", "int"), ("int", "boolean"), ("string", "date")],
)
def test_rejects_unsupported_casts_without_reading_rows(converted, offered, stored):
    with pytest.raises(
        IncompatibleBatch, match=f"'x' is {offered} in the batch but {stored}"
    ):
        converted(offered, stored, [])
