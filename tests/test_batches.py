"""Tests for schema evolution and the transformations applied to a batch before it is written."""

from datetime import datetime

import pytest
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from seasonlake.errors import IncompatibleBatch
from seasonlake.functions.names import quote_identifier, string_literal
from seasonlake.functions.values import hash_columns
from seasonlake.operators import batches
from seasonlake.operators.schema import evolve_schema, new_columns, resolve_stored_names
from tests.support import INF, NAN, T1, collect_row_counts, make_row_counts

pytestmark = pytest.mark.usefixtures("spark")
schema = StructType.fromDDL


def test_new_columns_preserves_batch_order_and_ignores_type_changes():
    added_fields = new_columns(
        schema("id bigint, gone int"), schema("z int not null, id string, b date")
    )
    assert StructType(added_fields) == schema("z int, b date")


def test_schema_evolution_preserves_existing_columns_and_types():
    evolved_schema = evolve_schema(
        schema("id bigint, old string"), schema("new int, id double, blank void")
    )
    assert evolved_schema == schema("id bigint, old string, new int, blank string")


def test_schema_evolution_error_lists_all_incompatible_columns():
    with pytest.raises(IncompatibleBatch) as exc_info:
        evolve_schema(
            schema("weight bigint, height double"),
            schema("weight string, height boolean"),
        )
    assert exc_info.value.columns == ["height", "weight"]


def test_column_name_case_collisions_resolve_consistently_in_any_order():
    original_name, suffixed_name = resolve_stored_names(["team", "Team"], StructType())
    assert original_name == "team" and suffixed_name.startswith("Team_")
    assert resolve_stored_names(
        ["Team", "team"], schema(f"team int, {suffixed_name} int")
    ) == [suffixed_name, "team"]


@pytest.mark.parametrize(
    ("seasons", "kept"),
    [
        (range(2000, 2002), [2000, 2001]),
        ([2002, 1999], [1999, 2002]),
        (range(2000, 2000), []),
    ],
)
def test_filter_seasons_excludes_range_end(frame, seasons, kept):
    seasons_df = frame("season int", (1999,), (2000,), (2001,), (2002,))
    assert sorted(collect_row_counts(batches.filter_seasons(seasons_df, seasons))) == [
        (season,) for season in kept
    ]


def test_load_timestamp_overwrites_existing_column(frame):
    result_df = batches.add_load_timestamp(
        frame("_date_loaded string, id int", ("yesterday", 1)), T1
    )
    assert collect_row_counts(result_df) == make_row_counts((T1, 1))


def test_load_timestamp_rejects_naive_datetime(frame):
    with pytest.raises(ValueError, match="time zone"):
        batches.add_load_timestamp(frame("id int"), datetime(2025, 1, 1))


def test_only_nan_becomes_null(frame):
    source_df = frame(
        "a double, `b.c` float, d string", (NAN, NAN, "NaN"), (INF, -0.5, "")
    )
    cleaned_df = batches.nans_to_nulls(source_df)
    assert cleaned_df.dtypes == source_df.dtypes
    assert collect_row_counts(cleaned_df) == make_row_counts(
        (None, None, "NaN"), (INF, -0.5, "")
    )


def test_downcast_affects_only_double_columns(frame):
    downcast_df = batches.downcast_doubles(
        frame("a double, b bigint", (0.25, 2**40), (-INF, None))
    )
    assert downcast_df.dtypes == [("a", "float"), ("b", "bigint")]
    assert collect_row_counts(downcast_df) == make_row_counts(
        (0.25, 2**40), (-INF, None)
    )


def test_alignment_matches_by_name_and_fills_missing_columns_with_null(frame):
    target_schema = schema("id bigint, `a b` struct<`x y`: array<int>>, name string")
    aligned_df = batches.align_to_schema(
        frame("name string, extra int, id int", ("n", 0, 1)), target_schema
    )
    assert aligned_df.schema.simpleString() == target_schema.simpleString()
    assert collect_row_counts(aligned_df) == make_row_counts((1, None, "n"))


def test_union_casts_to_first_type_instead_of_widest(frame):
    first_df = frame("w bigint", (200,))
    second_df = frame("h double, w double", (70.5, 212.5))
    union_df = batches.union_keeping_first_types([first_df, second_df])
    assert union_df.dtypes == [("w", "bigint"), ("h", "double")]
    assert collect_row_counts(union_df) == make_row_counts((200, None), (212, 70.5))


def test_union_casts_directly_to_stored_type(frame):
    dfs = [frame("w bigint", (200,)), frame("w double", (212.5,))]
    union_df = batches.union_keeping_first_types(dfs, schema("w string"))
    assert collect_row_counts(union_df) == make_row_counts(("200",), ("212.5",))


def test_row_hash_distinguishes_null_positions_and_column_boundaries(frame):
    pairs = [
        ("x", None),
        (None, "x"),
        ("x", ""),
        ("", "x"),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
    ]
    hashes_df = frame("a string, b string", *pairs, *pairs).select(
        hash_columns(["a", "b"])
    )
    assert hashes_df.distinct().count() == len(pairs)


def test_quoting_prevents_sql_injection(spark):
    texts = ["it's", "back\\slash", "${spark.app.name}", "line\nbreak", "'); --"]
    assert (
        list(spark.range(1).select([expr(string_literal(t)) for t in texts]).first())
        == texts
    )
    with pytest.raises(ValueError, match="variable"):
        quote_identifier("${spark.app.name}")
