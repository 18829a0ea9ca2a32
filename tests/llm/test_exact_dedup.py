"""Tests for exact deduplication."""

import hashlib

import pytest

from seasonlake.llm import expected_sql, queries
from seasonlake.llm.exact_dedup import drop_duplicates, find_duplicates
from tests.llm.support import LONG_TEXT, EDGE_CASE_DOCS, with_conflicting_columns
from tests.support import (
    assert_matches_sql,
    collect_row_counts,
    get_source_data_dir,
    get_physical_plan,
    make_row_counts,
)

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_query_matches_reference_sql_without_python_udfs(spark):
    result = queries.exact_copies(spark, get_source_data_dir("sf0.01"))
    assert_matches_sql(
        result, expected_sql.LATEST_EXACT_DUPLICATES, get_source_data_dir("sf0.01")
    )
    assert not any(
        keyword in get_physical_plan(result)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_case_folding_is_opt_in_and_ascii_only(texts):
    docs = texts(
        (1, "Éa"), (2, "ÉA"), (3, "éa"), (4, "K"), (5, "k"), (6, "\N{KELVIN SIGN}")
    )
    assert drop_duplicates(docs).count() == 6
    result = find_duplicates(docs, fold_case=True, keep_largest=True)
    assert collect_row_counts(result, "doc_id", "keep_id") == make_row_counts(
        (1, 2), (2, 2), (3, 3), (4, 5), (5, 5), (6, 6)
    )
    assert (
        result.where("doc_id = 2").first().text_sha256
        == hashlib.sha256("Éa".encode()).hexdigest()
    )


@pytest.mark.parametrize("hash_bytes", [0, 1])
def test_hash_collisions_do_not_merge_distinct_texts(texts, hash_bytes):
    docs = texts(*((i, f"text {i % 300}") for i in range(400)))
    result = find_duplicates(docs, hash_bytes=hash_bytes)
    assert collect_row_counts(result, "doc_id", "keep_id") == make_row_counts(
        *((i, i % 300) for i in range(400))
    )
    assert collect_row_counts(
        drop_duplicates(docs, hash_bytes=hash_bytes)
    ) == collect_row_counts(docs.where("doc_id < 300"))


def test_handles_edge_case_rows(texts):
    docs = with_conflicting_columns(
        texts(*EDGE_CASE_DOCS, (None, ""), (7, LONG_TEXT + "!"))
    )
    assert collect_row_counts(
        find_duplicates(docs), *RESULT_COLUMNS
    ) == make_row_counts(
        *(
            (1, 1, 3, True),
            (2, 1, 3, False),
            (None, 1, 3, False),
            (None, None, 1, True),
        ),
        (3, 3, 1, True),
        *(
            (4, 4, 2, True),
            (4, 4, 2, True),
            (5, 5, 1, True),
            (6, 6, 1, True),
            (7, 7, 1, True),
        ),
    )
    deduplicated_df = drop_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_row_counts(deduplicated_df, "doc_id", "hash") == make_row_counts(
        *((i, "hash") for i in (1, 3, 4, None, 5, 6, 7))
    )


def test_handles_empty_input(texts):
    assert find_duplicates(texts()).isEmpty() and drop_duplicates(texts()).isEmpty()
