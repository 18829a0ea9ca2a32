"""Tests for ID Bloom filtering and running totals."""

from itertools import accumulate

import pytest
from pyspark.sql.functions import col, expr

from seasonlake.llm import frames
from tests.support import collect_row_counts, make_row_counts


@pytest.mark.parametrize("filter_words", [1, frames.FILTER_WORDS])
def test_anti_join_is_exact_even_with_saturated_bloom_filter(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(frames, "FILTER_WORDS", filter_words)
    docs = spark.range(1000).selectExpr("nullif(id, 0) AS doc_id")
    result = frames.anti_join_ids(docs, docs.filter("doc_id IS NULL OR doc_id % 2 = 0"))
    assert collect_row_counts(result) == make_row_counts(
        *((i,) for i in range(1, 1000, 2))
    )


@pytest.mark.parametrize("filter_words", [1, frames.FILTER_WORDS])
def test_semi_join_is_exact_even_with_saturated_bloom_filter(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(frames, "FILTER_WORDS", filter_words)
    docs = spark.range(1000).selectExpr("nullif(id, 0) AS doc_id")
    result = frames.semi_join_ids(docs, docs.filter("doc_id IS NULL OR doc_id % 2 = 0"))
    assert collect_row_counts(result) == make_row_counts(
        (None,), *((i,) for i in range(2, 1000, 2))
    )


@pytest.mark.parametrize("filter_words", [1, frames.FILTER_WORDS])
def test_key_counts_are_exact_even_with_saturated_bloom_filter(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(frames, "FILTER_WORDS", filter_words)
    keys = spark.range(1000).selectExpr("nullif(id, 0) AS key")
    ids = keys.filter("key IS NULL OR key % 2 = 0").union(keys.filter("key % 3 = 0"))
    expected = [(None, 1), *((i, (i % 2 == 0) + (i % 3 == 0)) for i in range(1, 1000))]
    assert collect_row_counts(
        frames.add_key_counts(keys.union(keys), ids, "key")
    ) == make_row_counts(*expected * 2)


def test_bloom_filter_has_few_false_positives(spark):
    docs = spark.range(10_000).toDF("doc_id")
    candidates_df, unmatched_df = frames.IdBloomFilter(
        docs.filter("doc_id < 1000")
    ).split(docs)
    assert candidates_df.count() + unmatched_df.count() == 10_000
    assert (
        candidates_df.filter("doc_id < 1000").count()
        == 1000
        > candidates_df.count() - 5
    )


def test_running_total_accumulates_across_buckets(spark):
    numbers = spark.range(100).selectExpr("id", "nullif(id % 2, 0) AS odd")
    result = frames.add_running_total(
        numbers, ["odd"], ["id"], expr("id div 7"), col("id")
    )
    groups = (range(0, 100, 2), range(1, 100, 2))
    expected = [
        pair for group in groups for pair in zip(group, accumulate(group, initial=0))
    ]
    assert collect_row_counts(result, "id", "before") == make_row_counts(*expected)
