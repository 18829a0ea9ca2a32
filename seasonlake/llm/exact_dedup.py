"""Exact deduplication by 128-bit content hash, verified byte by byte. Uses only Spark SQL.

Only ids and hashes are shuffled to find duplicate groups. Text is shuffled only for candidate
duplicates, and partial aggregation reduces identical texts to one row per task before grouping.

Null text is treated as an empty string, and null ids rank last. Empty input gives an empty
result, and extra columns do not affect deduplication.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    length,
    lower,
    min_by,
    octet_length,
    sha2,
    struct,
    substring,
    translate,
    unhex,
    when,
)

from seasonlake.llm.frames import IdBloomFilter, null_safe_join, pack_rows, unpack_rows
from seasonlake.llm.workers import text_or_empty
from seasonlake.session import truncate_lineage


def find_duplicates(
    docs_df: DataFrame,
    fold_case: bool = False,
    keep_largest: bool = False,
    hash_bytes: int = 16,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Each duplicate group keeps its smallest id, or its largest if ``keep_largest``. With
    ``fold_case``, A-Z are lowercased before hashing and comparison. Repeated rows each count toward
    the group size, and all are marked ``kept`` if their id is kept. A shorter hash is slower
    because of collisions but gives the same result.
    """
    digests_df, bloom_filter = _hash_texts(docs_df, fold_case, hash_bytes)
    candidates_df = bloom_filter.split(pack_rows(docs_df))[0].select(
        "doc_id", *_hash_and_content_columns(fold_case, hash_bytes)
    )
    groups_df = candidates_df.groupBy("hash", "content").agg(
        (F.max if keep_largest else F.min)("doc_id").alias("keep_id"),
        count("*").alias("group_size"),
        sha2("content", 256).alias("text_sha256"),
    )
    verified_df = null_safe_join(candidates_df, groups_df, ["hash", "content"]).drop(
        "hash", "content"
    )
    unique_df = bloom_filter.split(digests_df)[1].selectExpr(
        "*", "doc_id AS keep_id", "1L AS group_size"
    )
    return unique_df.unionByName(verified_df).selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "text_sha256"
    )


def drop_duplicates(
    docs_df: DataFrame, fold_case: bool = False, hash_bytes: int = 16
) -> DataFrame:
    """Deduplicate by text, keeping the row with the smallest id. Ties are broken arbitrarily."""
    candidates_df, unique_df = _hash_texts(docs_df, fold_case, hash_bytes)[1].split(
        pack_rows(docs_df)
    )
    min_id_row = min_by("row", struct(isnull("doc_id"), "doc_id"))
    deduplicated_df = candidates_df.groupBy(
        *_hash_and_content_columns(fold_case, hash_bytes)
    ).agg(min_id_row.alias("row"))
    return unpack_rows(unique_df).union(unpack_rows(deduplicated_df))


def _hash_texts(
    docs_df: DataFrame, fold_case: bool, hash_bytes: int
) -> tuple[DataFrame, IdBloomFilter]:
    """Return each row's ``doc_id`` and ``text_sha256``, and a Bloom filter of ids sharing a hash."""
    digest = sha2(_normalize_text(fold_case), 256).alias("text_sha256")
    digests_df = truncate_lineage(pack_rows(docs_df).select("doc_id", digest))
    hashes_df = digests_df.select(
        "doc_id", _truncate_hash(col("text_sha256"), hash_bytes)
    )
    duplicate_hashes_df = hashes_df.groupBy("hash").count().filter("count > 1")
    return digests_df, IdBloomFilter(
        null_safe_join(hashes_df, duplicate_hashes_df, ["hash"], "semi")
    )


def _hash_and_content_columns(
    fold_case: bool, hash_bytes: int
) -> tuple[Column, Column]:
    text = _normalize_text(fold_case)
    return _truncate_hash(sha2(text, 256), hash_bytes), text.cast("binary").alias(
        "content"
    )


def _truncate_hash(sha256: Column, hash_bytes: int) -> Column:
    return unhex(substring(sha256, 1, 2 * hash_bytes)).alias("hash")


def _normalize_text(fold_case: bool) -> Column:
    text = text_or_empty("row.text")
    if not fold_case:
        return text
    # ``lower`` is much faster than ``translate`` and gives the same result for ASCII-only text.
    is_ascii = octet_length(text) == length(text)
    ascii_lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(ascii_lowercased)
