"""Tests for WARC archives and their capture index."""

import base64
import gzip
import hashlib
from datetime import UTC, datetime, timedelta
from itertools import accumulate
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from seasonlake.llm import expected_sql, queries
from seasonlake.llm.capture_index import merge_captures, merge_sorted_runs, url_key
from seasonlake.llm.warc import read_records, write_archives
from seasonlake.session import create_isolated_session, create_metadata_df
from tests.llm.support import with_conflicting_columns
from tests.support import (
    T1,
    T2,
    assert_matches_sql,
    collect_row_counts,
    get_source_data_dir,
    make_row_counts,
)

PAGES_SCHEMA = "page_id long, url string, html string, fetched_at timestamp"


def test_query_matches_reference_sql(spark):
    result = queries.archived_captures(spark, get_source_data_dir("sf0.01")).drop(
        "url_key", "shard", "line"
    )
    assert_matches_sql(
        result, expected_sql.RESPONSES_AND_REVISITS, get_source_data_dir("sf0.01")
    )


def test_large_duplicate_payloads_become_revisit_records_referencing_max_id(
    spark, frame, tmp_path
):
    large_html, small_html = "é" * 500, "x" * 999
    pages = [
        (i, f"http://example.org/{i}", html, T1)
        for i, html in enumerate([large_html, small_html] * 3)
    ]
    write_archives(frame(PAGES_SCHEMA, *pages), str(tmp_path / "crawl"))
    records = read_records(spark, str(tmp_path / "crawl")).orderBy("page_id").collect()
    assert [record.refers_to for record in records] == [4, None, 4, None, None, None]
    for record, (_, _, html, _) in zip(records, pages):
        assert record.payload_bytes == len(html.encode())
        assert record.payload_digest == hashlib.sha1(html.encode()).hexdigest()
        assert record.payload == (
            None if record.record_type == "revisit" else html.encode()
        )

    revisit = records[2]
    archive_bytes = Path(revisit.archive.removeprefix("file:")).read_bytes()[
        revisit.offset :
    ]
    lines = gzip.decompress(archive_bytes[: revisit.length]).decode().split("\r\n")
    assert revisit.archive.endswith(".warc.gz") and lines[:2] == [
        "WARC/1.1",
        "WARC-Type: revisit",
    ]
    assert "WARC-Refers-To-Target-URI: http://example.org/4" in lines
    assert "WARC-Refers-To-Date: 2025-01-01T00:00:00Z" in lines


def test_edge_case_rows_round_trip_in_non_utc_session(spark, tmp_path):
    # Synthetic injection cases: a page that mimics a WARC record and a URL that mimics a header.
    fake_record = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00😀"
    large_html = "ab" * (9 << 20)
    pages = [
        (None, None, None, None),
        (-1, "a\r\nWARC-Type: x", fake_record, T2),
        (2, "", large_html, T1),
    ]
    tokyo_session = create_isolated_session(
        spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}
    )
    pages_df = create_metadata_df(
        tokyo_session, [*pages, pages[1]], PAGES_SCHEMA
    ).coalesce(1)
    write_archives(
        with_conflicting_columns(pages_df), str(tmp_path / "crawl"), min_revisit_bytes=1
    )
    records = read_records(tokyo_session, str(tmp_path / "crawl"))
    assert collect_row_counts(
        records, "page_id", "url", "payload", "fetched_at"
    ) == make_row_counts(
        (None, "about:blank", b"", datetime.fromtimestamp(0, UTC)),
        *[(-1, "a%0D%0AWARC-Type: x", fake_record.encode(), T2)] * 2,
        (2, "", large_html.encode(), T1),
    )


def build_raw_warc_record(record_type, payload):
    digest = base64.b32encode(hashlib.sha1(b"hello").digest()).decode()
    block = f"HTTP/1.0 200 OK\r\n\r\n{payload}"
    headers = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Payload-Digest: sha1:{digest}\r\n"
    return gzip.compress(
        f"{headers}Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n".encode()
    )


def test_reads_captures_from_third_party_archives(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(
        build_raw_warc_record("request", "")
        + build_raw_warc_record("response", "hello")
    )
    assert collect_row_counts(
        read_records(spark, str(tmp_path)), "page_id", "payload"
    ) == make_row_counts((None, b"hello"))


# The archives are deliberately corrupted for this test.
@pytest.mark.parametrize(
    "payload, cut, complaint", [("jello", None, "digest"), ("hello", -3, "breaks off")]
)
def test_read_fails_on_corrupt_archive(spark, tmp_path, payload, cut, complaint):
    (tmp_path / "a.warc.gz").write_bytes(
        build_raw_warc_record("response", payload)[:cut]
    )
    with pytest.raises(Exception, match=f"damaged record at byte 0 .*{complaint}"):
        read_records(spark, str(tmp_path)).collect()


def test_handles_empty_input(spark, frame, tmp_path):
    write_archives(frame(PAGES_SCHEMA), str(tmp_path / "crawl"))
    assert merge_captures(read_records(spark, str(tmp_path / "crawl"))).isEmpty()


def test_url_key_canonicalizes_urls(frame):
    expected_keys = {
        "https://WWW.Example.org:443/A?b=2&a=1#top": "org,example)/a?a=1&b=2",
        "http://someone@blog.example.org": "org,example,blog)/",
        "example.org:8080/x/": "org,example:8080)/x/",
        None: ")/",
    }
    urls = frame("url string", *((url,) for url in expected_keys))
    assert dict(urls.select("url", url_key(col("url"))).collect()) == expected_keys


@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), min_size=1, max_size=20))
@settings(deadline=None, database=None)
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    keys = [key for run in runs for key in run]
    order = list(merge_sorted_runs(keys, list(accumulate(map(len, runs), initial=0))))
    assert [keys[index] for index in order] == sorted(keys) and len(set(order)) == len(
        keys
    )


def test_index_is_globally_sorted_and_splits_hot_url_across_shards(frame):
    urls = [
        f"http://{'é😀z'[i % 3]}{i % 11}.example" if i % 2 else "hot.example"
        for i in range(900)
    ]
    captures = [
        (url, T1 + timedelta(seconds=i * 37 % 500), "old") for i, url in enumerate(urls)
    ]
    captures += [(None, None, "old")] * 2
    captures_df = frame("url string, fetched_at timestamp, line string", *captures)
    index = merge_captures(captures_df, shard_rows=100).collect()
    sort_keys = [
        (row.url_key, row.fetched_at)
        for row in sorted(index, key=lambda r: (r.shard, r.line))
    ]
    assert sort_keys[:2] == [(")/", None)] * 2 and sort_keys[2:] == sorted(
        sort_keys[2:]
    )
    assert len({(row.shard, row.line) for row in index}) == len(captures)
    assert len({row.shard for row in index if row.url == "hot.example"}) >= 4
