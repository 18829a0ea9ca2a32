"""Tests for SimHash near-duplicate detection."""

import random
import re

import pytest
from xxhash import xxh64_intdigest

from seasonlake.llm import queries, simhash
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_row_counts, get_source_data_dir, make_row_counts


def reference_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hash_bits = "".join(f"{xxh64_intdigest(shingle, 42):064b}" for shingle in shingles)
    return sum(
        1 << 63 - i
        for i in range(64)
        if 2 * hash_bits[i::64].count("1") > len(shingles)
    )


def reference_connected_components(fingerprints, max_distance):
    """Map each ID to the smallest ID in its connected component by comparing all pairs."""
    components = []
    for doc_id, value in fingerprints.items():
        connected = [
            c
            for c in components
            if any((value ^ fingerprints[i]).bit_count() <= max_distance for i in c)
        ]
        components = [c for c in components if c not in connected] + [
            {doc_id}.union(*connected)
        ]
    return {doc_id: min(component) for component in components for doc_id in component}


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def test_query_matches_brute_force(spark):
    docs = queries.read_table(
        spark, get_source_data_dir("sf0.01"), "documents"
    ).collect()
    fingerprints = {doc.doc_id: reference_fingerprint(doc.text) for doc in docs}
    expected = [
        (i, f"{fingerprints[i]:016x}", root)
        for i, root in reference_connected_components(fingerprints, 4).items()
    ]
    assert collect_row_counts(
        queries.near_copies(spark, get_source_data_dir("sf0.01"))
    ) == make_row_counts(*expected)


@pytest.mark.parametrize(
    "max_distance, tile_size", [(0, 512), (1, 4), (4, 512), (4, 12), (5, 3)]
)
def test_clustering_is_exact_for_transitive_chains_and_skewed_buckets(
    frame, max_distance, tile_size
):
    rng = random.Random(max_distance)

    def flip_random_bits(value, n_bits, among=64):
        return value ^ sum(1 << bit for bit in rng.sample(range(among), n_bits))

    values = [2**63, 2**64 - 1, 0, 0, rng.getrandbits(64)]
    while len(values) < 500:
        values.append(flip_random_bits(values[-1], max_distance + (rng.random() < 0.2)))
    values += [flip_random_bits(values[4], 6, among=40) for _ in range(250)]
    fingerprints = dict(zip(rng.sample(range(10_000), len(values)), values))
    fingerprints_df = frame(
        "doc_id long, fingerprint long",
        *((i, to_signed_int64(v)) for i, v in fingerprints.items()),
    )
    result = simhash.cluster_fingerprints(fingerprints_df, max_distance, tile_size)
    assert collect_row_counts(result, "doc_id", "component_id") == make_row_counts(
        *reference_connected_components(fingerprints, max_distance).items()
    )


def test_handles_edge_case_rows(texts):
    edge_cases = [
        *EDGE_CASE_DOCS,
        (7, LONG_TEXT + " and a few words more"),
        (8, "TWICE\nover"),
        (9, generate_text(9)),
    ]
    docs = with_conflicting_columns(texts(*edge_cases))
    assert collect_row_counts(simhash.compute_fingerprints(docs)) == make_row_counts(
        *((i, to_signed_int64(reference_fingerprint(t))) for i, t in edge_cases)
    )
    deduplicated_df = simhash.drop_near_copies(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_row_counts(deduplicated_df, "doc_id") == make_row_counts(
        (1,), (4,), (None,), (5,), (6,), (9,)
    )


def test_handles_empty_input(texts):
    assert simhash.drop_near_copies(texts()).isEmpty()
