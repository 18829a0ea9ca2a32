"""Near-duplicate detection with 64-bit SimHash fingerprints and deletion-variant signatures.

When two fingerprints within Hamming distance ``d`` are split into ``d // 2 + 1`` segments, at least
one segment differs by at most one bit. That segment matches either exactly or with one bit masked
as a wildcard. An equi-join on these variants finds every such pair, and the full distance is then
verified.

Identical fingerprints are deduplicated first. Fingerprints that share a segment are grouped into
tiles of bounded size, and each tile pair emits a spanning forest instead of all matching pairs.

Null or empty text has fingerprint zero and is matched like any other. A null id is never used as
the component id if the component has a non-null id. Empty input returns an empty result, and extra
columns do not affect matching.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, collect_list, count, expr
from xxhash import xxh64_intdigest

from seasonlake.llm.frames import IdBloomFilter, null_safe_join, pack_rows, unpack_rows
from seasonlake.llm.tokens import (
    group_offsets,
    group_indices,
    positions_in_group,
    split,
)
from seasonlake.llm.workers import map_batches, map_texts
from seasonlake.operators.components import connected_components, local_roots
from seasonlake.session import truncate_lineage

SEED = 42
MAX_JVM_COMPARISONS = 64
"""Tile pairs needing at most this many comparisons reach Python only if the JVM finds a match."""

_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return the ``doc_id`` and signed 64-bit SimHash ``fingerprint`` of each row.

    A bit is set if it is set in the XXH64 hash of more than half of the text's shingles, including
    duplicates. Shingles are ASCII-lowercased words joined by spaces. A text with fewer than
    ``shingle_words`` words is a single shingle.
    """
    return map_texts(
        docs,
        partial(_fingerprint_batch, shingle_words),
        "doc_id long, fingerprint long",
    )


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int = 4, tile_size: int = 512
) -> DataFrame:
    """Add ``component_id``, the smallest ``doc_id`` in each row's connected component.

    Two fingerprints are connected if their Hamming distance is at most ``max_distance``.
    """
    fingerprints = truncate_lineage(fingerprints)
    distinct = truncate_lineage(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots = connected_components(_links(distinct, max_distance, tile_size))
    members = distinct.join(
        roots.toDF("fingerprint", "root"), "fingerprint", "left"
    ).withColumn("root", coalesce("root", "fingerprint"))
    component_ids = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    assignments = null_safe_join(members, component_ids, ["root"]).select(
        "fingerprint", "component_id"
    )
    return null_safe_join(fingerprints, assignments, ["fingerprint"])


def drop_near_copies(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Drop near-duplicates from ``docs``, keeping the smallest id in each component.

    Rows that share an id are kept or dropped together, then deduplicated by id and text.
    """
    clustered = cluster_fingerprints(
        compute_fingerprints(docs, shingle_words), max_distance
    )
    keep_flags = clustered.groupBy("doc_id").agg(
        expr("bool_or(doc_id <=> component_id) AS stays"), count("*").alias("n_rows")
    )
    affected = truncate_lineage(keep_flags.filter("NOT stays OR n_rows > 1"))
    candidates, unaffected = IdBloomFilter(affected).split(pack_rows(docs))
    retained = null_safe_join(
        candidates, affected.filter("NOT stays"), ["doc_id"], "anti"
    )
    deduplicated = retained.withColumn("text", col("row.text")).dropDuplicates(
        ["doc_id", "text"]
    )
    return unpack_rows(unaffected).union(unpack_rows(deduplicated))


def _fingerprint_batch(shingle_words: int, docs: pa.RecordBatch) -> pa.RecordBatch:
    words = split(pc.ascii_lower(docs["text"]))
    word_list = pa.ListArray.from_arrays(
        [0, len(words.values)], words.values.cast(pa.binary())
    )
    joined = pc.binary_join(word_list, b" ")[0].as_py()
    offsets = group_offsets(pc.binary_length(words.values).to_numpy() + 1)

    n_words = np.diff(words.bounds)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    doc_indices = group_indices(n_shingles)
    first_words = words.bounds[doc_indices] + positions_in_group(n_shingles)
    starts = offsets[first_words]
    ends = offsets[first_words + np.minimum(n_words, shingle_words)[doc_indices]] - 1
    hashes = np.array(
        [
            xxh64_intdigest(joined[a:b], SEED)
            for a, b in zip(memoryview(starts), memoryview(ends))
        ],
        "<u8",
    )

    # A per-document histogram of byte values counts eight bit positions at a time.
    bin_offsets = doc_indices * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(docs)).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    bits = np.packbits(
        2 * np.hstack(bit_counts) > n_shingles[:, None], axis=1, bitorder="little"
    )
    return pa.record_batch(
        {"doc_id": docs["doc_id"], "fingerprint": bits.view("<i8").ravel()}
    )


def _links(fingerprints: DataFrame, max_distance: int, tile_size: int) -> DataFrame:
    """Return edges with the same connected components as all pairs within ``max_distance``."""
    n_segments = min(max_distance // 2 + 1, 64)
    segment_bounds = [64 * segment // n_segments for segment in range(n_segments + 1)]
    tiles = truncate_lineage(_build_tiles(fingerprints, segment_bounds, tile_size))

    # A negative wildcard joins tiles with the same segment value. Any other wildcard is a bit
    # position, and joins the value with that bit clear to the value with that bit set.
    variants = tiles.selectExpr(
        "*", "explode(array_append(sequence(low, high - 1), -1 - low)) AS wildcard"
    ).selectExpr(
        "wildcard",
        "IF(wildcard < 0, value, value & ~shiftleft(1L, wildcard)) AS signature",
        "value",
        "tile",
        "members",
    )
    left = variants.filter("signature = value").selectExpr(
        "wildcard", "signature", "tile AS left_tile", "members AS lefts"
    )
    right = variants.filter("signature != value OR wildcard < 0").selectExpr(
        "wildcard", "signature", "tile AS right_tile", "members AS rights"
    )
    has_match = f"exists(lefts, a -> exists(rights, b -> bit_count(a ^ b) BETWEEN 1 AND {max_distance}))"
    pairs = (
        left.join(right, ["wildcard", "signature"])
        .filter("wildcard >= 0 OR left_tile <= right_tile")
        .filter(f"size(lefts) * size(rights) > {MAX_JVM_COMPARISONS} OR {has_match}")
        .select("lefts", "rights")
    )
    n_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    repartitioned = pairs.repartition(n_partitions, "lefts", "rights")
    return map_batches(
        repartitioned, partial(_verify_candidates, max_distance), "a long, b long"
    )


def _build_tiles(
    fingerprints: DataFrame, segment_bounds: list[int], tile_size: int
) -> DataFrame:
    """Group fingerprints by segment and segment value into rows of about ``tile_size`` members."""
    segments = ", ".join(
        f"{low}, {high}, fingerprint & shiftleft(shiftrightunsigned(-1L, {64 - high + low}), {low})"
        for low, high in pairwise(segment_bounds)
    )
    key = ["low", "high", "value"]
    segmented = fingerprints.selectExpr(
        "fingerprint",
        f"stack({len(segment_bounds) - 1}, {segments}) AS ({', '.join(key)})",
    )
    n_tiles = ceil(count("*") / tile_size).alias("n_tiles")
    skewed_keys = segmented.groupBy(*key).agg(n_tiles).filter("n_tiles > 1")
    tile = expr("pmod(xxhash64(fingerprint), coalesce(n_tiles, 1)) AS tile")
    members = collect_list("fingerprint").alias("members")
    return (
        null_safe_join(segmented, skewed_keys, key, "left")
        .groupBy(*key, tile)
        .agg(members)
    )


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pairs in batches:
        leaves = [np.empty(0, np.int64)]
        roots = [np.empty(0, np.int64)]
        for left_tile, right_tile in zip(
            np.asarray(pairs["lefts"]), np.asarray(pairs["rights"])
        ):
            distances = np.bitwise_count(
                (left_tile[:, None] ^ right_tile).view(np.uint64)
            )
            i, j = np.nonzero(distances <= max_distance)
            nodes = np.concatenate([left_tile, right_tile])
            root = nodes[local_roots(len(nodes), i, j + len(left_tile))]
            leaves.append(nodes[nodes != root])
            roots.append(root[nodes != root])
        yield pa.record_batch({"a": np.concatenate(leaves), "b": np.concatenate(roots)})
