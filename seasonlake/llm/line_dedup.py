"""Passage-level deduplication using overlapping chunks of lines.

A chunk starts at every non-blank line and has the minimum length of a removable passage. Each chunk
depends only on its own lines, so a duplicate passage is fully covered regardless of its context.
Only chunk hashes are shuffled for the whole corpus; chunk contents are fetched and compared only for
hashes that occur more than once.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    inline,
    isnull,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from seasonlake.llm.frames import IdBloomFilter, null_safe_join, pack_rows, unpack_rows
from seasonlake.llm.tokens import utf8_bytes
from seasonlake.llm.workers import map_texts, text_or_empty
from seasonlake.session import truncate_lineage

_DOCUMENT_KEYS = ["doc_id", "version"]


@dataclass(frozen=True)
class ChunkingConfig:
    """Text chunking settings. Lines end with a line feed, and chunks always contain whole lines."""

    min_lines: int = 2
    """Number of non-blank lines per chunk. Shorter passages are never removed."""
    hash_bits: int = 64
    """Chunk hash width. Fewer bits cause more collisions, which cost time but do not affect results."""

    def chunks(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        """Split ``docs`` into chunks, returning the hash, byte range and line range of each.

        ``origin`` is the start of the first identical overlapping chunk, or the chunk's own start.
        """
        data, offsets = utf8_bytes(docs["text"])
        is_newline = np.frombuffer(data, np.uint8) == ord("\n")
        line_bounds = np.union1d(np.flatnonzero(is_newline) + 1, offsets)
        starts, ends = (
            line_bounds[:-1],
            line_bounds[1:] - is_newline[line_bounds[1:] - 1],
        )
        doc_indices = np.searchsorted(offsets, starts, "right") - 1
        lines = [data[a:b] for a, b in zip(starts.tolist(), ends.tolist())]

        non_blank_lines = np.flatnonzero([bool(line.strip()) for line in lines])
        last_lines = non_blank_lines[self.min_lines - 1 :]
        first_lines = non_blank_lines[: len(last_lines)]
        is_same_doc = doc_indices[first_lines] == doc_indices[last_lines]
        first_lines = first_lines[is_same_doc]
        last_lines = last_lines[is_same_doc]
        doc_start_lines = np.searchsorted(doc_indices, doc_indices[first_lines])
        doc_indices, starts, ends = (
            doc_indices[first_lines],
            starts[first_lines],
            ends[last_lines],
        )
        contents = [data[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
        hashes = _hash_parts(contents)
        origins = starts.copy()
        for lag in range(1, self.min_lines):
            is_candidate = (hashes[lag:] == hashes[:-lag]) & (
                doc_indices[lag:] == doc_indices[:-lag]
            )
            for prev_idx in np.flatnonzero(is_candidate).tolist():
                if contents[prev_idx] == contents[prev_idx + lag]:
                    origins[prev_idx + lag] = starts[prev_idx]
        return pa.record_batch(
            {
                **{name: docs[name].take(doc_indices) for name in _DOCUMENT_KEYS},
                "hash": (hashes >> 64 - self.hash_bits).view(np.int64),
                "start": (starts - offsets[doc_indices]).astype(np.int32),
                "origin": (origins - offsets[doc_indices]).astype(np.int32),
                "size": (ends - starts).astype(np.int32),
                "first_line": (first_lines - doc_start_lines).astype(np.int32),
                "last_line": (last_lines - doc_start_lines).astype(np.int32),
            }
        )


def remove_duplicate_chunks(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove duplicate chunks from ``docs`` and add ``removed_chunks`` and ``removed_lines`` columns.

    The first occurrence of a chunk is determined by id (nulls last), then by position. Later
    occurrences are removed unless they overlap the first; each contiguous run of removed lines counts
    once in ``removed_chunks``. A chunk's trailing line feed is ignored in comparisons but removed with
    the chunk. Null and empty texts are unchanged.

    Duplicate rows are treated as one document and are all returned with the same result. Empty input
    gives empty output. Other columns pass through, except that existing columns named like the two
    new ones are overwritten.
    """
    rows = pack_rows(docs).withColumns(
        {
            "version": xxhash64("row.text"),
            "bytes": text_or_empty("row.text").cast("binary"),
        }
    )
    schema = (
        "doc_id long, version long, hash long, "
        "start int, origin int, size int, first_line int, last_line int"
    )
    chunks = truncate_lineage(
        map_texts(docs, chunking.chunks, schema, xxhash64("text").alias("version"))
    )
    duplicate_hashes = chunks.groupBy("hash").count().filter("count > 1")
    candidates = truncate_lineage(
        null_safe_join(chunks, duplicate_hashes, ["hash"], "semi")
    )
    duplicates = null_safe_join(
        candidates,
        _find_first_occurrences(rows, candidates),
        [*_DOCUMENT_KEYS, "origin"],
        "anti",
    )
    removals = truncate_lineage(_merge_chunk_intervals(duplicates))

    candidate_rows, unaffected_rows = IdBloomFilter(removals).split(rows.drop("bytes"))
    rows_with_removals = null_safe_join(
        candidate_rows, removals, _DOCUMENT_KEYS, "left"
    )
    return _remove_chunks(
        rows_with_removals.unionByName(unaffected_rows, allowMissingColumns=True)
    )


def _collect_per_document(chunks: DataFrame, *fields: str) -> DataFrame:
    """Collect the distinct ``fields`` of each document's ``chunks`` into a sorted array of structs."""
    sorted_chunks = sort_array(collect_set(struct(*fields)))
    return chunks.groupBy(*_DOCUMENT_KEYS).agg(sorted_chunks.alias("chunks"))


def _find_first_occurrences(rows: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the document and ``origin`` where each candidate chunk's exact content first occurs."""
    candidates_by_doc = _collect_per_document(candidates, "origin", "size", "hash")
    extract_expr = "transform(chunks, c -> struct(c, substring(text, c.origin + 1, c.size) AS content))"
    # Bind the bytes to a lambda variable to avoid copying them for each chunk.
    contents_expr = f"transform(array(bytes), text -> {extract_expr})[0]"
    sort_key = struct(isnull("doc_id"), *_DOCUMENT_KEYS, "c.origin")
    return (
        null_safe_join(
            IdBloomFilter(candidates).split(rows)[0].drop("row"),
            candidates_by_doc,
            _DOCUMENT_KEYS,
        )
        .select(*_DOCUMENT_KEYS, inline(expr(contents_expr)))
        .groupBy("c.hash", "content")
        .agg(F.min(sort_key).alias("first"))
        .select("first.doc_id", "first.version", "first.origin")
    )


def _merge_chunk_intervals(chunks: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent ``chunks`` into intervals sorted by position."""
    first_chunks_expr = "filter(chunks, (c, i) -> i = 0 OR get(chunks, i - 1).last_line + 1 < c.first_line)"
    last_chunks_expr = "filter(chunks, (c, i) -> nvl(c.last_line + 1 < get(chunks, i + 1).first_line, true))"
    interval_expr = (
        "struct(head.start AS start, tail.start + tail.size - head.start AS size, "
        "tail.last_line - head.first_line + 1 AS lines)"
    )
    merged = expr(
        f"zip_with({first_chunks_expr}, {last_chunks_expr}, (head, tail) -> {interval_expr})"
    )
    chunks_by_doc = _collect_per_document(
        chunks, "start", "size", "first_line", "last_line"
    )
    return chunks_by_doc.withColumn("chunks", merged)


def _remove_chunks(rows: DataFrame) -> DataFrame:
    """Remove each row's ``chunks``, if any, by concatenating the text segments around them."""
    starts_expr = "array_prepend(transform(chunks, c -> c.start + c.size + 1), 0)"
    ends_expr = "array_append(chunks.start, length(bytes))"
    segment_expr = "string(substring(bytes, resume + 1, stop - resume))"
    concat_expr = f"array_join(zip_with({starts_expr}, {ends_expr}, (resume, stop) -> {segment_expr}), '')"
    # Bind the bytes to a lambda variable to avoid copying them for each segment.
    text_expr = f"IF(chunks IS NULL, row.text, transform(array(binary(row.text)), bytes -> {concat_expr})[0])"
    row = (
        col("row")
        .withField("text", expr(text_expr))
        .withField("removed_chunks", expr("bigint(coalesce(array_size(chunks), 0))"))
        .withField(
            "removed_lines",
            expr("coalesce(reduce(chunks, 0L, (n, c) -> n + c.lines), 0)"),
        )
    )
    return unpack_rows(rows.select(row.alias("row")))


def _hash_parts(parts: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, parts), np.uint64, len(parts))
