"""Tests for deduplicating chunks of lines."""

import random
import re

import pytest

from seasonlake.llm import queries
from seasonlake.llm.line_dedup import ChunkingConfig, remove_duplicate_chunks
from tests.llm.support import EDGE_CASE_DOCS, generate_text, with_conflicting_columns
from tests.support import collect_row_counts, get_source_data_dir, make_row_counts

PASSAGE = "".join(f"{generate_text(seed, 6)}\n" for seed in range(60))


def reference_chunk_bounds(lines, chunking):
    """Return the first and last line index of each chunk using a sequential scan."""
    nonblank_indices = [index for index, line in enumerate(lines) if line.strip()]
    return zip(nonblank_indices, nonblank_indices[chunking.min_lines - 1 :])


def reference_line_dedup(docs, chunking=ChunkingConfig()):
    first_occurrence_ends = {}
    for doc_id, text in sorted(docs):
        lines, removed = re.findall(r"[^\n]*\n|[^\n]+", text), set()
        for first, last in reference_chunk_bounds(lines, chunking):
            content = "".join(lines[first : last + 1]).removesuffix("\n")
            if first_occurrence_ends.setdefault(content, (doc_id, last)) < (
                doc_id,
                first,
            ):
                removed.update(range(first, last + 1))
        deduplicated_text = "".join(
            line for index, line in enumerate(lines) if index not in removed
        )
        yield doc_id, deduplicated_text, sum(
            index - 1 not in removed for index in removed
        ), len(removed)


def test_query_matches_sequential_reference(spark):
    docs = queries.read_table(spark, get_source_data_dir("sf0.01"), "documents").select(
        "doc_id", "text"
    )
    result = queries.texts_without_repeated_lines(spark, get_source_data_dir("sf0.01"))
    assert collect_row_counts(result) == make_row_counts(
        *reference_line_dedup(docs.collect())
    )


@pytest.mark.parametrize(
    "chunking", [ChunkingConfig(hash_bits=2), ChunkingConfig(3), ChunkingConfig(1)]
)
def test_dedup_is_byte_exact_across_hash_and_chunk_sizes(texts, chunking):
    rng = random.Random(2)
    lines = ["", " ", "a", "é😀", "b\r", "c c", "d", "e"]
    docs = [
        (i, "\n".join(rng.choices(lines, k=rng.randint(0, 25)))) for i in range(150)
    ]
    assert collect_row_counts(
        remove_duplicate_chunks(texts(*docs), chunking)
    ) == make_row_counts(*reference_line_dedup(docs, chunking))


def test_detects_duplicate_passage_at_any_line_offset(texts):
    def make_unique_lines(doc_id):
        return "".join(f"line {n} of {doc_id}\n" for n in range(doc_id))

    docs = [(i, make_unique_lines(i) + PASSAGE + f"the end of {i}") for i in range(6)]
    first_doc, *later_docs = (
        remove_duplicate_chunks(texts(*docs)).orderBy("doc_id").collect()
    )
    assert first_doc.text == docs[0][1]
    for doc in later_docs:
        assert doc.removed_lines >= 50
        assert doc.text.startswith(make_unique_lines(doc.doc_id)) and doc.text.endswith(
            f"of {doc.doc_id}"
        )


def test_fully_removes_short_duplicate_passages_within_unique_text(texts):
    docs, expected = [], []
    for i, n_lines in enumerate([*range(2, 9)] * 20):
        passage = "".join(f"{generate_text(10 * i + n, 26)}\n" for n in range(n_lines))
        original = f"top {i}\n{passage}end {i}"
        prefix = f"above {i}\n"
        suffix = f"below {i}"
        docs += [(i, original), (1000 + i, prefix + passage + suffix)]
        expected += [(i, original, 0, 0), (1000 + i, prefix + suffix, 1, n_lines)]
    assert collect_row_counts(remove_duplicate_chunks(texts(*docs))) == make_row_counts(
        *expected
    )


def test_keeps_first_occurrence_and_isolated_duplicate_line(texts):
    docs = [(1, "a\n" * 7), (2, "b\na\nc"), (3, "d\na\na\na\ne")]
    expected = [(1, "a\na\n", 1, 5), (2, "b\na\nc", 0, 0), (3, "d\ne", 1, 3)]
    assert collect_row_counts(remove_duplicate_chunks(texts(*docs))) == make_row_counts(
        *expected
    )


def test_handles_edge_case_rows(texts):
    duplicates = [(7, PASSAGE), (7, PASSAGE), (None, PASSAGE), (8, PASSAGE * 1000)]
    result = remove_duplicate_chunks(
        with_conflicting_columns(texts(*EDGE_CASE_DOCS, *duplicates))
    )
    _, (_, deduplicated_text, *_), (_, null_id_text, *_) = reference_line_dedup(
        [duplicates[0], duplicates[3], (9, PASSAGE)]
    )
    expected = [
        *EDGE_CASE_DOCS,
        *duplicates[:2],
        (None, null_id_text),
        (8, deduplicated_text),
    ]
    assert collect_row_counts(result, "doc_id", "text", "chunks") == make_row_counts(
        *((*row, "chunks") for row in expected)
    )
    assert len(deduplicated_text) < len(PASSAGE)


def test_handles_empty_input(texts):
    assert remove_duplicate_chunks(texts()).isEmpty()
