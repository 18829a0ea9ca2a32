"""Tests for mixing sources according to target weights."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from seasonlake.llm import mixing, queries
from tests.llm.support import EDGE_CASE_DOCS, with_conflicting_columns
from tests.support import collect_row_counts, get_source_data_dir, make_row_counts


def reference_mixing_targets(sizes, weights, scale, max_epochs):
    """Compute source targets by capping and redistributing until none exceeds its cap."""
    capped = {}
    while uncapped_sources := sizes.keys() - capped.keys():
        remaining_budget = scale * sum(sizes.values()) - sum(capped.values())
        shares = {
            s: remaining_budget * weights[s] / sum(map(weights.get, uncapped_sources))
            for s in uncapped_sources
        }
        newly_capped = {
            s: max_epochs * sizes[s]
            for s in shares
            if shares[s] > max_epochs * sizes[s]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped
    return capped


@pytest.fixture
def corpus(frame):
    rng = random.Random(1)
    sources = rng.choices(
        ["Z", "a", "é", "￿", "😀", None], [9, 40, 30, 1, 10, 10], k=600
    )
    docs = [(i, source, rng.randint(0, 90)) for i, source in enumerate(sources)]
    return frame("doc_id long, source string, tokens int", *docs)


@pytest.mark.parametrize("scale", [0.1, 1.5, 3])
def test_targets_are_capped_and_redistributed_by_weight(corpus, scale):
    sizes = mixing.compute_document_sizes(corpus, col("tokens"))
    targets = mixing.compute_source_targets(
        sizes, mixing.assign_weights_round_robin(sizes, [5, 2, 1]), scale, 2
    ).collect()
    weights = dict(zip(["Z", "a", "é", "￿", "😀", None], [5, 2, 1] * 2))
    expected = reference_mixing_targets(
        {row.source: row.source_size for row in targets}, weights, scale, 2
    )
    assert {row.source: row.target for row in targets} == pytest.approx(expected)


def test_excludes_sources_without_weights(corpus, frame):
    sizes = mixing.compute_document_sizes(corpus, col("tokens"))
    targets = mixing.compute_source_targets(
        sizes, frame("source string, weight double", ("a", 1.0))
    )
    assert collect_row_counts(
        mixing.build_mixture(sizes, targets).select("source").distinct()
    ) == make_row_counts(("a",))


def test_slots_are_full_blocks_and_every_prefix_matches_target_proportions(corpus):
    sizes = mixing.compute_document_sizes(corpus, col("tokens"))
    targets = queries.compute_mix_targets(sizes)
    quotas = {row.source: int(row.target) for row in targets.collect()}
    spans = (
        mixing.build_mixture(sizes, targets, block_size=32)
        .orderBy("slot", "offset")
        .collect()
    )

    sampled_tokens = Counter()
    partial_blocks = Counter()
    for _, slot_spans in groupby(spans, lambda span: span.slot):
        slot_length = 0
        for span in slot_spans:
            assert span.offset == slot_length
            slot_length += span.length
        sampled_tokens[span.source] += slot_length
        partial_blocks[span.source] += slot_length != 32
        progress = sampled_tokens.total() / sum(quotas.values())
        assert all(
            abs(sampled_tokens[s] - progress * quota) < 4 * 32
            for s, quota in quotas.items()
        )
    assert sampled_tokens == quotas and max(partial_blocks.values()) == 1

    sampled_positions = [
        (s.doc_id, s.epoch, s.start + i) for s in spans for i in range(s.length)
    ]
    lengths = dict(corpus.select("doc_id", "tokens").collect())
    assert len(set(sampled_positions)) == len(sampled_positions)
    assert all(
        epoch < 2 and position < lengths[doc_id]
        for doc_id, epoch, position in sampled_positions
    )


def test_mixture_depends_on_seed_but_not_partitioning(corpus):
    def collect_mixture(docs, seed):
        sizes = mixing.compute_document_sizes(docs, col("tokens"))
        return collect_row_counts(
            mixing.build_mixture(
                sizes, queries.compute_mix_targets(sizes), 64, seed
            ).drop("row_id")
        )

    assert (
        collect_mixture(corpus.repartition(3), 0)
        == collect_mixture(corpus, 0)
        != collect_mixture(corpus, 1)
    )


def test_query_meets_every_target_within_one_word(spark):
    report = queries.source_mix(spark, get_source_data_dir("sf0.001")).toPandas()
    assert len(report) == report.doc_id.nunique() == 200
    assert (report.taken <= 2 * report["size"]).all()
    sources = report.groupby("source").agg({"taken": "sum", "target": "max"})
    assert (sources.target - sources.taken).between(0, 1).all()
    assert sources.target.sum() == pytest.approx(1.5 * report["size"].sum())


def test_handles_edge_case_rows(texts):
    docs = with_conflicting_columns(
        texts(*EDGE_CASE_DOCS).selectExpr("*", "if(doc_id = 4, 'a', NULL) source")
    )
    sizes = mixing.compute_document_sizes(docs)
    assert sorted(size for (size,) in sizes.select("size").collect()) == [
        0,
        0,
        0,
        1,
        2,
        2,
        6,
        400_000,
    ]
    two_epoch_targets = mixing.compute_source_targets(
        sizes, mixing.assign_weights_round_robin(sizes, [1]), scale=2, max_epochs=2
    )
    resampled_df = mixing.resample_documents(
        docs, sizes, mixing.build_mixture(sizes, two_epoch_targets)
    )
    nonblank_df = docs.where("doc_id IS NULL OR doc_id > 3")
    assert collect_row_counts(resampled_df) == collect_row_counts(
        nonblank_df.union(nonblank_df)
    )


def test_handles_empty_input(frame):
    docs = frame("doc_id long, text string, source string")
    sizes = mixing.compute_document_sizes(docs)
    assert mixing.resample_documents(
        docs, sizes, mixing.build_mixture(sizes, queries.compute_mix_targets(sizes))
    ).isEmpty()
