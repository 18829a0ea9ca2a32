"""Tests for PII detection. All names, addresses and numbers here are synthetic."""

import dataclasses
import hashlib
import random
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seasonlake.llm import pii, queries, skip_chain
from seasonlake.llm.pii_examples import inject_synthetic_pii
from seasonlake.llm.pii_patterns import PII_TYPES, find_pattern_spans
from seasonlake.session import create_metadata_df
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_source_data_dir


def reference_pii_matches(text):
    def extract_digits(value):
        return re.sub("[^0-9]", "", value)

    def is_valid_card_number(value):
        luhn_digits = "".join(
            str(int(d) << i % 2) for i, d in enumerate(reversed(extract_digits(value)))
        )
        return (
            13 <= len(extract_digits(value)) <= 19
            and sum(map(int, luhn_digits)) % 10 == 0
        )

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (r"[0-9]+(\.[0-9]+){3}", lambda value: max(map(int, value.split("."))) <= 255),
        (r"[0-9]([\x20-]?[0-9])+", is_valid_card_number),
        (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in zip(PII_TYPES, rules)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def field(spark):
    docs = [(seed, generate_text(seed)) for seed in range(200)]
    return pii.train(create_metadata_df(spark, docs, "doc_id long, text string"))


@pytest.fixture
def found_in(texts, field):
    """Return a function that lists the (kind, text) of each PII span per input text."""

    def detect_spans(*input_texts, using=field):
        result = pii.detect_pii(texts(*enumerate(input_texts)), using).collect()
        return [
            [(kind, input_texts[i][start:end]) for kind, start, end in spans]
            for i, spans in sorted(result)
        ]

    return detect_spans


@given(
    st.lists(st.sampled_from([*"@.+- (_a0", "x@y.z", "255.", "256", "1.2", "4242" * 2]))
)
@settings(max_examples=1000, deadline=None, database=None)
def test_optimized_patterns_match_reference_patterns(parts):
    assert find_pattern_spans("".join(parts).encode()) == reference_pii_matches(
        "".join(parts)
    )


def test_long_character_runs_are_scanned_in_linear_time():
    runs = b"a" * 10**6 + b"@ " + b"7" * 10**6 + b" " + b"0" * 10**4 + b".0.0.0"
    assert [span.kind for span in find_pattern_spans(runs)] == ["ip"]


def test_query_reports_all_matches_and_no_spans_for_clean_documents(spark):
    docs = queries.read_table(spark, get_source_data_dir("sf0.01"), "documents")
    for row in (
        queries.personal_data(spark, get_source_data_dir("sf0.01"))
        .join(docs, "doc_id")
        .collect()
    ):
        matches = reference_pii_matches(row.text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in matches
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in PII_TYPES] == [
            serialized_spans.count(kind) for kind in PII_TYPES
        ]
        assert row.spans.startswith(serialized_spans) and bool(row.spans) == bool(
            matches
        )


@pytest.mark.parametrize(
    "skips, tolerance", [(([], []), 1e-9), (([0, 1], [3, 4]), 0.02)]
)
def test_belief_propagation_is_exact_on_chains_and_approximate_with_loops(
    skips, tolerance
):
    rng = np.random.default_rng(0)
    model = skip_chain.Field(rng.normal(size=(3, 5)), rng.normal(0, 0.6, (2, 3, 3)))
    edge_groups = [
        (np.arange(4), np.arange(1, 5)),
        tuple(np.array(endpoints, int) for endpoints in skips),
    ]
    exact = np.zeros((3, 5))
    for labels in map(np.array, product(range(3), repeat=5)):
        edge_score = sum(
            p[labels[a], labels[b]].sum()
            for p, (a, b) in zip(model.potentials, edge_groups)
        )
        exact[labels, range(5)] += np.exp(
            model.weights[labels, range(5)].sum() + edge_score
        )
    marginals, _ = model.marginals(skip_chain.Graph(np.arange(5)[None], edge_groups))
    assert marginals == pytest.approx(exact / exact.sum(axis=0), abs=tolerance)


def test_skip_edges_propagate_name_label_to_distant_mentions_within_document(
    field, found_in
):
    without_cue = (
        f"{generate_text(1)} Later Quill left. {generate_text(2)} So did Harbour."
    )
    with_cue = f"{without_cue} {generate_text(3, 5000)} We thank Dr. Quill for it."
    assert found_in(without_cue, with_cue, without_cue) == [
        [],
        [("name", "Quill")] * 2,
        [],
    ]
    linear_chain_model = dataclasses.replace(
        field, potentials=field.potentials * [[[1]], [[0]], [[0]]]
    )
    assert found_in(with_cue, using=linear_chain_model) == [[("name", "Quill")]]


@pytest.mark.parametrize(
    "introduction", ["We thank Dr. Quill for it.", "See ada.quill@example.org"]
)
def test_single_name_cue_propagates_to_all_mentions_across_repeated_lines(
    found_in, introduction
):
    lines_without_cue = [
        f"{generate_text(seed, 7)[:-1]} Quill {generate_text(500 + seed, 5).lower()}"
        for seed in range(100)
    ]
    body = "\n".join(
        [
            *lines_without_cue[:50],
            *["and so we saw Quill go home again"] * 5,
            *lines_without_cue[50:],
        ]
    )
    detected = found_in(f"{introduction}\n{body}", body, f"{body}\n{introduction}")
    names = ["Quill"] * (105 + introduction.count("Quill"))
    assert [
        [text for kind, text in spans if kind != "email"] for spans in detected
    ] == [names, [], names]


def test_evidence_propagates_along_entire_chain():
    model = skip_chain.Field(np.array([[0.0, 0.0], [9.0, 0.0]]), 12 * np.eye(2)[None])
    nodes = np.arange(200)
    graph = skip_chain.Graph(np.minimum(nodes, 1)[None], [(nodes[:-1], nodes[1:])])
    assert model.marginals(graph)[0][1].min() > 0.99


def test_detects_name_from_similar_token_in_email_address(found_in):
    text = (
        f"Write to ada.quill@example.org now. {generate_text(1)} Then Ada Quill left."
    )
    assert found_in(text) == [
        [("email", "ada.quill@example.org"), ("name", "Ada Quill")]
    ]


def test_detects_formats_missed_by_regex_patterns(found_in):
    assert found_in(
        "Écris à ada.quill [at] example [dot] org or Tel: 030 5550123 today",
        "Version 1.2.3 of 2024-01-31 costs 1,250 in New Harbour, order 1234567812345678.",
    ) == [
        [("mailbox", "ada.quill [at] example [dot] org"), ("telephone", "030 5550123")],
        [],
    ]


def test_precision_and_recall_on_held_out_examples(found_in):
    rng = random.Random(99)
    examples = [
        inject_synthetic_pii(generate_text(seed), rng) for seed in range(1000, 1200)
    ]
    n_correct = n_predicted = n_expected = 0
    for (text, spans), detected in zip(
        examples, found_in(*(text for text, _ in examples))
    ):
        expected = [
            (kind, text.encode()[start:end].decode()) for kind, start, end in spans
        ]
        expected = [span for span in expected if span[0] != "name" or span[1].istitle()]
        predicted = [span for span in detected if span[0] not in PII_TYPES]
        n_correct += sum(span in expected for span in predicted)
        n_predicted = n_predicted + len(predicted)
        n_expected = n_expected + len(expected)
    assert n_correct > 0.9 * n_predicted and n_correct > 0.9 * n_expected


def test_handles_edge_case_rows(texts, field):
    suffix = " 😀 from 192.0.2.1"
    docs = with_conflicting_columns(texts(*EDGE_CASE_DOCS, (7, LONG_TEXT + suffix)))
    result = pii.detect_pii(docs, field).collect()
    end = len(LONG_TEXT + suffix)
    assert [row for row in result if row.spans] == [(7, [("ip", end - 9, end)])]
    assert len(result) == docs.count()


def test_handles_empty_input(texts):
    assert pii.detect_pii(texts(), pii.train(texts(), n_passages=5)).isEmpty()
