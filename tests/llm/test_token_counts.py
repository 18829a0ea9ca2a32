"""Tests for WordPiece token counting."""

import re
import string

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from seasonlake.llm import queries
from seasonlake.llm.token_counts import (
    LongestMatchAutomaton,
    count_tokens,
    load_sentencepiece_vocabulary,
)
from tests.llm.support import EDGE_CASE_DOCS, SYLLABLES, with_conflicting_columns
from tests.support import collect_row_counts, get_source_data_dir, make_row_counts

ESCAPED_PUNCTUATION = re.escape(string.punctuation)
WORD_PATTERN = re.compile(
    rf"[{ESCAPED_PUNCTUATION}]|[^{ESCAPED_PUNCTUATION}\x20\x09-\x0d]+"
)


def count_tokens_greedy(vocabulary, word):
    n_pieces = 0
    while word:
        prefix = "##" if n_pieces else ""
        match_lengths = [
            n
            for n in range(1, min(len(word), 9) + 1)
            if prefix + word[:n] in vocabulary
        ]
        if not match_lengths:
            return 0
        word, n_pieces = word[match_lengths[-1] :], n_pieces + 1
    return n_pieces


@given(
    st.sets(st.from_regex(r"(##)?[abé]{1,4}", fullmatch=True)),
    st.lists(st.text("abéè")),
)
@settings(max_examples=300, deadline=None, database=None)
def test_automaton_counts_match_greedy_reference(vocabulary, words):
    for pieces in (vocabulary, vocabulary | {"a", "b", "##a", "##b"}):
        automaton = LongestMatchAutomaton(pieces)
        assert [*map(automaton.count, words)] == [
            count_tokens_greedy(pieces, word) for word in words
        ]


def test_single_failure_link_can_pop_multiple_tokens():
    automaton = LongestMatchAutomaton(["a", "abcdx", "##b", "##c", "##cdy", "##dz"])
    assert [automaton.count(word) for word in ("abcdz", "abcdy", "abcdx", "abcd")] == [
        4,
        3,
        1,
        0,
    ]


def test_query_counts_match_wordpiece_tokenizer(spark):
    pieces = [
        "[UNK]",
        *load_sentencepiece_vocabulary(queries.tokenizer_file("piece_bpe_32k.model")),
    ]
    model = WordPiece(
        {p: i for i, p in enumerate(pieces)}, max_input_chars_per_word=10**6
    )
    docs = queries.read_table(
        spark, get_source_data_dir("sf0.001"), "documents"
    ).collect()
    expected = [
        (d.doc_id, sum(len(model.tokenize(w)) for w in WORD_PATTERN.findall(d.text)))
        for d in docs
    ]
    counts = queries.word_piece_counts(spark, get_source_data_dir("sf0.001"))
    assert collect_row_counts(counts, "doc_id", "n_tokens") == make_row_counts(
        *expected
    )


def test_handles_edge_case_rows(texts):
    vocabulary = {
        prefix + piece for prefix in ("", "##") for piece in [*SYLLABLES, ".", "xx"]
    }
    expected = []
    for doc_id, text in EDGE_CASE_DOCS:
        words = WORD_PATTERN.findall(text or "")
        counts_by_word = {
            word: count_tokens_greedy(vocabulary, word) for word in set(words)
        }
        counts = [counts_by_word[word] for word in words]
        expected.append(
            (doc_id, len(counts), sum(n or 1 for n in counts), counts.count(0))
        )
    assert collect_row_counts(
        count_tokens(with_conflicting_columns(texts(*EDGE_CASE_DOCS)), vocabulary)
    ) == make_row_counts(*expected)


def test_handles_empty_input(texts):
    assert count_tokens(texts(), ["a"]).isEmpty()
