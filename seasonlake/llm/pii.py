"""PII detection using regex patterns and a skip-chain conditional random field (CRF).

The patterns detect ``email``, ``ip``, ``card`` and ``phone``. The CRF adds entities with no
verifiable format: a person's ``name``, a spelled-out ``mailbox`` and a ``telephone`` number without
a country code. Skip edges connect all mentions of a word to one hub, so "Dr. Quill" or
"ada.quill@example.org" causes every bare "Quill" in the document to be tagged as a name too.

Tokens that cannot be PII, such as plain lowercase words, are always labelled outside. This breaks
the chain at those tokens, so message passing only covers the few candidates, even in long texts.
"""

import random
from dataclasses import dataclass
from functools import partial
from itertools import cycle, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, substring, xxhash64

from seasonlake.llm import pii_patterns, skip_chain, tokens
from seasonlake.llm.pii_examples import CUES, inject_synthetic_pii
from seasonlake.llm.pii_patterns import Span
from seasonlake.llm.workers import map_texts

LABELS = ("outside", "name", "mailbox", "telephone")
ENTITY_TYPES = (*pii_patterns.PII_TYPES, *LABELS[1:])
CONTEXT_WINDOW = 4
"""Number of tokens on each side that contribute to a token's features."""

# A token's symbol encodes its punctuation mark or cue role, falling back to its word shape.
_PUNCTUATION = tokens.PUNCTUATION + b"\n"
_ROLES = (*_PUNCTUATION.decode(), *CUES, "beyond the text")
_ROLE_TO_SYMBOL = {role: tokens.N_SHAPES + index for index, role in enumerate(_ROLES)}
_WORD_TO_SYMBOL = {
    **{char: _ROLE_TO_SYMBOL[char] for char in _PUNCTUATION.decode()},
    **{word: _ROLE_TO_SYMBOL[role] for role, words in CUES.items() for word in words},
}
_TEMPLATE_SIZE = 2 * (tokens.N_SHAPES + len(_ROLES))
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def train(
    docs: DataFrame, n_passages: int = 600, passage_chars: int = 600, seed: int = 0
) -> skip_chain.Field:
    """Fit the CRF on synthetic PII injected into ``n_passages`` text prefixes sampled from ``docs``.

    ``n_passages`` and ``passage_chars`` limit how much data is collected to the driver.
    """
    bucket = pmod(xxhash64(lit(seed), "doc_id"), lit(max(docs.count(), 1))).alias("lot")
    sample = (
        docs.select(bucket, substring("text", 1, passage_chars).alias("passage"))
        .filter(col("lot") < n_passages)
        .orderBy("lot", "passage")
        .limit(n_passages)
    )
    passages = [row.passage or "" for row in sample.collect()] or [""]
    rng = random.Random(seed)
    texts, spans = zip(
        *(
            inject_synthetic_pii(passage, rng)
            for passage in islice(cycle(passages), n_passages)
        )
    )

    batch = _read(pa.array(texts))
    graph = batch.graph
    entity_types = _align_spans_to_tokens(batch.words, batch.offsets, spans)
    labels = np.maximum(entity_types[batch.nodes] - len(pii_patterns.PII_TYPES) + 1, 0)
    return skip_chain.fit(
        graph, labels, len(LABELS), len(graph.features) * _TEMPLATE_SIZE
    )


def detect_pii(docs: DataFrame, field: skip_chain.Field) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans`` (kind, start, end), ordered by kind and start.

    Offsets are in code points. Pattern matches are always kept, and CRF spans never overlap them.
    A null or empty text has no spans. Duplicate rows and null ids are preserved, empty input
    produces an empty result, and extra columns are ignored. No shuffle is required.
    """
    schema = "doc_id long, spans array<struct<kind: string, start: long, end: long>>"
    return map_texts(docs, partial(_tag_batch, field), schema)


@dataclass(frozen=True)
class _FeaturizedBatch:
    """A batch of texts featurized for the CRF. ``nodes`` indexes the tokens in the graph."""

    data: bytes
    offsets: np.ndarray
    words: tokens.Tokens
    matches: list[list[Span]]
    nodes: np.ndarray
    is_matched: np.ndarray
    graph: skip_chain.Graph


def _read(texts: pa.Array) -> _FeaturizedBatch:
    data, offsets = tokens.utf8_bytes(texts)
    matches = [
        pii_patterns.find_pattern_spans(data[start:end])
        for start, end in pairwise(offsets)
    ]
    words = tokens.split(texts, alone=_PUNCTUATION)
    doc_indices = words.owners()
    match_types = _align_spans_to_tokens(words, offsets, matches)

    encoded = words.values.dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    lower_vocab = pc.utf8_lower(encoded.dictionary)
    roles = pc.take(
        [*_WORD_TO_SYMBOL.values()],
        pc.index_in(lower_vocab, pa.array([*_WORD_TO_SYMBOL])),
    )
    symbols = (
        pc.coalesce(roles, tokens.encode_word_shapes(encoded.dictionary))
        .to_numpy()
        .astype(np.int16)
    )
    symbols = symbols[word_ids]
    # All mentions of a word within a document share a case-insensitive key.
    keys = (
        doc_indices * len(lower_vocab)
        + lower_vocab.dictionary_encode().indices.to_numpy()[word_ids]
    )

    is_node = (match_types == ENTITY_TYPES.index("email")) | (
        match_types < 0
    ) & _is_pii_candidate(symbols, doc_indices)
    nodes = np.flatnonzero(is_node)
    non_node_keys = keys[~is_node]
    is_common = np.isin(
        keys[nodes], non_node_keys[pc.is_in(non_node_keys, pa.array(keys[nodes]))]
    )
    mentions = np.flatnonzero(_is_distinctive(symbols[nodes]) & ~is_common)
    cased_keys = doc_indices[nodes] * len(lower_vocab) + word_ids[nodes]
    hubs = [
        _group_repeated_mentions(mentions, node_keys[mentions])
        for node_keys in (cased_keys, keys[nodes])
    ]
    left_nodes = np.flatnonzero(
        (np.diff(nodes) == 1) & (np.diff(doc_indices[nodes]) == 0)
    )
    features = _extract_features(words, symbols, nodes, left_nodes, is_common)
    graph = skip_chain.Graph(features, [(left_nodes, left_nodes + 1)], hubs)
    return _FeaturizedBatch(
        data, offsets, words, matches, nodes, match_types[nodes] >= 0, graph
    )


def _align_spans_to_tokens(
    words: tokens.Tokens, offsets: np.ndarray, spans: list[list[Span]]
) -> np.ndarray:
    """Return the ``ENTITY_TYPES`` index of the first span overlapping each token, or -1 if none."""
    entity_types = np.full(len(words.starts), -1, np.int8)
    for offset, doc_spans in zip(offsets, spans):
        for kind, start, end in reversed(doc_spans):
            first, stop = np.searchsorted(
                words.starts, (offset + start + 1, offset + end)
            )
            entity_types[first - 1 : stop] = ENTITY_TYPES.index(kind)
    return entity_types


def _is_pii_candidate(symbols: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    """Flag capitalised words, numbers and their separators, and tokens near a bracketed "at"/"dot"."""

    def is_near(is_anchor: np.ndarray, radius: int) -> np.ndarray:
        anchors = np.flatnonzero(is_anchor)[:, None]
        window = (anchors + np.arange(-radius, radius + 1)).clip(0, len(symbols) - 1)
        mask = np.zeros(len(symbols), bool)
        mask[window[doc_indices[window] == doc_indices[anchors]]] = True
        return mask

    def has_role(*roles: str) -> np.ndarray:
        return np.isin(symbols, [_ROLE_TO_SYMBOL[role] for role in roles], kind="sort")

    shape_classes = symbols // tokens.SHAPE_LENGTHS
    is_number = shape_classes == tokens.DIGITS
    is_separator = has_role(*"()-./") & is_near(is_number, 1)
    is_email_marker = (
        has_role("at", "dot")
        & is_near(has_role(*"(["), 1)
        & is_near(has_role(*")]"), 1)
    )
    return (
        (shape_classes == tokens.TITLE)
        | is_number
        | is_separator
        | is_near(is_email_marker, CONTEXT_WINDOW)
    )


def _is_distinctive(symbols: np.ndarray) -> np.ndarray:
    """Flag words long enough that their repeated mentions should share a label."""
    return (symbols < tokens.N_SHAPES) & (symbols % tokens.SHAPE_LENGTHS >= 3)


def _group_repeated_mentions(
    mentions: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``mentions`` whose key occurs more than once, grouped by key, and the group sizes."""
    _, sizes = np.unique(keys, return_counts=True)
    return (
        mentions[np.argsort(keys, kind="stable")][np.repeat(sizes > 1, sizes)],
        sizes[sizes > 1],
    )


def _extract_features(
    words: tokens.Tokens,
    symbols: np.ndarray,
    nodes: np.ndarray,
    left_nodes: np.ndarray,
    is_common: np.ndarray,
) -> np.ndarray:
    """Build each node's features: context symbols with a leading-space bit, its cue, and three flags.

    The flags indicate whether the chain continues on each side, and whether the word also appears
    in the document as a plain lowercase word. Length is only encoded for numbers: word length does
    not predict the label, and the CRF would overfit to it.
    """
    is_word = (symbols < tokens.N_SHAPES) & (
        symbols // tokens.SHAPE_LENGTHS != tokens.DIGITS
    )
    symbols = symbols - is_word * (symbols % tokens.SHAPE_LENGTHS)
    ends = words.starts + pc.binary_length(words.values).to_numpy()
    token_features = 2 * symbols + (words.starts != np.roll(ends, 1))
    token_features[words.bounds[words.bounds < len(token_features)]] |= 1
    doc_indices = np.searchsorted(words.bounds, nodes, "right") - 1
    window = nodes + np.arange(-CONTEXT_WINDOW, CONTEXT_WINDOW + 1)[:, None]
    in_bounds = (window >= words.bounds[doc_indices]) & (
        window < words.bounds[doc_indices + 1]
    )
    context = np.where(
        in_bounds,
        token_features[window * in_bounds],
        2 * _ROLE_TO_SYMBOL["beyond the text"],
    )

    flags = 4 * is_common.astype(np.int64)
    flags[left_nodes] |= 1
    flags[left_nodes + 1] |= 2
    features = np.vstack(
        [context, _encode_cue_features(context[CONTEXT_WINDOW::-1] // 2), flags]
    )
    return features + _TEMPLATE_SIZE * np.arange(len(features))[:, None]


def _encode_cue_features(left_context: np.ndarray) -> np.ndarray:
    """Encode the cue preceding a node's run of capitalised words and the node's position in that run.

    ``left_context`` holds the symbols of each node and its preceding tokens, nearest first. A cue
    only counts if at most one punctuation mark, or the verb in "name is", separates it from the run.
    Single-token features cannot express this and would tag any capitalised word near a cue as a name.
    """
    roles = [_ROLE_TO_SYMBOL[role] for role in ("title", "greeting", "naming")]
    position = np.cumprod(
        left_context[:-2] // tokens.SHAPE_LENGTHS == tokens.TITLE, axis=0
    ).sum(axis=0)
    prev_symbol, prev2_symbol = np.take_along_axis(
        left_context, np.array([position, position + 1]), axis=0
    )
    has_separator = np.isin(prev_symbol, [_ROLE_TO_SYMBOL[char] for char in ".,:"])
    has_separator |= (prev2_symbol == _ROLE_TO_SYMBOL["naming"]) & (
        prev_symbol == _ROLE_TO_SYMBOL["being"]
    )
    cue = np.where(has_separator, prev2_symbol, prev_symbol)
    role = np.select([cue == role for role in roles], range(1, len(roles) + 1))
    return (role * CONTEXT_WINDOW + position) * 2 + (has_separator & (role > 0))


def _tag_batch(field: skip_chain.Field, docs: pa.RecordBatch) -> pa.RecordBatch:
    batch = _read(docs["text"])
    graph = batch.graph
    words = batch.words
    nodes = batch.nodes
    labels = field.label(graph) * ~batch.is_matched
    left_nodes, right_nodes = graph.families[0]
    same_label = labels[left_nodes] == labels[right_nodes]
    tagged = np.flatnonzero(labels)
    start_nodes = np.setdiff1d(tagged, right_nodes[same_label])
    end_nodes = np.setdiff1d(tagged, left_nodes[same_label])

    spans = batch.matches
    for label, first, last in sorted(
        zip(labels[start_nodes], nodes[start_nodes], nodes[end_nodes])
    ):
        doc_index = np.searchsorted(words.bounds, first, "right") - 1
        start, end = words.starts[[first, last]] - batch.offsets[doc_index]
        spans[doc_index].append(
            Span(LABELS[label], start, end + words.values[last].as_buffer().size)
        )
    texts = (batch.data[a:b] for a, b in pairwise(batch.offsets))
    code_point_spans = [
        _to_code_point_spans(doc_spans, text) for doc_spans, text in zip(spans, texts)
    ]
    return pa.record_batch(
        {"doc_id": docs["doc_id"], "spans": pa.array(code_point_spans, _SPANS_TYPE)}
    )


def _to_code_point_spans(spans: list[Span], text: bytes) -> list[Span]:
    if not spans:
        return spans
    continuation_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 0b10)
    offsets = np.array([span[1:] for span in spans])
    offsets -= np.searchsorted(continuation_offsets, offsets)
    return [Span(span.kind, *bounds) for span, bounds in zip(spans, offsets.tolist())]
