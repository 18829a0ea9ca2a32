"""Count greedy WordPiece tokens in linear time, without materializing them.

Implements LinMaxMatch from Song et al., "Fast WordPiece Tokenization" (2021). The vocabulary is
stored in a trie. On a mismatch, a failure link gives the node to resume from, and a precomputed
count gives the number of pieces completed. No byte is read twice.
"""

from collections import deque
from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame

from seasonlake.llm.tokens import PUNCTUATION, WordCache, split, segment_sums
from seasonlake.llm.workers import map_texts

CONTINUATION_PREFIX = "##"

_WORD_START, _WITHIN_WORD, _DEAD_END = 0, 1, -1


class LongestMatchAutomaton:
    """Counts the pieces in a word. Continuation pieces in ``vocabulary`` are prefixed with ##."""

    def __init__(self, vocabulary: Iterable[str]):
        children: list[dict[int, int]] = [{}, {}]
        terminal_nodes = set()
        for piece in filter(None, vocabulary):
            is_continuation = (
                piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
            )
            node = _WITHIN_WORD if is_continuation else _WORD_START
            for byte in (
                piece.removeprefix(CONTINUATION_PREFIX) if is_continuation else piece
            ).encode():
                node = children[node].setdefault(byte, len(children))
                if node == len(children):
                    children.append({})
            terminal_nodes.add(node)

        self._edges = {
            node << 8 | byte: child
            for node, branches in enumerate(children)
            for byte, child in branches.items()
        }
        self._links = [_DEAD_END] * len(children)
        self._pops = [0] * len(children)
        queue = deque([_WORD_START, _WITHIN_WORD])
        while queue:
            parent = queue.popleft()
            for byte, node in children[parent].items():
                self._links[node], self._pops[node] = (
                    (_WITHIN_WORD, 1)
                    if node in terminal_nodes
                    else self._read(
                        self._links[parent], self._pops[parent], bytes([byte])
                    )
                )
                queue.append(node)

    def count(self, word: str) -> int:
        """Return the number of pieces in ``word``, or 0 if greedy matching cannot tokenize it."""
        node, n_pieces = self._read(_WORD_START, 0, word.encode())
        while node > _WITHIN_WORD:
            node, n_pieces = self._links[node], n_pieces + self._pops[node]
        return n_pieces if node == _WITHIN_WORD else 0

    def count_all(self, words: list[str]) -> pa.Array:
        """Apply :meth:`count` to each of ``words``."""
        return pa.array(list(map(self.count, words)), pa.int32())

    def _read(self, node: int, n_pieces: int, data: bytes) -> tuple[int, int]:
        edges = self._edges
        failure_links = self._links
        failure_pops = self._pops
        for byte in data:
            while (child := edges.get(node << 8 | byte)) is None:
                if node == _DEAD_END:
                    return _DEAD_END, 0
                node, n_pieces = failure_links[node], n_pieces + failure_pops[node]
            node = child
        return node, n_pieces


def count_tokens(docs: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` for each row.

    Words are split on ASCII whitespace, and each ASCII punctuation mark is a separate word. A word
    that cannot be tokenized counts as one unknown token; there is no maximum word length. Null or
    empty text has counts of 0. Duplicate rows and null ids are preserved, empty input returns an
    empty result, and extra columns are ignored. Only the vocabulary's automaton is broadcast.
    """
    counter = WordCache(LongestMatchAutomaton(vocabulary).count_all)
    count_batch = partial(
        _count_batch_tokens, docs.sparkSession.sparkContext.broadcast(counter)
    )
    return map_texts(
        docs, count_batch, "doc_id long, n_words long, n_tokens long, n_unknown long"
    )


def load_sentencepiece_vocabulary(model_file: str) -> list[str]:
    """Load a SentencePiece vocabulary in WordPiece format. Single characters may start a word."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    reserved_checks = (model.is_control, model.is_unknown, model.is_byte)
    pieces = [
        model.id_to_piece(i)
        for i in range(len(model))
        if not any(check(i) for check in reserved_checks)
    ]
    continuations = [piece for piece in pieces if not piece.startswith("▁")]
    word_starts = [piece[1:] for piece in pieces if piece.startswith("▁")]
    return [
        *word_starts,
        *(p for p in continuations if len(p) == 1),
        *(CONTINUATION_PREFIX + p for p in continuations),
    ]


def _count_batch_tokens(counter: Broadcast, docs: pa.RecordBatch) -> pa.RecordBatch:
    words = split(docs["text"], alone=PUNCTUATION)
    piece_counts = counter.value(words.values).to_numpy()
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "n_words": np.diff(words.bounds),
            "n_tokens": segment_sums(np.maximum(piece_counts, 1), words.bounds),
            "n_unknown": segment_sums(piece_counts == 0, words.bounds),
        }
    )
