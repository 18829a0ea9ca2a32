"""Vectorized tokenization of text batches, operating directly on UTF-8 bytes."""

import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = string.whitespace.encode()
PUNCTUATION = string.punctuation.encode()

OTHER, LOWER, TITLE, UPPER, DIGITS = range(5)
SHAPE_LENGTHS = 16
N_SHAPES = 5 * SHAPE_LENGTHS

_SPACE, _WORD, _ALONE = range(3)


@dataclass(frozen=True)
class Tokens:
    """Tokens for a batch of texts. Text ``i`` has tokens ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.StringArray
    bounds: np.ndarray
    starts: np.ndarray
    """The byte offset of each token in the concatenated texts."""

    def owners(self) -> np.ndarray:
        """Return the index of the text each token belongs to."""
        return group_indices(np.diff(self.bounds))


def split(texts: pa.Array, alone: bytes = b"") -> Tokens:
    """Split ``texts`` on ASCII whitespace. Each byte in ``alone`` becomes a separate token."""
    data, offsets = utf8_bytes(texts)
    class_table = bytes(
        _ALONE if b in alone else _SPACE if b in SPACES else _WORD for b in range(256)
    )
    byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
    in_token = byte_classes != _SPACE
    in_word = byte_classes == _WORD
    is_start = in_token.copy()
    is_start[1:] &= ~(in_word[1:] & in_word[:-1])
    text_starts = offsets[offsets < len(data)]
    is_start[text_starts] = in_token[text_starts]

    packed = data.translate(None, bytes(b for b in SPACES if b not in alone))
    token_offsets = np.append(np.flatnonzero(is_start[in_token]), len(packed)).astype(
        np.int32
    )
    values = pa.StringArray.from_buffers(
        len(token_offsets) - 1, pa.py_buffer(token_offsets), pa.py_buffer(packed)
    )
    starts = np.flatnonzero(is_start)
    return Tokens(values, np.searchsorted(starts, offsets), starts)


def utf8_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and offsets of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    if not len(texts):
        return b"", np.zeros(1, np.int64)
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def encode_word_shapes(words: pa.Array) -> np.ndarray:
    """Encode each word as an id below ``N_SHAPES``: ``kind * SHAPE_LENGTHS`` plus capped length."""
    predicates = {
        LOWER: pc.utf8_is_lower,
        TITLE: pc.utf8_is_title,
        UPPER: pc.utf8_is_upper,
        DIGITS: pc.ascii_is_decimal,
    }
    kinds = np.select(
        [np.asarray(predicate(words), bool) for predicate in predicates.values()],
        [*predicates],
        OTHER,
    )
    return kinds * SHAPE_LENGTHS + np.minimum(pc.utf8_length(words), SHAPE_LENGTHS - 1)


def group_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def group_indices(sizes: np.ndarray) -> np.ndarray:
    """Return each element's group index, given the ``sizes`` of consecutive groups."""
    return np.repeat(np.arange(len(sizes)), sizes)


def positions_in_group(sizes: np.ndarray) -> np.ndarray:
    """Return each element's position in its group, given the ``sizes`` of consecutive groups."""
    bounds = group_offsets(sizes)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer ``values`` between each pair of consecutive ``bounds``."""
    return np.diff(group_offsets(values)[bounds])


class WordCache:
    """Memoizes an expensive function so that it is evaluated once per distinct word.

    When ``capacity`` is exceeded, the newest entries are evicted, as they tend to be rare words.
    """

    def __init__(self, func: Callable[[list[str]], pa.Array], capacity: int = 400_000):
        self._function, self._capacity = func, capacity
        self._words = pa.array([], pa.string())
        self._results = func([])

    def __call__(self, words: pa.StringArray) -> pa.Array:
        encoded = words.dictionary_encode()
        distinct = encoded.dictionary
        match_indices = pc.index_in(self._words, distinct).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )

        misses = distinct.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        results = pa.concat_arrays(
            [self._results, self._function(np.asarray(misses).tolist())]
        )
        self._words = pa.concat_arrays([self._words, misses])[: self._capacity]
        self._results = results[: self._capacity]
        return results.take(cache_indices[encoded.indices.to_numpy()])
