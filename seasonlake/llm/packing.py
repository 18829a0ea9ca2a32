"""Best-fit packing of documents into training sequences, planned from a histogram of lengths.

Pieces of equal length are interchangeable, so best-fit-decreasing only needs their counts. The plan
is built from at most ``capacity`` counts, regardless of corpus size. Each piece is then assigned a
slot in the plan by its rank among pieces of the same length.

A null or empty text produces only the end token id. Duplicate rows and rows with a null id are all
packed. Empty input produces no sequences. Extra document columns are ignored.
"""

import os
from bisect import bisect_left, insort
from collections.abc import Callable, Mapping
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from seasonlake.llm.frames import get_partition_bits, add_running_total
from seasonlake.llm.tokens import (
    WordCache,
    group_offsets,
    group_indices,
    positions_in_group,
    split,
)
from seasonlake.llm.workers import map_texts
from seasonlake.session import truncate_lineage, create_metadata_df

WORDS_PER_CALL = 2000


class SlotRun(NamedTuple):
    """Slots for ``n_slots`` equal-length pieces in consecutive sequences, ``per_sequence`` in each."""

    length: int
    first_rank: int
    n_slots: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian 32-bit integers).
    ``tokenizer_file`` is read on the executors. Set ``by_word`` if the tokenizer drops whitespace and
    handles words independently: each distinct word is then encoded once, with identical output.
    """
    tokenize_batch = partial(
        _tokenize_and_split_batch, tokenizer_file, by_word, end_id, capacity
    )
    return map_texts(
        docs,
        tokenize_batch,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, whose ``length`` must be 1 to ``capacity``.

    Pieces of equal length are ranked by row hash, so the result is deterministic.
    """
    rows = truncate_lineage(pieces).select(
        col("length").cast("long"), struct("*").alias("row")
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(rows.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    plan_schema = ", ".join(f"{name} long" for name in SlotRun._fields)
    plan = create_metadata_df(
        pieces.sparkSession, plan_slots(histogram, capacity), plan_schema
    )

    row_hash = xxhash64("row")
    bucket = shiftright(row_hash, 64 - get_partition_bits(pieces.sparkSession))
    assigned = (
        add_running_total(rows, ["length"], [row_hash], bucket, lit(1))
        .join(broadcast(plan), "length")
        .withColumn("seat", col("before") - col("first_rank"))
        .filter("seat >= 0 AND seat < n_slots")
    )
    packed_row = (
        col("row")
        .withField("sequence_id", expr("first_sequence + seat div per_sequence"))
        .withField("offset", expr("first_offset + seat % per_sequence * length"))
    )
    return assigned.select(packed_row.alias("row")).select("row.*")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return the concatenated ``ids`` and the piece start ``offsets`` for each ``sequence_id``."""
    return packed_pieces.groupBy("sequence_id").agg(
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        sort_array(collect_list("offset")).alias("offsets"),
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRun]:
    """Run best-fit-decreasing bin packing over a ``{length: count}`` histogram.

    Identically filled sequences are tracked as one group. Each length creates at most three new
    groups, and every run except the last for a length at least halves a group's free space. The
    plan therefore has fewer than ``4 * capacity * log2(2 * capacity)`` runs.
    """
    groups: list[tuple[int, int, int]] = (
        []
    )  # (free space, first sequence, group size), ascending
    runs, n_sequences = [], 0
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while remaining := count - rank:
            best_fit = bisect_left(groups, (length,))
            if best_fit < len(groups):
                free_space, first_seq, group_size = groups.pop(best_fit)
            else:
                free_space = capacity
                first_seq = n_sequences
                group_size = -(-remaining // (capacity // length))
                n_sequences += group_size
            per_seq = min(free_space // length, remaining)
            n_filled = min(group_size, remaining // per_seq)
            runs.append(
                SlotRun(
                    length,
                    rank,
                    n_filled * per_seq,
                    first_seq,
                    per_seq,
                    capacity - free_space,
                )
            )
            insort(groups, (free_space - per_seq * length, first_seq, n_filled))
            if n_filled < group_size:
                insort(
                    groups, (free_space, first_seq + n_filled, group_size - n_filled)
                )
            rank += n_filled * per_seq
    return runs


def _tokenize_and_split_batch(
    tokenizer_file: str, by_word: bool, end_id: int, capacity: int, docs: pa.RecordBatch
) -> pa.RecordBatch:
    ids, bounds = _get_encoder(tokenizer_file, by_word)(docs["text"])
    ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
    doc_lengths = np.diff(bounds) + 1
    n_pieces = -(-doc_lengths // capacity)
    doc_indices = group_indices(n_pieces)
    piece_indices = positions_in_group(n_pieces)
    lengths = np.minimum(doc_lengths[doc_indices] - piece_indices * capacity, capacity)
    buffers = [
        None,
        pa.py_buffer((4 * group_offsets(lengths)).astype(np.int32)),
        pa.py_buffer(ids),
    ]
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
        }
    )


@cache
def _get_encoder(
    path: str, by_word: bool
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Return an encoder from texts to flattened token ids and text offsets, cached per worker."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)

    def encode(texts: list[str]) -> pa.ListArray:
        batches = (
            texts[i : i + WORDS_PER_CALL] for i in range(0, len(texts), WORDS_PER_CALL)
        )
        encoded = (
            tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        return pa.array(
            [encoding.ids for batch in encoded for encoding in batch],
            pa.list_(pa.uint32()),
        )

    def encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = encode(texts.to_pylist())
        return ids.values.to_numpy(), ids.offsets.to_numpy()

    word_cache = WordCache(encode)

    def encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split(texts)
        ids = word_cache(words.values)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[words.bounds]

    return encode_words if by_word else encode_texts
