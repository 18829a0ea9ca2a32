"""An interpolated modified Kneser-Ney language model whose counts are sharded across Spark.

Smoothing follows Chen and Goodman (1998). N-grams are sharded by their second-to-last token. To limit
skew, frequent tokens are salted with the preceding token and span several shards, each of which gets
the aggregated bigram counts for that token. All counts needed to score an n-gram are then local to one
shard; only the discounts and the unigram distribution are global, and both are bounded by the
vocabulary size. Scoring shuffles each n-gram to its shard once, in compressed columns, and aggregates
the scores per document.

Tokens are words, ASCII punctuation marks and newlines. Out-of-vocabulary tokens are mapped to their
word shape (case and length). The ``k``-th consecutive repeat of a token is encoded as a special token,
since an n-gram cannot otherwise distinguish a doubled word from an arbitrarily long run.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    exp,
    explode,
    expr,
    inline,
    lit,
    octet_length,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from seasonlake.llm import tokens
from seasonlake.llm.frames import add_key_counts
from seasonlake.llm.workers import map_texts
from seasonlake.session import truncate_lineage

ID_BITS = 16
VOCABULARY_SIZE = 16_000
MAX_REPEATS = 15
COST_UNIT = 2.0**-20
"""Fixed-point unit for surprisal, which makes totals independent of summation order."""

MIN_SHARDS = 16
TOKENS_PER_SHARD = 1 << 20
"""Target number of training tokens per shard, used to derive the default shard count."""

LANE_BYTES_PER_SHARD = 32 << 20

_MAX_ID = (1 << ID_BITS) - 1
_HASH_MULTIPLIER = np.uint16(40_503)
_START_ID = 0
_FIRST_SHAPE_ID = MAX_REPEATS + 1
_FIRST_WORD_ID = _FIRST_SHAPE_ID + tokens.N_SHAPES

# Ids are grouped into bands indexed by one byte. The lowest ids are the frequent ones and get a band each.
_N_SINGLE_ID_BANDS = 192
_BAND_STARTS = np.append(
    range(_N_SINGLE_ID_BANDS), _N_SINGLE_ID_BANDS + 256 * np.arange(64)
).astype("<u2")
_BAND_OF_ID = (np.searchsorted(_BAND_STARTS, range(_MAX_ID + 1), "right") - 1).astype(
    np.uint8
)

_COUNTS_SCHEMA = "shard int, steps array<binary>, counts array<binary>"
_SHARED_BIGRAMS_SCHEMA = (
    "shared array<struct<first: int, last: int, bigram: long, n: long>>"
)
_SLICE_SCHEMA = "slice binary, doc_ids array<long>, sizes array<binary>"
_MESSAGE_SCHEMA = (
    f"shard int, lane int, {_SLICE_SCHEMA}, times array<binary>, grams array<binary>"
)

_Level = tuple[int, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class NgramLayout:
    """Defines how texts are encoded as n-grams and how n-grams are partitioned into shards."""

    vocabulary: pa.StringArray
    order: int
    n_shards: int = 1
    edges: np.ndarray | None = None
    """Cumulative token id frequencies. Each shard covers an equal part of the total range."""

    @property
    def n_ids(self) -> int:
        return _FIRST_WORD_ID + len(self.vocabulary)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the document boundary offsets."""
        tokenized = _tokenize(texts)
        encoded = tokenized.values.dictionary_encode()
        codes = encoded.indices.to_numpy()
        unique_tokens = encoded.dictionary
        vocab_idx = pc.index_in(unique_tokens, self.vocabulary).fill_null(-1).to_numpy()
        ids = np.where(
            vocab_idx < 0,
            _FIRST_SHAPE_ID + tokens.encode_word_shapes(unique_tokens),
            _FIRST_WORD_ID + vocab_idx,
        )
        ids = ids.astype("<u2")[codes]

        repeats = np.setdiff1d(
            np.flatnonzero(codes[1:] == codes[:-1]) + 1, tokenized.bounds
        )
        _, run_lengths = np.unique(
            repeats - np.arange(len(repeats)), return_counts=True
        )
        ids[repeats] = np.minimum(
            tokens.positions_in_group(run_lengths) + 1, MAX_REPEATS
        )
        return ids, tokenized.bounds

    def count_ids(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        """Count the occurrences of each token id in ``docs``."""
        counts = np.bincount(self.encode(docs["text"])[0])
        return pa.record_batch(
            [np.flatnonzero(counts), counts[counts > 0]], ["id", "n"]
        )

    def count_grams(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        """Build one message per shard with its distinct n-grams from ``docs`` and their counts."""
        messages = [
            (shard, *_pack_counts(*np.unique(ngrams, return_counts=True)))
            for shard, ngrams, _ in self._by_shard(docs["text"])
        ]
        return pa.RecordBatch.from_struct_array(pa.array(messages, _COUNTS_TYPE))

    def deal(self, n_lanes: Sequence[int], docs: pa.RecordBatch) -> pa.RecordBatch:
        """Build one scoring request per shard with its n-grams and the n-gram count per document.

        Only the first request carries the document ids. Results are regrouped by a hash of those ids.
        """
        slice_id = hashlib.blake2b(
            str(docs["doc_id"].to_pylist()).encode(), digest_size=16
        ).digest()
        requests = []
        train_counts = _pack_byte_planes(docs["times"].to_numpy())
        for shard, ngrams, doc_indices in self._by_shard(docs["text"]):
            lane = int(ngrams.sum()) % n_lanes[shard]
            sizes = np.bincount(doc_indices, minlength=len(docs))
            doc_ids = None if requests else docs["doc_id"]
            packed = _pack_ngrams(ngrams, self.order)
            requests.append(
                (
                    shard,
                    lane,
                    slice_id,
                    doc_ids,
                    _pack_byte_planes(sizes),
                    train_counts,
                    packed,
                )
            )
        return pa.RecordBatch.from_struct_array(pa.array(requests, _MESSAGE_TYPE))

    def reach(self, bigrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last shard that can hold an n-gram ending in each bigram."""
        ids = bigrams >> ID_BITS
        return self._shards(ids, 0), self._shards(ids, _MAX_ID)

    def _shards(self, ids: np.ndarray, salts: np.ndarray | int) -> np.ndarray:
        positions = self.edges[ids] + (np.diff(self.edges)[ids] * salts >> ID_BITS)
        return (positions * self.n_shards // self.edges[-1]).astype(np.uint16)

    def _by_shard(
        self, texts: pa.Array
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Partition the n-grams of ``texts``, yielding (shard, n-grams, doc indices) per non-empty shard."""
        ids, bounds = self.encode(texts)
        padded = np.insert(ids, np.repeat(bounds[:-1], self.order - 1), _START_ID)
        ends = np.flatnonzero(padded != _START_ID)
        columns = np.zeros((len(ends), 64 // ID_BITS), "<u2")
        for lag in range(self.order):
            columns[:, lag] = padded[ends - lag]
        ngrams = columns.view("<u8").ravel()
        doc_indices = tokens.group_indices(np.diff(bounds))
        shards = self._shards(columns[:, 1], columns[:, 2] * _HASH_MULTIPLIER)
        sort_order = np.argsort(shards, kind="stable")
        for shard, indices in enumerate(
            np.split(sort_order, np.cumsum(np.bincount(shards)))
        ):
            if len(indices):
                yield shard, ngrams[indices], doc_indices[indices]


_BYTE_PLANES_TYPE = pa.list_(pa.binary())
_COUNTS_TYPE = pa.struct(
    {"shard": pa.int32(), "steps": _BYTE_PLANES_TYPE, "counts": _BYTE_PLANES_TYPE}
)
_MESSAGE_TYPE = pa.struct(
    {
        "shard": pa.int32(),
        "lane": pa.int32(),
        "slice": pa.binary(),
        "doc_ids": pa.list_(pa.int64()),
        "sizes": _BYTE_PLANES_TYPE,
        "times": _BYTE_PLANES_TYPE,
        "grams": _BYTE_PLANES_TYPE,
    }
)


@dataclass(frozen=True)
class SmoothingParams:
    """Parameters shared by all shards: the unigram distribution and the discounts by order and count."""

    unigrams: np.ndarray
    discounts: dict[int, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model.

    ``counts`` is never collected to the driver. Each shard has one row for its local n-grams and one
    for its shared bigrams. ``loads`` is the number of training tokens assigned to each shard.
    ``digests`` holds a hash of each training row.
    """

    layout: NgramLayout
    counts: DataFrame
    smoothing: SmoothingParams
    loads: np.ndarray
    digests: DataFrame


class _OrderCounts:
    """A shard's n-gram counts for a single order, with totals per context."""

    def __init__(
        self, n: int, keys: np.ndarray, counts: np.ndarray, discounts: np.ndarray
    ):
        contexts, n_followers = np.unique(keys >> ID_BITS, return_counts=True)
        context_idx = tokens.group_indices(n_followers)
        self._n, self._discounts = n, discounts
        self._keys = pd.Index(keys)
        self._contexts = pd.Index(contexts)
        # Append a zero sentinel for missing keys, which are looked up at index -1.
        self.seen = np.append(counts, 0)
        self.totals = np.append(np.bincount(context_idx, counts), 0.0)
        self.saved = np.append(np.bincount(context_idx, self.discount(counts)), 0.0)

    def find(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of each n-gram's suffix of this order and of that suffix's context."""
        suffixes = _ngram_suffix(ngrams, self._n)
        return self._keys.get_indexer(suffixes), self._contexts.get_indexer(
            suffixes >> ID_BITS
        )

    def discount(self, counts: np.ndarray) -> np.ndarray:
        return self._discounts[np.minimum(counts, 3)]


class Shard:
    """Computes probabilities for the n-grams assigned to one shard."""

    def __init__(self, levels: Sequence[_Level], smoothing: SmoothingParams):
        self._unigrams = smoothing.unigrams
        self._orders = [
            _OrderCounts(n, keys, counts, smoothing.discounts[n])
            for n, keys, counts in levels
        ]

    def probabilities(
        self, ngrams: np.ndarray, doc_indices: np.ndarray, held_out: np.ndarray
    ) -> np.ndarray:
        """Return the conditional probability of each n-gram's last token given its context.

        ``doc_indices`` maps n-grams to documents, and ``held_out`` is each n-gram's contribution to
        the training counts. Each document is scored with all its own contributions subtracted.
        """
        probs = np.zeros(len(ngrams))
        backoff_weight = np.ones(len(ngrams))
        for order in self._orders:
            key_idx, context_idx = order.find(ngrams)
            counts = order.seen[key_idx]
            total = order.totals[context_idx]
            discount_mass = order.saved[context_idx]
            if held_out.any():
                ngram_groups = _factorize_pairs(doc_indices, key_idx)
                context_groups = _factorize_pairs(doc_indices, context_idx)
                is_first = np.diff(np.maximum.accumulate(ngram_groups), prepend=-1) > 0
                remaining = np.maximum(
                    counts - _group_sums(ngram_groups, held_out).astype(np.int64), 0
                )
                discount_delta = order.discount(counts) - order.discount(remaining)
                total -= _group_sums(context_groups, is_first * (counts - remaining))
                discount_mass -= _group_sums(context_groups, is_first * discount_delta)
                # Removing an n-gram unique to this document decrements the next lower order's continuation count.
                held_out = is_first & (counts > 0) & (remaining == 0)
                counts = remaining
            scale = backoff_weight / np.maximum(total, 1)
            probs += scale * (counts - order.discount(counts))
            backoff_weight = np.where(total > 0, scale * discount_mass, backoff_weight)
        return probs + backoff_weight * self._unigrams[_ngram_suffix(ngrams, 1)]


def train(
    docs: DataFrame,
    order: int = 3,
    vocabulary_size: int = VOCABULARY_SIZE,
    n_shards: int | None = None,
) -> LanguageModel:
    """Train a model on ``docs``. Each task holds one shard, so the default shard count scales with the corpus.

    The vocabulary consists of the most frequent tokens that occur at least twice. An empty corpus
    produces a uniform distribution.
    """
    if (
        not 2 <= order <= 64 // ID_BITS
        or max(_FIRST_WORD_ID + vocabulary_size, n_shards or 0) > _MAX_ID
    ):
        raise ValueError(
            "the order must be from 2 to 4, and ids and shards must fit in 16 bits"
        )
    top_tokens = (
        map_texts(docs, _count_tokens, "token string, n long")
        .groupBy("token")
        .agg(F.sum("n").alias("n"))
        .where("n > 1")
        .orderBy(desc("n"), "token")
        .limit(vocabulary_size)
    )
    layout = NgramLayout(
        pa.array([row.token for row in top_tokens.collect()], pa.string()), order
    )
    frequencies = _sum_by_index(
        map_texts(docs, layout.count_ids, "id long, n long"), layout.n_ids
    )
    default_n_shards = min(
        max(math.ceil(frequencies.sum() / TOKENS_PER_SHARD), MIN_SHARDS), _MAX_ID
    )
    layout = replace(
        layout,
        n_shards=n_shards or default_n_shards,
        edges=tokens.group_offsets(frequencies + 1),
    )

    def count_group(
        key: tuple[pa.Scalar], messages: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield _count_shard(layout, key[0], messages)

    shards = truncate_lineage(
        map_texts(docs, layout.count_grams, _COUNTS_SCHEMA)
        .groupBy("shard")
        .applyInArrow(
            count_group,
            f"{_COUNTS_SCHEMA}, {_SHARED_BIGRAMS_SCHEMA}, tally array<long>, load long",
        )
    )
    partial_counts = shards.select(inline("shared"))
    shared_counts = truncate_lineage(
        partial_counts.groupBy("first", "last", "bigram").agg(F.sum("n").alias("n"))
    )
    indices_expr = (
        f"array(bigram & {_MAX_ID}, IF(n <= 4, {layout.n_ids} + n - 1, NULL))"
    )
    shared_stats = shared_counts.selectExpr(
        f"explode({indices_expr})", "1L AS one"
    ).dropna()
    smoothing_stats = shards.select(posexplode("tally")).union(shared_stats)
    shared_by_shard = (
        shared_counts.withColumn("shard", explode(sequence("first", "last")))
        .groupBy("shard")
        .agg(collect_list(struct("bigram", "n")).alias("shared"))
    )
    return LanguageModel(
        layout,
        shards.select("shard", "steps", "counts").unionByName(
            shared_by_shard, allowMissingColumns=True
        ),
        _estimate_smoothing(
            _sum_by_index(smoothing_stats, layout.n_ids + 4 * (order - 1)), layout
        ),
        _sum_by_index(shards.select("shard", "load"), layout.n_shards),
        truncate_lineage(docs.select(_hash_document())),
    )


def compute_perplexities(
    docs: DataFrame,
    model: LanguageModel,
    lane_bytes: int | None = None,
    leave_out: bool = False,
) -> DataFrame:
    """Compute ``n_tokens`` and ``perplexity`` for each ``doc_id`` with non-blank text.

    Rows that share an id are scored as one document. The corpus is split into one lane (a
    sub-partition of each shard's work) per ``lane_bytes`` of text, and shard counts are replicated to
    every lane. The default lane size scales with the shard count, so a larger model is not also
    replicated more often. Skewed shards get more lanes, which bounds the work per task.

    A model severely underestimates perplexity on its training data. With ``leave_out``, a row seen
    in training (same id and text) is scored by each shard without the n-grams it contributed there.
    The row still contributes to shared state: the vocabulary, the discounts, the unigrams and other
    shards' counts for shared bigrams.
    """
    layout, smoothing = model.layout, model.smoothing
    n_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 1
    base_lanes = n_bytes / (lane_bytes or LANE_BYTES_PER_SHARD * layout.n_shards)
    n_lanes = [
        math.ceil(base_lanes * max(load, 1))
        for load in model.loads / (model.loads.mean() or 1)
    ]

    def score_group(requests: pa.Table, counts: pa.Table) -> pa.Table:
        return _score_shard(requests, Shard(_load_levels(layout, counts), smoothing))

    non_blank_docs = docs.where(col("text").rlike(r"\S")).select(
        "doc_id", "text", _hash_document()
    )
    if leave_out:
        non_blank_docs = add_key_counts(non_blank_docs, model.digests, "digest")
    else:
        non_blank_docs = non_blank_docs.withColumn("times", lit(0))
    score_requests = map_texts(
        non_blank_docs, partial(layout.deal, n_lanes), _MESSAGE_SCHEMA, "times"
    )
    lanes_expr = (
        f"explode(sequence(0, array({', '.join(map(str, n_lanes))})[shard] - 1))"
    )
    replicated_counts = model.counts.withColumn("lane", expr(lanes_expr))
    scores = (
        score_requests.groupBy("shard", "lane")
        .cogroup(replicated_counts.groupBy("shard", "lane"))
        .applyInArrow(score_group, f"{_SLICE_SCHEMA}, costs array<binary>")
        .groupBy("slice")
        .applyInArrow(_sum_shard_scores, "doc_id long, n_tokens long, cost long")
    )
    return scores.groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        exp(F.sum("cost") * COST_UNIT / F.sum("n_tokens")).alias("perplexity"),
    )


def _hash_document() -> Column:
    return xxhash64(col("doc_id").cast("bigint"), "text").alias("digest")


def _factorize_pairs(doc_indices: np.ndarray, key_indices: np.ndarray) -> np.ndarray:
    """Assign a group id to each distinct (document, key) pair, in order of first appearance."""
    return pd.factorize((doc_indices.astype(np.int64) << 32) + key_indices)[0]


def _group_sums(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the group total for each element of ``values``."""
    return np.bincount(groups, values)[groups]


def _tokenize(texts: pa.Array) -> tokens.Tokens:
    return tokens.split(texts, alone=tokens.PUNCTUATION + b"\n")


def _count_tokens(docs: pa.RecordBatch) -> pa.RecordBatch:
    return pa.record_batch(
        _tokenize(docs["text"]).values.value_counts().flatten(), ["token", "n"]
    )


def _sum_by_index(df: DataFrame, size: int) -> np.ndarray:
    """Sum (index, value) rows by index and collect them into a dense array of length ``size``."""
    totals = np.zeros(size, np.int64)
    for index, total in (
        df.toDF("place", "amount").groupBy("place").sum("amount").collect()
    ):
        totals[index] = total
    return totals


def _count_shard(
    layout: NgramLayout, shard: pa.Scalar, messages: Iterable[pa.RecordBatch]
) -> pa.RecordBatch:
    """Aggregate a shard's sorted n-grams, their counts and its partial smoothing statistics.

    The statistics (``tally``) exclude ``shared`` bigrams, whose counts also depend on other shards.
    """
    ngrams, counts = _sum_counts(messages)
    *higher_orders, (_, bigrams, bigram_counts), _ = _count_levels(
        ngrams, counts, layout.order
    )
    first_shard, last_shard = (
        shards.astype(np.int32) for shards in layout.reach(bigrams)
    )
    is_local, bigrams = first_shard == last_shard, bigrams.astype(np.int64)
    bigram_batch = pa.record_batch(
        [first_shard, last_shard, bigrams, bigram_counts],
        ["first", "last", "bigram", "n"],
    )
    stats = [
        np.bincount(bigrams[is_local] & _MAX_ID, minlength=layout.n_ids),
        _counts_of_counts(bigram_counts[is_local]),
    ]
    stats += [
        _counts_of_counts(level_counts)
        for _, _, level_counts in reversed(higher_orders)
    ]
    packed_deltas, packed_counts = _pack_counts(ngrams, counts)
    return pa.record_batch(
        {
            "shard": pa.array([shard], pa.int32()),
            "steps": [packed_deltas],
            "counts": [packed_counts],
            "shared": pa.ListArray.from_arrays(
                [0, np.sum(~is_local)], bigram_batch.filter(~is_local).to_struct_array()
            ),
            "tally": [np.concatenate(stats)],
            "load": [counts.sum()],
        }
    )


def _sum_counts(
    messages: Iterable[pa.RecordBatch | pa.Table],
) -> tuple[np.ndarray, np.ndarray]:
    """Incrementally merge ``messages`` into sorted n-grams and their total counts."""
    parts = [(np.empty(0, np.uint64), np.empty(0, np.int64))]
    n_pending = 0
    for batch in messages:
        for deltas, counts in zip(
            batch["steps"].drop_null(), batch["counts"].drop_null()
        ):
            if n_pending > max(len(parts[0][0]), TOKENS_PER_SHARD):
                parts, n_pending = [_merge_counts(parts)], 0
            parts.append(
                (
                    np.cumsum(_unpack_byte_planes(deltas)),
                    _unpack_byte_planes(counts).view(np.int64),
                )
            )
            n_pending += len(parts[-1][0])
    return _merge_counts(parts)


def _merge_counts(
    parts: Sequence[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*parts))
    unique_keys, sizes = np.unique(keys, return_counts=True)
    return unique_keys, tokens.segment_sums(
        counts[np.argsort(keys, kind="stable")], tokens.group_offsets(sizes)
    )


def _load_levels(layout: NgramLayout, counts: pa.Table) -> list[_Level]:
    """Load a shard's counts for each order down to bigrams, using global totals for shared bigrams."""
    *higher_orders, (_, bigrams, bigram_counts), _ = _count_levels(
        *_sum_counts([counts]), layout.order
    )
    is_local = np.equal(*layout.reach(bigrams))
    shared_bigrams, shared_counts = (
        column.to_numpy() for column in pc.list_flatten(counts["shared"]).flatten()
    )
    return [
        *higher_orders,
        (
            2,
            *_merge_counts(
                [
                    (bigrams[is_local], bigram_counts[is_local]),
                    (shared_bigrams.astype(np.uint64), shared_counts),
                ]
            ),
        ),
    ]


def _score_shard(requests: pa.Table, shard: Shard) -> pa.Table:
    costs = []
    for packed, *doc_fields in zip(
        requests["grams"], requests["sizes"], requests["times"]
    ):
        ngrams, (sizes, train_counts) = _unpack_ngrams(packed), map(
            _unpack_byte_planes, doc_fields
        )
        doc_indices = tokens.group_indices(sizes.view(np.int64))
        surprisal = np.rint(
            np.log(shard.probabilities(ngrams, doc_indices, train_counts[doc_indices]))
            / -COST_UNIT
        )
        bounds = tokens.group_offsets(sizes[sizes > 0])
        costs.append(
            _pack_byte_planes(tokens.segment_sums(surprisal.astype(np.int64), bounds))
        )
    slices = requests.select(["slice", "doc_ids", "sizes"])
    return slices.append_column(
        "costs", pa.array(costs, _BYTE_PLANES_TYPE)
    ).combine_chunks()


def _sum_shard_scores(answers: pa.Table) -> pa.Table:
    """Sum token counts and costs across shards for each document in a slice."""
    doc_ids = answers["doc_ids"].drop_null()[0].values
    n_tokens, costs = np.zeros((2, len(doc_ids)), np.int64)
    for sizes, planes in zip(
        map(_unpack_byte_planes, answers["sizes"]), answers["costs"]
    ):
        n_tokens += sizes.view(np.int64)
        costs[sizes > 0] += _unpack_byte_planes(planes).view(np.int64)
    return pa.table({"doc_id": doc_ids, "n_tokens": n_tokens, "cost": costs})


def _count_levels(
    ngrams: np.ndarray, counts: np.ndarray, order: int
) -> Iterator[_Level]:
    """Yield raw counts for the highest order, then continuation counts for each lower order."""
    yield order, ngrams, counts
    for n in range(order - 1, 0, -1):
        ngrams, counts = np.unique(_ngram_suffix(ngrams, n), return_counts=True)
        yield n, ngrams, counts


def _estimate_smoothing(stats: np.ndarray, layout: NgramLayout) -> SmoothingParams:
    unigram_counts = stats[: layout.n_ids]
    counts_of_counts = stats[layout.n_ids :].reshape(-1, 4)
    discount = _discounts(_counts_of_counts(unigram_counts))[
        np.minimum(unigram_counts, 3)
    ]
    weights = (
        unigram_counts - discount + discount.mean()
        if unigram_counts.any()
        else np.ones(len(unigram_counts))
    )
    return SmoothingParams(
        weights / weights.sum(),
        dict(enumerate(map(_discounts, counts_of_counts), start=2)),
    )


def _counts_of_counts(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5]


def _discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+, using fixed values if the data is too sparse."""
    counts = np.arange(1, 4)
    if counts_of_counts.all():
        scale = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
        estimate = (
            counts - (counts + 1) * scale * counts_of_counts[1:] / counts_of_counts[:-1]
        )
        if (estimate > 0).all():
            return np.append(0.0, estimate)
    return np.append(0.0, counts / 2)


def _ngram_suffix(ngrams: np.ndarray, n: int) -> np.ndarray:
    """Return the last ``n`` tokens of each n-gram. The final token is stored in the lowest bits."""
    return ngrams & np.uint64((1 << n * ID_BITS) - 1)


def _pack_counts(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[list[bytes], list[bytes]]:
    """Delta-encode sorted n-grams, then compress the deltas and the counts."""
    return _pack_byte_planes(np.diff(ngrams, prepend=np.uint64(0))), _pack_byte_planes(
        counts
    )


def _pack_ngrams(ngrams: np.ndarray, order: int) -> list[bytes]:
    """Compress each token position as three byte planes: the id's band and its two-byte offset in it.

    Most tokens are identified by their band alone, so this compresses better than the raw id bytes.
    """
    planes = []
    for ids in ngrams.view("<u2").reshape(len(ngrams), -1).T[:order]:
        bands = _BAND_OF_ID[ids]
        offsets = (ids - _BAND_STARTS[bands])[bands >= _N_SINGLE_ID_BANDS]
        planes += [bands, *offsets.view(np.uint8).reshape(-1, 2).T]
    compress = zstandard.ZstdCompressor(1).compress
    return [compress(plane.tobytes()) for plane in planes]


def _unpack_ngrams(packed: pa.ListScalar) -> np.ndarray:
    planes = [
        np.frombuffer(zstandard.decompress(plane), np.uint8) for plane in packed.as_py()
    ]
    columns = np.zeros((len(planes[0]), 64 // ID_BITS), "<u2")
    for lag, (bands, low, high) in enumerate(
        zip(planes[::3], planes[1::3], planes[2::3])
    ):
        ids = _BAND_STARTS[bands]
        ids[bands >= _N_SINGLE_ID_BANDS] += high.astype("<u2") << 8 | low
        columns[:, lag] = ids
    return columns.view("<u8").ravel()


def _pack_byte_planes(values: np.ndarray) -> list[bytes]:
    """Compress ``values`` into as many byte planes as they need, least significant byte first."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    width = math.ceil(int(values.max(initial=1)).bit_length() / 8)
    compress = zstandard.ZstdCompressor(1).compress
    return [compress(plane.tobytes()) for plane in planes[:width]]


def _unpack_byte_planes(planes: pa.ListScalar) -> np.ndarray:
    columns = [
        np.frombuffer(zstandard.decompress(plane), np.uint8) for plane in planes.as_py()
    ]
    values = np.zeros((len(columns[0]), 8), np.uint8)
    for byte_idx, column in enumerate(columns):
        values[:, byte_idx] = column
    return values.view("<u8").ravel()
