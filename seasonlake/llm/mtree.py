"""An M-tree (Ciaccia, Patella and Zezula, 1997) holding one task's partition of the vector index.

Vectors are augmented with an extra coordinate that equalizes their norms, which reduces maximum inner
product search to nearest-neighbour search. Each page entry stores its distance to the page's routing
vector and the covering radius of its subtree. Given the query's already computed distance to the
routing vector, the triangle inequality prunes entries before they are scored.
"""

from collections import deque
from dataclasses import dataclass

import numpy as np

NO_CHILD = -1
_EPSILON = 1e-6
"""Relative tolerance added to bounds so that rounding errors cannot prune a result or a tie."""


@dataclass(frozen=True)
class Page:
    """The entries of a tree node. An entry without a child is a stored vector; page 0 is the root."""

    ids: np.ndarray
    vectors: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray
    children: np.ndarray


@dataclass(frozen=True)
class Matches:
    """Top-k ``ids`` and ``scores`` per query; ``found`` is false for positions left without a match."""

    ids: np.ndarray
    scores: np.ndarray
    found: np.ndarray
    n_computed: int


def bulk_load(ids: np.ndarray, vectors: np.ndarray, capacity: int) -> list[Page]:
    """Build a tree top-down by sampling routing vectors and assigning each vector to the nearest one."""
    squared_norms = _squared_norms(vectors)
    points = np.column_stack([vectors, np.sqrt(squared_norms.max() - squared_norms)])
    rng, pages = np.random.default_rng(0), []
    queue = deque([(np.arange(len(ids)), None)])
    while queue:
        members, parent = queue.popleft()
        entries, radii, children = (
            members,
            np.zeros(len(members)),
            np.full(len(members), NO_CHILD),
        )
        if len(members) > capacity:
            clusters = [
                members[cluster] for cluster in _cluster(points[members], capacity, rng)
            ]
            entries = np.array(
                [c[np.argmax(points[c] @ points[c].mean(axis=0))] for c in clusters]
            )
            radii = np.array(
                [
                    _distances(points[c], points[e]).max()
                    for c, e in zip(clusters, entries)
                ]
            )
            children = len(pages) + 1 + len(queue) + np.arange(len(clusters))
            queue.extend(zip(clusters, entries))
        parent_distances = _distances(
            points[entries], points[entries if parent is None else parent]
        )
        pages.append(
            Page(ids[entries], vectors[entries], parent_distances, radii, children)
        )
    return pages


def search(
    pages: list[Page], queries: np.ndarray, query_ids: np.ndarray | None, k: int
) -> Matches:
    """Return each query's top ``k`` matches by inner product, excluding its own id. Ties go to the smaller id.

    Each query has a priority queue of pages, ordered by their distance lower bound. Queries advance
    in lockstep, so a page is scored for all queries that visit it in one matrix product. Each query
    starts with its most promising page and doubles the number of pages on every iteration.
    """
    state = _SearchState(pages, queries, query_ids, k)
    batch_size = 1
    while (visit_mask := state.take_best(batch_size)).any():
        for page_idx in np.flatnonzero(visit_mask.any(axis=0)):
            state.visit(page_idx, np.flatnonzero(visit_mask[:, page_idx]))
        batch_size = min(2 * batch_size, len(pages))
    return Matches(
        state.ids, state.scores, state.scores != state.nothing, state.n_computed
    )


class _SearchState:
    def __init__(
        self,
        pages: list[Page],
        queries: np.ndarray,
        query_ids: np.ndarray | None,
        k: int,
    ):
        self.pages = pages
        self.own_ids = query_ids
        self.n_computed = 0
        max_squared_norm = max(_squared_norms(page.vectors).max() for page in pages)
        self.squares = _squared_norms(queries) + max_squared_norm

        is_integer = np.issubdtype(
            np.result_type(queries, pages[0].vectors), np.integer
        )
        if is_integer and self.squares.max() >= 2.0**63:
            raise OverflowError(
                "the inner products of these vectors may not fit in 64 bits"
            )
        # Floating-point multiplication is much faster, and is exact for integers up to 2 ** 53.
        needs_int64 = is_integer and self.squares.max() >= 2.0**53
        self.queries = queries.astype(np.int64 if needs_int64 else np.float64)
        self.nothing = np.iinfo(np.int64).min + 1 if is_integer else -np.inf
        self.scores = np.full((len(queries), k), self.nothing)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.reach = np.full(len(queries), np.inf)

        self.queued = np.full((len(queries), len(pages)), np.inf)
        self.to_router = np.zeros_like(self.queued)
        self.queued[:, 0] = 0.0

    def take_best(self, n_pages: int) -> np.ndarray:
        """Dequeue each query's best pages that could still improve its result, and return them as a mask."""
        cutoff = np.partition(self.queued, n_pages - 1, axis=1)[:, n_pages - 1, None]
        is_selected = (self.queued <= cutoff) & (self.queued < self.reach[:, None])
        self.queued[is_selected] = np.inf
        return is_selected

    def visit(self, page_idx: int, query_indices: np.ndarray) -> None:
        """Score the entries of a page that cannot be pruned using its stored distances."""
        page = self.pages[page_idx]
        lower_bounds = (
            np.abs(
                self.to_router[query_indices, page_idx, None] - page.parent_distances
            )
            - page.radii
        )
        is_candidate = lower_bounds < self.reach[query_indices, None]
        query_indices = query_indices[is_candidate.any(axis=1)]
        entries = np.flatnonzero(is_candidate.any(axis=0))
        scores = (self.queries[query_indices] @ page.vectors[entries].T).astype(
            self.scores.dtype
        )
        self.n_computed += scores.size
        if page.children[0] == NO_CHILD:
            self._offer(query_indices, page.ids[entries], scores)
        else:
            cells = np.ix_(query_indices, page.children[entries])
            self.to_router[cells] = self._distances(query_indices, scores)
            self.queued[cells] = self.to_router[cells] - page.radii[entries]

    def _offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        if self.own_ids is not None:
            scores[self.own_ids[query_indices, None] == ids] = self.nothing
        can_improve = (scores >= self.scores[query_indices, -1:]).any(axis=1)
        query_indices = query_indices[can_improve]
        scores = scores[can_improve]
        ids = np.hstack([self.ids[query_indices], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[query_indices], scores])
        top_k = np.lexsort((ids, -scores))[:, : self.ids.shape[1]]
        self.ids[query_indices] = np.take_along_axis(ids, top_k, axis=1)
        self.scores[query_indices] = np.take_along_axis(scores, top_k, axis=1)

        filled_indices = query_indices[self.scores[query_indices, -1] != self.nothing]
        tolerance = (
            _EPSILON * np.sqrt(self.squares[filled_indices]) + np.finfo(float).tiny
        )
        self.reach[filled_indices] = (
            self._distances(filled_indices, self.scores[filled_indices, -1:])[:, 0]
            + tolerance
        )

    def _distances(self, query_indices: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(
            np.maximum(self.squares[query_indices, None] - 2.0 * scores, 0.0)
        )


def _cluster(
    points: np.ndarray, capacity: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Split ``points`` into at most ``capacity`` clusters, using an even split if duplicates cause heavy skew."""
    n_clusters = min(capacity, -(-2 * len(points) // capacity))
    labels = np.argmax(points @ rng.choice(points, n_clusters, replace=False).T, axis=1)
    order = np.argsort(labels, kind="stable")
    sizes = np.bincount(labels)
    if sizes.max() > 0.9 * len(points):
        return np.array_split(order, n_clusters)
    return np.split(order, np.cumsum(sizes[sizes > 0])[:-1])


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=np.float64).sum(axis=1)


def _distances(points: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points - other, axis=1)
