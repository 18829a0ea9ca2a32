"""A skip-chain conditional random field (Sutton and McCallum, 2004) over a batch of texts.

Edges are grouped into families that share one potential. Marginals are computed by running belief
propagation to convergence, and are used to compute the training gradient.

Distant nodes, such as mentions of the same word, are connected through a hub. For each label, the
hub sends each member the difference between the highest member probability and its own. This takes
one step regardless of the number of members, and identical evidence is counted once. Label 0 means
no evidence and is not propagated, so members without evidence can never outweigh one that has some.
Arrays are indexed by label on the first axis.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

HUB_TOLERANCE = 0.01
"""Hub messages have converged when none increases by more than this."""


@dataclass(frozen=True)
class Graph:
    """A graph over any number of documents, with no edges between documents."""

    features: np.ndarray
    """The index of the active feature for each template and node."""
    families: list[tuple[np.ndarray, np.ndarray]]
    """Earlier and later edge endpoints per family. Nodes are unique within each endpoint array."""
    hubs: Sequence[tuple[np.ndarray, np.ndarray]] = ()
    """For each hub family, the concatenated members of its hubs and the size of each hub."""


@dataclass(frozen=True)
class Field:
    """CRF parameters: ``weights`` by label and feature, ``potentials`` by family and label pair.

    Edge families come first, followed by hub families.
    """

    weights: np.ndarray
    potentials: np.ndarray

    def marginals(self, graph: Graph) -> tuple[np.ndarray, np.ndarray]:
        """Return the node marginals and the expected label pair counts per edge family."""
        return _infer_marginals(self, graph)[:2]

    def label(self, graph: Graph) -> np.ndarray:
        """Predict the most probable label for each node."""
        return self.marginals(graph)[0].argmax(axis=0)


def fit(
    graph: Graph,
    labels: np.ndarray,
    n_labels: int,
    n_features: int,
    steps: int = 120,
    penalty: float = 0.25,
) -> Field:
    """Fit a CRF to ``labels`` by maximum likelihood, using Adam with an L2 ``penalty``."""
    model = Field(
        np.zeros((n_labels, n_features), np.float32),
        np.zeros(
            (len(graph.families) + len(graph.hubs), n_labels, n_labels), np.float32
        ),
    )
    one_hot = np.eye(n_labels, dtype=np.float32)[:, labels]
    observed_pairs = np.array(
        [one_hot[:, a] @ one_hot[:, b].T for a, b in graph.families]
    )
    parameters = (model.weights, model.potentials)
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
    features = graph.features.ravel()
    n_templates = len(graph.features)

    for step in range(1, steps + 1):
        marginals, expected_pairs, hub_messages = _infer_marginals(model, graph)
        residuals = marginals - one_hot
        feature_grads = [
            np.bincount(features, np.tile(row, n_templates), n_features)
            for row in residuals
        ]
        hub_grads = [
            messages @ residuals[:, members].T
            for messages, (members, _) in zip(hub_messages, graph.hubs)
        ]
        loss_grads = (
            np.array(feature_grads),
            np.array([*(expected_pairs - observed_pairs), *hub_grads]),
        )
        learning_rate = (
            0.3 * (1 - step / (steps + 1)) * np.sqrt(1 - 0.9**step) / (1 - 0.8**step)
        )
        for param, loss_grad, (first_moment, second_moment) in zip(
            parameters, loss_grads, moments
        ):
            gradient = loss_grad + penalty * param
            first_moment += 0.2 * (gradient - first_moment)
            second_moment += 0.1 * (gradient**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-3)
    return model


class _BeliefPropagation:
    """Belief propagation state: edge messages and node ``beliefs``, both in log space."""

    def __init__(self, model: Field, graph: Graph):
        self.beliefs = sum(
            model.weights.take(template, axis=1) for template in graph.features
        )
        # Each family has a forward and a backward arc, stored as (senders, receivers, factor).
        self._arcs = [
            arc
            for (earlier, later), factor in zip(
                graph.families, np.exp(model.potentials)
            )
            for arc in ((earlier, later, factor.T), (later, earlier, factor))
        ]
        self._messages = [
            np.zeros_like(self.beliefs.take(arc[0], axis=1)) for arc in self._arcs
        ]

    def settle(self, changed: np.ndarray) -> None:
        """Propagate messages from nodes whose beliefs have ``changed`` until convergence."""
        tolerance = 1000 * np.finfo(self.beliefs.dtype).eps
        # An acyclic graph converges in at most as many iterations as it has nodes.
        for _ in range(len(changed) + 1000):
            active, changed = changed, np.zeros_like(changed)
            for arc, (senders, receivers, factor) in enumerate(self._arcs):
                edges = np.flatnonzero(active[senders])
                message = np.log(factor @ self._outgoing(arc, edges))
                delta = message - self._messages[arc].take(edges, axis=1)
                self._messages[arc][:, edges] = message
                self.add(receivers[edges], delta)
                changed[receivers[edges]] |= np.abs(delta).max(axis=0) > tolerance
            if not changed.any():
                return
        raise ArithmeticError("the messages around a loop of edges do not settle")

    def add(self, nodes: np.ndarray, scores: np.ndarray) -> None:
        """Add ``scores`` to the beliefs of ``nodes``, which must be distinct."""
        for belief, score in zip(self.beliefs, scores):
            belief[nodes] += score

    def pairs(self) -> np.ndarray:
        """Return the expected label pair counts per edge family."""
        pair_counts = []
        for backward_arc in range(1, len(self._arcs), 2):
            senders, _, factor = self._arcs[backward_arc]
            edges = np.arange(len(senders))
            earlier = self._outgoing(backward_arc - 1, edges)
            later = self._outgoing(backward_arc, edges)
            normalizers = (earlier * (factor @ later)).sum(axis=0)
            pair_counts.append(factor * ((earlier / normalizers) @ later.T))
        return np.array(pair_counts)

    def _outgoing(self, arc: int, edges: np.ndarray) -> np.ndarray:
        """Return normalized sender beliefs on ``edges``, excluding messages from the receivers."""
        beliefs = self.beliefs.take(self._arcs[arc][0][edges], axis=1)
        return _softmax(beliefs - self._messages[arc ^ 1].take(edges, axis=1))


def _infer_marginals(
    model: Field, graph: Graph
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return node marginals, expected label pair counts, and each hub family's messages.

    Edge and hub updates alternate until the hub messages stop changing. Hub messages are bounded
    by 1 and never decrease, which guarantees termination.
    """
    propagation = _BeliefPropagation(model, graph)
    hub_scores = np.zeros_like(propagation.beliefs)
    changed = np.ones(graph.features.shape[1], bool)
    hub_messages = [hub_scores.take(members, axis=1) for members, _ in graph.hubs]
    potentials = model.potentials[len(graph.families) :]
    while changed.any():
        propagation.settle(changed)
        probs_without_hubs = _softmax(propagation.beliefs - hub_scores)
        changed = np.zeros_like(changed)
        for (members, sizes), messages, potential in zip(
            graph.hubs, hub_messages, potentials
        ):
            member_probs = probs_without_hubs.take(members, axis=1)
            max_probs = np.maximum.reduceat(
                member_probs, np.cumsum(sizes) - sizes, axis=1
            )
            delta = max_probs.repeat(sizes, axis=1) - member_probs - messages
            delta *= delta > HUB_TOLERANCE
            delta[0] = 0
            messages += delta
            updated = np.flatnonzero(delta.any(axis=0))
            scores = potential.T @ delta[:, updated]
            propagation.add(members[updated], scores)
            hub_scores[:, members[updated]] += scores
            changed[members[updated]] = True
    return _softmax(propagation.beliefs), propagation.pairs(), hub_messages


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)
