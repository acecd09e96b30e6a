"""A skip-chain conditional random field (Sutton and McCallum, 2004).

Adjacent tokens are connected as in a linear-chain CRF. Skip edges connect mentions of the same word
at any distance, so a label inferred in one context propagates to the others. Each mention connects
to the next, which keeps the edge count linear in the text length. A word gets skip edges only if
the linear chain tags one of its mentions as an entity, so repetition alone never creates an entity.

Label 0 is "no entity". All potentials are in log space relative to it, so a confident non-entity
token sends zero messages, and loopy belief propagation only has to visit tokens with updates to send.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np

# Edge directions from a token. Flipping the lowest bit gives the opposite direction.
_PREVIOUS, _NEXT, _EARLIER_MENTION, _LATER_MENTION = range(4)
_TOLERANCE = 1e-3
# A span is tagged as an entity only if at least one of its tokens reaches this entity probability.
_CONFIDENCE = 0.85
# Loopy belief propagation may not converge, so each token stops sending after this many iterations.
_MAX_ITERATIONS = 30


class Tokens(NamedTuple):
    """A batch of tokens from several texts. ``features`` holds feature indices, one row per template;
    ``row`` is the source text's index; ``word`` is an id shared by similar tokens in a document, or -1.
    """

    features: np.ndarray
    row: np.ndarray
    word: np.ndarray


def _softmax(scores: np.ndarray) -> np.ndarray:
    weights = np.exp(scores - scores.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


class _BeliefGraph:
    """Belief propagation state: each token's belief, and its neighbor and incoming message per direction."""

    def __init__(self, field: "SkipChainField", tokens: Tokens):
        num_tokens = len(tokens.row)
        self._tokens = tokens
        self._potentials = np.exp([field.chain.T, field.chain, field.skip, field.skip])
        self.beliefs = np.zeros((num_tokens, field.emission.shape[1]), np.float32)
        for feature_ids in tokens.features:
            self.beliefs += field.emission.take(feature_ids, axis=0)
        self._messages = np.zeros((4, *self.beliefs.shape), np.float32)
        self._neighbours = np.full((4, num_tokens), -1, np.int32)
        edge_starts = np.flatnonzero(tokens.row[1:] == tokens.row[:-1])
        (
            self._neighbours[_NEXT, edge_starts],
            self._neighbours[_PREVIOUS, edge_starts + 1],
        ) = (edge_starts + 1, edge_starts)
        max_influence = np.abs(self._potentials[:2] - 1).max(axis=(0, 2))
        self._propagate(
            np.flatnonzero(
                np.exp(np.minimum(self.beliefs, 0)) @ max_influence > _TOLERANCE
            )
        )

    def labels(self) -> np.ndarray:
        labels = self.beliefs.argmax(axis=1)
        tagged = np.flatnonzero(labels)
        span_ids = tagged - np.arange(len(tagged)) + self._tokens.row[tagged]
        is_confident = _softmax(self.beliefs[tagged])[:, 0] <= 1 - _CONFIDENCE
        labels[tagged[~np.isin(span_ids, span_ids[is_confident])]] = 0
        return labels

    def link_mentions(self) -> None:
        """Add skip edges for words tagged as entities, then rerun belief propagation."""
        word_ids = self._tokens.word
        mentions = np.flatnonzero(word_ids >= 0)
        mentions = mentions[np.isin(word_ids[mentions], word_ids[self.labels() > 0])]
        mentions = mentions[np.argsort(word_ids[mentions], kind="stable")]
        keys = word_ids[mentions]
        earlier = mentions[:-1][keys[1:] == keys[:-1]]
        later = mentions[1:][keys[1:] == keys[:-1]]
        (
            self._neighbours[_LATER_MENTION, earlier],
            self._neighbours[_EARLIER_MENTION, later],
        ) = (later, earlier)
        self._propagate(np.union1d(earlier, later))

    def _without(self, direction: int, nodes: np.ndarray) -> np.ndarray:
        return _softmax(self.beliefs[nodes] - self._messages[direction, nodes])

    def _propagate(self, senders: np.ndarray) -> None:
        iterations = np.zeros(len(self.beliefs), np.int8)
        while len(senders):
            iterations[senders] += 1
            updated = []
            for direction, potential in enumerate(self._potentials):
                if len(linked := senders[self._neighbours[direction, senders] >= 0]):
                    receivers = self._neighbours[direction, linked]
                    delta = (
                        np.log(self._without(direction, linked) @ potential)
                        - self._messages[direction ^ 1, receivers]
                    )
                    self._messages[direction ^ 1, receivers] += delta
                    self.beliefs[receivers] += delta
                    updated.append(receivers[np.abs(delta).max(axis=1) > _TOLERANCE])
            senders = np.unique(np.concatenate([senders[:0], *updated]))
            senders = senders[iterations[senders] < _MAX_ITERATIONS]

    def edge_gradient(self, direction: int, labels: np.ndarray) -> np.ndarray:
        """Return observed minus expected label-pair counts over the edges in the given direction."""
        src = np.flatnonzero(self._neighbours[direction] >= 0)
        dst = self._neighbours[direction, src]
        potential = self._potentials[direction]
        src_probs = self._without(direction, src)
        dst_probs = self._without(direction ^ 1, dst)
        gradient = -potential * (
            (
                src_probs
                / (src_probs @ potential * dst_probs).sum(axis=1, keepdims=True)
            ).T
            @ dst_probs
        )
        np.add.at(gradient, (labels[src], labels[dst]), 1)
        gradient[0] = gradient[:, 0] = 0
        return gradient


@dataclass(frozen=True)
class SkipChainField:
    """A CRF with emission weights per feature and label, and label-pair weights for chain and skip edges."""

    emission: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def chain_labels(self, tokens: Tokens) -> np.ndarray:
        """Predict labels without skip edges, using only local context."""
        return _BeliefGraph(self, tokens).labels()

    def labels(self, tokens: Tokens) -> np.ndarray:
        """Predict each token's most probable label, or 0 for low-confidence entities."""
        graph = _BeliefGraph(self, tokens)
        graph.link_mentions()
        return graph.labels()

    def _gradients(self, tokens: Tokens, labels: np.ndarray) -> tuple[np.ndarray, ...]:
        """Sum the log-likelihood gradients with and without skip edges, since the linear chain
        alone must detect the mentions that trigger skip edges."""
        graph = _BeliefGraph(self, tokens)
        targets = np.eye(len(self.chain), dtype=np.float32)[labels]
        errors = targets - _softmax(graph.beliefs)
        chain_grad = graph.edge_gradient(_NEXT, labels)
        graph.link_mentions()
        errors += targets - _softmax(graph.beliefs)
        error_indices = np.flatnonzero(
            np.abs(errors[:, 1:]).sum(axis=1) > _TOLERANCE / 10
        )
        emission_grad = np.zeros_like(self.emission)
        for label in range(1, len(self.chain)):
            feature_errors = np.tile(errors[error_indices, label], len(tokens.features))
            emission_grad[:, label] = np.bincount(
                tokens.features[:, error_indices].ravel(),
                feature_errors,
                len(emission_grad),
            )
        skip_grad = graph.edge_gradient(_LATER_MENTION, labels)
        return (
            emission_grad,
            chain_grad + graph.edge_gradient(_NEXT, labels),
            skip_grad + skip_grad.T,
        )

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[Tokens, np.ndarray]],
        num_features: int,
        num_labels: int,
        epochs: int = 8,
        learning_rate: float = 1.5,
        l1_penalty: float = 0.02,
    ) -> "SkipChainField":
        """Fit the model by maximum likelihood using AdaGrad. An L1 penalty zeroes the weights of
        features that co-occur with an entity by chance. Weights are averaged over the last epoch.
        """
        field = cls(
            *(
                np.zeros((num_rows, num_labels), np.float32)
                for num_rows in (num_features, num_labels, num_labels)
            )
        )
        weights = field.emission, field.chain, field.skip
        grad_sq_sums = [np.ones_like(param) for param in weights]
        means = [np.zeros_like(param) for param in weights]
        for epoch, batch in product(range(1, epochs + 1), batches):
            for param, grad_sq_sum, mean, gradient in zip(
                weights, grad_sq_sums, means, field._gradients(*batch)
            ):
                grad_sq_sum += gradient**2
                step = learning_rate / np.sqrt(grad_sq_sum)
                param += step * gradient
                param -= np.clip(param, -step * l1_penalty, step * l1_penalty)
                if epoch == epochs:
                    mean += param / len(batches)
        return cls(*means)
