"""A skip-chain conditional random field (Sutton and McCallum, 2004), vectorised over tokens.

Transition potentials connect adjacent tokens. Skip edges connect distant, similar tokens and share
a single potential. They introduce cycles, so marginals are estimated by loopy belief propagation
(sum-product). Evidence decays along a chain of skip edges, so all matching tokens in a text also
share a hub, which propagates a label detected at any of them directly to the others. Per-token
arrays have one row per label.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import cycle

import numpy as np

from burstlens.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    find_run_offsets,
)

# Context window: a token's label is scored from the features of the tokens at these offsets.
CONTEXT_OFFSETS = (-2, -1, 0, 1, 2)

# The iteration count is fixed so a text's labels do not depend on the other texts in its batch.
NUM_SWEEPS = 8

# Skip log potentials, relative to a pair of non-entity tokens, are clipped to this range so that
# messages converge on cycles and repetition alone does not produce an entity.
SKIP_BOUNDS = (-6.0, 2.5)

# Bias towards label 0, the majority class, so training does not have to learn that prior first.
_LOG_SCORE_OFFSET = np.float32(8)
_MIN_LOG_SCORE = np.float32(-30)


@dataclass(frozen=True)
class TokenGraph:
    """A batch of texts. Token i has type ``codes[i]``; ``features`` lists each type's feature ids.

    The last type is padding for positions outside a text.
    Skip edge j connects tokens ``earlier[j]`` and ``later[j]``; neither array contains duplicates.
    ``repeats`` lists the tokens whose skip key recurs in their text, and ``hubs`` their hub ids.
    """

    features: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray
    earlier: np.ndarray
    later: np.ndarray
    repeats: np.ndarray
    hubs: np.ndarray

    @classmethod
    def link(
        cls,
        features: np.ndarray,
        skip_keys: np.ndarray,
        codes: np.ndarray,
        bounds: np.ndarray,
    ) -> TokenGraph:
        """Build a graph linking each token to the next in its text with the same nonzero skip key.

        No edge is added between tokens within each other's context window. All tokens in a text
        with the same key share a hub, regardless of distance.
        """
        tokens = np.flatnonzero((skip_keys != 0)[codes])
        tokens = tokens[np.argsort(skip_keys[codes[tokens]], kind="stable")]
        keys = skip_keys[codes[tokens]]
        text_ids = np.searchsorted(bounds, tokens, "right")
        has_edge = (keys[1:] == keys[:-1]) & (text_ids[1:] == text_ids[:-1])
        has_edge &= np.diff(tokens) > max(CONTEXT_OFFSETS)
        group_sizes = np.diff(find_run_offsets(keys, text_ids))
        repeats = tokens[np.repeat(group_sizes > 1, group_sizes)]
        hubs = offsets_to_row_indices(lengths_to_offsets(group_sizes[group_sizes > 1]))
        return cls(
            features,
            codes,
            bounds,
            tokens[:-1][has_edge],
            tokens[1:][has_edge],
            repeats,
            hubs,
        )

    def untied(self, tokens: np.ndarray) -> tuple[TokenGraph, np.ndarray]:
        """Return the subgraph of texts containing ``tokens``, with those tokens detached.

        Detached tokens lose their skip edges and hubs. Also returns the original index of each
        token in the subgraph.
        """
        text_ids = np.unique(np.searchsorted(self.bounds, tokens, "right")) - 1
        lengths = np.diff(self.bounds)[text_ids]
        old_indices = concat_ranges(self.bounds[text_ids], lengths)
        new_indices = np.full(len(self.codes), -1)
        new_indices[old_indices] = np.arange(len(old_indices))
        new_indices[tokens] = -1
        earlier = new_indices[self.earlier]
        later = new_indices[self.later]
        repeats = new_indices[self.repeats]
        edge_mask = (earlier >= 0) & (later >= 0)
        repeat_mask = repeats >= 0
        connections = (
            earlier[edge_mask],
            later[edge_mask],
            repeats[repeat_mask],
            self.hubs[repeat_mask],
        )
        return (
            TokenGraph(
                self.features,
                self.codes[old_indices],
                lengths_to_offsets(lengths),
                *connections,
            ),
            old_indices,
        )

    @cached_property
    def contexts(self) -> list[np.ndarray]:
        """The token types at each context offset, padded at text boundaries."""
        padding = max(map(abs, CONTEXT_OFFSETS))
        positions = np.arange(len(self.codes)) + padding * (
            offsets_to_row_indices(self.bounds) + 1
        )
        padded_codes = np.full(
            len(self.codes) + padding * len(self.bounds), len(self.features) - 1
        )
        padded_codes[positions] = self.codes
        return [padded_codes[positions + offset] for offset in CONTEXT_OFFSETS]

    @cached_property
    def firsts(self) -> np.ndarray:
        return self.bounds[:-1][np.diff(self.bounds) > 0]


@dataclass(frozen=True)
class Messages:
    """Each token's local evidence, including skip messages, and its incoming chain messages."""

    local: np.ndarray
    from_left: np.ndarray
    from_right: np.ndarray
    to_earlier: np.ndarray
    to_later: np.ndarray

    def marginals(self) -> np.ndarray:
        return _normalize(self.local * self.from_left * self.from_right)

    def skip_ends(self, graph: TokenGraph) -> tuple[np.ndarray, np.ndarray]:
        """Return the beliefs at both endpoints of each skip edge, excluding that edge's message."""

        def compute_belief(tokens: np.ndarray) -> np.ndarray:
            return (
                self.local[:, tokens]
                * self.from_left[:, tokens]
                * self.from_right[:, tokens]
            )

        return (
            compute_belief(graph.earlier) / self.to_earlier,
            compute_belief(graph.later) / self.to_later,
        )


@dataclass(frozen=True)
class SkipChainCrf:
    """CRF log potentials: ``emission[feature, offset, label]`` and two label-by-label matrices."""

    emission: np.ndarray
    transition: np.ndarray
    skip: np.ndarray

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[TokenGraph, np.ndarray]],
        n_features: int,
        n_labels: int,
        epochs: int = 20,
        learning_rate: float = 0.1,
        l2_penalty: float = 0.1,
    ) -> SkipChainCrf:
        """Maximise the L2-regularised likelihood of each graph's labels using RMSProp."""
        shapes = [
            (n_features, len(CONTEXT_OFFSETS), n_labels),
            *[(n_labels, n_labels)] * 2,
        ]
        weights = [np.zeros(shape, np.float32) for shape in shapes]
        mean_squares = [np.ones(shape, np.float32) for shape in shapes]
        model = cls(*weights)
        one_hot = np.eye(n_labels, dtype=np.float32)
        lr_schedule = np.linspace(
            learning_rate, 0, epochs * len(batches), endpoint=False
        ).tolist()
        for step_size, (graph, labels) in zip(lr_schedule, cycle(batches)):
            gradients = model.slopes(graph, one_hot[:, labels])
            for weight, mean_square, gradient in zip(weights, mean_squares, gradients):
                gradient += l2_penalty / len(batches) * weight
                mean_square += 0.02 * (gradient**2 - mean_square)
                weight -= step_size * gradient / np.sqrt(mean_square + 0.1)
            np.clip(model.skip, *SKIP_BOUNDS, out=model.skip)
            model.skip[0, 0] = 0
        return model

    def propagate(self, graph: TokenGraph, sweeps: int = NUM_SWEEPS) -> Messages:
        """Run belief propagation on all edges in parallel; each sweep moves evidence one hop."""
        return self._propagate(graph, self._evidence(graph), sweeps)

    def consistent_marginals(
        self, graph: TokenGraph, min_confidence: float, forced_labels: list[int]
    ) -> np.ndarray:
        """Return marginals after propagating entities that meet ``min_confidence`` to all repeats.

        A labelled hub sends its label to each of its tokens, replacing their skip edges. The label
        is weighted by the skip potential, except that ``forced_labels`` are hard constraints when
        the potential favours them for a repeat. Inference is rerun on the affected texts until no
        more hubs are labelled.
        """
        evidence = self._evidence(graph)
        hub_messages = np.exp(self.skip)
        forced_labels = [
            label
            for label in forced_labels
            if self.skip[label, label] > self.skip[label, 0]
        ]
        hub_messages[forced_labels] = np.eye(len(hub_messages))[forced_labels]
        state = self._propagate(graph, evidence)
        marginals = state.marginals()
        tokens = np.arange(len(graph.codes))
        while (
            hub_labels := _compute_hub_labels(graph, evidence, state, min_confidence)
        ).any():
            labelled_tokens = graph.repeats[hub_labels > 0]
            evidence[:, labelled_tokens] *= hub_messages[hub_labels[hub_labels > 0]].T
            graph, old_indices = graph.untied(labelled_tokens)
            evidence = evidence.take(old_indices, axis=1)
            tokens = tokens[old_indices]
            state = self._propagate(graph, evidence)
            marginals[:, tokens] = state.marginals()
        return marginals

    def _propagate(
        self, graph: TokenGraph, evidence: np.ndarray, sweeps: int = NUM_SWEEPS
    ) -> Messages:
        transition = np.exp(self.transition)
        skip = np.exp(self.skip)
        from_left = np.ones_like(evidence)
        from_right = np.ones_like(evidence)
        uniform_messages = np.ones((len(skip), len(graph.later)), np.float32)
        state = Messages(
            evidence, from_left, from_right, uniform_messages, uniform_messages
        )
        for _ in range(sweeps):
            from_left[:, 1:] = _normalize(transition.T @ (state.local * from_left))[
                :, :-1
            ]
            from_right[:, :-1] = _normalize(transition @ (state.local * from_right))[
                :, 1:
            ]
            from_left[:, graph.firsts] = from_right[:, graph.firsts - 1] = 1
            earlier_beliefs, later_beliefs = state.skip_ends(graph)
            to_earlier = _normalize(skip @ later_beliefs)
            to_later = _normalize(skip.T @ earlier_beliefs)
            local = evidence.copy()
            local[:, graph.earlier] *= to_earlier
            local[:, graph.later] *= to_later
            state = Messages(local, from_left, from_right, to_earlier, to_later)
        return state

    def slopes(self, graph: TokenGraph, targets: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the negative log-likelihood: expected minus observed counts."""
        state = self.propagate(graph)
        n_types, features_per_type = graph.features.shape
        emission_grad = np.zeros_like(self.emission)
        feature_ids = graph.features.ravel()
        for label, errors in enumerate(state.marginals() - targets):
            for offset, types in enumerate(graph.contexts):
                type_errors = np.bincount(types, errors, n_types).repeat(
                    features_per_type
                )
                emission_grad[:, offset, label] = np.bincount(
                    feature_ids, type_errors, len(emission_grad)
                )

        right_tokens = np.delete(np.arange(len(graph.codes)), graph.firsts)
        left_beliefs = (state.local * state.from_left)[:, right_tokens - 1]
        right_beliefs = (state.local * state.from_right)[:, right_tokens]
        observed_counts = targets[:, right_tokens - 1] @ targets[:, right_tokens].T
        transition_grad = (
            _expected_pair_counts(left_beliefs, self.transition, right_beliefs)
            - observed_counts
        )

        earlier_beliefs, later_beliefs = state.skip_ends(graph)
        observed_counts = targets[:, graph.earlier] @ targets[:, graph.later].T
        skip_grad = (
            _expected_pair_counts(earlier_beliefs, self.skip, later_beliefs)
            - observed_counts
        )
        return [emission_grad, transition_grad, (skip_grad + skip_grad.T) / 2]

    def _evidence(self, graph: TokenGraph) -> np.ndarray:
        type_scores = sum(
            self.emission.take(feature_ids, axis=0) for feature_ids in graph.features.T
        )
        scores = sum(
            np.ascontiguousarray(type_scores[:, offset]).take(types, axis=0)
            for offset, types in enumerate(graph.contexts)
        )
        scores = np.ascontiguousarray(scores.T)
        scores[0] += _LOG_SCORE_OFFSET
        return np.exp(np.maximum(scores - scores.max(axis=0), _MIN_LOG_SCORE))


def _compute_hub_labels(
    graph: TokenGraph, evidence: np.ndarray, state: Messages, min_confidence: float
) -> np.ndarray:
    """Return the hub label of each repeated token, or 0 if no token in its hub is an entity.

    A hub sums the beliefs of tokens whose entity probability reaches ``min_confidence``, with or
    without their skip edges. Other tokens are ignored, so they can neither outweigh a confident
    detection nor accumulate into one.
    """
    chain_messages = (
        state.from_left[:, graph.repeats] * state.from_right[:, graph.repeats]
    )
    hub_scores = np.zeros((graph.hubs.max(initial=0) + 1, len(evidence)))
    for local in (evidence, state.local):
        beliefs = _normalize(local[:, graph.repeats] * chain_messages)
        is_confident = beliefs[0] <= 1 - min_confidence
        np.add.at(
            hub_scores[:, 1:], graph.hubs[is_confident], beliefs[1:, is_confident].T
        )
    return hub_scores.argmax(axis=1)[graph.hubs]


def _expected_pair_counts(
    left: np.ndarray, log_potential: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the expected count of each label pair across edges, given their endpoint beliefs."""
    left = _normalize(left)
    potential = np.exp(log_potential)
    right = _normalize(right)
    return potential * ((left / (left * (potential @ right)).sum(axis=0)) @ right.T)


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights * (1 / weights.sum(axis=0))
