"""A smoothed n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003).

Every context seen in training is a state, and every n-gram is an arc from its context to its longest suffix that
is a state. A token without an arc follows the failure arc to the next shorter context and adds the backoff weight.

Smoothing uses Jelinek-Mercer interpolation with weight ``trust``. For a context ``h`` with backoff context ``g``::

    P(w | h) = trust(h) * count(h w) / count(h) + (1 - trust(h)) * P(w | g)
    P(w)     = (count(w) + 1) / (N + V + 1)

This depends only on counts, so any part of the automaton can be built from the counts of that part alone.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from brokerloom.llm.arrays import chain_hash, lengths_to_offsets

# The id of the end-of-text token. As a context, it marks the start of the next text.
END_TOKEN = 0
ROOT_STATE = 0
LANE_TOKENS = 256


class Smoothing(NamedTuple):
    """Interpolation settings. A context's weight grows with its count, is half of ``max_trust`` at ``half_count`` and stays below 1."""

    max_trust: float = 0.7
    half_count: float = 100.0

    def trust(self, context_counts: np.ndarray) -> np.ndarray:
        return self.max_trust * context_counts / (context_counts + self.half_count)


class NGrams(NamedTuple):
    """The distinct n-grams of one order in a token stream."""

    keys: np.ndarray  # 64-bit hash of the words, stable across streams
    contexts: np.ndarray  # index of the (n-1)-gram formed by dropping the last word
    suffixes: np.ndarray  # index of the (n-1)-gram formed by dropping the first word
    last_words: np.ndarray
    ending_at: (
        np.ndarray
    )  # index of the n-gram ending at each token, or -1 if too close to the start of its text


def extract_ngrams(
    vocabulary: np.ndarray, tokens: np.ndarray, order: int
) -> list[NGrams]:
    """Extract n-grams of every length up to ``order`` from concatenated texts, each terminated by ``END_TOKEN``."""
    vocab_size = len(vocabulary)
    root_indices = np.zeros(vocab_size, np.int32)
    levels = [
        NGrams(
            vocabulary,
            root_indices,
            root_indices,
            np.arange(vocab_size, dtype=np.int32),
            tokens,
        )
    ]
    is_text_start = np.roll(tokens, 1) == END_TOKEN
    for length in range(2, order + 1):
        lower_order = levels[-1]
        context_ids = np.roll(lower_order.ending_at, 1)
        has_context = (context_ids >= 0) & ~(is_text_start & (length > 2))
        pairs, inverse = np.unique(
            context_ids[has_context].astype(np.int64) * vocab_size
            + tokens[has_context],
            return_inverse=True,
        )
        contexts, last_words = (
            part.astype(np.int32) for part in np.divmod(pairs, vocab_size)
        )
        suffixes = np.empty(len(pairs), np.int32)
        ending_at = np.full(len(tokens), -1, np.int32)
        suffixes[inverse], ending_at[has_context] = (
            lower_order.ending_at[has_context],
            inverse,
        )
        keys = chain_hash(lower_order.keys[contexts], vocabulary[last_words])
        levels.append(NGrams(keys, contexts, suffixes, last_words, ending_at))
    return levels


class BackoffAutomaton:
    """The part of a corpus's automaton reachable from a batch of texts. All weights are log10 probabilities."""

    def __init__(
        self,
        levels: list[NGrams],
        counts: list[np.ndarray],
        unigram_denominator: int,
        smoothing: Smoothing,
    ):
        """``counts`` are the corpus-wide counts of the n-grams in ``levels``. ``unigram_denominator`` is N + V + 1."""
        self._order = len(levels)
        self._words = len(levels[0].keys)
        # States are numbered by context length: the root, then unigrams, bigrams and so on.
        state_offsets = lengths_to_offsets(
            np.array([1, *(len(level.keys) for level in levels[:-1])])
        )
        context_counts = np.concatenate([[0], *counts[:-1]])
        interp_weights = smoothing.trust(context_counts)
        self._failure_weights = np.log10(1 - interp_weights)
        self._failure_targets = np.concatenate(
            [
                [ROOT_STATE],
                *(
                    offset + level.suffixes
                    for offset, level in zip(state_offsets, levels[:-1])
                ),
            ]
        )

        probabilities = (counts[0] + 1) / unigram_denominator
        self.root_weights = np.log10(probabilities)
        self._root_targets = np.where(
            (counts[0] > 0) & (self._order > 1), 1 + np.arange(self._words), ROOT_STATE
        )
        # A sentinel arc comes first, so that every search finds an arc at or before its label.
        labels = [np.array([-1])]
        weights = [np.zeros(1)]
        targets = [np.array([ROOT_STATE])]
        for length, (level, ngram_counts) in enumerate(
            zip(levels[1:], counts[1:]), start=2
        ):
            sources = state_offsets[length - 1] + level.contexts
            seen = np.flatnonzero(ngram_counts)
            relative_freqs = ngram_counts / np.maximum(context_counts[sources], 1)
            probabilities = (
                interp_weights[sources] * relative_freqs
                + (1 - interp_weights[sources]) * probabilities[level.suffixes]
            )
            is_state = length < self._order
            next_states = (
                state_offsets[length] + seen
                if is_state
                else state_offsets[length - 1] + level.suffixes[seen]
            )
            labels.append(sources[seen] * self._words + level.last_words[seen])
            weights.append(np.log10(probabilities[seen]))
            targets.append(
                np.where(
                    level.last_words[seen] == END_TOKEN,
                    self._root_targets[END_TOKEN],
                    next_states,
                )
            )
        self._labels, self._weights, self._targets = map(
            np.concatenate, (labels, weights, targets)
        )

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Scan concatenated texts from left to right and return the log10 probability of each token.

        The stream is split into lanes that advance in lockstep. Each lane first reads the preceding ``order - 1``
        tokens, so it starts in exactly the state that a sequential scan would have reached.
        """
        lane_starts = np.arange(0, len(tokens), LANE_TOKENS)
        states = np.full(len(lane_starts), ROOT_STATE)
        weights = np.empty((LANE_TOKENS, len(lane_starts)))
        for step in range(1 - self._order, min(LANE_TOKENS, len(tokens))):
            states, weights[max(step, 0)] = self._advance(
                states, tokens.take(lane_starts + step, mode="wrap")
            )
        return weights.T.ravel()[: len(tokens)]

    def _advance(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Follow failure arcs until a state has an arc for the token. The root has one for every token."""
        targets = self._root_targets[tokens]
        weights = self.root_weights[tokens]
        backoff = np.zeros(len(tokens))
        active_lanes = np.flatnonzero(states != ROOT_STATE)
        states = states[active_lanes]
        while len(active_lanes):
            labels = states * self._words + tokens[active_lanes]
            arcs = np.searchsorted(self._labels, labels, "right") - 1
            has_arc = self._labels[arcs] == labels
            targets[active_lanes[has_arc]], weights[active_lanes[has_arc]] = (
                self._targets[arcs[has_arc]],
                self._weights[arcs[has_arc]],
            )
            active_lanes = active_lanes[~has_arc]
            states = states[~has_arc]
            backoff[active_lanes] += self._failure_weights[states]
            states = self._failure_targets[states]
            active_lanes = active_lanes[states != ROOT_STATE]
            states = states[states != ROOT_STATE]
        return targets, weights + backoff
