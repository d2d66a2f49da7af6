"""BPE as a best-path search, so chunks of a text can be encoded independently and still agree at their boundaries.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair re-encodes to the same two
pieces (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). With weight -1 on transitions between such
pairs and negative infinity on all others, the encoding is the best path through the piece lattice.

The *state* at a chunk boundary is the piece covering the next character. A chunk's transfer matrix holds the best
path weight from each entry state to each exit state. Matrices are combined with the associative max-plus product.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cache, partial, reduce
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np

from brokerloom.llm.piece_model import SPACE_MARK, PieceModel

Span = tuple[int, int]


class Chunk(NamedTuple):
    """The chunk ``text[start:stop]``, with context on each side of up to the maximum piece length."""

    text: str
    start: int
    stop: int


class _Arrival(NamedTuple):
    span: Span
    piece: str
    weights: np.ndarray


def split_into_chunks(text: str, chunk_chars: int, margin: int) -> Iterator[Chunk]:
    """Split a full text into fixed-size chunks, ignoring word boundaries. ``margin`` is the maximum piece length."""
    text = " " + text.replace(SPACE_MARK, " ")
    for start in range(0, len(text), chunk_chars):
        context_start = max(0, start - margin)
        stop = min(len(text), start + chunk_chars)
        yield Chunk(
            text[context_start : stop + margin],
            start - context_start,
            stop - context_start,
        )


class Lattice:
    """The lattice of candidate pieces between a chunk's entry states and exit states.

    A *barrier* is a position that no piece spans, so every path passes through it. The *body* between the chunk's
    first and last barrier is therefore the same on every path and is collapsed into a single lattice step.
    """

    def __init__(self, model: PieceModel, chunk: Chunk):
        self._model, self._text = model, chunk.text
        # Cache these lookups: long runs without a barrier only occur in repetitive text, where the inputs recur.
        self._lengths_at = cache(partial(_piece_lengths, model))
        self._stay_apart = cache(partial(_stay_apart, model))
        self._entries, self._exits = self._covering(chunk.start), self._covering(
            chunk.stop
        )
        interior = range(chunk.start + 1, chunk.stop)
        first_barrier = next(filter(self._is_barrier, interior), chunk.stop)
        last_barrier = next(
            filter(self._is_barrier, range(chunk.stop - 1, first_barrier, -1)),
            first_barrier,
        )
        self._body = (
            (first_barrier, last_barrier) if first_barrier < last_barrier else None
        )
        self._outside_body = range(interior.start, first_barrier), range(
            last_barrier, interior.stop
        )

    def transfer_matrix(self) -> np.ndarray:
        columns = dict.fromkeys(self._exits, np.full(len(self._entries), -np.inf))
        for span, weights, _ in self._sweep(
            np.where(np.eye(len(self._entries)), 0.0, -np.inf)
        ):
            if span in columns:
                columns[span] = weights
        return np.column_stack(list(columns.values()))

    def backtrace(
        self, entry_state: int, exit_state: int
    ) -> tuple[list[int], str, list[int]]:
        """Return the path from ``entry_state`` to ``exit_state`` (exclusive) as head ids, body text and tail ids."""
        entry_weights = np.where(
            np.arange(len(self._entries)) == entry_state, 0.0, -np.inf
        )[:, None]
        backpointers = {
            span: predecessor for span, _, predecessor in self._sweep(entry_weights)
        }
        path, span = [], self._exits[exit_state]
        while span := backpointers[span]:
            path.append(span)
        path.reverse()
        body_index = path.index(self._body) if self._body else len(path)
        head_ids, tail_ids = (
            [i for span in spans for i in self._ids(span)]
            for spans in (path[:body_index], path[body_index + 1 :])
        )
        return head_ids, self._text[slice(*self._body)] if self._body else "", tail_ids

    def _sweep(
        self, entry_weights: np.ndarray
    ) -> Iterator[tuple[Span, np.ndarray, Span | None]]:
        """Yield each reachable span with its Viterbi weights and its best predecessor, ranked by the first weight."""
        initial_weights = {
            span: row
            for span, row in zip(self._entries, entry_weights)
            if row.max() > -np.inf
        }
        nodes_by_end = defaultdict(list)
        for start, spans in groupby(self._spans(), key=itemgetter(0)):
            candidates = nodes_by_end.pop(start, [])
            for span in spans:
                # Represent the body as an empty piece, which is compatible with any adjacent piece.
                piece = "" if span == self._body else self._text[start : span[1]]
                if predecessors := [
                    node for node in candidates if self._stay_apart(node.piece, piece)
                ]:
                    weights = (
                        reduce(np.maximum, (node.weights for node in predecessors)) - 1
                    )
                    yield span, weights, max(
                        predecessors, key=lambda node: node.weights[0]
                    ).span
                elif span in initial_weights:
                    yield span, (weights := initial_weights[span]), None
                else:
                    continue
                nodes_by_end[span[1]].append(_Arrival(span, piece, weights))

    def _spans(self) -> Iterator[Span]:
        """Return all spans in the lattice, ordered by start position."""
        stop = self._outside_body[-1].stop
        positions = chain(*self._outside_body)
        interior_spans = (
            span
            for position in positions
            for span in self._starting_at(position)
            if span[1] <= stop
        )
        return heapq.merge(
            self._entries, interior_spans, filter(None, [self._body]), self._exits
        )

    def _ids(self, span: Span) -> list[int]:
        return self._model.encode_one(self._text[slice(*span)])

    def _starting_at(self, position: int) -> list[Span]:
        lookahead = self._text[position : position + self._model.longest_piece]
        return [(position, position + length) for length in self._lengths_at(lookahead)]

    def _covering(self, position: int) -> list[Span]:
        """Return the states at a chunk boundary. The end of the text has a single empty state."""
        if position == len(self._text):
            return [(position, position)]
        starts = range(max(0, position - self._model.longest_piece + 1), position + 1)
        return [
            span
            for start in starts
            for span in self._starting_at(start)
            if span[1] > position
        ]

    def _is_barrier(self, position: int) -> bool:
        starts = range(position - 1, max(-1, position - self._model.longest_piece), -1)
        return all(self._starting_at(start)[-1][1] <= position for start in starts)


def _piece_lengths(model: PieceModel, lookahead: str) -> list[int]:
    """Return the lengths of prefixes that encode to one piece. Length 1 is always included, given byte fallback."""
    in_vocab_lengths = (
        length
        for length in range(2, len(lookahead) + 1)
        if lookahead[:length] in model.pieces
    )
    return [
        1,
        *(
            length
            for length in in_vocab_lengths
            if len(model.encode_one(lookahead[:length])) == 1
        ),
    ]


def _stay_apart(model: PieceModel, left: str, right: str) -> bool:
    return model.encode_one(left + right) == model.encode_one(left) + model.encode_one(
        right
    )


def max_plus(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def prefix_scan(items: list, combine: Callable) -> list:
    """Compute an inclusive prefix scan by recursively combining adjacent pairs. ``combine`` must be associative."""
    if len(items) < 2:
        return items
    pair_prefixes = prefix_scan(
        [combine(left, right) for left, right in zip(items[::2], items[1::2])], combine
    )
    rest = (
        pair_prefixes[i // 2] if i % 2 else combine(pair_prefixes[i // 2 - 1], items[i])
        for i in range(1, len(items))
    )
    return [items[0], *rest]


def find_best_path_states(matrices: list[np.ndarray]) -> list[int]:
    """Return the best path's state at each chunk boundary, including both ends. Only one path has finite weight."""
    forward_weights = [
        0.0,
        *(product.max(axis=0) for product in prefix_scan(matrices, max_plus)),
    ]
    suffix_products = prefix_scan([matrix.T for matrix in reversed(matrices)], max_plus)
    backward_weights = [
        *(product.max(axis=0) for product in reversed(suffix_products)),
        0.0,
    ]
    return [
        int(np.argmax(forward + backward))
        for forward, backward in zip(forward_weights, backward_weights)
    ]
