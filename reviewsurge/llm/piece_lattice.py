"""Batched subword lattices with a forward Viterbi pass and a backward A* search."""

from __future__ import annotations

from bisect import insort_left
from collections.abc import Iterator, Sequence
from itertools import pairwise, starmap
from operator import itemgetter

import numpy as np
import pyarrow as pa

from reviewsurge.llm.arrays import to_byte_buffer, lengths_to_offsets, ranges_to_indices
from reviewsurge.llm.piece_model import IRREGULAR_PENALTY, MergeRule, PieceModel

SEPARATOR = 0xFF
START = -1


class Lattice:
    """All possible segmentations of a batch of non-empty words into pieces.

    There is a node after each byte, and an edge for each piece that ends there. ``forward`` is the
    best score from the start of the word to a node. An edge's ``loss`` is its target's forward score
    minus the best score via that edge, so it is zero for the best edge into each node.
    """

    def __init__(
        self, model: PieceModel, rule: MergeRule | None, words: pa.Array
    ) -> None:
        word_bytes, offsets = to_byte_buffer(words)
        lengths = np.diff(offsets)
        data = np.insert(word_bytes, offsets[:-1], SEPARATOR)
        last_bytes = offsets[1:] + np.arange(len(words))

        # Number nodes in order of depth, so each Viterbi step is vectorised across all words.
        longest_first = np.argsort(-lengths, kind="stable")
        widths = np.cumsum(np.bincount(lengths)[:0:-1])[::-1]
        ends = (last_bytes - lengths + 1)[longest_first][
            ranges_to_indices(np.zeros_like(widths), widths)
        ]
        ends += np.repeat(np.arange(len(widths)), widths)
        node_after = np.full(len(data), START, np.int32)
        node_after[ends] = np.arange(len(ends))

        targets, self._pieces = _build_edges(model, data, ends)
        piece_lengths = np.diff(model.spelling_offsets).take(self._pieces)
        self._sources = node_after.take(ends.take(targets) - piece_lengths)
        self._first_edges = lengths_to_offsets(np.bincount(targets))
        self._finals = node_after[last_bytes]
        forward, self._losses = self._viterbi(model, rule, targets, widths)
        self.best_scores = forward[self._finals]

        best_edges, second_best_losses = self._best_edges(targets)
        visited = np.zeros(len(data), bool)
        nodes = self._finals
        while len(nodes):
            visited[ends.take(nodes)] = True
            nodes = self._sources.take(best_edges.take(nodes))
            nodes = nodes[nodes != START]
        piece_ends = np.flatnonzero(visited)
        path = node_after.take(piece_ends)
        self.best_offsets = np.append(
            0, np.searchsorted(piece_ends, last_bytes, side="right")
        )
        self.best_pieces = self._pieces.take(best_edges.take(path))
        # Score gap between each word's two best segmentations; infinite if it has only one.
        self.regrets = np.minimum.reduceat(
            second_best_losses.take(path), self.best_offsets[:-1]
        )

    def best(self, word_idx: int) -> list[int]:
        """Return the piece ids of a word's best segmentation."""
        return self.best_pieces[
            self.best_offsets[word_idx] : self.best_offsets[word_idx + 1]
        ].tolist()

    def n_best(
        self, word_indices: Sequence[int], n: int
    ) -> Iterator[tuple[float, list[list[int]]]]:
        """Yield the ``n`` best segmentations of a word sequence as (loss, piece ids per word).

        A* extends partial paths from the last byte to the first. A path's priority is its score so
        far plus the forward score of its current node, both expressed as losses. This heuristic is
        exact, so paths complete in order and the queue can be pruned to the number of results still
        needed. The first result matches ``best``.
        """
        queue = [(0.0, len(word_indices), START, None)]
        while queue:
            loss, word_pos, node, path = queue.pop(0)
            if node == START and word_pos == 0:
                yield loss, _by_word(path, len(word_indices))
                n -= 1
            else:
                if node == START:
                    word_pos, node = word_pos - 1, self._finals.item(
                        word_indices[word_pos - 1]
                    )
                edges = range(
                    self._first_edges.item(node), self._first_edges.item(node + 1)
                )
                for edge in edges:
                    new_path = word_pos, self._pieces.item(edge), path
                    entry = (
                        loss + self._losses.item(edge),
                        word_pos,
                        self._sources.item(edge),
                        new_path,
                    )
                    insort_left(queue, entry, key=itemgetter(0))
            del queue[n:]

    def _viterbi(
        self,
        model: PieceModel,
        rule: MergeRule | None,
        targets: np.ndarray,
        widths: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the forward score of each node and the loss of each edge.

        With a BPE merge ``rule``, only one edge into each node can follow the canonical edge into
        its source. That edge is also canonical, and all others are penalised.
        """
        scores = model.scores.take(self._pieces)
        canonical_pieces = np.full(widths.sum() + 1, model.byte_pieces[0], np.int64)
        forward = np.append(np.full(widths.sum(), -np.inf), 0.0)
        for step in starmap(
            slice, pairwise(self._first_edges[lengths_to_offsets(widths)].tolist())
        ):
            sources = self._sources[step]
            pieces = self._pieces[step]
            path_scores = scores[step]
            path_scores += forward.take(sources)
            if rule:
                allowed = rule.allows(canonical_pieces.take(sources), pieces)
                canonical_pieces[targets[step][allowed]] = pieces[allowed]
                path_scores -= IRREGULAR_PENALTY * ~allowed
            np.maximum.at(forward, targets[step], path_scores)
        return forward, forward.take(targets) - scores

    def _best_edges(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's best incoming edge (longest on ties) and second-smallest loss."""
        zero_loss_edges = np.flatnonzero(self._losses == 0)
        selected_edges = zero_loss_edges[
            np.diff(targets.take(zero_loss_edges), append=-1) != 0
        ]
        best_edges = np.zeros(len(self._first_edges), np.int64)
        best_edges[targets.take(selected_edges)] = selected_edges
        remaining_losses = self._losses.copy()
        remaining_losses[selected_edges] = np.inf
        second_best_losses = np.full(len(self._first_edges), np.inf)
        np.minimum.at(second_best_losses, targets, remaining_losses)
        return best_edges, second_best_losses


def _build_edges(
    model: PieceModel, data: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each edge's target node and piece id, sorted by node and then piece length.

    Characters without their own piece also get byte-fallback edges.
    """
    targets = []
    pieces = []
    known = np.zeros(len(data), bool)
    for length, nodes, matches in model.pieces_ending(data, ends):
        targets.append(nodes)
        pieces.append(matches)
        known[
            ends.take(nodes[model.is_character.take(matches)])[:, None]
            - np.arange(length)
        ] = True
    unknown = np.flatnonzero(~known.take(ends)).astype(np.int32)
    targets = np.concatenate([unknown, *targets])
    pieces = np.concatenate([model.byte_pieces[data[ends[unknown]]], *pieces])
    order = np.argsort(targets, kind="stable")
    return targets.take(order), pieces.take(order)


def _by_word(path: tuple | None, n_words: int) -> list[list[int]]:
    pieces: list[list[int]] = [[] for _ in range(n_words)]
    while path:
        word_pos, piece, path = path
        pieces[word_pos].append(piece)
    return pieces
