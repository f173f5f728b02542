"""Subword segmentation lattices and the forward-backward algorithm over them."""

from collections.abc import Iterator, Sequence

import numpy as np

from tabforest.llm.workers import sum_runs


class PieceTrie:
    """A byte trie of pieces, stored as a transition table. Node 1 is the root, 0 the dead state."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        nodes = {b"": 1}
        for piece in pieces:
            for end in range(1, len(piece) + 1):
                nodes.setdefault(piece[:end], len(nodes) + 1)
        self.children = np.zeros((len(nodes) + 1, 256), np.min_scalar_type(len(nodes)))
        for prefix, node in nodes.items():
            if prefix:
                self.children[nodes[prefix[:-1]], prefix[-1]] = node
        self.piece_of_node = np.full(len(nodes) + 1, -1, np.int32)
        self.piece_of_node[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))

    def matches(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, end and piece id of every match within a single word of ``data``."""
        remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
        starts = np.arange(len(data))
        nodes = np.ones(len(data), np.int32)
        length = 0
        results = []
        while len(starts):
            nodes = self.children[nodes, data[starts + length]]
            piece_ids = self.piece_of_node[nodes]
            length = length + 1
            matched = np.flatnonzero(piece_ids >= 0)
            results.append(
                (starts[matched], starts[matched] + length, piece_ids[matched])
            )
            active = np.flatnonzero((nodes > 0) & (remaining[starts] > length))
            starts, nodes = starts[active], nodes[active]
        return tuple(map(np.concatenate, zip(*results)))


class Lattice:
    """Piece matches in one or more words, as edges between positions. Every byte must be a piece.

    A position that no match spans is a cut point: it lies on all paths, so the sum over paths
    factorises there. The segments between cut points are processed in lockstep, one byte per step.
    """

    def __init__(self, trie: PieceTrie, data: np.ndarray, offsets: np.ndarray) -> None:
        starts, ends, self._pieces = trie.matches(data, offsets)
        max_ends = np.zeros(len(data) + 1, np.int64)
        np.maximum.at(max_ends, starts + 1, ends)
        is_cut = np.maximum.accumulate(max_ends) == np.arange(len(max_ends))
        cuts = np.flatnonzero(is_cut)
        edge_segments = np.cumsum(is_cut)[starts] - 1
        self._word_offsets = np.searchsorted(cuts, offsets)

        # Each cut point becomes two nodes: the last of one segment and the first of the next.
        self._tails = starts + edge_segments
        self._heads = ends + edge_segments
        segment_ids = np.arange(len(cuts) - 1)
        self._firsts = cuts[:-1] + segment_ids
        self._lasts = cuts[1:] + segment_ids
        self._stretch = edge_segments

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return the log-likelihood over all segmentations, per word and ``log_probs`` column."""
        return sum_runs(self._forward(log_probs)[self._lasts], self._word_offsets)

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return expected piece counts, weighting each segmentation by its posterior."""
        forward = self._forward(log_probs)
        backward_steps = self._lasts[self._stretch] - self._heads
        backward = self._sweep(
            log_probs, self._lasts, self._heads, self._tails, backward_steps
        )
        edge_scores = (
            forward[self._tails] + log_probs[self._pieces] + backward[self._heads]
        )
        posteriors = np.exp(edge_scores - forward[self._lasts][self._stretch])
        weights = np.repeat(word_counts, np.diff(self._word_offsets))[self._stretch]
        return np.bincount(self._pieces, posteriors * weights, len(log_probs))

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        steps = self._tails - self._firsts[self._stretch]
        return self._sweep(log_probs, self._firsts, self._tails, self._heads, steps)

    def _sweep(
        self,
        log_probs: np.ndarray,
        start_nodes: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        steps: np.ndarray,
    ) -> np.ndarray:
        """Return each node's log-sum over paths. Edges in the same step have distinct targets."""
        log_sums = np.full((self._lasts[-1] + 1, *log_probs.shape[1:]), -np.inf)
        log_sums[start_nodes] = 0.0
        for edges in _group_indices_by_value(steps):
            incoming = log_sums.take(sources[edges], 0) + log_probs.take(
                self._pieces[edges], 0
            )
            log_sums[targets[edges]] = np.logaddexp(
                log_sums.take(targets[edges], 0), incoming
            )
        return log_sums


def _group_indices_by_value(values: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the indices where ``values`` is 0, then those where it is 1, and so on."""
    order = np.argsort(values.astype(np.min_scalar_type(values.max())), kind="stable")
    start = 0
    for end in np.cumsum(np.bincount(values)):
        yield order[start:end]
        start = end
