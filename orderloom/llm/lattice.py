"""Subword segmentation lattice with forward-filtering, backward-sampling (Kudo, 2018).

Nodes are byte offsets and edges are vocabulary pieces. A cut is a node that no edge crosses. The
segments between cuts are independent, so both passes are vectorized across all segments.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from orderloom.llm.batches import flatten_bytes, splitmix64
from orderloom.llm.vocabulary import Vocabulary

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class Lattice:
    """A lattice over distinct words, forward-filtered once and then sampled per occurrence."""

    def __init__(self, words: pa.Array, vocabulary: Vocabulary, alpha: float):
        data, offsets = flatten_bytes(words)
        layers = list(vocabulary.trie.matches(data, offsets))
        layers.append(_build_byte_fallback_layer(data, layers, vocabulary))
        max_lengths, in_degrees = np.zeros((2, len(data) + 1), np.int32)
        for length, starts, _ in sorted(layers, key=lambda layer: layer[0]):
            max_lengths[starts] = length
            in_degrees[starts + length] += 1
        positions = np.arange(len(data) + 1)
        self._is_cut = np.append(
            True, np.maximum.accumulate(positions + max_lengths)[:-1] <= positions[1:]
        )
        self._cuts = np.flatnonzero(self._is_cut)
        self._first_cut = np.searchsorted(self._cuts, offsets)

        # Edges are grouped by target node, and nodes are ordered by depth within their segment.
        depths = positions[1:] - np.repeat(self._cuts[:-1], np.diff(self._cuts))
        nodes = np.flatnonzero(in_degrees)
        depths = depths.take(nodes - 1).astype(np.min_scalar_type(depths.max()))
        order = np.argsort(depths, kind="stable")
        nodes = nodes.take(order)
        depths = depths.take(order)
        edge_offsets = np.append(0, np.cumsum(in_degrees.take(nodes)))
        self._first_edge = np.zeros(len(positions), np.int64)
        self._first_edge[nodes] = edge_offsets[1:]
        self._source = np.empty(edge_offsets[-1], np.int64)
        self._piece = np.empty(edge_offsets[-1], np.int32)
        for length, starts, pieces in layers:
            ends = starts + length
            self._first_edge[ends] = edges = self._first_edge.take(ends) - 1
            self._source[edges], self._piece[edges] = starts, pieces

        log_weights = (alpha * vocabulary.log_probabilities).take(self._piece)
        self._chance = self._filter_forwards(nodes, depths, edge_offsets, log_weights)

    def sample(
        self, words: np.ndarray, starts: np.ndarray, seeds: np.ndarray
    ) -> np.ndarray:
        """Sample a segmentation for each word occurrence.

        `starts` holds the output offset of each occurrence, followed by the total length. The
        result holds each sampled piece at the offset of its first byte, and -1 elsewhere. Each
        random draw depends only on the occurrence's seed and the offset within the word.
        """
        sampled_pieces = np.full(starts[-1], -1, np.int32)
        first_cuts = self._first_cut.take(words)
        segment_counts = np.diff(self._first_cut).take(words)
        word_offsets = self._cuts.take(first_cuts)
        end_cuts = np.arange(segment_counts.sum()) + np.repeat(
            first_cuts + 1 - (np.cumsum(segment_counts) - segment_counts),
            segment_counts,
        )
        nodes = self._cuts.take(end_cuts)
        shifts = np.repeat(starts[:-1] - word_offsets, segment_counts)
        seeds = np.repeat(seeds - word_offsets, segment_counts)
        while len(nodes):
            random_bits = (
                splitmix64((seeds + nodes).view(np.uint64) * _GOLDEN_RATIO) >> 11
            ).view(np.int64)
            edges = self._choose(nodes, random_bits * 2.0**-53)
            nodes = self._source.take(edges)
            sampled_pieces[nodes + shifts] = self._piece.take(edges)
            active = np.flatnonzero(~self._is_cut.take(nodes))
            nodes = nodes.take(active)
            shifts = shifts.take(active)
            seeds = seeds.take(active)
        return sampled_pieces

    def _filter_forwards(
        self,
        nodes: np.ndarray,
        depths: np.ndarray,
        edge_offsets: np.ndarray,
        log_weights: np.ndarray,
    ) -> np.ndarray:
        """Return each edge's fraction of the total path weight from the previous cut to its target."""
        forward_scores = np.zeros(len(self._is_cut))
        log_totals = np.empty(len(nodes))
        is_inner = ~self._is_cut.take(nodes)
        level_offsets = [0, *(np.flatnonzero(np.diff(depths)) + 1).tolist(), len(nodes)]
        for start, stop in pairwise(level_offsets):
            edges = slice(edge_offsets[start], edge_offsets[stop])
            level = slice(start, stop)
            log_weights[edges] += forward_scores.take(self._source[edges])
            log_totals[level] = np.logaddexp.reduceat(
                log_weights[edges], edge_offsets[level] - edges.start
            )
            forward_scores[nodes[level]] = log_totals[level] * is_inner[level]
        probabilities = np.exp(
            log_weights - np.repeat(log_totals, np.diff(edge_offsets))
        )
        # Each node's last edge absorbs any probability mass lost to rounding.
        probabilities[edge_offsets[1:] - 1] = np.inf
        return probabilities

    def _choose(self, nodes: np.ndarray, draws: np.ndarray) -> np.ndarray:
        """Select each node's first incoming edge whose cumulative probability exceeds its draw."""
        edges = self._first_edge.take(nodes)
        pending = np.arange(len(nodes))
        candidate_edges = edges
        while len(pending):
            draws = draws - self._chance.take(candidate_edges)
            remaining = np.flatnonzero(draws >= 0)
            pending = pending.take(remaining)
            draws = draws.take(remaining)
            edges[pending] = candidate_edges = candidate_edges.take(remaining) + 1
        return edges


def _build_byte_fallback_layer(
    data: np.ndarray, layers: list[tuple], vocabulary: Vocabulary
) -> tuple:
    """Build a layer of single-byte edges covering every out-of-vocabulary character."""
    is_piece = np.zeros(len(data), bool)
    for _, starts, pieces in layers[:4]:
        is_piece[starts[vocabulary.is_character.take(pieces)]] = True
    char_starts = np.flatnonzero(data & 0xC0 != 0x80)
    char_widths = np.diff(char_starts, append=len(data))
    starts = np.flatnonzero(np.repeat(~is_piece.take(char_starts), char_widths))
    return 1, starts, vocabulary.byte_pieces.take(data.take(starts))
