"""Numerical routines for byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is decomposed into eight binary decisions. Each decision is identified by the byte's earlier bits and
has its own context tree over the preceding bytes. A node predicts its bit with the Krichevsky-Trofimov (KT)
estimator, and its weighted probability is the mean of that estimate and the product of its children's
weighted probabilities.

An n-gram is packed into an integer, with the current byte in the high bits followed by the `depth` preceding
bytes, most recent first. A node key packs its decision and context in the same way, so dropping the lowest
byte gives the parent's key.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from rowtide.llm.arrays import factorise, index_in


@dataclass(frozen=True)
class TreeLevel:
    """All context-tree nodes at one depth.

    Attributes:
        zeros, ones: Number of times each bit value followed the node's context in the training data.
        log_weighted: Natural log of the weighted probability of those bits.
        own_share: Posterior weight of the node's own estimate relative to that of deeper contexts.
    """

    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray
    own_share: np.ndarray

    @classmethod
    def of(
        cls,
        keys: np.ndarray,
        zeros: np.ndarray,
        ones: np.ndarray,
        log_children: np.ndarray | None = None,
    ) -> TreeLevel:
        """Build a level of leaves, or of internal nodes if their children's log probabilities are given."""
        log_kt = (
            _log_gamma(zeros + 0.5)
            + _log_gamma(ones + 0.5)
            - _log_gamma(zeros + ones + 1.0)
            - math.log(math.pi)
        )
        if log_children is None:
            return cls(keys, zeros, ones, log_kt, np.ones(len(keys)))
        log_total = np.logaddexp(log_kt, log_children)
        return cls(
            keys, zeros, ones, log_total - math.log(2), np.exp(log_kt - log_total)
        )

    def sums_by_parent(self) -> list[np.ndarray]:
        """Sum counts and log probabilities by parent key, returning the arguments to `of` for the parent level."""
        return _sum_columns_by_key(
            self.keys >> 8, self.zeros, self.ones, self.log_weighted
        )

    def parents(self) -> TreeLevel:
        return TreeLevel.of(*self.sums_by_parent())


def bit_decisions(
    ngrams: np.ndarray, depth: int, bit_index: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's leaf key and bit value at `bit_index` (0 to 7, most significant first)."""
    byte_with_sentinel = (ngrams >> 8 * depth) | 256
    context = ngrams & (256**depth - 1)
    return (byte_with_sentinel >> (8 - bit_index)) << 8 * depth | context, (
        byte_with_sentinel >> (7 - bit_index)
    ) & 1


def grow(
    leaf_keys: np.ndarray, bits: np.ndarray, counts: np.ndarray, height: int
) -> list[TreeLevel]:
    """Build the bottom `height` levels of the trees, leaves first, from counts of (leaf, bit) observations."""
    levels = [
        TreeLevel.of(
            *_sum_columns_by_key(leaf_keys, counts * (1 - bits), counts * bits)
        )
    ]
    while len(levels) < height:
        levels.append(levels[-1].parents())
    return levels


def predict(
    levels: Sequence[TreeLevel], leaf_keys: np.ndarray, bits: np.ndarray
) -> np.ndarray:
    """Return the probability of each bit given its context, mixed over all levels from leaves to roots."""
    probability = np.full(len(leaf_keys), 0.5)
    for height, level in enumerate(levels):
        node_indices = index_in(leaf_keys >> 8 * height, level.keys)
        matched = np.flatnonzero(node_indices >= 0)
        zeros, ones, weight = (
            values[node_indices[matched]]
            for values in (level.zeros, level.ones, level.own_share)
        )
        kt_estimate = (np.where(bits[matched], ones, zeros) + 0.5) / (zeros + ones + 1)
        probability[matched] = (
            weight * kt_estimate + (1 - weight) * probability[matched]
        )
    return probability


def _sum_columns_by_key(keys: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    distinct_keys, codes = factorise(keys)
    return [
        distinct_keys,
        *(np.bincount(codes, column, len(distinct_keys)) for column in columns),
    ]


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct_values, codes = factorise(values)
    return np.fromiter(
        map(math.lgamma, distinct_values.tolist()), np.float64, len(distinct_values)
    )[codes]
