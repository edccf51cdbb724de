"""Context-tree weighting over bytes, worked out from n-gram counts. For use inside tasks.

The method is that of Willems, Shtarkov and Tjalkens, "The context-tree weighting method: basic
properties" (1995). A byte is eight binary decisions, and each value of the bits before a decision
has a tree of its own, which branches on the preceding bytes, latest first. A node gives equal prior
weight to its own Krichevsky-Trofimov estimate and to the product of its children. That estimate
doesn't depend on the order of the bits, so counts are all that a tree needs.

A gram is an integer with the predicted byte lowest and its context above. In a node's id, the
lowest byte is a 1 followed by the bits already decided.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class Level(NamedTuple):
    """The nodes of one depth, sorted, with the `counts` of zeros and of ones in two rows.

    `own_share` is the weight that a node's own estimate has after seeing the data.
    """

    depth: int
    nodes: np.ndarray
    counts: np.ndarray
    log_weighted: np.ndarray
    own_share: np.ndarray


def ancestors_at_depth(nodes: np.ndarray, depth: int) -> np.ndarray:
    """The nodes' ancestors that look back `depth` bytes."""
    return nodes & np.uint64((1 << 8 * (depth + 1)) - 1)


def decisions(grams: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each bit of the predicted bytes: the deepest nodes that decide it, and its values."""
    symbols = (grams & np.uint64(255)).astype(np.int64)
    for shift in reversed(range(8)):
        decided = ((256 + symbols) >> shift + 1).astype(np.uint64)
        yield grams & ~np.uint64(255) | decided, symbols >> shift & 1


def _log_kt_estimate(counts: np.ndarray) -> np.ndarray:
    """The natural log of the Krichevsky-Trofimov probability of so many zeros and ones."""
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    halves = log_gamma(counts + 0.5).sum(axis=0) - 2 * math.lgamma(0.5)
    return halves - log_gamma(counts.sum(axis=0) + 1)


def compute_weighted_levels(
    nodes: np.ndarray,
    counts: np.ndarray,
    log_weighted: np.ndarray | None,
    depths: range,
) -> list[Level]:
    """The levels at falling depths above some nodes, which are leaves without `log_weighted`."""
    levels = []
    for depth in depths:
        nodes, parents = np.unique(
            ancestors_at_depth(nodes, depth), return_inverse=True
        )
        counts = np.stack([np.bincount(parents, row, len(nodes)) for row in counts])
        own = _log_kt_estimate(counts)
        if log_weighted is None:
            log_weighted, own_share = own, np.ones(len(nodes))
        else:
            both = np.logaddexp(own, np.bincount(parents, log_weighted, len(nodes)))
            log_weighted = both - math.log(2)
            own_share = np.exp(own - both)
        levels.append(Level(depth, nodes, counts, log_weighted, own_share))
    return levels


def predict(levels: list[Level], nodes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """The probability of each bit, mixed from its leaf up to the root."""
    probability = 0.5
    for level in levels:
        at = np.searchsorted(level.nodes, ancestors_at_depth(nodes, level.depth))
        own = (level.counts[bits, at] + 0.5) / (level.counts.sum(axis=0)[at] + 1)
        share = level.own_share[at]
        probability = share * own + (1 - share) * probability
    return probability
