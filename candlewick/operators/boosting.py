"""A three-class gradient booster on histograms, small enough to fit inside a task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

CLASSES = 3
ROUNDS = 150
DEPTH = 5
LEARNING_RATE = 0.03
BINS = 256
BLOCK_ROWS = 16_384  # scored at once, few enough to stay in a processor's cache
PENALTY = 1.0  # on leaf weights; also the least weight of a leaf


@dataclass(frozen=True)
class Forest:
    """Trees as complete binary heaps: one row per tree, classes in turn."""

    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray

    def _masks(self, cuts: list[np.ndarray]) -> list[list[np.ndarray]]:
        """Per tree and feature, by bin between ``cuts``: one bit for each leaf that the tests of this feature leave."""
        nodes = self.feature.shape[1]
        level = np.log2(np.arange(nodes) + 1).astype(int)
        width = 2 ** (DEPTH - level)  # leaves below a node, of which its left child has half
        first, leaf = (np.arange(nodes) + 1 - 2**level) * width, np.arange(2**DEPTH)
        below = (leaf >= first[:, None]) & (leaf < (first + width)[:, None])
        on_left = leaf < (first + width // 2)[:, None]
        bits = 2 ** leaf.astype(np.uint64)
        if_left, if_right = (((~below | side) * bits).sum(axis=1).astype(np.uint32)[:, None] for side in (on_left, ~on_left))
        masks = []
        for feature, limit in zip(self.feature, self.limit):
            own = [np.flatnonzero(feature == f) for f in range(len(cuts))]
            right = [np.arange(len(cut) + 1) > np.searchsorted(cut, limit[n])[:, None] for n, cut in zip(own, cuts)]
            masks.append([np.bitwise_and.reduce(np.where(r, if_right[n], if_left[n]), axis=0) for n, r in zip(own, right)])
        return masks

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The class with the largest score per row; the smallest class on a tie.

        A row's leaf is the only one that the tests of all features leave, so a
        tree takes one look-up per feature instead of one walk per row.
        """
        x = np.where(np.isnan(x), -np.inf, x)
        cuts = [np.unique(self.limit[self.feature == f]) for f in range(x.shape[1])]
        masks, found = self._masks(cuts), np.zeros(len(x), dtype=np.int32)
        for start in range(0, len(x), BLOCK_ROWS):
            block = x[start : start + BLOCK_ROWS]
            codes = [np.searchsorted(cut, column, side="left") for cut, column in zip(cuts, block.T)]
            scores = np.zeros((CLASSES, len(block)))
            for i, (tree, leaf) in enumerate(zip(masks, self.leaf)):
                left = np.bitwise_and.reduce([mask.take(code) for mask, code in zip(tree, codes)])
                scores[i % CLASSES] += leaf.take(np.frexp(left.astype(np.float32))[1] - 1)
            found[start : start + BLOCK_ROWS] = scores.argmax(axis=0)
        return found


def _tree(codes: np.ndarray, cuts: list[np.ndarray], g: np.ndarray, h: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, ...]:
    """One tree and each row's leaf. ``codes`` holds the bins by feature; ``keys`` is working space of the same shape."""
    feature = np.zeros(2**DEPTH - 1, dtype=np.int32)
    limit = np.full(2**DEPTH - 1, np.inf)
    at, step = np.zeros(len(g), dtype=np.int64), np.empty(len(g), dtype=np.int64)
    for level in range(DEPTH):
        nodes = 2**level
        gain, cut = np.zeros((len(codes), nodes)), np.zeros((len(codes), nodes), dtype=np.int64)
        np.multiply(at, BINS, out=step)
        np.add(codes, step, out=keys)
        for f, key in enumerate(keys):
            left_g, left_h = (np.bincount(key, w, nodes * BINS).reshape(nodes, BINS).cumsum(axis=1) for w in (g, h))
            all_g, all_h = left_g[:, -1:], left_h[:, -1:]
            right_g, right_h = all_g - left_g, all_h - left_h
            better = left_g**2 / (left_h + PENALTY) + right_g**2 / (right_h + PENALTY) - all_g**2 / (all_h + PENALTY)
            better[(left_h < PENALTY) | (right_h < PENALTY)] = 0
            cut[f] = better.argmax(axis=1)
            gain[f] = better.max(axis=1)
        best = gain.argmax(axis=0)
        own = np.arange(nodes)
        split = gain[best, own] > 1e-9
        place = np.where(split, cut[best, own], BINS)
        feature[nodes - 1 : 2 * nodes - 1] = best
        limit[nodes - 1 : 2 * nodes - 1] = [cuts[f][c] if s else np.inf for f, c, s in zip(best, place, split)]
        at *= 2
        right = np.arange(BINS) > place[:, None]
        for f in np.unique(best[split]):
            # One look-up per row tells whether its node splits by this feature and sends its bin to the right.
            at += np.take((right & (best == f)[:, None]).astype(np.int64).ravel(), keys[f], out=step, mode="clip")
    sums = [np.bincount(at, w, 2**DEPTH) for w in (g, h)]
    return feature, limit, -LEARNING_RATE * sums[0] / (sums[1] + PENALTY), at


def _limits(column: np.ndarray) -> np.ndarray:
    """Up to 254 places to split at, each half way between two neighbouring values."""
    values = np.unique(column)
    below = np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1], method="lower"))
    after = values[np.minimum(np.searchsorted(values, below, side="right"), len(values) - 1)]
    return (below + after) / 2


def _always(present: np.ndarray) -> Forest:
    """A forest that predicts the class in ``present``, or class 0 if there is none."""
    leaf = np.zeros((CLASSES, 2**DEPTH))
    leaf[present] = 1
    return Forest(np.zeros((CLASSES, 2**DEPTH - 1), dtype=np.int32), np.full((CLASSES, 2**DEPTH - 1), np.inf), leaf)


def fit_counts(codes: np.ndarray, cuts: list[np.ndarray], counts: np.ndarray, rounds: int = ROUNDS) -> Forest:
    """Fit on rows that are already binned and counted.

    ``codes`` holds the bins by feature: how many of the feature's ascending
    ``cuts`` lie below the value. ``counts`` has one row per combination of bins,
    with the number of rows of each class.
    """
    present = np.flatnonzero(counts.sum(axis=0))
    if len(present) < 2:
        return _always(present)
    codes, total, by_class = np.ascontiguousarray(codes, dtype=np.int64), counts.sum(axis=1), np.ascontiguousarray(counts.T)
    scores, keys, trees = np.zeros(by_class.shape), np.empty_like(codes), []
    for _ in range(rounds):
        chance = np.exp(scores - scores.max(axis=0))
        chance /= chance.sum(axis=0)
        for c, p in enumerate(chance):
            *tree, leaf_of = _tree(codes, cuts, total * p - by_class[c], total * 2 * p * (1 - p), keys)
            scores[c] += tree[2][leaf_of]
            trees.append(tree)
    return Forest(*(np.stack(part) for part in zip(*trees)))


def fit_forest(x: np.ndarray, y: np.ndarray, rounds: int = ROUNDS) -> Forest:
    """Fit on rows ``x`` with classes ``y`` (0 to 2).

    Missing values count as smaller than any other. With one class only, or no
    row at all, the forest predicts that class, or class 0.
    """
    present = np.unique(y)
    if len(present) < 2:
        return _always(present)
    x = np.where(np.isnan(x), -np.inf, x)
    cuts = [_limits(column) for column in x.T]
    codes = np.stack([np.searchsorted(cut, column, side="left") for cut, column in zip(cuts, x.T)])
    return fit_counts(codes, cuts, np.eye(CLASSES)[y], rounds)
