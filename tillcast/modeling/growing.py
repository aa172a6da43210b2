"""Growing regression trees from histograms, inside the tasks that hold the rows.

Each task holds its share of the rows, one byte a value. For every level of a
tree, all tasks add up the histograms of the level's nodes and then choose the
same splits, so only histograms travel, never rows. A node's larger child isn't
counted: its histogram is the parent's less the smaller child's.

Counting is most of the work. Features with few bins are therefore counted
together, by their joint bins, and each one's histogram is read off the result.
Rows aren't moved or listed by node either. Each has its place in the current
level, and a split is one comparison of a whole column of bins.
Values are rounded so finely that their sums are exact, so trees don't depend on
the order of the rows or on the number of tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

CHUNK = 1 << 15
JOINT_BINS = 1 << 12
FEW_ROWS = 1 << 11
FEW_NODES = 1 << 6
COMPARED_AT_ONCE = 1 << 16
LEAF = -1


@dataclass(frozen=True)
class Growth:
    """How to grow an ensemble: boosted trees, or with ``forest`` independent trees on resampled rows."""

    num_trees: int
    max_depth: int
    learning_rate: float
    seed: int
    bins: int
    forest: bool = False

    @property
    def shrinkage(self) -> float:
        """Rows of value 0 that each leaf counts besides its own."""
        return 0.0 if self.forest else 1.0


@dataclass
class Tree:
    """Nodes from the root, 0; a leaf's feature is ``LEAF``."""

    feature: np.ndarray
    bin: np.ndarray
    missing_left: np.ndarray
    left: np.ndarray
    right: np.ndarray
    gain: np.ndarray
    rows: np.ndarray
    value: np.ndarray


def best_splits(sums: np.ndarray, allowed: np.ndarray, shrinkage: float) -> tuple[np.ndarray, ...]:
    """Each node's best split: gain, feature, last bin to the left, whether missing values go left, and the value sum
    and rows to the left.

    ``sums`` holds value sums and row counts by node, feature and bin; the last
    bin is that of missing values. Gain is by how much the squared error falls.
    """
    missing = sums[..., -1:]
    left = np.cumsum(sums[..., :-1], axis=-1)
    total = left[..., -1:] + missing
    best = None
    for to_left in (False, True):
        near = left + missing if to_left else left
        far = total - near
        with np.errstate(divide="ignore", invalid="ignore"):
            score = near[0] ** 2 / (near[1] + shrinkage) + far[0] ** 2 / (far[1] + shrinkage)
        score = np.where((near[1] > 0.5) & (far[1] > 0.5) & allowed, score, -np.inf).reshape(len(score), -1)
        at = score.argmax(axis=1)
        here = np.arange(len(at)), at
        found = score[here], at, np.full(len(at), to_left), *(x.reshape(len(at), -1)[here] for x in near)
        best = found if best is None else [np.where(found[0] > best[0], new, old) for new, old in zip(found, best)]
    whole = total[:, :, 0, 0]
    gain = best[0] - whole[0] ** 2 / (whole[1] + shrinkage)
    feature, last = np.divmod(best[1], sums.shape[-1] - 1)
    return gain, feature, last, *best[2:]


def joint_features(sizes: np.ndarray) -> list[list[int]]:
    """Groups of features with at most ``JOINT_BINS`` joint bins each, for features with ``sizes`` bins."""
    groups: list[tuple[int, list[int]]] = []
    for feature in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[feature])
        for i, (bins, members) in enumerate(groups):
            if bins * size <= JOINT_BINS:
                groups[i] = bins * size, [*members, feature]
                break
        else:
            groups.append((size, [feature]))
    return [members for _, members in groups]


class Grower:
    """One task's rows: ``codes`` (a bin for each value), labels, and which rows train and which only measure errors."""

    def __init__(self, codes: np.ndarray, label: np.ndarray, trains: np.ndarray, edges: np.ndarray, how: Growth,
                 add_up: Callable[[np.ndarray], np.ndarray], share: int):
        self.how, self.add_up, self.share = how, add_up, share
        self.order = np.argsort(~trains, kind="stable")  # rows that train come first
        self.trained = int(trains.sum())
        self.codes, self.label = np.ascontiguousarray(codes[self.order].T), label[self.order]
        self.width = codes.shape[1]
        self.offsets = np.arange(self.width)[:, None] * how.bins
        self.usable = np.arange(how.bins - 1) < edges[:, None]
        self.place = np.zeros(len(label), np.min_scalar_type(2 ** how.max_depth - 1))
        # Bins in use: one more than edges, and the last one, of missing values.
        self.sizes = edges + 2
        self.in_use = np.arange(how.bins) <= edges[:, None]
        self.in_use[:, -1] = True
        self.joint = []
        for features in joint_features(self.sizes):
            code = np.zeros(self.trained, np.uint16)
            for f in features:
                code *= np.uint16(self.sizes[f])
                code += np.minimum(self.codes[f, :self.trained], np.uint8(self.sizes[f] - 1))
            self.joint.append((features, code))
        self.root_counts = None

    def _count_jointly(self, rows: np.ndarray | None, value: np.ndarray, weight: np.ndarray | None) -> np.ndarray:
        """Value sums and counts by feature and bin, of some training rows or of all."""
        sums = [np.zeros((2, *self.sizes[features])) for features, _ in self.joint]
        known = self.root_counts if rows is None and weight is None else None
        for start in range(0, self.trained if rows is None else len(rows), CHUNK):
            def pick(column: np.ndarray) -> np.ndarray:
                if rows is None:
                    return column[start:min(start + CHUNK, self.trained)]
                return column.take(rows[start:start + CHUNK], mode="clip")
            values, weights = pick(value), None if weight is None else pick(weight)
            for total, (_, code) in zip(sums, self.joint):
                at, size = pick(code).astype(np.intp), total[0].size
                total[0] += np.bincount(at, values, size).reshape(total[0].shape)
                if known is None:
                    total[1] += np.bincount(at, weights, size).reshape(total[1].shape)
        out = np.zeros((2, self.width, self.how.bins))
        for total, (features, _) in zip(sums, self.joint):
            for i, f in enumerate(features):
                one = total.sum(axis=tuple(1 + j for j in range(len(features)) if j != i))
                out[:, f, :self.sizes[f] - 1], out[:, f, -1] = one[:, :-1], one[:, -1]
        if known is not None:
            out[1] = known
        elif rows is None and weight is None:
            self.root_counts = out[1].copy()
        return out

    def _histograms(self, nodes: list[np.ndarray | None], value: np.ndarray, weight: np.ndarray | None) -> np.ndarray:
        """Value sums and counts of all tasks by node, feature and bin; ``nodes`` has each node's training rows (None: all)."""
        out = np.zeros((2, len(nodes), self.width, self.how.bins))
        few = [i for i, rows in enumerate(nodes) if rows is not None and len(rows) < FEW_ROWS]
        for i in set(range(len(nodes))).difference(few):
            out[:, i] = self._count_jointly(nodes[i], value, weight)
        for start in range(0, len(few), 16):
            some = few[start:start + 16]
            rows = np.concatenate([nodes[i] for i in some])
            slot = np.repeat(np.arange(len(some)) * (self.width * self.how.bins), [len(nodes[i]) for i in some])
            at, size = (self.codes[:, rows] + self.offsets + slot).ravel(), len(some) * self.width * self.how.bins
            counts = np.bincount(at, None if weight is None else np.tile(weight[rows], self.width), size)
            both = np.stack([np.bincount(at, np.tile(value[rows], self.width), size), counts])
            out[:, some] = both.reshape(2, len(some), self.width, self.how.bins)
        out[..., self.in_use] = self.add_up(out[..., self.in_use])
        return out

    def _allowed(self, number: int, depth: int, nodes: int) -> np.ndarray:
        if not self.how.forest:
            return self.usable
        order = np.random.default_rng([self.how.seed, number, depth]).random((nodes, self.width)).argsort(axis=1)
        return self.usable & (order < -(-self.width // 3))[..., None]

    def _descend(self, at: np.ndarray, feature: np.ndarray, last: np.ndarray, missing_left: np.ndarray) -> None:
        """Take all rows a level down, from place i to place 2 * i, or to the next one if they go right.

        ``at`` has the places of the nodes that are split; the rows of others count as going left.
        """
        missing, many = np.uint8(self.how.bins - 1), len(at) > FEW_NODES
        splits = list(zip(at.tolist(), feature.tolist(), last.astype(np.uint8), missing_left.tolist()))
        if many:
            which = np.full(at.max() + 2, -1)
            which[at] = np.arange(len(at))
        # New arrays for every comparison would take longer than the comparisons.
        buffers = np.empty((3, COMPARED_AT_ONCE), bool)
        for start in range(0, len(self.place), COMPARED_AT_ONCE):
            place = self.place[start:start + COMPARED_AT_ONCE]
            if many:
                split = which.take(place, mode="clip")
                codes = self.codes[feature[split], np.arange(start, start + len(place))]
                right = (split >= 0) & (codes > last[split]) & ~(missing_left[split] & (codes == missing))
            else:
                right, goes, holds = buffers[:, :len(place)]
                right[:] = False
                for node, f, upto, stays in splits:
                    codes = self.codes[f, start:start + len(place)]
                    np.greater(codes, upto, out=goes)
                    if stays:
                        goes &= np.not_equal(codes, missing, out=holds)
                    goes &= np.equal(place, node, out=holds)
                    right |= goes
            place += place
            place += right.view(np.uint8)

    def _rows_at(self, places: np.ndarray) -> list[np.ndarray]:
        """The training rows at each of some places."""
        wanted, found = np.zeros(places.max() + 2, bool), []
        wanted[places] = True
        for start in range(0, self.trained, CHUNK):
            # Places beyond the last wanted one fall on the entry after it.
            here = wanted.take(self.place[start:min(start + CHUNK, self.trained)], mode="clip")
            found.append(np.flatnonzero(here) + start)
        rows = np.concatenate(found) if found else np.zeros(0, np.intp)
        here = self.place.take(rows, mode="clip")
        ends = np.cumsum(np.bincount(here, minlength=len(wanted)))
        rows = rows.take(np.argsort(here, kind="stable"))
        return [rows[ends[p - 1] if p else 0:ends[p]] for p in places.tolist()]

    def tree(self, number: int, value: np.ndarray, weight: np.ndarray | None) -> tuple[Tree, np.ndarray]:
        """A tree for ``value``, and the leaf at each place where rows are then."""
        how = self.how
        most = 2 ** (how.max_depth + 1)
        feature, last, left = np.full(most, LEAF), np.zeros(most, np.int64), np.zeros(most, np.int64)
        missing_left, gain, count = np.zeros(most, bool), np.zeros(most), 1
        totals = np.zeros((2, most))
        weighted = value if weight is None else value * weight
        sums = self._histograms([None], weighted, weight)
        totals[:, 0] = sums[:, 0, 0].sum(axis=-1)
        self.place[:] = 0
        level, places, node_at = np.array([0]), np.array([0]), np.array([0])
        for depth in range(how.max_depth):
            found = best_splits(sums, self._allowed(number, depth, len(level)), how.shrinkage)
            # Less than rounding errors isn't a gain.
            size = np.abs(sums[0, :, 0]).sum(axis=1) ** 2 / np.maximum(sums[1, :, 0].sum(axis=1), 1)
            split = np.flatnonzero(found[0] > 1e-9 * size)
            if not len(split):
                break
            parents, below = level[split], count + 2 * np.arange(len(split))
            gain[parents], feature[parents], last[parents], missing_left[parents] = (f[split] for f in found[:4])
            left[parents] = below
            count += 2 * len(split)
            totals[:, below] = np.stack(found[4:])[:, split]
            totals[:, below + 1] = totals[:, parents] - totals[:, below]
            places = places[split]
            self._descend(places, feature[parents], last[parents], missing_left[parents])
            places, node_at = 2 * places, np.repeat(node_at, 2)
            node_at[places], node_at[places + 1] = below, below + 1
            if depth + 1 == how.max_depth:
                break
            right_is_small = totals[1, below] > totals[1, below + 1]
            counted = self._histograms(self._rows_at(places + right_is_small), weighted, weight)
            rest = sums[:, split] - counted
            is_left = ~right_is_small[None, :, None, None]
            sums = np.stack([np.where(is_left, counted, rest), np.where(is_left, rest, counted)], axis=2)
            sums = sums.reshape(2, -1, self.width, how.bins)
            level, places = (np.stack([x, x + 1], axis=1).ravel() for x in (below, places))
        rows = totals[1, :count]
        if weight is not None:
            here = np.bincount(self.place[:self.trained], minlength=len(node_at))
            rows = self.add_up(np.bincount(node_at, here, count))
            for node in range(count - 1, -1, -1):
                if feature[node] != LEAF:
                    rows[node] = rows[left[node]] + rows[left[node] + 1]
        cut = slice(0, count)
        inner = feature[cut] != LEAF
        leaf = totals[0, cut] / np.maximum(totals[1, cut] + how.shrinkage, 1e-300)
        return Tree(feature[cut], last[cut], missing_left[cut], left[cut], np.where(inner, left[cut] + 1, 0), gain[cut],
                    rows.astype(np.int64), np.where(inner, np.nan, leaf)), node_at

    def ensemble(self) -> tuple[float, int, list[Tree], np.ndarray]:
        """The mean training label, the training rows, the trees, and the mean error of the other rows after each tree."""
        how, trained = self.how, self.label[:self.trained]
        total, rows = self.add_up(np.array([trained.sum(), float(len(trained))]))
        mean = total / max(rows, 1)
        start = 0.0 if how.forest else mean
        # No sum of values gets larger than this: squared errors only fall from tree to tree.
        largest = np.sqrt(rows * self.add_up(np.array([((trained - start) ** 2).sum()]))[0])
        coarse = 2.0 ** (np.ceil(np.log2(largest)) + 2) if 0 < largest < 1e300 else 0.0
        trees, errors = [], np.zeros((how.num_trees + 1, 1))
        guess, value = np.full(len(self.label), start), np.empty(len(self.label))
        for number in range(how.num_trees):
            # Adding and taking away a large power of two leaves multiples of a small one, whose sums are exact.
            np.subtract(self.label, 0.0 if how.forest else guess, out=value)
            value += coarse
            value -= coarse
            draw = None
            if how.forest:
                draw = np.random.default_rng([how.seed, number, self.share]).poisson(1.0, len(self.label)).astype(float)
                draw = draw[self.order]
            tree, node_at = self.tree(number, value, draw)
            if not how.forest:
                tree.value *= how.learning_rate
            step = tree.value[node_at]
            for first in range(0, len(guess), CHUNK):
                guess[first:first + CHUNK] += step.take(self.place[first:first + CHUNK], mode="clip")
            now = guess[self.trained:] / (number + 1 if how.forest else 1)
            if how.forest:
                tree.value /= how.num_trees
            trees.append(tree)
            errors[number] = np.abs(self.label[self.trained:] - now).sum()
        errors[-1] = len(self.label) - self.trained
        errors = self.add_up(errors)
        return float(mean), int(rows), trees, errors[:-1, 0] / max(errors[-1, 0], 1)
