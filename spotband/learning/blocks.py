"""Blocks of binned examples and histogram aggregation for level-wise gradient boosting.

Spark caches the blocks and aggregates their *histograms*: the training row count, total weight and
weighted residual sum per node, feature and bin. Sums use fixed-point integers (multiples of
``1 / scale``), so they do not depend on how the rows are partitioned. Node n has children 2n and 2n + 1.
"""

from collections.abc import Hashable, Iterable, Iterator, Mapping, Sequence
from functools import cache
from itertools import groupby
from math import ceil
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import SparkSession

from spotband.functions.regimes import MIN_PROBABILITY
from spotband.learning.trees import LEAF, VALUES

ROOT_NODE_ID = 1
BLOCK_ROWS = 1 << 16
# Task startup costs as much as aggregating several blocks, so tasks are as large as these two limits allow.
ROWS_PER_TASK = 2_000_000
VALUES_PER_TASK = 50_000_000
# Feature count to assume when the actual count is unknown.
DEFAULT_NUM_FEATURES = 100
# Margins are cached between rounds and checkpointed only to truncate their lineage.
CHECKPOINT_INTERVAL = 25
# Up to this depth there are so few nodes that a boolean mask over all rows is faster than row indices.
MASKED_LEVELS = 6
# A feature is sparse in a block if one bin holds more than this fraction of the rows.
SPARSE_THRESHOLD = 1 / 3
# Sentinel margin index for the aggregates that need no margin: row count and total weight.
SIZES = -1


class Node(NamedTuple):
    """A tree node with its training row count, total weight, mean residual and optional split."""

    rows: int = 0
    weight: float = 0.0
    mean: float = 0.0
    feature: int = LEAF
    bin: int | None = None
    gain: float | None = None


# One round's trees keyed by booster, and histograms keyed by (booster, node ID). Within a single
# model, the booster key is its class label.
Trees = dict[Hashable, dict[int, Node]]
Histograms = dict[tuple[Hashable, int], np.ndarray]
# The splits from the root to a node, each as (feature, bin, is_right).
Path = tuple[tuple[int, int, bool], ...]
# A margin index within a block, and the (path, increment) pair for each leaf.
MarginUpdate = tuple[int, tuple[tuple[Path, float], ...]]


class Block(NamedTuple):
    """A batch of examples stored along the last axis, with ``bins`` indexed by feature.

    A *cohort* is a group of rows that share a label and have reached the same leaf in every tree so far.
    Their margins are equal, so ``margins`` stores one value per cohort for each label in ``targets``.
    See :meth:`packed` for ``usual`` and ``layers``.
    """

    weights: Mapping[int, float]
    targets: tuple[int, ...]
    bins: np.ndarray
    labels: np.ndarray
    trains: np.ndarray
    cohorts: np.ndarray
    cohort_labels: np.ndarray
    margins: np.ndarray
    usual: tuple[tuple[int, int], ...] = ()
    layers: tuple[np.ndarray, ...] = ()

    @classmethod
    def of(
        cls,
        rows: pa.Table | pa.RecordBatch,
        bin_edges: Sequence,
        weights: Mapping[int, float],
    ) -> "Block":
        """Build a block from Arrow rows with ``label``, ``trains`` and ``values`` columns.

        A value's bin index is the number of bin edges strictly below it.
        """
        values = pc.list_flatten(rows[VALUES]).to_numpy().reshape(len(rows), -1).T
        bins = np.empty(values.shape, np.min_scalar_type(max(map(len, bin_edges))))
        for feature, feature_edges in enumerate(bin_edges):
            bins[feature] = np.searchsorted(feature_edges, values[feature])
        labels = np.asarray(rows["label"]).astype(np.int16)
        is_train = np.asarray(rows["trains"])
        cohorts, num_cohorts = _renumbered(labels)
        cohort_labels = np.empty(num_cohorts, labels.dtype)
        margins = np.zeros((len(weights), num_cohorts))
        cohort_labels[cohorts] = labels
        return cls(
            weights,
            tuple(weights),
            bins,
            labels,
            is_train,
            cohorts,
            cohort_labels,
            margins,
        )

    @classmethod
    def merged(cls, blocks: Sequence["Block"]) -> "Block":
        """Concatenate blocks that have the same class weights."""
        weights, targets, *arrays, _, _ = zip(*blocks, strict=True)
        combined = cls(
            weights[0],
            targets[0],
            *(np.concatenate(parts, axis=-1) for parts in arrays),
        )
        offsets = np.cumsum([0, *(block.margins.shape[1] for block in blocks[:-1])])
        cohorts = combined.cohorts + offsets.repeat(
            [len(block.labels) for block in blocks]
        )
        return combined._replace(
            cohorts=cohorts.astype(np.min_scalar_type(combined.margins.shape[1]))
        )

    def packed(self, num_bins: int) -> "Block":
        """Return the block in a sparse layout for building histograms with ``num_bins`` bins.

        Each sparse feature's most frequent bin is stored in ``usual`` as its default bin. That bin is
        skipped during aggregation and recovered by subtracting the other bins from the total. Layer k
        holds each row's k-th non-default histogram cell. Rows are sorted by descending number of
        non-default cells, so layers have no gaps.
        """
        counts = (np.bincount(feature_bins) for feature_bins in self.bins)
        default_bins = {
            i: int(c.argmax())
            for i, c in enumerate(counts)
            if c.max() > SPARSE_THRESHOLD * c.sum()
        }
        cells = np.empty(
            (len(default_bins), len(self.labels)),
            np.min_scalar_type(len(self.bins) * (num_bins + 1)),
        )
        cell_counts = np.zeros(len(self.labels), np.intp)
        for feature, default_bin in default_bins.items():
            rows = np.flatnonzero(self.bins[feature] != default_bin)
            cells[cell_counts[rows], rows] = self.bins[feature].take(rows) + np.intp(
                feature * (num_bins + 1)
            )
            cell_counts[rows] += 1
        order = np.argsort(-cell_counts, kind="stable")
        layers = tuple(
            cells[k].take(order[: np.count_nonzero(cell_counts > k)])
            for k in range(cell_counts.max())
        )
        row_arrays = (
            arr.take(order, axis=-1)
            for arr in (self.bins, self.labels, self.trains, self.cohorts)
        )
        cohort_arrays = self.cohort_labels, self.margins
        return Block(
            self.weights,
            self.targets,
            *row_arrays,
            *cohort_arrays,
            tuple(default_bins.items()),
            layers,
        )

    def sums(
        self,
        part_keys: Iterable[tuple[Path, int]],
        round_number: int,
        num_bins: int,
        scale: int,
    ) -> Histograms:
        """Aggregate histogram parts by (path, margin index), skipping paths with no training rows here.

        The first round fits labels of -1 and 1. Later rounds fit the negative gradient of the log loss.
        """
        weights = np.array(
            [self.weights.get(label, 0.0) for label in range(max(self.weights) + 1)]
        )
        result = {}
        path_cache = {(): self.trains}
        width = num_bins + 1
        sparse_features, default_bins = np.array(self.usual, np.intp).reshape(-1, 2).T
        labels = self.cohort_labels
        num_cells = len(self.bins) * width
        multipliers = weights.take(labels, mode="clip") * (4 if round_number else 2)

        @cache
        def compute_residuals(margin: int) -> np.ndarray:
            return _to_fixed_point(
                multipliers
                * (
                    (labels == self.targets[margin])
                    - _margins_to_probabilities(self.margins[margin])
                ),
                scale,
            )

        def fill_default_bins(cell_sums: np.ndarray, totals: np.ndarray) -> np.ndarray:
            histogram = cell_sums.reshape(-1, len(self.bins), width)
            histogram[:, sparse_features, default_bins] = (
                totals[:, None] - histogram.sum(2)[:, sparse_features]
            )
            return histogram

        for path, keys in groupby(sorted(part_keys), itemgetter(0)):
            if not len(rows := _to_row_indices(self._reach(path, path_cache))):
                continue
            margins, cohorts = {margin for _, margin in keys}, self.cohorts.take(
                rows
            ).astype(np.intp)
            residuals = {
                margin: compute_residuals(margin).take(cohorts)
                for margin in margins - {SIZES}
            }
            residual_sums = {
                margin: np.zeros(num_cells, np.int64) for margin in residuals
            }
            if SIZES in margins:
                row_labels = self.labels.take(rows).astype(np.intp)
                counts = np.zeros(len(weights) * num_cells, np.int64)
                offsets = row_labels * num_cells
            for cells in self._cells(rows, width):
                for margin, row_residuals in residuals.items():
                    np.add.at(residual_sums[margin], cells, row_residuals[: len(cells)])
                if SIZES in margins:
                    np.add.at(counts, cells + offsets[: len(cells)], 1)
            for margin, row_residuals in residuals.items():
                result[path, margin] = fill_default_bins(
                    residual_sums[margin], row_residuals.sum(keepdims=True)
                )
            if SIZES in margins:
                # Weights are per class, so the weight sums can be derived from the per-label counts.
                label_counts = fill_default_bins(
                    counts, np.bincount(row_labels, minlength=len(weights))
                ).swapaxes(0, 1)
                result[path, SIZES] = np.stack(
                    [
                        label_counts.sum(1),
                        _to_fixed_point(weights, scale) @ label_counts,
                    ]
                )
        return result

    def histograms(
        self,
        trees: Trees,
        nodes: Iterable[tuple[int, int]],
        round_number: int,
        num_bins: int,
        scale: int,
    ) -> Histograms:
        """Compute histograms for one model's leaf ``nodes``, skipping those with no training rows here."""
        parts = {
            (label, n): get_histogram_parts(trees[label], n, self.targets.index(label))
            for label, n in nodes
        }
        part_sums = self.sums(
            {key for keys in parts.values() for key in keys},
            round_number,
            num_bins,
            scale,
        )
        return assemble_histograms(parts, part_sums)

    def moved(self, updates: Sequence[MarginUpdate]) -> "Block":
        """Return the block with one margin per update. Several updates may share a source margin."""
        source_margins = [margin for margin, _ in updates]
        keys = self.cohorts
        cardinality = len(self.cohort_labels)
        leaf_indices = []
        for _, leaves in updates:
            if cardinality * len(leaves) > np.iinfo(np.int64).max:
                keys, cardinality = _renumbered(keys)
            leaf_indices.append(self._ends([path for path, _ in leaves]))
            keys = keys * np.int64(len(leaves)) + leaf_indices[-1]
            cardinality = cardinality * len(leaves)
        cohorts, cardinality = _renumbered(keys)
        representative_rows = np.empty(cardinality, np.intp)
        representative_rows[cohorts.astype(np.intp)] = np.arange(len(cohorts))
        parents = self.cohorts.take(representative_rows)
        margins = self.margins[source_margins].take(parents, axis=1)
        labels = self.cohort_labels.take(parents)
        for margin, row_leaves, (_, leaves) in zip(
            margins, leaf_indices, updates, strict=True
        ):
            margin += np.take(
                [value for _, value in leaves], row_leaves.take(representative_rows)
            )
        targets = tuple(self.targets[source] for source in source_margins)
        return self._replace(
            targets=targets, cohorts=cohorts, cohort_labels=labels, margins=margins
        )

    def advanced(self, trees: Trees, step_size: float) -> "Block":
        """Return the block with its margins updated by one boosting round of a single model."""
        return self.moved(
            [
                get_margin_update(trees[label], margin, step_size)
                for margin, label in enumerate(self.targets)
            ]
        )

    def losses(self, scale: int) -> tuple[int, int]:
        """Return the total multi-class log loss of the training rows and of the held-out rows."""
        class_probs = _margins_to_probabilities(self.margins)
        labels = self.cohort_labels
        label_prob = (class_probs * np.equal.outer(self.targets, labels)).sum(0)
        total = class_probs.sum(0)
        normalized_prob = np.divide(
            label_prob, total, out=np.zeros_like(label_prob), where=total > 0
        )
        loss = _to_fixed_point(
            -np.log(np.maximum(normalized_prob, MIN_PROBABILITY)), scale
        ).take(self.cohorts)
        return int(loss[self.trains].sum()), int(loss[~self.trains].sum())

    def _cells(self, rows: np.ndarray, width: int) -> Iterator[np.ndarray]:
        """Yield histogram cell indices for ``rows``, skipping default bins.

        ``rows`` must be sorted in ascending order. Each yielded array covers a prefix of ``rows``.
        """
        for feature in set(range(len(self.bins))) - dict(self.usual).keys():
            yield self.bins[feature].take(rows) + np.intp(feature * width)
        for layer in self.layers:
            if prefix_len := rows.searchsorted(len(layer)):
                yield layer.take(rows[:prefix_len]).astype(np.intp)

    def _ends(self, paths: Sequence[Path]) -> np.ndarray:
        """Return the leaf that each row reaches, as an index into the tree's ``paths``."""
        leaf_indices = np.zeros(len(self.labels), np.min_scalar_type(len(paths)))
        path_cache = {(): np.ones(len(self.labels), bool)}
        for leaf_index, path in zip(
            np.arange(len(paths), dtype=leaf_indices.dtype), paths, strict=True
        ):
            if (rows := self._reach(path, path_cache)).dtype == bool:
                leaf_indices += rows.view(np.uint8) * leaf_index
            else:
                leaf_indices[rows] = leaf_index
        return leaf_indices

    def _reach(self, path: Path, reached: dict[Path, np.ndarray]) -> np.ndarray:
        """Return the rows that follow ``path``, memoized in ``reached``.

        The result is a boolean mask up to depth ``MASKED_LEVELS`` and row indices for deeper nodes.
        """
        if path not in reached:
            parent_rows, (feature, split_bin, is_right) = (
                self._reach(path[:-1], reached),
                path[-1],
            )
            compare = np.greater if is_right else np.less_equal
            if len(path) <= MASKED_LEVELS:
                reached[path] = parent_rows & compare(self.bins[feature], split_bin)
            else:
                rows = _to_row_indices(parent_rows)
                reached[path] = rows.compress(
                    compare(self.bins[feature].take(rows), split_bin)
                )
        return reached[path]


def init_trees(boosters: Iterable[Hashable]) -> Trees:
    """Create a root-only tree for each booster."""
    return {booster: {ROOT_NODE_ID: Node()} for booster in boosters}


def get_histogram_parts(
    tree: Mapping[int, Node], node_id: int, margin: int
) -> list[tuple[Path, int]]:
    """Return the keys of a node's histogram parts. Trees with the same path to the node share parts."""
    path = _get_node_path(tree, node_id)
    return [(path, SIZES), (path, margin)]


def assemble_histograms(
    parts: Mapping[tuple[Hashable, int], Sequence], part_sums: Histograms
) -> Histograms:
    """Concatenate each node's parts into a histogram, skipping nodes missing from ``part_sums``."""
    return {
        node: np.concatenate([part_sums[k] for k in keys])
        for node, keys in parts.items()
        if keys[0] in part_sums
    }


def get_margin_update(
    tree: Mapping[int, Node], margin: int, step_size: float
) -> MarginUpdate:
    """Convert a fitted tree's leaf values into a margin update, scaled by ``step_size``."""
    leaves = (
        (node_id, node)
        for node_id, node in sorted(tree.items())
        if node.feature == LEAF
    )
    return margin, tuple(
        (_get_node_path(tree, node_id), node.mean * step_size)
        for node_id, node in leaves
    )


def get_nodes_to_aggregate(trees: Trees, level: int) -> list[tuple[Hashable, int]]:
    """Return (booster, node ID) for each root at level 0, or the smaller of each sibling pair at ``level``."""
    return [
        (booster, node_id)
        for booster, tree in trees.items()
        for node_id in tree
        if node_id >> level == ROOT_NODE_ID
        and (
            not level
            or (tree[node_id].rows, node_id) < (tree[node_id ^ 1].rows, node_id ^ 1)
        )
    ]


def add_sibling_histograms(histograms: Histograms, parents: Histograms) -> Histograms:
    """Add each node's sibling histogram, derived by subtracting the node's histogram from its parent's."""
    return histograms | {
        (b, n ^ 1): parents[b, n // 2] - hist
        for (b, n), hist in histograms.items()
        if n != ROOT_NODE_ID
    }


def add_histograms(first: Histograms, second: Histograms) -> Histograms:
    """Merge two sets of histograms, summing those with the same key."""
    return first | {key: hist + first.get(key, 0) for key, hist in second.items()}


def split_nodes(
    trees: Trees, histograms: Histograms, min_rows: int, scale: int
) -> Trees:
    """Split each node that has a histogram, maximizing the reduction in weighted squared error.

    Ties are broken by lowest feature and bin index. A node with no improving split remains a leaf.
    """

    def make_leaf(stats: np.ndarray) -> Node:
        return Node(int(stats[0]), float(stats[1] / scale), float(stats[2] / stats[1]))

    updated_trees = {booster: dict(tree) for booster, tree in trees.items()}
    for (booster, node_id), hist in histograms.items():
        left = hist.cumsum(axis=2)
        total = left[:, :, -1:]
        right = total - left
        with np.errstate(divide="ignore", invalid="ignore"):
            gains = (
                left[1]
                / total[1]
                * right[1]
                * (left[2] / left[1] - right[2] / right[1]) ** 2
            )
        gains = np.where(
            (np.minimum(left[0], right[0]) >= min_rows) & (gains > 1), gains, 0
        )
        feature, split_bin = divmod(int(gains.argmax()), gains.shape[1])
        tree = updated_trees[booster]
        tree[node_id] = make_leaf(total[:, 0, 0])
        if gain := float(gains[feature, split_bin] / scale):
            tree[node_id] = tree[node_id]._replace(
                feature=feature, bin=split_bin, gain=gain
            )
            tree[2 * node_id], tree[2 * node_id + 1] = make_leaf(
                left[:, feature, split_bin]
            ), make_leaf(right[:, feature, split_bin])
    return updated_trees


def estimate_num_partitions(
    spark: SparkSession, rows: int, width: int = DEFAULT_NUM_FEATURES, beside: int = 0
) -> int:
    """Estimate the partition count for ``rows`` rows of ``width`` features.

    Use the smallest multiple of the core count that keeps tasks within the size limits, capped at one
    partition per block. ``beside`` is the row count of a concurrent job. If that job is larger, use only
    a proportional share of the cores, so that both jobs have similarly sized tasks.
    """
    cores = spark.sparkContext.defaultParallelism
    max_task_rows = min(ROWS_PER_TASK, VALUES_PER_TASK / width)
    if rows < beside:
        cores = max(1, round(cores * rows / beside))
    return min(
        ceil(rows / min(BLOCK_ROWS, max_task_rows)),
        cores * ceil(rows / max_task_rows / cores),
    )


def persist_blocks(blocks: RDD, rounds: int) -> RDD:
    """Persist the blocks, and checkpoint them every ``CHECKPOINT_INTERVAL`` completed ``rounds``.

    Blocks are already pickled, so a serialized storage level would only add deserialization and copying
    to every pass.
    """
    blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    if rounds and rounds % CHECKPOINT_INTERVAL == 0:
        blocks.checkpoint()
    return blocks


def _get_node_path(tree: Mapping[int, Node], node_id: int) -> Path:
    if node_id == ROOT_NODE_ID:
        return ()
    parent = tree[node_id // 2]
    return (
        *_get_node_path(tree, node_id // 2),
        (parent.feature, parent.bin, node_id % 2 == 1),
    )


def _to_row_indices(rows: np.ndarray) -> np.ndarray:
    return np.flatnonzero(rows) if rows.dtype == bool else rows


def _renumbered(keys: np.ndarray) -> tuple[np.ndarray, int]:
    """Dictionary-encode the keys, returning contiguous 0-based codes and the distinct count."""
    encoded = pc.dictionary_encode(keys)
    cardinality = len(encoded.dictionary)
    return (
        encoded.indices.to_numpy().astype(np.min_scalar_type(cardinality)),
        cardinality,
    )


def _margins_to_probabilities(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-2 * margins))


def _to_fixed_point(values: np.ndarray, scale: int) -> np.ndarray:
    return np.rint(values * scale).astype(np.int64)
