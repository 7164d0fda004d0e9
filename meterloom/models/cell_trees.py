"""Train tree ensembles on one meter's binned readings within a single task.

Spark ML fits one model per job, which does not scale to a million meters. Spark aggregates each meter's readings
into at most 32,768 cells (feature bin combinations), and this module fits the trees on those aggregates.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from meterloom.models.model import (
    BINS,
    LEARNING_RATE,
    MAX_DEPTH,
    TREE_COUNT,
    Node,
    Tree,
)

# Sentinel for no split: splitting after the last bin sends everything to the left child.
_NO_SPLIT = BINS - 1
_MIN_SPLIT_GAIN = 1e-12


class Cells(NamedTuple):
    """Binned training data: ``edges`` per feature, and the bin indices, reading count and mean voltage per cell."""

    edges: np.ndarray
    bins: np.ndarray
    counts: np.ndarray
    voltages: np.ndarray


class FittedEnsemble(NamedTuple):
    """A serialized tree ensemble and its prediction for each cell."""

    intercept: float
    trees: pa.StructArray
    predictions: np.ndarray


def fit_random_forest(cells: Cells, rng: np.random.Generator) -> FittedEnsemble:
    """Fit a random forest, bootstrapping the cell counts per tree and sampling one feature per split."""
    bootstrap_counts = rng.multinomial(
        cells.counts.sum(), cells.counts / cells.counts.sum(), size=TREE_COUNT
    )
    *nodes, tree_predictions = _grow_trees(
        cells.bins, bootstrap_counts, cells.voltages, rng
    )
    return FittedEnsemble(
        0.0,
        _serialize_trees(cells.edges, 1 / TREE_COUNT, *nodes),
        tree_predictions.mean(axis=0),
    )


def fit_boosted_trees(cells: Cells) -> FittedEnsemble:
    """Fit gradient-boosted trees, starting from the mean voltage and fitting each tree to the residuals."""
    mean = float(np.average(cells.voltages, weights=cells.counts))
    predictions = np.full(len(cells.counts), mean)
    trees = []
    for _ in range(TREE_COUNT):
        *nodes, (tree_predictions,) = _grow_trees(
            cells.bins, cells.counts[None], cells.voltages - predictions
        )
        predictions += LEARNING_RATE * tree_predictions
        trees.append(nodes)
    return FittedEnsemble(
        mean,
        _serialize_trees(cells.edges, LEARNING_RATE, *map(np.vstack, zip(*trees))),
        predictions,
    )


def _grow_trees(
    bins: np.ndarray,
    weights: np.ndarray,
    targets: np.ndarray,
    rng: np.random.Generator | None = None,
) -> list[np.ndarray]:
    """Fit one least-squares regression tree per row of ``weights``, growing all trees together level by level.

    Returns each node's split feature, last left bin and mean, followed by each tree's prediction for each cell.
    The node arrays have one row per tree, in which node n has children 2n + 1 and 2n + 2.
    """
    (num_features, num_cells), num_trees = bins.shape, len(weights)
    cell_stats = [
        np.tile(values, num_features).ravel()
        for values in (weights.astype(float), weights * targets)
    ]
    offsets = bins + BINS * np.arange(num_features)[:, None]
    cell_indices = np.arange(num_cells)
    node_ids, levels = (
        np.repeat(np.arange(num_trees), num_cells).reshape(num_trees, num_cells),
        [],
    )
    for num_nodes in num_trees * 2 ** np.arange(MAX_DEPTH):
        histogram_indices = (
            node_ids[:, None] * (num_features * BINS) + offsets
        ).ravel()
        histograms = (
            np.bincount(histogram_indices, stat, num_nodes * num_features * BINS)
            for stat in cell_stats
        )
        left_weight, left_total = (
            sums.reshape(num_nodes, num_features, BINS).cumsum(axis=2)
            for sums in histograms
        )
        weight = left_weight[..., -1:]
        total = left_total[..., -1:]
        # Weights are counts, so the divisor is at least 1 unless a child is empty, in which case the gain is zero.
        divisor = left_weight * (weight - left_weight) * weight
        gain = (left_total * weight - total * left_weight) ** 2 / np.where(
            divisor > 0, divisor, np.inf
        )
        if rng is not None:
            feature_draws = rng.random((num_nodes, num_features, 1)) * (
                gain.max(axis=2, keepdims=True) > _MIN_SPLIT_GAIN
            )
            gain *= feature_draws == feature_draws.max(axis=1, keepdims=True)
        gain = gain.reshape(num_nodes, -1)
        feature, split_bin = np.divmod(gain.argmax(axis=1), BINS)
        split_bin[~(gain.max(axis=1) > _MIN_SPLIT_GAIN)] = _NO_SPLIT
        levels.append((feature, split_bin, total[:, 0] / np.maximum(weight[:, 0], 1)))
        node_ids = 2 * node_ids + (
            bins[feature[node_ids], cell_indices] > split_bin[node_ids]
        )
    num_leaves = num_trees * 2**MAX_DEPTH
    weight, total = (
        np.bincount(node_ids.ravel(), stat.ravel(), num_leaves)
        for stat in (weights, weights * targets)
    )
    means = total / np.maximum(weight, 1)
    levels.append(
        (np.zeros(num_leaves, dtype=int), np.full(num_leaves, _NO_SPLIT), means)
    )
    return [
        *(
            np.hstack([level.reshape(num_trees, -1) for level in field])
            for field in zip(*levels)
        ),
        means[node_ids],
    ]


def _serialize_trees(
    edges: np.ndarray,
    weight: float,
    feature: np.ndarray,
    split_bin: np.ndarray,
    mean: np.ndarray,
) -> pa.StructArray:
    """Serialize the trees from ``_grow_trees`` as weights and node lists, dropping unreachable nodes."""
    is_split = split_bin != _NO_SPLIT
    is_reachable = np.insert(
        np.repeat(is_split[:, : 2**MAX_DEPTH - 1], 2, axis=1), 0, True, axis=1
    )
    right_child = 2 * is_split.cumsum(axis=1)
    fields = (
        feature,
        edges[feature, split_bin * is_split],
        right_child - 1,
        right_child,
    )
    columns = [
        pa.array(field[is_reachable], mask=~is_split[is_reachable]) for field in fields
    ]
    nodes = pa.StructArray.from_arrays(
        [*columns, pa.array(mean[is_reachable], mask=is_split[is_reachable])],
        Node._fields,
    )
    node_lists = pa.ListArray.from_arrays(
        np.append(0, is_reachable.sum(axis=1).cumsum()), nodes
    )
    return pa.StructArray.from_arrays(
        [np.full(len(mean), weight), node_lists], Tree._fields
    )
