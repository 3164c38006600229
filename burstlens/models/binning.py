"""Quantile binning of features and histogram-based split finding for decision trees."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# As in MLlib, use 32 bins per feature, with edges at the quantiles of 10,000 randomly sampled rows.
NUM_BINS = 32
BIN_SAMPLE_ROWS = 10_000

# Per node in a tree level: the split feature (-1 for a leaf) and split bin (last bin routed left).
type Level = tuple[np.ndarray, np.ndarray]


def compute_bin_edges(df: DataFrame, features: Sequence[str], seed: int) -> np.ndarray:
    """Return each feature's inclusive upper bin edges. The last bin and unused bins get ``inf``."""
    sample = df.orderBy(F.expr(f"xxhash64({seed:d}L, row_pos)"), "row_pos").limit(
        BIN_SAMPLE_ROWS
    )
    values = sample.selectExpr(*(f"double({name})" for name in features)).toArrow()
    return np.array(
        [_compute_feature_edges(column.to_numpy()) for column in values.columns]
    )


def to_bins(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Map a (rows, features) matrix to bin indices. Missing values go to the last bin."""
    bins = [
        np.searchsorted(col_edges[:-1], column)
        for col_edges, column in zip(edges, values.T)
    ]
    return np.column_stack(bins).astype(np.uint8)


def route_to_nodes(
    levels: Sequence[Level], bins: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Route rows through the tree and return each row's node index multiplied by ``NUM_BINS``.

    ``offsets`` gives each row's start in the flattened ``bins``. The nodes are the children of the
    last level's splits, plus a sentinel node for rows that already reached a leaf.
    """
    node_offsets = np.zeros(len(offsets), np.intp)
    for feature, split_bin in levels:
        is_split = np.append(feature >= 0, False)
        children = np.full((len(is_split), NUM_BINS), 2 * is_split.sum())
        goes_right = np.arange(NUM_BINS) > split_bin[is_split[:-1], None]
        children[is_split] = 2 * np.arange(len(goes_right))[:, None] + goes_right
        column = np.append(feature.clip(0), 0).repeat(NUM_BINS)
        node_offsets = (children * NUM_BINS).take(
            node_offsets + bins.take(offsets + column.take(node_offsets))
        )
    return node_offsets


def find_best_splits(counts: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, ...]:
    """Find each node's best split from row counts and target sums by node, feature and bin.

    Returns the feature, the last bin routed left, the gain (reduction in squared error), and the
    target means of the node and its two children. The gain is 0 if no split improves the node.
    """
    n_left = counts.cumsum(axis=2)
    left_sum = sums.cumsum(axis=2)
    n_total = n_left[:, :, -1:]
    total_sum = left_sum[:, :, -1:]
    denom = n_left * (n_total - n_left) * n_total
    gains = (left_sum * n_total - total_sum * n_left) ** 2 / np.where(
        denom > 0, denom, np.inf
    )
    nodes = np.arange(len(gains))
    feature, split_bin = np.divmod(
        gains.reshape(len(nodes), -1).argmax(axis=1), NUM_BINS
    )

    def get_totals(cumulative: np.ndarray) -> np.ndarray:
        parent = cumulative[nodes, feature, -1]
        left = cumulative[nodes, feature, split_bin]
        return np.column_stack([parent, left, parent - left])

    means = get_totals(left_sum) / np.where(
        get_totals(n_left) > 0, get_totals(n_left), np.nan
    )
    return feature, split_bin, gains[nodes, feature, split_bin], means


def _compute_feature_edges(values: np.ndarray) -> np.ndarray:
    """Place bin edges at midpoints between adjacent distinct values, using each at most once."""
    distinct, counts = np.unique(values[~np.isnan(values)], return_counts=True)
    edges = (distinct[:-1] + distinct[1:]) / 2
    if len(edges) >= NUM_BINS:
        cum_counts = counts.cumsum()
        steps = np.arange(1, NUM_BINS)
        midranks = (cum_counts[:-1] + cum_counts[1:]) / 2
        nearest = np.searchsorted(
            midranks, steps * cum_counts[-1] / NUM_BINS, side="right"
        )
        edge_indices = np.maximum.accumulate(nearest - steps) + steps
        edges = edges[edge_indices[edge_indices < len(edges)]]
    return np.pad(edges, (0, NUM_BINS - len(edges)), constant_values=np.inf)
