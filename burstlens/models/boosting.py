"""Gradient-boosted trees for several max depths, trained in shared passes over partitioned rows.

The algorithm follows MLlib's ``GBTClassifier``, which runs one job per level, tree and fit. Here
one job adds a level to the current tree of every fit: each partition builds histograms of row
counts and residual sums by node, feature and bin. Only the smaller child of a split is aggregated;
its sibling is derived by histogram subtraction. Sums are integers, so the trees do not depend on
how the rows are partitioned.
"""

from __future__ import annotations

import gc
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstlens.models.bagging import MAX_SHARD_ROWS
from burstlens.models.binning import (
    NUM_BINS,
    find_best_splits,
    compute_bin_edges,
    to_bins,
)
from burstlens.models.shards import FAN_IN, list_column_to_matrix

# Early stopping: a fit ends before the first tree that improves its validation loss by less than
# this fraction.
VALIDATION_TOLERANCE = 1e-4

# Fixed-point unit for residual and loss sums, which fit in 64 bits for up to 30 billion rows.
_UNIT = 2.0**-26

# Intervals, in passes, for adding new trees to the cached margins and for recomputing the margins
# from scratch. Recomputing bounds the lineage needed to recover a lost partition.
_CACHE_EVERY, _RESTART_EVERY = 8, 64

# Arrow batches aggregated at a time and nodes split at a time, sized to fit in the CPU cache.
_BLOCK_BATCHES, _BLOCK_NODES = 4, 32

# Features are aggregated in pairs, using 2D histograms, at levels with at most _PAIRED_NODES nodes
# to aggregate. This is faster once a partition has at least _PAIRED_ROWS rows per node.
_PAIRED_NODES, _PAIRED_ROWS = 16, 4 * NUM_BINS**2

# In a tree's top levels, evaluating each split on all rows is faster than a per-row split lookup.
_TOP_LEVELS = 4

# A tree is an array of nodes. A right child follows its sibling, and a leaf is its own left child.
_NODE = np.dtype(
    [
        ("depth", "u1"),
        ("feature", "i4"),
        ("last_left", "u1"),
        ("left_child", "i4"),
        ("value", "f8"),
    ]
)

# Each fit's trees, keyed by its max depth.
type Ensembles = Mapping[int, Sequence[np.ndarray]]

# (validation flag, labels as -1 or 1, bin indices by feature, margins by fit).
type Block = tuple[bool, np.ndarray, np.ndarray, Mapping[int, np.ndarray]]

# A sparse histogram: (bitmap of non-empty cells, their counts, their sums).
type Packed = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Boosters:
    """Fitted ensembles, one per max depth, and the bin edges that their splits refer to."""

    features: Sequence[str]
    edges: np.ndarray
    ensembles: Ensembles

    def with_margins(self, rows: DataFrame) -> DataFrame:
        """Add a ``margins`` array, one entry per max depth; a positive margin predicts an event."""
        edges = self.edges
        ensembles_bc = rows.sparkSession.sparkContext.broadcast(self.ensembles)

        @F.arrow_udf("array<double>")
        def predict_margins(inputs: pa.Array) -> pa.Array:
            bins = to_bins(list_column_to_matrix(inputs, len(edges)), edges).T.copy()
            margins = np.column_stack(
                [_compute_margins(trees, bins) for trees in ensembles_bc.value.values()]
            )
            offsets = np.arange(len(margins) + 1, dtype=np.int32) * margins.shape[1]
            return pa.ListArray.from_arrays(offsets, margins.ravel())

        return rows.withColumn(
            "margins", predict_margins(F.expr(_feature_array_sql(self.features)))
        )


def fit_boosted_trees(
    rows: DataFrame,
    features: Sequence[str],
    max_depths: Sequence[int],
    num_trees: int,
    learning_rate: float,
    seed: int,
    shards: int,
) -> Boosters:
    """Fit up to ``num_trees`` trees for each of ``max_depths``, on at least ``shards`` partitions.

    If there is a ``validate`` column, flagged rows are used only for early stopping.
    """
    if "validate" not in rows.columns:
        rows = rows.withColumn("validate", F.lit(False))
    edges = compute_bin_edges(rows.filter("NOT validate"), features, seed)
    shards = max(shards, math.ceil(rows.count() / MAX_SHARD_ROWS))
    binned_rdd = _build_binned_blocks(
        rows.repartition(shards, "row_pos"), features, edges
    )
    blocks = binned_rdd.persist(StorageLevel.MEMORY_AND_DISK)
    fits = {
        depth: _BoosterState(depth, num_trees, learning_rate) for depth in max_depths
    }
    num_passes, cached_rdds, num_applied = 0, [], {}
    try:
        while active := {depth: fit for depth, fit in fits.items() if not fit.done}:
            num_passes += 1
            if num_passes % _RESTART_EVERY == 0:
                blocks, num_applied = binned_rdd, {}
            pending_trees = {
                depth: fit.trees[num_applied.get(depth, 0) :]
                for depth, fit in active.items()
            }
            if num_passes % _CACHE_EVERY == 0:
                blocks = blocks.map(partial(_update_margins, pending_trees))
                cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
                num_applied, pending_trees = {
                    depth: len(fit.trees) for depth, fit in active.items()
                }, {}
            _add_level(blocks, pending_trees, active, len(features))
            while len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for rdd in (binned_rdd, *cached_rdds):
            rdd.unpersist()
    return Boosters(features, edges, {depth: fit.trees for depth, fit in fits.items()})


class _BoosterState:
    """Training state for one max depth.

    ``trees`` holds the completed trees, ``growing`` is the tree in progress, and ``counted`` lists
    the nodes whose histograms are computed in the next pass.
    """

    def __init__(self, max_depth: int, num_trees: int, learning_rate: float) -> None:
        self.max_depth = max_depth
        self.num_trees = num_trees
        self.learning_rate = learning_rate
        self.trees = []
        self.loss = np.inf
        self.done = False
        self._plant()

    def advance(
        self, histograms: np.ndarray, validation_count: int, loss_sum: int
    ) -> None:
        """Check the stopping criteria, then grow the current tree by one level unless done.

        ``histograms`` holds counts and sums by ``counted`` node, feature and bin. ``loss_sum`` is
        the total validation loss of the completed trees.
        """
        if validation_count:
            prev_loss, self.loss = self.loss, loss_sum * _UNIT / validation_count
            if prev_loss - self.loss < VALIDATION_TOLERANCE * max(self.loss, 0.01):
                self.trees, self.done = self.trees[:-1], True
        self.done |= len(self.trees) >= max(self.num_trees, 1)
        if not self.done:
            self._split(
                histograms if self.parents is None else self._with_siblings(histograms)
            )

    def _plant(self) -> None:
        self.growing, self.counted, self.parents = (
            _create_leaves(0, 0, [0.0]),
            np.array([0]),
            None,
        )

    def _with_siblings(self, histograms: np.ndarray) -> np.ndarray:
        level_hists = np.empty(
            (2, 2 * len(self.counted), *histograms.shape[2:]), np.int64
        )
        indices = self.counted - (len(self.growing) - level_hists.shape[1])
        level_hists[:, indices], level_hists[:, indices ^ 1] = (
            histograms,
            self.parents - histograms,
        )
        return level_hists

    def _split(self, level_hists: np.ndarray) -> None:
        """Split the deepest nodes. Trees after the first are scaled by the learning rate."""
        tree = self.growing
        num_nodes = level_hists.shape[1]
        chunks = np.split(
            level_hists, range(_BLOCK_NODES, num_nodes, _BLOCK_NODES), axis=1
        )
        best_splits = (find_best_splits(*chunk.astype(float)) for chunk in chunks)
        feature, last_left, gain, means = map(np.concatenate, zip(*best_splits))
        values = (
            np.nan_to_num(means) * _UNIT * (self.learning_rate if self.trees else 1)
        )
        depth = int(tree["depth"][-1]) + 1
        frontier = tree[-num_nodes:]
        splits = np.flatnonzero((gain > 0) & (depth <= self.max_depth))
        feature = feature[splits]
        last_left = last_left[splits]
        left_child = len(tree) + 2 * np.arange(len(splits))
        frontier["value"], frontier["left_child"][splits] = values[:, 0], left_child
        frontier["feature"][splits], frontier["last_left"][splits] = feature, last_left
        self.growing = np.append(
            tree, _create_leaves(len(tree), depth, values[splits, 1:].ravel())
        )
        if len(splits) and depth < self.max_depth:
            cum_counts = level_hists[0, splits, feature].cumsum(axis=1)
            right_is_smaller = (
                2 * cum_counts[np.arange(len(splits)), last_left] > cum_counts[:, -1]
            )
            self.counted, self.parents = (
                left_child + right_is_smaller,
                level_hists[:, splits],
            )
        else:
            self.trees.append(self.growing)
            self._plant()


def _add_level(
    blocks: RDD[Block], newest: Ensembles, fits: Mapping[int, _BoosterState], width: int
) -> None:
    """Advance every fit by one tree level in a single pass over the data.

    Histograms are merged by tree aggregation; their size depends on depth, not on the row count.
    The blocks' margins exclude the ``newest`` trees, which are applied only to the rows being
    aggregated.
    """
    fit_args = {
        depth: (newest.get(depth, ()), fit.growing, fit.counted, not fit.trees)
        for depth, fit in fits.items()
    }

    def build_histograms(
        partition_id: int, partition: Iterable[Block]
    ) -> Iterator[tuple[int, list[Packed]]]:
        _freeze_gc_once()
        partition = list(partition)
        yield partition_id, [
            _pack_histogram(_totals(partition, width, depth, *fit_args[depth]))
            for depth in fit_args
        ]

    def merge_partials(
        first: Sequence[Packed], second: Sequence[Packed]
    ) -> list[Packed]:
        return [_pack_histogram(_merge_histograms(pair)) for pair in zip(first, second)]

    partials, num_partitions = (
        blocks.mapPartitionsWithIndex(build_histograms),
        blocks.getNumPartitions(),
    )
    while num_partitions > FAN_IN:
        num_partitions = math.ceil(num_partitions / FAN_IN)
        keyed_partials = partials.map(
            lambda kv, num_groups=num_partitions: (kv[0] % num_groups, kv[1])
        )
        partials = keyed_partials.reduceByKey(merge_partials, num_partitions)
    for fit, fit_partials in zip(
        fits.values(), zip(*partials.values().collect()), strict=True
    ):
        histogram = _merge_histograms(fit_partials)
        fit.advance(
            histogram[:, NUM_BINS:].reshape(2, width, -1, NUM_BINS).swapaxes(1, 2),
            *histogram[:, 0],
        )


def _freeze_gc_once() -> None:
    """Call ``gc.freeze`` once per worker, so the collection after each task skips loaded modules."""
    if not gc.get_freeze_count():
        gc.freeze()


def _totals(
    blocks: Sequence[Block],
    width: int,
    depth: int,
    newest: Sequence[np.ndarray],
    tree: np.ndarray,
    counted: np.ndarray,
    is_first: bool,
) -> np.ndarray:
    """Compute one partition's histogram of row counts and residual sums for one fit.

    The first ``NUM_BINS`` cells are a header, with the validation count and loss in cell 0. The
    remaining cells are ordered by feature, node and bin.
    """
    num_rows = sum(len(labels) for _, labels, _, _ in blocks)
    use_pairs = len(counted) <= min(_PAIRED_NODES, num_rows // _PAIRED_ROWS)
    num_cols, stride = (
        (math.ceil(width / 2), NUM_BINS**2) if use_pairs else (width, NUM_BINS)
    )
    # Complex cells accumulate the count (real) and the residual (imaginary) in one addition.
    num_cells = len(counted) * stride
    header = np.zeros(NUM_BINS, complex)
    histograms = np.zeros((num_cols, num_cells), complex)
    node_offsets = np.full(len(tree), num_cells, np.min_scalar_type(num_cells))
    node_offsets[counted] = np.arange(0, num_cells, stride)
    for is_validation, labels, bins, margins in blocks:
        base_margins, offsets = margins.get(depth), 0
        if not is_validation:
            if len(tree) > 1:
                offsets = node_offsets.take(_find_leaf_indices(tree, bins))
                row_idx = np.flatnonzero(offsets < num_cells)
                offsets, labels, bins = (
                    offsets.take(row_idx),
                    labels.take(row_idx),
                    bins.take(row_idx, axis=1),
                )
                base_margins = (
                    None if base_margins is None else base_margins.take(row_idx)
                )
            margin = _compute_margins(newest, bins, base_margins)
            residuals = labels if is_first else 2 * (labels - np.tanh(margin))
            increments = np.ones(len(labels), complex)
            np.rint(residuals / _UNIT, out=increments.imag)
            bin_codes = (
                bins[:num_cols].astype(np.uint16) * NUM_BINS + bins[-num_cols:]
                if use_pairs
                else bins
            )
            for histogram, column in zip(histograms, bin_codes):
                np.add.at(histogram, (offsets + column).astype(np.intp), increments)
        elif len(tree) == 1 and not is_first:
            losses = 2 * np.logaddexp(
                0, -2 * labels * _compute_margins(newest, bins, base_margins)
            )
            header[0] += len(losses) + 1j * np.rint(losses / _UNIT).sum()
    if use_pairs:
        # With an odd number of features, the middle feature appears in two pairs.
        pair_hists = histograms.reshape(num_cols, -1, NUM_BINS, NUM_BINS)
        histograms = np.concatenate(
            [pair_hists.sum(axis=3), pair_hists[width % 2 :].sum(axis=2)]
        )
    return np.append(header, histograms).view(float).reshape(-1, 2).T


def _pack_histogram(histogram: np.ndarray) -> Packed:
    counts, sums = histogram
    non_empty = counts > 0
    indices = np.flatnonzero(non_empty)
    count_dtype = np.min_scalar_type(int(counts.max()))
    return (
        np.packbits(non_empty),
        counts[indices].astype(count_dtype),
        sums[indices].astype(np.int64),
    )


def _merge_histograms(partials: Sequence[Packed]) -> np.ndarray:
    merged = np.zeros((2, 8 * len(partials[0][0])), np.int64)
    for bitmap, *stats in partials:
        indices = np.flatnonzero(np.unpackbits(bitmap).view(bool))
        for total, stat in zip(merged, stats):
            np.add.at(total, indices, stat.astype(np.int64))
    return merged


def _feature_array_sql(features: Sequence[str]) -> str:
    return f"array({', '.join(f'double({name})' for name in features)})"


def _build_binned_blocks(
    rows: DataFrame, features: Sequence[str], edges: np.ndarray
) -> RDD[Block]:
    """Bin the feature values and group the rows into separate training and validation blocks."""

    def bin_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = to_bins(list_column_to_matrix(batch["inputs"], len(edges)), edges)
            matrix = np.column_stack([batch["validate"], batch["target"], bins]).astype(
                np.uint8
            )
            yield pa.record_batch({"matrix": [matrix.tobytes()]})

    def build_blocks(binned_batches: Iterable[tuple[bytes]]) -> Iterator[Block]:
        for chunk in batched(binned_batches, _BLOCK_BATCHES):
            buffer = b"".join(payload for (payload,) in chunk)
            matrix = np.frombuffer(buffer, np.uint8).reshape(-1, 2 + len(edges))
            for is_validation in np.unique(matrix[:, 0]):
                subset = matrix[matrix[:, 0] == is_validation]
                yield bool(is_validation), 2 * subset[:, 1].astype(np.int8) - 1, subset[
                    :, 2:
                ].T.copy(), {}

    flag_exprs = ("tinyint(validate) AS validate", "tinyint(target) AS target")
    projected_df = rows.selectExpr(
        *flag_exprs, f"{_feature_array_sql(features)} AS inputs"
    )
    return projected_df.mapInArrow(bin_batches, "matrix binary").rdd.mapPartitions(
        build_blocks
    )


def _update_margins(newest: Ensembles, block: Block) -> Block:
    """Add the new trees' predictions to a block's margins, dropping those of finished fits."""
    is_validation, labels, bins, base_margins = block
    margins = {
        depth: _compute_margins(trees, bins, base_margins.get(depth))
        for depth, trees in newest.items()
    }
    return is_validation, labels, bins, margins


def _compute_margins(
    trees: Sequence[np.ndarray],
    bins: np.ndarray,
    base_margins: np.ndarray | None = None,
) -> np.ndarray:
    leaf_values = (tree["value"].take(_find_leaf_indices(tree, bins)) for tree in trees)
    return sum(
        leaf_values, np.zeros(bins.shape[1]) if base_margins is None else base_margins
    )


def _find_leaf_indices(tree: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return each row's leaf index, given ``bins`` of shape (features, rows)."""
    num_rows = bins.shape[1]
    top_nodes = tree[tree["depth"] < _TOP_LEVELS]
    node_idx = np.zeros(num_rows, np.uint8)
    for node, (_, feature, last_left, left, _) in enumerate(top_nodes.tolist()):
        child_offsets = (bins[feature] > last_left).view(np.uint8) + (left - node)
        node_idx += child_offsets * (node_idx == node).view(np.uint8)
    if tree["depth"][-1] <= _TOP_LEVELS:
        return node_idx
    offsets = tree["feature"].astype(np.intp) * num_rows
    left = tree["left_child"].astype(np.intp)
    last_left = tree["last_left"].copy()
    row_idx = np.arange(num_rows)
    node_idx = node_idx.astype(np.intp)
    for _ in range(_TOP_LEVELS, tree["depth"][-1]):
        node_idx = left.take(node_idx) + (
            bins.take(row_idx + offsets.take(node_idx)) > last_left.take(node_idx)
        )
    return node_idx


def _create_leaves(first: int, depth: int, values: Sequence[float]) -> np.ndarray:
    """Create leaf nodes with consecutive indices starting at ``first``."""
    nodes = np.zeros(len(values), _NODE)
    nodes["depth"], nodes["last_left"], nodes["value"] = depth, NUM_BINS, values
    nodes["left_child"] = first + np.arange(len(values))
    return nodes
