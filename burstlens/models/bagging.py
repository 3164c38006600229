"""Distributed random forest training, with one pass over the data per level for all trees.

In each pass, every shard builds histograms by tree, node, feature, class and bin. Spark aggregates
them by tree, and each node selects the split with the largest decrease in Gini impurity. Bootstrap
weights are derived from a hash of the row and tree, so they never need to be stored. Counts are
integers, so the trained forest does not depend on how the rows are partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from burstlens.models.binning import (
    NUM_BINS,
    Level,
    find_best_splits,
    compute_bin_edges,
    route_to_nodes,
    to_bins,
)
from burstlens.models.shards import list_column_to_matrix
from burstlens.operators.keyed import union_all
from burstlens.session import materialize
from burstlens.sources.schemas import TREE_NODES, to_ddl

# Approximate maximum number of rows a task holds in memory, at one byte per feature.
MAX_SHARD_ROWS = 2**19

# Rows per histogram update, small enough to fit in the CPU cache.
_BLOCK_ROWS = 2**16

# CDF of Poisson(1), which models how many times a row appears in a bootstrap sample.
_POISSON = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)])

_BINNED = "row_hashes binary, targets binary, bins binary"
_COUNTS = pa.schema(
    {"tree_id": pa.int64(), "filled": pa.binary(), "counts": pa.binary()}
)
_LEVEL = pa.schema(
    {"tree_id": pa.int64()}
    | dict.fromkeys(("feature", "last_left", "left_child"), pa.list_(pa.int32()))
    | dict.fromkeys(("threshold", "gain", "event_share"), pa.list_(pa.float64()))
)
_TREE = {"tree_id": "bigint", **TREE_NODES, "gain": "array<double>"}


def fit_random_forest(
    rows: DataFrame,
    features: Sequence[str],
    max_depth: int,
    num_trees: int,
    seed: int,
    shards: int,
) -> DataFrame:
    """Train a random forest using at least ``shards`` partitions.

    Returns one row of node arrays per tree, including each split's ``gain``.
    """
    sc = rows.sparkSession.sparkContext
    builder = _ForestBuilder(compute_bin_edges(rows, features, seed), seed % 2**64)
    shards = max(shards, math.ceil(rows.count() / MAX_SHARD_ROWS))
    binned = builder.binned(rows.repartition(shards, "row_pos"), features).persist()
    active_trees, levels = {tree_id: [] for tree_id in range(num_trees)}, []
    try:
        while active_trees and len(levels) < max(max_depth, 1):
            active_trees_bc = sc.broadcast(active_trees)
            level = materialize(builder.next_level(binned, active_trees_bc))
            active_trees_bc.destroy()
            levels.append(level.withColumn("depth", F.lit(len(levels))))
            split_trees = level.where("array_max(feature) >= 0")
            splits = (
                split_trees.select("tree_id", "feature", "last_left")
                .toArrow()
                .to_pandas()
            )
            active_trees = {
                tree_id: [*active_trees[tree_id], (feature, split_bin)]
                for tree_id, feature, split_bin in splits.itertuples(index=False)
            }
    finally:
        binned.unpersist()
    return _assemble_trees(union_all(levels), features)


@dataclass(frozen=True)
class _ForestBuilder:
    """Builds trees level by level from per-feature bin edges and a seed for all sampling."""

    edges: np.ndarray
    seed: int

    def binned(self, rows: DataFrame, features: Sequence[str]) -> DataFrame:
        """Replace feature values with bin indices and pack the rows into binary blocks."""

        def bin_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                block = {
                    name: batch[name].to_numpy() for name in ("row_hashes", "targets")
                }
                block["bins"] = to_bins(
                    list_column_to_matrix(batch["inputs"], len(features)), self.edges
                )
                yield pa.record_batch(
                    {name: [values.tobytes()] for name, values in block.items()}
                )

        inputs = f"array({', '.join(f'double({name})' for name in features)}) AS inputs"
        projected = rows.selectExpr(
            "xxhash64(row_pos) row_hashes", "tinyint(target) targets", inputs
        )
        return projected.mapInArrow(bin_partition, _BINNED)

    def next_level(self, binned: DataFrame, active_trees_bc: Broadcast) -> DataFrame:
        """Split each active tree's frontier nodes and compute their children's event rates."""

        def build_histograms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = [block for batch in batches for block in batch.to_pylist()]
            shard = [
                np.frombuffer(b"".join(block[name] for block in blocks), dtype)
                for name, dtype in (
                    ("row_hashes", "u8"),
                    ("targets", "u1"),
                    ("bins", "u1"),
                )
            ]
            weight_table = np.searchsorted(
                _POISSON, (np.arange(2**16) + 0.5) / 2**16
            ).astype(np.uint8)
            for tree_id, levels in active_trees_bc.value.items():
                counts = self._count(tree_id, levels, weight_table, *shard).ravel()
                # Deep nodes have sparse histograms with small counts, so store a bitmap and
                # downcast the nonzero values.
                nonzero = counts > 0
                values = counts[nonzero].astype(np.min_scalar_type(int(counts.max())))
                packed = {
                    "filled": [np.packbits(nonzero).tobytes()],
                    "counts": [values.tobytes()],
                }
                yield pa.record_batch({"tree_id": [tree_id], **packed}, schema=_COUNTS)

        def merge_and_split(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            histogram = None
            for partial in (row for batch in batches for row in batch.to_pylist()):
                nonzero = np.unpackbits(
                    np.frombuffer(partial["filled"], np.uint8)
                ).view(bool)
                tree_id = partial["tree_id"]
                indices = np.flatnonzero(nonzero)
                histogram = np.zeros(len(nonzero)) if histogram is None else histogram
                if len(indices):
                    dtype = f"u{len(partial['counts']) // len(indices)}"
                    histogram[indices] += np.frombuffer(partial["counts"], dtype)
            yield self._split(tree_id, active_trees_bc.value[tree_id], histogram)

        histograms = binned.mapInArrow(build_histograms, from_arrow_schema(_COUNTS))
        return histograms.groupBy("tree_id").applyInArrow(
            merge_and_split, from_arrow_schema(_LEVEL)
        )

    def _candidates(self, tree_id: int, levels: Sequence[Level]) -> np.ndarray:
        """Sample ``ceil(sqrt(n_features))`` candidate features for each frontier node."""
        n_nodes = 2 * (levels[-1][0] >= 0).sum() if levels else 1
        n_features = len(self.edges)
        sort_keys = np.random.default_rng([self.seed, tree_id, len(levels) + 1]).random(
            (n_nodes, n_features)
        )
        return sort_keys.argsort(axis=1)[:, : math.ceil(math.sqrt(n_features))]

    def _count(
        self,
        tree_id: int,
        levels: Sequence[Level],
        weight_table: np.ndarray,
        row_hashes: np.ndarray,
        targets: np.ndarray,
        bins: np.ndarray,
    ) -> np.ndarray:
        """Count the tree's bootstrap samples in a shard by candidate feature, class, node and bin."""
        candidates = self._candidates(tree_id, levels)
        class_stride = (len(candidates) + 1) * NUM_BINS
        columns = np.pad(candidates.T, ((0, 0), (0, 1))).repeat(NUM_BINS, axis=1)
        multiplier = np.random.default_rng([self.seed, tree_id]).integers(
            2**64, dtype=np.uint64
        )
        counts = np.zeros((len(columns), 2 * class_stride))
        for start in range(0, len(targets), _BLOCK_ROWS):
            hashes = row_hashes[start : start + _BLOCK_ROWS] * (
                multiplier | np.uint64(1)
            )
            sample_counts = weight_table.take((hashes >> np.uint64(48)).view(np.int64))
            in_bag = np.flatnonzero(sample_counts > 0)
            weights = sample_counts.take(in_bag).astype(float)
            offsets = (in_bag + start) * len(self.edges)
            node_offsets = route_to_nodes(levels, bins, offsets)
            hist_offsets = (
                node_offsets
                + targets.take(in_bag + start).astype(np.intp) * class_stride
            )
            for histogram, column in zip(counts, columns):
                feature_bins = bins.take(offsets + column.take(node_offsets))
                histogram += np.bincount(
                    hist_offsets + feature_bins, weights, len(histogram)
                )
        return counts.reshape(len(columns), 2, -1, NUM_BINS)[:, :, :-1]

    def _split(
        self, tree_id: int, levels: Sequence[Level], total: np.ndarray
    ) -> pa.RecordBatch:
        """Build one level's nodes. Split k (1-based) has child nodes 2k - 1 and 2k."""
        candidates = self._candidates(tree_id, levels)
        negatives, positives = total.reshape(
            -1, 2, len(candidates), NUM_BINS
        ).transpose(1, 2, 0, 3)
        best_candidate, split_bin, gain, rates = find_best_splits(
            negatives + positives, positives
        )
        feature = candidates[np.arange(len(candidates)), best_candidate]
        is_split = gain > 0
        split_id = sum((features >= 0).sum() for features, _ in levels) + np.cumsum(
            is_split
        )
        root_rate = [] if levels else np.nan_to_num(rates[:, 0], nan=0.5)
        arrays = {
            "feature": np.where(is_split, feature, -1).astype(np.int32),
            "last_left": split_bin.astype(np.int32),
            "threshold": self.edges[feature, split_bin],
            "gain": 2 * gain,
            "left_child": np.where(is_split, 2 * split_id - 1, -1).astype(np.int32),
            "event_share": np.append(root_rate, rates[is_split, 1:]),
        }
        return pa.record_batch(
            {"tree_id": [tree_id]} | {n: [arrays[n]] for n in arrays}, schema=_LEVEL
        )


def _assemble_trees(levels: DataFrame, features: Sequence[str]) -> DataFrame:
    """Merge each tree's levels. As in MLlib, prune subtrees whose leaves predict the same class."""

    def assemble_tree(tree: pa.Table) -> pa.Table:
        tree = tree.sort_by("depth")
        rates, *split_arrays = (
            pc.list_flatten(tree[name]).to_numpy()
            for name in ("event_share", "feature", "threshold", "gain", "left_child")
        )
        feature, threshold, gain, left_child = (
            np.pad(arr, (0, len(rates) - len(arr)), constant_values=-1)
            for arr in split_arrays
        )
        is_internal = left_child >= 0
        keep_split = np.zeros(len(rates), bool)
        children = left_child[:, None] + np.arange(2)
        classes_differ = (rates[children[is_internal]] > 0.5).sum(axis=1) == 1
        for _ in range(tree.num_rows):
            keep_split[is_internal] = classes_differ | keep_split[
                children[is_internal]
            ].any(axis=1)
        node_ids = np.append(0, children[keep_split])
        is_leaf = ~keep_split[node_ids]
        split_id = keep_split[node_ids].cumsum(dtype=np.int32)
        arrays = [
            pa.array(features, pa.string()).take(
                pa.array(feature[node_ids], mask=is_leaf)
            ),
            pa.array(threshold[node_ids], mask=is_leaf),
            pa.array(np.where(is_leaf, -1, 2 * split_id - 1)),
            pa.array(np.where(is_leaf, -1, 2 * split_id)),
            pa.array(rates[node_ids]),
            pa.array(np.where(is_leaf, 0, gain[node_ids])),
        ]
        columns = (
            pa.ListArray.from_arrays([0, len(node_ids)], values) for values in arrays
        )
        return pa.table([tree["tree_id"][:1], *columns], names=list(_TREE))

    return levels.groupBy("tree_id").applyInArrow(assemble_tree, to_ddl(_TREE))
