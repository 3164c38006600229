"""Batch scoring with forests stored as a table, with one row of node arrays per tree."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from burstlens.models.shards import list_column_to_matrix
from burstlens.session import materialize
from burstlens.sources.schemas import TREE_NODES

SERVED_MODEL = "random-forest"
MODEL_KEY = ("model_name", "model_version")

# Maximum number of tree nodes (28 bytes each) per broadcast.
MAX_BROADCAST_NODES = 4_000_000

# Number of (row, tree) pairs traversed at a time; small enough to fit in the CPU cache.
_WALKERS = 2**16


def classify(
    rows: DataFrame, trees_df: DataFrame, name: str = SERVED_MODEL
) -> DataFrame:
    """Score rows like :func:`score_models`, using only the latest version of the named model."""
    versions_df = trees_df.filter(F.col("model_name") == name)
    return _score(rows, versions_df, _list_models(versions_df)[-1:])


def score_models(rows: DataFrame, trees_df: DataFrame) -> DataFrame:
    """Score the rows with every stored model, returning one row per input row and model.

    Adds the model key, ``probability`` and ``prediction``. The event probability is the mean
    ``event_share`` of the leaves that the row reaches. Features are matched by name; a model that
    splits on a missing feature raises a ``ValueError``.
    """
    return _score(rows, trees_df, _list_models(trees_df))


def with_prediction(scored_df: DataFrame) -> DataFrame:
    """Add ``prediction``: 1 where ``probability`` exceeds 0.5."""
    return scored_df.selectExpr("*", "int(probability > 0.5D) AS prediction")


def with_probabilities(
    rows: DataFrame,
    trees_df: DataFrame,
    ensemble_filters: Sequence[Column],
    max_tree_nodes: int,
    depths: Sequence[int | None] = (None,),
) -> DataFrame:
    """Add a ``probabilities`` array, ordered by depth and then by ensemble.

    Each of ``ensemble_filters`` selects one ensemble's trees from ``trees_df``. No tree may have
    more than ``max_tree_nodes`` nodes. ``depths`` are traversal limits in ascending order; ``None``
    traverses to the leaves. Trees are broadcast in batches of bounded size (a single batch for
    typical models), and the rows are never shuffled.
    """
    members_df = trees_df.withColumn("member", F.array(*ensemble_filters)).filter(
        "array_contains(member, true)"
    )
    tree_counts = np.zeros(len(ensemble_filters), int)
    trees_bc = None
    rows = rows.withColumn(
        "sums", F.expr(f"array_repeat(0D, {len(depths) * len(ensemble_filters)})")
    )
    for batch in _iter_tree_batches(
        members_df, max(1, MAX_BROADCAST_NODES // max_tree_nodes)
    ):
        if trees_bc is not None:
            rows = materialize(rows)
            trees_bc.unpersist()
        flat_trees = _FlatTrees.of(batch)
        if missing := sorted(set(flat_trees.features) - set(rows.columns)):
            raise ValueError(f"the model needs features that the rows lack: {missing}")
        tree_counts += flat_trees.membership.sum(axis=0).astype(int)
        trees_bc = rows.sparkSession.sparkContext.broadcast(vars(flat_trees))
        rows = rows.withColumn(
            "sums",
            _accumulate_leaf_probabilities(trees_bc, flat_trees.features, depths),
        )
    # Round off floating-point error so that a mean exactly at a threshold compares equal to it.
    count_expr = f"array({', '.join(map(str, tree_counts))})[n % {len(tree_counts)}]"
    means_expr = (
        f"transform(sums, (total, n) -> rint(total / {count_expr} * 1e14) / 1e14)"
    )
    return rows.withColumn("probabilities", F.expr(means_expr)).drop("sums")


@dataclass(frozen=True)
class _FlatTrees:
    """The nodes of many trees in flat arrays. Both children of a leaf are the leaf itself."""

    features: list[str]
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    share: np.ndarray
    membership: np.ndarray

    @classmethod
    def of(cls, trees: pa.Table) -> _FlatTrees:
        def flatten_column(name: str) -> np.ndarray:
            return pc.list_flatten(trees[name]).to_numpy()

        node_counts = pc.list_value_length(trees["event_share"]).to_numpy()
        roots = np.cumsum(node_counts) - node_counts
        child_idx = np.column_stack(
            [flatten_column("right_child"), flatten_column("left_child")]
        )
        node_idx = np.arange(len(child_idx))[:, None]
        offsets = np.repeat(roots, node_counts)[:, None]
        split_features = (
            pc.list_flatten(trees["split_feature"]).combine_chunks().dictionary_encode()
        )
        return cls(
            features=split_features.dictionary.to_pylist(),
            roots=roots,
            feature=split_features.indices.fill_null(0).to_numpy(),
            threshold=flatten_column("threshold"),
            children=np.where(child_idx < 0, node_idx, child_idx + offsets)
            .astype(np.int32)
            .ravel(),
            share=flatten_column("event_share"),
            membership=flatten_column("member")
            .reshape(len(roots), -1)
            .astype(np.float64),
        )

    def share_sums(
        self, values: np.ndarray, depths: Sequence[int | None]
    ) -> np.ndarray:
        """Sum the ``event_share`` of the nodes reached, per row, depth and ensemble."""
        node_idx = np.broadcast_to(self.roots, (len(values), len(self.roots)))
        level = 0
        can_descend = bool(self.features)
        sums = []
        for depth in depths:
            while can_descend and level < (len(self.share) if depth is None else depth):
                goes_left = (
                    np.take_along_axis(values, self.feature[node_idx], 1)
                    <= self.threshold[node_idx]
                )
                child_idx = self.children[2 * node_idx + goes_left]
                level = level + 1
                can_descend = not np.array_equal(child_idx, node_idx)
                node_idx = child_idx
            sums.append(self.share[node_idx] @ self.membership)
        return np.hstack(sums)


def _accumulate_leaf_probabilities(
    trees_bc: Broadcast, features: Sequence[str], depths: Sequence[int | None]
) -> Column:
    """Return a column that adds the probabilities from one batch of trees to ``sums``."""

    @F.arrow_udf("array<double>")
    def accumulate(values: pa.Array, prev_sums: pa.Array) -> pa.Array:
        flat_trees = _FlatTrees(**trees_bc.value)
        num_outputs = len(depths) * flat_trees.membership.shape[1]
        matrix = list_column_to_matrix(values, len(features))
        sums = list_column_to_matrix(prev_sums, num_outputs).copy()
        chunk_size = max(1, _WALKERS // len(flat_trees.roots))
        for start in range(0, len(matrix), chunk_size):
            sums[start : start + chunk_size] += flat_trees.share_sums(
                matrix[start : start + chunk_size], depths
            )
        offsets = np.arange(len(sums) + 1, dtype=np.int32) * num_outputs
        return pa.ListArray.from_arrays(offsets, sums.ravel())

    features_sql = ", ".join(f"double({name})" for name in features)
    return accumulate(F.expr(f"CAST(array({features_sql}) AS array<double>)"), "sums")


def _iter_tree_batches(trees_df: DataFrame, size: int) -> Iterator[pa.Table]:
    """Yield batches of up to ``size`` trees, ordered by ``tree_id``."""
    remaining_df = trees_df = trees_df.select("tree_id", "member", *TREE_NODES)
    while (batch := remaining_df.orderBy("tree_id").limit(size).toArrow()).num_rows:
        yield batch
        if batch.num_rows < size:
            return
        remaining_df = trees_df.filter(F.col("tree_id") > batch["tree_id"][-1].as_py())


def _list_models(trees_df: DataFrame) -> list[Row]:
    """List stored models sorted by name and version, each with its largest tree's node count."""
    max_tree_nodes = F.expr("max(size(event_share)) AS largest_tree")
    return sorted(trees_df.groupBy(*MODEL_KEY).agg(max_tree_nodes).collect())


def _score(rows: DataFrame, trees_df: DataFrame, models: Sequence[Row]) -> DataFrame:
    if not models:
        placeholder_exprs = (
            "string(NULL) AS model_name",
            "int(NULL) AS model_version",
            "0D AS probability",
        )
        return with_prediction(rows.limit(0).selectExpr("*", *placeholder_exprs))
    names, versions, max_node_counts = map(list, zip(*models))
    ensemble_filters = [
        (F.col("model_name") == name) & (F.col("model_version") == version)
        for name, version in zip(names, versions)
    ]
    scored_df = (
        with_probabilities(rows, trees_df, ensemble_filters, max(max_node_counts))
        .selectExpr(
            *rows.columns, "posexplode_outer(probabilities) AS (model, probability)"
        )
        .withColumn("model_name", F.get(F.lit(names), "model"))
        .withColumn("model_version", F.get(F.lit(versions), "model"))
    )
    return with_prediction(scored_df.drop("model"))
