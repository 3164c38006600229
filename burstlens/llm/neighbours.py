"""Approximate nearest neighbour search by inner product, using multiple shifted Hilbert curves.

Each curve applies a random projection and shift to the vectors and orders them by Hilbert key;
Spark range-partitions the keys to assign positions along the curve. A query is compared with the
candidates in nearby windows on every curve, and the top matches are merged by exact score.

The required search radius depends on the data, so it is estimated from a brute-force search over a
sample of queries, as the distance that covers enough true neighbours on at least one curve.
Vectors near a low-dimensional manifold need a small radius; unstructured ones need a large radius.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burstlens.llm.arrays import lengths_to_offsets
from burstlens.llm.hilbert import hilbert_keys
from burstlens.operators.keyed import join_lookup
from burstlens.operators.ordering import number_rows
from burstlens.session import materialize

# Sorting by ``cost``, the negated score, puts the nearest first and breaks ties by the smaller id.
_MATCHES_SCHEMA = "probe_id long, found array<struct<cost: double, vec_id: long>>"
_SCORES_PER_MATMUL = 2**21


@dataclass(frozen=True)
class Curves:
    """Settings for ``count`` curves, each over ``dimensions`` projected axes of ``bits`` bits.

    The grid is fitted on ``sample_size`` vectors. The search radius is fitted on the same number of
    queries to meet the target ``recall``. A window spans ``min_window`` to ``max_window`` positions.
    """

    count: int = 8
    dimensions: int = 15
    bits: int = 4
    recall: float = 0.95
    sample_size: int = 256
    min_window: int = 32
    max_window: int = 8192
    seed: int = 0


@dataclass(frozen=True)
class CurveIndex:
    """Index of vectors and queries by curve position (``places``), from 0 to ``length - 1``.

    ``entries`` holds the candidates plus one probe row, flagged ``is_probe``, per distinct query
    vector. ``queries`` maps each ``query_id`` to its probe, with ``fingerprint`` as the join key.
    """

    entries: DataFrame
    queries: DataFrame
    length: int
    width: int
    k: int
    curves: Curves

    def search(self, radius: int) -> DataFrame:
        """Return each query's top ``k`` matches from the windows within ``radius`` positions."""
        window_size = int(
            np.clip(radius // 2, self.curves.min_window, self.curves.max_window)
        )
        row_radius = F.when(F.col("is_probe"), radius).otherwise(0)
        first_pos = F.greatest(F.col("place") - row_radius, F.lit(0))
        last_pos = F.least(F.col("place") + row_radius, F.lit(self.length - 1))
        window_ids = F.explode(
            F.sequence(
                F.floor(first_pos / window_size), F.floor(last_pos / window_size)
            )
        )
        dim, top_k = self.width, self.k + 1

        def rerank(window: pa.Table) -> pa.Table:
            probes = window.filter(window["is_probe"])
            candidates = window.filter(pc.invert(window["is_probe"]))
            return pa.Table.from_batches(
                [_select_top_candidates(probes, candidates, dim, top_k)]
            )

        matches_df = (
            self.entries.select("*", F.posexplode("places").alias("curve", "place"))
            .select("curve", window_ids.alias("window"), "vec_id", "is_probe", "vector")
            .groupBy("curve", "window")
            .applyInArrow(rerank, _MATCHES_SCHEMA)
        )
        sorted_matches = F.sort_array(F.collect_set(F.struct("cost", "vec_id")))
        merged_df = (
            _merge_top_candidates(matches_df, top_k)
            .groupBy("probe_id")
            .agg(sorted_matches.alias("found"))
        )
        probes_df = self.entries.filter("is_probe").selectExpr(
            "vec_id AS probe_id", "fingerprint"
        )
        non_self_matches = F.filter(
            "found", lambda match: match["vec_id"] != F.col("query_id")
        )
        return (
            join_lookup(
                self.queries, merged_df.join(probes_df, "probe_id"), ["fingerprint"]
            )
            .select("query_id", F.posexplode(F.slice(non_self_matches, 1, self.k)))
            .selectExpr(
                "query_id", "pos + 1 AS rank", "col.vec_id", "0D - col.cost AS score"
            )
        )

    def fitted_reach(self) -> int:
        """Return the smallest search radius at which the sampled queries meet the target recall."""
        distances = self.sampled_distances()
        if not distances.size:
            return 0
        return int(np.quantile(distances, self.curves.recall, method="higher"))

    def sampled_distances(self) -> np.ndarray:
        """Return each true neighbour's minimum distance from its sampled query, in curve positions."""
        probes = _sample_vectors(self.entries.filter("is_probe"), self.curves)
        candidates_df = self.entries.filter("NOT is_probe")
        dim, top_k = self.width, self.k + 1

        def scan_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _select_top_candidates(probes, batch, dim, top_k) for batch in batches
            )

        matches_df = candidates_df.select("vec_id", "vector").mapInArrow(
            scan_partition, _MATCHES_SCHEMA
        )
        ground_truth_df = _merge_top_candidates(matches_df, top_k).filter(
            "vec_id != probe_id"
        )
        # Safe to broadcast and collect: at most sample_size * (k + 1) rows.
        pairs = (
            candidates_df.join(F.broadcast(ground_truth_df), "vec_id")
            .select("probe_id", "places")
            .collect()
        )
        probe_positions = dict(
            zip(probes["vec_id"].to_pylist(), probes["places"].to_pylist())
        )
        return np.array(
            [
                np.abs(np.subtract(positions, probe_positions[probe])).min()
                for probe, positions in pairs
            ]
        )


def nearest_neighbours(
    vectors_df: DataFrame, is_query: Column, k: int = 20, settings: Curves = Curves()
) -> DataFrame:
    """Return each query's ``k`` nearest other rows as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``vectors_df`` has ``vec_id`` and ``embedding`` columns, and ``is_query`` selects the query rows.
    The score is the inner product of the original vectors in double precision. Rank 1 is the highest
    score, and ties go to the smaller id. A query gets all candidates if there are fewer than k.

    A row is excluded if its id or vector is null, or its vector is zero or contains a null or
    non-finite component. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the
    lexicographically smallest vector.
    """
    index = index_vectors(vectors_df, is_query, k, settings)
    # Probes occupy up to half of the positions, so this minimum radius always finds k neighbours.
    return index.search(max(index.fitted_reach(), 4 * (k + 1)))


def index_vectors(
    vectors_df: DataFrame, is_query: Column, k: int, settings: Curves = Curves()
) -> CurveIndex:
    """Build an index of the vector and query positions on every curve.

    Among duplicate vectors, only the ``k + 1`` smallest ids can appear in a result, and duplicate
    queries share one result. A large group of duplicates therefore costs no more than a small one.
    """
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    valid_df = materialize(
        vectors_df.filter(is_valid)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(vector).alias("vector"), F.bool_or(is_query).alias("is_query"))
        .withColumn(
            "fingerprint", F.expr("array(xxhash64(vector), xxhash64(1, vector))")
        )
    )
    queries_df = valid_df.filter("is_query")
    entries_df = materialize(
        _limit_duplicates(valid_df, k + 1)
        .withColumn("is_probe", F.lit(False))
        .union(_limit_duplicates(queries_df, 1).withColumn("is_probe", F.lit(True)))
        .drop("is_query")
    )
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    num_entries, dim, max_norm = entries_df.agg(
        F.count("*"), F.max(F.size("vector")), F.sqrt(F.max(squared_norm))
    ).first()
    grid = _GridProjection.fit(
        _sample_vectors(entries_df, settings), dim or 1, max_norm or 1.0, settings
    )

    def add_hilbert_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = np.arange(len(batch) + 1) * settings.count
            keys = pa.ListArray.from_arrays(offsets, grid.keys(batch).ravel())
            yield batch.drop_columns("vector").append_column("keys", keys)

    keys_df = materialize(
        entries_df.select("vec_id", "is_probe", "vector").mapInArrow(
            add_hilbert_keys, "vec_id long, is_probe boolean, keys array<long>"
        )
    ).select("vec_id", "is_probe", F.posexplode("keys").alias("curve", "key"))
    numbered_df = number_rows(
        keys_df, ["curve", "key", "vec_id", "is_probe"], "position"
    ).rows
    curve_positions = F.transform(
        F.sort_array(F.collect_list("position")), lambda pos: pos % (num_entries or 1)
    )
    positions_df = numbered_df.groupBy("vec_id", "is_probe").agg(
        curve_positions.alias("places")
    )
    indexed_df = materialize(entries_df.join(positions_df, ["vec_id", "is_probe"]))
    queries_df = queries_df.selectExpr("vec_id AS query_id", "fingerprint")
    return CurveIndex(indexed_df, queries_df, num_entries, grid.width, k, settings)


@dataclass(frozen=True)
class _GridProjection:
    """Maps vectors into each curve's unit cube as ``lifted @ axes + origin``."""

    width: int
    largest_norm: float
    axes: list[np.ndarray]
    origins: list[np.ndarray]
    bits: int

    @classmethod
    def fit(
        cls, sample: pa.Table, dim: int, max_norm: float, settings: Curves
    ) -> _GridProjection:
        """Fit projections that scale the sample to about half of each cube, with a random shift."""
        rng = np.random.default_rng(settings.seed)
        points = (
            _lift_to_sphere(sample, dim, max_norm)
            if len(sample)
            else np.zeros((1, dim + 1))
        )
        axes, origins = [], []
        for _ in range(settings.count):
            directions = np.linalg.qr(rng.normal(size=(dim + 1, settings.dimensions))).Q
            std = np.sqrt((points @ directions).var(axis=0).mean())
            axes.append(directions / max(10 * std, 1e-9))
            shift = rng.uniform(-0.05, 0.05, directions.shape[1])
            origins.append(0.5 + shift - points.mean(axis=0) @ axes[-1])
        return cls(dim, max_norm, axes, origins, settings.bits)

    def keys(self, batch: pa.RecordBatch) -> np.ndarray:
        points = _lift_to_sphere(batch, self.width, self.largest_norm)
        grid_size = 2**self.bits
        projections = (
            points @ axes + origin for axes, origin in zip(self.axes, self.origins)
        )
        cells = (
            np.clip(coords * grid_size, 0, grid_size - 1).astype(np.int64)
            for coords in projections
        )
        return np.column_stack(
            [hilbert_keys(curve_cells, self.bits) for curve_cells in cells]
        )


def _lift_to_sphere(
    rows: pa.Table | pa.RecordBatch, dim: int, max_norm: float
) -> np.ndarray:
    """Map vectors to a unit sphere in ``dim + 1`` dimensions, where closer means a larger inner product."""
    points = _to_embedding_matrix(rows, dim)
    norms = np.where(
        np.asarray(rows["is_probe"]), np.linalg.norm(points, axis=1), max_norm
    )
    points /= norms[:, None]
    return np.column_stack(
        [points, np.sqrt(np.maximum(1 - (points**2).sum(axis=1), 0))]
    )


def _to_embedding_matrix(rows: pa.Table | pa.RecordBatch, dim: int) -> np.ndarray:
    lengths = pc.list_value_length(rows["vector"]).to_numpy()
    matrix = np.zeros((len(lengths), dim))
    matrix[np.arange(dim) < lengths[:, None]] = pc.list_flatten(
        rows["vector"]
    ).to_numpy()
    return matrix


def _select_top_candidates(
    probes: pa.Table, candidates: pa.Table | pa.RecordBatch, dim: int, top_k: int
) -> pa.RecordBatch:
    """Return the ``top_k`` highest-scoring candidates for each probe."""
    queries = _to_embedding_matrix(probes, dim)
    points = _to_embedding_matrix(candidates, dim)
    ids = candidates["vec_id"].to_numpy()
    top_k = min(top_k, len(points))
    costs = np.zeros((len(queries), top_k))
    match_ids = np.zeros((len(queries), top_k), np.int64)
    if top_k:
        chunk_size = max(1, _SCORES_PER_MATMUL // len(points))
        for start in range(0, len(queries), chunk_size):
            chunk = slice(start, start + chunk_size)
            costs[chunk], match_ids[chunk] = _top_k_by_inner_product(
                queries[chunk], points, ids, top_k
            )
    matches = pa.StructArray.from_arrays(
        [costs.ravel(), match_ids.ravel()], ["cost", "vec_id"]
    )
    matches_by_probe = pa.ListArray.from_arrays(
        np.arange(len(queries) + 1) * top_k, matches
    )
    return pa.record_batch(
        {"probe_id": probes["vec_id"].to_numpy(), "found": matches_by_probe}
    )


def _top_k_by_inner_product(
    queries: np.ndarray, points: np.ndarray, ids: np.ndarray, top_k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Shortlist candidates with a matrix product, then rescore them in a fixed summation order.

    Matrix product rounding depends on the input shapes. Rescoring gives a pair the same score in
    every window and equal vectors equal scores, so repeated matches deduplicate and ties are exact.
    """
    approx_scores = queries @ points.T
    tolerance = (
        1e-10 * np.linalg.norm(queries, axis=1) * np.linalg.norm(points, axis=1).max()
    )
    threshold = np.partition(approx_scores, -top_k, axis=1)[:, -top_k] - tolerance
    query_idx, point_idx = np.nonzero(approx_scores >= threshold[:, None])
    costs = np.zeros(len(query_idx))
    for query_component, point_component in zip(queries.T, points.T):
        costs -= query_component[query_idx] * point_component[point_idx]
    query_starts = lengths_to_offsets(np.bincount(query_idx))[:-1]
    top_idx = np.lexsort((ids[point_idx], costs, query_idx))[
        query_starts[:, None] + np.arange(top_k)
    ]
    return costs[top_idx], ids[point_idx[top_idx]]


def _merge_top_candidates(matches_df: DataFrame, top_k: int) -> DataFrame:
    """Keep the matches for each probe's ``top_k`` candidates; each task shuffles only its local top k."""
    rank = F.dense_rank().over(Window.partitionBy("probe_id").orderBy("cost", "vec_id"))
    ranked_df = matches_df.select("probe_id", F.inline("found")).withColumn(
        "rank", rank
    )
    return ranked_df.filter(F.col("rank") <= top_k)


def _limit_duplicates(df: DataFrame, max_copies: int) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy("fingerprint").orderBy("vec_id")
    )
    return (
        df.withColumn("copy", row_number)
        .filter(F.col("copy") <= max_copies)
        .drop("copy")
    )


def _sample_vectors(df: DataFrame, settings: Curves) -> pa.Table:
    sample_hash = F.xxhash64(F.lit(settings.seed), "vec_id", "is_probe")
    return df.orderBy(sample_hash).limit(settings.sample_size).toArrow()
