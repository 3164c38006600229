from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from burstlens.llm.hilbert import hilbert_keys
from burstlens.llm.neighbours import index_vectors, nearest_neighbours
from tests.llm.corpus import with_conflicting_columns
from tests.rows import collect_tuples


def table(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    records = [dict(zip(schema.names, row)) for row in rows]
    return with_conflicting_columns(spark, pa.Table.from_pylist(records, schema))


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (6, 2), (9, 1)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


@pytest.mark.parametrize(("clusters", "most_reach"), [(0, 0.2), (60, 1 / 60)])
def test_meets_recall_target_with_bounded_search_range(spark, clusters, most_reach):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(6000, 48))
    if clusters:
        points += 4 * rng.normal(size=(clusters, 48))[rng.integers(clusters, size=6000)]
    points = (
        (points * rng.uniform(0.9, 1.1, (6000, 1))).astype(np.float32).astype(float)
    )
    index = index_vectors(
        table(spark, enumerate(points.tolist())), F.expr("vec_id % 10 = 0"), 10
    )
    search_range = index.fitted_reach()
    query_ids, ranks, neighbour_ids, scores = (
        np.array(collect_tuples(index.search(search_range))).reshape(600, 10, 4).T
    )

    exact_scores = points[::10] @ points.T
    exact_scores[range(600), range(0, 6000, 10)] = -np.inf
    np.testing.assert_allclose(
        scores,
        exact_scores[query_ids.astype(int) // 10, neighbour_ids.astype(int)],
        atol=1e-9,
    )
    assert (ranks.T == range(1, 11)).all() and (np.diff(scores, axis=0) <= 0).all()
    assert (scores >= np.sort(exact_scores)[:, -10] - 1e-9).mean() >= 0.93
    assert search_range < most_reach * index.length


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    points = np.random.default_rng(1).normal(size=(900, 8))
    points[::3] = 3.0
    vectors_df = table(spark, enumerate(points.tolist()))
    neighbours_df = nearest_neighbours(vectors_df, F.expr("vec_id % 3 = 0"), k=3)
    assert collect_tuples(neighbours_df) == [
        (query_id, rank, neighbour_id, 72.0)
        for query_id in range(0, 900, 3)
        for rank, neighbour_id in enumerate(
            [n for n in (0, 3, 6, 9) if n != query_id][:3], 1
        )
    ]


def test_handles_invalid_vectors_short_vectors_and_duplicate_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [float("nan"), 1],
        [1, float("-inf")],
    ]
    rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (2, [-2]),
        (3, [0, 5]),
        (3, [9, 9]),
        (None, [1, 1]),
    ]
    neighbours_df = nearest_neighbours(
        table(spark, [*rows, *enumerate(invalid_vectors, 10)]), F.lit(True)
    )
    assert dict(neighbours_df.dtypes)["rank"] == "int"
    assert collect_tuples(neighbours_df) == [
        *((1, 1, 3, 0), (1, 2, 2, -2)),
        *((2, 1, 3, 0), (2, 2, 1, -2)),
        *((3, 1, 1, 0), (3, 2, 2, 0)),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1, 2])]])
def test_returns_no_rows_without_candidates(spark, rows):
    assert nearest_neighbours(table(spark, rows), F.lit(True)).isEmpty()
