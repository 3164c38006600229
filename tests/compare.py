"""Helpers to run DuckDB SQL over a data directory and compare results ignoring row order."""

from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from burstlens.sources.tables import TABLE_SCHEMAS


def run_sql(data_dir: str, sql: str, tables: Iterable[str] = TABLE_SCHEMAS) -> pa.Table:
    with duckdb.connect() as connection:
        for name in tables:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, including duplicates, with a float tolerance of 1e-9."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for name in actual.column_names:
        _assert_same_values(name, actual[name], expected[name])


def area_under_roc(scores, labels) -> float:
    """Return ROC AUC as the fraction of positive-negative pairs where the positive scores higher."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return (scores[labels == 1, None] > scores[labels == 0]).mean()


def _assert_same_values(
    name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name} is null in other rows"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(pc.list_value_length(expected)), name
        _assert_same_values(name, pc.list_flatten(actual), pc.list_flatten(expected))
        return
    if pa.types.is_timestamp(actual.type):
        actual = actual.cast(pa.timestamp("us"))
    assert actual.type == expected.type, f"{name} is {actual.type}, not {expected.type}"
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual.to_numpy(), expected.to_numpy(), rtol=1e-12, atol=1e-9, err_msg=name
        )
    elif not actual.equals(expected):
        pairs = zip(actual.to_pylist(), expected.to_pylist())
        raise AssertionError(
            f"{name}: {[pair for pair in pairs if pair[0] != pair[1]][:3]}"
        )


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by all non-float scalar columns and string list columns, which compare exactly."""
    sort_keys = {}
    for name, column in zip(table.column_names, table.columns):
        if pa.types.is_list(column.type) and pa.types.is_string(column.type.value_type):
            sort_keys[name] = pc.binary_join(column.cast(pa.list_(pa.string())), "\t")
        elif not (pa.types.is_floating(column.type) or pa.types.is_nested(column.type)):
            sort_keys[name] = column
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )
