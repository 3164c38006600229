from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from burstlens.operators.upserts import (
    LOG_COLUMNS,
    UpsertLog,
    read_current_rows,
    upsert_first_per_key,
    replace_groups,
)
from burstlens.session import run_concurrently
from burstlens.sources.versioned import (
    ConcurrentWriteError,
    TimePartitionedTable,
    VersionedTable,
)
from tests.rows import make_df, live, collect_tuples

COLUMNS = {"shelf": "string", "key": "int", "rank": "int"}


@pytest.fixture
def open_table(spark, folder):
    return lambda: VersionedTable(spark, folder, COLUMNS, F.col("shelf"))


@pytest.fixture
def rows(spark):
    return lambda *records: make_df(spark, COLUMNS, records)


def test_commit_overwrites_only_specified_partitions_and_preserves_snapshots(
    open_table, rows
):
    table = open_table()
    table.commit(rows(("a/b=%", 1, 0), ("c", 2, 0), (None, 3, 0)), notes={"step": 1})
    snapshot_df = table.read()
    replacement_df = rows(("a/b=%", 4, 0), (None, 5, 0))
    table.commit(replacement_df, table.partitions_of(replacement_df))
    assert collect_tuples(open_table().read(), "key") == [(2,), (4,), (5,)]
    assert open_table().notes == {"step": 1}
    assert collect_tuples(snapshot_df, "key") == [(1,), (2,), (3,)]
    assert len(table.superseded()) == 2


def test_failed_commit_leaves_table_unchanged(open_table, rows):
    open_table().commit(rows(("a", 1, 0)))
    failing_df = rows(("a", 2, 0)).withColumn(
        "rank", F.expr("int(raise_error('lost executor'))")
    )
    with pytest.raises(Exception, match="lost executor"):
        open_table().commit(failing_df, ["a"], {"step": 2})
    assert collect_tuples(open_table().read()) == [("a", 1, 0)]
    assert open_table().notes == {}


def test_opening_table_loads_latest_version(open_table):
    table = open_table()
    for step in range(13):
        table.commit(notes={"step": step})
        assert open_table().notes == {"step": step}


def test_only_fragmented_partitions_are_compacted(open_table, rows, monkeypatch):
    monkeypatch.setattr("burstlens.sources.versioned.MAX_PIECES", 2)
    table = open_table()
    for key, partition in enumerate("aaabb"):
        table.commit(rows((partition, key, 0)))
    rows_before = collect_tuples(table.read())
    table.compact()
    assert (collect_tuples(table.read()), len(table.superseded())) == (rows_before, 3)


def test_compacted_files_are_not_rewritten_on_every_append(
    open_table, rows, monkeypatch
):
    monkeypatch.setattr("burstlens.sources.versioned.MAX_PIECES", 2)
    table = open_table()
    for key in range(8):
        table.commit(rows(("a", key, 0)))
        table.compact()
    assert (table.read().count(), len(table.superseded())) == (8, 6)


def test_upsert_log_is_append_only_and_returns_latest_change_per_key(
    spark, folder, rows
):
    log = VersionedTable(spark, folder, COLUMNS | LOG_COLUMNS, F.col("shelf"))
    table = UpsertLog(log, ["shelf", "key"])
    table.change(rows(("a", 1, 0), ("a", 2, 0), ("b", 3, 0)))
    table.change(
        rows(("a", 1, None)), removed=rows(("a", 1, 0), ("a", 2, 0), ("c", 9, 0))
    )
    assert collect_tuples(read_current_rows(VersionedTable.open(spark, folder))) == [
        ("a", 1, None),
        ("b", 3, 0),
    ]
    assert log.superseded() == []


def test_overwrite_preserves_concurrent_append_and_conflicts_with_concurrent_overwrite(
    open_table, rows
):
    open_table().commit(rows(("a", 1, 0)))
    writer = open_table()
    conflicting_writer = open_table()
    open_table().commit(rows(("a", 2, 0)))
    writer.commit(rows(("a", 3, 0)), ["a"])
    with pytest.raises(ConcurrentWriteError):
        conflicting_writer.commit(rows(("a", 4, 0)), ["a"])
    assert collect_tuples(open_table().read(), "key") == [(2,), (3,)]


def test_concurrent_writers_do_not_lose_commits(spark, open_table):
    def write_commits(writer_id):
        table = open_table()
        for step in range(12):
            table.commit(notes={f"{writer_id}:{step}": True})

    run_concurrently(spark, write_commits, range(8))
    assert len(open_table().notes) == 96


def test_upsert_first_per_key_rewrites_partition_only_when_a_row_is_replaced(
    open_table, rows
):
    table = open_table()
    upsert_first_per_key(
        table,
        rows(("a", 1, 5), ("a", 1, 6), ("a", 2, None), ("b", 3, 5)),
        "key",
        ["rank"],
    )
    upsert_first_per_key(
        table, rows(("a", 1, 5), ("b", 2, 0), ("b", 4, 9)), "key", ["rank"]
    )
    assert table.superseded() == []
    upsert_first_per_key(table, rows(("c", 1, 4)), "key", ["rank"])
    assert [path[-6:] for path in table.superseded()] == ["part=a"]
    assert collect_tuples(table.read()) == [
        ("a", 2, None),
        ("b", 3, 5),
        ("b", 4, 9),
        ("c", 1, 4),
    ]


def test_replace_groups_deletes_affected_groups_without_replacement_rows(
    open_table, rows
):
    table = open_table()
    table.commit(rows(("a", 1, 0), ("a", 2, 0), ("a", 3, 0)))
    affected_keys_df = rows(("a", 1, 0), ("a", 2, 0)).select("key")
    replace_groups(table, rows(("a", 1, 7), ("a", 3, 7)), affected_keys_df, ["a"])
    assert collect_tuples(table.read()) == [("a", 1, 7), ("a", 3, 0)]


def test_expire_retains_rows_at_cutoff_and_rewrites_only_boundary_partition(
    spark, folder
):
    schema = {"time": "timestamp"}
    table = TimePartitionedTable(spark, folder, schema, "time", timedelta(hours=1))
    timestamps = [None, live(0), live(1, 29), live(1, 30), live(2)]
    table.commit(make_df(spark, schema, [(ts,) for ts in timestamps]))
    table.expire(live(1, 30))
    assert collect_tuples(table.read()) == [(live(1, 30),), (live(2),)]
    assert len(table.superseded()) == 3
    files_before = set(Path(folder).rglob("*"))
    table.expire(live(1, 30))
    assert set(Path(folder).rglob("*")) == files_before
