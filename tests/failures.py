"""Fault injection helpers that simulate an application crash or executor loss."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from burstlens.sources.versioned import VersionedTable


@contextmanager
def stopped_after_commit_to(name):
    """Fail the enclosed job right after it commits to the table whose path ends with ``name``."""
    original_commit = VersionedTable.commit

    def commit_and_fail(table, *args, **kwargs):
        original_commit(table, *args, **kwargs)
        if table.path.endswith(name):
            raise RuntimeError("stopped on purpose")

    with (
        patch.object(VersionedTable, "commit", commit_and_fail),
        pytest.raises(Exception, match="stopped on purpose"),
    ):
        yield


def simulate_executor_loss(spark):
    """Drop all shuffle output and cached partitions stored on the executors."""
    java_context = spark.sparkContext._jsc
    block_manager = java_context.sc().env().blockManager()
    java_context.sc().env().mapOutputTracker().removeOutputsOnExecutor(
        block_manager.executorId()
    )
    for rdd_id in list(java_context.getPersistentRDDs()):
        block_manager.master().removeRdd(rdd_id, True)
