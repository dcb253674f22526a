"""Fault injection that simulates a crash after a batch is written but before it is committed."""

from contextlib import contextmanager

import pytest

from dialscope.sources.partitioned import PartitionedTable


@contextmanager
def stop_after_next_write():
    original_write = PartitionedTable.overwrite_partitions

    def write_then_fail(table, df):
        original_write(table, df)
        raise RuntimeError("Stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="Stopped for the test"
    ):
        patch.setattr(PartitionedTable, "overwrite_partitions", write_then_fail)
        yield
