"""Incremental loads apply each batch exactly once despite replays, reordering and interruptions."""

from pathlib import Path

import pytest

from dialscope.operators.duplicates import get_latest_versions
from dialscope.plans import incremental
from dialscope.plans.merges import CurrentCalls, KpiTable
from dialscope.sources.partitioned import PartitionedTable
from tests.builders import (
    make_timestamp,
    make_call,
    make_edge_case_calls,
    make_enriched_df,
    collect_tuples,
    make_typed_df,
)
from tests.comparison import assert_same_rows
from tests.faults import stop_after_next_write

CALLS = make_edge_case_calls(seed=3, count=400)


def list_parquet_files(directory: Path) -> set[Path]:
    return set(directory.rglob("part-*.parquet"))


def test_interrupted_load_resumes_without_data_loss_or_duplicates(spark, tmp_path):
    calls_by_batch = {
        "a": CALLS[:100],
        "b/1": CALLS[100:300],
        "empty": [],
        "c": CALLS[300:],
    }
    batches = {
        name: make_typed_df(spark, calls) for name, calls in calls_by_batch.items()
    }
    table = incremental.get_batch_table(spark, str(tmp_path))
    incremental.load_batches(table, {"a": batches["a"]})
    committed_files = list_parquet_files(tmp_path)
    with stop_after_next_write():
        incremental.load_batches(table, batches)

    restarted = incremental.get_batch_table(spark, str(tmp_path))
    assert incremental.load_batches(restarted, batches) == ["b/1", "empty", "c"]
    assert committed_files <= list_parquet_files(tmp_path)
    assert_same_rows(
        collect_tuples(restarted.read()), collect_tuples(make_enriched_df(spark, CALLS))
    )


def test_each_delivery_is_loaded_exactly_once(spark, tmp_path):
    calls = make_typed_df(spark, CALLS)
    table = incremental.CallHistory(spark, str(tmp_path / "calls"))
    assert table.read().isEmpty()
    assert table.load_new_deliveries(calls.filter("day(callinsertdt) = 7")) == [
        "2018-11-07"
    ]
    with stop_after_next_write():
        table.load_new_deliveries(calls)
    assert "undated" in table.load_new_deliveries(calls)
    files_before = list_parquet_files(tmp_path)

    assert table.load_new_deliveries(calls) == []
    assert list_parquet_files(tmp_path) == files_before
    assert_same_rows(
        collect_tuples(table.read().drop("delivery_date")),
        collect_tuples(make_enriched_df(spark, CALLS)),
    )


def test_reprocessing_overwrites_only_target_partition(spark, tmp_path):
    table = incremental.CallHistory(spark, str(tmp_path))
    table.store(
        make_typed_df(
            spark,
            [make_call(make_timestamp(days=day)) for day in range(3)]
            + [make_call(make_timestamp(days=1), callinsertdt=None)],
        )
    )
    files_before = list_parquet_files(tmp_path / "data=2024-09-02")
    source = make_typed_df(
        spark, [make_call(make_timestamp(days=day)) for day in (0, 0.5, 1, 1.5, 1.999)]
    )
    for day in (1, 1, 2):
        table.reprocess_date(source, make_timestamp(days=day).date())
    assert sorted(collect_tuples(table.read().groupBy("data").count())) == [
        (make_timestamp().date(), 1),
        (make_timestamp(days=1).date(), 3),
    ]
    assert list_parquet_files(tmp_path / "data=2024-09-02") == files_before


def test_late_delivery_is_not_duplicated_after_reprocessing(spark, tmp_path):
    table = incremental.CallHistory(spark, str(tmp_path))
    on_time = make_call()
    late = make_call(callinsertdt=make_timestamp(days=2))
    table.load_new_deliveries(make_typed_df(spark, [on_time]))
    table.reprocess_date(make_typed_df(spark, [on_time, late]), make_timestamp().date())
    assert table.read().count() == 2
    assert table.load_new_deliveries(make_typed_df(spark, [on_time, late])) == [
        "2024-09-04"
    ]
    assert table.read().count() == 2


def test_deduplication_keeps_latest_version_with_nulls_last(spark):
    versions = [
        make_call(callinsertdt=None, disp_c="9"),
        make_call(callinsertdt=make_timestamp(hours=10), disp_c="8"),
        make_call(callinsertdt=make_timestamp(hours=11), disp_c=None),
        make_call(callinsertdt=make_timestamp(hours=11), disp_c="10"),
        make_call(callinsertdt=make_timestamp(hours=11), disp_c="2"),
    ]
    assert collect_tuples(
        get_latest_versions(make_typed_df(spark, versions)), "disp_c"
    ) == [("2",)]


@pytest.mark.parametrize("order", ["ab", "bab"])
def test_upserts_are_independent_of_batch_order(spark, tmp_path, order):
    batches = {"a": CALLS[:250], "b": CALLS[250:]}
    current = CurrentCalls(spark, str(tmp_path))
    for name in order:
        current.upsert(name, make_typed_df(spark, batches[name]))
    calls = make_typed_df(spark, CALLS)
    assert_same_rows(
        collect_tuples(current.read()), collect_tuples(get_latest_versions(calls))
    )
    assert_same_rows(
        collect_tuples(current.quarantined()),
        collect_tuples(calls.filter("callid IS NULL OR seqnum IS NULL")),
    )


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = KpiTable(spark, str(tmp_path))
    table.add(
        "first",
        make_typed_df(
            spark, [make_call(make_timestamp()), make_call(make_timestamp(days=1))]
        ),
    )
    files_before = list_parquet_files(tmp_path / "data=2024-09-02")
    table.add("second", make_typed_df(spark, [make_call(make_timestamp(days=1))]))
    assert list_parquet_files(tmp_path / "data=2024-09-02") == files_before
    assert sorted(collect_tuples(table.read(), "total_chamadas")) == [(1,), (2,)]


def test_partition_lost_in_failed_overwrite_is_restored_before_next_batch(
    spark, tmp_path, monkeypatch
):
    def clear_partition_and_fail(self, df):
        self.clear_partition("2024-09-02")
        raise ConnectionError

    table = KpiTable(spark, str(tmp_path))
    calls = make_typed_df(spark, [make_call()])
    table.add("first", calls)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(
            PartitionedTable, "overwrite_partitions", clear_partition_and_fail
        )
        table.add("second", calls)
    table.add("third", calls)
    assert collect_tuples(table.read(), "total_chamadas") == [(3,)]


def test_undated_rows_from_growing_source_are_loaded_exactly_once(spark, tmp_path):
    undated = make_call(callinsertdt=None)
    table = incremental.CallHistory(spark, str(tmp_path))
    initial = [make_call(), undated, make_call(None)]
    updated = [
        *initial,
        undated,
        make_call(make_timestamp(days=2), callinsertdt=None),
        make_call(None, callid=5),
    ]
    loaded = [
        table.load_new_deliveries(make_typed_df(spark, snapshot))
        for snapshot in (initial, updated, updated, initial)
    ]
    assert loaded == [["2024-09-02", "undated"], ["undated"], [], []]
    assert_same_rows(
        collect_tuples(table.read().drop("delivery_date")),
        collect_tuples(make_enriched_df(spark, updated)),
    )
