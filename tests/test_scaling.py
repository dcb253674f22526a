"""Test the query plans, skew handling and scratch storage that jobs rely on to scale to large clusters."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, spark_partition_id

from dialscope import scratch
from dialscope.folders import Folder
from dialscope.operators import skew
from dialscope.operators.dial_load import find_over_dialed_numbers
from dialscope.operators.treatment import transform_records
from dialscope.queries.inputs import read_records_with_start
from dialscope.queries.listing import QUERIES
from dialscope.session import run_concurrently
from tests.builders import make_timestamp, make_call, collect_tuples, make_typed_df
from tests.comparison import assert_same_rows


def get_final_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("\n+- == Initial Plan ==")[0]


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.001")


def test_transform_plan_has_no_shuffle_or_python_udf(spark, data_dir, capsys):
    plan = get_final_plan(
        transform_records(read_records_with_start(spark, data_dir)), capsys
    )
    assert "Exchange" not in plan
    assert "Python" not in plan


def test_kpi_query_shuffles_once_after_partial_aggregation(spark, data_dir, capsys):
    plan = get_final_plan(QUERIES["call_kpis"](spark, data_dir), capsys)
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_count")


def test_unused_aggregate_columns_are_pruned(spark, data_dir, capsys):
    plan = get_final_plan(QUERIES["daily_hour_anomalies"](spark, data_dir), capsys)
    assert re.findall(r"ReadSchema: (\S+)", plan) == [
        "struct<callstartdt:timestamp_ntz,answerdt:timestamp_ntz>"
    ]


@pytest.mark.parametrize(
    "name",
    ["column_profile", "duration_percentiles", "disposition_share", "low_fill_columns"],
)
def test_shared_aggregate_reuses_exchange(spark, data_dir, capsys, name):
    assert "ReusedExchange" in get_final_plan(QUERIES[name](spark, data_dir), capsys)


def test_seqnum_filter_is_pushed_down_to_scan(spark, data_dir, capsys):
    QUERIES["outcome_transitions"](spark, data_dir).explain("formatted")
    assert f"GreaterThanOrEqual(seqnum,{skew.BLOCK_SIZE})" in capsys.readouterr().out


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_matches_unsalted_join(spark, how):
    skewed_df = spark.range(6000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(3000).selectExpr("id AS key", "string(id) AS name")
    joined_df = skew.SkewAwareLookup(lookup_df, "key").attach(skewed_df, how)
    assert_same_rows(
        collect_tuples(joined_df, "id", "name"),
        collect_tuples(skewed_df.join(lookup_df, "key", how), "id", "name"),
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_salted_lookup_distributes_duplicate_rows_across_partitions(spark):
    duplicates_df = spark.range(40_000, numPartitions=40).selectExpr("7L AS key")
    joined_df = skew.SkewAwareLookup(
        spark.range(10).selectExpr("id AS key", "id AS value"), "key"
    ).attach(duplicates_df)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(partition_sizes) == 40_000
    assert max(partition_sizes) < 40_000 / 3


def test_blockwise_windows_match_standard_windows(spark):
    df = spark.range(-50, 3000).selectExpr(
        "id % 3 AS key", "id * abs(id) AS position", "id AS value"
    )
    window = Window.partitionBy("key").orderBy("position")
    assert_same_rows(
        collect_tuples(skew.with_next_value(df, "key", "position", col("value"))),
        collect_tuples(df.select("*", lead("value").over(window))),
    )
    assert_same_rows(
        collect_tuples(
            skew.with_running_total(
                df, "position", "value", skew.position_to_block("position"), by=["key"]
            )
        ),
        collect_tuples(df.select("*", F.sum("value").over(window))),
    )


@pytest.mark.parametrize(
    "hot_share", [0.0005, 0.9], ids=["as a hot number", "as an ordinary number"]
)
def test_rolling_window_excludes_dial_exactly_24_hours_earlier(
    spark, monkeypatch, hot_share
):
    monkeypatch.setattr(skew, "HOT_SHARE", hot_share)
    hours_by_number = {
        "on the limit": [0, 1, 2, 3, 4, 5, 5, 24],
        "over": [0, 1, 2, 3, 4, 5, 23.99, 24, 60],
    }
    calls_df = make_typed_df(
        spark,
        [
            make_call(make_timestamp(hours=hour), dialednum=number)
            for number in hours_by_number
            for hour in hours_by_number[number]
        ],
    )
    assert collect_tuples(find_over_dialed_numbers(calls_df)) == [
        ("over", 9, 2, 7, make_timestamp(hours=23.99))
    ]


def test_workspace_uses_scratch_root_and_deletes_only_its_own_files(spark):
    materialized_df = scratch.materialize(spark.range(3), "kept")
    with scratch.Workspace(spark, "work") as workspace:
        file_uri = workspace.store(spark.range(3)).inputFiles()[0]
        assert urlparse(file_uri).path.startswith(
            urlparse(scratch.get_scratch_root(spark)).path
        )
    assert not Folder(spark, file_uri).exists()
    assert materialized_df.count() == 3


def test_run_concurrently_propagates_action_failure(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def make_session_stub(master: str, conf: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_root_uses_configured_checkpoint_dir():
    session = make_session_stub("yarn", {scratch.CHECKPOINT_SETTING: "hdfs:///shared/"})
    assert scratch.get_scratch_root(session) == "hdfs:///shared"


def test_scratch_root_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(scratch.get_scratch_root(make_session_stub("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_scratch_root(make_session_stub("yarn", {}))
