"""Estimates from samples and sketches stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta

import pandas as pd
import pytest

from dialscope.operators import estimates, sampling
from dialscope.queries import records
from dialscope.queries.inputs import read_enriched_calls
from tests.builders import (
    make_timestamp,
    make_call,
    make_edge_case_calls,
    make_enriched_df,
    collect_tuples,
)
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module", params=["sample data", "odd calls"])
def calls(request, spark, data_root):
    if request.param == "sample data":
        return read_enriched_calls(spark, str(data_root / "sf0.1"))
    isolated_calls = [
        make_call(make_timestamp(), dialednum=""),
        make_call(make_timestamp(days=30), dialednum=None, callid=None),
    ]
    return make_enriched_df(spark, make_edge_case_calls(seed=7) + isolated_calls)


@pytest.fixture(scope="module")
def exact(calls) -> pd.DataFrame:
    return (
        calls.withColumn("callid", calls.callid.cast("string"))
        .toArrow()
        .to_pandas(integer_object_nulls=True)
    )


def group_by_keys(pdf: pd.DataFrame, *keys: str) -> dict:
    groups = pdf.groupby(list(keys), dropna=False)
    return {
        tuple(None if pd.isna(value) else value for value in key): rows
        for key, rows in groups
    }


def assert_close(estimate: int, expected: int):
    assert abs(estimate - expected) <= (max(0.05 * expected, 2) if expected else 0)


def test_distinct_numbers(calls, exact):
    exact_groups = group_by_keys(exact, "data", "resourcegroupdesc")
    estimated = estimates.estimate_distinct_numbers(calls).collect()
    assert len(estimated) == len(exact_groups)
    for day, group, row_count, numbers, callids in estimated:
        assert row_count == len(exact_groups[day, group])
        assert_close(numbers, exact_groups[day, group].dialednum.nunique())
        assert_close(callids, exact_groups[day, group].callid.nunique())


def test_large_distinct_estimates_ignore_duplicates_and_row_order(spark):
    calls = spark.range(200_000).selectExpr(
        "0 AS data", "0 AS resourcegroupdesc", "id AS callid", "hex(id) dialednum"
    )
    baseline, with_duplicates = (
        estimates.estimate_distinct_numbers(df).first()
        for df in (calls, calls.union(calls).repartition(3))
    )
    assert baseline[-2:] == with_duplicates[-2:]
    assert_close(baseline.numbers_estimate, 200_000)


def test_rolling_reach(calls, exact):
    dialled = exact.dropna(subset=["data", "dialednum"])
    estimated = estimates.estimate_rolling_reach(
        estimates.build_reach_sketches(calls)
    ).collect()
    assert sorted(row.data for row in estimated) == sorted(dialled.data.unique())
    for day, row_count, numbers, reached in estimated:
        week = dialled[dialled.data.between(day - timedelta(days=6), day)]
        assert row_count == len(week)
        assert_close(numbers, week.dialednum.nunique())
        assert_close(reached, week[week.atendida == 1].dialednum.nunique())


def test_hourly_percentiles(calls, exact):
    exact_groups = group_by_keys(exact, "data", "hora")
    estimated = estimates.estimate_hourly_percentiles(calls).collect()
    assert len(estimated) == len(exact_groups)
    for row, metric in (
        (row, metric) for row in estimated for metric in ("ring", "talk")
    ):
        values = sorted(exact_groups[row.data, row.hora][f"{metric}_time_sec"].dropna())
        assert row[f"qtd_{metric}"] == len(values)
        for percentile in (50, 95):
            value = row[f"{metric}_p{percentile}"]
            tolerance = 0.01 * len(values) + 1
            assert value in (values or [None])
            target_rank = len(values) * percentile / 100
            assert (
                bisect_left(values, value) + 1 - tolerance
                <= target_rank
                <= bisect_right(values, value) + tolerance
            )


def test_heavy_hitters(calls, exact):
    dial_counts = Counter(exact.dialednum.dropna())
    heavy_hitters = {
        row.dialednum: row for row in estimates.find_heavy_hitters(calls).collect()
    }
    assert {
        number
        for number, count in dial_counts.items()
        if count >= 0.002 * dial_counts.total()
    } <= heavy_hitters.keys()
    for number, row in heavy_hitters.items():
        assert row.total_rows == dial_counts.total()
        assert dial_counts[number] >= 0.001 * dial_counts.total()
        assert (
            abs(row.rows_estimate - dial_counts[number]) <= 0.0005 * dial_counts.total()
        )


def test_sample_has_exact_size_and_is_uniform_and_deterministic(spark):
    df = spark.range(100_000)
    sampled_ids = sorted(row.id for row in sampling.sample_rows(df, "id").collect())
    assert len(set(sampled_ids)) == 10_000
    assert (
        max(
            abs(value / 100_000 - rank / 10_000)
            for rank, value in enumerate(sampled_ids)
        )
        < 0.03
    )
    assert (
        sorted(
            row.id for row in sampling.sample_rows(df.repartition(7), "id").collect()
        )
        == sampled_ids
    )
    assert (
        sorted(row.id for row in sampling.sample_rows(df, "id", seed=1).collect())
        != sampled_ids
    )


@pytest.mark.parametrize("first", [-500, 0, 10**15])
@pytest.mark.parametrize("size", [10, 2000])
def test_head_rows_returns_lowest_positions(spark, first, size):
    head = sampling.head_rows(
        spark.range(first, first + 1000).repartition(5), "id", size
    )
    assert [row.id for row in head.collect()] == list(
        range(first, first + min(size, 1000))
    )


def test_sampled_profile_is_exact_for_small_input(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    sampled = records.sampled_column_profile(spark, data_dir).drop("sample_size")
    assert_same_rows(
        collect_tuples(sampled), collect_tuples(records.column_profile(spark, data_dir))
    )


def test_sampled_profile_is_within_tolerance_for_large_input(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    full_profile = {
        row.coluna: row for row in records.column_profile(spark, data_dir).collect()
    }
    for row in records.sampled_column_profile(spark, data_dir).collect():
        assert row.sample_size == 10_000
        assert row.perc_preenchimento == pytest.approx(
            full_profile[row.coluna].perc_preenchimento, abs=2.5
        )
        assert row.valores_unicos <= min(
            row.valores_preenchidos, full_profile[row.coluna].valores_unicos
        )
