"""Test boundary conditions for business thresholds and report output for empty input."""

import math

import pytest

from dialscope.operators import anomalies, kpis, profiling, quality, service_level
from dialscope.operators.capacity import (
    compute_peak_concurrent_calls,
    compute_staffing_occupancy,
)
from dialscope.operators.cells import aggregate_calls
from dialscope.operators.duplicates import aggregate_with_distinct_keys
from dialscope.operators.peeling import detect_iterative_volume_anomalies
from dialscope.schema import GROUP_COLUMN, RAW_SCHEMA
from dialscope.sources.datasets import SCHEMAS
from tests.builders import (
    make_timestamp,
    make_call,
    table,
    make_enriched_df,
    collect_tuples,
)


def aggregate_hourly_calls(spark, calls):
    return aggregate_calls(make_enriched_df(spark, calls), "data", "hora", GROUP_COLUMN)


@pytest.mark.parametrize(
    ("quiet_hours", "reason"), [(6, ""), (7, "VOLUME_FORA_PADRAO;")]
)
def test_hour_anomalies_require_at_least_eight_hours(spark, quiet_hours, reason):
    calls = [make_call(make_timestamp(hours=hour)) for hour in range(quiet_hours)] + [
        make_call(make_timestamp(hours=12))
    ] * 10
    peak_hour_df = anomalies.hour_anomalies(
        aggregate_hourly_calls(spark, calls)
    ).filter("hora = 12")
    assert collect_tuples(peak_hour_df, "z_volume", "motivo_anomalia") == [
        (pytest.approx(math.sqrt(quiet_hours)), reason)
    ]


def test_group_anomalies_have_no_minimum_group_count_and_report_both_reasons(spark):
    calls = [make_call(ring=1, resourcegroupdesc=name) for name in "BCDEF"] + [
        make_call()
    ] * 10
    flagged_df = anomalies.group_anomalies(aggregate_hourly_calls(spark, calls)).filter(
        "flag_anomalia"
    )
    assert collect_tuples(flagged_df, GROUP_COLUMN, "motivo_anomalia") == [
        ("A", "VOLUME_FORA_PADRAO; TAXA_ATENDIMENTO_BAIXA;")
    ]


def test_low_volume_hour_groups_are_excluded_from_scoring_and_baseline(spark):
    calls = [make_call(make_timestamp(hours=8))] * 29 + [
        make_call(make_timestamp(hours=9), ring=1)
    ] * 30
    scored_df = anomalies.hour_group_anomalies(aggregate_hourly_calls(spark, calls))
    assert collect_tuples(scored_df, "hora", "z_taxa_atendimento_no_grupo") == [
        (9, 0.0)
    ]


@pytest.mark.parametrize(
    ("duplicates", "severity"), [(0, "OK"), (1, "ALERTA"), (2, "CRÍTICO")]
)
def test_duplicates_are_critical_above_one_percent(spark, duplicates, severity):
    calls_df = make_enriched_df(
        spark, [make_call(callid=max(n, duplicates)) for n in range(100)]
    )
    report_df = quality.quality_report(aggregate_with_distinct_keys(calls_df))
    assert collect_tuples(report_df, "valor", "severidade")[-1] == (
        duplicates,
        severity,
    )


@pytest.mark.parametrize(
    ("rings", "marks"),
    [([1, 1, 1, 15, 16], "✓⚠✓✓"), ([1, 1, 1, 1, 16, 16], "✓✓✓⚠"), ([], "✓⚠✓")],
)
def test_executive_summary_status_reflects_thresholds(spark, rings, marks):
    calls = [make_call(ring=ring) for ring in rings] + [make_call()] * (25 - len(rings))
    assert (
        "".join(
            row.status
            for row in kpis.executive_summary(
                aggregate_hourly_calls(spark, calls)
            ).collect()
        )
        == marks
    )


def test_reports_handle_empty_input(spark):
    calls_df = make_enriched_df(spark, [])
    raw_df = table(spark, RAW_SCHEMA, [])
    report_df = quality.quality_report(aggregate_with_distinct_keys(calls_df))
    assert collect_tuples(report_df, "valor", "percentual") == [(0, None)] * 5
    assert collect_tuples(quality.get_quality_alerts(report_df)) == [
        ("ALERTA", "wrap_time_nulo", 0, 1)
    ]
    assert collect_tuples(
        kpis.compute_overall_kpis(aggregate_with_distinct_keys(calls_df))
    ) == [(0, 0, 0, 0, *[None] * 10)]
    assert collect_tuples(
        kpis.executive_summary(aggregate_calls(calls_df)), "percentual"
    ) == [("100.00%",), ("0.0%",), ("",)]
    assert (
        collect_tuples(
            anomalies.count_anomalies(aggregate_hourly_calls(spark, [])),
            "scored",
            "flagged",
        )
        == [(0, 0)] * 3
    )
    assert (
        collect_tuples(profiling.profile_columns(raw_df).drop("coluna"))
        == [("string", 0, 0, 0, None, "")] * 13
    )
    assert (
        collect_tuples(profiling.check_timestamp_validity(raw_df).drop("coluna"))
        == [(0, 0, 0)] * 7
    )


@pytest.mark.parametrize(("times", "kind"), [(8, "string"), (9, "datetime")])
def test_infers_datetime_type_above_eighty_percent_parse_rate(spark, times, kind):
    values = ["29/07/2025 08:00:01"] * times + ["x" * 40] * (10 - times) + ["NULL"]
    profile_df = profiling.profile_columns(
        table(spark, RAW_SCHEMA, [{"answerdt": value} for value in values])
    )
    examples = f"29/07/2025 08:00:01 | {'x' * 30} | 29/07/2025 08:00:01"
    assert collect_tuples(profile_df.filter("coluna = 'answerdt'")) == [
        ("answerdt", kind, 2, 1, 10, 90.91, examples)
    ]


def test_inconsistent_records_list_their_negative_durations(spark):
    calls_df = make_enriched_df(
        spark,
        [
            make_call(ring=0, talk=0),
            make_call(ring=-0.000001),
            make_call(ring=1, talk=-5),
            make_call(None),
        ],
    )
    assert collect_tuples(
        quality.find_inconsistent_records(calls_df), "negative_measures"
    ) == [
        ("ring_time_sec",),
        ("talk_time_sec,call_duration_sec",),
    ]


def test_label_variants_map_to_most_frequent_spelling(spark):
    variants = ["ação", "ACAO", "AC\N{COMBINING CEDILLA}ÃO", "AÇ\N{ZERO WIDTH SPACE}ÃO"]
    calls_df = make_enriched_df(
        spark,
        [
            make_call(resourcegroupdesc=label)
            for label in [*variants, "AÇÃO", "AÇÃO", "AÇÃO 2"]
        ],
    )
    assert set(
        collect_tuples(quality.find_label_variants(calls_df), "label", "usual_label")
    ) == {(label, "AÇÃO") for label in variants}


def test_sla_breach_episode_spans_midnight_and_ends_at_exactly_eighty_percent(spark):
    calls = [
        make_call(make_timestamp(hours=hour), ring=20) for hour in (23, 24, 25, 26, 28)
    ] + [make_call(make_timestamp(hours=25), ring=15)] * 4
    episodes_df = service_level.find_sla_breach_episodes(make_enriched_df(spark, calls))
    assert sorted(collect_tuples(episodes_df, "episode_start", "episode_end")) == [
        (make_timestamp(hours=23), make_timestamp(hours=25)),
        (make_timestamp(hours=26), make_timestamp(hours=27)),
        (make_timestamp(hours=28), make_timestamp(hours=29)),
    ]


@pytest.mark.parametrize(
    ("volumes", "removed"),
    [
        ([1] * 9 + [4, 60], {60: 1, 4: 2}),
        ([1] * 25 + [2] * 4, {}),
        ([1] * 6 + [60], {}),
    ],
    ids=["hidden by a bigger one", "exactly at the limit", "too few days"],
)
def test_iteratively_removes_volume_outliers_from_baseline(spark, volumes, removed):
    calls = [
        make_call(make_timestamp(days=day))
        for day, volume in enumerate(volumes)
        for _ in range(volume)
    ]
    days = detect_iterative_volume_anomalies(
        aggregate_hourly_calls(spark, calls)
    ).collect()
    inliers = [volume for volume in volumes if volume not in removed]
    assert {
        day.calls: day.removed_in_round for day in days if day.removed_in_round
    } == removed
    assert {day.baseline_calls for day in days} == {sum(inliers) / len(inliers)}


def test_adjacent_calls_are_not_counted_as_concurrent(spark):
    intervals = [(9, 9.5), (9.5, 11), (10.25, 10.5), (9, 9), (9, 33.5)]
    calls_df = make_enriched_df(
        spark,
        [
            make_call(make_timestamp(hours=start), callenddt=make_timestamp(hours=end))
            for start, end in intervals
        ],
    )
    assert sorted(collect_tuples(compute_peak_concurrent_calls(calls_df))) == [
        ("A", make_timestamp(hours=9), 1, 3600),
        ("A", make_timestamp(hours=10), 2, 4500),
    ]


def test_overlapping_agent_shifts_are_counted_once(spark):
    shifts = [
        (1, 9, 9.5),
        (1, 9, 9.5),
        (1, 9.25, 9.75),
        (1, 9.3, 9.4),
        (2, 9.75, 10),
        (3, 10, 9),
    ]
    rows = [
        (n, agent, " A", make_timestamp(hours=start), make_timestamp(hours=end))
        for n, (agent, start, end) in enumerate(shifts)
    ]
    calls_df = make_enriched_df(
        spark, [make_call(make_timestamp(hours=9.5), ring=0, talk=1900)]
    )
    assert sorted(
        collect_tuples(
            compute_staffing_occupancy(
                calls_df, table(spark, SCHEMAS["agent_shifts"], rows)
            )
        )
    ) == [
        ("A", make_timestamp(hours=9), 2, 3600, 1800, 0.5),
        ("A", make_timestamp(hours=10), 0, 0, 100, None),
    ]
