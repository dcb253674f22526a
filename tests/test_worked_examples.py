"""Test queries on small synthetic datasets against hand-computed results, covering boundaries, nulls and invariants."""

from datetime import date
from math import sqrt

import pytest

from dialscope.queries.listing import QUERIES
from dialscope.sources.datasets import SCHEMAS
from tests.builders import make_timestamp, make_call, table, collect_tuples
from tests.comparison import assert_same_rows

MON, TUE = date(2024, 9, 2), date(2024, 9, 3)
DISPOSITION_CODES = [("11", "SALE", "HUMAN"), ("21", "VOICEMAIL", "MACHINE")]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes the input datasets to Parquet and runs a query by name."""

    def run_query(name, calls=(), **extra_datasets):
        for dataset, rows in {"cdr_calls": calls, **extra_datasets}.items():
            table(spark, SCHEMAS[dataset], list(rows)).coalesce(1).write.parquet(
                str(tmp_path / f"{dataset}.parquet")
            )
        return QUERIES[name](spark, str(tmp_path))

    return run_query


def test_kpi_cube_computes_ratios_from_sums_and_separates_null_keys_from_totals(run):
    calls = [
        make_call(ring=15, talk=10),
        *[make_call(make_timestamp(hours=10), ring=30, talk=30)] * 3,
        make_call(make_timestamp(hours=10)),
        make_call(None),
    ]
    cube_df = run("kpi_cube", calls).filter("grain IN ('0000', '0100')")
    assert_same_rows(
        collect_tuples(cube_df.drop("data", "resourcegroupdesc", "disposition_desc")),
        [
            ("0000", None, 6, 4, 4 / 6, 0.25, 1.0, 26.25, 25.0),
            ("0100", 9, 1, 1, 1.0, 1.0, 1.0, 15.0, 10.0),
            ("0100", 10, 4, 3, 0.75, 0.0, 1.0, 30.0, 30.0),
            ("0100", None, 1, 0, 0.0, None, None, None, None),
        ],
    )


def test_kpi_filtered_hours_aggregates_weekdays_and_keeps_null_dispositions(run):
    friday = make_timestamp(days=4, hours=9)
    saturday = make_timestamp(days=5, hours=9)
    included_calls = [
        make_call(ring=10, disposition_desc="SALE"),
        make_call(friday, disposition_desc="NONE"),
    ]
    excluded_calls = [
        make_call(saturday, disposition_desc="SALE"),
        make_call(None, disposition_desc="SALE"),
        make_call(ring=1),
    ]
    assert collect_tuples(
        run("kpi_filtered_hours", included_calls + excluded_calls)
    ) == [(9, "A", 2, 1, 0.5, 1.0, 1.0, 10.0, 60.0)]


def test_redialed_call_ids_requires_two_distinct_dialed_number_strings(run):
    calls = [
        make_call(),
        make_call(make_timestamp(hours=10), ring=1, dialednum="555"),
        make_call(None, dialednum=None),
    ]
    calls += [
        make_call(callid=2),
        make_call(callid=2),
        make_call(callid=2, dialednum=None),
    ]
    calls += [make_call(callid=None), make_call(callid=None, dialednum="1")]
    assert collect_tuples(run("redialed_call_ids", calls)) == [
        (1, 2, 3, True, make_timestamp(hours=9), make_timestamp(hours=10))
    ]


def test_temporal_inconsistencies_counts_negative_durations_but_not_zero(run):
    assert_same_rows(
        collect_tuples(
            run(
                "temporal_inconsistencies",
                [make_call(ring=-1e-6), make_call(ring=0, talk=-2), make_call()],
            )
        ),
        [
            ("ring_time_sec", 1, 1, 1, -1e-6),
            ("talk_time_sec", 1, 1, 1, -2.0),
            ("call_duration_sec", 0, 1, 2, -2.0),
            ("wrap_time_sec", 1, 0, 2, None),
        ],
    )


def test_low_fill_columns_excludes_exactly_half_filled_columns(run):
    codes_by_file = {"half": ["1", "NULL"], "third": ["junk", " ", None]}
    records = [
        {"file_name": name, "callstartdt": "x", "disp_c": code}
        for name in codes_by_file
        for code in codes_by_file[name]
    ]
    low_fill_df = run(
        "low_fill_columns", cdr_text=[*records, {"file_name": "no starts"}]
    ).filter("coluna = 'disp_c'")
    assert_same_rows(
        collect_tuples(low_fill_df), [("third", "disp_c", 3, 1, 100 / 3, 40.0)]
    )


def test_tied_groups_share_rank_and_cumulative_share(run):
    calls = [
        make_call(resourcegroupdesc=group) for group in ("A", "A ", "B", "B", None)
    ] + [make_call(None)]
    assert_same_rows(
        collect_tuples(run("group_volume_ranking", calls)),
        [
            (MON, "A", 2, 1, 0.4, 0.8),
            (MON, "B", 2, 1, 0.4, 0.8),
            (MON, "SEM_GRUPO", 1, 3, 0.2, 1.0),
        ],
    )


def test_daily_group_trend_fills_missing_dates_and_uses_seven_day_window(run):
    trend_df = run(
        "daily_group_trend",
        [
            make_call(ring=1),
            make_call(),
            make_call(make_timestamp(days=7)),
            make_call(None),
        ],
    ).orderBy("data")
    gap_rows = [(0, 0, 2, 0.5, None)] * 6
    assert [row[2:] for row in collect_tuples(trend_df)] == [
        (2, 1, 2, 0.5, None),
        *gap_rows,
        (1, 0, 1, 0.0, 0.5),
    ]


def test_human_contact_rate_classifies_only_answered_calls(run):
    calls = [make_call(ring=1, disp_c=code) for code in ("11", "21", "011", None)] + [
        make_call(disp_c="11"),
        make_call(None),
    ]
    assert_same_rows(
        collect_tuples(
            run("human_contact_rate", calls, disposition_codes=DISPOSITION_CODES)
        ),
        [
            (MON, "A", 5, 4, 1, 1, 2, 0.2, 0.25),
            (None, "A", 1, 0, 0, 0, 0, 0.0, None),
        ],
    )


def test_peak_hour_sla_ends_peak_at_1pm_and_requires_two_hours_for_correlation(run):
    calls = [
        make_call(make_timestamp(hours=12.99), ring=16),
        make_call(make_timestamp(hours=12), resourcegroupdesc="B"),
        make_call(make_timestamp(hours=13), ring=15),
    ]
    assert_same_rows(
        collect_tuples(run("peak_hour_sla", [*calls, make_call(None)])),
        [
            ("A", 1, 1, 0.0, 1.0, -1.0, -1.0),
            ("B", 1, 0, None, None, None, None),
        ],
    )


def test_sla_curve_uses_inclusive_thresholds_and_counts_negative_ring_times_as_misses(
    run,
):
    calls = [make_call(ring=ring) for ring in (5, 5.000001, 60, -1, None)] + [
        make_call(resourcegroupdesc="B")
    ]
    assert sorted(collect_tuples(run("sla_threshold_curve", calls))) == [
        ("A", 5, 4, 1, 0.25),
        *[("A", threshold, 4, 2, 0.5) for threshold in range(10, 60, 5)],
        ("A", 60, 4, 3, 0.75),
    ]


def test_duration_percentiles_use_nearest_rank(run):
    calls = [
        make_call(ring=ring) for ring in (0, 1, 2, 2, 4, 5, 6, 7, 8, 100, -1, None)
    ]
    ring_percentiles_df = run("duration_percentiles", calls).filter(
        "measure = 'ring_time_sec'"
    )
    assert collect_tuples(ring_percentiles_df) == [
        ("A", "ring_time_sec", 10, 4.0, 8.0, 100.0, 100.0)
    ]


def test_attempt_funnel_attributes_each_call_to_first_answered_attempt(run):
    calls = [
        make_call(),
        make_call(ring=1),
        make_call(seqnum=3, ring=1),
        make_call(callid=2),
        make_call(callid=2, seqnum=3, ring=1),
    ]
    calls += [
        make_call(callid=3),
        make_call(callid=3),
        make_call(callid=4, seqnum=None, ring=1),
        make_call(callid=None),
    ]
    assert_same_rows(
        collect_tuples(run("attempt_funnel", calls)),
        [(1, 3, 1, 1 / 3, 1, 1 / 3), (3, 2, 2, 1.0, 1, 2 / 3)],
    )


def test_outcome_transitions_span_sequence_gaps_and_exclude_negative_wait_times(run):
    calls = [
        *[make_call(disposition_desc="BUSY")] * 2,
        make_call(
            make_timestamp(hours=9, seconds=90),
            seqnum=4,
            disposition_desc="BUSY ",
            dialednum="0556",
        ),
        make_call(make_timestamp(hours=8), seqnum=5, dialednum=None),
    ]
    assert_same_rows(
        collect_tuples(run("outcome_transitions", calls)),
        [
            ("BUSY", "BUSY", 1, 0.5, 1, 60.0),
            ("BUSY", "SEM_DISPOSITION", 1, 0.5, 0, None),
        ],
    )


def test_attempts_with_null_seqnum_are_not_counted_as_missing(run):
    seqnums_by_callid = {
        1: [1, None, 3],
        2: [1, None, None, 4],
        3: [2, 2],
        4: [None],
        None: [9],
    }
    calls = [
        make_call(make_timestamp(hours=n or 2), callid=callid, seqnum=n)
        for callid in seqnums_by_callid
        for n in seqnums_by_callid[callid]
    ]
    actual = sorted(collect_tuples(run("missing_attempts", calls)))
    assert actual == [
        (2, make_timestamp(hours=1), 4, 2, 1, 1),
        (3, make_timestamp(hours=2), 2, 1, 0, 1),
    ]


def test_duplicate_keys_counts_only_distinct_rows_as_versions(run):
    calls = [
        make_call(),
        make_call(),
        make_call(callinsertdt=make_timestamp(days=1)),
        make_call(seqnum=2),
        *[make_call(None, callid=None)] * 2,
    ]
    assert sorted(
        collect_tuples(run("duplicate_keys", [*calls, make_call(seqnum=None)]))
    ) == [
        ("1_1", 3, 2, False, make_timestamp(hours=9), make_timestamp(days=1)),
        ("SEM_CALLID_1", 2, 1, True, None, None),
    ]


def test_duplicate_impact_reports_answer_rate_before_and_after_deduplication(run):
    calls = [
        make_call(),
        make_call(),
        make_call(ring=1, callinsertdt=make_timestamp(days=1)),
        make_call(callid=None),
        make_call(None, callid=2),
    ]
    assert_same_rows(
        collect_tuples(run("duplicate_impact", calls)),
        [(MON, 4, 0.25, 2, 0.5), (None, 1, 0.0, 1, 0.0)],
    )


def test_staffing_shortfall_is_required_minus_average_scheduled_agents(run):
    # A load of 0.5 erlangs requires two agents: the wait probability is 50% with one agent and 10% with two.
    calls = [
        make_call(make_timestamp(hours=hour), ring=1, talk=1800) for hour in (9, 10, 11)
    ] + [make_call(None)]
    shifts = [
        (1, 1, "A", make_timestamp(hours=9), make_timestamp(hours=11)),
        (2, 2, "A", make_timestamp(hours=9), make_timestamp(hours=10.5)),
        (3, 3, "A", None, None),
    ]
    assert sorted(
        collect_tuples(run("staffing_shortfall", calls, agent_shifts=shifts))
    ) == [
        ("A", make_timestamp(hours=10), 1, 2, 1.5, 0.5),
        ("A", make_timestamp(hours=11), 1, 2, 0.0, 2.0),
    ]


def test_arrival_delays_use_calendar_days_and_clamp_negatives_to_zero(run):
    insert_times = [
        make_timestamp(days=-1),
        make_timestamp(hours=23.99),
        make_timestamp(hours=24),
        make_timestamp(days=3),
        None,
    ]
    delays_df = run(
        "arrival_delays",
        [
            make_call(make_timestamp(hours=23.9), callinsertdt=insert_time)
            for insert_time in insert_times
        ],
    )
    assert sorted(collect_tuples(delays_df)) == [
        (MON, 0, 2, 0.5),
        (MON, 1, 1, 0.75),
        (MON, 3, 1, 1.0),
    ]


def test_disposition_codes_and_trimmed_labels_require_exact_string_match(run):
    code_label_pairs = [
        ("11", "SALE"),
        ("11", " SALE"),
        ("11", "sale"),
        ("011", "SALE"),
        (None, None),
    ]
    calls = [
        make_call(disp_c=code, disposition_desc=label)
        for code, label in code_label_pairs
    ]
    assert_same_rows(
        collect_tuples(
            run("disposition_code_check", calls, disposition_codes=DISPOSITION_CODES)
        ),
        [
            ("11", "SALE", "SALE", "MATCH", 2),
            ("11", "sale", "SALE", "MISMATCH", 1),
            ("011", "SALE", None, "UNKNOWN_CODE", 1),
            (None, "SEM_DISPOSITION", None, "NO_CODE", 1),
        ],
    )


def test_daily_quality_report_counts_duplicate_keys_within_each_date(run):
    report_df = run(
        "daily_quality_report",
        [
            make_call(),
            make_call(),
            make_call(make_timestamp(days=1)),
            make_call(make_timestamp(days=3)),
            make_call(None),
        ],
    )
    assert_same_rows(
        collect_tuples(
            report_df.filter("metrica = 'duplicatas_chave_unica'").drop(
                "categoria", "metrica"
            )
        ),
        [
            (MON, 1, "CRÍTICO", 50.0, None),
            (TUE, 0, "OK", 0.0, "CRÍTICO"),
            (date(2024, 9, 5), 0, "OK", 0.0, None),
            (None, 0, "OK", 0.0, None),
        ],
    )


def test_daily_hour_anomalies_require_eight_hours_of_data(run):
    call_hours_by_day = {0: [*range(8), 0], 1: [*range(7), 0]}
    calls = [
        make_call(make_timestamp(days=day, hours=hour))
        for day in call_hours_by_day
        for hour in call_hours_by_day[day]
    ] + [make_call(None)]
    assert_same_rows(
        collect_tuples(
            run("daily_hour_anomalies", calls).filter("hora <=> 0 OR hora IS NULL")
        ),
        [
            (MON, 0, 2, 0.0, sqrt(7), 0.0, True, "VOLUME_FORA_PADRAO;"),
            (TUE, 0, 2, 0.0, sqrt(6), 0.0, False, ""),
        ],
    )


def test_hourly_baseline_requires_five_days_with_at_least_thirty_calls(run):
    daily_counts = [(30, 12), (30, 18), (30, 12), (29, 0), (30, 18), (30, 15), (30, 3)]
    calls = [
        make_call(make_timestamp(day), ring=1 if n < answered else None)
        for day, (total, answered) in enumerate(daily_counts)
        for n in range(total)
    ]
    last_two_rows = collect_tuples(
        run("hourly_baseline_anomalies", [*calls, make_call(None)]).orderBy("data")
    )[-2:]
    assert_same_rows(
        [row[2:] for row in last_two_rows],
        [
            (30, 0.5, 4, 0.5, None, False),
            (30, 0.1, 5, 0.5, -0.4 / sqrt(0.04 / 5), True),
        ],
    )
