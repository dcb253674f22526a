"""Test streaming jobs against pure Python results, using out-of-order edge-case calls and an injected crash."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from dialscope.operators.treatment import transform_records
from dialscope.sources.datasets import SCHEMAS
from dialscope.sources.exports import read_delivery
from dialscope.streaming.ingest import (
    CallDeduplicationJob,
    LateRecordRoutingJob,
    CallIngestionJob,
)
from dialscope.streaming.monitors import KpiAggregationJob, FileQualityJob, SlaAlertJob
from dialscope.streaming.redialling import (
    DialSessionizationJob,
    RedialMatchingJob,
    UnansweredStreakJob,
)
from tests.builders import (
    EXPORT_LINES,
    INVALID_UTF8_LINE,
    make_timestamp,
    make_call,
    make_edge_case_calls,
    table,
    make_enriched_df,
    collect_tuples,
    make_typed_df,
    write_exports,
)
from tests.comparison import assert_same_rows
from tests.faults import stop_after_next_write

CALLS = make_edge_case_calls(seed=4, count=900)
HOUR = timedelta(hours=1)


def run_with_crash_recovery(spark, tmp_path, job_type, rows=CALLS):
    """Ingest three batches, each with a new job instance. The second crashes, so the third replays its batch."""
    input_dir = str(tmp_path / "inbox")
    job_dir = str(tmp_path / "job")

    def ingest_batch(batch):
        table(spark, SCHEMAS[job_type.dataset], batch).coalesce(2).write.parquet(
            input_dir, mode="append"
        )
        job = job_type(spark, job_dir)
        job.catch_up(job.watch(input_dir))

    ingest_batch(rows[0::3])
    with stop_after_next_write():
        ingest_batch(rows[1::3])
    ingest_batch(rows[2::3])
    return collect_tuples(job_type(spark, job_dir).result())


def iter_batch_results(spark, job, *batches):
    for batch_id, calls in enumerate(batches):
        job.apply(str(batch_id), make_typed_df(spark, calls))
        yield sorted(collect_tuples(job.result()))


def group_calls_by_number():
    calls_by_number = defaultdict(list)
    for record in CALLS:
        if "dialednum" in record and "callstartdt" in record:
            calls_by_number[record["dialednum"]].append(
                (record["callstartdt"], "answerdt" in record)
            )
    return calls_by_number.items()


def test_exports_are_processed_exactly_once(spark, tmp_path):
    job = CallIngestionJob(spark, str(tmp_path / "job"))
    input_dir = write_exports(
        tmp_path / "inbox", {"09.csv": EXPORT_LINES[4:], "a.csv.tmp": EXPORT_LINES}
    )
    with stop_after_next_write():
        job.catch_up(job.watch(input_dir))
    write_exports(
        tmp_path / "inbox",
        {"08.csv": EXPORT_LINES[:4], "bad.csv": [EXPORT_LINES[0], INVALID_UTF8_LINE]},
    )
    job.catch_up(job.watch(input_dir, files_per_batch=1))
    assert_same_rows(
        collect_tuples(job.result()),
        collect_tuples(transform_records(read_delivery(spark, input_dir).records)),
    )
    assert job.result().count() == 8


def test_deduplicates_calls(spark, tmp_path):
    assert_same_rows(
        run_with_crash_recovery(spark, tmp_path, CallDeduplicationJob),
        list(set(collect_tuples(make_typed_df(spark, CALLS)))),
    )


def test_late_record_routing_matches_reference(spark, tmp_path):
    counts_by_hour = defaultdict(Counter)
    for record in CALLS:
        hour = (
            record["callstartdt"].replace(minute=0) if "callstartdt" in record else None
        )
        inserted_at = record.get("callinsertdt")
        counts_by_hour[hour][
            (
                "untimed"
                if None in (hour, inserted_at)
                else "on time" if inserted_at < hour + 2 * HOUR else "late"
            )
        ] += 1
    expected = [
        (hour, counts["on time"], counts["late"], counts["untimed"])
        for hour, counts in counts_by_hour.items()
    ]
    assert_same_rows(
        [
            row[:4]
            for row in run_with_crash_recovery(spark, tmp_path, LateRecordRoutingJob)
        ],
        expected,
    )
    assert LateRecordRoutingJob(
        spark, str(tmp_path / "job")
    ).main.read().count() == sum(row[1] for row in expected)


def test_sla_sliding_windows_match_reference(spark, tmp_path):
    rows_by_window = defaultdict(list)
    for row in (
        make_enriched_df(spark, CALLS).filter("callstartdt IS NOT NULL").collect()
    ):
        for minutes in range(row.callstartdt.minute % 15, 60, 15):
            rows_by_window[
                row.resourcegroupdesc, row.callstartdt - timedelta(minutes=minutes)
            ].append(row)
    expected = [
        (
            *key,
            len(rows),
            sum(row.atendida for row in rows),
            sum(row.sla_15s for row in rows),
        )
        for key, rows in rows_by_window.items()
    ]
    assert_same_rows(
        [row[:5] for row in run_with_crash_recovery(spark, tmp_path, SlaAlertJob)],
        expected,
    )


def test_late_calls_trigger_and_clear_sla_alert(spark, tmp_path):
    batches = (
        [make_call(ring=20)] + [make_call()] * 28,
        [make_call()],
        [make_call(ring=15)] * 4,
    )
    results = iter_batch_results(spark, SlaAlertJob(spark, str(tmp_path)), *batches)
    assert [[row[-1] for row in windows] for windows in results] == [
        [False] * 4,
        [True] * 4,
        [False] * 4,
    ]


def test_dial_sessions_match_reference(spark, tmp_path):
    expected = []
    for number, dials in group_calls_by_number():
        sessions = []
        for start, answered in sorted(dials):
            if not sessions or start - sessions[-1][-1][0] > HOUR / 2:
                sessions.append([])
            sessions[-1].append((start, answered))
        expected += [
            (
                number,
                session[0][0],
                session[-1][0],
                len(session),
                sum(dial[1] for dial in session),
            )
            for session in sessions
        ]
    assert_same_rows(
        run_with_crash_recovery(spark, tmp_path, DialSessionizationJob), expected
    )


def test_late_call_merges_sessions_across_days(spark, tmp_path):
    calls_with_gap = [
        make_call(make_timestamp(hours=n / 2)) for n in range(145) if n != 20
    ]
    batches = (
        calls_with_gap,
        [],
        [make_call(make_timestamp(hours=10))],
        [make_call(make_timestamp(hours=3.2))],
    )
    initial, unchanged, merged, updated = iter_batch_results(
        spark, DialSessionizationJob(spark, str(tmp_path)), *batches
    )
    assert (
        initial
        == unchanged
        == [
            ("0555", make_timestamp(), make_timestamp(hours=9.5), 20, 0),
            ("0555", make_timestamp(hours=10.5), make_timestamp(days=3), 124, 0),
        ]
    )
    assert merged == [("0555", make_timestamp(), make_timestamp(days=3), 145, 0)]
    assert updated == [("0555", make_timestamp(), make_timestamp(days=3), 146, 0)]


def test_unanswered_streaks_match_reference(spark, tmp_path):
    expected = []
    for number, dials in group_calls_by_number():
        last_answer = max(
            (start for start, answered in dials if answered), default=None
        )
        streak = {
            start for start, _ in dials if last_answer is None or start > last_answer
        }
        if len(streak) >= 5:
            expected.append(
                (number, len(streak), min(streak), max(streak), last_answer)
            )
    never_answered = [
        make_call(make_timestamp(hours=hour), dialednum="0000")
        for hour in (1, 2, 2, 3, 4, 5)
    ]
    assert_same_rows(
        run_with_crash_recovery(
            spark, tmp_path, UnansweredStreakJob, CALLS + never_answered
        ),
        [
            *expected,
            ("0000", 5, make_timestamp(hours=1), make_timestamp(hours=5), None),
        ],
    )


def test_late_answer_truncates_streak_and_newer_answer_resets_it(spark, tmp_path):
    batches = (
        [make_call(make_timestamp(hours=n)) for n in range(8)],
        [make_call(make_timestamp(hours=2), ring=1)],
        [make_call(make_timestamp(hours=9), ring=1)],
    )
    assert list(
        iter_batch_results(spark, UnansweredStreakJob(spark, str(tmp_path)), *batches)
    ) == [
        [("0555", 8, make_timestamp(), make_timestamp(hours=7), None)],
        [
            (
                "0555",
                5,
                make_timestamp(hours=3),
                make_timestamp(hours=7),
                make_timestamp(hours=2),
            )
        ],
        [],
    ]


def test_recovered_attempts_match_reference(spark, tmp_path):
    unanswered, answered = set(), set()
    for record in CALLS:
        attempt = tuple(map(record.get, ("callid", "seqnum", "callstartdt")))
        if None not in attempt:
            (answered if "answerdt" in record else unanswered).add(attempt)
    expected = []
    for callid, seqnum, start in unanswered:
        redial_times = [
            time
            for redial_callid, redial_seqnum, time in answered
            if redial_callid == callid and redial_seqnum > seqnum
        ]
        recovered_at = min(
            (time for time in redial_times if start < time <= start + HOUR),
            default=None,
        )
        expected.append(
            (
                callid,
                seqnum,
                start,
                recovered_at,
                recovered_at and (recovered_at - start).total_seconds(),
            )
        )
    assert any(row[3] for row in expected)
    assert_same_rows(
        run_with_crash_recovery(spark, tmp_path, RedialMatchingJob), expected
    )


def test_redials_match_across_midnight_regardless_of_arrival_order(spark, tmp_path):
    batches = (
        [make_call(make_timestamp(hours=23.5))],
        [make_call(make_timestamp(hours=24.5), ring=1, seqnum=3)],
        [make_call(make_timestamp(hours=23.75), seqnum=2)],
    )
    earlier_answer = [make_call(make_timestamp(hours=24), ring=1, seqnum=2)]
    results = iter_batch_results(
        spark, RedialMatchingJob(spark, str(tmp_path)), *batches, earlier_answer
    )
    assert [[row[-1] for row in unanswered] for unanswered in results] == [
        [None],
        [3600],
        [3600, 2700],
        [1800, 2700],
    ]


@pytest.mark.parametrize(
    ("job_type", "rows"),
    [
        (SlaAlertJob, 8),
        (DialSessionizationJob, 2),
        (RedialMatchingJob, 2),
        (CallDeduplicationJob, 2),
        (KpiAggregationJob, 2),
    ],
)
def test_jobs_handle_min_and_max_sentinel_dates(spark, tmp_path, job_type, rows):
    job = job_type(spark, str(tmp_path))
    calls_df = make_typed_df(
        spark,
        [make_call(None, callstartdt=start) for start in (datetime.min, datetime.max)],
    )
    for batch_id in ("0", "1"):
        job.apply(batch_id, calls_df)
    assert job.result().count() == rows


def test_reports_quality_metrics_per_file(spark, tmp_path):
    valid_record = {
        "callstartdt": "2024-09-02",
        "callid": "1.0",
        "callenddt": "2024-09-02",
        "wrapenddt": "2024-09-02",
    }
    overrides = [
        {},
        {"callstartdt": "NULL"},
        {"callstartdt": "junk"},
        {"callid": "1.5"},
        {"wrapenddt": "2024-09-01"},
    ]
    records = [
        valid_record | {"file_name": "a.csv"} | override for override in overrides
    ] + [valid_record | {"file_name": "b.csv"}]
    assert sorted(
        run_with_crash_recovery(spark, tmp_path, FileQualityJob, records)
    ) == [
        ("a.csv", 5, 1, 1, 1, 1, "CRÍTICO"),
        ("b.csv", 1, 0, 0, 0, 0, "OK"),
    ]
