"""Batch cost scales with batch size rather than table size, and a hot call ID is distributed across tasks."""

import random
from datetime import timedelta

import pyarrow.parquet as pq
from pyspark.sql.functions import lit, spark_partition_id

from dialscope.operators import redials
from dialscope.plans.merges import CurrentCalls
from dialscope.streaming.redialling import UnansweredStreakJob
from tests.builders import make_timestamp, make_call, collect_tuples, make_typed_df
from tests.comparison import assert_same_rows

CALLS_PER_HOUR = 20


def generate_hourly_calls(hours: range) -> list[dict]:
    ids = range(hours.start * CALLS_PER_HOUR, hours.stop * CALLS_PER_HOUR)
    return [
        make_call(
            make_timestamp(hours=n / CALLS_PER_HOUR),
            callid=8 * n,
            dialednum=f"0{n % 1500}",
        )
        for n in ids
    ]


def count_rows_written(action, output_dir) -> int:
    existing_files = set(output_dir.rglob("*.parquet"))
    action()
    new_files = set(output_dir.rglob("*.parquet")) - existing_files
    return sum(
        pq.read_metadata(path).num_rows
        for path in new_files
        if "_staging" not in path.parts
    )


def test_hourly_upsert_rewrites_small_fraction_of_history(spark, tmp_path):
    history = generate_hourly_calls(range(504))
    current = CurrentCalls(spark, str(tmp_path))
    current.upsert("history", make_typed_df(spark, history))
    corrected = history[-30] | {"callinsertdt": make_timestamp(days=30), "disp_c": "11"}
    batch_df = make_typed_df(
        spark, [*generate_hourly_calls(range(504, 505)), corrected, history[0]]
    )
    assert count_rows_written(
        lambda: current.upsert("hour", batch_df), tmp_path
    ) < 0.05 * len(history)
    assert collect_tuples(current.read().selectExpr("count(*)", "count(disp_c)")) == [
        (len(history) + CALLS_PER_HOUR, 1)
    ]


def test_hourly_streak_batch_appends_only_new_rows(spark, tmp_path):
    job = UnansweredStreakJob(spark, str(tmp_path))
    job.apply("history", make_typed_df(spark, generate_hourly_calls(range(504))))
    batch_df = make_typed_df(spark, generate_hourly_calls(range(504, 505)))
    assert (
        count_rows_written(lambda: job.apply("hour", batch_df), tmp_path)
        == 2 * CALLS_PER_HOUR
    )
    assert collect_tuples(
        job.result().selectExpr("count(*)", "sum(streak_length)")
    ) == [(1500, 505 * CALLS_PER_HOUR)]


def test_compaction_preserves_streaks(spark, tmp_path):
    job = UnansweredStreakJob(spark, str(tmp_path), min_length=2, compact_every=2)
    lengths = []
    batches = [
        [make_call(make_timestamp(1)), make_call(make_timestamp(2))],
        [make_call(make_timestamp(3), ring=1)],
        [make_call(make_timestamp(5))],
        [],
        [make_call(make_timestamp(4))],
    ]
    for batch_id, batch in enumerate(batches):
        job.apply(str(batch_id), make_typed_df(spark, batch))
        lengths.append(collect_tuples(job.result(), "streak_length"))
    assert lengths == [[(2,)], [], [], [], [(2,)]]


def test_hot_key_recovery_is_correct_and_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(redials, "BLOCK_SIZE", 100)
    rng = random.Random(3)
    calls = [
        make_call(
            make_timestamp(seconds=rng.randrange(7200) / 2),
            1 if rng.random() < 0.1 else None,
            callid=callid,
            seqnum=n - 50,
        )
        for n, callid in enumerate([7] * 600 + [100 + n // 3 for n in range(1200)])
    ]
    answers = [
        (row["callid"], row["seqnum"], row["callstartdt"])
        for row in calls
        if "answerdt" in row
    ]

    def find_recovery_time(unanswered: dict):
        start = unanswered["callstartdt"]
        candidate_times = [
            time
            for callid, seqnum, time in answers
            if callid == unanswered["callid"] and seqnum > unanswered["seqnum"]
        ]
        return min(
            (
                time
                for time in candidate_times
                if start < time <= start + timedelta(hours=1)
            ),
            default=None,
        )

    attempts = redials.select_valid_attempts(make_typed_df(spark, calls))
    assert_same_rows(
        collect_tuples(redials.recovered_attempts(attempts), "seqnum", "recovered_at"),
        [
            (row["seqnum"], find_recovery_time(row))
            for row in calls
            if "answerdt" not in row
        ],
    )

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        hot_key_df = redials.find_next_answers_for_hot_keys(
            attempts.filter("callid = 7").withColumn("slot", lit(0))
        )
        partition_ids = [
            partition_id
            for partition_id, _ in collect_tuples(
                hot_key_df.select(spark_partition_id(), "next_answer")
            )
        ]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 4
