"""Streaming jobs that correlate dials: sessionization, unanswered streaks and redial matching."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exists,
    explode,
    lit,
    sequence,
    struct,
    to_date,
)

from dialscope.functions.times import HOUR, interval_literal, seconds_between
from dialscope.operators import dialling
from dialscope.operators.redials import recovered_attempts, select_valid_attempts
from dialscope.operators.skew import SkewAwareLookup
from dialscope.scratch import checkpoint
from dialscope.sources.partitioned import (
    AppendTable,
    CompactingLog,
    MergeTable,
    collect_distinct_values,
    is_any_of,
)
from dialscope.streaming.job import StreamJob


def _collect_covered_dates(df: DataFrame, start: Column, end: Column) -> set[str]:
    """Collect the distinct dates covered by any row's range from `start` to `end`."""
    dates = explode(sequence(to_date(start), to_date(end)))
    return collect_distinct_values(df.select(dates.alias("data")), "data")


class DialSessionizationJob(StreamJob):
    """Maintain redial sessions per number. A late-arriving call can extend a session or merge two sessions.

    Sessions are partitioned by end date. Each batch is merged with the stored sessions that overlap its dates.
    """

    columns = ("dialednum", "callstartdt", "answerdt")

    _SCHEMA = (
        "dialednum string, first_start timestamp_ntz, last_start timestamp_ntz, "
        "calls bigint, answered bigint, last_date date"
    )

    def __init__(
        self, spark: SparkSession, state_dir: str, gap: timedelta = dialling.SESSION_GAP
    ):
        super().__init__(spark, state_dir)
        self.gap = gap
        self._table = MergeTable(
            spark, f"{state_dir}/sessions", self._SCHEMA, "last_date"
        )

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        if not self._table.needs(batch_id):
            return
        partial_df = checkpoint(dialling.build_partial_sessions(batch_df, self.gap))
        margin = interval_literal(self.gap)
        dates = _collect_covered_dates(
            partial_df, col("first_start") - margin, col("last_start") + margin
        )
        dates |= self._ends_of_sessions_over(dates)
        stored_df = self._table.read_partitions(dates).drop("last_date")
        sessions_df = dialling.merge_sessions(
            stored_df.unionByName(partial_df), self.gap
        )
        self._table.rewrite(
            batch_id,
            sessions_df.withColumn("last_date", to_date("last_start")),
            replacing=dates,
        )

    def _ends_of_sessions_over(self, dates: set[str]) -> set[str]:
        """Return the end dates of stored sessions that overlap `dates` but end outside them."""
        if not dates:
            return set()
        later_df = self._table.read_after(min(dates)).filter(
            ~is_any_of("last_date", dates)
        )
        date_array = lit(sorted(dates)).cast("array<date>")
        overlaps = exists(
            date_array,
            lambda day: day.between(to_date("first_start"), col("last_date")),
        )
        return collect_distinct_values(later_df.filter(overlaps), "last_date")

    def result(self) -> DataFrame:
        return self._table.read().drop("last_date")


class UnansweredStreakJob(StreamJob):
    """Maintain a suppression list of numbers whose latest `min_length` or more dials went unanswered.

    A late-arriving answer can split a streak at any point, so individual dials are stored. Each batch appends
    its dials, recomputes the streaks for its numbers, and appends those that change the list. Every
    `compact_every` batches, compaction drops outdated entries and the dials before each number's latest answer.
    """

    columns = ("dialednum", "callstartdt", "answerdt")

    _DIAL_SCHEMA = "dialednum string, callstartdt timestamp_ntz, answered boolean"
    _LIST_SCHEMA = (
        "dialednum string, streak_length bigint, streak_start timestamp_ntz, last_dial timestamp_ntz, "
        "last_answered timestamp_ntz"
    )

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        min_length: int = dialling.MIN_UNANSWERED_STREAK,
        compact_every: int = 48,
    ):
        super().__init__(spark, state_dir)
        self.min_length = min_length
        self._dials = CompactingLog(
            spark, f"{state_dir}/dials", self._DIAL_SCHEMA, compact_every
        )
        self._entries = CompactingLog(
            spark, f"{state_dir}/numbers_to_rest", self._LIST_SCHEMA, compact_every
        )

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        incoming_df = dialling.select_valid_dials(batch_df)
        self._dials.append(batch_id, incoming_df, dialling.since_last_answer)
        lookup = SkewAwareLookup(
            checkpoint(incoming_df.select("dialednum").distinct()), "dialednum"
        )
        recent_dials_df = dialling.since_last_answer(
            lookup.attach(self._dials.read(), "inner")
        )
        listed_df = (
            lookup.attach(self._entries.read(), "inner")
            .selectExpr("dialednum", "true AS listed")
            .distinct()
        )
        streaks_df = dialling.find_unanswered_streaks(
            recent_dials_df, min_length=0
        ).join(listed_df, "dialednum", "left")
        changes_df = streaks_df.filter(
            col("listed") | (col("streak_length") >= self.min_length)
        ).drop("listed")
        self._entries.append(batch_id, changes_df, self._current_list)

    def _current_list(self, log_df: DataFrame) -> DataFrame:
        """Return each number's latest entry if its streak is at least `min_length` long.

        New dials can only produce a later answer or a longer streak, so the maximum entry is the latest.
        """
        latest = F.max(
            struct("last_answered", "streak_length", "streak_start", "last_dial")
        ).alias("newest")
        latest_df = (
            log_df.groupBy("dialednum")
            .agg(latest)
            .select("dialednum", "newest.*")
            .select(*log_df.columns)
        )
        return latest_df.filter(col("streak_length") >= self.min_length)

    def result(self) -> DataFrame:
        return self._current_list(self._entries.read())


class RedialMatchingJob(StreamJob):
    """Match each unanswered attempt to the first answered redial of the same call, within an hour by default.

    Answered and unanswered attempts are both stored, so they can arrive in any order. Each batch is matched
    against stored attempts with the same call IDs and nearby dates. New answers can only move a recovery earlier,
    so the table is append-only: each batch appends new attempts and earlier recoveries, and reads take the
    earliest recovery per attempt.
    """

    columns = ("callid", "seqnum", "callstartdt", "answerdt")

    _SCHEMA = (
        "callid bigint, seqnum bigint, callstartdt timestamp_ntz, answered boolean, "
        "recovered_at timestamp_ntz, data date"
    )

    def __init__(self, spark: SparkSession, state_dir: str, within: timedelta = HOUR):
        super().__init__(spark, state_dir)
        self.within = within
        self._table = AppendTable(spark, f"{state_dir}/attempts", self._SCHEMA, "data")

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        attempts_df = checkpoint(
            self._with_stored(batch_id, select_valid_attempts(batch_df))
        )
        unanswered_df = recovered_attempts(attempts_df, self.within).filter(
            "is_new OR recovered_at < known_recovery OR (known_recovery IS NULL AND recovered_at IS NOT NULL)"
        )
        changes_df = unanswered_df.unionByName(
            attempts_df.filter("answered AND is_new"), allowMissingColumns=True
        )
        self._table.append(
            batch_id, changes_df.withColumn("data", to_date("callstartdt"))
        )

    def _with_stored(self, batch_id: str, incoming_df: DataFrame) -> DataFrame:
        """Union and deduplicate incoming and related stored attempts, adding `is_new` and `known_recovery`."""
        start = col("callstartdt")
        margin = interval_literal(self.within)
        stored_df = self._table.read_other_batches(
            batch_id,
            _collect_covered_dates(incoming_df, start - margin, start + margin),
        )
        related_df = SkewAwareLookup(
            checkpoint(incoming_df.select("callid").distinct()), "callid"
        ).attach(stored_df, "inner")
        return (
            incoming_df.unionByName(related_df, allowMissingColumns=True)
            .groupBy(*incoming_df.columns)
            .agg(
                (count("data") == 0).alias("is_new"),
                F.min("recovered_at").alias("known_recovery"),
            )
        )

    def result(self) -> DataFrame:
        return (
            self._table.read()
            .filter("NOT answered")
            .groupBy("callid", "seqnum", "callstartdt")
            .agg(F.min("recovered_at").alias("recovered_at"))
            .withColumn("wait_sec", seconds_between("callstartdt", "recovered_at"))
        )
