"""Redial analysis: how often the dialer retries a call, and with what outcomes.

These operators take typed calls. They avoid shuffling all rows of a call id to a single task, since a
faulty dialer can write a large part of a table under one id.
"""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_get,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    dense_rank,
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    sequence,
    struct,
    when,
)

from dialscope.functions.bitsets import bitset_agg, bitset_word_index
from dialscope.functions.ratios import safe_ratio
from dialscope.functions.times import HOUR, duration, interval_literal, slot_index
from dialscope.operators.duplicates import get_latest_versions
from dialscope.operators.skew import (
    BLOCK_SIZE,
    SkewAwareLookup,
    position_to_block,
    with_next_value,
    with_running_total,
)
from dialscope.operators.treatment import fill_labels
from dialscope.schema import KEY_FIELDS, OUTCOME_COLUMN
from dialscope.scratch import checkpoint

_PARTITION_KEYS = ("callid", "slot", "bit", "prefix")
_ANSWER_START = "if(answered, callstartdt, NULL)"


def redialed_call_ids(calls: DataFrame) -> DataFrame:
    """Return one summary row per call id that dialled more than one distinct number."""
    return (
        calls.filter(isnotnull("callid"))
        .groupBy("callid")
        .agg(
            count_distinct("dialednum").alias("number_count"),
            count("*").alias("row_count"),
            (count("answerdt") > 0).alias("answered"),
            F.min("callstartdt").alias("first_start"),
            F.max("callstartdt").alias("last_start"),
        )
        .filter("number_count > 1")
    )


def missing_attempts(calls: DataFrame) -> DataFrame:
    """Find calls with `missing` records: more sequence `gaps` than `unnumbered` attempts can account for.

    Attempt numbers start at 1. Rows with a null `seqnum` count as one attempt per distinct start time.
    """
    attempts = calls.filter(
        "callid IS NOT NULL AND (seqnum >= 1 OR seqnum IS NULL)"
    ).groupBy("callid", "seqnum", when(isnull("seqnum"), col("callstartdt")))
    return (
        attempts.agg(F.min("callstartdt").alias("start"))
        .groupBy("callid")
        .agg(
            F.min("start").alias("first_start"),
            F.max("seqnum").alias("last_seqnum"),
            (F.max("seqnum") - count("seqnum")).alias("gaps"),
            count_if(isnull("seqnum")).alias("unnumbered"),
        )
        .withColumn("missing", col("gaps") - col("unnumbered"))
        .filter("missing > 0")
    )


def attempt_funnel(calls: DataFrame) -> DataFrame:
    """Compute the answer rate, first-answer count and cumulative reach for each attempt number."""
    keyed_calls = calls.filter("callid IS NOT NULL AND seqnum IS NOT NULL")
    attempt_counts = keyed_calls.groupBy("seqnum", bitset_word_index("callid")).agg(
        bit_count(bitset_agg("callid")).alias("attempts"),
        bit_count(bitset_agg("callid", where="answerdt IS NOT NULL")).alias("answered"),
    )
    # Calls that are never answered get a null attempt number, so they count only toward the total.
    first_answers = keyed_calls.groupBy("callid").agg(
        expr("min(if(answerdt IS NULL, NULL, seqnum)) AS seqnum")
    )
    funnel_steps = checkpoint(
        attempt_counts.unionByName(first_answers, allowMissingColumns=True)
        .groupBy("seqnum")
        .agg(
            F.sum("attempts").alias("attempts"),
            F.sum("answered").alias("answered"),
            count("callid").alias("first_answers"),
        )
    )
    total_calls = funnel_steps.agg(F.sum("first_answers")).scalar()
    numbered_steps = funnel_steps.filter(isnotnull("seqnum"))
    return with_running_total(
        numbered_steps, "seqnum", "first_answers", position_to_block("seqnum")
    ).select(
        "seqnum",
        "attempts",
        "answered",
        safe_ratio("answered", "attempts").alias("answer_rate"),
        "first_answers",
        safe_ratio("running_total", total_calls).alias("cumulative_reach"),
    )


def pair_with_next_attempt(calls: DataFrame, *fields: str) -> DataFrame:
    """Return each attempt's latest version with labels filled, adding the following attempt's `fields` as `next`."""
    attempts = fill_labels(get_latest_versions(calls)).select(*KEY_FIELDS, *fields)
    return with_next_value(attempts, "callid", "seqnum", struct(*fields))


def outcome_transitions(calls: DataFrame) -> DataFrame:
    """Compute the frequency, mean wait and dialled-number changes for each pair of consecutive outcomes."""
    pairs = pair_with_next_attempt(
        calls, OUTCOME_COLUMN, "dialednum", "callstartdt", "callenddt"
    ).filter(isnotnull("next"))
    transitions = pairs.groupBy(
        col(OUTCOME_COLUMN).alias("from_outcome"),
        col("next")[OUTCOME_COLUMN].alias("to_outcome"),
    ).agg(
        count("*").alias("pairs"),
        count_if(col("dialednum") != col("next.dialednum")).alias("number_changes"),
        avg(duration("callenddt", "next.callstartdt")).alias("mean_wait_sec"),
    )
    share = col("pairs") / F.sum("pairs").over(Window.partitionBy("from_outcome"))
    return transitions.select(
        "from_outcome",
        "to_outcome",
        "pairs",
        share.alias("from_share"),
        "number_changes",
        "mean_wait_sec",
    )


def select_valid_attempts(calls: DataFrame) -> DataFrame:
    """Select the key, start time and `answered` flag of attempts with a complete key and a non-null start time."""
    return calls.filter(
        "callid IS NOT NULL AND seqnum IS NOT NULL AND callstartdt IS NOT NULL"
    ).select(*KEY_FIELDS, "callstartdt", isnotnull("answerdt").alias("answered"))


def _next_answer(*cell: str) -> Column:
    """Return the start time of the next answered attempt in the window partitioned by `cell`.

    Unanswered attempts sort first on ties, so their frame excludes answers with the same start time.
    """
    latest_first = Window.partitionBy(*cell).orderBy(desc("callstartdt"), "answered")
    return F.min(expr(_ANSWER_START)).over(
        latest_first.rowsBetween(Window.unboundedPreceding, 0)
    )


def _explode_bit_prefixes(ranked: DataFrame, bit_positions: Column) -> DataFrame:
    """Emit a row per set bit of `rank` if answered, or per unset bit if not, with the higher bits as `prefix`."""
    return (
        ranked.withColumn("bit", explode(bit_positions))
        .filter(bit_get("rank", "bit") == col("answered").cast("int"))
        .withColumn(
            "prefix", expr("shiftrightunsigned(shiftrightunsigned(rank, bit), 1)")
        )
    )


def _find_next_answers_for_regular_keys(slotted_attempts: DataFrame) -> DataFrame:
    slot_window = Window.partitionBy("callid", "slot")
    ranked = slotted_attempts.withColumn(
        "rank", dense_rank().over(slot_window.orderBy("seqnum")) - 1
    )
    with_bit_length = ranked.withColumn(
        "bits", length(F.bin(F.max("rank").over(slot_window)))
    )
    return _explode_bit_prefixes(
        with_bit_length, expr("sequence(0, bits - 1)")
    ).withColumn("next_answer", _next_answer(*_PARTITION_KEYS))


def find_next_answers_for_hot_keys(slotted_attempts: DataFrame) -> DataFrame:
    """Find the next answered attempts for hot call ids, partitioning windows by second to limit skew.

    Attempt numbers are used directly as ranks, considering only the bits that vary. The earliest answer in any
    later second comes from a separate window over one aggregated row per second.
    """
    ranked = slotted_attempts.withColumn("rank", expr("seqnum ^ shiftleft(1L, 63)"))
    (varying_bit_mask,) = ranked.selectExpr("bit_or(rank) ^ bit_and(rank)").first()
    bit_positions = lit(
        [bit for bit in range(64) if (varying_bit_mask or 1) >> bit & 1]
    )
    exploded = _explode_bit_prefixes(ranked, bit_positions).withColumn(
        "second", slot_index("callstartdt", timedelta(seconds=1))
    )
    later_seconds_window = (
        Window.partitionBy(*_PARTITION_KEYS)
        .orderBy(desc("second"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    later_answers = (
        exploded.groupBy(*_PARTITION_KEYS, "second")
        .agg(F.min(expr(_ANSWER_START)).alias("first_answer"))
        .select(
            *_PARTITION_KEYS,
            "second",
            F.min("first_answer").over(later_seconds_window).alias("later_answer")
        )
    )
    next_answer = coalesce(_next_answer(*_PARTITION_KEYS, "second"), "later_answer")
    return exploded.join(later_answers, [*_PARTITION_KEYS, "second"]).withColumn(
        "next_answer", next_answer
    )


def recovered_attempts(attempts: DataFrame, max_delay: timedelta = HOUR) -> DataFrame:
    """Return unanswered attempts with `recovered_at`, the start of the first answered redial within `max_delay`.

    A redial has the same call id, a higher attempt number and a later start time. Joining unanswered to
    answered attempts would be quadratic in the attempts per call, so this uses windows instead:

    1. Bucket attempts into time slots of length `max_delay`, and copy each answered attempt into the
       previous slot, so an unanswered attempt shares a slot with all its candidate redials.
    2. Rank attempt numbers within each slot. One rank exceeds another if and only if, at some bit, it
       has a 1 where the other has a 0 and the higher bits match. Explode each row into these bit
       prefixes, so that within a prefix every answered attempt outranks every unanswered one.
    3. Within each prefix, find the next answer with a running minimum in descending time order.

    `attempts` must be the deduplicated output of `select_valid_attempts`. It is read several times, so it
    should be materialized or checkpointed.
    """
    start_slot = slot_index("callstartdt", max_delay)
    slotted_attempts = attempts.withColumn(
        "slot", explode(sequence(start_slot - col("answered").cast("int"), start_slot))
    )
    hot_keys = checkpoint(
        attempts.groupBy("callid").count().filter(col("count") > BLOCK_SIZE)
    )
    flagged = SkewAwareLookup(hot_keys, "callid").attach(slotted_attempts)
    partial_results = [
        attempts,
        _find_next_answers_for_regular_keys(flagged.filter("count IS NULL")),
    ]
    if not hot_keys.isEmpty():
        partial_results.append(
            find_next_answers_for_hot_keys(flagged.filter("count IS NOT NULL"))
        )
    is_within_delay = col("next_answer") <= col("callstartdt") + interval_literal(
        max_delay
    )
    return (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            partial_results,
        )
        .filter(~col("answered"))
        .groupBy(*attempts.columns)
        .agg(F.min(when(is_within_delay, col("next_answer"))).alias("recovered_at"))
    )
