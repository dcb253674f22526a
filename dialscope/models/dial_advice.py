"""Recommend the dial hour and redial delay with the highest contact probability for each phone number.

Hours and delays are encoded as options in a single integer range. A number's prior for an option is the
global contact rate scaled by the number's reachability. The estimate converges to the number's observed
rate for that option as trials accumulate.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    greatest,
    hour,
    isnotnull,
    least,
    lit,
    max_by,
    struct,
    when,
)

from dialscope.functions.times import duration
from dialscope.operators.redials import pair_with_next_attempt
from dialscope.operators.skew import SkewAwareLookup
from dialscope.scratch import checkpoint

# Candidate redial delays. Each redial is bucketed by rounding its actual delay down to one of these.
WAIT_MINUTES = (0, 5, 15, 30, 60, 120, 240, 1440)

_HOUR_OPTIONS = range(24)
_WAIT_OPTIONS = range(_HOUR_OPTIONS.stop, _HOUR_OPTIONS.stop + len(WAIT_MINUTES))

# Prior strengths as pseudo-counts: trials for an option's global and per-number contact rates, and
# contacts for a number's overall reachability.
_OPTION_PRIOR_TRIALS = 50
_NUMBER_PRIOR_TRIALS = 20
_PRIOR_CONTACTS = 3


def _aggregate_trials(calls: DataFrame, codes: DataFrame) -> DataFrame:
    """Count dial attempts and human contacts per number and option."""
    by_hour = calls.select("dialednum", "disp_c", hour("callstartdt").alias("option"))
    wait_buckets = [
        when(col("waited_sec") >= 60 * minutes, option)
        for option, minutes in zip(_WAIT_OPTIONS, WAIT_MINUTES)
    ]
    by_wait = (
        pair_with_next_attempt(calls, "dialednum", "disp_c", "callstartdt", "callenddt")
        .withColumn("waited_sec", duration("callenddt", "next.callstartdt"))
        .select(
            "next.dialednum", "next.disp_c", greatest(*wait_buckets).alias("option")
        )
    )
    return (
        SkewAwareLookup(codes.select("disp_c", "outcome_class"), "disp_c")
        .attach(by_hour.unionByName(by_wait).filter(isnotnull("dialednum")))
        .groupBy("dialednum", "option")
        .agg(
            count("*").alias("trials"),
            count_if(col("outcome_class") == "HUMAN").alias("contacts"),
        )
    )


def _compute_contact_rates(trials: DataFrame) -> dict[int, float]:
    """Return the smoothed global contact rate of each observed option, in descending order of rate."""
    totals = (
        trials.groupBy("option")
        .agg(*(F.sum(name).alias(name) for name in ("trials", "contacts")))
        .collect()
    )
    rates = []
    for options in (_HOUR_OPTIONS, _WAIT_OPTIONS):
        observed = [row for row in totals if row.option in options]
        prior = (
            _OPTION_PRIOR_TRIALS
            * (sum(row.contacts for row in observed) + 1)
            / (sum(row.trials for row in observed) + 2)
        )
        rates += [
            ((row.contacts + prior) / (row.trials + _OPTION_PRIOR_TRIALS), row.option)
            for row in observed
        ]
    return {option: rate for rate, option in sorted(rates, reverse=True)}


def _with_contact_probabilities(
    trials: DataFrame, rates: dict[int, float]
) -> DataFrame:
    """Add `reachability` (a number's smoothed actual-to-expected contact ratio) and contact probability `chance`."""
    rate = get(
        lit([rates.get(option, 0.0) for option in range(_WAIT_OPTIONS.stop)]), "option"
    )
    actual_contacts, expected_contacts = (
        F.sum(when(col("option") < _HOUR_OPTIONS.stop, contacts).otherwise(0)).over(
            Window.partitionBy("dialednum")
        )
        for contacts in (col("contacts"), col("trials") * rate)
    )
    prior = _NUMBER_PRIOR_TRIALS * least(rate * col("reachability"), lit(1.0))
    return trials.withColumn(
        "reachability",
        (actual_contacts + _PRIOR_CONTACTS) / (expected_contacts + _PRIOR_CONTACTS),
    ).withColumn(
        "chance", (col("contacts") + prior) / (col("trials") + _NUMBER_PRIOR_TRIALS)
    )


def _best_tried_option(options: range) -> Column:
    probability = when(col("option").between(options[0], options[-1]), col("chance"))
    return struct(
        F.max(probability).alias("chance"),
        max_by("option", probability).alias("option"),
    )


def _best_untried_option(options: range, rates: dict[int, float]) -> Column:
    """Return the option with the highest global rate that is not set in the `tried` bitmask."""
    sql_template = "if(bit_get(tried, {0}) = 0, struct(least({1}D * reachability, 1) AS chance, {0} AS option), NULL)"
    candidates = [
        sql_template.format(option, rate)
        for option, rate in rates.items()
        if option in options
    ]
    return coalesce(*map(expr, candidates), lit(None))


def recommend_dial_times(calls: DataFrame, codes: DataFrame) -> DataFrame:
    """Return `best_hour`, `wait_minutes` and their contact probabilities for each number in the typed calls.

    Numbers with no trials fall back to the best global options.
    """
    trials = checkpoint(_aggregate_trials(calls, codes))
    rates = _compute_contact_rates(trials)
    number_stats = (
        _with_contact_probabilities(trials, rates)
        .groupBy("dialednum")
        .agg(
            _best_tried_option(_HOUR_OPTIONS).alias("hour"),
            _best_tried_option(_WAIT_OPTIONS).alias("wait"),
            F.max("reachability").alias("reachability"),
            expr("coalesce(bit_or(shiftleft(1L, option)), 0) AS tried"),
        )
    )
    option_ranges = {"hour": _HOUR_OPTIONS, "wait": _WAIT_OPTIONS}
    best_options = {
        name: greatest(name, _best_untried_option(options, rates))
        for name, options in option_ranges.items()
    }
    return number_stats.withColumns(best_options).select(
        "dialednum",
        col("hour.option").alias("best_hour"),
        col("hour.chance").alias("hour_chance"),
        get(lit(list(WAIT_MINUTES)), col("wait.option") - _WAIT_OPTIONS.start).alias(
            "wait_minutes"
        ),
        col("wait.chance").alias("wait_chance"),
    )
