"""Call volume by date and group, human contact rates and mailing list reach."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    lag,
    lead,
    lit,
    rank,
    sequence,
    unix_date,
    zeroifnull,
)

from dialscope.functions.ratios import safe_ratio
from dialscope.functions.text import digits_only
from dialscope.operators.cells import aggregate_calls
from dialscope.operators.treatment import filter_calls_with_start
from dialscope.schema import GROUP_COLUMN

WEEK_DAYS = 7


def _aggregate_by_group_and_date(calls: DataFrame) -> DataFrame:
    daily_counts = aggregate_calls(filter_calls_with_start(calls), GROUP_COLUMN, "data")
    return daily_counts.selectExpr(
        GROUP_COLUMN, "data", "total_chamadas AS calls", "atendidas AS answered"
    )


def group_volume_ranking(calls: DataFrame) -> DataFrame:
    """Rank groups by call volume per date, with each group's share and the cumulative share, including ties."""
    date_window = Window.partitionBy("data")
    rank_window = date_window.orderBy(desc("calls"))
    total_calls = F.sum("calls").over(date_window)
    return _aggregate_by_group_and_date(calls).select(
        "data",
        GROUP_COLUMN,
        "calls",
        rank().over(rank_window).alias("volume_rank"),
        (col("calls") / total_calls).alias("volume_share"),
        (F.sum("calls").over(rank_window) / total_calls).alias("cumulative_share"),
    )


def daily_group_trend(calls: DataFrame) -> DataFrame:
    """Compute each group's daily volume, rolling 7-day metrics and week-over-week ratio, zero-filling date gaps."""
    group_window = Window.partitionBy(GROUP_COLUMN).orderBy(unix_date("data"))
    week_window = group_window.rangeBetween(1 - WEEK_DAYS, 0)
    days_until_next = coalesce(
        datediff(lead("data").over(group_window), "data"), lit(1)
    )
    gap_filled = (
        _aggregate_by_group_and_date(calls)
        .withColumn("days", days_until_next)
        .withColumn("offset", explode(sequence(lit(0), col("days") - 1)))
        .selectExpr(
            GROUP_COLUMN,
            "date_add(data, offset) AS data",
            "if(offset = 0, calls, 0) AS calls",
            "if(offset = 0, answered, 0) AS answered",
        )
    )
    return gap_filled.withColumns(
        {
            "calls_7d": F.sum("calls").over(week_window),
            "answer_rate_7d": safe_ratio(
                F.sum("answered").over(week_window), F.sum("calls").over(week_window)
            ),
            "week_ratio": safe_ratio(
                "calls", lag("calls", WEEK_DAYS).over(group_window)
            ),
        }
    )


def human_contact_rate(calls: DataFrame, disposition_codes: DataFrame) -> DataFrame:
    """Break down answered calls into human, machine and unclear contacts per date and group.

    Calls are pre-aggregated by disposition code, so the lookup joins to only a few rows per date and group.
    """
    counts_by_code = aggregate_calls(calls, "data", GROUP_COLUMN, "disp_c").join(
        disposition_codes.select("disp_c", "outcome_class"), "disp_c", "left"
    )
    return (
        counts_by_code.groupBy("data", GROUP_COLUMN)
        .agg(
            F.sum("total_chamadas").alias("calls"),
            F.sum("atendidas").alias("answered"),
            expr("sum(if(outcome_class = 'HUMAN', atendidas, 0)) AS human_calls"),
            expr("sum(if(outcome_class = 'MACHINE', atendidas, 0)) AS machine_calls"),
        )
        .withColumns(
            {
                "unclear_calls": expr("answered - human_calls - machine_calls"),
                "human_rate": safe_ratio("human_calls", "calls"),
                "machine_share": safe_ratio("machine_calls", "answered"),
            }
        )
    )


def compute_mailing_reach(mailing: DataFrame, calls: DataFrame) -> DataFrame:
    """Count the distinct phone numbers in each contact list (`carteira`) and how many were dialled and answered.

    Numbers are normalized to digits. Both sides are deduplicated before the join, so a placeholder
    number that dominates either table yields only one row per list.
    """
    mailing_numbers = (
        mailing.select("carteira", digits_only("telefone").alias("number"))
        .distinct()
        .filter("number <> ''")
    )
    dialed_numbers = calls.groupBy(digits_only("dialednum").alias("number")).agg(
        count("*").alias("rows"), count("answerdt").alias("answers")
    )
    return (
        mailing_numbers.join(dialed_numbers, "number", "left")
        .groupBy("carteira")
        .agg(
            count("*").alias("numbers"),
            count("rows").alias("dialed"),
            count_if(col("answers") > 0).alias("reached"),
            zeroifnull(F.sum("rows")).alias("call_rows"),
        )
        .withColumn("reach_rate", safe_ratio("reached", "numbers"))
    )
