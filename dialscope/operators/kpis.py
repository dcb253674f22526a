"""KPI tables for the daily report. Input cells (see `cells.aggregate_calls`) must have the required grouping keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bround,
    col,
    collect_list,
    inline,
    isnotnull,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from dialscope.functions.ratios import (
    first_matching_label,
    percent,
    percent_label,
    rounded_percent,
)
from dialscope.operators.cells import metric_column, roll_up
from dialscope.schema import GROUP_COLUMN, OUTCOME_COLUMN, SLA_TARGET_PERCENT

PASS_MARK = "✓"
WARNING_MARK = "⚠"


def _compute_kpis_by(cells: DataFrame, key: str) -> DataFrame:
    return roll_up(cells, key).select(
        key,
        "total_chamadas",
        "atendidas",
        col("sla_15_total").alias("sla_15"),
        col("sla_30_total").alias("sla_30"),
        metric_column("ring_medio"),
        metric_column("talk_medio"),
        metric_column("taxa_atendimento"),
        metric_column("sla_15_rate").alias("sla15_rate"),
        metric_column("sla_30_rate").alias("sla30_rate"),
    )


def compute_kpis_by_hour(cells: DataFrame) -> DataFrame:
    """Compute volume, answer rate, service levels and mean durations per hour of day, including the null hour."""
    return _compute_kpis_by(cells, "hora")


def compute_kpis_by_group(cells: DataFrame) -> DataFrame:
    """Compute volume, answer rate, service levels and mean durations per resource group."""
    return _compute_kpis_by(cells, GROUP_COLUMN)


def compute_kpis_by_hour_group(cells: DataFrame) -> DataFrame:
    """Compute volume and answer rate per hour of day and resource group."""
    keys = ("hora", GROUP_COLUMN)
    return roll_up(cells, *keys).select(
        *keys, "total_chamadas", "atendidas", metric_column("taxa_atendimento")
    )


def disposition_share(cells: DataFrame) -> DataFrame:
    """Compute the call count per disposition and its percentage of all calls."""
    disposition_counts = roll_up(cells, OUTCOME_COLUMN).select(
        OUTCOME_COLUMN, "total_chamadas"
    )
    total_calls = disposition_counts.agg(F.sum("total_chamadas")).scalar()
    return disposition_counts.withColumn(
        "perc_total", rounded_percent("total_chamadas", total_calls)
    )


def attach_hour_totals(counts: DataFrame) -> DataFrame:
    """Add `total_hora`, the total calls in the row's hour, or null if the hour is null.

    The totals are sent to every task as a single map of at most 24 entries.
    """
    hourly_counts = counts.groupBy("hora").agg(F.sum("total_chamadas").alias("calls"))
    # A filter here would be pushed down to the scan, and the calls would be read a second time.
    hour_entry = when(isnotnull("hora"), struct("hora", "calls"))
    totals_by_hour = hourly_counts.agg(
        map_from_entries(collect_list(hour_entry))
    ).scalar()
    return counts.withColumn("total_hora", try_element_at(totals_by_hour, "hora"))


def disposition_share_by_hour(cells: DataFrame) -> DataFrame:
    """Compute the call count per hour of day and disposition, and its percentage of that hour's calls."""
    counts = roll_up(cells, "hora", OUTCOME_COLUMN).select(
        "hora", OUTCOME_COLUMN, "total_chamadas"
    )
    return attach_hour_totals(counts).withColumn(
        "perc_na_hora", rounded_percent("total_chamadas", "total_hora")
    )


def compute_overall_kpis(totals: DataFrame) -> DataFrame:
    """Compute the overall KPIs from `duplicates.aggregate_with_distinct_keys` output.

    Service levels and mean durations are null if no call was answered.
    """
    answered_metrics = {
        "sla_15": col("sla_15_total"),
        "sla_30": col("sla_30_total"),
        "perc_sla_15": percent("sla_15_total", "atendidas"),
        "perc_sla_30": percent("sla_30_total", "atendidas"),
        **{
            name: metric_column(name)
            for name in ("ring_medio", "talk_medio", "wrap_medio")
        },
    }
    any_answered = col("atendidas") > 0
    return totals.select(
        "total_chamadas",
        "unicos",
        "atendidas",
        metric_column("nao_atendidas"),
        percent("unicos", "total_chamadas").alias("perc_unicos"),
        percent("atendidas", "total_chamadas").alias("perc_atendidas"),
        percent(metric_column("nao_atendidas"), "total_chamadas").alias(
            "perc_nao_atendidas"
        ),
        *(
            when(any_answered, value).alias(name)
            for name, value in answered_metrics.items()
        ),
    )


def _build_summary_row(
    category: str, name: str, value: Column, share: Column, meets_target: Column
) -> Column:
    return struct(
        lit(category).alias("categoria"),
        lit(name).alias("metrica"),
        value.cast("double").alias("valor"),
        share.alias("percentual"),
        first_matching_label({PASS_MARK: meets_target}, WARNING_MARK).alias("status"),
    )


def executive_summary(
    cells: DataFrame,
    answer_threshold_percent: float = 20,
    sla_target_percent: float = SLA_TARGET_PERCENT,
) -> DataFrame:
    """Summarise total calls, answered calls, mean wrap time and the 15-second service level, each with a status.

    The service level is omitted if no call was answered.
    """
    calls = col("total_chamadas")
    answered = col("atendidas")
    within_sla = col("sla_15_total")
    meets_answer_target = percent(answered, calls) > answer_threshold_percent
    meets_sla_target = percent(within_sla, answered) >= sla_target_percent
    rows = array(
        _build_summary_row(
            "GERAL", "Total de chamadas", calls, lit("100.00%"), lit(True)
        ),
        _build_summary_row(
            "GERAL",
            "Chamadas atendidas",
            answered,
            percent_label(answered, calls),
            meets_answer_target,
        ),
        _build_summary_row(
            "TEMPOS",
            "Wrap médio (s)",
            bround(metric_column("wrap_medio"), 2),
            lit(""),
            lit(True),
        ),
    )
    sla_row = _build_summary_row(
        "SLA",
        "SLA 15s (das atendidas)",
        within_sla,
        percent_label(within_sla, answered),
        meets_sla_target,
    )
    return roll_up(cells).select(
        inline(when(answered > 0, array_append(rows, sla_row)).otherwise(rows))
    )
