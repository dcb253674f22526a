"""Detect volume and answer rate anomalies by hour and group.

Each function takes aggregated cells (see `cells.aggregate_calls`) with the required grouping keys, so
window partitions stay small: at most 25 rows per day (24 hours plus the unknown hour), or one row per date.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    lit,
    unix_date,
    when,
)

from dialscope.functions.scores import table_zscore, zscore
from dialscope.operators.cells import metric_column, roll_up
from dialscope.operators.frames import union_all
from dialscope.operators.kpis import (
    compute_kpis_by_group,
    compute_kpis_by_hour,
    compute_kpis_by_hour_group,
)
from dialscope.schema import GROUP_COLUMN, MIN_CALLS_TO_FLAG
from dialscope.scratch import checkpoint

# Reason codes for flagged rows.
VOLUME_REASON = "VOLUME_FORA_PADRAO;"
RATE_REASON = "TAXA_ATENDIMENTO_BAIXA;"


@dataclass(frozen=True)
class Thresholds:
    """Anomaly detection thresholds.

    Volume is flagged when its absolute z-score is at least `volume_z`, and answer rate when its z-score
    is at most `rate_z`. Hourly flags require a sample of at least `min_hours` hours. Where a function
    documents it, rate flags also require at least `min_calls` calls.
    """

    volume_z: float = 1.5
    rate_z: float = -2.0
    min_hours: int = 8
    min_calls: int = MIN_CALLS_TO_FLAG


DEFAULT_THRESHOLDS = Thresholds()


def anomaly_reason(volume_flag: Column, rate_flag: Column) -> Column:
    """Return the applicable reason codes separated by a space, or an empty string if none apply."""
    return concat_ws(
        " ", when(volume_flag, VOLUME_REASON), when(rate_flag, RATE_REASON)
    )


def _flag_anomalies(
    kpis: DataFrame,
    score_fn: Callable[[str], Column],
    is_eligible: Column,
    thresholds: Thresholds,
) -> DataFrame:
    scores = {
        "z_volume": score_fn("total_chamadas"),
        "z_taxa_atendimento": score_fn("taxa_atendimento"),
    }
    flags = {
        "anomalia_volume": is_eligible & (F.abs("z_volume") >= thresholds.volume_z),
        "anomalia_taxa_atendimento": is_eligible
        & (col("z_taxa_atendimento") <= thresholds.rate_z),
    }
    volume_flag, rate_flag = map(col, flags)
    summary_columns = {
        "flag_anomalia": volume_flag | rate_flag,
        "motivo_anomalia": anomaly_reason(volume_flag, rate_flag),
    }
    return kpis.withColumns(scores).withColumns(flags).withColumns(summary_columns)


def _flag_hours(
    hourly_kpis: DataFrame, window: WindowSpec, thresholds: Thresholds
) -> DataFrame:
    return _flag_anomalies(
        hourly_kpis,
        partial(zscore, window=window),
        count("*").over(window) >= thresholds.min_hours,
        thresholds,
    )


def hour_anomalies(
    cells: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return KPIs per hour of day with z-scores across hours, anomaly flags and reason codes.

    Calls with an unparseable start time form a separate null hour. Its low count inflates the standard
    deviation of volume and can mask real anomalies; `daily_hour_anomalies` excludes it.
    """
    return _flag_hours(compute_kpis_by_hour(cells), Window.partitionBy(), thresholds)


def group_anomalies(
    cells: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return KPIs per resource group with z-scores across groups and anomaly flags, with no minimum group count."""
    group_kpis = checkpoint(compute_kpis_by_group(cells))
    return _flag_anomalies(
        group_kpis, partial(table_zscore, group_kpis), lit(True), thresholds
    )


def hour_group_anomalies(
    cells: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Flag low hourly answer rates within each group, using only hours with at least `min_calls` calls."""
    return (
        compute_kpis_by_hour_group(cells)
        .filter(col("total_chamadas") >= thresholds.min_calls)
        .withColumn(
            "z_taxa_atendimento_no_grupo",
            zscore("taxa_atendimento", Window.partitionBy(GROUP_COLUMN)),
        )
        .withColumn(
            "anomalia_taxa_no_grupo",
            col("z_taxa_atendimento_no_grupo") <= thresholds.rate_z,
        )
    )


def count_anomalies(
    cells: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count the scored and flagged hours, groups and hour-group cells. `cells` is read three times."""
    scopes = {
        "hora": (hour_anomalies, "flag_anomalia"),
        "grupo": (group_anomalies, "flag_anomalia"),
        "hora_grupo": (hour_group_anomalies, "anomalia_taxa_no_grupo"),
    }
    counts = [
        detector(cells, thresholds)
        .agg(lit(scope), count("*"), count_if(flag))
        .toDF("scope", "scored", "flagged")
        for scope, (detector, flag) in scopes.items()
    ]
    return union_all(counts)


def _hourly_metrics_by_date(cells: DataFrame) -> DataFrame:
    hourly_cells = roll_up(cells.filter(isnotnull("data")), "data", "hora")
    return hourly_cells.select(
        "data", "hora", "total_chamadas", metric_column("taxa_atendimento")
    )


def daily_hour_anomalies(
    cells: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Detect hourly anomalies for all dates, scoring each hour only against hours of the same date."""
    flagged = _flag_hours(
        _hourly_metrics_by_date(cells), Window.partitionBy("data"), thresholds
    )
    return flagged.drop("anomalia_volume", "anomalia_taxa_atendimento")


def hourly_baseline_anomalies(
    cells: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    lookback_days: int = 14,
    min_days: int = 5,
) -> DataFrame:
    """Detect outages by scoring each hour's answer rate against the same hour on preceding days.

    Hours with fewer than `min_calls` calls are excluded from scoring and baselines. A baseline requires
    at least `min_days` days.
    """
    lookback_window = (
        Window.partitionBy("hora")
        .orderBy(unix_date("data"))
        .rangeBetween(-lookback_days, -1)
    )
    has_min_calls = col("calls") >= thresholds.min_calls
    eligible_rate = when(has_min_calls, col("answer_rate"))
    baseline_days = count(eligible_rate).over(lookback_window)
    return (
        _hourly_metrics_by_date(cells)
        .withColumnsRenamed(
            {"total_chamadas": "calls", "taxa_atendimento": "answer_rate"}
        )
        .select(
            "*",
            baseline_days.alias("baseline_days"),
            avg(eligible_rate).over(lookback_window).alias("baseline_rate"),
            when(
                has_min_calls & (baseline_days >= min_days),
                zscore("answer_rate", lookback_window, eligible_rate),
            ).alias("z_rate"),
        )
        .withColumn(
            "is_anomaly", coalesce(col("z_rate") <= thresholds.rate_z, lit(False))
        )
    )
