"""Data-quality checks. They only report issues and never fail a job or drop a row."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collate,
    concat_ws,
    count_if,
    datediff,
    desc,
    expr,
    first,
    greatest,
    inline,
    isnull,
    lag,
    lit,
    struct,
    to_date,
    when,
)

from dialscope.functions.nulls import is_populated
from dialscope.functions.parsing import parse_integer, parse_time
from dialscope.functions.ratios import first_matching_label, percent, rounded_percent
from dialscope.functions.times import seconds_between
from dialscope.operators.cells import metric_column
from dialscope.schema import DURATIONS, GROUP_COLUMN, OUTCOME_COLUMN

# Severity levels, from most to least severe.
CRITICAL = "CRÍTICO"
WARNING = "ALERTA"
OK = "OK"
INFO = "INFO"

FILE_CHECKS = (
    "received",
    "dropped",
    "callstartdt_nulo",
    "callid_nulo",
    "wrap_time_nulo",
)


def _build_check_result(
    category: str,
    name: str,
    count: Column,
    severity: Column,
    share: Column | None = None,
) -> Column:
    return struct(
        lit(category).alias("categoria"),
        lit(name).alias("metrica"),
        count.alias("valor"),
        severity.alias("severidade"),
        (rounded_percent(count, "total_chamadas") if share is None else share).alias(
            "percentual"
        ),
    )


def quality_report(
    totals: DataFrame, *by: str, critical_duplicate_percent: float = 1
) -> DataFrame:
    """Run five checks per row of `duplicates.aggregate_with_distinct_keys`, with count, severity and percent of rows.

    A missing id or start time is critical. A missing wrap time is always a warning, as unanswered calls
    have none. Duplicate keys are a warning up to `critical_duplicate_percent` and critical above it.
    """
    row_count = col("total_chamadas")
    duplicates = row_count - col("unicos")
    duplicate_rules = {
        CRITICAL: percent(duplicates, row_count) > critical_duplicate_percent,
        WARNING: duplicates > 0,
    }
    checks = [
        _build_check_result(
            "VALORES_AUSENTES", "total_registros", row_count, lit(INFO), share=lit(None)
        ),
        *(
            _build_check_result(
                "VALORES_AUSENTES",
                name,
                col(name),
                first_matching_label({CRITICAL: col(name) > 0}, OK),
            )
            for name in ("callid_nulo", "callstartdt_nulo")
        ),
        _build_check_result(
            "TEMPOS", "wrap_time_nulo", metric_column("wrap_time_nulo"), lit(WARNING)
        ),
        _build_check_result(
            "DUPLICIDADE",
            "duplicatas_chave_unica",
            duplicates,
            first_matching_label(duplicate_rules, OK),
        ),
    ]
    return totals.select(*by, inline(array(*checks)))


def get_quality_alerts(report: DataFrame) -> DataFrame:
    """Return the critical and warning rows of a quality report, with the count of each severity."""
    severity_count = F.count("*").over(Window.partitionBy("severidade"))
    alerts = report.filter(col("severidade").isin(CRITICAL, WARNING))
    return alerts.select(
        "severidade", "metrica", "valor", severity_count.alias("severity_count")
    )


def daily_quality_report(daily_totals: DataFrame) -> DataFrame:
    """Run `quality_report` per date and add each check's severity on the previous calendar day."""
    metric_window = Window.partitionBy("metrica").orderBy("data")
    is_consecutive_day = datediff("data", lag("data").over(metric_window)) == 1
    previous_severity = when(is_consecutive_day, lag("severidade").over(metric_window))
    return quality_report(daily_totals, "data").withColumn(
        "previous_severity", previous_severity
    )


def compute_file_quality(records: DataFrame) -> DataFrame:
    """Compute the `FILE_CHECKS` counts per export file of raw records. Null counts exclude dropped records."""
    has_start = is_populated("callstartdt")
    has_wrap_time = coalesce(
        parse_time("wrapenddt") >= parse_time("callenddt"), lit(False)
    )
    return records.groupBy("file_name").agg(
        F.count("*").alias("received"),
        count_if(~has_start).alias("dropped"),
        count_if(has_start & isnull(parse_time("callstartdt"))).alias(
            "callstartdt_nulo"
        ),
        count_if(has_start & isnull(parse_integer("callid"))).alias("callid_nulo"),
        count_if(has_start & ~has_wrap_time).alias("wrap_time_nulo"),
    )


def merge_file_quality(counts: DataFrame) -> DataFrame:
    """Sum `compute_file_quality` rows per file and assign a severity. A missing start time or id is critical."""
    totals = counts.groupBy("file_name").agg(
        *(F.sum(name).alias(name) for name in FILE_CHECKS)
    )
    return totals.withColumn(
        "severidade",
        first_matching_label(
            {CRITICAL: expr("callstartdt_nulo + callid_nulo > 0")}, OK
        ),
    )


def _is_negative_duration(name: str) -> Column:
    start, end = DURATIONS[name]
    return col(end) < col(start)


def find_inconsistent_records(calls: DataFrame) -> DataFrame:
    """Find calls with a negative duration, listing the affected durations in `negative_measures`."""
    negative_checks = {name: _is_negative_duration(name) for name in DURATIONS}
    negative_measures = concat_ws(
        ",", *(when(condition, name) for name, condition in negative_checks.items())
    )
    return calls.filter(reduce(operator.or_, negative_checks.values())).withColumn(
        "negative_measures", negative_measures
    )


def temporal_inconsistencies(calls: DataFrame) -> DataFrame:
    """Count the missing, negative and valid values of each duration, and report its most negative value."""

    def summarise_duration(name: str) -> Column:
        is_negative = _is_negative_duration(name)
        return struct(
            lit(name).alias("measure"),
            count_if(isnull(is_negative)).alias("missing_rows"),
            count_if(is_negative).alias("negative_rows"),
            count_if(~is_negative).alias("valid_rows"),
            F.min(when(is_negative, seconds_between(*DURATIONS[name]))).alias(
                "worst_seconds"
            ),
        )

    return calls.agg(
        array(*map(summarise_duration, DURATIONS)).alias("measures")
    ).select(inline("measures"))


def disposition_code_check(calls: DataFrame, codes: DataFrame) -> DataFrame:
    """Validate each disposition code and label pair in treated calls against the dialer's code list."""
    pairs = calls.groupBy("disp_c", OUTCOME_COLUMN).agg(F.count("*").alias("row_count"))
    expected = codes.select("disp_c", col(OUTCOME_COLUMN).alias("expected_desc"))
    rules = {
        "NO_CODE": isnull("disp_c"),
        "UNKNOWN_CODE": isnull("expected_desc"),
        "MATCH": col(OUTCOME_COLUMN) == col("expected_desc"),
    }
    return pairs.join(expected, "disp_c", "left").select(
        "disp_c",
        OUTCOME_COLUMN,
        "expected_desc",
        first_matching_label(rules, "MISMATCH").alias("verdict"),
        "row_count",
    )


def find_label_variants(calls: DataFrame) -> DataFrame:
    """Find group and disposition label variants in treated calls, with the most frequent spelling as `usual_label`.

    Labels are variants of each other if they differ only in case, accents, Unicode form or invisible
    characters. Treatment does not normalise them, so each variant splits the KPIs of one logical label.
    """
    counts = (
        calls.groupBy(GROUP_COLUMN, OUTCOME_COLUMN)
        .count()
        .unpivot("count", [GROUP_COLUMN, OUTCOME_COLUMN], "coluna", "label")
    )
    label_counts = counts.groupBy("coluna", "label").agg(F.sum("count").alias("calls"))
    variant_window = Window.partitionBy(
        "coluna", collate("label", "UNICODE_CI_AI")
    ).orderBy(desc("calls"), "label")
    most_frequent_cols = {
        f"usual_{name}": first(name).over(variant_window) for name in ("label", "calls")
    }
    return label_counts.withColumns(most_frequent_cols).filter("label <> usual_label")


def arrival_delays(calls: DataFrame) -> DataFrame:
    """Count records per start date and arrival delay in days, with the cumulative share of that date's records."""
    days_late = greatest(
        datediff(to_date("callinsertdt"), to_date("callstartdt")), lit(0)
    )
    date_window = Window.partitionBy("data")
    cumulative_count = F.sum("row_count").over(date_window.orderBy("days_late"))
    return (
        calls.filter("callstartdt IS NOT NULL AND callinsertdt IS NOT NULL")
        .groupBy(to_date("callstartdt").alias("data"), days_late.alias("days_late"))
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "complete_share", cumulative_count / F.sum("row_count").over(date_window)
        )
    )
