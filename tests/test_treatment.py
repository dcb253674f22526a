"""Test the transform job end to end on an export with manually calculated expected results."""

import pytest

from dialscope.functions.parsing import DAY_FIRST_FORMAT
from dialscope.plans.reports import REPORT_LAYOUTS, read_report, build_report_index
from dialscope.plans.treatment import TransformOptions, run_transform
from tests.builders import (
    EXPORT_LINES,
    INVALID_UTF8_LINE,
    collect_tuples,
    write_exports,
)

FILES = {
    "08.csv": EXPORT_LINES[:4],
    "09.csv": EXPORT_LINES[4:],
    "10.csv": [INVALID_UTF8_LINE],
}


@pytest.fixture(scope="module")
def treatment(spark, tmp_path_factory):
    """Run the transform, overwriting the output of an earlier run that used different exports and CSV reports."""
    base_dir = tmp_path_factory.mktemp("treatment")
    previous_input_dir = write_exports(base_dir / "before", {"a.csv": EXPORT_LINES[:1]})
    run_transform(
        spark,
        previous_input_dir,
        str(base_dir / "out"),
        TransformOptions(csv_reports=True),
    )
    return run_transform(
        spark, write_exports(base_dir / "in", FILES), str(base_dir / "out")
    )


def test_executive_summary(spark, treatment):
    assert collect_tuples(
        read_report(spark, treatment.reports_folder, "executive_summary")
    ) == [
        ("GERAL", "Total de chamadas", 8.0, "100.00%", "✓"),
        ("GERAL", "Chamadas atendidas", 4.0, "50.0%", "✓"),
        ("TEMPOS", "Wrap médio (s)", 5.0, "", "✓"),
        ("SLA", "SLA 15s (das atendidas)", 1.0, "25.0%", "⚠"),
    ]


def test_critical_quality_issues_do_not_fail_run(spark, treatment):
    assert collect_tuples(
        read_report(spark, treatment.reports_folder, "quality_report")
    ) == [
        ("VALORES_AUSENTES", "total_registros", 8, "INFO", None),
        ("VALORES_AUSENTES", "callid_nulo", 1, "CRÍTICO", 12.5),
        ("VALORES_AUSENTES", "callstartdt_nulo", 1, "CRÍTICO", 12.5),
        ("TEMPOS", "wrap_time_nulo", 5, "ALERTA", 62.5),
        ("DUPLICIDADE", "duplicatas_chave_unica", 1, "CRÍTICO", 12.5),
    ]


def test_null_hour_sorts_last_and_has_null_total(spark, treatment):
    assert collect_tuples(
        read_report(spark, treatment.reports_folder, "disposition_share_by_hour")
    ) == [
        (8, "BUSY", 2, 4, 50.0),
        (8, "SALE", 2, 4, 50.0),
        (9, "SEM_DISPOSITION", 2, 3, 66.67),
        (9, "SALE", 1, 3, 33.33),
        (None, "BUSY", 1, None, None),
    ]


def test_record_totals_are_consistent_across_reports(spark, treatment):
    totals = dict(
        collect_tuples(
            build_report_index(spark, treatment.reports_folder)
            .groupBy("report")
            .sum("amount")
        )
    )
    assert totals.keys() == REPORT_LAYOUTS.keys() - {"hour_group_anomalies"}
    assert (
        totals["hour_anomalies"]
        == totals["group_anomalies"]
        == totals["disposition_share"]
        == 8
    )


def test_options_enable_extra_timestamp_formats_and_csv_reports(spark, tmp_path):
    input_dir = write_exports(tmp_path / "in", {"a.csv": ["29/07/2025 10:00:00;1;1"]})
    result = run_transform(
        spark,
        input_dir,
        str(tmp_path / "out"),
        TransformOptions([DAY_FIRST_FORMAT], csv_reports=True),
    )
    hourly_df = read_report(spark, result.reports_folder, "hour_anomalies", as_csv=True)
    assert collect_tuples(hourly_df, "hora", "total_chamadas") == [("10", "1")]


def test_sampling_option_applies_only_to_column_profile(spark, tmp_path):
    input_dir = write_exports(tmp_path / "in", {"a.csv": EXPORT_LINES[:1] * 12_000})
    options = TransformOptions(sampled_profile=True)
    reports_dir = run_transform(
        spark, input_dir, str(tmp_path / "out"), options
    ).reports_folder
    assert (
        read_report(spark, reports_dir, "column_profile").first().valores_preenchidos
        == 10_000
    )
    assert read_report(spark, reports_dir, "quality_report").first().valor == 12_000
