"""Test transform run metrics and load failures. The corrupt lines are synthetic."""

import pytest

from dialscope.operators.lines import BYTE_ORDER_MARK, get_rejected_lines
from dialscope.plans.incremental import get_batch_table
from dialscope.plans.treatment import run_transform
from dialscope.sources.exports import NothingToLoadError
from tests.builders import (
    EXPORT_LINES,
    INVALID_UTF8_LINE,
    table,
    collect_tuples,
    write_exports,
)

RAW_LINES = [
    (1, "bad.csv", BYTE_ORDER_MARK.encode() + INVALID_UTF8_LINE),
    (2, "bad.csv", EXPORT_LINES[0].encode()),
    (3, "bad.csv", b"NULL;1"),
    (4, "bad.csv", INVALID_UTF8_LINE),
    (5, "good.csv", f"{EXPORT_LINES[2]};;NULL".encode()),
    (6, "good.csv", EXPORT_LINES[10].encode()),
    (7, "good.csv", EXPORT_LINES[1].encode()),
]


def test_transform_writes_run_metrics(spark, tmp_path):
    files = {
        "a.csv": EXPORT_LINES,
        "bad.csv": [INVALID_UTF8_LINE],
        "empty.csv": [],
        "a.csv.tmp": EXPORT_LINES,
    }
    result = run_transform(
        spark, write_exports(tmp_path / "in", files), str(tmp_path / "out")
    )
    metrics = {
        row[:3]: row[3]
        for row in collect_tuples(spark.read.parquet(result.figures_folder))
    }
    assert {key[1:]: value for key, value in metrics.items() if key[0] == "FILES"} == {
        ("a.csv", "kept_rows"): 8,
        ("bad.csv", "kept_rows"): 0,
        ("empty.csv", "kept_rows"): 0,
        ("a.csv", "skipped"): 0,
        ("bad.csv", "skipped"): 1,
        ("empty.csv", "skipped"): 0,
    }
    assert (
        metrics.items()
        >= {
            ("TIMES", "callstartdt", "validos"): 7,
            ("TIMES", "callstartdt", "nulos"): 1,
            ("ANOMALIES", "hora", "flagged"): 0,
            ("KPIS", "all", "atendidas"): 4,
            ("ALERTS", "CRÍTICO", "duplicatas_chave_unica"): 1,
        }.items()
    )


@pytest.mark.parametrize(
    "files", [{}, {"a.csv": []}, {"a.csv": [EXPORT_LINES[0], INVALID_UTF8_LINE]}]
)
def test_transform_fails_without_output_when_no_file_loads(spark, tmp_path, files):
    with pytest.raises(NothingToLoadError):
        run_transform(
            spark, write_exports(tmp_path / "in", files), str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()
