"""Tests for ingesting export directories. The corrupt files are synthetic."""

import csv

import pytest

from dialscope.operators.deliveries import check_hourly_file_coverage, find_resent_files
from dialscope.operators.lines import BYTE_ORDER_MARK, get_rejected_lines
from dialscope.sources import text_files
from dialscope.sources.datasets import SCHEMAS
from dialscope.sources.exports import NothingToLoadError, ingest_manifest, read_delivery
from tests.builders import (
    EDGE_CASE_TEXTS,
    EXPORT_LINES,
    INVALID_UTF8_LINE,
    make_timestamp,
    table,
    collect_tuples,
    write_exports,
)
from tests.comparison import assert_same_rows

FILES = {
    "good.csv": EXPORT_LINES,
    "broken é+%.csv": [EXPORT_LINES[0], INVALID_UTF8_LINE],
    "empty.csv": [],
    "copy.csv.tmp": EXPORT_LINES,
    "_hidden.csv": EXPORT_LINES,
}


def create_cdr_lines_df(spark, files):
    lines = [
        (name, line if isinstance(line, bytes) else line.encode())
        for name in files
        for line in files[name]
    ]
    return table(
        spark,
        SCHEMAS["cdr_lines"],
        [(index, *line) for index, line in enumerate(lines)],
    )


def test_loads_only_readable_csv_files(spark, tmp_path):
    delivery = read_delivery(spark, write_exports(tmp_path, FILES))
    assert delivery.unreadable_files == ["broken é+%.csv"]
    assert collect_tuples(delivery.records, "file_name") == [("good.csv",)] * 8
    assert delivery.records.count() == 8


def test_fields_are_unquoted_padded_and_never_trimmed(spark, tmp_path):
    lines = [
        BYTE_ORDER_MARK + 'a;"x;""y"";\\";"NULL"',
        ' b ;"";""""\r',
        "c",
        "d" + ";" * 13,
    ]
    records = read_delivery(spark, write_exports(tmp_path, {"a.csv": lines})).records
    assert collect_tuples(records, "callstartdt", "seqnum", "callid") == [
        ("a", 'x;"y";\\', None),
        (" b ", None, '"'),
        ("c", None, None),
    ]


def test_malformed_quote_does_not_affect_other_fields(spark, tmp_path):
    records = read_delivery(
        spark, write_exports(tmp_path, {"a.csv": ['a;"b;c', 'a;5" disk;"c"d']})
    ).records
    assert collect_tuples(records, "callstartdt", "seqnum", "callid") == [
        ("a", '"b', "c"),
        ("a", '5" disk', '"c"d'),
    ]


@pytest.mark.parametrize("read", [read_delivery, ingest_manifest])
@pytest.mark.parametrize(
    "files",
    [{}, {"a.csv": []}, {"a.txt": EXPORT_LINES}, {"a.csv": [INVALID_UTF8_LINE]}],
)
def test_raises_when_directory_has_no_loadable_files(spark, tmp_path, read, files):
    with pytest.raises(NothingToLoadError):
        read(spark, write_exports(tmp_path, files))


def test_manifest_accounts_for_every_file_and_line(spark, tmp_path):
    assert sorted(
        collect_tuples(ingest_manifest(spark, write_exports(tmp_path, FILES)))
    ) == [
        ("_hidden.csv", "IGNORED", 0, 0, 0),
        ("broken é+%.csv", "UNREADABLE", 0, 0, 0),
        ("copy.csv.tmp", "IGNORED", 0, 0, 0),
        ("empty.csv", "EMPTY", 0, 0, 0),
        ("good.csv", "LOADED", 8, 1, 2),
    ]


@pytest.mark.usefixtures("any_split_size")
def test_preserves_quoted_line_breaks(spark, tmp_path):
    records = [
        (f"start\r\n{n}", text, text + "\n" * n)
        for n in range(40)
        for text in EDGE_CASE_TEXTS
        if text != "NULL"
    ]
    with open(tmp_path / "a.csv", "w", encoding="utf-8-sig", newline="") as file:
        writer = csv.writer(
            file, delimiter=";", lineterminator="\n", quoting=csv.QUOTE_ALL
        )
        for index, record in enumerate(records):
            writer.writerow(record + ("",) * (10 if index % 2 else 3))
            writer.writerow(record + ("",) * 11)
    loaded_df = read_delivery(spark, str(tmp_path), multiline=True).records
    assert_same_rows(
        collect_tuples(loaded_df, "callstartdt", "seqnum", "callid"), records
    )
    assert loaded_df.count() == len(records)


def test_multiline_records_support_crlf_endings(spark, tmp_path):
    lines = ["a" + ";" * 12 + "NULL\r", "b" + ";" * 12 + '"x\r\ny\r"\r']
    records = read_delivery(
        spark, write_exports(tmp_path, {"a.csv": lines}), multiline=True
    ).records
    assert sorted(collect_tuples(records, "callstartdt", "resourcegroupdesc")) == [
        ("a", None),
        ("b", "x\r\ny\r"),
    ]


@pytest.mark.usefixtures("tiny_splits")
def test_record_can_span_multiple_input_splits(spark, tmp_path):
    long_record = '"' + "line\n" * 10_000 + '"'
    (tmp_path / "a.csv").write_text(f"first\n{long_record}\nlast\n")
    assert_same_rows(
        collect_tuples(
            text_files.scan_quoted_records(spark, str(tmp_path)), "line", "opens_file"
        ),
        [("first", True), (long_record, False), ("last", False)],
    )


def test_rejected_lines_are_quarantined_unchanged(spark):
    bom_line = BYTE_ORDER_MARK + "NULL;1"
    rejected = get_rejected_lines(
        create_cdr_lines_df(
            spark, {**FILES, "_hidden.csv": [], "marked.csv": [bom_line, bom_line, ""]}
        )
    )
    assert sorted(collect_tuples(rejected, "file_name", "reason", "line_bytes")) == [
        ("broken é+%.csv", "UNREADABLE_FILE", EXPORT_LINES[0].encode()),
        ("broken é+%.csv", "UNREADABLE_FILE", INVALID_UTF8_LINE),
        ("good.csv", "EMPTY_RECORD", EXPORT_LINES[9].encode()),
        ("good.csv", "NO_START", EXPORT_LINES[8].encode()),
        ("good.csv", "TOO_MANY_FIELDS", EXPORT_LINES[10].encode()),
        ("marked.csv", "EMPTY_RECORD", b""),
        ("marked.csv", "NO_START", bom_line.encode()),
    ]


def test_resent_files_must_overlap_by_half_of_smaller_file(spark):
    files = {f"other{n}": ["header", f"{n}a", f"{n}b"] for n in range(20)}
    files |= {
        "a": ["header", *"12345"],
        "b": [*"54321", "header", "1", ""],
        "c": [*"12xy"],
        "d": [*"3pq"],
        "e": [""],
    }
    assert sorted(
        collect_tuples(find_resent_files(create_cdr_lines_df(spark, files)))
    ) == [
        ("a", "b", 6, 6, 6, True),
        ("a", "c", 6, 4, 2, False),
        ("b", "c", 6, 4, 2, False),
    ]


def test_coverage_flags_missing_empty_and_late_hours(spark):
    arrivals = {
        "cdr_20240902_08.csv": make_timestamp(hours=10),
        "cdr_20240902_08_b.csv": make_timestamp(days=3),
        "cdr_20240902_09.csv": make_timestamp(hours=11, seconds=1),
        "cdr_20240902_10.csv": make_timestamp(hours=11),
        "cdr_20240902_11.csv.tmp": make_timestamp(hours=12),
        "cdr_20240230_12.csv": make_timestamp(hours=12),
        "cdr_20240905_07.csv": make_timestamp(hours=12),
    }
    lines = create_cdr_lines_df(
        spark, {name: ["x"] for name in arrivals if name != "cdr_20240902_10.csv"}
    )
    coverage_df = check_hourly_file_coverage(
        table(spark, SCHEMAS["cdr_files"], list(arrivals.items())), lines
    ).orderBy("hora")
    missing = [(hour, 0, "MISSING") for hour in range(11, 24)]
    assert collect_tuples(coverage_df, "hora", "file_count", "coverage") == [
        (8, 2, "OK"),
        (9, 1, "LATE"),
        (10, 1, "EMPTY"),
        *missing,
    ]
