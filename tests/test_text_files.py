"""Test that record parsing is independent of input split boundaries. The malformed inputs are synthetic."""

import csv
import io
import random

import pytest

from dialscope.sources import text_files
from dialscope.sources.exports import read_delivery
from tests.builders import collect_tuples


@pytest.fixture(params=["128m", "16b"])
def split_bytes(request, spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", request.param)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.usefixtures("split_bytes")
def test_reads_exports_with_mixed_line_endings(spark, tmp_path):
    (tmp_path / "large.csv").write_bytes(b"a;;;;;;;;;;;;L\n" * 4)
    (tmp_path / "small.csv").write_bytes(b"b;;;;;;;;;;;;NULL\r\nc;;;;;;;;;;;;G\r\n")
    (tmp_path / "torn.csv").write_bytes(b'd;"\xe7')
    records_df = read_delivery(spark, str(tmp_path), multiline=True).records
    assert sorted(collect_tuples(records_df, "callstartdt", "resourcegroupdesc")) == [
        *[("a", "L")] * 4,
        ("b", None),
        ("c", "G"),
    ]


@pytest.mark.usefixtures("split_bytes")
@pytest.mark.parametrize(
    "content",
    ['a,"5 disk\nb,c\nd,e\n', 'a,"' + "b,c\n" * 20 + '"\n'],
    ids=["open", "too long"],
)
def test_stray_quote_raises_before_records_are_assembled(
    spark, tmp_path, monkeypatch, content
):
    monkeypatch.setattr(text_files, "MAX_RECORD_BYTES", 40)
    (tmp_path / "a.csv").write_text(content)
    with pytest.raises(ValueError, match="stray quote.*a.csv"):
        text_files.scan_quoted_records(spark, str(tmp_path))


def test_stray_quote_closed_by_later_field_raises_instead_of_merging_records(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text('a,"5 disk\nb,"c"\n')
    with pytest.raises(Exception, match="stray quote"):
        text_files.scan_quoted_records(spark, str(tmp_path)).collect()
