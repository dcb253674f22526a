"""CLI tests, run in-process against the shared test SparkSession."""

import pytest

from dialscope.cli import main
from dialscope.queries.listing import QUERIES
from tests.builders import make_call, collect_tuples, make_typed_df

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def data_dir(spark, tmp_path):
    make_typed_df(spark, [make_call(), make_call(ring=3, seqnum=2)]).write.parquet(
        str(tmp_path / "data/cdr_calls.parquet")
    )
    return str(tmp_path / "data")


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)


def test_query_prints_or_saves_results(spark, data_dir, tmp_path, capsys):
    main(["query", "key_uniqueness", data_dir])
    main(["query", "key_uniqueness", data_dir, "--save", str(tmp_path / "out")])
    assert "unicos" in capsys.readouterr().out
    assert collect_tuples(spark.read.parquet(str(tmp_path / "out"))) == [(2, 2, 0)]


@pytest.mark.parametrize(
    ("command", "extra", "stored", "rows"),
    [
        ("append", [], "", 2),
        ("reprocess", ["2024-09-02"], "", 2),
        ("upsert", ["monday"], "current", 2),
        ("refresh", ["monday"], "", 1),
    ],
)
def test_incremental_commands_write_plain_parquet(
    spark, data_dir, tmp_path, command, extra, stored, rows
):
    main([command, data_dir, str(tmp_path / "out"), *extra])
    assert spark.read.parquet(str(tmp_path / "out" / stored)).count() == rows


def test_stream_stops_after_processing_available_data(spark, data_dir, tmp_path):
    main(
        ["stream", "kpi-cells", f"{data_dir}/cdr_calls.parquet", str(tmp_path / "out")]
    )
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "out/cells")), "total_chamadas", "atendidas"
    ) == [(2, 1)]
