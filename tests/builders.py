"""Test data builders. All calls, phone numbers and malformed lines are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dialscope.operators.treatment import enrich
from dialscope.schema import CALL_SCHEMA

MONDAY = datetime(2024, 9, 2)

# In the test session's time zone, clocks jumped from 00:00 to 01:00 on this date.
DST_GAP_MIDNIGHT = datetime(2018, 11, 4)

# Eight records, then three lines that are dropped: missing start time, all fields empty, and an extra field.
EXPORT_LINES = [
    "2025-07-29 08:00:00.000;1;100;NULL;2025-07-29 08:00:17.000;2025-07-29 08:01:27.000;NULL;"
    "2025-07-29 08:01:17.000;2025-07-29 08:00:02.000;05550001;1;SALE;A",
    "2025-07-29 08:10:00.000;2;100;NULL;2025-07-29 08:10:17.500;2025-07-29 08:11:00.000;NULL;"
    "2025-07-29 08:11:00.000;2025-07-29 08:10:02.000;05550002;1;SALE; A",
    "2025-07-29 08:20:00.000;1;101;NULL;NULL;NULL;NULL;"
    "2025-07-29 08:20:40.000;2025-07-29 08:20:02.000;05550003;2;BUSY;B",
    "2025-07-29 08:20:00.000;1;101.0;NULL;null;NULL;NULL;"
    "2025-07-29 08:20:40.000;2025-07-29 08:20:02.000;05550003;2;BUSY;B",
    "2025-07-29 09:00:00.000;1;102;NULL;2025-07-29 09:00:05.000;2025-07-29 09:00:25.000;NULL;"
    "2025-07-29 09:00:30.000;2025-07-29 09:00:10.000;05550004;1;SALE;A",
    "2025-07-29 09:10:00.000;1;NULL;NULL;2025-07-29 09:10:30.000;2025-07-29 09:11:05.000;NULL;"
    "2025-07-29 09:11:00.000;2025-07-29 09:10:00.000;05550005;3;  ;N/A",
    "2025-07-29 09:20:00.000;x;103",
    "garbage;1;104;NULL;NULL;NULL;NULL;NULL;NULL;05550006;2;BUSY;B",
    "NULL;1;105;NULL;NULL;NULL;NULL;NULL;NULL;05550007;2;BUSY;B",
    ";;;;;;;;;;;;",
    "2025-07-29 09:30:00.000;1;106;NULL;NULL;NULL;NULL;NULL;NULL;05550008;2;BUSY;B;EXTRA",
]
INVALID_UTF8_LINE = b"2025-07-29 10:00:00;1;107;;;;;;;05550009;2;ocupa\xe7\xe3o;B"

EDGE_CASE_TEXTS = [
    "a\r\nb",
    "\r",
    "x\n\ny",
    '"',
    '""',
    '"a',
    'a"',
    "\\",
    '\\"',
    "a\\",
    "a,b",
    "a;b",
    '";"',
    "#c",
    " padded ",
    "NULL",
    "007",
    "ação 📞",
    "é" * 5000,
]


def make_timestamp(
    days: float = 0, hours: float = 0, minutes: float = 0, seconds: float = 0
) -> datetime:
    """Return the timestamp at the given offset from MONDAY."""
    return MONDAY + timedelta(days=days, hours=hours, minutes=minutes, seconds=seconds)


def make_call(
    start: datetime | None = make_timestamp(hours=9),
    ring: float | None = None,
    talk: float = 60,
    **fields,
) -> dict:
    """Build a typed call record. If `ring` is set, it is answered after `ring` seconds and ends `talk` seconds later."""
    record = {
        "callstartdt": start,
        "callid": 1,
        "seqnum": 1,
        "dialednum": "0555",
        "resourcegroupdesc": "A",
    }
    if start is not None:
        record |= {
            "timephonestartingringing": start,
            "callenddt": start + timedelta(seconds=30),
            "callinsertdt": start,
        }
    if ring is not None:
        answer_time = start + timedelta(seconds=ring)
        end_time = answer_time + timedelta(seconds=talk)
        record |= {
            "answerdt": answer_time,
            "callenddt": end_time,
            "wrapenddt": end_time,
        }
    return record | fields


def table(spark: SparkSession, schema: str, rows: list[dict | tuple]) -> DataFrame:
    """Create a DataFrame from dicts or tuples. Missing keys become nulls."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_typed_df(spark: SparkSession, calls: list[dict]) -> DataFrame:
    return table(spark, CALL_SCHEMA, calls)


def make_enriched_df(spark: SparkSession, calls: list[dict]) -> DataFrame:
    return enrich(make_typed_df(spark, calls))


def evaluate_column_function(
    spark: SparkSession, column_fn, texts: list[str | None]
) -> list:
    """Apply a column function to `texts` and collect the results."""
    df = table(spark, "text string", [(text,) for text in texts])
    return [value for (value,) in df.select(column_fn("text")).collect()]


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, preserving row order."""
    return [tuple(row) for row in df.select(*columns or "*").collect()]


def write_exports(export_dir: Path, files: dict[str, list[str | bytes]]) -> str:
    export_dir.mkdir(exist_ok=True)
    for name, lines in files.items():
        encoded = (line if isinstance(line, bytes) else line.encode() for line in lines)
        (export_dir / name).write_bytes(b"".join(line + b"\n" for line in encoded))
    return str(export_dir)


def make_edge_case_calls(seed: int, count: int = 1500) -> list[dict]:
    """Generate random calls with nulls, duplicates, hot keys, ties, negative durations and a DST gap."""
    rng = random.Random(seed)

    def make_random_call() -> dict:
        start = DST_GAP_MIDNIGHT + timedelta(
            days=rng.randrange(9), minutes=5 * rng.randrange(-24, 24)
        )
        record = make_call(
            start,
            ring=rng.choice([None, None, None, 0, 4.5, 15, 15.000001, 30, 41, -2]),
            talk=rng.choice([0, 12.25, 300, 3600, 86_400, 90_000, -5]),
            callid=rng.choice(
                [7, -1, 2**63 - 1, *(rng.randrange(200) for _ in range(3))]
            ),
            seqnum=rng.choice(
                [rng.randrange(-2, 9), rng.randrange(6), rng.randrange(20_000)]
            ),
            dialednum=rng.choice(
                ["0999", f"0{rng.randrange(60)}", f"0{rng.randrange(600)}"]
            ),
            disposition_desc=rng.choice(
                ["BUSY", "SALE", " SALE\t", "NONE", "  ", 'a;"b"\r\nc']
            ),
            resourcegroupdesc=rng.choice(
                ["A", "A", "A\xa0", "a", "B", "C", "D", "nan", ""]
            ),
            disp_c=rng.choice(["11", "011", "31"]),
            callinsertdt=start
            + timedelta(minutes=rng.choice([1, 1, 60, 120, 3000, -3000])),
        )
        return {name: value for name, value in record.items() if rng.random() > 0.03}

    calls = [make_random_call() for _ in range(count)]
    calls += [calls[0]] * (count // 4) + rng.sample(calls, count // 20)
    rng.shuffle(calls)
    return calls
