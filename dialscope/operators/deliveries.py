"""File-level checks for missing, late and duplicate export deliveries."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    desc,
    explode,
    hour,
    length,
    lit,
    regexp_extract,
    sequence,
    sha2,
    struct,
    to_date,
    unhex,
    when,
    xxhash64,
)

from dialscope.functions.parsing import parse_formatted_time
from dialscope.functions.ratios import first_matching_label
from dialscope.functions.times import HOUR, interval_literal
from dialscope.operators.lines import EXPORT_SUFFIX
from dialscope.scratch import checkpoint

OPERATING_HOURS = range(8, 24)


def check_hourly_file_coverage(
    files: DataFrame,
    lines: DataFrame,
    hours: Sequence[int] = OPERATING_HOURS,
    grace_period: timedelta = HOUR,
) -> DataFrame:
    """Classify every operating hour in the file listing's date range as MISSING, EMPTY, LATE or OK.

    A file's hour is parsed from its name, `cdr_yyyyMMdd_HH...csv`. An hour is late if its first file
    arrived more than `grace_period` after the hour ended.
    """
    file_hour = parse_formatted_time(
        regexp_extract("file_name", r"^cdr_(\d{8}_\d\d)", 1), "yyyyMMdd_HH"
    )
    export_files = (
        files.filter(col("file_name").endswith(EXPORT_SUFFIX))
        .withColumns({"data": to_date(file_hour), "hora": hour(file_hour)})
        .filter(col("hora").isin(*hours))
    )
    delivery_stats = (
        export_files.join(lines.groupBy("file_name").count(), "file_name", "left")
        .groupBy("data", "hora")
        .agg(
            count("*").alias("file_count"),
            F.sum("count").alias("line_count"),
            F.min("arrived_at").alias("first_arrival"),
        )
    )
    expected_hours = export_files.select(
        explode(sequence(F.min("data"), F.max("data"))).alias("data")
    ).withColumn("hora", explode(lit(list(hours))))
    deadline = (
        col("data").cast("timestamp_ntz")
        + interval_literal(HOUR) * (col("hora") + 1)
        + interval_literal(grace_period)
    )
    rules = {
        "MISSING": col("file_count") == 0,
        "EMPTY": col("line_count") == 0,
        "LATE": col("first_arrival") > deadline,
    }
    return (
        expected_hours.join(delivery_stats, ["data", "hora"], "left")
        .fillna(0, ["file_count", "line_count"])
        .withColumn("coverage", first_matching_label(rules, "OK"))
    )


def _group_lines_by_file_set(lines: DataFrame) -> DataFrame:
    """Count distinct lines per file and `block`, a group of lines found in exactly the same set of files.

    `holders` is the number of files in that set. Lines are shuffled as SHA-256 digests, and blocks are
    keyed by a 128-bit checksum of their file names, which avoids collecting lists. A file delivered a
    hundred times therefore reduces to a single block.
    """
    line_digests = lines.filter(length("line_bytes") > 0).select(
        "file_name", unhex(sha2("line_bytes", 256)).alias("digest")
    )
    digest_window = Window.partitionBy("digest")
    checksum = array(
        *(
            bit_xor(xxhash64(lit(seed), "file_name")).over(digest_window)
            for seed in (1, 2)
        )
    )
    return (
        line_digests.distinct()
        .select(
            "file_name",
            checksum.alias("block"),
            count("*").over(digest_window).alias("holders"),
        )
        .groupBy("file_name", "block", "holders")
        .agg(count("*").alias("lines"))
    )


def find_resent_files(lines: DataFrame, min_overlap: float = 0.5) -> DataFrame:
    """Find file pairs that share at least `min_overlap` of the smaller file's distinct non-empty lines.

    Prefix filtering prevents a line common to all files, such as a header, from producing every pair. With
    a file's blocks ordered from rare to common, a match must contain one of the rare blocks, since the rest
    have too few lines to reach the threshold. Candidates come only from those blocks and are then verified
    with an exact count.
    """
    file_window = Window.partitionBy("file_name")
    suffix_window = file_window.orderBy(desc("holders"), desc("block"))
    blocks = checkpoint(
        _group_lines_by_file_set(lines)
        .withColumns(
            {
                "size": F.sum("lines").over(file_window),
                "remaining": F.sum("lines").over(suffix_window),
            }
        )
        .filter("holders > 1")
        .select(
            "block", "lines", "remaining", struct("size", "file_name").alias("file")
        )
    )
    smaller_file_blocks = blocks.selectExpr(
        "block", "lines", "remaining", "file AS smaller"
    )
    larger_file_blocks = blocks.selectExpr("block", "file AS larger")
    min_shared_lines = col("smaller.size") * min_overlap
    candidates = (
        smaller_file_blocks.filter(col("remaining") >= min_shared_lines)
        .join(larger_file_blocks, "block")
        .filter("smaller < larger")
        .select("smaller", "larger")
        .distinct()
    )
    pair_in_name_order = when(
        col("smaller.file_name") < col("larger.file_name"), array("smaller", "larger")
    )
    return (
        candidates.join(smaller_file_blocks, "smaller")
        .join(larger_file_blocks, ["larger", "block"])
        .groupBy("smaller", "larger")
        .agg(F.sum("lines").alias("shared_lines"))
        .filter(col("shared_lines") >= min_shared_lines)
        .withColumn("pair", pair_in_name_order.otherwise(array("larger", "smaller")))
        .selectExpr(
            "pair[0].file_name AS file_a",
            "pair[1].file_name AS file_b",
            "pair[0].size AS lines_a",
            "pair[1].size AS lines_b",
            "shared_lines",
            "shared_lines = larger.size AS same_content",
        )
    )
