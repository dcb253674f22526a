"""Count and identify duplicate keys, and deduplicate calls to their latest version."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    row_number,
    to_date,
    when,
    xxhash64,
    zeroifnull,
)

from dialscope.functions.bitsets import bitset_agg, bitset_word_index
from dialscope.operators.cells import sum_additive_columns, aggregate_calls
from dialscope.operators.skew import SkewAwareLookup
from dialscope.operators.treatment import unique_key
from dialscope.schema import KEY_FIELDS, RECORD_FIELDS
from dialscope.scratch import checkpoint

# Sort fields for the versions of a key. The latest version has the greatest values.
VERSION_ORDER_FIELDS = (
    "callinsertdt",
    *(name for name in RECORD_FIELDS if name not in (*KEY_FIELDS, "callinsertdt")),
)


def key_uniqueness(calls: DataFrame, *by: str) -> DataFrame:
    """Compute exact `row_count`, distinct keys (`unicos`) and duplicates (`duplicatas`), overall or per `by`.

    Keys with a null component are counted like any other.
    """
    bitset_words = calls.groupBy(*by, "seqnum", bitset_word_index("callid")).agg(
        count("*").alias("row_count"), bitset_agg("callid").alias("ids")
    )
    return (
        bitset_words.groupBy(*by)
        .agg(
            zeroifnull(F.sum("row_count")).alias("row_count"),
            zeroifnull(F.sum(bit_count("ids"))).alias("unicos"),
        )
        .withColumn("duplicatas", col("row_count") - col("unicos"))
    )


def aggregate_with_distinct_keys(
    calls: DataFrame, *by: str, cells: DataFrame | None = None
) -> DataFrame:
    """Return `cells.aggregate_calls` output plus `unicos`, the exact count of distinct keys.

    Distinct counts are not additive, so these rows cannot be rolled up further. Pass `cells` if the
    calls have already been aggregated.
    """
    cells = aggregate_calls(calls, *by) if cells is None else cells
    combined = cells.unionByName(key_uniqueness(calls, *by), allowMissingColumns=True)
    return combined.groupBy(*by).agg(
        *sum_additive_columns(cells), F.sum("unicos").alias("unicos")
    )


def duplicate_keys(calls: DataFrame) -> DataFrame:
    """Find keys shared by multiple typed calls. One version means exact duplicates; more mean corrections.

    Duplicate keys are detected from the two ids alone, and only their rows are compared in full.
    """
    hashed = calls.withColumn("key_hash", xxhash64(*KEY_FIELDS))
    duplicate_lookup = SkewAwareLookup(
        checkpoint(
            hashed.groupBy("key_hash").count().filter("count > 1").drop("count")
        ),
        "key_hash",
    )
    versions = (
        duplicate_lookup.attach(hashed, "inner")
        .groupBy(*RECORD_FIELDS)
        .agg(count("*").alias("copies"))
    )
    key_stats = versions.groupBy(*KEY_FIELDS).agg(
        F.sum("copies").alias("row_count"),
        count("*").alias("versions"),
        F.min("callinsertdt").alias("first_insert"),
        F.max("callinsertdt").alias("last_insert"),
    )
    return key_stats.filter(col("row_count") > 1).select(
        unique_key().alias("chave_unica"),
        "row_count",
        "versions",
        (isnull("callid") | isnull("seqnum")).alias("incomplete_key"),
        "first_insert",
        "last_insert",
    )


def get_latest_versions(calls: DataFrame) -> DataFrame:
    """Return the most recently inserted typed call for each complete key.

    Ties are broken by the other fields, descending with nulls last, so the result does not depend on
    arrival order. Spark applies the rank filter on each partition before the shuffle, so a heavily
    duplicated key shuffles only one row per partition.
    """
    version_window = Window.partitionBy(*KEY_FIELDS).orderBy(
        *map(desc, VERSION_ORDER_FIELDS)
    )
    ranked = calls.filter("callid IS NOT NULL AND seqnum IS NOT NULL").withColumn(
        "version_rank", row_number().over(version_window)
    )
    return ranked.filter("version_rank = 1").drop("version_rank")


def duplicate_impact(calls: DataFrame) -> DataFrame:
    """Compare the volume and answer rate of typed calls before and after deduplication, per start date.

    The reports count every row, so this shows how much duplicates and corrections affect them. Records
    with an incomplete key cannot be deduplicated and are counted on both sides.
    """
    deduplicated = get_latest_versions(calls).unionByName(
        calls.filter("callid IS NULL OR seqnum IS NULL")
    )
    combined = calls.withColumn("side", lit("delivered")).unionByName(
        deduplicated.withColumn("side", lit("current"))
    )
    answered = isnotnull("answerdt").cast("int")
    agg_exprs = []
    for side in ("delivered", "current"):
        matches_side = col("side") == side
        agg_exprs += [
            count_if(matches_side).alias(f"{side}_calls"),
            avg(when(matches_side, answered)).alias(f"{side}_rate"),
        ]
    return combined.groupBy(to_date("callstartdt").alias("data")).agg(*agg_exprs)
