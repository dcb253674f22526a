"""Column-level profiling of raw string records, before type casting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    substring,
    when,
)

from dialscope.functions.nulls import filled_value, is_populated
from dialscope.functions.parsing import DAY_FIRST_FORMAT, is_number, parse_time
from dialscope.functions.ratios import first_matching_label, percent, rounded_percent
from dialscope.schema import RECORD_FIELDS, TIME_FIELDS

EXAMPLE_COUNT = 3
EXAMPLE_WIDTH = 30


def _count_field_values(records: DataFrame) -> DataFrame:
    """Count the occurrences of each `value` per field `position`. Null tokens count as null."""
    exploded = records.select(
        posexplode(array(*RECORD_FIELDS)).alias("position", "text")
    )
    return exploded.groupBy("position", filled_value("text").alias("value")).agg(
        count("*").alias("uses")
    )


def _select_example_values(value_counts: DataFrame) -> DataFrame:
    """Select each field's most frequent values, repeating one only if there are too few distinct values.

    Spark applies the rank filter before the shuffle, so each partition shuffles at most three values per field.
    """
    # Nulls are ranked last and not filtered out, so that this shares its shuffle with the counts.
    frequency_window = Window.partitionBy("position").orderBy(
        isnull("value"), desc("uses"), "value"
    )
    top_values = value_counts.withColumn(
        "rank", row_number().over(frequency_window)
    ).filter(col("rank") <= EXAMPLE_COUNT)
    repeated = top_values.withColumn(
        "copy", explode(sequence(lit(1), least("uses", lit(EXAMPLE_COUNT))))
    )
    example = struct(
        "copy", "rank", substring("value", 1, EXAMPLE_WIDTH).alias("shown")
    )
    sorted_examples = array_compact(sort_array(collect_list(example))["shown"])
    return repeated.groupBy("position").agg(
        array_join(F.slice(sorted_examples, 1, EXAMPLE_COUNT), " | ").alias("exemplos")
    )


def profile_columns(
    records: DataFrame,
    formats: Sequence[str] = (DAY_FIRST_FORMAT,),
    datetime_threshold_percent: float = 80,
) -> DataFrame:
    """Profile each record field: inferred type, exact distinct count, null count, fill rate and examples.

    A field is `numeric` if every populated value is a number, else `datetime` if more than
    `datetime_threshold_percent` of them parse as timestamps (ISO or one of `formats`), else `string`.
    Values are counted first, so each distinct string is checked only once.
    """

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("uses")))

    value_counts = _count_field_values(records)
    field_stats = value_counts.groupBy("position").agg(
        count("value").alias("valores_unicos"),
        count_rows_where(isnull("value")).alias("valores_nulos"),
        count_rows_where(isnotnull("value")).alias("valores_preenchidos"),
        count_rows_where(is_number("value")).alias("numbers"),
        count_rows_where(isnotnull(parse_time("value", formats))).alias("times"),
    )
    fields = records.sparkSession.tvf.posexplode(lit(list(RECORD_FIELDS))).toDF(
        "position", "coluna"
    )
    filled_count = col("valores_preenchidos")
    type_rules = {
        "numeric": (filled_count > 0) & (col("numbers") == filled_count),
        "datetime": percent("times", filled_count) > datetime_threshold_percent,
    }
    return (
        fields.join(field_stats, "position", "left")
        .join(_select_example_values(value_counts), "position", "left")
        .fillna(0)
        .select(
            "coluna",
            first_matching_label(type_rules, "string").alias("tipo_detectado"),
            "valores_unicos",
            "valores_nulos",
            filled_count,
            rounded_percent(filled_count, filled_count + col("valores_nulos")).alias(
                "perc_preenchimento"
            ),
            coalesce("exemplos", lit("")).alias("exemplos"),
        )
    )


def check_timestamp_validity(
    records: DataFrame, formats: Sequence[str] = ()
) -> DataFrame:
    """Count the values of each timestamp field that are valid, null after parsing, and populated but unparseable."""

    def summarise_field(name: str) -> Column:
        valid_count = count(parse_time(name, formats))
        return struct(
            lit(name).alias("coluna"),
            valid_count.alias("validos"),
            (count("*") - valid_count).alias("nulos"),
            (count_if(is_populated(name)) - valid_count).alias("unreadable"),
        )

    return records.agg(
        array(*map(summarise_field, TIME_FIELDS)).alias("fields")
    ).select(inline("fields"))


def low_fill_columns(records: DataFrame, min_fill_percent: float = 50) -> DataFrame:
    """Find fields whose fill rate within a file is below `min_fill_percent`, with their overall fill rate."""
    file_counts = records.groupBy("file_name").agg(
        count("*").alias("row_count"),
        *(count_if(is_populated(name)).alias(name) for name in RECORD_FIELDS)
    )
    overall_fill_rates = file_counts.agg(
        array(*(percent(F.sum(name), F.sum("row_count")) for name in RECORD_FIELDS))
    ).scalar()
    return (
        file_counts.select(
            "*", posexplode(array(*RECORD_FIELDS)).alias("position", "filled_count")
        )
        .select(
            "file_name",
            get(lit(list(RECORD_FIELDS)), "position").alias("coluna"),
            "row_count",
            "filled_count",
            percent("filled_count", "row_count").alias("fill_percent"),
            get(overall_fill_rates, "position").alias("overall_percent"),
        )
        .filter(col("fill_percent") < min_fill_percent)
    )
